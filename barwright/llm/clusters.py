"""Clusters of embedding vectors around centroids, by a tournament of bisectors.

The points as near to centroid ``a`` as to ``b`` form a plane.  Its normal and
threshold are whole numbers, worked out once per pair of centroids and round,
so one sign tells the nearer of two.  Each vector runs through ``k - 1`` such
tests, always its best centroid so far against the next; a sign of zero keeps
the smaller number.  Only the distance to the winner is measured.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.common import saved
from barwright.llm.lattice import Sums, finite, listed, moved, points, sums_schema, total


class Bisectors:
    """The planes between every two centroids, which are rows of whole numbers."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids ** 2).sum(1)
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest centroid of each vector, the smallest number among equals."""
        best = np.zeros(len(vectors), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, rival]) - self.thresholds[best, rival]
            best[side > 0] = rival
        return best


def first_centroids(vectors: DataFrame, k: int, seed: int, scale: int) -> np.ndarray:
    """The ``k`` vectors whose ids, hashed with ``seed``, come first."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "embedding").limit(k).toArrow()
    return points(rows.column("embedding").combine_chunks(), scale)


def centroid_clusters(embeddings: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
                      seed: int = 1) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Components count as ``floor(scale * x)``.  In each of ``rounds`` rounds the
    vectors go to their nearest centroids, and every centroid with members to
    the rounded-down mean of them; then all are assigned once more.  ``distance``
    is squared; ``cluster_inertia`` and ``inertia`` add it up over the cluster
    and over all rows.

    Left out are vectors that are null, hold null or non-finite numbers or have
    another length than ``size``.  Repeated rows count as often as they occur.
    Fewer than ``k`` vectors give as many clusters, and an empty table no rows.
    Scaled components beyond 2**27 count as 2**27, and sums beyond 64 bits as
    the largest number.  Columns other than ``vec_id`` and ``embedding`` are ignored.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.select("vec_id", "embedding").where(finite("embedding") & (F.size("embedding") == size))
    centroids = first_centroids(vectors, k, seed, scale)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")

    for _ in range(rounds):
        planes = Bisectors(centroids)

        def add_up(batches: Iterator[pa.RecordBatch], planes: Bisectors = planes) -> Iterator[pa.RecordBatch]:
            sums = Sums(len(planes.centroids), size)
            for batch in batches:
                members = points(batch.column("embedding"), scale)
                if len(members):
                    sums.add(planes.nearest(members), members)
            yield sums.batch()

        centroids = moved(centroids, vectors.select("embedding").mapInArrow(add_up, sums_schema(size)))

    planes = Bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = points(batch.column("embedding"), scale)
            if len(members):
                cluster = planes.nearest(members)
                distance = ((members - planes.centroids[cluster]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    assigned = saved(vectors.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"))
    inertia = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(total("distance").alias("total")).collect()}
    everything = min(sum(inertia.values()), (1 << 63) - 1)
    facts = spark.createDataFrame(
        [(c, inertia[c], everything, hashlib.sha256(listed(centroids[c])).hexdigest()) for c in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
