"""Embedding vectors as points of whole numbers, for clustering that is exact and the same on every run."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components beyond this, after scaling, count as this, so that squared distances over 64 of them fit in 64 bits.
LIMIT = 1 << 27
MOST = (1 << 63) - 1


def finite(vector: str) -> Column:
    """True where the vector is there and holds neither nulls nor non-finite numbers."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    return F.coalesce(F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def points(vectors: pa.Array, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component; the vectors are finite and equally long."""
    if not len(vectors):
        return np.zeros((0, 0), dtype=np.int64)
    numbers = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(scale * numbers), -LIMIT, LIMIT).astype(np.int64).reshape(len(vectors), -1)


class Sums:
    """Counts and component sums of the points at each of ``places`` owners, added up over a task's batches."""

    def __init__(self, places: int, width: int):
        self.counts, self.sums = np.zeros(places, dtype=np.int64), np.zeros((places, width), dtype=np.int64)

    def add(self, place: np.ndarray, members: np.ndarray) -> None:
        order = np.argsort(place, kind="stable")
        found, begin = np.unique(place[order], return_index=True)
        if len(found):
            self.counts[found] += np.diff(np.append(begin, len(place)))
            self.sums[found] += np.add.reduceat(members[order], begin, axis=0)

    def batch(self) -> pa.RecordBatch:
        used = np.flatnonzero(self.counts)
        columns = [used, self.counts[used], *self.sums[used].T]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], sums_names(self.sums.shape[1]))


def sums_names(width: int) -> list[str]:
    return ["place", "members", *(f"s{i}" for i in range(width))]


def sums_schema(width: int) -> str:
    return ", ".join(f"{name} bigint" for name in sums_names(width))


def moved(centres: np.ndarray, sums: DataFrame) -> np.ndarray:
    """``centres`` (one row per place), each at ``floor(sum / count)`` of its members; those without members stay.

    Only one row per place comes to the driver.
    """
    names = sums_names(centres.shape[1])[1:]
    centres = centres.copy()
    for row in sums.groupBy("place").agg(*(F.sum(F.col(n).cast("decimal(38,0)")).alias(n) for n in names)).collect():
        centres[row["place"]] = [int(row[n]) // int(row["members"]) for n in names[1:]]
    return centres


def listed(numbers: Iterable[int]) -> bytes:
    """Decimal numbers joined by commas."""
    return ",".join(str(int(n)) for n in numbers).encode()


def total(column: str) -> Column:
    """The sum of a column of whole numbers, at most what 64 bits hold."""
    return F.least(F.sum(F.col(column).cast("decimal(38,0)")), F.lit(MOST).cast("decimal(38,0)")).cast("long")
