"""Reports over a folder of corpus tables: one function of ``(spark, root)`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm import (bpe, clusters, codes, copies, decontamination, jaccard, licenses, pages, quality, secrets, sharding,
                           toxicity, vectors)
from barwright.llm.common import read_table

#: Shards of a placement.
SHARDS = 16


def vocabulary(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items and places found."""
    return decontamination.benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def shard_placement(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, and its shard once there is one more."""
    return sharding.place(read_table(spark, root, "documents"), sharding.even_tree(SHARDS))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return jaccard.similar_documents(read_table(spark, root, "documents"), width=4, percent=85)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document and whether it is worth keeping."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return quality.scored(docs, quality.fit_on(docs)).select("doc_id", "quality", (F.col("quality") >= 0.5).alias("keep"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, and digests of their ids and of the text that these decode to."""
    path = vocabulary("byte_bpe_50k.json")
    tokens = bpe.decode(bpe.encode(read_table(spark, root, "documents"), path), path)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                         F.sha2("bytes", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_text(read_table(spark, root, "pages"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embedding vectors with a cosine of 0.95 or more."""
    return vectors.similar_vectors(read_table(spark, root, "embeddings"), cosine=0.95)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.license_notices(read_table(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document; a digest covers those that match named patterns."""
    found = secrets.scan(read_table(spark, root, "documents").select("doc_id", "text"), vocabulary("byte_bpe_50k.tiktoken"))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in secrets.KINDS]
    named = F.filter("findings", lambda f: f["kind"] != "random")
    return found.select("doc_id", *counts[:3], F.sha2(secrets.listed(named), 256).alias("base_sha256"),
                        secrets.listed(F.col("findings")).alias("spans"), counts[3])


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; the labels of a held-out fifth are never learned from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit_on_labels(docs, read_table(spark, root, "labels"))
    return toxicity.scored(docs, model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """A short code for every embedding vector, and how far the codes are from the vectors."""
    return codes.vector_codes(read_table(spark, root, "embeddings")).drop("label")


def equal_texts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with exactly the same text, and the row of each that stays."""
    return copies.equal_texts(read_table(spark, root, "documents"))


def centroid_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding vector, and its distance from the cluster's centroid."""
    return clusters.centroid_clusters(read_table(spark, root, "embeddings"))
