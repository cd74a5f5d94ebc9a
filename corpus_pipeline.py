"""Prepares a corpus of documents for training, stage by stage.

Each stage takes ``(spark, docs, root)`` and returns a table.  Its result is
written and read again before the next stage begins, so a lost executor costs
no finished stage.  All stages but the last return the columns of
``documents``; the last returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm import bpe, decontamination, jaccard, secrets, toxicity
from barwright.llm.common import read_table, saved, small_side
from barwright.llm.reports import vocabulary
from barwright.session import scratch_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id and text hash are listed in ``dropped``."""
    dropped = saved(dropped.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    return docs.join(small_side(dropped, dropped.count()),
                     F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left_anti").select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.5."""
    model = toxicity.fit_on_labels(docs, read_table(spark, root, "labels"))
    return toxicity.scored(docs.select(*COLUMNS), model).where("score < 0.5").select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles: the one with the least id.

    Of rows that share that id, too, one stays.  Documents without words are no
    copies of each other and stay, as do rows without an id.
    """
    groups = saved(jaccard.similar_documents(docs, width=5, percent=80).where("doc_id IS NOT NULL"))
    alike = groups.where("n_shingles > 0 AND doc_id = component_id")
    first = alike.groupBy("doc_id").agg(F.min("text_key").alias("first"), F.max("text_key").alias("last")).where("first <> last")
    others = alike.join(first, "doc_id").where("text_key <> first")
    kept = _without(docs, groups.where("component_id <> doc_id").select("doc_id", "text_key").unionByName(others.select("doc_id", "text_key")))

    repeated = saved(groups.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).count().where("count > 1").drop("count"))
    if repeated.isEmpty():
        return kept
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    repeated = small_side(repeated, repeated.count())
    return kept.join(repeated, same, "left_anti").unionByName(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return _without(docs, decontamination.benchmark_passages(docs, read_table(spark, root, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    found = secrets.scan(docs.select(*COLUMNS), vocabulary("byte_bpe_50k.tiktoken"), mark="[secret]")
    return found.withColumn("n_chars", F.when(F.size("findings") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))) \
        .select(*COLUMNS)


def to_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id`` and the token ids of every text."""
    return bpe.encode(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder and returns the last one's result."""
    docs, folder = read_table(spark, root, "documents"), scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
