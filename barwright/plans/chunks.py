"""Chunked, resumable ingest.

Pending symbols of each source are cut into chunks of ``chunk_size`` in
ascending symbol order.  The run is laid out in a state folder under the
cluster's checkpoint root:

``plan/``      the pending (source, symbol, chunk) list, fixed at the first start
``staged/``    raw provider bars of the pending symbols, partitioned by chunk,
               written once so that a round reads only its own chunk
``bars/``      canonical bars, one ``chunk=<n>`` partition per finished round
``ledger/``    per round, every (source, symbol) tried with its outcome

Round ``n`` loads chunk ``n`` of every source, overwrites ``bars/chunk=n``
and then writes ``ledger/chunk=n``; the ledger entry is the round's commit.
A restarted run reads the ledger, skips finished rounds and redoes an
unfinished one by overwriting its partition, so no bar is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest as ing
from ..operators.selection import ranked
from ..session import scratch_folder
from ..sources.tables import Tables
from .ingest import ingest_settings, pending_with_listing
from .settings import DEFAULTS, RunSettings
from . import ingest as ingest_sql

CHUNK_SIZE = 25
RESULT_COLUMNS = ("data_source", "symbol", "date", "close", "volume", "record_count", "data_quality_score")


def _exists(spark: SparkSession, path: str) -> bool:
    """True once a write to ``path`` has committed (its _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def _plan(t: Tables, state: str, chunk_size: int) -> DataFrame:
    """Pending pairs with their chunk number, written once and reused on restart."""
    spark = t.spark
    path = f"{state}/plan"
    # each step is redone only if its write did not commit; what is rewritten
    # is this run's own state
    if not _exists(spark, path):
        pending = pending_with_listing(t)
        plan = ranked(pending, ["source_name"], ["symbol"]).withColumn("chunk", (F.col("rank") / chunk_size).cast("int"))
        plan.drop("rank").write.mode("overwrite").parquet(path)
    if not _exists(spark, f"{state}/staged"):
        staged = t.quotes().join(spark.read.parquet(path).select("symbol", "chunk").distinct(), "symbol")
        # a chunk's bars come from few tasks, so the number of files does not grow with tasks times chunks
        staged.repartition("chunk", F.year("bar_time")).write.mode("overwrite").partitionBy("chunk").parquet(f"{state}/staged")
    return spark.read.parquet(path)


def _has_rounds(spark: SparkSession, path: str) -> bool:
    """True once a round's partition has been committed under ``path``
    (dynamic overwrite moves whole ``chunk=`` folders into place at commit)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(path + "/chunk=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return found is not None and len(found) > 0


def _finished_rounds(spark: SparkSession, state: str) -> set[int]:
    path = f"{state}/ledger"
    if not _has_rounds(spark, path):
        return set()
    return {r[0] for r in spark.read.parquet(path).select("chunk").distinct().collect()}


def run_chunked_ingest(t: Tables, state: str, settings: RunSettings = DEFAULTS,
                       chunk_size: int = CHUNK_SIZE, max_rounds: int | None = None) -> bool:
    """Run (or resume) the chunked ingest in ``state``; returns True when every
    chunk is finished, False when stopped after ``max_rounds`` rounds."""
    spark = t.spark
    plan = _plan(t, state, chunk_size)
    n_chunks = plan.agg(F.max("chunk")).first()[0]
    if n_chunks is None:
        return True
    done = _finished_rounds(spark, state)
    rounds = 0
    cfg = ingest_settings(settings)
    for chunk in range(n_chunks + 1):
        if chunk in done:
            continue
        if max_rounds is not None and rounds >= max_rounds:
            return False
        pairs = plan.where(F.col("chunk") == chunk).select("source_name", "symbol", "listing_path")
        raw = spark.read.parquet(f"{state}/staged").where(F.col("chunk") == chunk).drop("chunk")
        bars, rejects = ing.ingest_once(raw, pairs, cfg)
        bars.withColumn("chunk", F.lit(chunk)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("chunk").parquet(f"{state}/bars")
        reasons = rejects.select("source_name", "symbol", "reason")
        ledger = (pairs.select("source_name", "symbol").join(reasons, ["source_name", "symbol"], "left")
                  .withColumn("status", F.when(F.col("reason").isNull(), "stored").otherwise("rejected"))
                  .withColumn("chunk", F.lit(chunk)))
        ledger.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("chunk").parquet(f"{state}/ledger")
        rounds += 1
    return True


def chunked_result(spark: SparkSession, state: str) -> DataFrame:
    """Bars written by all finished rounds of a chunked ingest."""
    if not (_has_rounds(spark, f"{state}/ledger") and _has_rounds(spark, f"{state}/bars")):
        schema = "data_source string, symbol string, date date, close double, volume bigint, " \
                 "record_count bigint, data_quality_score double"
        return spark.createDataFrame([], schema)
    finished = spark.read.parquet(f"{state}/ledger").select("chunk").distinct()
    bars = spark.read.parquet(f"{state}/bars").join(finished, "chunk", "left_semi")
    return bars.select(*RESULT_COLUMNS)


def chunked_rejects(spark: SparkSession, state: str) -> DataFrame:
    """Series refused by the chunked ingest, once per (source, symbol)."""
    return spark.read.parquet(f"{state}/ledger").where(F.col("status") == "rejected").select(
        "source_name", "symbol", "reason")


def ingest_in_chunks(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS,
                     state: str | None = None, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Run the chunked ingest to the end in a fresh (or given) state folder and
    return its bars: the same rows as one ingest over all pending symbols."""
    state = state or scratch_folder(spark, "ingest_chunks")
    run_chunked_ingest(Tables(spark, root), state, settings, chunk_size)
    return chunked_result(spark, state)


# -- the same results stated in DuckDB SQL; tests/ compares them with the queries --

INGEST_IN_CHUNKS_SQL = f"""
SELECT data_source, symbol, date, close, volume, record_count, data_quality_score
FROM ({ingest_sql.INGEST_PRICES_SQL})
"""
