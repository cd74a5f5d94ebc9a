"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows to fewer rows.  Reducing parts and then their results gives what reducing all rows at once would.
Reduction = Callable[[DataFrame], DataFrame]


def read_table_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table (file or folder) read as an unbounded stream of its files."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        # the file source watches folders: watch the parent, admit only this file
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write into ``batch_id=<id>``, which replaces what an earlier attempt at the same batch wrote."""
    (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def run_reduced(stream: DataFrame, state: str, name: str, reduce: Reduction, available_now: bool = True):
    """Reduce each micro-batch by itself and keep the result in ``state/<name>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(reduce(batch), batch_id, f"{state}/{name}")
    return run_available(stream.writeStream.foreachBatch(write), f"{state}/checkpoint", available_now)


def run_available(query_builder, checkpoint: str, trigger_available_now: bool = True):
    """Start a stream over what is available now and wait for it to finish."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    q.awaitTermination()
    return q


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _snapshots(path: str) -> str:
    return f"{path}_snapshots"


def current_view(spark: SparkSession, path: str, merge: Reduction) -> DataFrame:
    """The results of all batches merged, starting from the newest snapshot
    (if any) so that only the batches written after it are read."""
    batches = spark.read.parquet(path)
    snaps = _snapshots(path)
    if not _exists(spark, snaps):
        return merge(batches.drop("batch_id"))
    upto = spark.read.parquet(snaps).agg(F.max("upto")).first()[0]
    base = spark.read.parquet(snaps).where(F.col("upto") == upto).drop("upto")
    return merge(base.unionByName(batches.where(F.col("batch_id") > upto).drop("batch_id")))


def compact(spark: SparkSession, path: str, merge: Reduction) -> int:
    """Merge all batches so far into a snapshot ``upto=<last batch>``; later views
    read that snapshot plus newer batches.  Older files are left in place
    (they are pruned by batch number, not deleted).  Returns the batch merged up to."""
    upto = spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
    (current_view(spark, path, merge).withColumn("upto", F.lit(upto)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("upto").parquet(_snapshots(path)))
    return int(upto)
