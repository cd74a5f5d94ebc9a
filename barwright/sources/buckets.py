"""Stored bars as a bucketed table, for joins that leave them where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_buckets(bars: DataFrame, table: str, path: str, buckets: int, key: str = "symbol", order: str = "date") -> DataFrame:
    """Write ``bars`` to ``path`` as the new table ``table``, cut into ``buckets`` by ``key``, and return it.

    A join or aggregate by ``key`` reads each bucket where it lies: only the
    other side is shuffled, however large both are.  So a history is selected,
    or symbols without one are found, without moving the stored bars.  Take at
    least as many buckets as the session has shuffle partitions, or Spark
    shuffles the bars after all.  Each bucket is written by one task, to one file.
    """
    (bars.repartition(buckets, key).write.mode("errorifexists").bucketBy(buckets, key).sortBy(key, order)
     .option("path", path).format("parquet").saveAsTable(table))
    return bars.sparkSession.table(table)
