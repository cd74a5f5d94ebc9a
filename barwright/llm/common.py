"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barwright.session import checkpoint_root

#: Rows up to which a side table of a few narrow columns is broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def saved(frame: DataFrame) -> DataFrame:
    """The same rows read back from the shared checkpoint folder, so that lost executors cost no rework."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def small_side(frame: DataFrame, rows: int) -> DataFrame:
    """``frame``, marked for broadcast when its counted ``rows`` are few enough."""
    return F.broadcast(frame) if rows <= BROADCAST_ROWS else frame


def schema_with(frame: DataFrame, name: str, ddl: str) -> StructType:
    """The schema of ``frame`` and one more column."""
    return StructType([*frame.schema.fields, StructField(name, StructType.fromDDL(f"x {ddl}")["x"].dataType)])
