"""Exports of job results to files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_folder
from ..sources import sinks
from .ingest import ingest_prices
from . import ingest as ingest_sql
from .settings import DEFAULTS, RunSettings


def write_copy_csv(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS,
                   out_root: str | None = None) -> DataFrame:
    """Export the ingested canonical bars as one database-load CSV per source
    and symbol, then return the written lines as read back from the files."""
    out = out_root or scratch_folder(spark, "copy_csv")
    sinks.write_copy_csv(ingest_prices(spark, root, settings), out)
    return sinks.read_copy_csv(spark, out)


# -- the same results stated in DuckDB SQL; tests/ compares them with the queries --

WRITE_COPY_CSV_SQL = f"""
SELECT data_source, symbol,
  row_number() OVER (PARTITION BY data_source, symbol ORDER BY date DESC) AS line_no,
  coalesce(strftime(date, '%Y-%m-%d'), 'NULL') AS date,
  coalesce(printf('%.6f', open), 'NULL') AS open, coalesce(printf('%.6f', high), 'NULL') AS high,
  coalesce(printf('%.6f', low), 'NULL') AS low, coalesce(printf('%.6f', close), 'NULL') AS close,
  coalesce(CAST(volume AS VARCHAR), 'NULL') AS volume, coalesce(printf('%.6f', adj_close), 'NULL') AS adj_close,
  coalesce(printf('%.6f', data_quality_score), 'NULL') AS data_quality_score
FROM ({ingest_sql.INGEST_PRICES_SQL})
"""
