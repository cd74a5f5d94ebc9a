"""Streaming jobs run over the tables as they stand: each table is read as a
stream until everything available has been processed, and the current
result is returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_folder
from ..sources.tables import Tables
from ..streaming import crypto as scr
from ..streaming import quotes as sq
from ..streaming.common import read_table_stream
from .settings import DEFAULTS, RunSettings
from . import bars as bars_sql
from . import crypto as crypto_sql


def stream_quotes_dedupe(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Provider bars read as a stream and kept as one earliest-delivered bar per symbol and date."""
    state = state or scratch_folder(spark, "stream_quotes_dedupe")
    sq.run_dedupe(read_table_stream(spark, Tables(spark, root).path("quotes")), state)
    return sq.current_bars(spark, state)


def stream_series_status(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Running per-symbol status of the provider stream."""
    state = state or scratch_folder(spark, "stream_series_status")
    sq.run_status(read_table_stream(spark, Tables(spark, root).path("quotes")), state)
    return sq.series_status(spark, state).select(
        "symbol", "bar_dates", "first_date", "last_date", "deliveries", "rows", "last_fetched_at")


def stream_crypto_lines(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS,
                        state: str | None = None) -> DataFrame:
    """Raw crypto dump lines standardised as they arrive, files held back while invalid."""
    t = Tables(spark, root)
    state = state or scratch_folder(spark, "stream_crypto_lines")
    scr.run_crypto_stream(read_table_stream(spark, t.path("crypto_lines")), state)
    return scr.current_rows(spark, t.crypto_files(), state, settings.crypto_download_date).select("date", "close", "volume", "symbol", "exchange", "trading_pair")


# -- the same results stated in DuckDB SQL; tests/ compares them with the queries --

STREAM_QUOTES_DEDUPE_SQL = f"""
SELECT symbol, date, open, high, low, close, adj_close, volume, seq FROM ({bars_sql.DEDUPE_BARS_SQL})
"""

STREAM_SERIES_STATUS_SQL = """
SELECT symbol, count(DISTINCT CAST(bar_time AS DATE)) AS bar_dates, min(CAST(bar_time AS DATE)) AS first_date,
       max(CAST(bar_time AS DATE)) AS last_date, count(DISTINCT seq) AS deliveries, count(*) AS rows,
       max(fetched_at) AS last_fetched_at
FROM quotes GROUP BY symbol
"""

STREAM_CRYPTO_LINES_SQL = f"""
SELECT date, close, volume, symbol, exchange, trading_pair FROM ({crypto_sql.STANDARDIZE_CRYPTO_SQL})
"""
