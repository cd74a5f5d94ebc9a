"""Row-level symbol operators over the ``listings`` table (one row per data
line of a listing file: ``listing_id, file_path, line_no, symbol_text,
name_text, exchange, sector, market_cap``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.symbols import clean_symbol, is_well_formed, reject_reason
from ..functions.text import strip_ws


def clean_symbols(listings: DataFrame) -> DataFrame:
    """Cleaned symbol of every listing row with symbol text (may be empty)."""
    return listings.where(F.col("symbol_text").isNotNull()).select(
        "listing_id", "symbol_text", clean_symbol(F.col("symbol_text")).alias("symbol"))


def validate_symbols(listings: DataFrame) -> DataFrame:
    """Cleaned symbols split into well-formed ones and rejects with a reason."""
    cleaned = clean_symbols(listings)
    return cleaned.select(
        "listing_id", "symbol", is_well_formed(F.col("symbol")).alias("is_valid"),
        reject_reason(F.col("symbol")).alias("reason"))


def drop_blank_symbols(listings: DataFrame) -> DataFrame:
    """Symbols trimmed at both ends with case and inner spaces kept; null or
    empty ones dropped (the listing-merge rule)."""
    trimmed = strip_ws(F.col("symbol_text"))
    return listings.select("listing_id", trimmed.alias("symbol")).where(
        F.col("symbol").isNotNull() & (F.col("symbol") != ""))


def cleaned_nonempty(listings: DataFrame, *extra: str) -> DataFrame:
    """Listing rows with a non-empty cleaned symbol."""
    return listings.select(*extra, clean_symbol(F.col("symbol_text")).alias("symbol")).where(
        F.col("symbol").isNotNull() & (F.col("symbol") != ""))


def distinct_symbols(listings: DataFrame) -> DataFrame:
    """Cleaned symbols de-duplicated within each file, with the first-seen
    line and the number of rows that clean to the symbol."""
    return (cleaned_nonempty(listings, "file_path", "line_no")
            .groupBy("file_path", "symbol")
            .agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("copies")))


def valid_symbols(listings: DataFrame) -> DataFrame:
    """Distinct well-formed cleaned symbols over all listings."""
    return (cleaned_nonempty(listings).where(is_well_formed(F.col("symbol")))
            .select("symbol").distinct())
