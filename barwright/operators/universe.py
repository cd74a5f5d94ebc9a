"""The download universe: per enabled source, its cleaned, well-formed,
de-duplicated symbols and what the provider holds for them.

The provider's bar table is reduced once to one row per symbol (first and
last bar date) with a partial aggregate; everything else joins against that
small result, never against raw bars.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.symbols import clean_symbol, is_well_formed, reject_reason
from .bars import with_date
from .listings import read_symbol_lists, configured_sources
from .symbols import cleaned_nonempty, valid_symbols

INFO_FIELDS = ("short_name", "long_name", "market_cap", "regular_market_price", "currency", "exchange")


def symbol_availability(quotes: DataFrame) -> DataFrame:
    """First and last bar date of every symbol the provider holds (any values)."""
    return (with_date(quotes).groupBy("symbol")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def universe_histories(sources: DataFrame, listing_files: DataFrame, listings: DataFrame,
                       availability: DataFrame) -> DataFrame:
    """One row per (source, cleaned symbol) with its first listing line, a
    status (malformed, not_found, valid) and, when valid, all that
    ``availability`` (one row per symbol) says about its bars."""
    raw = read_symbol_lists(sources, listing_files, listings).withColumnRenamed("raw_symbol", "symbol_text")
    per_symbol = (cleaned_nonempty(raw, "source_name", "line_no")
                  .groupBy("source_name", "symbol").agg(F.min("line_no").alias("first_line")))
    joined = per_symbol.join(availability, "symbol", "left")
    status = (F.when(~is_well_formed(F.col("symbol")), F.lit("malformed"))
              .when(F.col("first_date").isNull(), F.lit("not_found"))
              .otherwise(F.lit("valid")))
    known = [c for c in availability.columns if c != "symbol"]
    return joined.select("source_name", "symbol", "first_line", status.alias("status"),
                         *[F.when(status == "valid", F.col(c)).alias(c) for c in known])


def build_universe(sources: DataFrame, listing_files: DataFrame, listings: DataFrame,
                   quotes: DataFrame) -> DataFrame:
    """The symbols of every source with their status and first bar date."""
    return universe_histories(sources, listing_files, listings, symbol_availability(quotes).select("symbol", "first_date"))


def quarantine(sources: DataFrame, listing_files: DataFrame, listings: DataFrame) -> DataFrame:
    """Raw listing rows of the enabled sources whose cleaned symbol is malformed
    or empty, with the raw text kept for inspection."""
    raw = read_symbol_lists(sources, listing_files, listings)
    cleaned = clean_symbol(F.col("raw_symbol"))
    return (raw.where(F.col("raw_symbol").isNotNull())
            .select("source_name", "listing_id", "line_no", "raw_symbol", cleaned.alias("symbol"))
            .where(~is_well_formed(F.col("symbol")))
            .withColumn("reason", reject_reason(F.col("symbol"))))


def valid_universe(universe: DataFrame) -> DataFrame:
    return universe.where(F.col("status") == "valid")


def resolve_availability(listings: DataFrame, quotes: DataFrame) -> DataFrame:
    """First and last provider date of every well-formed listing symbol."""
    avail = symbol_availability(quotes)
    return (valid_symbols(listings).join(avail, "symbol", "left")
            .select("symbol", F.col("first_date").isNotNull().alias("found"), "first_date", "last_date"))


def recent_dates(quotes: DataFrame, as_of: dt.date, n: int = 5) -> DataFrame:
    """The ``n`` greatest distinct bar dates of the whole provider table up to as_of."""
    return (with_date(quotes).where(F.col("date") <= F.lit(as_of))
            .select("date").distinct().orderBy(F.col("date").desc()).limit(n))


def recency(quotes: DataFrame, as_of: dt.date) -> DataFrame:
    """``symbol_availability`` and ``has_recent_bar``: whether the symbol has a
    bar on one of the last five trading dates up to ``as_of``, which is so when
    its own last date up to then is one of them."""
    until = F.max(F.when(F.col("date") <= F.lit(as_of), F.col("date")))
    per_symbol = with_date(quotes).groupBy("symbol").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), until.alias("_until"))
    # five dates: a proven size bound, so the broadcast is safe
    recent = F.broadcast(recent_dates(quotes, as_of).select(F.col("date").alias("_until"), F.lit(True).alias("_recent")))
    return per_symbol.join(recent, "_until", "left").select(
        "symbol", "first_date", "last_date", F.coalesce("_recent", F.lit(False)).alias("has_recent_bar"))


def described_symbols(profiles: DataFrame) -> DataFrame:
    """Symbols that the provider has any descriptive info for."""
    has_any = F.coalesce(*[F.col(c).cast("string") for c in INFO_FIELDS]).isNotNull()
    return profiles.where(has_any).select("symbol").distinct()


def check_active(listings: DataFrame, profiles: DataFrame, quotes: DataFrame,
                 as_of: dt.date) -> DataFrame:
    """A valid listing symbol is active when the provider has descriptive
    info for it and a bar on one of its last five trading dates."""
    info = described_symbols(profiles).withColumn("has_info", F.lit(True))
    bars = recency(quotes, as_of).select("symbol", "has_recent_bar")
    out = valid_symbols(listings).join(info, "symbol", "left").join(bars, "symbol", "left")
    has_info = F.coalesce("has_info", F.lit(False))
    has_recent = F.coalesce("has_recent_bar", F.lit(False))
    return out.select("symbol", has_info.alias("has_info"), has_recent.alias("has_recent_bar"),
                      (has_info & has_recent).alias("active"))


def eligible_sources(sources: DataFrame, listing_files: DataFrame) -> DataFrame:
    """Enabled sources whose listing file is catalogued and headed by their ticker column."""
    return (configured_sources(sources, listing_files)
            .where(F.col("enabled") & F.col("ready"))
            .select("source_name", "output_dir", "file_path"))


def validation_funnel(sources: DataFrame, listing_files: DataFrame, listings: DataFrame,
                      universe: DataFrame) -> DataFrame:
    """Per source, raw rows after the filter against the malformed, not-found
    and valid distinct symbols; the rate divides valid symbols by raw rows."""
    raw = (read_symbol_lists(sources, listing_files, listings)
           .groupBy("source_name").agg(F.count(F.lit(1)).alias("raw_rows")))
    by_status = universe.groupBy("source_name").agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in ("malformed", "not_found", "valid")])
    base = eligible_sources(sources, listing_files).select("source_name")
    out = base.join(raw, "source_name", "left").join(by_status, "source_name", "left")
    cols = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("raw_rows", "malformed", "not_found", "valid")}
    out = out.select("source_name", *[v.alias(k) for k, v in cols.items()])
    rate = F.when(F.col("raw_rows") > 0, F.round(F.lit(100.0) * F.col("valid") / F.col("raw_rows"), 1))
    return out.withColumn("success_rate", rate)


def history_depth(universe: DataFrame, as_of: dt.date) -> DataFrame:
    """Per source, the span of first bar dates of its valid symbols and their
    mean years of history up to as_of."""
    years = F.datediff(F.lit(as_of), F.col("first_date")) / F.lit(365.25)
    return (valid_universe(universe).groupBy("source_name")
            .agg(F.count(F.lit(1)).alias("symbols"),
                 F.min("first_date").alias("earliest_first_date"),
                 F.max("first_date").alias("latest_first_date"),
                 F.avg(years).alias("mean_years")))


def stored_path(output_dir, symbol):
    return F.concat(output_dir, F.lit("/"), symbol, F.lit(".csv"))


def pending_symbols(universe: DataFrame, sources: DataFrame, store_files: DataFrame) -> DataFrame:
    """Valid universe symbols of each source with no stored file yet."""
    dirs = sources.select("source_name", "output_dir")
    valid = valid_universe(universe).join(F.broadcast(dirs), "source_name")
    valid = valid.withColumn("file_path", stored_path(F.col("output_dir"), F.col("symbol")))
    return (valid.join(store_files.select("file_path"), "file_path", "left_anti")
            .select("source_name", "symbol", "first_date"))


def stale_series(universe: DataFrame, as_of: dt.date, min_days: int = 30) -> DataFrame:
    """Valid symbols of a universe with ``last_date`` whose provider history
    ends ``min_days`` or more days before as_of."""
    return (valid_universe(universe)
            .select("source_name", "symbol", "last_date",
                    F.datediff(F.lit(as_of), F.col("last_date")).alias("days_since"))
            .where(F.col("days_since") >= min_days))
