"""The store of bars loaded by earlier runs: bringing it up to date, comparing
what several sources hold, and one reference row per symbol."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import nan_to_null
from ..functions.symbols import clean_symbol, is_well_formed
from ..functions.text import strip_ws
from .bars import OHLCV_FIELDS, VALUE_FIELDS, clean_bars, coverage_expr, dedupe_bars, with_date
from .listings import ranked_rows, read_symbol_lists
from .symbols import cleaned_nonempty
from .universe import symbol_availability

SERIES = ["data_source", "symbol"]
PRICES = ("open", "high", "low", "close")


def fresh_bars(stored: DataFrame, quotes: DataFrame) -> DataFrame:
    """Cleaned provider bars after the last stored date of each series, with
    ``refused``: whether any new bar of the series lacks its volume.

    Gaps are filled from later bars only, so bars up to the earliest last date
    stored for a symbol are left out before anything is shuffled or cleaned.
    """
    last = stored.groupBy(*SERIES).agg(F.max("date").alias("_last"))
    since = last.groupBy("symbol").agg(F.min("_last").alias("_since"))
    newer = with_date(quotes).join(since, "symbol").where(F.col("date") > F.col("_since"))
    rows = clean_bars(newer.select(*quotes.columns)).join(last, "symbol").where(F.col("date") > F.col("_last"))
    refused = rows.groupBy(*SERIES).agg(F.count_if(F.col("volume").isNull()).alias("_nulls"))
    return rows.join(refused, SERIES).select(*SERIES, "date", *VALUE_FIELDS, (F.col("_nulls") > 0).alias("refused"))


def refresh_store(stored: DataFrame, fresh: DataFrame, download_date: dt.date) -> DataFrame:
    """Stored rows unchanged, plus the fresh bars of series that aren't refused,
    each with the size and coverage of its series after the refresh."""
    new = fresh.where(~F.col("refused")).select(*SERIES, "date", *VALUE_FIELDS, F.lit(download_date).alias("download_date"),
                                                F.lit(True).alias("is_new"))
    rows = stored.select(*SERIES, "date", *VALUE_FIELDS, "download_date", F.lit(False).alias("is_new")).unionByName(new)
    figures = rows.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("record_count"),
                                        F.datediff(F.max("date"), F.min("date")).alias("_span"))
    return rows.join(figures, SERIES).select(
        *SERIES, "date", *VALUE_FIELDS, "download_date", "is_new", "record_count",
        coverage_expr(F.col("record_count"), F.col("_span")).alias("data_quality_score"))


def repair_store(stored: DataFrame, quotes: DataFrame, download_date: dt.date) -> DataFrame:
    """The whole store reconciled with the provider's bars, with ``status`` per row.

    Between the first and last stored date of a series, days that the store
    lost are ``added`` (if the provider has their volume), and provider values
    take the place of stored ones (``corrected`` where that changes one by more
    than a millionth or fills a null).  Stored prices that the provider lacks
    are moved to its price basis: the median ratio of the closes both have.
    NaN counts as null.  Repairing a repaired store changes nothing.

    Both tables meet in one shuffle by series, which the calendar bounds.
    """
    def numbers(side: str) -> list[Column]:
        return [(F.col(c) if c == "volume" else nan_to_null(F.col(c))).alias(f"{side}_{c}") for c in VALUE_FIELDS]

    extent = stored.groupBy(*SERIES).agg(F.min("date").alias("_from"), F.max("date").alias("_to"))
    bars = dedupe_bars(quotes).select("symbol", "date", *numbers("new")).dropna(how="all", subset=[f"new_{c}" for c in OHLCV_FIELDS])
    bars = bars.join(extent, "symbol").where(F.col("date").between(F.col("_from"), F.col("_to"))).drop("_from", "_to")
    both = stored.select(*SERIES, "date", *numbers("old"), F.col("download_date").alias("old_download_date")) \
        .unionByName(bars, allowMissingColumns=True).repartition(*SERIES)
    sides = [c for c in both.columns if c not in (*SERIES, "date")]
    days = both.groupBy(*SERIES, "date").agg(*[F.max(c).alias(c) for c in sides])

    ratio = F.when((F.col("new_close") > 0) & (F.col("old_close") > 0), F.col("new_close") / F.col("old_close"))
    middle = F.coalesce(F.median(ratio).over(Window.partitionBy(*SERIES)), F.lit(1.0))
    days = days.withColumn("_basis", middle).withColumn("_basis", F.when(F.abs(F.col("_basis") - 1) <= 0.001, 1.0).otherwise(F.col("_basis")))
    was_stored = F.col("old_download_date").isNotNull()
    values = {c: F.coalesce(f"new_{c}", F.col(f"old_{c}") * F.col("_basis") if c in PRICES else F.col(f"old_{c}")) for c in VALUE_FIELDS}
    changes = [F.coalesce(F.abs(v - F.col(f"old_{c}")) > 1e-6, F.col(f"old_{c}").isNull() & v.isNotNull()) for c, v in values.items()]
    status = F.when(~was_stored, "added").when(reduce(Column.__or__, changes), "corrected").otherwise("kept")
    return days.where(was_stored | F.col("new_volume").isNotNull()).withColumn("status", status).select(
        *SERIES, "date", *[v.alias(c) for c, v in values.items()],
        F.when(F.col("status") == "kept", F.col("old_download_date")).otherwise(F.lit(download_date)).alias("download_date"), "status")


def source_overlap(sources: DataFrame, listing_files: DataFrame, listings: DataFrame, stored: DataFrame,
                   tolerance: float = 1e-6) -> DataFrame:
    """Per pair of sources, the symbols that both list and whether the
    histories stored under each agree.

    Sources are configured, a few rows, so a symbol takes part in few pairs.
    Each pair's two histories meet in one aggregate by date.
    """
    raw = read_symbol_lists(sources, listing_files, listings).withColumnRenamed("raw_symbol", "symbol_text")
    listed = cleaned_nonempty(raw, "source_name").where(is_well_formed(F.col("symbol"))).distinct()
    by_symbol = listed.groupBy("symbol").agg(F.array_sort(F.collect_set("source_name")).alias("_names"))

    def pairs(rows: DataFrame, *keep: str) -> DataFrame:
        first = rows.select(*keep, "_names", F.posexplode("_names").alias("_at", "source_a"))
        return first.select(*keep, "source_a", F.explode(F.slice("_names", F.col("_at") + 2, F.size("_names"))).alias("source_b"))

    every = pairs(listed.select("source_name").distinct().agg(F.array_sort(F.collect_set("source_name")).alias("_names")))
    shared = pairs(by_symbol, "symbol")

    pair = ["symbol", "source_a", "source_b"]
    extent = stored.groupBy(*SERIES).agg(F.min("date").alias("_from"), F.max("date").alias("_to"))
    a = extent.select("symbol", F.col("data_source").alias("source_a"), F.col("_from").alias("_from_a"), F.col("_to").alias("_to_a"))
    b = extent.select("symbol", F.col("data_source").alias("source_b"), F.col("_from").alias("_from_b"), F.col("_to").alias("_to_b"))
    both = shared.join(a, ["symbol", "source_a"]).join(b, ["symbol", "source_b"]).select(
        *pair, F.greatest("_from_a", "_from_b").alias("_from"), F.least("_to_a", "_to_b").alias("_to"))

    sides = both.select("*", F.explode(F.array("source_a", "source_b")).alias("data_source"))
    is_a = F.col("data_source") == F.col("source_a")
    closes = stored.select(*SERIES, "date", nan_to_null(F.col("close")).alias("close"))
    dates = (sides.join(closes, SERIES).where(F.col("date").between(F.col("_from"), F.col("_to")))
             .groupBy(*pair, "date").agg(F.count_distinct("data_source").alias("_sides"),
                                         F.max(F.when(is_a, F.col("close"))).alias("_a"),
                                         F.max(F.when(~is_a, F.col("close"))).alias("_b")))
    compared = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    unequal = compared & (F.abs(F.col("_a") - F.col("_b")) > tolerance * F.greatest(F.abs("_a"), F.abs("_b")))
    symbols = dates.groupBy(*pair).agg(F.count_if(compared).alias("_compared"), F.count_if(unequal).alias("_unequal"),
                                       F.count_if(F.col("_sides") == 1).alias("_one_sided"))
    out = (shared.join(both.select(*pair, F.lit(1).alias("_both")), pair, "left").join(symbols, pair, "left")
           .groupBy("source_a", "source_b")
           .agg(F.count(F.lit(1)).alias("shared"), F.count("_both").alias("both_stored"),
                F.count_if((F.col("_compared") > 0) & (F.col("_unequal") == 0)).alias("agreeing"),
                F.count_if(F.col("_unequal") > 0).alias("differing"), F.sum("_compared").alias("compared_dates"),
                F.sum("_unequal").alias("unequal_dates"), F.sum("_one_sided").alias("one_sided_dates")))
    counts = ("shared", "both_stored", "agreeing", "differing", "compared_dates", "unequal_dates", "one_sided_dates")
    return every.join(out, ["source_a", "source_b"], "left").select(
        "source_a", "source_b", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def _newest(value: Column) -> Column:
    """The latest non-null value by ``fetched_at``; of several, the greatest."""
    return F.max(F.when(value.isNotNull(), F.struct(F.col("fetched_at"), value.alias("value"))))["value"]


def security_master(listing_rows: DataFrame, profiles: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row per well-formed symbol that a listing, the profiles or the
    provider's bars know.  Each table is reduced to a row per symbol first."""
    def text(c: str) -> Column:
        return F.nullif(strip_ws(F.col(c)), F.lit(""))

    order = F.struct("rank", "source", "line_no", "file_path")
    listed = (ranked_rows(listing_rows).withColumns({"symbol": clean_symbol(F.col("symbol")), "description": text("description")})
              .groupBy("symbol").agg(F.min_by("description", F.when(F.col("description").isNotNull(), order)).alias("_described"),
                                     F.lit(True).alias("listed")))
    profiled = profiles.groupBy("symbol").agg(
        F.coalesce(_newest(text("long_name")), _newest(text("short_name"))).alias("_name"),
        *[_newest(F.col(c)).alias(c) for c in ("exchange", "currency", "market_cap")], F.lit(True).alias("profiled"))
    quoted = symbol_availability(quotes).withColumn("quoted", F.lit(True))
    rows = listed.join(profiled, "symbol", "full").join(quoted, "symbol", "full").where(is_well_formed(F.col("symbol")))
    return rows.select("symbol", F.coalesce("_name", "_described").alias("name"), "exchange", "currency", "market_cap",
                       *[F.coalesce(c, F.lit(False)).alias(c) for c in ("listed", "profiled", "quoted")],
                       "first_date", "last_date")
