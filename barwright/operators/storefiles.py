"""Stored per-symbol price files.

Files arrive as a catalogue (``store_files``: path, size, header) and a line
table (``store_lines``: path, line number, raw text cells in header order).
Headers differ between files, so each file's column positions are computed
once on the catalogue side and joined to its lines; cells are then picked by
position, never by a fixed order.  The catalogue is one row per file; the
planner broadcasts it when small and otherwise shuffles both sides by path,
after which every per-file aggregate reuses that partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import iso_date_prefix
from ..functions.headers import (EXPECTED_PRICE_COLUMNS, REQUIRED_STOCK_COLUMNS, cell,
                                 loose, loose_position, position)
from ..functions.numbers import parse_number
from ..functions.text import file_name, parent_dir_name, strip_csv

# Source of a stored file's directory, where it differs from the directory name.
DIRECTORY_ALIASES = {
    "etf_list_data": "etf_list",
    "etf_data": "etf_list",
    "stock_data": "iwb_holdings",
    "iwb_holdings_250529_data": "iwb_holdings_250529",
}

FIELDS = ("open", "high", "low", "close", "adj_close", "volume")
# Header spelling of each field, as the enrichment step requires it (exact case).
EXACT_NAMES = {"date": "Date", "open": "Open", "high": "High", "low": "Low",
               "close": "Close", "adj_close": "Adj Close", "volume": "Volume"}
PRICE_RULES = {
    "high_lt_low": ("high", "<", "low"),
    "high_lt_open": ("high", "<", "open"),
    "high_lt_close": ("high", "<", "close"),
    "low_gt_open": ("low", ">", "open"),
    "low_gt_close": ("low", ">", "close"),
}


def source_of_directory(directory: Column, aliases: Mapping[str, str] | None = None) -> Column:
    aliases = DIRECTORY_ALIASES if aliases is None else aliases
    out = directory
    for raw, alias in aliases.items():
        out = F.when(directory == raw, F.lit(alias)).otherwise(out)
    return out


def catalog_price_files(store_files: DataFrame) -> DataFrame:
    """Each stored file with the source and symbol its path implies."""
    directory = parent_dir_name(F.col("file_path"))
    return store_files.select(
        "file_path", directory.alias("directory"), source_of_directory(directory).alias("source"),
        strip_csv(file_name(F.col("file_path"))).alias("symbol"), "size_bytes",
        ((F.col("size_bytes") == 0) | (F.size("header") == 0)).alias("is_empty"))


def line_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))


def _missing_required(header: Column) -> Column:
    return F.filter(F.array(*[F.lit(n) for n in REQUIRED_STOCK_COLUMNS]),
                    lambda n: ~F.array_contains(header, n))


def gate_files(store_files: DataFrame, store_lines: DataFrame,
               crypto_files: DataFrame, crypto_lines: DataFrame) -> DataFrame:
    """Reject empty files and stock files lacking a required column."""
    def one(files, lines, kind):
        rows = files.select("file_path", "header").join(line_counts(lines), "file_path", "left")
        n = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
        missing = _missing_required(F.col("header")) if kind == "stock" else F.array().cast("array<string>")
        reason = F.when(n == 0, F.lit("empty"))
        if kind == "stock":
            reason = reason.when(F.size(missing) > 0, F.lit("missing_columns"))
        return rows.select("file_path", F.lit(kind).alias("kind"), n.alias("lines"),
                           reason.isNull().alias("accepted"), reason.alias("reason"),
                           missing.alias("missing"))
    return one(store_files, store_lines, "stock").unionByName(one(crypto_files, crypto_lines, "crypto"))


# -- typed rows -----------------------------------------------------------------

def _loose_positions(header: Column) -> dict[str, Column]:
    return {f: loose_position(header, f.replace("_", " ")) for f in FIELDS}


def _typed(files: DataFrame, lines: DataFrame, date_pos: Column, positions: dict[str, Column]) -> DataFrame:
    """Lines joined to their file's column positions and parsed."""
    pos_cols = [date_pos.alias("_p_date")] + [p.alias(f"_p_{f}") for f, p in positions.items()]
    per_file = files.select("file_path", *pos_cols)
    rows = lines.join(per_file, "file_path")
    cells = F.col("cells")
    return rows.select(
        "file_path", "line_no",
        iso_date_prefix(cell(cells, F.col("_p_date"))).alias("date"),
        *[parse_number(cell(cells, F.col(f"_p_{f}"))).alias(f) for f in FIELDS],
    )


def read_price_files(store_files: DataFrame, store_lines: DataFrame) -> DataFrame:
    """Every line of each file with a date column, typed by header name
    (case-insensitive, '_' as space; a leading 'Price' header is the date)."""
    header = F.col("header")
    date_pos = F.when(F.get(header, 0) == "Price", F.lit(1)).otherwise(loose_position(header, "date"))
    files = store_files.where(date_pos.isNotNull())
    return _typed(files, store_lines, date_pos, _loose_positions(header))


def unreadable_price_files(store_files: DataFrame, store_lines: DataFrame) -> DataFrame:
    """Files read_price_files cannot use, with the reason: no lines or no date column."""
    header = F.col("header")
    has_date = (F.get(header, 0) == "Price") | loose_position(header, "date").isNotNull()
    rows = store_files.join(line_counts(store_lines), "file_path", "left")
    reason = (F.when(F.coalesce(F.col("lines"), F.lit(0)) == 0, F.lit("no_lines"))
              .when(~F.coalesce(has_date, F.lit(False)), F.lit("no_date_column")))
    return rows.select("file_path", reason.alias("reason")).where(F.col("reason").isNotNull())


def read_legacy_prices(store_files: DataFrame, store_lines: DataFrame) -> DataFrame:
    """Dated lines of every file, the first column being the date whatever its
    name; label lines of the legacy layout and impossible dates drop out, as
    do lines without any value."""
    typed = _typed(store_files, store_lines, F.lit(1), _loose_positions(F.col("header")))
    has_value = F.coalesce(*[F.col(f) for f in FIELDS]).isNotNull()
    return typed.where(F.col("date").isNotNull() & has_value)


# -- per-file review figures ----------------------------------------------------

def header_facts(store_files: DataFrame) -> DataFrame:
    """Per file: which expected columns its header has (loosely), the missing
    and extra names, and the file's symbol."""
    header = F.col("header")
    lh = F.transform(header, loose)
    expected = F.array(*[F.lit(n) for n in EXPECTED_PRICE_COLUMNS])
    present = {f: F.array_contains(lh, F.lit(EXACT_NAMES[f].lower())) for f in FIELDS}
    missing = F.filter(expected, lambda n: ~F.array_contains(lh, F.lower(n)))
    lower_expected = F.array(*[F.lit(n.lower()) for n in EXPECTED_PRICE_COLUMNS])
    extra = F.filter(F.slice(header, F.lit(2), F.size(header)),
                     lambda h: ~F.array_contains(lower_expected, loose(h)))
    return store_files.select(
        "file_path", "size_bytes",
        strip_csv(file_name(F.col("file_path"))).alias("symbol"),
        *[v.alias(f"has_{f}") for f, v in present.items()],
        F.when(F.size(header) > 0, missing).otherwise(expected).alias("missing_columns"),
        F.when(F.size(header) > 1, extra).otherwise(F.array().cast("array<string>")).alias("extra_columns"),
    )


def _rule(a: str, op: str, b: str) -> Column:
    return F.col(a) < F.col(b) if op == "<" else F.col(a) > F.col(b)


def file_stats(legacy: DataFrame) -> DataFrame:
    """One partial/final aggregate per file over its legacy-read rows."""
    all_four = F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("close").isNotNull()
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        *[F.count_if(F.col(f).isNull()).alias(f"nulls_{f}") for f in FIELDS],
        F.count_if(all_four).alias("checked"),
        *[F.count_if(all_four & _rule(*r)).alias(name) for name, r in PRICE_RULES.items()],
        F.count_if(F.col("volume") == 0).alias("zero_volume_days"),
        F.count("close").alias("n_close"), F.min("close").alias("min_close"), F.max("close").alias("max_close"),
        F.avg("close").alias("mean_close"), F.median("close").alias("median_close"),
        F.stddev_samp("close").alias("std_close"),
        F.count("volume").alias("n_volume"), F.min("volume").alias("min_volume"),
        F.max("volume").alias("max_volume"), F.avg("volume").alias("mean_volume"),
        F.median("volume").alias("median_volume"),
    ]
    return legacy.groupBy("file_path").agg(*aggs)


def rules_broken(stats_prefix: str = "") -> Column:
    return sum((F.col(f"{stats_prefix}{n}") > 0).cast("int") for n in PRICE_RULES)


def review_score_expr(null_pct: Column, broken: Column, rows: Column) -> Column:
    raw = (F.lit(100.0) - F.lit(2.0) * null_pct - F.lit(5.0) * broken
           - F.lit(0.5) * F.greatest(F.lit(0), F.lit(100) - rows))
    return F.least(F.lit(100.0), F.greatest(F.lit(0.0), raw))


def review_frame(store_files: DataFrame, store_lines: DataFrame, as_of) -> DataFrame:
    """Everything the review reports need, one row per stored file.

    Joins the per-file header facts with the per-file aggregates of the
    legacy-read rows; files with no usable row keep null figures.
    """
    facts = header_facts(store_files)
    stats = file_stats(read_legacy_prices(store_files, store_lines))
    df = facts.join(stats, "file_path", "left")
    present_n = sum(F.col(f"has_{f}").cast("int") for f in FIELDS)
    null_cells = sum(F.when(F.col(f"has_{f}"), F.col(f"nulls_{f}")).otherwise(F.lit(0)) for f in FIELDS)
    null_pct = F.when(present_n > 0, F.lit(100.0) * null_cells / (F.col("rows") * present_n)).otherwise(F.lit(0.0))
    has_prices = F.col("has_open") & F.col("has_high") & F.col("has_low") & F.col("has_close")
    broken = F.when(has_prices, rules_broken()).otherwise(F.lit(0))
    ok = F.coalesce(F.col("rows"), F.lit(0)) > 0
    days = F.datediff(F.lit(as_of), F.col("end_date"))
    return df.withColumns({
        "rows": F.coalesce(F.col("rows"), F.lit(0)).cast("bigint"),
        "readable": ok,
        "present_n": present_n,
        "null_cells": null_cells.cast("bigint"),
        "null_pct": F.when(ok, null_pct),
        "has_prices": has_prices,
        "rules_broken": F.when(ok, broken).cast("int"),
        "days_since_update": days,
        "is_recent": days < 30,
    }).withColumn("score", F.when(ok, review_score_expr(F.col("null_pct"), F.col("rules_broken"), F.col("rows")))
                  .otherwise(F.lit(0.0)))


NO_ROWS_ERROR = "No valid data rows found"


def review_series(review: DataFrame) -> DataFrame:
    """One review record per stored file; files without a usable row carry
    only path, symbol, error and a zero score."""
    ok = F.col("readable")

    def keep(c: str, name: str | None = None) -> Column:
        return F.when(ok, F.col(c)).alias(name or c)

    return review.select(
        "file_path", "symbol",
        F.when(~ok, F.lit(NO_ROWS_ERROR)).alias("error"),
        keep("rows"), keep("start_date"), keep("end_date"),
        keep("missing_columns"), keep("extra_columns"), keep("null_pct"),
        keep("rules_broken"),
        F.when(ok, F.when(F.col("has_volume"), F.col("zero_volume_days")).otherwise(F.lit(0))).cast("bigint").alias("zero_volume_days"),
        keep("days_since_update"), keep("is_recent"),
        F.col("score").cast("double").alias("score"),
    )


def detect_asset_type(store_files: DataFrame, store_lines: DataFrame, crypto_files: DataFrame,
                      forced: str | None = None) -> DataFrame:
    """Label stored and raw price files stock or crypto; an explicit
    asset_type value on the file's first line wins over the header rules, and
    a ``forced`` type over both."""
    if forced is not None:
        paths = store_files.select("file_path").unionByName(crypto_files.select("file_path"))
        return paths.withColumn("asset_type", F.lit(forced))
    pos = position(F.col("header"), "asset_type")
    stock = store_files.select("file_path", "header", pos.alias("_pos"))
    labelled = stock.where(F.col("_pos").isNotNull()).select("file_path")
    first = (store_lines.join(labelled, "file_path", "left_semi").groupBy("file_path")
             .agg(F.min_by(F.col("cells"), F.col("line_no")).alias("_first")))
    stock = stock.join(first, "file_path", "left").select(
        "file_path", "header", cell(F.col("_first"), F.col("_pos")).alias("_explicit"))
    crypto = crypto_files.select("file_path", "header", F.lit(None).cast("string").alias("_explicit"))
    files = stock.unionByName(crypto)

    def any_of(names):
        return F.arrays_overlap(F.col("header"), F.array(*[F.lit(n) for n in names]))

    lname = F.lower(file_name(F.col("file_path")))
    by_name = F.lit(False)
    for ex in ("gemini", "binance", "bitstamp", "bitfinex", "coinbase"):
        by_name = by_name | lname.contains(ex)
    rule = (F.when(any_of(["Exchange", "Trading_Pair", "exchange", "trading_pair"]), F.lit("crypto"))
            .when(any_of(["Adj Close", "adj_close", "symbol", "source", "provider_version"]), F.lit("stock"))
            .when(by_name, F.lit("crypto")).otherwise(F.lit("stock")))
    explicit = F.when(F.col("_explicit").isNotNull() & (F.col("_explicit") != ""), F.col("_explicit"))
    return files.select("file_path", F.coalesce(explicit, rule).alias("asset_type"))


def daily_returns(legacy: DataFrame, order: str = "date") -> DataFrame:
    """Per file, statistics of the change between consecutive non-null closes
    ordered by date, then line (``order="file"``: in line order, which runs
    backwards in time for newest-first files).  A window per file (bounded by
    one symbol's history) gives the previous close; a zero previous close
    gives no return."""
    closes = legacy.where(F.col("close").isNotNull()).select("file_path", "line_no", "date", "close")
    if order not in ("date", "file"):
        raise ValueError(f"unknown order {order!r}")
    keys = ("date", "line_no") if order == "date" else ("line_no",)
    w = Window.partitionBy("file_path").orderBy(*keys)
    prev = F.lag("close").over(w)
    rets = closes.select("file_path", F.when(prev != 0, F.col("close") / prev - F.lit(1.0)).alias("ret"))
    return (rets.where(F.col("ret").isNotNull()).groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("n_returns"), F.avg("ret").alias("mean_return"),
                 F.stddev_samp("ret").alias("std_return"), F.min("ret").alias("min_return"),
                 F.max("ret").alias("max_return")))
