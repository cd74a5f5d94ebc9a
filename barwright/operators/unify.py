"""One table for stock and crypto bars, and series-level upserts into it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import iso_date_prefix
from ..functions.headers import cell, loose_position
from ..functions.numbers import parse_number
from ..functions.text import file_stem
from ..schemas import CANONICAL_COLUMNS, CANONICAL_TYPES
from .storefiles import catalog_price_files

UNIFIED_COLUMNS = ("file_path", "line_no", *CANONICAL_COLUMNS)
# A series of the unified table; null equals null when matching.
SERIES_KEY = ("asset_type", "data_source", "symbol", "exchange", "trading_pair")
STOCK_ONLY = ("adj_close", "source", "transform_date", "data_start_date", "data_end_date",
              "record_count", "data_quality_score", "provider_version")


# Cells that stand for a missing value, and the label lines below a header that begins with "Price".
NO_VALUE = ("", "NULL", "nan", "NaN")
LABEL_LINES = ("Ticker", "Date")


def _typed(name: str, value: Column | None = None) -> Column:
    value = F.lit(None) if value is None else value
    return value.cast(CANONICAL_TYPES.get(name, "string")).alias(name)


def unify_stock(enriched: DataFrame) -> DataFrame:
    """Enriched stock rows in the unified layout."""
    given = {c: F.col(c) for c in enriched.columns}
    given.update(asset_type=F.lit("stock"), data_source=F.col("source"),
                 exchange=None, trading_pair=None)
    return enriched.select("file_path", "line_no",
                           *[_typed(c, given.get(c)) for c in CANONICAL_COLUMNS])


def unify_crypto(standard: DataFrame) -> DataFrame:
    """Standard crypto rows in the unified layout; stock-only fields are null."""
    given = {c: F.col(c) for c in standard.columns if c not in STOCK_ONLY}
    given["asset_type"] = F.lit("crypto")
    return standard.select("file_path", "line_no",
                           *[_typed(c, given.get(c)) for c in CANONICAL_COLUMNS])


def unify_assets(enriched: DataFrame, standard: DataFrame) -> DataFrame:
    return unify_stock(enriched).unionByName(unify_crypto(standard))


def parse_stored_lines(store_files: DataFrame, store_lines: DataFrame, asset_types: DataFrame) -> DataFrame:
    """Every data line of stored files of any layout in the unified layout,
    with ``bad_date``: whether its date cell holds text that is no date.

    Columns are found by name, ignoring case and with '_' as a space.
    ``asset_types`` holds ``file_path, asset_type``; fields that a type does
    not have are null.
    """
    header = F.col("header")
    labelled = F.coalesce(F.get(header, 0) == "Price", F.lit(False))
    places = {c: loose_position(header, c) for c in CANONICAL_COLUMNS}
    places["date"] = F.when(labelled, F.lit(1)).otherwise(places["date"])
    known = catalog_price_files(store_files).select("file_path", F.col("source").alias("_folder"))
    files = (store_files.select("file_path", labelled.alias("_labelled"), F.struct(*[p.alias(c) for c, p in places.items()]).alias("_at"))
             .join(known, "file_path").join(asset_types.withColumnRenamed("asset_type", "_type"), "file_path"))
    label = F.col("_labelled") & F.coalesce(F.get("cells", 0).isin(*LABEL_LINES), F.lit(False))
    rows = store_lines.join(files, "file_path").where(~label)

    def value(name: str) -> Column:
        text = cell(F.col("cells"), F.col("_at")[name])
        text = F.when(~text.isin(*NO_VALUE), text)
        kind = CANONICAL_TYPES[name]
        if kind == "date":
            return iso_date_prefix(text)
        if kind == "string":
            return text
        number = parse_number(text)
        return number if kind == "double" else F.when(number == F.floor(number), number.cast(kind))

    is_crypto = F.col("_type") == "crypto"
    given = {c: value(c) for c in CANONICAL_COLUMNS}
    given["symbol"] = F.coalesce(given["symbol"], file_stem(F.col("file_path")))
    given["data_source"] = F.coalesce(given["data_source"], given["source"], F.col("_folder"))
    given["asset_type"] = F.col("_type")
    given.update({c: F.when(~is_crypto, given[c]) for c in STOCK_ONLY})
    given.update({c: F.when(is_crypto, given[c]) for c in ("exchange", "trading_pair")})
    date_text = cell(F.col("cells"), F.col("_at")["date"])
    bad_date = F.coalesce(~date_text.isin(*NO_VALUE) & iso_date_prefix(date_text).isNull(), F.lit(False))
    return rows.select("file_path", "line_no", *[_typed(c, given[c]) for c in CANONICAL_COLUMNS], bad_date.alias("bad_date"))


def stored_file_verdicts(store_files: DataFrame, parsed: DataFrame, asset_types: DataFrame) -> DataFrame:
    """Per stored file its type and why its lines can't be used: no_lines, bad_date or null."""
    lines = parsed.groupBy("file_path").agg(F.count_if("bad_date").alias("_bad"))
    reason = F.when(F.col("_bad").isNull(), F.lit("no_lines")).when(F.col("_bad") > 0, F.lit("bad_date"))
    return (store_files.select("file_path").join(asset_types, "file_path").join(lines, "file_path", "left")
            .select("file_path", "asset_type", reason.alias("reason")))


def unify_price_files(parsed: DataFrame, standard: DataFrame) -> DataFrame:
    """Lines of stored files without a bad date, and standard crypto lines, each
    with its ``position`` in its file when sorted newest first.

    A file is one symbol's history, so its lines are judged and numbered in one
    window, without reading them twice.
    """
    file = Window.partitionBy("file_path")
    rows = parsed.unionByName(unify_crypto(standard).withColumn("bad_date", F.lit(False)))
    position = F.row_number().over(file.orderBy(F.col("date").desc_nulls_last(), "line_no"))
    return (rows.withColumns({"_bad": F.max("bad_date").over(file), "position": position.cast("bigint")})
            .where(~F.col("_bad")).select("file_path", "line_no", "position", *CANONICAL_COLUMNS))


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert_series(existing: DataFrame, batch: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Existing rows of series the batch does not touch, plus every batch row.

    Series are matched null-safely on ``keys``; applying the same batch twice
    gives the same result.
    """
    touched = batch.select(*keys).distinct()
    kept = existing.join(touched, _null_safe(existing, touched, keys), "left_anti")
    return kept.unionByName(batch.select(*existing.columns))
