"""Raw crypto exchange dumps: file-name parsing, volume choice and the
standard crypto bar layout.

Dumps arrive as a catalogue (``crypto_files``: path, size, header) and a line
table (``crypto_lines``: path, line, unix, date text, symbol, prices and the
values of the first two ``Volume ...`` columns).  File-level verdicts are
partial aggregates over lines joined back by path, so lines are never
shuffled just to decide whether their file is valid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import flexible_date
from ..functions.numbers import nan_to_null
from ..functions.text import file_name, parent_dir_name, strip_csv, title_case

DUMP_NAME = r"^historical_price_data_daily_([^_]+)_([A-Z0-9]+)\z"
BASE_OF_PAIR = r"^([A-Z0-9]+)(USD|EUR|GBP)T?\z"

STANDARD_COLUMNS = ("date", "open", "high", "low", "close", "volume", "symbol", "exchange",
                    "trading_pair", "data_source", "download_date")


def _name_fields() -> list[Column]:
    name = strip_csv(file_name(F.col("file_path")))
    valid = name.rlike(DUMP_NAME)
    pair = F.regexp_extract(name, DUMP_NAME, 2)
    base = F.when(pair.rlike(BASE_OF_PAIR), F.regexp_extract(pair, BASE_OF_PAIR, 1)).otherwise(pair)
    return [valid.alias("valid"),
            F.when(valid, F.regexp_extract(name, DUMP_NAME, 1)).alias("exchange"),
            F.when(valid, pair).alias("trading_pair"),
            F.when(valid, base).alias("symbol")]


def parse_crypto_files(crypto_files: DataFrame) -> DataFrame:
    """Exchange, trading pair and base symbol from each dump's file name."""
    return crypto_files.select("file_path", *_name_fields())


def _volume_columns(header: Column) -> Column:
    return F.filter(header, lambda h: F.lower(h).contains("volume"))


def _volume_fields() -> list[Column]:
    vols = _volume_columns(F.col("header"))
    usd = F.filter(vols, lambda h: h.contains("USD"))
    chosen = F.coalesce(F.get(usd, 0), F.get(vols, 0))
    pos = F.nullif(F.array_position(vols, chosen), F.lit(0)).cast("int")
    return [chosen.alias("chosen"), F.when(chosen.isNotNull(), pos).alias("position")]


def pick_volume(crypto_files: DataFrame) -> DataFrame:
    """Which ``Volume ...`` column becomes the standard volume: the first
    whose name contains 'USD' (a substring, so USDC and USDT count), else the
    first; ``position`` is its place among the volume columns."""
    return crypto_files.select("file_path", *_volume_fields())


def line_counts(crypto_lines: DataFrame) -> DataFrame:
    """Per dump file, its lines and how many of them have an invalid date."""
    return crypto_lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("date").isNotNull() & flexible_date(F.col("date")).isNull()).alias("bad_dates"))


def judge_files(crypto_files: DataFrame, counts: DataFrame) -> DataFrame:
    """Per dump file: parsed name, chosen volume position, line count and the
    first rejection reason (bad_name, empty, bad_date) or null, from its ``line_counts``."""
    names = crypto_files.select("file_path", *_name_fields(), *_volume_fields())
    out = names.join(counts, "file_path", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    reason = (F.when(~F.col("valid"), F.lit("bad_name"))
              .when(lines == 0, F.lit("empty"))
              .when(F.col("bad_dates") > 0, F.lit("bad_date")))
    return out.select("file_path", "exchange", "trading_pair", "symbol", "position",
                      lines.alias("lines"), reason.alias("reason"))


def crypto_file_verdicts(crypto_files: DataFrame, crypto_lines: DataFrame) -> DataFrame:
    """Each dump file judged by all its lines, see ``judge_files``."""
    return judge_files(crypto_files, line_counts(crypto_lines))


def standardize_lines(verdicts: DataFrame, crypto_lines: DataFrame, download_date: dt.date,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines of accepted dump files in the standard crypto layout, keeping
    ``file_path`` and ``line_no`` for lineage, and the line columns named in ``keep``."""
    ok = verdicts.where(F.col("reason").isNull()).select(
        "file_path", "exchange", "trading_pair", "symbol", "position")
    rows = crypto_lines.drop("symbol").join(ok, "file_path")
    volume = (F.when(F.col("position") == 1, F.col("volume_1"))
              .when(F.col("position") == 2, F.col("volume_2")))
    exchange = title_case(F.col("exchange"))
    return rows.select(
        "file_path", "line_no", *keep,
        flexible_date(F.col("date")).alias("date"), "open", "high", "low", "close",
        volume.cast("double").alias("volume"), "symbol", exchange.alias("exchange"), "trading_pair",
        F.concat(exchange, F.lit(" Exchange")).alias("data_source"),
        F.lit(download_date).alias("download_date"))


def standardize_crypto(crypto_files: DataFrame, crypto_lines: DataFrame, download_date: dt.date) -> DataFrame:
    return standardize_lines(crypto_file_verdicts(crypto_files, crypto_lines), crypto_lines, download_date)


def crypto_pair_overview(standard: DataFrame, as_of: dt.date) -> DataFrame:
    """Per exchange and pair: extent, bars, last close, staleness and daily coverage."""
    agg = (standard.groupBy("exchange", "trading_pair")
           .agg(F.min("symbol").alias("symbol"), F.min("date").alias("start_date"),
                F.max("date").alias("end_date"), F.count(F.lit(1)).alias("bars"),
                F.max_by("close", "date").alias("last_close")))
    days = F.datediff("end_date", "start_date") + F.lit(1)
    return agg.select(
        "exchange", "trading_pair", "symbol", "start_date", "end_date", "bars", "last_close",
        F.datediff(F.lit(as_of), F.col("end_date")).alias("days_since_update"),
        F.round(F.least(F.lit(1.0), F.col("bars") / days), 4).alias("coverage"))


def _amount_columns(crypto_files: DataFrame) -> DataFrame:
    """Per dump file, where among its volume columns the amounts in base and in
    quote coins stand, from 1; null where no column is named for that coin.

    A column ``Volume X`` counts base coins if the pair begins with ``X`` and
    quote coins if it ends so; of several, the longest name decides.
    """
    pair = parse_crypto_files(crypto_files.select("file_path")).select("file_path", "trading_pair")
    coins = F.transform(_volume_columns(F.col("header")), lambda h, i: F.struct(
        F.regexp_extract(h, r"^Volume (.+)$", 1).alias("coin"), (i + 1).alias("place")))

    def place(fits) -> Column:
        named = F.filter("coins", lambda c: (c["coin"] != "") & fits(F.col("trading_pair"), c["coin"]))
        longest = F.array_max(F.transform(named, lambda c: F.struct(F.length(c["coin"]), -c["place"])))
        return -longest["col2"]

    return crypto_files.select("file_path", coins.alias("coins")).join(pair, "file_path").select(
        "file_path", place(F.startswith).alias("base_place"), place(F.endswith).alias("quote_place"))


def crypto_composite(crypto_files: DataFrame, crypto_lines: DataFrame, download_date: dt.date) -> DataFrame:
    """One price per trading pair and day over all exchanges.

    ``price`` is the mean close weighted by the traded amount in base coins, or
    the plain mean where no amount is known.  ``spread`` tells how far the least
    and the greatest close lie apart.  Lines without a date or a close above 0
    are left out.  Partial aggregates by pair and day: no line is shuffled whole.
    """
    lines = standardize_lines(crypto_file_verdicts(crypto_files, crypto_lines), crypto_lines, download_date, keep=("volume_1", "volume_2"))
    rows = lines.where(F.col("date").isNotNull() & (nan_to_null(F.col("close")) > 0)).join(_amount_columns(crypto_files), "file_path")

    def volume(place: str) -> Column:
        return nan_to_null(F.when(F.col(place) == 1, F.col("volume_1")).when(F.col(place) == 2, F.col("volume_2")))

    amount = F.when(F.col("base_place").isNotNull(), volume("base_place")).otherwise(volume("quote_place") / F.col("close"))
    rows = rows.select("trading_pair", "date", "exchange", "close", F.when(amount > 0, amount).alias("amount"))
    days = rows.groupBy("trading_pair", "date").agg(
        F.count_distinct("exchange").alias("exchanges"),
        F.coalesce(F.sum(F.col("close") * F.col("amount")) / F.sum("amount"), F.avg("close")).alias("price"),
        F.sum("amount").alias("amount"), F.min("close").alias("low_close"), F.max("close").alias("high_close"))
    return days.withColumn("spread", F.col("high_close") / F.col("low_close") - 1)


def crypto_source(path: Column) -> Column:
    """Source of a dump file: the name of its directory."""
    return parent_dir_name(path)
