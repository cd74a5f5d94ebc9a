"""File-level listing operators: source configuration, listing files and
the merge of a listing directory.

``sources`` and ``listing_files`` are configuration tables of a few rows that
do not grow with the data, so they are broadcast explicitly when joined to the
``listings`` rows; everything else is left to the planner.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import file_name, file_stem, parent_dir, strip_ws

# Candidate ticker column names, in the order they are tried.
TICKER_COLUMNS = ("ticker", "symbol", "Ticker", "Symbol", "TICKER", "SYMBOL")

# Source priority when merging the listing directory; unlisted sources rank after.
SOURCE_PRIORITY = ("NYSE", "NASDAQ", "AMEX", "LSE", "TSX", "ETF_list", "IWB_holdings")
# Source name of a listing file stem, where it differs from the stem.
SOURCE_ALIASES = {"IWB_holdings_250529": "IWB_holdings"}
# (symbol column, description column) per file name; others use the default.
LISTING_COLUMNS = {
    "IWB_holdings_250529.csv": ("Ticker", "Name"),
    "etf_list.csv": ("Symbol", "ETF Name"),
}
DEFAULT_LISTING_COLUMNS = ("Symbol", "Description")
MERGED_OUTPUT_NAME = "unified_symbols.csv"
LISTING_DIRECTORY = "data/symbol_lists"

# Header names whose cells the listings table keeps in their own columns.
NAMED_CELLS = {"Exchange": "exchange", "Sector": "sector", "GICS Sector": "sector",
               "Market Cap": "market_cap"}


def listing_cell(header: Column, name: Column) -> Column:
    """The cell of a listing row under header ``name``; null when the file has
    no such column or its cells are not kept."""
    by_name = F.lit(None).cast("string")
    for header_name, column in NAMED_CELLS.items():
        by_name = F.when(name == header_name, F.col(column)).otherwise(by_name)
    value = (F.when(F.get(header, 0) == name, F.col("symbol_text"))
             .when(F.get(header, 1) == name, F.col("name_text"))
             .otherwise(by_name))
    return F.when(F.array_contains(header, name), value)


def first_ticker_column(header: Column) -> Column:
    return F.coalesce(*[F.when(F.array_contains(header, n), F.lit(n)) for n in TICKER_COLUMNS])


def discover_sources(listing_files: DataFrame) -> DataFrame:
    """Listing files (``.csv``) with a recognisable ticker column, with the
    source name they define and where its downloads go."""
    stem = file_stem(F.col("file_path"))
    source = F.replace(F.lower(stem), F.lit(" "), F.lit("_"))
    return (listing_files
            .where(F.col("file_path").endswith(".csv"))
            .select("file_path", source.alias("source_name"),
                    first_ticker_column(F.col("header")).alias("ticker_column"))
            .where(F.col("ticker_column").isNotNull())
            .select("file_path", "source_name", "ticker_column",
                    F.concat(F.lit("output/"), F.col("source_name"), F.lit("_data")).alias("output_dir")))


def configured_sources(sources: DataFrame, listing_files: DataFrame) -> DataFrame:
    """Every source with the header of its listing file (null when the file is
    not catalogued) and whether it is ready: file present and ticker column
    equal to the file's first header name."""
    files = listing_files.select("file_path", "header")
    joined = sources.join(F.broadcast(files), "file_path", "left")
    ready = F.coalesce(F.get(F.col("header"), 0) == F.col("ticker_column"), F.lit(False))
    return joined.withColumn("ready", ready)


def select_processing_sources(sources: DataFrame, listing_files: DataFrame,
                              mode: str = "all", names: Sequence[str] = ()) -> DataFrame:
    """Which sources a run processes: enabled ones in mode ``all``, the named
    ones (enabled or not) in mode ``specific``."""
    if mode == "all":
        processed = F.col("enabled")
    elif mode == "specific":
        processed = F.col("source_name").isin(list(names)) if names else F.lit(False)
    else:
        raise ValueError(f"unknown processing mode {mode!r}")
    cfg = configured_sources(sources, listing_files)
    processed = F.coalesce(processed, F.lit(False))
    return cfg.select("source_name", processed.alias("processed"),
                      (processed & F.col("ready")).alias("ready"))


def _passes_filter(header: Column) -> Column:
    """True when a listing row passes its source's optional value filter."""
    no_filter = (F.col("filter_column").isNull()
                 | F.col("filter_values").isNull()
                 | (F.size(F.col("filter_values")) == 0)
                 | ~F.array_contains(header, F.col("filter_column")))
    cell = listing_cell(header, F.col("filter_column"))
    return no_filter | F.coalesce(F.array_contains(F.col("filter_values"), cell), F.lit(False))


def filter_listing(sources: DataFrame, listing_files: DataFrame, listings: DataFrame,
                   only_ready: bool = False) -> DataFrame:
    """Listing rows of each source that pass its value filter.

    Sources whose file is not catalogued give nothing.  With ``only_ready``
    only enabled sources whose ticker column heads the file count (the
    download path); otherwise every catalogued source does.
    """
    cfg = configured_sources(sources, listing_files).where(F.col("header").isNotNull())
    if only_ready:
        cfg = cfg.where(F.col("enabled") & F.col("ready"))
    cfg = cfg.select("source_name", "file_path", "header", "filter_column", "filter_values")
    rows = listings.join(F.broadcast(cfg), "file_path")
    return rows.where(_passes_filter(F.col("header"))).drop("header", "filter_column", "filter_values")


def read_symbol_lists(sources: DataFrame, listing_files: DataFrame, listings: DataFrame) -> DataFrame:
    """Raw symbols of the enabled, ready sources after the value filter."""
    rows = filter_listing(sources, listing_files, listings, only_ready=True)
    return rows.select("source_name", "listing_id", "line_no",
                       F.col("symbol_text").alias("raw_symbol"))


def _rank(source: Column, priority: Sequence[str]) -> Column:
    rank = F.lit(len(priority))
    for i, name in reversed(list(enumerate(priority))):
        rank = F.when(source == name, F.lit(i)).otherwise(rank)
    return rank


def read_listings(listing_files: DataFrame, listings: DataFrame,
                  directory: str = LISTING_DIRECTORY,
                  columns: Mapping[str, tuple[str, str]] | None = None,
                  aliases: Mapping[str, str] | None = None,
                  skip: str = MERGED_OUTPUT_NAME) -> DataFrame:
    """Rows of the listing files directly in ``directory`` (``.csv`` and
    ``.txt``, not the merge job's own output) as symbol, description,
    exchange and source; values unchanged."""
    columns = LISTING_COLUMNS if columns is None else columns
    aliases = SOURCE_ALIASES if aliases is None else aliases
    name = file_name(F.col("file_path"))
    stem = file_stem(F.col("file_path"))
    source = stem
    for raw, alias in aliases.items():
        source = F.when(stem == raw, F.lit(alias)).otherwise(source)
    sym_col = F.lit(DEFAULT_LISTING_COLUMNS[0])
    desc_col = F.lit(DEFAULT_LISTING_COLUMNS[1])
    for fname, (s_col, d_col) in columns.items():
        sym_col = F.when(name == fname, F.lit(s_col)).otherwise(sym_col)
        desc_col = F.when(name == fname, F.lit(d_col)).otherwise(desc_col)
    files = (listing_files
             .where((parent_dir(F.col("file_path")) == directory)
                    & (F.col("file_path").endswith(".csv") | F.col("file_path").endswith(".txt"))
                    & (name != skip))
             .select("file_path", "header", source.alias("source"),
                     sym_col.alias("_sym_col"), desc_col.alias("_desc_col")))
    rows = listings.join(F.broadcast(files), "file_path")
    header = F.col("header")
    return rows.select(
        "listing_id", "source", "line_no", "file_path",
        listing_cell(header, F.col("_sym_col")).alias("symbol"),
        listing_cell(header, F.col("_desc_col")).alias("description"),
        F.when(F.array_contains(header, "Exchange"), F.col("exchange")).alias("exchange"),
    )


def ranked_rows(listing_rows: DataFrame, priority: Sequence[str] = SOURCE_PRIORITY) -> DataFrame:
    """Listing rows that have a symbol, with the ``rank`` of their source."""
    return (listing_rows
            .withColumn("symbol", strip_ws(F.col("symbol")))
            .where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
            .withColumn("rank", _rank(F.col("source"), priority)))


def _sources_in_order(priority_struct: Column) -> Column:
    ordered = F.array_sort(F.collect_set(priority_struct))
    return ordered


def merge_listings(listing_rows: DataFrame, priority: Sequence[str] = SOURCE_PRIORITY) -> DataFrame:
    """One row per symbol (case-sensitive, trimmed): description and exchange
    each the first non-null value by source priority, source name, line;
    ``sources`` every listing source in priority order."""
    rows = ranked_rows(listing_rows, priority)
    order = F.struct("rank", "source", "line_no", "file_path")

    def first_non_null(c: str) -> Column:
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)

    srcs = _sources_in_order(F.struct("rank", "source"))
    return (rows.groupBy("symbol")
            .agg(first_non_null("description"), first_non_null("exchange"),
                 F.array_join(F.transform(srcs, lambda s: s["source"]), ", ").alias("sources")))


def last_merged(listings: DataFrame, merged_path: str = f"{LISTING_DIRECTORY}/{MERGED_OUTPUT_NAME}") -> DataFrame:
    """The listing that the last merge wrote, a row per symbol: each column's first non-null value by line."""
    rows = listings.where(F.col("file_path") == merged_path).select(
        strip_ws(F.col("symbol_text")).alias("symbol"), F.col("name_text").alias("description"), "exchange", F.struct("line_no", "listing_id").alias("_at"))
    return rows.where(F.col("symbol") != "").groupBy("symbol").agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("_at"))).alias(c) for c in ("description", "exchange")])


def listing_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Symbols that a new merged listing adds, removes or describes differently, with the values of either side."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("symbol", F.col("description").alias(f"{name}_description"), F.col("exchange").alias(f"{name}_exchange"),
                           F.lit(True).alias(f"_{name}"))

    both = side(before, "old").join(side(after, "new"), "symbol", "full")
    same = F.col("old_description").eqNullSafe(F.col("new_description")) & F.col("old_exchange").eqNullSafe(F.col("new_exchange"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(~same, "changed")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "symbol", "change", "old_description", "old_exchange", "new_description", "new_exchange")


def symbol_provenance(listing_rows: DataFrame, priority: Sequence[str] = SOURCE_PRIORITY) -> DataFrame:
    """The distinct sources listing each symbol, in priority order."""
    rows = ranked_rows(listing_rows, priority)
    srcs = _sources_in_order(F.struct("rank", "source"))
    return (rows.groupBy("symbol")
            .agg(srcs.alias("_s"))
            .select("symbol",
                    F.array_join(F.transform("_s", lambda s: s["source"]), ", ").alias("sources"),
                    F.size("_s").alias("source_count")))


def profile_listing(listing_files: DataFrame, listings: DataFrame, sample_size: int = 10) -> DataFrame:
    """Per listing file: rows, header width, ticker column, row counts by
    exchange and the first ``sample_size`` distinct symbols by first line."""
    counts = listings.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
    by_exchange = (listings.where(F.col("exchange").isNotNull())
                   .groupBy("file_path", "exchange").agg(F.count(F.lit(1)).alias("n"))
                   .groupBy("file_path")
                   .agg(F.map_from_entries(F.collect_list(F.struct("exchange", "n"))).alias("by_exchange")))
    firsts = (listings.where(F.col("symbol_text").isNotNull())
              .groupBy("file_path", "symbol_text").agg(F.min("line_no").alias("first_line")))
    w = Window.partitionBy("file_path").orderBy("first_line", "symbol_text")
    sample = (firsts.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") <= sample_size)
              .groupBy("file_path")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("_rn", "symbol_text"))),
                               lambda s: s["symbol_text"]).alias("sample")))
    empty_map = F.create_map().cast("map<string,bigint>")
    return (listing_files.select("file_path", "header")
            .join(counts, "file_path", "left")
            .join(by_exchange, "file_path", "left")
            .join(sample, "file_path", "left")
            .select("file_path",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.size("header").alias("columns"),
                    first_ticker_column(F.col("header")).alias("ticker_column"),
                    F.coalesce("by_exchange", empty_map).alias("by_exchange"),
                    F.coalesce("sample", F.array().cast("array<string>")).alias("sample")))
