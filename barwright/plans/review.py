"""Review of stored stock price files: per-file audit figures, the score and
corpus-level summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import review as review_ops
from ..operators import storefiles as sf
from ..operators.selection import exact_median
from ..session import saved
from ..sources.tables import Tables
from .settings import DEFAULTS, RunSettings


def review_frame(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    t = Tables(spark, root)
    return sf.review_frame(t.store_files(), t.store_lines(), settings.as_of)


def legacy_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sf.read_legacy_prices(t.store_files(), t.store_lines())


def catalog_price_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored stock files with the source and symbol their path implies."""
    return sf.catalog_price_files(Tables(spark, root).store_files())


def gate_files(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every stored stock file and raw crypto dump before transforming."""
    t = Tables(spark, root)
    return sf.gate_files(t.store_files(), t.store_lines(), t.crypto_files(), t.crypto_lines())


def read_price_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed lines of stored files, mapped by header name."""
    t = Tables(spark, root)
    return sf.read_price_files(t.store_files(), t.store_lines())


def price_file_failures(spark: SparkSession, root: str) -> DataFrame:
    """Stored files the typed reader cannot use, with the reason
    (``no_lines`` or ``no_date_column``)."""
    t = Tables(spark, root)
    return sf.unreadable_price_files(t.store_files(), t.store_lines())


def read_legacy_prices(spark: SparkSession, root: str) -> DataFrame:
    """Dated, non-empty lines of every stored file, tolerant of the legacy layout."""
    return legacy_rows(spark, root)


def detect_asset_type(spark: SparkSession, root: str) -> DataFrame:
    """Stock or crypto label of every stored file and raw dump."""
    t = Tables(spark, root)
    return sf.detect_asset_type(t.store_files(), t.store_lines(), t.crypto_files())


def review_series(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """One audit record per stored file, failures included."""
    return sf.review_series(review_frame(spark, root, settings))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per stored file and expected price column."""
    r = review_frame(spark, root).where(F.col("readable"))
    entries = [F.when(F.col(f"has_{f}"), F.struct(F.lit(sf.EXACT_NAMES[f]).alias("column"),
                                                   F.col(f"nulls_{f}").alias("nulls")))
               for f in sf.FIELDS]
    rows = r.select("file_path", "rows", "null_cells", F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())))
    return rows.select("file_path", "column", F.col("nulls").cast("bigint").alias("nulls"),
                       (F.lit(100.0) * F.col("nulls") / F.col("rows")).alias("null_pct"),
                       F.col("null_cells").alias("file_nulls"))


def price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Close statistics of each stored file."""
    r = review_frame(spark, root).where(F.col("n_close") > 0)
    return r.select("file_path", F.col("n_close").cast("bigint").alias("n"), "min_close", "max_close",
                    "mean_close", "median_close", "std_close",
                    (F.col("max_close") - F.col("min_close")).alias("range_close"))


def volume_stats(spark: SparkSession, root: str) -> DataFrame:
    """Volume statistics and zero-volume days of each stored file."""
    r = review_frame(spark, root).where(F.col("has_volume") & (F.col("n_volume") > 0))
    return r.select("file_path", F.col("n_volume").cast("bigint").alias("n"), "min_volume", "max_volume",
                    "mean_volume", "median_volume", F.col("zero_volume_days").cast("bigint").alias("zero_volume_days"))


def ohlc_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Days breaking each of five price rules per stored file."""
    r = review_frame(spark, root).where(F.col("has_prices"))
    counts = {n: F.coalesce(F.col(n), F.lit(0)).cast("bigint") for n in sf.PRICE_RULES}
    broken = sum((v > 0).cast("int") for v in counts.values())
    return r.select("file_path", F.coalesce(F.col("checked"), F.lit(0)).cast("bigint").alias("checked"),
                    *[v.alias(k) for k, v in counts.items()], broken.cast("int").alias("rules_broken"))


def freshness(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Days since each stored file's last bar and whether it is recent."""
    r = review_frame(spark, root, settings).where(F.col("readable"))
    return r.select("file_path", "end_date", "days_since_update", "is_recent")


def review_score(spark: SparkSession, root: str) -> DataFrame:
    """The 0-100 review score of each readable stored file."""
    r = review_frame(spark, root).where(F.col("readable"))
    return r.select("file_path", "rows", "null_pct", "rules_broken", "score")


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of close-to-close changes of each stored file, in date order."""
    return sf.daily_returns(legacy_rows(spark, root))


def _ranked(df: DataFrame, order, n: int) -> DataFrame:
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(w).cast("int"))


def quality_leaders(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The best and the worst stored files by review score."""
    r = review_series(spark, root).select("file_path", "symbol", "score")
    best = _ranked(r, [F.col("score").desc(), F.col("file_path")], n).withColumn("side", F.lit("best"))
    worst = _ranked(r, [F.col("score").asc(), F.col("file_path")], n).withColumn("side", F.lit("worst"))
    return best.unionByName(worst).select("side", "rank", "file_path", "symbol", "score")


def needs_attention(spark: SparkSession, root: str, n: int = 5, below: float = 70.0) -> DataFrame:
    """The worst readable stored files among those scoring under ``below``."""
    r = review_series(spark, root).where(F.col("error").isNull() & (F.col("score") < below))
    return _ranked(r.select("file_path", "symbol", "score"), [F.col("score"), F.col("file_path")], n).select(
        "rank", "file_path", "symbol", "score")


def lookup_series(spark: SparkSession, root: str, ticker: str | None = None) -> DataFrame:
    """One symbol's review record, matched without regard to case.

    Without ``ticker`` the request is the lower-cased stem of the first
    stored file by path.
    """
    t = Tables(spark, root)
    r = review_series(spark, root)
    if ticker is None:
        first = t.store_files().agg(F.min("file_path").alias("p"))
        request = first.select(F.lower(sf.strip_csv(sf.file_name(F.col("p")))).alias("ticker"))
    else:
        request = spark.createDataFrame([(ticker,)], "ticker string")
    key = request.select(F.upper("ticker").alias("_k"))
    hits = r.withColumn("_k", F.upper("symbol")).join(F.broadcast(key), "_k", "left_semi")
    return hits.orderBy("file_path").limit(1).select("file_path", "symbol", "error", "rows", "end_date", "score")


def review_corpus_summary(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """One-row summary of the review over all stored files."""
    r = saved(review_frame(spark, root, settings).select(
        "readable", "score", "start_date", "end_date", "is_recent", "rows", "size_bytes", "rules_broken", "has_volume", "zero_volume_days"))
    median = exact_median(r.where("readable"), "score", 0.0, 100.0).first()["median"]
    ok = F.col("readable")

    def over_ok(c):
        return F.when(ok, c)

    return r.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(~ok).alias("errors"),
        F.avg(over_ok(F.col("score"))).alias("mean_score"),
        F.lit(median).cast("double").alias("median_score"),
        F.max(over_ok(F.col("score"))).alias("best_score"),
        F.min(over_ok(F.col("score"))).alias("worst_score"),
        F.count_if(ok & (F.col("score") >= 90)).alias("high_count"),
        F.count_if(ok & (F.col("score") < 70)).alias("low_count"),
        F.min(over_ok(F.col("start_date"))).alias("earliest_start"),
        F.max(over_ok(F.col("end_date"))).alias("latest_end"),
        F.count_if(ok & F.col("is_recent")).alias("recent_count"),
        F.coalesce(F.sum(over_ok(F.col("rows"))), F.lit(0)).cast("bigint").alias("total_rows"),
        (F.sum(over_ok(F.col("size_bytes"))) / F.lit(1048576.0)).alias("total_mb"),
        F.count_if(ok & (F.col("rules_broken") > 0)).alias("files_with_rule_breaks"),
        F.coalesce(F.sum(over_ok(F.when(F.col("has_volume"), F.col("zero_volume_days")).otherwise(F.lit(0)))),
                   F.lit(0)).cast("bigint").alias("total_zero_volume_days"),
    )


def export_review(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Review records flattened to one flat row per file."""
    return review_ops.flatten_review(review_series(spark, root, settings))


def column_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every header column seen across stored files and how many files have it."""
    return review_ops.column_audit(Tables(spark, root).store_files())


# -- the same results stated in DuckDB SQL; tests/ compares them with the queries --

def num_sql(c: str) -> str:
    return f"(CASE WHEN isnan(TRY_CAST({c} AS DOUBLE)) THEN NULL ELSE TRY_CAST({c} AS DOUBLE) END)"


def date_sql(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(substr({c}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(substr({c}, 1, 10) AS DATE) END)")


_FIELDS_SQL = {"open": "open", "high": "high", "low": "low", "close": "close",
               "adj_close": "adj close", "volume": "volume"}

_LOOSE_POS_SQL = """
SELECT file_path, header, size_bytes,
  list_position(list_transform(header, lambda h: lower(replace(h, '_', ' '))), 'date') AS p_date,
""" + ",\n".join(
    f"  list_position(list_transform(header, lambda h: lower(replace(h, '_', ' '))), '{n}') AS p_{f}"
    for f, n in _FIELDS_SQL.items()) + "\nFROM store_files"


def _typed_sql(date_pos: str) -> str:
    cols = ",\n".join(f"  {num_sql(f'l.cells[p.p_{f}]')} AS {f}" for f in _FIELDS_SQL)
    return f"""
SELECT l.file_path, l.line_no, {date_sql(f'l.cells[{date_pos}]')} AS date,
{cols}
FROM store_lines l JOIN ({_LOOSE_POS_SQL}) p USING (file_path)"""


READ_PRICE_FILES_SQL = f"""
SELECT * FROM ({_typed_sql("CASE WHEN p.header[1] = 'Price' THEN 1 ELSE p.p_date END")})
WHERE file_path IN (SELECT file_path FROM ({_LOOSE_POS_SQL}) WHERE header[1] = 'Price' OR p_date IS NOT NULL)
"""

READ_LEGACY_PRICES_SQL = f"""
SELECT * FROM ({_typed_sql("1")})
WHERE date IS NOT NULL
  AND coalesce(open, high, low, close, adj_close, volume) IS NOT NULL
"""

CATALOG_PRICE_FILES_SQL = """
WITH x AS (SELECT file_path, regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS directory, size_bytes, header
           FROM store_files)
SELECT file_path, directory,
  CASE directory WHEN 'etf_list_data' THEN 'etf_list' WHEN 'etf_data' THEN 'etf_list'
    WHEN 'stock_data' THEN 'iwb_holdings' WHEN 'iwb_holdings_250529_data' THEN 'iwb_holdings_250529'
    ELSE directory END AS source,
  regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\\.csv$', '') AS symbol,
  size_bytes, size_bytes = 0 OR len(header) = 0 AS is_empty
FROM x
"""

GATE_FILES_SQL = """
WITH s AS (
  SELECT f.file_path, 'stock' AS kind, coalesce(n.lines, 0) AS lines,
         list_filter(['Date', 'Open', 'High', 'Low', 'Close', 'Volume'], lambda c: NOT list_contains(f.header, c)) AS missing
  FROM store_files f LEFT JOIN (SELECT file_path, count(*) AS lines FROM store_lines GROUP BY ALL) n USING (file_path)),
c AS (
  SELECT f.file_path, 'crypto' AS kind, coalesce(n.lines, 0) AS lines, CAST([] AS VARCHAR[]) AS missing
  FROM crypto_files f LEFT JOIN (SELECT file_path, count(*) AS lines FROM crypto_lines GROUP BY ALL) n USING (file_path)),
a AS (SELECT * FROM s UNION ALL SELECT * FROM c),
r AS (SELECT *, CASE WHEN lines = 0 THEN 'empty' WHEN len(missing) > 0 THEN 'missing_columns' END AS reason FROM a)
SELECT file_path, kind, lines, reason IS NULL AS accepted, reason, missing FROM r
"""

_STATS_SQL = f"""
WITH g AS (
  SELECT file_path, count(*) AS rows, min(date) AS start_date, max(date) AS end_date,
    count(*) FILTER (open IS NULL) AS n_open, count(*) FILTER (high IS NULL) AS n_high,
    count(*) FILTER (low IS NULL) AS n_low, count(*) FILTER (close IS NULL) AS n_close,
    count(*) FILTER (adj_close IS NULL) AS n_adj, count(*) FILTER (volume IS NULL) AS n_vol,
    count(*) FILTER (open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL) AS checked,
    count(*) FILTER (open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND high < low) AS high_lt_low,
    count(*) FILTER (open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND high < open) AS high_lt_open,
    count(*) FILTER (open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND high < close) AS high_lt_close,
    count(*) FILTER (open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND low > open) AS low_gt_open,
    count(*) FILTER (open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND low > close) AS low_gt_close,
    count(*) FILTER (volume = 0) AS zero_volume_days
  FROM ({READ_LEGACY_PRICES_SQL}) GROUP BY file_path),
h AS (
  SELECT file_path, size_bytes, header, regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\\.csv$', '') AS symbol,
    p_open IS NOT NULL AS h_open, p_high IS NOT NULL AS h_high, p_low IS NOT NULL AS h_low,
    p_close IS NOT NULL AS h_close, p_adj_close IS NOT NULL AS h_adj, p_volume IS NOT NULL AS h_vol
  FROM ({_LOOSE_POS_SQL})),
j AS (
  SELECT h.*, g.* EXCLUDE (file_path),
    CAST(h_open AS INT) + CAST(h_high AS INT) + CAST(h_low AS INT) + CAST(h_close AS INT) + CAST(h_adj AS INT) + CAST(h_vol AS INT) AS present,
    (CASE WHEN h_open THEN n_open ELSE 0 END) + (CASE WHEN h_high THEN n_high ELSE 0 END)
      + (CASE WHEN h_low THEN n_low ELSE 0 END) + (CASE WHEN h_close THEN n_close ELSE 0 END)
      + (CASE WHEN h_adj THEN n_adj ELSE 0 END) + (CASE WHEN h_vol THEN n_vol ELSE 0 END) AS null_cells,
    CASE WHEN h_open AND h_high AND h_low AND h_close THEN
      coalesce(CAST(high_lt_low > 0 AS INT) + CAST(high_lt_open > 0 AS INT) + CAST(high_lt_close > 0 AS INT)
      + CAST(low_gt_open > 0 AS INT) + CAST(low_gt_close > 0 AS INT), 0) ELSE 0 END AS rules_broken
  FROM h LEFT JOIN g USING (file_path)),
k AS (
  SELECT *, CASE WHEN present > 0 THEN 100.0 * null_cells / (rows * present) ELSE 0.0 END AS null_pct FROM j)
SELECT *, least(100.0, greatest(0.0, 100 - 2 * null_pct - 5 * rules_broken - 0.5 * greatest(0, 100 - rows))) AS score
FROM k
"""

REVIEW_SERIES_SQL = f"""
SELECT file_path, symbol,
  CASE WHEN rows IS NULL THEN 'No valid data rows found' END AS error,
  rows, start_date, end_date,
  CASE WHEN rows IS NOT NULL THEN list_filter(['Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume'],
       lambda c: NOT list_contains(list_transform(header, lambda h: lower(replace(h, '_', ' '))), lower(c))) END AS missing_columns,
  CASE WHEN rows IS NOT NULL THEN list_filter(header[2:], lambda h: NOT list_contains(
       ['open', 'high', 'low', 'close', 'adj close', 'volume'], lower(replace(h, '_', ' ')))) END AS extra_columns,
  CASE WHEN rows IS NOT NULL THEN null_pct END AS null_pct,
  CASE WHEN rows IS NOT NULL THEN CAST(rules_broken AS INTEGER) END AS rules_broken,
  CASE WHEN rows IS NOT NULL THEN CASE WHEN h_vol THEN zero_volume_days ELSE 0 END END AS zero_volume_days,
  CAST(DATE '2026-12-31' - end_date AS INTEGER) AS days_since_update,
  DATE '2026-12-31' - end_date < 30 AS is_recent,
  CASE WHEN rows IS NULL THEN 0.0 ELSE score END AS score
FROM ({_STATS_SQL})
"""

REVIEW_SCORE_SQL = f"""
SELECT file_path, rows, null_pct, CAST(rules_broken AS INTEGER) AS rules_broken, score
FROM ({_STATS_SQL}) WHERE rows IS NOT NULL
"""

FRESHNESS_SQL = f"""
SELECT file_path, end_date, CAST(DATE '2026-12-31' - end_date AS INTEGER) AS days_since_update,
       DATE '2026-12-31' - end_date < 30 AS is_recent
FROM ({_STATS_SQL}) WHERE rows IS NOT NULL
"""

OHLC_CONSISTENCY_SQL = f"""
SELECT file_path, coalesce(checked, 0) AS checked, coalesce(high_lt_low, 0) AS high_lt_low,
  coalesce(high_lt_open, 0) AS high_lt_open, coalesce(high_lt_close, 0) AS high_lt_close,
  coalesce(low_gt_open, 0) AS low_gt_open, coalesce(low_gt_close, 0) AS low_gt_close,
  CAST(rules_broken AS INTEGER) AS rules_broken
FROM ({_STATS_SQL}) WHERE h_open AND h_high AND h_low AND h_close
"""

NULL_PROFILE_SQL = f"""
WITH s AS (SELECT * FROM ({_STATS_SQL}) WHERE rows IS NOT NULL),
u AS (
  SELECT file_path, 'Open' AS "column", n_open AS nulls, rows, null_cells FROM s WHERE h_open UNION ALL
  SELECT file_path, 'High', n_high, rows, null_cells FROM s WHERE h_high UNION ALL
  SELECT file_path, 'Low', n_low, rows, null_cells FROM s WHERE h_low UNION ALL
  SELECT file_path, 'Close', n_close, rows, null_cells FROM s WHERE h_close UNION ALL
  SELECT file_path, 'Adj Close', n_adj, rows, null_cells FROM s WHERE h_adj UNION ALL
  SELECT file_path, 'Volume', n_vol, rows, null_cells FROM s WHERE h_vol)
SELECT file_path, "column", nulls, 100.0 * nulls / rows AS null_pct, null_cells AS file_nulls FROM u
"""

PRICE_STATS_SQL = f"""
SELECT file_path, count(close) AS n, min(close) AS min_close, max(close) AS max_close, avg(close) AS mean_close,
       median(close) AS median_close, stddev_samp(close) AS std_close, max(close) - min(close) AS range_close
FROM ({READ_LEGACY_PRICES_SQL}) WHERE close IS NOT NULL GROUP BY file_path
"""

VOLUME_STATS_SQL = f"""
SELECT v.file_path, count(volume) AS n, min(volume) AS min_volume, max(volume) AS max_volume,
       avg(volume) AS mean_volume, median(volume) AS median_volume, count(*) FILTER (volume = 0) AS zero_volume_days
FROM ({READ_LEGACY_PRICES_SQL}) v JOIN ({_LOOSE_POS_SQL}) p USING (file_path)
WHERE volume IS NOT NULL AND p.p_volume IS NOT NULL GROUP BY v.file_path
"""

DAILY_RETURNS_SQL = f"""
WITH c AS (
  SELECT file_path, close, lag(close) OVER (PARTITION BY file_path ORDER BY date, line_no) AS prev
  FROM ({READ_LEGACY_PRICES_SQL}) WHERE close IS NOT NULL),
r AS (SELECT file_path, close / prev - 1 AS ret FROM c WHERE prev <> 0)
SELECT file_path, count(*) AS n_returns, avg(ret) AS mean_return, stddev_samp(ret) AS std_return,
       min(ret) AS min_return, max(ret) AS max_return
FROM r GROUP BY file_path
"""

QUALITY_LEADERS_SQL = f"""
WITH r AS ({REVIEW_SERIES_SQL})
SELECT * FROM (
  SELECT 'best' AS side, CAST(row_number() OVER (ORDER BY score DESC, file_path) AS INTEGER) AS rank, file_path, symbol, score FROM r
  UNION ALL
  SELECT 'worst', CAST(row_number() OVER (ORDER BY score, file_path) AS INTEGER), file_path, symbol, score FROM r)
WHERE rank <= 5
"""

NEEDS_ATTENTION_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY score, file_path) AS INTEGER) AS rank, file_path, symbol, score
  FROM ({REVIEW_SERIES_SQL}) WHERE error IS NULL AND score < 70)
WHERE rank <= 5
"""

LOOKUP_SERIES_SQL = f"""
WITH t AS (SELECT lower(regexp_replace(regexp_extract(min(file_path), '([^/]*)$', 1), '\\.csv$', '')) AS ticker
           FROM store_files)
SELECT file_path, symbol, error, rows, end_date, score
FROM ({REVIEW_SERIES_SQL}) r JOIN t ON upper(r.symbol) = upper(t.ticker)
ORDER BY file_path LIMIT 1
"""

REVIEW_CORPUS_SUMMARY_SQL = f"""
WITH s AS ({_STATS_SQL})
SELECT count(*) AS files, count(*) FILTER (rows IS NULL) AS errors,
  avg(score) FILTER (rows IS NOT NULL) AS mean_score, median(score) FILTER (rows IS NOT NULL) AS median_score,
  max(score) FILTER (rows IS NOT NULL) AS best_score, min(score) FILTER (rows IS NOT NULL) AS worst_score,
  count(*) FILTER (rows IS NOT NULL AND score >= 90) AS high_count,
  count(*) FILTER (rows IS NOT NULL AND score < 70) AS low_count,
  min(start_date) AS earliest_start, max(end_date) AS latest_end,
  count(*) FILTER (rows IS NOT NULL AND DATE '2026-12-31' - end_date < 30) AS recent_count,
  coalesce(sum(rows), 0) AS total_rows,
  sum(size_bytes) FILTER (rows IS NOT NULL) / 1048576.0 AS total_mb,
  count(*) FILTER (rows IS NOT NULL AND rules_broken > 0) AS files_with_rule_breaks,
  coalesce(sum(CASE WHEN h_vol THEN zero_volume_days ELSE 0 END) FILTER (rows IS NOT NULL), 0) AS total_zero_volume_days
FROM s
"""

EXPORT_REVIEW_SQL = f"""
SELECT file_path, symbol, error, rows, start_date, end_date,
  CAST(len(missing_columns) AS INTEGER) AS missing_count, CAST(len(extra_columns) AS INTEGER) AS extra_count,
  rules_broken AS issue_count, zero_volume_days, is_recent, score
FROM ({REVIEW_SERIES_SQL})
"""

COLUMN_AUDIT_SQL = """
WITH f AS (SELECT file_path, list_distinct(header[2:]) AS cols FROM store_files WHERE len(header) > 0),
n AS (SELECT count(*) AS n FROM f),
seen AS (SELECT c AS "column", count(*) AS files_with FROM (SELECT unnest(cols) AS c FROM f) GROUP BY c),
e AS (SELECT unnest(['Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume']) AS "column"),
a AS (SELECT "column" FROM seen UNION SELECT "column" FROM e)
SELECT a."column", coalesce(seen.files_with, 0) AS files_with, n.n - coalesce(seen.files_with, 0) AS files_missing,
       a."column" IN (SELECT "column" FROM e) AS expected
FROM a LEFT JOIN seen USING ("column"), n
"""

DETECT_ASSET_TYPE_SQL = """
WITH firsts AS (SELECT file_path, arg_min(cells, line_no) AS first FROM store_lines GROUP BY file_path),
s AS (
  SELECT f.file_path, f.header,
         CASE WHEN list_position(f.header, 'asset_type') IS NOT NULL
              THEN firsts.first[list_position(f.header, 'asset_type')] END AS explicit
  FROM store_files f LEFT JOIN firsts USING (file_path)),
a AS (SELECT * FROM s UNION ALL SELECT file_path, header, NULL FROM crypto_files)
SELECT file_path,
  CASE WHEN explicit IS NOT NULL AND explicit <> '' THEN explicit
       WHEN list_has_any(header, ['Exchange', 'Trading_Pair', 'exchange', 'trading_pair']) THEN 'crypto'
       WHEN list_has_any(header, ['Adj Close', 'adj_close', 'symbol', 'source', 'provider_version']) THEN 'stock'
       WHEN regexp_matches(lower(regexp_extract(file_path, '([^/]*)$', 1)), 'gemini|binance|bitstamp|bitfinex|coinbase') THEN 'crypto'
       ELSE 'stock' END AS asset_type
FROM a
"""

PRICE_FILE_FAILURES_SQL = """
WITH n AS (SELECT file_path, count(*) AS lines FROM store_lines GROUP BY ALL),
f AS (
  SELECT s.file_path,
    CASE WHEN coalesce(n.lines, 0) = 0 THEN 'no_lines'
         WHEN NOT (s.header[1] = 'Price' OR list_contains(list_transform(s.header, lambda h: lower(replace(h, '_', ' '))), 'date'))
           THEN 'no_date_column' END AS reason
  FROM store_files s LEFT JOIN n USING (file_path))
SELECT file_path, reason FROM f WHERE reason IS NOT NULL
"""
