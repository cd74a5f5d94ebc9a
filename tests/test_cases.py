"""Small hand-made cases for the rules each operator follows.

All input rows below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from barwright.functions.symbols import clean_symbol, is_well_formed, reject_reason
from barwright.functions.text import title_case
from barwright.operators import bars, crypto, listings, storefiles
from barwright.operators.bars import coverage_expr

D = dt.date


def test_symbol_cleaning_and_validity(spark):
    cases = [("AAPL", "AAPL", True), ("BRK.A", "BRK.A", True), ("BRK-A", "BRK-A", True), ("SPY", "SPY", True),
             ("123", "123", False), ("", "", False), ("TOOLONG", "TOOLONG", False), ("@#$", "@#$", False),
             ("A B", "AB", True), (" ticker: aapl ", "AAPL", True), ("BAC^K", "BAC^K", True),
             ("VOD.L", "VOD.L", True), ("NA", "NA", True), ("ABCDE.F", "ABCDE.F", False),
             ("BTC-USD", "BTC-USD", False), ("^GSPC", "^GSPC", False), ("7203.T", "7203.T", False),
             ("　symbol:\tmsft ", "MSFT", True)]
    df = spark.createDataFrame([(c[0],) for c in cases], "raw string")
    got = df.select("raw", clean_symbol(F.col("raw")).alias("s")).select(
        "raw", "s", is_well_formed(F.col("s")).alias("ok"), reject_reason(F.col("s")).alias("why")).collect()
    by_raw = {r.raw: r for r in got}
    for raw, cleaned, ok in cases:
        assert by_raw[raw].s == cleaned, raw
        assert by_raw[raw].ok == ok, raw
        assert (by_raw[raw].why is None) == ok, raw
    assert by_raw["123"].why == "all_digits"
    assert by_raw[""].why == "empty"
    assert by_raw["^GSPC"].why == "bad_first_char"
    assert by_raw["TOOLONG"].why == "bad_shape"


def test_clean_is_idempotent(spark):
    df = spark.createDataFrame([(" ticker: a b ",), ("symbol:x",), ("brk.b",)], "raw string")
    once = df.select(clean_symbol(F.col("raw")).alias("a"))
    twice = once.select("a", clean_symbol(F.col("a")).alias("b")).collect()
    assert all(r.a == r.b for r in twice)


def _quotes(spark, rows):
    schema = ("symbol string, bar_time timestamp_ntz, open double, high double, low double, close double, "
              "adj_close double, volume bigint, seq bigint, fetched_at timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def _day(i):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=i)


def test_fill_gaps_takes_newer_values_for_three_rows(spark):
    closes = [10.0, None, None, None, None, 20.0]  # oldest first
    rows = [("X", _day(i), 1.0, 1.0, 1.0, c, 1.0, 5, i, _day(i)) for i, c in enumerate(closes)]
    deduped = bars.dedupe_bars(_quotes(spark, rows)).select("symbol", "date", *bars.VALUE_FIELDS)
    got = [r.close for r in bars.fill_gaps(deduped).orderBy("date").collect()]
    assert got == [10.0, None, 20.0, 20.0, 20.0, 20.0]
    past = [r.close for r in bars.fill_gaps(deduped, direction="past").orderBy("date").collect()]
    assert past == [10.0, 10.0, 10.0, 10.0, None, 20.0]


def test_dedupe_keeps_earliest_delivery_and_nan_is_missing_for_fill(spark):
    rows = [("X", _day(0), 1.0, 2.0, 0.5, 1.5, 1.4, 10, 7, _day(9)),
            ("X", _day(0), 1.0, 2.0, 0.5, 9.9, 1.4, 10, 3, _day(8)),
            ("X", _day(0), 1.0, 2.0, 0.5, 9.9, 1.4, 10, 3, _day(8)),
            ("X", _day(1), 1.0, 2.0, 0.5, float("nan"), 1.4, 10, 4, _day(8))]
    d = {r.date: r for r in bars.dedupe_bars(_quotes(spark, rows)).collect()}
    assert d[D(2024, 1, 1)].close == 9.9 and d[D(2024, 1, 1)].dropped == 2
    filled = bars.fill_gaps(bars.dedupe_bars(_quotes(spark, rows)).drop("seq", "dropped"))
    got = {r.date: r.close for r in filled.collect()}
    assert got[D(2024, 1, 2)] is None  # no newer bar to take a value from


def test_gate_series_row_threshold(spark):
    nine = [("A", _day(i), 1.0, 1.0, 1.0, 1.0, 1.0, 1, i, _day(i)) for i in range(9)]
    ten = [("B", _day(i), 1.0, 1.0, 1.0, 1.0, 1.0, None, 100 + i, _day(i)) for i in range(10)]
    got = {r.symbol: r for r in bars.gate_series(_quotes(spark, nine + ten)).collect()}
    assert got["A"].reason == "too_few_rows"
    assert got["B"].reason == "all_null_column" and got["B"].null_columns == ["volume"]


def test_coverage_example(spark):
    df = spark.createDataFrame([(10, 19)], "rows bigint, span int")
    assert df.select(coverage_expr(F.col("rows"), F.col("span"))).first()[0] == 0.7143


def test_restatement_needs_a_changed_value(spark):
    rows = [("X", _day(0), 1.0, 1.0, 1.0, 5.0, 4.0, 1, 1, _day(1)),
            ("X", _day(0), 1.0, 1.0, 1.0, 5.0, 4.5, 1, 2, _day(50)),
            ("Y", _day(0), 1.0, 1.0, 1.0, 5.0, 4.0, 1, 3, _day(1)),
            ("Y", _day(0), 1.0, 1.0, 1.0, 5.0, 4.0, 1, 4, _day(2))]
    got = bars.restatement_audit(_quotes(spark, rows)).collect()
    assert [(r.symbol, r.first_adj_close, r.last_adj_close, r.close_change) for r in got] == [("X", 4.0, 4.5, 0.0)]
    late = bars.late_corrections(_quotes(spark, rows)).collect()
    assert [(r.symbol, r.lag_days) for r in late] == [("X", 49)]


def test_title_case_follows_python(spark):
    words = ["gemini", "gate.io", "okx2x", "BINANCE", "crypto-com"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(title_case(F.col("w"))).collect()]
    assert got == [w.title() for w in words]


def test_crypto_file_names(spark):
    names = {"gemini_BTCUSD.csv": ("gemini", "BTCUSD", "BTC"), "binance_ATOMUSDT.csv": ("binance", "ATOMUSDT", "ATOM"),
             "coinmarketcap_FLRUSD.csv": ("coinmarketcap", "FLRUSD", "FLR"),
             "bitstamp_ETHEUR.csv": ("bitstamp", "ETHEUR", "ETH"), "gemini_ETHBTC.csv": ("gemini", "ETHBTC", "ETHBTC"),
             "gemini_XUSDC.csv": ("gemini", "XUSDC", "XUSDC"), "gemini_btcusd.csv": None, "gemini_BTCUSD_2.csv": None}
    df = spark.createDataFrame([(f"d/historical_price_data_daily_{n}", [], 1, dt.datetime(2025, 1, 1)) for n in names],
                               "file_path string, header array<string>, size_bytes bigint, modified_at timestamp_ntz")
    got = {r.file_path.split("daily_")[1]: r for r in crypto.parse_crypto_files(df).collect()}
    for name, want in names.items():
        r = got[name]
        assert r.valid == (want is not None)
        if want:
            assert (r.exchange, r.trading_pair, r.symbol) == want


def test_pick_volume_prefers_first_usd_substring(spark):
    headers = [["unix", "Volume BTC", "Volume USDC", "Volume USD"], ["Volume BTC", "Volume EUR"], ["unix", "close"],
               ["Volume USD", "Volume BTC"]]
    df = spark.createDataFrame([(f"f{i}", h) for i, h in enumerate(headers)], "file_path string, header array<string>")
    got = {r.file_path: (r.chosen, r.position) for r in crypto.pick_volume(df).collect()}
    assert got == {"f0": ("Volume USDC", 2), "f1": ("Volume BTC", 1), "f2": (None, None), "f3": ("Volume USD", 1)}


def test_merge_takes_first_non_null_by_priority(spark):
    rows = spark.createDataFrame(
        [(1, "NASDAQ", 1, "d/NASDAQ.txt", "X", "X Corp", None), (2, "NYSE", 5, "d/NYSE.txt", " X ", None, "NYSE"),
         (3, "etf_list", 1, "d/etf_list.csv", "X", "Other", None), (4, "ETF_list", 2, "d/ETF_list.csv", "y", None, None)],
        "listing_id bigint, source string, line_no bigint, file_path string, symbol string, description string, "
        "exchange string")
    got = {r.symbol: r for r in listings.merge_listings(rows).collect()}
    assert got["X"].description == "X Corp" and got["X"].exchange == "NYSE"
    assert got["X"].sources == "NYSE, NASDAQ, etf_list"
    assert got["y"].sources == "ETF_list"


def _store(spark, files, lines):
    f = spark.createDataFrame(files, "file_path string, size_bytes bigint, header array<string>")
    f = f.withColumn("modified_at", F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz"))
    ln = spark.createDataFrame(lines, "file_path string, line_no bigint, cells array<string>")
    return f, ln


def test_review_score_example(spark):
    header = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]
    lines = []
    for i in range(50):
        o, h, lo, c = "10", "12", "9", "11"
        if i == 0:
            h = "8"          # high below open, close and low: three rule types
        lines.append(("s/A.csv", i + 1, [f"2020-01-{(i % 28) + 1:02d}", o, h, lo, c, "" if i < 3 else "11", "5"]))
    files, ln = _store(spark, [("s/A.csv", 100, header)], lines)
    r = storefiles.review_frame(files, ln, D(2026, 12, 31)).first()
    assert r.rows == 50 and r.rules_broken == 3
    assert abs(r.null_pct - 1.0) < 1e-12
    assert r.score == 100 - 2 * 1.0 - 5 * 3 - 25


def test_legacy_layout_and_freshness(spark):
    header = ["Price", "Open", "High", "Low", "Close", "Adj Close", "Volume"]
    lines = [("s/L.csv", 1, ["Ticker", "L", "L", "L", "L", "L", "L"]), ("s/L.csv", 2, ["Date", "", "", "", "", "", ""]),
             ("s/L.csv", 3, ["2026-12-02", "1", "2", "0.5", "1.5", "1.5", "0"]),
             ("s/L.csv", 4, ["2019-13-45", "1", "2", "0.5", "1.5", "1.5", "7"]),
             ("s/M.csv", 1, ["2026-12-01 00:00:00-05:00", "NaN", "NULL", "nan", "x", "", ""])]
    files, ln = _store(spark, [("s/L.csv", 10, header), ("s/M.csv", 10, header)], lines)
    legacy = storefiles.read_legacy_prices(files, ln).collect()
    assert [(r.file_path, r.line_no) for r in legacy] == [("s/L.csv", 3)]
    r = {x.file_path: x for x in storefiles.review_frame(files, ln, D(2026, 12, 31)).collect()}
    assert r["s/L.csv"].days_since_update == 29 and r["s/L.csv"].is_recent
    assert not r["s/M.csv"].readable and r["s/M.csv"].score == 0.0
    r2 = storefiles.review_frame(files, ln, D(2027, 1, 1)).where("file_path = 's/L.csv'").first()
    assert r2.days_since_update == 30 and not r2.is_recent


def test_completeness_example(spark):
    from barwright.operators.enrich import completeness_score
    header = ["Date", "Open", "High", "Low", "Close", "Volume"]
    lines = [("s/C.csv", i + 1, ["2020-01-01", "1", "" if i < 3 else "1", "1", "1", "1"]) for i in range(10)]
    files, ln = _store(spark, [("s/C.csv", 10, header)], lines)
    r = completeness_score(files, ln).first()
    assert (r.lines, r.score, r.tier) == (10, 94.0, "medium")


def test_daily_returns_in_date_order(spark):
    header = ["Date", "Open", "High", "Low", "Close", "Volume"]
    # written newest first, as stored files are
    lines = [("s/R.csv", 1, ["2020-01-03", "1", "1", "1", "99", "1"]), ("s/R.csv", 2, ["2020-01-02", "1", "1", "1", "110", "1"]),
             ("s/R.csv", 3, ["2020-01-01", "1", "1", "1", "100", "1"])]
    files, ln = _store(spark, [("s/R.csv", 10, header)], lines)
    r = storefiles.daily_returns(storefiles.read_legacy_prices(files, ln)).first()
    assert r.n_returns == 2 and abs(r.max_return - 0.1) < 1e-12 and abs(r.min_return + 0.1) < 1e-12
    f = storefiles.daily_returns(storefiles.read_legacy_prices(files, ln), order="file").first()
    assert abs(f.min_return - (100 / 110 - 1)) < 1e-12 and abs(f.max_return - (110 / 99 - 1)) < 1e-12


def test_trading_gaps_count_missing_weekdays(spark):
    days = [dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 9), dt.datetime(2024, 1, 10), dt.datetime(2024, 1, 17)]
    rows = [("X", d, 1.0, 1.0, 1.0, 1.0, 1.0, 1, i, d) for i, d in enumerate(days)]
    r = bars.trading_gaps(bars.clean_bars(_quotes(spark, rows))).first()
    # Fri 5th -> Tue 9th misses Monday; Wed 10th -> Wed 17th misses Thu-Tue (4 weekdays)
    assert (r.bars, r.missing_weekdays, r.gaps, r.longest_gap) == (4, 5, 2, 4)


def test_split_candidates_need_a_whole_factor(spark):
    closes = [100.0, 101.0, 50.4, 50.0, 20.0, 20.5]
    rows = [("X", _day(i), 1.0, 1.0, 1.0, c, c, 1, i, _day(i)) for i, c in enumerate(closes)]
    got = [(r.date, r.factor) for r in bars.split_candidates(bars.dedupe_bars(_quotes(spark, rows))).collect()]
    # 101 -> 50.4 is a 2-for-1 split; 50 -> 20 (factor 2.5) is not a whole factor
    assert got == [(D(2024, 1, 3), 2)]


def test_source_selection_modes(spark):
    sources = spark.createDataFrame(
        [("a", "l/a.csv", "Symbol", True), ("b", "l/b.csv", "Ticker", False), ("c", "l/missing.csv", "Symbol", True)],
        "source_name string, file_path string, ticker_column string, enabled boolean")
    files = spark.createDataFrame([("l/a.csv", ["Symbol", "Name"]), ("l/b.csv", ["Code", "Ticker"])],
                                  "file_path string, header array<string>")
    got = {r.source_name: (r.processed, r.ready) for r in listings.select_processing_sources(sources, files).collect()}
    assert got == {"a": (True, True), "b": (False, False), "c": (True, False)}
    named = listings.select_processing_sources(sources, files, mode="specific", names=["b", "zzz"]).collect()
    assert {r.source_name: (r.processed, r.ready) for r in named} == {"a": (False, False), "b": (True, False),
                                                                      "c": (False, False)}


def test_listing_filter_is_exact_and_optional(spark):
    sources = spark.createDataFrame(
        [("f", "l/x.csv", "Ticker", True, "Market Cap", ["Large Cap"]), ("n", "l/x.csv", "Ticker", True, None, None),
         ("e", "l/x.csv", "Ticker", True, "Sector", [])],
        "source_name string, file_path string, ticker_column string, enabled boolean, filter_column string, "
        "filter_values array<string>")
    files = spark.createDataFrame([("l/x.csv", ["Ticker", "Company", "Market Cap"])], "file_path string, header array<string>")
    rows = spark.createDataFrame(
        [(1, "l/x.csv", 1, "AAA", "A", None, None, "Large Cap"), (2, "l/x.csv", 2, "BBB", "B", None, None, "large cap"),
         (3, "l/x.csv", 3, "CCC", "C", None, None, None)],
        "listing_id bigint, file_path string, line_no bigint, symbol_text string, name_text string, exchange string, "
        "sector string, market_cap string")
    got = sorted((r.source_name, r.listing_id) for r in listings.filter_listing(sources, files, rows).collect())
    assert got == [("e", 1), ("e", 2), ("e", 3), ("f", 1), ("n", 1), ("n", 2), ("n", 3)]


def test_activity_needs_info_and_a_recent_bar(spark):
    from barwright.operators import universe
    listings_df = spark.createDataFrame(
        [(1, "l/a.csv", 1, "AAA"), (2, "l/a.csv", 2, "BBB"), (3, "l/a.csv", 3, "CCC"), (4, "l/a.csv", 4, "1X")],
        "listing_id bigint, file_path string, line_no bigint, symbol_text string")
    profiles = spark.createDataFrame(
        [("AAA", "A Inc", None), ("BBB", None, None), ("CCC", None, "USD")],
        "symbol string, short_name string, currency string").select(
        "symbol", "short_name", F.lit(None).cast("string").alias("long_name"),
        F.lit(None).cast("bigint").alias("market_cap"), F.lit(None).cast("double").alias("regular_market_price"),
        "currency", F.lit(None).cast("string").alias("exchange"))
    days = [_day(i) for i in range(10)]
    rows = [("AAA", days[9], 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1, days[9]),
            ("BBB", days[8], 1.0, 1.0, 1.0, 1.0, 1.0, 1, 2, days[8]),
            ("CCC", days[2], 1.0, 1.0, 1.0, 1.0, 1.0, 1, 3, days[2])]
    rows += [("ZZZ", d, 1.0, 1.0, 1.0, 1.0, 1.0, 1, 10 + i, d) for i, d in enumerate(days)]
    got = {r.symbol: (r.has_info, r.has_recent_bar, r.active) for r in
           universe.check_active(listings_df, profiles, _quotes(spark, rows), D(2024, 1, 10)).collect()}
    assert got == {"AAA": (True, True, True), "BBB": (False, True, False), "CCC": (True, False, False)}


def test_pending_plus_stored_is_the_valid_universe(spark, sf001):
    from barwright.plans import universe as plans
    from barwright.sources.tables import Tables
    t = Tables(spark, sf001)
    valid = plans.universe(t).where("status = 'valid'").select("source_name", "symbol")
    pending = plans.pending_symbols(spark, sf001).select("source_name", "symbol")
    stored_paths = t.store_files().select("file_path")
    dirs = t.sources().select("source_name", "output_dir")
    stored = (valid.join(dirs, "source_name")
              .withColumn("file_path", F.concat("output_dir", F.lit("/"), "symbol", F.lit(".csv")))
              .join(stored_paths, "file_path", "left_semi").select("source_name", "symbol"))
    assert pending.join(stored, ["source_name", "symbol"]).count() == 0
    assert pending.unionByName(stored).exceptAll(valid).count() == 0
    assert valid.exceptAll(pending.unionByName(stored)).count() == 0


def test_numbers_and_dates_are_read_strictly(spark):
    from barwright.functions.dates import flexible_date
    from barwright.functions.numbers import parse_number
    cells = ["12", " -1.5e3 ", ".5", "12d", "0x1p3", "1.5D", "NaN", "Infinity", "", None]
    got = spark.createDataFrame([(c,) for c in cells], "c string").select(parse_number(F.col("c"))).collect()
    assert [r[0] for r in got] == [12.0, -1500.0, 0.5] + [None] * 7
    dates = ["2024-01-02", "2024-01-02T03:04:05", "2024-01-02 03:04", "01/02/2024", "2024-01-02 99:99:99", "2024-13-45", "2024-01-02\n"]
    got = spark.createDataFrame([(d,) for d in dates], "d string").select(flexible_date(F.col("d")).cast("string")).collect()
    assert [r[0] for r in got] == ["2024-01-02"] * 4 + [None] * 3
