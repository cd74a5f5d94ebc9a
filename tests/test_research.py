"""Chart indicators, bar versions, peers, the backtest and composite prices on small series.

All prices and deliveries below are made up for the tests.
"""

import datetime as dt
import math
import random
import statistics

import pytest

from barwright.operators import asof, crypto, indicators, momentum, peers
from barwright.operators.selection import ranked

D, T = dt.date, dt.datetime
VERSION_INPUT = ("symbol string, bar_time timestamp_ntz, open double, high double, low double, close double, adj_close double, "
                 "volume long, seq long, fetched_at timestamp_ntz")


def walk(seed, days, start=100.0):
    rng, price = random.Random(seed), start
    for _ in range(days):
        price *= 1 + rng.gauss(0, 0.02)
        yield price


def plain_indicators(closes):
    """One value after the other, as the rules are told."""
    def ema(values, n):
        out = [values[0]]
        for v in values[1:]:
            out.append(out[-1] + (v - out[-1]) * 2 / (n + 1))
        return out

    macd = [a - b for a, b in zip(ema(closes, 12), ema(closes, 26))]
    signal, rows, gain, loss = ema(macd, 9), [], None, None
    for i in range(len(closes)):
        changes = [b - a for a, b in zip(closes[:i], closes[1:i + 1])]
        if i == 14:
            gain, loss = sum(max(c, 0) for c in changes) / 14, sum(max(-c, 0) for c in changes) / 14
        elif i > 14:
            gain, loss = (13 * gain + max(changes[-1], 0)) / 14, (13 * loss + max(-changes[-1], 0)) / 14
        rsi = None if gain is None else 50 if gain + loss == 0 else 100 * gain / (gain + loss)
        mean = {n: statistics.fmean(closes[i + 1 - n:i + 1]) if i + 1 >= n else None for n in (20, 50, 200)}
        width = 2 * statistics.pstdev(closes[i - 19:i + 1]) if i >= 19 else None
        rows.append((mean[50], mean[200], macd[i], signal[i], rsi, width and mean[20] - width, width and mean[20] + width))
    return rows


def test_indicators_follow_their_rules_step_by_step(spark):
    series = {"LONG": list(walk(1, 230)), "SHORT": list(walk(2, 10)), "ONE": [5.0]}
    rows = [(s, D(2020, 1, 1) + dt.timedelta(i), c) for s, closes in series.items() for i, c in enumerate(closes)]
    skipped = [("LONG", D(2019, 1, 1), None), ("LONG", D(2020, 2, 1) + dt.timedelta(900), 0.0), ("SHORT", D(2019, 1, 1), float("nan"))]
    random.Random(3).shuffle(rows)
    got = indicators.technical_indicators(spark.createDataFrame(rows + skipped, "symbol string, date date, close double")).orderBy("date").collect()
    assert len(got) == len(rows)
    for symbol, closes in series.items():
        for row, want in zip([r for r in got if r.symbol == symbol], plain_indicators(closes)):
            for name, value in zip(indicators.INDICATORS, want):
                assert row[name] is None if value is None else math.isclose(row[name], value, rel_tol=1e-9, abs_tol=1e-9), (symbol, row.date, name)


def test_unmoved_series_has_a_relative_strength_of_50(spark):
    rows = [("FLAT", D(2020, 1, 1) + dt.timedelta(i), 7.0) for i in range(20)]
    got = indicators.technical_indicators(spark.createDataFrame(rows, "symbol string, date date, close double")).orderBy("date").collect()
    assert [r.rsi_14 for r in got] == [None] * 14 + [50.0] * 6
    assert (got[-1].band_low, got[-1].band_high) == (7.0, 7.0)


def test_bar_versions_tell_what_was_known_when(spark):
    def delivery(seq, hour, close, symbol="A"):
        return (symbol, T(2020, 1, 2, 5), 1.0, 1.0, 1.0, close, None, 10, seq, T(2020, 1, 3, hour))

    nan = float("nan")
    rows = [delivery(1, 1, 5.0), delivery(1, 1, 5.0), delivery(2, 2, 5.0), delivery(3, 3, 6.0), delivery(4, 4, 5.0),
            delivery(5, 4, 7.0), delivery(6, 1, nan, "B"), delivery(7, 9, None, "B")]
    versions = asof.bar_versions(spark.createDataFrame(rows, VERSION_INPUT)).cache()
    found = [(r.version, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.deliveries, r.close)
             for r in versions.where("symbol = 'A'").orderBy("version").collect()]
    assert found == [(1, 1, 3, 2, 5.0), (2, 3, 4, 1, 6.0), (3, 4, 4, 1, 5.0), (4, 4, None, 1, 7.0)]
    assert [(r.deliveries, r.close) for r in versions.where("symbol = 'B'").collect()] == [(2, None)]
    for hour, known in ((0, []), (1, [5.0]), (2, [5.0]), (3, [6.0]), (4, [7.0]), (23, [7.0])):
        assert [r.close for r in asof.known_at(versions, T(2020, 1, 3, hour)).where("symbol = 'A'").collect()] == known


@pytest.mark.parametrize("block", [5, 1_000])
def test_peers_equal_correlations_pair_by_pair(spark, block):
    start, end, rng = D(2026, 1, 1), D(2026, 4, 30), random.Random(5)
    series = {}
    for n in range(24):
        days = sorted(rng.sample(range(120), rng.choice([50, 90, 110, 120])))
        series[f"S{n:02}"] = {d: rng.gauss(0, 0.02) for d in days}
    series["TWIN"] = dict(series["S01"])                                                  # the same returns
    series["FLAT"] = {d: 0.01 for d in range(120)}                                        # no spread at all
    series["STEP"] = {d: 0.0 for d in range(119)} | {119: 0.5}                            # a spread on one day only
    rows = [(s, start + dt.timedelta(d), r) for s, days in series.items() for d, r in days.items()]
    got = peers.closest_peers(spark.createDataFrame(rows, "symbol string, date date, return double"), start, end, block=block)
    got = {(r.symbol, r.position): (r.peer, r.common_dates, round(r.correlation, 9)) for r in got.collect()}

    want = {}
    for a in series:
        found = []
        for b in series:
            both = sorted(series[a].keys() & series[b].keys())
            x, y = [series[a][d] for d in both], [series[b][d] for d in both]
            if a != b and len(both) >= 60 and min(x) < max(x) and min(y) < max(y):
                found.append((-round(statistics.correlation(x, y), 12), b, len(both)))
        want |= {(a, i + 1): (b, n, round(-c, 9)) for i, (c, b, n) in enumerate(sorted(found)[:5])}
    assert got == want


def test_backtest_holds_the_fifth_that_rose_most(spark):
    def month(i):
        return D(2020 + i // 12, i % 12 + 1, 1)

    # symbol k grows by k percent a month; F has no price in the last month
    prices = [(s, month(i), (1 + k / 100) ** i) for k, s in enumerate("ABCDEF") for i in range(15) if (s, i) != ("F", 14)]
    members = spark.createDataFrame([("x", s) for s in "ABCDEF"] + [("y", "A"), ("y", "none")], "source_name string, symbol string")

    def run(rows):
        found = momentum.momentum_backtest(spark.createDataFrame(rows, "symbol string, month date, price double"), members).collect()
        return {(r.source_name, r.month): r for r in found}

    got = run(prices)
    assert set(got) == {(s, month(i)) for s in "xy" for i in (13, 14)}
    first, last = got["x", month(13)], got["x", month(14)]
    assert (first.candidates, first.held) == (6, 2)
    assert math.isclose(first.strategy_return, 0.045) and math.isclose(first.source_return, 0.025)
    assert math.isclose(last.strategy_return, 0.02)                                       # E's 4% and nothing for F
    assert math.isclose(last.strategy_level, 100 * 1.045 * 1.02)
    assert run([p for p in prices if p[1] < month(14)])["x", month(13)] == first          # later prices change nothing


def test_ranks_run_on_over_partitions(spark):
    rows = spark.range(1000).selectExpr("CASE WHEN id % 10 = 0 THEN 'small' ELSE 'large' END AS name", "1000 - id AS value")
    got = ranked(rows, ["name"], ["value"]).collect()
    for name in ("small", "large"):
        group = sorted((r["value"], r["rank"]) for r in got if r["name"] == name)
        assert [rank for _, rank in group] == list(range(len(group)))


def test_composite_price_weighs_by_amount_in_base_coins(spark):
    dump = "output/20250101_crypto_data/historical_price_data_daily_{}_BTCUSDT.csv"
    headers = {"one": ["unix", "Volume B", "Volume BTC"],      # the longest fitting name counts
               "two": ["unix", "Volume USDT"],                 # quote coins, divided by the close
               "three": ["unix", "tradecount"]}                # no amount
    files = spark.createDataFrame([(dump.format(e), 1, h) for e, h in headers.items()], "file_path string, size_bytes long, header array<string>")
    lines = spark.createDataFrame(
        [(dump.format("one"), 1, "2020-01-01", 10.0, 999.0, 3.0), (dump.format("two"), 1, "2020-01-01", 20.0, 20.0, None),
         (dump.format("three"), 1, "2020-01-01", 40.0, None, None), (dump.format("three"), 2, "2020-01-02", 40.0, None, None),
         (dump.format("one"), 2, "2020-01-02", 20.0, 1.0, float("nan")), (dump.format("one"), 3, "2020-01-03", 0.0, 1.0, 1.0)],
        "file_path string, line_no long, date string, close double, volume_1 double, volume_2 double") \
        .selectExpr("*", "close AS open", "close AS high", "close AS low", "'BTC/USDT' AS symbol")
    got = [tuple(r)[2:] for r in crypto.crypto_composite(files, lines, D(2025, 1, 1)).orderBy("date").collect()]
    assert got == [(3, 12.5, 4.0, 10.0, 40.0, 3.0), (2, 30.0, None, 20.0, 40.0, 1.0)]
