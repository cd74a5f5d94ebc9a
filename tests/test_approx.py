"""Approximate reports against exact brute-force values, within their stated tolerances."""

import math

import pytest

from barwright.plans import bars, universe
from tests import compare


def _rank_ok(values, q, p):
    """q is one of values and its rank lies within 1% of n (at least 1) of ceil(p * n)."""
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(p * n)
    slack = max(1, int(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(vals) if v == q]
    return any(abs(r - target) <= slack for r in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_close_quantiles(spark, scale):
    root = compare.data_dir(scale)
    con = compare.duck(root)
    closes = {}
    for sym, close in con.execute(f"SELECT symbol, close FROM ({bars.DEDUPE_BARS_SQL}) WHERE close IS NOT NULL AND NOT isnan(close)").fetchall():
        closes.setdefault(sym, []).append(close)
    got = bars.approx_close_quantiles(spark, root).collect()
    assert {r.symbol for r in got} == set(closes)
    for r in got:
        assert r.n == len(closes[r.symbol])
        for q, p in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)):
            assert _rank_ok(closes[r.symbol], q, p), (r.symbol, p)


def test_volume_by_year(spark, sf001):
    con = compare.duck(sf001)
    exact = {y: (b, s) for y, b, s in con.execute(
        f"SELECT year(date), count(*), count(DISTINCT symbol) FROM ({bars.DEDUPE_BARS_SQL}) GROUP BY 1").fetchall()}
    vols = {}
    for y, v in con.execute(f"SELECT year(date), volume FROM ({bars.DEDUPE_BARS_SQL}) WHERE volume IS NOT NULL").fetchall():
        vols.setdefault(y, []).append(float(v))
    for r in bars.approx_volume_by_year(spark, sf001).collect():
        b, s = exact[r.year]
        assert r.bars == b
        assert r.approx_symbols == s if s < 100 else abs(r.approx_symbols - s) <= 0.05 * s
        assert _rank_ok(vols[r.year], float(r.approx_median_volume), 0.5)


def test_distinct_symbols_per_file(spark, sf001):
    con = compare.duck(sf001)
    exact = dict(con.execute(f"SELECT file_path, count(DISTINCT symbol) FROM ({universe.CLEAN_SYMBOLS_SQL}) s "
                             "JOIN listings USING (listing_id) WHERE symbol <> '' GROUP BY ALL").fetchall())
    total = con.execute(f"SELECT count(DISTINCT symbol), count(*) FROM ({universe.CLEAN_SYMBOLS_SQL}) "
                        "WHERE symbol <> ''").fetchone()
    got = {r.file_path: r for r in universe.approx_distinct_symbols(spark, sf001).collect()}
    assert got[None].approx_symbols == total[0] and got[None].rows == total[1]
    for path, n in exact.items():
        assert got[path].approx_symbols == n


def test_distinct_sketch_is_within_five_percent_when_large(spark):
    from pyspark.sql import functions as F
    from barwright.operators import approx
    df = spark.range(0, 200_000).select((F.col("id") % 7).cast("string").alias("g"),
                                        F.concat(F.lit("S"), F.col("id").cast("string")).alias("s"))
    for r in approx.distinct_by_group(df, "g", "s").collect():
        exact = 200_000 if r.g is None else len(range(int(r.g), 200_000, 7))
        assert abs(r.approx_symbols - exact) <= 0.05 * exact
