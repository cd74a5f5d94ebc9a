"""Checks on physical plans and on properties that must not depend on layout."""

import re

import pytest
from pyspark.sql import functions as F

from barwright.operators import bars as bar_ops
from barwright.plans import bars, crypto, harmonise, ingest, review, stocks, universe
from barwright.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

REPORTS = {
    "dedupe_bars": bars.dedupe_bars, "fill_gaps": bars.fill_gaps, "coverage_score": bars.coverage_score,
    "restatement_audit": bars.restatement_audit, "build_universe": universe.build_universe,
    "merge_listings": universe.merge_listings, "review_series": review.review_series,
    "daily_returns": review.daily_returns, "enrich_stock_files": stocks.enrich_stock_files,
    "standardize_crypto": crypto.standardize_crypto, "unify_assets": harmonise.unify_assets,
    "ingest_prices": ingest.ingest_prices, "transform_summary": harmonise.transform_summary,
}


def _plan(df):
    df.collect()  # adaptive plans are final after execution
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_python_in_report_plans(spark, sf001, name):
    plan = _plan(REPORTS[name](spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_dedupe_reduces_by_symbol_and_date_and_prunes_columns(spark, sf001):
    df = bars.dedupe_bars(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 1 and "symbol" in exchanges[0] and "date" in exchanges[0]
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all("fetched_at" not in x for x in scans)


def test_ingest_never_shuffles_raw_bars_by_symbol_alone(spark, sf001):
    plan = _plan(ingest.ingest_prices(spark, sf001))
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    # raw bars are exchanged by (symbol, date); only de-duplicated rows by symbol
    assert any("date" in k for k in keys)
    assert "SortMergeJoin LeftSemi" not in plan


def test_history_range_is_pushed_to_the_scan(spark, sf001):
    df = universe.select_history(spark, sf001, start="2010-01-01", end="2020-01-01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(bar_time" in plan and "GreaterThanOrEqual(bar_time" in plan


def test_results_do_not_depend_on_input_partitioning(spark, sf001):
    q = Tables(spark, sf001).quotes()
    shuffled = q.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    for fn in (bar_ops.dedupe_bars, bar_ops.gate_series, bar_ops.clean_bars):
        a, b = fn(q), fn(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gate_partitions_every_file(spark, sf001):
    t = Tables(spark, sf001)
    g = review.gate_files(spark, sf001)
    assert g.count() == t.store_files().count() + t.crypto_files().count()
    accepted, rejected = g.where("accepted").count(), g.where("NOT accepted").count()
    assert accepted + rejected == g.count()


def test_scores_stay_in_range(spark, sf001):
    r = review.review_series(spark, sf001)
    assert r.where("score < 0 OR score > 100").count() == 0
    c = bars.coverage_score(spark, sf001)
    assert c.where("coverage < 0 OR coverage > 1").count() == 0


def test_fallback_without_broadcast_gives_the_same_rows(spark, sf001, monkeypatch, scratch):
    import os
    from barwright.operators import bars as bar_module
    from barwright.operators import ingest as ingest_module
    # results of the broadcast path, written out so they do not depend on the patched bound
    ingest.ingest_prices(spark, sf001).write.parquet(os.path.join(scratch, "ingest"))
    universe.select_history(spark, sf001).write.parquet(os.path.join(scratch, "history"))
    monkeypatch.setattr(bar_module, "MAX_BROADCAST_SYMBOLS", 0)
    monkeypatch.setattr(ingest_module, "MAX_BROADCAST_SYMBOLS", 0)
    shuffled = ingest.ingest_prices(spark, sf001)
    plan = _plan(shuffled)
    # beyond the bound no symbol list is broadcast to the bar scan
    assert "BroadcastHashJoin LeftSemi" not in plan
    for got, name in ((shuffled, "ingest"), (universe.select_history(spark, sf001), "history")):
        want = spark.read.parquet(os.path.join(scratch, name)).select(*got.columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stale_series_scan_the_bars_once(spark, sf001):
    plan = _plan(universe.stale_series(spark, sf001)).split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^\]]*bar_time", plan)) == 1
