"""Jobs that write: round trips, restarts and idempotence."""

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barwright.operators import bars as bar_ops
from barwright.operators import store as store_ops
from barwright.operators import unify
from barwright.operators.ingest import ingest_once, judged_days
from barwright.operators.unify import upsert_series
from barwright.plans import chunks, harmonise, ingest, jobs, streams
from barwright.plans.settings import DEFAULTS
from barwright.schemas import CANONICAL_COLUMNS
from barwright.sources.tables import Tables
from barwright.sources.versions import current_version, new_version, publish
from barwright.streaming import quotes as stream_quotes
from barwright.streaming.common import read_table_stream


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_rerun_adds_nothing(spark, sf001, scratch):
    out = os.path.join(scratch, "ingest")
    first = {r.source_name: r for r in jobs.run_ingest_job(spark, sf001, out, run_id="a").collect()}
    n1 = spark.read.parquet(f"{out}/bars").count()
    assert n1 == ingest.ingest_prices(spark, sf001).count()
    # made-up earlier load: a series seen before in part
    part = spark.read.parquet(f"{out}/extents").where("run_id = 'a'").limit(1).withColumn("rows", F.lit(7).cast("long")).withColumn("run_id", F.lit("z"))
    more = part.select("data_source", "symbol", F.lit(7).alias("more")).persist()
    part.write.mode("append").partitionBy("run_id").parquet(f"{out}/extents")
    want = bar_ops.series_extent(spark.read.parquet(f"{out}/bars"), jobs.STORED_SERIES).join(more, ["data_source", "symbol"], "left") \
        .withColumn("rows", F.col("rows") + F.coalesce("more", F.lit(0))).drop("more")
    assert more.count() == 1 and _same(jobs.ingested_extents(spark, out), want.select(*jobs.ingested_extents(spark, out).columns))
    second = {r.source_name: r for r in jobs.run_ingest_job(spark, sf001, out, run_id="b").collect()}
    assert spark.read.parquet(f"{out}/bars").count() == n1
    assert second[None].succeeded == 0
    assert first[None].total == second[None].total


def test_chunked_ingest_resumes_to_single_run_result(spark, sf001, scratch):
    state = os.path.join(scratch, "chunks")
    t = Tables(spark, sf001)
    assert chunks.run_chunked_ingest(t, state, chunk_size=3, max_rounds=1) is False
    assert chunks.run_chunked_ingest(t, state, chunk_size=3, max_rounds=1) in (True, False)
    assert chunks.run_chunked_ingest(t, state, chunk_size=3) is True
    plan = spark.read.parquet(os.path.join(state, "plan")).collect()
    by_source = {}
    for r in plan:
        by_source.setdefault(r.source_name, []).append((r.symbol, r.chunk))
    for rows in by_source.values():
        rows.sort()
        assert [c for _, c in rows] == [i // 3 for i in range(len(rows))]
    got = chunks.chunked_result(spark, state)
    want = ingest.ingest_prices(spark, sf001).select(*chunks.RESULT_COLUMNS)
    assert _same(got, want)
    rejected = chunks.chunked_rejects(spark, state)
    assert rejected.count() == rejected.select("source_name", "symbol").distinct().count()
    assert _same(rejected.select("source_name", "symbol", "reason"),
                 ingest.ingest_rejects(spark, sf001).select("source_name", "symbol", "reason"))


def test_upsert_replaces_only_touched_series_and_is_idempotent(spark):
    cols = "asset_type string, data_source string, symbol string, exchange string, trading_pair string, " \
           "file_path string, line_no bigint, close double"
    existing = spark.createDataFrame([("stock", "a", "X", None, None, "f1", 1, 1.0),
                                      ("stock", "a", "Y", None, None, "f2", 1, 2.0),
                                      ("crypto", "B Exchange", "Z", "B", "ZUSD", "f3", 1, 3.0)], cols)
    batch = spark.createDataFrame([("stock", "a", "X", None, None, "f1", 1, 10.0),
                                   ("crypto", "B Exchange", "Z", "B", "ZUSD", "f4", 1, 30.0)], cols)
    once = upsert_series(existing, batch)
    twice = upsert_series(once, batch)
    assert sorted(r.close for r in once.collect()) == [2.0, 10.0, 30.0]
    assert _same(once, twice)


def test_unified_append_replaces_only_written_series(spark, sf001, scratch):
    path = os.path.join(scratch, "unified")
    t = Tables(spark, sf001)
    rows = harmonise.unified(t)
    stock = rows.where("asset_type = 'stock'")
    jobs.write_unified(spark, stock, path)
    restated = stock.where(F.col("symbol").rlike("^[A-M]")).withColumn("close", F.col("close") * 2)
    jobs.write_unified(spark, restated, path, mode="append")
    jobs.write_unified(spark, restated, path, mode="append")
    back = spark.read.parquet(path).select(*stock.columns)
    want = upsert_series(stock, restated)
    assert _same(back.select("file_path", "line_no", "close"), want.select("file_path", "line_no", "close"))


def test_other_jobs_write_their_outputs(spark, sf001, scratch):
    u = jobs.run_universe_job(spark, sf001, os.path.join(scratch, "u"))
    assert u.count() > 0 and spark.read.parquet(os.path.join(scratch, "u", "quarantine")).count() > 0
    jobs.run_merge_job(spark, sf001, os.path.join(scratch, "m"))
    merged = spark.read.option("header", True).csv(os.path.join(scratch, "m"))
    assert merged.columns == ["Symbol", "Description", "Exchange"]
    summary = jobs.run_enrich_job(spark, sf001, os.path.join(scratch, "e"))
    assert summary.agg(F.sum("succeeded")).first()[0] == spark.read.parquet(
        os.path.join(scratch, "e", "enriched")).select("file_path").distinct().count()
    report = jobs.run_crypto_job(spark, sf001, os.path.join(scratch, "c")).first()
    assert report.processed == report.succeeded + report.failed
    review = jobs.run_review_job(spark, sf001, os.path.join(scratch, "r"))
    flat = spark.read.option("header", True).csv(os.path.join(scratch, "r", "flat"))
    assert flat.count() == review.count() == Tables(spark, sf001).store_files().count()


def test_stream_dedupe_is_independent_of_arrival_order(spark, sf001, scratch):
    src = os.path.join(scratch, "quotes_parts")
    os.makedirs(src)
    table = pq.read_table(os.path.join(sf001, "quotes.parquet"))
    # deliver the table as five files, newest deliveries first
    order = table.sort_by([("seq", "descending")])
    step = (order.num_rows + 4) // 5
    for i in range(5):
        pq.write_table(order.slice(i * step, step), os.path.join(src, f"part-{i}.parquet"))
    state = os.path.join(scratch, "state")
    stream_quotes.run_dedupe(read_table_stream(spark, src, max_files=1), state)
    got = stream_quotes.current_bars(spark, state)
    want = bar_ops.dedupe_bars(Tables(spark, sf001).quotes()).drop("dropped")
    assert _same(got, want.select(*got.columns))
    # a restart over the same folder finds nothing new and changes nothing
    stream_quotes.run_dedupe(read_table_stream(spark, src, max_files=1), state)
    assert _same(stream_quotes.current_bars(spark, state), got)
    # folding the change log into a snapshot keeps the view, also after more batches
    stream_quotes.compact_bars(spark, state)
    assert _same(stream_quotes.current_bars(spark, state), got)
    replay = order.slice(0, 50)  # re-delivered rows: same seq, nothing changes
    pq.write_table(replay, os.path.join(src, "part-9.parquet"))
    stream_quotes.run_dedupe(read_table_stream(spark, src, max_files=1), state)
    assert _same(stream_quotes.current_bars(spark, state), got)
    # no state outlives a batch, and a batch stores no more than its own bars
    assert not os.path.exists(os.path.join(state, "checkpoint", "state"))
    last = spark.read.parquet(os.path.join(state, "bars")).groupBy("batch_id").count().orderBy(F.desc("batch_id")).first()
    assert 0 < last["count"] <= 50


def test_stream_status_matches_batch(spark, sf001):
    got = streams.stream_series_status(spark, sf001)
    q = bar_ops.with_date(Tables(spark, sf001).quotes())
    want = q.groupBy("symbol").agg(F.count_distinct("date").alias("bar_dates"), F.min("date").alias("first_date"),
                                   F.max("date").alias("last_date"), F.count_distinct("seq").alias("deliveries"),
                                   F.count(F.lit(1)).alias("rows"), F.max("fetched_at").alias("last_fetched_at"))
    assert _same(got, want.select(*got.columns))


def test_recover_failed_against_brute_force(spark, sf001):
    # brute force in pandas: a symbol fails the batched load when it has under
    # ten raw rows, an all-null OHLCV column, or a volume still null after cleaning
    import pandas as pd
    q = pd.read_parquet(os.path.join(sf001, "quotes.parquet"))
    q["date"] = q["bar_time"].dt.date
    raw = q.groupby("symbol").agg(n=("seq", "size"), **{c: (c, "count") for c in ("open", "high", "low", "close",
                                                                                     "volume")})
    gate_fail = set(raw.index[(raw["n"] < 10) | (raw[["open", "high", "low", "close", "volume"]] == 0).any(axis=1)])
    d = q.sort_values("seq").drop_duplicates(["symbol", "date"], keep="first").sort_values(["symbol", "date"],
                                                                                            ascending=[True, False])
    filled = d.copy()
    for c in ("open", "high", "low", "close", "adj_close", "volume"):
        filled[c] = d.groupby("symbol")[c].transform(lambda s: s.ffill(limit=3))
    kept = filled.dropna(subset=["open", "high", "low", "close", "volume"], how="all")
    vol_fail = set(kept.loc[kept["volume"].isna(), "symbol"])
    failed = gate_fail | vol_fail
    out = ingest.recover_failed(spark, sf001)
    origins = {r.symbol: r.origin for r in out.select("symbol", "origin").distinct().collect()}
    assert {s for s, o in origins.items() if o == "fallback"} == failed
    assert set(origins) == set(q["symbol"])
    n_fallback = out.where("origin = 'fallback'").count()
    assert n_fallback == len(d[d["symbol"].isin(failed)])
    assert out.where("origin = 'batch'").count() == len(kept[~kept["symbol"].isin(failed)])


def test_crypto_stream_retracts_a_file_found_invalid_later(spark, scratch):
    # made-up dump lines: two valid lines first, a bad date for the same file later
    import datetime as dt

    from barwright.streaming import crypto as stream_crypto
    path = "output/20250405_crypto_data/historical_price_data_daily_gemini_BTCUSD.csv"
    header = ["unix", "date", "symbol", "open", "high", "low", "close", "Volume BTC", "Volume USD"]
    files = spark.createDataFrame([(path, 100, header, dt.datetime(2025, 4, 5))],
                                  "file_path string, size_bytes bigint, header array<string>, modified_at timestamp_ntz")
    schema = ("file_path string, line_no bigint, unix bigint, date string, symbol string, open double, high double, "
              "low double, close double, volume_1 double, volume_2 double")
    src = os.path.join(scratch, "lines")
    state = os.path.join(scratch, "state")
    first = spark.createDataFrame([(path, 1, 2, "2024-01-02", "BTC/USD", 1.0, 2.0, 0.5, 1.5, 10.0, 15.0),
                                   (path, 2, 1, "2024-01-01", "BTC/USD", 1.0, 2.0, 0.5, 1.4, 11.0, 16.0)], schema)
    first.coalesce(1).write.parquet(os.path.join(src, "a"))
    def stream():
        return spark.readStream.schema(schema).parquet(os.path.join(src, "*"))
    stream_crypto.run_crypto_stream(stream(), state)
    assert sorted(r.volume for r in stream_crypto.current_rows(spark, files, state, DEFAULTS.crypto_download_date).collect()) == [15.0, 16.0]
    later = spark.createDataFrame([(path, 3, 0, "n/a", "BTC/USD", 1.0, 2.0, 0.5, 1.3, 12.0, 17.0)], schema)
    later.coalesce(1).write.parquet(os.path.join(src, "b"))
    stream_crypto.run_crypto_stream(stream(), state)
    assert stream_crypto.current_rows(spark, files, state, DEFAULTS.crypto_download_date).count() == 0


def test_unreadable_price_files_are_counted(spark, sf001):
    from barwright.plans import review
    t = Tables(spark, sf001)
    failed = review.price_file_failures(spark, sf001).count()
    read = review.read_price_files(spark, sf001).select("file_path").distinct().count()
    assert failed + read == t.store_files().count()


def test_unified_files_can_be_read_back(spark, sf001, scratch):
    out = os.path.join(scratch, "unified")
    counts = {r.asset_type: r for r in jobs.run_unify_job(spark, sf001, out).collect()}
    rows = harmonise.unify_price_files(spark, sf001)
    top, out = out, current_version(spark, out)
    files = spark.read.text(f"{out}/csv", wholetext=True, recursiveFileLookup=True)
    assert files.count() == rows.select("file_path").distinct().count() == sum(r.succeeded for r in counts.values())
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() == sum(r.failed for r in counts.values()) > 0

    # the exported files, taken as stored files, give the same table again
    lines = spark.read.option("header", False).option("emptyValue", "").csv(f"{out}/csv", recursiveFileLookup=True,
                                                                            schema=", ".join(f"`{c}` string" for c in CANONICAL_COLUMNS))
    path = F.regexp_extract(F.input_file_name(), "/csv/(.*)$", 1)
    lines = lines.select(path.alias("file_path"), F.monotonically_increasing_id().alias("line_no"),
                         F.array(*CANONICAL_COLUMNS).alias("cells")).where(F.col("cells")[0] != "date")
    catalogue = lines.select("file_path", F.lit(1).alias("size_bytes"),
                             F.array(*[F.lit(c) for c in CANONICAL_COLUMNS]).alias("header")).distinct()
    types = rows.select("file_path", "asset_type").distinct()
    again = unify.parse_stored_lines(catalogue, lines, types)
    assert _same(again.select("file_path", *CANONICAL_COLUMNS), rows.select("file_path", *CANONICAL_COLUMNS))

    before = spark.read.parquet(f"{out}/table").count()
    jobs.run_unify_job(spark, sf001, top, mode="append")
    assert current_version(spark, top) == out
    assert spark.read.parquet(f"{out}/table").count() == before == rows.count()
    forced = harmonise.unify_price_files(spark, sf001, asset_type="crypto")
    assert forced.where("asset_type <> 'crypto' OR adj_close IS NOT NULL").count() == 0


def test_refreshing_the_store_again_adds_nothing(spark, sf001, scratch):
    out = os.path.join(scratch, "store")
    new = {r.data_source: r.new_bars for r in jobs.run_refresh_job(spark, sf001, out).collect()}
    assert sum(new.values()) > 0
    refused = spark.read.parquet(f"{out}/rejects").select("data_source", "symbol")
    bars = spark.read.parquet(f"{out}/bars")
    assert bars.where("is_new").join(refused, ["data_source", "symbol"]).count() == 0
    again = store_ops.fresh_bars(bars, spark.read.parquet(f"{sf001}/quotes.parquet"))
    assert again.where("NOT refused").count() == 0


def test_a_replaced_output_is_whole_at_every_moment(spark, sf0001, sf001, scratch, monkeypatch):
    out = os.path.join(scratch, "unified")
    jobs.run_unify_job(spark, sf0001, out)
    old = current_version(spark, out)
    rows = spark.read.parquet(f"{old}/table").count()
    with pytest.raises(FileExistsError):
        jobs.run_unify_job(spark, sf0001, out)

    with monkeypatch.context() as broken:
        broken.setattr(jobs, "write_csv_files", lambda *_, **__: 1 / 0)   # the run stops after writing its table
        with pytest.raises(ZeroDivisionError):
            jobs.run_unify_job(spark, sf001, out, mode="replace")
    assert current_version(spark, out) == old and spark.read.parquet(f"{old}/table").count() == rows

    jobs.run_unify_job(spark, sf001, out, mode="replace")
    new = current_version(spark, out)
    assert new != old and spark.read.parquet(f"{new}/table").count() == harmonise.unify_price_files(spark, sf001).count()
    assert spark.read.parquet(f"{old}/table").count() == rows   # a reader that began before the change can finish


def test_a_version_half_published_is_not_seen(spark, scratch):
    assert current_version(spark, scratch) is None
    first, second = new_version(scratch), new_version(scratch)
    publish(spark, scratch, first)
    with open(os.path.join(scratch, "current", "00000002"), "w") as fh:
        fh.write(second.rpartition("/")[2][:5])   # a run that stopped while it wrote the name
    assert current_version(spark, scratch) == first
    publish(spark, scratch, second)
    assert current_version(spark, scratch) == second


def test_repairing_the_store_again_changes_nothing(spark, sf001, scratch):
    report = jobs.run_repair_job(spark, sf001, scratch).agg(F.sum("added"), F.sum("corrected")).first()
    first = spark.read.parquet(current_version(spark, scratch)).drop("status")
    assert min(report) > 0
    again = jobs.run_repair_job(spark, sf001, scratch).agg(F.sum("added"), F.sum("corrected")).first()
    assert tuple(again) == (0, 0)
    assert _same(first, spark.read.parquet(current_version(spark, scratch)).drop("status"))


def test_an_ingest_run_reads_the_raw_bars_once(spark, sf001):
    t = Tables(spark, sf001)
    pending = ingest.pending_with_listing(t)
    settings = ingest.ingest_settings(DEFAULTS)
    judged = judged_days(t.quotes(), pending, settings)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet \[[^\]]*close", judged)) == 1
    once, both = ingest_once(t.quotes(), pending, settings), ingest.run_ingest(t)[:2]
    for got, want in zip(once, both):
        assert "FileScan" not in got._jdf.queryExecution().executedPlan().toString()
        assert want.count() > 0 and _same(got.select(*want.columns), want)
