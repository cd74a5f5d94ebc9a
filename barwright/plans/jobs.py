"""Jobs that write their results: the runnable form of each pipeline.

Every job reads the input tables under ``root`` and writes under ``out``
(never into its input).  One-shot jobs create their outputs and refuse to
write over existing ones (give a new ``out``); the ingest job appends; the
unified output and the repaired bar store can be replaced as a whole.  Outputs are
Parquet unless a text export is the point; reports are returned as
DataFrames and also written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import crypto as cr
from ..operators import enrich as en
from ..operators import ingest as ing
from ..operators import listings as lst
from ..operators import storefiles as sf
from ..operators import universe as uni
from ..operators import unify as un
from ..operators import store as st
from ..operators.bars import merge_extents, series_extent
from ..operators.review import flatten_review
from ..session import checkpoint_root, saved, scratch_folder
from ..sources.sinks import write_csv_files
from ..sources.tables import Tables
from ..sources.versions import current_version, new_version, publish
from .ingest import ingest_settings
from .settings import DEFAULTS, RunSettings
from .stocks import enrich_settings


STORED_SERIES = ("data_source", "symbol")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


# -- universe ------------------------------------------------------------------

def run_universe_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Build the universe of the enabled sources; write it (by source) and
    the quarantined malformed symbols with their raw text."""
    t = Tables(spark, root)
    universe = uni.build_universe(t.sources(), t.listing_files(), t.listings(), t.quotes())
    universe.write.mode("errorifexists").partitionBy("source_name").parquet(f"{out}/universe")
    (uni.quarantine(t.sources(), t.listing_files(), t.listings())
     .write.mode("errorifexists").parquet(f"{out}/quarantine"))
    return spark.read.parquet(f"{out}/universe")


def run_merge_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Merge the listing directory (skipping the job's own output file) and
    write it as CSV with the columns Symbol, Description, Exchange."""
    t = Tables(spark, root)
    merged = lst.merge_listings(lst.read_listings(t.listing_files(), t.listings()))
    (merged.select(F.col("symbol").alias("Symbol"), F.col("description").alias("Description"),
                   F.col("exchange").alias("Exchange"))
     .orderBy("Symbol").write.mode("errorifexists").option("header", True).csv(out))
    return merged


def run_listing_update(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Merge the listing directory anew, note what changed, and only then replace the merged listing kept at ``out``.

    The first run compares with the listing that the last merge left among the
    listing files.  Each version holds the ``listing`` and its ``changes``,
    which are returned.
    """
    t = Tables(spark, root)
    existing = current_version(spark, out)
    before = spark.read.parquet(f"{existing}/listing") if existing else lst.last_merged(t.listings())
    version = new_version(out)
    lst.merge_listings(lst.read_listings(t.listing_files(), t.listings())).write.parquet(f"{version}/listing")
    lst.listing_changes(before, spark.read.parquet(f"{version}/listing")).write.parquet(f"{version}/changes")
    publish(spark, out, version)
    return spark.read.parquet(f"{version}/changes")


# -- ingest --------------------------------------------------------------------

def run_ingest_job(spark: SparkSession, root: str, out: str, settings: RunSettings = DEFAULTS,
                   run_id: str | None = None) -> DataFrame:
    """Ingest every pending universe symbol into ``out``.

    A (source, symbol) counts as stored when the store catalogue has its file
    or an earlier run already wrote its bars to ``out/bars``, so re-running
    adds nothing twice.  Bars are appended partitioned by source; rejected
    series and a per-source run summary are appended next to them.  The
    pending list is checkpointed before anything is appended to the table it
    was computed from.
    """
    checkpoint_root(spark)
    t = Tables(spark, root)
    run_id = run_id or uuid.uuid4().hex  # an identifier only: jobs never read the clock
    universe = saved(uni.build_universe(t.sources(), t.listing_files(), t.listings(), t.quotes()))
    pending = uni.pending_symbols(universe, t.sources(), t.store_files())
    bars_path = f"{out}/bars"
    if _path_exists(spark, bars_path):
        done = spark.read.parquet(bars_path).select(F.col("data_source").alias("source_name"), "symbol").distinct()
        pending = pending.join(done, ["source_name", "symbol"], "left_anti")
    paths = t.sources().select("source_name", F.col("file_path").alias("listing_path"))
    pending = saved(pending.join(F.broadcast(paths), "source_name"))
    bars, rejects = ing.ingest_once(t.quotes(), pending, ingest_settings(settings))
    (bars.repartition("data_source", "symbol").sortWithinPartitions("data_source", "symbol", F.col("date").desc())
     .write.mode("append").partitionBy("data_source").parquet(bars_path))
    # the extent of each series from this run's bars alone; repeating it for the same run changes nothing
    (series_extent(bars, STORED_SERIES).withColumn("run_id", F.lit(run_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(f"{out}/extents"))
    rejects.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{out}/rejects")
    written = (spark.read.parquet(bars_path).select(F.col("data_source").alias("source_name"), "symbol").distinct()
               .join(pending.select("source_name", "symbol"), ["source_name", "symbol"], "left_semi"))
    eligible = uni.eligible_sources(t.sources(), t.listing_files())
    summary = ing.ingest_summary(universe, pending, written, eligible).withColumn("run_id", F.lit(run_id))
    summary.write.mode("append").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary").where(F.col("run_id") == run_id)


def ingested_extents(spark: SparkSession, out: str) -> DataFrame:
    """First and last date, rows and span of every series that ingest runs wrote to
    ``out``, merged from what each run noted about its own bars; no bar is read."""
    return merge_extents(spark.read.parquet(f"{out}/extents"), STORED_SERIES)


# -- enrichment and crypto -----------------------------------------------------

def run_enrich_job(spark: SparkSession, root: str, out: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Write enriched stock rows to ``out/enriched`` (input untouched), the
    rejected files with their reason, and per-source success counts."""
    t = Tables(spark, root)
    store_files, store_lines = t.read("store_files"), t.read("store_lines")
    enriched = en.enrich_stock_files(store_files, store_lines, enrich_settings(settings))
    (enriched.repartition("source", "file_path").sortWithinPartitions("source", "file_path", "line_no")
     .write.mode("errorifexists").partitionBy("source").parquet(f"{out}/enriched"))
    rejects = en.enrich_rejects(store_files, store_lines)
    rejects.write.mode("errorifexists").parquet(f"{out}/rejects")
    catalog = sf.catalog_price_files(store_files).select("file_path", "source")
    ok = en.accepted_stock_files(store_files, store_lines).select("file_path").withColumn("_ok", F.lit(1))
    counts = (catalog.join(ok, "file_path", "left").groupBy("source")
              .agg(F.count("_ok").alias("succeeded"), F.count_if(F.col("_ok").isNull()).alias("failed")))
    counts.write.mode("errorifexists").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def run_crypto_job(spark: SparkSession, root: str, out: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Standardise raw dumps: one output per exchange and pair (newest first),
    rejected files with their reason, and a processed/succeeded/failed report."""
    checkpoint_root(spark)
    t = Tables(spark, root)
    crypto_files, crypto_lines = t.read("crypto_files"), t.read("crypto_lines")
    verdicts = saved(cr.crypto_file_verdicts(crypto_files, crypto_lines))
    rows = cr.standardize_lines(verdicts, crypto_lines, settings.crypto_download_date)
    (rows.select(*cr.STANDARD_COLUMNS).repartition("exchange", "trading_pair")
     .sortWithinPartitions("exchange", "trading_pair", F.col("date").desc())
     .write.mode("errorifexists").partitionBy("exchange", "trading_pair").parquet(f"{out}/standard"))
    verdicts.where(F.col("reason").isNotNull()).select("file_path", "reason") \
        .write.mode("errorifexists").parquet(f"{out}/rejects")
    report = verdicts.agg(F.count(F.lit(1)).alias("processed"),
                          F.count_if(F.col("reason").isNull()).alias("succeeded"),
                          F.count_if(F.col("reason").isNotNull()).alias("failed"))
    report.write.mode("errorifexists").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


# -- review --------------------------------------------------------------------

def run_review_job(spark: SparkSession, root: str, out: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Write one review record per stored file (failures included) as Parquet
    and the flattened records as CSV."""
    t = Tables(spark, root)
    review = sf.review_series(sf.review_frame(t.store_files(), t.store_lines(), settings.as_of))
    review.write.mode("errorifexists").parquet(f"{out}/review")
    records = spark.read.parquet(f"{out}/review")
    flatten_review(records).orderBy("file_path").write.mode("errorifexists").option("header", True).csv(f"{out}/flat")
    return records


# -- unified table -------------------------------------------------------------

UNIFIED_PARTITIONS = ("asset_type", "data_source")


def write_unified(spark: SparkSession, rows: DataFrame, path: str, mode: str = "create") -> None:
    """Write unified rows partitioned by asset type and data source.

    ``create`` writes a new table (and fails if one exists).  ``append``
    replaces only the series present in ``rows``: the affected partitions are
    rebuilt from their kept rows plus the new ones, staged under the
    checkpoint root first because Spark cannot overwrite a path it is reading.
    """
    if mode == "create" or not _path_exists(spark, path):
        # spread by series too: one data source may hold a large share of all rows
        (rows.repartition(*UNIFIED_PARTITIONS, "symbol").sortWithinPartitions(*UNIFIED_PARTITIONS, "symbol", "date")
         .write.mode("errorifexists").partitionBy(*UNIFIED_PARTITIONS).parquet(path))
        return
    if mode != "append":
        raise ValueError(f"unknown write mode {mode!r}")
    existing = spark.read.parquet(path)
    touched_parts = rows.select(*UNIFIED_PARTITIONS).distinct()
    affected = existing.join(touched_parts, [existing[c].eqNullSafe(touched_parts[c]) for c in UNIFIED_PARTITIONS],
                             "left_semi")
    merged = un.upsert_series(affected, rows.select(*existing.columns))
    staging = scratch_folder(spark, "unified_upsert")
    merged.write.mode("errorifexists").partitionBy(*UNIFIED_PARTITIONS).parquet(staging)
    (spark.read.parquet(staging).select(*existing.columns)
     .repartition(*UNIFIED_PARTITIONS, "symbol").sortWithinPartitions(*UNIFIED_PARTITIONS, "symbol", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*UNIFIED_PARTITIONS).parquet(path))


def run_unify_job(spark: SparkSession, root: str, out: str, settings: RunSettings = DEFAULTS,
                  asset_type: str | None = None, mode: str = "create") -> DataFrame:
    """Unify stored price files of any layout and the crypto dumps.

    Writes one version of the output (see ``sources.versions``): the unified
    table to ``table``, one CSV per accepted file, newest first, to ``csv``,
    and rejected files with their reason to ``rejects``.  Returns files
    succeeded and failed per asset type.  ``asset_type`` forces the type of
    stored files.

    ``mode`` tells what becomes of an existing output: with ``create`` the run
    fails; with ``replace`` readers see the old one until the new one is
    complete; with ``append`` the series and files that this run brings are
    replaced within it and all others stay.
    """
    if mode not in ("create", "replace", "append"):
        raise ValueError(f"unknown write mode {mode!r}")
    existing = current_version(spark, out)
    if existing and mode == "create":
        raise FileExistsError(f"{out} already holds an output; replace it or append to it")
    version = existing if existing and mode == "append" else new_version(out)
    t = Tables(spark, root)
    types = sf.detect_asset_type(t.store_files(), t.store_lines(), t.crypto_files(), asset_type)
    parsed = un.parse_stored_lines(t.store_files(), t.store_lines(), types)
    verdicts = saved(cr.crypto_file_verdicts(t.crypto_files(), t.crypto_lines()))
    standard = cr.standardize_lines(verdicts, t.crypto_lines(), settings.crypto_download_date)
    rows = saved(un.unify_price_files(parsed, standard))
    write_unified(spark, rows.select(*un.UNIFIED_COLUMNS), f"{version}/table", "append" if version == existing else "create")
    write_csv_files(rows, f"{version}/csv", F.regexp_replace("file_path", "^([a-z]+:)?/+", ""), [F.col("position")], places=None)
    files = saved(un.stored_file_verdicts(t.store_files(), parsed, types).unionByName(
        verdicts.select("file_path", F.lit("crypto").alias("asset_type"), "reason")))
    files.where(F.col("reason").isNotNull()).write.mode("append").parquet(f"{version}/rejects")
    if version != existing:
        publish(spark, out, version)
    return files.groupBy("asset_type").agg(F.count_if(F.col("reason").isNull()).alias("succeeded"),
                                           F.count("reason").alias("failed"))


# -- bar store -----------------------------------------------------------------

def run_refresh_job(spark: SparkSession, root: str, out: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Write the refreshed bar store to ``out/bars`` by source and the series
    refused to ``out/rejects``; returns new bars per source."""
    t = Tables(spark, root)
    fresh = saved(st.fresh_bars(t.stored_bars(), t.quotes()))
    store = st.refresh_store(t.stored_bars(), fresh, settings.download_date)
    (store.repartition("data_source", "symbol").sortWithinPartitions("data_source", "symbol", "date")
     .write.mode("errorifexists").partitionBy("data_source").parquet(f"{out}/bars"))
    (fresh.where("refused").select("data_source", "symbol", F.lit("null_volume").alias("reason")).distinct()
     .write.mode("errorifexists").parquet(f"{out}/rejects"))
    return (spark.read.parquet(f"{out}/bars").groupBy("data_source").agg(F.count_if("is_new").alias("new_bars")))


def run_repair_job(spark: SparkSession, root: str, out: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Reconcile the store kept at ``out`` with the provider and replace it by the result.

    The first run starts from the table ``stored_bars`` of ``root``.  Readers
    see the old store until the repaired one is complete.  Returns bars added
    and corrected per source.
    """
    t = Tables(spark, root)
    existing = current_version(spark, out)
    stored = spark.read.parquet(existing) if existing else t.stored_bars()
    version = new_version(out)
    (st.repair_store(stored, t.quotes(), settings.download_date).repartition("data_source", "symbol")
     .sortWithinPartitions("data_source", "symbol", "date").write.partitionBy("data_source").parquet(version))
    publish(spark, out, version)
    return spark.read.parquet(version).groupBy("data_source").agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in ("added", "corrected")])
