"""Every query with a DuckDB SQL statement of its result gives the same rows as DuckDB
running that statement over the same tables."""

import pytest

from barwright.plans import (audit, bars, chunks, crypto, exports, harmonise, ingest, performance, research, review,
                             stocks, store, streams, universe)
from tests import compare

CASES = {
    "dedupe_bars": (bars.dedupe_bars, bars.DEDUPE_BARS_SQL),
    "gate_series": (bars.gate_series, bars.GATE_SERIES_SQL),
    "fill_gaps": (bars.fill_gaps, bars.FILL_GAPS_SQL),
    "drop_empty_bars": (bars.drop_empty_bars, bars.DROP_EMPTY_BARS_SQL),
    "series_extent": (bars.series_extent, bars.SERIES_EXTENT_SQL),
    "coverage_score": (bars.coverage_score, bars.COVERAGE_SCORE_SQL),
    "newest_first": (bars.newest_first, bars.NEWEST_FIRST_SQL),
    "restatement_audit": (bars.restatement_audit, bars.RESTATEMENT_AUDIT_SQL),
    "late_corrections": (bars.late_corrections, bars.LATE_CORRECTIONS_SQL),
    "clean_symbols": (universe.clean_symbols, universe.CLEAN_SYMBOLS_SQL),
    "validate_symbols": (universe.validate_symbols, universe.VALIDATE_SYMBOLS_SQL),
    "drop_blank_symbols": (universe.drop_blank_symbols, universe.DROP_BLANK_SYMBOLS_SQL),
    "distinct_symbols": (universe.distinct_symbols, universe.DISTINCT_SYMBOLS_SQL),
    "filter_listing": (universe.filter_listing, universe.FILTER_LISTING_SQL),
    "read_symbol_lists": (universe.read_symbol_lists, universe.READ_SYMBOL_LISTS_SQL),
    "build_universe": (universe.build_universe, universe.BUILD_UNIVERSE_SQL),
    "resolve_availability": (universe.resolve_availability, universe.RESOLVE_AVAILABILITY_SQL),
    "check_active": (universe.check_active, universe.CHECK_ACTIVE_SQL),
    "validation_funnel": (universe.validation_funnel, universe.VALIDATION_FUNNEL_SQL),
    "history_depth": (universe.history_depth, universe.HISTORY_DEPTH_SQL),
    "pending_symbols": (universe.pending_symbols, universe.PENDING_SYMBOLS_SQL),
    "stale_series": (universe.stale_series, universe.STALE_SERIES_SQL),
    "select_processing_sources": (universe.select_processing_sources, universe.SELECT_PROCESSING_SOURCES_SQL),
    "discover_sources": (universe.discover_sources, universe.DISCOVER_SOURCES_SQL),
    "read_listings": (universe.read_listings, universe.READ_LISTINGS_SQL),
    "merge_listings": (universe.merge_listings, universe.MERGE_LISTINGS_SQL),
    "symbol_provenance": (universe.symbol_provenance, universe.SYMBOL_PROVENANCE_SQL),
    "pick_longer_history": (universe.pick_longer_history, universe.PICK_LONGER_HISTORY_SQL),
    "select_history": (universe.select_history, universe.SELECT_HISTORY_SQL),
    "read_price_files": (review.read_price_files, review.READ_PRICE_FILES_SQL),
    "read_legacy_prices": (review.read_legacy_prices, review.READ_LEGACY_PRICES_SQL),
    "catalog_price_files": (review.catalog_price_files, review.CATALOG_PRICE_FILES_SQL),
    "gate_files": (review.gate_files, review.GATE_FILES_SQL),
    "review_series": (review.review_series, review.REVIEW_SERIES_SQL),
    "review_score": (review.review_score, review.REVIEW_SCORE_SQL),
    "freshness": (review.freshness, review.FRESHNESS_SQL),
    "ohlc_consistency": (review.ohlc_consistency, review.OHLC_CONSISTENCY_SQL),
    "null_profile": (review.null_profile, review.NULL_PROFILE_SQL),
    "price_stats": (review.price_stats, review.PRICE_STATS_SQL),
    "volume_stats": (review.volume_stats, review.VOLUME_STATS_SQL),
    "daily_returns": (review.daily_returns, review.DAILY_RETURNS_SQL),
    "quality_leaders": (review.quality_leaders, review.QUALITY_LEADERS_SQL),
    "needs_attention": (review.needs_attention, review.NEEDS_ATTENTION_SQL),
    "lookup_series": (review.lookup_series, review.LOOKUP_SERIES_SQL),
    "review_corpus_summary": (review.review_corpus_summary, review.REVIEW_CORPUS_SUMMARY_SQL),
    "export_review": (review.export_review, review.EXPORT_REVIEW_SQL),
    "column_audit": (review.column_audit, review.COLUMN_AUDIT_SQL),
    "detect_asset_type": (review.detect_asset_type, review.DETECT_ASSET_TYPE_SQL),
    "parse_crypto_files": (crypto.parse_crypto_files, crypto.PARSE_CRYPTO_FILES_SQL),
    "pick_volume": (crypto.pick_volume, crypto.PICK_VOLUME_SQL),
    "standardize_crypto": (crypto.standardize_crypto, crypto.STANDARDIZE_CRYPTO_SQL),
    "crypto_pair_overview": (crypto.crypto_pair_overview, crypto.CRYPTO_PAIR_OVERVIEW_SQL),
    "enrich_stock_files": (stocks.enrich_stock_files, stocks.ENRICH_STOCK_FILES_SQL),
    "completeness_score": (stocks.completeness_score, stocks.COMPLETENESS_SCORE_SQL),
    "quality_tiers": (stocks.quality_tiers, stocks.QUALITY_TIERS_SQL),
    "preview_series": (stocks.preview_series, stocks.PREVIEW_SERIES_SQL),
    "unify_assets": (harmonise.unify_assets, harmonise.UNIFY_ASSETS_SQL),
    "transform_summary": (harmonise.transform_summary, harmonise.TRANSFORM_SUMMARY_SQL),
    "ingest_prices": (ingest.ingest_prices, ingest.INGEST_PRICES_SQL),
    "ingest_rejects": (ingest.ingest_rejects, ingest.INGEST_REJECTS_SQL),
    "ingest_summary": (ingest.ingest_summary, ingest.INGEST_SUMMARY_SQL),
    "universe_health": (ingest.universe_health, ingest.UNIVERSE_HEALTH_SQL),
    "write_copy_csv": (exports.write_copy_csv, exports.WRITE_COPY_CSV_SQL),
    "stream_quotes_dedupe": (streams.stream_quotes_dedupe, streams.STREAM_QUOTES_DEDUPE_SQL),
    "stream_series_status": (streams.stream_series_status, streams.STREAM_SERIES_STATUS_SQL),
    "stream_crypto_lines": (streams.stream_crypto_lines, streams.STREAM_CRYPTO_LINES_SQL),
    "split_adjusted_bars": (bars.split_adjusted_bars, bars.SPLIT_ADJUSTED_BARS_SQL),
    "share_splits": (bars.share_splits, bars.SHARE_SPLITS_SQL),
    "listing_changes": (universe.listing_changes, universe.LISTING_CHANGES_SQL),
    "trading_gaps": (bars.trading_gaps, bars.TRADING_GAPS_SQL),
    "split_candidates": (bars.split_candidates, bars.SPLIT_CANDIDATES_SQL),
    "price_file_failures": (review.price_file_failures, review.PRICE_FILE_FAILURES_SQL),
    "store_vs_provider": (audit.store_vs_provider, audit.STORE_VS_PROVIDER_SQL),
    "ingest_in_chunks": (chunks.ingest_in_chunks, chunks.INGEST_IN_CHUNKS_SQL),
    "unify_price_files": (harmonise.unify_price_files, harmonise.UNIFY_PRICE_FILES_SQL),
    "monthly_bars": (performance.monthly_bars, performance.MONTHLY_BARS_SQL),
    "performance_summary": (performance.performance_summary, performance.PERFORMANCE_SUMMARY_SQL),
    "source_index": (performance.source_index, performance.SOURCE_INDEX_SQL),
    "trading_gaps_by_calendar": (performance.trading_gaps_by_calendar, performance.TRADING_GAPS_BY_CALENDAR_SQL),
    "bar_versions": (research.bar_versions, research.BAR_VERSIONS_SQL),
    "technical_indicators": (research.technical_indicators, research.TECHNICAL_INDICATORS_SQL),
    "momentum_backtest": (research.momentum_backtest, research.MOMENTUM_BACKTEST_SQL),
    "closest_peers": (research.closest_peers, research.CLOSEST_PEERS_SQL),
    "crypto_composite": (crypto.crypto_composite, crypto.CRYPTO_COMPOSITE_SQL),
    "refresh_store": (store.refresh_store, store.REFRESH_STORE_SQL),
    "repair_store": (store.repair_store, store.REPAIR_STORE_SQL),
    "source_overlap": (store.source_overlap, store.SOURCE_OVERLAP_SQL),
    "security_master": (store.security_master, store.SECURITY_MASTER_SQL),
    "profile_listing": (universe.profile_listing, universe.PROFILE_LISTING_SQL),
}

# The dirty-data copy exercises nulls, repeats and repeated keys.
ODD_CASES = ("dedupe_bars", "gate_series", "fill_gaps", "restatement_audit", "clean_symbols",
             "validate_symbols", "build_universe", "merge_listings", "read_legacy_prices",
             "review_series", "enrich_stock_files", "standardize_crypto", "ingest_prices",
             "ingest_rejects", "ingest_summary", "monthly_bars", "performance_summary", "source_index",
             "trading_gaps_by_calendar", "bar_versions", "technical_indicators", "momentum_backtest", "closest_peers", "refresh_store", "repair_store", "split_adjusted_bars", "listing_changes", "source_overlap", "security_master", "unify_price_files")


# At the smallest scale every crypto dump may be rejected; the larger tables have accepted ones.
CRYPTO_CASES = ("standardize_crypto", "crypto_pair_overview", "crypto_composite", "stream_crypto_lines", "unify_assets", "unify_price_files")


def _check(spark, root, name, where="true"):
    fn, sql = CASES[name]
    got = compare.rows_of_spark(fn(spark, root).where(where))
    want = compare.rows_of_sql(compare.duck(root), f"SELECT * FROM ({sql}) WHERE {where}")
    only_spark, only_sql = compare.diff(got, want)
    assert not only_spark and not only_sql, (name, only_spark, only_sql)
    assert len(got) == len(want)
    return len(got)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_duckdb_sql_on_dirty_data(spark, odd, name):
    _check(spark, odd, name)


@pytest.mark.parametrize("name", CRYPTO_CASES)
def test_accepted_crypto_dumps_match_duckdb_sql(spark, name):
    where = "asset_type = 'crypto'" if name.startswith("unify") else "true"
    assert _check(spark, compare.data_dir("sf0.1"), name, where) > 0
