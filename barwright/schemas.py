"""Canonical output layouts."""

from __future__ import annotations

# The canonical bar layout shared by ingested stock bars and the unified
# stock + crypto table, in its field order.
CANONICAL_COLUMNS = (
    "date", "open", "high", "low", "close", "volume", "symbol", "asset_type",
    "data_source", "download_date", "adj_close", "source", "transform_date",
    "data_start_date", "data_end_date", "record_count", "data_quality_score",
    "provider_version", "exchange", "trading_pair",
)

CANONICAL_TYPES = {
    "date": "date", "open": "double", "high": "double", "low": "double",
    "close": "double", "volume": "double", "symbol": "string", "asset_type": "string",
    "data_source": "string", "download_date": "date", "adj_close": "double",
    "source": "string", "transform_date": "date", "data_start_date": "date",
    "data_end_date": "date", "record_count": "bigint", "data_quality_score": "double",
    "provider_version": "string", "exchange": "string", "trading_pair": "string",
}
