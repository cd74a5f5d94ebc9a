"""Header handling for files whose column sets and orders differ."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price columns a stored stock file is expected to carry, in report order.
EXPECTED_PRICE_COLUMNS = ("Open", "High", "Low", "Close", "Adj Close", "Volume")
# Columns the enrichment step requires, exact case.
REQUIRED_STOCK_COLUMNS = ("Date", "Open", "High", "Low", "Close", "Volume")
OHLCV = ("Open", "High", "Low", "Close", "Volume")

# Canonical field for each loosely-matched header name.
FIELD_OF = {
    "date": "date", "open": "open", "high": "high", "low": "low",
    "close": "close", "adj close": "adj_close", "volume": "volume",
}


def loose(name: Column) -> Column:
    """Header name compared ignoring case, with '_' read as a space."""
    return F.lower(F.replace(name, F.lit("_"), F.lit(" ")))


def loose_header(header: Column) -> Column:
    return F.transform(header, loose)


def position(header: Column, name: str) -> Column:
    """1-based position of an exact header name, null when absent."""
    return F.nullif(F.array_position(header, F.lit(name)), F.lit(0))


def loose_position(header: Column, name: str) -> Column:
    """1-based position of the first header matching name loosely, or null."""
    return F.nullif(F.array_position(loose_header(header), F.lit(name.lower().replace("_", " "))),
                    F.lit(0))


def cell(cells: Column, pos: Column) -> Column:
    """Cell at a 1-based position; null when the position is null or past the end."""
    return F.when(pos.isNotNull(), F.try_element_at(cells, pos.cast("int")))
