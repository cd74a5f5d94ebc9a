"""Numeric parsing and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """Spark keeps NaN as a value that compares above every number; the jobs
    treat it as missing."""
    return F.when(~F.isnan(c), c)


#: Decimal numbers: Spark's own cast also takes type suffixes (12d), hexadecimals and infinities.
DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_number(text: Column) -> Column:
    """Double from decimal text; empty, NULL, nan, NaN and other text give null."""
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))
