"""Provider bars as they were known at a given time.

Deliveries restate bars, so a result can only be repeated on the values of its
day.  Versions carry the time from which and until which they were the known ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import nan_to_null
from .bars import PRICE_FIELDS, VALUE_FIELDS, with_date


def bar_versions(quotes: DataFrame) -> DataFrame:
    """Every version of each bar, numbered from 1 in the order of arrival.

    A version is an unbroken run of deliveries with equal values (NaN counts as
    null), so a value that returns later is a new version.  Copies of a delivery
    share its ``seq`` and count once.  ``valid_to`` is null for the last version.
    One exchange by symbol and date serves all windows and the aggregate.
    """
    bar = Window.partitionBy("symbol", "date")
    arrival = bar.orderBy("fetched_at", "seq")
    values = F.struct(*VALUE_FIELDS)
    rows = with_date(quotes).withColumns({c: nan_to_null(F.col(c)) for c in PRICE_FIELDS}) \
        .select("symbol", "date", "fetched_at", "seq", *VALUE_FIELDS) \
        .withColumn("_copy", F.col("seq").eqNullSafe(F.lag("seq").over(arrival))).where("NOT _copy")
    changed = ~values.eqNullSafe(F.lag(values).over(arrival))
    rows = rows.withColumn("_changed", changed.cast("long")) \
        .withColumn("version", F.sum("_changed").over(arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = rows.groupBy("symbol", "date", "version").agg(
        F.min("fetched_at").alias("valid_from"), F.count("*").alias("deliveries"), *[F.first(c).alias(c) for c in VALUE_FIELDS])
    return versions.select("symbol", "date", "version", "valid_from",
                           F.lead("valid_from").over(bar.orderBy("version")).alias("valid_to"), "deliveries", *VALUE_FIELDS)


def known_at(versions: DataFrame, time: dt.datetime) -> DataFrame:
    """The one version of each bar that was known at ``time``; bars first delivered later have none."""
    at = F.lit(time).cast(versions.schema["valid_from"].dataType)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
