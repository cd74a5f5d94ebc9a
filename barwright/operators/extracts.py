"""Choosing and combining extracts of provider history.

An extract is a set of bars of some symbols: a date-ranged pull, the whole
history, a batched multi-symbol load or a per-symbol fallback.  These
operators decide per symbol which extract to keep, with counts from partial
aggregates and semi joins rather than per-symbol loops.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bars import VALUE_FIELDS


def pick_longer_history(deduped: DataFrame, symbols: DataFrame, start, short_rows: int = 100) -> DataFrame:
    """Per symbol, choose between the extract dated on or after ``start``
    (first) and the whole history (second).

    The second wins when the first is empty, or shorter than ``short_rows``
    for a symbol with a known first date, and only when it is strictly longer.
    ``symbols`` holds ``symbol, first_date``.
    """
    counts = (deduped.groupBy("symbol")
              .agg(F.count_if(F.col("date") >= F.lit(start).cast("date")).alias("n1"),
                   F.count(F.lit(1)).alias("n2")))
    rows = symbols.join(counts, "symbol")
    take_second = (((F.col("n1") == 0) | ((F.col("n1") < short_rows) & F.col("first_date").isNotNull()))
                   & (F.col("n2") > F.col("n1")))
    chosen = F.when(take_second, F.lit("second")).otherwise(F.lit("first"))
    return (rows.where(F.col("n1") + F.col("n2") > 0)
            .select("symbol", F.col("n1").cast("bigint").alias("n1"), F.col("n2").cast("bigint").alias("n2"),
                    chosen.alias("chosen"),
                    F.when(take_second, F.col("n2")).otherwise(F.col("n1")).cast("bigint").alias("rows")))


def chosen_bars(deduped: DataFrame, choice: DataFrame, start) -> DataFrame:
    """The bars of the extract ``pick_longer_history`` chose for each symbol."""
    rows = deduped.join(choice.select("symbol", "chosen"), "symbol")
    keep = (F.col("chosen") == "second") | (F.col("date") >= F.lit(start).cast("date"))
    return rows.where(keep).drop("chosen")


def recover_failed(loaded: DataFrame, failed: DataFrame, fallback: DataFrame,
                   keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Bars of the batched load plus, for the series that failed in it, the
    bars of the fallback extract; ``origin`` tells which extract a row is from."""
    keys = list(keys)
    ok = loaded.join(failed.select(*keys), keys, "left_anti").withColumn("origin", F.lit("batch"))
    rescued = fallback.join(failed.select(*keys), keys, "left_semi").withColumn("origin", F.lit("fallback"))
    return ok.unionByName(rescued, allowMissingColumns=True)


def unstack_wide(wide: DataFrame, slots: int, fields: Sequence[str] = VALUE_FIELDS,
                 ticker_column: str = "tickers", keep: Sequence[str] = ("date",)) -> DataFrame:
    """Split a wide batch into per-symbol rows.

    ``wide`` has one row per date of a batch, an array ``tickers`` naming the
    batch's symbols by slot, and one column ``s<i>_<field>`` per slot and
    field.  Rows whose fields are all null are the batch's padding (dates on
    which only other symbols traded) and are dropped.  A generator over a
    fixed number of slots: no shuffle, no Python.
    """
    structs = [
        F.struct(F.get(F.col(ticker_column), i).alias("symbol"),
                 *[F.col(f"s{i}_{f}").alias(f) for f in fields])
        for i in range(slots)
    ]
    rows = wide.select(*keep, F.inline(F.array(*structs)))
    present = F.coalesce(*[F.col(f).cast("double") for f in fields]).isNotNull()
    return rows.where(F.col("symbol").isNotNull() & present).select("symbol", *keep, *fields)
