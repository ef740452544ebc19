"""Row numbers and running totals over whole tables, without a task that sees
every row: each partition is numbered by itself and starts where the ones
before it end. Only one row per partition passes through the driver."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.session import materialize

_PARTITION_BITS = 33  # how monotonically_increasing_id splits its numbers


def _starts(totals: dict[int, int]) -> Column:
    """An array that holds, at each partition's number, the total of those before it."""
    parts = range(max(totals, default=0) + 1)
    starts = accumulate((totals.get(p, 0) for p in parts), initial=0)
    return F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>")


def running_total(rows: DataFrame, order: Sequence[Column], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` (a whole number, null counts as 0)
    over all rows up to and including this one in ``order``.

    Rows alike in ``order`` come one after another in any order, and meet in one task.
    """
    parts = materialize(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    totals = {r[0]: r[1] or 0 for r in parts.groupBy("_part").agg(F.sum(amount)).collect()}
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    total = F.coalesce(F.sum(amount).over(within), F.lit(0)) + F.get(_starts(totals), F.col("_part"))
    return parts.withColumn(name, total.cast("long")).drop("_part")


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """Add ``name``: numbers from 0 without gaps, in no particular order."""
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", _PARTITION_BITS).cast("int")
    totals = {r[0]: r[1] for r in rows.groupBy(part).count().collect()}
    within = F.col("_row").bitwiseAND(F.lit((1 << _PARTITION_BITS) - 1))
    return rows.withColumn(name, F.get(_starts(totals), part) + within).drop("_row")
