"""Mixing sources to target sizes by weighted sampling without replacement.

A source's target is met in whole passes over its documents first. What is
left of it goes to documents drawn by Efraimidis and Spirakis' method: each
document gets an exponentially distributed key, shorter for a higher quality,
and the smallest keys are taken until the rest of the target is used up.
Everything runs in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.operators.ranking import running_total
from parley.session import materialize

MOST_PASSES = 3
_RANDOM_BITS = 52


def word_count(text: Column) -> Column:
    """Words of a text between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sources: DataFrame, most_passes: int = MOST_PASSES) -> DataFrame:
    """Add ``target`` to rows of ``source``, ``size`` and ``weight``, a whole number above 0.

    The targets share the sum of all sizes by weight. None is above
    ``most_passes`` times its source's size; what a full source can't take is
    shared among the others by weight again. Sources are sorted by the share
    at which they fill up, so that running totals tell which ones do.
    """
    full = F.col("size") * most_passes
    rows = sources.withColumns({"_full": full, "_at": full / F.col("weight")})
    order = [F.col("_at"), F.col("source").asc_nulls_last()]
    rows = running_total(running_total(rows, order, F.col("_full"), "_full_before"), order, F.col("weight"), "_weight_before")
    total, weight = rows.agg(F.sum("size"), F.sum("weight")).first()
    needed = F.col("_full_before") + F.col("_at") * (F.lit(weight) - F.col("_weight_before"))
    rows = rows.withColumn("_fills", needed <= F.lit(total))
    taken, left = rows.agg(F.sum(F.when(F.col("_fills"), F.col("_full"))), F.sum(F.when(~F.col("_fills"), F.col("weight")))).first()
    share = ((total or 0) - (taken or 0)) / left if left else 0.0
    target = F.when(F.col("_fills"), F.col("_full")).otherwise(F.least("_full", F.col("weight") * share))
    return rows.select(*sources.columns, target.cast("double").alias("target"))


def draw_key(quality: Column, *identity: Column, seed: int = 0) -> Column:
    """A random key that is the same in every run: exponentially distributed,
    with ``quality`` as its rate. No or zero quality comes last."""
    bits = F.xxhash64(F.lit(seed), *identity).bitwiseAND(F.lit((1 << _RANDOM_BITS) - 1))
    chance = (bits + F.lit(0.5)) / F.lit(float(1 << _RANDOM_BITS))
    return F.when(quality > 0, -F.log(chance) / quality).otherwise(F.lit(float("inf")))


def mix_sources(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """How much of each document the mix takes.

    ``docs`` has ``doc_id``, ``source``, ``size`` (never null) and ``key``
    (see :func:`draw_key`); ``targets`` has one row per source with ``source``,
    ``size`` and ``target``. Returns ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``passes`` (whole passes over the source) and
    ``taken``: the size taken in all. The document at which a target ends is
    taken up to it, so every source meets its target to the nearest unit.
    Null is a source like any other; documents of size 0 take nothing.

    Documents are sorted by source and key over all partitions. A large source
    spans many, each of which starts its sum where the one before it ends.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # null as a value that joins
    order = [F.col("source"), F.col("key"), F.col("doc_id"), F.col("size")]
    rows = materialize(docs.select("doc_id", named.alias("source"), "size", "key")
                       .repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part", "source").agg(F.sum("size").alias("part_size"))
             .select("part", "source", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("start")))
    known = targets.select(named.alias("source"), F.col("size").alias("source_size"), "target")
    known = known.withColumn("passes", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    known = known.withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
    parts = materialize(parts.join(known, "source"))
    sofar = Window.partitionBy("part", "source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("start") + F.sum("size").over(sofar) - F.col("size")
    drawn = F.greatest(F.lit(0), F.least("size", F.col("rest") - before))
    return rows.join(parts, ["part", "source"]).select(
        "doc_id", F.when(F.col("source") != "", F.substr("source", F.lit(2))).alias("source"), "size", "source_size", "target",
        "passes", (F.col("passes") * F.col("size") + drawn).cast("long").alias("taken"))
