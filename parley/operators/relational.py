"""Relational operators: word pairs, keyed groups, joins and set operations."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_combinations(words: Column) -> Column:
    """Every (words[i], words[j]) with i < j as structs (i, j, left, right),
    ordered by i then j. k words give k(k-1)/2 pairs; null stays null.

    Per-row quadratic, bounded by the list length; no shuffle.
    """
    def from_position(x: Column, i: Column) -> Column:
        rest = F.slice(words, i + 2, F.greatest(F.size(words) - i - 1, F.lit(0)))
        return F.transform(rest, lambda y, k: F.struct(
            i.alias("i"), (i + k + 1).alias("j"), x.alias("left"), y.alias("right")))

    return F.flatten(F.transform(words, from_position))


def pairs_only(pairs: Column) -> Column:
    """Drop the positions from :func:`pair_combinations` output."""
    return F.transform(pairs, lambda p: F.struct(p["left"].alias("left"), p["right"].alias("right")))


def first_pair(words: Column) -> tuple[Column, Column]:
    """(words[0], words[1]); callers filter lists with fewer than two words."""
    return F.get(words, 0), F.get(words, 1)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as a value (like an RDD key join)."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def parity(value: Column) -> Column:
    """'even' / 'odd' for integers (negatives included), null for null."""
    return F.when(value % 2 == 0, F.lit("even")).when(value.isNotNull(), F.lit("odd"))


def frequent_sets(lists: DataFrame, least_share: float) -> DataFrame:
    """Sets of at least two items found together in at least ``least_share``
    of all rows: ``words`` in byte order and ``n_lists``.

    ``lists`` has one column ``words``, arrays without repeats or nulls; a null
    or empty one counts as a row. Found by parallel FP-growth, whose work is
    dealt out by item.
    """
    rows = lists.select(F.coalesce("words", F.array()).alias("words"))
    # A little below the share, so that rounding can't lose a set that just reaches it.
    found = FPGrowth(itemsCol="words", minSupport=least_share * (1 - 1e-9)).fit(rows).freqItemsets
    return (found.where((F.size("items") > 1) & (F.col("freq") >= least_share * (1 - 1e-12) * rows.count()))
            .select(F.array_sort("items").alias("words"), F.col("freq").alias("n_lists")))
