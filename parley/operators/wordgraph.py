"""Importance of words in the graph of words that stand beside each other."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.session import materialize

# Steps between written intermediate ranks, which keep plans and lineages short.
STEPS_PER_PLAN = 4


def word_importance(pairs: DataFrame, damping: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
    """PageRank of the words in ``left``, ``right`` (repeats counted), linked
    both ways: ``word``, ``importance``, ``n_neighbours``.

    Links go both ways, so the ranks solve a symmetric system whose spectrum
    lies within the damping factor. Chebyshev's recurrence then gains about a
    quarter of a decimal digit per step, almost four times as much as plain
    iteration, and the number of steps follows from ``tolerance`` alone.
    """
    counts = pairs.groupBy("left", "right").agg(F.count(F.lit(1)).alias("n"))
    ends = F.explode(F.array(F.struct(F.col("left").alias("word"), F.col("right").alias("other")),
                             F.struct(F.col("right").alias("word"), F.col("left").alias("other"))))
    links = materialize(counts.select(ends.alias("link"), "n").groupBy("link").agg(F.sum("n").alias("n")).select("link.*", "n"))
    words = links.groupBy("word").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("n_neighbours"))
    n_words, n_links = words.agg(F.count(F.lit(1)), F.sum("total")).first()
    if not n_words:
        return words.select("word", F.lit(0.0).alias("importance"), "n_neighbours")
    start = (1 - damping) / n_words
    # What words without a jump would settle at: their share of all links.
    share = (F.col("total") / F.lit(float(n_links))).alias("rank")
    links = materialize(links.join(words, "word").select("word", "other", (damping * F.col("n") / F.col("total")).alias("part")))
    ranks = materialize(words.select("word", "n_neighbours", share, F.lit(0.0).alias("before")))

    gain = damping / (1 + math.sqrt(1 - damping ** 2))
    factor = 1.0
    for step in range(1, math.ceil(math.log(tolerance) / math.log(gain)) + 1):
        passed = links.join(ranks.select("word", "rank"), "word").groupBy(F.col("other").alias("word")).agg(F.sum(F.col("rank") * F.col("part")).alias("passed"))
        moved = F.lit(factor) * (F.col("passed") + start - F.col("before")) + F.col("before")
        ranks = ranks.join(passed, "word").select("word", "n_neighbours", moved.alias("rank"), F.col("rank").alias("before"))
        factor = 1 / (1 - damping ** 2 / 2) if step == 1 else 1 / (1 - damping ** 2 * factor / 4)
        if step % STEPS_PER_PLAN == 0:
            ranks = materialize(ranks)
    return ranks.select("word", F.col("rank").alias("importance"), "n_neighbours")
