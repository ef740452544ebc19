"""Passages that a text takes over word for word from an earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 8


def borrowed_passages(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Longest runs of tokens that lie in windows already used by an earlier text.

    ``texts`` has ``id``, ``at`` (what orders the texts; ties by ``id``) and
    ``tokens``. Returns ``id``, ``start`` (from 1), ``n_tokens``, ``passage``
    and ``first_id``, the earliest text with the passage's first window.

    The windows are shuffled once. Each then sees only the earliest text among
    its equals, so a window that many texts repeat never pairs them.
    """
    last = F.size("tokens") - window + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), last))
    windows = texts.select("id", "at", F.explode(F.transform(starts, lambda i: F.struct(
        i.alias("start"), F.unhex(F.md5(F.array_join(F.slice("tokens", i, window), " "))).alias("window")))).alias("w")).select("id", "at", "w.*")
    first = F.min(F.struct("at", "id")).over(Window.partitionBy("window"))
    borrowed = windows.withColumn("first_id", first["id"]).where(F.col("first_id") != F.col("id")).select("id", "start", "first_id")

    # A window that starts behind the end of the one before it, with at least one token between them, opens a new passage.
    in_order = Window.partitionBy("id").orderBy("start")
    opens = F.coalesce(F.col("start") - F.lag("start").over(in_order) > window, F.lit(True))
    runs = (borrowed.withColumn("opens", opens.cast("int")).withColumn("passage", F.sum("opens").over(in_order))
            .groupBy("id", "passage").agg(F.min(F.struct("start", "first_id")).alias("first"), F.max("start").alias("last"))
            .select("id", F.col("first.start").alias("start"), (F.col("last") + window - F.col("first.start")).cast("int").alias("n_tokens"), "first.first_id"))
    return runs.join(texts.select("id", "tokens"), "id").select(
        "id", "start", "n_tokens", F.array_join(F.slice("tokens", F.col("start"), F.col("n_tokens")), " ").alias("passage"), "first_id")
