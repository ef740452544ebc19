"""Connected components of a link table, computed by Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node named in ``links`` (two long columns).

    Alternates the large-star and small-star steps: every node's larger
    neighbours, then its smaller ones, are attached to its smallest
    neighbour, until each component is a star around its smallest node. The
    number of steps grows with the logarithm of the longest chain. Every step
    is written to the checkpoint folder; neighbours are only ever reduced to
    their minimum, never gathered.
    """
    a, b = links.columns
    edges = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = materialize(_small_star(_large_star(edges)))
    return edges.union(edges.select("root", "root").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    return (both.join(least, "node").where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").where(F.col("root") != F.col("least")).select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least).distinct()
