"""Approximate nearest neighbours by collision-counting hashing.

Every hash function is one random projection, kept as a sorted array. A query
opens a window around its own value in each array and widens all windows
step by step (virtual rehashing). Vectors that fall into enough windows at once
are near with high chance and are verified on the original vectors.
"""

from __future__ import annotations

import math
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 120
COLLISION_SHARE = 0.5
MIN_CANDIDATES = 0.2
WIDEN = 1.1
STEPS = 63
# Vectors share an index only if none is more than this many times longer than another.
LENGTH_RATIO = 2.0
VECTORS_PER_BLOCK = 10_000
QUERIES_PER_BLOCK = 5_000


class CollisionIndex:
    """Sorted projections of a block of vectors.

    For inner products every vector is scaled by ``longest``, the length of
    the longest one, and lifted to the unit sphere by one more component;
    there the nearest vector to a query has the largest inner product.
    """

    def __init__(self, vectors: np.ndarray, longest: float, projections: int = PROJECTIONS, seed: int = 17):
        scaled = vectors / longest
        rest = np.sqrt(np.maximum(0.0, 1.0 - (scaled ** 2).sum(axis=1)))
        self.lines = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, projections))
        values = np.column_stack([scaled, rest]) @ self.lines
        self.widest = np.abs(values).max(initial=0.0) + np.linalg.norm(self.lines, axis=0).max()
        # The arrays lie end to end, too far apart for a window to reach the next, so that one search serves all.
        self.shift = np.arange(projections) * 3 * self.widest
        self.values = (np.sort(values, axis=0) + self.shift).T.ravel()
        # Each vector's place in every array, in as few bytes as hold it.
        self.places = np.empty((projections, len(vectors)), np.min_scalar_type(len(vectors)))
        np.put_along_axis(self.places, np.argsort(values, axis=0, kind="stable").T, np.arange(len(vectors), dtype=self.places.dtype)[None], axis=1)
        self.gaps = np.empty_like(self.places)

    def candidates(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Positions of vectors that collide with ``query`` in enough windows:
        at least ``wanted`` of them, or all vectors if there are fewer."""
        projections, size = self.places.shape
        if size <= wanted:
            return np.arange(size)
        centre = np.append(query / np.linalg.norm(query), 0.0) @ self.lines + self.shift
        starts = np.arange(projections) * size

        def colliding(step: int) -> np.ndarray:
            reach = self.widest / WIDEN ** (STEPS - step)
            first, end = ((np.searchsorted(self.values, centre + side) - starts).astype(self.places.dtype)[:, None] for side in (-reach, reach))
            # Unsigned places before the window wrap around and lie beyond its end.
            inside = np.subtract(self.places, first, out=self.gaps) < end - first
            return inside.view(np.uint8).sum(axis=0, dtype=np.min_scalar_type(projections)) >= COLLISION_SHARE * projections

        # Each window holds the narrower ones, so the first step with enough vectors is found by bisection.
        return np.flatnonzero(colliding(bisect_left(range(STEPS), wanted, key=lambda step: np.count_nonzero(colliding(step)))))


def length_bands(vectors: np.ndarray) -> list[np.ndarray]:
    """Positions of the vectors, dealt into bands of similar length. Scaled by
    a much longer vector, the others would shrink to one point that no
    projection can tell apart."""
    lengths = np.log(np.hypot.reduce(vectors, axis=1)) / np.log(LENGTH_RATIO)
    bands = np.floor(lengths.max() - lengths)
    return [np.flatnonzero(bands == band) for band in np.unique(bands)]


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null or zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables hold ``vec_id`` and ``embedding``. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double
    precision; ties go to the smaller id. A query never finds its own id.
    Vectors that are null, zero or hold null or non-finite components, those
    without an id and those of another dimension than most take no part; rows
    that share an id count once.
    """
    def prepared(table: DataFrame) -> DataFrame:
        return (table.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
                .groupBy("vec_id").agg(F.min(F.col("embedding").cast("array<double>")).alias("embedding")))

    vectors, queries = prepared(vectors), prepared(queries)
    facts = vectors.agg(F.count("*").alias("n"), F.mode(F.size("embedding")).alias("width")).first()
    width = facts["width"] or 0
    vector_blocks = max(1, math.ceil(facts["n"] / VECTORS_PER_BLOCK))
    query_blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (table.where(F.size("embedding") == width)
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            ids, block = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy())
            bands = [(band, CollisionIndex(block[band], np.linalg.norm(block[band], axis=1).max()), 5 * k + math.ceil(MIN_CANDIDATES * len(band)))
                     for band in length_bands(block)]
            for query_id, query in zip(asked["vec_id"], asked["embedding"]):
                near = np.concatenate([band[index.candidates(query, wanted)] for band, index, wanted in bands])
                near = near[ids[near] != query_id]
                scores = block[near] @ query
                best = np.lexsort((ids[near], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["query_id", "vec_id", "score"])

    keys = ["vector_block", "query_block"]
    found = (dealt(vectors, "vector_block", vector_blocks, "query_block", query_blocks).groupBy(*keys)
             .cogroup(dealt(queries, "query_block", query_blocks, "vector_block", vector_blocks).groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
