"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Each document gets a 64-bit fingerprint; documents whose fingerprints differ
in few bits are linked, and linked documents form a group. All pairs within
the distance are found exactly, without comparing every pair:

* The 64 bits are cut into three blocks. Two fingerprints within distance
  ``d`` differ in at most ``d // 3`` bits of at least one block.
* Each block has a vantage-point tree: a level splits the fingerprints by
  their Hamming distance to that level's vantage point. By the triangle
  inequality a near fingerprint can lie across the split only if its distance
  is within ``d // 3`` of it, so only those near the boundary enter both sides.
* A leaf is one group of a Spark shuffle; its fingerprints are compared on
  all 64 bits.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.llm.components import connected_components
from parley.session import materialize

BLOCKS = ((0, 21), (21, 21), (42, 22))
LEAF_SIZE = 4096
SAMPLE_SIZE = 4096
_SLICE = 1 << 16


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """SimHash of a text's word shingles, as an unsigned 64-bit integer.

    Words are split at ASCII white space and A-Z is lower-cased. A text of
    fewer words than a shingle is one shingle; null or wordless text gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    ones = np.zeros(64, np.int64)
    for at in range(0, total, _SLICE):
        n = min(_SLICE, total - at)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(shingles), seed) for _ in range(n)), np.dtype("<u8"), n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """The fingerprint as a signed long column."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return prints(text)


class VantageTrees:
    """One vantage-point tree for each block of bits, built from a sample."""

    def __init__(self, sample: np.ndarray, levels: int, reach: int):
        self.reach = reach
        self.trees = []
        for shift, width in BLOCKS:
            mask = np.uint64((1 << width) - 1)
            bits = np.unique(sample >> np.uint64(shift) & mask)
            points = bits[np.linspace(0, len(bits) - 1, levels).astype(int)] if levels and len(bits) else bits[:0]
            splits = [int(np.median(np.bitwise_count(bits ^ p))) for p in points]
            self.trees.append((np.uint64(shift), mask, points, splits))

    def leaves(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every leaf that each fingerprint enters: leaf numbers, fingerprints."""
        out = []
        for number, (shift, mask, points, splits) in enumerate(self.trees):
            leaf, held = np.full(len(prints), number, np.int64), prints
            for point, split in zip(points, splits):
                distance = np.bitwise_count((held >> shift & mask) ^ point).astype(int)
                near, far = distance <= split, distance > split - self.reach
                leaf = np.concatenate([leaf[near] * 2, leaf[far] * 2 + 1])
                held = np.concatenate([held[near], held[far]])
            out.append((leaf * len(self.trees) + number, held))
        return np.concatenate([x for x, _ in out]), np.concatenate([x for _, x in out])


def near_links(prints: np.ndarray, max_distance: int) -> np.ndarray:
    """Links (n x 2) that connect the same groups of distinct ``prints`` as all
    pairs within ``max_distance`` do, at most one link for each fingerprint."""
    prints = np.unique(prints)
    paired = np.zeros(len(prints), bool)
    rows = max(1, (1 << 20) // max(1, len(prints)))
    for at in range(0, len(prints), rows):
        block = prints[at:at + rows]
        near = np.bitwise_count(block[:, None] ^ prints[None, at:]) <= max_distance
        near[np.arange(len(block)), np.arange(len(block))] = False
        paired[at:at + rows] |= near.any(axis=1)
        paired[at:] |= near.any(axis=0)
    rest, links = prints[paired], []
    while len(rest):
        root, queue, rest = rest[0], [rest[0]], rest[1:]
        while queue and len(rest):
            near = np.bitwise_count(rest ^ queue.pop()) <= max_distance
            if near.any():
                found, rest = rest[near], rest[~near]
                queue.extend(found)
                links.append(np.stack([found, np.full(len(found), root)], axis=1))
    return np.concatenate(links) if links else np.empty((0, 2), np.uint64)


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` joining all distinct fingerprints (column
    ``fingerprint``) within ``max_distance`` bits, directly or over others."""
    prints = prints.select("fingerprint").distinct()
    total = prints.count()
    sample = prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE_SIZE).toPandas()["fingerprint"]
    # A level leaves about six tenths of the fingerprints on either side.
    levels = max(0, math.ceil(math.log(max(total, 1) / LEAF_SIZE) / math.log(1 / 0.6)))
    trees = VantageTrees(sample.to_numpy(np.int64).view(np.uint64), levels, max_distance // len(BLOCKS))

    def deal(frames):
        for frame in frames:
            leaf, held = trees.leaves(frame["fingerprint"].to_numpy(np.int64).view(np.uint64))
            yield pd.DataFrame({"leaf": leaf, "fingerprint": held.view(np.int64)})

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        found = near_links(frame["fingerprint"].to_numpy(np.int64).view(np.uint64), max_distance)
        return pd.DataFrame(np.ascontiguousarray(found).view(np.int64), columns=["a", "b"])

    return (prints.mapInPandas(deal, "leaf long, fingerprint long")
            .groupBy("leaf").applyInPandas(compare, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints that differ in at most ``max_distance`` bits. Documents of
    equal fingerprint are linked, those without words (fingerprint 0)
    included; rows with a null ``doc_id`` are grouped but never name a group.
    """
    prints = materialize(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")))
    first = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = connected_components(fingerprint_links(first, max_distance)).withColumnRenamed("node", "fingerprint")
    grouped = materialize(first.join(groups, "fingerprint").select("fingerprint", "root", "first"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("smallest"))
    # Written out, so that the join below reads plain rows on both sides and
    # Spark can split the rows of a fingerprint that many documents share.
    named = materialize(
        first.join(grouped.join(smallest, "root").select("fingerprint", "smallest"), "fingerprint", "left")
        .select("fingerprint", F.coalesce("smallest", "first").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
