"""Benchmark decontamination by size-partitioned containment search.

A document is contaminated by a benchmark item if it holds at least a given
share of the item's word shingles. Documents are far longer than items, so
their Jaccard similarity says nothing; containment is searched instead:

* Items are partitioned by size. Within a partition every item is sketched by
  its smallest MinHash values; the partition's largest size sets how many, such
  that a document holding the wanted share must hold one of them.
* The shingle hashes of every document are joined to the table of sketches.
* Documents and items that meet there are verified by exact containment of
  the item's shingles in the document's whole text.

Neither documents nor items pass through the driver. Spark broadcasts the
sketches while they are small and shuffles both sides by shingle beyond that.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Texts whose hashes a task holds at a time.
ROWS_AT_ONCE = 500

_WORD = re.compile(r"\w+")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    """The distinct runs of ``size`` lower-cased words; of a shorter text, all its words."""
    words = words_of(text)
    size = min(size, len(words))
    return set(zip(*(words[i:] for i in range(size)))) if size else set()


class WordHashes(dict):
    """Hashes of words, each computed once."""

    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def shingle_hashes(self, words: list[str], size: int) -> np.ndarray:
        """The distinct hashes, ascending, of all runs of ``size`` words."""
        hashed = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        runs = max(0, len(words) - size + 1)
        total = np.full(runs, size, np.uint64)
        for k in range(size):
            total = (total ^ hashed[k:k + runs]) * _MULTIPLIER
            total ^= total >> np.uint64(32)
        return np.unique(total)


def sketch(text: str | None, size: int, min_containment: float) -> tuple[int, np.ndarray]:
    """An item's shingle length and its smallest shingle hashes: so many that
    whoever holds the wanted share of its shingles holds one of them."""
    words = words_of(text)
    size = min(size, len(words))
    if not size:
        return 0, np.empty(0, np.uint64)
    hashes = WordHashes().shingle_hashes(words, size)
    largest = (1 << len(hashes).bit_length()) - 1
    return size, hashes[:largest - math.ceil(min_containment * largest) + 1]


def _held_items(docs: DataFrame, benchmark: DataFrame, shingle_words: int, min_containment: float) -> DataFrame:
    """``doc_id``, ``content`` (a hash of the text), ``item_id``, ``shared`` and
    ``containment`` for every item that a row of ``docs`` holds."""
    def sketch_items(frames):
        for frame in frames:
            sketches = [sketch(t, shingle_words, min_containment) for t in frame["item"]]
            yield pd.DataFrame({"key": frame["key"], "width": [w for w, _ in sketches], "hashes": [h.view(np.int64) for _, h in sketches]})

    items = (benchmark.select("item_id", F.col("text").alias("item")).where(F.col("item").isNotNull()).distinct()
             .withColumn("key", F.xxhash64("item_id", "item")))
    sketches = items.select("key", "item").mapInPandas(sketch_items, "key long, width int, hashes array<long>").where("width > 0")
    # At most as many lengths as a shingle has words.
    widths = sorted(r["width"] for r in sketches.select("width").distinct().collect())

    def hash_texts(frames):
        for frame in frames:
            known = WordHashes()
            for at in range(0, len(frame), ROWS_AT_ONCE):
                part = frame.iloc[at:at + ROWS_AT_ONCE]
                hashes = [np.concatenate([known.shingle_hashes(words, w) for w in widths]).view(np.int64) for words in map(words_of, part["text"])]
                yield pd.DataFrame({"content": part["content"].to_numpy(), "hashes": hashes})

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("content")).where(F.col("text").isNotNull())
    if not widths:
        return texts.limit(0).selectExpr("doc_id", "content", "0L AS item_id", "0 AS shared", "0D AS containment")
    met = (texts.select("content", "text").mapInPandas(hash_texts, "content long, hashes array<long>")
           .select("content", F.explode("hashes").alias("shingle"))
           .join(sketches.select("key", F.explode("hashes").alias("shingle")), "shingle")
           .select("content", "key").distinct().join(items, "key"))

    @F.pandas_udf("int")
    def shared(texts: pd.Series, items: pd.Series) -> pd.Series:
        counts, last, held = [], None, {}
        for text, item in zip(texts, items):
            own = shingles(item, shingle_words)
            width = len(next(iter(own)))
            if text != last:
                last, held = text, {}
            if width not in held:
                words = words_of(text)
                held[width] = set(zip(*(words[i:] for i in range(width))))
            counts.append(len(own & held[width]))
        return pd.Series(counts, dtype="int32")

    @F.pandas_udf("int")
    def size(items: pd.Series) -> pd.Series:
        return pd.Series([len(shingles(item, shingle_words)) for item in items], dtype="int32")

    return (texts.join(met, "content")
            .select("doc_id", "content", "item_id", shared("text", "item").alias("shared"), size("item").alias("size"))
            .where(F.col("shared") >= min_containment * F.col("size"))
            .select("doc_id", "content", "item_id", "shared", (F.col("shared") / F.col("size")).alias("containment")))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, shingle_words: int = SHINGLE_WORDS,
                           min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``doc_id``, ``item_id``, ``shared`` shingles and ``containment`` for every
    benchmark item that a document holds.

    Words are compared without case and punctuation. Null and wordless texts
    and items match nothing; texts of any length are searched whole; repeated
    rows are reported once.
    """
    return _held_items(docs, benchmark, shingle_words, min_containment).drop("content").distinct()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, shingle_words: int = SHINGLE_WORDS,
                      min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns.
    Of rows that share an id only those whose own text holds one go."""
    held = _held_items(docs, benchmark, shingle_words, min_containment).select(F.col("doc_id").alias("id"), "content").distinct()
    return docs.join(held, docs["doc_id"].eqNullSafe(held["id"]) & (F.xxhash64(docs["text"]) == held["content"]), "left_anti")
