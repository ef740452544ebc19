"""Packing documents into training sequences of a fixed token capacity.

Documents are tokenized and cut into pieces no longer than a sequence. The
number of different piece lengths is at most the capacity, whatever the size
of the corpus, so the packing itself is planned on the histogram of lengths:
bin completion builds one pattern of lengths at a time around the longest
piece left and repeats it as often as the histogram allows. Spark then gives
every piece its rank among those of its length, which names its place.
"""

from __future__ import annotations

import base64
import math
import re
from bisect import bisect_left
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.session import materialize

# Splits text before byte-pair merging: contractions, words, numbers, other
# characters (each with a leading space), white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space that the split pattern would step back over character by
# character, deeper than the encoder's stack reaches. Such a run is one token
# group up to its last character, which belongs to the word after it.
_LONG_SPACE = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}")

# Branches that the search for a packing may look at, and completions that it
# keeps for each branch, beyond which it settles for the best found.
SEARCH_NODES = 2000
COMPLETIONS = 6
# Every so many branches the rest is packed by best fit, which may be a better solution.
CLOSE_EVERY = 20


@lru_cache(maxsize=4)
def _encoding(ranks_path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str, ranks_path: str) -> list[int]:
    """The byte-pair tokens of a text of any length."""
    ids: list[int] = []
    at = 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += _encoding(ranks_path).encode_ordinary(text[at:run.start()])
        ids += _encoding(ranks_path, r"\s+").encode_ordinary(text[run.start():end])
        at = end
    return ids + _encoding(ranks_path).encode_ordinary(text[at:])


def token_pieces(docs: DataFrame, ranks_path: str, end_token: int, capacity: int) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids`` for every document.

    A document is its text's tokens and ``end_token``; a null text is empty.
    One longer than ``capacity`` is cut into full pieces, the first of which
    may be shorter. ``ids`` holds the token ids as little-endian 32-bit
    unsigned integers. ``ranks_path`` is a byte-pair rank file that every
    executor can open.
    """
    def cut(frames):
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = np.array(token_ids(text or "", ranks_path) + [end_token], "<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc_id, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Best-fit decreasing on a histogram: (copies, lengths) patterns."""
    bins: dict[int, Counter] = {}
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            room = next((r for r in range(size, capacity) if bins.get(r)), None)
            if room is None:
                fill = capacity // size
                for lengths, copies in (((size,) * fill, left // fill), ((size,) * (left % fill), int(left % fill > 0))):
                    if copies:
                        bins.setdefault(capacity - sum(lengths), Counter())[lengths] += copies
                break
            lengths, copies = next(iter(bins[room].items()))
            used = min(left, copies)
            bins[room][lengths] -= used
            bins[room] += Counter()
            bins.setdefault(room - size, Counter())[*lengths, size] += used
            left -= used
    return [(copies, lengths) for found in bins.values() for lengths, copies in found.items()]


def completions(counts: dict[int, int], sizes: list[int], room: int, keep: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` from ``counts``, least waste first.

    A filling is dominated if a longer available length would still fit in
    place of one of its own; so the last length is always the longest that
    fits. The search stops at ``keep`` fillings without waste.
    """
    found: dict[tuple[int, ...], int] = {}
    budget, full = 64 * keep, 0

    def extend(chosen: tuple[int, ...], left: int, at: int) -> None:
        nonlocal budget, full
        final = True
        for k in range(max(at, bisect_left(sizes, -left, key=lambda s: -s)), len(sizes)):
            if chosen.count(sizes[k]) == counts[sizes[k]]:
                continue
            final = False
            if budget <= 0 or full >= keep:
                return
            budget -= 1
            extend((*chosen, sizes[k]), left - sizes[k], k)
        if final:
            found[chosen] = left
            full += not left

    extend((), room, 0)
    return sorted(found, key=lambda lengths: (found[lengths], len(lengths), lengths))[:keep]


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Pack a histogram of lengths into as few bins as the search finds:
    (copies, lengths) patterns.

    Depth-first bin completion: each step fills a bin around the longest
    length left, by one of its undominated completions. Best fit gives the
    first solution, and a branch ends when its waste leaves no way to beat
    the best solution so far. A completion is first repeated while the
    histogram allows it, then tried once.
    """
    total = sum(size * n for size, n in counts.items())
    least = math.ceil(total / capacity)
    best = best_fit(counts, capacity)
    fewest = sum(n for n, _ in best)
    stack: list[tuple[dict[int, int], int, int, tuple | None]] = [(dict(counts), 0, 0, None)]
    nodes = 0
    while stack and fewest > least and nodes < SEARCH_NODES:
        left, bins, waste, path = stack.pop()
        nodes += 1
        if waste > (fewest - 1) * capacity - total:
            continue
        if not left:
            best, fewest = [], bins
            while path:
                (pattern, path) = path
                best.append(pattern)
            continue
        if nodes % CLOSE_EVERY == 1:
            rest = best_fit(left, capacity)
            if bins + sum(n for n, _ in rest) < fewest:
                best, fewest, at = list(rest), bins + sum(n for n, _ in rest), path
                while at:
                    (pattern, at) = at
                    best.append(pattern)
        longest = max(left)
        others = left | {longest: left[longest] - 1}
        sizes = sorted((s for s in others if others[s]), reverse=True)
        for filling in reversed(completions(others, sizes, capacity - longest, COMPLETIONS)):
            lengths = (longest, *filling)
            need = Counter(lengths)
            for copies in sorted({1, min(left[s] // n for s, n in need.items())}):
                rest = {s: n - copies * need[s] for s, n in left.items() if n > copies * need[s]}
                stack.append((rest, bins + copies, waste + copies * (capacity - sum(lengths)), ((copies, lengths), path)))
    return best


def _places(plan: list[tuple[int, tuple[int, ...]]]) -> dict[int, np.ndarray]:
    """For each length the runs of its ranks: first rank, first sequence, offset."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    taken: Counter = Counter()
    sequence = 0
    for copies, lengths in plan:
        offset = 0
        for size in lengths:
            runs.setdefault(size, []).append((taken[size], sequence, offset))
            taken[size] += copies
            offset += size
        sequence += copies
    return {size: np.array(found, np.int64) for size, found in runs.items()}


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to
    ``capacity``; other columns are carried along.

    Every sequence is filled from offset 0 without gaps. Ranks are counted
    within a length and partition, so equal lengths never meet in one task.
    """
    rows = materialize(pieces.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    counts = materialize(rows.groupBy("length", "_part").agg(F.count("*").alias("_n")))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = _places(plan_bins(histogram, capacity))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.empty((len(length), 2), np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        for size in np.unique(lengths):
            at = lengths == size
            runs = places[int(size)]
            run = runs[np.searchsorted(runs[:, 0], ranks[at], side="right") - 1]
            out[at] = np.stack([run[:, 1] + ranks[at] - run[:, 0], run[:, 2]], axis=1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    rank = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1
    return (rows.withColumn("_rank", rank).join(firsts, ["length", "_part"])
            .withColumn("_place", place("length", F.col("_first") + F.col("_rank")))
            .select(*pieces.columns, "_place.*"))
