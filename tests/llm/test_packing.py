import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from parley.llm.packing import best_fit, pack_pieces, plan_bins, token_ids, token_pieces


def _fewest(sizes, capacity):
    """Brute force over assignments in order, with symmetry broken."""
    best = len(sizes)

    def place(k, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if k == len(sizes):
            best = len(bins)
            return
        for i in range(len(bins)):
            if bins[i] + sizes[k] <= capacity:
                place(k + 1, bins[:i] + [bins[i] + sizes[k]] + bins[i + 1:])
        place(k + 1, bins + [sizes[k]])

    place(0, [])
    return best


def _check_plan(plan, counts, capacity):
    used = Counter()
    for copies, lengths in plan:
        assert sum(lengths) <= capacity
        for size in lengths:
            used[size] += copies
    assert used == Counter(counts)
    return sum(copies for copies, _ in plan)


def test_plan_is_optimal_on_small_inputs():
    rng = random.Random(3)
    for _ in range(60):
        sizes = sorted((rng.randint(3, 30) for _ in range(9)), reverse=True)
        assert _check_plan(plan_bins(Counter(sizes), 40), Counter(sizes), 40) == _fewest(sizes, 40)


def test_plan_of_a_large_histogram_is_nearly_full():
    rng = random.Random(4)
    counts = Counter(min(1024, int(rng.lognormvariate(6, 1)) + 1) for _ in range(50_000))
    bins = _check_plan(plan_bins(counts, 1024), counts, 1024)
    assert bins <= _check_plan(best_fit(counts, 1024), counts, 1024)
    assert bins <= -(-sum(s * n for s, n in counts.items()) // 1024) * 1.002 + 1


@pytest.fixture(scope="module")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return folder


def test_pieces_round_trip(spark, tokenizer_dir):
    # Invented texts for the test.
    texts = ["Hello  world\n\n it's 2024!", None, "", "Grüße, señor\t…  \n", "word " * 3000, "same", "same", "x" * 5000]
    docs = spark.createDataFrame([(i if i != 5 else None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    pieces = token_pieces(docs, f"{tokenizer_dir}/byte_bpe_50k.tiktoken", 2, 64)
    rows = pack_pieces(pieces, 64).collect()
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == (i if i != 5 else None)), key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(bytes(r["ids"]), "<u4") for r in own])
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r["start"] for r in own] == [0, *itertools.accumulate(r["length"] for r in own)][:-1]
        assert all(r["length"] == 64 for r in own[1:])
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [0, *itertools.accumulate(n for _, n in parts)][:-1]
        assert sum(n for _, n in parts) <= 64
    assert pack_pieces(token_pieces(docs.limit(0), f"{tokenizer_dir}/byte_bpe_50k.tiktoken", 2, 64), 64).count() == 0


def test_very_long_runs_of_space(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    for text in ("a" + " " * 3_000_000 + "b", "\n" * 150_000, "x" + "\t " * 80_000 + "\n.", " " * 120_000 + "\x1c" + " " * 120_000 + "'s"):
        assert token_ids(text, f"{tokenizer_dir}/byte_bpe_50k.tiktoken") == tokenizer.encode(text, add_special_tokens=False).ids
