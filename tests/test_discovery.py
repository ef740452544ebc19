"""Exploring the speeches, against plain-Python statements of each job."""

import math
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from parley.operators import borrowing, wordgraph
from parley.plans.speech_text import main_speaker_text, strip_speech_asides


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _vectors(docs):
    df = Counter(t for terms in docs.values() for t in set(terms))
    out = {}
    for i, terms in docs.items():
        weights = {t: n * math.log((len(docs) + 1) / (df[t] + 1)) for t, n in Counter(terms).items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        if norm:
            out[i] = {t: w / norm for t, w in weights.items()}
    return out


def _cosine(a, b):
    return sum(w * b.get(t, 0.0) for t, w in a.items())


def _check_neighbours(rows, vectors, k):
    """Similarities are right, ranks fall, and nearly all have nearly the best neighbours."""
    found = defaultdict(list)
    for i, rank, other, similarity in sorted(rows):
        found[i].append(other)
        assert rank == len(found[i]) <= k and other != i and other not in found[i][:-1]
        assert similarity == pytest.approx(_cosine(vectors[i], vectors[other]), rel=1e-6)
    good = total = 0
    for i, own in vectors.items():
        best = sorted((s for j, v in vectors.items() if j != i and (s := _cosine(own, v)) > 0), reverse=True)[:k]
        if best:
            total += 1
            good += sum(_cosine(own, vectors[j]) for j in found[i]) >= 0.9 * sum(best)
        else:
            assert not found[i]
    assert good >= 0.9 * total


def _shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def _borrowed(texts, n):
    """texts: id -> (at, tokens)."""
    first = {}
    for i in sorted(texts, key=lambda i: (texts[i][0], i)):
        for k in range(len(texts[i][1]) - n + 1):
            first.setdefault(tuple(texts[i][1][k:k + n]), i)
    out = set()
    for i, (_, tokens) in texts.items():
        taken = {k: first[tuple(tokens[k:k + n])] for k in range(len(tokens) - n + 1) if first[tuple(tokens[k:k + n])] != i}
        covered = {p for k in taken for p in range(k, k + n)}
        for start in sorted(covered):
            if start - 1 not in covered:
                end = start
                while end in covered:
                    end += 1
                out.add((i, start + 1, end - start, " ".join(tokens[start:end]), taken[start]))
    return out


def test_borrowed_passages(spark):
    rng = random.Random(3)
    texts = {i: (rng.randint(0, 5), [rng.choice("abc") for _ in range(rng.randint(0, 40))]) for i in range(60)}
    table = spark.createDataFrame([(i, at, tokens) for i, (at, tokens) in texts.items()], "id long, at int, tokens array<string>")
    for n in (4, 8):
        assert {tuple(r) for r in borrowing.borrowed_passages(table, n).collect()} == _borrowed(texts, n)


def test_borrowed_passages_of_odd_rows(spark):
    # Made-up rows: no id, no time, no tokens, a missing token, and an id that comes three times.
    rows = [(1, 5, ["a", "b", "c"]), (2, None, ["a", "b"]), (None, 1, ["b", "c"]), (3, 9, None), (3, 9, ["a", "b"]), (3, 10, ["x", "a", "b"]),
            (4, 9, []), (5, 9, ["x", None, "a"]), (6, 10, ["x", None, "y"])]
    found = borrowing.borrowed_passages(spark.createDataFrame(rows, "id long, at int, tokens array<string>"), 2).collect()
    assert sorted(map(tuple, found), key=repr) == [
        (1, 1, 2, "a b", 2), (3, 1, 3, "a b", 2), (3, 1, 3, "x a b", 2), (3, 1, 3, None, 2), (6, 1, 2, "x", 5)]


def _importance(pairs):
    words = sorted({w for pair in pairs for w in pair})
    at = {w: i for i, w in enumerate(words)}
    links = np.zeros((len(words), len(words)))
    for a, b in pairs:
        links[at[a], at[b]] += 1
        links[at[b], at[a]] += 1
    system = np.eye(len(words)) - 0.85 * (links / links.sum(axis=1, keepdims=True)).T
    ranks = np.linalg.solve(system, np.full(len(words), 0.15 / len(words)))
    return {w: (pytest.approx(ranks[i], rel=1e-6), np.count_nonzero(links[i])) for w, i in at.items()}


def test_word_importance(spark):
    rng = random.Random(8)
    pairs = [(rng.choice("abcdefgh"), rng.choice("abcdefghijklmnop")) for _ in range(60)] + [("x", "y")] * 3 + [("z", "z")]
    rows = wordgraph.word_importance(spark.createDataFrame(pairs, "left string, right string")).collect()
    assert {r["word"]: (r["importance"], r["n_neighbours"]) for r in rows} == _importance(pairs)
    assert wordgraph.word_importance(spark.createDataFrame([], "left string, right string")).count() == 0


def _turns(text):
    turns = []
    for piece in text.split("\n"):
        if any(":" in token for token in piece.split()[:2]):
            label, rest = piece.split(":", 1)
            turns.append((label.strip(), [rest]))
        elif turns:
            turns[-1][1].append(piece)
        else:
            turns.append((None, [piece]))
    rows = [(label, "\n".join(pieces).strip()) for label, pieces in turns]
    return [(n, label, text, len(text.split())) for n, (label, text) in enumerate((r for r in rows if r[0] is not None or r[1]), 1)]
