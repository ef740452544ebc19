"""Approximate jobs within their stated error against exact answers."""

import math
import os
from collections import defaultdict

import pytest

from parley.plans import approx
from parley.plans import speech_text as st
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_bigrams(spark, data_dir):
    corpus = st.labelled_corpus(spark, data_dir).select("speaker", "ngrams_2").collect()
    exact = defaultdict(set)
    for r in corpus:
        exact[r.speaker].update(r.ngrams_2 or [])
    got = {r.speaker: r.approx_distinct for r in approx.approx_distinct_bigrams_per_speaker(spark, data_dir).collect()}
    assert set(got) == {k for k, v in exact.items() if v}
    errors = [abs(got[k] - len(exact[k])) / len(exact[k]) for k in got]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_richness_quantiles(spark, data_dir):
    scores = defaultdict(list)
    for r in st.labelled_corpus(spark, data_dir, with_stopwords=False).select("speaker", "vocab_score").collect():
        if r.vocab_score is not None:
            scores[r.speaker].append(r.vocab_score)
    for r in approx.approx_richness_quantiles(spark, data_dir).collect():
        values = sorted(scores[r.speaker])
        assert r.n_scored == len(values)
        slack = max(1, math.floor(0.01 * len(values)))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_heavy_hitters(spark, data_dir):
    grams = [r.gram for r in st.speech_ngrams(spark, data_dir).where("n = 2").select("gram").collect()]
    counts = defaultdict(int)
    for g in grams:
        counts[g] += 1
    total = len(grams)
    got = {r.gram: r.approx_count for r in approx.approx_bigram_heavy_hitters(spark, data_dir).collect()}
    assert {g for g, c in counts.items() if c >= 0.001 * total} <= set(got)
    assert all(counts[g] >= 0.0009 * total and abs(c - counts[g]) <= 0.0001 * total for g, c in got.items())


def test_speaker_speech_counts(spark, data_dir):
    exact = dict(duck(data_dir).execute(
        "SELECT speaker, COUNT(DISTINCT speech_id) FROM speeches GROUP BY speaker").fetchall())
    got = {r.speaker: r.approx_speeches for r in approx.approx_speaker_speech_counts(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for k, v in got.items():
        assert abs(v - exact[k]) <= (0.05 if exact[k] > 1000 else 0.10) * exact[k]
