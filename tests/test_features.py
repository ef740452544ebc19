"""Hashed n-gram features against a plain-Python statement."""

import math
import os
from collections import Counter, defaultdict

import pytest

from parley.plans import features as fe
from parley.plans import speech_text as st
from tests import brute


def test_bucket_checks():
    assert [brute.bucket(g) for g in ["green tea", "red car", "big red", "é"]] == [37, 5, 13, 3]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def expected(request, data_root, spark):
    d = os.path.join(data_root, request.param)
    grams = defaultdict(Counter)
    for r in st.speech_ngrams(spark, d).collect():
        grams[(r.speech_id, r.n)][brute.bucket(r.gram)] += 1
    n_docs = st.speech_current_versions(spark, d).count()
    df = Counter((n, b) for (_, n), c in grams.items() for b in c)
    weight = {(n, b): math.log((n_docs + 1) / (df[(n, b)] + 1)) for n in (2, 3, 4) for b in range(100)}
    return d, grams, df, weight


def test_hashed_counts(spark, expected):
    d, grams, _, _ = expected
    got = {(r.speech_id, r.n, r.bucket): r.tf for r in fe.speech_hashed_ngram_counts(spark, d).collect()}
    assert got == {(s, n, b): c for (s, n), cs in grams.items() for b, c in cs.items()}


def test_idf_and_tfidf(spark, expected):
    d, grams, df, weight = expected
    got = {(r.n, r.bucket): (r.df, r.weight) for r in fe.ngram_idf_weights(spark, d).collect()}
    assert len(got) == 300
    for k, (f, w) in got.items():
        assert f == df[k] and math.isclose(w, weight[k], rel_tol=1e-12, abs_tol=1e-12)
    tfidf = {(r.speech_id, r.n, r.bucket): r.value for r in fe.speech_tfidf_vectors(spark, d).collect()}
    want = {(s, n, b): c * weight[(n, b)] for (s, n), cs in grams.items() for b, c in cs.items()
            if c * weight[(n, b)] != 0}
    assert tfidf.keys() == want.keys()
    assert all(math.isclose(tfidf[k], want[k], rel_tol=1e-12) for k in want)


def test_feature_vectors(spark, expected):
    d, grams, _, weight = expected
    got = {(r.speech_id, r.idx): r.value for r in fe.speech_feature_vectors(spark, d).collect()}
    scores = {r.speech_id: r.vocab_score for r in st.vocabulary_richness(spark, d).collect()}
    want = {(s, (n - 2) * 100 + b): c * weight[(n, b)] for (s, n), cs in grams.items() for b, c in cs.items()
            if c * weight[(n, b)] != 0}
    want.update({(s, 300): v for s, v in scores.items() if v})
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-12) for k in want)
