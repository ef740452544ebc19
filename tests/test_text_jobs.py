"""Transcript jobs against a plain-Python statement of the same rules,
over whole tables (including the odd-rows copy)."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from parley.plans import speech_text as st
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, data_root):
    d = os.path.join(data_root, request.param)
    speeches = pq.read_table(os.path.join(d, "speeches.parquet")).to_pylist()
    latest = {}
    for r in speeches:
        cur = latest.get(r["speech_id"])
        if cur is None or r["ingested_at"] > cur["ingested_at"]:
            latest[r["speech_id"]] = r
    labels = sorted(pq.read_table(os.path.join(d, "speaker_labels.parquet")).to_pylist(),
                    key=lambda r: r["position"])
    patterns = [r["pattern"].strip() for r in labels if r["pattern"].strip()]
    stop = {r["word"].strip() for r in pq.read_table(os.path.join(d, "stopwords.parquet")).to_pylist()
            if r["list_name"] == "core" and r["word"].strip()}
    return d, latest, patterns, stop


def test_main_speaker_text(spark, setup):
    d, latest, patterns, _ = setup
    got = {r.speech_id: r.cleaned_text for r in st.main_speaker_text(spark, d).collect()}
    want = {k: brute.clean_paragraphs(v["text"], patterns) for k, v in latest.items()}
    assert got == want


def test_clean_speech_text(spark, setup):
    d, latest, patterns, _ = setup
    got = {r.speech_id: r.text_out for r in st.clean_speech_text(spark, d).collect()}
    want = {k: (None if v["text"] is None else brute.clean_text(v["text"], patterns))
            for k, v in latest.items()}
    assert got == want
    assert all(want[k] is None or len(got[k]) <= len(latest[k]["text"]) for k in got)


def test_tokens_phrases_ngrams_vocab(spark, setup):
    d, latest, patterns, stop = setup
    cleaned = {k: brute.clean_paragraphs(v["text"], patterns) for k, v in latest.items()}
    phr = {k: brute.phrases(c, stop) for k, c in cleaned.items()}
    assert {r.speech_id: r.phrases for r in st.speech_phrases(spark, d).collect()} == phr
    toks = {r.speech_id: r.tokens for r in st.speech_tokens(spark, d).collect()}
    assert toks == {k: (None if c is None else c.lower().split()) for k, c in cleaned.items()}
    vocab = {r.speech_id: (r.n_tokens, r.n_distinct, r.vocab_score)
             for r in st.vocabulary_richness(spark, d).collect()}
    assert vocab == {k: brute.vocab(c) for k, c in cleaned.items()}
    grams = {}
    for r in st.speech_ngrams(spark, d).collect():
        grams.setdefault((r.speech_id, r.n), {})[r.seq] = r.gram
    want = {}
    for k, p in phr.items():
        for n in (2, 3, 4):
            g = brute.ngrams(p or [], n)
            if g:
                want[(k, n)] = dict(enumerate(g, 1))
    assert grams == want


def test_other_speaker_paragraphs_complete_the_pieces(spark, setup):
    d, latest, patterns, _ = setup
    dropped = {(r.speech_id, r.piece_no): (r.cleaned_piece, r.reason)
               for r in st.other_speaker_paragraphs(spark, d).collect()}
    want = {}
    for k, v in latest.items():
        if v["text"] is None:
            continue
        for i, piece in enumerate(v["text"].split("\n"), 1):
            c = brute.clean_text(piece, patterns)
            if not brute.keep(c):
                want[(k, i)] = (c, "short" if len(c.split()) < 2 else "label_like")
    assert dropped == want


def test_label_pattern_hits(spark, setup):
    import re
    d, latest, patterns, _ = setup
    counts = [[0, 0] for _ in patterns]
    for v in latest.values():
        if v["text"] is None:
            continue
        per = [0] * len(patterns)
        for piece in v["text"].split("\n"):
            s = brute.ASIDE.sub("", piece).replace('"', "")
            for i, p in enumerate(patterns):
                per[i] += len(re.findall(p, s))
                s = re.sub(p, "", s)
        for i, c in enumerate(per):
            counts[i][0] += c
            counts[i][1] += c > 0
    got = sorted((r.pattern, r.n_matches, r.n_speeches) for r in st.label_pattern_hits(spark, d).collect())
    assert got == sorted((p, c[0], c[1]) for p, c in zip(patterns, counts))


def test_ngram_tasks_stay_small_as_the_text_grows(spark, data_root, monkeypatch):
    d = os.path.join(data_root, "sf0.01")
    want = Counter()
    for r in st.speech_ngrams(spark, d).select("speech_id", "n", "gram").collect():
        want[r.n, r.gram] += 1
    monkeypatch.setattr(st, "CHARACTERS_PER_TASK", 50_000)
    speeches, parts = st.spread_speeches(spark, d, ["text"])
    assert parts == speeches.rdd.getNumPartitions() > 10
    counts = st.corpus_ngram_frequencies(spark, d)
    assert counts.rdd.getNumPartitions() == parts
    assert {(r.n, r.gram): r.occurrences for r in counts.collect()} == want
