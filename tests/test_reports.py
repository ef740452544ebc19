"""Speaker reports and word-list jobs against plain-Python statements,
over whole tables (including the odd-rows copy)."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from parley.plans import speech_text as st
from parley.plans import walkthrough as wk
from parley.sources.tables import SPEECHES_SCHEMA
from tests import brute


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9))


def _trim(s):
    if s is None:
        return None
    t = s.strip()
    return t or None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def corpus(request, data_root):
    d = os.path.join(data_root, request.param)
    latest = {}
    for r in pq.read_table(os.path.join(d, "speeches.parquet")).to_pylist():
        if r["speech_id"] not in latest or r["ingested_at"] > latest[r["speech_id"]]["ingested_at"]:
            latest[r["speech_id"]] = r
    labels = sorted(pq.read_table(os.path.join(d, "speaker_labels.parquet")).to_pylist(), key=lambda r: r["position"])
    patterns = [r["pattern"].strip() for r in labels if r["pattern"].strip()]
    stop = {r["word"].strip() for r in pq.read_table(os.path.join(d, "stopwords.parquet")).to_pylist()
            if r["list_name"] == "core" and r["word"].strip()}
    rows = []
    for k, v in latest.items():
        cleaned = brute.clean_paragraphs(v["text"], patterns)
        phr = brute.phrases(cleaned, stop)
        rows.append(dict(id=k, speaker=_trim(v["speaker"]), text=v["text"], delivered=v["delivered_at"],
                         cleaned=cleaned, vocab=brute.vocab(cleaned),
                         grams={n: brute.ngrams(phr or [], n) for n in (2, 3, 4)},
                         lower=None if cleaned is None else cleaned.lower().split()))
    return d, rows, patterns, stop


def test_top_bigrams(spark, corpus):
    d, rows, _, _ = corpus
    counts = defaultdict(Counter)
    for r in rows:
        if r["speaker"]:
            counts[r["speaker"]].update(r["grams"][2])
    want = set()
    for s, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        want.update((s, i + 1, g, n) for i, (g, n) in enumerate(ranked))
    assert {tuple(r) for r in st.top_bigrams_per_speaker(spark, d).collect()} == want


def test_corpus_ngram_frequencies(spark, corpus):
    d, rows, _, _ = corpus
    occ, docs = Counter(), Counter()
    for r in rows:
        for n, g in r["grams"].items():
            occ.update((n, x) for x in g)
            docs.update((n, x) for x in set(g))
    got = {(r.n, r.gram): (r.occurrences, r.n_speeches) for r in st.corpus_ngram_frequencies(spark, d).collect()}
    assert got == {k: (occ[k], docs[k]) for k in occ}


def test_speaker_vocab_profile(spark, corpus):
    d, rows, _, _ = corpus
    groups = defaultdict(list)
    for r in rows:
        groups[r["speaker"]].append(r)
    got = {r.speaker: r for r in st.speaker_vocab_profile(spark, d).collect()}
    assert set(got) == set(groups)
    for s, rs in groups.items():
        g = got[s]
        scores = [r["vocab"][2] for r in rs if r["vocab"][2] is not None]
        assert g.n_speeches == len(rs)
        assert g.total_tokens == sum(r["vocab"][0] or 0 for r in rs)
        assert g.n_emptied == sum(1 for r in rs if r["text"] is not None and r["cleaned"] == "")
        assert _close(g.mean_vocab_score, sum(scores) / len(scores) if scores else None)


def test_speaker_yearly_richness(spark, corpus):
    d, rows, _, _ = corpus
    groups = defaultdict(list)
    for r in rows:
        if r["speaker"] and r["delivered"] is not None:
            year = r["delivered"].astimezone(dt.timezone.utc).year
            groups[(r["speaker"], year)].append(r["vocab"][2])
    got = {(r.speaker, r.year): (r.n_speeches, r.mean_vocab_score) for r in st.speaker_yearly_richness(spark, d).collect()}
    assert set(got) == set(groups)
    for k, scores in groups.items():
        vals = [s for s in scores if s is not None]
        assert got[k][0] == len(scores)
        assert _close(got[k][1], sum(vals) / len(vals) if vals else None)


def test_paragraph_retention_and_stop_share(spark, corpus):
    d, rows, patterns, stop = corpus
    pieces, kept, toks, stops = Counter(), Counter(), Counter(), Counter()
    for r in rows:
        if r["speaker"] and r["text"] is not None:
            parts = r["text"].split("\n")
            pieces[r["speaker"]] += len(parts)
            kept[r["speaker"]] += sum(brute.keep(brute.clean_text(p, patterns)) for p in parts)
        if r["speaker"]:
            toks[r["speaker"]] += len(r["lower"] or [])
            stops[r["speaker"]] += sum(1 for t in (r["lower"] or []) if t in stop)
    got = {r.speaker: (r.n_pieces, r.n_kept, r.kept_share)
           for r in st.paragraph_retention_by_speaker(spark, d).collect()}
    assert set(got) == set(pieces)
    for s in pieces:
        assert got[s][:2] == (pieces[s], kept[s])
        assert _close(got[s][2], kept[s] / pieces[s] if pieces[s] else None)
    share = {r.speaker: (r.n_tokens, r.n_stop, r.stop_share) for r in st.stopword_share_by_speaker(spark, d).collect()}
    assert set(share) == set(toks)
    for s in toks:
        assert share[s][:2] == (toks[s], stops[s])
        assert _close(share[s][2], stops[s] / toks[s] if toks[s] else None)


def test_cleaning_summary(spark, corpus):
    d, rows, _, _ = corpus
    row = st.cleaning_summary(spark, d).first()
    assert tuple(row) == (
        len(rows), sum(r["text"] is None for r in rows),
        sum(r["text"] is not None and r["cleaned"] == "" for r in rows),
        sum(len(r["text"] or "") for r in rows), sum(len(r["cleaned"] or "") for r in rows))
    assert row.chars_after <= row.chars_before


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def word_lists(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, pq.read_table(os.path.join(d, "word_lists.parquet")).to_pylist()


def test_pair_combinations(spark, word_lists):
    d, lists = word_lists
    got = {r.list_id: None if r.pairs is None else [tuple(p) for p in r.pairs]
           for r in wk.word_pair_combinations(spark, d).collect()}
    assert got == {r["list_id"]: None if r["words"] is None else list(combinations(r["words"], 2)) for r in lists}


def test_first_word_groups_and_group_sizes(spark, word_lists):
    d, lists = word_lists
    groups = defaultdict(list)
    for r in lists:
        if r["words"]:
            groups[r["words"][0]].append(r["list_id"])
    got = {r.first_word: (r.n_lists, r.list_ids) for r in wk.list_first_word_groups(spark, d).collect()}
    assert got == {k: (len(v), sorted(v)) for k, v in groups.items()}
    sizes = Counter((r["words"][0], r["words"][1]) for r in lists if r["words"] and len(r["words"]) >= 2)
    rows = wk.lists_with_group_size(spark, d).collect()
    want = {r["list_id"]: (r["words"][0], r["words"][1], sizes[(r["words"][0], r["words"][1])])
            for r in lists if r["words"] and len(r["words"]) >= 2}
    assert {r.list_id: (r.left, r.right, r.n_lists) for r in rows} == want


def test_speaker_distinctive_bigrams(spark, corpus):
    d, rows, _, _ = corpus
    counts = defaultdict(Counter)
    for r in rows:
        if r["speaker"]:
            counts[r["speaker"]].update(r["grams"][2])
    corpus_counts = Counter()
    for c in counts.values():
        corpus_counts.update(c)
    n = sum(corpus_counts.values())
    want = {}
    for s, c in counts.items():
        n_i = sum(c.values())
        scored = []
        for g, y_i in c.items():
            a = corpus_counts[g]
            y_j, n_j = a - y_i, n - n_i
            delta = math.log((y_i + a) / (n_i + n - y_i - a)) - math.log((y_j + a) / (n_j + n - y_j - a))
            scored.append((g, y_i, delta / math.sqrt(1 / (y_i + a) + 1 / (y_j + a))))
        scored.sort(key=lambda t: (-t[2], t[0].encode("utf-8")))
        for i, (g, y, z) in enumerate(scored[:10]):
            want[(s, i + 1)] = (g, y, z)
    got = {(r.speaker, r.rank): (r.gram, r.n, r.z) for r in st.speaker_distinctive_bigrams(spark, d).collect()}
    assert got.keys() == want.keys()
    for key, (g, y, z) in want.items():
        assert math.isclose(got[key][2], z, rel_tol=1e-9)
        if got[key][0] != g:
            # Only grams whose scores agree to rounding may swap places.
            assert any(math.isclose(w[2], z, rel_tol=1e-12) for k2, w in want.items()
                       if k2[0] == key[0] and w[0] == got[key][0])


def test_rising_phrases(spark, corpus):
    d, rows, _, _ = corpus
    years = defaultdict(Counter)
    for r in rows:
        if r["delivered"] is not None:
            years[r["delivered"].astimezone(dt.timezone.utc).year].update(r["grams"][2])
    want = set()
    for year, now in years.items():
        before = years.get(year - 1, Counter())
        total, total_before = now.total(), before.total()
        if total and total_before:
            gains = {g: n * total_before - before[g] * total for g, n in now.items()}
            ranked = sorted((g for g in gains if gains[g] > 0), key=lambda g: (-gains[g], g.encode()))[:10]
            want.update((year, i + 1, g, now[g], before[g]) for i, g in enumerate(ranked))
    got = st.rising_phrases_by_year(spark, d).collect()
    assert {tuple(r)[:5] for r in got} == want and len(got) == len(want)
    for r in got:
        share = r.n / years[r.year].total() - r.n_before / years[r.year - 1].total()
        assert math.isclose(r.growth, share, rel_tol=1e-6)


def test_rising_phrases_of_odd_rows(spark, tmp_path):
    # Made-up speeches: a year without any before it, an empty year between two, no time, no text, an id that comes twice.
    now = dt.datetime(2024, 1, 1)
    said = [(1, 2001, "red fox"), (2, 2002, "red fox red fox"), (3, 2002, "old oak"), (4, 2004, "old oak"), (5, 2005, None), (6, None, "red fox"),
            (7, 2010, "привет мир"), (8, 2011, "привет мир"), (8, 2011, "привет мир"), (9, 2011, "red fox")]
    rows = [(i, None, None, year and dt.datetime(year, 6, 1), now, None, text) for i, year, text in said]
    spark.createDataFrame(rows, SPEECHES_SCHEMA).write.parquet(f"{tmp_path}/speeches.parquet")
    spark.createDataFrame([], "position int, pattern string").write.parquet(f"{tmp_path}/speaker_labels.parquet")
    spark.createDataFrame([], "list_name string, word string").write.parquet(f"{tmp_path}/stopwords.parquet")
    got = [tuple(r) for r in st.rising_phrases_by_year(spark, str(tmp_path)).orderBy("year", "rank").collect()]
    assert got == [(2002, 1, "fox red", 1, 0, 0.25), (2002, 2, "old oak", 1, 0, 0.25), (2011, 1, "red fox", 1, 0, 0.5)]


def test_speaker_name_directory(spark, tmp_path):
    now = dt.datetime(2024, 1, 1)
    names = ["Ann Roe", "Ann Roe", " Ann Roe ", "ANN  ROE", "ann roe", "Bo", "bo", "Zoë", "Zoe", "", " \t", None]
    rows = [(i, name, None, None, now, None, None) for i, name in enumerate(names)]
    spark.createDataFrame(rows, SPEECHES_SCHEMA).write.parquet(f"{tmp_path}/speeches.parquet")
    got = {r.speaker: (r.canonical_speaker, r.n_speeches) for r in st.speaker_name_directory(spark, str(tmp_path)).collect()}
    assert got == {"Ann Roe": ("Ann Roe", 2), " Ann Roe ": ("Ann Roe", 1), "ANN  ROE": ("Ann Roe", 1), "ann roe": ("Ann Roe", 1),
                   "Bo": ("Bo", 1), "bo": ("Bo", 1), "Zoë": ("Zoë", 1), "Zoe": ("Zoe", 1)}
