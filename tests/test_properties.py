"""Properties over generated text, checked in batches (one Spark job per
generated batch), and plan checks."""

import contextlib
import io
import math
import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as hs
from pyspark.sql import functions as F

from parley.functions import text as tx
from parley.operators.classify import split_of
from parley.operators.relational import pair_combinations
from tests import brute

LABELS = ["MODERATOR:", "MODERATOR", "The Governor:", "The Governor.", "The Governor", "QUILL"]
STOP = {"the", "of", "is", "a", "it", "and", "to"}
PIECES = ["the", "of", "a", "it", "and", "tea", "green", "Café", "ÉCOLE", "c#", "x.", "y,", "z;", "w!",
          "q?", "k:", "(", ")", "[", "]", '"', "“", "”", " ", "  ", "\n", "\r", "\t", "\xa0", " ",
          "\x1c", "MODERATOR:", "The Governor's", "QUILL", "#", "-", "'", "_", "9", "–"]
# Made-up dirty text for the test: fragments of labels, asides, quotes,
# odd whitespace and punctuation glued together at random.
texts = hs.lists(hs.lists(hs.sampled_from(PIECES), max_size=25).map("".join), min_size=1, max_size=30)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, s string")


@SETTINGS
@given(values=texts)
def test_cleaning_matches_rules_and_never_lengthens(spark, values):
    rows = _frame(spark, values).select(
        "id", "s", tx.clean_text("s", LABELS).alias("c"), tx.clean_paragraphs("s", LABELS).alias("p")).collect()
    for r in rows:
        assert r.c == brute.clean_text(r.s, LABELS)
        assert r.p == brute.clean_paragraphs(r.s, LABELS)
        assert len(r.c) <= len(r.s) and len(r.p) <= len(r.s)


@SETTINGS
@given(values=texts)
def test_phrases_ngrams_and_score(spark, values):
    df = _frame(spark, values).withColumn("ph", tx.split_phrases(tx.lower_tokens("s"), sorted(STOP)))
    rows = df.select("s", "ph", *[tx.phrase_ngrams(F.col("ph"), n).alias(f"g{n}") for n in (2, 3, 4)],
                     tx.vocab_score(tx.tokens("s")).alias("v")).collect()
    for r in rows:
        phrases = brute.phrases(r.s, STOP)
        assert r.ph == phrases
        for n in (2, 3, 4):
            assert r[f"g{n}"] == brute.ngrams(phrases, n)
        assert r.v is None or 0 < r.v <= 1
        assert r.v == brute.vocab(r.s)[2] or math.isclose(r.v, brute.vocab(r.s)[2])


@SETTINGS
@given(lists=hs.lists(hs.one_of(hs.none(), hs.lists(hs.sampled_from(["a", "b", "A", "", " b", None]),
                                                     max_size=9)), min_size=1, max_size=20))
def test_pair_counts(spark, lists):
    df = spark.createDataFrame([(i, w) for i, w in enumerate(lists)], "id long, w array<string>")
    for r in df.select("w", pair_combinations(F.col("w")).alias("p")).collect():
        if r.w is None:
            assert r.p is None
        else:
            k = len(r.w)
            assert len(r.p) == k * (k - 1) // 2
            assert [(p.left, p.right) for p in r.p] == [(r.w[i], r.w[j]) for i in range(k) for j in range(i + 1, k)]


def test_split_is_stable_and_complete(spark):
    ids = spark.range(0, 5000).withColumnRenamed("id", "speech_id")
    a = {r.speech_id: r.s for r in ids.select("speech_id", split_of(F.col("speech_id")).alias("s")).collect()}
    b = {r.speech_id: r.s for r in ids.repartition(7).select("speech_id", split_of(F.col("speech_id")).alias("s")).collect()}
    assert a == b and set(a.values()) == {"train", "test"} and len(a) == 5000
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.77 < share < 0.83


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_text_jobs_run_no_python(spark, data_root):
    from parley.plans import features, speech_text
    d = os.path.join(data_root, "sf0.001")
    for job in (speech_text.main_speaker_text, speech_text.speech_ngrams, speech_text.top_bigrams_per_speaker,
                speech_text.vocabulary_richness, features.speech_hashed_ngram_counts):
        plan = _plan(job(spark, d))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_filters_and_columns_reach_the_scan(spark, data_root):
    from parley.plans import walkthrough
    plan = _plan(walkthrough.top_math_students(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(math), GreaterThan(math,95)" in plan
    assert "ReadSchema: struct<student_id:bigint,name:string,math:bigint>" in plan


def test_speaker_counts_and_previews_do_not_read_texts(spark, data_root, monkeypatch):
    from parley.operators import ranking
    from parley.plans import attribution, speech_text
    # Numbered rows are written out on the way, which would hide the scan from the plan.
    monkeypatch.setattr(ranking, "materialize", lambda df: df)
    for job in (attribution.speaker_label_index, attribution.majority_baseline_accuracy, speech_text.latest_speeches_preview):
        schemas = [line for line in _plan(job(spark, os.path.join(data_root, "sf0.001"))).splitlines() if "ReadSchema" in line]
        assert schemas and not any("text" in line for line in schemas), job.__name__


def test_windows_of_texts_are_made_and_shuffled_once(spark):
    from parley.operators.borrowing import borrowed_passages
    plan = _plan(borrowed_passages(spark.createDataFrame([(1, 1, ["a"])], "id long, at int, tokens array<string>")))
    assert plan.count(") Generate\n") == 1 and plan.count("hashpartitioning(window#") == 1


def test_counted_phrases_of_all_years_are_shuffled_once(spark, data_root):
    from parley.plans import speech_text
    # As on large tables, where Spark broadcasts no side of a join by itself.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(speech_text.rising_phrases_by_year(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and re.findall(r"hashpartitioning\((\w+)#.*gram#|hashpartitioning\((gram)#", plan) == [("", "gram")]
