"""Speaker classification: split and label index against SQL, the laws of
the forest jobs, and held-out accuracy on separable rows."""

import math
import os
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from parley.operators import classify
from parley.operators.classify import ForestSettings, chance_before, fit_forest, score, shortlist
from parley.operators.speeches import NGRAM_SIZES
from parley.plans import attribution as at
from parley.plans.speech_text import speech_corpus
from parley.sources.tables import read_table
from tests.compare import assert_same_rows, duck


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def split(d):
    con = duck(d)
    return {r[0]: (r[2], r[3]) for r in con.execute(at._SPLIT_SQL).fetchall()}


def test_label_index_and_baseline_match_sql(spark, d):
    con = duck(d)
    assert_same_rows(at.speaker_label_index(spark, d), con, at.SPEAKER_LABEL_INDEX_SQL)
    assert_same_rows(at.majority_baseline_accuracy(spark, d), con, at.MAJORITY_BASELINE_ACCURACY_SQL)


def test_forest_jobs(spark, d, split):
    train_labels = {lab for s, lab in split.values() if s == "train" and lab}
    summary = at.train_speaker_forest(spark, d).first()
    assert (summary.num_trees, summary.num_features, summary.max_depth) == (1000, 301, 4)
    assert summary.num_classes == len(train_labels)
    assert summary.num_training_rows == sum(1 for s, lab in split.values() if s == "train" and lab)

    preds = at.predict_speakers(spark, d).collect()
    assert sorted(r.speech_id for r in preds) == sorted(k for k, (s, _) in split.items() if s == "test")
    assert all(r.predicted_speaker in train_labels and 0 < r.probability <= 1 for r in preds)

    rows = at.speaker_attribution(spark, d).collect()
    labelled_test = {k: lab for k, (s, lab) in split.items() if s == "test" and lab}
    assert {r.speech_id: r.speaker for r in rows} == labelled_test
    assert all(r.correct == (r.predicted_speaker == r.speaker) for r in rows)

    acc = at.attribution_accuracy(spark, d).first()
    assert acc.n_test == len(rows)
    assert abs(acc.accuracy - sum(r.correct for r in rows) / len(rows)) < 1e-12
    assert abs(acc.test_error - (1 - acc.accuracy)) < 1e-12
    conf = at.speaker_confusion_counts(spark, d).collect()
    assert sum(r.n for r in conf) == acc.n_test

    by_year = at.attribution_by_year(spark, d).collect()
    assert sum(r.n_test for r in by_year) == acc.n_test
    assert abs(sum(r.n_test * r.accuracy for r in by_year) / acc.n_test - acc.accuracy) < 1e-9

    unlabeled = at.attribute_unlabeled_speeches(spark, d).collect()
    assert sorted(r.speech_id for r in unlabeled) == sorted(k for k, (_, lab) in split.items() if not lab)


def test_held_out_accuracy_beats_majority(spark):
    # Made-up speeches: each speaker has a few signature phrases.
    phrases = {"ann": "green valley river", "bob": "iron bridge tower", "cyd": "quiet morning light"}
    rows = []
    for i in range(300):
        who = ["ann", "bob", "cyd"][i % 3] if i % 5 else "ann"
        text = f"we walk {phrases[who]} today and {phrases[who]} again number {i}"
        rows.append((who, [text.split()[j] + " " + text.split()[j + 1] for j in range(len(text.split()) - 1)]))
    df = spark.createDataFrame(rows, "label string, g array<string>").withColumn("id", F.monotonically_increasing_id())
    df = df.withColumns({f"ngrams_{n}": F.col("g") for n in NGRAM_SIZES}).withColumn("vocab", F.lit(0.5))
    train, test = df.where(F.col("id") % 4 != 0), df.where(F.col("id") % 4 == 0)
    model, summary = fit_forest(train, ForestSettings(num_trees=30, max_depth=5))
    scored = score(model, test).select((F.col("predicted_speaker") == F.col("label")).cast("double").alias("ok"))
    accuracy = scored.agg(F.avg("ok")).first()[0]
    majority = test.where(F.col("label") == "ann").count() / test.count()
    assert accuracy > majority + 0.2
    assert summary["num_classes"] == 3
    from pyspark.ml.functions import vector_to_array
    sums = model.transform(test).select(F.aggregate(vector_to_array("probability"), F.lit(0.0),
                                                    lambda a, b: a + b).alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_tuning_measures_every_training_row_once(spark, d, split, monkeypatch):
    small = [ForestSettings(num_trees=n, max_depth=depth) for n, depth in ((8, 3), (4, 3), (4, 5))]
    monkeypatch.setattr(at, "CANDIDATES", small)
    rows = at.tune_speaker_forest(spark, d).collect()
    assert {r.n_validated for r in rows} == {sum(1 for s, lab in split.values() if s == "train" and lab)}
    best = min(rows, key=lambda r: (-r.cv_accuracy, r.num_trees, r.max_depth))
    assert [r for r in rows if r.chosen] == [best] and [r for r in rows if r.test_accuracy is not None] == [best]


def test_string_hash_buckets(spark):
    grams = spark.createDataFrame([("green tea", 55), ("red car", 53), ("", 0)], "gram string, bucket int")
    assert all(r.found == r.bucket for r in grams.withColumn("found", at.string_hash_bucket(F.col("gram"))).collect())


def test_document_frequencies_come_from_training_rows_only(spark):
    rows = spark.createDataFrame([(x, ["red car"] * (i % 2)) for i, x in enumerate("abab")], "label string, g array<string>")
    rows = rows.withColumns({f"ngrams_{n}": F.col("g") for n in NGRAM_SIZES}).withColumn("vocab", F.lit(0.5))
    model, _ = fit_forest(rows, ForestSettings(num_trees=2))
    assert {s.numDocs for s in model.stages if hasattr(s, "numDocs")} == {4}


def test_attribution_after_merge_scores_the_merged_speeches(spark, d):
    from parley.plans.feed import merged_speeches
    merged = merged_speeches(spark, d).select("speech_id", "speaker", at.split_of(F.col("speech_id")).alias("split")).collect()
    want = {r.speech_id: r.speaker.strip() for r in merged if r.split == "test" and (r.speaker or "").strip()}
    rows = at.attribution_after_merge(spark, d).collect()
    assert {r.speech_id: r.speaker for r in rows} == want
    known = {r.speaker.strip() for r in merged if r.split == "train" and r.speaker}
    assert all(r.predicted_speaker in known and r.correct == (r.predicted_speaker == r.speaker) for r in rows)


def test_earlier_wiring_matches_plain_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    speeches = speech_corpus(spark, folder).select("speech_id", "ngrams_2", "vocab_score").collect()

    def bucket(gram):
        h = 0
        for c in gram:
            h = (h * 31 + ord(c)) % 2**32
        return (h - 2**32 if h >= 2**31 else h) % 100

    counts = {r.speech_id: Counter(map(bucket, r.ngrams_2 or [])) for r in speeches}
    df = Counter(b for c in counts.values() for b in c)
    want = {}
    for r in speeches:
        for b, n in counts[r.speech_id].items():
            weight = n * math.log((len(speeches) + 1) / (df[b] + 1))
            want |= {(r.speech_id, b + 100 * block): weight for block in range(3) if weight}
        if r.vocab_score:
            want[r.speech_id, 300] = r.vocab_score
    rows = at.attribution_reference_parity(spark, folder).collect()
    assert {(r[0], r[1]): r[2] for r in rows} == pytest.approx(want)
    assert len({r.test_error for r in rows}) == 1 and (rows[0].test_error is None or 0 <= rows[0].test_error <= 1)


def test_shortlists_go_as_far_as_their_chances(spark):
    ranked = [("ann", 0.5), ("bob", 0.3), ("cyd", 0.15), ("dee", 0.05)]
    row = spark.createDataFrame([(ranked,)], "ranked array<struct<label string, chance double>>")
    before = [row.select(chance_before("ranked", F.lit(label))).first()[0] for label, _ in ranked]
    assert before == pytest.approx([0, 0.5, 0.8, 0.95])
    assert [row.select(shortlist("ranked", q)).first()[0] for q in (0.0, 0.6, 0.96)] == [["ann"], ["ann", "bob"], ["ann", "bob", "cyd", "dee"]]


def test_speaker_shortlists_keep_their_promise(spark, d, split, monkeypatch):
    monkeypatch.setattr(at, "SETTINGS", replace(at.SETTINGS, num_trees=100))
    rows = at.speaker_shortlists(spark, d).collect()
    train = {lab for s, lab in split.values() if s == "train" and lab}
    assert {r.speech_id: r.speaker for r in rows} == {k: lab for k, (s, lab) in split.items() if s == "test" and lab}
    assert all(r.candidates and set(r.candidates) <= train and len(set(r.candidates)) == len(r.candidates) for r in rows)
    assert all(r.covered == (r.speaker in r.candidates) for r in rows)
    known = [r.covered for r in rows if r.speaker in train]
    assert abs(sum(known) / len(known) - 0.9) <= 1.3 / math.sqrt(len(known))


def test_forest_statistics_come_from_few_tasks(spark, monkeypatch):
    rows = spark.range(60).repartition(50).selectExpr("if(id % 2 = 0, 'ann', 'bob') label", "array('red car') g")
    rows = classify.hashed_rows(rows.withColumns({f"ngrams_{n}": F.col("g") for n in NGRAM_SIZES}).withColumn("vocab", F.lit(0.5)), ForestSettings())
    found = []

    class Watched:
        def fit(self, train):
            found.append(train.rdd.getNumPartitions())
            return pipeline.fit(train)

    pipeline = classify.forest_pipeline(ForestSettings(num_trees=2))
    monkeypatch.setattr(classify, "forest_pipeline", lambda settings: Watched())
    classify.fit_hashed(rows, ForestSettings(num_trees=2))
    classify.fit_hashed(rows, ForestSettings(num_trees=2), tasks=2)
    monkeypatch.setattr(classify, "ROWS_PER_TASK", 6)
    classify.fit_hashed(rows, ForestSettings(num_trees=2), tasks=2)
    # 60 rows need 9 tasks of 7 rows; on 4 cores the ninth would run alone in every pass.
    monkeypatch.setattr(classify, "ROWS_PER_TASK", 7)
    classify.fit_hashed(rows, ForestSettings(num_trees=2), tasks=4)
    assert found == [spark.sparkContext.defaultParallelism, 2, 10, 12]
