"""Speaker attribution: split, label index, forest training, scoring and
evaluation.

Features: paragraph-cleaned text, phrase
n-grams for n = 2, 3, 4 hashed into 100 buckets each and IDF-weighted,
plus the vocabulary score -- 301 values. IDF and the forest are fitted on
training rows only. The fitted scoring model is saved under the session's
checkpoint folder and reloaded by scoring jobs instead of being refitted.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizerModel, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators.classify import (
    ForestSettings, chance_before, fit_forest, fit_hashed, fold_of, hashed_rows, label_chances, label_index, load_model,
    model_input, save_model, saved_summary, score, shortlist, speaker_forest, split_of)
from parley.operators.features import vector_entries
from parley.operators.speeches import current_versions, trimmed_speaker, with_text_features
from parley.plans.speech_text import current_speeches, patterns_of
from parley.session import fingerprint, materialize, new_run_dir, state_dir
from parley.sources.files import read_csv, read_json_lines
from parley.sources.tables import SPEECHES_SCHEMA, input_signature
from parley.sources.wordlists import stopword_list

SETTINGS = ForestSettings()
MODEL_INPUTS = ("speeches", "speaker_labels", "stopwords")


def prepared_speeches(spark: SparkSession, data_dir: str, speeches: DataFrame,
                      stopwords: str = "core") -> DataFrame:
    """Model-ready rows: null text filled with '' before featurising, the
    trimmed speaker as ``label`` (null when empty) and the split. Phrases are
    cut at the words of the list ``stopwords``."""
    filled = speeches.fillna("", subset=["text"])
    corpus = with_text_features(filled, patterns_of(spark, data_dir), stopword_list(spark, data_dir, stopwords),
                                SETTINGS.sizes)
    return model_input(corpus, SETTINGS.sizes).withColumns(
        {"label": trimmed_speaker(), "split": split_of(F.col("speech_id"))})


def _training_rows(prepared: DataFrame) -> DataFrame:
    return (prepared.where((F.col("split") == "train") & F.col("label").isNotNull())
            .select("label", "vocab", *[f"ngrams_{n}" for n in SETTINGS.sizes]))


def model_dir(spark: SparkSession, data_dir: str, purpose: str = "speaker-forest") -> str:
    return f"{state_dir(spark, purpose, data_dir)}/{fingerprint(input_signature(spark, data_dir, MODEL_INPUTS), SETTINGS)}"


def fit_and_save(spark: SparkSession, prepared: DataFrame, path: str, settings: ForestSettings = SETTINGS):
    model, summary = fit_forest(_training_rows(prepared), settings)
    save_model(spark, model, summary, path)
    return model


# Loaded models by folder. A folder name carries the input signature and
# the settings, so an entry never goes stale.
_LOADED: dict[str, object] = {}


def _model_at(spark: SparkSession, path: str, prepare):
    """The model saved at ``path``. Only when none was saved there is one
    fitted on the rows that ``prepare()`` gives; a failed load is an error."""
    if path not in _LOADED:
        _LOADED[path] = load_model(spark, path) or fit_and_save(spark, prepare(), path)
    return _LOADED[path]


def speaker_model(spark: SparkSession, data_dir: str):
    """The saved scoring model for this data, fitted and saved on first use."""
    return _model_at(spark, model_dir(spark, data_dir),
                     lambda: prepared_speeches(spark, data_dir, current_speeches(spark, data_dir)))


# ------------------------------------------------------------------ jobs

def train_test_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 train/test assignment of each current speech."""
    return current_speeches(spark, data_dir).select("speech_id", split_of(F.col("speech_id")).alias("split"))


TRAIN_TEST_ASSIGNMENT_SQL = """
SELECT speech_id,
       CASE WHEN ('0x' || substr(md5('123:' || speech_id::VARCHAR), 1, 8))::UBIGINT % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT speech_id FROM speeches)
"""


def speaker_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training speaker labels indexed by frequency, most frequent first."""
    labels = (current_speeches(spark, data_dir, ["speaker"])
              .where(split_of(F.col("speech_id")) == "train")
              .select(trimmed_speaker().alias("speaker"))
              .where(F.col("speaker").isNotNull()))
    return label_index(labels)


_SPLIT_SQL = """
SELECT speech_id, speaker,
       CASE WHEN ('0x' || substr(md5('123:' || speech_id::VARCHAR), 1, 8))::UBIGINT % 100 < 80
            THEN 'train' ELSE 'test' END AS split,
       NULLIF(trim(speaker, ' ' || chr(9) || chr(10) || chr(13)), '') AS label
FROM (SELECT *, row_number() OVER (PARTITION BY speech_id ORDER BY ingested_at DESC) AS rn FROM speeches)
WHERE rn = 1
"""

SPEAKER_LABEL_INDEX_SQL = f"""
SELECT label AS speaker, COUNT(*)::BIGINT AS n,
       (row_number() OVER (ORDER BY COUNT(*) DESC, encode(label)) - 1)::DOUBLE AS label_index
FROM ({_SPLIT_SQL}) WHERE split = 'train' AND label IS NOT NULL GROUP BY label
"""

MAJORITY_BASELINE_ACCURACY_SQL = f"""
WITH idx AS ({SPEAKER_LABEL_INDEX_SQL}),
     top AS (SELECT speaker FROM idx WHERE label_index = 0),
     test AS (SELECT label FROM ({_SPLIT_SQL}) WHERE split = 'test' AND label IS NOT NULL)
SELECT (SELECT speaker FROM top) AS majority_speaker, COUNT(*)::BIGINT AS n_test,
       COUNT(*) FILTER (WHERE label = (SELECT speaker FROM top))::BIGINT AS n_correct,
       COUNT(*) FILTER (WHERE label = (SELECT speaker FROM top)) / NULLIF(COUNT(*), 0) AS accuracy,
       1 - COUNT(*) FILTER (WHERE label = (SELECT speaker FROM top)) / NULLIF(COUNT(*), 0) AS test_error
FROM test
"""


def train_speaker_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on the training speeches, save it, describe it."""
    path = model_dir(spark, data_dir)
    prepared = prepared_speeches(spark, data_dir, current_speeches(spark, data_dir))
    _LOADED[path] = fit_and_save(spark, prepared, path)
    return saved_summary(spark, path).select(
        F.col("num_trees").cast("int"), F.col("num_classes").cast("int"),
        F.col("num_features").cast("int"), F.col("max_depth").cast("int"),
        F.col("num_training_rows").cast("long"))


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepared_speeches(spark, data_dir, current_speeches(spark, data_dir))
    return prepared.where(F.col("split") == "test")


def predict_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test speech, whatever its speaker, scored by the saved model."""
    model = speaker_model(spark, data_dir)
    return score(model, _test_rows(spark, data_dir)).select("speech_id", "predicted_speaker", "probability")


def attribution_rows(model, prepared: DataFrame, *more) -> DataFrame:
    """Labelled test speeches with their predicted speaker and columns ``more``."""
    test = prepared.where((F.col("split") == "test") & F.col("label").isNotNull())
    return (score(model, test)
            .select("speech_id", F.col("label").alias("speaker"), *more, "predicted_speaker",
                    (F.col("predicted_speaker") == F.col("label")).alias("correct")))


def speaker_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: labelled test speeches with their predicted speaker."""
    model = speaker_model(spark, data_dir)
    prepared = prepared_speeches(spark, data_dir, current_speeches(spark, data_dir))
    return attribution_rows(model, prepared)


def accuracy_of(rows: DataFrame) -> DataFrame:
    acc = F.avg(F.col("correct").cast("double"))
    return rows.agg(F.count(F.lit(1)).alias("n_test"), acc.alias("accuracy"),
                    (F.lit(1.0) - acc).alias("test_error"))


def attribution_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and test error of the forest on the labelled test speeches."""
    return accuracy_of(speaker_attribution(spark, data_dir))


def speaker_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test speeches per (true speaker, predicted speaker)."""
    return (speaker_attribution(spark, data_dir)
            .groupBy("speaker", "predicted_speaker").agg(F.count(F.lit(1)).alias("n")))


def majority_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always naming the most frequent training speaker (ties: the
    first in byte order)."""
    counts = (current_speeches(spark, data_dir, ["speaker"])
              .select(trimmed_speaker().alias("speaker"), split_of(F.col("speech_id")).alias("split"))
              .where(F.col("speaker").isNotNull())
              .groupBy("speaker").agg(F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n")))
    # The smallest of (-n, speaker) is the most frequent speaker; its test speeches come along.
    top = F.min(F.when(F.col("n_train") > 0, F.struct((-F.col("n_train")).alias("less"), "speaker", "n")))
    out = counts.agg(top.alias("top"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_test")).select(
        F.col("top.speaker").alias("majority_speaker"), "n_test", F.coalesce("top.n", F.lit(0)).cast("long").alias("n_correct"))
    acc = F.try_divide(F.col("n_correct").cast("double"), F.nullif(F.col("n_test"), F.lit(0)).cast("double"))
    return out.withColumns({"accuracy": acc, "test_error": F.lit(1.0) - acc})


def attribute_unlabeled_speeches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current speeches that arrived with no usable speaker, scored."""
    model = speaker_model(spark, data_dir)
    prepared = prepared_speeches(spark, data_dir, current_speeches(spark, data_dir))
    return (score(model, prepared.where(F.col("label").isNull()))
            .select("speech_id", "predicted_speaker", "probability"))


# ----------------------------------------------------------- shortlists

COVERAGE = 0.9
CALIBRATION_FOLDS = 3
TASKS_PER_FOLD = 2


def speaker_shortlists(spark: SparkSession, data_dir: str, coverage: float = COVERAGE) -> DataFrame:
    """For each labelled test speech a list of possible speakers, likeliest
    first, which holds the right one with probability ``coverage``.

    A third of the training speeches is kept out of fitting. For each of them
    the chances that the model gives to speakers before the right one are
    added up; lists then go as far as was needed for ``coverage`` of them
    (split conformal prediction). The share of lists that hold their speaker and
    their mean length are written to the folder ``coverage`` beside the result.
    """
    prepared = prepared_speeches(spark, data_dir, current_speeches(spark, data_dir)).where(F.col("label").isNotNull())
    prepared = prepared.withColumn("fold", fold_of(F.col("speech_id"), CALIBRATION_FOLDS))
    train = prepared.where(F.col("split") == "train")
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}  # the model's classes
    priors = {label: n / sum(counts.values()) for label, n in counts.items()}
    out = new_run_dir(spark, "shortlists")
    model = fit_and_save(spark, train.where(F.col("fold") > 0), f"{out}/model")
    kept_out = materialize(label_chances(model, priors, train.where(F.col("fold") == 0)).select(chance_before("ranked", F.col("label")).alias("before")))
    n = kept_out.count()
    needed = kept_out.orderBy("before").offset(math.ceil((n + 1) * coverage) - 1).limit(1).first()
    lists = label_chances(model, priors, prepared.where(F.col("split") == "test")).select(
        "speech_id", F.col("label").alias("speaker"), shortlist("ranked", needed["before"] if needed else 1.0).alias("candidates"))
    lists.withColumn("covered", F.array_contains("candidates", F.col("speaker"))).write.parquet(f"{out}/speeches")
    rows = spark.read.parquet(f"{out}/speeches")
    rows.agg(F.count(F.lit(1)).alias("n_speeches"), F.avg(F.col("covered").cast("double")).alias("covered"),
             F.avg(F.size("candidates")).alias("mean_length")).write.parquet(f"{out}/coverage")
    return rows


# ------------------------------------------------------ after the merge

def attribution_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speaker attribution rerun on the speeches table after merging the
    feed's changes: split, features and settings unchanged, model refitted
    on the merged training rows (and saved beside the first model)."""
    from parley.plans.feed import merged_speeches
    signature = input_signature(spark, data_dir, MODEL_INPUTS + ("speech_feed",))
    path = f"{state_dir(spark, 'speaker-forest-merged', data_dir)}/{fingerprint(signature, SETTINGS)}"
    prepared = prepared_speeches(spark, data_dir, merged_speeches(spark, data_dir))
    return attribution_rows(_model_at(spark, path, lambda: prepared), prepared)


# ----------------------------------------------------- from an export

def attribute_export(spark: SparkSession, data_dir: str, export_path: str, export_format: str = "json",
                     stopwords: str = "core") -> DataFrame:
    """Speaker attribution of the speeches in a JSON Lines or CSV export.

    Label patterns and the stop-word list named ``stopwords`` come from
    ``data_dir``, speeches from the export alone. Fits and saves a model on its
    training speeches and returns its labelled test speeches with their number
    of n-grams and predicted speaker. Accuracy and test error are written to
    the folder ``accuracy`` beside the result.
    """
    readers = {"json": read_json_lines, "csv": read_csv}
    speeches = current_versions(readers[export_format](spark, export_path, SPEECHES_SCHEMA))
    prepared = prepared_speeches(spark, data_dir, speeches, stopwords)
    out = new_run_dir(spark, "export-attribution")
    model = fit_and_save(spark, prepared, f"{out}/model")
    attribution_rows(model, prepared, n_grams()).write.parquet(f"{out}/speeches")
    rows = spark.read.parquet(f"{out}/speeches")
    accuracy_of(rows).write.parquet(f"{out}/accuracy")
    return rows


def n_grams():
    """Occurrences of n-grams of every size in a prepared speech."""
    return sum((F.size(f"ngrams_{n}") for n in SETTINGS.sizes), F.lit(0)).cast("long").alias("n_grams")


# --------------------------------------------------------------- tuning

CANDIDATES = (SETTINGS, replace(SETTINGS, num_trees=100, max_depth=8), replace(SETTINGS, num_trees=100, max_depth=12))
FOLDS = 3


def _hits(model, rows: DataFrame) -> tuple[int, int]:
    """Rows scored, and those whose speaker is predicted rightly."""
    right = F.count_if(F.col("predicted_speaker") == F.col("label"))
    return tuple(model.transform(rows).agg(F.count(F.lit(1)), right).first())


def tune_speaker_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the forest's size and depth by cross-validation.

    Every candidate is fitted once without each fold of the training speeches,
    IDF weights included, and measured on that fold. The best one (ties: fewer
    trees, then less depth) is refitted on all training speeches, saved and
    measured on the test speeches, which play no part before.

    The folds of a candidate are fitted side by side, each in few tasks: a
    fit in many tasks mostly sends statistics around.
    """
    prepared = prepared_speeches(spark, data_dir, current_speeches(spark, data_dir)).where(F.col("label").isNotNull())
    folded = prepared.where(F.col("split") == "train").withColumn("fold", fold_of(F.col("speech_id"), FOLDS))
    train = materialize(hashed_rows(folded, SETTINGS, "fold"))
    results = []
    for settings in CANDIDATES:
        def hits(fold: int, settings=settings) -> tuple[int, int]:
            model = fit_hashed(train.where(F.col("fold") != fold), settings, TASKS_PER_FOLD)
            return _hits(model, train.where(F.col("fold") == fold))

        with ThreadPoolExecutor(FOLDS) as pool:
            folds = [f.result() for f in [pool.submit(inheritable_thread_target(hits), fold) for fold in range(FOLDS)]]
        measured, right = map(sum, zip(*folds))
        results.append((settings, measured, right / measured))
    best = min(results, key=lambda r: (-r[2], r[0].num_trees, r[0].max_depth))[0]
    model = fit_and_save(spark, prepared, f"{new_run_dir(spark, 'tuned-forest')}/model", best)
    n_test, right = _hits(model, prepared.where(F.col("split") == "test"))
    return spark.createDataFrame(
        [(s.num_trees, s.max_depth, measured, accuracy, s == best, right / n_test if s == best and n_test else None)
         for s, measured, accuracy in results],
        "num_trees int, max_depth int, n_validated long, cv_accuracy double, chosen boolean, test_accuracy double")


# ---------------------------------------------------- the earlier wiring

def string_hash_bucket(gram, buckets: int = 100):
    """Bucket of a gram of ASCII characters by the 31-based string hash,
    wrapped to a signed 32-bit integer."""
    wrapped = F.aggregate(F.regexp_extract_all(gram, F.lit("(?s)."), 0), F.lit(0).cast("long"),
                          lambda h, c: (h * 31 + F.ascii(c)).bitwiseAND(F.lit(0xFFFFFFFF)))
    signed = F.when(wrapped >= 1 << 31, wrapped - (1 << 32)).otherwise(wrapped)
    return F.pmod(signed, F.lit(buckets)).cast("int")


def attribution_reference_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and test error of the model's earlier wiring, for comparison
    with :func:`speaker_attribution`.

    It hashes by the 31-based string hash, weighs by document frequencies over
    all current speeches, holds the 2-gram block three times over and then the
    vocabulary score, and fits the forest on test speeches too. One row per
    non-zero feature; ``test_error`` is the same in every row.
    """
    size = SETTINGS.num_buckets
    prepared = prepared_speeches(spark, data_dir, current_speeches(spark, data_dir)).withColumn(
        "buckets", F.transform("ngrams_2", lambda g: string_hash_bucket(g, size).cast("string")))
    counter = CountVectorizerModel.from_vocabulary([str(b) for b in range(size)], inputCol="buckets", outputCol="counts")
    counts = materialize(counter.transform(prepared).select("speech_id", "label", "split", "vocab", "counts"))
    wiring = Pipeline(stages=[IDF(inputCol="counts", outputCol="tfidf"),
                              VectorAssembler(inputCols=["tfidf", "tfidf", "tfidf", "vocab"], outputCol="features")])
    rows = materialize(wiring.fit(counts).transform(counts).select("speech_id", "label", "split", "features"))
    labelled = rows.where(F.col("label").isNotNull())
    indexed = StringIndexer(inputCol="label", outputCol="label_idx").fit(labelled).transform(labelled)
    scored = speaker_forest(SETTINGS).fit(indexed).transform(indexed.where(F.col("split") == "test"))
    error = scored.agg(F.avg((F.col("prediction") != F.col("label_idx")).cast("double"))).first()[0]
    return (rows.select("speech_id", F.inline(vector_entries(F.col("features"))))
            .withColumn("test_error", F.lit(error).cast("double")))


def attribution_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the speaker forest per UTC delivery year (null
    for speeches without a delivery time): are older speeches harder to
    attribute? Scores with the saved model; one small aggregation."""
    from parley.functions.time import utc_year
    model = speaker_model(spark, data_dir)
    prepared = prepared_speeches(spark, data_dir, current_speeches(spark, data_dir))
    test = prepared.where((F.col("split") == "test") & F.col("label").isNotNull())
    scored = score(model, test).select(
        utc_year(F.col("delivered_at")).alias("year"),
        (F.col("predicted_speaker") == F.col("label")).cast("double").alias("ok"))
    return scored.groupBy("year").agg(F.count(F.lit(1)).alias("n_test"), F.avg("ok").alias("accuracy"))
