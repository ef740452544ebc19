"""Speaker classification: repeatable split, label index and the
random-forest pipeline (HashingTF -> IDF -> VectorAssembler ->
StringIndexer -> RandomForestClassifier), all standard ``pyspark.ml``.
"""

from __future__ import annotations

import math
import time
import uuid
from dataclasses import asdict, dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators.features import NUM_BUCKETS, hashing_tf
from parley.operators.ranking import running_total
from parley.operators.speeches import NGRAM_SIZES
from parley.session import path_exists

SPLIT_SEED = 123
TRAIN_PERCENT = 80
ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class ForestSettings:
    """Random-forest settings; the defaults are the standard speaker model."""
    num_trees: int = 1000
    max_depth: int = 4
    max_bins: int = 32
    impurity: str = "gini"
    feature_subset: str = "auto"
    seed: int = 42
    # Node statistics gathered per pass, per task. It decides which nodes are
    # split together and so the trees themselves: the same value everywhere
    # gives the same forest, and this one fits a small executor heap.
    max_memory_mb: int = 64
    num_buckets: int = NUM_BUCKETS
    sizes: tuple = NGRAM_SIZES

    @property
    def num_features(self) -> int:
        return self.num_buckets * len(self.sizes) + 1


def split_of(speech_id: Column, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """'train' or 'test' from the MD5 of '<seed>:<id>': the first 8 hex
    digits read as an unsigned integer, modulo 100. Depends only on the id,
    so it is the same under any partitioning and for every copy."""
    return F.when(_id_hash(speech_id, seed) % 100 < train_percent, F.lit("train")).otherwise(F.lit("test"))


def fold_of(speech_id: Column, folds: int, seed: int = SPLIT_SEED) -> Column:
    """A validation fold from 0, independent of :func:`split_of`: the same
    integer without its last two decimal digits, modulo ``folds``."""
    return F.floor(_id_hash(speech_id, seed) / 100) % folds


def _id_hash(speech_id: Column, seed: int) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), speech_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def label_index(labels: DataFrame) -> DataFrame:
    """(speaker, n, label_index): most frequent first, ties by byte order."""
    counts = labels.groupBy("speaker").agg(F.count(F.lit(1)).alias("n"))
    numbers = running_total(counts, [F.col("n").desc(), F.col("speaker").asc()], F.lit(1), "number")
    return numbers.select("speaker", "n", (F.col("number") - 1).cast("double").alias("label_index"))


def model_input(corpus: DataFrame, sizes=NGRAM_SIZES) -> DataFrame:
    """Columns the pipeline reads: n-gram arrays (never null) and the
    vocabulary score (0.0 when null)."""
    cols = {f"ngrams_{n}": F.coalesce(F.col(f"ngrams_{n}"), F.array().cast("array<string>")) for n in sizes}
    cols["vocab"] = F.coalesce(F.col("vocab_score"), F.lit(0.0))
    return corpus.withColumns(cols)


def hashing_stages(settings: ForestSettings) -> list[HashingTF]:
    return [hashing_tf(n, settings.num_buckets) for n in settings.sizes]


def hashed_rows(rows: DataFrame, settings: ForestSettings, *keep: str) -> DataFrame:
    """Rows reduced to what fitting reads: ``label``, the vocabulary score, one
    short count vector for each n in place of the n-grams, and ``keep``."""
    hashed = PipelineModel(stages=hashing_stages(settings)).transform(rows)
    return hashed.select("label", "vocab", *keep, *[f"tf_{n}" for n in settings.sizes])


def forest_pipeline(settings: ForestSettings) -> Pipeline:
    """The stages that learn from :func:`hashed_rows`."""
    stages = [IDF(inputCol=f"tf_{n}", outputCol=f"tfidf_{n}", minDocFreq=0) for n in settings.sizes]
    stages.append(VectorAssembler(inputCols=[f"tfidf_{n}" for n in settings.sizes] + ["vocab"],
                                  outputCol="features"))
    stages.append(StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="frequencyDesc"))
    stages.append(speaker_forest(settings))
    return Pipeline(stages=stages)


def speaker_forest(settings: ForestSettings) -> RandomForestClassifier:
    return RandomForestClassifier(
        labelCol="label_idx", featuresCol="features", numTrees=settings.num_trees,
        maxDepth=settings.max_depth, maxBins=settings.max_bins, impurity=settings.impurity,
        featureSubsetStrategy=settings.feature_subset, seed=settings.seed,
        maxMemoryInMB=settings.max_memory_mb)


def fit_hashed(train: DataFrame, settings: ForestSettings, tasks: int | None = None) -> PipelineModel:
    """Fit on :func:`hashed_rows`. The model scores such rows; it drops the
    label indexer (scoring rows need no label) and maps predictions back to
    label strings.

    In each of the forest's many passes every task fills and sends statistics
    of ``max_memory_mb``, however few rows it has. So the short rows are
    gathered in ``tasks`` partitions (one for each core), or a multiple of
    them where these would hold over ``ROWS_PER_TASK`` rows: a few tasks more
    than cores would leave most cores waiting at the end of every pass.
    """
    tasks = tasks or train.sparkSession.sparkContext.defaultParallelism
    fitted = forest_pipeline(settings).fit(train.coalesce(tasks * max(1, math.ceil(train.count() / ROWS_PER_TASK / tasks))))
    indexer, forest = fitted.stages[-2], fitted.stages[-1]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_speaker", labels=indexer.labels)
    return PipelineModel(stages=fitted.stages[:-2] + [forest, to_label])


def fit_forest(train: DataFrame, settings: ForestSettings) -> tuple[PipelineModel, dict]:
    """Fit on training rows (label column ``label``) and return a model that
    scores rows of :func:`model_input`, plus a summary.

    The hashed training rows are persisted once: the IDF fits and the
    forest's passes would otherwise recompute text cleaning every time.
    """
    train = hashed_rows(train, settings).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_rows = train.count()
        model = fit_hashed(train, settings)
    finally:
        train.unpersist()
    forest = model.stages[-2]
    summary = dict(num_trees=forest.getNumTrees, num_classes=forest.numClasses,
                   num_features=forest.numFeatures, max_depth=forest.getMaxDepth(),
                   num_training_rows=n_rows, **{f"setting_{k}": str(v) for k, v in asdict(settings).items()})
    return PipelineModel(stages=hashing_stages(settings) + model.stages), summary


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add predicted_speaker and its probability (the largest class
    probability) to rows prepared by :func:`model_input`."""
    out = model.transform(rows)
    return out.withColumn("probability", F.array_max(vector_to_array(F.col("probability"))))


def save_model(spark: SparkSession, model: PipelineModel, summary: dict, path: str) -> None:
    """Save a model in a folder of its own under ``path`` and list it, with its
    summary, in the table ``<path>/saved``. Earlier models stay."""
    folder = f"{path}/{uuid.uuid4().hex}"
    model.save(folder)
    row = {**summary, "folder": folder, "saved_at": time.time()}
    spark.createDataFrame([row]).coalesce(1).write.mode("append").parquet(f"{path}/saved")


def saved_summary(spark: SparkSession, path: str) -> DataFrame:
    """The summary of the model saved last under ``path``; no rows if none is."""
    return spark.read.parquet(f"{path}/saved").orderBy(F.desc("saved_at")).limit(1)


def load_model(spark: SparkSession, path: str) -> PipelineModel | None:
    """The model saved last under ``path``, or None when none was saved there."""
    if not path_exists(spark, f"{path}/saved"):
        return None
    last = saved_summary(spark, path).first()
    return last and PipelineModel.load(last["folder"])


# ---------------------------------------------------------- shortlists

def label_chances(model: PipelineModel, priors: dict[str, float], rows: DataFrame, prior_share: float = 0.1) -> DataFrame:
    """Add ``ranked``: every label of ``priors`` with its ``chance``, likeliest
    first. A chance is mostly the model's probability and to ``prior_share``
    the label's prior, which also ranks labels that the model doesn't know."""
    known = model.stages[-1].getLabels()
    labels = [*known, *sorted(priors.keys() - set(known))]
    found = F.concat(vector_to_array("probability"), F.array_repeat(F.lit(0.0), len(labels) - len(known)))
    chances = F.zip_with(found, F.lit([priors[label] * prior_share for label in labels]), lambda p, prior: p * (1 - prior_share) + prior)
    ranked = F.zip_with(chances, F.lit(labels), lambda chance, label: F.struct((-chance).alias("less"), label.alias("label")))
    ranked = F.transform(F.array_sort(ranked), lambda r: F.struct(r["label"].alias("label"), (-r["less"]).alias("chance")))
    return model.transform(rows).withColumn("ranked", ranked)


def chance_before(ranked: str, label: Column) -> Column:
    """The chances of all labels that rank before ``label``, together."""
    place = F.array_position(F.col(f"{ranked}.label"), label).cast("int")
    return F.aggregate(F.slice(F.col(f"{ranked}.chance"), 1, place - 1), F.lit(0.0), lambda total, chance: total + chance)


def shortlist(ranked: str, most_before: float) -> Column:
    """The labels before which no more than ``most_before`` of the chances lie."""
    start = F.struct(F.lit(0.0).alias("before"), F.array().cast("array<string>").alias("labels"))
    taken = F.aggregate(ranked, start, lambda list_, r: F.when(list_["before"] <= most_before, F.struct(
        (list_["before"] + r["chance"]).alias("before"), F.array_append(list_["labels"], r["label"]).alias("labels"))).otherwise(list_))
    return taken["labels"]
