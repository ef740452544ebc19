"""Prepares a corpus for training: drops toxic documents, near copies and
documents that hold benchmark items, hides personal data, and packs the rest
into token sequences.

Every stage takes the documents that the one before it kept; ``run`` writes
them to the session's shared folder between stages, so that a lost executor
costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.llm import contamination, packing, pii, simhash, toxicity
from parley.llm.jobs import END_TOKEN, SEQUENCE_TOKENS, TOXIC_FROM, default_ranks, toxicity_fold
from parley.session import new_run_dir
from parley.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under the threshold."""
    labels = read_table(spark, sf_dir, "labels").where(~toxicity_fold())
    return docs.where(toxicity.toxicity_score(F.col("text"), toxicity.learn_toxicity(docs, labels)) < TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of the smallest id of each near-duplicate group. Of rows
    that share an id the one whose text comes first is kept; rows without an id
    are all kept."""
    groups = simhash.near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    kept = docs.join(groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id"), "doc_id", "left_semi")
    number = "_" * (1 + max(map(len, docs.columns)))  # a name that no column has
    same_id = Window.partitionBy("doc_id").orderBy("text", *(c for c in docs.columns if c not in ("doc_id", "text")))
    kept = kept.withColumn(number, F.row_number().over(same_id)).where(F.col(number) == 1).select(*docs.columns)
    return kept.union(docs.where(F.col("doc_id").isNull()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    hidden = docs.withColumn("text", pii.redact(F.col("text"), pii.train_tagger()))
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else hidden


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token pieces of all documents and their places in sequences."""
    return packing.pack_pieces(packing.token_pieces(docs, default_ranks(), END_TOKEN, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
