"""Feature jobs: hashed n-gram counts, IDF weights, TF-IDF entries and the
assembled 301-wide speech vectors, as long (entry-per-row) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators.features import NUM_BUCKETS, hashed_counts, idf_weights, tfidf
from parley.operators.speeches import NGRAM_SIZES
from parley.operators.features import hashed_entries
from parley.plans.speech_text import current_speeches, speech_corpus
from parley.session import materialize


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = speech_corpus(spark, data_dir).select("speech_id", *[f"ngrams_{n}" for n in NGRAM_SIZES])
    return hashed_counts(corpus, NGRAM_SIZES)


def speech_hashed_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed 2/3/4-gram counts per speech in 100 buckets."""
    return _counts(spark, data_dir)


def _weights(spark: SparkSession, data_dir: str, counts: DataFrame) -> DataFrame:
    # N counts every current speech, including those without grams; it is a
    # scalar subquery, not a join.
    n_docs = current_speeches(spark, data_dir).select(F.count(F.lit(1))).scalar()
    return idf_weights(counts, n_docs, NGRAM_SIZES, spark)


def ngram_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF weight of every (n, bucket) over all current speeches."""
    return _weights(spark, data_dir, _counts(spark, data_dir))


def speech_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts feed both the document frequencies and the products, so
    they are materialised once instead of re-running text cleaning."""
    counts = materialize(_counts(spark, data_dir))
    return tfidf(counts, _weights(spark, data_dir, counts))


SCORE_BLOCK = 0


def speech_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero entries of each speech's vector: n-gram blocks of
    NUM_BUCKETS in order of n, then the vocabulary score (0.0 when null).

    Hashed counts and the score come out of one pass over each speech and
    are materialised, since both the IDF and the entries read them.
    """
    corpus = speech_corpus(spark, data_dir).select(
        "speech_id", "vocab_score", *[f"ngrams_{n}" for n in NGRAM_SIZES])
    entries = materialize(hashed_entries(
        corpus, NGRAM_SIZES, extra={SCORE_BLOCK: F.coalesce("vocab_score", F.lit(0.0))}))
    counts = entries.where(F.col("n") != SCORE_BLOCK).select(
        "speech_id", "n", "bucket", F.col("value").cast("long").alias("tf"))
    blocks = tfidf(counts, _weights(spark, data_dir, counts)).select(
        "speech_id",
        ((F.col("n") - NGRAM_SIZES[0]) * NUM_BUCKETS + F.col("bucket")).cast("int").alias("idx"),
        "value")
    score_idx = NUM_BUCKETS * len(NGRAM_SIZES)
    scores = entries.where(F.col("n") == SCORE_BLOCK).select(
        "speech_id", F.lit(score_idx).alias("idx"), "value")
    return blocks.unionByName(scores)
