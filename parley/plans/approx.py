"""Approximate dashboard jobs: sketches instead of exact distinct counts
and quantiles. All of them aggregate map-side (HyperLogLog++ registers,
quantile summaries), so a speaker holding a large share of the rows is
reduced within each partition before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.plans.speech_text import labelled_corpus, speech_corpus
from parley.sources.tables import read_table

# Relative standard deviation of the HyperLogLog++ sketches (2^14
# registers); 5 and 10 percent bounds are 5 and 10 standard deviations.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.001


def approx_distinct_bigrams_per_speaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct 2-grams per trimmed speaker (HyperLogLog++)."""
    grams = labelled_corpus(spark, data_dir).select("speaker", F.explode("ngrams_2").alias("gram"))
    return grams.groupBy("speaker").agg(F.approx_count_distinct("gram", DISTINCT_RSD).alias("approx_distinct"))


def approx_richness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of vocabulary richness per speaker."""
    scores = (labelled_corpus(spark, data_dir, with_stopwords=False)
              .where(F.col("vocab_score").isNotNull()).select("speaker", "vocab_score"))
    q = F.percentile_approx("vocab_score", [0.5, 0.9], QUANTILE_ACCURACY)
    return (scores.groupBy("speaker").agg(F.count(F.lit(1)).alias("n_scored"), q.alias("q"))
            .select("speaker", "n_scored", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_bigram_heavy_hitters(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """2-grams holding at least ``share`` of all 2-gram occurrences in the
    current speeches, those without a speaker included.

    Counts are exact (partial aggregation per gram, then one shuffle on
    the gram), which meets any error bound. The total is a scalar subquery
    over the per-gram counts, so it reuses the same exchange and the text
    is processed once.
    """
    grams = speech_corpus(spark, data_dir).select(F.explode("ngrams_2").alias("gram"))
    counts = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("approx_count"))
    total = counts.select(F.sum("approx_count")).scalar()
    return counts.where(F.col("approx_count") >= total * F.lit(share))


def approx_speaker_speech_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct speech ids per raw speaker value (HyperLogLog++)."""
    speeches = read_table(spark, data_dir, "speeches")
    return speeches.groupBy("speaker").agg(
        F.approx_count_distinct("speech_id", DISTINCT_RSD).alias("approx_speeches"))
