"""Streaming jobs over the data set's tables, run to completion with an
``availableNow`` trigger. Their checkpoints and result tables live under
the session's checkpoint folder, keyed by the input location, so a rerun
resumes where the previous run stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.time import utc_month_start
from parley.operators.classify import score
from parley.operators.feed import merge_changes
from parley.operators.speeches import trimmed_speaker
from parley.plans.attribution import model_dir, prepared_speeches, speaker_model
from parley.plans.speech_text import current_speeches
from parley.session import state_dir
from parley.sources.tables import stream_location
from parley.streaming.feed import (
    feed_source, ingest_feed_stream, monthly_counts_stream, scoring_stream, silence_stream, speeches_source)


def speech_feed_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Stream the feed into the speeches table (validate, quarantine,
    deduplicate, merge) and return the table once the feed is consumed."""
    source = feed_source(spark, *stream_location(spark, data_dir, "speech_feed"), max_files)
    changes = ingest_feed_stream(spark, source, state_dir(spark, "feed-changes", data_dir))
    return merge_changes(current_speeches(spark, data_dir), changes)


def feed_silences(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Every stretch of more than a week in which a feed channel delivered
    nothing, those still open included."""
    source = feed_source(spark, *stream_location(spark, data_dir, "speech_feed"), max_files)
    return silence_stream(spark, source, state_dir(spark, "feed-silences", data_dir))


FEED_SILENCES_SQL = """
SELECT channel, received_at AS silent_from, next_at AS silent_until
FROM (SELECT channel, received_at, lead(received_at) OVER (PARTITION BY channel ORDER BY received_at) AS next_at,
             max(received_at) OVER () AS latest FROM speech_feed)
WHERE coalesce(next_at, latest) > received_at + INTERVAL 7 DAY
"""


def speech_stream_monthly_counts(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Streamed speeches per speaker and UTC delivery month, late rows included."""
    source = speeches_source(spark, *stream_location(spark, data_dir, "speeches"), max_files)
    return monthly_counts_stream(spark, source, state_dir(spark, "month-counts", data_dir))


MONTHLY_COUNTS_SQL = """
SELECT NULLIF(trim(speaker, ' ' || chr(9) || chr(10) || chr(13)), '') AS speaker,
       date_trunc('month', delivered_at AT TIME ZONE 'UTC') AS month, COUNT(*)::BIGINT AS n_rows
FROM (SELECT DISTINCT speech_id, ingested_at, speaker, delivered_at FROM speeches
      WHERE delivered_at IS NOT NULL)
GROUP BY 1, 2
"""


def monthly_counts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same counts computed as a batch job."""
    from parley.sources.tables import read_table
    rows = (read_table(spark, data_dir, "speeches").where(F.col("delivered_at").isNotNull())
            .dropDuplicates(["speech_id", "ingested_at"]))
    return (rows.select(trimmed_speaker().alias("speaker"), utc_month_start(F.col("delivered_at")).alias("month"))
            .groupBy("speaker", "month").agg(F.count(F.lit(1)).alias("n_rows")))


def change_scorer(spark: SparkSession, data_dir: str):
    """Score change rows with the saved speaker model (loaded, not refitted
    when it exists), featurising each change's own text."""
    model = speaker_model(spark, data_dir)

    def score_changes(changes: DataFrame) -> DataFrame:
        rows = changes.select("digest", "feed_id", "received_at", "speech_id", "speaker", "text")
        return score(model, prepared_speeches(spark, data_dir, rows))

    return score_changes


def speech_stream_scoring(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Streamed valid upserts scored by the saved speaker model."""
    scorer = change_scorer(spark, data_dir)
    root = f"{state_dir(spark, 'feed-scores', data_dir)}/{model_dir(spark, data_dir).rsplit('/', 1)[-1]}"
    source = feed_source(spark, *stream_location(spark, data_dir, "speech_feed"), max_files)
    return scoring_stream(spark, source, scorer, root).select("feed_id", "speech_id", "predicted_speaker", "probability")
