"""Streaming jobs over the speech feed and the speeches table.

Every job appends what a micro-batch brings to a plain Parquet table, and its
result is an aggregation over that table: the first delivery of each payload,
the latest count of each month. Spark replays an unfinished micro-batch with
the same rows after a restart. Rows appended twice don't change such an
aggregation, so nothing is lost and nothing counts twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.functions.time import utc_month_start
from parley.operators.feed import (
    DELIVERY_SCHEMA, QUARANTINE_COLUMNS, first_deliveries, quarantine_rows, valid_deliveries, validate)
from parley.operators.speeches import trimmed_speaker
from parley.session import path_exists
from parley.sources.tables import SPEECH_FEED_SCHEMA, SPEECHES_SCHEMA

# The longest time between two deliveries of a channel that is no silence.
LONGEST_PAUSE = "7 days"
# Deliveries of a channel no further apart are kept as one stretch of activity.
LULL = "1 day"

QUARANTINE_SCHEMA = T.StructType([f for f in SPEECH_FEED_SCHEMA.fields if f.name in QUARANTINE_COLUMNS]
                                 + [T.StructField("reason", T.StringType())])

MONTHLY_SCHEMA = T.StructType([
    T.StructField("speaker", T.StringType()),
    T.StructField("month", T.TimestampType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("batch", T.LongType()),
])

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("since", T.TimestampType()),
    T.StructField("until", T.TimestampType()),
])

SCORED_SCHEMA = T.StructType([
    T.StructField("digest", T.StringType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("speech_id", T.LongType()),
    T.StructField("predicted_speaker", T.StringType()),
    T.StructField("probability", T.DoubleType()),
])


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over ``folder`` (files matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows that a stream has appended to ``path`` so far."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _append(rows: DataFrame, path: str, schema: T.StructType) -> None:
    rows.select(*schema.names).write.mode("append").parquet(path)


def _run(stream: DataFrame, process, checkpoint: str, output_mode: str = "append") -> None:
    query = (stream.writeStream.foreachBatch(process).outputMode(output_mode)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _ingest(source: DataFrame, root: str, keep) -> None:
    """Validate every micro-batch, append its invalid rows to ``quarantine`` and
    hand the valid ones, with their payload's ``digest``, to ``keep``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        validated = validate(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _append(quarantine_rows(validated), f"{root}/quarantine", QUARANTINE_SCHEMA)
            keep(valid_deliveries(validated))
        finally:
            validated.unpersist()

    _run(source, process, f"{root}/checkpoint")


def ingest_feed_stream(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Take in a feed stream and return its valid changes so far, repeated
    deliveries removed; :func:`~parley.operators.feed.merge_changes` applies
    them to a speeches table.

    ``root`` holds the stream checkpoint, the quarantine and the changes. The
    first delivery of a payload and the winning change of a speech are chosen
    from all changes on reading, so their order of arrival doesn't matter.
    """
    _ingest(source, root, lambda changes: _append(changes, f"{root}/changes", DELIVERY_SCHEMA))
    return first_deliveries(appended(spark, f"{root}/changes", DELIVERY_SCHEMA), DELIVERY_SCHEMA.names)


def quarantine_of(spark: SparkSession, root: str) -> DataFrame:
    """Every quarantined row of an ingest stream so far."""
    return appended(spark, f"{root}/quarantine", QUARANTINE_SCHEMA).dropDuplicates(["feed_id"])


def monthly_counts_stream(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Speeches per (trimmed speaker, UTC delivery month) from a stream of
    speech rows: ``speaker``, ``month``, ``n_rows``.

    Exact repeats are dropped by Spark's streaming deduplication on
    (speech_id, ingested_at) -- rows equal there are copies -- whatever
    batch they arrive in. No watermark: rows of any lateness still update
    their month, so the deduplication state keeps every key (use the
    RocksDB state store at scale). Each micro-batch appends the new counts of
    the months it changes; the latest count of a month is the current one.
    """
    counts = (source.where(F.col("delivered_at").isNotNull())
              .dropDuplicates(["speech_id", "ingested_at"])
              .select(trimmed_speaker().alias("speaker"), utc_month_start(F.col("delivered_at")).alias("month"))
              .groupBy("speaker", "month").agg(F.count(F.lit(1)).alias("n_rows")))

    def process(updates: DataFrame, batch_id: int) -> None:
        _append(updates.withColumn("batch", F.lit(batch_id)), f"{root}/counts", MONTHLY_SCHEMA)

    _run(counts, process, f"{root}/checkpoint", output_mode="update")
    return (appended(spark, f"{root}/counts", MONTHLY_SCHEMA)
            .groupBy("speaker", "month").agg(F.max_by("n_rows", "batch").alias("n_rows")))


def scoring_stream(spark: SparkSession, source: DataFrame, score_changes, root: str) -> DataFrame:
    """Score each valid upsert on a feed stream.

    ``score_changes`` maps change rows (with ``digest``) to rows with
    predicted_speaker and probability. The result keeps, for every
    payload, the row of its earliest delivery, so a repeated delivery
    arriving before or after the first one ends with the same table.
    """
    _ingest(source, root, lambda changes: _append(
        score_changes(changes.where(F.col("op") == "upsert")), f"{root}/scored", SCORED_SCHEMA))
    return first_deliveries(appended(spark, f"{root}/scored", SCORED_SCHEMA), SCORED_SCHEMA.names)


def silences(activity: DataFrame, longest_pause: str = LONGEST_PAUSE) -> DataFrame:
    """``channel``, ``silent_from``, ``silent_until`` for every gap between the
    ``activity`` (``channel``, ``since``, ``until``) of a channel that is longer
    than ``longest_pause``. A channel is still silent, without an end, if its
    last activity lies as far behind the latest of all channels."""
    pause = F.expr(f"interval {longest_pause}")
    in_order = Window.partitionBy("channel").orderBy("since", "until")
    known = activity.withColumns({"silent_from": F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, 0)),
                                  "silent_until": F.lead("since").over(in_order)})
    latest = activity.select(F.max("until")).scalar()
    return (known.where(F.coalesce("silent_until", latest) > F.col("silent_from") + pause)
            .select("channel", "silent_from", "silent_until"))


def silence_stream(spark: SparkSession, source: DataFrame, root: str, longest_pause: str = LONGEST_PAUSE) -> DataFrame:
    """Silent channels of a feed stream so far, see :func:`silences`.

    Every micro-batch is reduced to stretches of activity with pauses of up to
    ``LULL``, which must be below ``longest_pause``. Late rows add stretches of
    their own, which shorten, split or close the silences reported before.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        session = F.session_window("received_at", LULL)
        stretches = batch.groupBy("channel", session).agg(F.min("received_at").alias("since"), F.max("received_at").alias("until"))
        _append(stretches, f"{root}/activity", ACTIVITY_SCHEMA)

    _run(source, process, f"{root}/checkpoint")
    return silences(appended(spark, f"{root}/activity", ACTIVITY_SCHEMA), longest_pause)


def feed_source(spark: SparkSession, folder: str, pattern: str | None = None,
                max_files: int | None = None) -> DataFrame:
    return read_stream(spark, folder, SPEECH_FEED_SCHEMA, pattern, max_files)


def speeches_source(spark: SparkSession, folder: str, pattern: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    return read_stream(spark, folder, SPEECHES_SCHEMA, pattern, max_files)
