"""Feed jobs: payload repair, validation and quarantine, repeated
deliveries, the current-version table and the merge of changes."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.functions import text as tx
from parley.operators.feed import (
    CHANGE_COLUMNS, CHANGE_SCHEMA, DELIVERY_SCHEMA, copy_groups, first_deliveries, merge_changes, payload_digest, payload_text,
    quarantine_rows, valid_changes, valid_deliveries, validate)
from parley.plans.speech_text import current_speeches
from parley.session import materialize, new_run_dir, path_exists, state_dir
from parley.sources.tables import read_table


def sanitize_feed_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed payloads decoded as UTF-8, ill-formed bytes replaced by U+FFFD."""
    feed = read_table(spark, data_dir, "speech_feed")
    return feed.select("feed_id", payload_text(F.col("payload")).alias("payload_text"))


def feed_duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows and repeated deliveries of identical payloads, per channel."""
    return copy_groups(read_table(spark, data_dir, "speech_feed"))


FEED_DUPLICATE_DELIVERIES_SQL = """
WITH ranked AS (
  SELECT channel, payload,
         row_number() OVER (PARTITION BY payload ORDER BY received_at, feed_id) AS rk
  FROM speech_feed)
SELECT channel, COUNT(*)::BIGINT AS n_rows,
       COUNT(*) FILTER (WHERE payload IS NOT NULL AND rk > 1)::BIGINT AS n_repeats
FROM ranked GROUP BY channel
"""


def speech_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid feed rows with the first rule each breaks."""
    return quarantine_rows(validate(read_table(spark, data_dir, "speech_feed")))


def feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid changes, repeated deliveries removed (not written)."""
    return valid_changes(validate(read_table(spark, data_dir, "speech_feed")))


def speech_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed, write the quarantine table and the valid change
    table (each run into a fresh folder), and return the change table.

    Validation runs once: the validated rows are persisted for the two
    writes.
    """
    out = new_run_dir(spark, "feed-ingest")
    validated = validate(read_table(spark, data_dir, "speech_feed")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine_rows(validated).write.parquet(f"{out}/quarantine")
        valid_changes(validated).write.parquet(f"{out}/changes")
    finally:
        validated.unpersist()
    return spark.read.schema(CHANGE_SCHEMA).parquet(f"{out}/changes").select(*CHANGE_COLUMNS)


def merged_speeches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current speeches with the feed's winning changes applied (lazy)."""
    return merge_changes(current_speeches(spark, data_dir), feed_changes(spark, data_dir))


def speech_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the valid feed changes into the speeches table.

    The table is the current speeches and a history of the changes delivered,
    kept under the session's checkpoint folder. Each run appends the deliveries
    that the history doesn't hold yet, so a rerun leaves the table as it is.
    The current row of a speech is picked from both on reading.
    """
    history = f"{state_dir(spark, 'speech-changes', data_dir)}/deliveries"
    new = valid_deliveries(validate(read_table(spark, data_dir, "speech_feed")))
    if path_exists(spark, history):
        new = new.join(spark.read.parquet(history).select("feed_id"), "feed_id", "left_anti")
    new.select(*DELIVERY_SCHEMA.names).write.mode("append").parquet(history)
    held = spark.read.schema(DELIVERY_SCHEMA).parquet(history)
    return merge_changes(current_speeches(spark, data_dir), first_deliveries(held, DELIVERY_SCHEMA.names))


def speech_before_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid change of the feed beside the speech as the speeches table
    held it when the change was received.

    An as-of join by one sort per speech: versions and changes are merged in
    order of time, and each change takes the version last passed. Texts are
    reduced to their number of words before.
    """
    n_words = F.coalesce(F.size(tx.tokens("text")), F.lit(0))
    versions = read_table(spark, data_dir, "speeches").select(
        "speech_id", F.col("ingested_at").alias("at"), F.lit(False).alias("is_change"),
        F.struct(F.col("ingested_at").alias("held_since"), "speaker", n_words.alias("n_words")).alias("held"))
    changes = feed_changes(spark, data_dir).select(
        "speech_id", F.col("received_at").alias("at"), F.lit(True).alias("is_change"), "feed_id", "op", "speaker", n_words.alias("n_words"))
    so_far = Window.partitionBy("speech_id").orderBy("at", "is_change").rowsBetween(Window.unboundedPreceding, 0)
    rows = versions.unionByName(changes, allowMissingColumns=True).withColumn("before", F.last("held", ignorenulls=True).over(so_far))
    return rows.where("is_change").select(
        "feed_id", "speech_id", F.col("at").alias("received_at"), "op", "before.held_since", F.col("before.speaker").alias("speaker_before"),
        F.col("speaker").alias("speaker_after"), F.col("before.n_words").alias("n_words_before"), F.col("n_words").alias("n_words_after"))


def feed_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the merge: every valid feed row with its fate.

    status is 'applied' for the change that wins its speech (highest
    version, then latest received_at, then largest feed_id), 'superseded'
    for other first deliveries, and 'repeat' for later deliveries of a
    payload already delivered.

    The feed is parsed once and reduced to ids and ordering columns. The first
    delivery of each payload and the winner of each speech are written out
    before they are joined back, so that Spark can split the deliveries of a
    payload or speech that holds a large share of the feed.
    """
    valid = materialize(validate(read_table(spark, data_dir, "speech_feed"))
                        .where(F.col("reason").isNull())
                        .select(payload_digest(F.col("payload")).alias("digest"), "feed_id", "speech_id", "version", "op", "received_at"))
    order = ("version", "received_at", "feed_id")
    firsts = materialize(valid.groupBy("digest").agg(F.min(F.struct("received_at", "feed_id", "speech_id", "version")).alias("r"))
                         .select("digest", "r.*"))
    winners = materialize(firsts.groupBy("speech_id").agg(F.max(F.struct(*order))["feed_id"].alias("won")))
    status = (F.when(F.col("feed_id") != F.col("first"), F.lit("repeat"))
              .when(F.col("feed_id") == F.col("won"), F.lit("applied"))
              .otherwise(F.lit("superseded")))
    return (valid.join(firsts.select("digest", F.col("feed_id").alias("first")), "digest").join(winners, "speech_id")
            .select("feed_id", "speech_id", "version", "op", "received_at", status.alias("status")))
