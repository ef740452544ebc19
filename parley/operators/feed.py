"""Speech feed: payload repair, validation, repeated deliveries and merge.

Payloads are JSON objects delivered as bytes. Validation parses each one
with ``try_parse_json`` (a VARIANT), which keeps the JSON type of every
field, so "speech_id is a string" can be told apart from "speech_id is an
integer". Valid records are then read with the declared record schema
(:data:`FEED_RECORD`), never an inferred one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of a change record.
FEED_RECORD = T.StructType([
    T.StructField("speech_id", T.LongType()),
    T.StructField("version", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("speaker", T.StringType()),
    T.StructField("delivered_at", T.StringType()),
    T.StructField("text", T.StringType()),
])

CHANGE_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("speech_id", T.LongType()),
    T.StructField("version", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("speaker", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])
CHANGE_COLUMNS = [f.name for f in CHANGE_SCHEMA.fields]
# A delivered change with the digest of its payload, by which repeats are told.
DELIVERY_SCHEMA = T.StructType([T.StructField("digest", T.StringType()), *CHANGE_SCHEMA.fields])

QUARANTINE_COLUMNS = ["feed_id", "received_at", "channel", "reason"]

# Quarantine reasons, in the order the rules are checked.
REASONS = ("null_payload", "bad_utf8", "bad_json", "missing_speech_id", "bad_speech_id",
           "bad_op", "bad_version", "bad_delivered_at", "bad_field_type")

_INTEGER = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"


def payload_text(payload: Column) -> Column:
    """Bytes decoded as UTF-8; each maximal ill-formed subsequence becomes
    one U+FFFD and valid input is unchanged (a byte-order mark stays)."""
    return F.make_valid_utf8(payload.cast("string"))


def payload_digest(payload: Column) -> Column:
    """SHA-256 of the payload bytes: the identity of a delivery's content."""
    return F.sha2(payload, 256)


def _is_one_value(text: Column) -> Column:
    """Whether a text is one JSON value and nothing else. The parser stops at
    the end of the first value, so the text must also parse inside an array,
    as its only element, and inside an object."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    wrapped = F.try_parse_json(F.concat(F.lit('{"r":'), text, F.lit("}")))
    return wrapped.isNotNull() & F.try_variant_get(listed, "$[0]", "variant").isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()


def _field_type(v: Column, field: str) -> Column:
    """JSON type of a top-level field: null when absent, 'VOID' for null."""
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def validate(feed: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a valid row) and the parsed change columns.

    Row-local work only: no shuffle.
    """
    raw = F.col("payload").cast("string")
    text = F.when(F.is_valid_utf8(raw), raw)
    df = feed.withColumn("_v", F.when(_is_one_value(text), F.try_parse_json(text)))
    v = F.col("_v")
    df = df.withColumns({
        "_kind": F.schema_of_variant(v),
        "_sid": _field_type(v, "speech_id"),
        "_op": _field_type(v, "op"),
        "_ver": _field_type(v, "version"),
        "_da": _field_type(v, "delivered_at"),
        "_spk": _field_type(v, "speaker"),
        "_txt": _field_type(v, "text"),
    })
    op_value = F.try_variant_get(v, "$.op", "string")
    da_value = F.try_variant_get(v, "$.delivered_at", "string")
    da_ok = (F.col("_da") == "STRING") & da_value.rlike(_ISO_INSTANT) & da_value.try_cast("timestamp").isNotNull()

    def present(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != "VOID")

    reason = (F.when(F.col("payload").isNull(), F.lit("null_payload"))
              .when(text.isNull(), F.lit("bad_utf8"))
              .when(v.isNull() | ~F.col("_kind").startswith("OBJECT"), F.lit("bad_json"))
              .when(~present("_sid"), F.lit("missing_speech_id"))
              .when(~F.col("_sid").isin(_INTEGER), F.lit("bad_speech_id"))
              .when((F.col("_op") != "STRING") | F.col("_op").isNull() | ~op_value.isin("upsert", "delete"),
                    F.lit("bad_op"))
              .when(~present("_ver") | ~F.col("_ver").isin(_INTEGER), F.lit("bad_version"))
              .when(present("_da") & ~da_ok, F.lit("bad_delivered_at"))
              .when((present("_spk") & (F.col("_spk") != "STRING"))
                    | (present("_txt") & (F.col("_txt") != "STRING")), F.lit("bad_field_type")))
    df = df.withColumn("reason", reason)
    record = F.when(F.col("reason").isNull(), F.try_variant_get(v, "$", FEED_RECORD.simpleString()))
    df = df.withColumn("_r", record)
    return df.select(
        "feed_id", "received_at", "channel", "payload", "reason",
        F.col("_r.speech_id").alias("speech_id"), F.col("_r.version").alias("version"),
        F.col("_r.op").alias("op"), F.col("_r.speaker").alias("speaker"),
        F.col("_r.delivered_at").try_cast("timestamp").alias("delivered_at"),
        F.when(F.col("_r.op") == "upsert", F.col("_r.text")).alias("text"))


def quarantine_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def valid_deliveries(validated: DataFrame) -> DataFrame:
    """Valid rows with the digest of their payload, repeated deliveries included."""
    valid = validated.where(F.col("reason").isNull())
    return valid.withColumn("digest", payload_digest(F.col("payload"))).select(*DELIVERY_SCHEMA.names)


def first_deliveries(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the earliest delivery (received_at, then feed_id) of each
    distinct payload. ``rows`` carries a ``digest`` column.

    ``min_by`` aggregates map-side, so a payload delivered many times is
    reduced before the shuffle on its digest.
    """
    others = [c for c in columns if c != "digest"]
    return (rows.groupBy("digest")
            .agg(F.min_by(F.struct(*others), F.struct("received_at", "feed_id")).alias("r"))
            .select("digest", *[F.col(f"r.{c}").alias(c) for c in others]))


def valid_changes(validated: DataFrame) -> DataFrame:
    """Valid rows, repeated deliveries removed: the change table."""
    return first_deliveries(valid_deliveries(validated), DELIVERY_SCHEMA.names).select(*CHANGE_COLUMNS)


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per speech_id the change with the highest version, then latest
    received_at, then largest feed_id (pre-aggregated map-side)."""
    others = [c for c in CHANGE_COLUMNS if c != "speech_id"]
    return (changes.groupBy("speech_id")
            .agg(F.max_by(F.struct(*others), F.struct("version", "received_at", "feed_id")).alias("w"))
            .select("speech_id", *[F.col(f"w.{c}").alias(c) for c in others]))


def merge_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply winning changes to a speeches table.

    A delete removes the speech; an upsert takes speaker, delivered_at and
    text from the change, ingested_at from its received_at, and title and
    venue from the base row (null for a new speech). Untouched speeches
    pass through. Applying the same changes again gives the same table.
    One full outer join on speech_id.
    """
    w = winning_changes(changes).select(
        "speech_id", F.col("op").alias("_op"), F.col("speaker").alias("_speaker"),
        F.col("delivered_at").alias("_delivered_at"), F.col("received_at").alias("_received_at"),
        F.col("text").alias("_text"))
    j = base.join(w, "speech_id", "full_outer").where(
        F.col("_op").isNull() | (F.col("_op") != "delete"))
    up = F.col("_op") == "upsert"
    return j.select(
        "speech_id",
        F.when(up, F.col("_speaker")).otherwise(F.col("speaker")).alias("speaker"),
        "title",
        F.when(up, F.col("_delivered_at")).otherwise(F.col("delivered_at")).alias("delivered_at"),
        F.when(up, F.col("_received_at")).otherwise(F.col("ingested_at")).alias("ingested_at"),
        "venue",
        F.when(up, F.col("_text")).otherwise(F.col("text")).alias("text"))


def copy_groups(feed: DataFrame) -> DataFrame:
    """Per channel: all rows, and rows that repeat an earlier delivery of
    the same non-null payload (earliest by received_at, then feed_id);
    copy groups span channels.

    Aggregates only: each group contributes all its rows but its first as
    repeats, so repeats per channel = the channel's non-null rows minus
    the groups whose first delivery came through it. A payload delivered
    very often is reduced map-side, and null payloads never gather in one
    task.
    """
    keyed = feed.select("channel", "received_at", "feed_id",
                        payload_digest(F.col("payload")).alias("digest"))
    per_channel = keyed.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("digest").alias("n_keyed"))
    firsts = (keyed.where(F.col("digest").isNotNull())
              .groupBy("digest")
              .agg(F.min_by("channel", F.struct("received_at", "feed_id")).alias("channel"))
              .groupBy("channel").agg(F.count(F.lit(1)).alias("n_groups")))
    return (per_channel.join(firsts, "channel", "left")
            .select("channel", "n_rows",
                    (F.col("n_keyed") - F.coalesce("n_groups", F.lit(0))).cast("long").alias("n_repeats")))
