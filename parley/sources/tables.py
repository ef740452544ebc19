"""Access to the data set's Parquet tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.session import fingerprint

# Tables of the speech data set, one Parquet file each.
SPEECH_TABLES = (
    "speeches", "speech_feed", "speaker_labels", "stopwords", "students",
    "science_marks", "word_lists", "text_lines", "number_bags",
)

SPEECHES_SCHEMA = T.StructType([
    T.StructField("speech_id", T.LongType()),
    T.StructField("speaker", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("venue", T.StringType()),
    T.StructField("text", T.StringType()),
])

SPEECH_FEED_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])

SPEECH_COLUMNS = [f.name for f in SPEECHES_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def input_signature(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> str:
    """Digest of the input files' paths, sizes and modification times,
    aggregated by Spark into one row (file contents are not read)."""
    files = spark.read.format("binaryFile").load([table_path(data_dir, t) for t in tables])
    row = files.agg(F.count(F.lit(1)).alias("c"), F.sum("length").alias("b"),
                    F.max("modificationTime").alias("m"), F.sum(F.crc32("path")).alias("p")).first()
    return fingerprint(row.c, row.b, row.m, row.p)


def stream_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter by which a stream reads a table: the
    table's own folder, or the one around a table kept as a single file.
    Fails when the table does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return (table_path(data_dir, name), None) if status.isDirectory() else (data_dir, f"{name}.parquet")
