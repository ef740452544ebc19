"""Word lists that drive cleaning: stop words and speaker-label patterns.

Both are small configuration tables. They are loaded as DataFrames; the
cleaning expressions need them as literals (an ``InSet`` for stop words,
one compiled regex per label pattern), so :func:`stopword_list` and
:func:`label_patterns` bring them to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.text import strip_ws
from parley.sources.files import read_text_lines
from parley.sources.tables import read_table


def stopword_sets(stopwords: DataFrame) -> DataFrame:
    """One row per distinct (list_name, trimmed word); empty entries dropped.
    Case is kept."""
    return (stopwords
            .select("list_name", strip_ws(F.col("word")).alias("word"))
            .where(F.col("word") != "")
            .distinct())


def label_pattern_table(labels: DataFrame) -> DataFrame:
    """Label patterns trimmed, blanks removed, with their position."""
    return (labels
            .select("position", strip_ws(F.col("pattern")).alias("pattern"))
            .where(F.col("pattern") != ""))


def stopword_list(spark: SparkSession, data_dir: str, list_name: str = "core") -> list[str]:
    """Sorted distinct stop words of one list."""
    words = stopword_sets(read_table(spark, data_dir, "stopwords")).where(
        F.col("list_name") == list_name).select("word")
    return sorted(r.word for r in words.collect())


def label_patterns(spark: SparkSession, data_dir: str) -> list[tuple[int, str]]:
    """(position, trimmed pattern) in order of application."""
    table = label_pattern_table(read_table(spark, data_dir, "speaker_labels"))
    rows = table.collect()
    return sorted((r.position, r.pattern) for r in rows)


def wordlist_from_text(spark: SparkSession, path: str, ordered: bool = False) -> DataFrame:
    """A word list kept as a text file, one entry per line.

    As a set: distinct trimmed entries, blanks dropped (column ``word``).
    Ordered: every non-blank trimmed entry with its 1-based line number
    (columns ``position``, ``pattern``), for lists whose order matters such
    as label patterns.
    """
    lines = read_text_lines(spark, path).select("line_no", strip_ws(F.col("line")).alias("entry"))
    lines = lines.where(F.col("entry") != "")
    if ordered:
        return lines.select(F.col("line_no").cast("int").alias("position"), F.col("entry").alias("pattern"))
    return lines.select(F.col("entry").alias("word")).distinct()
