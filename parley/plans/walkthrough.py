"""Relational jobs over transcript lines, word lists, student marks and
number bags: word counts, pair generation, keyed groups, joins, sorts,
aggregates and set operations.

Where plain SQL states the result, that SQL sits next to the job
(``*_SQL`` constants, written for DuckDB over the tables as views).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators.relational import (
    first_pair, frequent_sets, null_safe_join, pair_combinations, pairs_only, parity)
from parley.sources.tables import read_table


# ------------------------------------------------------- transcript lines

def _single_space_words(line):
    return F.split(line, " ", -1)


def text_line_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per single-space piece of every line (repeats kept)."""
    lines = read_table(spark, data_dir, "text_lines")
    return (lines.select("file_name", "line_no",
                         F.posexplode(_single_space_words(F.col("line"))).alias("pos", "word"))
            .select("file_name", "line_no", (F.col("pos") + 1).cast("int").alias("word_no"), "word"))


TEXT_LINE_WORDS_SQL = """
SELECT file_name, line_no, CAST(w.i AS INTEGER) AS word_no, w.word
FROM text_lines, LATERAL (
  SELECT UNNEST(string_split(line, ' ')) AS word,
         UNNEST(range(1, len(string_split(line, ' ')) + 1)) AS i) w
"""


def _words_per_line(line):
    # A line with k spaces has k + 1 single-space words.
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct single-space word (map-side combined)."""
    words = read_table(spark, data_dir, "text_lines").select(
        F.explode(_single_space_words(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


WORD_FREQUENCIES_SQL = """
SELECT word, COUNT(*)::BIGINT AS n
FROM (SELECT UNNEST(string_split(line, ' ')) AS word FROM text_lines)
GROUP BY word
"""


def file_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and single-space words per transcript file."""
    lines = read_table(spark, data_dir, "text_lines")
    return (lines.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum(_words_per_line(F.col("line"))).cast("long").alias("n_words")))


FILE_WORD_TOTALS_SQL = """
SELECT file_name, COUNT(*)::BIGINT AS n_lines,
       SUM(len(string_split(line, ' ')))::BIGINT AS n_words
FROM text_lines GROUP BY file_name
"""


def text_word_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total single-space words over all lines: one number."""
    lines = read_table(spark, data_dir, "text_lines")
    return lines.agg(F.coalesce(F.sum(_words_per_line(F.col("line"))), F.lit(0)).cast("long").alias("n_words"))


TEXT_WORD_TOTAL_SQL = """
SELECT COALESCE(SUM(len(string_split(line, ' '))), 0)::BIGINT AS n_words FROM text_lines
"""


# ------------------------------------------------------------- word lists

def _lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lists")


def word_pair_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ordered position pairs of each word list, as one array."""
    lists = _lists(spark, data_dir)
    return lists.select("list_id", pairs_only(pair_combinations(F.col("words"))).alias("pairs"))


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word pairs of each list, one row per pair with positions."""
    lists = _lists(spark, data_dir)
    return (lists.select("list_id", F.inline(pair_combinations(F.col("words"))))
            .select("list_id", F.col("i").cast("int"), F.col("j").cast("int"), "left", "right"))


WORD_PAIRS_SQL = """
SELECT list_id, (a.i - 1)::INTEGER AS i, (b.j - 1)::INTEGER AS j,
       words[a.i] AS "left", words[b.j] AS "right"
FROM word_lists,
     LATERAL (SELECT UNNEST(range(1, len(words) + 1)) AS i) a,
     LATERAL (SELECT UNNEST(range(1, len(words) + 1)) AS j) b
WHERE words IS NOT NULL AND a.i < b.j
"""


def _with_first_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = _lists(spark, data_dir).where(F.size("words") >= 2)
    left, right = first_pair(F.col("words"))
    return lists.withColumns({"left": left, "right": right})


def word_pair_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists per distinct first pair; null words are values."""
    return (_with_first_pair(spark, data_dir)
            .groupBy("left", "right").agg(F.count(F.lit(1)).alias("n_lists")))


WORD_PAIR_GROUP_SIZES_SQL = """
SELECT words[1] AS "left", words[2] AS "right", COUNT(*)::BIGINT AS n_lists
FROM word_lists WHERE len(words) >= 2 GROUP BY 1, 2
"""


def word_pair_group_filter(spark: SparkSession, data_dir: str,
                           pair: tuple[str, str] = ("hey", "hi")) -> DataFrame:
    """The group of one given first pair (the filter reaches the scan-side
    aggregation input, so only matching lists are counted)."""
    left, right = pair
    lists = _with_first_pair(spark, data_dir)
    return (lists.where(F.col("left").eqNullSafe(F.lit(left)) & F.col("right").eqNullSafe(F.lit(right)))
            .groupBy("left", "right").agg(F.count(F.lit(1)).alias("n_lists")))


WORD_PAIR_GROUP_FILTER_SQL = """
SELECT words[1] AS "left", words[2] AS "right", COUNT(*)::BIGINT AS n_lists
FROM word_lists WHERE len(words) >= 2 AND words[1] = 'hey' AND words[2] = 'hi' GROUP BY 1, 2
"""


def lists_with_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each list with its first pair, its pairs and its first-pair group size.

    The group sizes are aggregated map-side, then joined back null-safely on
    the pair; the join is planned by AQE (broadcast when the counts are
    small, sort-merge otherwise).
    """
    lists = _with_first_pair(spark, data_dir)
    sizes = lists.groupBy("left", "right").agg(F.count(F.lit(1)).alias("n_lists"))
    with_pairs = lists.select("list_id", "left", "right",
                              pairs_only(pair_combinations(F.col("words"))).alias("pairs"))
    return null_safe_join(with_pairs, sizes, ["left", "right"]).select(
        "list_id", "left", "right", "pairs", "n_lists")


def list_first_word_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the lists under each first word, ascending.

    The output holds each group's full id list in one row by design; the
    per-partition partial lists are merged once per group.
    """
    lists = _lists(spark, data_dir).where(F.size("words") >= 1)
    return (lists.groupBy(F.get("words", 0).alias("first_word"))
            .agg(F.count(F.lit(1)).alias("n_lists"),
                 F.array_sort(F.collect_list("list_id")).alias("list_ids")))


def word_pair_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and distinct lists per ordered pair.

    Each list's pairs are sorted inside the row, and a pair is flagged when
    it differs from its predecessor (its first occurrence in the list), so
    one aggregation over the exploded pairs yields both counts with a
    single shuffle on the pair and map-side partial sums; the per-list
    work is a sort, whatever the list length.
    """
    lists = _lists(spark, data_dir).select(F.array_sort(pairs_only(pair_combinations(F.col("words")))).alias("p"))
    flagged = F.transform("p", lambda q, i: F.struct(
        q["left"].alias("left"), q["right"].alias("right"),
        ((i == 0) | ~q.eqNullSafe(F.get(F.col("p"), i - 1))).alias("first")))
    return (lists.select(F.inline(flagged))
            .groupBy("left", "right")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("first").alias("n_lists")))


WORD_PAIR_FREQUENCIES_SQL = f"""
SELECT "left", "right", COUNT(*)::BIGINT AS n, COUNT(DISTINCT list_id)::BIGINT AS n_lists
FROM ({WORD_PAIRS_SQL}) GROUP BY 1, 2
"""


# --------------------------------------------------------------- students

def student_science_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner equi-join of students and exam sittings; both keys kept.

    Students with thousands of retakes make the marks side skewed; AQE's
    skew-join handling splits those partitions.
    """
    students = read_table(spark, data_dir, "students").select("student_id", "name", "math")
    marks = read_table(spark, data_dir, "science_marks").select(
        F.col("student_id").alias("mark_student_id"), "physics", "biology", "taken_at")
    return students.join(marks, students.student_id == marks.mark_student_id, "inner")


STUDENT_SCIENCE_JOIN_SQL = """
SELECT s.student_id, s.name, s.math, m.student_id AS mark_student_id, m.physics, m.biology,
       m.taken_at
FROM students s JOIN science_marks m ON s.student_id = m.student_id
"""


def student_mean_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean math per student over the joined rows appended to themselves
    (both branches share one exchange through exchange reuse)."""
    joined = student_science_join(spark, data_dir)
    both = joined.unionByName(joined)
    return both.groupBy("student_id").agg(F.avg("math").alias("avg_math"))


STUDENT_MEAN_MATH_SQL = f"""
SELECT student_id, AVG(math) AS avg_math
FROM (SELECT * FROM ({STUDENT_SCIENCE_JOIN_SQL}) UNION ALL SELECT * FROM ({STUDENT_SCIENCE_JOIN_SQL}))
GROUP BY student_id
"""


def top_math_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows with math above 95 (the filter is pushed below the join
    into the students scan)."""
    return student_science_join(spark, data_dir).where(F.col("math") > 95)


TOP_MATH_STUDENTS_SQL = f"SELECT * FROM ({STUDENT_SCIENCE_JOIN_SQL}) WHERE math > 95"


def students_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows in ascending code-point order of name, nulls first
    (a range-partitioned global sort)."""
    return student_science_join(spark, data_dir).orderBy(F.col("name").asc_nulls_first())


STUDENTS_BY_NAME_SQL = STUDENT_SCIENCE_JOIN_SQL


def student_subject_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sittings and mean marks per student id of the sittings, with name.

    Marks are aggregated before the join, so retake-heavy students collapse
    to one row map-side and the join sees one row per id on each side.
    """
    marks = read_table(spark, data_dir, "science_marks")
    per_id = marks.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("sittings"),
        F.avg("physics").alias("avg_physics"),
        F.avg("biology").alias("avg_biology"))
    students = read_table(spark, data_dir, "students").select("student_id", "name")
    return (per_id.join(students, "student_id", "left")
            .select("student_id", "name", "sittings", "avg_physics", "avg_biology"))


STUDENT_SUBJECT_MEANS_SQL = """
SELECT m.student_id, s.name, COUNT(*)::BIGINT AS sittings,
       AVG(m.physics) AS avg_physics, AVG(m.biology) AS avg_biology
FROM science_marks m LEFT JOIN students s ON s.student_id = m.student_id
GROUP BY m.student_id, s.name
"""


# ------------------------------------------------------------ number bags

def _bag(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, "number_bags").where(F.col("bag") == name).select("value")


def number_bag_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of the 'left' bag."""
    return _bag(spark, data_dir, "left").distinct()


NUMBER_BAG_DISTINCT_SQL = "SELECT DISTINCT value FROM number_bags WHERE bag = 'left'"


def number_bag_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set union of the 'left' and 'right' bags."""
    return _bag(spark, data_dir, "left").union(_bag(spark, data_dir, "right")).distinct()


NUMBER_BAG_UNION_SQL = """
SELECT value FROM number_bags WHERE bag = 'left'
UNION SELECT value FROM number_bags WHERE bag = 'right'
"""


def number_bag_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set intersection; null matches null, as in SQL INTERSECT.

    Both bags are reduced to distinct values first (map-side), so a value
    repeated millions of times never reaches the semi-join as millions of
    rows in one task.
    """
    return _bag(spark, data_dir, "left").distinct().intersect(_bag(spark, data_dir, "right").distinct())


NUMBER_BAG_INTERSECTION_SQL = """
SELECT value FROM number_bags WHERE bag = 'left'
INTERSECT SELECT value FROM number_bags WHERE bag = 'right'
"""


def number_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bagged integer labelled even or odd."""
    bags = read_table(spark, data_dir, "number_bags")
    return bags.select("bag", "value", parity(F.col("value")).alias("parity"))


NUMBER_PARITY_SQL = """
SELECT bag, value, CASE WHEN value % 2 = 0 THEN 'even' WHEN value IS NOT NULL THEN 'odd' END AS parity
FROM number_bags
"""


def parity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even, odd and null values per bag."""
    return number_parity(spark, data_dir).groupBy("bag", "parity").agg(F.count(F.lit(1)).alias("n"))


PARITY_COUNTS_SQL = f"SELECT bag, parity, COUNT(*)::BIGINT AS n FROM ({NUMBER_PARITY_SQL}) GROUP BY 1, 2"


# ------------------------------------------------- frequent word sets

def frequent_word_sets(spark: SparkSession, data_dir: str, least_share: float = 0.01) -> DataFrame:
    """Sets of two or more words that stand together in at least
    ``least_share`` of all word lists, with the number of those lists."""
    lists = read_table(spark, data_dir, "word_lists")
    return frequent_sets(lists.select(F.array_distinct(F.array_compact("words")).alias("words")), least_share)
