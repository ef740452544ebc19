"""Jobs over the speech transcripts: versions, cleaning, tokens, phrases,
n-grams, vocabulary richness and the reports built on them.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame. The
cleaning configuration (label patterns, stop words) is read from the
data set's own word-list tables.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.functions import text as tx
from parley.functions.time import MICROS_PER_DAY, lag_micros, utc_year
from parley.operators.speeches import (
    NGRAM_SIZES, current_versions, trimmed_speaker, with_text_features)
from parley.session import materialize, shuffles_freed
from parley.sources.tables import SPEECH_COLUMNS, SPEECH_TABLES, read_table
from parley.sources.wordlists import (
    label_pattern_table, label_patterns, stopword_list, stopword_sets)


# ---------------------------------------------------------------- inputs

def current_speeches(spark: SparkSession, data_dir: str, columns: Sequence[str] = SPEECH_COLUMNS) -> DataFrame:
    """The latest ingested row of each speech id, with ``columns``."""
    return current_versions(read_table(spark, data_dir, "speeches"), columns)


def patterns_of(spark: SparkSession, data_dir: str) -> list[str]:
    return [p for _, p in label_patterns(spark, data_dir)]


def speech_corpus(spark: SparkSession, data_dir: str, with_stopwords: bool = True) -> DataFrame:
    """Current speeches with every derived text column (see
    :func:`parley.operators.speeches.with_text_features`)."""
    stop = stopword_list(spark, data_dir) if with_stopwords else None
    return with_text_features(current_speeches(spark, data_dir), patterns_of(spark, data_dir), stop)


# Characters of text for each task of jobs that hold a task's n-grams or words together.
CHARACTERS_PER_TASK = 8_000_000


def spread_speeches(spark: SparkSession, data_dir: str, columns: Sequence[str] = SPEECH_COLUMNS) -> tuple[DataFrame, int]:
    """:func:`current_speeches` in as many partitions as their text needs, and
    that number: a partition stays the same size however long the table is."""
    speeches = read_table(spark, data_dir, "speeches")
    characters = speeches.agg(F.sum(F.length("text"))).first()[0] or 0
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(usual, math.ceil(characters / CHARACTERS_PER_TASK))
    if parts > usual:
        speeches = speeches.select(*dict.fromkeys(["speech_id", "ingested_at", *columns])).repartition(parts, "speech_id")
    return current_versions(speeches, columns), parts


def labelled_corpus(spark: SparkSession, data_dir: str, with_stopwords: bool = True) -> DataFrame:
    """The corpus restricted to speeches with a non-empty trimmed speaker,
    which replaces the raw speaker column."""
    corpus = speech_corpus(spark, data_dir, with_stopwords)
    return (corpus.withColumn("speaker", trimmed_speaker())
            .where(F.col("speaker").isNotNull()))


def ngram_rows(corpus: DataFrame, sizes=NGRAM_SIZES) -> DataFrame:
    """One row per n-gram occurrence: speech_id, n, seq, gram (plus speaker
    when the corpus has one). One pass over each speech for all n."""
    keep = [c for c in ("speech_id", "speaker") if c in corpus.columns]
    per_n = F.array(*[F.struct(F.lit(n).alias("n"), F.col(f"ngrams_{n}").alias("grams")) for n in sizes])
    return (corpus.select(*keep, F.inline(per_n))
            .select(*keep, "n", F.posexplode("grams").alias("pos", "gram"))
            .select(*keep, "n", (F.col("pos") + 1).cast("int").alias("seq"), "gram"))


# ------------------------------------------------------ table-level jobs

def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every table (answered from Parquet metadata)."""
    counts = [read_table(spark, data_dir, name).groupBy().count()
              .select(F.lit(name).alias("table_name"), F.col("count").alias("n_rows"))
              for name in SPEECH_TABLES]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*)::BIGINT AS n_rows FROM {name}" for name in SPEECH_TABLES)



def speech_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest ingested row of each speech id (the current speeches)."""
    return current_speeches(spark, data_dir)


CURRENT_SPEECHES_SQL = """
SELECT speech_id, speaker, title, delivered_at, ingested_at, venue, text
FROM (SELECT *, row_number() OVER (PARTITION BY speech_id ORDER BY ingested_at DESC) AS rn
      FROM speeches)
WHERE rn = 1
"""



def fill_empty_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null strings become ''; other columns are untouched."""
    return read_table(spark, data_dir, "speeches").fillna("", subset=["speaker", "title", "venue", "text"]) \
        .select(*SPEECH_COLUMNS)


FILL_EMPTY_TEXT_SQL = """
SELECT speech_id, COALESCE(speaker, '') AS speaker, COALESCE(title, '') AS title, delivered_at,
       ingested_at, COALESCE(venue, '') AS venue, COALESCE(text, '') AS text
FROM speeches
"""



def speeches_per_speaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct speech ids per raw speaker value (null is a group)."""
    return (read_table(spark, data_dir, "speeches")
            .groupBy("speaker")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("speech_id").alias("n_speeches")))


SPEECHES_PER_SPEAKER_SQL = """
SELECT speaker, COUNT(*)::BIGINT AS n_rows, COUNT(DISTINCT speech_id)::BIGINT AS n_speeches
FROM speeches GROUP BY speaker
"""



def latest_speeches_preview(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most recently delivered current speeches (a top-k report).

    Sort + limit plans as TakeOrderedAndProject (a per-partition top-k and
    one merge of k rows per partition); positions are numbered on the k
    survivors only.
    """
    order = [F.col("delivered_at").desc(), F.col("speech_id").asc()]
    top = (current_speeches(spark, data_dir, ["speaker", "title", "delivered_at"])
           .where(F.col("delivered_at").isNotNull())
           .select("speech_id", "speaker", "title", "delivered_at")
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("pos"),
                      "speech_id", "speaker", "title", "delivered_at")


LATEST_SPEECHES_PREVIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY delivered_at DESC, speech_id))::INTEGER AS pos,
       speech_id, speaker, title, delivered_at
FROM ({CURRENT_SPEECHES_SQL}) WHERE delivered_at IS NOT NULL
ORDER BY delivered_at DESC, speech_id LIMIT 10
"""



def late_ingest_by_year(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Per UTC delivery year: rows (copies once), rows ingested more than
    ``days`` after delivery, and the largest lag in whole days."""
    rows = (read_table(spark, data_dir, "speeches")
            .where(F.col("delivered_at").isNotNull())
            .select("speech_id", "ingested_at", "delivered_at")
            .dropDuplicates(["speech_id", "ingested_at"]))
    lag = lag_micros(F.col("ingested_at"), F.col("delivered_at"))
    return (rows.withColumns({"year": utc_year(F.col("delivered_at")), "lag": lag})
            .groupBy("year")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("lag") > F.lit(days * MICROS_PER_DAY)).alias("n_late"),
                 F.floor(F.max("lag") / F.lit(MICROS_PER_DAY)).cast("long").alias("max_lag_days")))


LATE_INGEST_BY_YEAR_SQL = """
SELECT year(delivered_at AT TIME ZONE 'UTC')::INTEGER AS year, COUNT(*)::BIGINT AS n_rows,
       COUNT(*) FILTER (WHERE ingested_at - delivered_at > INTERVAL 30 DAY)::BIGINT AS n_late,
       MAX(floor(date_diff('microsecond', delivered_at, ingested_at) / 86400000000))::BIGINT
         AS max_lag_days
FROM (SELECT DISTINCT speech_id, ingested_at, delivered_at FROM speeches
      WHERE delivered_at IS NOT NULL)
GROUP BY 1
"""



# ----------------------------------------------------------- word lists

def stopword_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop-word lists as sets of trimmed words."""
    return stopword_sets(read_table(spark, data_dir, "stopwords"))


STOPWORD_SET_SQL = """
SELECT DISTINCT list_name, trim(word, ' ' || chr(9) || chr(10) || chr(13)) AS word FROM stopwords
WHERE trim(word, ' ' || chr(9) || chr(10) || chr(13)) <> ''
"""



def label_pattern_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label patterns, trimmed, blanks removed, with their position."""
    return label_pattern_table(read_table(spark, data_dir, "speaker_labels"))


LABEL_PATTERN_LIST_SQL = """
SELECT position, trim(pattern, ' ' || chr(9)) AS pattern FROM speaker_labels
WHERE trim(pattern, ' ' || chr(9)) <> ''
"""



# ------------------------------------------------------------- cleaning

def _text_job(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    cur = current_speeches(spark, data_dir)
    return cur.select("speech_id", fn(F.col("text")).alias("text_out"))


def strip_speech_asides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bracketed asides deleted from each current speech."""
    return _text_job(spark, data_dir, tx.strip_asides)


STRIP_SPEECH_ASIDES_SQL = f"""
SELECT speech_id, regexp_replace(text, '[(\\[][^\\n]*?[)\\]]', '', 'g') AS text_out
FROM ({CURRENT_SPEECHES_SQL})
"""



def strip_speech_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """ASCII double quotes deleted from each current speech."""
    return _text_job(spark, data_dir, tx.strip_quotes)


STRIP_SPEECH_QUOTES_SQL = f"""
SELECT speech_id, replace(text, '"', '') AS text_out FROM ({CURRENT_SPEECHES_SQL})
"""



def strip_speaker_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speaker-label patterns deleted from each current speech."""
    patterns = patterns_of(spark, data_dir)
    return _text_job(spark, data_dir, lambda c: tx.strip_labels(c, patterns))


def clean_speech_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asides, quotes and labels removed from the whole text; no paragraph
    is dropped."""
    patterns = patterns_of(spark, data_dir)
    return _text_job(spark, data_dir, lambda c: tx.clean_text(c, patterns))


def main_speaker_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraph-by-paragraph cleaning that keeps the main speaker's text."""
    return speech_corpus(spark, data_dir, with_stopwords=False).select("speech_id", "cleaned_text")


def speech_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-empty line-feed piece of the raw text."""
    return (current_speeches(spark, data_dir)
            .select("speech_id", F.posexplode(tx.paragraphs("text")).alias("pos", "paragraph"))
            .select("speech_id", (F.col("pos") + 1).alias("para_no"), "paragraph"))


SPEECH_PARAGRAPHS_SQL = f"""
SELECT speech_id, (row_number() OVER (PARTITION BY speech_id ORDER BY i))::INTEGER AS para_no,
       paragraph
FROM (SELECT speech_id, UNNEST(string_split(text, chr(10))) AS paragraph,
             UNNEST(range(1, len(string_split(text, chr(10))) + 1)) AS i
      FROM ({CURRENT_SPEECHES_SQL}) WHERE text IS NOT NULL)
WHERE paragraph <> ''
"""



def _cleaned_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    patterns = patterns_of(spark, data_dir)
    return (current_speeches(spark, data_dir)
            .where(F.col("text").isNotNull())
            .select("speech_id", F.posexplode(tx.line_pieces("text")).alias("pos", "piece"))
            .select("speech_id", (F.col("pos") + 1).alias("piece_no"),
                    tx.clean_line(F.col("piece"), patterns).alias("cleaned_piece")))


def other_speaker_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces the paragraph filter drops, with the rule that dropped them."""
    pieces = _cleaned_pieces(spark, data_dir)
    return (pieces.where(~tx.keeps_piece(F.col("cleaned_piece")))
            .withColumn("reason", F.when(~tx.has_two_tokens(F.col("cleaned_piece")), F.lit("short"))
                        .otherwise(F.lit("label_like"))))


def label_pattern_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletions made by each label pattern during paragraph cleaning.

    Patterns run in order over each speech's pieces (kept as an array, so
    no rows are exploded); each step counts its matches, then deletes
    them. Per-speech counts are unpivoted and summed per pattern.
    """
    ordered = label_patterns(spark, data_dir)
    base = (current_speeches(spark, data_dir).where(F.col("text").isNotNull())
            .select("speech_id", F.transform(tx.line_pieces("text"),
                                             lambda p: tx.strip_quotes(tx.strip_line_asides(p))).alias("cur")))
    counts = []
    for k, (_, pattern) in enumerate(ordered):
        regex = tx.label_regex(pattern)
        base = base.withColumn(
            f"c{k}", F.aggregate(F.transform("cur", lambda p: F.regexp_count(p, F.lit(regex))),
                                 F.lit(0).cast("long"), lambda a, b: a + b))
        base = base.withColumn("cur", F.transform("cur", lambda p: F.regexp_replace(p, regex, "")))
        counts.append(F.struct(F.lit(k).alias("k"), F.col(f"c{k}").alias("c")))
    if not ordered:
        return label_pattern_list(spark, data_dir).select(
            "position", "pattern", F.lit(0).cast("long").alias("n_matches"),
            F.lit(0).cast("long").alias("n_speeches"))
    per_pattern = (base.select(F.inline(F.array(*counts)))
                   .groupBy("k")
                   .agg(F.sum("c").alias("n_matches"), F.count_if(F.col("c") > 0).alias("n_speeches")))
    names = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(pos).alias("position"),
                               F.lit(p).alias("pattern")) for k, (pos, p) in enumerate(ordered)])
    table = spark.range(1).select(F.inline(names))
    return (table.join(per_pattern, "k", "left")
            .select("position", "pattern",
                    F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches"),
                    F.coalesce("n_speeches", F.lit(0)).cast("long").alias("n_speeches")))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: speeches, null texts, texts emptied by cleaning, characters before and after."""
    corpus = speech_corpus(spark, data_dir, with_stopwords=False)
    return corpus.agg(
        F.count(F.lit(1)).alias("n_speeches"),
        F.count_if(F.col("text").isNull()).alias("n_null_text"),
        F.count_if(F.col("text").isNotNull() & (F.col("cleaned_text") == "")).alias("n_emptied"),
        F.coalesce(F.sum(F.length("text")), F.lit(0)).cast("long").alias("chars_before"),
        F.coalesce(F.sum(F.length("cleaned_text")), F.lit(0)).cast("long").alias("chars_after"))


# ----------------------------------------------- tokens, phrases, n-grams

def speech_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased whitespace tokens of each current speech's cleaned text."""
    corpus = speech_corpus(spark, data_dir, with_stopwords=False)
    return corpus.select("speech_id", F.col("lower_tokens").alias("tokens"),
                         F.when(F.col("lower_tokens").isNotNull(), F.size("lower_tokens")).alias("n_tokens"))


def vocabulary_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-token ratio of each current speech's cleaned text."""
    corpus = speech_corpus(spark, data_dir, with_stopwords=False)
    return corpus.select("speech_id", "n_tokens", "n_distinct", "vocab_score")


def speech_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases between stop words of each current speech."""
    return speech_corpus(spark, data_dir).select("speech_id", "phrases")


def speech_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per 2/3/4-gram of each current speech, in text order."""
    corpus = speech_corpus(spark, data_dir).select("speech_id", *[f"ngrams_{n}" for n in NGRAM_SIZES])
    return ngram_rows(corpus)


def corpus_ngram_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and document frequency per (n, gram).

    Counting per (speech_id, n, gram) first reuses the speech_id
    partitioning of the deduplicated corpus (no extra exchange) and
    collapses repeats inside a speech; one shuffle on (n, gram) follows.
    Both have more partitions the more text there is, so that a task never
    holds more than its share of the n-grams.
    """
    speeches, parts = spread_speeches(spark, data_dir, ["text"])
    corpus = with_text_features(speeches, patterns_of(spark, data_dir), stopword_list(spark, data_dir))
    per_speech = ngram_rows(corpus).groupBy("speech_id", "n", "gram").agg(F.count(F.lit(1)).alias("c"))
    return (per_speech.repartition(parts, "n", "gram").groupBy("n", "gram")
            .agg(F.sum("c").alias("occurrences"), F.count(F.lit(1)).alias("n_speeches")))


def top_bigrams_per_speaker(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent 2-grams of each speaker (a top-k report).

    The rank filter lets Spark insert a partial WindowGroupLimit before the
    exchange, so a speaker holding a large share of the rows ships at most
    k candidates per partition to the final ranking.
    """
    corpus = labelled_corpus(spark, data_dir).select("speech_id", "speaker", "ngrams_2")
    counts = (corpus.select("speaker", F.explode("ngrams_2").alias("gram"))
              .groupBy("speaker", "gram").agg(F.count(F.lit(1)).alias("n")))
    rank = F.row_number().over(Window.partitionBy("speaker").orderBy(F.col("n").desc(), F.col("gram").asc()))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("speaker", "rank", "gram", "n"))


# ------------------------------------------------------ speaker reports

def speaker_vocab_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per speaker: speeches, tokens, speeches emptied by cleaning, mean richness."""
    corpus = speech_corpus(spark, data_dir, with_stopwords=False)
    return (corpus.withColumn("speaker", trimmed_speaker())
            .groupBy("speaker")
            .agg(F.count(F.lit(1)).alias("n_speeches"),
                 F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("long").alias("total_tokens"),
                 F.count_if(F.col("text").isNotNull() & (F.col("cleaned_text") == "")).alias("n_emptied"),
                 F.avg("vocab_score").alias("mean_vocab_score")))


def speaker_yearly_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean vocabulary richness per speaker and UTC delivery year."""
    corpus = labelled_corpus(spark, data_dir, with_stopwords=False)
    return (corpus.where(F.col("delivered_at").isNotNull())
            .withColumn("year", utc_year(F.col("delivered_at")))
            .groupBy("speaker", "year")
            .agg(F.count(F.lit(1)).alias("n_speeches"), F.avg("vocab_score").alias("mean_vocab_score")))


def paragraph_retention_by_speaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of line-feed pieces kept by paragraph cleaning, per speaker."""
    patterns = patterns_of(spark, data_dir)
    speeches = (current_speeches(spark, data_dir)
                .where(F.col("text").isNotNull())
                .withColumn("speaker", trimmed_speaker())
                .where(F.col("speaker").isNotNull()))
    pieces = tx.line_pieces("text")
    kept = F.filter(F.transform(pieces, lambda p: tx.clean_line(p, patterns)), tx.keeps_piece)
    return (speeches.select("speaker", F.size(pieces).alias("p"), F.size(kept).alias("k"))
            .groupBy("speaker")
            .agg(F.sum("p").cast("long").alias("n_pieces"), F.sum("k").cast("long").alias("n_kept"))
            .withColumn("kept_share", F.try_divide(F.col("n_kept").cast("double"),
                                                   F.nullif(F.col("n_pieces"), F.lit(0)).cast("double"))))


def stopword_share_by_speaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each speaker's tokens that are core stop words."""
    stop = stopword_list(spark, data_dir)
    corpus = labelled_corpus(spark, data_dir, with_stopwords=False).withColumn(
        "lower_tokens", F.coalesce("lower_tokens", F.array().cast("array<string>")))
    n_stop = F.size(F.filter("lower_tokens", lambda w: w.isin(stop))) if stop else F.lit(0)
    return (corpus.select("speaker", F.size("lower_tokens").alias("t"), n_stop.alias("s"))
            .groupBy("speaker")
            .agg(F.coalesce(F.sum("t"), F.lit(0)).cast("long").alias("n_tokens"),
                 F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("n_stop"))
            .withColumn("stop_share", F.try_divide(F.col("n_stop").cast("double"),
                                                   F.nullif(F.col("n_tokens"), F.lit(0)).cast("double"))))


def speaker_distinctive_bigrams(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each speaker's k most distinctive 2-grams against all other speakers.

    Log-odds ratio with an informative Dirichlet prior (Monroe, Colaresi
    and Quinn, 2008), the prior being the corpus counts: for speaker i and
    gram w, with y the counts, n the totals and a_w = y_w, a_0 = n,

        d = log((y_iw + a_w) / (n_i + a_0 - y_iw - a_w))
          - log((y_jw + a_w) / (n_j + a_0 - y_jw - a_w))     (j: everyone else)
        z = d / sqrt(1 / (y_iw + a_w) + 1 / (y_jw + a_w))

    Ranked by z descending, ties by gram. Per-(speaker, gram) counts are
    combined map-side and materialised once (they feed the speaker totals,
    the corpus gram counts, the grand total and the scores, and are far
    smaller than the text); the rank filter becomes a partial
    per-partition limit before the final exchange.
    """
    corpus = labelled_corpus(spark, data_dir).select("speaker", "ngrams_2")
    counts = materialize(corpus.select("speaker", F.explode("ngrams_2").alias("gram"))
                         .groupBy("speaker", "gram").agg(F.count(F.lit(1)).alias("y_i")))
    speakers = counts.groupBy("speaker").agg(F.sum("y_i").alias("n_i"))
    grams = counts.groupBy("gram").agg(F.sum("y_i").alias("y_w"))
    total = speakers.select(F.sum("n_i")).scalar()
    df = counts.join(speakers, "speaker").join(grams, "gram")
    y_i, n_i, y_w = (F.col(c).cast("double") for c in ("y_i", "n_i", "y_w"))
    n = total.cast("double")
    y_j, n_j = y_w - y_i, n - n_i
    delta = (F.log((y_i + y_w) / (n_i + n - y_i - y_w)) - F.log((y_j + y_w) / (n_j + n - y_j - y_w)))
    z = delta / F.sqrt(F.lit(1.0) / (y_i + y_w) + F.lit(1.0) / (y_j + y_w))
    ranked = df.select("speaker", "gram", F.col("y_i").alias("n"), z.alias("z"))
    rank = F.row_number().over(Window.partitionBy("speaker").orderBy(F.col("z").desc(), F.col("gram").asc()))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= k).select("speaker", "rank", "gram", "n", "z")


def speaker_name_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered spelling of a speaker with the one name to use for it.

    Spellings that differ only in case and white space are one person, whose
    name is the most frequent spelling without surplus white space (ties: the
    first in byte order). Speeches are counted per spelling first, so the join
    is between distinct spellings whatever a speaker's share of the speeches.
    """
    tidy = F.array_join(tx.tokens("speaker"), " ")
    spellings = (current_speeches(spark, data_dir, ["speaker"]).groupBy("speaker")
                 .agg(F.count(F.lit(1)).alias("n_speeches"))
                 .withColumn("tidy", tidy).where(F.col("tidy") != "")
                 .withColumn("person", tx.unicode_lower("tidy")))
    forms = spellings.groupBy("person", "tidy").agg(F.sum("n_speeches").alias("n"))
    names = forms.groupBy("person").agg(F.min(F.struct((-F.col("n")).alias("order"), "tidy"))["tidy"].alias("canonical_speaker"))
    return spellings.join(names, "person").select("speaker", "canonical_speaker", "n_speeches")


def rising_phrases_by_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k 2-grams of each UTC delivery year whose share of the year's 2-grams
    grew most since the year before (a top-k report).

    A year needs 2-grams in it and in the year before. The counts are shuffled
    once by gram, where each finds its ``n_before``. The totals have one row a
    year, however many speeches there are, so they can always be broadcast.
    Shares are compared exactly, as integers over the common denominator.
    """
    grams = (speech_corpus(spark, data_dir).where(F.col("delivered_at").isNotNull())
             .select(utc_year(F.col("delivered_at")).alias("year"), F.explode("ngrams_2").alias("gram")))
    with shuffles_freed(spark):
        counts = materialize(grams.groupBy("year", "gram").agg(F.count(F.lit(1)).alias("n")))
    year_before = Window.orderBy("year").rangeBetween(-1, -1)
    totals = counts.groupBy("year").agg(F.sum("n").alias("total")).withColumn("total_before", F.sum("total").over(year_before))
    pairs = (counts.withColumn("n_before", F.coalesce(F.sum("n").over(year_before.partitionBy("gram")), F.lit(0)))
             .join(F.broadcast(totals), "year"))
    n, n_before, total, total_before = (F.col(c).cast("decimal(18,0)") for c in ("n", "n_before", "total", "total_before"))
    gain = n * total_before - n_before * total
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("gain"), "gram"))
    return (pairs.withColumn("gain", gain).where((F.col("gain") > 0) & (F.col("total_before") > 0))
            .withColumn("rank", rank).where(F.col("rank") <= k)
            .select("year", "rank", "gram", "n", "n_before",
                    (F.col("gain").cast("double") / F.col("total") / F.col("total_before")).alias("growth")))
