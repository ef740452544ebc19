"""Speech-table operators: current versions and the cleaned-text corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions import text as tx
from parley.sources.tables import SPEECH_COLUMNS

NGRAM_SIZES = (2, 3, 4)


def current_versions(speeches: DataFrame, columns: Sequence[str] = SPEECH_COLUMNS) -> DataFrame:
    """Latest ingested row per speech_id, with ``speech_id`` and ``columns``.

    Only these columns are read and shuffled; Spark can't prune them later.

    One shuffle on speech_id. ``max_by`` aggregates map-side first, so
    exact repeats and superseded rows collapse before the exchange. Rows
    equal in (speech_id, ingested_at) are copies, so the pick is unique.
    """
    others = [c for c in columns if c != "speech_id"]
    return (speeches
            .groupBy("speech_id")
            .agg(F.max_by(F.struct(*others), F.col("ingested_at")).alias("r"))
            .select("speech_id", *[F.col(f"r.{c}").alias(c) for c in others]))


def trimmed_speaker(c: str = "speaker"):
    """Speaker label: surrounding whitespace removed, '' mapped to null."""
    s = tx.strip_ws(F.col(c))
    return F.when(s != "", s)


def with_text_features(speeches: DataFrame, patterns: Sequence[str],
                       stopwords: Sequence[str] | None = None,
                       sizes: Sequence[int] = NGRAM_SIZES) -> DataFrame:
    """Add the derived text columns of the attribution pipeline.

    cleaned_text  paragraph-cleaned text (null for null text)
    tokens        whitespace tokens of cleaned_text (case kept)
    n_tokens, n_distinct, vocab_score
    lower_tokens  tokens of the lower-cased cleaned text
    phrases       runs between stop words (only with ``stopwords``)
    ngrams_<n>    phrase n-grams for each n in ``sizes`` (only with ``stopwords``)

    Columns are declared lazily; Catalyst drops those a query never reads.
    """
    df = speeches.withColumn("cleaned_text", tx.clean_paragraphs("text", patterns))
    df = df.withColumn("tokens", tx.tokens("cleaned_text"))
    known = F.col("tokens").isNotNull()
    df = df.withColumns({
        "n_tokens": F.when(known, F.size("tokens")),
        "n_distinct": F.when(known, F.size(F.array_distinct("tokens"))),
        "vocab_score": tx.vocab_score(F.col("tokens")),
        "lower_tokens": tx.lower_tokens("cleaned_text"),
    })
    if stopwords is not None:
        df = df.withColumn("phrases", tx.split_phrases(F.col("lower_tokens"), stopwords))
        df = df.withColumns({f"ngrams_{n}": tx.phrase_ngrams(F.col("phrases"), n) for n in sizes})
    return df
