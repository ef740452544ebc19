"""Worked cases for the transcript column functions. The transcript
snippets and labels below are made up for the test."""

import pytest
from pyspark.sql import functions as F

from parley.functions import text as tx

LABELS = ["HOST:", "HOST", "The Chair:", "The Chair.", "The Chair"]
STOP = ["the", "of", "is", "a", "it"]


def _one(spark, value, fn, dtype="string"):
    df = spark.createDataFrame([(value,)], f"s {dtype}")
    return df.select(fn(F.col("s")).alias("o")).first().o


@pytest.mark.parametrize("text,expected", [
    ("a [Cheers] b", "a  b"),
    ("a (b] c", "a  c"),
    ("a (b (c) d) e", "a  d) e"),
    ("a (b", "a (b"),
    ("a (b\rc) d", "a  d"),
    ('say "go" now', "say go now"),
    ("HOST: good day", " good day"),
    ("GHOSTS walk", "GS walk"),
    ("The Chair's plan", "s plan"),
    ("curly “quote”", "curly “quote”"),
])
def test_clean_text(spark, text, expected):
    assert _one(spark, text, lambda c: tx.clean_text(c, LABELS)) == expected


def test_aside_never_crosses_line_feed(spark):
    assert _one(spark, "open (one\ntwo) close", tx.strip_asides) == "open (one\ntwo) close"


@pytest.mark.parametrize("text,expected", [
    ("The Chair. Good evening, friends [Cheers]\n\nGuest one. Hello there\nThanks\n"
     "Dr. Lee agrees with us\nWe build roads", " Good evening, friends \nWe build roads"),
    ("open (one\ntwo) close", "open (one\ntwo) close"),
    ("Guest: no", ""),
    ("Well done.", ""),
    ("", ""),
    (None, None),
])
def test_clean_paragraphs(spark, text, expected):
    assert _one(spark, text, lambda c: tx.clean_paragraphs(c, LABELS)) == expected


@pytest.mark.parametrize("text,phrases,bigrams,trigrams", [
    ("The price of green tea is high", ["", "price ", "green tea ", "high"], ["green tea"], []),
    ("big red car.", ["big red car."], ["big red", "red car"], []),
    ("big red, fast car.", ["big red, fast car."], ["big red", "fast car"], []),
    ("really? yes: go now", ["really? yes: go now"], ["really yes", "yes go", "go now"],
     ["really yes go", "yes go now"]),
    ("take it. now", ["take it. now"], ["take it"], []),
    ("green tea is", ["green tea #"], ["green tea", "tea "], ["green tea "]),
    ("we use c# every day", ["we use c", "every day"], ["we use", "use c", "every day"], ["we use c"]),
    ("café crème", ["café crème"], ["caf crme"], []),
    ("red\ncar", ["red car"], ["red car"], []),
    ("", [""], [], []),
    (None, None, None, None),
])
def test_phrases_and_ngrams(spark, text, phrases, bigrams, trigrams):
    df = spark.createDataFrame([(text,)], "s string").select(
        tx.split_phrases(tx.lower_tokens("s"), STOP).alias("p"))
    row = df.select("p", tx.phrase_ngrams(F.col("p"), 2).alias("g2"),
                    tx.phrase_ngrams(F.col("p"), 3).alias("g3")).first()
    assert row.p == phrases
    assert row.g2 == bigrams
    assert row.g3 == trigrams


@pytest.mark.parametrize("text,score", [
    ("a b a b", 0.5), ("Go go go.", 1.0), ("a a", 0.5), ("", None), (None, None),
])
def test_vocab_score(spark, text, score):
    assert _one(spark, text, lambda c: tx.vocab_score(tx.tokens(c))) == score


def test_tokens_break_on_unicode_space_and_separators(spark):
    text = "a b\tc d\x1ce  f"
    assert _one(spark, text, tx.tokens) == ["a", "b", "c", "d", "e", "f"]


def test_strip_ws(spark):
    assert _one(spark, " \tword  ", tx.strip_ws) == "word"


def test_label_dot_skips_only_line_feed(spark):
    # '.' in a label pattern crosses a carriage return but not a line feed.
    assert _one(spark, "The Chair\rX", lambda c: tx.strip_labels(c, ["Chair.X"])) == "The "
    assert _one(spark, "The Chair\nX", lambda c: tx.strip_labels(c, ["Chair.X"])) == "The Chair\nX"


@pytest.mark.parametrize("text", [
    "((a)", "a ( b ( c", "(x] (y", "[[[z]]]", "a (b) c (d", "(" * 3000 + "x)" + "(" * 3000,
    "x (a\r) (b\n(c) d (", "))((", "",
])
def test_asides_match_python_re(spark, text):
    import re
    want = re.sub(r"[(\[][^\n]*?[)\]]", "", text)
    assert _one(spark, text, tx.strip_asides) == want


def test_unicode_lower_matches_default_mapping(spark):
    text = "TITLE İ Ä ΟΔΟΣ ẞ Σ Ǆ"
    assert _one(spark, text, tx.unicode_lower) == text.lower()
