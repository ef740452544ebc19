"""Licence scan by canonical digests.

A text is brought to a canonical form that ignores case, punctuation, spacing,
copyright lines and equivalent spellings; its digest is then looked up among
the digests of known licences. Texts are compared whole: the document, each of
its paragraphs and each of its lines. All steps are SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.llm.licence_texts import LICENCE_TEXTS

# Spellings that count as equal, in lower case and without punctuation.
EQUIVALENT = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "copyright owner": "copyright holder", "copyright owners": "copyright holders",
    "non infringement": "noninfringement", "merchantibility": "merchantability", "favour": "favor",
    "organisation": "organization", "authorised": "authorized", "whilst": "while", "wilful": "willful",
    "v2 0": "version 2 0", "v3": "version 3", "https": "http",
}

_COPYRIGHT_LINE = r"(?im)^[^\w\n]*(?:copyright|\(c\)|©)[^\n]*(?:\(c\)|©|[0-9]{4}|<year>)[^\n]*$|^[^\w\n]*all rights reserved\.?[^\w\n]*$"


def canonical(text: Column) -> Column:
    """The canonical form of a text: lower-case words, single spaces."""
    words = F.regexp_replace(F.lower(F.regexp_replace(text, _COPYRIGHT_LINE, "")), r"[^\p{L}\p{N}]+", " ")
    words = F.concat(F.lit(" "), F.trim(words), F.lit(" "))
    for spelling, usual in EQUIVALENT.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(words)


def scan_licences(docs: DataFrame, known: list[tuple[str, str]] = LICENCE_TEXTS) -> DataFrame:
    """``doc_id``, ``licence``, ``scope`` and ``places`` for every known licence
    that a document is or holds as a whole paragraph or line.

    ``scope`` is the largest unit that matched: ``document``, ``paragraph`` or
    ``line``; ``places`` counts the matching units of that scope. Null and
    wordless texts match nothing; rows that share an id are reported together.
    """
    spark = docs.sparkSession

    def digest(text: Column) -> Column:
        return F.sha2(canonical(text), 256)

    def units(scope: int, texts: Column) -> Column:
        return F.transform(texts, lambda t: F.struct(F.lit(scope).alias("scope"), digest(t).alias("digest")))

    digests = (spark.createDataFrame(known, "licence string, text string")
               .where(canonical(F.col("text")) != "").select("licence", digest(F.col("text")).alias("digest")).distinct())
    # Digests are made before the rows are dealt out, where the join's filters can't repeat the work.
    parts = docs.select("doc_id", F.explode(F.concat(
        units(0, F.array("text")),
        units(1, F.split("text", r"\n[ \t\r]*\n")),
        units(2, F.split("text", "\n")))).alias("unit")).select("doc_id", "unit.*")
    # The list of known digests is fixed, so it is sent to the texts.
    found = parts.join(F.broadcast(digests), "digest").groupBy("doc_id", "licence", "scope").agg(F.count("*").alias("n"))
    first = found.groupBy("doc_id", "licence").agg(F.min(F.struct("scope", "n")).alias("best"))
    scope = F.element_at(F.array(*map(F.lit, ("document", "paragraph", "line"))), F.col("best.scope") + 1)
    return first.select("doc_id", "licence", scope.alias("scope"), F.col("best.n").alias("places"))
