"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent character n-grams
(one to three characters), most frequent first. A document is compared to
each profile by the out-of-place distance: for every frequent n-gram of the
document, how far its rank lies from its rank in the profile.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
SAMPLE_PER_LANGUAGE = 3000
UNDETERMINED = "und"

_CHUNK = 1 << 18
_letters: np.ndarray | None = None


def _letter_table() -> np.ndarray:
    """True at the code point of every letter; built once per process."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of ``text``, each packed into one integer (21 bits
    a character), and their counts.

    Letters are lower-cased; each run of other characters counts as one
    space. Long texts are counted piece by piece, so memory stays bounded.
    """
    letters = _letter_table()
    totals: tuple[np.ndarray, np.ndarray] | None = None
    carry = np.array([32], np.int64)
    for at in range(0, len(text), _CHUNK):
        chars = np.frombuffer(text[at:at + _CHUNK].lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        chars = np.where(letters[chars], chars, 32)
        chars = np.concatenate([carry, chars, [32] if at + _CHUNK >= len(text) else []]).astype(np.int64)
        keep = np.ones(len(chars), bool)
        keep[1:] = (chars[1:] != 32) | (chars[:-1] != 32)
        chars = chars[keep]
        new = len(carry)
        pairs = chars[:-1] | chars[1:] << 21
        triples = pairs[:-1] | chars[2:] << 42
        # Only n-grams that end behind the carried characters are new.
        grams = np.concatenate([chars[new:], pairs[max(new - 1, 0):], triples[max(new - 2, 0):]])
        values, counts = np.unique(grams[grams != 32], return_counts=True)
        if totals is not None:
            values, where = np.unique(np.concatenate([totals[0], values]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([totals[1], counts])).astype(np.int64)
        totals = values, counts
        carry = chars[-2:]
    return totals if totals is not None else (np.empty(0, np.int64), np.empty(0, np.int64))


def top_ngrams(values: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first; ties go to the
    smaller packed value."""
    return values[np.lexsort((values, -counts))[:size]]


def language_profiles(labelled: DataFrame, profile_size: int = PROFILE_SIZE,
                      sample_per_language: int = SAMPLE_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Learn one profile per language from ``labelled`` (``text``, ``lang``).

    Each language is learned from about ``sample_per_language`` texts, chosen
    by a hash of the text; rows without text or language teach nothing. The
    driver receives ``profile_size`` n-grams per language.
    """
    labelled = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_per_language / n))])
    drawn = F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    def count(frames):
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                found = [ngram_counts(t) for t in texts]
                values, where = np.unique(np.concatenate([v for v, _ in found]), return_inverse=True)
                counts = np.bincount(where, np.concatenate([c for _, c in found]), len(values))
                yield pd.DataFrame({"lang": lang, "gram": values, "n": counts.astype(np.int64)})

    grams = (labelled.where(drawn).mapInPandas(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    best_first = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = grams.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= profile_size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: r["rank"]):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, np.int64) for lang, grams in profiles.items()}


def identify_language(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """Struct ``lang_pred``, ``score`` for a text column.

    ``lang_pred`` is the language of the nearest profile (ties: the first by
    name), or ``und`` with score 0 for a null text, one without a letter, or
    no profiles at all. ``score`` is 1 for a document whose n-grams rank as in
    the profile and 0 for one that shares none of them.
    """
    names = sorted(profiles)
    size = max((len(p) for p in profiles.values()), default=0)
    tables = []
    for name in names:
        order = np.argsort(profiles[name])
        tables.append((profiles[name][order], order))

    def nearest(t: str | None) -> tuple[str, float]:
        if t is None or not names:
            return UNDETERMINED, 0.0
        grams = top_ngrams(*ngram_counts(t), size)
        if not len(grams):
            return UNDETERMINED, 0.0
        ranks = np.arange(len(grams))
        distances = []
        for known, rank in tables:
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            distances.append(np.where(known[at] == grams, np.abs(rank[at] - ranks), size).sum())
        best = int(np.argmin(distances))
        return names[best], 1.0 - float(distances[best]) / (size * len(grams))

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang_pred", "score"])

    return identify(text)
