"""Removal of passages that repeat across documents.

Every document is cut into sentences, and every run of several consecutive
sentences with enough words is hashed. A global grouping of the hashes finds
the runs that occur more than once. A second pass over the texts joins the
places of runs that occurred before to repeated spans, and removes those that
are long enough to be more than a coincidence.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.session import materialize

MIN_SENTENCES = 2
# Short runs find all of a repeated span, also of a passage pasted in mid-sentence, which loses its first sentence.
MIN_WORDS = 5
# Spans below this share their wording by chance, or are set phrases.
MIN_SPAN_WORDS = 20

# A sentence ends behind its closing marks and the white space after them.
_SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]+\s*|[^.!?\n]+")
_NO_ID = 2**63 - 1


def sentence_runs(text: str | None, min_sentences: int, min_words: int) -> tuple[list[str], list[tuple[int, int, int]]]:
    """The sentences of ``text``, and (hash, first, end) of each run.

    From every sentence the shortest run forward and the shortest run back that
    holds ``min_sentences`` and ``min_words``: together they cover any repeated
    passage of twice ``min_words`` whole. Case and spacing don't matter.
    """
    sentences = _SENTENCE.findall(text or "")
    words = [s.lower().split() for s in sentences]
    digests = b"".join(xxhash.xxh3_64_digest(" ".join(w)) for w in words)
    before = [0]
    for w in words:
        before.append(before[-1] + len(w))
    spans = set()
    end = first = 0
    for k in range(len(sentences)):
        while end <= len(sentences) and (end - k < min_sentences or before[end] - before[k] < min_words):
            end += 1
        if end <= len(sentences):
            spans.add((k, end))
        while k + 1 - (first + 1) >= min_sentences and before[k + 1] - before[first + 1] >= min_words:
            first += 1
        if k + 1 - first >= min_sentences and before[k + 1] - before[first] >= min_words:
            spans.add((first, k + 1))
    return sentences, [(xxhash.xxh3_64_intdigest(digests[8 * a:8 * b]), a, b) for a, b in sorted(spans)]


def long_spans(sentences: list[str], repeated: np.ndarray, min_words: int) -> np.ndarray:
    """``repeated`` without its stretches that hold fewer than ``min_words``."""
    edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False))
    kept = np.zeros_like(repeated)
    for a, b in edges.reshape(-1, 2):
        kept[a:b] = sum(len(s.split()) for s in sentences[a:b]) >= min_words
    return kept


def drop_repeated_passages(docs: DataFrame, min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS,
                           min_span_words: int = MIN_SPAN_WORDS) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, and ``removed``, the
    number of sentences taken out.

    A passage stays where it occurs first: in the document of the smallest id,
    and there at its first place. Rows that share an id count as one document
    and keep what that document keeps; those without an id come last. Null
    texts stay null. Runs are matched by 64-bit hashes, written out once for
    both uses.
    """
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(_NO_ID)).alias("_doc"))

    def hashes(frames):
        for frame in frames:
            runs = [np.unique(np.array([h for h, *_ in sentence_runs(text, min_sentences, min_words)[1]], np.uint64)) for text in frame["text"]]
            yield pd.DataFrame({"run": np.concatenate([np.empty(0, np.uint64), *runs]).view(np.int64),
                                "_doc": np.repeat(frame["_doc"].to_numpy(), [len(r) for r in runs])})

    runs = materialize(docs.select("_doc", "text").mapInPandas(hashes, "run long, _doc long"))
    repeated = (runs.groupBy("run").agg(F.min("_doc").alias("first"), F.max("_doc").alias("last"))
                .where("first < last").select("run", "first"))
    known = (runs.join(repeated, "run").where(F.col("_doc") > F.col("first"))
             .groupBy("_doc").agg(F.collect_set("run").alias("known")))

    def clean(frames):
        for frame in frames:
            rows = []
            for doc_id, text, known in zip(frame["doc_id"], frame["text"], frame["known"]):
                sentences, own = sentence_runs(text, min_sentences, min_words)
                seen = set() if known is None else {int(h) % 2**64 for h in known}
                drop = np.zeros(len(sentences), bool)
                ends: dict[int, int] = {}
                for run, a, b in own:
                    # A run that overlaps its own earlier place (one sentence over and over) counts from that place's end.
                    if run in seen and a >= ends.get(run, 0):
                        drop[a:b] = True
                    elif run not in seen:
                        seen.add(run)
                        ends[run] = b
                drop = long_spans(sentences, drop, min_span_words)
                kept = text if not drop.any() else "".join(s for s, d in zip(sentences, drop) if not d)
                rows.append((doc_id, kept, int(drop.sum())))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "removed"]).astype({"doc_id": "Int64"})

    return docs.join(known, "_doc", "left").drop("_doc").mapInPandas(clean, "doc_id long, text string, removed int")
