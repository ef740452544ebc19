import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parley.llm import language
from parley.llm.language import identify_language, language_profiles, ngram_counts


def _brute(text):
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    padded = f" {' '.join(words)} " if words else " "
    counts = Counter(padded[i:i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1))
    del counts[" "]
    return counts


def _unpack(gram):
    out = ""
    while gram:
        out, gram = out + chr(gram & 0x1FFFFF), gram >> 21
    return out


@pytest.mark.parametrize("chunk", [1 << 18, 5])
def test_ngrams_by_definition(monkeypatch, chunk):
    monkeypatch.setattr(language, "_CHUNK", chunk)
    for text in ("", " ", "a", "Ab  c-d", "3 Über\n\ngroße 𝔘 Straße...", "x" * 40, "éé 1 é"):
        values, counts = ngram_counts(text)
        assert {_unpack(int(v)): int(n) for v, n in zip(values, counts)} == dict(_brute(text))


def test_held_out_accuracy_and_odd_rows(spark):
    # Two invented languages with different letter habits.
    rng = random.Random(1)
    parts = {"aa": ["tha", "ing", "ou", "re", "st"], "bb": ["sch", "ein", "ung", "ü", "zu"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(4, 80))), lang, 1.0)
            for i in range(300) for lang in parts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    odd = spark.createDataFrame([(900, None, "aa", 0.0), (901, "", None, 0.0), (902, "12 + 3!", "bb", 0.0), (903, "thing", None, 0.0)], docs.schema)
    profiles = language_profiles(docs.union(odd).where("doc_id % 5 <> 0"))
    found = docs.union(odd).select("doc_id", "lang", identify_language(F.col("text"), profiles).alias("f")).select("doc_id", "lang", "f.*").collect()
    held = [r for r in found if r["doc_id"] % 5 == 0 and r["doc_id"] < 900]
    assert sum(r["lang"] == r["lang_pred"] for r in held) >= 0.99 * len(held)
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {r["doc_id"]: r["lang_pred"] for r in found if r["doc_id"] >= 900} == {900: "und", 901: "und", 902: "und", 903: "aa"}
    assert language_profiles(docs.limit(0)) == {}
    assert docs.limit(1).select(identify_language(F.col("text"), {}).alias("f")).first()["f"]["lang_pred"] == "und"
