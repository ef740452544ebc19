"""Secret scan: candidate strings judged by a random forest.

Patterns propose every long unbroken string with a digit, and every value
assigned to a key word such as ``password``. Most are order numbers,
identifiers or odd words; a random forest removes these false positives. It
sees a candidate's length, how often its characters change kind, how much of it dictionary words cover, whether it is part of a path, and the
words around it. All steps are SQL expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Candidates start where a run of their characters starts, so that a long run is read once.
CANDIDATE = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+"
DICTIONARY_WORDS = 300
TRAINING_ROWS = 20_000
FEATURES = ["length", "changes", "digit_share", "letters", "covered", "path", "assigned", "key_word", "quoted", "reference"]

# Not in monkey, tokens, tokenizer, secretary or author.
_KEY_WORD = r"(?i:(?<![a-z])key|apikey|token(?!s|i)|secret(?!ar)|passw|passphrase|pwd|credential|auth(?!or))"
_ASSIGNS = r"[\w-]*+[\"']?[ \t]*+[=:]{1,2}+[ \t]*+[\"']?+"
# A quoted value reaches to its closing quote, another to white space, without the punctuation behind it.
# A match starts where a name starts that an assignment follows, so that a long name is read once.
ASSIGNED = rf"((?<![\w-])(?=[\w-]*+[\"']?[ \t]*+[=:])(?>[\w-]*?{_KEY_WORD}){_ASSIGNS})" + r"""(?:(?<=")[^"\n]+(?=")|(?<=')[^'\n]+(?=')|[^\s"']*[^\s"'.,;)\]}])"""
# Stands for a value without being one: a literal of a programming language, a placeholder, a call or a lookup.
_REFERENCE = r"^(?:(?i:none|null|nil|true|false|undefined)$|\$[{(]|\{\{|<[^>]*>?$|[A-Za-z_][\w.]*[(\[])"


def _matches(docs: DataFrame, pattern: str) -> DataFrame:
    """``doc_id``, ``start``, ``value``, ``before`` and ``after`` of each match;
    the pattern's first group is no part of the value but the text before it."""
    found = (docs.where(F.col("text").rlike(pattern))
             .select("doc_id", F.split("text", pattern, -1).alias("gaps"),
                     F.arrays_zip(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("whole"),
                                  F.regexp_extract_all("text", F.lit(pattern), F.lit(1)).alias("lead")).alias("matches")))
    # A running sum of lengths gives every match's place.
    ends = F.aggregate(
        F.zip_with(F.transform("gaps", F.length), F.transform("matches", lambda m: F.length(m["whole"])), lambda g, v: F.struct(g.alias("gap"), F.coalesce(v, F.lit(0)).alias("value"))),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda a, x: F.struct((a["at"] + x["gap"] + x["value"]).alias("at"), F.concat(a["starts"], F.array(a["at"] + x["gap"])).alias("starts")))
    lead = F.col("match.lead")
    return (found.select("doc_id", "matches", F.transform("gaps", lambda g: F.struct(F.right(g, F.lit(30)).alias("before"), F.left(g, F.lit(30)).alias("after"))).alias("gaps"), ends["starts"].alias("starts"))
            .select("doc_id", "gaps", "starts", F.posexplode("matches").alias("k", "match"))
            .select("doc_id", (F.get("starts", F.col("k")) + F.length(lead)).alias("start"), F.substr("match.whole", F.length(lead) + 1).alias("value"),
                    F.right(F.concat(F.get("gaps", F.col("k"))["before"], lead), F.lit(30)).alias("before"), F.get("gaps", F.col("k") + 1)["after"].alias("after")))


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (code points), ``value`` and the text just
    ``before`` and ``after`` it, for each candidate. A long string inside a
    longer value assigned to a key word is a candidate besides that value."""
    assigned = _matches(docs, ASSIGNED).where(~F.col("value").rlike(f"^{CANDIDATE}$"))
    return _matches(docs, "()" + CANDIDATE).unionByName(assigned)


def common_words(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """The ``size`` most frequent words of three to eight ASCII letters."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{3,8}\b"), F.lit(0))).alias("word"))
    return [r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect()]


def with_features(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the forest's features to candidates."""
    value = F.col("value")
    share = lambda n: n / F.length(value)
    covered = F.lit(0.0)
    if dictionary:
        words = "|".join(sorted(dictionary, key=lambda w: (-len(w), w)))
        covered = share(F.length(value) - F.length(F.regexp_replace(F.lower(value), F.lit(words), F.lit(""))))
    return candidates.withColumns({
        "length": F.length(value).cast("double"),
        "changes": share(F.regexp_count(value, F.lit(r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])"))),
        "digit_share": share(F.regexp_count(value, F.lit("[0-9]"))),
        "letters": F.least(F.regexp_count(value, F.lit("[A-Za-z]")), F.lit(1)).cast("double"),
        "covered": covered.cast("double"),
        "path": (value.contains("/") | F.col("before").rlike(r"[/\\]$") | F.col("after").rlike(r"^\.[a-z]{2,4}\b")).cast("double"),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double"),
        "key_word": F.col("before").rlike(_KEY_WORD).cast("double"),
        "quoted": F.col("before").rlike("[\"']$").cast("double"),
        "reference": value.rlike(_REFERENCE).cast("double"),
    })


def audit_label() -> Column:
    """What an audit of plain cases says of a candidate with features: 1 for one
    in a vendor's fixed format or assigned to a key word, 0 for a plain number,
    part of an address, or an unquoted reference or common word, null if it
    can't tell."""
    secret = F.col("value").rlike("^(?:AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36})$") | F.col("before").rlike(f"{_KEY_WORD}{_ASSIGNS}$")
    stand_in = (F.col("quoted") == 0) & ((F.col("reference") == 1) | (F.col("covered") == 1))
    plain = F.col("value").rlike("^[0-9_+/-]+$") | F.col("after").startswith("@") | F.col("before").endswith("@") | ~F.col("value").rlike("[0-9].*[0-9]")
    return F.when(stand_in, 0).when(secret, 1).when(plain, 0)


def train_forest(findings: DataFrame, training_rows: int = TRAINING_ROWS, seed: int = 11) -> RandomForestClassificationModel | None:
    """Fit the forest to findings with features and a ``label`` of 0 or 1, at
    most about ``training_rows`` of them, chosen by a hash. Equal findings
    count once. None if there aren't findings of both kinds."""
    findings = findings.where(F.col("label").isNotNull()).select("value", "label", *FEATURES).dropDuplicates(["value"]).cache()
    try:
        sizes = {r["label"]: r["count"] for r in findings.groupBy("label").count().collect()}
        if len(sizes) < 2:
            return None
        drawn = findings.where(F.pmod(F.xxhash64("value"), F.lit(1_000_000)) < min(1.0, training_rows / sum(sizes.values())) * 1_000_000)
        forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=seed, labelCol="label", featuresCol="features")
        return forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(drawn))
    finally:
        findings.unpersist()


def find_secrets(docs: DataFrame, findings: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``start``, ``end`` and ``score`` of every secret.

    ``findings`` are labelled candidates (``value``, ``before``, ``after``,
    ``label``); without them the plain cases among the candidates of ``docs``
    are labelled by ``audit_label``. Without findings of both kinds only
    candidates that the audit calls secret are returned, with score 1. Null and
    empty texts hold none; repeated rows are each reported.
    """
    dictionary = common_words(docs)
    candidates = with_features(find_candidates(docs), dictionary)
    labelled = candidates.withColumn("label", audit_label()) if findings is None else with_features(findings, dictionary)
    forest = train_forest(labelled)
    if forest is None:
        scored = candidates.where(audit_label() == 1).withColumn("score", F.lit(1.0))
    else:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(candidates)
        scored = forest.transform(vectors).withColumn("score", vector_to_array("probability")[1])
    return scored.where(F.col("score") >= threshold).select("doc_id", "start", (F.col("start") + F.length("value")).alias("end"), "score")
