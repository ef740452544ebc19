"""Toxicity scoring with a weighted finite-state pattern grammar.

Each clause of a text is read as a string of word classes: insults, threats,
targets (persons spoken to or about), negations and reporting verbs. Small
transducers rewrite that string in turn, each marking what it knows about an
insult or threat: aimed at someone, negated, or reported speech. They are
composed into two machines before use: one reads a clause forwards, the other
backwards, for targets and reporting verbs that follow. The kinds of matches that the
machine prints, and the abusive words themselves, are weighted by how often
labelled texts that hold them are toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.session import materialize

# Rows that the weights are learned from, at most.
LABELLED_SAMPLE = 20_000

# Starting lists in English, German, French and Spanish; labelled texts add
# to the insults. The grammar needs them all in lower case.
INSULTS = """idiot moron imbecile stupid scum loser trash worthless pathetic disgusting
dummkopf trottel abschaum imbécile ordure salaud idiota imbécil basura escoria""".split()
THREATS = "kill hurt destroy strangle töten umbringen vernichten tuer détruire matar destruir".split()
TARGETS = """you your he she they him her them people du dich ihr sie er tu toi vous il elle ils
tú usted ustedes él ella ellos""".split()
NEGATIONS = "not never no isn't aren't nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says called calls quoted wrote sagte nannte dit appelle dijo llamó".split()

_CLAUSE = re.compile(r"[.,;:!?\n\r]+")
# A reporting verb right behind a comma belongs to what was said before it.
_REPORT_TAG = re.compile(rf"[,\"”»]+(?=\s*(?:\w+\s+)?(?:{'|'.join(REPORTS)})\b)")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_STEM_LENGTHS = (4, 5, 6)


@dataclass
class Transducer:
    """Arcs (state, symbol) -> (next state, printed symbol), from state 0.
    A symbol without an arc is printed as it is and leaves the state alone."""

    arcs: dict[tuple[int, str], tuple[int, str]] = field(default_factory=dict)

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol), (state, symbol))

    def run(self, symbols: list[str]) -> list[str]:
        state, out = 0, []
        for symbol in symbols:
            state, printed = self.step(state, symbol)
            out.append(printed)
        return out


def compose(first: Transducer, second: Transducer, alphabet: set[str]) -> Transducer:
    """One transducer that does what ``second`` does to the output of ``first``."""
    numbers, todo, arcs = {(0, 0): 0}, [(0, 0)], {}
    while todo:
        a, b = pair = todo.pop()
        for symbol in alphabet:
            next_a, middle = first.step(a, symbol)
            next_b, printed = second.step(b, middle)
            if (next_a, next_b) not in numbers:
                numbers[next_a, next_b] = len(numbers)
                todo.append((next_a, next_b))
            arcs[numbers[pair], symbol] = numbers[next_a, next_b], printed
    return Transducer(arcs)


def _marks(trigger: str, mark: str, symbols: set[str]) -> Transducer:
    """After ``trigger``, adds ``mark`` to every insult and threat of the clause that lacks it."""
    return Transducer({(0, trigger): (1, trigger)} | {(1, s): (1, f"{s}+{mark}") for s in symbols if mark not in s})


def build_grammar() -> tuple[Transducer, Transducer]:
    """The composed machines over the word classes of one clause: the second
    reads what the first prints, from its end."""
    insult = Transducer({(0, "insult"): (1, "insult"), (1, "insult"): (1, "insults")})  # a second one in the clause weighs on its own
    context = {"target", "negation", "report"}
    symbols, forwards = {"insult", "insults", "threat"}, insult
    for trigger, mark in (("target", "aimed"), ("negation", "negated"), ("report", "reported")):
        forwards = compose(forwards, _marks(trigger, mark, symbols), {"insult", "threat"} | context)
        symbols |= {f"{s}+{mark}" for s in symbols}
    backwards = compose(_marks("target", "aimed", symbols), _marks("report", "reported", symbols | {f"{s}+aimed" for s in symbols}), symbols | context)
    return forwards, backwards


FORWARDS, BACKWARDS = build_grammar()
_CLASSES = {w: c for c, words in (("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS), ("threat", THREATS)) for w in words}


def kind_prior(kind: str) -> float:
    """How toxic a kind of match is before labelled texts say so: a threat to
    nobody hardly is, and negated or reported abuse half as much as the rest."""
    marks = kind.split("+")
    prior = 0.1 if "threat" in marks and "aimed" not in marks else 0.5
    return prior / 2 if {"negated", "reported"} & set(marks) else prior


@dataclass
class ToxicityModel:
    """Chances that a text is toxic: given an abusive word or word stem, as a
    factor for each kind of match, and without any match."""

    words: dict[str, float]
    stems: dict[str, float]
    kinds: dict[str, float] = field(default_factory=dict)
    unmatched: float = 0.0

    def _weight(self, word: str) -> float | None:
        if word in self.words:
            return self.words[word]
        return next((self.stems[word[:n]] for n in _STEM_LENGTHS if word[:n] in self.stems), None)

    def matches(self, text: str | None) -> list[tuple[str, float]]:
        """Kind and word weight of every insult and threat, clause by clause."""
        lower = (text or "").lower()
        seen = set(_WORD.findall(lower))
        weights = {w: p for w in seen if w not in _CLASSES and (p := self._weight(w)) is not None}
        if not weights and seen.isdisjoint(THREATS):
            return []
        found = []
        for clause in _CLAUSE.split(_REPORT_TAG.sub(" ", lower)):
            words = _WORD.findall(clause)
            classes = [(c, weights.get(w, 1.0)) for w in words if (c := "insult" if w in weights else _CLASSES.get(w))]
            if any(c in ("insult", "threat") for c, _ in classes):
                printed = BACKWARDS.run(FORWARDS.run([c for c, _ in classes])[::-1])[::-1]
                found += [("+".join(sorted(kind.split("+"))), p) for kind, (c, p) in zip(printed, classes) if c in ("insult", "threat")]
        return found

    def score(self, text: str | None) -> float:
        """Chance that the text is toxic: that of any of its matches."""
        clean = 1.0 - self.unmatched
        for kind, weight in self.matches(text):
            clean *= 1.0 - weight * self.kinds.get(kind, kind_prior(kind))
        return 1.0 - clean


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = LABELLED_SAMPLE) -> ToxicityModel:
    """Fit the grammar's weights to ``labels`` (``doc_id``, ``toxic``) of ``docs``.

    Uses at most about ``sample_rows`` labelled rows, chosen by a hash of the
    id; a document labelled both ways counts as toxic, null labels teach
    nothing. A word enters the lexicon if four fifths of its contexts are in
    toxic texts, a stem if that holds over at least three different words.
    """
    labels = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    share = min(1.0, sample_rows / max(1, labels.count()))
    drawn = (labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    # The sample has a fixed size, so it is sent to the texts.
    known = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")

    def contexts(frames):
        for frame in frames:
            rows = set()
            for text, toxic in zip(frame["text"], frame["toxic"]):
                words = _WORD.findall((text or "").lower())
                first = dict(zip(reversed(words), reversed(["", *words[:-1]])))
                rows.update((word, before, int(toxic > 0)) for word, before in first.items())
            yield pd.DataFrame(rows, columns=["word", "before", "toxic"])

    # A word's context is the word before its first use in a text. Counting
    # different contexts, not texts, keeps the ordinary words of a toxic text
    # that was copied many times out of the lexicon.
    words = (known.mapInPandas(contexts, "word string, before string, toxic int")
             .groupBy("word", "before").agg(F.max("toxic").alias("toxic"))
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    words = materialize(words)
    chance = (F.col("toxic") + 0.2) / (F.col("toxic") + F.col("clean") + 2)
    stems = (words.select(F.explode(F.array(*[F.when(F.length("word") > n, F.substring("word", 1, n)) for n in _STEM_LENGTHS])).alias("stem"), "word", "toxic", "clean")
             .where(F.col("stem").isNotNull()).groupBy("stem")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.sum((F.col("toxic") > 0).cast("int")).alias("forms"))
             .where(F.col("forms") >= 3))
    found = {r["word"]: r["p"] for r in words.select("word", chance.alias("p")).where("p >= 0.8").collect()}
    model = ToxicityModel({w: 0.8 for w in INSULTS} | found,
                          {r["stem"]: r["p"] for r in stems.select("stem", chance.alias("p")).where("p >= 0.8").collect()})

    def kinds(frames):
        for frame in frames:
            rows = [(kind, int(toxic > 0)) for text, toxic in zip(frame["text"], frame["toxic"])
                    for kind in {k for k, _ in model.matches(text)} or {""}]
            yield pd.DataFrame(rows, columns=["kind", "toxic"])

    counted = known.mapInPandas(kinds, "kind string, toxic int").groupBy("kind").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    for row in counted.collect():
        if row["kind"]:
            model.kinds[row["kind"]] = (row["toxic"] + 2 * kind_prior(row["kind"])) / (row["n"] + 2)
        else:
            model.unmatched = row["toxic"] / row["n"]
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 for a text column; null and empty texts get the share
    of toxic texts among those without a match."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
