"""Personal data in text: fixed patterns, widened by a conditional random field.

Emails, IP addresses, payment cards and phone numbers in their usual notation
are found by patterns. Other notations (``anna at mail dot org``, a phone
number without its plus sign) are found by a linear-chain conditional random
field over the shapes of words, trained from a small labelled table and decoded
by Viterbi for a batch of word windows at a time.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from parley.llm.pii_examples import EXAMPLES

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Both start at the first digit of a run only, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

TAGS = ("O", *(f"{place}-{kind}" for kind in KINDS for place in "BI"))
_CUE = re.compile(r"[0-9@]|[(\[]at[)\]]|\bat(?=\s+(?:\S+\s+dot\b|[\w-]+\.\w))", re.IGNORECASE)
_TOKEN = re.compile(r"\S+")
_CONTEXT = 3
_EDGES = "\"'.,;:!?<>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the payment card check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Spans in the usual notations: kind, start, end, by kind and start."""
    spans = [("email", *span) for span in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", _CARD, 16, 19), ("phone", _PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


def word_features(words: list[str]) -> list[list[str]]:
    """What the model sees of each word: its shape and those of its neighbours."""
    shapes = []
    for word in words:
        core = word.strip(_EDGES)
        shape = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]", "0", core))
        low = core.lower() if len(core) <= 5 and not re.search("[0-9]", core) else "-"
        shapes.append((re.sub("0{5,}", "00000+", shape)[:24], re.sub("0+", "0", shape)[:24], low, f"{sum(c.isdigit() for c in core)}"))
    edge = ("|",) * 4
    features = []
    for before, own, after in zip([edge, *shapes], shapes, [*shapes[1:], edge]):
        features.append(["bias", *(f"{n}={v}" for n, v in zip("swld", own)), f"-w={before[1]}", f"-l={before[2]}", f"+w={after[1]}", f"+l={after[2]}", f"-w+w={before[1]} {own[1]} {after[1]}"])
    return features


class WordTagger:
    """A linear-chain conditional random field over word features."""

    def __init__(self, features: dict[str, int]):
        self.features = features
        self.weights = np.zeros((len(features) + 1, len(TAGS)))  # the last row stands for unknown features
        self.moves = np.zeros((len(TAGS), len(TAGS)))
        # An inner tag follows only a tag of its own kind.
        self.allowed = np.array([[0.0 if b[0] != "I" or a[1:] == b[1:] else -1e4 for b in TAGS] for a in TAGS])
        self.first = np.array([-1e4 if t[0] == "I" else 0.0 for t in TAGS])

    def _ids(self, words: list[str]) -> np.ndarray:
        return np.array([[self.features.get(f, len(self.features)) for f in own] for own in word_features(words)])

    def fit(self, sentences: list[tuple[list[str], list[int]]], rounds: int = 120, rate: float = 0.5, decay: float = 1e-3) -> WordTagger:
        """Maximise the likelihood of the tags by gradient steps (AdaGrad)."""
        data = [(self._ids(words), np.array(tags)) for words, tags in sentences]
        seen_w, seen_m = np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)
        for _ in range(rounds):
            grad_w, grad_m = -decay * self.weights, -decay * self.moves
            for ids, tags in data:
                scores = self.weights[ids].sum(axis=1)
                moves = self.moves + self.allowed
                ahead, back = np.empty_like(scores), np.zeros_like(scores)
                ahead[0] = scores[0] + self.first
                for t in range(1, len(tags)):
                    ahead[t] = scores[t] + np.logaddexp.reduce(ahead[t - 1][:, None] + moves, axis=0)
                for t in range(len(tags) - 2, -1, -1):
                    back[t] = np.logaddexp.reduce(moves + scores[t + 1] + back[t + 1], axis=1)
                total = np.logaddexp.reduce(ahead[-1])
                wrong = -np.exp(ahead + back - total)
                wrong[np.arange(len(tags)), tags] += 1
                np.add.at(grad_w, ids, wrong[:, None, :])
                for t in range(1, len(tags)):
                    grad_m -= np.exp(ahead[t - 1][:, None] + moves + scores[t] + back[t] - total)
                    grad_m[tags[t - 1], tags[t]] += 1
            grad_w[-1] = 0
            seen_w += grad_w ** 2
            seen_m += grad_m ** 2
            self.weights += rate * grad_w / np.sqrt(seen_w)
            self.moves += rate * grad_m / np.sqrt(seen_m)
        return self

    def decode(self, windows: list[list[str]]) -> list[np.ndarray]:
        """The likeliest tags of each window, by Viterbi over windows of like length."""
        out: list[np.ndarray] = [np.empty(0, int)] * len(windows)
        order = sorted(range(len(windows)), key=lambda k: len(windows[k]))
        for at in range(0, len(order), 256):
            batch = order[at:at + 256]
            lengths = np.array([len(windows[k]) for k in batch])
            scores = np.zeros((len(batch), lengths.max(), len(TAGS)))
            for row, k in enumerate(batch):
                scores[row, :lengths[row]] = self.weights[self._ids(windows[k])].sum(axis=1)
            best, came = scores[:, 0] + self.first, np.zeros(scores.shape, np.int8)
            moves, ends = self.moves + self.allowed, np.empty((len(batch), len(TAGS)))
            ends[lengths == 1] = best[lengths == 1]
            for t in range(1, lengths.max()):
                steps = best[:, :, None] + moves
                came[:, t] = steps.argmax(axis=1)
                best = steps.max(axis=1) + scores[:, t]
                ends[lengths == t + 1] = best[lengths == t + 1]
            for row, k in enumerate(batch):
                tags = np.empty(lengths[row], int)
                tags[-1] = ends[row].argmax()
                for t in range(lengths[row] - 1, 0, -1):
                    tags[t - 1] = came[row, t, tags[t]]
                out[k] = tags
        return out


def labelled_words(marked: str) -> tuple[list[str], list[int]]:
    """Words and tags of an example in which ``{kind:...}`` marks a span."""
    words, tags = [], []
    for part in re.split(r"(\{\w+:[^}]*\}\S*)", marked):
        kind = re.match(r"\{(\w+):([^}]*)\}(\S*)", part)
        own = (kind[2] + kind[3] if kind else part).split()
        words += own
        tags += [TAGS.index(f"{'BI'[k > 0]}-{kind[1]}") if kind else 0 for k in range(len(own))]
    return words, tags


def train_tagger(examples: Iterable[str] = EXAMPLES) -> WordTagger:
    """Fit the model to a small table of marked examples."""
    sentences = [labelled_words(e) for e in examples]
    known = sorted({f for words, _ in sentences for own in word_features(words) for f in own})
    return WordTagger({f: k for k, f in enumerate(known)}).fit(sentences)


def _windows(text: str) -> Iterator[list[re.Match]]:
    """Words around everything that could belong to a span: each holds a digit,
    an @ or the word "at" before a domain; all else is outside by definition of
    the kinds."""
    for line in re.finditer(r"[^\n]+", text):
        if not _CUE.search(line[0]):
            continue
        words = list(_TOKEN.finditer(text, *line.span()))
        starts = [w.start() for w in words]
        cues = sorted({bisect_right(starts, c.start()) - 1 for c in _CUE.finditer(text, *line.span())})
        start = end = None
        for k in cues:
            if end is not None and k - _CONTEXT <= end:
                end = k + _CONTEXT + 1
                continue
            if end is not None:
                yield words[start:end]
            start, end = max(0, k - _CONTEXT), k + _CONTEXT + 1
        if end is not None:
            yield words[start:end]


def _plausible(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 8 <= len(digits) <= 15
    if kind == "ip":
        return value.count(":") >= 2
    return bool(re.search(r"(?:@|\bat\b).*(?:\.\w|\bdot\b)", value, re.IGNORECASE))


def find_personal_data(texts: Iterable[str | None], tagger: WordTagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text its pattern spans and all spans, by kind and start.

    Spans count code points, end exclusive. The model only adds spans that
    touch no pattern span and have a number of digits (cards: a check digit)
    that fits their kind. Null and empty texts have none.
    """
    texts = [t or "" for t in texts]
    base = [pattern_spans(t) for t in texts]
    windows = [(k, w) for k, t in enumerate(texts) for w in _windows(t)]
    added: list[list[Span]] = [[] for _ in texts]
    for (k, words), tags in zip(windows, tagger.decode([[w[0] for w in words] for _, words in windows])):
        at = 0
        while at < len(tags):
            end = at + 1
            if tags[at]:
                while end < len(tags) and TAGS[tags[end]][0] == "I":
                    end += 1
                kind, start, stop = TAGS[tags[at]][2:], words[at].start(), words[end - 1].end()
                value = texts[k][start:stop]
                start, stop = start + len(value) - len(value.lstrip(_EDGES)), stop - len(value) + len(value.rstrip(_EDGES))
                if _plausible(kind, texts[k][start:stop]):
                    added[k].append((kind, start, stop))
            at = end
    found = []
    for own, more in zip(base, added):
        taken = sorted((a, b) for _, a, b in own)
        free = [s for s in more if not any(a < s[2] and s[1] < b for a, b in taken)]
        found.append((own, sorted([*own, *free], key=lambda s: (KINDS.index(s[0]), s[1]))))
    return found


def personal_data(text: Column, tagger: WordTagger) -> Column:
    """Struct of ``base`` and ``spans`` for a text column, each an array of
    (kind, start, end)."""
    spans = "array<struct<kind string, start int, end int>>"

    @F.pandas_udf(f"base {spans}, spans {spans}")
    def find(texts: pd.Series) -> pd.DataFrame:
        as_rows = lambda found: [{"kind": k, "start": a, "end": b} for k, a, b in found]
        return pd.DataFrame([(as_rows(base), as_rows(every)) for base, every in find_personal_data(texts, tagger)], columns=["base", "spans"])

    return find(text)


def redact(text: Column, tagger: WordTagger) -> Column:
    """The text with each span replaced by its kind, as in ``<email>``; null stays null."""
    @F.pandas_udf("string")
    def hide(texts: pd.Series) -> pd.Series:
        out = []
        for text, (_, spans) in zip(texts, find_personal_data(texts, tagger)):
            parts, at = [], 0
            for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
                if end > at:
                    parts += [text[at:max(at, start)], f"<{kind}>"]
                    at = end
            out.append(text if text is None else "".join([*parts, text[at:]]))
        return pd.Series(out, dtype=object)

    return hide(text)
