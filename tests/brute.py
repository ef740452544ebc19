"""Plain-Python statements of the transcript rules, for testing only."""

from __future__ import annotations

import re

ASIDE = re.compile(r"[(\[][^\n]*?[)\]]")
MARK = set(",.;!")
GRAM_DROP = re.compile(r"[^A-Za-z0-9_' -]")


def clean_text(s: str, patterns: list[str]) -> str:
    s = ASIDE.sub("", s).replace('"', "")
    for p in patterns:
        s = re.sub(p, "", s)
    return s


def keep(piece: str) -> bool:
    t = piece.split()
    return len(t) > 1 and not any(c in t[0] or c in t[1] for c in ":.")


def clean_paragraphs(s, patterns):
    if s is None:
        return None
    return "\n".join(p for p in (clean_text(x, patterns) for x in s.split("\n")) if keep(p))


def phrases(cleaned, stop):
    if cleaned is None:
        return None
    toks = ["#" if t in stop else t for t in cleaned.lower().split()]
    return " ".join(toks).split("# ")


def ngrams(phr, n):
    out = []
    for phrase in phr:
        t = phrase.split()
        for i in range(len(t) - n + 1):
            w = t[i:i + n]
            marked = [any(c in MARK for c in x) for x in w]
            ok = not marked[0] if n == 2 else not any(marked)
            if ok:
                out.append(GRAM_DROP.sub("", " ".join(w)))
    return out


def vocab(cleaned):
    if cleaned is None:
        return None, None, None
    t = cleaned.split()
    return len(t), len(set(t)), (len(set(t)) / len(t) if t else None)


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, returned as a signed integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = data[n:]
    if len(tail) >= 3:
        k ^= tail[2] << 16
    if len(tail) >= 2:
        k ^= tail[1] << 8
    if len(tail) >= 1:
        k ^= tail[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def bucket(gram: str, buckets: int = 100) -> int:
    return murmur3_32(gram.encode("utf-8")) % buckets
