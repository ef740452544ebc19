"""Column functions for transcript text.

Every function maps Columns to a Column built from Spark SQL built-ins
(regular expressions, ``split``, and higher-order array functions), so
the work stays in the JVM and no row is handed to a Python worker.

Regular expressions here are Java regular expressions:

* ``(?U)`` makes ``\\s`` mean Unicode White_Space. Whitespace tokens also
  break on the separators U+001C..U+001F, as Python's ``str.split`` does.
* ``(?d)`` (UNIX_LINES) makes ``.`` match everything but a line feed, so a
  carriage return or U+2028 inside a paragraph is an ordinary character.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character class of whitespace that separates tokens.
_WS = r"\s\x1c-\x1f"
TOKEN_PATTERN = rf"(?U)[^{_WS}]+"
# A piece survives the other-speaker filter when its first two tokens
# exist and neither contains ':' or '.'.
_KEEP_PIECE = rf"(?U)^[{_WS}]*[^{_WS}:.]+[{_WS}]+[^{_WS}:.]+(?:[{_WS}]|\z)"
# Anchored, so a long piece without whitespace is scanned once.
_TWO_TOKENS = rf"(?U)^[{_WS}]*[^{_WS}]+[{_WS}]+[^{_WS}]"
# A colon in the first or second token.
_OPENS_TURN = rf"(?U)^[{_WS}]*(?:[^{_WS}:]+[{_WS}]+)?[^{_WS}:]*:"
# From '(' or '[' to the nearest ')' or ']' on the same line.
ASIDE_PATTERN = r"[(\[][^\n]*?[)\]]"
# An n-gram keeps ASCII letters, digits, '_', '-', "'" and space. Java tests \w
# by a table, several times as fast as the same characters given as ranges.
_GRAM_DROP = r"[^\w' -]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding whitespace (Unicode White_Space and U+001C..U+001F)."""
    return F.regexp_replace(_col(c), rf"(?U)^[{_WS}]+|[{_WS}]+\z", "")


def strip_line_asides(line: Column) -> Column:
    """:func:`strip_asides` for a piece known to hold no line feed.

    No opener after the line's last closer can be matched, and every
    opener before it is matched at its nearest closer. Deleting asides in
    the head (up to the last closer) and keeping the tail as it is gives
    the same text while each character is scanned a bounded number of
    times, even on a line full of unclosed openers. Most lines hold no
    closer and are kept without any of this.
    """
    head = F.regexp_extract(line, r"(?s)^(.*[)\]])", 1)
    tail = F.regexp_extract(line, r"(?s)^(?:.*[)\]])?(.*)\z", 1)
    has_closer = line.contains(")") | line.contains("]")
    return F.when(has_closer, F.concat(F.regexp_replace(head, ASIDE_PATTERN, ""), tail)).otherwise(line)


def strip_asides(c: Column | str) -> Column:
    """Delete bracketed asides: '(' or '[' up to the nearest ')' or ']'.

    The bracket kinds need not agree, nesting is not tracked, a span never
    crosses a line feed, and an unclosed opener stays.
    """
    return F.array_join(F.transform(line_pieces(c), strip_line_asides), "\n")


def strip_quotes(c: Column | str) -> Column:
    """Delete ASCII double quotes; curly quotes stay."""
    return F.translate(_col(c), '"', "")


def label_regex(pattern: str) -> str:
    """A label pattern as a Java regex in which '.' skips only line feeds."""
    return "(?d)" + pattern


def strip_labels(c: Column | str, patterns: Sequence[str]) -> Column:
    """Delete every match of each label pattern, one pattern after another.

    The list is applied in order and is never merged into one alternation:
    a deletion can create a match for a later pattern.
    """
    out = _col(c)
    for pattern in patterns:
        out = F.regexp_replace(out, label_regex(pattern), "")
    return out


def clean_text(c: Column | str, patterns: Sequence[str]) -> Column:
    """Asides, then quotes, then speaker labels."""
    return strip_labels(strip_quotes(strip_asides(c)), patterns)


def clean_line(piece: Column, patterns: Sequence[str]) -> Column:
    """:func:`clean_text` for a piece known to hold no line feed."""
    return strip_labels(strip_quotes(strip_line_asides(piece)), patterns)


def line_pieces(c: Column | str) -> Column:
    """Split on line feed only, keeping empty pieces (carriage returns stay)."""
    return F.split(_col(c), "\n", -1)


def paragraphs(c: Column | str) -> Column:
    """Non-empty line-feed pieces; whitespace-only pieces stay."""
    return F.filter(line_pieces(c), lambda p: p != "")


def keeps_piece(piece: Column) -> Column:
    """True when a cleaned piece has at least two whitespace tokens and
    neither of its first two contains ':' or '.'."""
    return piece.rlike(_KEEP_PIECE)


def has_two_tokens(piece: Column) -> Column:
    return piece.rlike(_TWO_TOKENS)


def opens_turn(piece: Column) -> Column:
    """True when one of a piece's first two tokens contains a colon."""
    return piece.rlike(_OPENS_TURN)


def clean_paragraphs(c: Column | str, patterns: Sequence[str]) -> Column:
    """Clean each line-feed piece and drop pieces that look like another
    speaker's; rejoin survivors with line feeds ('' when none survive)."""
    cleaned = F.transform(line_pieces(c), lambda p: clean_line(p, patterns))
    return F.array_join(F.filter(cleaned, keeps_piece), "\n")


def tokens(c: Column | str) -> Column:
    """Maximal runs of non-whitespace characters, in order."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def unicode_lower(c: Column | str) -> Column:
    """Unicode default lower-case mapping, whatever the JVM's locale.

    Plain ``lower`` follows the JVM default locale for non-ASCII text (a
    Turkish locale maps 'I' to dotless 'ı'); lower-casing under the
    root-locale ``UNICODE`` collation does not. The result is collated back
    to binary so that comparisons and grouping stay byte-exact.
    """
    return F.collate(F.lower(F.collate(_col(c), "UNICODE")), "UTF8_BINARY")


def lower_tokens(c: Column | str) -> Column:
    """Tokens of the lower-cased text (punctuation stays attached)."""
    return tokens(unicode_lower(c))


def mask_stopwords(toks: Column, stopwords: Sequence[str]) -> Column:
    """Replace each token that is exactly a stop word by '#'."""
    words = sorted(set(stopwords))
    if not words:
        return toks
    return F.transform(toks, lambda w: F.when(w.isin(words), F.lit("#")).otherwise(w))


def split_phrases(toks: Column, stopwords: Sequence[str]) -> Column:
    """Runs of text between stop words.

    Stop words become '#', tokens are joined by single spaces and the
    string is split on '# '. Empty pieces are kept, a trailing stop word
    stays as '#', and a non-final token ending in '#' ends its phrase.
    """
    return F.split(F.array_join(mask_stopwords(toks, stopwords), " "), "# ", -1)


def ngram_pattern(n: int) -> str:
    """A regex whose group 1 captures, at every token start of a phrase,
    the window of n tokens that the punctuation rule keeps.

    Phrases are tokens joined by single spaces (perhaps with one trailing
    space), so a token is a run of non-space characters. A marked token
    contains one of , . ; ! -- for n = 2 only the first token must be
    unmarked; for n >= 3 every token must be, up to the token's end.
    """
    if n < 2:
        raise ValueError("n must be at least 2")
    clean = "[^ ,.;!]+"
    if n == 2:
        window = f"{clean} [^ ]+"
    else:
        window = " ".join([clean] * n) + ")(?![^ ]"
    # Zero-width at each token start: overlapping windows are all found.
    return f"(?<![^ ])(?=({window}))"


def phrase_ngrams(phrases: Column, n: int) -> Column:
    """N-grams inside each phrase, flattened in text order.

    Windows of n consecutive tokens slide by one within a phrase; for
    n = 2 a window is kept when its first token carries none of , . ; !
    and for n >= 3 only when no token does (see :func:`ngram_pattern`).
    A kept window keeps only ASCII letters, digits, '_', '-', apostrophe
    and space; nothing is trimmed. One regex pass per phrase finds every
    window.
    """
    pattern = F.lit(ngram_pattern(n))
    windows = F.flatten(F.transform(phrases, lambda p: F.regexp_extract_all(p, pattern, 1)))
    return F.transform(windows, lambda g: F.regexp_replace(g, _GRAM_DROP, ""))


def vocab_score(toks: Column) -> Column:
    """Distinct tokens over all tokens; null when there are no tokens."""
    return F.when(toks.isNotNull(), F.try_divide(F.size(F.array_distinct(toks)).cast("double"),
                                                 F.nullif(F.size(toks), F.lit(0)).cast("double")))
