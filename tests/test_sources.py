"""Word lists from text files and the plain text scan, on small files the
test writes."""

import os
import tempfile
from parley.sources.wordlists import wordlist_from_text


def _write(name, text):
    folder = tempfile.mkdtemp(prefix="lists-")
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return folder


def test_wordlist_set_and_order(spark):
    # Made-up label list for the test, with blank and padded entries.
    folder = _write("labels.txt", "HOST: \nHOST \n\n  The Chair. \nHOST \n \t\n")
    ordered = [tuple(r) for r in wordlist_from_text(spark, folder, ordered=True).orderBy("position").collect()]
    assert ordered == [(1, "HOST:"), (2, "HOST"), (4, "The Chair."), (5, "HOST")]
    words = sorted(r.word for r in wordlist_from_text(spark, folder).collect())
    assert words == ["HOST", "HOST:", "The Chair."]
