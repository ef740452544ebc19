import os
from collections import Counter
from itertools import combinations

import pytest

from parley.operators.relational import frequent_sets
from parley.plans.walkthrough import frequent_word_sets


def _brute(lists, share):
    counts = Counter()
    for words in lists:
        own = sorted(set(words or []) - {None}, key=lambda w: w.encode())
        counts.update(c for size in range(2, len(own) + 1) for c in combinations(own, size))
    return {c: n for c, n in counts.items() if n * round(1 / share) >= len(lists)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_frequent_sets_of_the_lists(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    lists = [r[0] for r in spark.read.parquet(f"{data_dir}/word_lists.parquet").select("words").collect()]
    rows = frequent_word_sets(spark, data_dir).collect()
    assert {tuple(r["words"]): r["n_lists"] for r in rows} == _brute(lists, 0.01) and len(rows) > 10


def test_sets_that_just_reach_the_share(spark):
    # 700 lists, 7 of which hold the pair: one hundredth, to the list.
    lists = [["b", "a"]] * 7 + [["c", "d"]] * 6 + [None] * 87 + [[]] * 600
    rows = frequent_sets(spark.createDataFrame([(x,) for x in lists], "words array<string>"), 0.01).collect()
    assert [(r["words"], r["n_lists"]) for r in rows] == [(["a", "b"], 7)]
