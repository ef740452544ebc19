from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parley.llm.mixing import draw_key, mix_sources, share_targets, word_count


def _shared_by_hand(sources, most=3):
    """Share by weight, cut what is too much, and share that out again."""
    target = {s: 0.0 for s, _, _ in sources}
    left, open_ones = float(sum(size for _, size, _ in sources)), list(sources)
    while left > 1e-9 and open_ones:
        weight = sum(w for _, _, w in open_ones)
        for s, size, w in open_ones:
            target[s] += left * w / weight
        left = sum(max(0.0, target[s] - most * size) for s, size, _ in open_ones)
        target = {s: min(target[s], float(most * size)) for s, size, _ in sources}
        open_ones = [(s, size, w) for s, size, w in open_ones if target[s] < most * size]
    return target


@pytest.mark.parametrize("sizes", [[10, 1000, 5, 0, 70, 300], [1, 1, 1], [0, 0], [5], [3, 100000, 4, 5, 6, 7, 8]])
def test_targets(spark, sizes):
    sources = [(f"s{i}" if i else None, size, (5, 2, 1)[i % 3]) for i, size in enumerate(sizes)]
    rows = share_targets(spark.createDataFrame(sources, "source string, size long, weight int")).collect()
    assert {r["source"]: r["target"] for r in rows} == pytest.approx(_shared_by_hand(sources))


def test_words(spark):
    texts = spark.createDataFrame([("a b\t\nc d",), ("",), (None,), ("  ",), ("x",)], "text string")
    assert [r[0] for r in texts.select(word_count(F.col("text"))).collect()] == [3, 0, 0, 0, 1]


def _mix(spark, docs, targets):
    table = spark.createDataFrame(docs, "doc_id long, source string, size long, quality double, part int")
    keyed = table.withColumn("key", draw_key(F.col("quality"), F.col("doc_id")))
    return mix_sources(keyed, spark.createDataFrame(targets, "source string, size long, target double"))


def test_sources_meet_their_targets(spark):
    docs = [(i, [None, "", "big", "none"][i % 4 if i % 3 else 2], i % 50, 1.0, 0) for i in range(3000)]
    sizes = defaultdict(int)
    for _, source, size, _, _ in docs:
        sizes[source] += size
    targets = [(s, n, n * share) for (s, n), share in zip(sorted(sizes.items(), key=str), (0.4, 2.25, 3.0, 0.0))]
    rows = _mix(spark, docs, targets).collect()
    taken = defaultdict(int)
    for r in rows:
        taken[r["source"]] += r["taken"]
        assert r["passes"] * r["size"] <= r["taken"] <= min(r["passes"] + 1, 3) * r["size"]
    assert len(rows) == len(docs)
    assert all(abs(taken[s] - target) <= 0.5 for s, _, target in targets)
    assert sorted(rows) == sorted(_mix(spark, docs[::-1], targets).repartition(3).collect())


def test_good_documents_are_drawn_first(spark):
    docs = [(i, "s", 1, (0.0, 1.0, 4.0)[i % 3], 0) for i in range(3000)]
    rows = _mix(spark, docs, [("s", 3000, 1000.0)]).collect()
    drawn = [sum(r["taken"] for r in rows if r["doc_id"] % 3 == k) for k in range(3)]
    # Drawn without replacement until a third is taken: 1 - exp(-t) and 1 - exp(-4t) of the two add up to 1.
    assert drawn[0] == 0 and drawn[1] == pytest.approx(275, abs=45) and drawn[2] == pytest.approx(725, abs=45)


def test_empty_table(spark):
    assert _mix(spark, [], []).count() == 0
