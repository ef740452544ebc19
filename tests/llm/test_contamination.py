import random

from parley.llm.contamination import contaminated_documents, drop_contaminated, shingles


def _rows():
    """Invented texts for the test: items planted whole, altered and cut."""
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(3, 60)))) for i in range(50)]
    docs = []
    for d in range(120):
        words = rng.choices(vocabulary, k=rng.randint(0, 400))
        own = items[d % 50][1].split()
        for _ in range(d % 4):
            own[rng.randrange(len(own))] = "changed"
        at = rng.randint(0, len(words))
        docs.append((d, " ".join(words[:at] + own[: rng.choice([99, 20])] + words[at:]).upper() + "."))
    return items, docs


def _brute(items, docs):
    found = set()
    for doc_id, text in docs:
        words = text.lower().strip(".").split()
        for item_id, item in items:
            own = shingles(item, 5)
            n = len(next(iter(own)))
            shared = len(own & {tuple(words[i:i + n]) for i in range(len(words) - n + 1)})
            if shared / len(own) >= 0.8:
                found.add((doc_id, item_id, shared, shared / len(own)))
    return found


def test_finds_what_brute_force_finds(spark):
    items, docs = _rows()
    docs.append((300, " ".join(["filler words"] * 200_000 + [items[7][1]])))  # one very long text
    want = _brute(items, docs)
    assert len(want) > 25 and any(d == 300 for d, *_ in want)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in contaminated_documents(table, benchmark).collect()} == want
    kept = {r["doc_id"] for r in drop_contaminated(table, benchmark).collect()}
    assert kept == {d for d, _ in docs} - {d for d, *_ in want}


def test_a_benchmark_too_large_to_broadcast(spark):
    items, docs = _rows()
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert {tuple(r) for r in contaminated_documents(table, benchmark).collect()} == _brute(items, docs)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_odd_rows(spark):
    items, docs = _rows()
    item = items[0][1]
    rows = [(1, item, 0, "x"), (1, item, 0, "x"), (1, "clean", 0, "x"), (2, None, 0, "x"), (3, "", 0, None), (None, item, 0, "x"), (None, "clean", 0, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, item_id int, content string")
    benchmark = spark.createDataFrame([items[0], items[0], (90, None), (91, " ?"), (None, item)], "item_id long, text string")
    found = contaminated_documents(table, benchmark).collect()
    assert sorted(((r["doc_id"], r["item_id"]) for r in found), key=str) == sorted([(1, 0), (1, None), (None, 0), (None, None)], key=str)
    kept = drop_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(str(r) for r in rows if r[1] != item)
    assert contaminated_documents(table, benchmark.limit(0)).count() == 0
    assert drop_contaminated(table, benchmark.limit(0)).count() == len(rows)
    assert contaminated_documents(table.limit(0), benchmark).count() == 0
