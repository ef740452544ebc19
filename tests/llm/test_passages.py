import random

from parley.llm.passages import drop_repeated_passages, sentence_runs


def _sentence(rng, n):
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) + ". "


def test_runs_cover_long_passages():
    rng = random.Random(1)
    for _ in range(200):
        parts = [_sentence(rng, rng.randint(1, 30)) for _ in range(rng.randint(2, 12))]
        if sum(len(p.split()) for p in parts) < 50:
            continue
        passage = "".join(parts)
        inside = {h for h, _, _ in sentence_runs(passage, 2, 25)[1]}
        sentences, runs = sentence_runs(_sentence(rng, 9) + passage + _sentence(rng, 7), 2, 25)
        covered = {k for h, a, b in runs if h in inside for k in range(a, b)}
        assert covered == set(range(1, len(sentences) - 1))


def test_later_copies_go_and_the_rest_stays(spark):
    rng = random.Random(2)
    shared = "".join(_sentence(rng, 12) for _ in range(6))
    own = {d: [_sentence(rng, 15), _sentence(rng, 15)] for d in range(1, 9)}
    rows = [(d, own[d][0] + (shared if d % 2 else shared.upper().replace(" ", "  ")) + own[d][1], 0) for d in range(2, 9)]
    rows += [(1, own[1][0] + own[1][1], 0), (20, own[1][0] + "\n" + shared + "middle part. " + shared, 0), (None, shared, 0),
             (30, None, 0), (31, "", 0), (2, rows[0][1], 0), (40, "same words. " * 50, 0), (41, "short. one.", 0), (42, "short. one.", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed int")
    found = {r["doc_id"]: r for r in drop_repeated_passages(docs).collect()}
    assert found[2]["text"] == rows[0][1] and found[2]["removed"] == 0
    for d in range(3, 9):
        assert found[d]["text"] == own[d][0] + own[d][1] and found[d]["removed"] == 6
    assert found[1]["removed"] == 0 and found[None]["text"] == ""
    assert found[20]["text"].split() == (own[1][0] + "middle part.").split()
    assert found[30]["text"] is None and found[31]["text"] == "" and found[42]["text"] == "short. one."
    assert 0 < len(found[40]["text"]) < len("same words. " * 50)
    assert drop_repeated_passages(docs).count() == len(rows)
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_short_repeats_stay(spark):
    # Set phrases of two sentences that many texts share, and one shared passage of twenty words.
    rng = random.Random(5)
    phrase, passage = "Thank you all. Have a good evening. ", _sentence(rng, 10) + _sentence(rng, 10)
    rows = [(i, _sentence(rng, 12) + phrase + _sentence(rng, 12) + passage) for i in range(1, 6)]
    found = {r["doc_id"]: r["text"] for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: text if i == 1 else text.replace(passage, "") for i, text in rows}


def test_passages_pasted_in_mid_sentence_go(spark):
    rng = random.Random(3)
    rows, kept = [], {}
    for n in range(51, 61):
        opening, rest = _sentence(rng, n - 24), _sentence(rng, 12) + _sentence(rng, 12)
        before, after = _sentence(rng, 20) + "an unfinished ", _sentence(rng, 20)
        rows += [(n, _sentence(rng, 9) + opening + rest), (100 + n, before + opening + rest + after)]
        kept |= {n: rows[-2][1], 100 + n: before + opening + after}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in drop_repeated_passages(docs).collect()} == kept
