from parley.llm.jobs import document_licences
from parley.llm.licence_texts import LICENCE_TEXTS
from parley.llm.licences import scan_licences

_MIT = LICENCE_TEXTS[0][1]


def test_equivalent_forms_match_whole_texts_only(spark):
    rows = [
        (1, "MIT License\n\nCopyright (c) 2021 A. Person\n\n" + _MIT),
        (2, _MIT.upper().replace(",", " ,").replace("COPYRIGHT HOLDERS", "COPYRIGHT OWNERS")),
        (3, "some words\nReleased under the MIT licence\nmore words\nreleased under the MIT License."),
        (4, "It is released under the MIT License."),
        (5, _MIT.replace("free of charge", "for a fee")),
        (6, "intro\n\n" + _MIT.replace("\n\n", "\n") + "\n\noutro"),
        (7, None), (8, ""), (9, " .,"), (None, "Licensed under CC BY-NC 4.0."),
        (10, "Licensed under the Apache License, v2.0"),
        (11, "Released under the MIT License."), (11, "Released under the MIT License."),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, licence string")
    found = {tuple(r) for r in scan_licences(docs).collect()}
    assert found == {
        (1, "MIT", "document", 1), (2, "MIT", "document", 1), (3, "MIT", "line", 2), (6, "MIT", "paragraph", 1),
        (None, "CC-BY-NC-4.0", "document", 1), (10, "Apache-2.0", "document", 1), (11, "MIT", "document", 2)}
    assert scan_licences(docs.limit(0)).count() == 0


def test_long_licences_and_a_table_of_texts(spark, tmp_path):
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"]
    longest = {name: max((t for n, t in LICENCE_TEXTS if n == name), key=len) for name in names}
    assert min(map(len, longest.values())) > 1000
    rows = [(name, "Copyright (c) 2020 A. Person\n\n" + text) for name, text in longest.items()] + [("own", "Use it on Mondays only.")]
    spark.createDataFrame(rows, "doc_id string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {(r["doc_id"], r["licence"]) for r in document_licences(spark, str(tmp_path)).where("scope = 'document'").collect()} == {(n, n) for n in names}
    spark.createDataFrame([("Monday-1.0", "use it on mondays only")], "licence string, text string").write.parquet(f"{tmp_path}/licences.parquet")
    assert ("own", "Monday-1.0") in {(r["doc_id"], r["licence"]) for r in document_licences(spark, str(tmp_path)).collect()}
