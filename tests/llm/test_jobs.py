"""The corpus jobs as users call them: columns, types and, where a few lines
can state it, the result."""

import hashlib
import re

import pytest

from parley.llm import jobs

COLUMNS = {
    jobs.personal_data_spans: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
    jobs.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    jobs.near_duplicate_documents: "doc_id bigint, fingerprint string, component_id bigint",
    jobs.packed_documents: "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    jobs.document_toxicity: "doc_id bigint, held_out boolean, score double, predicted int",
    jobs.embedding_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    jobs.mixed_sources: "doc_id bigint, source string, size bigint, source_size bigint, target double, passes bigint, taken bigint",
    jobs.whitened_embeddings: "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double",
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_columns(spark, data_root, job, folder):
    result = job(spark, f"{data_root}/{folder}")
    assert ", ".join(f"{name} {kind}" for name, kind in result.dtypes) == COLUMNS[job]
    assert result.count() > 0


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _plain_spans(text):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub("[ -]", "", m)) <= 19 and _luhn(re.sub("[ -]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, fits) in kinds.items() for m in re.finditer(pattern, text) if fits(m[0])]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_personal_data_by_plain_patterns(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    want = {}
    for doc_id, text in docs:
        spans = _plain_spans(text or "")
        digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        want[doc_id] = (*(sum(k == kind for k, _, _ in spans) for kind in ("email", "ip", "card", "phone")), digest)
    rows = jobs.personal_data_spans(spark, f"{data_root}/{folder}").collect()
    assert {r[0]: tuple(r[1:6]) for r in rows} == want and len(rows) == len(docs)
