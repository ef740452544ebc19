"""Feed validation, deduplication and merge against plain-Python rules,
over whole tables (the odd-rows copy included)."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from parley.operators.feed import validate
from parley.plans import feed as fd
from tests.compare import assert_same_rows, duck

ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z")


def _int(x):
    return isinstance(x, int) and not isinstance(x, bool) and -2 ** 63 <= x < 2 ** 63


def _instant(s):
    if not isinstance(s, str) or not ISO.fullmatch(s):
        return None
    try:
        base = dt.datetime.strptime(s[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    frac = s[20:-1] if len(s) > 20 else ""
    return base + dt.timedelta(microseconds=int((frac + "000000")[:6]) if frac else 0)


def reason(p):
    if p is None:
        return "null_payload", None
    try:
        s = p.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    try:
        o = json.loads(s)
    except ValueError:
        return "bad_json", None
    if not isinstance(o, dict):
        return "bad_json", None
    if o.get("speech_id") is None:
        return "missing_speech_id", None
    if not _int(o["speech_id"]):
        return "bad_speech_id", None
    if not isinstance(o.get("op"), str) or o["op"] not in ("upsert", "delete"):
        return "bad_op", None
    if not _int(o.get("version")):
        return "bad_version", None
    if o.get("delivered_at") is not None and _instant(o["delivered_at"]) is None:
        return "bad_delivered_at", None
    for k in ("speaker", "text"):
        if o.get(k) is not None and not isinstance(o[k], str):
            return "bad_field_type", None
    return None, o


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def feed(request, data_root):
    d = os.path.join(data_root, request.param)
    rows = pq.read_table(os.path.join(d, "speech_feed.parquet")).to_pylist()
    return d, rows


def _expected_changes(rows):
    kept = {}
    for r in rows:
        why, o = reason(r["payload"])
        if why is None:
            key = r["payload"]
            if key not in kept or (r["received_at"], r["feed_id"]) < (kept[key][0]["received_at"], kept[key][0]["feed_id"]):
                kept[key] = (r, o)
    out = {}
    for r, o in kept.values():
        out[r["feed_id"]] = (r["received_at"].replace(tzinfo=None), r["channel"], o["speech_id"], o["version"],
                             o["op"], o.get("speaker"), _instant(o.get("delivered_at")),
                             o.get("text") if o["op"] == "upsert" else None)
    return out


def test_quarantine(spark, feed):
    d, rows = feed
    got = {r.feed_id: r.reason for r in fd.speech_feed_quarantine(spark, d).collect()}
    want = {r["feed_id"]: reason(r["payload"])[0] for r in rows if reason(r["payload"])[0]}
    assert got == want


def test_ingest(spark, feed):
    d, rows = feed
    got = {r.feed_id: tuple(r)[1:] for r in fd.speech_feed_ingest(spark, d).collect()}
    assert got == _expected_changes(rows)


def test_sanitize(spark, feed):
    d, rows = feed
    got = {r.feed_id: r.payload_text for r in fd.sanitize_feed_payload(spark, d).collect()}
    want = {r["feed_id"]: None if r["payload"] is None else r["payload"].decode("utf-8", "replace") for r in rows}
    assert got == want


def test_duplicate_deliveries(spark, feed):
    d, _ = feed
    assert_same_rows(fd.feed_duplicate_deliveries(spark, d), duck(d), fd.FEED_DUPLICATE_DELIVERIES_SQL)


def test_upsert_matches_rules_and_is_idempotent(spark, feed):
    d, rows = feed
    speeches = pq.read_table(os.path.join(d, "speeches.parquet")).to_pylist()
    table = {}
    for r in speeches:
        if r["speech_id"] not in table or r["ingested_at"] > table[r["speech_id"]]["ingested_at"]:
            table[r["speech_id"]] = r
    table = {k: (v["speaker"], v["title"], v["delivered_at"].replace(tzinfo=None) if v["delivered_at"] else None,
                 v["ingested_at"].replace(tzinfo=None), v["venue"], v["text"]) for k, v in table.items()}
    winners = {}
    for fid, c in _expected_changes(rows).items():
        key = (c[3], c[0], fid)
        if c[2] not in winners or key > winners[c[2]][0]:
            winners[c[2]] = (key, c)
    for sid, (_, c) in winners.items():
        if c[4] == "delete":
            table.pop(sid, None)
        else:
            base = table.get(sid)
            table[sid] = (c[5], base[1] if base else None, c[6], c[0], base[4] if base else None, c[7])
    first = {r.speech_id: tuple(r)[1:] for r in fd.speech_upsert(spark, d).collect()}
    assert first == table
    again = {r.speech_id: tuple(r)[1:] for r in fd.speech_upsert(spark, d).collect()}
    assert again == first


def test_upsert_takes_up_changed_speeches(spark, sf0001, tmp_path):
    d = str(tmp_path)
    pq.write_table(pq.read_table(os.path.join(sf0001, "speech_feed.parquet")), os.path.join(d, "speech_feed.parquet"))
    speeches = pq.read_table(os.path.join(sf0001, "speeches.parquet"))
    for rows in (speeches, speeches.slice(0, 3)):
        pq.write_table(rows, os.path.join(d, "speeches.parquet"))
        want = sorted(map(repr, fd.merged_speeches(spark, d).collect()))
        assert sorted(map(repr, fd.speech_upsert(spark, d).collect())) == want


def test_change_history(spark, feed):
    d, rows = feed
    got = {r.feed_id: r for r in fd.feed_change_history(spark, d).collect()}
    valid = [r for r in rows if reason(r["payload"])[0] is None]
    assert set(got) == {r["feed_id"] for r in valid}
    kept = _expected_changes(rows)
    assert {f for f, r in got.items() if r.status != "repeat"} == set(kept)
    winners = {}
    for fid, c in kept.items():
        key = (c[3], c[0], fid)
        if c[2] not in winners or key > winners[c[2]][0]:
            winners[c[2]] = (key, fid)
    assert {f for f, r in got.items() if r.status == "applied"} == {fid for _, fid in winners.values()}


def test_speech_before_change(spark, feed):
    d, rows = feed
    versions = {}
    for r in pq.read_table(os.path.join(d, "speeches.parquet")).to_pylist():
        versions.setdefault(r["speech_id"], []).append((r["ingested_at"].replace(tzinfo=None), r["speaker"], len((r["text"] or "").split())))
    want = {}
    for fid, c in _expected_changes(rows).items():
        held = max((v for v in versions.get(c[2], []) if v[0] <= c[0]), key=lambda v: v[0], default=(None, None, None))
        want[fid] = (c[2], c[0], c[4], held[0], held[1], c[5], held[2], len((c[7] or "").split()))
    assert {r.feed_id: tuple(r)[1:] for r in fd.speech_before_change(spark, d).collect()} == want


def test_only_one_whole_object_is_valid(spark):
    # Payloads made up for the test.
    good = '{"speech_id": 1, "version": 1, "op": "delete", "delivered_at": "2020-01-01T00:00:00Z"}'
    cases = [(good, None), (f" {good}\n", None), (f"{good} junk", "bad_json"), (good * 2, "bad_json"), (f"{good},{good}", "bad_json"),
             (f"{good}],[{good}", "bad_json"), (f"[{good}]", "bad_json"), (good + "}", "bad_json"), ("", "bad_json"),
             (good.replace("00Z", "00Z\\n"), "bad_delivered_at")]
    rows = [(k, None, "manual", bytearray(text.encode())) for k, (text, _) in enumerate(cases)]
    feed = spark.createDataFrame(rows, "feed_id long, received_at timestamp, channel string, payload binary")
    got = {r["feed_id"]: r["reason"] for r in validate(feed).collect()}
    assert [got[k] for k in range(len(cases))] == [reason for _, reason in cases]
