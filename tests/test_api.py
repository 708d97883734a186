"""Publishable responses, their re-encoding, names audit, request outcomes and the API source."""

import json
from collections import defaultdict

import bruteforce as bf
from conftest import rows_of

from feedloom import jobs
from feedloom.sources.log import publish


def _valid(body):
    try:
        bf.loads(body)
        return True
    except (TypeError, ValueError):
        return False


def _ok(tables_dir):
    return {(r["request_id"], r["attempt"]): r for r in rows_of(tables_dir, "api_responses")
            if r["status"] == 200 and r["body"] is not None and _valid(r["body"])}


def test_ok_responses(spark, tables_dir):
    got = {(r.request_id, r.attempt): r.body for r in jobs.publishable_responses(spark, tables_dir).collect()}
    assert got == {k: r["body"] for k, r in _ok(tables_dir).items()}


def test_encode_json_keeps_values(spark, tables_dir):
    ok = _ok(tables_dir)
    got = jobs.encoded_responses(spark, tables_dir).collect()
    assert len(got) == len(ok)
    for r in got:
        assert "\n" not in r.value
        assert json.loads(r.value) == json.loads(ok[(r.request_id, r.attempt)]["body"])


def test_published_names(spark, tables_dir):
    expected = set()
    for (rid, att), r in _ok(tables_dir).items():
        for pos, e in enumerate(bf.person_elements(r["body"].encode()) or []):
            p = bf.convert(e, bf.person_spec()) if e is not None else None
            parts = [x for x in (bf.leaf(p, "name.first"), bf.leaf(p, "name.last")) if x is not None]
            expected.add((rid, att, pos, " ".join(parts)))
    assert set(tuple(r) for r in jobs.response_names(spark, tables_dir).collect()) == expected


def test_fetch_outcomes(spark, tables_dir):
    reqs = defaultdict(list)
    for r in rows_of(tables_dir, "api_responses"):
        reqs[r["request_id"]].append(r)
    ok = _ok(tables_dir)
    got = {r.request_id: r for r in jobs.request_outcomes(spark, tables_dir).collect()}
    assert set(got) == set(reqs)
    for rid, rs in reqs.items():
        last = max(rs, key=lambda r: r["attempt"])
        g = got[rid]
        assert g.attempts == len({r["attempt"] for r in rs})
        assert g.final_status == last["status"]
        assert g.published == any(k[0] == rid for k in ok)


def test_log_publish_appends_after_existing(spark, tables_dir):
    ok = _ok(tables_dir)
    got = jobs.published_messages(spark, tables_dir).collect()
    assert len(got) == len(ok)
    assert sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in got) == sorted(
        json.dumps(json.loads(r["body"]), sort_keys=True) for r in ok.values())
    assert all(r.key is None and r.topic == "person-feed" for r in got)


def test_equal_bodies_spread_over_partitions(spark, tmp_path):
    # Made-up messages with one body.
    messages = spark.range(10_000).selectExpr("id AS request_id", "'{}' AS value")
    publish(messages, str(tmp_path / "log"), partitions=4, spread_by=["request_id"])
    sizes = {}
    for r in spark.read.parquet(str(tmp_path / "log")).select("partition", "offset").collect():
        sizes.setdefault(r.partition, []).append(r.offset)
    assert len(sizes) == 4 and all(sorted(v) == list(range(len(v))) and len(v) > 2000 for v in sizes.values())
