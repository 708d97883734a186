"""Parsing, exploding and flattening people, checked against the plain-Python rules."""

import json
from collections import Counter

import bruteforce as bf
from conftest import bag, rows_of
from pyspark.sql import functions as F

from feedloom import jobs
from feedloom.functions.payload import is_json, parse_envelope
from feedloom.operators.records import explode_records


def _log_rows(tables_dir):
    return [(r["partition"], r["offset"], r["value"]) for r in rows_of(tables_dir, "person_log")]


def test_flatten_default_schema(spark, tables_dir):
    expected = Counter(bf.flat_people(_log_rows(tables_dir)))
    assert bag(jobs.flat_people(spark, tables_dir)) == expected


def test_flatten_integer_schema(spark, tables_dir):
    expected = Counter(bf.flat_people(_log_rows(tables_dir), int_postcode=True))
    assert bag(jobs.flat_people_int_postcode(spark, tables_dir)) == expected


def test_explode_records(spark, tables_dir):
    expected = Counter()
    for part, off, value in _log_rows(tables_dir):
        elems = bf.person_elements(value)
        for pos, e in enumerate(elems or []):
            login = (e or {}).get("login")
            text = [v if isinstance(v, str) else None for v in ((login.get(k) if isinstance(login, dict) else None) for k in ("uuid", "username"))]
            expected[(part, off, pos, e is None or e == {}, *text)] += 1
    assert bag(jobs.exploded_records(spark, tables_dir)) == expected


def test_quarantine_reasons(spark, tables_dir):
    expected = {}
    for r in rows_of(tables_dir, "person_log"):
        reason = bf.rejection(r["value"])
        if reason is not None:
            payload = None if r["value"] is None else r["value"].decode("utf-8")
            expected[(r["partition"], r["offset"])] = (reason, payload)
    got = {(r.partition, r.offset): (r.reason, r.payload) for r in jobs.quarantined_messages(spark, tables_dir).collect()}
    assert got == expected


def test_parse_envelope_counts(spark, tables_dir):
    expected = {(p, o): len(bf.person_elements(v) or []) for p, o, v in _log_rows(tables_dir)}
    got = {(r.partition, r.offset): r.people for r in jobs.envelope_report(spark, tables_dir).collect()}
    assert got == expected


def test_only_whole_json_gives_people(spark):
    # Payloads made up for this test: what each gives, and whether the parse reports a loss.
    person = '{"gender": "x"}'
    cases = [
        ('{"results": [%s]}' % person, 1, False),
        (' {"results": [%s, null]} ' % person, 2, False),
        ('{"results": []}', 0, False),
        ('{"a": 1}', 0, False),
        ("", 0, False),
        (None, 0, False),
        ("{'results': [{'gender': 'x'}]}", 0, True),
        ('{"results": [{"phone": NaN}]}', 0, True),
        ('{"results": [%s]} trailing' % person, 0, True),
        ('{"results": [%s]' % person, 0, True),
        ('[{"results": [%s]}]' % person, 0, True),
        ("   ", 0, True),
        ('{"results": [{"name": 3, "gender": "x"}]}', 1, True),
    ]
    rows = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, t string")
    parsed = rows.select("i", parse_envelope("t").alias("e")).collect()
    assert {r.i: (len(r.e.results or []), r.e._corrupt_record is not None) for r in parsed} == {
        i: c[1:] for i, c in enumerate(cases)
    }


def test_null_marker_is_for_null_and_empty_objects_only(spark):
    # Made up for this test: undeclared keys and null fields leave a person without values, yet not null.
    elements = {"null": True, "{}": True, "{ }": True, '{"nat": "GB"}': False, '{"gender": null}': False, '{"name": ""}': False, '{"gender": "x"}': False}
    value = '{"results": [%s]}' % ", ".join(elements)
    log = spark.createDataFrame([(0, 1, value), (0, 2, '{"results": [{}]}')], "partition int, offset bigint, value string")
    got = {(r.offset, r.pos): r.is_null for r in explode_records(log).collect()}
    assert got == {(1, i): v for i, v in enumerate(elements.values())} | {(2, 0): True}


def test_login_values_that_are_not_strings(spark):
    # Made up for the test.
    value = b'{"results":[{"login":{"uuid":123,"username":{"a":1}}},{"login":{"uuid":"123","username":"[x"}},{"login":3}]}'
    log = spark.createDataFrame([("t", 0, 0, value)], "topic string, partition int, offset long, value binary")
    assert {(r.pos, r.uuid, r.username) for r in explode_records(log).collect()} == {(0, None, None), (1, "123", "[x"), (2, None, None)}


def test_is_json(spark):
    cases = {'{"a":1}': True, '{"a":1,"a":2}': True, "3": True, '"x"': True, "null": True, '{"a":1} x': False, "": False, "<html>": False, '1,"b":2': False, '{"a":1},"b":2': False, '{"a":1}],"v":[2': False, "1,2": False, '{"a":': False}
    rows = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r.t: r.ok for r in rows.select("t", is_json(F.col("t")).alias("ok")).collect()} == cases


def test_documents_keep_nulls(spark, tables_dir):
    spec = bf.person_spec()
    expected = Counter()
    for part, off, value in _log_rows(tables_dir):
        for pos, e in enumerate(bf.person_elements(value) or []):
            p = bf.convert(e, spec) if e is not None else {k: None for k in spec}
            expected[(part, off, pos, json.dumps(p, sort_keys=True))] += 1
    got = Counter()
    for r in jobs.person_documents(spark, tables_dir).collect():
        doc = json.loads(r.document)
        assert list(doc) == list(spec)
        got[(r.partition, r.offset, r.pos, json.dumps(doc, sort_keys=True))] += 1
    assert got == expected


def test_document_ids(spark, tables_dir):
    import hashlib

    for r in jobs.person_document_ids(spark, tables_dir).collect():
        text = f"{r.topic}:{r.partition}:{r.offset}:{r.pos}"
        assert r._id == hashlib.sha256(text.encode()).hexdigest()


def test_one_parse_per_plan(spark, tables_dir):
    plan = jobs.flat_people(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
