"""Log audits checked against direct Python computations over the same rows."""

import json
from collections import Counter, defaultdict

import bruteforce as bf
from conftest import bag, rows_of

from feedloom import jobs
from feedloom.operators.audit import flagged_people, undeclared_fields


def test_partition_offsets(spark, tables_dir):
    groups = defaultdict(list)
    for r in rows_of(tables_dir, "person_log"):
        groups[(r["topic"], r["partition"])].append(r)
    got = {(r.topic, r.partition): tuple(r)[2:] for r in jobs.log_partition_offsets(spark, tables_dir).collect()}
    for k, rs in groups.items():
        offs = [r["offset"] for r in rs]
        times = [r["timestamp"] for r in rs]
        n, lo, hi, nxt, t0, t1 = got[k]
        assert (n, lo, hi, nxt) == (len(rs), min(offs), max(offs), max(offs) + 1)
        assert (t0.replace(tzinfo=None), t1.replace(tzinfo=None)) == (min(times).replace(tzinfo=None), max(times).replace(tzinfo=None))


def test_late_messages(spark, tables_dir):
    groups = defaultdict(list)
    for r in rows_of(tables_dir, "person_log"):
        groups[(r["topic"], r["partition"])].append(r)
    expected = {}
    for rs in groups.values():
        rs.sort(key=lambda r: r["offset"])
        best = None
        for r in rs:
            if best is not None and r["timestamp"] < best:
                expected[(r["partition"], r["offset"])] = int((best - r["timestamp"]).total_seconds() * 1_000_000)
            best = r["timestamp"] if best is None else max(best, r["timestamp"])
    got = {(r.partition, r.offset): r.behind_us for r in jobs.log_late_messages(spark, tables_dir).collect()}
    assert got == expected


def test_late_messages_across_buckets(spark):
    from datetime import datetime, timedelta

    from feedloom.operators.audit import late_messages
    from feedloom.sources.log import LOG_SCHEMA

    t = datetime(2026, 5, 1)
    rows = [(None, b"x", "t", 0, o, t + timedelta(seconds=o), 0) for o in range(40)]
    rows[25] = (None, b"x", "t", 0, 25, t, 0)  # made up: a row 25 s behind the ones before it
    got = late_messages(spark.createDataFrame(rows, LOG_SCHEMA), bucket_offsets=8).collect()
    assert [(r.offset, r.behind_us) for r in got] == [(25, 24_000_000)]


def test_repeated_payloads(spark, tables_dir):
    first = {}
    expected = {}
    for r in sorted(rows_of(tables_dir, "person_log"), key=lambda r: (r["partition"], r["offset"])):
        if r["value"] is None:
            continue
        k = r["value"]
        if k in first:
            expected[(r["partition"], r["offset"])] = first[k]
        else:
            first[k] = (r["partition"], r["offset"])
    got = {(r.partition, r.offset): (r.first_partition, r.first_offset)
           for r in jobs.log_repeated_payloads(spark, tables_dir).collect()}
    assert got == expected


def test_producer_volume(spark, tables_dir):
    rows = rows_of(tables_dir, "person_log")
    msgs, ppl = Counter(), Counter()
    for r in rows:
        k = None if r["key"] is None else r["key"].decode()
        msgs[k] += 1
        ppl[k] += len(bf.person_elements(r["value"]) or [])
    got = {r.producer: (r.messages, r.people, r.share) for r in jobs.log_producer_volume(spark, tables_dir).collect()}
    assert set(got) == set(msgs)
    for k in msgs:
        assert got[k][:2] == (msgs[k], ppl[k])
        assert abs(got[k][2] - msgs[k] / len(rows)) < 1e-12


def _people(tables_dir):
    spec = bf.person_spec()
    for r in rows_of(tables_dir, "person_log"):
        for e in bf.person_elements(r["value"]) or []:
            yield bf.convert(e, spec) if e is not None else None


def _get(p, path):
    return bf.leaf(p, path)


def test_repeated_usernames(spark, tables_dir):
    people, uuids = Counter(), defaultdict(set)
    for p in _people(tables_dir):
        u, i = _get(p, "login.username"), _get(p, "login.uuid")
        if u is not None and i is not None:
            people[u] += 1
            uuids[u].add(i)
    expected = {(u, people[u], len(uuids[u])) for u in people if len(uuids[u]) > 1}
    assert set(tuple(r) for r in jobs.usernames_with_several_uuids(spark, tables_dir).collect()) == expected


def test_people_per_country_and_estimates(spark, tables_dir):
    people, uuids, names = Counter(), defaultdict(set), defaultdict(set)
    all_uuids, with_uuid = set(), 0
    for p in _people(tables_dir):
        c = _get(p, "location.country")
        people[c] += 1
        if _get(p, "login.uuid") is not None:
            uuids[c].add(_get(p, "login.uuid"))
            all_uuids.add(_get(p, "login.uuid"))
            with_uuid += 1
        if _get(p, "login.username") is not None:
            names[c].add(_get(p, "login.username"))
    got = {r.country: (r.people, r.distinct_uuids) for r in jobs.country_counts(spark, tables_dir).collect()}
    assert got == {c: (people[c], len(uuids[c])) for c in people}
    est = {r.country: r.approx_usernames for r in jobs.country_usernames_estimate(spark, tables_dir).collect()}
    assert set(est) == set(people)
    for c, v in est.items():
        assert abs(v - len(names[c])) <= 0.05 * len(names[c])
    row = jobs.distinct_people_estimate(spark, tables_dir).collect()[0]
    assert row.people == with_uuid
    assert abs(row.approx_uuids - len(all_uuids)) <= 0.02 * len(all_uuids)


def test_payload_size_quantiles(spark, tables_dir):
    sizes = sorted(len(r["value"]) for r in rows_of(tables_dir, "person_log") if r["value"] is not None)
    n = len(sizes)
    got = {r.q: r.bytes for r in jobs.log_payload_size_quantiles(spark, tables_dir).collect()}
    assert got[1.0] == sizes[-1]
    for q in (0.5, 0.9, 0.99):
        ranks = [i + 1 for i, s in enumerate(sizes) if s == got[q]]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_postcode_schema_diff(spark, tables_dir):
    rows = [(r["partition"], r["offset"], r["value"]) for r in rows_of(tables_dir, "person_log")]
    text = {t[:3]: t[12] for t in bf.flat_people(rows)}
    ints = {t[:3]: t[12] for t in bf.flat_people(rows, int_postcode=True)}
    expected = {k: (text[k], ints[k]) for k in text
                if (text[k] is None) != (ints[k] is None) or (text[k] is not None and text[k] != str(ints[k]))}
    got = {(r.partition, r.offset, r.pos): (r.postcode_text, r.postcode_int)
           for r in jobs.postcode_differences(spark, tables_dir).collect()}
    assert got == expected


STRUCTS = ["name", "location", "location.street", "location.coordinates", "location.timezone", "login", "dob",
           "registered"]
INTS = ["location.street.number", "location.postcode", "dob.age", "registered.age"]


def _raw(e, path):
    cur = e
    for part in path.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return None, False
        cur = cur[part]
    return cur, True


def test_flagged_people(spark, tables_dir):
    expected = set()
    for r in rows_of(tables_dir, "person_log"):
        for pos, e in enumerate(bf.person_elements(r["value"]) or []):
            if e is None:
                continue
            for path in STRUCTS + INTS:
                v, present = _raw(e, path)
                if not present or v is None:
                    continue
                fits = isinstance(v, dict) if path in STRUCTS else bf._int(v) is not None
                if not fits:
                    expected.add((r["partition"], r["offset"], pos, path, json.dumps(v, sort_keys=True)))
    got = {(r.partition, r.offset, r.pos, r.path, json.dumps(json.loads(r.raw), sort_keys=True))
           for r in jobs.integer_schema_losses(spark, tables_dir).collect()}
    assert got == expected


DECLARED = {
    "": ["gender", "name", "location", "email", "login", "dob", "registered", "phone", "cell"],
    "name": ["title", "first", "last"],
    "location": ["street", "city", "state", "country", "postcode", "coordinates", "timezone"],
    "location.street": ["number", "name"],
    "location.coordinates": ["latitude", "longitude"],
    "location.timezone": ["offset", "description"],
    "login": ["uuid", "username"],
    "dob": ["date", "age"],
    "registered": ["date", "age"],
}


def undeclared(rows):
    msgs, occ = defaultdict(set), Counter()
    for r in rows:
        try:
            doc = bf.loads(r["value"].decode())
        except (AttributeError, ValueError):
            continue
        if not isinstance(doc, dict):
            continue
        ident = (r["partition"], r["offset"])
        for k in doc:
            if k != "results":
                msgs[("envelope", k)].add(ident)
                occ[("envelope", k)] += 1
        res = doc.get("results")
        for e in res if isinstance(res, list) else []:
            if not isinstance(e, dict):
                continue
            for path, keys in DECLARED.items():
                obj, present = (e, True) if path == "" else _raw(e, path)
                if not isinstance(obj, dict):
                    continue
                for k in obj:
                    if k not in keys:
                        f = f"{path}.{k}" if path else k
                        msgs[("person", f)].add(ident)
                        occ[("person", f)] += 1
    return {(lv, f, len(msgs[(lv, f)]), occ[(lv, f)]) for lv, f in msgs}


def test_undeclared_fields(spark, tables_dir):
    expected = undeclared(rows_of(tables_dir, "person_log"))
    assert set(tuple(r) for r in jobs.log_undeclared_fields(spark, tables_dir).collect()) == expected


def test_undeclared_fields_of_messages_with_repeated_keys(spark):
    # Payloads made up for the test.
    payloads = [
        '{"results":[{"dob":{"age":3,"day":1},"a":1,"a":2},null,{"location":{"street":{"no":1},"zip":{"x":1}}}],"info":{}}',
        '{"results":[{"old":1}],"x":1,"x":"{}","results":[{"new":1,"name":"{\\"foo\\":1}"}]}',
        '{"x":1,"x":2', '["x"]', '{"x":1,"x":2},"y":3', '{"plain":1,"results":[{"Gender":"f"},7]}',
    ]
    rows = [{"partition": 0, "offset": i, "value": p.encode()} for i, p in enumerate(payloads)]
    log = spark.createDataFrame([("t", *r.values()) for r in rows], "topic string, partition int, offset long, value binary")
    assert {tuple(r) for r in undeclared_fields(log).collect()} == undeclared(rows)


def test_log_scan_and_decode(spark, tables_dir):
    rows = rows_of(tables_dir, "person_log")
    assert jobs.scan_log(spark, tables_dir).count() == len(rows)
    got = {(r.partition, r.offset): r.json_value for r in jobs.decoded_payloads(spark, tables_dir).collect()}
    assert got == {(r["partition"], r["offset"]): None if r["value"] is None else r["value"].decode() for r in rows}


def test_archive_keeps_every_payload(spark, tables_dir):
    rows = rows_of(tables_dir, "person_log")
    expected = Counter(r["value"].decode() for r in rows if r["value"] is not None and b"\n" not in r["value"])
    assert bag(jobs.raw_archive(spark, tables_dir)) == Counter({(k,): v for k, v in expected.items()})


def test_flagged_people_of_a_message_with_repeated_keys(spark):
    # A payload made up for the test.
    payload = b'{"results":[{"dob":3,"a":1,"a":2}]}'
    log = spark.createDataFrame([(0, 0, payload)], "partition int, offset long, value binary").selectExpr("'t' as topic", "*")
    assert [tuple(r) for r in flagged_people(log).collect()] == [(0, 0, 0, "dob", "3")]
