"""Profiles, identities, pseudonyms, outages and matches between stores, each against plain Python."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import bruteforce as bf
import pytest
from conftest import bag, rows_of
from test_stores import _repair

from feedloom import jobs
from feedloom.operators.identity import connected, people_master
from feedloom.operators.matching import match_documents
from feedloom.operators.profile import leaf_paths, profile_people
from feedloom.operators.pseudonyms import HIDDEN, pseudonymise, token
from feedloom.people import FLAT_COLUMNS, STORE_TABLES, TABLE_ORDER
from feedloom.sources.log import LOG_SCHEMA


def converted(rows):
    """Each person of a log, with their message and place."""
    for r in rows:
        for pos, e in enumerate(bf.person_elements(r["value"]) or []):
            yield r, pos, bf.convert(e, bf.person_spec()) if e is not None else None


def test_profile(spark, tables_dir):
    people = [p for _, _, p in converted(rows_of(tables_dir, "person_log"))]
    want = set()
    for path in leaf_paths():
        values = Counter(str(v) for p in people if (v := bf.leaf(p, path)) is not None)
        n, lengths = sum(values.values()), [len(v) for v in values]
        top = min(values, key=lambda v: (-values[v], v), default=None)
        want.add((path, n, len(people) - n, len(values), min(lengths, default=None), max(lengths, default=None), top, values[top]))
    assert len(want) == 23 and {tuple(r) for r in jobs.field_profile(spark, tables_dir).collect()} == want


def test_profile_of_an_empty_log(spark):
    rows = profile_people(spark.createDataFrame([], LOG_SCHEMA)).collect()
    assert len(rows) == 23 and {tuple(r)[1:] for r in rows} == {(0, 0, 0, None, None, None, 0)}


def masters(rows):
    """Records put together by repeated merging of groups that share an identifier."""
    records = [((r["topic"], r["partition"], r["offset"], pos), r["timestamp"], p) for r, pos, p in converted(rows)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for i, (_, _, p) in enumerate(records):
        uuid, email = bf.leaf(p, "login.uuid"), bf.leaf(p, "email")
        if uuid and uuid.strip(" "):
            parent[root(i)] = root(("uuid", uuid))
        if email and email.strip(" "):
            parent[root(i)] = root(("email", email.strip(" ").encode().lower()))
    groups = defaultdict(list)
    for i, record in enumerate(records):
        groups[root(i)].append(record)
    for group in groups.values():
        place, at, p = max(group, key=lambda x: (x[1], x[0]))
        flat = [bf.leaf(p, path) for _, path in FLAT_COLUMNS]
        yield (min(x[0] for x in group), len(group), min(x[1] for x in group), at, bf.leaf(p, "login.uuid"), *flat)


def test_people_master(spark, tables_dir):
    places = {r["_id"]: (r["topic"], r["partition"], r["offset"], r["pos"]) for r in jobs.person_document_ids(spark, tables_dir).collect()}
    got = Counter((places[r[0]], *r[1:2], *r[4:]) for r in map(tuple, jobs.known_people(spark, tables_dir).collect()))
    assert got == Counter((*m[:2], *m[4:]) for m in masters(rows_of(tables_dir, "person_log")))


def test_people_linked_only_through_others(spark):
    # People made up for the test: a and c share nothing with each other, but both with b.
    people = [("u1", "A@x "), ("u2", "a@x"), ("u2", "c@x"), (" ", None), (None, " "), ("U1", None)]
    start = datetime(2024, 1, 1)
    rows = [(None, json.dumps({"results": [{"email": e, "login": {"uuid": u}}]}).encode(), "t", 0, i, start - timedelta(days=i), 0) for i, (u, e) in enumerate(people)]
    names = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    log = spark.createDataFrame([dict(zip(names, r)) for r in rows], LOG_SCHEMA)
    found = people_master(log).orderBy("records", "uuid").collect()
    assert [(r.records, r.uuid, r.email) for r in found] == [(1, None, " "), (1, " ", None), (1, "U1", None), (3, "u1", "A@x ")]


def test_connected_follows_long_chains(spark):
    chain = [(f"n{(i * 37) % 101:03}", f"n{((i + 1) * 37) % 101:03}") for i in range(100)]
    rows = connected(spark.createDataFrame([*chain, ("x", "y"), ("z", "z")], "a string, b string")).collect()
    assert len(rows) == 103 and {r.root for r in rows if r.node[0] == "n"} == {"n000"}
    assert sorted((r.node, r.root) for r in rows if r.node[0] != "n") == [("x", "x"), ("y", "x")]


def test_pseudonyms(spark, tables_dir):
    secret = b"made up for this test"
    names = ["partition", "offset", "pos", *(n for n, _ in FLAT_COLUMNS)]
    want = Counter()
    for row in bf.flat_people([(r["partition"], r["offset"], r["value"]) for r in rows_of(tables_dir, "person_log")]):
        want[tuple(token(secret, n, str(v)) if n in HIDDEN and v is not None else v for n, v in zip(names, row))] += 1
    found = jobs.pseudonymous_people(spark, tables_dir, secret)
    assert found.columns == names and bag(found) == want
    limits = {source: limit for t in TABLE_ORDER for _, limit, source in STORE_TABLES[t]}
    assert all(len(token(secret, n, "x")) <= limits[n] for n in HIDDEN)


def test_pseudonyms_depend_on_the_secret(spark, data_root):
    assert token(b"a" * 16, "first", "Ann") != token(b"b" * 16, "first", "Ann") != token(b"b" * 16, "last", "Ann")
    with pytest.raises(ValueError):
        pseudonymise(jobs.flat_people(spark, f"{data_root}/odd"), b"short")


def outages(responses, ok):
    attempts = {(r["request_id"], r["attempt"]): r["requested_at"] for r in responses}
    good = {attempts[k] for k in ok}
    found, run = [], []
    for at in [*sorted(set(attempts.values())), None]:
        if at is None or at in good:
            if run:
                mine = [k for k, t in attempts.items() if t in run]
                found.append((run[0], run[-1], at, len(mine), len({k[0] for k in mine})))
            run = []
        else:
            run.append(at)
    return Counter(found)


def values_of_document(d):
    flat = {name: bf.leaf(d, path) for name, path in FLAT_COLUMNS}
    return tuple(None if (v := flat[s]) is None else str(v) for t in TABLE_ORDER for _, _, s in STORE_TABLES[t])


def pairs_of(tables, documents):
    people, docs, want = defaultdict(list), defaultdict(list), Counter()
    tables = {t: sorted(tables[t], key=lambda r: r["id"]) for t in TABLE_ORDER}
    for n in range(max(map(len, tables.values()))):
        rows = [tables[t][n] if n < len(tables[t]) else {} for t in TABLE_ORDER]
        values = (_repair(r.get(c)) if c in ("street_number", "postcode") else r.get(c) for t, r in zip(TABLE_ORDER, rows) for c, _, _ in STORE_TABLES[t])
        people[tuple(values)].append(tuple(r.get("id") for r in rows))
    for d in sorted(documents, key=lambda d: d["_id"]):
        docs[values_of_document(d)].append(d["_id"])
    for values in people.keys() | docs.keys():
        mine, theirs = people[values], docs[values]
        for i in range(max(len(mine), len(theirs))):
            want[(*(mine[i] if i < len(mine) else (None,) * 4), theirs[i] if i < len(theirs) else None)] += 1
    return want


def test_matched_stores(spark, tables_dir):
    want = pairs_of({t: rows_of(tables_dir, t) for t in TABLE_ORDER}, rows_of(tables_dir, "user_information"))
    assert bag(jobs.matched_stores(spark, tables_dir)) == want


def test_copies_match_in_order(spark, data_root):
    # Every document and every stored row of the odd tables, three times under other ids.
    tables = {t: jobs.table(spark, f"{data_root}/odd", t) for t in TABLE_ORDER}
    tables = {t: df.selectExpr("explode(array(0, 1000000, 2000000)) as more", "*").selectExpr("id + more as id", *df.columns[1:]) for t, df in tables.items()}
    docs = jobs.table(spark, f"{data_root}/odd", "user_information")
    docs = docs.selectExpr("explode(array('', 'b', 'a')) as more", "*").selectExpr("concat(_id, more) as _id", *docs.columns[1:])
    want = pairs_of({t: [r.asDict() for r in df.collect()] for t, df in tables.items()}, [r.asDict(recursive=True) for r in docs.collect()])
    assert bag(match_documents(tables, docs)) == want
