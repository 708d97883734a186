"""Checks of the stored tables and documents, and document loads."""

import json
from collections import Counter, defaultdict

import bruteforce as bf
from conftest import bag, rows_of

from feedloom import jobs

TABLES = ["users", "addresses", "logins", "contacts"]


def test_store_id_alignment(spark, tables_dir):
    ids = {t: {r["id"] for r in rows_of(tables_dir, t)} for t in TABLES}
    every = set().union(*ids.values())
    expected = {(i,) + tuple(i in ids[t] for t in TABLES) for i in every if not all(i in ids[t] for t in TABLES)}
    assert set(tuple(r) for r in jobs.id_alignment(spark, tables_dir).collect()) == expected


def test_rebuild_flat_people(spark, tables_dir):
    t = {name: {r["id"]: r for r in rows_of(tables_dir, name)} for name in TABLES}
    expected = Counter()
    for i, u in t["users"].items():
        if i in t["addresses"] and i in t["logins"] and i in t["contacts"]:
            a, lg, c = t["addresses"][i], t["logins"][i], t["contacts"][i]
            expected[(i, u["gender"], u["first_name"], u["last_name"], u["title"], u["email"], u["username"],
                      a["street_name"], a["street_number"], a["city"], a["state"], a["country"], a["postcode"],
                      lg["username"], c["phone"], c["cell"])] += 1
    assert bag(jobs.rebuilt_people(spark, tables_dir)) == expected


def test_duplicate_documents(spark, tables_dir):
    groups = defaultdict(list)
    for d in rows_of(tables_dir, "user_information"):
        uuid = (d["login"] or {}).get("uuid")
        if uuid is not None:
            groups[uuid].append(d)
    expected = {(u, len(ds), min(d["_id"] for d in ds),
                 len({d["login"]["username"] for d in ds if d["login"]["username"] is not None}))
                for u, ds in groups.items() if len(ds) > 1}
    assert set(tuple(r) for r in jobs.duplicated_documents(spark, tables_dir).collect()) == expected


def test_reconcile_stores(spark, tables_dir):
    c = defaultdict(lambda: [0, 0, 0])
    for r in rows_of(tables_dir, "users"):
        c[r["username"]][0] += 1
    for r in rows_of(tables_dir, "logins"):
        c[r["username"]][1] += 1
    for d in rows_of(tables_dir, "user_information"):
        c[(d["login"] or {}).get("username")][2] += 1
    got = {r.username: [r.users_rows, r.logins_rows, r.documents] for r in jobs.username_reconciliation(spark, tables_dir).collect()}
    assert got == dict(c)


def _repair(v):
    import re

    if v == "NaN":
        return None
    m = re.fullmatch(r"(-?[0-9]+)\.0", v) if v is not None else None
    return m.group(1) if m else v


def test_repair_float_numbers(spark, tables_dir):
    expected = {(r["id"], _repair(r["street_number"]), _repair(r["postcode"])) for r in rows_of(tables_dir, "addresses")}
    assert set(tuple(r) for r in jobs.repaired_addresses(spark, tables_dir).collect()) == expected


def test_document_load_and_upsert(spark, tables_dir):
    new = jobs.document_store_load(spark, tables_dir).collect()
    n_people = sum(len(bf.person_elements(r["value"]) or []) for r in rows_of(tables_dir, "person_log"))
    assert len(new) == n_people == len({r._id for r in new})
    stored = rows_of(tables_dir, "user_information")
    merged = jobs.documents_upsert(spark, tables_dir).collect()
    assert len(merged) == len({d["_id"] for d in stored} | {r._id for r in new})
    doc = json.loads(merged[0].document)
    assert list(doc) == ["gender", "name", "location", "email", "login", "dob", "registered", "phone", "cell"]


def test_load_counts(spark, tables_dir):
    rows = rows_of(tables_dir, "person_log")
    n = sum(len(bf.person_elements(r["value"]) or []) for r in rows)
    got = dict((r.sink, r.rows) for r in jobs.sink_counts(spark, tables_dir).collect())
    assert got["archive"] == sum(r["value"] is not None for r in rows)
    assert got["documents"] == n
    assert {got[t] for t in TABLES} in ({n}, {0})


def test_create_tables_is_idempotent(spark, tables_dir):
    rows = sorted(tuple(r) for r in jobs.declared_store_tables(spark, tables_dir).collect())
    assert len(rows) == 7 + 7 + 2 + 3
    assert ("users", 2, "gender", "varchar", 10) in rows and ("logins", 1, "id", "bigint", None) in rows
