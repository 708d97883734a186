"""Ids, table splits, length checks and the all-or-nothing relational store."""

from collections import Counter

import bruteforce as bf
from conftest import bag, rows_of
from pyspark.sql import functions as F

from feedloom import jobs
from feedloom.operators.records import flatten_people
from feedloom.operators.relational import assign_ids, length_violations
from feedloom.plans.batch import load_relational
from feedloom.sinks.stores import RelationalStore
from feedloom.sources.log import LOG_SCHEMA, read_log
from feedloom.storage import fresh_dir

LIMITS = {
    "users": [("gender", 10, "gender"), ("first_name", 100, "first"), ("last_name", 100, "last"),
              ("title", 50, "title"), ("email", 255, "email"), ("username", 100, "username")],
    "addresses": [("street_name", 255, "street_name"), ("street_number", 50, "street_number"),
                  ("city", 100, "city"), ("state", 100, "state"), ("country", 100, "country"),
                  ("postcode", 20, "postcode")],
    "logins": [("username", 100, "username")],
    "contacts": [("phone", 50, "phone"), ("cell", 50, "cell")],
}
FLAT = [n for n, _ in bf.FLAT]


def _fresh_flat(tables_dir):
    rows = [(r["partition"], r["offset"], r["value"]) for r in rows_of(tables_dir, "person_log")]
    flat = sorted(bf.flat_people(rows), key=lambda t: t[:3])
    return [(i + 1, dict(zip(FLAT, t[3:]))) for i, t in enumerate(flat)], flat


def test_serial_ids_continue_after_store(spark, tables_dir):
    base = max(r["id"] for t in LIMITS for r in rows_of(tables_dir, t))
    _, flat = _fresh_flat(tables_dir)
    expected = {t[:3]: base + 1 + i for i, t in enumerate(flat)}
    got = {(r.partition, r.offset, r.pos): r.id for r in jobs.ids_after_store(spark, tables_dir).collect()}
    assert got == expected


def test_ids_do_not_depend_on_partitioning(spark, tables_dir):
    log = read_log(spark, f"{tables_dir}/person_log.parquet")
    a = bag(assign_ids(flatten_people(log), 7, bucket_offsets=4).select("partition", "offset", "pos", "id"))
    b = bag(assign_ids(flatten_people(log.repartition(5, "key")), 7).select("partition", "offset", "pos", "id"))
    assert a == b


def _text(v):
    return None if v is None else str(v)


def test_splits(spark, tables_dir):
    people, _ = _fresh_flat(tables_dir)
    for table, fn in [("users", jobs.users_rows), ("addresses", jobs.addresses_rows),
                      ("logins", jobs.logins_rows), ("contacts", jobs.contacts_rows)]:
        expected = Counter((i,) + tuple(_text(p[src]) for _, _, src in LIMITS[table]) for i, p in people)
        assert bag(fn(spark, tables_dir)) == expected, table


def test_check_lengths(spark, tables_dir):
    people, _ = _fresh_flat(tables_dir)
    expected = set()
    for i, p in people:
        for table, cols in LIMITS.items():
            for name, limit, src in cols:
                v = _text(p[src])
                if v is not None and len(v.rstrip(" ")) > limit:
                    expected.add((i, table, name, len(v.rstrip(" ")), limit))
    assert set(tuple(r) for r in jobs.length_check(spark, tables_dir).collect()) == expected


def test_over_long_value_writes_nothing(spark):
    # A made-up message whose gender is longer than the 10 characters the users table allows.
    bad = b'{"results": [{"gender": "unspecified", "name": {"first": "A", "last": "B"}}]}'
    good = b'{"results": [{"gender": "female"}]}'
    log = spark.createDataFrame(
        [(None, good, "t", 0, 0, None, 0), (None, bad, "t", 0, 1, None, 0)], LOG_SCHEMA
    )
    store = RelationalStore(spark, fresh_dir(spark, "test-tables"))
    assert length_violations(assign_ids(flatten_people(log, with_topic=True))).count() == 1
    load = load_relational(store, log)
    assert load.status == "refused"
    assert all(store.read(t).count() == 0 for t in LIMITS)
    ok = load_relational(store, log.where(F.col("offset") == 0))
    assert ok.status == "loaded" and store.read("users").collect()[0].id == 1


def test_append_twice_continues_ids(spark, tables_dir):
    _, flat = _fresh_flat(tables_dir)
    n = len(flat)
    got = bag(jobs.replayed_appends(spark, tables_dir))
    expected = Counter()
    for run in (1, 2):
        for i, t in enumerate(flat):
            expected[(run,) + t[:3] + ((run - 1) * n + i + 1,)] += 1
    assert got == expected


def test_failed_load_is_invisible_and_retry_keeps_ids(spark, tables_dir):
    log = read_log(spark, f"{tables_dir}/person_log.parquet")
    store = RelationalStore(spark, fresh_dir(spark, "test-tables"))

    def stop(table, load_id):
        if table == "addresses":
            raise RuntimeError("stop")

    try:
        load_relational(store, log, on_table_written=stop)
    except RuntimeError:
        pass
    assert all(store.read(t).count() == 0 for t in LIMITS)
    load = load_relational(store, log)
    assert load.first_id == 1
    assert store.read("users").count() == store.read("contacts").count() == load.rows


def test_empty_log_changes_nothing(spark, tables_dir):
    for r in jobs.empty_log_effects(spark, tables_dir).collect():
        assert r.rows_before == r.rows_after, r


def test_incremental_load_reads_each_message_once(spark, tables_dir):
    rows = rows_of(tables_dir, "person_log")
    by_part = {}
    for r in rows:
        by_part.setdefault(r["partition"], []).append(r["offset"])
    first = {p: set(sorted(o)[: len(o) // 2]) for p, o in by_part.items()}
    flat = sorted(bf.flat_people([(r["partition"], r["offset"], r["value"]) for r in rows]), key=lambda t: t[:3])
    run1 = [t[:3] for t in flat if t[1] in first[t[0]]]
    run2 = [t[:3] for t in flat if t[1] not in first[t[0]]]
    expected = {k: (1, i + 1) for i, k in enumerate(run1)}
    expected.update({k: (2, len(run1) + i + 1) for i, k in enumerate(run2)})
    got = {(r.partition, r.offset, r.pos): (r.run, r.id) for r in jobs.incremental_load(spark, tables_dir).collect()}
    assert got == expected
