"""Repairs, histories, copies and whole runs of the stores, each against a plain-Python statement of it."""

import json
from collections import Counter, defaultdict
from datetime import timedelta

import bruteforce as bf
import pytest
from conftest import bag, rows_of
from pyspark.sql import functions as F
from test_stores import _repair

from feedloom import jobs
from feedloom.operators.document_history import document_changes
from feedloom.operators.store_repair import id_origins
from feedloom.people import FLAT_COLUMNS, PERSON_FIELDS, STORE_TABLES, TABLE_ORDER
from feedloom.plans.feed import Feed
from feedloom.sinks import catalog
from feedloom.sinks.stores import DocumentStore
from feedloom.sources.log import read_log, read_log_stream
from feedloom.storage import fresh_dir
from feedloom.streaming.late import LateMessages, watch

LIMITS = {src: limit for t in TABLE_ORDER for _, limit, src in STORE_TABLES[t]}


def stored_values(person):
    """The store's fourteen text values of a person, in the order of the four tables."""
    p = bf.convert(person, bf.person_spec()) if person is not None else None
    flat = {name: bf.leaf(p, path) for name, path in FLAT_COLUMNS}
    flat["street_number"] = None if flat["street_number"] is None else str(flat["street_number"])
    order = [src for t in ("users", "addresses", "contacts") for _, _, src in STORE_TABLES[t]]
    return tuple(flat[c] for c in order), all(v is None or len(v.rstrip(" ")) <= LIMITS[c] for c, v in flat.items())


def loaded(value):
    """Values of each person that a message brings into the stores: none if one of them is over-long."""
    people = [stored_values(e) for e in bf.person_elements(value) or []]
    return [v for v, _ in people] if all(fits for _, fits in people) else []


def test_cleaned_store(spark, tables_dir):
    tables = {t: sorted(rows_of(tables_dir, t), key=lambda r: r["id"]) for t in TABLE_ORDER}
    found, longest = {}, max(map(len, tables.values()))
    for n in range(longest):
        person = []
        for t in TABLE_ORDER:
            row = tables[t][n] if n < len(tables[t]) else {}
            person += [_repair(row.get(c)) if c in ("street_number", "postcode") else row.get(c) for c, _, _ in STORE_TABLES[t]]
        found.setdefault(tuple(person), []).append(n)
    want = {(i, *p, len(n)) for i, (p, n) in enumerate(found.items(), 1)}
    got = {tuple(r) for r in jobs.cleaned_store(spark, tables_dir).collect()}
    assert got == want and sum(r[-1] for r in got) == longest


def origins(tables, ledger):
    entries = {(e["load_no"], e["topic"], e["partition"], e["offset"]): e for e in ledger}
    covered = defaultdict(list)
    for key, e in entries.items():
        for t in TABLE_ORDER:
            for pos in range(e["people"]):
                covered[t, e[f"{t}_id"] + pos].append((*key, pos))
    return Counter((t, i, *c) for t in TABLE_ORDER for i in tables[t] for c in covered[t, i] or [(None,) * 5])


def test_id_origins(spark, tables_dir):
    tables = {t: [r["id"] for r in rows_of(tables_dir, t)] for t in TABLE_ORDER}
    assert bag(jobs.stored_id_origins(spark, tables_dir)) == origins(tables, rows_of(tables_dir, "store_loads"))


def test_id_origins_of_long_overlapping_and_repeated_entries(spark):
    # Made up for the test: entries over several ranges of ids, one inside another, one logged twice.
    entry = lambda load, people, first: dict(load_no=load, topic="t", partition=0, offset=load, people=people, **{f"{t}_id": first for t in TABLE_ORDER})
    ledger = [entry(1, 5000, 10), entry(2, 3, 1500), entry(2, 3, 1500), entry(3, 0, 20), entry(4, 2, 9000)]
    ids = {t: [5, 10, 1501, 5009, 5010, 9001] for t in TABLE_ORDER}
    frames = {t: spark.createDataFrame([(i,) for i in ids[t]], "id long") for t in TABLE_ORDER}
    schema = "load_no long, topic string, partition int, offset long, people int, " + ", ".join(f"{t}_id long" for t in TABLE_ORDER)
    names = [c.split()[0] for c in schema.split(", ")]
    assert bag(id_origins(frames, spark.createDataFrame([tuple(e[n] for n in names) for e in ledger], schema))) == origins(ids, ledger)


def _versions(tables_dir):
    by_id = defaultdict(dict)
    for r in rows_of(tables_dir, "document_loads"):
        by_id[r["_id"]][r["load_no"]] = {f: r[f] for f in PERSON_FIELDS}
    return {k: sorted(v.items()) for k, v in by_id.items()}


def test_compacted_documents(spark, tables_dir):
    got = {(r._id, r.load_no): json.loads(r.document) for r in jobs.compacted_documents(spark, tables_dir).collect()}
    assert got == {(k, v[-1][0]): v[-1][1] for k, v in _versions(tables_dir).items()}


def test_compaction_keeps_later_loads(spark):
    docs = DocumentStore(spark, fresh_dir(spark, "documents"))
    load = lambda *rows: docs.write(spark.createDataFrame(list(rows), "_id string, document string"))
    found = lambda: {tuple(r) for r in docs.read(with_version=True).collect()}
    load(("a", "1"), ("b", "1")), load(("a", "2"))
    for _ in range(2):
        docs.compact()
        assert found() == {("a", "2", 2), ("b", "1", 1)}
    assert "Exchange" not in docs.read()._jdf.queryExecution().executedPlan().toString()
    last = load(("b", "3"), ("c", "3"))
    assert found() == {("a", "2", 2), ("b", "3", last), ("c", "3", last)}
    docs.compact()
    assert found() == {("a", "2", 2), ("b", "3", last), ("c", "3", last)}


@pytest.mark.parametrize("loads_per_bucket", [1 << 10, 2])
def test_document_changes(spark, tables_dir, loads_per_bucket):
    want = Counter()
    for key, versions in _versions(tables_dir).items():
        for (_, old), (load, new) in zip(versions, versions[1:]):
            for f in PERSON_FIELDS:
                if old[f] != new[f]:
                    want[key, load, f, *(json.dumps(v) if isinstance(v, dict) else v for v in (old[f], new[f]))] += 1
    kept = lambda v: json.dumps(json.loads(v)) if v is not None and v.startswith("{") else v
    got = document_changes(spark.read.parquet(f"{tables_dir}/document_loads.parquet"), loads_per_bucket).collect()
    assert Counter((r._id, r.load_no, r.field, kept(r.old_value), kept(r.new_value)) for r in got) == want and want


@pytest.mark.parametrize("fmt", ["orc", "json"])
def test_exported_stores_arrive_once(spark, data_root, fmt):
    tables_dir, path = f"{data_root}/odd", fresh_dir(spark, "export")
    for _ in range(2):
        got = {(r.store, r.row_id): json.loads(r.record) for r in jobs.exported_stores(spark, tables_dir, fmt, path=path).collect()}
    want = {(t, str(r["_id" if t == "user_information" else "id"])): r for t in [*TABLE_ORDER, "user_information"] for r in rows_of(tables_dir, t)}
    assert got == want


def test_restored_people(spark, tables_dir):
    want = Counter(p for r in rows_of(tables_dir, "person_log") for p in loaded(r["value"]))
    assert bag(jobs.restored_people(spark, tables_dir)) == want


def _late(rows):
    want, highest = set(), {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        key = (r["topic"], r["partition"])
        if key in highest and r["timestamp"] < highest[key] - timedelta(minutes=15):
            want.add((*key, r["offset"], r["timestamp"].replace(tzinfo=None), (highest[key] - timedelta(minutes=15)).replace(tzinfo=None)))
        highest[key] = max(highest.get(key, r["timestamp"]), r["timestamp"])
    return want


def test_late_messages_wherever_the_log_is_cut(spark, data_root):
    tables_dir, path = f"{data_root}/sf0.1", fresh_dir(spark, "log")
    want = _late(rows_of(tables_dir, "person_log"))
    text = lambda df: {(r.topic, r.partition, r.offset, r.timestamp, r.watermark) for r in df.collect()}
    assert want and text(jobs.streamed_late_messages(spark, tables_dir)) == want
    log, root = read_log(spark, f"{tables_dir}/person_log.parquet"), fresh_dir(spark, "late")
    for low, high in ((0, 7), (7, 100), (100, 10**9)):  # each run restarts from the checkpoint
        log.where((F.col("offset") >= low) & (F.col("offset") < high)).coalesce(1).write.mode("append").parquet(path)
        watch(read_log_stream(spark, path), LateMessages(root), f"{root}/checkpoint").awaitTermination()
    assert text(LateMessages(root).read(spark)) == want


def _attempts(tables_dir):
    found = {}
    for r in rows_of(tables_dir, "api_responses"):
        try:
            whole = r["body"] is not None and (bf.loads(r["body"]), True)[1]
        except ValueError:
            whole = False
        reason = ("no_response" if r["status"] is None else "http_status" if r["status"] != 200 else
                  "no_body" if r["body"] is None else None if whole else "not_json")
        found[r["request_id"], r["attempt"]] = (r, reason)
    return found


def test_unpublished_attempts(spark, tables_dir):
    found = _attempts(tables_dir)
    ok = {request for (request, _), (_, reason) in found.items() if reason is None}
    want = {(k, a): (reason, k in ok, r["url"], r["error"]) for (k, a), (r, reason) in found.items() if reason}
    got = jobs.unpublished_attempts(spark, tables_dir).collect()
    assert {(r.request_id, r.attempt): (r.reason, r.recovered, r.url, r.error) for r in got} == want and len(got) == len(want)


def test_whole_run_loads_each_message_once(spark, data_root):
    tables_dir = f"{data_root}/odd"
    responses = jobs.table(spark, tables_dir, "api_responses")
    want = {(k, a, pos): values for (k, a), (r, reason) in _attempts(tables_dir).items() if not reason
            for pos, values in enumerate(loaded(r["body"].encode()))}
    feed = Feed(spark, fresh_dir(spark, "feed"))
    feed.run(responses.where("request_id % 2 = 0"))
    for _ in range(2):  # the second run finds nothing new
        feed.run(responses)
    got = feed.people().collect()
    assert {(r.request_id, r.attempt, r.pos): tuple(r)[4:-1] for r in got} == want and len(got) == len(want)
    assert sorted(r.id for r in got) == list(range(1, len(got) + 1))


def test_catalog_tables_keep_their_rows(spark):
    database = "people_kept"
    catalog.create_tables(spark, database)
    spark.sql(f"INSERT INTO {database}.logins VALUES (1, 'made_up')")
    catalog.create_tables(spark, database)
    assert [tuple(r) for r in spark.table(f"{database}.logins").collect()] == [(1, "made_up")]
    with pytest.raises(Exception, match="(?i)length|limit"):
        spark.sql(f"INSERT INTO {database}.logins VALUES (2, repeat('x', 101))")
