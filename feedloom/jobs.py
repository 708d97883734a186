"""Ready-made jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet dataset per table (``person_log.parquet``, ``api_responses.parquet``,
``users.parquet``, ``addresses.parquet``, ``logins.parquet``, ``contacts.parquet``,
``user_information.parquet``). Jobs that write (archives, stores, streams) write into a fresh
folder under the session's shared checkpoint location and return what they read back from it.
"""

from __future__ import annotations

import secrets
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.payload import int_as_text
from feedloom.operators import audit, store_checks, store_repair
from feedloom.operators.document_history import document_changes
from feedloom.operators.documents import nested_documents, stored_documents, with_document_id
from feedloom.operators.identity import people_master
from feedloom.operators.matching import match_documents
from feedloom.operators.profile import profile_people
from feedloom.operators.pseudonyms import pseudonymise
from feedloom.operators.records import (
    explode_records, flat_columns, flatten_people, parsed_messages, people, people_of, refused_values,
)
from feedloom.operators.relational import assign_ids, length_violations, number_rows, rebuild_flat, split_all
from feedloom.people import TABLE_ORDER
from feedloom.plans.batch import load_documents, load_flat, load_relational, new_rows
from feedloom.plans.feed import Feed
from feedloom.sinks import catalog
from feedloom.sinks.archive import log_from_archive, read_archive, write_archive, write_framed
from feedloom.sinks.export import Target, records
from feedloom.sinks.stores import DOC_SCHEMA, DocumentStore, RelationalStore
from feedloom.sources import api
from feedloom.sources.log import LOG_SCHEMA, publish, read_log, read_log_stream, with_event_time
from feedloom.storage import fresh_dir, read_or_empty
from feedloom.streaming.fanout import Fanout, drain, quarantine_rows
from feedloom.streaming.late import LateMessages, watch


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def log_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, f"{tables_dir}/person_log.parquet")


def store_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: table(spark, tables_dir, t) for t in TABLE_ORDER}


# ---- the log ---------------------------------------------------------------------------


def scan_log(spark, tables_dir):
    """Every log row once, with the log's own columns."""
    return log_of(spark, tables_dir)


def decoded_payloads(spark, tables_dir):
    """partition, offset and the payload text of every message."""
    return with_event_time(log_of(spark, tables_dir)).drop("event_time")


def payloads_with_event_time(spark, tables_dir):
    """partition, offset, payload text and the record time as event_time."""
    return with_event_time(log_of(spark, tables_dir))


def log_partition_offsets(spark, tables_dir):
    return audit.partition_offsets(log_of(spark, tables_dir))


def log_late_messages(spark, tables_dir):
    return audit.late_messages(log_of(spark, tables_dir))


def log_repeated_payloads(spark, tables_dir):
    return audit.repeated_payloads(log_of(spark, tables_dir))


def log_producer_volume(spark, tables_dir):
    return audit.producer_volume(log_of(spark, tables_dir))


def log_payload_size_quantiles(spark, tables_dir):
    return audit.payload_size_quantiles(log_of(spark, tables_dir))


def log_undeclared_fields(spark, tables_dir):
    return audit.undeclared_fields(log_of(spark, tables_dir))


# ---- people ----------------------------------------------------------------------------


def exploded_records(spark, tables_dir):
    return explode_records(log_of(spark, tables_dir))


def flat_people(spark, tables_dir):
    """One flat row per person under the text-postcode schema."""
    return flatten_people(log_of(spark, tables_dir))


def flat_people_int_postcode(spark, tables_dir):
    """One flat row per person under the integer-postcode schema."""
    return flatten_people(log_of(spark, tables_dir), int_postcode=True)


def text_numbers(spark, tables_dir):
    """Integer street numbers and postcodes as the text the tables store."""
    flat = flatten_people(log_of(spark, tables_dir), int_postcode=True)
    return flat.select(
        "partition", "offset", "pos",
        int_as_text(F.col("street_number")).alias("street_number_text"),
        int_as_text(F.col("postcode")).alias("postcode_text"),
    )


def person_documents(spark, tables_dir):
    return nested_documents(people(log_of(spark, tables_dir)))


def person_document_ids(spark, tables_dir):
    return with_document_id(people(log_of(spark, tables_dir))).select("topic", "partition", "offset", "pos", "_id")


def integer_schema_losses(spark, tables_dir):
    return audit.flagged_people(log_of(spark, tables_dir))


def postcode_differences(spark, tables_dir):
    return audit.postcode_schema_diff(log_of(spark, tables_dir))


def usernames_with_several_uuids(spark, tables_dir):
    return audit.repeated_usernames(log_of(spark, tables_dir))


def country_counts(spark, tables_dir):
    return audit.people_per_country(log_of(spark, tables_dir))


def country_usernames_estimate(spark, tables_dir):
    return audit.approx_distinct_usernames(log_of(spark, tables_dir))


def distinct_people_estimate(spark, tables_dir):
    return audit.approx_distinct_people(log_of(spark, tables_dir))


def field_profile(spark, tables_dir):
    return profile_people(log_of(spark, tables_dir))


def known_people(spark, tables_dir):
    """One up-to-date row per real person."""
    return people_master(log_of(spark, tables_dir))


def pseudonymous_people(spark, tables_dir, secret: bytes | None = None):
    """Write a copy of the flat people that names nobody, and read it back.

    Copies made with one ``secret`` match each other. Without one, a random secret is used and forgotten.
    """
    path = fresh_dir(spark, "pseudonymous-people")
    pseudonymise(flatten_people(log_of(spark, tables_dir)), secret or secrets.token_bytes(32)).write.parquet(path)
    return spark.read.parquet(path)


def envelope_report(spark, tables_dir):
    """Per message: people it gives and whether the parse flagged it as corrupt."""
    from feedloom.functions.payload import CORRUPT, decode_payload, parse_envelope
    from feedloom.operators.records import people_in

    env = parse_envelope(decode_payload("value"))
    return log_of(spark, tables_dir).select(
        "partition", "offset", people_in(env["results"]).alias("people"), env[CORRUPT].isNotNull().alias("flagged")
    )


def quarantined_messages(spark, tables_dir):
    """Messages that give no people, with their reason, written to a side table and read back."""
    path = fresh_dir(spark, "quarantine")
    quarantine_rows(log_of(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


# ---- relational shaping ----------------------------------------------------------------


def _fresh_ids(spark, tables_dir):
    return assign_ids(flatten_people(log_of(spark, tables_dir), with_topic=True), 0)


def ids_after_store(spark, tables_dir):
    """Dense ids for every person, continuing after the highest id in the four tables."""
    tables = store_tables(spark, tables_dir)
    highest = None
    for t in TABLE_ORDER:
        part = tables[t].select("id")
        highest = part if highest is None else highest.unionByName(part)
    base = highest.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    lineage = people(log_of(spark, tables_dir)).select("topic", "partition", "offset", "pos")
    return assign_ids(lineage, int(base)).select("partition", "offset", "pos", "id")


def users_rows(spark, tables_dir):
    return split_all(_fresh_ids(spark, tables_dir))["users"]


def addresses_rows(spark, tables_dir):
    return split_all(_fresh_ids(spark, tables_dir))["addresses"]


def logins_rows(spark, tables_dir):
    return split_all(_fresh_ids(spark, tables_dir))["logins"]


def contacts_rows(spark, tables_dir):
    return split_all(_fresh_ids(spark, tables_dir))["contacts"]


def length_check(spark, tables_dir):
    return length_violations(_fresh_ids(spark, tables_dir))


# ---- stores ----------------------------------------------------------------------------


def _adopted_store(spark, tables_dir) -> RelationalStore:
    store = RelationalStore(spark, fresh_dir(spark, "tables"))
    store.adopt(store_tables(spark, tables_dir))
    return store


def _adopted_documents(spark, tables_dir) -> DocumentStore:
    docs = DocumentStore(spark, fresh_dir(spark, "documents"))
    docs.write(stored_documents(table(spark, tables_dir, "user_information")), source="adopted")
    return docs


NEW_ROW_COLUMNS = ("id bigint, gender string, first_name string, last_name string, title string, email string, "
                   "username string, street_name string, street_number string, city string, state string, "
                   "country string, postcode string, phone string, cell string")


def relational_store_load(spark, tables_dir):
    """Load the log into a store holding the existing tables; the rows the load added."""
    store = _adopted_store(spark, tables_dir)
    load = load_relational(store, log_of(spark, tables_dir))
    if load.status != "loaded":
        return spark.createDataFrame([], NEW_ROW_COLUMNS)
    return new_rows(store, load)


def document_store_load(spark, tables_dir):
    """Append the log's documents to a collection holding the existing ones; the new documents."""
    docs = _adopted_documents(spark, tables_dir)
    load = load_documents(docs, log_of(spark, tables_dir))
    if load.status != "loaded":
        return spark.createDataFrame([], DOC_SCHEMA)
    return spark.read.schema(DOC_SCHEMA).parquet(f"{docs.docs_path()}/load_id={load.load_id}")


def declared_store_tables(spark, tables_dir):
    """Create the four catalog tables over the existing rows, twice; their declared columns."""
    database = f"people_{uuid.uuid4().hex[:12]}"
    for _ in range(2):  # the second run finds the tables and leaves them as they are
        catalog.create_tables(spark, database, {t: f"{tables_dir}/{t}.parquet" for t in TABLE_ORDER})
    return catalog.declared_columns(spark, database)


def documents_upsert(spark, tables_dir):
    """Merge the log's documents (integer schema) into the existing collection on _id."""
    docs = _adopted_documents(spark, tables_dir)
    log = log_of(spark, tables_dir)
    for _ in range(2):  # a replay of the same merge leaves the collection as it was
        load_documents(docs, log, int_postcode=True)
    return docs.read()


def raw_archive(spark, tables_dir):
    """Archive every payload as a text line (replacing any earlier archive); the lines read back."""
    path = fresh_dir(spark, "archive")
    write_archive(log_of(spark, tables_dir), path)
    return read_archive(spark, path)


def incremental_load(spark, tables_dir):
    """Two runs over the log: the first stops half way and records offsets, the second resumes."""
    log = log_of(spark, tables_dir)
    store = RelationalStore(spark, fresh_dir(spark, "tables"))
    offsets_path = f"{store.root}/_offsets"
    # The first run stops after the lower half of each partition's messages: the offset where
    # it stops is found from a per-partition rank of the (partition, offset) pairs alone.
    ranks = number_rows(log.select("topic", "partition", "offset"), ["topic", "partition"], "offset",
                        per_group=True, name="_r")
    sizes = log.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("_n"))
    stop = ranks.join(sizes, ["topic", "partition"]).where(F.col("_r") <= F.floor(F.col("_n") / 2))
    stop = stop.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_stop"))
    first = log.join(stop, ["topic", "partition"]).where(F.col("offset") < F.col("_stop")).drop("_stop")
    offsets = "topic string, partition int, next_offset bigint"

    def record(part: DataFrame, run: int) -> None:
        """Keep where the next run starts, once a run's people are stored or it had none."""
        ends = part.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
        ends.write.mode("overwrite").parquet(f"{offsets_path}/run={run}")

    run1 = load_relational(store, first)
    if run1.status != "refused":
        record(first, 1)
    resume = read_or_empty(spark, offsets_path, T._parse_datatype_string(offsets))
    rest = log.join(F.broadcast(resume), ["topic", "partition"], "left").where(
        F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    ).drop("next_offset")
    run2 = load_relational(store, rest)
    if run2.status != "refused":
        record(rest, 2)
    parts = []
    for n, run in ((1, run1), (2, run2)):
        if run.people is not None:
            parts.append(run.people.select("partition", "offset", "pos", F.lit(n).alias("run"), "id"))
    if not parts:
        return spark.createDataFrame([], "partition int, offset bigint, pos int, run int, id bigint")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def replayed_appends(spark, tables_dir):
    """The same log loaded twice into a fresh store: every person twice, ids continuing."""
    log = log_of(spark, tables_dir)
    store = RelationalStore(spark, fresh_dir(spark, "tables"))
    out = []
    for n in (1, 2):
        load = load_relational(store, log)
        if load.people is not None:
            out.append(load.people.select(F.lit(n).alias("run"), "partition", "offset", "pos", "id"))
    if not out:
        return spark.createDataFrame([], "run int, partition int, offset bigint, pos int, id bigint")
    return out[0] if len(out) == 1 else out[0].unionByName(out[1])


def empty_log_effects(spark, tables_dir):
    """Row counts of every store before and after loading a log that yields no people."""
    store = _adopted_store(spark, tables_dir)
    docs = _adopted_documents(spark, tables_dir)
    archive = fresh_dir(spark, "archive")
    write_archive(log_of(spark, tables_dir), archive)

    def counts():
        out = {t: store.read(t).count() for t in TABLE_ORDER}
        out["user_information"] = docs.count()
        out["archive"] = read_archive(spark, archive).count()
        return out

    before = counts()
    empty = spark.createDataFrame([], LOG_SCHEMA)
    write_archive(empty, archive)
    load_relational(store, empty)
    load_documents(docs, empty)
    after = counts()
    rows = [(k, before[k], after[k]) for k in before]
    return spark.createDataFrame(rows, "store string, rows_before bigint, rows_after bigint")


def sink_counts(spark, tables_dir):
    """Rows each sink receives when the whole log is loaded into fresh stores."""
    log = log_of(spark, tables_dir)
    arch = write_archive(log, fresh_dir(spark, "archive"))
    store = RelationalStore(spark, fresh_dir(spark, "tables"))
    load = load_relational(store, log)
    docs = load_documents(DocumentStore(spark, fresh_dir(spark, "documents")), log)
    rows = [("archive", arch["written"])] + [(t, load.rows) for t in TABLE_ORDER] + [("documents", docs.written)]
    return spark.createDataFrame(rows, "sink string, rows bigint")


# ---- checks of the stored state --------------------------------------------------------


def id_alignment(spark, tables_dir):
    return store_checks.store_id_alignment(store_tables(spark, tables_dir))


def rebuilt_people(spark, tables_dir):
    return rebuild_flat(store_tables(spark, tables_dir))


def duplicated_documents(spark, tables_dir):
    return store_checks.duplicate_documents(table(spark, tables_dir, "user_information"))


def username_reconciliation(spark, tables_dir):
    return store_checks.reconcile_stores(
        table(spark, tables_dir, "users"), table(spark, tables_dir, "logins"), table(spark, tables_dir, "user_information")
    )


def matched_stores(spark, tables_dir):
    """Each stored person with their document, and those that only one store holds."""
    return match_documents(store_tables(spark, tables_dir), table(spark, tables_dir, "user_information"))


def repaired_addresses(spark, tables_dir):
    """Rewrite addresses with float-formatted numbers repaired; id, street_number, postcode."""
    path = fresh_dir(spark, "addresses")
    store_checks.repair_float_numbers(table(spark, tables_dir, "addresses")).write.parquet(path)
    return spark.read.parquet(path).select("id", "street_number", "postcode")


def cleaned_store(spark, tables_dir):
    """Replace the stored tables by aligned, mended ones with each person once; the people and their copies."""
    store = _adopted_store(spark, tables_dir)
    load_id = store.next_load_id()
    path = f"{store.root}/cleaned/load_id={load_id}"
    store_repair.distinct_people(store_repair.aligned_people(store.tables())).write.parquet(path)
    people_once = spark.read.parquet(path)
    n = people_once.count()
    store.write_load(store_repair.tables_of(people_once), 1, n, n, "cleaned", load_id, replaces=True)
    return rebuild_flat(store.tables()).join(people_once.select("id", "copies"), "id")


def stored_id_origins(spark, tables_dir):
    """The message that each stored id came from, by the ledger of earlier loads."""
    return store_repair.id_origins(store_tables(spark, tables_dir), table(spark, tables_dir, "store_loads"))


def exported_stores(spark, tables_dir, fmt: str = "orc", options: dict | None = None, path: str | None = None):
    """Copy the tables and the collection to another store; what its readers find there."""
    target = Target(spark, fmt, path or fresh_dir(spark, "export"), options)
    found = []
    for name, key in [*((t, "id") for t in TABLE_ORDER), ("user_information", "_id")]:
        stored = table(spark, tables_dir, name)
        target.write(name, stored)
        found.append(records(name, key, target.read(name, stored.schema)))
    return reduce(DataFrame.unionByName, found)


def _versions_of(spark, tables_dir):
    return table(spark, tables_dir, "document_loads")


def compacted_documents(spark, tables_dir):
    """Compact a collection kept as many loads; the latest document per _id and the load that wrote it."""
    docs, versions = DocumentStore(spark, fresh_dir(spark, "documents")), _versions_of(spark, tables_dir)
    docs.adopt(stored_documents(versions, F.col("load_no").alias("version")))
    docs.compact()
    return docs.read(with_version=True).select("_id", F.col("version").alias("load_no"), "document")


def changed_documents(spark, tables_dir):
    return document_changes(_versions_of(spark, tables_dir))


def restored_people(spark, tables_dir):
    """Archive the log, then rebuild the relational store from the archive alone; the people in it."""
    root = fresh_dir(spark, "restore")
    write_framed(log_of(spark, tables_dir), f"{root}/archive")
    messages = parsed_messages(log_from_archive(spark, f"{root}/archive", f"{root}/log"))
    refused_values(messages).write.parquet(f"{root}/refused")
    store = RelationalStore(spark, f"{root}/tables")
    kept = people_of(messages.where("not refused"))
    load_flat(store, kept.select("topic", "partition", "offset", "pos", *flat_columns()), "archive")
    return rebuild_flat(store.tables()).drop("id", "login_username")


# ---- the API side ----------------------------------------------------------------------


def publishable_responses(spark, tables_dir):
    return api.ok_responses(table(spark, tables_dir, "api_responses"))


def encoded_responses(spark, tables_dir):
    return api.encode_json(api.ok_responses(table(spark, tables_dir, "api_responses")))


def response_names(spark, tables_dir):
    return api.published_names(api.ok_responses(table(spark, tables_dir, "api_responses")))


def request_outcomes(spark, tables_dir):
    return api.fetch_outcomes(table(spark, tables_dir, "api_responses"))


def api_outages(spark, tables_dir):
    return api.fetch_outages(table(spark, tables_dir, "api_responses"))


def published_messages(spark, tables_dir):
    """Append one keyless message per publishable response, in a folder of its own that continues
    the offsets of the log; the new rows."""
    path = fresh_dir(spark, "log")
    nxt = audit.partition_offsets(log_of(spark, tables_dir)).select("partition", "next_offset")
    nxt = spark.createDataFrame(nxt.collect(), "partition int, next_offset bigint")
    encoded = api.encode_json(api.ok_responses(table(spark, tables_dir, "api_responses")))
    partitions = max(1, nxt.count())
    publish(encoded, path, next_offsets=nxt, partitions=partitions, spread_by=["request_id", "attempt"])
    return read_log(spark, path).select("key", F.col("value").cast("string").alias("value"), "topic")


def unpublished_attempts(spark, tables_dir):
    """Attempts that published nothing, with their reason, written to a side table and read back."""
    path = fresh_dir(spark, "failed-attempts")
    api.failed_attempts(table(spark, tables_dir, "api_responses")).write.parquet(path)
    return spark.read.parquet(path)


def whole_run(spark, tables_dir):
    """From API responses to all stores: publish them to an empty log, then load it; every stored person."""
    feed = Feed(spark, fresh_dir(spark, "feed"))
    feed.run(table(spark, tables_dir, "api_responses"))
    return feed.people()


def fetch_and_publish(spark, tables_dir):
    """Publish every qualifying logged response and keep the failed ones as rows of their own; one row
    per published message."""
    responses = table(spark, tables_dir, "api_responses")
    ok = api.ok_responses(responses)
    encoded = api.encode_json(ok)
    path = fresh_dir(spark, "log")
    publish(encoded, path, partitions=4, spread_by=["request_id", "attempt"])
    api.failed_responses(responses).write.parquet(fresh_dir(spark, "failed-responses"))
    api.published_names(ok).write.parquet(fresh_dir(spark, "published-names"))
    return encoded


# ---- streaming -------------------------------------------------------------------------


def _drain(spark, tables_dir, fanout: Fanout, checkpoint: str | None = None) -> str:
    checkpoint = checkpoint or fresh_dir(spark, "checkpoint")
    stream = read_log_stream(spark, f"{tables_dir}/person_log.parquet")
    drain(stream, fanout, checkpoint)
    return checkpoint


def stored_people(spark, store: RelationalStore, docs: DocumentStore) -> DataFrame:
    lineage = with_document_id(store.lineage())
    return lineage.join(docs.read().select("_id"), "_id").select("partition", "offset", "pos", "id", "_id")


def fanout_stream(spark, tables_dir):
    """Stream the log into a fresh archive, tables and collection; one row per stored person.

    Messages with an over-long value are archived and set aside with those values.
    """
    root = fresh_dir(spark, "fanout")
    store, docs = RelationalStore(spark, f"{root}/tables"), DocumentStore(spark, f"{root}/documents")
    _drain(spark, tables_dir, Fanout("fanout", f"{root}/archive", store, docs, refused_path=f"{root}/refused"))
    return stored_people(spark, store, docs)


def streamed_archive(spark, tables_dir):
    root = fresh_dir(spark, "stream-archive")
    _drain(spark, tables_dir, Fanout("archive", archive_path=root))
    return spark.read.text(root).select(F.col("value").alias("line"))


def streamed_tables(spark, tables_dir):
    root = fresh_dir(spark, "stream-tables")
    store = RelationalStore(spark, root)
    _drain(spark, tables_dir, Fanout("tables", tables=store, whole_batches=True))
    flat = rebuild_flat(store.tables()).drop("login_username")
    cols = [c for c in flat.columns if c != "id"]
    return store.lineage().join(flat, "id").select("partition", "offset", "pos", "id", *cols)


def streamed_documents(spark, tables_dir):
    docs = DocumentStore(spark, fresh_dir(spark, "stream-documents"))
    _drain(spark, tables_dir, Fanout("documents", documents=docs))
    return docs.read()


def streamed_flat_people(spark, tables_dir):
    root = fresh_dir(spark, "stream-flat")
    _drain(spark, tables_dir, Fanout("flat", flat_path=root))
    return spark.read.parquet(root).drop("batch")


def streamed_quarantine(spark, tables_dir):
    root = fresh_dir(spark, "stream-quarantine")
    _drain(spark, tables_dir, Fanout("quarantine", quarantine_path=root))
    return spark.read.parquet(root).drop("batch")


def streamed_late_messages(spark, tables_dir):
    """Messages behind their partition's watermark, found while the log is read as a stream."""
    root = fresh_dir(spark, "late")
    late = LateMessages(root)
    watch(read_log_stream(spark, f"{tables_dir}/person_log.parquet"), late, f"{root}/checkpoint").awaitTermination()
    return late.read(spark)
