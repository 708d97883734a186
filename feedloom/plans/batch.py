"""Batch loads from the log into the archive, the relational store and the document store.

Each load parses the log once. The relational load numbers people, checks every VARCHAR limit
and only then writes, so a batch with one over-long value writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedloom.operators.documents import documents_with_ids
from feedloom.operators.records import flatten_people, people
from feedloom.operators.relational import assign_ids, over_long, rebuild_flat
from feedloom.sinks.stores import DocumentStore, LoadFailed, RelationalStore


@dataclass
class RelationalLoad:
    status: str  # "loaded", "skipped" (no people) or "refused" (a length violation)
    rows: int
    first_id: int | None
    load_id: int | None
    people: DataFrame | None  # lineage and id of every person, as stored


def load_relational(store: RelationalStore, log: DataFrame, source: str | None = None,
                    load_id: int | None = None, on_table_written=None, raise_on_refusal: bool = False) -> RelationalLoad:
    """Append every person of ``log`` to the four tables as one all-or-nothing load.

    Ids continue after the highest committed id. A log without people changes nothing.
    """
    return load_flat(store, flatten_people(log, with_topic=True), source, load_id, on_table_written, raise_on_refusal)


def load_flat(store: RelationalStore, flat: DataFrame, source: str | None = None, load_id: int | None = None,
              on_table_written=None, raise_on_refusal: bool = False, messages: DataFrame | None = None) -> RelationalLoad:
    """Number flat people and append them as one load, unless a value is over its VARCHAR limit.

    People are kept once, numbered; one pass counts and checks them. ``messages`` are noted as loaded.
    """
    base = store.max_id()
    numbered = assign_ids(flat, base).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        too_long = F.size(over_long(lambda c: F.col(c).cast("string"))) > 0
        n, bad = numbered.agg(F.count(F.lit(1)), F.coalesce(F.max(too_long), F.lit(False))).first()
        if n == 0:
            return RelationalLoad("skipped", 0, None, None, None)
        if bad:
            if raise_on_refusal:
                raise LoadFailed("a value exceeds its VARCHAR limit; nothing was written")
            return RelationalLoad("refused", 0, None, None, None)
        load_id = load_id or store.next_load_id()
        if messages is not None:
            store.note_messages(messages, load_id)
        store.append_people(numbered, base + 1, base + n, n, source, load_id, on_table_written)
        return RelationalLoad("loaded", n, base + 1, load_id, store.lineage_of(load_id))
    finally:
        numbered.unpersist()


@dataclass
class DocumentLoad:
    status: str
    written: int
    load_id: int | None


def load_documents(store: DocumentStore, log: DataFrame, int_postcode: bool = False,
                   source: str | None = None, load_id: int | None = None) -> DocumentLoad:
    """Write one document per person, keyed by its deterministic ``_id``; report the count."""
    return write_people(store, people(log, int_postcode), source, load_id)


def write_people(store: DocumentStore, persons: DataFrame, source: str | None = None, load_id: int | None = None,
                 messages: DataFrame | None = None) -> DocumentLoad:
    """Write the documents of people with their lineage; ``messages`` are noted as loaded."""
    docs = documents_with_ids(persons)
    if docs.isEmpty():
        return DocumentLoad("skipped", 0, None)
    obs, load_id = Observation("documents"), load_id or store.next_load_id()
    if messages is not None:
        store.note_messages(messages, load_id)
    lid = store.write(docs.observe(obs, F.count(F.lit(1)).alias("written")), source, load_id)
    return DocumentLoad("loaded", int(obs.get["written"]), lid)


def new_rows(store: RelationalStore, load: RelationalLoad) -> DataFrame:
    """The rows one load added, joined on id: users, addresses and contacts columns."""
    tables = {t: store.read_load(t, load.load_id) for t in ("users", "addresses", "logins", "contacts")}
    return rebuild_flat(tables).drop("login_username")
