"""File-backed stand-ins for the relational store and the document collection.

Both stores keep every load in its own partition folder (``load_id=<n>``) and record a load in a
small commit log (``_loads``) only after all of its data is written. Readers see committed loads
only, so a load that fails half way is never visible, and retrying it with the same ``load_id``
overwrites its own partial output. The commit log holds one row per load, never per record.

A load may replace all earlier ones (compaction, repair, erasure). Its one row in the commit log switches readers
from the old loads to the new one at once. Loads fed from the message log also keep which
messages they hold, so that no run, restart or new checkpoint loads a message twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.operators.records import refused_values
from feedloom.operators.relational import split_all
from feedloom.people import STORE_TABLES, TABLE_ORDER
from feedloom.sinks.archive import FRAME, framed_payload, write_archive
from feedloom.storage import exists, matching_paths, read_or_empty

LOADS_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("first_id", T.LongType()),
        T.StructField("last_id", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("replaces", T.BooleanType()),
    ]
)

MESSAGE = ["topic", "partition", "offset"]
MESSAGES_SCHEMA = "topic string, partition int, offset bigint, load_id bigint"
RANGES_SCHEMA = "topic string, partition int, high bigint, load_id bigint"
REFUSED_SCHEMA = (
    "topic string, partition int, offset bigint, pos int, username string, "
    "table_name string, column_name string, value string, length int, max_length int"
)


class LoadFailed(RuntimeError):
    """A load was refused before anything was written."""


class _CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.loads_path = f"{self.root}/_loads"

    def loads(self) -> DataFrame:
        """The commit log: one small row per committed load."""
        return read_or_empty(self.spark, self.loads_path, LOADS_SCHEMA)

    def live_loads(self) -> DataFrame:
        """The loads that readers see: the last that replaced all others, and those after it."""
        loads = self.loads()
        start = loads.where("replaces").agg(F.max("load_id")).first()[0]
        return loads if start is None else loads.where(F.col("load_id") >= start)

    def next_load_id(self) -> int:
        return (self.loads().agg(F.max("load_id")).first()[0] or 0) + 1

    def commit(self, load_id: int, first_id, last_id, rows: int, source: str | None, replaces: bool = False) -> None:
        marker = self.spark.createDataFrame([(load_id, first_id, last_id, rows, source, replaces)], LOADS_SCHEMA)
        marker.drop("load_id").write.mode("overwrite").parquet(f"{self.loads_path}/load_id={load_id}")

    def note_messages(self, messages: DataFrame, load_id: int) -> None:
        """Keep which messages a load holds, before it is committed."""
        path = f"{self.root}/_messages/load_id={load_id}"
        messages.select(*MESSAGE).write.mode("overwrite").parquet(path)
        held = self.spark.read.schema("topic string, partition int, offset bigint").parquet(path)
        ends = held.groupBy("topic", "partition").agg(F.max("offset").alias("high"))
        ends.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_ranges/load_id={load_id}")

    def unseen(self, messages: DataFrame) -> DataFrame:
        """The messages that no committed load holds.

        Offsets only grow, so usually none of them lies below the highest one loaded and nothing more
        is read. Only otherwise are messages compared one by one.
        """
        committed = F.broadcast(self.loads().select("load_id"))
        ranges = read_or_empty(self.spark, f"{self.root}/_ranges", T._parse_datatype_string(RANGES_SCHEMA))
        highest = ranges.join(committed, "load_id", "left_semi").groupBy("topic", "partition").agg(F.max("high").alias("high"))
        lowest = messages.groupBy("topic", "partition").agg(F.min("offset").alias("low"))
        if lowest.join(highest, ["topic", "partition"]).where("low <= high").isEmpty():
            return messages
        held = self.spark.read.schema(MESSAGES_SCHEMA).parquet(f"{self.root}/_messages").join(committed, "load_id", "left_semi")
        return messages.join(held, MESSAGE, "left_anti")

    def replaced_folders(self) -> list[str]:
        """Folders of loads that no reader sees any more. They still hold their rows until somebody deletes them."""
        old = self.loads().join(F.broadcast(self.live_loads().select("load_id")), "load_id", "left_anti")
        names = [f"load_id={r.load_id}" for r in old.select("load_id").collect()]
        return [p for n in names for at in ("", "[^_]*/") for p in matching_paths(self.spark, f"{self.root}/{at}{n}")]

    def _read_loads(self, path: str, schema: T.StructType) -> DataFrame:
        """Rows of live loads only; the commit log (one row per load) is broadcast."""
        full = T.StructType(schema.fields + [T.StructField("load_id", T.LongType())])
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(full).parquet(path)
        return df.join(F.broadcast(self.live_loads().select("load_id")), "load_id", "left_semi").drop("load_id")


class ArchiveStore(_CommitLog):
    """The raw archive as a stream keeps it: one folder of text per load.

    A ``framed`` archive keeps payloads with line breaks whole, so that single messages can be changed.
    """

    def __init__(self, spark: SparkSession, root: str, framed: bool = False):
        super().__init__(spark, root)
        self.framed = framed

    def read(self) -> DataFrame:
        """The archived payloads, one ``line`` each."""
        if self.loads().isEmpty():
            return self.spark.createDataFrame([], "line string")
        reader = self.spark.read.option("lineSep", FRAME) if self.framed else self.spark.read
        lines = reader.schema("value string, load_id bigint").text(self.root)
        live = lines.join(F.broadcast(self.live_loads().select("load_id")), "load_id", "left_semi")
        return live.select((framed_payload(F.col("value")) if self.framed else F.col("value")).alias("line"))

    def replace(self, lines: DataFrame, source: str) -> None:
        """Put these lines in place of all archived ones. Messages archived before still count as archived."""
        load_id = self.next_load_id()
        written = write_archive(lines.select(F.col("line").alias("value")), f"{self.root}/load_id={load_id}", framed=self.framed)
        self.commit(load_id, None, None, written["written"], source, replaces=True)

    def append(self, messages: DataFrame) -> int:
        """Archive the messages not archived yet; NULL payloads give no line. Returns the lines written."""
        new, load_id = self.unseen(messages), self.next_load_id()
        written = write_archive(new, f"{self.root}/load_id={load_id}", framed=self.framed)
        if not written["skipped"]:
            self.note_messages(new, load_id)
            self.commit(load_id, None, None, written["written"], None)
        return written["written"]


class SetAsideStore(_CommitLog):
    """The over-long values that keep messages out of the tables and the collection, each message's once."""

    def append(self, messages: DataFrame) -> None:
        """Set aside the refused ones of parsed messages, unless they are set aside already."""
        new, load_id = self.unseen(messages.where("refused")), self.next_load_id()
        if new.isEmpty():
            return
        refused_values(new).write.mode("overwrite").parquet(f"{self.root}/values/load_id={load_id}")
        self.note_messages(new, load_id)
        self.commit(load_id, None, None, 0, None)

    def read(self) -> DataFrame:
        return self._read_loads(f"{self.root}/values", T._parse_datatype_string(REFUSED_SCHEMA))

    def erase(self, usernames: DataFrame) -> None:
        """Forget the values of these people. Their messages stay refused and are not set aside again."""
        load_id = self.next_load_id()
        kept = self.read().join(usernames, "username", "left_anti")
        kept.write.mode("overwrite").parquet(f"{self.root}/values/load_id={load_id}")
        self.commit(load_id, None, None, 0, "erased", replaces=True)


def table_schema(table: str) -> T.StructType:
    return T.StructType(
        [T.StructField("id", T.LongType())] + [T.StructField(c, T.StringType()) for c, _, _ in STORE_TABLES[table]]
    )


class RelationalStore(_CommitLog):
    """Four tables (users, addresses, logins, contacts) sharing one id per person."""

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame:
        return self._read_loads(self.table_path(table), table_schema(table))

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.read(t) for t in TABLE_ORDER}

    def max_id(self) -> int:
        """Highest id of any live load (0 for an empty store), from the commit log alone."""
        return self.live_loads().agg(F.max("last_id")).first()[0] or 0

    def write_load(self, tables: dict[str, DataFrame], first_id, last_id, rows: int,
                   source: str | None = None, load_id: int | None = None, on_table_written=None,
                   replaces: bool = False) -> int:
        """Write the four tables as one load and then commit it. Returns the load_id.

        With ``replaces`` readers see this load in place of all earlier ones from then on.
        """
        load_id = load_id or self.next_load_id()
        for table in TABLE_ORDER:
            tables[table].select(table_schema(table).fieldNames()).write.mode("overwrite").parquet(
                f"{self.table_path(table)}/load_id={load_id}"
            )
            if on_table_written is not None:
                on_table_written(table, load_id)
        self.commit(load_id, first_id, last_id, rows, source, replaces)
        return load_id

    def adopt(self, tables: dict[str, DataFrame], source: str = "adopted") -> int:
        """Bring rows stored elsewhere into the store as one committed load, ids unchanged."""
        bounds = None
        for t in TABLE_ORDER:
            b = tables[t].agg(F.min("id").alias("lo"), F.max("id").alias("hi")).collect()[0]
            if b.hi is not None:
                bounds = (b.lo, b.hi) if bounds is None else (min(bounds[0], b.lo), max(bounds[1], b.hi))
        lo, hi = bounds or (None, None)
        return self.write_load(tables, lo, hi, 0, source)

    def append_people(self, flat_with_ids: DataFrame, first_id: int, last_id: int, rows: int,
                      source: str | None = None, load_id: int | None = None, on_table_written=None) -> int:
        """Append id-carrying flat people to all four tables as one load.

        The person's log position is kept beside the tables (``lineage``: id, topic, partition,
        offset, pos), written before the commit like the tables, so each stored id can be
        traced to the message it came from.
        """
        load_id = load_id or self.next_load_id()
        flat_with_ids.select("id", "topic", "partition", "offset", "pos").write.mode("overwrite").parquet(
            f"{self.root}/lineage/load_id={load_id}"
        )
        return self.write_load(split_all(flat_with_ids), first_id, last_id, rows, source, load_id, on_table_written)

    def erase(self, usernames: DataFrame) -> None:
        """Replace all rows by those of everybody else, ids unchanged. Ids of erased people are not given again.

        A person goes from all four tables if either table with usernames holds theirs.
        """
        tables, lineage, load_id = self.tables(), self.lineage(), self.next_load_id()
        named = [tables[t].join(usernames, "username", "left_semi").select("id") for t in ("users", "logins")]
        erased = named[0].union(named[1]).distinct().persist()
        try:
            kept = {t: rows.join(erased, "id", "left_anti") for t, rows in tables.items()}
            lineage.join(erased, "id", "left_anti").write.mode("overwrite").parquet(f"{self.root}/lineage/load_id={load_id}")
            first_id = self.live_loads().agg(F.min("first_id")).first()[0]
            self.write_load(kept, first_id, self.max_id(), kept["users"].count(), "erased", load_id, replaces=True)
        finally:
            erased.unpersist()

    def lineage(self) -> DataFrame:
        """id, topic, partition, offset, pos of every committed person."""
        return self._read_loads(f"{self.root}/lineage", LINEAGE_SCHEMA)

    def lineage_of(self, load_id: int) -> DataFrame:
        """The lineage of one committed load."""
        return self.spark.read.schema(LINEAGE_SCHEMA).parquet(f"{self.root}/lineage/load_id={load_id}")

    def read_load(self, table: str, load_id: int) -> DataFrame:
        """One committed load of one table."""
        return self.spark.read.schema(table_schema(table)).parquet(f"{self.table_path(table)}/load_id={load_id}")


LINEAGE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("pos", T.IntegerType()),
    ]
)

DOC_SCHEMA = T.StructType([T.StructField("_id", T.StringType()), T.StructField("document", T.StringType())])
VERSION_SCHEMA = T.StructType([*DOC_SCHEMA.fields, T.StructField("version", T.LongType())])


class DocumentStore(_CommitLog):
    """A document collection: ``_id`` plus the document as JSON text, upserted on ``_id``.

    ``version`` is the load that wrote a document; a compacted collection keeps it.
    """

    def docs_path(self) -> str:
        return f"{self.root}/documents"

    def write(self, docs: DataFrame, source: str | None = None, load_id: int | None = None) -> int:
        """Write documents as one load; a later load replaces documents with the same _id."""
        load_id = load_id or self.next_load_id()
        docs.select("_id", "document", F.lit(load_id).cast("long").alias("version")).write.mode("overwrite").parquet(
            f"{self.docs_path()}/load_id={load_id}"
        )
        self.commit(load_id, None, None, 0, source)
        return load_id

    def adopt(self, docs: DataFrame, source: str = "adopted") -> int:
        """Bring in a collection kept as many loads elsewhere, with a ``version`` per document."""
        load_id = self.next_load_id()
        docs.select("_id", "document", "version").write.mode("overwrite").parquet(f"{self.docs_path()}/load_id={load_id}")
        highest = docs.agg(F.max("version")).first()[0] or 0
        self.commit(load_id, None, None, 0, source)
        if highest > load_id:  # later loads get higher numbers than any version
            self.commit(highest, None, None, 0, source)
        return load_id

    def versions(self) -> DataFrame:
        """Every stored document of the live loads, also those that a later load replaced."""
        return self._read_loads(self.docs_path(), VERSION_SCHEMA)

    def _latest(self) -> DataFrame:
        newest = F.max_by(F.struct("document", "version"), "version")
        return self.versions().groupBy("_id").agg(newest.alias("d")).select("_id", "d.document", "d.version")

    def compact(self) -> int:
        """Rewrite the collection as one load with the latest document per _id; returns its load_id.

        Readers see the old loads until the new one is committed. Loads added later are merged on
        reading, until the next compaction. The SHA-256 values of _id spread evenly over the shuffle.
        """
        return self._replace(self._latest(), "compacted")

    def erase(self, usernames: DataFrame) -> int:
        """Compact the collection without the documents of these people; returns its load_id."""
        named = self._latest().withColumn("username", F.get_json_object("document", "$.login.username"))
        return self._replace(named.join(usernames, "username", "left_anti").drop("username"), "erased")

    def _replace(self, docs: DataFrame, source: str) -> int:
        load_id = self.next_load_id()
        docs.write.mode("overwrite").parquet(f"{self.docs_path()}/load_id={load_id}")
        self.commit(load_id, None, None, 0, source, replaces=True)
        return load_id

    def read(self, with_version: bool = False) -> DataFrame:
        """The collection: for each _id, the document of the latest load holding it.

        A compacted collection is a plain scan of one folder.
        """
        live = self.live_loads().select("load_id", "replaces").limit(2).collect()
        if len(live) == 1 and live[0].replaces:
            docs = self.spark.read.schema(VERSION_SCHEMA).parquet(f"{self.docs_path()}/load_id={live[0].load_id}")
        else:
            docs = self._latest()
        return docs if with_version else docs.select("_id", "document")

    def count(self) -> int:
        return self.read().count()
