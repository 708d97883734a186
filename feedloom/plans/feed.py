"""A whole run of the feed: publish new API responses to the log, then bring every store up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.audit import partition_offsets
from feedloom.operators.documents import with_document_id
from feedloom.operators.relational import rebuild_flat
from feedloom.plans.erasure import erase_people
from feedloom.sinks.stores import ArchiveStore, DocumentStore, RelationalStore, SetAsideStore
from feedloom.sources import api
from feedloom.sources.log import publish, read_log, read_log_stream
from feedloom.storage import exists
from feedloom.streaming.fanout import Fanout, drain

ATTEMPT = ["request_id", "attempt"]


class Feed:
    """Everything one feed keeps under ``root``: the log, failed attempts, archive, tables and documents."""

    def __init__(self, spark: SparkSession, root: str, partitions: int = 4):
        self.spark, self.root, self.partitions = spark, root.rstrip("/"), partitions
        self.log, self.failures = f"{root}/log", f"{root}/failed-attempts"
        self.archive, self.refused = ArchiveStore(spark, f"{root}/archive", framed=True), SetAsideStore(spark, f"{root}/refused-values")
        self.tables, self.documents = RelationalStore(spark, f"{root}/tables"), DocumentStore(spark, f"{root}/documents")

    def attempts(self) -> DataFrame:
        """The response behind each message, from the message's headers: topic, partition, offset, request_id, attempt."""
        header = lambda name: F.filter("headers", lambda h: h["key"] == name)[0]["value"].cast("string")
        log = read_log(self.spark, self.log, headers=True)
        return log.select("topic", "partition", "offset", header("request_id").cast("long").alias("request_id"), header("attempt").cast("int").alias("attempt"))

    def publish(self, responses: DataFrame) -> None:
        """Append each publishable response that the log lacks, and keep failed attempts as rows."""
        ok, failed, ends = api.ok_responses(responses), api.failed_attempts(responses), None
        if exists(self.spark, self.log):
            ok = ok.join(self.attempts().select(*ATTEMPT), ATTEMPT, "left_anti")
            ends = partition_offsets(read_log(self.spark, self.log)).select("partition", "next_offset")
        if exists(self.spark, self.failures):
            failed = failed.join(self.spark.read.parquet(self.failures).select(*ATTEMPT), ATTEMPT, "left_anti")
        publish(api.encode_json(ok), self.log, next_offsets=ends, partitions=self.partitions, spread_by=ATTEMPT, headers=ATTEMPT)
        failed.write.mode("append").parquet(self.failures)

    def load(self) -> None:
        """Feed every store the messages it lacks. A message with an over-long value is archived and set aside."""
        fanout = Fanout("feed", self.archive.root, self.tables, self.documents, refused_path=self.refused.root, framed=True)
        drain(read_log_stream(self.spark, self.log), fanout, f"{self.root}/checkpoint")

    def run(self, responses: DataFrame) -> None:
        self.publish(responses)
        self.load()

    def erase(self, usernames: DataFrame) -> list[str]:
        """Erase people from every store but the log, whose messages expire; see ``erase_people``."""
        return erase_people(usernames, self.archive, self.tables, self.documents, self.refused)

    def people(self) -> DataFrame:
        """Every stored person: response, place in it, id, the columns of the tables and the document."""
        flat = rebuild_flat(self.tables.tables()).drop("login_username")
        stored = with_document_id(self.tables.lineage()).join(self.documents.read(), "_id").join(flat, "id")
        rest = [c for c in flat.columns if c != "id"]
        return stored.join(self.attempts(), ["topic", "partition", "offset"]).select(*ATTEMPT, "pos", "id", *rest, "document")
