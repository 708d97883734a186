"""Who is who: records of one real person under several identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.documents import with_document_id
from feedloom.operators.records import LINEAGE, flat_columns, people
from feedloom.people import FLAT_COLUMNS
from feedloom.storage import fresh_dir


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked with over any number of steps.

    ``links`` has two text columns, ``a`` and ``b``. Every round ties each node's neighbours to the smallest of
    them, first the larger neighbours, then the smaller ones, until only stars are left. Chains shrink by a
    factor each round, so long ones need few rounds. Each round is written to the shared folder, which cuts
    the lineage and survives lost executors. Nodes without a link to another node don't come out.
    """
    spark = links.sparkSession
    path = fresh_dir(spark, "links")

    def written(edges: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        edges.where("a != b").distinct().write.parquet(f"{path}/{name}")
        found = spark.read.schema("a string, b string").parquet(f"{path}/{name}")
        return found, tuple(found.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, state = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "0")
    n = 0
    while True:
        n += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger, _ = written(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")), f"{n}-larger")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges, now = written(smaller.unionByName(least.select("a", F.col("m").alias("b"))), str(n))
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _identifier(kind: str, value: Column) -> Column:
    return F.when(F.trim(value) != "", F.concat(F.lit(f"{kind}:"), value))


def people_master(log: DataFrame) -> DataFrame:
    """One row per real person, with the values of their latest record.

    Records with the same login uuid or the same email belong together, also through other records. Emails are
    compared without outer spaces and without the case of A to Z; blank identifiers link nobody. Records are
    put together by their own identifier before they are joined, so a person with very many is no hot key.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    names = [name for name, _ in FLAT_COLUMNS]
    records = with_document_id(people(log, keep=["timestamp"])).select(
        *LINEAGE, "_id", "timestamp", F.col("person.login.uuid").alias("uuid"), *flat_columns()
    )
    by_uuid, by_email = _identifier("uuid", F.col("uuid")), _identifier("email", F.translate(F.trim("email"), upper, lower))
    links = records.select(by_uuid.alias("a"), by_email.alias("b")).where("a is not null and b is not null")

    once = records.groupBy(F.coalesce(by_uuid, by_email, F.concat(F.lit("record:"), "_id")).alias("node")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min(F.struct(*LINEAGE, "_id")).alias("first_record"),
        F.min("timestamp").alias("first_seen"),
        F.max(F.struct("timestamp", *LINEAGE, "uuid", *names)).alias("latest"),
    )
    whole = once.join(connected(links), "node", "left").groupBy(F.coalesce("root", "node").alias("person")).agg(
        F.sum("records").alias("records"), F.min("first_record").alias("first_record"),
        F.min("first_seen").alias("first_seen"), F.max("latest").alias("latest"),
    )
    return whole.select(
        F.col("first_record._id").alias("person_id"), "records", "first_seen", F.col("latest.timestamp").alias("last_seen"),
        "latest.uuid", *[f"latest.{name}" for name in names],
    )
