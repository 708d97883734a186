"""Which stored person is which document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.relational import number_rows
from feedloom.operators.store_repair import ALL_COLUMNS, aligned_people
from feedloom.people import FLAT_COLUMNS, STORE_TABLES, TABLE_ORDER
from feedloom.storage import fresh_dir


def _digest(values: list[Column]) -> Column:
    """One digest per list of texts; NULL differs from ''."""
    return F.sha2(F.to_json(F.array(*values)), 256)


def match_documents(tables: dict[str, DataFrame], collection: DataFrame) -> DataFrame:
    """Pairs of a stored person and a document with the same fifteen values, and what is left over on either side.

    A person's rows in the four tables are found by rank (see ``aligned_people``). Of people and documents with equal
    values, the first by rank goes with the first by ``_id``, and so on. Copies are numbered in parts,
    so no task sorts all copies of one person, and each pair is joined on a key of its own.
    """
    spark, paths = collection.sparkSession, dict(FLAT_COLUMNS)
    leaves = [F.col(paths[source]).cast("string") for t in TABLE_ORDER for _, _, source in STORE_TABLES[t]]
    # Numbers in order of _id: the sorted part, then the place in it. They are written, as they must not change.
    path = fresh_dir(spark, "ordered-documents")
    ordered = collection.select("_id", _digest(leaves).alias("same")).orderBy("_id")
    ordered.withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    documents = number_rows(spark.read.parquet(path), ["same"], "at", per_group=True, name="copy", bucket_width=1 << 33)

    ids = [f"{t}_id" for t in TABLE_ORDER]
    stored = aligned_people(tables).select("n", *ids, _digest([F.col(c) for c in ALL_COLUMNS]).alias("same"))
    stored = number_rows(stored, ["same"], "n", per_group=True, name="copy")
    return stored.join(documents, ["same", "copy"], "full").select(*ids, "_id")
