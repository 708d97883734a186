"""People as nested documents with explicit nulls and deterministic keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.payload import document_id
from feedloom.people import PERSON_FIELDS

JSON_OPTIONS = {"ignoreNullFields": "false"}


def document_struct(person_col: str = "person") -> F.Column:
    """The nine person fields as the document root; an absent person gives nine nulls."""
    p = F.col(person_col)
    return F.struct(*[p[f].alias(f) for f in PERSON_FIELDS])


def document_json(person_col: str = "person") -> F.Column:
    """Document text: every declared key present, NULLs written as null, undeclared dropped."""
    return F.to_json(document_struct(person_col), JSON_OPTIONS)


def with_document_id(people: DataFrame) -> DataFrame:
    """Add ``_id`` from the person's lineage; replays and repartitioning give the same value."""
    return people.withColumn("_id", document_id(F.col("topic"), F.col("partition"), F.col("offset"), F.col("pos")))


def nested_documents(people: DataFrame) -> DataFrame:
    """partition, offset, pos and the document text of each person."""
    return people.select("partition", "offset", "pos", document_json().alias("document"))


def documents_with_ids(people: DataFrame) -> DataFrame:
    """_id and document text, the rows a document collection stores."""
    return with_document_id(people).select("_id", document_json().alias("document"))


def stored_documents(collection: DataFrame, *more: F.Column) -> DataFrame:
    """A collection with struct columns (``_id`` plus the nine fields) as _id, document text and ``more``."""
    return collection.select(
        "_id", F.to_json(F.struct(*[F.col(f) for f in PERSON_FIELDS]), JSON_OPTIONS).alias("document"), *more
    )
