"""From messages to people: explode the ``results`` array and flatten each person.

Every function keeps the lineage ``(topic, partition, offset, pos)``: it identifies a person,
orders ids and makes replays safe. None of them shuffles; all are narrow projections over the
log scan, and the payload is parsed exactly once per plan.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.payload import decode_payload, parse_envelope, raw_people
from feedloom.operators.relational import over_long_in
from feedloom.people import FLAT_COLUMNS, PERSON_FIELDS, person_schema

LINEAGE = ["topic", "partition", "offset", "pos"]


def people(log: DataFrame, int_postcode: bool = False, keep: list[str] | None = None) -> DataFrame:
    """One row per element of each message's ``results``: lineage, ``person`` struct.

    A message that is not an object with an array of objects (or nulls) under ``results``
    gives no rows; a null element gives a person whose fields are all NULL.
    """
    keep = keep or []
    env = parse_envelope(decode_payload("value"), int_postcode)
    return log.select(
        "topic", "partition", "offset", *keep, F.posexplode(env["results"]).alias("pos", "person")
    )


def parsed_messages(log: DataFrame) -> DataFrame:
    """Each message parsed once: topic, partition, offset, value, ``results`` and ``refused``.

    ``refused`` marks a message with a value over its VARCHAR limit in any person, which may not be loaded.
    """
    env = parse_envelope(decode_payload("value"))
    parsed = log.select("topic", "partition", "offset", "value", env["results"].alias("results"))
    too_long = F.exists("results", lambda p: F.size(over_long_in(p)) > 0)
    return parsed.withColumn("refused", F.coalesce(too_long, F.lit(False)))


def people_of(messages: DataFrame) -> DataFrame:
    """One row per person of parsed messages: lineage and ``person``."""
    return messages.select("topic", "partition", "offset", F.posexplode("results").alias("pos", "person"))


def refused_values(messages: DataFrame) -> DataFrame:
    """The over-long values of refused messages, with the place and username of their person."""
    who = people_of(messages.where("refused")).select(*LINEAGE, F.col("person.login.username").alias("username"), "person")
    return who.select(*LINEAGE, "username", F.explode(over_long_in(F.col("person"))).alias("v")).select(*LINEAGE, "username", "v.*")


def has_no_field(person: F.Column) -> F.Column:
    """True for a null element and for one with no declared field set."""
    return reduce(and_, [person[f].isNull() for f in PERSON_FIELDS])


def _string_only(value: F.Column) -> F.Column:
    """The text of a variant that holds a JSON string; NULL for any other kind."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def explode_records(log: DataFrame) -> DataFrame:
    """partition, offset, pos, is_null, and the login uuid and username of each person.

    ``is_null`` marks a null element and ``{}``, not one whose fields are all undeclared or null. Only
    messages with such people are parsed again, to tell the two apart by the element's text.
    ``uuid`` and ``username`` are NULL unless they are JSON strings.
    """
    login = T.StructType().add("uuid", T.VariantType()).add("username", T.VariantType())
    person = T.StructType([T.StructField(f.name, login if f.name == "login" else f.dataType) for f in person_schema()])
    text = decode_payload("value")
    parsed = log.select("partition", "offset", text.alias("_text"), parse_envelope(text, person=person)["results"].alias("_people"))
    raw = F.when(F.exists("_people", has_no_field), raw_people(F.col("_text")))
    return parsed.select("partition", "offset", raw.alias("_raw"), F.posexplode("_people").alias("pos", "person")).select(
        "partition",
        "offset",
        "pos",
        (has_no_field(F.col("person")) & F.coalesce(F.col("_raw")[F.col("pos")].rlike(r"^\{\s*\}$"), F.lit(True))).alias("is_null"),
        _string_only(F.col("person.login.uuid")).alias("uuid"),
        _string_only(F.col("person.login.username")).alias("username"),
    )


def flat_columns(person_col: str = "person") -> list[F.Column]:
    """The fourteen flat person columns read by path from a person struct."""
    return [F.col(f"{person_col}.{path}").alias(name) for name, path in FLAT_COLUMNS]


def flatten_people(log: DataFrame, int_postcode: bool = False, with_topic: bool = False) -> DataFrame:
    """One flat row of fourteen person columns per person, after the lineage columns."""
    lineage = (["topic"] if with_topic else []) + ["partition", "offset", "pos"]
    return people(log, int_postcode).select(*lineage, *flat_columns())


def people_in(results: F.Column) -> F.Column:
    """Length of a parsed ``results`` array, 0 when it is NULL."""
    return F.coalesce(F.array_size(results), F.lit(0))
