"""The person record model: payload schemas, the flat projection and the store tables.

A message payload is one API response, ``{"results": [person, ...]}``. Two schemas describe
a person. The default one reads ``location.postcode`` as text, so postcodes such as
``"KQ12 3AB"`` or ``"01234"`` survive; the integer schema reads it as a 32-bit integer, as
the relational targets were originally declared, and loses every postcode that is not a
plain JSON integer.
"""

from __future__ import annotations

from pyspark.sql import types as T

_NAME = "STRUCT<title: STRING, first: STRING, last: STRING>"
_LOGIN = "STRUCT<uuid: STRING, username: STRING>"
_DATED = "STRUCT<date: STRING, age: INT>"


def person_ddl(postcode_type: str = "STRING") -> str:
    """DDL of one element of ``results``; ``postcode_type`` is ``STRING`` or ``INT``."""
    location = (
        "STRUCT<street: STRUCT<number: INT, name: STRING>, city: STRING, state: STRING, "
        f"country: STRING, postcode: {postcode_type}, "
        "coordinates: STRUCT<latitude: STRING, longitude: STRING>, "
        "timezone: STRUCT<offset: STRING, description: STRING>>"
    )
    return (
        f"STRUCT<gender: STRING, name: {_NAME}, location: {location}, email: STRING, "
        f"login: {_LOGIN}, dob: {_DATED}, registered: {_DATED}, phone: STRING, cell: STRING>"
    )


def person_schema(int_postcode: bool = False) -> T.StructType:
    """The declared person struct; ``int_postcode`` selects the integer-postcode variant."""
    return T._parse_datatype_string(person_ddl("INT" if int_postcode else "STRING"))


# The nine top-level fields of a person document, in declared order.
PERSON_FIELDS = ["gender", "name", "location", "email", "login", "dob", "registered", "phone", "cell"]

# The fourteen flat person columns and the payload path each one is read from, in output order.
FLAT_COLUMNS = [
    ("gender", "gender"),
    ("title", "name.title"),
    ("first", "name.first"),
    ("last", "name.last"),
    ("street_name", "location.street.name"),
    ("street_number", "location.street.number"),
    ("city", "location.city"),
    ("state", "location.state"),
    ("country", "location.country"),
    ("postcode", "location.postcode"),
    ("email", "email"),
    ("username", "login.username"),
    ("phone", "phone"),
    ("cell", "cell"),
]

# Target tables of the relational store: (column, VARCHAR limit) after the shared BIGINT id,
# in declared order, and the flat column each one is filled from.
STORE_TABLES = {
    "users": [
        ("gender", 10, "gender"),
        ("first_name", 100, "first"),
        ("last_name", 100, "last"),
        ("title", 50, "title"),
        ("email", 255, "email"),
        ("username", 100, "username"),
    ],
    "addresses": [
        ("street_name", 255, "street_name"),
        ("street_number", 50, "street_number"),
        ("city", 100, "city"),
        ("state", 100, "state"),
        ("country", 100, "country"),
        ("postcode", 20, "postcode"),
    ],
    "logins": [
        ("username", 100, "username"),
    ],
    "contacts": [
        ("phone", 50, "phone"),
        ("cell", 50, "cell"),
    ],
}

TABLE_ORDER = ["users", "addresses", "logins", "contacts"]

# Declared structs and 32-bit integer leaves of a person, as dotted paths.
STRUCT_PATHS = [
    "name",
    "location",
    "location.street",
    "location.coordinates",
    "location.timezone",
    "login",
    "dob",
    "registered",
]
INT_PATHS_INT_POSTCODE = ["location.street.number", "location.postcode", "dob.age", "registered.age"]


def declared_keys(schema: T.StructType | None = None) -> dict[str, list[str]]:
    """Map each declared struct path ('' for the person root) to the keys it declares."""
    schema = schema or person_schema()
    out: dict[str, list[str]] = {}

    def walk(prefix: str, st: T.StructType) -> None:
        out[prefix] = [f.name for f in st.fields]
        for f in st.fields:
            if isinstance(f.dataType, T.StructType):
                walk(f"{prefix}.{f.name}" if prefix else f.name, f.dataType)

    walk("", schema)
    return out


def table_ddl(table: str) -> str:
    """Column list for ``CREATE TABLE`` of a store table, with VARCHAR limits."""
    cols = ["id BIGINT"] + [f"{c} VARCHAR({n})" for c, n, _ in STORE_TABLES[table]]
    return ", ".join(cols)
