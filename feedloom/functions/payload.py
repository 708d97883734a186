"""Column functions over message payloads: decoding, parsing and classification.

Payloads are parsed with Spark's permissive JSON reader, as one member of an object whose last
member is ``"end": true``. If the reader gets that far and the payload is also one element of an array,
it is one whole JSON value; text that is cut off, goes on after the value or is not JSON gives nothing. A leaf whose value does
not fit its declared type becomes NULL while its siblings survive; a ``results`` value that is not an
array of objects (or nulls) becomes NULL, so the message gives no people. The corrupt-record column
flags every message that lost something. Leaves survive one by one only while
``spark.sql.json.enablePartialResults`` is on, which is Spark's default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.people import person_schema

CORRUPT = "_corrupt_record"

# Options for the envelope parse. Naming the corrupt-record column keeps type errors visible
# even when only the flag is selected.
PARSE_OPTIONS = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}


def _parsed(text: Column, kind: T.DataType) -> Column:
    """``struct<value, end, _corrupt_record>`` of a text; ``end`` is true for one whole JSON value, and for
    one that is followed by further members of an object (see ``_alone``)."""
    schema = T.StructType(
        [T.StructField("value", kind), T.StructField("end", T.BooleanType()), T.StructField(CORRUPT, T.StringType())]
    )
    return F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":true}')), schema, PARSE_OPTIONS)


def _alone(text: Column) -> Column:
    """False for a value that further members follow, as in ``{"a":1},"b":2``. Only counts array elements."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def _envelope(element: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("results", T.ArrayType(element))])


def is_json(text: Column) -> Column:
    """True when the text is one whole JSON value of any kind; NULL counts as false."""
    return F.coalesce(_parsed(text, T.StringType())["end"], F.lit(False)) & _alone(text)


def decode_payload(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text, unparsed; NULL stays NULL and empty stays ''."""
    return F.col(value).cast("string") if isinstance(value, str) else value.cast("string")


def parse_envelope(json_value: Column | str = "json_value", int_postcode: bool = False,
                   person: T.DataType | None = None) -> Column:
    """Parse payload text into ``struct<results: array<person>, _corrupt_record: string>``.

    ``person`` names the only fields to read, for jobs that need few of them.
    """
    col = F.col(json_value) if isinstance(json_value, str) else json_value
    envelope = _envelope(person or person_schema(int_postcode))

    def checked(both: Column) -> Column:
        parsed = both["parsed"]
        whole = F.coalesce(parsed["end"], F.lit(False)) & both["alone"]
        lost = parsed[CORRUPT].isNotNull() | ~whole | parsed["value"].isNull()
        return F.struct(
            F.when(whole, parsed["value"]["results"]).alias("results"),
            F.when((F.octet_length(col) > 0) & lost, col).alias(CORRUPT),
        )

    # The array holds the parsed value, so that it is computed once for all its uses.
    return F.transform(F.array(F.struct(_parsed(col, envelope).alias("parsed"), _alone(col).alias("alone"))), checked)[0]


def raw_people(json_value: Column) -> Column:
    """The JSON text of each element of a valid payload's ``results``; NULL for a null element."""
    return _parsed(json_value, _envelope(T.StringType()))["value"]["results"]


def is_json_object_text(json_value: Column) -> Column:
    """True when the first non-blank character is ``{``; exact for text that is valid JSON."""
    return F.regexp_like(json_value, F.lit(r"^[ \t\n\r]*\{"))


def rejection_reason(json_value: Column, envelope: Column) -> Column:
    """Why a message gives no people, or NULL when it gives at least one.

    The first that applies: null_value, empty_value, not_json, not_object, no_results,
    bad_results, empty_results. The full JSON validity check runs only for messages whose
    parse produced no people, so good messages are parsed once.
    """
    results = envelope["results"]
    flagged = envelope[CORRUPT].isNotNull()
    return (
        F.when(json_value.isNull(), F.lit("null_value"))
        .when(F.octet_length(json_value) == 0, F.lit("empty_value"))
        .when(results.isNotNull() & (F.size(results) > 0), F.lit(None).cast("string"))
        .when(~is_json(json_value), F.lit("not_json"))
        .when(~is_json_object_text(json_value), F.lit("not_object"))
        .when(results.isNull() & ~flagged, F.lit("no_results"))
        .when(results.isNull(), F.lit("bad_results"))
        .otherwise(F.lit("empty_results"))
    )


def document_id(topic: Column, partition: Column, offset: Column, pos: Column) -> Column:
    """Deterministic document key: hex SHA-256 of ``topic:partition:offset:pos``."""
    return F.sha2(F.concat_ws(":", topic, partition.cast("string"), offset.cast("string"), pos.cast("string")), 256)


def int_as_text(col: Column) -> Column:
    """Plain decimal text of an integer column; NULL stays NULL (never 'NaN' or '12.0')."""
    return col.cast("string")


def varchar_length(col: Column) -> Column:
    """Length as a VARCHAR column counts it: code points after removing trailing spaces."""
    return F.char_length(F.rtrim(col))
