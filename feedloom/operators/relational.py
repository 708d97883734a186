"""Shaping people into the four relational tables: ids, text coercion, splits, length checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.payload import int_as_text, varchar_length
from feedloom.people import FLAT_COLUMNS, STORE_TABLES, TABLE_ORDER

# Offsets per id bucket. A bucket is the unit of the one shuffle that numbering needs, so it
# bounds the rows any one task sorts (at most this many messages) whatever the key skew.
ID_BUCKET_OFFSETS = 1 << 14


def number_rows(rows: DataFrame, group: list[str], key: str, then: list[str] | None = None,
                base: int | Column = 0, per_group: bool = False, name: str = "id",
                bucket_width: int = ID_BUCKET_OFFSETS) -> DataFrame:
    """Add ``name = base + rank`` (from 1) in ``(*group, key, *then)`` order: dense, reproducible.

    Rows are bucketed by ``(*group, key div bucket_width)`` and numbered inside their bucket,
    which is the one shuffle of the rows. The bucket sizes form a table with one row per bucket;
    its running sum gives each bucket's first rank. No task sorts more than
    one bucket, whatever the skew of ``group``, and the result does not depend on partitioning.
    With ``per_group`` the ranks restart in every group.
    """
    then = list(then or [])
    keys = [*group, "_bucket"]
    bucketed = rows.withColumn("_bucket", F.floor(F.col(key) / F.lit(bucket_width)))
    inside = Window.partitionBy(*keys).orderBy(key, *then)
    local = bucketed.withColumn("_local", F.row_number().over(inside))
    # Bucket sizes come from the same shuffled rows (the exchange is reused), so the input is
    # computed once. One row per bucket, so the ordered window below stays small.
    counts = local.groupBy(*keys).agg(F.max("_local").alias("_n"))
    before = (Window.partitionBy(*group) if per_group and group else Window.partitionBy(F.lit(0)))
    before = before.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (
        local.join(starts, keys)
        .withColumn(name, (base_col + F.col("_start") + F.col("_local")).cast("long"))
        .drop("_bucket", "_start", "_local")
    )


def assign_ids(rows: DataFrame, base: int | Column = 0, bucket_offsets: int = ID_BUCKET_OFFSETS) -> DataFrame:
    """Add ``id = base + 1 + rank`` of each person in ``(partition, offset, pos)`` order."""
    tiebreak = ["topic"] if "topic" in rows.columns else []
    return number_rows(rows, ["partition"], "offset", ["pos", *tiebreak], base, bucket_width=bucket_offsets)


def with_text_numbers(flat: DataFrame) -> DataFrame:
    """Integer street numbers and postcodes as the text the VARCHAR columns hold."""
    out = flat.withColumn("street_number", int_as_text(F.col("street_number")))
    if dict(out.dtypes).get("postcode") != "string":
        out = out.withColumn("postcode", int_as_text(F.col("postcode")))
    return out


def split_table(rows: DataFrame, table: str) -> DataFrame:
    """The ``table`` rows (``id`` and its columns) from flat rows that carry an ``id``."""
    cols = [F.col(src).alias(name) for name, _, src in STORE_TABLES[table]]
    return rows.select("id", *cols)


def split_all(rows: DataFrame) -> dict[str, DataFrame]:
    """All four tables from the same id-carrying flat rows."""
    rows = with_text_numbers(rows)
    return {t: split_table(rows, t) for t in TABLE_ORDER}


def over_long(value: Callable[[str], Column]) -> Column:
    """The values over their VARCHAR limit: array of table_name, column_name, value, length, max_length.

    ``value`` gives the text of a flat person column. NULL never violates.
    """
    checks = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            value(src).alias("value"),
            varchar_length(value(src)).cast("int").alias("length"),
            F.lit(limit).alias("max_length"),
        )
        for table in TABLE_ORDER
        for name, limit, src in STORE_TABLES[table]
    ]
    return F.filter(F.array(*checks), lambda c: c["length"] > c["max_length"])


def over_long_in(person: Column) -> Column:
    """``over_long`` of a parsed person."""
    paths = dict(FLAT_COLUMNS)

    def leaf(name: str) -> Column:
        value = person
        for part in paths[name].split("."):
            value = value[part]
        return value.cast("string")

    return over_long(leaf)


def length_violations(rows: DataFrame) -> DataFrame:
    """Every value over its VARCHAR limit: id, table_name, column_name, length, max_length.

    One pass over the flat rows checks all fifteen limited columns.
    """
    found = with_text_numbers(rows).select("id", F.explode(over_long(F.col)).alias("v"))
    return found.select("id", "v.table_name", "v.column_name", "v.length", "v.max_length")


def rebuild_flat(tables: dict[str, DataFrame]) -> DataFrame:
    """Inner join of the four tables on id: one flat row per id present in all four."""
    users = tables["users"]
    addresses = tables["addresses"]
    logins = tables["logins"].select("id", F.col("username").alias("login_username"))
    contacts = tables["contacts"]
    return (
        users.join(addresses, "id")
        .join(logins, "id")
        .join(contacts, "id")
        .select(
            "id", "gender", "first_name", "last_name", "title", "email", "username",
            "street_name", "street_number", "city", "state", "country", "postcode",
            "login_username", "phone", "cell",
        )
    )
