"""What every declared person field holds, counted over the whole log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.operators.records import people
from feedloom.people import person_schema


def leaf_paths(schema: T.StructType | None = None, prefix: str = "") -> list[str]:
    """Dotted paths of all leaves of the person struct, in declared order."""
    found = []
    for f in schema or person_schema():
        inside = isinstance(f.dataType, T.StructType)
        found += leaf_paths(f.dataType, f"{prefix}{f.name}.") if inside else [prefix + f.name]
    return found


def profile_people(log: DataFrame) -> DataFrame:
    """One row per leaf: filled, missing and distinct values, their lengths, and the most frequent one.

    '' is a value; a NULL struct leaves its leaves missing. Of equally frequent values the smallest by code points
    is given. Values are counted before they are shuffled, so one that most people share is no hot key. A log
    without people gives every leaf with zeros.
    """
    leaves = leaf_paths()
    pairs = F.array(*[F.struct(F.lit(p).alias("field"), F.col(f"person.{p}").cast("string").alias("value")) for p in leaves])
    counted = people(log).select(F.inline(pairs)).groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    none = log.sparkSession.createDataFrame([(p, None, 0) for p in leaves], "field string, value string, n long")
    value, n = F.col("value"), F.col("n")
    each = counted.unionByName(none).groupBy("field").agg(
        F.sum(F.when(value.isNotNull(), n).otherwise(0)).alias("filled"),
        F.sum(F.when(value.isNull(), n).otherwise(0)).alias("missing"),
        F.count("value").alias("distinct_values"),
        F.min(F.char_length(value)).alias("min_length"),
        F.max(F.char_length(value)).alias("max_length"),
        F.min(F.when(value.isNotNull(), F.struct((-n).alias("less"), value.alias("value")))).alias("top"),
    )
    return each.select(
        "field", "filled", "missing", "distinct_values", "min_length", "max_length",
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_count"),
    )
