"""The four relational tables in the session's catalog, with their declared VARCHAR limits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.people import TABLE_ORDER, table_ddl


def create_tables(spark: SparkSession, database: str, locations: dict[str, str] | None = None) -> None:
    """Create each table that ``database`` lacks; existing ones keep their columns and rows.

    ``locations`` names folders or files of Parquet rows that new tables take over in place.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for t in TABLE_ORDER:
        where = f" LOCATION '{locations[t]}'" if locations else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.{t} ({table_ddl(t)}) USING parquet{where}")


def declared_columns(spark: SparkSession, database: str) -> DataFrame:
    """table_name, position, column_name, data_type and max_length, as the catalog declares them."""
    parts = []
    for t in TABLE_ORDER:
        columns = spark.sql(f"DESCRIBE TABLE `{database}`.{t}").collect()
        parts.append(spark.createDataFrame([(t, i, c.col_name, c.data_type) for i, c in enumerate(columns, 1)], "table_name string, position int, column_name string, kind string"))
    limit = F.regexp_extract("kind", r"\((\d+)\)", 1)
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "position", "column_name", F.regexp_extract("kind", "^[a-z]+", 0).alias("data_type"),
        F.when(limit != "", limit.cast("int")).alias("max_length"),
    )
