"""Copies of stored tables in another format or store."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.storage import read_or_empty

# Formats that Spark writes as files; for others, options name the target.
FILE_FORMATS = {"parquet": {}, "orc": {}, "json": {"ignoreNullFields": "false"}}
CURRENT = "table_name string, version string, at timestamp"


class Target:
    """A place for copies: ``fmt`` and ``options`` as Spark's writers take them.

    For file formats ``path`` is a folder. Every copy of a table goes to a folder of its own, and one small row
    then makes it the current one, so readers see a table whole or not at all, and copying
    again replaces it. For other formats (``jdbc``, document databases) each table is overwritten under its name, which
    ``table_option`` passes on; there the target's own transactions decide what readers see.
    """

    def __init__(self, spark: SparkSession, fmt: str, path: str | None = None, options: dict[str, str] | None = None,
                 table_option: str = "dbtable"):
        self.spark, self.fmt, self.path, self.options, self.table_option = spark, fmt, path, dict(options or {}), table_option

    def write(self, name: str, table: DataFrame) -> None:
        if self.fmt not in FILE_FORMATS:
            table.write.format(self.fmt).options(**self.options).option(self.table_option, name).mode("overwrite").save()
            return
        version = uuid.uuid4().hex
        options = FILE_FORMATS[self.fmt] | self.options
        table.write.format(self.fmt).options(**options).mode("errorifexists").save(f"{self.path}/{name}/{version}")
        current = self.spark.range(1).select(F.lit(name).alias("table_name"), F.lit(version).alias("version"), F.current_timestamp().alias("at"))
        current.coalesce(1).write.mode("append").parquet(f"{self.path}/_current")

    def read(self, name: str, schema) -> DataFrame:
        """The current copy of a table; one that never arrived is empty."""
        if self.fmt not in FILE_FORMATS:
            return self.spark.read.format(self.fmt).options(**self.options).option(self.table_option, name).load()
        copies = read_or_empty(self.spark, f"{self.path}/_current", self.spark.createDataFrame([], CURRENT).schema)
        last = copies.where(F.col("table_name") == name).agg(F.max_by("version", "at")).first()[0]
        if last is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(self.fmt).options(**self.options).schema(schema).load(f"{self.path}/{name}/{last}")


def records(name: str, key: str, table: DataFrame) -> DataFrame:
    """store, row_id and the row as JSON text with every column, NULLs written out."""
    row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in table.columns]), {"ignoreNullFields": "false"})
    return table.select(F.lit(name).alias("store"), F.col(key).cast("string").alias("row_id"), row.alias("record"))
