"""What later loads changed in a document collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.documents import JSON_OPTIONS
from feedloom.people import PERSON_FIELDS

LOADS_PER_BUCKET = 1 << 10


def document_changes(versions: DataFrame, loads_per_bucket: int = LOADS_PER_BUCKET) -> DataFrame:
    """_id, load_no, field, old_value and new_value for every field that differs from the version before.

    ``versions`` holds ``_id``, ``load_no`` and the nine person fields. Struct fields are compared and given as JSON
    text with every key; NULL equals NULL but not a struct of NULLs. Copies of a version change nothing.

    Versions are compared inside buckets of loads; only the last version of each bucket goes on to the
    next one, so a document that every load rewrites is not sorted by one task.
    """
    kinds = dict(versions.dtypes)
    text = lambda f: F.col(f) if kinds[f] == "string" else F.to_json(F.col(f), JSON_OPTIONS)
    rows = versions.select(
        "_id", "load_no", F.floor(F.col("load_no") / F.lit(loads_per_bucket)).alias("bucket"),
        F.struct(*[text(f).alias(f) for f in PERSON_FIELDS]).alias("now"),
    ).repartition("_id", "bucket")
    lasts = rows.groupBy("_id", "bucket").agg(F.max_by("now", "load_no").alias("last"))
    carried = lasts.select("_id", "bucket", F.lag("last").over(Window.partitionBy("_id").orderBy("bucket")).alias("carried"))
    before = F.lag("now").over(Window.partitionBy("_id", "bucket").orderBy("load_no"))
    pairs = rows.withColumn("before", before).join(carried.where("carried is not null"), ["_id", "bucket"], "left")
    pairs = pairs.withColumn("before", F.coalesce("before", "carried")).where("before is not null")

    def change(f: str) -> Column:
        return F.struct(F.lit(f).alias("field"), F.col(f"before.{f}").alias("old_value"), F.col(f"now.{f}").alias("new_value"))

    changed = F.filter(F.array(*map(change, PERSON_FIELDS)), lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return pairs.select("_id", "load_no", F.inline(changed))
