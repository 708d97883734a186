"""Bounded samples of labelled documents, for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PER_LABEL = 2000
MAX_TEXT = 200_000


def fold(key: str, folds: int) -> Column:
    """The fold of a row: crc32 of the key as text, modulo ``folds``. A null key is in no fold."""
    return F.crc32(F.col(f"`{key}`").cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text", limit: int = MAX_PER_LABEL) -> list[tuple[str, int]]:
    """Texts and labels of at most ``limit`` documents of each label, 0 and 1, in hash order.

    Only texts of 1 to ``MAX_TEXT`` characters are taken, so the sample has a fixed size bound.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("__key"), F.col(label).cast("int").alias("__label"))
    found = docs.where(F.length(text).between(1, MAX_TEXT)).select(F.col(key).alias("__key"), F.col(text).alias("__text")).join(known, "__key")
    order = [F.xxhash64("__key", F.lit(label)), "__key"]
    ids = [found.where(F.col("__label") == v).select("__key").orderBy(*order).limit(limit) for v in (0, 1)]
    picked = F.broadcast(ids[0].union(ids[1]).distinct())
    rows = found.join(picked, "__key", "left_semi").orderBy(*order, "__text").limit(2 * limit).collect()
    return [(r["__text"], r["__label"]) for r in rows]
