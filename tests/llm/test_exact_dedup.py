"""Exact deduplication against groups of equal texts, over files that arrive one after the other."""

import hashlib

import pytest
from pyspark.sql import functions as F

from feedloom.llm.exact_dedup import deduplicate, sha256
from feedloom.storage import fresh_dir

SCHEMA = "doc_id long, text string, kept string, digest string"


def groups(rows):
    same = {}
    normal = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    for key, text in rows:
        same.setdefault(normal(text), []).append(key)
    return sorted((k, max(same[normal(t)]), len(same[normal(t)]), k == max(same[normal(t)])) for k, t in rows)


def write(spark, rows, path):
    spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3).write.mode("append").parquet(path)


def weak(text):
    """A digest that many different texts share."""
    return (F.crc32(text.cast("binary")) % 5).cast("string")


@pytest.mark.parametrize("digest", [sha256, weak])
def test_files_that_arrive_later(spark, digest):
    first = [(1, "One text"), (2, "one TEXT"), (3, "ÉTÉ"), (4, "été"), (5, None), (6, ""), (7, " one text"), (8, "long " * 100_000)]
    later = [(9, "one text"), (10, "LONG " * 100_000), (11, "new")] + [(100 + i, "copy") for i in range(300)]
    path, checkpoint = fresh_dir(spark, "texts"), fresh_dir(spark, "seen")
    write(spark, first, path)
    columns = ["doc_id", "keep_id", "group_size", "kept"]
    found = lambda: sorted(tuple(r) for r in deduplicate(spark, path, checkpoint, digest=digest).select(*columns).collect())
    assert found() == groups(first)
    write(spark, later, path)
    assert found() == groups(first + later)
    assert found() == groups(first + later)  # nothing new arrived, so nothing is counted again


def test_repeated_rows_and_digest(spark):
    path = fresh_dir(spark, "texts")
    write(spark, [(1, "A b"), (1, "A b"), (None, "c")], path)
    rows = deduplicate(spark, path).collect()
    assert sum(r.kept for r in rows if r.doc_id == 1) == 1
    assert {r.digest for r in rows} == {hashlib.sha256(t).hexdigest() for t in (b"a b", b"c")}


def test_empty_table(spark):
    path = fresh_dir(spark, "texts")
    write(spark, [], path)
    assert deduplicate(spark, path).count() == 0
