"""A uniform shuffle of a table into shards of exact sizes.

How many rows each block of the input sends to each shard is drawn first, from the hypergeometric
distribution that a uniform shuffle would follow. Rows then need no common order: each block is
permuted by itself, its rows go to the shards in the drawn numbers, and each shard is permuted again.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from feedloom.storage import fresh_dir

# Bounds the matrix that is broadcast: one row of shard limits per block.
MAX_BLOCKS = 20_000
BUCKET_ROWS = 2_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken without replacement are among the ``good`` ones.

    Inverts the distribution within 12 standard deviations of its mean, for totals of any size.
    """
    total = good + bad
    mean = draws * good / total if total else 0.0
    spread = 12 * (mean * bad / total * (total - draws) / max(1, total - 1)) ** 0.5 + 12 if total else 0
    low, high = max(0, draws - bad, int(mean - spread)), min(good, draws, int(mean + spread))
    k = np.arange(low, high, dtype=float)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    mass = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(mass, rng.random() * mass[-1]))


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; rows and columns have the given sums."""
    rng, left, matrix = np.random.default_rng(seed), list(shards), []
    for size in blocks:
        row, rest = [], sum(left)
        for s, room in enumerate(left):
            rest -= room
            n = hypergeometric(rng, room, rest, size)
            row.append(n)
            size -= n
        left = [a - b for a, b in zip(left, row)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(docs: DataFrame, n_shards: int = 16, seed: int = 0) -> DataFrame:
    """``docs`` with ``shard``, from 0, and ``slot``, gapless from 0 in each shard.

    Every assignment of rows to places is equally likely. Shard sizes differ by at most one row,
    whatever the rows hold: nulls and repeated rows are rows like others. Input columns named
    ``shard`` or ``slot`` are replaced. The permuted blocks are written to the shared folder, so
    that a repeated task finds every row where it was.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "blocks")
    plain = docs.select(*[f"`{c}`" for c in docs.columns if c.lower() not in ("shard", "slot")])
    permuted = plain.coalesce(MAX_BLOCKS).withColumn("__by", F.rand(seed)).sortWithinPartitions("__by").drop("__by")
    permuted = permuted.withColumn("__id", F.monotonically_increasing_id())
    permuted.write.parquet(path)
    rows = spark.read.schema(T.StructType(permuted.schema.fields)).parquet(path)
    rows = rows.withColumn("__block", F.shiftright("__id", 33)).withColumn("__rank", F.col("__id").bitwiseAND(2**33 - 1))

    blocks = [(r["__block"], r["count"]) for r in rows.groupBy("__block").count().orderBy("__block").collect()]
    total = sum(n for _, n in blocks)
    sizes = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    matrix = communication_matrix([n for _, n in blocks], sizes, seed)
    limits = json.dumps([{"__block": b, "__limits": np.cumsum(row).tolist()} for (b, _), row in zip(blocks, matrix)])
    plan = spark.range(1).select(F.inline(F.from_json(F.lit(limits), "array<struct<__block:bigint,__limits:array<bigint>>>")))

    buckets = max(1, total // n_shards // BUCKET_ROWS)
    sent = (
        rows.join(F.broadcast(plan), "__block")
        .withColumn("shard", F.expr("size(filter(__limits, x -> x <= __rank))"))
        .withColumn("__by", F.xxhash64("__id", F.lit(seed)))
        .withColumn("__bucket", F.pmod(F.shiftright("__by", 20), F.lit(buckets)))
    )
    earlier = W.partitionBy("shard").orderBy("__bucket").rowsBetween(W.unboundedPreceding, -1)
    bases = sent.groupBy("shard", "__bucket").count().select(
        "shard", "__bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__base")
    )
    place = F.row_number().over(W.partitionBy("shard", "__bucket").orderBy("__by", "__id")) - 1
    return (
        sent.withColumn("__place", place)
        .join(bases, ["shard", "__bucket"])
        .select(*[f"`{c}`" for c in plain.columns], "shard", (F.col("__base") + F.col("__place")).alias("slot"))
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in 16 shards with equal row counts, with its size and checksum."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(docs).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
