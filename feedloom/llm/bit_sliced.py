"""Exact top-k search by inner product over a bit-sliced index of quantised vectors.

A block of rows keeps one bitmap per bit of every attribute. A query's scores for all rows of the
block come from adding those bitmaps as binary numbers, 64 rows in each machine word. The best rows
are then read off the sums' bitmaps from the most significant slice down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

SCALE = 256
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 128


def quantised(vector: str, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component; null for vectors that are null, empty, or hold a null or
    non-finite component."""
    x = F.col(vector)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~bad & (F.size(x) > 0), F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")))


def slices(values: np.ndarray) -> list[np.ndarray]:
    """Bitmaps of non-negative numbers, the least significant bit first."""
    packed = [np.packbits((values >> b & 1).astype(np.uint8), bitorder="little") for b in range(int(values.max(initial=0)).bit_length())]
    return [np.pad(p, (0, -len(p) % 8)).view(np.uint64) for p in packed]


def add_bitmaps(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """The sum of bitmaps, ``columns[b]`` holding those of weight 2**b, as one bitmap per bit.

    Three bitmaps of one weight become a sum of that weight and a carry of the next.
    """
    total, b = [], 0
    while b < len(columns):
        column = columns[b]
        if b + 1 == len(columns) and len(column) > 1:
            columns.append([])
        while len(column) > 2:
            x, y, z = column.pop(), column.pop(), column.pop()
            either = x ^ y
            column.insert(0, either ^ z)
            columns[b + 1].append((x & y) | (either & z))
        if len(column) == 2:
            x, y = column
            columns[b + 1].append(x & y)
            column = [x ^ y]
        total.append(column[0] if column else None)
        b += 1
    return total


class SlicedBlock:
    """The index of one block: rows in order of their ids, each attribute less its least value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high = self.vectors.min(0), self.vectors.max(0)
        self.up = [slices(x) for x in (self.vectors - self.low).T]
        self.down = [slices(x) for x in (self.high - self.vectors).T]
        bits = np.zeros(-(-len(ids) // 64) * 64, np.uint8)
        bits[: len(ids)] = 1
        self.rows = np.packbits(bits, bitorder="little").view(np.uint64)

    def top(self, query: np.ndarray, k: int, own: int) -> np.ndarray:
        """Places of the k best rows, ties to smaller ids; the query's own row takes no part.

        A negative weight adds the attribute's distance from its greatest value instead, so all
        terms are sums of non-negative numbers and differ from the scores by a constant.
        """
        bits = max(map(len, self.up + self.down), default=0) + int(np.abs(query).max(initial=0)).bit_length()
        columns: list[list[np.ndarray]] = [[] for _ in range(bits + 1)]
        for d, weight in enumerate(query.tolist()):
            planes = self.up[d] if weight > 0 else self.down[d]
            for shift in range(abs(weight).bit_length()):
                if abs(weight) >> shift & 1:
                    for b, plane in enumerate(planes):
                        columns[shift + b].append(plane)
        sums = add_bitmaps(columns)
        sure, open_rows = np.zeros_like(self.rows), self.rows.copy()
        at = np.flatnonzero(self.ids == own)
        for i in at:
            open_rows[i // 64] &= ~(np.uint64(1) << np.uint64(i % 64))
        for plane in reversed(sums):
            if plane is None:
                continue
            higher = open_rows & plane
            if int(np.bitwise_count(sure | higher).sum()) <= k:
                sure, open_rows = sure | higher, open_rows & ~plane
            else:
                open_rows = higher
        best, tied = (np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (sure, open_rows))
        return np.concatenate([best, tied[: k - len(best)]])


def top_matches(rows: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: for each query the ``k`` rows with the
    highest inner product of quantised vectors, ties to the smaller id.

    Rows with a null id or a vector that cannot be quantised take no part; nor does a row whose id
    is the query's. Vectors must have one length; those of another than the query's are left out.
    Ids should be unique: of rows with one id each is a row of its own. Scores must fit 64 bits.

    Rows form blocks of about ``BLOCK_ROWS`` and queries blocks of ``BLOCK_QUERIES``. Each pair of
    blocks is one piece of work that returns ``k`` rows a query, so no task holds more than that.
    """
    def blocks(df: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        ready = df.select(F.col(key).cast("long").alias("id"), quantised(vector).alias("v")).where("id is not null and v is not null")
        count = -(-max(1, ready.count()) // size)
        grouped = ready.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
        return grouped.groupBy(name).agg(F.collect_list(F.struct("id", "v")).alias(name + "s")), count

    row_blocks, _ = blocks(rows, BLOCK_ROWS, "row_block")
    query_blocks, n_queries = blocks(queries, BLOCK_QUERIES, "query_block")
    work = row_blocks.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1)))).join(query_blocks, "query_block")
    schema = T.StructType.fromDDL("query_id long, vec_id long, score long")

    def parts(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Ids and vectors of one block, by vector length."""
        flat = column.flatten()
        ids, lists = flat.field("id").to_numpy(), flat.field("v")
        lengths = pa.compute.list_value_length(lists).to_numpy()
        values, ends = lists.flatten().to_numpy(), np.cumsum(lengths)
        return {int(n): (ids[lengths == n], np.stack([values[e - n : e] for e in ends[lengths == n]])) for n in np.unique(lengths)}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found, asked = (parts(batch.column(name).slice(i, 1)) for name in ("row_blocks", "query_blocks"))
                for n in found.keys() & asked.keys():
                    block, out = SlicedBlock(*found[n]), []
                    for own, query in zip(*asked[n]):
                        best = block.top(query, k, own)
                        out.append((np.full(len(best), own), block.ids[best], block.vectors[best] @ query))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names=schema.names)

    spread = work.select("row_blocks", "query_blocks", F.xxhash64("row_block", "query_block").alias("piece")).repartition("piece")
    best = spread.select("row_blocks", "query_blocks").mapInArrow(search, schema)
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_matches(rows, rows.where(F.col("vec_id") % 50 == 0))
