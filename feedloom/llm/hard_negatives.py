"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are exact integer inner products. Vectors are reduced modulo several small primes, so that
ordinary float32 matrix products of the remainders stay exact; the Chinese remainder theorem gives
the signed scores back. Anchors and rows meet in blocks, and each pair of blocks returns only the best
few rows of an anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from feedloom.llm.batches import small_batches
from feedloom.llm.bit_sliced import quantised
from feedloom.storage import fresh_dir

BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 8_192
SPAN = 4  # blocks of rows that an anchor block is sent to together
TILE = 256
# Odd primes below 512: products of 256 pairs of remainders, each at most 254 from zero, add up to less than 2**24.
PRIMES = (509, 503, 499, 491, 487, 479, 467, 463)
CHUNK = 256
LEAST = np.iinfo(np.int64).min


def balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders from -(prime // 2) to prime // 2."""
    rest = values % prime
    return rest - prime * (rest > prime // 2)


def remainders(vectors: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    return [balanced(vectors, p).astype(np.float32) for p in primes]


def products(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Inner products of all pairs of rows, given as remainders.

    Each digit of the result in the mixed radix of the primes is balanced too, so the sum is signed.
    It fits 64 bits as the scores do, even where the primes' own product doesn't.
    """
    digits: list[np.ndarray] = []
    for a, b, prime in zip(left, right, primes):
        total = sum(balanced((a[:, c : c + CHUNK] @ b[:, c : c + CHUNK].T).astype(np.int32), prime) for c in range(0, a.shape[1], CHUNK))
        for digit, earlier in zip(digits, primes):
            total = (total - digit) % prime * pow(earlier, -1, prime)
        digits.append(balanced(total, prime))
    scores = np.zeros(digits[0].shape, np.int64)
    for digit, prime in zip(reversed(digits), reversed(primes[: len(digits)])):
        scores = scores * prime + digit
    return scores


def primes_for(bound: float) -> tuple[int, ...]:
    """As few primes as tell all numbers from -bound to bound apart."""
    product, n = PRIMES[0], 1
    while product <= 2 * bound + 1 and n < len(PRIMES):
        product, n = product * PRIMES[n], n + 1
    return PRIMES[:n]


def best_first(scores: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of the highest scores of each row, one column at a time; ``scores`` is used up."""
    rows = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        at = scores.argmax(1)
        found = scores[rows, at] != LEAST
        yield rows[found], at[found]
        scores[rows, at] = LEAST


class Block:
    """Rows in order of their ids: ``head`` holds id, label and bounds of each, ``vectors`` the rest."""

    def __init__(self, head: bytes, vectors: bytes, n: int, kind: str):
        head, vectors = np.frombuffer(head, np.int64).reshape(n, -1), np.frombuffer(vectors, kind).reshape(n, -1)
        order = np.argsort(head[:, 0], kind="stable")
        self.head, self.vectors = head[order], vectors[order].astype(np.int64)
        self.ids, self.labels, self.bounds = self.head[:, 0], self.head[:, 1], self.head[:, 2:]


def _positives(anchors: Block, rows: Block, primes: tuple[int, ...], k: int) -> Iterator[list[np.ndarray]]:
    """anchor, 0, row and score of the ``k`` best rows that share an anchor's label."""
    for label in np.intersect1d(anchors.labels, rows.labels):
        ours, theirs = np.flatnonzero(anchors.labels == label), np.flatnonzero(rows.labels == label)
        right = remainders(rows.vectors[theirs], primes)
        for start in range(0, len(ours), TILE):
            some = ours[start : start + TILE]
            scores = products(remainders(anchors.vectors[some], primes), right, primes)
            scores[anchors.ids[some][:, None] == rows.ids[theirs]] = LEAST
            kept = scores.copy()
            for i, j in best_first(scores, k):
                yield [anchors.ids[some[i]], np.zeros(len(i), np.int64), rows.ids[theirs[j]], kept[i, j]]


def _negatives(anchors: Block, rows: Block, primes: tuple[int, ...], k: int, percent: int) -> Iterator[list[np.ndarray]]:
    """anchor, place of the positive, row and score of the ``k`` best rows in each positive's window."""
    right = remainders(rows.vectors, primes)
    for start in range(0, len(anchors.ids), TILE):
        ids, labels, high = (x[start : start + TILE] for x in (anchors.ids, anchors.labels, anchors.bounds))
        low = high // 100 * percent + -(-(high % 100 * percent) // 100)
        scores = products(remainders(anchors.vectors[start : start + TILE], primes), right, primes)
        least = np.where(high >= 0, low, np.iinfo(np.int64).max).min(1)
        fits = (scores <= high.max(1)[:, None]) & (scores >= least[:, None]) & (labels[:, None] != rows.labels) & (ids[:, None] != rows.ids)
        i, j = np.nonzero(fits)
        found = scores[i, j]
        order = np.lexsort((j, -found, i))
        i, j, found = i[order], j[order], found[order]
        starts = np.searchsorted(i, np.arange(len(ids) + 1))
        for a in np.flatnonzero(np.diff(starts)).tolist():
            window = found[starts[a] : starts[a + 1]]
            firsts, ends = np.searchsorted(-window, -high[a]), np.searchsorted(-window, -low[a], "right")
            for place in np.flatnonzero((high[a] >= 0) & (firsts < ends)).tolist():
                some = slice(starts[a] + firsts[place], starts[a] + min(ends[place], firsts[place] + k))
                n = some.stop - some.start
                yield [np.full(n, ids[a]), np.full(n, place), rows.ids[j[some]], found[some]]


FOUND = ("anchor_id", "place", "row_id", "score")


def _blocks(rows: DataFrame, size: int, kind: str, name: str) -> DataFrame:
    """Rows with ``id``, ``label``, ``bounds`` and ``v`` as blocks of up to ``size``, one length of vectors each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def block(length: int) -> pa.RecordBatch:
            heads, vectors = zip(*held.pop(length))
            n = sum(map(len, heads))
            columns = [[length], [n], [np.concatenate(heads).tobytes()], [np.concatenate(vectors).tobytes()]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=["length", "n", "head", "vectors"])

        for batch in batches:
            lengths = pc.list_value_length(batch.column("v")).to_numpy()
            for length in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == length))
                matrix = lambda c: part.column(c).flatten().to_numpy().reshape(part.num_rows, -1)
                bounds = matrix("bounds") if len(part.column("bounds").flatten()) else np.zeros((part.num_rows, 0), np.int64)
                head = np.column_stack([part.column("id").to_numpy(), part.column("label").to_numpy(), bounds])
                vectors = matrix("v").astype(kind)
                for start in range(0, len(head), size):
                    held.setdefault(length, []).append((head[start : start + size], vectors[start : start + size]))
                    if sum(len(h) for h, _ in held[length]) >= size:
                        yield block(length)
        for length in list(held):
            yield block(length)

    path = fresh_dir(rows.sparkSession, name)
    packed = rows.select("id", "label", "bounds", "v").mapInArrow(pack, "length int, n int, head binary, vectors binary")
    packed.withColumn("block", F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.schema("length int, n int, head binary, vectors binary, block long").parquet(path)


def _search(anchors: DataFrame, rows: DataFrame, kind: str, find: Callable[[Block, Block], Iterator[list[np.ndarray]]], k: int) -> DataFrame:
    """What ``find`` returns for every pair of blocks; of each anchor and place, the ``k`` best.

    Both sides are dealt over a grid, so that neither an anchor block nor a block of rows is a hot key.
    """
    n_anchors, n_spans = anchors.count(), -(-rows.count() // SPAN)
    places = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(1, n) - 1)))
    numbered = anchors.withColumn("at", F.row_number().over(W.orderBy("block")) - 1) if n_anchors > 1 else anchors.withColumn("at", F.lit(0))
    ours = numbered.select("at", F.col("length").alias("l"), F.col("n").alias("m"), F.col("head").alias("h"), F.col("vectors").alias("v"), places(n_spans).alias("span"))
    theirs = rows.select("length", "n", "head", "vectors", F.pmod(F.xxhash64("block"), F.lit(max(1, n_spans))).cast("int").alias("span"), places(n_anchors).alias("at"))
    pairs = theirs.join(ours, ["at", "span"]).where("length = l").select("m", "h", "v", "n", "head", "vectors")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                m, h, v, n, head, vectors = (c[i].as_py() for c in batch.columns)
                found = list(find(Block(h, v, m, kind), Block(head, vectors, n, kind)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)], names=list(FOUND))

    best = pairs.mapInArrow(run, ", ".join(f"{c} long" for c in FOUND))
    rank = F.row_number().over(W.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "row_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80,
                   key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, the best
    ``negatives`` rows of another label that score from ``percent`` % of the positive's score up to it.

    A score is the inner product of the vectors' components times 256, rounded down. Higher ones come
    first, ties by the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id`` and both scores;
    anchors and positives without a negative in that window have no row.

    Rows with a null id or label, or a vector that is null, empty, holds a null or non-finite component or is so
    long that scores would leave 64 bits (2**31 after scaling) take no part. Only vectors of one length are
    compared. Of anchors with one id the least counts. A row never matches an anchor of its own id; rows
    that repeat another's id are rows of their own.
    """
    spark = rows.sparkSession

    def ready(df: DataFrame) -> DataFrame:
        plain = df.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), quantised(vector).alias("v"))
        norm = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
        return plain.withColumn("norm", norm).where(f"id is not null and label is not null and norm < {2.0**62}")

    theirs = ready(rows).withColumn("bounds", F.array().cast("array<long>"))
    ours = ready(anchors).groupBy("id").agg(F.min(F.struct("label", "v", "norm")).alias("a")).select("id", "a.*")
    highest = theirs.agg(F.max("norm")).first()[0] or 0.0, ours.agg(F.max("norm")).first()[0] or 0.0
    primes = primes_for((highest[0] * highest[1]) ** 0.5 * 1.001)
    longest = max(highest) ** 0.5 * 1.001 + 1
    kind = next(k for k, limit in (("<i2", 2**15), ("<i4", 2**31), ("<i8", float("inf"))) if longest < limit)
    with small_batches(spark):
        row_blocks = _blocks(theirs, BLOCK_ROWS, kind, "row-blocks")
        anchor_blocks = _blocks(ours.withColumn("bounds", F.array().cast("array<long>")), BLOCK_ANCHORS, kind, "anchor-blocks")
        found = _search(anchor_blocks, row_blocks, kind, partial(_positives, primes=primes, k=positives), positives)
        path = fresh_dir(spark, "positives")
        found.select("anchor_id", "rank", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(path)
        best = spark.read.schema("anchor_id long, rank int, positive_id long, positive_score long").parquet(path)
        scores = F.map_from_entries(F.collect_list(F.struct("rank", "positive_score")))
        bounds = F.expr(f"transform(sequence(1, {positives}), r -> coalesce(scores[r], -1L))")
        windows = best.groupBy(F.col("anchor_id").alias("id")).agg(scores.alias("scores")).select("id", bounds.alias("bounds"))
        window_blocks = _blocks(ours.join(windows, "id"), BLOCK_ANCHORS, kind, "window-blocks")
        near = _search(window_blocks, row_blocks, kind, partial(_negatives, primes=primes, k=negatives, percent=percent), negatives)
        path = fresh_dir(spark, "negatives")
        near.write.parquet(path)
    near = spark.read.schema(near.schema).parquet(path)
    named = best.select("anchor_id", (F.col("rank") - 1).cast("long").alias("place"), "positive_id", "positive_score")
    return near.join(named, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
