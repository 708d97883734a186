"""Documents whose sets of five-word shingles are similar, grouped by exact links.

An index over the rarest shingles of every set finds the candidates. Two kinds of work are skipped.
By position: a shingle far down in a set's order leaves too few others for the required overlap, so
that part of an index list is not read; and sets that share too few of their first shingles are not compared. By relation: a set found similar to a leader takes over the
leader's group, and after that only sets of other groups are compared with it. Groups of many near
copies therefore cost about one comparison per member.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from feedloom.llm.batches import add_columns, small_batches
from feedloom.storage import fresh_dir

WORDS = 5
PERCENT = 75
LEADERS = 4
# Frequent shingles go last in the order of all sets. How many are known changes speed, not results.
MAX_FREQUENT = 500_000
# Sides of joins up to this many rows of two numbers are broadcast; larger ones are shuffled.
MAX_BROADCAST_ROWS = 1_000_000
# Common index entries that are looked for before two sets are compared. It changes speed, not results.
SHARED = 8
MIX = np.uint64(0x9E3779B97F4A7C15)
BINS = np.arange(64, dtype=np.uint64) << np.uint64(58)
# Sketches of sets with similarity 0.75 differ in about 8 of 64 bits, those of unrelated sets in 32.
MAX_SKETCH_BITS = 18


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word runs; a shorter text's words are one run."""
    words = (text or "").encode(errors="replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = (runs ^ each[k : k + len(runs)]) * MIX
        runs ^= runs >> np.uint64(31)
    return np.unique(runs)


def frequent_shingles(docs: DataFrame, text: str) -> np.ndarray:
    """Shingles that many documents hold, the most frequent last. Each task reports those that at
    least two documents of one of its batches hold."""

    def begin():
        def run(texts: pa.Array):
            found, counts = np.unique(np.concatenate([*map(shingles, texts.to_pylist()), np.zeros(0, np.uint64)]), return_counts=True)
            often = counts >= 2
            rows = [[{"shingle": int(s), "n": int(n)} for s, n in zip(found[often].view(np.int64), counts[often])]]
            return [rows + [[]] * (len(texts) - 1)]

        return run

    counted = add_columns(docs, text, "found array<struct<shingle:bigint,n:bigint>>", begin, keep=[])
    totals = counted.select(F.inline("found")).groupBy("shingle").agg(F.sum("n").alias("n"))
    top = totals.orderBy(F.desc("n"), "shingle").limit(MAX_FREQUENT).select("shingle").toArrow()
    return top["shingle"].to_numpy()[::-1].view(np.uint64)


def ordered_sets(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Each text's shingles in the order of the index, a digest of the set, the shingles that are
    least under ``LEADERS`` different hashes, which choose its leaders, a sketch: one bit of the
    least shingle in each of 64 ranges, how many shingles lie in each of 256 ranges (null for sets
    with over 127 in one), and how many are frequent."""
    frequent = frequent_shingles(docs, text)
    order = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[order], order))

    def begin():
        known, place = shared.value

        def one(text: str | None):
            found = shingles(text)
            if not len(found):
                return [], None, [], None, None, 0
            digest = xxhash.xxh3_128_digest(found.tobytes())
            keys = [int(((found ^ (found >> np.uint64(29 + k))) * (MIX + np.uint64(2 * k))).min().view(np.int64)) for k in range(LEADERS)]
            lowest = found[np.searchsorted(found, BINS) % len(found)]
            sketch = int(np.packbits((lowest * MIX) >> np.uint64(63) == 1).view(np.int64)[0])
            ranges = np.bincount((found >> np.uint64(56)).astype(np.int64), minlength=256)
            usual = 0
            if len(known):
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                often = known[at] == found
                usual = int(often.sum())
                found = np.concatenate([found[~often], found[often][np.argsort(place[at[often]])]])
            return found.view(np.int64), digest, keys, sketch, ranges.astype(np.int8) if ranges.max() < 128 else None, usual

        def run(texts: pa.Array):
            return list(zip(*map(one, texts.to_pylist())))

        return run

    return add_columns(docs, text, "shingles array<bigint>, digest binary, leaders array<bigint>, sketch bigint, ranges array<tinyint>, usual int", begin, keep)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(T.StructType(df.schema.fields)).parquet(path)


def _small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it is small; else it stays as it is."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def groups_of(links: DataFrame) -> DataFrame:
    """``member`` and ``group``, the least number reachable, for the ends of links ``a``, ``b``.

    Each round points the neighbours of every number to its least neighbour: first the larger ones,
    then the smaller ones. It ends when every member points to its group's least number.
    """
    links = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(links.join(least, "a").select("a", F.col("m").alias("b"))).where("a != b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x")).select("x.a", "x.b").where("a != b").distinct()
        links = _stored(small, "links")
        ends = links.agg(F.count("*"), F.countDistinct("a")).first()
        if ends[0] == ends[1] and links.join(links.select(F.col("a").alias("b")).distinct(), "b", "left_semi").isEmpty():
            return links.select(F.col("a").alias("member"), F.col("b").alias("group"))


def _similar(common: Column, n_a: Column, n_b: Column) -> Column:
    return 100 * common >= PERCENT * (n_a + n_b - common)


def _with_sets(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """The pairs ``a``, ``b`` with columns of both sets, named as ``n_a`` and ``n_b``.

    Only sets that a pair names are shuffled, and those of ``a`` only for very many pairs.
    """

    def side(end: str) -> DataFrame:
        named = sets.join(_small(pairs.select(F.col(end).alias("row")).distinct()), "row", "left_semi")
        return named.select(F.col("row").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in columns])

    return _small(pairs).join(side("a"), "a").join(side("b"), "b")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the distinct pairs ``a``, ``b`` whose sets are similar enough.

    Counts in 256 ranges come first: sets share at most the smaller count of each range, so no similar
    pair is lost, and few whole sets are compared.
    """
    counted = _with_sets(_stored(pairs, "pairs"), sets, "n", "ranges")
    most = F.aggregate(F.zip_with("ranges_a", "ranges_b", lambda x, y: F.least(x, y).cast("int")), F.lit(0), lambda total, n: total + n)
    possible = counted.where(F.coalesce(_similar(most, F.col("n_a"), F.col("n_b")), F.lit(True))).select("a", "b")
    both = _with_sets(_stored(possible, "possible-pairs"), sets, "n", "shingles")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return both.where(_similar(common, F.col("n_a"), F.col("n_b"))).select("a", "b")


def _sharing(lists: DataFrame) -> DataFrame:
    """Pairs of sets of different groups that share enough index entries to be similar.

    Similar sets have ``overlap`` shingles in common at least. The larger set's entries leave out fewer than
    that, so ``needed`` of the common ones are entries of both sets. The first ``SHARED`` of them are looked
    for, where both sets still have the others to come. Fewer are looked for if that leaves the frequent
    shingles unread, which come last: ``usual`` counts them in each set, and may be missing.
    """
    if "usual" not in lists.columns:
        lists = lists.withColumn("usual", F.lit(0))
    a, b = lists.alias("a"), lists.alias("b")
    overlap = F.ceil((F.col("a.n") + F.col("b.n")) * PERCENT / F.lit(100.0 + PERCENT))
    needed = overlap - F.ceil(F.greatest("a.n", "b.n") * PERCENT / F.lit(100.0)) + 1
    first = F.greatest(F.lit(1), F.least(F.lit(SHARED), needed, overlap - F.least("a.usual", "b.usual")))
    reached = (needed > 0) & (F.least("a.rest", "b.rest") >= overlap - first + 1)
    shared = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.group") < F.col("b.group")) & reached)
    counted = shared.groupBy(F.col("a.row").alias("a"), F.col("b.row").alias("b")).agg(F.count("*").alias("shared"), F.first(first).alias("first"))
    return counted.where("shared >= first").select("a", "b")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two rows are linked if their sets of five-word shingles, in lower case, have a Jaccard similarity
    of 0.75 or more; a component holds all rows that links connect, and its id is the least key in
    it. Texts without words, null among them, have no shingles and no links: their id is their own
    key. Null keys are ignored in ids; a component of null keys has a null id. Repeated rows come
    out as often as they come in.
    """
    plain = docs.select(F.col(key).alias("__key"), F.col(text).alias("__text"))
    with small_batches(docs.sparkSession):
        sets = ordered_sets(plain, "__text", ["__key"]).withColumn("row", F.monotonically_increasing_id())
        sets = _stored(sets, "sets").withColumn("n", F.size("shingles"))
    # Equal sets are one: the one that comes first stands for all.
    equal = _stored(sets.where("n > 0").groupBy("digest").agg(F.min("row").alias("row")), "equal")
    one_each = sets.where("n > 0").select("row", "leaders", "sketch", "usual", "n", "digest").join(equal, ["digest", "row"], "left_semi")

    # Sketches only save comparisons here: links that they miss are found through the index below. A leader has
    # the least share of shingles of its own, as the text has that all its edited copies come from.
    led = one_each.select("row", "sketch", F.struct((1 - F.col("usual") / F.col("n")).alias("own"), -F.col("n"), "row", "sketch").alias("rank"), F.explode("leaders").alias("leader"))
    heads = led.groupBy("leader").agg(F.min("rank").alias("head"), F.count("*").alias("size")).where("size > 1")
    alike = led.join(heads, "leader").where(f"row != head.row and bit_count(sketch ^ head.sketch) <= {MAX_SKETCH_BITS}")
    near = _stored(_linked(alike.select(F.col("row").alias("a"), F.col("head.row").alias("b")).distinct(), sets), "near")
    groups = groups_of(near)

    prefix = F.expr(f"transform(slice(shingles, 1, n - cast(ceil(n * {PERCENT} / 100D) as int) + 1), (s, i) -> struct(s as shingle, n - i as rest))")
    one_each = sets.where("n > 0").join(_small(equal.select("row")), "row", "left_semi")
    grouped = one_each.join(_small(groups), one_each["row"] == groups["member"], "left").withColumn("group", F.coalesce("group", "row"))
    index = grouped.select("row", "n", "group", "usual", F.inline(prefix))
    # A shingle is of use if sets of different groups hold it.
    holders = W.partitionBy("shingle")
    several = index.withColumn("low", F.min("group").over(holders)).withColumn("high", F.max("group").over(holders)).where("low != high")
    links = near.union(_linked(_sharing(_stored(several.drop("low", "high"), "lists")), sets))
    groups = groups_of(links)

    members = (
        sets.select("__key", "row", "n", "digest")
        .join(equal.select("digest", F.col("row").alias("one")), "digest", "left")
        .join(groups, F.col("one") == F.col("member"), "left")
        .select("__key", "n", F.coalesce("group", "one", "row").alias("group"))
    )
    ids = members.groupBy("group").agg(F.min("__key").alias("component_id"))
    return members.join(ids, "group").select(F.col("__key").alias(key), F.col("n").cast("long").alias("n_shingles"), "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
