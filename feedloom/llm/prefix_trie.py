"""The prefix trie of conversations: what they have in common from their first turn on.

Conversations sorted by their turns stand next to those they share most with. An edge between two
neighbours is as deep as the turns they share. Taken from the deepest edge up, each edge joins two
groups of neighbours, and each join makes or extends a node at which conversations part. Every task
does so for its own range of the order. What it shares with other ranges, the prefixes of its first
and last conversation, it hands on with the totals of all that hangs below them; the same joins over
these few prefixes then complete the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from feedloom.llm.batches import small_batches
from feedloom.storage import fresh_dir

DIGEST = 16
TURNS_PER_TASK = 500_000
MAX_BROADCAST_ROWS = 1_000_000
NONE = 2**63 - 1

# One row per chain: nodes one below the other that the same conversations pass through. ``saved``
# has a value for each, from the top. ``task`` and ``item`` name the prefix above a chain, where other
# tasks may share it; rows with a ``path`` are such prefixes.
CHAIN = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "parent_conv_id", "top", "n_convs", "n_children", "n_leaves")]
    + [("saved", pa.list_(pa.int64())), ("ends_sha256", pa.string()), ("task", pa.int32()), ("item", pa.int32())]
    + [("path", pa.binary()), ("below", pa.list_(pa.int64())), ("ends", pa.binary())]
)


class Chains:
    """The joins of neighbouring sequences, deepest first.

    ``paths`` are distinct, sorted, and made of digests; ``below[i][d]`` is the text length of the
    first ``d`` turns of path ``i``. The other arguments are totals of what ends at each path or hangs
    below it. Prefixes of path ``i`` of up to ``shared[i]`` turns are left to others.
    """

    def __init__(self, paths: list[bytes], below: list[np.ndarray], n: list[int], low: list[int], children: list[int],
                 leaves: list[int], saved: list[int], shared: np.ndarray):
        self.depth = [len(p) // DIGEST for p in paths]
        self.below, self.n, self.low, self.children, self.leaves, self.saved = below, n, low, children, leaves, saved
        self.text, self.parent = list(range(len(paths))), [-1] * len(paths)
        common = shared_turns(paths)
        group, top = list(range(len(paths))), list(range(len(paths)))

        def find(i: int) -> int:
            while group[i] != i:
                group[i] = i = group[group[i]]
            return i

        edges = np.flatnonzero(common > shared)
        for right in edges[np.argsort(-common[edges], kind="stable")].tolist():
            a, b, depth = find(right - 1), find(right), int(common[right])
            node = top[a]
            if self.depth[node] > depth:
                node = self._new(depth, self.text[node])
                self.hang(top[a], node)
            self.hang(top[b], node)
            group[b], top[a] = a, node
        self.tops = [(i, top[i]) for i in range(len(paths)) if group[i] == i]

    def _new(self, depth: int, text: int) -> int:
        for values, first in ((self.depth, depth), (self.text, text), (self.parent, -1), (self.n, 0), (self.low, NONE),
                              (self.children, 0), (self.leaves, 0), (self.saved, 0)):
            values.append(first)
        return len(self.depth) - 1

    def total(self, node: int, depth: int) -> tuple[int, int, int, int]:
        """Conversations, least id, leaves and saved text of a node and the chain above it, up to but
        without ``depth``."""
        below = self.below[self.text[node]]
        own = (self.n[node] - 1) * int(below[self.depth[node]] - below[depth])
        return self.n[node], self.low[node], self.leaves[node] if self.children[node] else 1, self.saved[node] + own

    def hang(self, child: int, node: int) -> None:
        n, low, leaves, saved = self.total(child, self.depth[node])
        self.parent[child] = node
        self.children[node] += 1
        self.n[node] += n
        self.low[node] = min(self.low[node], low)
        self.leaves[node] += leaves
        self.saved[node] += saved

    def row(self, node: int, above: int, ends: str) -> dict:
        """The chain that ends at a node and starts below depth ``above``."""
        below = self.below[self.text[node]]
        each = below[self.depth[node]] - below[above : self.depth[node]] if self.depth[node] else np.zeros(1, np.int64)
        parent = self.parent[node]
        return {
            "conv_id": self.low[node], "parent_conv_id": self.low[parent] if parent >= 0 else None, "top": above + (self.depth[node] > 0),
            "n_convs": self.n[node], "n_children": self.children[node], "n_leaves": self.leaves[node] if self.children[node] else 1,
            "saved": (self.saved[node] + (self.n[node] - 1) * each).tolist(), "ends_sha256": ends,
        }


def shared_turns(paths: list[bytes]) -> np.ndarray:
    """How many turns each sequence shares with the one before it; -1 for the first."""
    lengths = np.array([len(p) // DIGEST for p in paths], np.int64)
    turns = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    starts = np.cumsum(lengths) - lengths
    common = np.minimum(lengths, np.r_[-1, lengths[:-1]])
    some = np.flatnonzero(common > 0)
    n = common[some]
    if len(some):
        firsts = np.cumsum(n) - n
        place = np.arange(n.sum()) - np.repeat(firsts, n)
        same = (turns[np.repeat(starts[some], n) + place] == turns[np.repeat(starts[some - 1], n) + place]).all(1)
        common[some] = np.minimum(n, np.minimum.reduceat(np.where(same, NONE, place), firsts))
    return common


def _digits(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


NOTHING = hashlib.sha256().hexdigest()


def _chains_of_range(task: int, paths: list[bytes], chars: list[np.ndarray], ids: np.ndarray) -> Iterator[dict]:
    """The chains that only this range of the order holds, and the prefixes that others may share."""
    firsts = [i for i in range(len(paths)) if i == 0 or paths[i] != paths[i - 1]]
    copies = np.diff([*firsts, len(paths)])
    paths, below = [paths[i] for i in firsts], [np.r_[0, np.cumsum(chars[i], dtype=np.int64)] for i in firsts]
    common = shared_turns(paths)
    with_first = np.minimum.accumulate(np.r_[len(paths[0]) // DIGEST, common[1:]])
    with_last = np.minimum.accumulate(np.r_[common[1:], len(paths[-1]) // DIGEST][::-1])[::-1]
    shared = np.maximum(with_first, with_last)
    low, zero = ids[firsts].tolist(), [0] * len(paths)
    trie = Chains(paths, below, copies.tolist(), low, zero[:], zero[:], zero[:], shared)

    open_items: dict[bytes, dict] = {}
    above: dict[int, tuple[int, int]] = {}
    for i, node in trie.tops:
        depth = int(shared[i])
        path = paths[i][: depth * DIGEST]
        item = open_items.setdefault(path, {"task": task, "item": len(open_items), "path": path, "n_convs": 0, "conv_id": NONE, "n_children": 0,
                                            "n_leaves": 0, "saved": [0], "below": below[i][: depth + 1].tolist(), "ends": None})
        hangs = trie.depth[node] > depth
        n, least, leaves, saved = trie.total(node, depth)
        item["n_convs"] += n
        item["conv_id"] = min(item["conv_id"], least)
        if hangs:
            item["n_children"] += 1
            item["n_leaves"] += leaves
            item["saved"][0] += saved
            above[node] = (depth, item["item"])
        else:
            item["ends"] = _digits(ids[firsts[i] : firsts[i] + copies[i]])
    for node in range(len(trie.depth)):
        if trie.parent[node] < 0 and node not in above:
            continue  # a shared prefix itself
        ends = hashlib.sha256(_digits(ids[firsts[node] : firsts[node] + copies[node]])).hexdigest() if node < len(paths) else NOTHING
        depth, item = above.get(node, (trie.depth[trie.parent[node]], None))
        yield trie.row(node, depth, ends) | {"task": task, "item": item}
    yield from open_items.values()


def _batches(rows: Iterator[dict], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, CHAIN)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, CHAIN)


def _split_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paths, chars, ids, task = [], [], [], 0
    for batch in batches:
        paths += batch.column("path").to_pylist()
        flat, ends = batch.column("chars").flatten().to_numpy(), np.cumsum(pc.list_value_length(batch.column("chars")))
        chars += np.split(flat, ends[:-1])
        ids.append(batch.column("conv_id").to_numpy())
        task = batch.column("task")[0].as_py()
    if paths:
        yield from _batches(_chains_of_range(task, paths, chars, np.concatenate(ids)))


def _join_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chains of all shared prefixes, and for each the least conversation that passes through it.

    Ids that end at a prefix arrive in order, a range at a time, and only their running digest is kept.
    """
    items: dict[bytes, list] = {}
    asked: list[tuple[int, int, bytes]] = []
    for batch in batches:
        for row in batch.to_pylist():
            asked.append((row["task"], row["item"], row["path"]))
            found = items.setdefault(row["path"], [0, NONE, 0, 0, 0, np.array(row["below"]), None])
            found[0] += row["n_convs"]
            found[1] = min(found[1], row["conv_id"])
            found[2] += row["n_children"]
            found[3] += row["n_leaves"]
            found[4] += row["saved"][0]
            if row["ends"] is not None:
                if found[6] is None:
                    found[6] = hashlib.sha256()
                else:
                    found[6].update(b",")
                found[6].update(row["ends"])
    if not items:
        return
    items.setdefault(b"", [0, NONE, 0, 0, 0, np.zeros(1, np.int64), None])
    paths = sorted(items)
    n, low, children, leaves, saved, below, ends = map(list, zip(*(items[p] for p in paths)))
    trie = Chains(paths, below, n, low, children, leaves, saved, np.full(len(paths), -1))

    def rows() -> Iterator[dict]:
        for node in range(len(trie.depth)):
            parent = trie.parent[node]
            digest = ends[node].hexdigest() if node < len(paths) and ends[node] is not None else NOTHING
            yield trie.row(node, trie.depth[parent] if parent >= 0 else 0, digest)
        number = {p: i for i, p in enumerate(paths)}
        for task, item, path in asked:
            yield {"task": task, "item": item, "conv_id": trie.low[number[path]]}

    yield from _batches(rows())


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(T.StructType(df.schema.fields)).parquet(path)


def prefix_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one that all conversations share.

    ``conversations`` has one row each: a unique integer ``key`` and ``turns``, an array of
    ``struct<role: string, text: string>`` in order. A node is known by ``conv_id``, the least of the
    ``n_convs`` conversations that start with it, and its ``depth`` in turns; ``parent_conv_id`` is the
    ``conv_id`` of the node one turn shorter (root: null). ``n_children`` counts nodes one turn longer and
    ``n_leaves`` the childless nodes from here down, the node itself included. ``saved_tokens`` is the
    text, in characters, that need not be processed again if shared turns are processed once, summed
    from here down. ``ends_sha256`` digests the comma-joined ids of conversations that end here.

    Null and empty turns arrays are conversations without turns; they end at the root. A null turn, role
    or text is empty. Rows with a null key take no part; rows that repeat a key count as
    conversations of their own. Without conversations there is no node, not even the root.

    Turns travel as digests of 16 bytes. A task holds those of about ``TURNS_PER_TASK`` turns, and
    at least one conversation; copies of one conversation spread over tasks like others. The last step takes
    only the prefixes at the ends of the tasks' ranges, a few rows a task, whatever the input.
    """
    spark = conversations.sparkSession
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    digest = lambda t: F.substring(F.sha2(F.concat(F.char_length(role(t)).cast("string"), F.lit(":"), role(t), text(t)), 256), 1, 2 * DIGEST)
    listed = F.coalesce(F.col(turns), F.array().cast("array<struct<role:string,text:string>>"))
    digests = conversations.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(listed, digest), "")).alias("path"),
        F.transform(listed, lambda t: F.char_length(text(t)).cast("int")).alias("chars"),
    )
    digests = _stored(digests, "conversation-digests")
    total = digests.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // TURNS_PER_TASK))
    ordered = digests.repartitionByRange(int(tasks), "path", "conv_id").sortWithinPartitions("path", "conv_id")
    schema = from_arrow_schema(CHAIN)
    with small_batches(spark):
        chains = _stored(ordered.withColumn("task", F.spark_partition_id()).mapInArrow(_split_range, schema), "chains")
        shared = chains.where("path is not null").repartition(1).sortWithinPartitions("task", "item")
        joined = _stored(shared.mapInArrow(_join_ranges, schema), "shared-chains")
    above = joined.where("item is not null").select("task", "item", F.col("conv_id").alias("__above"))
    above = F.broadcast(above) if above.count() <= MAX_BROADCAST_ROWS else above
    own = chains.where("path is null").join(above, ["task", "item"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "__above"))
    names = schema.names
    each = own.select(*names).union(joined.where("item is null").select(*names)).select("*", F.posexplode("saved").alias("place", "saved_tokens"))
    last = F.col("place") == F.size("saved") - 1
    return each.select(
        "conv_id",
        (F.col("top") + F.col("place")).alias("depth"),
        F.when(F.col("place") == 0, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(last, F.col("n_children")).otherwise(1).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.when(last, F.col("ends_sha256")).otherwise(NOTHING).alias("ends_sha256"),
    )
