"""BPE encoding with a lexicon automaton for frequent words, and decoding.

The frequent words of the corpus become a minimal acyclic transducer: words share prefixes and
suffixes, and the numbers on a word's path add up to its place in the table of id sequences. The
automaton lies in one file that every worker maps into memory. All other words are merged exactly,
so the choice of words changes the speed and never the ids.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import bpe
from feedloom.llm.batches import add_columns, offsets_of, small_batches, take_ragged
from feedloom.storage import fresh_dir

MAX_WORDS = 50_000
MAX_PIECES = 500_000
MAX_WORD_BYTES = 64


def frequent_words(docs: DataFrame, text: str = "text", limit: int = MAX_WORDS) -> list[str]:
    """The most frequent words that a space precedes, counted over all texts."""
    words = docs.select(F.explode(F.slice(F.split(F.col(f"`{text}`"), " "), 2, 2**31 - 1)).alias("word"))
    counts = words.where(F.octet_length("word").between(1, MAX_WORD_BYTES - 1)).groupBy("word").count()
    return [r.word for r in counts.orderBy(F.desc("count"), "word").limit(limit).collect()]


class Transducer:
    """Maps words to their ids by following all words of a batch through the automaton together.

    ``edges`` is sorted and holds 256 * state + byte; ``targets`` holds the next state and
    ``before`` how many words sort before those on that edge. Words are numbered in byte order;
    ``offsets`` and ``ids`` hold their outputs.
    """

    FIELDS = ("edges", "targets", "before", "final", "offsets", "ids")

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.__dict__.update(arrays)

    @classmethod
    def compile(cls, outputs: dict[bytes, np.ndarray]) -> Transducer:
        words = sorted(outputs)
        states: dict[tuple, int] = {}
        sizes: list[int] = []

        def state(low: int, high: int, depth: int) -> int:
            """The state from which the words low..high continue after ``depth`` bytes. States with
            the same continuations are one."""
            final = low < high and len(words[low]) == depth
            at, edges = low + final, []
            while at < high:
                byte, end = words[at][depth], at
                while end < high and words[end][depth] == byte:
                    end += 1
                edges.append((byte, state(at, end, depth + 1)))
                at = end
            key = (final, *edges)
            if key not in states:
                states[key] = len(states)
                sizes.append(high - low)
            return states[key]

        start = state(0, len(words), 0)
        rows = []
        for key, source in states.items():
            before = int(key[0])
            for byte, target in key[1:]:
                rows.append((source * 256 + byte, target, before))
                before += sizes[target]
        edges, targets, before = np.array(sorted(rows), np.int64).reshape(-1, 3).T
        ids = [outputs[w] for w in words]
        return cls({
            "edges": edges, "targets": targets, "before": before, "final": np.array([start, *(k[0] for k in states)], np.int64),
            "offsets": offsets_of([len(x) for x in ids]), "ids": np.concatenate([*ids, np.zeros(0)]).astype(np.int64),
        })

    def to_bytes(self) -> bytes:
        parts = [np.asarray(getattr(self, f), np.int32) for f in self.FIELDS]
        out = io.BytesIO()
        np.save(out, np.concatenate([np.array([len(p) for p in parts], np.int32), *parts]))
        return out.getvalue()

    @classmethod
    def map_file(cls, path: str) -> Transducer:
        data = np.load(path, mmap_mode="r")
        ends = offsets_of(data[: len(cls.FIELDS)]) + len(cls.FIELDS)
        return cls({f: data[a:b] for f, a, b in zip(cls.FIELDS, ends, ends[1:])})

    def find(self, words: list[bytes]) -> np.ndarray:
        """Each word's number, or -1 for a word that is not in the lexicon."""
        lengths = np.array([len(w) for w in words], np.int64)
        text, starts = np.frombuffer(b"".join(words), np.uint8), offsets_of(lengths)[:-1]
        found = np.full(len(words), -1)
        live = np.flatnonzero(lengths <= MAX_WORD_BYTES)
        state, number = np.full(len(live), self.final[0], np.int64), np.zeros(len(live), np.int64)
        for depth in range(MAX_WORD_BYTES + 1):
            ended = lengths[live] == depth
            accepted = ended & (self.final[1 + state] == 1)
            found[live[accepted]] = number[accepted]
            live, state, number = live[~ended], state[~ended], number[~ended]
            if not len(live) or not len(self.edges):
                break
            key = state * 256 + text[starts[live] + depth]
            at = np.minimum(np.searchsorted(self.edges, key.astype(np.int32)), len(self.edges) - 1)
            known = self.edges[at] == key
            live, at = live[known], at[known]
            state, number = self.targets[at].astype(np.int64), number[known] + self.before[at]
        return found


class Memory:
    """The ids of every piece of text met so far, looked up in the lexicon or else merged."""

    def __init__(self, vocabulary: str, lexicon: str):
        self.tables, self.lexicon, self.seen = bpe.load(vocabulary), Transducer.map_file(lexicon), bpe.Pieces(MAX_PIECES)
        self.forget()

    def forget(self) -> None:
        self.ids, self.starts, self.lengths = np.array(self.lexicon.ids), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, new: list) -> None:
        found = self.lexicon.find([b"" if isinstance(p, int) else bpe.text_of(p).encode() for p in new])
        starts, lengths = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64)
        known, other = np.flatnonzero(found >= 0), np.flatnonzero(found < 0)
        starts[known] = self.lexicon.offsets[found[known]]
        lengths[known] = self.lexicon.offsets[found[known] + 1] - starts[known]
        ids, counts = bpe.encode_pieces(self.tables, [new[i] for i in other])
        starts[other], lengths[other] = len(self.ids) + offsets_of(counts)[:-1], counts
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.starts, self.lengths = np.r_[self.starts, starts], np.r_[self.lengths, lengths]

    def encode(self, texts: list[str | None]) -> pa.Array:
        if self.seen.trim():
            self.forget()
        numbers = [self.seen.numbers(t, self.tables.parts) if t else np.zeros(0, np.int64) for t in texts]
        self.learn(self.seen.take_new())
        pieces = np.concatenate([*numbers, np.zeros(0, np.int64)])
        ends = offsets_of(self.lengths[pieces])[offsets_of([len(n) for n in numbers])]
        ids = take_ragged(self.ids, self.starts, self.lengths, pieces)
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))


@lru_cache(maxsize=1)
def _memory(vocabulary: str, lexicon: str) -> Memory:
    """The memory of this Python worker, kept from task to task."""
    return Memory(vocabulary, lexicon)


def write_file(spark: SparkSession, path: str, data: bytes) -> None:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    out.write(data)
    out.close()


def _remembering(docs: DataFrame, vocabulary: str, text: str) -> Callable[[], Memory]:
    """Compile and share the lexicon of ``docs``; the result gives a worker's memory inside a task."""
    spark = docs.sparkSession
    with open(vocabulary, encoding="utf-8") as f:
        model = f.read()
    tables = bpe.ByteBPE(model)
    words = frequent_words(docs, text)
    ids, counts = bpe.encode_pieces(tables, words)
    lexicon = Transducer.compile({bpe.text_of(w).encode(): x for w, x in zip(words, np.split(ids, np.cumsum(counts)))})
    path = fresh_dir(spark, "lexicon") + ".npy"
    write_file(spark, path, lexicon.to_bytes())
    spark.sparkContext.addFile(path)
    name, shared = path.rsplit("/", 1)[1], spark.sparkContext.broadcast(model)
    return lambda: _memory(shared.value, SparkFiles.get(name))


def encode(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each text under a byte-level BPE vocabulary.

    ``vocabulary`` is the path of a tokenizer's JSON file, readable where the job is started.
    Special tokens inside a text give their own ids; none are added. A null or empty text gives an
    empty list. Repeated rows give repeated results.
    """
    remember = _remembering(docs, vocabulary, text)

    def begin():
        memory = remember()
        return lambda texts: [memory.encode(texts.to_pylist())]

    return add_columns(docs, text, "ids array<int>", begin, keep)


def speller(tokens: list[bytes]) -> Callable[[pa.Array], list[bytes]]:
    """A function from lists of ids to the bytes that their tokens spell."""
    lengths = np.array([len(t) for t in tokens], np.int64)
    values, starts = np.frombuffer(b"".join(tokens), np.uint8), offsets_of(lengths)[:-1]

    def spell(lists: pa.Array) -> list[bytes]:
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        data = take_ragged(values, starts, lengths, flat).tobytes()
        sizes = [n or 0 for n in pa.compute.list_value_length(lists).to_pylist()]
        ends = offsets_of(lengths[flat])[offsets_of(sizes)].tolist()
        return [data[a:b] for a, b in zip(ends, ends[1:])]

    return spell


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text that each list of ids stands for.

    Special tokens appear as text. Bytes that are not UTF-8 become replacement characters. A null
    list decodes to an empty text.
    """
    with open(vocabulary, encoding="utf-8") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())

    def begin():
        spell = speller(bpe.load(shared.value).token_bytes)
        return lambda lists: [[text.decode(errors="replace") for text in spell(lists)]]

    return add_columns(encoded, ids, "decoded string", begin, keep)


def round_trip_digests(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` and SHA-256 digests of each text's ids, joined by commas, and of the
    text decoded from them.

    Texts are encoded and decoded in one pass, a few at a time, so that a task holds one Python worker and
    never the ids of many texts. The digests are stored before they are returned.
    """
    remember = _remembering(docs, vocabulary, text)

    def begin():
        memory = remember()
        tokens = memory.tables.token_bytes
        words, numbers = speller(tokens), speller([b"%d," % i for i in range(len(tokens))])

        def run(texts: pa.Array):
            lists = memory.encode(texts.to_pylist())
            ids = [hashlib.sha256(x[:-1]).hexdigest() for x in numbers(lists)]
            decoded = [hashlib.sha256(x.decode(errors="replace").encode()).hexdigest() for x in words(lists)]
            return [pa.compute.list_value_length(lists).cast(pa.int64()), ids, decoded]

        return run

    made = add_columns(docs, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", begin, keep)
    path = fresh_dir(docs.sparkSession, "round-trip")
    with small_batches(docs.sparkSession):
        made.write.parquet(path)
    return docs.sparkSession.read.schema(made.schema).parquet(path)


def round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them, to compare with other
    encoders and with the original."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return round_trip_digests(docs, bpe.tokenizer_file("byte_bpe_50k.json", tokenizer_dir), keep=["doc_id"])
