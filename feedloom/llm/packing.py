"""Concatenate tokenised documents and cut the stream into sequences of one length."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W
from tokenizers import Tokenizer

from feedloom.llm import bpe
from feedloom.llm.batches import add_columns, kept_by_worker, offsets_of, small_batches, take_ragged
from feedloom.storage import fresh_dir

MAX_WORDS = 400_000
# Bytes of text that are cut together. Cutting takes many times as much memory for a moment.
MAX_TEXT = 1 << 20
# How CLIP vocabularies cut text after lower-casing it.
CLIP_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE, LETTER, NUMBER, OTHER, UNSURE = range(5)


def _character(c: str) -> tuple[int, str]:
    """What kind of character ``c`` is, and its lower case. Those that need more than that are unsure."""
    if c in " \t\n\r":
        return SPACE, c
    group, low = unicodedata.category(c)[0], c.lower()
    if c == "'" or group in "CZ" or len(low) > 1 or max(c, low) >= bpe.SETTLED:
        return UNSURE, c
    return {"L": LETTER, "N": NUMBER}.get(group, OTHER), low


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts in them, and at last where they end."""
    texts = pc.fill_null(texts, "")
    texts.validate(full=True)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]], at - at[0]


class Memory:
    """The ids of the words that a Python worker has met.

    Where a vocabulary lower-cases text and cuts it as CLIP does, the bytes of many texts are cut at once,
    and all new words are merged together. What stands between spaces and holds an apostrophe, a special
    token or a character of unsure kind is one word that goes through the tokenizer itself, as does
    everything between spaces for other vocabularies.
    """

    def __init__(self, text: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        steps = {name: step for name, step in json.loads(text).items() if name != "model"}  # the model is large
        normal = [n["type"] for n in (steps["normalizer"] or {}).get("normalizers", [])]
        first = (steps["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        clip = normal == ["NFC", "Replace", "Lowercase"] and first.get("invert") and first.get("pattern") == {"Regex": CLIP_WORDS}
        clip = clip and not any(t["normalized"] for t in steps["added_tokens"])
        self.tables = bpe.ByteBPE(text) if clip else None
        self.special = [t["content"].encode() for t in steps["added_tokens"]]
        found = [_character(chr(i)) if clip or chr(i) in " \t\n\r" else (UNSURE, chr(i)) for i in range(0x800)]
        self.kinds = np.array([k for k, _ in found], np.uint8)
        self.lower = np.array([ord(c) for _, c in found], np.uint16)
        self.byte_kinds = bytes([k for k, _ in found[:0x80]] + [UNSURE] * 0x80)
        self.byte_lower = bytes([*map(int, self.lower[:0x80]), *range(0x80, 0x100)])
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text starts in it, and at last where it ends."""
        if len(self.numbers) > MAX_WORDS:
            self.forget()
        words, unsure, places, ends = self._cut(*_bytes_of(texts))
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        for new, encode in ((np.flatnonzero((numbers < 0) & ~unsure), self._merged), (np.flatnonzero((numbers < 0) & unsure), self._encoded)):
            if len(new):
                numbers[new] = len(self.numbers) + np.arange(len(new))
                self._learn([words[i] for i in new.tolist()], encode)
        found = numbers[places]
        return take_ragged(self.ids, self.starts, self.lengths, found), offsets_of(self.lengths[found])[ends]

    def _learn(self, words: list[bytes], encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]) -> None:
        ids, lengths = encode(words)
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        self.starts = np.r_[self.starts, len(self.ids) + offsets_of(lengths)[:-1]]
        self.ids, self.lengths = np.r_[self.ids, ids.astype(np.uint32)], np.r_[self.lengths, lengths]

    def _merged(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return self.tables.merge(words)

    def _encoded(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        return np.array([i for each in ids for i in each], np.int64), np.array([len(each) for each in ids], np.int64)

    def _cut(self, data: np.ndarray, starts: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """The distinct words of texts laid end to end, which of them are unsure, the place in that list of
        every word of the texts, and how many words stand before each text, and at last in all."""
        whole = data.tobytes()
        kinds, low = (np.frombuffer(bytearray(whole.translate(t)), np.uint8) for t in (self.byte_kinds, self.byte_lower))
        lead = np.flatnonzero((data >= 0xC0) & (data < 0xE0))  # of characters of two bytes
        code = (data[lead].astype(np.uint16) & 0x1F) << 6 | data[lead + 1] & 0x3F
        kinds[lead] = kinds[lead + 1] = self.kinds[code]
        low[lead], low[lead + 1] = 0xC0 | self.lower[code] >> 6, 0x80 | self.lower[code] & 0x3F
        for token in self.special:
            at = whole.find(token)
            while at >= 0:
                kinds[at : at + len(token)] = UNSURE
                at = whole.find(token, at + len(token))
        solid = kinds != SPACE
        edge = np.r_[True, ~solid[:-1]][: len(data)]
        edge[starts[starts < len(data)]] = True
        begins = edge | (kinds == NUMBER)
        begins[1:] |= kinds[1:] != kinds[:-1]
        begins[lead + 1] = False
        unsure = kinds == UNSURE
        if unsure.any():
            piece = np.cumsum(edge, dtype=np.int32) - 1
            unsure = np.bincount(piece[unsure], minlength=piece[-1] + 1).astype(bool)[piece]
            begins &= edge | ~unsure
            low = np.where(unsure, data, low)
        begins &= solid
        at = np.flatnonzero(begins)
        places = np.r_[np.flatnonzero(begins[solid]), np.count_nonzero(solid)].astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(places), pa.py_buffer(low[solid])]).dictionary_encode()
        found, distinct = words.indices.to_numpy(), words.dictionary.to_numpy(zero_copy_only=False).tolist()
        apart = np.zeros(len(distinct), bool)
        apart[found[unsure[at]]] = True
        return distinct, apart, found, np.searchsorted(at, starts)


def tokenise(docs: DataFrame, vocabulary: str, end_id: int, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``ids``, each text's token ids and then ``end_id`` as little-endian 32-bit
    integers, ``doc_tokens``, their number, and ``before``, the tokens of earlier rows of the task.

    For vocabularies whose tokens never hold or look past white space. Each distinct word is encoded
    once per Python worker, which remembers about ``MAX_WORDS`` words.
    """
    with open(vocabulary, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def begin():
        memory, total = kept_by_worker(Memory, shared.value), 0

        def run(texts: pa.Array):
            nonlocal total
            ids, places = memory.encode(texts)
            ids, places = np.insert(ids, places[1:], end_id).astype("<u4"), places + np.arange(len(places))
            before, total = total + places[:-1], total + int(places[-1])
            offsets = pa.py_buffer((4 * places).astype(np.int32))
            return [pa.Array.from_buffers(pa.binary(), len(texts), [None, offsets, pa.py_buffer(ids)]), np.diff(places), before]

        return run

    return add_columns(docs, text, "ids binary, doc_tokens long, before long", begin, keep, MAX_TEXT)


def pack(docs: DataFrame, vocabulary: str, length: int = 4096, end_id: int = 2, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per piece of a document in a sequence of ``length`` tokens.

    The tokens of all documents, each ended by ``end_id``, form one stream that is cut every
    ``length`` tokens; only the last sequence can be shorter. Adds ``start`` (the document's tokens
    before the piece), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` to the input columns in ``keep`` (default: all but the text), and replaces those
    of the same name. A null or empty text is its end token alone; repeated rows are packed each.

    The ids are written once to the shared folder, so that a repeated task cannot renumber them.
    One pass sums the tokens of each task that wrote; running sums of these totals place every
    document in the stream. The totals hold one row of two numbers per task and are broadcast.
    """
    spark = docs.sparkSession
    made = ("ids", "before", "start", "length", "doc_tokens", "sequence_id", "offset", text)
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in made]
    path = fresh_dir(spark, "tokens")
    tokens = tokenise(docs, vocabulary, end_id, text, keep).withColumn("__task", F.spark_partition_id())
    with small_batches(spark):
        tokens.write.option("compression", "zstd").parquet(path)
    tokens = spark.read.schema(T.StructType(tokens.schema.fields)).parquet(path)
    totals = tokens.groupBy("__task").agg(F.sum("doc_tokens").alias("n"))
    earlier = W.orderBy("__task").rowsBetween(W.unboundedPreceding, -1)
    bases = totals.select("__task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__base"))
    placed = tokens.join(F.broadcast(bases), "__task").withColumn("__at", F.col("__base") + F.col("before"))
    cut = F.expr(f"""transform(
        sequence(__at div {length}, (__at + doc_tokens - 1) div {length}),
        s -> named_struct(
            'start', greatest(s * {length} - __at, 0L),
            'length', least((s + 1) * {length} - __at, doc_tokens) - greatest(s * {length} - __at, 0L),
            'sequence_id', s,
            'offset', greatest(__at - s * {length}, 0L)))""")
    return placed.select(*[f"`{c}`" for c in keep], "doc_tokens", "ids", F.inline(cut)).withColumn(
        "ids", F.expr("substring(ids, int(start * 4 + 1), int(length * 4))")
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 4,096 tokens, with a checksum of its ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return pack(docs, bpe.tokenizer_file("word_bpe_49k.json", tokenizer_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
