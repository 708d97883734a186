"""Exact token counts of texts by merging all new pre-tokens of a batch together in rank order."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import bpe
from feedloom.llm.batches import add_columns

MAX_PIECES = 500_000


class Memory:
    """The number of tokens of every piece of text met so far."""

    def __init__(self, vocabulary: str):
        self.tables, self.seen, self.lengths = bpe.load(vocabulary), bpe.Pieces(MAX_PIECES), np.zeros(0, np.int64)

    def count(self, texts: list[str | None]) -> np.ndarray:
        if self.seen.trim():
            self.lengths = np.zeros(0, np.int64)
        numbers = [self.seen.numbers(t, self.tables.parts) if t else None for t in texts]
        self.lengths = np.r_[self.lengths, bpe.encode_pieces(self.tables, self.seen.take_new())[1]]
        return np.array([0 if n is None else self.lengths[n].sum() for n in numbers], np.int64)


@lru_cache(maxsize=1)
def _memory(vocabulary: str) -> Memory:
    """The memory of this Python worker, kept from task to task."""
    return Memory(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``: how many tokens a byte-level BPE vocabulary makes of each text.

    ``vocabulary`` is the path of a tokenizer's JSON file, readable where the job is started.
    Special tokens inside a text count as one each; none are added. A null or empty text has 0
    tokens. Every row is counted by itself, so repeated rows give repeated results. Each distinct
    piece of text is merged once per Python worker, which remembers at most ``MAX_PIECES``.
    """
    with open(vocabulary, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def begin():
        memory = _memory(model.value)
        return lambda texts: [memory.count(texts.to_pylist())]

    return add_columns(docs, text, "n_tokens long", begin, keep)


def token_budget(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(sized, bpe.tokenizer_file("byte_bpe_50k.json", tokenizer_dir), keep=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
