"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with their
columns; the last returns the packed pieces. ``run`` writes every stage's result to the shared
folder and gives the next stage what was written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.llm import bpe, line_dedup, packing, quality, similar_sets, toxicity
from feedloom.llm.batches import small_batches
from feedloom.storage import fresh_dir


def _where(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The rows of ``docs`` for which ``condition`` holds on the columns that ``judge`` adds.

    They are written here, as whole documents go through Python and only a few at a time fit beside the heap.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__doc"), "text")
    kept, path = judge(whole).where(condition).select("__doc.*"), fresh_dir(docs.sparkSession, "judged")
    with small_batches(docs.sparkSession):
        kept.write.parquet(path)
    return docs.sparkSession.read.schema(T.StructType(kept.schema.fields)).parquet(path)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below its threshold; null and empty texts stay."""
    model = toxicity.fit_on(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _where(docs, lambda d: toxicity.score(d, model, keep=["__doc"]), f"score < {toxicity.THRESHOLD}")


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = quality.fit_on(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _where(docs, lambda d: quality.judge(d, model, keep=["__doc"]), "kept")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of earlier documents. One of which nothing is left goes."""
    cut = line_dedup.drop_repeated_passages(docs)
    return cut.where("removed_lines = 0 or text != ''").select(*[f"`{c}`" for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of similar documents, the one with the least ``doc_id``. Documents without an id
    stay, as do rows that repeat the id that stays."""
    groups = similar_sets.similar_groups(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 4,096 tokens, with their ids."""
    return packing.pack(docs, bpe.tokenizer_file("word_bpe_49k.json"), keep=["doc_id"])


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        result, path = stage(spark, docs, tables_dir), fresh_dir(spark, name)
        result.write.parquet(path)
        docs = spark.read.schema(T.StructType(result.schema.fields)).parquet(path)
    return docs
