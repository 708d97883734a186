"""Each stage of the corpus pipeline on documents made up for the test, and all of them in a row."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import types as T
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from feedloom.llm.bpe import tokenizer_file
from feedloom.storage import fresh_dir

SCHEMA = "doc_id long, text string, kept string, score string"  # two columns share names with computed ones
rng = random.Random(7)
WORDS = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(3000)]


def lines(n, words=12):
    return [" ".join(rng.choices(WORDS, k=words)) for _ in range(n)]


def text(*parts):
    return "\n".join(parts)


CLEAN = {i: text(*lines(8)) for i in range(60)}
TOXIC = {100 + i: text(*lines(3), "you vile rotten scum " + lines(1)[0], *lines(3)) for i in range(30)}
POOR = {200 + i: text(*[line for line in lines(2) for _ in range(6)]) for i in range(30)}
EMPTY = {300: None, 301: ""}


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "own", f"own {i}") for i, t in texts.items()], SCHEMA)


def texts_of(docs):
    rows = docs.collect()
    assert docs.columns == ["doc_id", "text", "kept", "score"] and all((r.kept, r.score) == ("own", f"own {r.doc_id}") for r in rows)
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r.text for r in rows}


@pytest.fixture(scope="module")
def folder(spark):
    path = fresh_dir(spark, "test-corpus")
    frame(spark, CLEAN | TOXIC | POOR | EMPTY).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i not in POOR), int(i in TOXIC)) for i in [*CLEAN, *TOXIC, *POOR]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_toxic_documents_go(spark, folder):
    kept = pipeline.drop_toxic(spark, frame(spark, CLEAN | TOXIC | EMPTY), folder)
    assert texts_of(kept) == CLEAN | EMPTY


def test_poor_documents_go(spark, folder):
    kept = pipeline.drop_poor(spark, frame(spark, CLEAN | POOR | EMPTY), folder)
    assert texts_of(kept) == CLEAN


def test_repeated_passages_go(spark, folder):
    passage = lines(4)
    docs = {1: text(*lines(2), *passage), 2: text(lines(1)[0], *passage, "its own end"), 3: text(*passage), 4: text(*lines(2), *passage[:2])}
    want = {1: docs[1], 2: text(docs[2].split("\n")[0], "its own end"), 4: docs[4]}
    assert texts_of(pipeline.drop_repeated_lines(spark, frame(spark, docs | EMPTY), folder)) == want | EMPTY


def test_one_of_similar_documents_stays(spark, folder):
    base = [t.split() for t in list(CLEAN.values())[:5]]
    near = {i * 10 + n: " ".join([*words[: len(words) - n], *["new"] * n]) for i, words in enumerate(base) for n in range(4)}
    want = {i: t for i, t in near.items() if i % 10 == 0}
    assert texts_of(pipeline.drop_near_duplicates(spark, frame(spark, near | {300: None, 301: ""}), folder)) == want | EMPTY


def test_all_stages_in_a_row(spark, folder):
    rows = pipeline.run(spark, folder).collect()
    count = lambda t: len(Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")).encode(t, add_special_tokens=False).ids) + 1
    packed = {i: sum(r.length for r in rows if r.doc_id == i) for i in {r.doc_id for r in rows}}
    assert packed == {i: count(t) for i, t in CLEAN.items()}


def test_empty_tables_give_nothing(spark, folder):
    for _, stage in pipeline.STAGES:
        assert stage(spark, frame(spark, {1: ""}).where("doc_id < 0"), folder).count() == 0


def test_documents_are_judged_a_few_at_a_time(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "'made up' AS text").coalesce(1)

    def sized(whole):
        def run(batches):
            for b in batches:
                yield b.append_column("rows", pa.array([b.num_rows] * b.num_rows, pa.int64()))

        return whole.mapInArrow(run, T.StructType([*whole.schema, T.StructField("rows", T.LongType())]))

    assert pipeline._where(docs, sized, "rows <= 1000").count() == 5000
