"""Token counts, encoding, decoding and packing against the tokenizers library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedloom.llm import batches, lexicon, packing, token_counts

# Texts made up for these tests.
TEXTS = [
    None, "", " ", "   x", "aaa aaaa aaaaaaa", "a  b\n\n c \n  d\t\te  ", "a  <|endoftext|>  b<|endoftext|>",
    "x's don't I'LL 12 ²³ ½ ñandú  x", "日本語 テキスト  です १२३ \U0001f600 z\x1c y\x85 q", "\r\n a", "a　 b  c", "the same", "the same",
    "long " * 9000,
]


def test_workers_free_what_a_task_does_not_ask_for():
    made = []
    make = lambda text: made.append(text) or len(made)
    ask = lambda text: lambda: batches.kept_by_worker(make, text)
    assert [batches._begun(ask(t)) for t in ("a", "a", "b")] == [1, 1, 2]
    batches._begun(lambda: None)
    assert not batches._kept
    assert batches._begun(ask("b")) == 3


def test_functions_get_as_much_text_at_once_as_asked_for(spark):
    docs = spark.createDataFrame([("four",)] * 5, "text string").coalesce(1)
    count = lambda: lambda texts: [[len(texts)] * len(texts)]
    found = batches.add_columns(docs, "text", "n long", count, keep=[], at_once=10)
    assert [r.n for r in found.collect()] == [2, 2, 2, 2, 1]


def table(spark, texts, partitions=3):
    return spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string").repartition(partitions)


@pytest.fixture(scope="module")
def byte_bpe():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return path, Tokenizer.from_file(path)


def test_counts_match_the_library(spark, byte_bpe):
    path, tokenizer = byte_bpe
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(table(spark, TEXTS), path).collect()}
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}


def test_encode_and_decode_match_the_library(spark, byte_bpe):
    path, tokenizer = byte_bpe
    encoded = lexicon.encode(table(spark, TEXTS), path, keep=["doc_id"])
    got = {r.doc_id: r.ids for r in encoded.collect()}
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    assert got == want
    decoded = {r.doc_id: r.decoded for r in lexicon.decode(encoded, path).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(TEXTS)}


def test_transducer_finds_exactly_its_words():
    words = [b" the", b" then", b" other", b" mother", b"x" * 64]
    lexicon_ = lexicon.Transducer.compile({w: np.array([i]) for i, w in enumerate(words)})
    asked = [*words, b" th", b" thenn", b"", b"x" * 65, b"y"]
    found = lexicon_.find(asked)
    assert [lexicon_.ids[lexicon_.offsets[f]] if f >= 0 else None for f in found] == [0, 1, 2, 3, 4] + [None] * 5


def test_packed_pieces_rebuild_every_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(table(spark, TEXTS), path, length=64).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}
    built, places = {i: [] for i in ids}, []
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(built[r.doc_id]) and r.doc_tokens == len(ids[r.doc_id])
        built[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        places += range(r.sequence_id * 64 + r.offset, r.sequence_id * 64 + r.offset + r.length)
    assert built == ids
    assert sorted(places) == list(range(sum(map(len, ids.values()))))


def test_packing_learns_a_word_once_for_all_its_forms():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        memory = packing.Memory(f.read())
    memory.encode(pa.array(["Über (über) ÜBER, don't", None, "über,(Über", ""]))
    assert set(memory.numbers) == {"über".encode(), b"(", b")", b",", b",(", b"don't"}


def test_packing_encodes_mixed_characters_as_the_tokenizer_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        memory = packing.Memory(f.read())
    # Random texts made up for this test.
    draw = random.Random(5)
    signs = [*map(chr, range(1, 0x260)), *"aabZ  ''st1<|>" * 20, *["<|endoftext|>", "e\u0301", "\u3000", "日本", "\u212a"] * 5]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 40))) for _ in range(5000)]
    ids, places = memory.encode(pa.array(["cut off", *texts])[1:])
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(places[:-1], places[1:])] == [e.ids for e in expected]


def test_empty_table(spark, byte_bpe):
    empty = table(spark, TEXTS).where("false")
    assert token_counts.count_tokens(empty, byte_bpe[0]).count() == 0
    assert lexicon.encode(empty, byte_bpe[0]).count() == 0
    assert packing.pack(empty, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
