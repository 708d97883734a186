"""Quality rules for documents: repetition limits, and a random field that tells content lines from
boilerplate."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import crf
from feedloom.llm.batches import add_columns
from feedloom.llm.samples import labelled_sample

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
WINDOW = 8
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
MIN_CONTENT = 0.5
FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, content_share double, kept boolean"


def repeated_words(words: list[bytes]) -> int:
    """Words covered by runs of ``WINDOW`` words that occur more than once in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        runs = (runs ^ each[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    twice = order[np.r_[same, False] | np.r_[False, same]]
    edges[twice] += 1
    edges[twice + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def line_features(line: bytes, repeated: bool) -> tuple[float, ...]:
    """What the random field sees of a line: shares of characters, length, and its ends."""
    n = len(line) or 1
    shares = [
        (n - len(line.translate(None, SYMBOLS))) / n,
        (n - len(line.translate(None, CAPITALS))) / n,
        line.count(b"!") / n,
        (n - len(line.translate(None, b"0123456789"))) / n,
    ] if line else [0.0] * 4
    return (1.0, *(5 * s for s in shares), *(float(s > 0.04) for s in shares), float(n < 20), float(line[-1:] in (b".", b"?")), float(line[:1].islower()), float(repeated))


def features_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features, and lengths in bytes, of all lines with a word; lines and repeated lines per text."""
    rows, sizes, counts, repeats = [], [], [], []
    for text in texts:
        seen, before, again = set(), len(rows), 0
        for line in (text or "").encode(errors="replace").split(b"\n"):
            if line.strip():
                old = line in seen
                seen.add(line)
                again += old
                rows.append(line_features(line.strip(), old))
                sizes.append(len(line))
        counts.append(len(rows) - before)
        repeats.append(again)
    return np.array(rows, float).reshape(len(rows), -1), np.array(sizes, np.int64), np.array(counts, np.int64), np.array(repeats, np.int64)


def fit(sample: list[tuple[str, int]], good_share: float = 0.5) -> crf.ChainCRF | None:
    """A line model from texts of good (1) and poor (0) quality; without a text of each, none.

    At first every line has its document's label. Poor documents also hold good lines, so the
    model is fitted again after it has relabelled the lines of poor documents. ``good_share``, the
    share of good documents in the corpus, sets the odds with which a text starts.
    """
    if len({y for _, y in sample}) < 2:
        return None
    features, _, counts, _ = features_of([t for t, _ in sample])
    good = np.repeat(np.array([y for _, y in sample], np.int64), counts)
    first = crf.fit(features, counts, good)
    model = crf.fit(features, counts, np.where(good == 1, 1, first.decode(first.scores(features, counts), counts)))
    seen = sum(y for _, y in sample) / len(sample)
    share = min(max(good_share, 0.01), 0.99)
    model.start = np.array([0.0, np.log(share / (1 - share)) - np.log(seen / (1 - seen))])
    return model


def judge(docs: DataFrame, model: crf.ChainCRF | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with counts of words and repetition, and ``kept``.

    A text fails the base rules with fewer than 20 words or with over 30 % of its words in repeated
    eight-word runs. Others are kept if lines that the model decodes as content hold at least half
    of the bytes. Without a model all lines are content. A null text is empty and fails.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def begin():
        model = shared.value

        def run(column: pa.Array):
            texts = column.to_pylist()
            features, sizes, counts, repeats = features_of(texts)
            content = np.ones(len(sizes)) if model is None or not len(sizes) else model.decode(model.scores(features, counts), counts)
            owner = np.repeat(np.arange(len(texts)), counts)
            share = np.bincount(owner, content * sizes, len(texts)) / np.maximum(1, np.bincount(owner, sizes, len(texts)))
            base = []
            for t in texts:
                data = (t or "").encode(errors="replace")
                words = data.split()
                chars = sum(map(len, words)) if len(data) == len(t or "") else len(b"".join(words).decode())
                base.append((len(words), chars, len(data) - len(data.translate(None, SYMBOLS)), repeated_words(words)))
            n_words, chars, symbols, repeated = np.array(base, np.int64).reshape(-1, 4).T
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n_words)
            return [n_words, chars, symbols, repeats, repeated, failed, share, ~failed & (share >= MIN_CONTENT)]

        return run

    return add_columns(docs, text, FIELDS, begin, keep)


def fit_on(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> crf.ChainCRF | None:
    """A model from a bounded sample of the labelled documents."""
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    return fit(labelled_sample(docs, labels, "quality", key), 0.5 if share is None else share)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and the decision to keep or drop, for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs, fit_on(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")), keep=["doc_id"])
