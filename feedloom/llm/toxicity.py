"""Toxic spans and document scores from a conditional random field over words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import crf
from feedloom.llm.batches import add_columns
from feedloom.llm.samples import fold, labelled_sample

THRESHOLD = 0.3
# Words per sequence: long texts are cut into sequences of this length, none is left out.
SEQUENCE = 128
# Limits between the classes of evidence that a word gives: how much likelier toxic documents hold it
# than clean ones, as log odds less their standard error.
EVIDENCE = (-0.5, 0.5, 1.2, 2.1)
UNSEEN = 1
# Texts of the sample that the random field's few weights are fitted to.
CHAIN_TEXTS = 400
# Words without evidence of their own take that of their first bytes, which compounds share.
STEM = 5
# Upper to lower case, and ASCII characters that are no letter or digit to spaces.
FOLDED = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode(errors="replace").translate(FOLDED).split()


@dataclass
class ToxicityModel:
    evidence: dict[bytes, int]
    stems: dict[bytes, int]
    chain: crf.ChainCRF
    weights: np.ndarray

    def class_of(self, word: bytes) -> int:
        found = self.evidence.get(word)
        return self.stems.get(word[:STEM], UNSEEN) if found is None else found

    def word_marginals(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of being toxic for every word, and the number of words of each text."""
        sizes = np.array([len(t) for t in texts], np.int64)
        classes = np.fromiter((self.class_of(w) for t in texts for w in t), np.int64, sizes.sum())
        cuts = [np.r_[np.full(n // SEQUENCE, SEQUENCE), n % SEQUENCE] if n % SEQUENCE else np.full(n // SEQUENCE, SEQUENCE) for n in sizes]
        each, _ = self.chain.marginals(self.chain.emission[classes], np.concatenate([*cuts, np.zeros(0, np.int64)]).astype(np.int64))
        return each[:, 1], sizes


def summary(marginals: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per text: a constant, the highest marginal, and the log of the expected number of toxic words."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    most, total = np.zeros(len(sizes)), np.bincount(owner, marginals, len(sizes))
    np.maximum.at(most, owner, marginals)
    return np.stack([np.ones(len(sizes)), most, np.log1p(total)], 1)


def evidence_of(texts: Iterable[list[bytes]], labels: np.ndarray) -> dict[bytes, int]:
    """The class of evidence of each word that at least four documents hold."""
    n = [int((labels == y).sum()) for y in (0, 1)]
    counts: list[Counter] = [Counter(), Counter()]
    for text, label in zip(texts, labels):
        counts[label].update(set(text))
    found = {}
    for word in counts[0].keys() | counts[1].keys():
        clean, toxic = counts[0][word], counts[1][word]
        if clean + toxic >= 4:
            odds = np.log((toxic + 0.5) / (n[1] + 1)) - np.log((clean + 0.5) / (n[0] + 1))
            error = np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
            found[word] = int(np.searchsorted(EVIDENCE, odds - np.sign(odds) * error))
    return found


def fit(sample: list[tuple[str, int]], toxic_share: float) -> ToxicityModel:
    """Learn from texts labelled 0 or 1.

    A word's evidence is how much more often toxic documents hold it than clean ones. Words with
    strong evidence inside toxic documents are the labelled toxic tokens of the random field; all
    others are clean. A logistic regression turns a text's marginals into its score;
    ``toxic_share`` corrects for the sample's own share of toxic texts. Without any labelled word no
    text counts as toxic: all scores are close to 0.
    """
    labels = np.array([y for _, y in sample], np.int64)
    stems = evidence_of(([w[:STEM] for w in words_of(t)] for t, _ in sample), labels)
    words = {w: max(c, stems.get(w[:STEM], UNSEEN)) for w, c in evidence_of((words_of(t) for t, _ in sample), labels).items()}
    model = ToxicityModel(words, stems, crf.ChainCRF(*np.zeros((3, 2, 2))), np.zeros(3))
    classes = [np.array([model.class_of(w) for w in words_of(t)], np.int64) for t, _ in sample[:CHAIN_TEXTS]]
    flat = np.concatenate([*classes, np.zeros(0, np.int64)])
    if not len(flat):
        clean = np.tile([30.0, 0.0], (len(EVIDENCE) + 1, 1))
        return ToxicityModel(words, stems, crf.ChainCRF(clean, np.zeros((2, 2)), np.zeros(2)), np.array([-30.0, 0.0, 0.0]))
    owner = np.repeat(labels[:CHAIN_TEXTS], [len(c) for c in classes])
    lengths = np.array([min(SEQUENCE, len(c) - a) for c in classes for a in range(0, len(c), SEQUENCE)], np.int64)
    model.chain = crf.fit(np.eye(len(EVIDENCE) + 1)[flat], lengths, ((flat == len(EVIDENCE)) & (owner == 1)).astype(np.int64), rounds=40)
    some = [sample[i : i + 50] for i in range(0, len(sample), 50)]  # a few at a time, to bound memory
    rows = np.concatenate([summary(*model.word_marginals([words_of(t) for t, _ in part])) for part in some] or [np.zeros((0, 3))])
    share = labels.mean() if len(labels) else 0.5
    importance = np.where(labels == 1, toxic_share / max(share, 1e-9), (1 - toxic_share) / max(1 - share, 1e-9))
    for _ in range(30):  # Newton steps of a weighted logistic regression
        p = 1 / (1 + np.exp(-rows @ model.weights))
        slope = rows.T @ (importance * (labels - p)) - 0.1 * model.weights
        bend = (rows * (importance * p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(3)
        model.weights = model.weights + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return model


def spans_of(text: str, toxic: np.ndarray) -> list[dict[str, int]]:
    """Character ranges of runs of toxic words."""
    data = text.encode(errors="replace")
    spans: list[dict[str, int]] = []
    previous = -2
    places = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(FOLDED))]
    for i in np.flatnonzero(toxic):
        start, end = (len(data[:x].decode()) for x in places[i])
        if i == previous + 1:
            spans[-1]["end"] = end
        else:
            spans.append({"start": start, "end": end})
        previous = i
    return spans


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic, and ``spans``, the character
    ranges of its toxic words. Null and empty texts get the score of a text without toxic words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def begin():
        model = shared.value

        def run(column: pa.Array):
            texts = column.to_pylist()
            marginals, sizes = model.word_marginals([words_of(t) for t in texts])
            scores = 1 / (1 + np.exp(-summary(marginals, sizes) @ model.weights))
            toxic, ends = marginals >= 0.5, np.cumsum(sizes)
            spans = [spans_of(t, toxic[b - n : b]) if toxic[b - n : b].any() else [] for t, n, b in zip(texts, sizes, ends)]
            return [scores, spans]

        return run

    return add_columns(docs, text, "score double, spans array<struct<start:int,end:int>>", begin, keep)


def fit_on(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> ToxicityModel:
    """A model from a bounded sample of the labelled documents outside the held-out fold."""
    train = labels.where(fold(key, 4) != 2)
    share = train.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    return fit(labelled_sample(docs, train, "toxic", key), 0.1 if share is None else share)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with a verdict at a score of 0.3 and the offending spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = fit_on(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score(docs, model, keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans"
    )
