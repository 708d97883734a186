"""Defined results where a model has nothing to learn from, and for large numbers."""

import numpy as np

from feedloom.llm import bit_sliced, toxicity


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (3, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    rows = toxicity.score(docs, toxicity.fit_on(docs, labels)).collect()
    assert len(rows) == 3 and all(0 <= r.score < 0.01 and not r.spans for r in rows)


def test_top_rows_of_large_vectors():
    rng = np.random.default_rng(1)
    vectors, query = rng.integers(-(2**29), 2**29, (100, 6)), rng.integers(-(2**29), 2**29, 6)
    found = bit_sliced.SlicedBlock(np.arange(100), vectors).top(query, 5, own=-1)
    assert set(found) == set(np.argsort(-(vectors @ query))[:5])
