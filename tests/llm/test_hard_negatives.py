"""Hard negatives against a search over all pairs."""

import math

import numpy as np
import pytest

from feedloom.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score string"


def search(rows, anchors, k=5):
    usable = [(i, np.floor(np.array(v, np.float32).astype(float) * 256), l) for i, v, l in rows
              if None not in (i, l) and v and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v)]
    out = []
    for a, x, label in usable:
        if a not in anchors:
            continue
        others = sorted((-int(x @ y), i, l) for i, y, l in usable if i != a and len(y) == len(x))
        for positive, p, _ in [o for o in others if o[2] == label][:k]:
            near = [(i, -s) for s, i, l in others if l != label and 80 * -positive <= 100 * -s <= 100 * -positive]
            out += [(a, p, rank, i, -positive, s) for rank, (i, s) in enumerate(near[:k], 1)]
    return sorted(out)


def made_up(n, dims=7, scale=1.0):
    """Vectors made up for the test, from few directions, so that scores tie and windows fill."""
    rng = np.random.default_rng(n)
    directions = rng.normal(size=(4, dims)) * scale
    return [(i, (directions[rng.integers(4)] + rng.integers(-1, 2, dims) * 0.1 * scale).tolist(), int(rng.integers(3))) for i in range(n)]


def found(spark, rows, anchors):
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    got = hn.hard_negatives(df, df.where(df.vec_id.isin(anchors)))
    return sorted(tuple(r) for r in got.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect())


def test_all_pairs_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 3)
    rows = made_up(300) + [(1000, None, 1), (1001, [None] * 7, 1), (1002, [math.nan] * 7, 1), (1003, [math.inf] * 7, 1), (1004, [], 1),
                           (1005, [0.5] * 7, None), (None, [0.5] * 7, 1), (1006, [0.5] * 6, 1), (1007, [0.4] * 6, 1), (1008, [0.45] * 6, 2), (1009, [3e30] * 7, 1)]
    anchors = [*range(0, 300, 20), 1000, 1005, 1006, 1009]
    want = search(rows, anchors)
    assert len(want) > 100
    assert found(spark, rows, anchors) == want


def test_large_components_and_empty_table(spark):
    rows = made_up(60, scale=5000.0)
    assert found(spark, rows, [0, 7]) == search(rows, [0, 7])
    assert found(spark, [], [0]) == []


@pytest.mark.parametrize("size", [10, 2**15, 2**27])
def test_products_of_remainders_are_exact(size):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-size, size + 1, (2, 5, 700))
    a[0], b[0], b[1] = size, size, -size
    primes = hn.primes_for(700.0 * size * size)
    assert (hn.products(hn.remainders(a, primes), hn.remainders(b, primes), primes) == a @ b.T).all()
