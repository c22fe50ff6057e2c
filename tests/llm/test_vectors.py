"""Whitening and hard negatives against plain numpy versions, with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellflow.llm import hard_negatives, whitening
from cellflow.llm.vectors import finite, scaled

ODD = [None, [], [1.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [None] * 6]


def _table(spark, data, labels=None):
    rows = [(k, x.tolist(), int(labels[k]) if labels is not None else 0) for k, x in enumerate(data)]
    return spark.createDataFrame(rows + [(10_000 + k, x, 1) for k, x in enumerate(ODD)], "vec_id long, embedding array<double>, label int")


def test_whitened_vectors_have_unit_covariance_and_exact_deviations(spark):
    draw = np.random.default_rng(5)
    data = draw.normal(size=(300, 6)) * [9, 5, 3, 1, 1, 0.5]
    data[:, 5] = data[:, 0]  # without spread of its own
    data[10:20] = data[9]
    vectors = finite(_table(spark, data), "embedding").select("vec_id", scaled("embedding", 64, 1_000_000).alias("x"))
    model = whitening.fit(vectors, "x", 6)
    x = np.floor(data * 64).astype(np.int64) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == 300 and len(model.variances) == 5 and model.variances == pytest.approx(values[::-1][:5])
    found = {row.vec_id: row for row in whitening.whiten(vectors, "x", model).collect()}
    got, want = np.array([found[k].whitened for k in range(300)]), (x - x.mean(axis=0)) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-8
    assert whitening.identity_error(whitening.whiten(vectors, "x", model), model) < 1e-9
    total = [int(t) for t in x.sum(axis=0)]
    assert all(int(found[k].deviation) == sum((300 * int(v) - t) ** 2 for v, t in zip(x[k], total, strict=True)) for k in range(300))


def test_vectors_without_spread_have_no_components(spark):
    equal = finite(_table(spark, np.ones((4, 6))), "embedding").select("vec_id", scaled("embedding", 64).alias("x"))
    model = whitening.fit(equal, "x", 6)
    assert len(model.variances) == 0 and {len(row.whitened) for row in whitening.whiten(equal, "x", model).collect()} == {0}
    assert whitening.fit(equal.limit(0), "x", 6) is None


def test_hard_negatives_match_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)  # several blocks
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 20)
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(5, 6))
    data = centres[draw.integers(0, 5, 400)] + 0.4 * draw.normal(size=(400, 6))
    data[40:60] = data[39]  # ties
    labels = draw.integers(0, 4, 400)
    labels[:130] = 2
    vectors = finite(_table(spark, data, labels), "embedding").select("vec_id", "label", scaled("embedding", 256).alias("vector"), F.lit(1).alias("windows"))
    found = sorted(map(tuple, hard_negatives.mine(vectors.union(vectors.limit(30)), F.col("vec_id") % 10 == 0).collect()))
    x, want = np.floor(data * 256).astype(np.int64), []
    for anchor in range(0, 400, 10):
        scores = x @ x[anchor]
        order = [k for k in np.lexsort((np.arange(400), -scores)).tolist() if k != anchor]
        for positive in [k for k in order if labels[k] == labels[anchor]][:5]:
            fits = [k for k in order if labels[k] != labels[anchor] and 80 * scores[positive] <= 100 * scores[k] <= 100 * scores[positive]]
            want += [(anchor, positive, rank, k, int(scores[positive]), int(scores[k])) for rank, k in enumerate(fits[:5], 1)]
    assert len(want) > 100 and found == sorted(want)
    assert hard_negatives.mine(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_a_search_ends_before_the_lists_do():
    draw = np.random.default_rng(2)
    vectors = np.zeros((5000, 4), np.int64)
    vectors[:, 0] = draw.permutation(5000)
    lists = hard_negatives.SortedLists(np.arange(5000), np.zeros(5000), vectors)
    scored = []
    lists.vectors = type("Counted", (), {"__getitem__": lambda self, rows: scored.append(np.size(rows)) or vectors[rows].astype(float)})()
    best = lists.search(np.array([1, 0, 0, 0]), np.ones(5000, bool), [0], [10_000], 3)
    assert [score for _, _, score in best] == [4999, 4998, 4997] and sum(scored) < 500
