"""Whitened vectors against numpy, and exact cross-products from bit planes."""

from __future__ import annotations

import math

import numpy as np
import pytest

from linkrank.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, n long"


def _frame(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "x", 9) for i, v in vectors], SCHEMA).repartition(3)


@pytest.mark.parametrize("span", [2, 2000, 2**40])
def test_bit_planes_give_exact_cross_products(span):
    x = np.random.default_rng(1).integers(-span, span, (130, 5))
    exact = x.astype(object)
    assert (whitening.cross_products(x) == exact.T @ exact).all()


def test_equals_numpy(spark):
    r = np.random.default_rng(2)
    data = (r.normal(size=(300, 6)) @ r.normal(size=(6, 6)) + 3).astype(np.float32)
    got = whitening.whiten(_frame(spark, enumerate(data.tolist())), components=4, scale=1024, shift=7).toPandas()
    x = np.floor(1024 * data.astype(float)) + 7
    off = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(off.T @ off / 300)
    white = off @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(found), np.abs(white), atol=1e-9)
    assert np.allclose(found.T @ found / 300, np.eye(4), atol=1e-9)
    assert (got.n == 300).all() and got.identity_error.max() < 1e-9
    deviation = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(d) for d in got.drop_duplicates("vec_id").sort_values("vec_id").deviation] == [int(d) for d in deviation]
    shares = got.groupby("component").explained.first().to_numpy()
    assert np.allclose(shares, values[::-1][:4] / values.sum())


def test_odd_vectors(spark):
    good = [(1, [0.5, 1.0]), (1, [0.5, 1.0]), (2, [1.5, 1.0]), (None, [0.25, 1.0])]
    bad = [(3, None), (4, []), (5, [math.nan, 1.0]), (6, [None, 1.0]), (7, [math.inf, 0.0]), (8, [1e30, 0.0])]
    alone = [(9, [1.0, 2.0, 3.0])]
    rows = whitening.whiten(_frame(spark, good + bad + alone)).collect()
    assert sorted((r.vec_id or 0, r.component, r.n) for r in rows) == [
        (0, 1, 4), (0, 2, 4), (1, 1, 4), (1, 1, 4), (1, 2, 4), (1, 2, 4), (2, 1, 4), (2, 2, 4),
        (9, 1, 1), (9, 2, 1), (9, 3, 1),
    ]
    # The second place never varies, nor does a single vector.
    assert all(r.whitened == 0 and r.explained == 0 for r in rows if r.component > 1 or r.vec_id == 9)
    assert all(r.identity_error < 1e-12 for r in rows)
    assert sum(r.whitened for r in rows) == pytest.approx(0)


def test_empty_table(spark):
    assert whitening.whiten(_frame(spark, [])).collect() == []
