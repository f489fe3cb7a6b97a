"""Whitened vectors against numpy."""

from __future__ import annotations

import numpy as np
import pytest

from loanbook.llm import whitening


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_equals_numpy(spark, weigh_copies):
    rng = np.random.default_rng(1)
    points = (rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12))).astype(np.float32)
    points[100:220] = points[7]  # a vector that makes up a third of all
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)] + [(0, points[0].tolist(), 0), (None, points[1].tolist(), 0)]
    odd = [None, [], [None] + [1.0] * 11, [float("nan")] * 12, [float("-inf")] + [0.0] * 11]
    table = spark.createDataFrame(rows + [(1000 + i, v, 0) for i, v in enumerate(odd)], "vec_id long, embedding array<float>, component int").repartition(5)
    got = whitening.whiten(table, weigh_copies=weigh_copies).toPandas()
    assert len(got) == 8 * len(rows) and (got.identity_error < 1e-9).all()

    every = np.floor(1024 * np.array([r[1] for r in rows])).astype(np.int64) + 100_000
    fit = every if weigh_copies else np.unique(every, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    for at in range(8):
        one = got[(got.component == at + 1) & got.vec_id.notna()].drop_duplicates("vec_id").sort_values("vec_id")
        assert (one.n == n).all() and (one.deviation == ((n * every[:300] - total) ** 2).sum(axis=1)).all()
        exact = (every[:300] - total / n) @ directions[:, -1 - at] / np.sqrt(values[-1 - at])
        assert min(np.abs(one.whitened - sign * exact).max() for sign in (1, -1)) < 1e-9
        assert np.allclose(one.explained, values[-1 - at] / values.sum())


def test_components_without_variance(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    flat = whitening.whiten(table([(1, [1.0, 5.0]), (2, [2.0, 5.0]), (3, [2.0, 5.0])])).collect()
    assert sorted((r.vec_id, r.component) for r in flat) == [(1, 1), (2, 1), (3, 1)]
    assert whitening.whiten(table([(1, [1.0, 5.0]), (2, [1.0, 5.0])])).count() == 0
    assert whitening.whiten(table([(1, None)])).count() == 0
    with pytest.raises(ValueError, match="from 1 to 2 entries"):
        whitening.whiten(table([(1, [1.0]), (2, [1.0, 2.0])]))


def test_deviations_beyond_64_bits_are_null(spark):
    table = spark.createDataFrame([(i, [1e12 * i]) for i in range(3)], "vec_id long, embedding array<double>")
    assert {r.deviation for r in whitening.whiten(table).collect()} == {None, 0}
