from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillon.llm.whitening import principal_components, whiten_vectors


@pytest.mark.parametrize("values", [[5.0, 5.0, 5.0], [1e6, 1.0, 1.0 + 1e-9, 0.0], list(range(40)), [0.0] * 4, [3.0], [2.0] * 5 + [1e-12] * 5])
def test_principal_components_are_eigenvectors(values):
    values = np.array(values, float)
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values),) * 2))[0]
    a = turn * values @ turn.T
    a = (a + a.T) / 2
    got, vectors = principal_components(a)
    near = 1e-13 * max(values.max(), 1e-300)
    assert np.abs(got - np.sort(values)[::-1]).max() <= near
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(a @ vectors - vectors * got).max() <= 4 * near


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumns({"x": F.lit("clash"), "n": F.lit(1), "component": F.lit(2)})


def check(got, rows, components):
    """Compare rows of one length of vector with numpy."""
    x = np.array([[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for _, v in rows], object)
    n, total = len(x), x.sum(0)
    centred = (n * x - total).astype(float) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    places = {i: at for at, (i, _) in enumerate(rows)}
    whitened = np.zeros((n, min(components, x.shape[1])))
    for r in got:
        whitened[places[r.vec_id], r.component - 1] = r.whitened
        assert r.n == n and r.deviation == ((n * x[places[r.vec_id]] - total) ** 2).sum()
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9)
        assert r.identity_error < 1e-9
    want = (centred @ axes / np.sqrt(values))[:, : whitened.shape[1]]
    assert len(got) == whitened.size
    assert np.abs(whitened - want * np.sign((whitened * want).sum(0))).max() < 1e-8


def test_whitening_matches_numpy(spark):
    pick = np.random.default_rng(2)
    spread = pick.standard_normal((9, 9)) * np.linspace(2, 0.1, 9)
    longer = [(i, v) for i, v in enumerate((pick.standard_normal((500, 9)) @ spread + 40).tolist())]
    shorter = [(1000 + i, v) for i, v in enumerate(pick.standard_normal((30, 3)).tolist())]
    odd = [(2000, None), (2001, []), (2002, [None] * 9), (2003, [math.nan] * 9), (2004, [math.inf, 1.0, 1.0]), (2005, [1.0, 2.0, None])]
    got = whiten_vectors(table(spark, longer + shorter + odd), components=5).collect()
    check([r for r in got if r.vec_id < 1000], longer, 5)
    check([r for r in got if r.vec_id >= 1000], shorter, 5)


def test_vectors_without_variance(spark):
    got = whiten_vectors(table(spark, [(1, [0.5, 1.0]), (2, [0.5, 2.0]), (None, [0.5, 2.0])])).collect()
    assert len(got) == 6
    assert all((r.whitened is None) == (r.component == 2) for r in got)
    same = whiten_vectors(table(spark, [(7, [0.0, 3e38])])).collect()
    assert [(r.vec_id, r.n, r.deviation, r.whitened, r.identity_error) for r in same] == [(7, 1, 0, None, None)] * 2
    assert whiten_vectors(table(spark, [(1, None)])).count() == 0
