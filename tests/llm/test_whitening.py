"""Whitened embeddings against a plain computation."""

from __future__ import annotations

import numpy as np
import pytest

from keyfold.llm import whitening


@pytest.mark.parametrize("spectrum", [[3.0], [5.0, 1.0], [2.0] * 6, [0.0, 1.0, 2.0], [9.0] * 3 + [4.0] * 5 + [1e-9] * 4,
                                      [1e6, 1.0, 1e-3, 0.0, 0.0], list(range(1, 41))])
def test_components_are_eigenvectors(spectrum):
    size = len(spectrum)
    turn = np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))[0]
    matrix = turn * np.array(spectrum) @ turn.T
    values, vectors = whitening.components((matrix + matrix.T) / 2, size)
    assert np.allclose(values, sorted(spectrum, reverse=True), atol=1e-14 * size * max(spectrum), rtol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * size * max(spectrum))


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, x string, n int, label int")


def test_whitened_values(spark):
    drawn = np.random.default_rng(5).standard_normal((300, 6)) * [5, 3, 2, 1, .5, .1] + 40
    rows = [(k, [float(np.float32(c)) for c in v], "x", 0, None) for k, v in enumerate(drawn)]
    copies = [(1000 + k, rows[0][1], "x", 0, 1) for k in range(200)]
    got = whitening.whitened(embeddings(spark, rows + copies)).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(256 * np.array([r[1] for r in rows + copies])).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    assert set(got["n"]) == {n} == {300} and len(got) == 4 * 500
    assert [int(d) for d in got["deviation"].iloc[::4]] == ((n * x - sums) ** 2).sum(1).tolist()
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - sums / n) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    found = got["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(found * np.sign((found * want).sum(0)), want, atol=1e-9)
    assert np.allclose(got["explained"].iloc[:4], values[:-5:-1] / values.sum())
    assert got["identity_error"].max() < 1e-9


def test_whitening_of_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0], "a", 1, 1), (1, [1.0, 2.0], "a", 1, 1), (2, [3.0, 2.0], "a", 1, 1), (None, [5.0, 2.0], None, None, None),
            (3, None, "a", 1, 1), (4, [], "a", 1, 1), (5, [1.0, None], "a", 1, 1), (6, [1.0, nan], "a", 1, 1), (7, [inf, 1.0], "a", 1, 1),
            (8, [1.0, 2.0, 3.0], "a", 1, 1)]
    got = whitening.whitened(embeddings(spark, rows)).collect()
    assert len(got) == 8 and {r.vec_id for r in got} == {None, 1, 2}
    assert all((r.whitened is None) == (r.component == 2) for r in got)  # the second dimension never varies
    assert whitening.whitened(embeddings(spark, rows).limit(0)).count() == 0
    alone = whitening.whitened(embeddings(spark, rows[:1])).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in alone] == [(1, 0, None, None, 0.0)] * 2
