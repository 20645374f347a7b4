"""Whitened vectors against numpy over all rows, with odd rows among them."""

import numpy as np
import pytest

from parcelwatch.llm.whitening import whiten


def test_equal_to_numpy_over_repeated_rows(spark):
    rng = np.random.default_rng(0)
    made = rng.normal(size=(60, 6)) @ rng.normal(size=(6, 6))
    vectors = np.concatenate([made, np.repeat(made[:2], 40, 0)])
    odd = [None, [], [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i if i else None, v, "x") for i, v in enumerate([*vectors.tolist(), *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, white string").repartition(4)
    white, fit = whiten(table, components=4)
    got = {row.vec_id: row for row in white.collect()}

    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    expected = centred @ directions / np.sqrt(values)
    assert fit["n"] == len(x) == len(got) and fit["identity_error"] < 1e-9
    assert np.allclose(fit["explained"], values / np.trace(centred.T @ centred / len(x)))
    signs = np.sign(np.array(got[1].whitened) * expected[1])
    for i, row in enumerate(expected):
        assert np.allclose(got[i or None].whitened, row * signs)
        assert got[i or None].deviation == ((len(x) * x[i] - x.sum(0)) ** 2).sum()


@pytest.mark.parametrize("vectors, rows, entries", [([], 0, 0), ([[1.0, 2.0]] * 3, 3, 0), ([[1.0, 0.0], [2.0, 0.0]], 2, 1)])
def test_tables_without_variance(spark, vectors, rows, entries):
    white, fit = whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>"))
    assert fit["n"] == rows and [len(row.whitened) for row in white.collect()] == [entries] * rows
