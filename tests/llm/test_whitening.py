"""Whitening against NumPy's own decomposition."""

import numpy as np
import pytest

from marketstats.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, component string"  # the last name clashes with a result's


@pytest.mark.parametrize("size", [1, 2, 3, 12, 40])
@pytest.mark.parametrize("kind", ["random", "equal eigenvalues", "zero"])
def test_eigenvectors(size, kind):
    matrix = np.random.default_rng(size).standard_normal((size, size))
    matrix = {"random": matrix @ matrix.T, "equal eigenvalues": 3 * np.eye(size), "zero": np.zeros((size, size))}[kind]
    values, vectors = whitening.leading_eigenvectors(matrix, 8)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8])
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)))
    assert np.allclose(matrix @ vectors.T, vectors.T * values)


def test_whitened_vectors(spark):
    pick = np.random.default_rng(3)
    good = (pick.standard_normal((200, 12)) @ np.diag(np.linspace(1, 4, 12))).astype(np.float32)
    good[7] = good[6]
    rows = [(i, x.tolist(), "x") for i, x in enumerate(good)]
    odd = [None, [], [1.0] * 11, [float("nan")] * 12, [None] * 12, [float("inf")] + [0.0] * 11]
    table = spark.createDataFrame([*rows, rows[5], *((500 + i, x, "x") for i, x in enumerate(odd))], SCHEMA)
    found = whitening.whiten(table, 4).toPandas()

    x = np.floor(1024 * np.vstack([good, good[5]]).astype(np.float64)).astype(np.int64) + whitening.SHIFT
    assert len(found) == 4 * len(x) and set(found["n"]) == {len(x)}
    assert found["identity_error"].max() < 1e-9
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    expected = (x - x.mean(axis=0)) @ vectors / np.sqrt(values)
    for k in range(4):
        own = found[found["component"] == k + 1].drop_duplicates("vec_id").sort_values("vec_id")
        assert np.allclose(np.abs(own["whitened"]), np.abs(expected[:200, k]))
        assert np.allclose(own["explained"], values[k] / np.cov(x.T, bias=True).trace())
        assert [int(v) for v in own["deviation"]] == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)[:200].tolist()


def test_deviations_are_exact_beyond_64_bits():
    count = 10**11
    model = whitening.Whitening(count, [5 * count + 3, 0], np.eye(2), np.ones(2), 2.0)
    x = np.array([[70_000, -4000]])
    expected = (count * 70_000 - 5 * count - 3) ** 2 + (count * 4000) ** 2
    assert [int(v) for v in whitening._deviations(x, model)] == [expected]


@pytest.mark.parametrize("rows", [[], [(1, None, "x")], [(1, [0.5, 0.25], "x")] * 3])
def test_tables_without_variance_have_no_rows(spark, rows):
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), 8)
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.count() == 0
