import numpy as np
import pytest

from sessionkit.llm import whitening

VECTORS = "vec_id long, vector array<long>, n int, component int"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else int(c) for c in v], 7, 7) for i, v in vectors]
    return spark.createDataFrame(rows, VECTORS)


def far_from_origin(rng, rows, width):
    """Whole-number vectors of uneven spread around a million."""
    return np.floor(rng.normal(size=(rows, width)) * np.linspace(5, 60, width)).astype(int) + 1_000_000


@pytest.mark.parametrize(
    "rows",
    [
        np.random.default_rng(1).normal(size=(300, 48)),
        np.random.default_rng(2).normal(size=(40, 5)) @ np.diag([1e6, 1, 1e-3, 1e-3, 1e-6]),
        np.diag([3.0, 3, 2, 2, 0, 0]),  # repeated and missing values
        np.ones((5, 4)),
        np.random.default_rng(3).normal(size=(10, 30)),  # fewer rows than columns
        np.kron(np.eye(2), np.random.default_rng(4).normal(size=(20, 5))),
    ],
)
def test_directions_are_the_singular_vectors(rows):
    r = np.linalg.qr(rows, mode="r")
    squares, directions = whitening.principal_directions(r, 100)
    expected = np.linalg.svd(rows, compute_uv=False)
    rank = np.linalg.matrix_rank(rows)
    assert len(squares) == rank
    np.testing.assert_allclose(np.sqrt(squares), expected[:rank], rtol=1e-12)
    np.testing.assert_allclose(directions.T @ directions, np.eye(rank), atol=1e-10)
    np.testing.assert_allclose(r.T @ (r @ directions), directions * squares, atol=1e-12 * squares[0])


def test_whitened_components_equal_those_of_the_covariance(spark):
    x = far_from_origin(np.random.default_rng(5), 200, 20)
    vectors = list(enumerate(x)) + [(500 + i, x[0]) for i in range(50)]  # a vector with many copies
    odd = [(900, None), (901, [None] * 20), (902, [5]), (None, x[1])]
    got = whitening.whiten(table(spark, vectors + odd).repartition(7), 8).toPandas()
    assert len(got) == 8 * (len(vectors) + 1)
    centred = (x * 200 - x.sum(0)) / 200
    values, axes = np.linalg.eigh(centred.T @ centred / 200)
    values, axes = values[::-1], axes[:, ::-1]
    white = centred @ axes[:, :8] / np.sqrt(values[:8])
    own = got[got.vec_id < 200].sort_values(["vec_id", "component"])
    found = own.whitened.to_numpy().reshape(200, 8)
    signs = np.sign((found * white).sum(0))
    np.testing.assert_allclose(found * signs, white, atol=1e-9)
    assert (own.deviation.to_numpy().reshape(200, 8) == ((x * 200 - x.sum(0)) ** 2).sum(1)[:, None]).all()
    np.testing.assert_allclose(own.explained.to_numpy()[:8], values[:8] / values.sum(), rtol=1e-9)
    assert set(got.n) == {200} and got.identity_error.max() < 1e-9
    copies = got[(got.vec_id == 500) | (got.vec_id == 0)].sort_values("vec_id")
    assert len(copies.whitened.round(9).unique()) == 8


def test_triangles_are_stacked_until_few_are_left(spark, monkeypatch):
    monkeypatch.setattr(whitening, "STACK", 2)
    x = far_from_origin(np.random.default_rng(6), 90, 4)
    rows = spark.createDataFrame([(list(map(int, v)),) for v in x], "x array<long>").repartition(9)
    r = whitening.triangle(rows, 4, [int(s) for s in x.sum(0)], len(x))
    centred = x - x.mean(0)
    np.testing.assert_allclose(r.T @ r, centred.T @ centred, rtol=1e-9, atol=1e-6)


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [3, 4]), (2, [3, 4])], [(1, [])]])
def test_tables_without_variance_give_no_rows(spark, vectors):
    assert whitening.whiten(table(spark, vectors)).count() == 0
