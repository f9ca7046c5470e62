"""Whitening and nearest neighbours against numpy, with rows that take no part."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfold.llm.nearest import nearest_neighbours
from sparkfold.llm.whitening import fit_whitener, fixed_point, numerators, whiten

SCHEMA = "vec_id long, embedding array<float>, whitened string, rank string"
ODD = [(900, None), (901, []), (902, [1.0, None, 2.0, 3.0]), (903, [float("nan"), 1.0, 1.0, 1.0]),
       (904, [float("inf"), 1.0, 1.0, 1.0]), (905, [1.0, 2.0]), (906, [0.0] * 4)]


@pytest.fixture(scope="module")
def rows():
    """Vectors whose second entry nearly follows from the first, with copies."""
    rng = np.random.default_rng(3)
    table = rng.normal(size=(300, 4)) * [5, 1, 0.5, 2] + [3, 0, 0, -8]
    table[:, 1] = table[:, 0] + rng.normal(size=300) * 1e-3
    table[250:] = table[:50]
    return table.astype(np.float32).astype(float)


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "own", "own") for i, v in [*enumerate(rows.tolist()), *ODD]], SCHEMA)


def test_whitening_equals_that_of_the_covariance(vectors, rows):
    codes = fixed_point(vectors, "embedding", scale=4096, offset=1000)
    whitener = fit_whitener(codes)
    out = whiten(codes, whitener)
    assert out.columns == ["vec_id", "embedding", "rank", "whitened", "deviation"]
    found = {r.vec_id: r for r in out.collect()}
    assert set(found) == {*range(300), 906}
    x = np.floor(4096 * np.vstack([rows, np.zeros(4)])).astype(int) + 1000
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1] / np.sqrt(values[::-1])
    got = np.array([found[i].whitened for i in [*range(300), 906]])
    assert np.allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-6)
    assert [found[i].deviation for i in range(300)] == ((n * x - sums) ** 2).sum(1)[:300].tolist()
    assert whitener.identity_error < 1e-9 and np.allclose(whitener.explained, values[::-1] / values.sum(), rtol=1e-6)


def test_directions_without_variance_are_no_components(spark):
    flat = spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(50)], "vec_id long, embedding array<long>")
    whitener = fit_whitener(flat)
    assert len(whitener.explained) == 1 and abs(whitener.explained[0] - 1) < 1e-12
    same = flat.where("vec_id = 3")
    assert [r.whitened for r in whiten(same, fit_whitener(same)).collect()] == [[]]
    assert fit_whitener(flat.limit(0)) is None


def test_exact_numbers_beyond_64_bits():
    rows, sums = np.array([[2**44]]), np.array([-(2**70)], object)
    assert numerators(rows, 2**30, sums).tolist() == [[2**74 + 2**70]]


def test_neighbours_equal_those_of_a_full_comparison(vectors, rows):
    found = nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=5).collect()
    ids, expected = np.arange(300), []
    for q in range(0, 300, 20):
        scores = np.einsum("ij,j->i", rows, rows[q])
        order = [i for i in np.lexsort((ids, -scores)).tolist() if i != q][:5]
        expected += [(q, rank, i) for rank, i in enumerate(order, 1)]
    assert sorted((r.query_id, r.rank, r.id) for r in found) == expected
    assert all(abs(r.score - rows[r.query_id] @ rows[r.id]) < 1e-9 for r in found)


def test_few_and_no_vectors(vectors):
    few = nearest_neighbours(vectors.where("vec_id < 3"), F.lit(True), k=5)
    assert sorted((r.query_id, r.id) for r in few.collect()) == [(a, b) for a in range(3) for b in range(3) if a != b]
    assert nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(vectors, F.lit(False)).count() == 0
