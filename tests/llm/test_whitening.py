"""Exact polynomial, roots and components of whitening, and whitened tables against numpy."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from claimlens.llm import whitening


def test_polynomial_has_the_matrix_roots_with_their_copies(spark):
    # An orthogonal integer basis with known roots, two of them repeated.
    base = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    matrix = base.T @ np.diag([5, 5, 3, 0]).astype(object) @ base
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [1, -52, 880, -4800, 0]
    roots = whitening.largest_roots(polynomial, 4)
    assert roots == [(20 << whitening.ROOT_BITS, 2), (12 << whitening.ROOT_BITS, 1)]
    vectors = np.concatenate([whitening.null_space(matrix, *root) for root in roots])
    assert np.allclose(vectors @ vectors.T, np.eye(3), atol=1e-14)
    assert np.allclose(matrix.astype(float) @ vectors.T, vectors.T * [20, 20, 12], atol=1e-12)


def plain_values(vector):
    if vector is None or any(c is None or not math.isfinite(c) for c in vector):
        return None
    return [math.floor(1024 * float(c)) + 100_000 for c in vector]


def check(df, rows):
    """``df`` is the result for ``rows (id, vector)``, as numpy computes it."""
    kept = [(i, x) for i, vector in rows if (x := plain_values(vector))]
    n, dimensions = len(kept), len(kept[0][1])
    sums = [sum(column) for column in zip(*(x for _, x in kept), strict=True)]
    x = np.array([x for _, x in kept], float) - np.array(sums) / n
    values, directions = np.linalg.eigh(x.T @ x / n)
    values, directions = values[::-1], directions[:, ::-1]
    found = defaultdict(list)
    for r in df.collect():
        found[r.component].append(r)
    assert set(found) == set(range(1, min(8, dimensions) + 1))
    for component, listed in found.items():
        deviations = sorted((i, sum((n * a - s) ** 2 for a, s in zip(x, sums, strict=True))) for i, x in kept)
        assert sorted((r.id, int(r.deviation)) for r in listed) == deviations
        assert {r.n for r in listed} == {n}
        k = component - 1
        if values[k] < 1e-9 * values[0]:
            assert {(r.whitened, r.explained) for r in listed} == {(None, 0.0)}
            continue
        assert abs(listed[0].explained / (values[k] / values.sum()) - 1) < 1e-9
        assert 0 <= listed[0].identity_error < 1e-9
        expected = sorted(zip([i for i, _ in kept], x @ directions[:, k] / np.sqrt(values[k]), strict=True))
        actual = sorted((r.id, r.whitened) for r in listed)
        sign = np.sign(sum(a[1] * b[1] for a, b in zip(expected, actual, strict=True)))
        assert np.allclose([a[1] for a in expected], [sign * b[1] for b in actual], atol=1e-7)


@pytest.mark.parametrize("dimensions", [2, 12])
def test_whitened_rows(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = (rng.normal(size=(300, dimensions)) * np.linspace(1, 3, dimensions)).tolist()
    vectors[7][1] = 1e4  # deviations need more than 64 bits
    rows = list(enumerate(vectors)) + [(5000 + i, vectors[3]) for i in range(10)]
    odd = [(900, None), (901, [None] * dimensions), (902, [math.nan] * dimensions), (903, [math.inf] * dimensions), (904, []), (905, [1.0])]
    df = spark.createDataFrame(rows + odd, "id long, vector array<double>").repartition(3)
    check(whitening.component_rows(whitening.whiten(df)), rows)


def test_vectors_without_variance(spark):
    schema = "id long, vector array<float>"
    flat = [(i, [i / 4, 1.0, 2.0]) for i in range(6)]
    check(whitening.component_rows(whitening.whiten(spark.createDataFrame(flat, schema))), flat)
    alike = whitening.component_rows(whitening.whiten(spark.createDataFrame([(1, [0.5, 2.0])] * 3, schema)))
    assert {(r.n, int(r.deviation), r.whitened, r.explained, r.identity_error) for r in alike.collect()} == {(3, 0, None, 0.0, 0.0)}
    assert alike.count() == 6
    assert whitening.component_rows(whitening.whiten(spark.createDataFrame([(1, None)], schema))).count() == 0
