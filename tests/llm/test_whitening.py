"""Whitening against numpy's eigenvectors and plain integer sums."""

import numpy as np
import pytest

from wavelens.llm.whitening import characteristic_polynomial, fit, largest_roots, roots_above, scatter_sums, rounded, whiten, whitened_components

SCHEMA = "vec_id long, embedding array<double>, n long, x string"


def vectors(spark, rows):
    return spark.createDataFrame([(k, x, 0, "") for k, x in enumerate(rows)], SCHEMA)


def test_polynomial_has_the_given_roots():
    roots = [0, 3, 3, 5, 70, 10**12]
    turn = 3 * np.eye(6, dtype=int) - 1  # three times a reflection, so the eigenvalues are nine times the roots
    found = characteristic_polynomial((turn @ np.diag(roots) @ turn).tolist())
    roots = [9 * x for x in roots]
    plain = [1]
    for root in roots:
        plain = [a - root * b for a, b in zip([0, *plain], [*plain, 0], strict=True)]
    assert found == plain
    assert [roots_above(found, x, 0) for x in (0, 26, 27, 629, 630, 10**13)] == [5, 5, 3, 2, 1, 0]
    assert [(round(x / 2**bits), times) for x, bits, times in largest_roots(found, 9)] == [(9 * 10**12, 1), (630, 1), (45, 1), (27, 2)]


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(400, 20)) @ rng.normal(size=(20, 20))
    rows = [*data.tolist(), *data[:50].tolist(), None, [float("nan")] * 20, [None] + [1.0] * 19, [float("inf")] * 20]
    found = whiten(spark, vectors(spark, rows)).orderBy("vec_id").collect()
    assert len(found) == 450 and found[3].whitened == found[403].whitened
    x = np.unique(np.floor(64 * data), axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:16]
    expected = (np.floor(64 * data) - x.mean(0)) @ directions[:, order] / np.sqrt(values[order])
    got = np.array([r.whitened for r in found[:400]])
    signs = np.sign((got * expected).sum(0))
    np.testing.assert_allclose(got * signs, expected, atol=1e-9)
    np.testing.assert_allclose(found[0].explained, values[order] / values.sum(), rtol=1e-9)
    whole = np.floor(64 * data).astype(int)
    unique = np.unique(whole, axis=0)
    assert [r.deviation for r in found[:400]] == ((len(unique) * whole - unique.sum(0)) ** 2).sum(1).tolist()
    assert found[0].n == 400 and found[0].identity_error < 1e-9


def test_nearly_equal_variances_have_their_own_directions():
    # Both directions differ by one part in 10^12, where doubles alone can't tell them apart.
    n, big = 4, 10**12
    squares = [[big + 1, 1, 0], [1, big + 1, 0], [0, 0, 5]]
    found = fit(n, [0, 0, 0], squares)
    first, second = (x / np.linalg.norm(x) for x in found.directions.T[:2])
    np.testing.assert_allclose(abs(first), [0.5**0.5, 0.5**0.5, 0], atol=1e-15)
    assert first[0] * first[1] > 0 > second[0] * second[1]


@pytest.mark.parametrize(("rows", "components"), [
    ([[1.0, 2.0]], [0]),
    ([[1.0, 2.0], [1.0, 2.0]], [0, 0]),
    ([[1.0, 2.0, 3.0], [2.0, 4.0, 6.0], [0.0, 0.0, 0.0]], [1, 1, 1]),
    ([[1.0, 0.0], [0.0, 1.0], [-1.0, 0.0], [0.0, -1.0]], [2] * 4),
    ([[1.0], [2.0], [1.0, 2.0], [], None], [1, 1, 0, 0]),
    ([[1e300, 1.0], [-1e300, 2.0], [0.0, 3.0]], [2] * 3),
])
def test_odd_tables(spark, rows, components):
    found = whiten(spark, vectors(spark, rows)).orderBy("vec_id").collect()
    assert [len(x.whitened) for x in found] == components
    for row in found:
        assert row.identity_error < 1e-6 and np.isfinite(row.whitened).all()


def test_sums_of_many_parts_are_exact(spark):
    rows = [[3.0 * k, -5e9 * k] for k in range(40)]
    table = vectors(spark, rows * 2).repartition(7).select(rounded("embedding").alias("x"))
    x = [(192 * k, -64 * 5 * 10**9 * k) for k in range(40)]
    n, sums, squares = scatter_sums(table)[2]
    assert n == 40 and sums == [sum(v) for v in zip(*x, strict=True)]
    assert squares[0][1] == squares[1][0] == sum(a * b for a, b in x) and squares[1][1] == sum(b * b for _, b in x)


def test_components_as_rows_and_empty_table(spark, scratch):
    vectors(spark, [[1.0, 0.0], [0.0, 2.0], [5.0, 1.0]]).write.parquet(f"{scratch}/embeddings.parquet")
    found = whitened_components(spark, scratch).collect()
    assert sorted((r.vec_id, r.component) for r in found) == [(k, c) for k in range(3) for c in (1, 2)]
    assert whiten(spark, vectors(spark, [])).count() == 0
