"""Whitened coordinates against numpy's eigenvectors over plain Python sums."""

import numpy as np
import pytest

from wharf.llm.whitening import eigenvalues_above, leading_components, whiten


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, component string")


def test_coordinates_agree_with_a_plain_computation(spark):
    random = np.random.default_rng(3)
    mixed = (random.standard_normal((60, 6)) @ random.standard_normal((6, 6))).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(mixed)] + [(100 + i, mixed[0].tolist(), None) for i in range(40)]
    odd = [(None, mixed[1].tolist(), ""), (200, None, ""), (201, [], ""), (202, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""),
           (203, [float("nan")] * 6, ""), (204, [float("inf")] * 6, ""), (205, [1.0, 2.0], ""), (206, [1e30] * 6, "")]
    got = whiten(spark, table(spark, rows + odd), components=4).collect()

    x = [[int(np.floor(64 * float(c))) + 1_000_000 for c in v] for v in mixed]
    fitted = sorted(set(map(tuple, x)))
    n, sums = len(fitted), [sum(v[i] for v in fitted) for i in range(6)]
    centred = np.array([[(n * e - s) / n for e, s in zip(v, sums)] for v in fitted])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * 101 and {r.n for r in got} == {n}
    for r in got:
        v = x[0 if r.vec_id is not None and r.vec_id >= 100 else 1 if r.vec_id is None else r.vec_id]
        assert r.deviation == sum((n * e - s) ** 2 for e, s in zip(v, sums))
        along = vectors[:, -r.component] @ np.array([(n * e - s) / n for e, s in zip(v, sums)]) / np.sqrt(values[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(along), abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum()) and r.identity_error < 1e-9


def test_counts_and_components_of_hard_spectra():
    q, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((8, 8)))
    for values in ([9, 9, 9, 4, 4, 1, 0, 0], [5, 5 - 1e-9, 3, 2, 1, 1e-3, 1e-6, 0], [1] * 8, [0] * 8):
        matrix = (q * values) @ q.T
        matrix = (matrix + matrix.T) / 2
        for shift in (-1, 0.5, 2.5, 8, 10):
            assert eigenvalues_above(matrix, shift) == sum(v > shift for v in values)
        found, vectors = leading_components(matrix, 5)
        expected = [v for v in values[:5] if v > 0]
        assert found == pytest.approx(expected, abs=1e-12)
        assert np.abs(matrix @ vectors - vectors * found).max(initial=0) < 1e-11
        assert np.abs(vectors.T @ vectors - np.eye(len(found))).max(initial=0) < 1e-12
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1


def test_tables_without_variance_give_no_rows(spark):
    assert whiten(spark, table(spark, [])).collect() == []
    assert whiten(spark, table(spark, [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)])).collect() == []
