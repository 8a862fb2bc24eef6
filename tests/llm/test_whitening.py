"""Whitening and its eigensolver against plain linear algebra."""

import numpy as np
import pytest

from poststream.llm import eigen, whitening

VECTORS = "vec_id long, embedding array<float>, label int, x string, n string, deviation string"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, None, "x", None, "z") for i, v in enumerate(rows)], VECTORS).repartition(3)


@pytest.mark.parametrize("values", [np.linspace(1, 0, 150), np.r_[[3.0] * 9, np.linspace(2.9, 0, 141)], np.r_[5.0, np.zeros(149)], np.geomspace(1, 1e-9, 150), [2.0, 1.0], [0.0] * 5])
def test_leading_pairs_of_a_matrix(values):
    values = np.array(values)
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    matrix = (basis * values) @ basis.T
    found, vectors = eigen.leading(lambda block: matrix @ block, len(values), 4)
    size = min(4, len(values))
    assert np.allclose(found, np.sort(values)[::-1][:size], rtol=0, atol=1e-13 * max(1, values.max()))
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-13)
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-12 * max(1, values.max())


def check(rows, result):
    """Compare with the eigenvectors of the covariance; ``rows`` maps ids to vectors of one length."""
    x = {i: [int(np.floor(256 * float(np.float32(c)))) for c in v] for i, v in rows.items()}
    fit = np.array(sorted(set(map(tuple, x.values()))), object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit - sums / n).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert sorted((r.vec_id, r.component) for r in result) == [(i, k + 1) for i in sorted(x) for k in range(min(4, len(sums)))]
    sign = {}
    for r in sorted(result, key=lambda r: -abs(r.whitened or 0)):
        k = r.component - 1
        exact = sum((n * c - s) ** 2 for c, s in zip(x[r.vec_id], sums, strict=True))
        assert (r.n, int(r.exact_deviation), r.deviation) == (n, exact, exact if exact < 1 << 63 else None)
        if values[k] <= 1e-9:
            assert r.whitened is None and r.explained == 0
            continue
        expected = (np.array(x[r.vec_id], float) - (sums / n).astype(float)) @ vectors[:, k] / np.sqrt(values[k])
        sign.setdefault(k, np.sign(r.whitened * expected))
        assert r.whitened * sign[k] == pytest.approx(expected, abs=1e-9)
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_whitening_of_odd_vectors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    pick = np.random.default_rng(2)
    good = (pick.standard_normal((90, 12)) * np.geomspace(3, 0.1, 12) + 5).tolist()
    odd = [None, [], [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] * 12, [0.0] * 12, [1e3] * 12]
    short = [[1.0, 2.0], [1.0, 2.0], [3.0, -2.5], [0.5, 0.25]]
    rows = good + good[:40] + [good[0]] * 50 + odd + short
    frame(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_vectors(spark, str(tmp_path)).collect()
    length = {i: len(v) for i, v in enumerate(rows) if v and None not in v and np.isfinite(v).all()}
    for size in (12, 2):
        own = {i: rows[i] for i, n in length.items() if n == size}
        check(own, [r for r in found if length[r.vec_id] == size])
    assert len(found) == sum(min(4, n) for n in length.values())


@pytest.mark.parametrize("rows", [[], [None, []], [[1.0, 2.0, 3.0]], [[0.5] * 6] * 4, [[1.0, 2.0, 3.0], [3.0, 2.0, 1.0]]])
def test_whitening_of_few_vectors(spark, tmp_path, rows):
    frame(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_vectors(spark, str(tmp_path)).collect()
    own = {i: v for i, v in enumerate(rows) if v}
    if own:
        check(own, found)
    else:
        assert found == []


def test_deviations_are_exact_for_numbers_of_any_size():
    for scale in (1, 10**6, 10**14, 10**18):
        x = np.array([[scale, -3], [5, 8 * scale]])
        sums = [scale + 5, 8 * scale - 3]
        exact = [sum((2 * int(c) - s) ** 2 for c, s in zip(row, sums, strict=True)) for row in x]
        found = whitening.exact_deviations(x, 2, sums).to_pylist()
        assert found == [v if v < 10**38 else None for v in exact]
