import numpy as np
import pytest

from tallyback.llm.whitening import eigen, fit_whitening, triangular, whitened_embeddings

draw = np.random.default_rng(5)


def made(rank, width=12, spread=1.0):
    wide = draw.normal(size=(rank, width)) * np.geomspace(1, spread, rank)[:, None]
    return wide.T @ wide


@pytest.mark.parametrize("scatter", [made(12), made(12, spread=1e-6), made(5), made(1), np.diag([3.0, 3, 3, 1]), np.zeros((4, 4)), np.zeros((0, 0)), made(40, 41)])
def test_eigenvalues_match_a_plain_solver(scatter):
    values, axes = eigen(scatter)
    expected = np.linalg.eigvalsh(scatter)[::-1][: len(values)] if len(scatter) else np.zeros(0)
    assert len(values) == (np.linalg.matrix_rank(scatter, tol=1e-13 * max(1, abs(scatter).max())) if len(scatter) else 0)
    assert np.allclose(values, expected, rtol=1e-9, atol=1e-13 * (expected.max(initial=0)))
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-10)
    assert np.allclose(axes * values @ axes.T, scatter, atol=1e-12)
    factor = triangular(scatter)
    assert np.allclose(factor @ factor.T, scatter, atol=1e-12)


def write(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_whitened_vectors_match_numpy(spark, tmp_path):
    vectors = (draw.normal(size=(500, 40)) @ draw.normal(size=(40, 40))).astype(np.float32)
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [None] * 40, "x"), (902, [float("nan")] * 40, "x"), (903, [float("inf")] * 40, "x"), (904, [], "x")]
    found = whitened_embeddings(spark, write(spark, tmp_path, rows + odd)).collect()
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 500)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 500 * 32 and {r.n for r in found} == {500}
    table = np.zeros((500, 32))
    for r in found:
        table[r.vec_id, r.component - 1] = r.whitened
        assert np.isclose(r.explained, values[r.component - 1] / values.sum(), rtol=1e-9)
    right = centred @ axes[:, :32] / np.sqrt(values[:32])
    assert np.allclose(np.abs(table), np.abs(right), atol=1e-7)
    assert np.allclose(table.T @ table / 500, np.eye(32), atol=1e-9)
    assert {r.identity_error for r in found}.pop() < 1e-9
    exact = {k: sum((500 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0), strict=True)) for k, row in enumerate(x)}
    assert all(r.deviation == exact[r.vec_id] for r in found)


def test_few_equal_or_no_vectors(spark, tmp_path):
    assert whitened_embeddings(spark, write(spark, tmp_path / "none", [])).collect() == []
    assert whitened_embeddings(spark, write(spark, tmp_path / "equal", [(k, [1.0, 2.0], "x") for k in (1, 1, 2)])).collect() == []
    two = whitened_embeddings(spark, write(spark, tmp_path / "two", [(1, [1.0, 2.0], "x"), (None, [3.0, 2.0], "x")])).collect()
    assert sorted(((r.vec_id, r.component, round(abs(r.whitened), 9), r.explained) for r in two), key=str) == [(1, 1, 1.0, 1.0), (None, 1, 1.0, 1.0)]
    with pytest.raises(ValueError, match="length"):
        fit_whitening(spark.createDataFrame([([1.0],), ([1.0, 2.0],)], "vector array<double>"))
