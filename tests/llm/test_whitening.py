from __future__ import annotations

import numpy as np
import pytest

from phrasescope.llm import whitening

SCHEMA = "vec_id long, vector array<long>, n string"


def checked(spark, rows: np.ndarray, components: int = 8) -> None:
    """Compare with eigenvectors of the whole covariance matrix."""
    table = spark.createDataFrame([(i, r, "clash") for i, r in enumerate(rows.tolist())], SCHEMA).repartition(3)
    found = {r.vec_id: r for r in whitening.whiten(table, components).collect()}
    assert len(found) == len(rows)
    far = rows - rows.mean(axis=0)
    values, vectors = np.linalg.eigh(far.T @ far / len(rows))
    wanted = far @ vectors[:, ::-1][:, :components] / np.sqrt(values[::-1][:components])
    got = np.array([found[i].whitened for i in range(len(rows))])
    assert np.allclose(got * np.sign((got * wanted).sum(axis=0)), wanted, atol=1e-8)
    assert np.allclose(found[0].explained, values[::-1][:components] / values.sum(), rtol=1e-9)
    assert found[0].identity_error < 1e-9 and found[0].n == len(rows)
    sums = rows.sum(axis=0).tolist()
    for i in (0, len(rows) - 1):
        assert found[i].deviation == sum((len(rows) * x - s) ** 2 for x, s in zip(rows[i].tolist(), sums))


def test_even_spectrum_far_from_the_origin(spark):
    draw = np.random.default_rng(5)
    checked(spark, 100_000 + (100 * draw.standard_normal((900, 48))).astype(int))


def test_one_direction_dominates_and_rows_repeat(spark):
    draw = np.random.default_rng(6)
    rows = (50 * draw.standard_normal((600, 40))).astype(int)
    rows[:200] = 10_000
    checked(spark, rows, 3)


def test_deviations_may_pass_64_bits(spark):
    checked(spark, np.array([[4_000_000_000, 5], [-4_000_000_000, 10 ** 9], [7, 9]]), 2)


def test_directions_without_variance_are_left_out(spark):
    line = [(i, [i, 2 * i, 0], None) for i in range(5)]
    rows = whitening.whiten(spark.createDataFrame(line, SCHEMA)).collect()
    assert all(len(r.whitened) == 1 and r.identity_error < 1e-9 for r in rows)
    same = whitening.whiten(spark.createDataFrame([(1, [3, 4], None)] * 3, SCHEMA)).collect()
    assert [(r.whitened, r.deviation) for r in same] == [([], 0)] * 3


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [1, 2], None), (None, [3, 5], None), (1, [4, 4], None), (2, None, None), (3, [1, None], None), (4, [], None),
            (5, [1, 2, 3], None)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.n) for r in found) == [(0, 3), (1, 3), (1, 3)]
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).collect() == []


def test_embeddings_become_whole_steps(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.0001]), (2, [1.0, 0.25]), (3, [nan, 1.0]), (4, [1.0, -inf]), (5, [None, 1.0]), (6, None), (7, [0.0, 3.0])]
    spark.createDataFrame(rows, "vec_id int, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    x = np.array([[512, -1], [1024, 256], [0, 3072]]) + 100_000
    deviation = ((3 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert sorted((r.vec_id, r.component, r.n, r.deviation) for r in found) == [
        (i, c, 3, d) for i, d in zip((1, 2, 7), deviation) for c in (1, 2)]
    assert sum(r.explained for r in found) == pytest.approx(3)
