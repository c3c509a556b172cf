"""Whitening against an eigendecomposition of the covariance matrix in numpy."""

import numpy as np
import pytest

from keyedstreams.llm import whitening


def as_rows(spark, x):
    return spark.createDataFrame([(i, [float(v) for v in row], "w") for i, row in enumerate(x)],
                                 "vec_id long, v array<double>, label string").repartition(3)


@pytest.mark.parametrize("scales", [[5, 4, 3, 2, 1, 0.5], [1e6, 1e3, 1, 1e-2, 1e-4, 1e-5]])
def test_components_equal_eigenvectors(spark, scales):
    rnd = np.random.default_rng(3)
    axes, _ = np.linalg.qr(rnd.normal(size=(6, 6)))
    x = rnd.normal(size=(400, 6)) * scales @ axes + 100
    got, found, error = whitening.whiten(as_rows(spark, x), "v", 4)
    centred = x - x.mean(axis=0)
    _, spread, vectors = np.linalg.svd(centred, full_matrices=False)
    assert np.allclose(found.variances, spread[:4] ** 2 / len(x), rtol=1e-6)
    assert np.allclose(np.abs(np.sum(found.components * vectors[:4], axis=1)), 1, atol=1e-9)
    assert error < 1e-8
    white = np.array([r["whitened"] for r in got.orderBy("vec_id").collect()])
    assert np.allclose(white.T @ white / len(x), np.eye(4), atol=1e-8)
    assert got.columns == ["vec_id", "v", "label", "whitened"]


def test_dependent_equal_and_few_rows(spark):
    rnd = np.random.default_rng(4)
    flat = rnd.normal(size=(50, 2)) @ rnd.normal(size=(2, 5))
    _, found, error = whitening.whiten(as_rows(spark, flat), "v")
    assert len(found.variances) == 2 and error < 1e-8
    for x in (np.ones((4, 5)), rnd.normal(size=(1, 5)), np.zeros((0, 5))):
        got, found, _ = whitening.whiten(as_rows(spark, x), "v")
        assert len(found.variances) == 0 and [r["whitened"] for r in got.collect()] == [[]] * len(x)


def test_unusable_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0]),
            (6, [1.0, 2.0, 3.0]), (7, [3.0, 4.0])]
    frame = spark.createDataFrame(rows, "vec_id long, v array<double>")
    assert [r["vec_id"] for r in whitening.usable(frame, "v").orderBy("vec_id").collect()] == [0, 7]
    assert whitening.usable(frame.where("v IS NULL"), "v").count() == 0


def test_whole_steps(spark, tmp_path):
    rnd = np.random.default_rng(5)
    x = rnd.normal(size=(60, 10)).astype(np.float32)
    spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)],
                          "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = whitening.run_whitened_embeddings(spark, str(tmp_path)).collect()
    whole = np.floor(1024 * x.astype(float)).astype(int) + 100_000
    away = len(x) * whole - whole.sum(axis=0)
    assert {r["vec_id"]: r["deviation"] for r in got} == {i: int(d) for i, d in enumerate((away ** 2).sum(axis=1))}
    values = np.linalg.eigvalsh(np.cov(whole.T, bias=True))[::-1]
    assert len(got) == 60 * 8 and all(
        abs(r["explained"] - values[r["component"] - 1] / values.sum()) < 1e-9 and r["identity_error"] < 1e-9 for r in got)
