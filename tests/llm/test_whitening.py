"""Whitened vectors against the same steps in memory, and vectors that take no part."""

from __future__ import annotations

import numpy as np

from strata.llm.whitening import whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, row string"


def test_whitening_equals_the_steps_in_memory(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))).astype(np.float32)
    vectors[200:] = vectors[0]  # a third of all rows are copies of one
    rows = [(i, [float(x) for x in v], "extra") for i, v in enumerate(vectors)]
    odd = [(900, None, ""), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], ""), (902, [float("nan")] * 6, ""), (903, [float("inf")] * 6, "")]
    got = whiten_vectors(spark.createDataFrame(rows + odd, SCHEMA), components=4).toPandas().sort_values(["vec_id", "component"])

    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (n * distinct - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    want = (n * x - sums) / n @ axes / np.sqrt(values)

    assert got.vec_id.tolist() == [i for i in range(300) for _ in range(4)]
    assert set(got.n) == {n}
    assert got.deviation.tolist() == np.repeat(((n * x - sums) ** 2).sum(axis=1), 4).tolist()
    mine = got.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(mine * np.sign((mine * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(got.explained.to_numpy()[:4], values / np.trace(centred.T @ centred / n))
    assert got.identity_error.max() < 1e-9


def test_vectors_without_variance_and_empty_tables(spark):
    one = whiten_vectors(spark.createDataFrame([(1, [0.5, 2.0], ""), (1, [0.5, 2.0], "")], SCHEMA)).collect()
    assert sorted((r.component, r.n, r.deviation, r.whitened) for r in one) == [(c, 1, 0, None) for c in (1, 1, 2, 2)]
    for rows in ([], [(1, None, "")], [(1, [], "")]):
        assert whiten_vectors(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_short_and_very_large_vectors(spark):
    rows = [(1, [1.0], ""), (2, [1.0, 0.0], ""), (3, [3e38, 1.0], ""), (4, [0.0, -2.0], "")]
    got = whiten_vectors(spark.createDataFrame(rows, SCHEMA)).toPandas()
    first, second = (got[got.vec_id == i].sort_values("component").whitened.tolist() for i in (1, 2))
    assert repr(first) == repr(second) and set(got.n) == {3}
    assert got[got.vec_id == 3].deviation.isna().all()
