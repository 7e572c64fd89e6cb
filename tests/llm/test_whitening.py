"""Whitened embeddings against NumPy's own covariance."""

from __future__ import annotations

import numpy as np
import pytest

from retailpulse.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int, x string"


def whitened(spark, vectors, **options):
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in vectors], SCHEMA).repartition(3)
    return whiten(spark, table, **options).collect()


@pytest.mark.parametrize("scale", [1, 1e12])  # the second needs numbers beyond 64 bits
def test_components_are_those_of_the_distinct_vectors(spark, scale):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(90, 6)) * [5, 4, 3, 2, 1, 1] @ rng.normal(size=(6, 6)) * scale).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100 + i, vectors[0].tolist()) for i in range(40)]
    rows += [(200, None), (201, [None] * 6), (202, [1.0] * 5 + [float("nan")]), (203, [float("inf")] * 6), (204, []), (205, [1.0])]
    found = whitened(spark, rows)

    x = np.floor(vectors.astype(float) * 256)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    plain = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert {r.vec_id for r in found} == {*range(90), *range(100, 140)} and len(found) == 4 * 130
    own = np.zeros((90, 4))
    for r in found:
        own[r.vec_id if r.vec_id < 100 else 0, r.component - 1] = r.whitened
        assert r.n == 90 and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
        away = [90 * int(a) - s for a, s in zip(x[r.vec_id % 100 if r.vec_id < 100 else 0], map(int, x.astype(object).sum(axis=0)))]
        exact = sum(a * a for a in away)
        assert r.deviation == (exact if exact < 2**63 else None)
    signs = np.sign((own * plain).sum(axis=0))
    assert np.allclose(own, plain * signs, atol=1e-6)


def test_vectors_without_variance_and_empty_tables(spark):
    assert whitened(spark, []) == []
    assert whitened(spark, [(1, None)]) == []
    same = whitened(spark, [(1, [1.0, 2.0]), (None, [1.0, 2.0])])
    assert sorted((r.component, r.whitened, r.explained, r.deviation, r.identity_error) for r in same) == [
        (1, None, None, 0, None)] * 2 + [(2, None, None, 0, None)] * 2
    line = whitened(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0])])
    assert sorted((r.component, r.vec_id, r.whitened) for r in line) == [(1, 1, -1.0), (1, 2, 1.0), (2, 1, None), (2, 2, None)]
