"""Embedding links against all cosines."""

from __future__ import annotations

import numpy as np

import orderlens.llm.vector_links as V

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def test_links_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(V, "TILE_ROWS", 50)  # so that the large group is dealt over several tiles
    rng = np.random.default_rng(1)
    rows = []
    for group in range(60):
        centre = rng.normal(size=32)
        for _ in range(200 if group == 0 else 3):
            rows.append((len(rows), (centre + rng.normal(size=32) * 0.06).astype("float32").tolist(), group % 3, "x"))
    rows += [(len(rows) + i, rows[0][1], 0, "x") for i in range(5)]
    n = len(rows)
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [1.0, 2.0]]
    rows += [(n + i, v, 0, None) for i, v in enumerate(odd)] + [(n + 10, rows[0][1], None, None)]
    got = {r.vec_id: r for r in V.vector_links(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    X = np.array([r[1] for r in rows[:n]], dtype="float32").astype(float)
    X /= np.linalg.norm(X, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:n]])
    near = (X @ X.T >= 0.98) & (label[:, None] == label[None, :])
    np.fill_diagonal(near, False)
    want, have = near.sum(1), np.array([got[i].n_links for i in range(n)])
    assert (have <= want).all() and have.sum() >= 0.95 * want.sum()
    for i in range(n):
        assert got[i].component_id <= i and got[i].kept == (got[i].component_id == i)
        assert got[i].component_id == i or have[i]
    assert all(got[i].n_links == 0 and got[i].kept for i in range(n, n + 6)) and got[n + 10].kept
    assert V.vector_links(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vectors_of_every_length_link(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=4).tolist(), 0, "x") for i in range(40)]
    for length in (1, 3, 70, 300):
        vector = rng.normal(size=length)
        rows += [(len(rows) + k, (vector * scale).tolist(), 0, "x") for k, scale in enumerate((1, 2, 1e-30))]
    got = {r.vec_id: r for r in V.vector_links(spark.createDataFrame(rows, SCHEMA)).collect()}
    for first in range(40, len(rows), 3):
        assert [(got[first + k].n_links, got[first + k].component_id) for k in range(3)] == [(2, first)] * 3


def test_pairs_just_above_the_threshold_are_found(spark):
    """Random pairs at cosines from 0.98 to 0.985, the hardest to find."""
    rng = np.random.default_rng(5)
    rows = []
    for cosine in np.linspace(0.9801, 0.985, 1500):
        a, b = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        rows += [(len(rows), a.tolist(), 0, "x"), (len(rows) + 1, (cosine * a + np.sqrt(1 - cosine ** 2) * b).tolist(), 0, "x")]
    found = V.vector_links(spark.createDataFrame(rows, SCHEMA)).where("n_links = 1 and component_id = vec_id - 1").count()
    assert found >= 0.97 * 1500
