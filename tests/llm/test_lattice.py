"""Lattice hashing against all pairs."""

import numpy as np
import pytest

from packlens.llm import lattice


@pytest.mark.parametrize("tile", [512, 16])
def test_links_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(lattice, "TILE", tile)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 64))
    x = np.concatenate([base[rng.integers(0, 8, 200)] + 0.15 * rng.normal(size=(200, 64)), base, base[:5], 3 * base[:5]])
    label = rng.integers(0, 2, len(x)).tolist()
    rows = [(i, v.tolist(), g, 1) for i, (v, g) in enumerate(zip(x, label))]
    n = len(rows)
    rows += [(n, None, 0, 1), (n + 1, [0.0] * 64, 0, 1), (n + 2, [float("nan")] * 64, 0, 1), (n + 3, x[0].tolist(), None, 1), (n + 4, [None] * 64, 1, 1), (n + 5, [1.0, 2.0], 1, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n_links int")
    got = {r.vec_id: r for r in lattice.near_vectors(df.union(df.limit(3))).collect()}
    assert len(got) == len(rows)
    u = x / np.linalg.norm(x, axis=1)[:, None]
    link = (u @ u.T >= 0.93) & (np.array(label)[:, None] == np.array(label)) & ~np.eye(n, dtype=bool)
    found, all_ = sum(got[i].n_links for i in range(n)), int(link.sum())
    assert all_ > 1000 and 0.98 * all_ <= found <= all_ and all(got[i].n_links <= link[i].sum() for i in range(n))
    low = np.arange(n)
    for _ in range(n):
        low = np.minimum(low, np.where(link, low, n).min(axis=1))
    assert [got[i].component_id for i in range(n)] == low.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(n, len(rows)))


def test_vectors_of_different_lengths_share_no_cell():
    rng = np.random.default_rng(4)
    keys = []
    for size in (8, 64):
        x = rng.normal(size=(3000, size))
        keys.append(set(lattice.cells(x / np.linalg.norm(x, axis=1)[:, None], np.zeros(3000, dtype=np.int64)).ravel().tolist()))
    assert not keys[0] & keys[1]


def test_odd_lengths_take_no_links_from_others(spark):
    rng = np.random.default_rng(5)
    x = np.repeat(rng.normal(size=(300, 64)), 2, axis=0)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(1000 + i, v.tolist(), 0) for i, v in enumerate(rng.normal(size=(3000, 8)))]
    got = lattice.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).where("vec_id < 1000").collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(i, 1, i - i % 2) for i in range(600)]


def test_many_equal_vectors_and_no_rows(spark):
    rng = np.random.default_rng(6)
    a, b = rng.normal(size=(2, 64))
    rows = [(i, (a if i % 3 else a + 0.05 * b).tolist(), 4) for i in range(3000)] + [(5000, b.tolist(), 4), (5001, a.tolist(), 5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {(r.vec_id >= 5000, r.n_links, r.component_id, r.kept) for r in lattice.near_vectors(df).collect()}
    assert got == {(False, 2999, 0, True), (False, 2999, 0, False), (True, 0, 5000, True), (True, 0, 5001, True)}
    assert lattice.near_vectors(df.limit(0)).collect() == []
