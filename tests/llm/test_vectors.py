"""Vector search and near-duplicate vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from feedload.llm import nearest, vector_groups

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    rng = np.random.default_rng(4)
    base = rng.normal(size=(500, 24))
    close = base[:60].repeat(8, 0) + rng.normal(size=(480, 24)) * 0.08
    dense = base[0] + rng.normal(size=(200, 24)) * 0.05
    all_ = np.concatenate([base, close, dense, base[:20]])
    rows = [(i, v.tolist(), i % 2 if i < 980 else 1, "x") for i, v in enumerate(all_)]
    odd = [None, [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [], [1e-300] * 24, [1.0] * 24, [1.0, 2.0]]
    return rows + [(2000 + i, v, 1, None) for i, v in enumerate(odd)] + [(3000, base[0].tolist(), None, None)]


def usable(v) -> bool:
    return bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)


def cosine(a, b) -> float:
    a, b = np.array(a) / max(map(abs, a)), np.array(b) / max(map(abs, b))
    return float(a @ b / np.sqrt((a @ a) * (b @ b)))


def test_groups_equal_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_groups, "SHARD_ROWS", 300)
    monkeypatch.setattr(vector_groups, "FIRST_BEAM", 16)
    found = {r.vec_id: r for r in vector_groups.near_duplicate_vectors(spark.createDataFrame(vectors, SCHEMA)).collect()}
    assert len(found) == len(vectors)
    good = [(i, v, label) for i, v, label, _ in vectors if usable(v) and label is not None]
    links = {i: {j for j, w, m in good if i != j and label == m and len(v) == len(w) and cosine(v, w) >= 0.98} for i, v, label in good}
    group = {i: i for i, *_ in vectors}
    while (closer := {i: min([group[i], *(group[j] for j in links.get(i, ()))]) for i in group}) != group:
        group = closer
    total = sum(map(len, links.values()))
    assert total > 10_000 and sum(r.n_links for r in found.values()) >= 0.99 * total
    assert all(r.n_links <= len(links.get(i, ())) for i, r in found.items())
    assert np.mean([found[i].component_id == g for i, g in group.items()]) > 0.99
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_few_links_in_a_large_shard_are_all_found():
    """A search that loses links at its first width, where hardly any vector has one."""
    rng = np.random.default_rng(5)
    units = rng.normal(size=(1200, 24))
    units[600:610] = units[:10] + rng.normal(size=(10, 24)) * 0.01
    units /= np.linalg.norm(units, axis=1)[:, None]

    class Forgetful:
        def __init__(self):
            self.units = units

        def search(self, queries, width):
            near = queries @ units.T
            if width == vector_groups.FIRST_BEAM:
                near[:, 600:603] = -1
            ids = np.argsort(-near, axis=1)[:, :width]
            return ids, np.take_along_axis(near, ids, 1)

    every = np.arange(len(units))
    for own, asked in ((every, units), (np.full(700, -1), rng.permutation(units)[:700])):
        near = asked @ units.T >= 0.98
        near[own >= 0, own[own >= 0]] = False
        found = [(a, b) for some, rows in vector_groups._links(Forgetful(), asked, own, 0.98) for a, b in zip(some, rows)]
        assert len(found) == len(set(found)) and set(found) == set(zip(*np.nonzero(near)))


def test_nearest_against_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_ROWS", 50)
    df = spark.createDataFrame(vectors, SCHEMA)
    found: dict[int, list] = {}
    for r in nearest.nearest(df, df.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    good = {i: v for i, v, *_ in vectors if usable(v)}
    hits = []
    for i, v in good.items():
        if i % 10 == 0:
            best = sorted(((-cosine(v, w), j) for j, w in good.items() if j != i and len(w) == len(v)))[:5]
            assert [r[0] for r in found[i]] == list(range(1, len(best) + 1))
            assert all(abs(s - cosine(v, good[j])) < 1e-12 for _, j, s in found[i])
            hits += [j in {r[1] for r in found[i]} for _, j in best]
    assert np.mean(hits) >= 0.9


def test_recall_on_vectors_without_near_neighbours(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = {r.vec_id: r.embedding for r in df.collect() if usable(r.embedding)}
    ids, units = np.array(list(rows)), np.array(list(rows.values()), float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    for cell_rows in (20_000, 15):  # one rotation, and two
        found = {(r.query_id, r.vec_id) for r in nearest.nearest(df, df.where("vec_id % 20 = 0"), cell_rows=cell_rows).collect()}
        best = [(q, i) for q, u in zip(ids, units) if q % 20 == 0 for i in ids[np.argsort(-(units @ u))[:6]] if i != q]
        assert np.mean([pair in found for pair in best]) >= 0.9


def test_few_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 0, None), (2, [1.0, 1.0], 0, None), (3, [-1.0, 0.0], 0, None)], SCHEMA)
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest.nearest(df, df.where("vec_id = 1")).orderBy("rank").collect()] == [(1, 1, 2), (1, 2, 3)]
    assert nearest.nearest(df.limit(0), df.limit(0)).collect() == []
    assert vector_groups.near_duplicate_vectors(df.limit(0)).collect() == []
