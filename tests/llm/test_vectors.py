from __future__ import annotations

import math

import numpy as np
import pytest

from loglens.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def brute_force(found: dict[int, np.ndarray], cosine: float) -> dict[int, tuple[int, int]]:
    ids = sorted(found)
    v = np.array([found[i] for i in ids], np.float32).astype(float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    near = v @ v.T >= cosine
    np.fill_diagonal(near, False)
    root = np.arange(len(ids))
    while True:
        new = np.minimum(root, np.where(near, root[None, :], len(ids)).min(1))
        if (new == root).all():
            return {i: (int(n), ids[r]) for i, n, r in zip(ids, near.sum(1), root)}
        root = new


def groups(seed: int, sizes: list[int], width: int = 32, noise: float = 0.045) -> np.ndarray:
    """Groups of near copies of made-up directions, the rest on their own."""
    rng = np.random.default_rng(seed)
    return np.concatenate([rng.normal(size=width) / 5.6 + rng.normal(size=(n, width)) * noise for n in sizes])


@pytest.mark.parametrize(
    ("sizes", "cluster_rows", "cell_centres"),
    [([1] * 900 + [2] * 60 + [15] * 8, 800, 64), ([1] * 900 + [2] * 60 + [15] * 8, 400, 2), ([1] * 500 + [400, 120, 30], 600, 64), ([1] * 2000 + [100, 40, 30], 600, 8), ([1] * 3, 5000, 64)],
)
def test_finds_what_brute_force_finds(spark, monkeypatch, sizes, cluster_rows, cell_centres):
    """With small clusters and cells, so that most links are looked for in one of several."""
    monkeypatch.setattr(vectors, "CLUSTER_ROWS", cluster_rows)
    monkeypatch.setattr(vectors, "CELL_CENTRES", cell_centres)
    monkeypatch.setattr(vectors, "PART_ROWS", cluster_rows)
    made = groups(len(sizes), sizes)
    order = np.random.default_rng(1).permutation(len(made))
    rows = {int(i): v for i, v in zip(order, made)}
    rows |= {len(made) + i: rows[i] * 1.0 for i in range(3)}  # exact copies
    df = spark.createDataFrame([(i, v.tolist(), 0, "x") for i, v in rows.items()], SCHEMA).repartition(3)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicates(df).collect()}
    want = brute_force(rows, 0.9)
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)  # no link below the cosine
    assert sum(n for n, _ in got.values()) >= 0.98 * sum(n for n, _ in want.values())
    assert np.mean([got[i][1] == want[i][1] for i in want]) > 0.98


def test_odd_vectors(spark):
    bad = [None, [], [0.0, 0.0], [None, 1.0], [math.nan, 1.0], [math.inf, 1.0]]
    good = [[1.0, 0.0], [2.0, 0.0], [1.0, 0.0], [3.0], [0.0, 1.0]]
    df = spark.createDataFrame([(i, v, None, "x") for i, v in enumerate(bad + good)] + [(None, [0.0, 5.0], 1, "x"), (6, [1.0, 0.0], 1, "x")], SCHEMA)
    got = sorted((tuple(r) for r in vectors.near_duplicates(df).collect()), key=str)
    assert got == sorted([(i, 0, i) for i in range(6)] + [(i, 4, 6) for i in (6, 6, 7, 8, 9)] + [(10, 1, 10), (None, 1, 10)], key=str)
    assert vectors.near_duplicates(df.limit(0)).collect() == []
    assert len(vectors.near_duplicates(df.where("vec_id < 6")).collect()) == 6
