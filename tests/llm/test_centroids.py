"""K-means with skipped distances must equal comparing every vector with every centroid."""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest

from pulseframe.llm import centroids


def brute_force(rows, k=8, rounds=10, width=64):
    """The same clustering, plainly: rows are (vec_id, embedding)."""
    kept = [(i, [int(np.floor(1024 * float(x))) for x in e]) for i, e in rows
            if e is not None and len(e) == width and all(x is not None and np.isfinite(x) for x in e)]
    kept.sort(key=lambda r: (sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in kept[:k]]
    x = np.array([v for _, v in kept], np.int64)

    def assign():
        distances = ((x[:, None] - np.array(centres)[None]) ** 2).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(rounds):
        number, _ = assign()
        centres = [[int(s) // int((number == c).sum()) for s in x[number == c].sum(axis=0)]
                   if (number == c).any() else old for c, old in enumerate(centres)]
    number, distance = assign()
    return sorted((i, int(n), int(d), int(distance[number == n].sum()), int(distance.sum()),
                   sha256(",".join(map(str, centres[n])).encode()).hexdigest())
                  for (i, _), n, d in zip(kept, number, distance, strict=True))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_all_embeddings_equal_brute_force(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = pd.read_parquet(f"{folder}/embeddings.parquet")
    found = sorted(map(tuple, centroids.embedding_clusters(spark, folder).collect()))
    assert found == brute_force(zip(rows["vec_id"], rows["embedding"], strict=True))


def test_odd_vectors(spark):
    """Ties, repeated rows, wrong widths, nulls and values that are not finite."""
    rows = [(1, [0.0, 0.0]), (1, [0.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0]), (4, [1.0]), (5, None), (6, [None, 1.0]),
            (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (9, [-0.0001, 5.5]), (10, [])]
    table = spark.createDataFrame([(i, e, 9) for i, e in rows], "vec_id bigint, embedding array<float>, cluster int")
    vectors = centroids.whole_vectors(table, width=2)
    assert sorted(r.vec_id for r in vectors.collect()) == [1, 1, 2, 3, 9]
    for k in (2, 8):
        found = sorted(map(tuple, centroids.cluster(vectors, k=k).collect()))
        assert found == brute_force(rows, k=k, width=2)
    assert centroids.cluster(vectors.limit(0)).count() == 0


def test_bounds_never_exceed_distances():
    draw = np.random.default_rng(5)
    x, centres = draw.integers(-900, 900, (500, 16)), draw.integers(-900, 900, (6, 16))
    x[:3] = centres[:3]
    known = centroids.Centroids(centres, centres[:4])
    reach = np.stack([centroids.squared(x, p) for p in known.pivots], axis=1) ** 0.5
    true = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (known.bounds(reach) <= true).all()
    assert known.bounds(reach).max() > 0
