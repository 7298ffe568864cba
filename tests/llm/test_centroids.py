"""Centroid clusters against a plain search in whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from viewlytics.llm import centroids


def clusters_by_force(rows, k=16, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), np.array(r[1]).tobytes()))[:k]
    middle = [v for _, v in first]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(middle)) for _, v in kept]

    for _ in range(rounds):
        where = assign()
        for j in range(len(middle)):
            mine = [v for (_, v), (_, c) in zip(kept, where) if c == j]
            if mine:
                middle[j] = [sum(x) // len(mine) for x in zip(*mine)]
    where = assign()
    total = [sum(d for d, c in where if c == j) for j in range(len(middle))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    return sorted((i, c, d, total[c], sum(total), digest[c]) for (i, _), (d, c) in zip(kept, where))


@pytest.mark.parametrize("spread", [0.01, 0.3, 3000.0])
def test_clusters_equal_plain_search(spark, spread):
    rng = np.random.default_rng(6)
    rows = [(i, (rng.normal(size=64) * spread + i % 5).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(80)] + [(7, rows[7][1])]
    odd = [[], None, [0.5] * 63, [0.5] * 65, [0.5] * 63 + [None], [math.nan] + [0.5] * 63, [math.inf] * 64]
    docs = spark.createDataFrame([(i, v, -1) for i, v in rows + [(500 + i, v) for i, v in enumerate(odd)]],
                                 "vec_id long, embedding array<double>, cluster int")
    found = centroids.cluster_vectors(docs.repartition(5))
    assert sorted(map(tuple, found.collect())) == clusters_by_force(rows)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(1, [1.0] * 64), (2, [1e30] * 64)], schema)
    found = centroids.cluster_vectors(few).collect()
    assert [(r.vec_id, r.cluster, r.distance, r.inertia) for r in found] == [(1, 0, 0, 0)]
    assert centroids.cluster_vectors(few.limit(0)).count() == 0


def test_leaving_centroids_out_changes_nothing():
    rng = np.random.default_rng(1)
    matrix = centroids.transform_matrix(64)
    assert (matrix @ matrix.T == 64 * np.eye(64)).all()
    points, middle = rng.integers(-9, 9, (500, 64)), rng.integers(-9, 9, (16, 64))
    middle[9] = middle[2]
    best, distance = centroids.nearest(points @ matrix.T, middle @ matrix.T)
    plain = ((points[:, None] - middle) ** 2).sum(axis=2)
    assert (best == plain.argmin(axis=1)).all() and (distance == plain.min(axis=1)).all()
