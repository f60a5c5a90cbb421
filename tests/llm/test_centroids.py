from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from kiln.llm import centroids

COLUMNS = "vec_id long, embedding array<double>"


def slow_clusters(rows, k, rounds, size):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(usable, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:k]]

    def assign():
        return [min((sum((x - y)**2 for x, y in zip(v, c)), n) for n, c in enumerate(centres)) for _, v in usable]

    for _ in range(rounds):
        groups = {}
        for (_, v), (_, n) in zip(usable, assign()):
            groups.setdefault(n, []).append(v)
        for n, members in groups.items():
            centres[n] = [sum(column) // len(members) for column in zip(*members)]
    found = assign()
    inertia = {n: sum(d for d, m in found if m == n) for _, n in found}
    return sorted((i, n, d, inertia[n], sum(inertia.values()), hashlib.sha256(",".join(map(str, centres[n])).encode()).hexdigest())
                  for (i, _), (d, n) in zip(usable, found))


def _rows(size, scale=1.0):
    rng = np.random.default_rng(8)
    spots = rng.normal(size=(7, size)) * scale
    rows = [(i, (spots[i % 7] + 0.2 * scale * rng.normal(size=size)).tolist()) for i in range(300)]
    return rows + [(i, spots[0].tolist()) for i in range(300, 360)]  # equal vectors


@pytest.mark.parametrize("scale", [1.0, 20_000.0])
def test_equals_comparing_all_centroids(spark, scale):
    rows = _rows(16, scale) + [(400, None), (401, [1.0] * 15), (402, [None] + [0.0] * 15), (403, [math.nan] * 16),
                               (404, [-math.inf] + [0.0] * 15), (405, []), (None, [0.5] * 16)]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], COLUMNS + ", cluster int, coefficients int")
    got = centroids.cluster_vectors(table.repartition(5), k=12, rounds=5, size=16).collect()
    assert sorted(map(tuple, got)) == slow_clusters(rows, 12, 5, 16)


def test_few_and_equal_vectors(spark):
    """More centroids than different vectors: equal ones leave the later centroids empty."""
    rows = [(i, [0.25 * (i % 2)] * 8) for i in range(6)]
    got = centroids.cluster_vectors(spark.createDataFrame(rows, COLUMNS), k=10, rounds=2, size=8).collect()
    assert sorted(map(tuple, got)) == slow_clusters(rows, 10, 2, 8)


def test_components_too_large_for_a_distance(spark):
    table = spark.createDataFrame([(1, [1e300] * 8), (2, [524288.0] * 8), (3, [524287.5] * 8), (4, [-524287.5] * 8)], COLUMNS)
    got = centroids.cluster_vectors(table, k=1, rounds=0, size=8).collect()
    assert sorted((r.vec_id, r.distance) for r in got) in ([(3, 0), (4, 8 * (2 * 134217600)**2)], [(3, 8 * (2 * 134217600)**2), (4, 0)])


def test_empty_table(spark):
    got = centroids.cluster_vectors(spark.createDataFrame([], COLUMNS))
    assert got.collect() == [] and got.columns[-1] == "centroid_sha256"
