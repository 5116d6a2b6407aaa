import hashlib
import math

import numpy as np
import pytest

from tablecheck.llm import clusters


def plain_kmeans(rows, k, rounds, size, scale, seed="3"):
    """Every vector against every centroid in every round, in Python integers."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:k]]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for last in [False] * rounds + [True]:
        found = [min((away(v, c), j) for j, c in enumerate(centroids)) for _, v in kept]
        if last:
            return sorted((str(i), j, d) for (i, _), (d, j) in zip(kept, found)), centroids
        for j in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, found) if c == j]
            if own:
                centroids[j] = [sum(x) // len(own) for x in zip(*own)]


@pytest.mark.parametrize("k,rounds", [(5, 7), (1, 2), (3, 0), (30, 18)])
def test_equals_plain_kmeans(spark, k, rounds):
    rng = np.random.default_rng(k)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 3)) + 3 * rng.integers(0, 3, (400, 1)))]
    rows += [(500 + i, rows[0][1]) for i in range(150)] + [(7, rows[7][1]), (None, [0.5, 0.5, 0.5])]
    rows += [(900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 2.0]), (904, [math.nan] * 3), (905, [math.inf] * 3), (906, [0.0] * 3)]
    df = spark.createDataFrame([(*r, 9) for r in rows], "vec_id long, embedding array<double>, cluster int").repartition(4)
    found, centroids = clusters.cluster_vectors(df, k, rounds, size=3)
    want, middle = plain_kmeans(rows, k, rounds, 3, 1024)
    assert centroids.tolist() == middle
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in found.collect()) == want


def test_fewer_vectors_than_centroids_and_none(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, [-2.0])], "vec_id int, embedding array<float>")
    found, centroids = clusters.cluster_vectors(df, size=1)
    assert len(centroids) == 2 and {r.distance for r in found.collect()} == {0}
    found, centroids = clusters.cluster_vectors(df.where("false"), size=1)
    assert found.count() == len(centroids) == 0


def test_bounds_save_most_comparisons():
    rng = np.random.default_rng(3)
    vectors = (1000 * (rng.normal(size=(3000, 8)) + 6 * rng.integers(0, 4, (3000, 1)))).astype(np.int64)
    history, compared = vectors[None, :4], []
    state = np.zeros(3000, np.int32), np.zeros(3000), np.zeros(3000), np.full(3000, -1, np.int32)
    for _ in range(12):
        compared.append(clusters.assign(vectors, history, *state))
        latest = [vectors[state[0] == j].mean(0) if (state[0] == j).any() else history[-1][j] for j in range(4)]
        history = np.concatenate([history, np.array(latest).astype(np.int64)[None]])
    assert compared[0] == 3000 and sum(compared[-4:]) < 3000
