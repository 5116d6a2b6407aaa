import math

import numpy as np
import pytest

from tablecheck.llm.neighbours import VantageTree, nearest_neighbours


def brute_force(rows, queries, k):
    usable = lambda v: v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    rows = {i: v for i, v in rows if usable(v)}
    out = []
    for q, v in queries:
        if usable(v):
            near = sorted((math.dist(v, w), i) for i, w in rows.items() if i != q and len(v) == len(w))
            out += [(q, r, i, pytest.approx(d, abs=1e-12)) for r, (d, i) in enumerate(near[:k], 1)]
    return sorted(out, key=lambda r: r[:2])


def test_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1500, 6)) + 4 * rng.integers(0, 5, (1500, 1)))]
    rows += [(2000 + i, rows[0][1]) for i in range(900)]  # many copies of one vector: ties
    rows += [(3000, None), (3100, [0.0] * 6), (3200, [1.0, None]), (3300, [math.nan] * 6), (3400, [math.inf] * 6),
             (3500, [1.0, 2.0]), (3600, [1.0, 3.0]), (3700, [5.0]), (3800, [])]
    df = spark.createDataFrame([(*r, 0.5) for r in rows], "vec_id long, embedding array<double>, score double").repartition(5)
    queries = [r for r in rows if r[0] % 100 == 0]
    got = nearest_neighbours(df.union(df.limit(50)), df.where("vec_id % 100 = 0"), shard_rows=300)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, queries, 10)


def test_empty_tables(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "vec_id long, embedding array<float>")
    none = df.where("false")
    assert nearest_neighbours(df, none).count() == nearest_neighbours(none, df).count() == 0
    assert [tuple(r) for r in nearest_neighbours(df, df.where("vec_id = 1")).collect()] == [(1, 1, 2, 1.0)]


def test_a_higher_factor_skips_more_but_finds_most():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(20_000, 4))
    tree, ids = VantageTree(np.arange(20_000), vectors), np.arange(0, 20_000, 100)
    exact, relaxed = (set(zip(*tree.search(ids, vectors[ids], 10, f)[:2])) for f in (1.0, 2.0))
    assert 0.9 <= len(exact & relaxed) / len(exact) < 1
