"""Connected components against a union-find brute force."""

import random

from tablecheck.operators.graph import components, connected_components


def brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for e, a in edges:
        ra, rb = find(("e", e)), find(("a", a))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for e, _ in edges:
        groups.setdefault(find(("e", e)), set()).add(e)
    return {e: min(g) for g in groups.values() for e in g}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(i, f"A{i}") for i in range(60)]                     # isolated employees
    edges += [(i, f"C{i // 2}") for i in range(100, 140)]          # a long chain:
    edges += [(i, f"C{(i + 1) // 2}") for i in range(100, 140)]    # 100-101-...-139
    edges += [(rnd.randrange(200, 260), f"R{rnd.randrange(30)}") for _ in range(120)]
    edges += [(300, "HOT")] + [(i, "HOT") for i in range(301, 330)]  # one shared account
    df = spark.createDataFrame(edges, "empl_id bigint, iban string")
    got = {r.empl_id: r.cluster_id for r in
           connected_components(df, "empl_id", "iban").collect()}
    assert got == brute(edges)


def test_long_chain_in_random_order_settles(spark):
    ids = random.Random(5).sample(range(10_000), 500)
    edges = [(x, f"A{i}") for i, x in enumerate(ids)] + [(x, f"A{i + 1}") for i, x in enumerate(ids)]
    df = spark.createDataFrame(edges, "empl_id bigint, iban string")
    got = connected_components(df, "empl_id", "iban").collect()
    assert len(got) == 500 and {r.cluster_id for r in got} == {min(ids)}


def test_loops_and_repeated_edges(spark):
    df = spark.createDataFrame([(1, 1), (2, 3), (3, 2), (2, 3), (4, None)], "a int, b int")
    assert {tuple(r) for r in components(df, "a", "b").collect()} == {(1, 1), (2, 2), (3, 2)}
    assert components(df.where("false"), "a", "b").count() == 0
