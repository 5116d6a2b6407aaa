import random

import pyarrow as pa
import pytest

from tablecheck.llm import near_duplicates as nd


def jaccard(a, b):
    a, b = ({tuple(t.split()[i:i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in (a, b))
    return len(a & b) / len(a | b)


def edited(rnd, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rnd.randrange(len(words))] = f"new{rnd.random()}"
    return " ".join(words)


def corpus(rnd):
    """Groups of near copies around 25 originals, exact copies and odd rows."""
    rows, truth = [], {}
    for g in range(25):
        base = " ".join(f"w{rnd.randrange(3000)}" for _ in range(rnd.choice([60, 200, 500])))
        for k in range(rnd.choice([1, 1, 2, 5, 30])):
            i = len(rows) + 100
            rows.append((i, edited(rnd, base, len(base.split()) // 70 if k % 3 else 0)))
            truth[i] = g
    return rows, truth


def test_groups_of_copies(spark):
    rnd = random.Random(1)
    rows, truth = corpus(rnd)
    odd = [(1, None), (2, ""), (3, "two words"), (4, "two words"), (5, "words two"), (None, rows[0][1])]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.class_id for r in nd.group_near_duplicates(docs).collect()}
    assert len(got) == len(rows) + len(odd)
    first = {}
    for i, g in truth.items():
        first.setdefault(g, i)
    want = {i: first[g] if g else None for i, g in truth.items()}
    assert {i: got[i] for i in truth} == want
    assert (got[1], got[2], got[3], got[4], got[5], got[None]) == (1, 2, 3, 3, 5, None)


def test_no_link_is_lost_in_a_chain(spark):
    rnd = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(12):  # each differs from the one before in a few words, the ends in most
        rows.append((i, " ".join(words)))
        for k in range(4):
            words[(i * 4 + k) * 8 % 400] = f"x{rnd.random()}"
    sims = [jaccard(a[1], b[1]) for a, b in zip(rows, rows[1:])]
    assert min(sims) > 0.85 and jaccard(rows[0][1], rows[-1][1]) < 0.6
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.class_id for r in nd.group_near_duplicates(docs).collect()} == {0}


def test_a_phrase_repeated_many_times_does_not_link_different_texts(spark):
    rnd = random.Random(4)
    rows = [(i, " ".join(f"w{rnd.randrange(10**6)}" for _ in range(60)) + " all rights" * 300) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in nd.group_near_duplicates(docs).collect()} == {(i, i) for i in range(20)}


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"a{i}" for i in range(50))
    rows = [(3, text, "x"), (2, text, "y"), (2, text, "y"), (4, None, "z"), (4, None, "z"), (2, "other text", "q")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, content string")
    got = sorted(map(tuple, nd.drop_near_duplicates(docs).collect()), key=str)
    assert got == sorted([rows[1], rows[3], rows[4], rows[5]], key=str)
    assert nd.drop_near_duplicates(docs.where("false")).count() == 0


def test_samples_agree_as_often_as_texts_are_similar():
    rnd = random.Random(3)
    base = " ".join(f"w{i}" for i in range(3000))
    other = edited(rnd, base, 130)
    banding = nd.Banding(1, 400)
    found = nd.shingles_of(pa.array([base, other]), 5)
    levels = nd.weight_levels(found, nd.np.ones(nd.COUNTERS))
    keys = nd.Sampler(banding).bands(found, levels)
    assert (keys[0] == keys[1]).mean() == pytest.approx(jaccard(base, other), abs=0.08)


def test_groups_of_one_large_band_equal_all_pairs(spark, monkeypatch):
    """Documents near the limit of similarity, so that most links are found only in full."""
    monkeypatch.setattr(nd, "BLOCK", 20)
    monkeypatch.setattr(nd, "STREAM", 60)
    monkeypatch.setattr(nd, "ROUNDS", 1)
    rng = nd.np.random.default_rng(5)
    bases = [rng.integers(0, 2**40, 100, dtype=nd.np.uint64) << nd.np.uint64(8) for _ in range(3)]
    described = {}
    for i in range(240):
        kept = bases[i % 3][rng.random(100) < rng.choice([0.8, 0.9])]
        own = rng.integers(0, 2**40, 4, dtype=nd.np.uint64) << nd.np.uint64(8)
        described[i] = nd.np.sort(nd.np.concatenate([kept, own]) | rng.integers(0, 2, dtype=nd.np.uint64)).tobytes()
    group = {i: i for i in described}
    for i in described:
        for j in range(i):
            if nd.similarity(described[i], described[j]) >= 0.8 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    members = spark.createDataFrame([(k, i) for i in described for k in (1, 2)], "key long, content long")
    rows = spark.createDataFrame([(i, bytearray(d)) for i, d in described.items()], "content long, shingles binary")
    found = {r.node: r.component for r in nd._groups(members, rows, 0.8).collect()}
    assert {i: found.get(i, i) for i in described} == group
    assert len(set(group.values())) > 3
