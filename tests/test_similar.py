import random

from tablecheck.operators.similar import LONG, folded, similar_texts


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return row[-1]


def test_equals_comparing_all_pairs(spark):
    rnd = random.Random(1)
    texts = {"", "a", "ab", "bca", "été", "ete", "中文字", "中字"}
    for n in [*[5] * 4, 12, 30, LONG - 3, LONG - 2, LONG - 1, LONG, LONG, LONG + 1, LONG + 2, 300]:
        base = "".join(rnd.choice("abc é") for _ in range(n))
        texts.add(base)
        for _ in range(8):
            t = list(base)
            for _ in range(rnd.randrange(1, 4)):
                at = rnd.randrange(len(t))
                t[at:at + rnd.randrange(2)] = rnd.choice(["", "x", "b"])
            texts.add("".join(t))
    rows = spark.createDataFrame([(t,) for t in [*texts, *texts, None]], "t string")
    for edits in (1, 2):
        want = sorted((a, b, d) for a in texts for b in texts if a < b and (d := distance(a, b)) <= edits)
        assert sorted(map(tuple, similar_texts(rows, "t", edits).collect())) == want


def test_folding(spark):
    rows = spark.createDataFrame([(" ACME \t\n Ltd ",), ("acme ltd",)], "t string")
    assert {r[0] for r in rows.select(folded(rows.t)).collect()} == {"acme ltd"}
