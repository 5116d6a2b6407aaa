import hashlib
import random
import re

import pytest

from tablecheck.llm.repeated_passages import remove_repeated_passages, strip_repeated_passages


def brute_force(rows, length):
    """Every window of every text, in id order, against all seen before."""
    docs = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in docs:
        for s in range(len(w) - length + 1):
            key, at = tuple(w[s:s + length]), (-2**63 if i is None else i, s)
            first[key] = min(first.get(key, at), at)
    out = []
    for i, w in docs:
        me, gone = -2**63 if i is None else i, set()
        for s in range(len(w) - length + 1):
            f = first[tuple(w[s:s + length])]
            if f[0] < me or f[0] == me and f[1] < s:
                gone.update(range(s, s + length))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("length", [2, 5, 8, 20])
def test_equals_brute_force(spark, length):
    rnd = random.Random(length)
    shared = [" ".join(rnd.choices("abcdef", k=3 * length)) for _ in range(3)]
    rows = []
    for i in range(60):
        parts = [" ".join(rnd.choices(["é", "b", "cc", "dd\t", "e\n"], k=rnd.randrange(40)))
                 for _ in range(3)]
        text = " ".join([parts[0], *(rnd.choice(shared)[rnd.randrange(9):] for _ in range(i % 3)),
                         parts[1], parts[2]])
        rows.append((rnd.randrange(-50, 10**12), text))
    rows += [(1, None), (2, ""), (3, " \n\t"), (None, rows[3][1]), (5, "x " * 5000),
             (6, rows[0][1]), (6, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = remove_repeated_passages(docs, length, digest=True).collect()
    assert sorted([tuple(r) for r in got], key=str) == brute_force(rows, length)


def test_text_form_empty_table_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "a b c d", 9, "p"), (2, "x a b c d y", 8, "q")],
                                 "doc_id long, text string, n_words int, kept string")
    got = remove_repeated_passages(docs, 4).collect()
    assert sorted(map(tuple, got)) == [(1, 4, 0, None), (2, 6, 4, "x y")]
    assert remove_repeated_passages(docs.where("false"), 4).count() == 0
    with pytest.raises(ValueError, match="lacks"):
        remove_repeated_passages(docs.drop("text"))


def test_stripped_texts_keep_rows_and_columns(spark):
    rows = [("p", 1, "a b  c d", 9), ("q", 2, "x a b c d y", None), ("r", 3, None, 7), ("s", 4, "a b c d", 7)]
    docs = spark.createDataFrame(rows, "id string, doc_id long, text string, kept int")
    got = strip_repeated_passages(docs, 4)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [rows[0], ("q", 2, "x y", None), rows[2], ("s", 4, "", 7)]
