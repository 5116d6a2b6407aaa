import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from tablecheck.llm import importance as im

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
    return [" ".join(words[i:i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, longest, least_words, seed="2024", buckets=im.BUCKETS):
    """The draw, computed document by document with zlib's CRC."""
    found = [Counter(zlib.crc32(f) % buckets for f in features(t, longest)) for _, t in docs]
    s, t = sum(found, Counter()), sum((Counter(zlib.crc32(f) % buckets for f in features(x, longest)) for x in target), Counter())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in s}
    rows = []
    for (i, text), f in zip(docs, found):
        weight = sum(gain[b] * n for b, n in f.items()) // f.total() if f else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, f.total(), weight, score, None, len(features(text, 1))])
    fit = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(fit[:len(fit) * percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=str)


def text(rnd, n):
    return "".join(rnd.choice(["the", "Of", "x1", "straße", "naïve", "ДА", "中文", "k" * 90]) + rnd.choice([" ", ", ", "\n", "--"])
                   for _ in range(n))


@pytest.mark.parametrize("longest", [1, 3])
def test_crcs_of_word_runs_come_from_two_running_ones(longest):
    rnd = random.Random(longest)
    texts = ["", "a", "b", " c ", "...", *(text(rnd, n) for n in (1, 5, 300, 2000)), "end"]
    crcs, of, words = im.features_of(pa.array(texts), longest)
    assert sorted(zip(of.tolist(), crcs.tolist())) == sorted((i, zlib.crc32(f)) for i, t in enumerate(texts) for f in features(t, longest))
    assert words.tolist() == [len(features(t, 1)) for t in texts]


@pytest.mark.parametrize("longest,percent", [(1, 10), (2, 37)])
def test_draw_equals_one_by_one(spark, longest, percent):
    rnd = random.Random(percent)
    docs = [(i, text(rnd, rnd.choice([3, 19, 20, 40]))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, "?!"), (None, text(rnd, 30)), (5, docs[5][1]), (5, docs[5][1]), (403, text(rnd, 9000))]
    target = [text(rnd, 50).replace("the", "naïve") for _ in range(5)] + [None]
    df = spark.createDataFrame([(*d, 1, "b") for d in docs], "doc_id long, text string, weight int, bucket string").repartition(7)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = im.importance_scores(df, goal, percent, longest)
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, target, percent, longest, 20)


def test_drawn_rows_keep_their_columns_and_empty_tables_work(spark):
    docs = spark.createDataFrame([(i, f"word{i % 7} " * 25, i) for i in range(100)], "doc_id int, text string, rank int")
    goal = spark.createDataFrame([("word3 word3",)], "text string")
    got = im.resample(docs, goal, 20)
    assert got.columns == docs.columns and got.count() == 20
    assert im.importance_scores(docs.where("false"), goal).count() == 0
    assert im.importance_scores(docs, goal.where("false")).where("rank is not null").count() == 10
