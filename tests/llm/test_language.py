import random

import numpy as np
from pyspark.sql import functions as F

from tablecheck.llm import language
from tablecheck.llm.tasks import text_bytes

SYLLABLES = {"aa": "the ing tion er and", "bb": "ung ich der ß ein", "cc": "eau é que le ment"}


def made_up_text(rnd, lang, words):
    return " ".join("".join(rnd.choices(SYLLABLES[lang].split(), k=rnd.randrange(1, 4)))
                    for _ in range(words))


def test_held_out_accuracy_and_odd_rows(spark):
    rnd = random.Random(4)
    rows = [(i, made_up_text(rnd, lang := rnd.choice(list(SYLLABLES)), rnd.choice([3, 40, 400])),
             lang if i % 7 else None, lang) for i in range(600)]
    rows += [(1000, None, "aa", "und"), (1001, "", "bb", "und"), (1002, "12 34 !?", "cc", "und"),
             (None, rows[0][1], None, rows[0][3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = language.identify_language(docs, F.col("doc_id") % 3 == 0, per_language=60)
    assert got.columns == ["doc_id", "held_out", "lang_pred", "score"]
    found = {r.doc_id: r for r in got.collect()}
    assert len(found) == len(rows)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (1000, 1001, 1002))
    test = [r for r in rows[:600] if found[r[0]].held_out]
    assert np.mean([found[r[0]].lang_pred == r[3] for r in test]) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert language.identify_language(docs, F.lit(False)).first().lang_pred == "und"
    assert language.identify_language(docs.where("false"), F.lit(False)).count() == 0


def test_windows_hold_every_byte():
    texts = ["", "é" * 200, "x", "y" * language.WINDOW]
    windows, counts = language.cut_windows(*text_bytes(language.pa.array(texts)))
    assert counts.tolist() == [0, 4, 1, 1]
    assert windows[:4].tobytes().rstrip(b"\0").decode() == texts[1]


def test_sample_holds_the_smallest_hashes_of_each_language(spark):
    langs = ["aa"] * 3000 + ["bb"] * 30 + [None] * 50
    docs = spark.createDataFrame([(i, f"text {i}", lang) for i, lang in enumerate(langs)],
                                 "doc_id long, text string, lang string")
    picked = docs.where("lang is not null").select("lang", "text", F.xxhash64("doc_id", "text").alias("h")).collect()
    expected = {lang: {r.text for r in sorted((r for r in picked if r.lang == lang), key=lambda r: r.h)[:40]}
                for lang in ("aa", "bb")}
    got = language.sample_labelled(docs, 40).collect()
    assert len(got) == 70
    assert {lang: {r.text for r in got if r.lang == lang} for lang in expected} == expected


def test_predictions_equal_a_plain_network(spark):
    """The batched network against loops over every window, filter and place."""
    rnd = random.Random(8)
    texts = [made_up_text(rnd, lang, n) for lang in SYLLABLES for n in (5, 60, 90)]
    net = language.train(texts, [lang for lang in SYLLABLES for _ in range(3)], epochs=2)

    def plain(text):
        data, rows = text.encode(), []
        for at in range(0, len(data), language.WINDOW):
            window = data[at:at + language.WINDOW].ljust(language.WINDOW, b"\0")
            hidden = [max(0.0, max(sum(float(t[k, window[i + k], f]) for k in range(len(t)))
                                   for i in range(len(window) - len(t) + 1)))
                      for t in net.tables for f in range(language.FILTERS)]
            z = np.exp(np.array(hidden) @ net.dense + net.bias)
            rows.append(z / z.sum())
        return np.mean(rows, axis=0)

    batch = language.pa.RecordBatch.from_pydict({"text": texts})
    got = next(language._predict(net)(iter([batch]))).to_pydict()
    for text, lang, score in zip(texts, got["lang_pred"], got["score"]):
        expected = plain(text)
        assert lang == net.languages[int(expected.argmax())]
        assert abs(score - expected.max()) < 1e-4
