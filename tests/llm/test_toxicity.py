import random

from pyspark.sql import functions as F

from tablecheck.llm import toxicity as tx

# All texts and terms here are made up for the tests.
TERMS = {"gloober": 0.95, "zubnaftik": 0.95, "krel*": 0.9}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        new = [i]
        for j, d in enumerate(b, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return row[-1]


def test_automaton_equals_brute_force():
    rnd, matcher = random.Random(2), tx.Matcher(TERMS)
    for _ in range(3000):
        word = list(rnd.choice(["gloober", "zubnaftik", "kreling", "table"]))
        for _ in range(rnd.randrange(3)):
            at = rnd.randrange(len(word) + 1)
            word[at:at + rnd.randrange(2)] = rnd.choice(["", "x", "o"])
        word = "".join(word)
        near = any(distance(t, word) == 1 for t in ("gloober", "zubnaftik"))
        exact = max(TERMS.get(word, 0), 0.9 if word.startswith("krel") else 0)
        assert matcher(word) == (exact or 0.95 * tx.MISSPELLED * near), word


def test_misspelled_beginnings_equal_brute_force():
    terms = {"krelmon*": 0.9, "gloober": 0.95, "blorf*": 0.8}
    rnd, matcher = random.Random(3), tx.Matcher(terms, frozenset({"krelmix"}), {"krelmon*": 0.9})
    assert matcher("krelmix") == 0
    for _ in range(3000):
        word = list(rnd.choice(["krelmonabe", "krelmon", "blorfing", "gloober", "table"]))
        for _ in range(rnd.randrange(3)):
            at = rnd.randrange(len(word) + 1)
            word[at:at + rnd.randrange(2)] = rnd.choice(["", "x", "o"])
        word = "".join(word)
        starts = [word[:n] for n in range(len(word) + 1)]
        near = [0.9 * 0.9 * any(distance("krelmon", x) == 1 for x in starts),
                0.8 * tx.MISSPELLED * any(distance("blorf", x) == 1 for x in starts),
                0.95 * tx.MISSPELLED * (distance("gloober", word) == 1)]
        exact = max(0.9 * word.startswith("krelmon"), 0.8 * word.startswith("blorf"), 0.95 * (word == "gloober"))
        assert matcher(word) == (exact or max(near)), word


def test_misspellings_weigh_less_where_chance_resembles_the_term():
    alike = [("glober", ["gloober"], 9, 40), ("krelmin", ["krelmon*"], 0, 1), ("krelmun", ["krelmon*"], 2, 1)]
    harmless, shares = tx.weigh_misspellings({"gloober": 0.95, "krelmon*": 0.9}, alike)
    assert harmless == {"glober", "krelmin", "krelmun"}
    assert shares["krelmon*"] < 0.25 and 0.95 * shares["gloober"] > tx.LIMIT


def test_one_misspelled_term_is_enough(spark):
    rnd = random.Random(9)
    rows, labels = [], []
    for i in range(900):
        words = ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(30)]
        if i % 9 == 0:
            words[3:3] = rnd.choice([["gloober"], ["krelmon" + "".join(rnd.choices("abcdef", k=3)) for _ in range(3)]])
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 9 == 0)))
    rows += [(1000, "plain gloobxr words"), (1001, "plain krxlmonfad words"), (1002, "plain words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = tx.score_toxicity(docs, known, F.lit(False)).where("doc_id >= 1000").collect()
    assert {r.doc_id: r.score >= tx.LIMIT for r in got} == {1000: True, 1001: True, 1002: False}


def test_copies_do_not_crowd_out_terms(spark):
    rnd = random.Random(10)

    def text(n):
        return " ".join("".join(rnd.choices("abcdefgh", k=9)) for _ in range(n))

    copied = text(2000)
    texts = [copied] * 60 + [f"{text(8)} gloober {text(8)}" for _ in range(20)] + [text(16) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(len(texts))], "doc_id long, toxic int")
    score = tx.Scorer(*tx.learn_lexicon(docs, labels)).score
    assert score("plain gloober words") > tx.LIMIT and score(copied) == 0


def test_labelled_sample_is_cut_in_every_task(spark):
    rows = [(i, int(i % 4 == 0)) for i in range(400)] + [(0, 0), (None, 1), (7, None), (8, 1)]
    labels = spark.createDataFrame(rows, "doc_id long, toxic int")
    chosen = tx.choose_labelled(labels, 10, 20)
    order = {r.doc_id: (r.h, r.doc_id) for r in spark.range(400).select(
        F.col("id").alias("doc_id"), F.xxhash64("id").alias("h")).collect()}
    want = {(i, 1) for i in sorted(range(4, 400, 4), key=order.get)[:10]}
    want |= {(i, 0) for i in sorted((i for i in range(400) if i % 4), key=order.get)[:20]}
    assert sorted(map(tuple, chosen.collect())) == sorted(want)
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert plan.count("TakeOrderedAndProject") >= 2 and "Window" not in plan


def test_context_separates_quotation_from_abuse():
    score = tx.Scorer(TERMS, frozenset({"glober"})).score
    filler = "plain words " * 60
    assert score("you gloober go away") > tx.LIMIT
    assert score("the word \"gloober\" is an insult") < tx.LIMIT
    assert score("one \" far away " + filler + "gloober " + filler + "\"") > tx.LIMIT
    assert score("glober") == 0 and 0 < score("glxober") < tx.LIMIT
    assert score("glxober gloobr") > score("glxober " + filler + "gloobr")
    assert score("") == 0 and tx.Scorer({}).score("gloober") == 0


def test_learns_words_and_beginnings(spark):
    rnd = random.Random(8)
    rows, labels = [], []
    for i in range(900):
        words = ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(30)]
        if toxic := i % 9 == 0:
            words[3:3] = rnd.choice([["gloober"], ["krel" + "".join(rnd.choices("abcdef", k=3)) for _ in range(3)]])
        rows.append((i, " ".join(words), float(i)))
        labels.append((i, int(toxic)))
    labels += [(None, 1), (5, 1), (6, None), (10_000, 1)]
    rows += [(2000, None, 0.0), (2001, "", 0.0), (None, "krelabc krelbcd", 0.0), (0, rows[0][1], 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = tx.score_toxicity(docs, known, F.col("doc_id") % 3 == 1, "score")
    assert got.columns == ["doc_id", "text", "score"] and got.count() == len(rows)
    for r in got.collect():
        assert (r.score >= tx.LIMIT) == any(w in (r.text or "") for w in ("gloober", "krel")), r
    none = tx.score_toxicity(docs, known.where("false"), F.lit(False))
    assert none.where("score <> 0").count() == 0
    assert tx.score_toxicity(docs.where("false"), known, F.lit(False)).count() == 0
