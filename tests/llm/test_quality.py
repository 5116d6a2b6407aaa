import random
import re

from tablecheck.llm import quality


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_brute_force(spark):
    rnd = random.Random(6)
    texts = [None, "", " \n\t ", "a", "a b c d e", "a b c d e a b c d e", "x " * 300, "é b # <é>\n\n\nb\nb\n",
             "a\x0bb\x0cc\x1fd", "𝄞𝄞 " * 12, " lead\ntrail ", "a|b" * 3000]
    texts += [" ".join(rnd.choices(["a", "b", "c#", "d\n", "long"], k=rnd.randrange(90))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, i % 3, "old") for i, t in enumerate(texts)],
                                 "doc_id int, text string, n_words int, kept string")
    got = quality.judge(docs)
    assert got.where("text = 'zz'").count() == 0
    for r in got.collect():
        want = brute_force(r.text)
        assert tuple(r[m] for m in quality.MEASURES) == want, r.text
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r.kept == (r.rejected_by is None) and not (r.kept and r.base_failed)
    assert quality.judge(docs.where("false")).count() == 0


def test_order_follows_rejections_per_cost_and_keeps_verdicts(spark):
    rows = [(i, "word " * 3 if i % 2 else " ".join(f"w{i}x{k}" for k in range(40))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    rules = [*quality.RULES, *quality.BASE_RULES]
    ordered = quality.order_rules(docs, rules)
    assert {r.name for r in ordered} == {r.name for r in rules}
    assert ordered[0].name in ("too_short", "repetitive")
    one, other = (quality.judge(docs, quality.RULES[::k]).select("doc_id", "kept") for k in (1, -1))
    assert one.exceptAll(other).count() == 0 and one.where("kept").count() == 100
