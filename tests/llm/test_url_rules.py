import random
import re

from tablecheck.llm import url_rules


def brute_force(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, "allow"))


def test_equals_brute_force_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "ROWS_PER_RANGE", 40)
    rnd = random.Random(9)
    rules = {(".".join(rnd.choices(["a", "b", "net", "x-y"], k=rnd.randrange(1, 4))),
              rnd.choice(["", "/", "/e", "/en/"])) for _ in range(40)}
    rules = [(h, p, rnd.choice(["allow", "block"])) for h, p in sorted(rules)]
    urls = ["http://" + ".".join(rnd.choices(["a", "b", "net", "x-y", "A", ""], k=rnd.randrange(1, 6)))
            + rnd.choice(["", "/", "/en/x?q=/", "/e#f", "?a=http://b", ":80/en/", "/en//"]) for _ in range(900)]
    urls += ["http://a.net/en/"] * 500 + [None, "", "no scheme", "://", "x://é.net/\n/", "HTTP://A.NET/"]
    rows = [(i // 2, u, "x") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string").repartition(4)
    known = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, known)
    want = [(i, *brute_force(u, rules)) for i, u, _ in rows]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(None, "http://a.b/c")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert tuple(url_rules.judge_urls(pages, rules, "block").first()) == (None, "a.b", "/c", None, "block")
    assert url_rules.judge_urls(pages.where("false"), rules).count() == 0
