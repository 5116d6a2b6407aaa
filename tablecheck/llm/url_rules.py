"""Allow and block rules for URLs, matched by a sort-merge range join.

Host names are written in reverse (``net.example.www.``), so that a host and
all its subdomains are one interval of keys.  URLs and rules are dealt out over
ranges of keys and sorted; a sweep over each range keeps a stack of the rules
whose interval is open, and each URL only looks at that stack.

A rule whose interval reaches over several ranges is copied into each, which
adds at most the nesting depth of the rules per range.  The key of a URL ends
with a hash of the row, so that a host with a third of all rows is spread over
as many ranges as its size calls for.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.tasks import require, ship_package

#: Rows that one range holds, about.
ROWS_PER_RANGE = 200_000
#: Ranges at most; beyond, ranges grow instead.
MOST_RANGES = 20_000


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark, hash or the
    end, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by key, rules before the URLs they cover."""
    open_rules: list[tuple[str, str, str, str]] = []
    for batch in batches:
        found, verdicts, urls = [], [], []
        columns = (batch.column(c).to_pylist() for c in ("key", "path", "rule", "verdict"))
        for row, (key, path, rule, verdict) in enumerate(zip(*columns)):
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if rule is not None:
                open_rules.append((key, path, rule, verdict))
                continue
            fits = [r for r in open_rules if path.startswith(r[1])]
            best = max(fits, key=lambda r: (len(r[2]), len(r[0]), r[2], r[3]), default=(None,) * 4)
            urls.append(row)
            found.append(best[2])
            verdicts.append(best[3])
        kept = batch.take(pa.array(urls, pa.int64()))
        rest = [c for c in kept.schema.names if c not in ("range", "key", "rule", "verdict")]
        yield pa.RecordBatch.from_arrays(
            [*map(kept.column, rest), pa.array(found, pa.string()), pa.array(verdicts, pa.string())],
            [*rest, "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               id_column: str = "page_id") -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``): the id, ``host``, ``path``,
    ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains where the URL's path starts with the rule's.  The longest
    fitting rule wins (host and path together, then the longer host; of a rule
    given with two verdicts the one later in the alphabet).  Without one the
    verdict is ``default`` and ``rule`` is null.  A null URL, or one without
    ``://``, has an empty host and path.  Repeated rows and ids are kept.
    """
    require(pages, id_column, "url")
    require(rules, "host", "path", "verdict")
    spark = pages.sparkSession
    ship_package(spark)
    url = F.col("url").cast("string")
    salt = F.format_string("\x00%016x", F.xxhash64(id_column, "url"))
    urls = (pages.select(F.col(id_column).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"),
                         F.concat(host_key(url_host(url)), salt).alias("key")))
    bounds = range_bounds(urls, "key")
    place, reach = _range_functions(bounds)
    known = (rules.select(host_key(F.lower("host")).alias("key"), F.lower("host").alias("host"), "path", "verdict")
             .where("path is not null and host is not null").distinct())
    empty = F.lit(None).cast("string")
    kind = urls.schema["id"].dataType.simpleString()
    both = (urls.select(place("key").alias("range"), "id", "host", "path", "key", empty.alias("rule"),
                        empty.alias("verdict"))
            .unionByName(known.select(F.explode(reach("key")).alias("range"), F.lit(None).cast(kind).alias("id"),
                                      "host", "path", "key", F.concat("host", "path").alias("rule"), "verdict")))
    swept = (both.repartitionById(len(bounds) + 1, F.col("range"))
             .sortWithinPartitions("key", F.col("rule").isNull())
             .mapInArrow(_sweep, f"id {kind}, host string, path string, rule string, verdict string"))
    return swept.select(F.col("id").alias(id_column), "host", "path", "rule",
                        F.coalesce("verdict", F.lit(default)).alias("verdict"))


def range_bounds(rows: DataFrame, key: str) -> list[str]:
    """Keys that cut the rows into ranges of about equal size, from a sample
    of about 20 keys per range."""
    count = rows.count()
    ranges = min(MOST_RANGES, -(-count // ROWS_PER_RANGE))
    if ranges < 2:
        return []
    sample = sorted(r[0] for r in rows.select(key).sample(min(1.0, 20 * ranges / count), seed=1).collect())
    return sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []


def _range_functions(bounds: Sequence[str]):
    """Column functions: the range of a key, and all ranges that keys starting
    with a given prefix fall into."""
    # Spark compares strings by their UTF-8 bytes.
    cuts = [b.encode() for b in bounds]

    @F.udf("int", useArrow=True)
    def place(key: str) -> int:
        return bisect_right(cuts, key.encode())

    @F.udf("array<int>", useArrow=True)
    def reach(prefix: str) -> list[int]:
        first = bisect_right(cuts, prefix.encode())
        return list(range(first, bisect_left(cuts, prefix.encode() + b"\xff") + 1))

    return place, reach


#: Host, path and verdict of the rules for crawled pages.
PAGE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
              ("org", "/fr/", "allow")]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may be used, and the rule that says so."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url"), rules)
