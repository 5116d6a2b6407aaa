"""Connected components, as iterated DataFrame joins.

Large-star and small-star steps alternate: each links the neighbours of a node
to the smallest of them, first the larger ones, then the smaller ones, until
every component is a star around its smallest node.  The number of rounds
grows with the logarithm of the longest path, not with its length, and no
round holds more links than the one before.  Links are checkpointed to the
shared folder after each round, so the plan stays small and a lost executor
repeats at most one round.  A small graph is handled by few tasks, as most of the
cost of a round with little data is one file per task and shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.session import ensure_checkpoint_dir


#: Links that a task handles at least, before the graph is spread over more.
LINKS_PER_TASK = 10_000


def _star(links: DataFrame, tasks: int) -> DataFrame:
    """Links (u, v) replaced by links from each v to the smallest node around u."""
    least = links.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    return links.join(least, "u").coalesce(tasks)


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of the edges; component is the
    smallest node connected with it.  Edges may repeat, run either way or link
    a node to itself; those with a null end are left out."""
    ensure_checkpoint_dir(edges.sparkSession)
    given = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    given = given.distinct().checkpoint()
    tasks = 1 + given.count() // LINKS_PER_TASK
    given = given.coalesce(tasks)
    links, state = given.where("u <> v"), None
    while True:
        both = links.union(links.select("v", "u")).coalesce(tasks)
        large = _star(both, tasks).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        down = large.where("u <> v").distinct().coalesce(tasks)
        small = _star(down, tasks)
        links = (small.select("u", F.col("least").alias("v")).union(small.select("v", "least"))
                 .where("u <> v").coalesce(tasks).distinct().coalesce(tasks).checkpoint())
        new = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    nodes = given.select(F.col("u").alias("node")).union(given.select("v")).distinct()
    return (nodes.join(links.withColumnRenamed("u", "node"), "node", "left")
            .select("node", F.coalesce("v", "node").alias("component")))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(left, cluster_id) for every left node of a two-sided graph, such as
    employees linked by bank accounts; cluster_id is the smallest left id of
    its component.  Each right node links its left nodes to the smallest."""
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct().checkpoint()
    first = pairs.groupBy("r").agg(F.min("l").alias("first"))
    return components(pairs.join(first, "r"), "l", "first").select(
        F.col("node").alias(left), F.col("component").alias("cluster_id"))
