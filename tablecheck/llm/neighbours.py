"""Nearest neighbours of vectors by Euclidean distance.

The vectors are dealt into shards, and each shard gets a vantage-point tree:
every node splits its vectors by their distance from one of them.  With the
distance from a query to that vector, the triangle inequality gives the least
distance that a branch can hold.  A branch is skipped when that bound, times
``factor``, exceeds the distance of the worst neighbour found so far.  Factor one
skips only what cannot matter and is exact; higher factors skip more.

A shard's vectors reach their task first and the queries follow in a stream, so
a task holds one shard and a batch of queries, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.llm.tasks import require, ship_package

#: Vectors per shard.
SHARD_ROWS = 1 << 16
# Vectors per leaf and queries searched at a time.
_LEAF, _BLOCK = 128, 512


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between the rows of two arrays, row by row."""
    difference = a - b
    return np.sqrt(np.einsum("ij,ij->i", difference, difference))


def _best(query: np.ndarray, distance: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` nearest per query, in order; ties to smaller ids."""
    order = np.lexsort((ids, distance, query))
    sorted_ = query[order]
    place = np.arange(len(order)) - np.searchsorted(sorted_, sorted_)
    return order[place < k]


class VantageTree:
    """A tree over the rows of ``vectors``, whose ids are distinct."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order, self.nodes = np.arange(len(ids)), []
        open_ = [(0, len(ids), None, 0)]
        while open_:
            start, end, parent, side = open_.pop()
            if parent is not None:
                self.nodes[parent][3][side] = len(self.nodes)
            if end - start <= _LEAF:
                self.nodes.append((start, end, None, None, None))
                continue
            part = order[start:end]
            vantage = vectors[part[0]]
            away = _distances(vectors[part], vantage)
            middle = len(part) // 2
            by = np.argpartition(away, middle)
            order[start:end], away = part[by], away[by]
            limits = [(h.min(), h.max()) for h in (away[:middle], away[middle:])]
            open_ += [(start, start + middle, len(self.nodes), 0), (start + middle, end, len(self.nodes), 1)]
            self.nodes.append((start, end, vantage, [None, None], limits))
        self.ids, self.vectors = ids[order], vectors[order]
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple:
        """(query index, id, distance) of up to ``k`` nearest vectors of each
        query, without the one that has the query's own id."""
        worst = np.full(len(ids), np.inf)
        squares = np.einsum("ij,ij->i", queries, queries)
        found = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]  # query, distance, id
        new, waiting = [], 0

        def settle() -> None:
            nonlocal found, new, waiting
            query, distance, near = (np.concatenate([f, *n]) for f, n in zip(found, zip(*new)))
            best = _best(query, distance, near, k)
            found, new, waiting = [query[best], distance[best], near[best]], [], 0
            full = np.flatnonzero(np.bincount(found[0], minlength=len(ids)) == k)
            worst[full] = found[1][np.searchsorted(found[0], full, "right") - 1]

        open_ = [(0, np.arange(len(ids)), np.zeros(len(ids)))]
        while open_:
            node, active, least = open_.pop()
            active = active[factor * least <= worst[active] * (1 + 1e-9)]
            if not len(active):
                continue
            start, end, vantage, children, limits = self.nodes[node]
            if vantage is not None:
                away = _distances(queries[active], vantage)
                bounds = [np.maximum(np.maximum(low - away, away - high), 0) for low, high in limits]
                for side in (0, 1) if bounds[0].sum() > bounds[1].sum() else (1, 0):  # the nearer comes first
                    open_.append((children[side], active, bounds[side]))
                continue
            # Products give distances up to rounding, enough to choose whom to measure.
            sums = squares[active, None] + self.squares[None, start:end]
            rough = sums - 2 * (queries[active] @ self.vectors[start:end].T)
            q, v = np.nonzero(rough <= worst[active, None] ** 2 + 1e-9 * sums)
            q, v = active[q], v + start
            other = self.ids[v] != ids[q]
            q, v = q[other], v[other]
            if len(q):
                new.append((q, _distances(queries[q], self.vectors[v]), self.ids[v]))
                waiting += len(q)
                if waiting >= k * len(ids):
                    settle()
        if new:
            settle()
        return found[0], found[2], found[1]


def _search(k: int, factor: float):
    """Each partition holds whole shards, its rows in the order of dimension,
    shard, vectors before queries, and id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = last = tree = None
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            kinds = np.stack([batch.column(c).cast(pa.int64()).to_numpy() for c in ("size", "shard", "asks")], 1)
            ids = batch.column("id").to_numpy()
            cuts = np.flatnonzero((kinds[1:] != kinds[:-1]).any(1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(kinds)]):
                if a == b:
                    continue
                size, number, asks = kinds[a].tolist()
                if shard != (size, number):
                    shard, last, tree, held = (size, number), None, None, []
                part = batch.column("vector").slice(a, b - a).flatten().to_numpy().reshape(-1, size)
                new = np.append((asks, ids[a]) != last, ids[a + 1:b] != ids[a:b - 1])
                last = (asks, ids[b - 1])
                part, own = part[new], ids[a:b][new]
                if not asks:
                    held.append((own, part))
                    continue
                if tree is None and held:
                    tree, held = VantageTree(*map(np.concatenate, zip(*held))), []
                for i in range(0, len(own) if tree else 0, _BLOCK):
                    q, near, distance = tree.search(own[i:i + _BLOCK], part[i:i + _BLOCK], k, factor)
                    yield pa.RecordBatch.from_arrays([pa.array(own[i:i + _BLOCK][q]), pa.array(near), pa.array(distance)],
                                                     ["query_id", "vec_id", "score"])
    return run


def _usable(vectors: DataFrame) -> DataFrame:
    """Id, dimension and components of the vectors that take part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
            .withColumn("size", F.size("vector")))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.0,
                       shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries``:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.  A
    query is never its own neighbour.  Ties go to the smaller ``vec_id``.  Rows
    with a null id, and vectors that are null, zero or hold a null, NaN or
    infinity, take no part.  Vectors are compared with those of their own length.
    Rows that share an id count as one, that with the smallest components.
    """
    for table in (vectors, queries):
        require(table, "vec_id", "embedding")
    spark = vectors.sparkSession
    ship_package(spark)
    shards = max(spark.sparkContext.defaultParallelism, -(-vectors.count() // shard_rows))
    held = _usable(vectors).withColumn("asks", F.lit(False)).withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    asked = _usable(queries).withColumn("asks", F.lit(True)).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = (held.unionByName(asked).repartitionById(shards, "shard")
             .sortWithinPartitions("size", "shard", "asks", "id", "vector")
             .mapInArrow(_search(k, factor), "query_id long, vec_id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
