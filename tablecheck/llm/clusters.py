"""K-means clustering in whole numbers, with distance bounds that skip work.

Components are scaled and rounded down, so sums, centroids and distances are
exact, whatever the order in which tasks add them up.

Each vector remembers the round in which it was last compared with all
centroids, its distance from the nearest and that from the second nearest.  The
centroids of all rounds are kept.  In a later round the stored distances are off
by at most the length of the straight way that a centroid has gone since, which is
shorter than the sum of its steps.  A vector whose own centroid is still surely
the nearest keeps it; all others are compared with every centroid again.

Vectors stay where they are: a round reads the stored state of the one before and
only the sums of vectors that changed their cluster are brought together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.tasks import require, ship_package
from tablecheck.session import ensure_checkpoint_dir

#: Components lie within plus or minus this number, so that distances of up to
#: 1,000 components fit 64 bits; larger ones are set to it.
LARGEST = 1 << 25
# Rounds after which the state is written, so that lost tasks repeat no more.
_WRITE_EVERY = 16

_STATE = "vec_id long, vector array<long>, cluster int, previous int, near double, second double, seen int"


def _squares(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of each vector from its row of ``centroids``."""
    difference = vectors - centroids
    return np.einsum("ij,ij->i", difference, difference)


def assign(vectors: np.ndarray, history: np.ndarray, cluster: np.ndarray, near: np.ndarray,
           second: np.ndarray, seen: np.ndarray) -> int:
    """Move each vector to the nearest of the latest centroids (ties: the first).

    ``history`` holds the centroids by round.  The other arrays are the state of
    each vector and are brought up to date; ``seen`` is -1 before the first
    comparison.  Returns how many vectors were compared with all centroids.
    """
    now = len(history) - 1
    gone = np.sqrt(((history[-1] - history).astype(float) ** 2).sum(-1))  # by round and centroid
    others = np.where(np.eye(gone.shape[1], dtype=bool), 0, gone[:, None, :]).max(-1)  # by round and own centroid
    slack = 1 + 1e-9
    safe = (near + gone[seen, cluster]) * slack < second - others[seen, cluster] * slack
    open_ = np.flatnonzero((seen < 0) | ~safe)
    if len(open_):
        squares = np.stack([_squares(vectors[open_], c) for c in history[-1]], 1)
        best = squares.argmin(1)
        rows = np.arange(len(open_))
        cluster[open_], seen[open_], near[open_] = best, now, np.sqrt(squares[rows, best])
        squares[rows, best] = np.iinfo(np.int64).max
        second[open_] = np.sqrt(squares.min(1)) if squares.shape[1] > 1 else np.inf
    return len(open_)


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(-1, size)


def _round(history: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = batch.column("cluster")
            state = [batch.column(c).to_numpy().copy() for c in ("cluster", "near", "second", "seen")]
            assign(_matrix(batch, history.shape[2]), history, *state)
            cluster, near, second, seen = map(pa.array, state)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), cluster, before, near, second, seen],
                                             ["vec_id", "vector", "cluster", "previous", "near", "second", "seen"])
    return run


def _moved(k: int, size: int):
    """What the clusters gain and lose in a partition, vectors counted last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            vectors = np.hstack([_matrix(batch, size), np.ones((batch.num_rows, 1), np.int64)])
            for column, sign in (("cluster", 1), ("previous", -1)):
                where = batch.column(column).to_numpy()
                for j in range(k):
                    total[j] += sign * vectors[where == j].sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])
    return run


def _measured(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = centroids[batch.column("cluster").to_numpy()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("cluster"), pa.array(_squares(_matrix(batch, centroids.shape[1]), own))],
                ["vec_id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024,
                    seed: str = "3") -> tuple[DataFrame, np.ndarray]:
    """(``vec_id``, ``cluster``, ``distance``) per vector, and the centroids.

    Takes the vectors of ``vec_id`` and ``embedding`` with exactly ``size``
    components, none null, NaN or infinite; other rows are left out and other
    columns ignored.  Components are multiplied by ``scale`` and rounded down;
    ``distance`` is squared.  The first centroids are the ``k`` vectors whose ids
    hash lowest with ``seed``, or all if there are fewer.  Each round assigns all
    vectors and moves the centroids to the mean, rounded down; one without
    vectors stays.  Of equally near centroids the first counts.  Repeated rows count
    each time; an empty table has no centroids and gives no rows.
    """
    require(vectors, "vec_id", "embedding")
    spark = vectors.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("v", lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x * scale))))
    kept = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
            .where((F.size("v") == size) & finite).select("vec_id", whole.alias("vector")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "vector").limit(k).collect()
    history = np.array([r.vector for r in first], np.int64).reshape(1, len(first), size)
    state = kept.selectExpr("*", "-1 as cluster", "-1 as previous", "0D as near", "0D as second", "-1 as seen")
    sums = np.zeros((len(first), size + 1), np.int64)
    stored = None
    for number in range(rounds + 1 if len(first) else 0):
        state = state.mapInArrow(_round(history), _STATE)
        if number == rounds:
            break
        if number % _WRITE_EVERY == _WRITE_EVERY - 1:
            state = state.checkpoint()
        state = state.persist()
        moved = (state.where("cluster <> previous").select("vector", "cluster", "previous")
                 .mapInArrow(_moved(len(first), size), "place long, total long")
                 .groupBy("place").agg(F.sum("total").alias("total")).collect())  # one row per component
        for place, total in moved:
            sums.flat[place] += total
        if stored is not None:
            stored.unpersist()
        stored = state
        count = sums[:, -1:]
        latest = np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), history[-1])
        history = np.concatenate([history, latest[None]])
    if not len(first):
        return kept.limit(0).selectExpr("vec_id", "0 as cluster", "0L as distance"), history[-1]
    found = state.mapInArrow(_measured(history[-1]), "vec_id long, cluster int, distance long").checkpoint()
    if stored is not None:
        stored.unpersist()
    return found, history[-1]


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector, with the squared distances summed per cluster
    and over all, and a digest of the centroid to compare runs by."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    per = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(j, per.get(j, 0), sum(per.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
            for j, c in enumerate(centroids.tolist())]
    known = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (found.join(F.broadcast(known), "cluster")  # one row per centroid
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
