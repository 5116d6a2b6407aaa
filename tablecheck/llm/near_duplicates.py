"""Groups of near-duplicate documents.

A document is the weighted set of its shingles (runs of consecutive words),
weighted by how often they occur in it (on a logarithmic scale, so that one
phrase repeated hundreds of times does not outweigh the rest of a text) and,
mildly, by how rare they are in the corpus.  Improved consistent weighted sampling draws samples so that two
documents agree on each with a probability equal to their weighted Jaccard
similarity.  Documents that agree on all samples of a band are compared in
full, and links of enough similarity join documents into groups.

Documents with the same shingles count as one from the start.  In a band, the
documents of a large group are not all compared with each other: a round compares
every document with one other that is not in its group yet.  What is then still
apart from the main group of its band is held in blocks, and all documents of the
band stream past each block, so that no link is lost and no pairs are written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.tasks import free_name, held, require, ship_package, sliced, text_column
from tablecheck.llm.word_hashes import mix, words_of
from tablecheck.operators.graph import components
from tablecheck.session import ensure_checkpoint_dir

#: Counters for document frequencies.  Rare shingles share counters; what that
#: adds is the same share of the corpus at every size.
COUNTERS = 1 << 16
#: The rarest shingle weighs so much more than one that all documents hold.
RARITY = 0.5
#: Weights are whole steps on a logarithmic scale; a shingle that occurs a
#: billion times reaches step 18.
STEP, LEVELS = 0.2, 20
#: Rounds that compare every document with one other before the documents still
#: apart in a band are compared in full.
ROUNDS = 3
#: For that, documents held at a time, and those that stream past them in a task.
BLOCK, STREAM = 512, 4096
#: Rows that a task handles at least, before they are spread over more.
ROWS_PER_TASK = 2_000
# Shingles draw their random numbers from so many sets per sample.
_SETS = 1 << 11


@dataclass(frozen=True)
class Banding:
    """Samples per band and number of bands.  With the default, documents of
    similarity 0.8 share a band with a probability above 0.99."""

    rows: int = 4
    bands: int = 10


@dataclass
class Shingles:
    """The distinct shingles of a batch of texts, in order of text and hash:
    hash and count of each, and for each text the index of its first."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def contents(self) -> pa.Array:
        """A number per text for its shingles and counts, null without any."""
        each = mix(self.hashes + self.counts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(each, dtype=np.uint64)])
        sums = (total[self.bounds[1:]] - total[self.bounds[:-1]]).view(np.int64)
        return pa.array(sums, mask=np.diff(self.bounds) == 0)


def shingles_of(texts: pa.Array, size: int) -> Shingles:
    """The shingles of ``size`` words of a string column without nulls.  A text
    with fewer words has one shingle of all its words."""
    words = words_of(texts)
    starts = words.inside(size)
    text, hashes = words.text_of(starts), words.windows(size)[starts]
    counts = np.diff(words.bounds)
    few = np.flatnonzero((counts > 0) & (counts < size))
    short = counts[few].astype(np.uint64)
    for k in range(size - 1):
        at = np.minimum(words.bounds[few] + k, len(words.hashes) - 1)
        short = np.where(k < counts[few], mix(short + words.hashes[at]), short)
    text, hashes = np.concatenate([text, few]), mix(np.concatenate([hashes, short]))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    return Shingles(hashes[first], np.diff(np.append(first, len(text))),
                    np.searchsorted(text[first], np.arange(len(texts) + 1)))


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def rarity(docs: DataFrame, size: int) -> np.ndarray:
    """Per counter, 0 for shingles that all documents hold to 1 for rare ones,
    from the document frequencies of the whole corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(COUNTERS, np.int64), 0
        for batch in sliced(batches):
            total += np.bincount(_counter(shingles_of(batch.column("text"), size).hashes), minlength=COUNTERS)
            rows += batch.num_rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(total[used], rows))],
                                         ["counter", "n"])

    found = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    found = dict(found.toPandas().itertuples(index=False))  # one row per counter
    rows = max(found.pop(-1, 1), 1)
    n = np.ones(COUNTERS)
    n[list(found)] = list(found.values())
    usual = np.log(max(rows / np.median(n), 1.0 + 1e-9))
    return np.clip(np.log(np.maximum(rows / n, 1.0)) / usual, 0, 1)


def weight_levels(shingles: Shingles, rare: np.ndarray) -> np.ndarray:
    """The weight of each shingle, one plus the logarithm of its count, times
    rarity, in logarithmic steps."""
    weight = np.log((1 + np.log(shingles.counts)) * (1 + RARITY * rare[_counter(shingles.hashes)]))
    return np.minimum(np.rint(weight / STEP), LEVELS - 1).astype(np.int64)


class Sampler:
    """Improved consistent weighted sampling with prepared tables: what a
    shingle draws depends on its set of random numbers and its weight."""

    def __init__(self, banding: Banding):
        rng, n = np.random.default_rng(11), banding.rows * banding.bands
        self.banding = banding
        self.factors = rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        r, c = (rng.gamma(2, 1, (n, 1, _SETS)) for _ in range(2))
        beta = rng.random((n, 1, _SETS))
        self.steps, self.draws = np.empty((n, LEVELS * _SETS), np.int32), np.empty((n, LEVELS * _SETS), np.float32)
        for k in range(n):
            steps = np.floor(STEP * np.arange(LEVELS)[:, None] / r[k] + beta[k])
            self.steps[k] = steps.ravel()
            self.draws[k] = (np.log(c[k]) - r[k] * (steps - beta[k] + 1)).ravel()

    def bands(self, shingles: Shingles, levels: np.ndarray) -> np.ndarray:
        """One key per text with shingles and band."""
        starts = shingles.bounds[:-1][np.diff(shingles.bounds) > 0]
        lengths = np.diff(np.append(starts, len(shingles.hashes)))
        keys = np.zeros((len(starts), self.banding.bands), np.uint64)
        keys += np.arange(1, self.banding.bands + 1, dtype=np.uint64)
        if len(starts):
            for k, (factor, steps, draws) in enumerate(zip(self.factors, self.steps, self.draws)):
                at = levels * _SETS + ((shingles.hashes * factor) >> np.uint64(53)).astype(np.int64)
                drawn = draws[at]
                least = np.flatnonzero(drawn == np.repeat(np.minimum.reduceat(drawn, starts), lengths))
                chosen = least[np.searchsorted(least, starts)]  # of equal draws, the smallest hash
                sample = shingles.hashes[chosen] + steps[at[chosen]].astype(np.uint64)
                band = k // self.banding.rows
                keys[:, band] = mix(keys[:, band] + mix(sample))
        return keys


def _sign(size: int, rare: np.ndarray, banding: Banding):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = held(("sampler", banding), lambda: Sampler(banding))
        for batch in sliced(batches):
            found = shingles_of(batch.column("text"), size)
            keys = sampler.bands(found, weight_levels(found, rare))
            some = np.diff(found.bounds) > 0
            offsets = np.concatenate([[0], np.cumsum(some * banding.bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), found.contents(),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64)))],
                ["doc_id", "text_hash", "content", "bands"])
    return run


def _describe(size: int, rare: np.ndarray):
    """Hashes and levels of the shingles of texts whose content is asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = shingles_of(batch.column("text"), size)
            levels = weight_levels(found, rare)
            contents, rows = found.contents().to_pylist(), []
            for i, wanted in enumerate(batch.column("content").to_pylist()):
                if contents[i] == wanted:
                    a, b = found.bounds[i:i + 2]
                    rows.append((wanted, (found.hashes[a:b] >> np.uint64(8) << np.uint64(8)
                                          | levels[a:b].astype(np.uint64)).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                              pa.array([r[1] for r in rows], pa.binary())], ["content", "shingles"])
    return run


_WEIGHTS = np.exp(STEP * np.arange(256))


def similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two described documents."""
    a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    low = np.uint64(255)
    wa, wb = _WEIGHTS[(a & low).astype(np.int64)], _WEIGHTS[(b & low).astype(np.int64)]
    _, i, j = np.intersect1d(a | low, b | low, assume_unique=True, return_indices=True)
    shared = np.minimum(wa[i], wb[j]).sum()
    return float(shared / (wa.sum() + wb.sum() - shared))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [similarity(a, b) for a, b in zip(*(batch.column(c).to_pylist() for c in ("sa", "sb")))]
        yield pa.RecordBatch.from_arrays([batch.column("ga"), batch.column("gb"), pa.array(found, pa.float64())],
                                         ["ga", "gb", "similarity"])


def _stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder, and read by no more tasks than
    they need."""
    rows = rows.checkpoint()
    return rows.coalesce(1 + rows.count() // ROWS_PER_TASK)


def _linked(pairs: DataFrame, described: DataFrame, threshold: float) -> DataFrame:
    """The groups ``ga`` and ``gb`` of the pairs of enough similarity."""
    side = lambda name: described.select(F.col("content").alias(name), F.col("shingles").alias("s" + name))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("ga", "gb", "sa", "sb")
            .mapInArrow(_compare, "ga long, gb long, similarity double")
            .where(F.col("similarity") >= threshold).select("ga", "gb"))


class _Block:
    """Documents of one unit of the full comparison, indexed by shingle."""

    def __init__(self, groups: list[int], described: list[bytes]):
        found = [np.frombuffer(d, np.uint64) for d in described]
        document = np.repeat(np.arange(len(found)), [len(f) for f in found])
        found = np.concatenate(found)
        weights = _WEIGHTS[(found & np.uint64(255)).astype(np.int64)]
        order = np.argsort(found | np.uint64(255), kind="stable")
        self.shingles, self.weights, self.document = (found | np.uint64(255))[order], weights[order], document[order]
        self.sizes, self.groups = np.bincount(document, weights), np.array(groups)

    def similarities(self, described: bytes) -> np.ndarray:
        """Weighted Jaccard similarity of a document with each of the block."""
        found = np.frombuffer(described, np.uint64)
        weights = _WEIGHTS[(found & np.uint64(255)).astype(np.int64)]
        first, end = (np.searchsorted(self.shingles, found | np.uint64(255), side) for side in ("left", "right"))
        n = end - first
        at = np.arange(n.sum()) + np.repeat(first - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
        shared = np.bincount(self.document[at], np.minimum(self.weights[at], np.repeat(weights, n)), len(self.sizes))
        return shared / (self.sizes + weights.sum() - shared)


def _compare_units(threshold: float):
    """Links between groups.  The rows of a unit come one after the other,
    those of its block first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, held, block = None, [], None
        for batch in batches:
            links = set()
            for *now, streamed, group, described in zip(*(c.to_pylist() for c in batch.columns)):
                if unit != now:
                    unit, held, block = now, [], None
                if not streamed:
                    held.append((group, described))
                elif held:
                    block = block or _Block(*zip(*held))
                    near = block.groups[block.similarities(described) >= threshold]
                    links.update((group, other) for other in near.tolist() if other != group)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["ga", "gb"])
    return run


def _rest(open_: DataFrame, described: DataFrame, threshold: float) -> DataFrame:
    """All links between different groups of a band.  The members outside a
    band's main group are held in blocks, and all its members stream past each
    block, a large band's in several parts."""
    rows = open_.join(described, "content").withColumns({
        "block": F.pmod(F.xxhash64("content"), F.col("blocks")), "part": F.pmod(F.xxhash64("content", F.lit(1)), F.col("parts"))})
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    held = rows.where(F.col("group") != F.col("main")).select(
        "key", "block", every("parts").alias("part"), F.lit(False).alias("streamed"), "group", "shingles")
    streamed = rows.select("key", every("blocks").alias("block"), "part", F.lit(True).alias("streamed"), "group", "shingles")
    unit = ["key", "block", "part"]
    return (held.unionByName(streamed).repartition(*unit).sortWithinPartitions(*unit, "streamed")
            .mapInArrow(_compare_units(threshold), "ga long, gb long"))


def _groups(members: DataFrame, described: DataFrame, threshold: float) -> DataFrame | None:
    """(node, component) of linked contents, from the members of each band key.
    Each round passes on only links between the groups found before it."""
    rank = members.groupBy("content").agg(F.count(F.lit(1)).alias("rank"))
    members = members.join(rank, "content").select("key", "content", F.col("content").alias("group"), "rank")
    labels = later = None
    number, more = 0, True
    while True:
        parts = members.groupBy("key", "group").agg(F.count(F.lit(1)).alias("n"))
        left = F.sum("n") - F.max("n")
        keys = (parts.groupBy("key").agg(F.max_by("group", "n").alias("main"), F.ceil(left / BLOCK).alias("blocks"),
                                         F.ceil(F.sum("n") / STREAM).alias("parts"), F.count("n").alias("groups"))
                .where("groups > 1").drop("groups"))
        open_ = _stored(members.join(keys, "key"))
        rows, streamed = open_.agg(F.count(F.lit(1)), F.sum("blocks")).first()
        if not rows:
            break
        last = number > 0 and (not more or number == ROUNDS or streamed <= 2 * rows)
        if last:
            new = _rest(open_, described, threshold)
        else:  # every member with one: first with that in most bands, then with any
            order = F.struct(F.xxhash64("content", F.lit(number)) if number else F.col("rank"), "content")
            one = open_.groupBy("key").agg(F.max(F.struct(order.alias("order"), "content", "group")).alias("one"))
            pairs = (open_.join(one, "key").where(F.col("group") != F.col("one.group"))
                     .groupBy(F.col("content").alias("a"), F.col("group").alias("ga")).agg(F.max("one").alias("one"))
                     .select("a", F.col("one.content").alias("b"), "ga", F.col("one.group").alias("gb")))
            new = _linked(_stored(pairs), described, threshold)
        new = _stored(new)
        more = new.limit(1).count() > 0
        if more and labels is None:
            labels = found = _stored(components(new, "ga", "gb"))
        elif more:
            later = new if later is None else later.union(new)
            found = None if last else components(new, "ga", "gb")
        if last:
            break
        members = open_.select("key", "content", "group", "rank")
        if more:
            members = _stored(members.join(found.withColumnRenamed("node", "group"), "group", "left")
                              .withColumn("group", F.coalesce("component", "group")).drop("component"))
        number += 1
    return labels if later is None else components(labels.union(later), "node", "component")


def _components(docs: DataFrame, size: int, threshold: float, banding: Banding) -> DataFrame:
    """Per row: id and text hash as in ``_keys``, and the number of its group,
    null for a text without words."""
    require(docs, "doc_id", "text")
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    texts = docs.select(*_keys(docs), text_column(docs).alias("text"))
    rare = rarity(texts, size)
    signed = texts.mapInArrow(_sign(size, rare, banding),
                              "doc_id long, text_hash long, content long, bands array<long>").checkpoint()
    distinct = (signed.where("content is not null").groupBy("content")
                .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")))
    banded = distinct.select("content", "doc_id", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    members = _stored(banded.join(shared, "key"))
    wanted = members.select("content", "doc_id").distinct()
    described = (texts.select("doc_id", "text").join(wanted, "doc_id").select("content", "text")
                 .mapInArrow(_describe(size, rare), "content long, shingles binary")
                 .dropDuplicates(["content"]))
    described = _stored(described)
    labels = _groups(members.select("key", "content"), described, threshold)
    rows = signed.select("doc_id", "text_hash", "content")
    if labels is None:
        return rows.withColumnRenamed("content", "component")
    return (rows.join(labels.withColumnRenamed("node", "content"), "content", "left")
            .select("doc_id", "text_hash", F.coalesce("component", "content").alias("component")))


def _keys(docs: DataFrame) -> list:
    """The id, with a null before all others, and a hash of the text, which
    tells apart rows that share an id."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc_id"),
            F.xxhash64(text_column(docs)).alias("text_hash")]


def group_near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8,
                          banding: Banding = Banding()) -> DataFrame:
    """Per row: ``doc_id`` and ``class_id``, the smallest ``doc_id`` of its group.

    Groups are what links of at least ``threshold`` connect, on shingles of
    ``size`` words.  A null text, or one without words, is alone in its group.
    A null id comes before all others.  Repeated rows are in one group; other
    columns are ignored.
    """
    found = _components(docs, size, threshold, banding)
    first = found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return (found.join(first, "component", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
            .select(*[F.nullif(F.col(c), F.lit(-2**63)).alias(c) for c in ("doc_id", "class_id")]))


def drop_near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8,
                         banding: Banding = Banding()) -> DataFrame:
    """``docs`` with one row of each group: that with the smallest id (of rows
    that share it, the one with the smallest hash of its text).  Texts without
    words all stay."""
    found = _components(docs, size, threshold, banding)
    kept = (found.where("component is not null").groupBy("component")
            .agg(F.min(F.struct("doc_id", "text_hash")).alias("k")).select("k.*"))
    row, key = free_name(docs, "kept_row"), ["doc_id", "text_hash"]
    some = text_column(docs).rlike(r"[^\x20\x09-\x0D]")
    one = docs.where(some).select(F.struct("*").alias(row), *_keys(docs)).join(kept, key).dropDuplicates(key)
    return one.select(f"{row}.*").unionByName(docs.where(~some))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return group_near_duplicates(docs)
