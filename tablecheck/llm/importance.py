"""Draw the documents of a corpus that most resemble a target collection.

A text's features are its runs of consecutive words.  Each feature falls into a
bucket by its CRC-32; a bucket gains what the target holds more of it than the
corpus does, and a document weighs as much as its features gain on average.
Random noise added to the weights makes the highest scores a draw without
replacement, with chances in proportion to the exponent of the weights.

Words are joined by one space and scanned once for running CRCs.  The CRC of any
run of words follows from two of them: that before the run, shifted over the
run's length by a linear map of its bits, cancels out of the one after it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.tasks import require, ship_package, sliced, text_bytes, text_column
from tablecheck.session import ensure_checkpoint_dir

#: Buckets that features are counted in.
BUCKETS = 10_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True

_ALL_ONES = np.uint32(0xFFFFFFFF)
_BYTE = np.uint32(255)


@lru_cache(maxsize=1)
def _byte_table() -> np.ndarray:
    """What a CRC register of one byte becomes after eight steps."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


def _apply(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    """A linear map, given per byte of the register, of many registers."""
    out = table[0][registers & _BYTE]
    for j in range(1, 4):
        out = out ^ table[j][(registers >> np.uint32(8 * j)) & _BYTE]
    return out


def _expand(images: np.ndarray) -> np.ndarray:
    """A linear map, given by the images of the 32 single bits, per byte."""
    table = np.zeros((4, 256), np.uint32)
    for j in range(4):
        for bit in range(8):
            table[j, 1 << bit:2 << bit] = table[j, :1 << bit] ^ images[8 * j + bit]
    return table


@lru_cache(maxsize=1)
def _shifts() -> list[np.ndarray]:
    """For each base-64 digit of a length, the maps that carry a register over
    so many zero bytes, one per value of the digit."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    step = _expand(_byte_table()[bits & _BYTE] ^ (bits >> np.uint32(8)))
    digits = []
    for _ in range(6):
        images, maps = bits, []
        for _ in range(64):
            maps.append(_expand(images))
            images = _apply(step, images)
        digits.append(np.stack(maps))
        step = _expand(images)
    return digits


def shift(registers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC registers after ``lengths`` more zero bytes."""
    for maps in _shifts():
        if not lengths.any():
            break
        digit = lengths & 63
        registers = (maps[digit, 0, registers & _BYTE]
                     ^ maps[digit, 1, (registers >> np.uint32(8)) & _BYTE]
                     ^ maps[digit, 2, (registers >> np.uint32(16)) & _BYTE]
                     ^ maps[digit, 3, registers >> np.uint32(24)])
        lengths = lengths >> 6
    return registers


class RunningCrcs:
    """CRC registers along a run of bytes, from one scan.  The bytes are cut
    into equal lanes that are scanned side by side; what the lanes before one
    leave in the register is shifted and added when a register is asked for."""

    def __init__(self, data: np.ndarray):
        self.lane = max(1, math.isqrt(len(data)))
        lanes = -(-len(data) // self.lane)
        columns = np.zeros(lanes * self.lane, np.uint32)
        columns[:len(data)] = data
        columns = np.ascontiguousarray(columns.reshape(lanes, self.lane).T)
        table, register = _byte_table(), np.zeros(lanes, np.uint32)
        self.registers = np.zeros((self.lane + 1, lanes + 1), np.uint32)
        for i, column in enumerate(columns, 1):
            register = table[(register ^ column) & _BYTE] ^ (register >> np.uint32(8))
            self.registers[i, :lanes] = register
        bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
        a, b, c, d = _expand(shift(bits, np.full(32, self.lane))).tolist()
        before = [0]
        for own in register.tolist():
            r = before[-1]
            before.append(a[r & 255] ^ b[r >> 8 & 255] ^ c[r >> 16 & 255] ^ d[r >> 24] ^ own)
        self.before = np.array(before, np.uint32)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """The register after so many bytes."""
        lane, rest = np.divmod(positions, self.lane)
        return self.registers[rest, lane] ^ shift(self.before[lane], rest)


def features_of(texts: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of 1 to ``longest`` words of a string column without
    nulls, the index of its text, and the number of words of each text."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = _IN_WORD[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    after_word = np.concatenate([[False], inside[:-1]]) & ~first[:-1] if len(data) else inside
    starts = np.flatnonzero(inside & ~after_word)
    ends = np.flatnonzero(inside & (first[1:] | ~np.concatenate([inside[1:], [False]]))) if len(data) else starts
    kept = inside | after_word  # a word and the one separator after it
    place = np.cumsum(kept) - kept
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.diff(bounds)
    crcs = RunningCrcs(np.where(inside, data, np.uint8(32))[kept])
    starts, ends = place[starts], place[ends] + 1
    before, after = crcs.at(starts) ^ _ALL_ONES, crcs.at(ends) ^ _ALL_ONES
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    found, of = [], []
    for size in range(1, min(longest, len(starts)) + 1):
        last = len(starts) - size + 1
        run = np.flatnonzero(text[:last] == text[size - 1:])
        end = run + size - 1
        found.append(after[end] ^ shift(before[run], ends[end] - starts[run]))
        of.append(text[run])
    return np.concatenate(found), np.concatenate(of), np.diff(bounds)


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """Features per bucket over all texts.  Every task adds up its own first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in sliced(batches):
            total += np.bincount(features_of(batch.column("text"), longest)[0] % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = (docs.select(text_column(docs).alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())  # one row per bucket
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of how much more often the target
    holds it than the corpus, rounded down; every bucket counts once more."""
    all_s, all_t, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_s + n) / ((s + 1) * (all_t + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(gain: np.ndarray, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            crcs, text, words = features_of(batch.column("text"), longest)
            n = np.bincount(text, minlength=batch.num_rows)
            total = np.zeros(batch.num_rows, np.int64)
            np.add.at(total, text, gain[crcs % len(gain)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(total // np.maximum(n, 1)), pa.array(words)],
                ["doc_id", "n_features", "weight", "n_words"])
    return run


def importance_scores(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1,
                      least_words: int = 20, seed: str = "2024", buckets: int = BUCKETS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score``,
    ``rank`` and ``n_words``.

    Features are runs of 1 to ``longest`` words.  Of the texts with at least
    ``least_words`` words, ``percent`` in a hundred are drawn: those with the
    highest scores, ranked from 1, ties to the smaller ``doc_id`` (a null id
    first).  Others have a null rank.  The noise depends on ``seed`` and
    ``doc_id`` alone, so repeated rows score alike and are drawn one by one.  A
    null text is empty and weighs 0.  Other columns of both tables are ignored.
    """
    require(docs, "doc_id", "text")
    require(target, "text")
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(key, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(2**32))
    scored = (docs.select("doc_id", text_column(docs).alias("text"))
              .mapInArrow(_weigh(gain, longest), f"doc_id {dict(docs.dtypes)['doc_id']}, n_features long, weight long, n_words long")
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share))))
              .withColumn("fits", F.col("n_words") >= least_words)).checkpoint()
    drawn = scored.where("fits").count() * percent // 100
    # Ranges of the order, each sorted by one task; a row's rank is its place in
    # its range after all the ranges before.
    order = [F.desc("fits"), F.desc("score"), F.asc_nulls_first("doc_id")]
    placed = (scored.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("place", F.monotonically_increasing_id())).checkpoint()
    part, inside = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit(2**33 - 1))
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())  # one row per range
    before = np.cumsum([0] + [r["count"] for r in sizes]).tolist()
    ranges = spark.createDataFrame([(r["part"], n) for r, n in zip(sizes, before)], "part long, before long")
    rank = F.col("before") + inside + 1
    return (placed.withColumn("part", part).join(F.broadcast(ranges), "part")
            .select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"), "n_words"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, **settings) -> DataFrame:
    """The rows of ``docs`` that ``importance_scores`` draws, all columns as
    they are.  Rows that share an id are drawn together."""
    drawn = (importance_scores(docs, target, percent, **settings).where("rank is not null")
             .select(F.col("doc_id").alias("__drawn")).distinct())
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["__drawn"]), "left_semi")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, score and rank of every document against the benchmark texts."""
    docs, target = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return importance_scores(docs, target)
