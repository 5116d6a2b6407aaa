"""Shift-resistant fingerprints of documents.

Text is cut where its own content says so: a gear hash runs over the bytes and
a cut falls where some of its bits are zero.  Cuts are normalised towards an
even chunk size, as more bits must be zero before that size than after it.  An
insertion or replaced part only changes the chunks it touches.  A fingerprint
is the set of chunk digests with their lengths; how alike two texts are is the
length of their shared chunks in proportion to the smaller text (containment).
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.tasks import require, ship_package, text_column
from tablecheck.llm.word_hashes import mix

_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)
#: Chunk sizes in bytes: none below the least, easy cuts from the even size on,
#: and a cut after each stretch of the greatest size without any.
LEAST, EVEN, GREATEST = 4, 12, 256
#: Text bytes in one range of ids, about, and ranges at most.  A range is read as
#: a stream, so larger ones need no more memory; fewer keep what the driver plans small.
RANGE_BYTES, MOST_RANGES = 16 << 20, 50_000
# The gear hash shifts by one bit a byte, so these bits depend on 16 bytes.
_EASY, _HARD = np.uint32(0b111 << 12), np.uint32(0b11111 << 11)


def _cuts(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of one text."""
    n = len(data)
    h = _GEAR[data]
    for shift in (1, 2, 4, 8):  # sum of the last 16 gears, each shifted by its age
        h[shift:] = h[shift:] + (h[:-shift] << np.uint32(shift))
    easy = np.flatnonzero((h & _EASY) == 0) + 1
    stops = np.concatenate([[0], easy, [n]])
    gaps = np.diff(stops) // GREATEST
    if gaps.any():
        at = np.repeat(stops[:-1], gaps)
        step = np.arange(len(at)) - np.repeat(np.cumsum(gaps) - gaps, gaps) + 1
        easy = np.union1d(easy, at + step * GREATEST)
    easy = easy[easy < n]
    hard = easy[(h[easy - 1] & _HARD) == 0]
    # From every possible cut, the next one: a hard one soon, else an easy one.
    from_ = np.concatenate([[0], easy])
    soon = np.concatenate([hard, [n]])[np.searchsorted(hard, from_ + LEAST)]
    late = np.concatenate([easy, [n]])[np.searchsorted(easy, from_ + EVEN)]
    follow = np.searchsorted(from_, np.where(soon < from_ + EVEN, soon, late)).tolist()
    k, taken, last = 0, [], len(from_)
    while (k := follow[k]) < last:
        taken.append(k)
    return np.concatenate([from_[taken], [n]]) if taken else np.array([n])


def chunk_set(text: bytes) -> np.ndarray:
    """The distinct chunks of a text, sorted: 48-bit numbers with a digest and,
    in the low 12 bits, the chunk's length."""
    if not text:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(text, np.uint8)
    ends = _cuts(data)
    starts = np.concatenate([[0], ends[:-1]])
    lengths = ends - starts
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    digests = mix(np.add.reduceat((data + np.uint64(1)) * _PLACE_VALUES[place], starts))
    return np.unique((digests >> np.uint64(28) << np.uint64(12)) | lengths.astype(np.uint64))


_PLACE_VALUES = mix(np.arange(1, 2 * GREATEST + 1, dtype=np.uint64)) | np.uint64(1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Length of the shared chunks over that of the smaller set, 0 to 1; two
    empty texts are alike, an empty and another text are not."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    shared = np.intersect1d(a, b, assume_unique=True)
    return _length(shared) / min(_length(a), _length(b))


def _length(chunks: np.ndarray) -> int:
    return int((chunks & np.uint64(0xFFF)).sum())


def written(chunks: np.ndarray) -> str:
    """A fingerprint as text: 12 hexadecimal digits per chunk, in order."""
    return chunks.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes().hex()


def read(fingerprint: str) -> np.ndarray:
    """The chunk set of a written fingerprint."""
    digits = np.frombuffer(bytes.fromhex(fingerprint), np.uint8).reshape(-1, 6)
    return np.pad(digits, ((0, 0), (2, 0))).view(">u8").ravel().astype(np.uint64)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_chars`` and ``fingerprint``.  A null or empty
    text has the empty fingerprint; equal texts have equal ones."""
    require(docs, "doc_id", "text")
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([written(chunk_set(t.encode())) for t in texts], pa.string())],
                ["doc_id", "n_chars", "fingerprint"])

    return docs.select("doc_id", text_column(docs).alias("text")).mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_chars long, fingerprint string")


def _edited(text: str, following: str) -> str:
    """The text with its second half replaced by as much of the next one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


_OUT = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def _compare(text: str, chunks: np.ndarray, following: str, next_chunks: np.ndarray) -> tuple:
    new = _edited(text, following).encode()
    changed = chunk_set(new)
    return (len(text), hashlib.sha256(new).hexdigest(), written(chunks), written(changed),
            likeness(chunks, changed), likeness(chunks, next_chunks))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare every text with the one after it.  The last row of a range is a
    copy of the first one of the next range."""
    held, ended = None, False
    for batch in batches:
        rows = []
        for i, t, copy in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "copy"))):
            if ended:  # more copies, where rows are equal in full
                break
            ended = copy
            chunks = chunk_set(t.encode())
            if held is not None:
                rows.append((held[0], *_compare(held[1], held[2], t, chunks)))
            held = (i, t, chunks)
        types = [batch.schema.field("doc_id").type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             [str(k) for k in range(len(types))])


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """How stable fingerprints are under edits: every text is compared with an
    edited form of itself, whose last half comes from the next document in
    descending order of id (the last one is followed by the first), and with
    that next document.

    Per row: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  Null texts are
    empty; rows with equal ids follow each other by text; null ids come last.

    The texts are shuffled once, into ranges of ids.  The first text of each
    range is copied to the end of the range before.
    """
    require(docs, "doc_id", "text")
    ship_package(docs.sparkSession)
    text = text_column(docs)
    # In the order of these two numbers; the second splits a range of equal ids.
    rows = docs.select("doc_id", text.alias("text"), F.coalesce(-F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("a"),
                       F.xxhash64(text).alias("b"))
    size, count, least = rows.agg(F.sum(F.octet_length("text")), F.count(F.lit(1)), F.min(F.struct("a", "b"))).first()
    ranges = max(1, min(-(-(size or 0) // RANGE_BYTES), MOST_RANGES))
    sample = sorted(map(tuple, rows.select("a", "b").sample(min(1.0, 20 * ranges / max(count, 1)), seed=1).collect())
                    ) if ranges > 1 else []
    # A range begins at a key that some row has, so these are the first rows of the ranges.
    cuts = sorted({sample[k * len(sample) // ranges] for k in range(1, ranges)} - {tuple(least)}) if sample else []
    before = {key: n for n, key in enumerate(cuts)} | ({tuple(least): len(cuts)} if least else {})

    @F.udf("array<int>", useArrow=True)
    def places(a: int, b: int) -> list[int]:
        own = bisect_right(cuts, (a, b))
        return [own, -1 - before[a, b]] if (a, b) in before else [own]

    spread = rows.select("doc_id", "text", "a", "b", F.explode(places("a", "b")).alias("range"))
    copy = F.col("range") < 0
    placed = spread.select("doc_id", "text", "a", "b", copy.alias("copy"),
                           F.when(copy, -1 - F.col("range")).otherwise(F.col("range")).alias("range"))
    return (placed.repartitionById(len(cuts) + 1, F.col("range")).sortWithinPartitions("copy", "a", "b", "text")
            .select("doc_id", "text", "copy").mapInArrow(_neighbours, f"doc_id {dict(docs.dtypes)['doc_id']}, {_OUT}"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each."""
    return compare_neighbours(spark.read.parquet(f"{tables_dir}/documents.parquet"))
