"""Removing passages that occur earlier in the corpus.

A window of ``length`` consecutive words is a repeat when the same words also
start earlier: in a document with a smaller id, or earlier in the same
document.  Every word that a repeated window covers is removed.

Repeated windows are found level by level.  Half-length windows are counted
first; only full-length windows around a repeated half-length one can be
repeated themselves, so only those are compared.  Of the half-length windows
inside a full-length one, the one with the smallest hash stands for it (equal
windows choose the same one), which leaves about one in six to count.

Both levels are grouped by hash with partial aggregation, so a passage that a
third of all documents share is reduced in every task before it is shuffled,
and no group is ever gathered: what returns to a document is only which of its
windows are unique, or are the first of their kind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablecheck.llm.tasks import list_column, require, ship_package, sliced, text_column
from tablecheck.llm.word_hashes import Words, words_of
from tablecheck.session import ensure_checkpoint_dir

_PLACE_BITS = np.uint64(28)
_PLACES = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)


def _standing_in(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first words of all full-length windows, and for each the word at
    which the half-length window that stands for it begins."""
    starts = words.inside(length)
    half = length // 2
    low = (words.windows(half) & ~_PLACES)
    low |= np.arange(len(low), dtype=np.uint64)
    span, best = 1, low
    while span * 2 <= length - half + 1:  # smallest of 2, 4, 8 ... neighbours
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    rest = length - half + 1 - span
    if rest:
        best = np.minimum(best[:-rest], best[rest:])
    return starts, (best[starts] & _PLACES).astype(np.int64)


def _tag(words: Words) -> np.ndarray:
    """16 bits of each text's content, above the word numbers: keeps apart
    texts that share a document id."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes, dtype=np.uint64)])
    return ((total[words.bounds[1:]] - total[words.bounds[:-1]]) >> np.uint64(48)).astype(np.int64) << 40


def _half_windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words = words_of(batch.column("text"))
            chosen = np.unique(_standing_in(words, length)[1])
            text = words.text_of(chosen)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.windows(length // 2)[chosen].view(np.int64)),
                 batch.column("id").take(pa.array(text)),
                 pa.array(chosen - words.bounds[text] + _tag(words)[text])],
                ["hash", "id", "place"])
    return run


def _candidates(batch: pa.RecordBatch, length: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words, and the full-length windows whose half-length stand-in is
    repeated somewhere: first word, text and hash of each."""
    words = words_of(batch.column("text"))
    starts, chosen = _standing_in(words, length)
    text = words.text_of(starts)
    places, bounds = list_column(batch.column("unique_places"))
    owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
    unique = np.zeros(len(words.hashes) + 1, bool)
    same = (places >> 40 << 40) == _tag(words)[owner]
    at = words.bounds[owner] + (places & ((1 << 40) - 1))
    unique[at[same]] = True
    keep = ~unique[chosen]
    starts, text = starts[keep], text[keep]
    return words, starts, text, words.windows(length)[starts]


def _first_in_text(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each window is the first of its kind in its own text."""
    order = np.lexsort((np.arange(len(text)), hashes, text))
    new = np.ones(len(text), bool)
    new[1:] = (text[order][1:] != text[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])
    first = np.empty(len(text), bool)
    first[order] = new
    return first


def _full_windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            _, _, text, hashes = _candidates(batch, length)
            first = _first_in_text(text, hashes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[first].view(np.int64)),
                 batch.column("id").take(pa.array(text[first]))], ["hash", "id"])
    return run


def _removal(length: int, form: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words, starts, text, hashes = _candidates(batch, length)
            own, bounds = list_column(batch.column("first_hashes"))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            both = np.concatenate([own.astype(np.int64).view(np.uint64), hashes])
            # Not the first in its own text, or first there but first of all elsewhere.
            elsewhere = _first_in_text(np.concatenate([owner, text]), both)[len(own):]
            repeat = ~_first_in_text(text, hashes) | elsewhere
            cover = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(cover, starts[repeat], 1)
            np.add.at(cover, starts[repeat] + length, -1)
            gone = np.cumsum(cover)[:-1] > 0
            yield _kept(batch, words, gone, form)
    return run


def _kept(batch: pa.RecordBatch, words: Words, gone: np.ndarray, form: str) -> pa.RecordBatch:
    """What stays of each text, as ``form`` asks: its words, their ``digest``,
    or the whole ``text``, which is left as it is where nothing is removed."""
    counts = np.diff(words.bounds)
    total = np.concatenate([[0], np.cumsum(gone)])
    removed = total[words.bounds[1:]] - total[words.bounds[:-1]]
    raw = words.data.tobytes()
    kept = []
    for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
        if form != "digest" and not removed[i]:
            kept.append(batch.column("text")[i].as_py() if form == "text" else None)
            continue
        stay = np.flatnonzero(~gone[a:b]) + a
        joined = b" ".join([raw[s:e] for s, e in zip(words.starts[stay].tolist(),
                                                     words.ends[stay].tolist())])
        kept.append(hashlib.sha256(joined).hexdigest() if form == "digest" else joined.decode())
    return pa.RecordBatch.from_arrays(
        [batch.column("rest"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
         pa.array(kept, pa.string())], ["rest", "n_words", "n_removed", "kept"])


def _judged(docs: DataFrame, rest: list[Column], length: int, form: str) -> DataFrame:
    """``rest`` as a struct, ``n_words``, ``n_removed`` and ``kept`` per row."""
    if length < 2:
        raise ValueError("length must be at least 2 words")
    require(docs, "doc_id", "text")
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("id"),
                        F.struct(*rest).alias("rest"), text_column(docs).alias("text"))
    unique = (texts.select("id", "text")
              .mapInArrow(_half_windows(length), "hash long, id long, place long")
              .groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"),
                                   F.min("place").alias("place"))
              .where("n = 1")
              .groupBy("id").agg(F.collect_list("place").alias("unique_places"))).checkpoint()
    marked = texts.join(unique, "id", "left")
    # Both uses of ``marked`` read the same columns, so the texts are shuffled once.
    first = (marked.mapInArrow(_full_windows(length), "hash long, id long")
             .groupBy("hash").agg(F.min("id").alias("id"))
             .groupBy("id").agg(F.collect_list("hash").alias("first_hashes")))
    schema = StructType([texts.schema["rest"], *(StructField(n, LongType()) for n in ("n_words", "n_removed")),
                         StructField("kept", StringType())])
    return marked.join(first, "id", "left").mapInArrow(_removal(length, form), schema)


def remove_repeated_passages(docs: DataFrame, length: int = 20, digest: bool = False) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the words that stay joined by one space.

    ``kept`` is null where nothing is removed, as the text then stays as it
    is; with ``digest`` it is the SHA-256 of the kept words of every row
    instead.  A null or empty text has no words.  Rows with equal ids are
    judged alike: none of them is earlier than the other.  A null id comes
    before all others.  Other columns are ignored.
    """
    found = _judged(docs, [F.col("doc_id")], length, "digest" if digest else "words")
    return found.select("rest.doc_id", "n_words", "n_removed", "kept")


def strip_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, judged as in
    ``remove_repeated_passages``.  Texts without any stay as they are, a text
    that repeats others in full becomes empty, and no row is dropped."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    missing = F.col("text").isNull().alias("__missing")
    found = _judged(docs, [missing, *others], length, "text")
    return found.select(*[F.when(~F.col("rest.__missing"), F.col("kept")).alias(c) if c == "text"
                          else F.col(f"rest.`{c}`") for c in docs.columns])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document because a passage of 20 words or more
    occurs earlier in the corpus."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_passages(docs, digest=True).withColumnRenamed("kept", "kept_sha256")
