"""Packing tokenised documents into training sequences.

Documents are tokenised in one pass over the texts; only the lengths of their
pieces are then dealt out over the tasks.  Each task fills sequences by vector
best fit: a sequence has a capacity of tokens, of documents and of attention
cost (the sum of squared piece lengths), and a piece goes where every capacity
suffices and the weighted remainder is best.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.bpe import KNOWN, Known, byte_characters
from tablecheck.llm.tasks import held, require, ship_package, sliced, text_column
from tablecheck.session import ensure_checkpoint_dir

#: Pieces that one task packs; every task leaves about one sequence part-filled.
PIECES_PER_TASK = 10_000

_BLANK = re.compile(r"[ \n\t\r]+")
_CHARACTERS = byte_characters()
#: How word-level tokenizer files (lower case, white space dropped) split words.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each measure weighs when a piece
    chooses among sequences.  ``by`` is ``norm`` (the least weighted remainder
    left after the piece) or ``dot`` (the largest weighted product of piece
    and remainder)."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    # Documents and attention only decide between equal remainders of tokens.
    weights: tuple[float, float, float] = (1.0, 1e-8, 1e-8)
    by: str = "norm"


class WordEncoder:
    """Encodes texts with a tokenizer that joins no characters across white
    space, as little-endian 32-bit ids.

    Words are normalised and split here and the tokenizer's model is asked
    only for pieces not met before, which is many times faster than encoding
    every text from scratch.  Texts that write out a special token go through
    the tokenizer as a whole.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Most different words occur once, so larger stores would hold little more of use.
        self.pieces, self.words = Known(self._piece, KNOWN // 8), Known(self._word, KNOWN // 2)

    def _piece(self, piece: str) -> bytes:
        mapped = "".join([_CHARACTERS[b] for b in piece.encode()])
        return b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(mapped)])

    def _word(self, word: str) -> bytes:
        word = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        if word.isalpha():  # one piece, which is kept as a word already
            return self.pieces.get(word) or self._piece(word)
        return b"".join(map(self.pieces.__getitem__, _PIECES(word)))

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.words.__getitem__, _BLANK.split(text)))


def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of a file, once per worker."""
    return held(("words", tokenizer_file), lambda: WordEncoder(tokenizer_file))


def _cut(tokenizer_file: str, end_id: int, size: int):
    end, step = np.array([end_id], "<u4").tobytes(), 4 * size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_file).encode
        for batch in sliced(batches):
            rows, number, length, crc = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = encode(text) + end
                for k, at in enumerate(range(0, len(ids), step)):
                    piece = ids[at:at + step]
                    rows.append(row)
                    number.append(k)
                    length.append(len(piece) // 4)
                    crc.append(zlib.crc32(piece))
            number = np.array(number, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), pa.array(number, pa.int32()),
                 pa.array(number * size), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there, longest pieces first.

    Only sequences that can still take the shortest piece stay open.  Raises
    ``ValueError`` for a piece that no empty sequence can hold.
    """
    if len(lengths) and (lengths.max() > capacity.tokens or capacity.documents < 1
                         or int(lengths.max()) ** 2 > capacity.attention):
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights, float)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.empty((3, len(lengths)))  # of the open sequences
    name = np.empty(len(lengths), np.int64)
    opened = used = 0
    shortest = lengths.min(initial=capacity.tokens)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = float(lengths[i])
        need = np.array([size, 1.0, size * size])
        at = -1
        if opened:
            rest = left[:, :opened] - need[:, None]
            fits = np.flatnonzero(rest.min(axis=0) >= 0)
            if len(fits):
                if capacity.by == "norm":
                    at = fits[np.argmin(weights @ (rest[:, fits] / full[:, None]) ** 2)]
                else:
                    at = fits[np.argmax((weights * need / full) @ (left[:, fits] / full[:, None]))]
        if at < 0:
            at, opened = opened, opened + 1
            left[:, at], name[at] = full, used
            used += 1
        sequence[i], offset[i] = name[at], capacity.tokens - left[0, at]
        left[:, at] -= need
        if left[0, at] < shortest or left[1, at] < 1 or left[2, at] < shortest**2:
            opened -= 1
            left[:, at], name[at] = left[:, opened], name[opened]
    return sequence, offset


def _fill(capacity: Capacity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            pieces = pa.Table.from_batches(batches)
            sequence, offset = best_fit(pieces.column("length").to_numpy(), capacity)
            sequence += TaskContext.get().partitionId() << 32
            yield from (pieces.append_column("sequence_id", pa.array(sequence))
                        .append_column("offset", pa.array(offset)).to_batches())
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: Capacity = Capacity(),
                   end_id: int = 0) -> DataFrame:
    """Pack every document into sequences: one row per piece with ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``.

    A document is its token ids and ``end_id``; only one longer than a
    sequence is cut.  A null or empty text is the end id alone.  Rows with
    equal ids, or equal in full, are packed each for itself; a null id is
    kept.  Other columns are ignored.
    """
    require(docs, "doc_id", "text")
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    kind = dict(docs.dtypes)["doc_id"]
    columns = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    pieces = (docs.select("doc_id", text_column(docs).alias("text"))
              .mapInArrow(_cut(tokenizer_file, end_id, capacity.tokens), columns)).checkpoint()
    tasks = -(-pieces.count() // PIECES_PER_TASK)
    return (pieces.repartition(max(1, tasks))
            .mapInArrow(_fill(capacity), f"{columns}, sequence_id long, offset long"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
