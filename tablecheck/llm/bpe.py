"""Byte-pair encoding of whole texts, and decoding back to text.

A piece of text starts as one symbol per byte.  The symbols form a doubly
linked list; a priority queue holds the merges that neighbours allow, by rank
and position.  A merge whose symbols have changed since it was queued is stale
and skipped.  Decoding concatenates the vocabulary strings of the ids.

Text is cut into pieces the way the tokenizer file says (byte-level splitting).
Every worker keeps the ids of frequent words and pieces at hand, in stores of
bounded size, so that only new ones are merged.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Callable, Iterator
from sys import getsizeof

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tablecheck.llm.tasks import held, require, ship_package, sliced, text_column

#: Bytes of each store of known words or pieces; a full one starts afresh.
KNOWN = 200 << 20

#: How byte-level tokenizers split text into pieces.
SPLIT = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# White space with the word after it: no piece reaches across such a boundary.
_WORDS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")


class Known(dict):
    """Results of a function of a short text, kept up to a number of bytes."""

    def __init__(self, compute: Callable[[str], bytes], size: int = KNOWN):
        super().__init__()
        self.compute, self.size, self.used = compute, size, 0

    def __missing__(self, key: str) -> bytes:
        value = self.compute(key)
        needed = getsizeof(key) + getsizeof(value) + 100  # and its place in the table
        if needed > self.size // 1000:
            return value
        if self.used + needed > self.size:
            self.clear()
            self.used = 0
        self.used += needed
        self[key] = value
        return value


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes stand for themselves, the others for the characters
    from code point 256 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def merge(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Apply merges, lowest rank first and leftmost among equals, until no
    neighbours can merge.  ``merges`` gives rank and new symbol of a pair."""
    n = len(symbols)
    queue = [(*found, i) for i in range(n - 1)
             if (found := merges.get((symbols[i], symbols[i + 1])))]
    if not queue:
        return symbols
    heapq.heapify(queue)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while queue:
        rank, new, i = heapq.heappop(queue)
        j = after[i]
        if symbols[i] < 0 or j >= n or merges.get((symbols[i], symbols[j])) != (rank, new):
            continue
        symbols[i], symbols[j] = new, -1
        j = after[i] = after[j]
        if j < n:
            before[j] = i
            if found := merges.get((new, symbols[j])):
                heapq.heappush(queue, (*found, i))
        h = before[i]
        if h >= 0 and (found := merges.get((symbols[h], new))):
            heapq.heappush(queue, (*found, h))
    return [s for s in symbols if s >= 0]


class BytePairCoder:
    """Encoder and decoder for a byte-level tokenizer file."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model, steps = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or steps.get("type") != "ByteLevel" or spec["normalizer"] \
                or steps.get("add_prefix_space") or not steps.get("use_regex", True):
            raise ValueError(f"{tokenizer_file} is no plain byte-level BPE tokenizer")
        vocabulary = model["vocab"]
        characters = byte_characters()
        byte_of = {c: b for b, c in enumerate(characters)}
        self.start = [vocabulary[c] for c in characters]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
                       for rank, (a, b) in enumerate(pairs)}
        self.strings = {i: bytes(byte_of[c] for c in s) for s, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings |= {i: s.encode() for s, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.parts = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
        self.pieces = Known(self._piece)
        self.words = Known(self._word)
        self.split = regex.compile(SPLIT).findall

    def _piece(self, piece: str) -> bytes:
        start = self.start
        return np.array(merge([start[b] for b in piece.encode()], self.merges), "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(word)))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if self.parts is None or not self.parts.search(text):
            return b"".join(map(self.words.__getitem__, _WORDS.findall(text)))
        return b"".join(np.array([self.special[part]], "<u4").tobytes() if part in self.special
                        else b"".join(map(self.words.__getitem__, _WORDS.findall(part)))
                        for part in self.parts.split(text))

    def decode(self, ids: bytes) -> str:
        """The text of ids in the form that ``encode`` returns."""
        found = map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(found).decode("utf-8", "replace")


def coder(tokenizer_file: str) -> BytePairCoder:
    """The coder of a file, once per worker."""
    return held(("coder", tokenizer_file), lambda: BytePairCoder(tokenizer_file))


def _run(tokenizer_file: str, digest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = coder(tokenizer_file)
        for batch in sliced(batches):
            count, ids, decoded = [], [], []
            for text in batch.column("text").to_pylist():
                found = c.encode(text)
                back = c.decode(found)
                count.append(len(found) // 4)
                ids.append(hashlib.sha256(found).hexdigest() if digest
                           else np.frombuffer(found, "<u4").astype(np.int32))
                decoded.append(hashlib.sha256(back.encode()).hexdigest() if digest else back)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count, pa.int64()),
                 pa.array(ids, pa.string() if digest else pa.list_(pa.int32())),
                 pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])
    return run


def encode_documents(docs: DataFrame, tokenizer_file: str, digest: bool = False) -> DataFrame:
    """Per row: ``doc_id``, ``n_tokens``, ``ids`` and ``decoded``, the text
    that the ids give back; with ``digest`` the SHA-256 of both instead (ids as
    little-endian unsigned 32-bit integers).

    Special tokens written out in a text get their own id.  A null text is
    empty and has no tokens.  Rows are independent, so repeated rows and ids
    stay; other columns are ignored.
    """
    require(docs, "doc_id", "text")
    ship_package(docs.sparkSession)
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", text_column(docs).alias("text")).mapInArrow(
        _run(tokenizer_file, digest),
        f"doc_id {kind}, n_tokens long, ids {'string' if digest else 'array<int>'}, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    they decode to, to compare runs and tokenizers."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (encode_documents(docs, path, digest=True)
            .withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"}))
