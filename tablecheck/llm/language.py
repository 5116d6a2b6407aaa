"""Language identification with a small byte convolutional network.

The network reads windows of a fixed number of bytes.  Filters of several
widths run over the bytes, the largest response of each filter in the window
is kept, and a softmax layer turns these into a probability per language.  It
is trained with numpy on a bounded, balanced sample of labelled text and then
applied to all windows of every text in batches; a text's probabilities are
the means over its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.llm.tasks import require, ship_package, sliced, text_bytes, text_column

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width
# Windows handled at a time: their responses stay in the processor's cache.
BATCH = 128


@dataclass
class Network:
    """``tables[w][k]`` holds what byte value b adds to each filter of width w
    at its k-th place; ``dense`` maps the pooled responses to languages."""

    languages: list[str]
    tables: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of every filter in every window, and where."""
        best, places = [], []
        for table in self.tables:
            n = windows.shape[1] - len(table) + 1
            response = table[0][windows[:, :n]]
            for k in range(1, len(table)):
                response += table[k][windows[:, k:k + n]]
            at = response.argmax(axis=1)
            best.append(np.take_along_axis(response, at[:, None], 1)[:, 0])
            places.append(at)
        return np.concatenate(best, axis=1), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        best = np.concatenate([self._best(t, windows) for t in self.tables], axis=1)
        return _softmax(np.maximum(best, 0) @ self.dense + self.bias)

    @staticmethod
    def _best(table: np.ndarray, windows: np.ndarray) -> np.ndarray:
        n = windows.shape[1] - len(table) + 1
        response = table[0].take(windows[:, :n], axis=0, mode="clip")
        for k in range(1, len(table)):
            response += table[k].take(windows[:, k:k + n], axis=0, mode="clip")
        return response.max(axis=1)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into windows, the last one of each filled up with zeros, and
    the number of windows of each text (none for an empty one)."""
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    first = (np.cumsum(counts) - counts) * WINDOW
    out = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    out[np.arange(len(data)) + np.repeat(first - offsets[:-1], lengths)] = data
    return out.reshape(-1, WINDOW), counts


def train(texts: list[str], languages: list[str], epochs: int = 8, seed: int = 1) -> Network:
    """Train on labelled texts with Adam; the same input gives the same network."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    column = pa.array(texts, pa.string())
    windows, counts = cut_windows(*text_bytes(column))
    truth = np.repeat([names.index(x) for x in languages], counts)
    sizes = FILTERS * len(WIDTHS)
    net = Network(names, [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                  rng.normal(0, 0.1, (sizes, len(names))).astype(np.float32),
                  np.zeros(len(names), np.float32))
    parts = [*net.tables, net.dense, net.bias]
    first, second = ([np.zeros_like(p) for p in parts] for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for rows in np.array_split(order, max(1, len(order) // 128)):
            x = windows[rows]
            raw, places = net.pooled(x)
            hidden = np.maximum(raw, 0)
            error = _softmax(hidden @ net.dense + net.bias)
            error[np.arange(len(rows)), truth[rows]] -= 1
            error /= len(rows)
            back = (error @ net.dense.T) * (raw > 0)
            slopes = []
            for i, (table, at) in enumerate(zip(net.tables, places)):
                slope = np.zeros_like(table)
                for k in range(len(table)):
                    byte = np.take_along_axis(x, at + k, axis=1)
                    np.add.at(slope[k], (byte, np.arange(FILTERS)),
                              back[:, i * FILTERS:(i + 1) * FILTERS])
                slopes.append(slope)
            slopes += [hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, v in zip(parts, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def sample_labelled(docs: DataFrame, per_language: int) -> DataFrame:
    """Up to ``per_language`` rows of each language, those with the smallest
    hashes of id and text: ``lang`` and a stretch of 512 characters from
    anywhere in the text.

    Rows are counted per language first.  Only hashes below a limit, which about
    four times as many rows meet as are wanted, are then ranked, so what one task
    sorts does not grow with the corpus.
    """
    labelled = docs.where("lang is not null")
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    pick = F.xxhash64("doc_id", "text")
    start = (F.pmod(pick, F.greatest(F.length("text") - 511, F.lit(1))) + 1).cast("int")
    share = pick / 2.0**64 + 0.5
    rows = (labelled.withColumn("pick", pick)
            # One row per language, of which the network holds a column each.
            .join(F.broadcast(counts), "lang")
            .where((share * F.col("rows") <= 4 * per_language + 100) & F.col("text").rlike("\\p{L}"))
            .select("lang", "pick", F.substring("text", start, F.lit(512)).alias("text")))
    order = Window.partitionBy("lang").orderBy("pick", "text")
    return (rows.withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= per_language).select("lang", "text"))


def _predict(net: Network | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, limit=1 << 17):
            names = ["und"] * batch.num_rows
            score = np.zeros(batch.num_rows)
            if net is not None:
                windows, counts = cut_windows(*text_bytes(batch.column("text")))
                some = np.flatnonzero(counts)
                if len(some):
                    each = np.concatenate([net.probabilities(windows[i:i + BATCH])
                                           for i in range(0, len(windows), BATCH)])
                    mean = np.add.reduceat(each, (np.cumsum(counts) - counts)[some]) / counts[some, None]
                    for row, best, p in zip(some.tolist(), mean.argmax(1).tolist(), mean.max(1)):
                        names[row], score[row] = net.languages[best], p
                for row, text in enumerate(batch.column("text").to_pylist()):
                    if not any(map(str.isalpha, text)):
                        names[row], score[row] = "und", 0.0
            rest = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, rest), pa.array(names), pa.array(np.minimum(score, 1.0))],
                [*rest, "lang_pred", "score"])
    return run


def identify_language(docs: DataFrame, held_out: Column, per_language: int = 400) -> DataFrame:
    """Per row: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, the mean
    probability of that language.

    The network learns from rows that are not ``held_out`` and have a ``lang``,
    at most ``per_language`` of each language.  A text that is null or has no
    letter is ``und`` with score 0, as is every text when there is nothing to
    learn from.  Of languages equally likely, the first in alphabetical order
    is given.  Rows are independent; other columns are ignored.
    """
    require(docs, "doc_id", "text", "lang")
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", "lang", text_column(docs).alias("text"),
                       F.coalesce(held_out, F.lit(True)).alias("held_out"))
    known = sample_labelled(rows.where("not held_out"), per_language).toPandas()
    known = known.sort_values(["lang", "text"])
    net = train(known.text.tolist(), known.lang.tolist()) if len(known) else None
    kind = dict(docs.dtypes)["doc_id"]
    return rows.select("doc_id", "held_out", "text").mapInArrow(
        _predict(net), f"doc_id {kind}, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents, chosen
    by a checksum of the id, is held out from training to measure accuracy."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return identify_language(docs, fold == 0)
