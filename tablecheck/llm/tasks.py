"""Helpers for operators whose work runs in Python inside Spark tasks."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

_SHIPPED: set[str] = set()
_HELD: list = [None, None]

#: Text bytes handled at a time inside a task; a longer text is handled alone.
SLICE_BYTES = 1 << 20


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session, as
    ``--py-files`` would, so that jobs run from any working folder."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    target = os.path.join(tempfile.mkdtemp(prefix="py-files-"), "tablecheck_package.zip")
    with zipfile.ZipFile(target, "w") as z:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def held(key: tuple, build: Callable[[], T]) -> T:
    """What ``build`` makes, once per worker and ``key``.  A worker holds one such
    object at a time, so that those of an earlier stage don't take up memory."""
    if _HELD[0] != key:
        _HELD[:] = None, None
        _HELD[:] = key, build()
    return _HELD[1]


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if the table has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def require(docs: DataFrame, *columns: str) -> None:
    """Raise ``ValueError`` when a needed column is absent."""
    if missing := [c for c in columns if c not in docs.columns]:
        raise ValueError(f"the table lacks {missing}; it has {docs.columns}")


def text_column(docs: DataFrame, column: str = "text"):
    """The text as a string, null as the empty text."""
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))


def sliced(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``limit`` text bytes, so
    that temporary arrays stay small whatever the lengths of the texts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without nulls, and each text's
    offset in them (one more offset than texts)."""
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def list_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column without nulls inside the lists, and each
    list's offset in them; a null list is empty."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return (column.flatten().to_numpy(zero_copy_only=False),
            np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))
