"""Tables that grow by whole writes.

Each write has a folder of its own, and a small marker written last makes it
count.  A write that was cut off has no marker: readers don't see it, and it can be
repeated.  A number that is written again replaces the earlier write of that
number.  A ``whole`` write replaces everything before it, as a snapshot or to gather
many small writes in one.  Files are never removed, so that readers of an earlier
state can finish.  A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tablecheck.session import path_exists

_MARKER = "place long, number long, folder string, whole boolean"
#: Writes that are gathered in one when there are more.
GATHER_AFTER = 100


def _markers(spark: SparkSession, path: str) -> list[Row]:
    """The markers in the order in which they were written."""
    if path_exists(f"{path}/commits") is False:
        return []
    try:
        return sorted(spark.read.schema(_MARKER).json(f"{path}/commits").collect())
    except Exception as e:  # the filesystem could not be asked above
        if "PATH_NOT_FOUND" in str(e):
            return []
        raise


def commit(rows: DataFrame, path: str, number: int, whole: bool = False) -> None:
    """Write the rows as the table's write ``number``."""
    spark, folder = rows.sparkSession, f"{number}-{uuid.uuid4().hex}"
    rows.write.parquet(f"{path}/data/{folder}")
    place = max((m.place for m in _markers(spark, path)), default=0) + 1
    (spark.createDataFrame([(place, number, folder, whole)], _MARKER).coalesce(1)
     .write.mode("append").json(f"{path}/commits"))


def committed(spark: SparkSession, path: str) -> set[int]:
    """The numbers of all complete writes."""
    return {m.number for m in _markers(spark, path)}


def _current(spark: SparkSession, path: str) -> list[str]:
    """Folders that hold the table now."""
    current: dict[tuple, str] = {}
    for m in _markers(spark, path):
        if m.whole:
            current.clear()
        current[m.number, m.whole] = f"{path}/data/{m.folder}"
    return list(current.values())


def read_committed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows of all complete writes; none before the first."""
    folders = _current(spark, path)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def append_changes(path: str, fold: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each micro-batch's changed rows
    to the table at ``path``.  ``fold`` reduces the rows to the latest per key;
    it is applied now and then so that readers don't meet ever more files."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        commit(batch, path, epoch_id)
        spark = batch.sparkSession
        if len(_current(spark, path)) > GATHER_AFTER:
            commit(fold(read_committed(spark, path, batch.schema)), path, epoch_id, whole=True)
    return write
