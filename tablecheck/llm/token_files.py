"""Counting the documents and tokens of flat token files.

A flat token file holds nothing but token ids of a fixed width, with an
end-of-document id after each document, and no index.  Files are read in
blocks; numpy finds the end ids of a block in one vectorised search.  A prefix
scan over the blocks of each file then tells every block how many documents
end before it and where the one that reaches into it began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.llm.tasks import ship_package
from tablecheck.session import ensure_checkpoint_dir


def open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return pafs.FileSystem.from_uri(path)


def _search(end_id: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, path = open_folder(row["path"])
                with fs.open_input_file(path) as f:
                    f.seek(row["at"])
                    data = f.read(row["size"])
                ids = np.frombuffer(data, f"<u{width}", len(data) // width)
                ends = np.flatnonzero(ids == end_id) + row["at"] // width
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]]), pa.array([row["at"]], pa.int64()),
                     pa.array([row["at"] // width + len(ids)], pa.int64()),
                     pa.array([ends], pa.list_(pa.int64()))], ["path", "at", "until", "ends"])
    return run


def count_tokens(spark: SparkSession, folder: str, end_id: int, width: int = 2,
                 block_bytes: int = 4 << 20) -> DataFrame:
    """One row per document of all files in ``folder``: ``path``, ``document``
    (from 0 in each file), ``start`` (its first token's place in the file),
    ``n_tokens`` without the end id, and ``complete``.

    Tokens after a file's last end id form a document that is not complete.
    Two end ids in a row enclose an empty document.  Empty files have none; a
    last piece of a file that is shorter than one token is ignored.
    """
    if width not in (1, 2, 4, 8) or block_bytes % width:
        raise ValueError("width must be 1, 2, 4 or 8 bytes and divide the size of a block")
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long")))
    blocks = files.select("path", "length", starts.alias("at")).select(
        "path", "at", F.least(F.lit(block_bytes), F.col("length") - F.col("at")).alias("size"))
    found = (blocks.repartition("path", "at")
             .mapInArrow(_search(end_id, width), "path string, at long, until long, ends array<long>")
             ).checkpoint()
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    scan = (found.select("path", "at", "until", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
            .select("path", "at", "until", "n", "last",
                    F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
                    (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("begun")))
    ended = (found.select("path", "at", "ends").join(scan.select("path", "at", "earlier", "begun"), ["path", "at"])
             .select("path", "earlier", "begun", "ends", F.posexplode("ends").alias("k", "end"))
             .withColumn("start", F.when(F.col("k") == 0, F.col("begun"))
                         .otherwise(F.get("ends", F.col("k") - 1) + 1))
             .select("path", (F.col("earlier") + F.col("k")).alias("document"), "start",
                     (F.col("end") - F.col("start")).alias("n_tokens"), F.lit(True).alias("complete")))
    rest = (scan.groupBy("path").agg(F.sum("n").alias("document"), (F.coalesce(F.max("last"), F.lit(-1)) + 1)
                                     .alias("start"), F.max("until").alias("until"))
            .where("until > start")
            .select("path", "document", "start", (F.col("until") - F.col("start")).alias("n_tokens"),
                    F.lit(False).alias("complete")))
    return ended.unionByName(rest)
