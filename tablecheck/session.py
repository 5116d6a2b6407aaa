"""Session settings and durable working folders.

Everything the library writes for its own use (reports by default, streaming
progress, merge tables, graph checkpoints) lives under the shared folder the
cluster names in ``spark.checkpoint.dir``.  The library reads that setting
from the session and never falls back to a machine-local folder.
"""

from __future__ import annotations

import time
import uuid

import pyarrow.fs as pafs
from pyspark.sql import SparkSession

REPORT_DIR_CONF = "spark.tablecheck.reportDir"

# Settings the library relies on for large inputs: adaptive execution (skewed
# joins are split at run time, small shuffles coalesced) and a state store that
# keeps streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder(master: str | None = None, app_name: str = "tablecheck", **conf: str):
    """A ``SparkSession.Builder`` with the recommended settings applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach")
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    return "/".join([shared_dir(spark), "tablecheck", *parts, stamp])


def report_dir(spark: SparkSession) -> str:
    """Where reports go when the caller names no folder."""
    d = spark.conf.get(REPORT_DIR_CONF, None)
    return d.rstrip("/") if d else shared_dir(spark) + "/tablecheck/reports"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """Path of one table as a stream source: a pattern that only this table
    matches, since a stream takes a single file by pattern, not by name.  It
    holds for a table stored as one file and for a folder of parts."""
    return table_path(tables_dir, name)[:-1] + "[t]"


def path_exists(path: str) -> bool | None:
    """Whether a folder or file exists (a metadata call on the driver), or
    None when the path's filesystem cannot be opened from Python."""
    try:
        uri = "file://" + path[len("file:"):] if path.startswith("file:/") and \
            not path.startswith("file://") else path
        fs, p = pafs.FileSystem.from_uri(uri) if "://" in uri else (pafs.LocalFileSystem(), uri)
        return fs.get_file_info(p).type != pafs.FileType.NotFound
    except Exception:  # unknown scheme or missing filesystem support
        return None
