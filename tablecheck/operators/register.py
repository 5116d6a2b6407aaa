"""A register of failures across assessment runs.

Each run's failures (dataset, row_id, error) are merged into the register's
latest snapshot with one full outer join on that key:

* a failure seen for the first time opens (``first_seen_run``);
* an open failure seen again stays open (``last_seen_run`` moves on);
* an open failure not seen any more is closed (``closed_run``);
* a closed failure seen again is reopened (``opened_run``, ``times_opened``).

Every merge writes a new numbered snapshot, which counts once it is complete;
earlier snapshots are kept as the register's history and nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablecheck.sources.commits import commit, committed, read_committed

KEY = ["dataset", "row_id", "error"]

SCHEMA = StructType([
    StructField("dataset", StringType()), StructField("row_id", LongType()),
    StructField("error", StringType()), StructField("status", StringType()),
    StructField("first_seen_run", StringType()), StructField("opened_run", StringType()),
    StructField("last_seen_run", StringType()), StructField("closed_run", StringType()),
    StructField("times_opened", LongType())])


def merge(register: DataFrame, failures: DataFrame, run_id: str) -> DataFrame:
    """The register after a run whose failures are ``failures``."""
    cur = failures.select(*KEY).distinct().withColumn("seen", F.lit(True))
    j = register.join(cur, KEY, "full_outer")
    seen = F.coalesce(F.col("seen"), F.lit(False))
    was_open = F.coalesce(F.col("status") == "open", F.lit(False))
    run = F.lit(run_id)
    return j.select(
        *KEY,
        F.when(seen, "open").otherwise("closed").alias("status"),
        F.coalesce("first_seen_run", run).alias("first_seen_run"),
        F.when(seen & ~was_open, run).otherwise(F.col("opened_run")).alias("opened_run"),
        F.when(seen, run).otherwise(F.col("last_seen_run")).alias("last_seen_run"),
        F.when(seen, F.lit(None).cast("string"))
        .when(was_open, run).otherwise(F.col("closed_run")).alias("closed_run"),
        (F.coalesce("times_opened", F.lit(0)) + F.when(seen & ~was_open, 1).otherwise(0))
        .cast("bigint").alias("times_opened"))


def latest(spark: SparkSession, register_dir: str) -> tuple[DataFrame, int]:
    """The latest snapshot and its sequence number (an empty register is -1)."""
    return read_committed(spark, register_dir, SCHEMA), max(committed(spark, register_dir), default=-1)


def record_run(spark: SparkSession, register_dir: str, failures: DataFrame,
               run_id: str) -> DataFrame:
    """Merge a run into the register at ``register_dir`` and return the new snapshot."""
    prev, seq = latest(spark, register_dir)
    commit(merge(prev, failures, run_id), register_dir, seq + 1, whole=True)
    return latest(spark, register_dir)[0]
