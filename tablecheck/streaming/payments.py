"""Vendor payments checked continuously and incrementally.

De-duplication needs every group seen so far: the streaming aggregation
keeps the smallest row id per group in the state store (update mode), and
each micro-batch writes the groups it touched to a log of changes.  The
standing result is that log folded to the smallest row id per group,
then prepared and checked like the one-shot job.  Payment-day counts are
grouped by the payment's own date with no watermark: the state is one row
per calendar day, and lines that arrive late still count in their day.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tablecheck.functions import columns as fn
from tablecheck.operators.validation import validate
from tablecheck.plans import vendor_payments as vp
from tablecheck.plans.common import load
from tablecheck.session import stream_path, work_dir
from tablecheck.sources.commits import append_changes, commit, committed, read_committed

GROUPS_SCHEMA = StructType([f for f in vp.SCHEMA.fields if f.name in vp.GROUP_KEY]
                           + [StructField("delay_micros", LongType()),
                              StructField("row_id", LongType())])


def _reader(spark: SparkSession, source_dir: str, glob: str, max_files: int | None):
    r = spark.readStream.schema(vp.SCHEMA).option("pathGlobFilter", glob)
    return r.option("maxFilesPerTrigger", max_files) if max_files else r


def kept_groups(lines: DataFrame) -> DataFrame:
    """Smallest row id per de-duplication group (batch or stream)."""
    return vp.with_delay(lines).groupBy(*vp.GROUP_KEY).agg(F.min("row_id").alias("row_id"))


def fold_groups(groups: DataFrame) -> DataFrame:
    """Kept groups, possibly repeated, each once with its smallest row id."""
    return groups.groupBy(*vp.GROUP_KEY).agg(F.min("row_id").alias("row_id"))


def first_errors_from_groups(groups: DataFrame) -> DataFrame:
    """Fold kept groups and give each its first error."""
    return validate(vp.derive(fold_groups(groups)), vp.suite()).annotated(first_only=True,
                                                             columns=vp.PREPARED_COLUMNS)


def start_payment_checks(spark: SparkSession, source_dir: str, state_dir: str,
                         glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start de-duplicating payments into the change log under ``state_dir``."""
    lines = _reader(spark, source_dir, glob, max_files_per_trigger).parquet(source_dir)
    w = (kept_groups(lines).writeStream.outputMode("update")
         .foreachBatch(append_changes(f"{state_dir}/groups", fold_groups))
         .option("checkpointLocation", f"{state_dir}/checkpoint"))
    return (w.trigger(availableNow=True) if available_now else w).start()


def standing_first_errors(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current one-error report of the payments consumed so far."""
    return first_errors_from_groups(read_committed(spark, f"{state_dir}/groups", GROUPS_SCHEMA))


def streaming_payment_checks(spark: SparkSession, tables_dir: str,
                             state_dir: str | None = None) -> DataFrame:
    """Stream the payments table through de-duplication and checks."""
    base = state_dir or work_dir(spark, "payment_stream")
    start_payment_checks(spark, stream_path(tables_dir, "vendor_payments"), base).awaitTermination()
    return standing_first_errors(spark, base)


DAY_COLUMNS = ["lines", "terms_null", "requisition_null", "terms_check"]
DAY_SCHEMA = "payment_day date, " + ", ".join(f"{c} long" for c in DAY_COLUMNS)


def fold_days(changes: DataFrame) -> DataFrame:
    """The latest counts per day: running counts only grow, so the largest."""
    return changes.groupBy("payment_day").agg(*[F.max(c).alias(c) for c in DAY_COLUMNS])


def day_counts(lines: DataFrame) -> DataFrame:
    """Lines and failing lines per code by payment date (batch or stream)."""
    per_line = vp.with_delay(lines).select(
        "payment_date", "purchase_requisition", "payt",
        F.lit(None).cast("bigint").alias("row_id"),
        fn.floor_days("delay_micros").alias("delay_days"),
        fn.term_days("payt").alias("term_days"))
    res = validate(per_line, vp.suite())
    return (res.flagged.where(F.col("payment_date").isNotNull())
            .groupBy(F.to_date("payment_date").alias("payment_day"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(res.flag("payment_terms_null")).alias("terms_null"),
                 F.count_if(res.flag("requisition_null")).alias("requisition_null"),
                 F.count_if(res.flag("payment_terms_check")).alias("terms_check")))


def failures_per_payment_day(spark: SparkSession, tables_dir: str,
                             state_dir: str | None = None) -> DataFrame:
    """Stream every payment line and count lines and failures per payment day."""
    base = state_dir or work_dir(spark, "payment_day_stream")
    source = stream_path(tables_dir, "vendor_payments")
    lines = _reader(spark, source, "*.parquet", None).parquet(source)
    (day_counts(lines).writeStream.outputMode("update")
     .foreachBatch(append_changes(f"{base}/days", fold_days))
     .option("checkpointLocation", f"{base}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return fold_days(read_committed(spark, f"{base}/days", DAY_SCHEMA))


# Incremental batches by extraction time -------------------------------------

def merge_batch(payments: DataFrame, standing_dir: str, batch_id: int,
                after: datetime | None, until: datetime | None) -> None:
    """Merge the lines extracted in (after, until] into the standing table.

    The standing table folds the kept groups of all complete batches to the
    smallest row id per group.  Running a batch twice changes nothing, and one
    that was cut off doesn't count until it is run again.  Pass only the batch's own files as
    ``payments`` when they are stored apart, so a batch reads what it holds.
    """
    cond = F.lit(True)
    # Bounds are written as text so no time zone is applied to them.
    if after is not None:
        cond = cond & (F.col("loaded_at") > F.lit(after.isoformat(sep=" ")).cast("timestamp_ntz"))
    if until is not None:
        cond = cond & (F.col("loaded_at") <= F.lit(until.isoformat(sep=" ")).cast("timestamp_ntz"))
    commit(kept_groups(payments.where(cond)), standing_dir, batch_id)


def standing_table(spark: SparkSession, standing_dir: str) -> DataFrame:
    """The one-error report over every batch merged so far."""
    return first_errors_from_groups(read_committed(spark, standing_dir, GROUPS_SCHEMA))


def incremental_payment_checks(spark: SparkSession, tables_dir: str,
                               standing_dir: str | None = None, batches: int = 4) -> DataFrame:
    """Cut the payments extracted since the last run into batches at
    approximate quantiles of ``loaded_at``, merge them in order and return the
    standing table.  A batch is named after the extraction time it reaches, in
    microseconds, so the next run continues there whatever its cuts are."""
    payments = load(spark, tables_dir, "vendor_payments", vp.SCHEMA)
    base = standing_dir or work_dir(spark, "payment_batches")
    epoch, tick = datetime(1970, 1, 1), timedelta(microseconds=1)
    done = committed(spark, base)
    after = epoch + max(done) * tick if done else None
    new = payments if after is None else payments.where(
        F.col("loaded_at") > F.lit(after.isoformat(sep=" ")).cast("timestamp_ntz"))
    qs = [i / batches for i in range(1, batches)]
    found = new.agg(F.percentile_approx("loaded_at", qs).alias("q"), F.max("loaded_at").alias("top")).first()
    for until in sorted({*(found.q or []), found.top} - {None}):
        merge_batch(payments, base, (until - epoch) // tick, after, until)
        after = until
    return standing_table(spark, base)


# Expected-result SQL (DuckDB): the streamed and batched results equal the one-shot report.
STREAMING_PAYMENT_CHECKS_SQL = vp.VENDOR_PAYMENTS_FIRST_ERROR_SQL
INCREMENTAL_PAYMENT_CHECKS_SQL = vp.VENDOR_PAYMENTS_FIRST_ERROR_SQL

FAILURES_PER_PAYMENT_DAY_SQL = """
WITH l AS (
  SELECT *, CAST(floor(date_diff('microsecond', invoice_date, payment_date) / 86400000000)
                 AS BIGINT) AS delay_days,
         CASE WHEN payt IS NULL THEN 0
              WHEN regexp_full_match(right(payt, 2), '[0-9]+') THEN CAST(right(payt, 2) AS INTEGER)
         END AS term_days
  FROM vendor_payments WHERE payment_date IS NOT NULL)
SELECT CAST(payment_date AS DATE) AS payment_day, count(*) AS lines,
       count(*) FILTER (WHERE payt IS NULL) AS terms_null,
       count(*) FILTER (WHERE purchase_requisition IS NULL) AS requisition_null,
       count(*) FILTER (WHERE delay_days = term_days) AS terms_check
FROM l GROUP BY 1
"""
