"""Failures per period, kept across runs, to see whether the data gets better."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.operators.validation import ValidationResult
from tablecheck.plans import payroll, sport_events, trial_balance, vendor_payments
from tablecheck.plans.common import load, with_dataset
from tablecheck.plans.quarantine import kept_payments
from tablecheck.session import work_dir
from tablecheck.sources.commits import append_changes, committed, read_committed

# One row per dataset and period of a run; ``failed`` holds failing rows per code.
_COUNTS = "dataset string, period long, total_rows long, failed map<string,long>, run long"


def _month(date: str) -> Column:
    return (F.year(date) * 100 + F.month(date)).cast("long")


def period_counts(res: ValidationResult, period: Column) -> DataFrame:
    """Rows per period, and failing rows per code in one map."""
    failed = F.map_from_arrays(F.array(*[F.lit(c) for c in res.codes]), F.array(*[F.count_if(res.flag(c)) for c in res.codes]))
    return res.flagged.groupBy(period.alias("period")).agg(F.count(F.lit(1)).alias("total_rows"), failed.alias("failed"))


def latest_counts(counts: DataFrame) -> DataFrame:
    """Each period as the last run that had rows of it counted them."""
    return (counts.groupBy("dataset", "period").agg(F.max_by(F.struct("total_rows", "failed", "run"), "run").alias("c"))
            .select("dataset", "period", "c.*"))


def trend(counts: DataFrame) -> DataFrame:
    """One row per dataset, period and code that the dataset ever failed, with
    the change of the failing share since the period before (null for the first
    period and for rows without a date)."""
    codes = (counts.select("dataset", F.explode("failed").alias("error", "n")).where(F.col("n") > 0)
             .select("dataset", "error").distinct())
    rows = counts.join(codes, "dataset").select(
        "dataset", "period", "error", "total_rows", F.coalesce(F.try_element_at("failed", "error"), F.lit(0)).alias("failed_rows"))
    share = F.col("failed_rows") / F.col("total_rows")
    before = F.lag("failed_share").over(Window.partitionBy("dataset", "error").orderBy(F.asc_nulls_last("period")))
    return (rows.withColumn("failed_share", share)
            .withColumn("change", F.when(F.col("period").isNotNull(), F.col("failed_share") - before)))


def quality_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Count failures per period and merge them into the history at
    ``history_dir`` (a fresh one unless named): periods that the tables hold are
    replaced, all others stay.  A run counts only once it is complete.

    The period is the month (202403) of the event's start, the pay period or the
    invoice, and the fiscal year of the trial balance."""
    payments, _ = kept_payments(load(spark, tables_dir, "vendor_payments"), ["invoice_date"])
    periods = {"sport_events": (sport_events.checks(spark, tables_dir), _month("event_start_date")),
               "trial_balance": (trial_balance.checks(spark, tables_dir), F.col("fiscal_year").cast("long")),
               "payroll": (payroll.checks(spark, tables_dir), _month("pay_period")),
               "vendor_payments": (payments, _month("kept.line.invoice_date"))}
    found = None
    for name, (res, period) in periods.items():
        part = with_dataset(period_counts(res, period), name)
        found = part if found is None else found.unionByName(part)
    path = history_dir or work_dir(spark, "quality_history")
    run = max(committed(spark, path), default=-1) + 1
    append_changes(path, latest_counts)(found.withColumn("run", F.lit(run).cast("long")), run)
    return trend(latest_counts(read_committed(spark, path, _COUNTS)))


# Expected-result SQL (DuckDB) of a first run.
_MONTH = "year({c}) * 100 + month({c})"
_ROWS_SQL = {
    "sport_events": f"SELECT row_id, {_MONTH.format(c='event_start_date')} AS period FROM sport_events",
    "trial_balance": "SELECT row_id, fiscal_year AS period FROM trial_balance",
    "payroll": f"SELECT row_id, {_MONTH.format(c='pay_period')} AS period FROM payroll",
    "vendor_payments": f"""SELECT p.row_id, {_MONTH.format(c='v.invoice_date')} AS period
        FROM ({vendor_payments.VENDOR_PAYMENTS_PREPARED_SQL}) p JOIN vendor_payments v ON v.row_id = p.row_id"""}
_FAILURES_SQL = {"sport_events": sport_events.SPORT_EVENTS_FAILURES_SQL, "trial_balance": trial_balance.TRIAL_BALANCE_FAILURES_SQL,
                 "payroll": payroll.PAYROLL_FAILURES_SQL, "vendor_payments": vendor_payments.VENDOR_PAYMENTS_FAILURES_SQL}

QUALITY_HISTORY_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS dataset, period, error, total_rows, failed_rows, failed_rows / total_rows AS failed_share,
       CASE WHEN period IS NOT NULL THEN failed_rows / total_rows - lag(failed_rows / total_rows)
            OVER (PARTITION BY error ORDER BY period NULLS LAST) END AS change
FROM (SELECT r.period, e.error, count(*) AS total_rows, count(f.row_id) AS failed_rows
      FROM ({rows}) r CROSS JOIN (SELECT DISTINCT error FROM ({_FAILURES_SQL[name]})) e
      LEFT JOIN ({_FAILURES_SQL[name]}) f ON f.row_id = r.row_id AND f.error = e.error
      GROUP BY r.period, e.error)""" for name, rows in _ROWS_SQL.items())
