"""Jobs over all five suites: the combined summary and analyses of failures.

The five suites and their datasets:

* sport_events: every event row, all codes per row;
* trial_balance: every line, counted under its first code;
* payroll: every line, all codes per row, plus failing employees for the
  account rule;
* vendor_payments: de-duplicated payments, counted under their first code;
* players (player records) and player_events (player-event pairs).
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.operators.labels import labelled
from tablecheck.operators.register import record_run
from tablecheck.operators.validation import ValidationResult, validate
from tablecheck.plans import payroll, players, sport_events, trial_balance, vendor_payments
from tablecheck.plans.common import combine_rows, load, report_path, with_dataset
from tablecheck.rules import Rule, Suite
from tablecheck.session import table_path, work_dir
from tablecheck.sources.exports import read_exports
from tablecheck.sources.tables import write_report


ASSESSMENTS: dict[str, Callable[..., DataFrame]] = {
    "sport_events": sport_events.sport_events_assessment,
    "trial_balance": trial_balance.trial_balance_assessment,
    "payroll": payroll.payroll_assessment,
    "vendor_payments": vendor_payments.vendor_payments_assessment,
    "players": players.players_assessment,
}

# How each dataset's rows are counted in summaries: under every code, or only
# under the row's first code.
FIRST_ONLY = {"sport_events": False, "trial_balance": True, "payroll": False,
              "vendor_payments": True, "players": False, "player_events": False}


CHECKS: dict[str, Callable[[SparkSession, str], ValidationResult]] = {
    "sport_events": sport_events.checks,
    "trial_balance": trial_balance.checks,
    "payroll": payroll.checks,
    "vendor_payments": vendor_payments.checks,
    "players": players.player_checks,
    "player_events": players.coverage,
}


def row_checks(spark: SparkSession, tables_dir: str,
               names: list[str] | None = None) -> dict[str, ValidationResult]:
    """The row-level checks of the named datasets (all six by default)."""
    return {n: CHECKS[n](spark, tables_dir) for n in (names or list(CHECKS))}


def combined_summary(spark: SparkSession, tables_dir: str,
                     report_dir: str | None = None, parallel: bool = True) -> DataFrame:
    """Run the five suites, write each suite's report and the combined summary
    (replacing the previous ones), and return failing rows per dataset and
    code.  The suites' jobs are submitted together from separate threads so
    small suites share the cluster.  When a suite cannot run, the others still
    write their reports, the previous combined summary stays, and an error
    names the suites that failed: a summary is complete or absent."""
    failed: dict[str, Exception] = {}

    def run(item):
        name, job = item
        try:
            s = job(spark, tables_dir, report_dir)
        except Exception as e:  # the other suites still write their reports
            failed[name] = e
            return None
        return s if "dataset" in s.columns else with_dataset(s, name)

    if parallel:
        with ThreadPoolExecutor(max_workers=len(ASSESSMENTS)) as pool:
            parts = list(pool.map(run, ASSESSMENTS.items()))
    else:
        parts = [run(item) for item in ASSESSMENTS.items()]
    if failed:
        reasons = "; ".join(f"{n}: {(str(e).strip() or repr(e)).splitlines()[0]}" for n, e in failed.items())
        raise RuntimeError(f"suites that could not run: {reasons}") from next(iter(failed.values()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    path = report_path(spark, report_dir, "combined_summary")
    out = out.select("dataset", "error", F.col("error_count").cast("bigint"))
    # A few rows per suite: the result does not depend on files that a later run replaces.
    rows = spark.createDataFrame(out.collect(), "dataset string, error string, error_count bigint")
    write_report(rows, path)
    return rows


SCHEMAS = {"sport_events": sport_events.SCHEMA, "trial_balance": trial_balance.SCHEMA, "payroll": payroll.SCHEMA,
           "vendor_payments": vendor_payments.SCHEMA, "players": players.SCHEMA}


def assessment_from_exports(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """The combined summary straight from the exports: ``tables_dir`` holds a
    folder of workbooks and CSV files for each of the five datasets.  They are
    typed and written as tables first, so that the suites read columns, not files."""
    typed = work_dir(spark, "exports")
    for name, schema in SCHEMAS.items():
        read_exports(spark, f"{tables_dir.rstrip('/')}/{name}", schema).write.parquet(table_path(typed, name))
    return combined_summary(spark, typed, report_dir)


def summary_labelled(spark: SparkSession, tables_dir: str,
                     report_dir: str | None = None) -> DataFrame:
    """The combined summary with each code's short chart label (the code
    itself when the catalogue has none).  Labels are matched by code."""
    summary = combined_summary(spark, tables_dir, report_dir)
    return labelled(summary, load(spark, tables_dir, "rule_catalog"))


def quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per dataset: rows, failing rows, failing share and the number
    of codes with at least one failure (as counted in the combined summary),
    findings about the whole table included.
    Each dataset is one aggregation over its flags; payroll adds its
    per-employee account rule."""
    out = None
    for name in CHECKS:
        if name == "player_events":  # counted without forming every pair
            line = players.coverage_counts(spark, tables_dir).select("*", (F.col("failed_rows") > 0).cast("long").alias("distinct_errors"))
        else:
            line = CHECKS[name](spark, tables_dir).scorecard(first_only=FIRST_ONLY[name])
        if name == "payroll":
            emps = (payroll.accounts_per_employee(load(spark, tables_dir, "payroll"))
                    .agg((F.count_if(F.col("iban_count") > 1) > 0).cast("bigint").alias("extra")))
            line = combine_rows(line, emps).select(
                "total_rows", "failed_rows",
                (F.col("distinct_errors") + F.col("extra")).alias("distinct_errors"))
        line = line.select(
            F.lit(name).alias("dataset"), "total_rows", "failed_rows",
            F.when(F.col("total_rows") > 0, F.col("failed_rows") / F.col("total_rows"))
            .alias("failed_share"), "distinct_errors")
        out = line if out is None else out.unionByName(line)
    return out


FAILURE_DATASETS = ["sport_events", "trial_balance", "payroll", "vendor_payments", "players"]


def error_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of codes failing on the same row, per dataset, with the rows
    failing both.  Rows are counted per set of codes first, so only distinct
    sets form pairs."""
    checks = row_checks(spark, tables_dir, FAILURE_DATASETS)
    out = None
    for name in FAILURE_DATASETS:
        res = checks[name]
        sets = (res.flagged.where(res.error_count() >= 2)
                .groupBy(F.array_sort(F.array_compact(res.error_codes())).alias("codes"))
                .agg(F.count(F.lit(1)).alias("n")))
        codes = F.col("codes")
        pairs = F.flatten(F.transform(codes, lambda a, i: F.transform(
            F.slice(codes, i + 2, F.lit(max(len(res.codes), 1))),
            lambda b: F.struct(a.alias("error_a"), b.alias("error_b")))))
        rows = (sets.select(F.explode(pairs).alias("p"), "n")
                .groupBy("p.error_a", "p.error_b").agg(F.sum("n").alias("row_count")))
        rows = with_dataset(rows, name)
        out = rows if out is None else out.unionByName(rows)
    return out


def errors_per_row_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows break exactly n codes, per dataset (clean rows give 0)."""
    checks = row_checks(spark, tables_dir, FAILURE_DATASETS)
    out = None
    for name in FAILURE_DATASETS:
        res = checks[name]
        h = (res.flagged.groupBy(res.error_count().cast("int").alias("n_errors"))
             .agg(F.count(F.lit(1)).alias("row_count")))
        h = with_dataset(h, name)
        out = h if out is None else out.unionByName(h)
    return out


def failure_examples(spark: SparkSession, tables_dir: str, per_code: int = 5) -> DataFrame:
    """Up to ``per_code`` failing rows per dataset and code (the smallest row ids).

    The limit per group is applied in every map task before the shuffle, so
    a code failing on a large share of rows ships at most ``per_code`` rows
    per task.
    """
    out = all_failures(spark, tables_dir)
    w = Window.partitionBy("dataset", "error").orderBy("row_id")
    return (out.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= per_code)
            .select("dataset", "error", "row_id"))


def custom_rule_check(spark: SparkSession, tables_dir: str, table: str = "trial_balance",
                      predicate: str = "account_type = 'Asset' AND credit_balance < 0",
                      mode: str = "forbid", code: str = "asset_with_credit") -> DataFrame:
    """Failing rows of one user-written rule: a Boolean SQL expression over the
    table's columns, with mode 'require' (false or null fails) or 'forbid'
    (true fails).  The expression sees NaN as it is.  One that does
    not resolve raises ``ValueError`` with the reason."""
    res = custom_rule_result(spark, tables_dir, table, predicate, mode, code)
    if res.unresolved:
        raise ValueError(res.unresolved[0][1])
    return res.failures()


def custom_rule_result(spark: SparkSession, tables_dir: str, table: str, predicate: str,
                       mode: str, code: str) -> ValidationResult:
    rule = Rule(code, lambda s: F.expr(predicate), mode)
    return validate(load(spark, tables_dir, table), Suite(f"custom_{table}", (rule,)), nan_as_null=False)


# Expected-result SQL (DuckDB) for the jobs above.
COMBINED_SUMMARY_SQL = f"""
SELECT 'sport_events' AS dataset, error, error_count FROM ({sport_events.SPORT_EVENTS_SUMMARY_SQL})
UNION ALL SELECT 'trial_balance', error, error_count FROM ({trial_balance.TRIAL_BALANCE_SUMMARY_SQL})
UNION ALL SELECT 'payroll', error, error_count FROM ({payroll.PAYROLL_SUMMARY_SQL})
UNION ALL SELECT 'vendor_payments', error, error_count FROM ({vendor_payments.VENDOR_PAYMENTS_SUMMARY_SQL})
UNION ALL SELECT dataset, error, error_count FROM ({players.PLAYERS_SUMMARY_SQL})
"""

SUMMARY_LABELLED_SQL = f"""
SELECT s.dataset, s.error, coalesce(c.short_label, s.error) AS label, s.error_count
FROM ({COMBINED_SUMMARY_SQL}) s LEFT JOIN rule_catalog c ON c.error_code = s.error
"""

_ALL_FAILURES_SQL = f"""
SELECT 'sport_events' AS dataset, row_id, error FROM ({sport_events.SPORT_EVENTS_FAILURES_SQL})
UNION ALL SELECT 'trial_balance', row_id, error FROM ({trial_balance.TRIAL_BALANCE_FAILURES_SQL})
UNION ALL SELECT 'payroll', row_id, error FROM ({payroll.PAYROLL_FAILURES_SQL})
UNION ALL SELECT 'vendor_payments', row_id, error FROM ({vendor_payments.VENDOR_PAYMENTS_FAILURES_SQL})
UNION ALL SELECT 'players', row_id, error FROM ({players.PLAYERS_SENTINEL_FAILURES_SQL})
"""

ERROR_COOCCURRENCE_SQL = f"""
WITH f AS ({_ALL_FAILURES_SQL})
SELECT a.dataset, a.error AS error_a, b.error AS error_b, count(*) AS row_count
FROM f a JOIN f b ON a.dataset = b.dataset AND a.row_id = b.row_id AND a.error < b.error
GROUP BY ALL
"""

ERRORS_PER_ROW_HISTOGRAM_SQL = f"""
WITH f AS ({_ALL_FAILURES_SQL}),
n AS (SELECT dataset, row_id, count(DISTINCT error) AS k FROM f GROUP BY ALL),
t AS (SELECT 'sport_events' AS dataset, count(*) AS total FROM sport_events
      UNION ALL SELECT 'trial_balance', count(*) FROM trial_balance
      UNION ALL SELECT 'payroll', count(*) FROM payroll
      UNION ALL SELECT 'vendor_payments', count(*) FROM ({vendor_payments.VENDOR_PAYMENTS_PREPARED_SQL})
      UNION ALL SELECT 'players', count(*) FROM players),
h AS (SELECT dataset, CAST(k AS INTEGER) AS n_errors, count(*) AS row_count FROM n GROUP BY ALL)
SELECT * FROM h
UNION ALL
SELECT t.dataset, 0, t.total - coalesce((SELECT sum(row_count) FROM h WHERE h.dataset = t.dataset), 0)
FROM t WHERE t.total - coalesce((SELECT sum(row_count) FROM h WHERE h.dataset = t.dataset), 0) > 0
"""

FAILURE_EXAMPLES_SQL = f"""
SELECT dataset, error, row_id FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, error ORDER BY row_id) AS rn
  FROM ({_ALL_FAILURES_SQL})) WHERE rn <= 5
"""

CUSTOM_RULE_CHECK_SQL = """
SELECT row_id, 'asset_with_credit' AS error FROM trial_balance
WHERE account_type = 'Asset' AND credit_balance < 0 AND NOT isnan(credit_balance)
"""

_TOTALS_SQL = f"""
SELECT 'sport_events' AS dataset, (SELECT count(*) FROM sport_events) AS total_rows,
       (SELECT count(DISTINCT row_id) FROM ({sport_events.SPORT_EVENTS_FAILURES_SQL})) AS failed_rows
UNION ALL SELECT 'trial_balance', (SELECT count(*) FROM trial_balance),
       (SELECT count(DISTINCT row_id) FROM ({trial_balance.TRIAL_BALANCE_FAILURES_SQL}))
UNION ALL SELECT 'payroll', (SELECT count(*) FROM payroll),
       (SELECT count(DISTINCT row_id) FROM ({payroll.PAYROLL_FAILURES_SQL}))
UNION ALL SELECT 'vendor_payments', (SELECT count(*) FROM ({vendor_payments.VENDOR_PAYMENTS_PREPARED_SQL})),
       (SELECT count(DISTINCT row_id) FROM ({vendor_payments.VENDOR_PAYMENTS_FAILURES_SQL}))
UNION ALL SELECT 'players', (SELECT count(*) FROM players),
       (SELECT count(DISTINCT row_id) FROM ({players.PLAYERS_SENTINEL_FAILURES_SQL}))
UNION ALL SELECT 'player_events', (SELECT count(*) FROM ({players.PLAYERS_CONTRACT_COVERAGE_SQL})),
       (SELECT count(*) FROM ({players.PLAYERS_CONTRACT_COVERAGE_SQL}) WHERE NOT covered)
"""

QUALITY_SCORECARD_SQL = f"""
WITH t AS ({_TOTALS_SQL}),
e AS (SELECT dataset, error FROM ({COMBINED_SUMMARY_SQL})
      UNION ALL SELECT 'trial_balance', error FROM ({trial_balance.TRIAL_BALANCE_TABLE_FAILURES_SQL})),
s AS (SELECT dataset, count(*) AS n FROM e GROUP BY dataset)
SELECT t.dataset, t.total_rows, t.failed_rows,
       CASE WHEN t.total_rows > 0 THEN t.failed_rows / t.total_rows END AS failed_share,
       coalesce(s.n, 0) AS distinct_errors
FROM t LEFT JOIN s ON s.dataset = t.dataset
"""


def all_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dataset, row_id, error) for every row-level failure of the five tables."""
    checks = row_checks(spark, tables_dir, FAILURE_DATASETS)
    out = None
    for name in FAILURE_DATASETS:
        f = with_dataset(checks[name].failures(), name)
        out = f if out is None else out.unionByName(f)
    return out


def failure_register_merge(spark: SparkSession, tables_dir: str,
                           register_dir: str | None = None,
                           run_id: str | None = None) -> DataFrame:
    """Run the row checks of all five tables and merge their failures into the
    failure register (a fresh one unless ``register_dir`` names one)."""
    return record_run(spark, register_dir or work_dir(spark, "failure_register"),
                      all_failures(spark, tables_dir),
                      run_id or time.strftime("%Y-%m-%dT%H:%M:%S"))
