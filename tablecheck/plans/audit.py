"""A sample of trial-balance lines for auditors to check by hand.

Rules can't tell whether a balance is true.  The chance of a line to be drawn
grows with its amount: all large lines are taken, and of the others those on
which the running total passes a selection point (monetary-unit sampling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.operators.ordered import running_total
from tablecheck.plans.common import load

_MONEY = "decimal(28,2)"


def audit_sample(lines: DataFrame, interval: int = 1_000_000) -> DataFrame:
    """The selected lines with their ``selection``: 'large' for amounts of at
    least ``interval``, 'interval' for lines on a selection point.

    Points lie ``interval`` apart from half of it on, along the smaller amounts
    of one company and year in order of row id.  Amounts are absolute ending balances in
    whole cents; missing ones count as 0 and are never selected."""
    amount = F.coalesce(F.round(F.abs(F.nanvl("ending_balance", F.lit(0.0))), 2), F.lit(0.0))
    rows = lines.select("row_id", "company_code", "fiscal_year", "ending_balance", (amount >= interval).alias("large"),
                        F.when(amount < interval, amount.cast(_MONEY)).otherwise(F.lit(0).cast(_MONEY)).alias("amount"))
    rows = running_total(rows, ["company_code", "fiscal_year"], "row_id", "amount", "total")
    # How far the total lies beyond the last point: less than the amount if this line passed it.
    beyond = (F.col("total") + F.lit(interval / 2).cast(_MONEY)) % F.lit(interval).cast(_MONEY)
    selection = F.when(F.col("large"), "large").when(beyond < F.col("amount"), "interval")
    return (rows.select("row_id", "company_code", "fiscal_year", "ending_balance", selection.alias("selection"))
            .where(F.col("selection").isNotNull()))


def trial_balance_audit_sample(spark: SparkSession, tables_dir: str, interval: int = 1_000_000) -> DataFrame:
    """Trial-balance lines to check by hand (see ``audit_sample``)."""
    return audit_sample(load(spark, tables_dir, "trial_balance"), interval)


# Expected-result SQL (DuckDB) over a view named trial_balance.
TRIAL_BALANCE_AUDIT_SAMPLE_SQL = """
WITH a AS (SELECT *, CASE WHEN ending_balance IS NULL OR isnan(ending_balance) THEN 0
                          ELSE round(abs(ending_balance), 2) END AS size FROM trial_balance),
s AS (SELECT *, CASE WHEN size < 1000000 THEN CAST(size AS DECIMAL(28, 2)) ELSE 0 END AS amount FROM a),
t AS (SELECT *, sum(amount) OVER (PARTITION BY company_code, fiscal_year ORDER BY row_id, amount
                                  ROWS UNBOUNDED PRECEDING) AS total FROM s)
SELECT row_id, company_code, fiscal_year, ending_balance,
       CASE WHEN size >= 1000000 THEN 'large' ELSE 'interval' END AS selection
FROM t WHERE size >= 1000000
   OR CAST(100 * total + 50000000 AS HUGEINT) // 100000000 > CAST(100 * (total - amount) + 50000000 AS HUGEINT) // 100000000
"""
