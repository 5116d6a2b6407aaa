"""Repair payroll lines from the employee's other lines.

What stays wrong afterwards needs a person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions import columns as fn
from tablecheck.operators.ordered import nearest_known
from tablecheck.plans import payroll
from tablecheck.plans.common import load, report_path
from tablecheck.session import table_path, work_dir
from tablecheck.sources.tables import write_report

_DATES = [c for c, _ in payroll.DATES]
FIELDS = [c for c, _ in payroll.REQUIRED] + _DATES


def repaired(lines: DataFrame) -> DataFrame:
    """The lines with repaired ``FIELDS`` and ``changes``, an array of
    (column_name, old_value, new_value).

    Readable dates are rewritten year-month-day.  A missing value (null, empty,
    or an unreadable date) takes the employee's nearest earlier and later value
    when both are equal or only one exists; else it stays as it is.  Lines
    without an employee only get their dates rewritten.  Repairing repaired
    lines changes nothing."""
    known = {c: fn.date_text(c).cast("string") if c in _DATES else F.nullif(c, F.lit("")) for c in FIELDS}
    rows = lines.select("*", *[v.alias(f"known_{c}") for c, v in known.items()])
    names = [f"known_{c}" for c in FIELDS]
    of_employees = nearest_known(rows.where(F.col("empl_id").isNotNull()), "empl_id", "pay_period", "row_id", names)
    rows = of_employees.unionByName(rows.where(F.col("empl_id").isNull()), allowMissingColumns=True)
    new = {}
    for c, k in zip(FIELDS, names):
        before, after = F.col(f"before_{k}"), F.col(f"after_{k}")
        agreed = F.when(before.isNull() | (before == after), after).when(after.isNull(), before)
        new[c] = F.coalesce(k, agreed, c)
    changes = F.array_compact(F.array(*[
        F.when(~n.eqNullSafe(F.col(c)), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), n.alias("new_value")))
        for c, n in new.items()]))
    return rows.select(*[new[c].alias(c) if c in new else F.col(c) for c in lines.columns], changes.alias("changes"))


def payroll_repairs(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Every change that repairs the payroll table, one row per line and field.

    Below ``report_dir``/repairs it writes the repaired table (payroll.parquet),
    the payroll suite's report on it, and ``remaining``: the failing lines per
    code that are left.  All replace the previous ones."""
    rows, folder = work_dir(spark, "repairs"), report_path(spark, report_dir, "repairs")
    repaired(load(spark, tables_dir, "payroll")).write.parquet(rows)
    done = spark.read.parquet(rows)
    write_report(done.drop("changes"), table_path(folder, "payroll"))
    write_report(payroll.payroll_assessment(spark, folder, f"{folder}/report"), f"{folder}/remaining")
    return done.select("row_id", F.explode("changes").alias("c")).select("row_id", "c.*")


# Expected-result SQL (DuckDB) over a view named payroll.
def _field_sql(c: str) -> str:
    value = f"CAST({payroll.date_sql(c)} AS VARCHAR)" if c in _DATES else f"nullif({c}, '')"
    lines = "OVER (PARTITION BY empl_id ORDER BY pay_period, row_id ROWS BETWEEN"
    return f"""
SELECT row_id, '{c}' AS column_name, {c} AS old_value, new_value FROM (
  SELECT row_id, {c}, coalesce(v, CASE WHEN empl_id IS NULL THEN NULL WHEN b IS NULL OR a = b THEN a WHEN a IS NULL THEN b END, {c}) AS new_value
  FROM (SELECT *, last_value(v IGNORE NULLS) {lines} UNBOUNDED PRECEDING AND 1 PRECEDING) AS b,
                  first_value(v IGNORE NULLS) {lines} 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS a
        FROM (SELECT row_id, empl_id, pay_period, {c}, {value} AS v FROM payroll)))
WHERE new_value IS DISTINCT FROM {c}"""


PAYROLL_REPAIRS_SQL = " UNION ALL ".join(map(_field_sql, FIELDS))
