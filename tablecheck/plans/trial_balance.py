"""Trial balance: a typed six-column contract and account-sign rules.

Row codes, in declared order: company code below the lowest valid code (or
missing), opening balance not zero (or missing), five account types carrying
a balance of the wrong sign, and control accounts that do not close at zero.
Credits are stored as negative numbers, debits as positive.  The contract's
columns must exist with their declared types; each null or NaN in them fails
``<column>_null``.  Missing company codes or opening balances are also
reported once for the whole table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tablecheck.functions import columns as fn
from tablecheck.operators.validation import ValidationResult, validate
from tablecheck.plans.common import load, report_path, write_and_count
from tablecheck.rules import Suite, at_least, column_complete, equals, forbid_when, value

# Declared column contract of a trial balance.
CONTRACT = StructType([
    StructField("company_code", LongType()),
    StructField("account_type", StringType()),
    StructField("starting_balance", LongType()),
    StructField("debit_balance", DoubleType()),
    StructField("credit_balance", DoubleType()),
    StructField("ending_balance", DoubleType()),
])

# The columns of an export.
SCHEMA = StructType([
    StructField("row_id", LongType(), False), CONTRACT["company_code"], StructField("fiscal_year", LongType()),
    StructField("gl_account", StringType()), StructField("account_name", StringType()), *CONTRACT.fields[1:]])

CONTROL = "Other System/Control Accounts"

# (code, account type, amount column, sign that is not allowed)
SIGN_RULES = [
    ("asset_with_credit", "Asset", "credit_balance", "<"),
    ("liability_with_debit", "Liability", "debit_balance", ">"),
    ("revenue_with_debit", "Revenue", "debit_balance", ">"),
    ("expense_with_credit", "Expense", "credit_balance", "<"),
    ("equity_with_debit", "Equity", "debit_balance", ">"),
]


def _is_type(name: str):
    return lambda s: F.col("account_type") == F.lit(name)


def _sign(col: str, op: str):
    return lambda s: (value(col)(s) < 0) if op == "<" else (value(col)(s) > 0)


def suite(lowest_company_code: int = 1010) -> Suite:
    rules = [at_least("company_code", lowest_company_code, "company_code_too_low"),
             column_complete("company_code", "company_code_has_nulls"),
             equals("starting_balance", 0, "opening_balance_not_zero"),
             column_complete("starting_balance", "opening_balance_has_nulls")]
    rules += [forbid_when(_is_type(t), _sign(c, op), code) for code, t, c, op in SIGN_RULES]
    rules += [forbid_when(_is_type(CONTROL), _sign("ending_balance", ">"),
                          "control_account_not_zero"),
              forbid_when(_is_type(CONTROL), _sign("ending_balance", "<"),
                          "control_account_not_zero")]
    return Suite("trial_balance", tuple(rules), contract=CONTRACT)


def checks(spark: SparkSession, tables_dir: str) -> ValidationResult:
    # Read as stored: the contract check needs the table's own types.
    return validate(load(spark, tables_dir, "trial_balance"), suite())


def trial_balance_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with every row-level code it breaks, contract nulls included."""
    return checks(spark, tables_dir).failures()


def trial_balance_first_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row once, with its first failing code in declared order, or null."""
    return checks(spark, tables_dir).annotated(first_only=True)


def trial_balance_table_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings that belong to no row: missing values per column, contract
    breaches.  Rules that an absent column leaves without a result are not
    findings of their own."""
    res = replace(checks(spark, tables_dir), unresolved=[])
    return res.table_failures().select("error", "failing_rows")


def trial_balance_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line; passing needs no failing row and no table-level finding."""
    return checks(spark, tables_dir).verdict()


def trial_balance_summary_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-error counts per company code, with each company's line count."""
    return (checks(spark, tables_dir)
            .summary(first_only=True, by=["company_code"], group_rows="company_rows"))


def trial_balance_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contract column: present, of the declared type, and its null (or NaN) rows."""
    df = load(spark, tables_dir, "trial_balance")
    have = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for f in CONTRACT.fields:
        if f.name in have:
            c = F.col(f.name)
            miss = c.isNull() | F.isnan(c) if isinstance(have[f.name], DoubleType) else c.isNull()
            aggs.append(F.count_if(miss).alias(f.name))
        else:
            aggs.append(F.lit(None).cast("bigint").alias(f.name))
    counts = df.agg(*aggs)
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("expected_type"),
                 F.lit(f.name in have).alias("present"),
                 F.lit(have.get(f.name) == f.dataType).alias("type_ok"),
                 F.col(f.name).alias("null_rows"))
        for f in CONTRACT.fields])).alias("c")).select("c.*")


def trial_balance_assessment(spark: SparkSession, tables_dir: str,
                             report_dir: str | None = None) -> DataFrame:
    """Check the contract and every rule, write the one-error report and, in
    a report of their own, the table-level findings (both replacing the
    previous ones), and return rows per first error."""
    res = checks(spark, tables_dir)
    return write_and_count(
        spark, res, report_path(spark, report_dir, "trial_balance"), first_only=True,
        findings_path=report_path(spark, report_dir, "trial_balance_table_failures"))


# Expected-result SQL (DuckDB) over a view named trial_balance.
_NN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
TRIAL_BALANCE_CODES = ["company_code_too_low", "opening_balance_not_zero"] + \
    [r[0] for r in SIGN_RULES] + ["control_account_not_zero"] + \
    [f"{f.name}_null" for f in CONTRACT.fields]

TRIAL_BALANCE_FLAGS_SQL = f"""
SELECT *,
  NOT coalesce(company_code >= 1010, false) AS f_company_code_too_low,
  NOT coalesce(starting_balance = 0, false) AS f_opening_balance_not_zero,
  coalesce(account_type = 'Asset' AND {_NN.format(c='credit_balance')} < 0, false) AS f_asset_with_credit,
  coalesce(account_type = 'Liability' AND {_NN.format(c='debit_balance')} > 0, false) AS f_liability_with_debit,
  coalesce(account_type = 'Revenue' AND {_NN.format(c='debit_balance')} > 0, false) AS f_revenue_with_debit,
  coalesce(account_type = 'Expense' AND {_NN.format(c='credit_balance')} < 0, false) AS f_expense_with_credit,
  coalesce(account_type = 'Equity' AND {_NN.format(c='debit_balance')} > 0, false) AS f_equity_with_debit,
  coalesce(account_type = '{CONTROL}' AND {_NN.format(c='ending_balance')} <> 0, false) AS f_control_account_not_zero,
  company_code IS NULL AS f_company_code_null,
  account_type IS NULL AS f_account_type_null,
  starting_balance IS NULL AS f_starting_balance_null,
  {_NN.format(c='debit_balance')} IS NULL AS f_debit_balance_null,
  {_NN.format(c='credit_balance')} IS NULL AS f_credit_balance_null,
  {_NN.format(c='ending_balance')} IS NULL AS f_ending_balance_null
FROM trial_balance
"""

TRIAL_BALANCE_FAILURES_SQL = (
    f"WITH f AS ({TRIAL_BALANCE_FLAGS_SQL})\n"
    + "\nUNION ALL\n".join(f"SELECT row_id, '{c}' AS error FROM f WHERE f_{c}"
                           for c in TRIAL_BALANCE_CODES))

_FIRST = "CASE " + " ".join(f"WHEN f_{c} THEN '{c}'" for c in TRIAL_BALANCE_CODES) + " END"

TRIAL_BALANCE_FIRST_ERROR_SQL = f"""
WITH f AS ({TRIAL_BALANCE_FLAGS_SQL})
SELECT row_id, company_code, fiscal_year, gl_account, account_name, account_type,
       starting_balance, debit_balance, credit_balance, ending_balance, {_FIRST} AS error
FROM f
"""

TRIAL_BALANCE_SUMMARY_SQL = f"""
SELECT error, count(*) AS error_count FROM ({TRIAL_BALANCE_FIRST_ERROR_SQL})
WHERE error IS NOT NULL GROUP BY error
"""

TRIAL_BALANCE_SUMMARY_BY_COMPANY_SQL = f"""
WITH e AS ({TRIAL_BALANCE_FIRST_ERROR_SQL})
SELECT company_code, error, count(*) AS error_count,
       any_value(company_rows) AS company_rows
FROM (SELECT *, count(*) OVER (PARTITION BY company_code) AS company_rows FROM e)
WHERE error IS NOT NULL GROUP BY company_code, error
"""

TRIAL_BALANCE_VERDICT_SQL = f"""
WITH f AS ({TRIAL_BALANCE_FLAGS_SQL})
SELECT count(*) FILTER (WHERE {' OR '.join('f_' + c for c in TRIAL_BALANCE_CODES)}) = 0
         AND count(*) FILTER (WHERE company_code IS NULL) = 0
         AND count(*) FILTER (WHERE starting_balance IS NULL) = 0 AS passed,
       count(*) AS total_rows,
       count(*) FILTER (WHERE {' OR '.join('f_' + c for c in TRIAL_BALANCE_CODES)}) AS failed_rows
FROM f
"""

TRIAL_BALANCE_TABLE_FAILURES_SQL = """
SELECT * FROM (
  SELECT 'company_code_has_nulls' AS error, count(*) FILTER (WHERE company_code IS NULL) AS failing_rows
  FROM trial_balance
  UNION ALL
  SELECT 'opening_balance_has_nulls', count(*) FILTER (WHERE starting_balance IS NULL)
  FROM trial_balance)
WHERE failing_rows > 0
"""

TRIAL_BALANCE_CONTRACT_SQL = f"""
SELECT * FROM (VALUES
  ('company_code', 'bigint', true, true, (SELECT count(*) FILTER (WHERE company_code IS NULL) FROM trial_balance)),
  ('account_type', 'string', true, true, (SELECT count(*) FILTER (WHERE account_type IS NULL) FROM trial_balance)),
  ('starting_balance', 'bigint', true, true, (SELECT count(*) FILTER (WHERE starting_balance IS NULL) FROM trial_balance)),
  ('debit_balance', 'double', true, true, (SELECT count(*) FILTER (WHERE {_NN.format(c='debit_balance')} IS NULL) FROM trial_balance)),
  ('credit_balance', 'double', true, true, (SELECT count(*) FILTER (WHERE {_NN.format(c='credit_balance')} IS NULL) FROM trial_balance)),
  ('ending_balance', 'double', true, true, (SELECT count(*) FILTER (WHERE {_NN.format(c='ending_balance')} IS NULL) FROM trial_balance))
) AS t(column_name, expected_type, present, type_ok, null_rows)
"""


VALID_TYPES = [t for _, t, _, _ in SIGN_RULES] + [CONTROL]


def trial_balance_account_type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account types written differently from a valid type, which the exact
    sign rules do not recognise: the text as stored, the valid type it
    resembles (same letters after removing spaces and case) and its lines."""
    df = load(spark, tables_dir, "trial_balance")
    valid = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(t.lower().replace(" ", "")).alias("k"))
                      for t in VALID_TYPES])
    squashed = F.lower(F.regexp_replace(F.col("account_type"), r"\s+", ""))
    match = F.filter(valid, lambda v: v["k"] == squashed)
    out = (df.where(F.col("account_type").isNotNull() & ~F.col("account_type").isin(VALID_TYPES))
           .select("account_type", F.try_element_at(match, F.lit(1))["t"].alias("resembles")))
    return out.groupBy("account_type", "resembles").agg(F.count(F.lit(1)).alias("lines"))


TRIAL_BALANCE_ACCOUNT_TYPE_VARIANTS_SQL = f"""
WITH v(t) AS (VALUES {', '.join(f"('{t}')" for t in VALID_TYPES)})
SELECT b.account_type, (SELECT min(t) FROM v WHERE lower(replace(v.t, ' ', '')) =
         lower(regexp_replace(b.account_type, '\\s+', '', 'g'))) AS resembles,
       count(*) AS lines
FROM trial_balance b
WHERE b.account_type IS NOT NULL AND b.account_type NOT IN (SELECT t FROM v)
GROUP BY ALL
"""


def trial_balance_balance_roll(spark: SparkSession, tables_dir: str,
                               tolerance: float = 0.005) -> DataFrame:
    """Per line: the ending balance recomputed as opening + debits + credits
    (credits are stored negative), the recorded ending balance, their
    difference, and whether the line rolls forward within ``tolerance``
    (false when any amount is missing or NaN)."""
    df = load(spark, tables_dir, "trial_balance")
    amounts = [F.col("starting_balance").cast("double"), fn.nan_to_null("debit_balance"),
               fn.nan_to_null("credit_balance")]
    computed = fn.row_total(amounts)
    diff = fn.nan_to_null("ending_balance") - computed
    return df.select("row_id", computed.alias("computed_ending_balance"), "ending_balance",
                     diff.alias("difference"),
                     F.coalesce(F.abs(diff) <= F.lit(tolerance), F.lit(False))
                     .alias("rolls_forward"))


TRIAL_BALANCE_BALANCE_ROLL_SQL = f"""
SELECT row_id,
  CAST(starting_balance AS DOUBLE) + {_NN.format(c='debit_balance')} + {_NN.format(c='credit_balance')}
    AS computed_ending_balance,
  ending_balance,
  {_NN.format(c='ending_balance')} - (CAST(starting_balance AS DOUBLE) + {_NN.format(c='debit_balance')}
    + {_NN.format(c='credit_balance')}) AS difference,
  coalesce(abs({_NN.format(c='ending_balance')} - (CAST(starting_balance AS DOUBLE)
    + {_NN.format(c='debit_balance')} + {_NN.format(c='credit_balance')})) <= 0.005, false) AS rolls_forward
FROM trial_balance
"""


def trial_balance_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company and year, lines, debits, credits and their difference of each
    account type and in all, and whether the year balances (in the total row).
    Missing companies and types are groups of their own; missing amounts count 0."""
    df = load(spark, tables_dir, "trial_balance")
    amount = lambda c: F.coalesce(fn.nan_to_null(c), F.lit(0.0))
    company, year, kind = (F.col(c) for c in ("company_code", "fiscal_year", "account_type"))
    sums = df.groupingSets([[company, year, kind], [company, year]], company, year, kind).agg(
        (F.grouping("account_type") == 1).alias("is_total"), F.count(F.lit(1)).alias("lines"),
        F.sum(amount("debit_balance")).alias("debits"), F.sum(amount("credit_balance")).alias("credits"))
    difference = F.round(F.col("debits") + F.col("credits"), 2)
    return sums.select("company_code", "fiscal_year", "account_type", "is_total", "lines", "debits", "credits",
                       difference.alias("difference"), F.when(F.col("is_total"), difference == 0).alias("balanced"))


TRIAL_BALANCE_TOTALS_SQL = f"""
WITH s AS (
  SELECT company_code, fiscal_year, account_type, grouping(account_type) = 1 AS is_total, count(*) AS lines,
         sum(coalesce({_NN.format(c='debit_balance')}, 0)) AS debits,
         sum(coalesce({_NN.format(c='credit_balance')}, 0)) AS credits
  FROM trial_balance
  GROUP BY GROUPING SETS ((company_code, fiscal_year, account_type), (company_code, fiscal_year)))
SELECT *, round(debits + credits, 2) AS difference,
       CASE WHEN is_total THEN round(debits + credits, 2) = 0 END AS balanced
FROM s
"""
