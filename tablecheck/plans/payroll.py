"""Payroll: gross-pay reconciliation, contact and bank completeness, date
formats, and one bank account per employee.

The recomputed gross adds the 22 pay components left to right as doubles (a
null component makes it null) and must equal the recorded gross exactly.
Date texts must have the year-month-day shape.  The account rule is per
employee: more than one distinct account text fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from tablecheck.functions import columns as fn
from tablecheck.operators.graph import connected_components
from tablecheck.operators.prepare import distinct_per_key, exact_duplicates
from tablecheck.operators.validation import ValidationResult, validate
from tablecheck.plans.common import combine_rows, load, report_path, write_and_count
from tablecheck.rules import Suite, matches, not_null, reconciles, value

# Pay components in the order they are added up.
COMPONENTS = [
    "basic_salary", "housing_allowance", "social_allowance", "living_allowance",
    "transportation_allowance", "supplementary_allowance", "kids_allowance",
    "ticket_allowance", "telephone_allowance", "other_allowance", "over_time",
    "supervisory_allowance", "language_allowance", "union_allowance", "placement_allowance",
    "gratification", "deputation_allowance", "monthly_reward", "consolidate_allowance",
    "acting_allowance", "match_fee", "basic_salary_part_timer",
]

# The columns of an export.
SCHEMA = StructType(
    [StructField("row_id", LongType(), False), StructField("empl_id", LongType()), StructField("pay_period", DateType()),
     StructField("company_description", StringType())]
    + [StructField(c, DoubleType()) for c in ["gross_salary", *COMPONENTS]]
    + [StructField(c, StringType()) for c in ["emirates_id", "phone_number", "email_address", "bank_bankname", "iban",
                                              "date_of_birith", "joining_date", "national_expiry_date"]])

# (column, code) of the completeness rules.
REQUIRED = [("emirates_id", "emirates_id_null"), ("phone_number", "phone_number_null"),
            ("email_address", "email_address_null"), ("bank_bankname", "bank_name_null"),
            ("iban", "iban_null")]

# (column, code) of the date-shape rules.
DATES = [("date_of_birith", "birth_date_format"), ("joining_date", "joining_date_format"),
         ("national_expiry_date", "id_expiry_date_format")]

# Columns of the annotated report.
REPORT_COLUMNS = ["row_id", "empl_id", "company_description", "gross_salary",
                  "calculated_gross_salary", "joining_date", "date_of_birith",
                  "national_expiry_date", "emirates_id", "email_address", "phone_number",
                  "bank_bankname", "iban"]

ACCOUNT_CODE = "multiple_accounts"

def calculated_gross():
    """The 22 components added left to right; NaN counts as missing."""
    return lambda s: fn.row_total([value(c)(s) for c in COMPONENTS])


def suite(tolerance: float = 0.0) -> Suite:
    rules = [reconciles("gross_salary", ["calculated_gross_salary"], "gross_salary_mismatch",
                        tolerance)]
    rules += [not_null(c, code) for c, code in REQUIRED]
    rules += [matches(c, code) for c, code in DATES]
    return Suite("payroll", tuple(rules))


def with_calculated(df: DataFrame) -> DataFrame:
    return df.withColumn("calculated_gross_salary", calculated_gross()(df.schema))


def checks(spark: SparkSession, tables_dir: str) -> ValidationResult:
    return validate(with_calculated(load(spark, tables_dir, "payroll")), suite())


def accounts_per_employee(payroll: DataFrame) -> DataFrame:
    """Distinct non-null account texts per non-null employee."""
    return distinct_per_key(payroll, "empl_id", "iban", "iban_count")


def payroll_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payroll line with every row-level code it breaks."""
    return checks(spark, tables_dir).failures()


def payroll_annotated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve reported columns and the recomputed gross, once per error
    (null error when clean)."""
    return checks(spark, tables_dir).annotated(columns=REPORT_COLUMNS)


def payroll_gross_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: recorded gross, recomputed gross, their difference, exact match."""
    df = with_calculated(load(spark, tables_dir, "payroll"))
    g, c = fn.nan_to_null("gross_salary"), fn.nan_to_null("calculated_gross_salary")
    return df.select("row_id", "gross_salary", "calculated_gross_salary",
                     (F.col("gross_salary") - F.col("calculated_gross_salary")).alias("difference"),
                     F.coalesce(g == c, F.lit(False)).alias("matches"))


def payroll_gross_tolerance(spark: SparkSession, tables_dir: str,
                            tolerance: float = 0.005) -> DataFrame:
    """Lines whose gross differs from the components by more than ``tolerance``
    (or where either is missing)."""
    df = with_calculated(load(spark, tables_dir, "payroll"))
    res = validate(df, Suite("payroll_gross", (reconciles(
        "gross_salary", ["calculated_gross_salary"], "gross_salary_mismatch", tolerance),)))
    return (res.flagged.where(res.any_failure())
            .select("row_id", "empl_id", "gross_salary", "calculated_gross_salary",
                    (F.col("gross_salary") - F.col("calculated_gross_salary"))
                    .alias("difference")))


def payroll_date_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line, whether each date text has the year-month-day shape."""
    df = load(spark, tables_dir, "payroll")
    return df.select("row_id", *[
        F.coalesce(matches(c, code).condition(df.schema), F.lit(False)).alias(f"{c}_ok")
        for c, code in DATES])


def payroll_accounts_per_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bank accounts each employee is paid into."""
    return accounts_per_employee(load(spark, tables_dir, "payroll"))


def multiple_accounts(payroll: DataFrame, limit: int = 1) -> DataFrame:
    """Employees with more than ``limit`` distinct accounts: the accounts and
    the employee's line count.  Lines are first reduced to one row per
    (employee, account) with its line count, in every map task."""
    pairs = (payroll.where(F.col("empl_id").isNotNull())
             .groupBy("empl_id", "iban").agg(F.count(F.lit(1)).alias("n")))
    per = pairs.groupBy("empl_id").agg(
        F.count("iban").alias("iban_count"),
        F.array_sort(F.collect_list("iban")).alias("ibans"),
        F.sum("n").alias("payroll_rows"))
    return per.where(F.col("iban_count") > limit)


def payroll_multiple_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees paid into more than one account, with the accounts used."""
    return multiple_accounts(load(spark, tables_dir, "payroll"))


def payroll_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line over row codes and the per-employee account rule."""
    res = checks(spark, tables_dir)
    rows = res.verdict()
    emps = accounts_per_employee(load(spark, tables_dir, "payroll")) \
        .agg(F.count_if(F.col("iban_count") > 1).alias("failed_employees"))
    line = combine_rows(rows.select("total_rows", "failed_rows"), emps)
    return line.select(
        ((F.col("failed_rows") == 0) & (F.col("failed_employees") == 0)).alias("passed"),
        "total_rows", "failed_rows", "failed_employees")


def payroll_summary_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing lines per code within each employer, with the employer's line count."""
    return checks(spark, tables_dir).summary(by=["company_description"],
                                             group_rows="company_rows")


def payroll_failures_by_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee with a failing line: lines, failing lines and the codes broken."""
    res = checks(spark, tables_dir)
    per = res.flagged.groupBy("empl_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(res.any_failure()).alias("failed_lines"),
        *[F.bool_or(res.flag(c)).alias(f"b{i}") for i, c in enumerate(res.codes)])
    errors = F.array_sort(F.array_compact(F.array(*[
        F.when(F.col(f"b{i}"), F.lit(c)) for i, c in enumerate(res.codes)])))
    return per.where(F.col("failed_lines") > 0).select("empl_id", "lines", "failed_lines",
                                                       errors.alias("errors"))


def shared_accounts(payroll: DataFrame) -> DataFrame:
    """Accounts that receive pay for two or more employees, with those
    employees.  Lines are reduced to one row per pair in every task first."""
    pairs = (payroll.where(F.col("iban").isNotNull() & F.col("empl_id").isNotNull())
             .select("iban", "empl_id").distinct())
    return pairs.groupBy("iban").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.array_sort(F.collect_list("empl_id")).alias("empl_ids")).where(F.col("employee_count") >= 2)


def shared_iban_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank accounts paid to more than one employee."""
    return shared_accounts(load(spark, tables_dir, "payroll"))


def iban_employee_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees linked through shared accounts, followed transitively.

    Only accounts shared by two or more employees can link employees, so the
    graph is built from those; each linked employee's own other accounts are
    then counted into its cluster.
    """
    payroll = load(spark, tables_dir, "payroll")
    edges = (payroll.where(F.col("iban").isNotNull() & F.col("empl_id").isNotNull())
             .select("empl_id", "iban").distinct())
    shared = (edges.groupBy("iban").agg(F.count(F.lit(1)).alias("k"))
              .where(F.col("k") >= 2).select("iban"))
    links = edges.join(shared, "iban", "left_semi")
    comp = connected_components(links, "empl_id", "iban")  # empl_id, cluster_id
    members = comp.join(edges, "empl_id")
    stats = members.groupBy("cluster_id").agg(
        F.count_distinct("empl_id").alias("cluster_size"),
        F.count_distinct("iban").alias("accounts"))
    return comp.join(stats, "cluster_id").select("empl_id", "cluster_id", "cluster_size",
                                                 "accounts")


def payroll_assessment(spark: SparkSession, tables_dir: str,
                       report_dir: str | None = None) -> DataFrame:
    """Evaluate every row code on every line and the account rule on every
    employee, write the annotated report (replacing the previous one) and
    return failing lines per code, or failing employees for the account rule."""
    res = checks(spark, tables_dir)
    counts = write_and_count(spark, res, report_path(spark, report_dir, "payroll"),
                             columns=REPORT_COLUMNS)
    emps = (accounts_per_employee(load(spark, tables_dir, "payroll"))
            .agg(F.count_if(F.col("iban_count") > 1).alias("error_count"))
            .select(F.lit(ACCOUNT_CODE).alias("error"), "error_count")
            .where(F.col("error_count") > 0))
    return counts.unionByName(emps)


# Expected-result SQL (DuckDB) over a view named payroll.
_NN = "(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"
_CALC = " + ".join(_NN.format(c=c) for c in COMPONENTS)
_ISO = "regexp_matches({c}, '^\\p{{Nd}}{{4}}-\\p{{Nd}}{{2}}-\\p{{Nd}}{{2}}\\n?$')"
PAYROLL_CODES = ["gross_salary_mismatch"] + [c for _, c in REQUIRED] + [c for _, c in DATES]

PAYROLL_FLAGS_SQL = f"""
SELECT *,
  ({_CALC}) AS calculated_gross_salary,
  NOT coalesce(({_CALC}) = {_NN.format(c='gross_salary')}, false) AS f_gross_salary_mismatch,
  {', '.join(f'{c} IS NULL AS f_{code}' for c, code in REQUIRED)},
  {', '.join(f'NOT coalesce({_ISO.format(c=c)}, false) AS f_{code}' for c, code in DATES)}
FROM payroll
"""

PAYROLL_FAILURES_SQL = (
    f"WITH f AS ({PAYROLL_FLAGS_SQL})\n"
    + "\nUNION ALL\n".join(f"SELECT row_id, '{c}' AS error FROM f WHERE f_{c}"
                           for c in PAYROLL_CODES))

PAYROLL_ACCOUNTS_PER_EMPLOYEE_SQL = """
SELECT empl_id, count(DISTINCT iban) AS iban_count FROM payroll
WHERE empl_id IS NOT NULL GROUP BY empl_id
"""

PAYROLL_SUMMARY_SQL = f"""
SELECT error, count(*) AS error_count FROM ({PAYROLL_FAILURES_SQL}) GROUP BY error
UNION ALL
SELECT 'multiple_accounts', n FROM (
  SELECT count(*) AS n FROM ({PAYROLL_ACCOUNTS_PER_EMPLOYEE_SQL}) WHERE iban_count > 1)
WHERE n > 0
"""

PAYROLL_ANNOTATED_SQL = f"""
WITH f AS ({PAYROLL_FLAGS_SQL}), fl AS ({PAYROLL_FAILURES_SQL})
SELECT {', '.join('f.' + c for c in REPORT_COLUMNS)}, fl.error
FROM f LEFT JOIN fl ON f.row_id = fl.row_id
"""

PAYROLL_GROSS_RECONCILIATION_SQL = f"""
SELECT row_id, gross_salary, ({_CALC}) AS calculated_gross_salary,
       gross_salary - ({_CALC}) AS difference,
       coalesce({_NN.format(c='gross_salary')} = ({_CALC}), false) AS matches
FROM payroll
"""

PAYROLL_GROSS_TOLERANCE_SQL = f"""
SELECT row_id, empl_id, gross_salary, ({_CALC}) AS calculated_gross_salary,
       gross_salary - ({_CALC}) AS difference
FROM payroll
WHERE NOT coalesce(abs(({_CALC}) - {_NN.format(c='gross_salary')}) <= 0.005, false)
"""

PAYROLL_DATE_FORMATS_SQL = f"""
SELECT row_id, {', '.join(f'NOT f_{code} AS {c}_ok' for c, code in DATES)}
FROM ({PAYROLL_FLAGS_SQL})
"""

PAYROLL_MULTIPLE_ACCOUNTS_SQL = """
SELECT empl_id, count(DISTINCT iban) AS iban_count,
       list_sort(list(DISTINCT iban) FILTER (WHERE iban IS NOT NULL)) AS ibans,
       count(*) AS payroll_rows
FROM payroll WHERE empl_id IS NOT NULL GROUP BY empl_id HAVING count(DISTINCT iban) > 1
"""

PAYROLL_VERDICT_SQL = f"""
WITH f AS ({PAYROLL_FLAGS_SQL}),
r AS (SELECT count(*) AS total_rows,
             count(*) FILTER (WHERE {' OR '.join('f_' + c for c in PAYROLL_CODES)}) AS failed_rows
      FROM f),
e AS (SELECT count(*) AS failed_employees FROM ({PAYROLL_ACCOUNTS_PER_EMPLOYEE_SQL})
      WHERE iban_count > 1)
SELECT failed_rows = 0 AND failed_employees = 0 AS passed, total_rows, failed_rows,
       failed_employees FROM r, e
"""

PAYROLL_SUMMARY_BY_COMPANY_SQL = f"""
WITH fl AS ({PAYROLL_FAILURES_SQL}),
g AS (SELECT company_description, count(*) AS company_rows FROM payroll GROUP BY 1)
SELECT p.company_description, fl.error, count(*) AS error_count,
       any_value(g.company_rows) AS company_rows
FROM fl JOIN payroll p ON p.row_id = fl.row_id
JOIN g ON g.company_description IS NOT DISTINCT FROM p.company_description
GROUP BY p.company_description, fl.error
"""

PAYROLL_FAILURES_BY_EMPLOYEE_SQL = f"""
WITH fl AS ({PAYROLL_FAILURES_SQL}),
e AS (SELECT p.empl_id, count(*) AS lines,
             count(*) FILTER (WHERE p.row_id IN (SELECT row_id FROM fl)) AS failed_lines
      FROM payroll p GROUP BY p.empl_id),
c AS (SELECT p.empl_id, list_sort(list(DISTINCT fl.error)) AS errors
      FROM fl JOIN payroll p ON p.row_id = fl.row_id GROUP BY p.empl_id)
SELECT e.empl_id, e.lines, e.failed_lines, c.errors
FROM e JOIN c ON e.empl_id IS NOT DISTINCT FROM c.empl_id
"""

SHARED_IBAN_EMPLOYEES_SQL = """
SELECT iban, count(DISTINCT empl_id) AS employee_count, list_sort(list(DISTINCT empl_id)) AS empl_ids
FROM payroll WHERE iban IS NOT NULL AND empl_id IS NOT NULL
GROUP BY iban HAVING count(DISTINCT empl_id) >= 2
"""


def payroll_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll lines entered more than once (equal in every column but the row
    id): one row per repeat, under the kept row id."""
    return exact_duplicates(load(spark, tables_dir, "payroll"))


_LINE_COLUMNS = (["empl_id", "pay_period", "company_description", "gross_salary"] + COMPONENTS
                 + [c for c, _ in REQUIRED] + [c for c, _ in DATES])

PAYROLL_DUPLICATE_LINES_SQL = f"""
SELECT kept AS row_id, group_rows, row_id AS dropped_row_id FROM (
  SELECT row_id, min(row_id) OVER (PARTITION BY {', '.join(_LINE_COLUMNS)}) AS kept,
         count(*) OVER (PARTITION BY {', '.join(_LINE_COLUMNS)}) AS group_rows
  FROM payroll)
WHERE row_id <> kept
"""


def payroll_gross_drift_by_employee(spark: SparkSession, tables_dir: str,
                                    tolerance: float = 0.005) -> DataFrame:
    """Per employee (null employee ids form one group): lines, lines whose
    gross differs from the component sum at all, lines differing by more than
    ``tolerance`` (or with either side missing), and the largest absolute
    difference, to tell rounding from real errors."""
    df = with_calculated(load(spark, tables_dir, "payroll"))
    g, c = fn.nan_to_null("gross_salary"), fn.nan_to_null("calculated_gross_salary")
    diff = F.abs(g - c)
    return df.groupBy("empl_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.coalesce(g == c, F.lit(False))).alias("mismatched_lines"),
        F.count_if(~F.coalesce(diff <= F.lit(tolerance), F.lit(False))).alias("beyond_tolerance"),
        F.max(diff).alias("max_abs_difference"))


PAYROLL_GROSS_DRIFT_BY_EMPLOYEE_SQL = f"""
SELECT empl_id, count(*) AS lines,
  count(*) FILTER (WHERE NOT coalesce({_NN.format(c='gross_salary')} = ({_CALC}), false))
    AS mismatched_lines,
  count(*) FILTER (WHERE NOT coalesce(abs({_NN.format(c='gross_salary')} - ({_CALC})) <= 0.005, false))
    AS beyond_tolerance,
  max(abs({_NN.format(c='gross_salary')} - ({_CALC}))) AS max_abs_difference
FROM payroll GROUP BY empl_id
"""


def employee_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per employee: each column's latest value by pay period (then
    row id), whichever line holds it, and the columns that ``varying`` lines
    disagree on.  Null and empty text are no value; accounts are compared
    without spaces and dates as dates, however they are written."""
    df = load(spark, tables_dir, "payroll").where(F.col("empl_id").isNotNull())
    values = {c: F.col(c) for c in ["company_description", *(c for c, _ in REQUIRED)]}
    values["iban"] = F.replace("iban", F.lit(" "), F.lit(""))
    values = {c: F.nullif(v, F.lit("")) for c, v in values.items()} | {c: fn.date_text(c) for c, _ in DATES}
    rows = df.select("empl_id", F.struct("pay_period", "row_id").alias("at"), *[v.alias(c) for c, v in values.items()])
    per = rows.groupBy("empl_id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("at"))).alias(c) for c in values],
        *[(F.min(c) != F.max(c)).alias(f"varies_{c}") for c in values])
    varying = F.array_compact(F.array(*[F.when(F.col(f"varies_{c}"), F.lit(c)) for c in sorted(values)]))
    return per.select("empl_id", *values, varying.alias("varying"))


def date_sql(c: str) -> str:
    """Reads a date as ``date_text`` does; of other digits it knows the Arabic-Indic ones."""
    t = f"regexp_replace(translate({c}, '٠١٢٣٤٥٦٧٨٩', '0123456789'), ' 00:00:00$', '')"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}(-[0-9]{{1,2}}-|/[0-9]{{1,2}}/)[0-9]{{1,2}}') "
            f"THEN TRY_CAST(replace({t}, '/', '-') AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN "
            f"TRY_CAST(concat_ws('-', split_part({t}, '/', 3), split_part({t}, '/', 2), split_part({t}, '/', 1)) AS DATE) END")


_MASTER = ({c: f"nullif({c}, '')" for c in ["company_description", *(c for c, _ in REQUIRED)]}
           | {"iban": "nullif(replace(iban, ' ', ''), '')"} | {c: date_sql(c) for c, _ in DATES})

EMPLOYEE_MASTER_SQL = f"""
WITH v AS (SELECT row_id, empl_id, pay_period, {', '.join(f'{v} AS {c}' for c, v in _MASTER.items())}
           FROM payroll WHERE empl_id IS NOT NULL)
SELECT empl_id,
  {', '.join(f"(list({c} ORDER BY pay_period DESC, row_id DESC) FILTER (WHERE {c} IS NOT NULL))[1] AS {c}" for c in _MASTER)},
  list_filter([{', '.join(f"CASE WHEN count(DISTINCT {c}) > 1 THEN '{c}' END" for c in sorted(_MASTER))}],
              lambda x: x IS NOT NULL) AS varying
FROM v GROUP BY empl_id
"""
