"""Vendor payments: de-duplicate payment lines, derive the payment delay and
the order's term, then check terms and requisitions.

Lines are grouped on requisition, order, vendor, exact delay (to the
microsecond), term code and payment year; each group keeps its smallest row
id.  Only then is the delay rounded down to whole days, so two lines 24 and
25 hours after the invoice stay two rows.  The term is the last two
characters of the term code (a missing code is 0 days).  Codes, in order:
no payment terms, no requisition, and the delay equal to the term (the rule
as the source states it; ``flag_when`` offers 'different' and 'late').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from tablecheck.functions import columns as fn
from tablecheck.operators.prepare import distinct_rows
from tablecheck.operators.similar import folded, similar_texts
from tablecheck.operators.validation import ValidationResult, validate
from tablecheck.plans.common import load, report_path, write_and_count
from tablecheck.rules import Suite, not_null, payment_terms

SCHEMA = StructType([
    StructField("row_id", LongType(), False), StructField("purchase_requisition", StringType()),
    StructField("purchase_order", StringType()), StructField("name_1", StringType()),
    StructField("invoice_date", TimestampNTZType()),
    StructField("payment_date", TimestampNTZType()),
    StructField("payt", StringType()), StructField("payment_year", LongType()),
    StructField("loaded_at", TimestampNTZType())])

GROUP_KEY = ["purchase_requisition", "purchase_order", "name_1", "delay_micros", "payt",
             "payment_year"]
PREPARED_COLUMNS = ["row_id", "purchase_requisition", "purchase_order", "name_1", "payt",
                    "payment_year", "delay_days", "term_days"]


def with_delay(payments: DataFrame) -> DataFrame:
    """Add the exact delay from invoice to payment, in microseconds."""
    return payments.withColumn("delay_micros",
                               fn.micros_between("invoice_date", "payment_date"))


def derive(groups: DataFrame, term_width: int = 2, extra: tuple[str, ...] = ("group_rows",)) -> DataFrame:
    """Delay and term in days for de-duplicated groups, and the ``extra`` columns they have."""
    return groups.select(*PREPARED_COLUMNS[:-2],
                         fn.floor_days("delay_micros").alias("delay_days"),
                         fn.term_days("payt", term_width).alias("term_days"),
                         *[c for c in extra if c in groups.columns])


def prepare(payments: DataFrame, term_width: int = 2) -> DataFrame:
    """One row per group of identical payment lines, with delay and term in days.

    The grouping's partial aggregation runs in every map task, so a group of
    copies holding a large share of the table is reduced before the shuffle.
    """
    return derive(distinct_rows(with_delay(payments), GROUP_KEY), term_width)


def suite(flag_when: str = "equal") -> Suite:
    return Suite("vendor_payments", (
        not_null("payt", "payment_terms_null"),
        not_null("purchase_requisition", "requisition_null"),
        payment_terms("delay_days", "term_days", "payment_terms_check", flag_when)))


def prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare(load(spark, tables_dir, "vendor_payments"))


def checks(spark: SparkSession, tables_dir: str) -> ValidationResult:
    return validate(prepared(spark, tables_dir), suite())


def vendor_payments_prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated payments with delay and term in days and the group's size."""
    return prepared(spark, tables_dir)


def vendor_payments_first_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prepared payment once with its first failing code, or null."""
    return checks(spark, tables_dir).annotated(first_only=True, columns=PREPARED_COLUMNS)


def vendor_payments_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prepared payment with every code it breaks."""
    return checks(spark, tables_dir).failures()


def vendor_payments_terms_different(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared payments whose delay in days differs from the term."""
    res = validate(prepared(spark, tables_dir), Suite("terms", (payment_terms(
        "delay_days", "term_days", "terms_different", "different"),)))
    return res.flagged.where(res.any_failure()).select("row_id", "name_1", "delay_days",
                                                       "term_days")


def vendor_payments_terms_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared payments made later than their term allows, and by how many days."""
    res = validate(prepared(spark, tables_dir), Suite("terms", (payment_terms(
        "delay_days", "term_days", "terms_late", "late"),)))
    return res.flagged.where(res.any_failure()).select(
        "row_id", "name_1", "delay_days", "term_days",
        (F.col("delay_days") - F.col("term_days")).alias("days_late"))


def vendor_payments_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line: raw lines, prepared rows, failing prepared rows, passed."""
    res = checks(spark, tables_dir)
    line = res.flagged.agg(F.sum("group_rows").alias("raw_rows"),
                           F.count(F.lit(1)).alias("total_rows"),
                           F.count_if(res.any_failure()).alias("failed_rows"))
    return line.select((F.col("failed_rows") == 0).alias("passed"),
                       F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
                       "total_rows", "failed_rows")


def vendor_payments_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of two or more identical lines: the kept row id, the group's size
    and the dropped row ids, ascending."""
    lines = with_delay(load(spark, tables_dir, "vendor_payments"))
    groups = lines.groupBy(*GROUP_KEY).agg(F.array_sort(F.collect_list("row_id")).alias("ids"))
    return groups.where(F.size("ids") >= 2).select(
        F.col("ids")[0].alias("row_id"), F.size("ids").cast("long").alias("group_rows"),
        F.slice("ids", F.lit(2), F.size("ids")).alias("dropped_row_ids"))


def vendor_term_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor: prepared payments, those comparable with a term, early, on
    term and late, and the mean delay in days."""
    p = prepared(spark, tables_dir)
    both = F.col("delay_days").isNotNull() & F.col("term_days").isNotNull()
    return p.groupBy("name_1").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(both).alias("compared"),
        F.count_if(both & (F.col("delay_days") < F.col("term_days"))).alias("early"),
        F.count_if(both & (F.col("delay_days") == F.col("term_days"))).alias("on_term"),
        F.count_if(both & (F.col("delay_days") > F.col("term_days"))).alias("late"),
        F.avg("delay_days").alias("avg_delay_days"))


def payment_term_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term codes as written, their line counts and the days each decodes to."""
    raw = load(spark, tables_dir, "vendor_payments")
    return raw.groupBy("payt").agg(F.count(F.lit(1)).alias("raw_rows")) \
        .select("payt", "raw_rows", fn.term_days("payt").alias("term_days"))


def payment_delay_quantiles(spark: SparkSession, tables_dir: str,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per term (rank error
    at most 1/accuracy of the group).  The sketches merge across tasks, so a
    large group is summarised in parallel."""
    p = prepared(spark, tables_dir).where(F.col("delay_days").isNotNull())
    q = F.percentile_approx("delay_days", [0.5, 0.9, 0.99], accuracy)
    return p.groupBy("term_days").agg(F.count(F.lit(1)).alias("payments"), q.alias("q")) \
        .select("term_days", "payments", F.col("q")[0].alias("p50"),
                F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def vendor_payments_assessment(spark: SparkSession, tables_dir: str,
                               report_dir: str | None = None) -> DataFrame:
    """De-duplicate, check every prepared payment, write the one-error report
    (replacing the previous one) and return rows per first error."""
    res = checks(spark, tables_dir)
    return write_and_count(spark, res, report_path(spark, report_dir, "vendor_payments"),
                           first_only=True, columns=PREPARED_COLUMNS)


# Expected-result SQL (DuckDB) over a view named vendor_payments.
VENDOR_PAYMENTS_PREPARED_SQL = """
WITH d AS (
  SELECT *, date_diff('microsecond', invoice_date, payment_date) AS delay_micros
  FROM vendor_payments),
g AS (
  SELECT purchase_requisition, purchase_order, name_1, delay_micros, payt, payment_year,
         min(row_id) AS row_id, count(*) AS group_rows
  FROM d GROUP BY ALL)
SELECT row_id, purchase_requisition, purchase_order, name_1, payt, payment_year,
       CAST(floor(delay_micros / 86400000000) AS BIGINT) AS delay_days,
       CASE WHEN payt IS NULL THEN 0
            WHEN regexp_full_match(right(payt, 2), '[0-9]+') THEN CAST(right(payt, 2) AS INTEGER)
       END AS term_days,
       group_rows
FROM g
"""

_CODES_SQL = f"""
WITH p AS ({VENDOR_PAYMENTS_PREPARED_SQL})
SELECT *, payt IS NULL AS f_payment_terms_null,
       purchase_requisition IS NULL AS f_requisition_null,
       coalesce(delay_days = term_days, false) AS f_payment_terms_check
FROM p
"""
VENDOR_CODES = ["payment_terms_null", "requisition_null", "payment_terms_check"]

VENDOR_PAYMENTS_FIRST_ERROR_SQL = f"""
SELECT row_id, purchase_requisition, purchase_order, name_1, payt, payment_year, delay_days,
       term_days,
       CASE {' '.join(f"WHEN f_{c} THEN '{c}'" for c in VENDOR_CODES)} END AS error
FROM ({_CODES_SQL})
"""

VENDOR_PAYMENTS_SUMMARY_SQL = f"""
SELECT error, count(*) AS error_count FROM ({VENDOR_PAYMENTS_FIRST_ERROR_SQL})
WHERE error IS NOT NULL GROUP BY error
"""

VENDOR_PAYMENTS_FAILURES_SQL = (
    f"WITH f AS ({_CODES_SQL})\n"
    + "\nUNION ALL\n".join(f"SELECT row_id, '{c}' AS error FROM f WHERE f_{c}"
                           for c in VENDOR_CODES))

VENDOR_PAYMENTS_TERMS_DIFFERENT_SQL = f"""
SELECT row_id, name_1, delay_days, term_days FROM ({VENDOR_PAYMENTS_PREPARED_SQL})
WHERE delay_days <> term_days
"""

VENDOR_PAYMENTS_TERMS_LATE_SQL = f"""
SELECT row_id, name_1, delay_days, term_days, delay_days - term_days AS days_late
FROM ({VENDOR_PAYMENTS_PREPARED_SQL}) WHERE delay_days > term_days
"""

VENDOR_PAYMENTS_VERDICT_SQL = f"""
SELECT count(*) FILTER (WHERE f_payment_terms_null OR f_requisition_null OR f_payment_terms_check) = 0 AS passed,
       CAST(coalesce(sum(group_rows), 0) AS BIGINT) AS raw_rows, count(*) AS total_rows,
       count(*) FILTER (WHERE f_payment_terms_null OR f_requisition_null OR f_payment_terms_check) AS failed_rows
FROM ({_CODES_SQL})
"""

VENDOR_PAYMENTS_DUPLICATE_GROUPS_SQL = """
WITH d AS (
  SELECT *, date_diff('microsecond', invoice_date, payment_date) AS delay_micros
  FROM vendor_payments)
SELECT min(row_id) AS row_id, count(*) AS group_rows,
       list_sort(list(row_id))[2:] AS dropped_row_ids
FROM d GROUP BY purchase_requisition, purchase_order, name_1, delay_micros, payt, payment_year
HAVING count(*) >= 2
"""

VENDOR_TERM_COMPLIANCE_SQL = f"""
SELECT name_1, count(*) AS payments,
  count(*) FILTER (WHERE delay_days IS NOT NULL AND term_days IS NOT NULL) AS compared,
  count(*) FILTER (WHERE delay_days < term_days) AS early,
  count(*) FILTER (WHERE delay_days = term_days) AS on_term,
  count(*) FILTER (WHERE delay_days > term_days) AS late,
  avg(delay_days) AS avg_delay_days
FROM ({VENDOR_PAYMENTS_PREPARED_SQL}) GROUP BY name_1
"""

PAYMENT_TERM_CODES_SQL = """
SELECT payt, count(*) AS raw_rows,
       CASE WHEN payt IS NULL THEN 0
            WHEN regexp_full_match(right(payt, 2), '[0-9]+') THEN CAST(right(payt, 2) AS INTEGER)
       END AS term_days
FROM vendor_payments GROUP BY payt
"""


def vendor_payments_late_extractions(spark: SparkSession, tables_dir: str,
                                     lag_days: int = 7) -> DataFrame:
    """Per vendor: paid lines, lines extracted more than ``lag_days`` whole
    days after payment, and the longest lag in whole days, to watch the
    extraction pipeline.  Lines without a payment date are not counted."""
    raw = load(spark, tables_dir, "vendor_payments").where(F.col("payment_date").isNotNull())
    lag = fn.elapsed_days("payment_date", "loaded_at")
    return raw.groupBy("name_1").agg(
        F.count(F.lit(1)).alias("paid_lines"),
        F.count_if(lag > F.lit(lag_days)).alias("late_lines"),
        F.max(lag).alias("max_lag_days"))


VENDOR_PAYMENTS_LATE_EXTRACTIONS_SQL = """
SELECT name_1, count(*) AS paid_lines,
       count(*) FILTER (WHERE floor(date_diff('microsecond', payment_date, loaded_at) / 86400000000) > 7)
         AS late_lines,
       CAST(max(floor(date_diff('microsecond', payment_date, loaded_at) / 86400000000)) AS BIGINT)
         AS max_lag_days
FROM vendor_payments WHERE payment_date IS NOT NULL GROUP BY name_1
"""


def vendor_name_matches(spark: SparkSession, tables_dir: str, max_edits: int = 2) -> DataFrame:
    """Pairs of vendor names that differ only in case, white space or up to
    ``max_edits`` typing errors, with the rows holding each, to merge vendors.
    Names are compared in folded form (see ``folded``)."""
    names = (load(spark, tables_dir, "vendor_payments").where("name_1 is not null")
             .groupBy("name_1").agg(F.count(F.lit(1)).alias("rows")).withColumn("form", folded(F.col("name_1"))))
    forms = names.select("form").distinct()
    near = similar_texts(forms, "form", max_edits)
    same = forms.select(F.col("form").alias("a"), F.col("form").alias("b"), F.lit(0).alias("edits"))
    side = lambda form, n: names.select(F.col("form").alias(form), F.struct("name_1", "rows").alias(n))
    pairs = near.union(same).join(side("a", "x"), "a").join(side("b", "y"), "b")
    first, second = F.least("x", "y"), F.greatest("x", "y")
    return (pairs.where((F.col("edits") > 0) | (F.col("x.name_1") < F.col("y.name_1")))
            .select(first["name_1"].alias("name_a"), second["name_1"].alias("name_b"), "edits",
                    first["rows"].alias("rows_a"), second["rows"].alias("rows_b")))


VENDOR_NAME_MATCHES_SQL = """
WITH n AS (SELECT name_1, count(*) AS rows, trim(regexp_replace(lower(name_1), '\\s+', ' ', 'g')) AS form
           FROM vendor_payments WHERE name_1 IS NOT NULL GROUP BY name_1)
SELECT a.name_1 AS name_a, b.name_1 AS name_b, CAST(levenshtein(a.form, b.form) AS INTEGER) AS edits,
       a.rows AS rows_a, b.rows AS rows_b
FROM n a JOIN n b ON a.name_1 < b.name_1 AND levenshtein(a.form, b.form) <= 2
"""


def vendor_double_payments(spark: SparkSession, tables_dir: str, gap_hours: int = 48) -> DataFrame:
    """Invoices paid again soon: runs of two or more distinct payment times of
    one invoice (order and invoice time), each at most ``gap_hours`` after the
    one before.  Lines extracted again add to ``lines`` only."""
    invoice = ["purchase_order", "invoice_date"]
    times = (load(spark, tables_dir, "vendor_payments").where("payment_date is not null")
             .groupBy(*invoice, "payment_date").agg(F.count(F.lit(1)).alias("lines")))
    order = Window.partitionBy(*invoice).orderBy("payment_date")
    since = fn.micros_between(F.lag("payment_date").over(order), "payment_date")
    runs = (times.withColumn("starts", (since > gap_hours * 3_600_000_000).cast("int"))
            .withColumn("run", F.sum(F.coalesce("starts", F.lit(0))).over(order)))
    return (runs.groupBy(*invoice, "run")
            .agg(F.min("payment_date").alias("first_payment"), F.max("payment_date").alias("last_payment"),
                 F.count(F.lit(1)).alias("payments"), F.sum("lines").alias("lines"))
            .where("payments >= 2").drop("run"))


VENDOR_DOUBLE_PAYMENTS_SQL = """
WITH t AS (SELECT purchase_order, invoice_date, payment_date, count(*) AS lines FROM vendor_payments
           WHERE payment_date IS NOT NULL GROUP BY ALL),
s AS (SELECT *, coalesce(payment_date - lag(payment_date) OVER w > INTERVAL 48 HOURS, false) AS starts
      FROM t WINDOW w AS (PARTITION BY purchase_order, invoice_date ORDER BY payment_date)),
r AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY purchase_order, invoice_date ORDER BY payment_date) AS run
      FROM s)
SELECT purchase_order, invoice_date, min(payment_date) AS first_payment, max(payment_date) AS last_payment,
       count(*) AS payments, CAST(sum(lines) AS BIGINT) AS lines
FROM r GROUP BY purchase_order, invoice_date, run HAVING count(*) >= 2
"""
