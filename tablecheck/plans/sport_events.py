"""Completeness of sport events.

Eight codes: six text fields recorded as not provided (the exact sentinel
``DNP``), both dates missing, and medals missing (the four medal cells all
read as numbers summing to 0, or all four are the sentinel; the two tests
share one code).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from tablecheck.functions import columns as fn
from tablecheck.operators.prepare import exact_duplicates
from tablecheck.operators.validation import ValidationResult, validate
from tablecheck.plans.common import load, report_path, write_and_count
from tablecheck.rules import Suite, forbid, nonzero_total, not_all_missing, not_sentinel
from tablecheck.sources.tables import read_report, write_report

TEXT_FIELDS = ["event_name", "event_category", "event_type", "event_venue",
               "event_age_group", "emiratis_winner"]
MEDALS = ["gold_medals", "silver_medals", "bronze_medals", "no_medals"]

SCHEMA = StructType(
    [StructField("row_id", LongType(), False), StructField("event_category_id", StringType())]
    + [StructField(c, StringType()) for c in TEXT_FIELDS]
    + [StructField("event_start_date", TimestampNTZType()),
       StructField("event_end_date", TimestampNTZType())]
    + [StructField(c, StringType()) for c in MEDALS])


def suite(sentinel: str = fn.SENTINEL) -> Suite:
    """The sport-events completeness suite."""
    return Suite("sport_events", tuple(
        [not_sentinel(c, sentinel=sentinel) for c in TEXT_FIELDS]
        + [not_all_missing(["event_start_date", "event_end_date"], "event_dates_missing"),
           nonzero_total(MEDALS, "medals_missing"),
           not_all_missing(MEDALS, "medals_missing", sentinel=sentinel)]))


def checks(spark: SparkSession, tables_dir: str) -> ValidationResult:
    return validate(load(spark, tables_dir, "sport_events", SCHEMA), suite())


def sport_events_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failing event row with each code it breaks."""
    return checks(spark, tables_dir).failures()


def sport_events_annotated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event row once per code it breaks, or once with a null error."""
    return checks(spark, tables_dir).annotated()


def sport_events_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line: passed, total_rows, failed_rows."""
    return checks(spark, tables_dir).verdict()


def sport_events_summary_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing rows per code within each event category, with the category's size."""
    return checks(spark, tables_dir).summary(by=["event_category"], group_rows="group_rows")


def sport_events_medal_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: the medal total read from text cells and the medal rule's outcome."""
    df = load(spark, tables_dir, "sport_events", SCHEMA)
    total = fn.row_total([fn.decimal_text(c) for c in MEDALS])
    all_sentinel = F.coalesce(
        fn.is_sentinel(MEDALS[0]) & fn.is_sentinel(MEDALS[1])
        & fn.is_sentinel(MEDALS[2]) & fn.is_sentinel(MEDALS[3]), F.lit(False))
    return df.select("row_id", total.alias("medal_total"), all_sentinel.alias("all_sentinel"),
                     (F.coalesce(total == 0, F.lit(False)) | all_sentinel).alias("medals_missing"))


def sport_events_assessment(spark: SparkSession, tables_dir: str,
                            report_dir: str | None = None) -> DataFrame:
    """Check every event, write the annotated report (replacing the previous
    one) and return failing rows per code."""
    res = checks(spark, tables_dir)
    return write_and_count(spark, res, report_path(spark, report_dir, "sport_events"))


# Expected-result SQL (DuckDB) for the queries above, over a view named sport_events.
_NUM = ("CASE WHEN regexp_full_match(regexp_replace({c}, '^[\\t\\n\\x0B\\f\\r ]+|[\\t\\n\\x0B\\f\\r ]+$', '', 'g'), "
        "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace({c}, "
        "'^[\\t\\n\\x0B\\f\\r ]+|[\\t\\n\\x0B\\f\\r ]+$', '', 'g') AS DOUBLE) END")
_MEDAL_TOTAL = " + ".join(_NUM.format(c=c) for c in MEDALS)

SPORT_EVENTS_FLAGS_SQL = f"""
SELECT *,
  coalesce(event_name = 'DNP', false) AS f_event_name_missing,
  coalesce(event_category = 'DNP', false) AS f_event_category_missing,
  coalesce(event_type = 'DNP', false) AS f_event_type_missing,
  coalesce(event_venue = 'DNP', false) AS f_event_venue_missing,
  coalesce(event_age_group = 'DNP', false) AS f_event_age_group_missing,
  coalesce(emiratis_winner = 'DNP', false) AS f_emiratis_winner_missing,
  (event_start_date IS NULL AND event_end_date IS NULL) AS f_event_dates_missing,
  coalesce(({_MEDAL_TOTAL}) = 0, false)
    OR coalesce(gold_medals = 'DNP' AND silver_medals = 'DNP' AND bronze_medals = 'DNP'
                AND no_medals = 'DNP', false) AS f_medals_missing
FROM sport_events
"""

SPORT_EVENT_CODES = [f"{c}_missing" for c in TEXT_FIELDS] + ["event_dates_missing",
                                                              "medals_missing"]

SPORT_EVENTS_FAILURES_SQL = (
    f"WITH f AS ({SPORT_EVENTS_FLAGS_SQL})\n"
    + "\nUNION ALL\n".join(f"SELECT row_id, '{c}' AS error FROM f WHERE f_{c}"
                           for c in SPORT_EVENT_CODES))

SPORT_EVENTS_SUMMARY_SQL = (
    f"SELECT error, count(*) AS error_count FROM ({SPORT_EVENTS_FAILURES_SQL}) GROUP BY error")

SPORT_EVENTS_ANNOTATED_SQL = f"""
WITH fl AS ({SPORT_EVENTS_FAILURES_SQL})
SELECT s.*, fl.error FROM sport_events s LEFT JOIN fl ON s.row_id = fl.row_id
"""

REPORT_ROUND_TRIP_SQL = SPORT_EVENTS_ANNOTATED_SQL

SPORT_EVENTS_VERDICT_SQL = f"""
WITH f AS ({SPORT_EVENTS_FLAGS_SQL})
SELECT count(*) FILTER (WHERE {' OR '.join('f_' + c for c in SPORT_EVENT_CODES)}) = 0 AS passed,
       count(*) AS total_rows,
       count(*) FILTER (WHERE {' OR '.join('f_' + c for c in SPORT_EVENT_CODES)}) AS failed_rows
FROM f
"""

SPORT_EVENTS_SUMMARY_BY_CATEGORY_SQL = f"""
WITH fl AS ({SPORT_EVENTS_FAILURES_SQL}),
g AS (SELECT event_category, count(*) AS group_rows FROM sport_events GROUP BY event_category)
SELECT s.event_category, fl.error, count(*) AS error_count, any_value(g.group_rows) AS group_rows
FROM fl JOIN sport_events s ON s.row_id = fl.row_id
JOIN g ON g.event_category IS NOT DISTINCT FROM s.event_category
GROUP BY s.event_category, fl.error
"""

SPORT_EVENTS_MEDAL_CHECK_SQL = f"""
SELECT row_id, {_MEDAL_TOTAL} AS medal_total,
  coalesce(gold_medals = 'DNP' AND silver_medals = 'DNP' AND bronze_medals = 'DNP'
           AND no_medals = 'DNP', false) AS all_sentinel,
  coalesce(({_MEDAL_TOTAL}) = 0, false) OR coalesce(gold_medals = 'DNP' AND silver_medals = 'DNP'
           AND bronze_medals = 'DNP' AND no_medals = 'DNP', false) AS medals_missing
FROM sport_events
"""


def report_round_trip(spark: SparkSession, tables_dir: str,
                      report_dir: str | None = None) -> DataFrame:
    """Write the annotated report (always, replacing the previous one) and read it back."""
    path = report_path(spark, report_dir, "sport_events_annotated")
    write_report(checks(spark, tables_dir).annotated(), path)
    return read_report(spark, path)


def sport_events_duplicate_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events entered more than once (equal in every column but the row id):
    one row per repeat, under the kept row id."""
    return exact_duplicates(load(spark, tables_dir, "sport_events", SCHEMA))


SPORT_EVENTS_DUPLICATE_ENTRIES_SQL = f"""
SELECT kept AS row_id, group_rows, row_id AS dropped_row_id FROM (
  SELECT row_id,
         min(row_id) OVER (PARTITION BY {', '.join(c for c in SCHEMA.names if c != 'row_id')}) AS kept,
         count(*) OVER (PARTITION BY {', '.join(c for c in SCHEMA.names if c != 'row_id')}) AS group_rows
  FROM sport_events)
WHERE row_id <> kept
"""


def sport_events_date_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose end date is before their start date (both present)."""
    res = validate(load(spark, tables_dir, "sport_events", SCHEMA), Suite("event_dates", (
        forbid(F.col("event_end_date") < F.col("event_start_date"), "event_ends_before_start"),)))
    return (res.flagged.where(res.any_failure())
            .select("row_id", "event_category", "event_start_date", "event_end_date"))


SPORT_EVENTS_DATE_ORDER_SQL = """
SELECT row_id, event_category, event_start_date, event_end_date FROM sport_events
WHERE event_end_date < event_start_date
"""
