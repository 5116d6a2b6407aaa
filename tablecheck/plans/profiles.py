"""Profiles of the five assessed tables, for a first look at their quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecheck.operators import profile
from tablecheck.plans import payroll, players, sport_events
from tablecheck.plans.common import load

TABLES = ["sport_events", "trial_balance", "payroll", "vendor_payments", "players"]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and column: nulls, exact sentinels, near sentinels and blanks."""
    return _union([profile.missing_profile(load(spark, tables_dir, t), t) for t in TABLES])


def sentinel_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of the sentinel that the exact rules miss, per text column."""
    return _union([profile.sentinel_variants(load(spark, tables_dir, t), t)
                   for t in ("sport_events", "players")])


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct values per column of every table."""
    return _union([profile.approx_distinct(load(spark, tables_dir, t), t) for t in TABLES])


# Expected-result SQL (DuckDB).  Columns of each table with their kind: text,
# floating point, or other.
def _kinds(table: str) -> list[tuple[str, str]]:
    if table == "sport_events":
        return [(f.name, "text" if f.dataType.typeName() == "string" else "other")
                for f in sport_events.SCHEMA.fields]
    if table == "players":
        return [("row_id", "other")] + [(c, "text") for c in players.FIELDS]
    if table == "trial_balance":
        return [("row_id", "other"), ("company_code", "other"), ("fiscal_year", "other"),
                ("gl_account", "text"), ("account_name", "text"), ("account_type", "text"),
                ("starting_balance", "other"), ("debit_balance", "float"),
                ("credit_balance", "float"), ("ending_balance", "float")]
    if table == "payroll":
        return ([("row_id", "other"), ("empl_id", "other"), ("pay_period", "other"),
                 ("company_description", "text"), ("gross_salary", "float")]
                + [(c, "float") for c in payroll.COMPONENTS]
                + [(c, "text") for c, _ in payroll.REQUIRED]
                + [(c, "text") for c, _ in payroll.DATES])
    return [("row_id", "other"), ("purchase_requisition", "text"), ("purchase_order", "text"),
            ("name_1", "text"), ("invoice_date", "other"), ("payment_date", "other"),
            ("payt", "text"), ("payment_year", "other"), ("loaded_at", "other")]


_TRIM = "regexp_replace({c}, '^[\\t\\n\\x0B\\f\\r ]+|[\\t\\n\\x0B\\f\\r ]+$', '', 'g')"
_NEAR = f"lower({_TRIM}) = 'dnp' AND {{c}} <> 'DNP'"


def _missing_sql(table: str, column: str, kind: str) -> str:
    null = f"{column} IS NULL" + (f" OR isnan({column})" if kind == "float" else "")
    if kind == "text":
        extra = (f"count(*) FILTER (WHERE {column} = 'DNP'), "
                 f"count(*) FILTER (WHERE {_NEAR.format(c=column)}), "
                 f"count(*) FILTER (WHERE regexp_full_match({column}, '[\\t\\n\\x0B\\f\\r ]*'))")
    else:
        extra = "0, 0, 0"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {null}) AS nulls, {extra} FROM {table}")


COLUMN_MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    _missing_sql(t, c, k) for t in TABLES for c, k in _kinds(t))

SENTINEL_VARIANTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS row_count "
    f"FROM {t} WHERE {_NEAR.format(c=c)} GROUP BY {c}"
    for t in ("sport_events", "players") for c, k in _kinds(t) if k == "text")
