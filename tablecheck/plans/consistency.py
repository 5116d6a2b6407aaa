"""Attributes that should be the same on all rows of one entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions import columns as fn
from tablecheck.plans.common import load

# Per table, the entity's key and the attributes that should not vary.
CHECKS = {
    "payroll": ("empl_id", ["company_description", "emirates_id", "phone_number", "email_address", "bank_bankname",
                            "iban", "date_of_birith", "joining_date", "national_expiry_date"]),
    "vendor_payments": ("purchase_order", ["purchase_requisition", "name_1", "invoice_date", "payt"]),
    "trial_balance": ("gl_account", ["account_type"]),
    "sport_events": ("event_category_id", ["event_category"]),
}
# Tables in which the sentinel text stands for a missing value.
WITH_SENTINEL = {"sport_events"}


def varying_attributes(df: DataFrame, key: str, columns: list[str], sentinel: str | None = None) -> DataFrame:
    """Per column: keys with a value (``entities``), keys with several
    (``inconsistent``) and rows without their key's most frequent value
    (``minority_rows``).  Missing keys and values are left out.

    Rows are counted per key and value first, so a key with very many rows meets
    the others of its kind as one row per value."""
    def known(c: str):
        text = fn.as_text(c)
        return F.nullif(text, F.lit(sentinel)) if sentinel is not None else text

    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), known(c).alias("value")) for c in columns]))
    rows = df.select(known(key).alias("key"), values.alias("v")).select("key", "v.*").where("key is not null and value is not null")
    per_value = rows.groupBy("column_name", "key", "value").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_value.groupBy("column_name", "key").agg(
        F.count(F.lit(1)).alias("values"), (F.sum("n") - F.max("n")).alias("others"))
    return per_key.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("entities"), F.count_if(F.col("values") > 1).alias("inconsistent"),
        F.sum("others").alias("minority_rows"))


def entity_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per attribute of employees, orders, accounts and event
    categories, also where a table is empty, to find those that vary."""
    out = None
    for table, (key, columns) in CHECKS.items():
        found = varying_attributes(load(spark, tables_dir, table), key, columns,
                                   fn.SENTINEL if table in WITH_SENTINEL else None)
        all_ = spark.createDataFrame([(table, key, c) for c in columns], "table_name string, key_column string, column_name string")
        part = all_.join(found, "column_name", "left").select(
            "table_name", "key_column", "column_name",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("entities", "inconsistent", "minority_rows")])
        out = part if out is None else out.unionByName(part)
    return out


def _check_sql(table: str, key: str, column: str) -> str:
    known = (lambda c: f"nullif({c}, 'DNP')") if table in WITH_SENTINEL else (lambda c: c)
    return f"""
SELECT '{table}' AS table_name, '{key}' AS key_column, '{column}' AS column_name, count(*) AS entities,
       count(*) FILTER (WHERE k > 1) AS inconsistent, CAST(coalesce(sum(others), 0) AS BIGINT) AS minority_rows
FROM (SELECT key, count(*) AS k, sum(n) - max(n) AS others
      FROM (SELECT {known(key)} AS key, {known(column)} AS value, count(*) AS n FROM {table} GROUP BY ALL)
      WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key)"""


ENTITY_CONSISTENCY_SQL = " UNION ALL ".join(_check_sql(t, k, c) for t, (k, cs) in CHECKS.items() for c in cs)
