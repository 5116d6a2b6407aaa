"""Column contracts inferred from an export's values, to check the next export.

Exports store most columns as text and hold some dirt, so a type or a list of
values counts when at least nine in ten values keep to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from tablecheck.functions import columns as fn
from tablecheck.plans.combined import SCHEMAS
from tablecheck.plans.common import load, report_path
from tablecheck.sources.tables import write_report

CONTRACT = ("column_name string, present long, inferred_type string, misfits long, "
            "allowed_values array<string>, not_allowed long")

# Texts that read as a type, exactly as stored; the first that fits is taken.
_WHOLE = r"^-?(0|[1-9][0-9]*)\z"
_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_FITS = {
    "bigint": lambda t: F.regexp_like(t, F.lit(_WHOLE)) & t.try_cast("bigint").isNotNull(),
    "double": lambda t: F.regexp_like(t, F.lit(_NUMBER)),
    "date": lambda t: F.regexp_like(t, F.lit(_DATE)) & t.try_cast("date").isNotNull(),
}


def _present(df: DataFrame, c: str) -> Column:
    """Whether the value is there: not null, NaN, blank or a spelling of the sentinel."""
    kind = df.schema[c].dataType
    if isinstance(kind, StringType):
        return F.col(c).isNotNull() & ~fn.is_blank(c) & (F.lower(fn.trim_ws(c)) != fn.SENTINEL.lower())
    return F.col(c).isNotNull() & ~F.isnan(c) if isinstance(kind, (FloatType, DoubleType)) else F.col(c).isNotNull()


def infer_contract(df: DataFrame) -> DataFrame:
    """One row per column: its values, their type, how many don't fit it, and
    for texts the frequent values (each 1% of the values and 10 rows or more) if
    nine in ten rows hold one of them, with the number of other values."""
    spark, texts = df.sparkSession, [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    there = {c: _present(df, c) for c in df.columns}
    counts = df.agg(*[F.count_if(there[c]).alias(f"{i}") for i, c in enumerate(df.columns)],
                    *[F.count_if(there[c] & fits(F.col(c))).alias(f"{df.columns.index(c)} {kind}")
                      for c in texts for kind, fits in _FITS.items()]).first()
    found, words = {}, {}
    for i, c in enumerate(df.columns):
        present = counts[f"{i}"]
        fitting = {k: counts[f"{i} {k}"] for k in _FITS} if c in texts else {df.schema[c].dataType.simpleString(): present}
        kind = next((k for k, n in fitting.items() if 10 * n >= 9 * present and (present or c not in texts)), "string")
        found[c] = [c, present, kind, present - fitting.get(kind, present), None, None]
        if c in texts and kind == "string" and present:
            words[c] = present
    if words:
        # At most a hundred values per column can each make up 1% of it.
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.when(there[c], F.col(c)).alias("value"), F.lit(n).alias("present"))
                                     for c, n in words.items()]))
        frequent = (df.select(values.alias("v")).select("v.*").where(F.col("value").isNotNull())
                    .groupBy("c", "present", "value").agg(F.count(F.lit(1)).alias("n"))
                    .where((F.col("n") >= 10) & (F.col("n") * 100 >= F.col("present"))))
        for r in frequent.groupBy("c").agg(F.array_sort(F.collect_list("value")).alias("allowed"), F.sum("n").alias("n")).collect():
            if 10 * r.n >= 9 * words[r.c]:
                found[r.c][4:] = [r.allowed, words[r.c] - r.n]
    return spark.createDataFrame([tuple(r) for r in found.values()], CONTRACT)


def contract_breaches(df: DataFrame, contract: DataFrame) -> DataFrame:
    """Values of ``df`` that break a contract, with their rows: ``problem`` is
    'type' or 'not allowed', or 'absent' for a column that isn't there."""
    problems, absent = [], []
    for r in contract.collect():  # one row per column
        if r.column_name not in df.columns:
            absent.append((r.column_name, None, "absent", None))
            continue
        text, stored = fn.as_text(r.column_name), df.schema[r.column_name].dataType.simpleString()
        problem = F.lit(None).cast("string")
        if r.allowed_values is not None:
            problem = F.when(~text.isin(r.allowed_values), "not allowed")
        elif r.inferred_type not in ("string", stored):
            fits = _FITS.get(r.inferred_type, lambda t, kind=r.inferred_type: t.try_cast(kind).isNotNull())(text)
            problem = F.when(~fits, "type")
        problems.append(F.when(_present(df, r.column_name) & problem.isNotNull(), F.struct(
            F.lit(r.column_name).alias("column_name"), text.alias("value"), problem.alias("problem"))))
    schema = "column_name string, value string, problem string, row_count long"
    out = df.sparkSession.createDataFrame(absent, schema)
    if not problems:
        return out
    rows = df.select(F.explode(F.array_compact(F.array(*problems))).alias("p")).select("p.*")
    return out.unionByName(rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("row_count")))


def inferred_contracts(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """The contracts of all five exports, each also written below
    ``report_dir``/contracts, replacing the previous one."""
    parts = []
    for name in SCHEMAS:
        contract = infer_contract(load(spark, tables_dir, name))
        write_report(contract, report_path(spark, report_dir, f"contracts/{name}"))
        parts.append(contract.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


# Expected-result SQL (DuckDB).
_SPACE = "[\\t\\n\\x0B\\f\\r ]"


def infer_sql(table: str, column: str, stored: str) -> str:
    """The contract of one column; ``stored`` is its type in the table."""
    if stored != "string":
        missing = f"{column} IS NULL" + (f" OR isnan({column})" if stored == "double" else "")
        return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) FILTER (WHERE NOT ({missing})) AS present, "
                f"'{stored}' AS inferred_type, 0 AS misfits, CAST(NULL AS VARCHAR[]) AS allowed_values, NULL AS not_allowed FROM {table}")
    return f"""
SELECT '{table}', '{column}', p, t, CASE t WHEN 'bigint' THEN p - b WHEN 'double' THEN p - d WHEN 'date' THEN p - y ELSE 0 END,
       CASE WHEN t = 'string' AND 10 * k >= 9 * p THEN allowed END, CASE WHEN t = 'string' AND 10 * k >= 9 * p THEN p - k END
FROM (SELECT *, CASE WHEN p = 0 THEN 'string' WHEN 10 * b >= 9 * p THEN 'bigint' WHEN 10 * d >= 9 * p THEN 'double'
                     WHEN 10 * y >= 9 * p THEN 'date' ELSE 'string' END AS t
      FROM (SELECT coalesce(sum(n), 0) AS p,
                   coalesce(sum(n) FILTER (WHERE regexp_full_match(v, '-?(0|[1-9][0-9]*)') AND TRY_CAST(v AS BIGINT) IS NOT NULL), 0) AS b,
                   coalesce(sum(n) FILTER (WHERE regexp_full_match(v, '-?(0|[1-9][0-9]*)(\\.[0-9]+)?')), 0) AS d,
                   coalesce(sum(n) FILTER (WHERE regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(v AS DATE) IS NOT NULL), 0) AS y,
                   sum(n) FILTER (WHERE n >= 10 AND 100 * n >= all_n) AS k,
                   list_sort(list(v) FILTER (WHERE n >= 10 AND 100 * n >= all_n)) AS allowed
            FROM (SELECT {column} AS v, count(*) AS n, sum(count(*)) OVER () AS all_n FROM {table}
                  WHERE {column} IS NOT NULL AND NOT regexp_full_match({column}, '{_SPACE}*')
                    AND lower(regexp_replace({column}, '^{_SPACE}+|{_SPACE}+$', '', 'g')) <> 'dnp' GROUP BY {column})))"""


INFERRED_CONTRACTS_SQL = " UNION ALL ".join(
    infer_sql(t, f.name, f.dataType.simpleString()) for t, schema in SCHEMAS.items() for f in schema.fields)
