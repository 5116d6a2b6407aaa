"""Payroll failure counts kept up to date while lines stream in.

Every line becomes facts: one per row code it fails, and one (employee,
account) fact when both are present.  A single streaming aggregation counts
facts per key in the state store; each micro-batch appends the keys it
changed to a change log.  Reading folds the log: the largest running count
per code, and the distinct (employee, account) pairs, from which employees
with more than one account are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablecheck.operators.validation import validate
from tablecheck.plans import payroll
from tablecheck.plans.common import load
from tablecheck.session import stream_path, work_dir
from tablecheck.sources.commits import append_changes, read_committed


def facts(lines: DataFrame) -> DataFrame:
    """(kind, key, detail) facts of payroll lines: ('code', error, null) and
    ('account', employee, iban)."""
    res = validate(payroll.with_calculated(lines), payroll.suite())
    items = [F.when(res.flag(c), F.struct(F.lit("code").alias("kind"), F.lit(c).alias("key"),
                                          F.lit(None).cast("string").alias("detail")))
             for c in res.codes]
    items.append(F.when(F.col("empl_id").isNotNull() & F.col("iban").isNotNull(),
                        F.struct(F.lit("account").alias("kind"),
                                 F.col("empl_id").cast("string").alias("key"),
                                 F.col("iban").alias("detail"))))
    return (res.flagged.select(F.explode(F.array_compact(F.array(*items))).alias("f"))
            .select("f.*"))


FACTS_SCHEMA = "kind string, key string, detail string, n long"


def fold_facts(changes: DataFrame) -> DataFrame:
    """The latest count per fact: running counts only grow, so the largest."""
    return changes.groupBy("kind", "key", "detail").agg(F.max("n").alias("n"))


def start(spark: SparkSession, source_dir: str, state_dir: str, glob: str = "*.parquet",
          max_files_per_trigger: int | None = None, available_now: bool = True,
          schema=None) -> StreamingQuery:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = (facts(reader.parquet(source_dir)).groupBy("kind", "key", "detail")
              .agg(F.count(F.lit(1)).alias("n")))

    w = (counts.writeStream.outputMode("update").foreachBatch(append_changes(f"{state_dir}/facts", fold_facts))
         .option("checkpointLocation", f"{state_dir}/checkpoint"))
    return (w.trigger(availableNow=True) if available_now else w).start()


def current_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """(error, error_count) for the lines consumed so far."""
    f = read_committed(spark, f"{state_dir}/facts", FACTS_SCHEMA)
    codes = (f.where(F.col("kind") == "code").groupBy(F.col("key").alias("error"))
             .agg(F.max("n").alias("error_count")))
    accounts = (f.where(F.col("kind") == "account").select("key", "detail").distinct()
                .groupBy("key").agg(F.count(F.lit(1)).alias("k")))
    emps = (accounts.agg(F.count_if(F.col("k") > 1).alias("error_count"))
            .select(F.lit(payroll.ACCOUNT_CODE).alias("error"), "error_count")
            .where(F.col("error_count") > 0))
    return codes.unionByName(emps)


def streaming_failure_counts(spark: SparkSession, tables_dir: str,
                             state_dir: str | None = None) -> DataFrame:
    """Stream the payroll table and return the counts per code."""
    base = state_dir or work_dir(spark, "payroll_stream")
    schema = load(spark, tables_dir, "payroll").schema
    start(spark, stream_path(tables_dir, "payroll"), base, schema=schema).awaitTermination()
    return current_counts(spark, base)


# Expected-result SQL (DuckDB): the final counts equal the one-shot assessment.
STREAMING_FAILURE_COUNTS_SQL = payroll.PAYROLL_SUMMARY_SQL
