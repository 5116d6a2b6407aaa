"""Clean rows for use downstream, and failing rows with their errors for correction."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tablecheck.operators.validation import ValidationResult, validate
from tablecheck.plans import payroll, players, sport_events, trial_balance, vendor_payments
from tablecheck.plans.common import load, report_path, with_dataset

QUARANTINED = "quarantined"


def kept_payments(payments: DataFrame, columns: list[str] | None = None) -> tuple[ValidationResult, list[str]]:
    """The checks of vendor payments on the line that each group of repeated
    lines keeps, with that line's own ``columns`` (all unless named)."""
    columns, lines = columns or payments.columns, vendor_payments.with_delay(payments)
    kept = (lines.groupBy(*vendor_payments.GROUP_KEY)
            .agg(F.min(F.struct("row_id", F.struct(*columns).alias("line"))).alias("kept")))
    prepared = vendor_payments.derive(kept.withColumn("row_id", F.col("kept.row_id")), extra=("kept",))
    return validate(prepared, vendor_payments.suite()), [f"kept.line.{c}" for c in columns]


def split_rows(res: ValidationResult, columns: list[str], path: str) -> None:
    """Write the rows below ``path``, replacing what is there: clean ones in
    the folder ``quarantined=false``, failing ones in ``quarantined=true``, each
    with ``errors`` (its codes, ascending; null for clean rows).

    Both tables come from one pass over the rows, and both exist even when
    no row belongs there."""
    spark, bad = res.flagged.sparkSession, res.any_failure()
    seen = Observation(f"split_{uuid.uuid4().hex}")
    rows = (res.flagged.select(*[F.col(c) for c in columns],
                               F.when(bad, F.array_sort(F.array_compact(res.error_codes()))).alias("errors"),
                               bad.alias(QUARANTINED))
            .observe(seen, F.count_if(F.col(QUARANTINED)).alias("true"), F.count_if(~F.col(QUARANTINED)).alias("false")))
    rows.write.mode("overwrite").partitionBy(QUARANTINED).parquet(path)
    for side, count in seen.get.items():
        if not count:
            spark.createDataFrame([], rows.drop(QUARANTINED).schema).write.mode("overwrite").parquet(f"{path}/{QUARANTINED}={side}")


def clean_and_quarantine(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Split all five tables (see ``split_rows``) into folders below
    ``report_dir``/split and return the quarantined rows with their errors.  Of
    vendor payments, only the line that each group of repeats keeps is written."""
    results = {m.__name__.rsplit(".", 1)[1]: m.checks(spark, tables_dir) for m in (sport_events, trial_balance, payroll)}
    results["players"] = players.player_checks(spark, tables_dir)
    split = {}
    for name, res in results.items():
        split[name] = res, load(spark, tables_dir, name).columns
    split["vendor_payments"] = kept_payments(load(spark, tables_dir, "vendor_payments"))
    out, found = None, StructType([StructField("row_id", load(spark, tables_dir, "payroll").schema["row_id"].dataType),
                                   StructField("errors", ArrayType(StringType()))])
    for name, (res, columns) in split.items():
        path = report_path(spark, report_dir, f"split/{name}")
        split_rows(res, columns, path)
        part = with_dataset(spark.read.schema(found).parquet(f"{path}/{QUARANTINED}=true"), name)
        out = part if out is None else out.unionByName(part)
    return out
