"""Helpers shared by the ready-made jobs."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecheck.operators.validation import FINDINGS_SCHEMA, ValidationResult
from tablecheck.session import report_dir as default_report_dir
from tablecheck.session import table_path
from tablecheck.sources.tables import write_report


def load(spark: SparkSession, tables_dir: str, name: str,
         schema: StructType | None = None) -> DataFrame:
    """One table of the folder, read with its declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def report_path(spark: SparkSession, report_dir: str | None, name: str) -> str:
    """Folder of one named report."""
    return f"{(report_dir or default_report_dir(spark)).rstrip('/')}/{name}"


def write_and_count(spark: SparkSession, res: ValidationResult, path: str,
                    first_only: bool = False, columns: list[str] | None = None,
                    findings_path: str | None = None) -> DataFrame:
    """Write a validation's annotated report (every error, or the first error
    per row) and return its rows per error.

    The counts are observed on the flags while the report is written: one
    job, one scan of the input, and nothing is read back.  A row counts under
    a code when it fails it (or, with ``first_only``, when it is the row's
    first code).  With ``findings_path`` the table-level findings, whose
    counts are observed in the same pass, are written there too.
    """
    flags = [res.flag(c) for c in res.codes]
    metrics = []
    for i, f in enumerate(flags):
        cond = f
        for g in (flags[:i] if first_only else []):
            cond = cond & ~g
        metrics.append(F.count_if(cond).alias(f"c{i}"))
    schema = res.flagged.schema
    metrics += [F.count_if(r.fails(schema)).alias(f"t{i}") for i, r in enumerate(res.table_rules)]
    if metrics:
        obs = Observation(f"report_counts_{uuid.uuid4().hex}")
        res = replace(res, flagged=res.flagged.observe(obs, *metrics))
    write_report(res.annotated(first_only, columns), path)
    seen = obs.get if metrics else {}
    if findings_path is not None:
        found = [(r.code, int(seen[f"t{i}"]), None) for i, r in enumerate(res.table_rules)
                 if seen[f"t{i}"]]
        found += [(e, None, d) for e, d in res.schema_findings + res.unresolved]
        write_report(spark.createDataFrame(found, FINDINGS_SCHEMA), findings_path)
    rows = [(c, int(seen[f"c{i}"])) for i, c in enumerate(res.codes) if seen[f"c{i}"]]
    return spark.createDataFrame(rows, "error string, error_count bigint")


def with_dataset(df: DataFrame, name: str) -> DataFrame:
    """Prefix a summary with a literal dataset column."""
    return df.select(F.lit(name).alias("dataset"), *df.columns)


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row frames side by side in one row.

    The frames are stacked (each filling only its own columns) and folded with
    one aggregation, so no join is needed.
    """
    names = [c for f in frames for c in f.columns]
    types = {c: t for f in frames for c, t in f.dtypes}
    stacked = None
    for f in frames:
        part = f.select(*[F.col(c) if c in f.columns else F.lit(None).cast(types[c]).alias(c)
                          for c in names])
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.agg(*[F.max(c).alias(c) for c in names])
