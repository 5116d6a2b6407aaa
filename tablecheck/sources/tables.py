"""Table input and report output.

Inputs are read with Spark's own readers (Parquet by default; CSV and JSON
with a declared schema), so filters and column selections reach the scan.
Spreadsheet labels such as ``bank (bankName)`` become ``bank_bankname``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def normalised_name(raw: str) -> str:
    """Lower case; every run of characters other than ASCII letters and digits
    becomes one '_'; leading and trailing '_' removed."""
    return _NON_ALNUM.sub("_", raw.lower()).strip("_")


def header_mapping(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """One row per column, in order: position, raw_name, column_name.

    Raises ``ValueError`` when two raw names normalise to the same name.
    """
    rows, seen = [], {}
    for i, raw in enumerate(df.columns):
        name = normalised_name(raw)
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {raw!r} both normalise to {name!r}")
        seen[name] = raw
        rows.append((table_name, i, raw, name))
    schema = StructType([StructField("table_name", StringType()),
                         StructField("position", IntegerType(), False),
                         StructField("raw_name", StringType(), False),
                         StructField("column_name", StringType(), False)])
    return df.sparkSession.createDataFrame(rows, schema)


def normalise_headers(df: DataFrame) -> DataFrame:
    """The same rows with normalised column names (collisions raise)."""
    names = [normalised_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        dup = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"raw column names collide after normalisation: {dup}")
    return df.toDF(*names)


def read_table(spark: SparkSession, path: str, format: str = "parquet",
               schema: StructType | str | None = None, normalise: bool = False,
               **options: str) -> DataFrame:
    """Load a whole table.  CSV and JSON should be given a schema (no
    inference pass over the data); ``normalise`` renames spreadsheet labels."""
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    if format == "csv" and "header" not in options:
        reader = reader.option("header", "true")
    df = reader.load(path)
    return normalise_headers(df) if normalise else df


def write_report(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Write a report to a folder, replacing the previous report there.

    Written always, also when no row fails, so readers never see a stale one.
    """
    df.write.mode("overwrite").format(format).save(path)


def read_report(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read a report written by ``write_report``."""
    return spark.read.format(format).load(path)
