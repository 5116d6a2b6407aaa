"""Row identity for keyless file exports.

A Parquet row is identified by its file and its 0-based position in that
file, both read from the scan's metadata.  Reading the same files again gives
every row the same identity; repeated lines get one identity each.  Exports
in formats without row positions (CSV, JSON) are staged to Parquet first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_with_identity(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All columns of the Parquet files under ``path`` plus source_file and source_row."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.select(F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.row_index").alias("source_row"), *df.columns)
