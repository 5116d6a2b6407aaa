"""Column profiles: missing values of both kinds, and distinct counts.

Each table is profiled by one aggregation over all its columns, so it is
scanned once and every task returns a single partial row.
"""

from __future__ import annotations

import math
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from tablecheck.functions import columns as fn


def _stack(agg: DataFrame, table: str, cols: list[str], fields: list[str]) -> DataFrame:
    """One row per column from a one-row aggregate with ``<field>_<i>`` columns."""
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col("row_count"), *[F.col(f"{f}_{i}").alias(f) for f in fields])
        for i, c in enumerate(cols)])).alias("s")).select("s.*")


def missing_profile(df: DataFrame, table: str, sentinel: str = fn.SENTINEL) -> DataFrame:
    """Per column: rows, nulls (NaN counts as null), exact sentinels, near
    sentinels (the sentinel after trimming and ignoring case, but not exactly
    it) and blank texts.  Non-text columns have 0 for the last three."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        null = c.isNull() | F.isnan(c) if isinstance(f.dataType, (DoubleType, FloatType)) \
            else c.isNull()
        aggs.append(F.count_if(null).alias(f"nulls_{i}"))
        if isinstance(f.dataType, StringType):
            aggs += [F.count_if(fn.is_sentinel(c, sentinel)).alias(f"sentinels_{i}"),
                     F.count_if(fn.is_near_sentinel(c, sentinel)).alias(f"near_sentinels_{i}"),
                     F.count_if(fn.is_blank(c)).alias(f"blanks_{i}")]
        else:
            aggs += [F.lit(0).cast("bigint").alias(f"{k}_{i}")
                     for k in ("sentinels", "near_sentinels", "blanks")]
    return _stack(df.agg(*aggs), table, df.columns,
                  ["nulls", "sentinels", "near_sentinels", "blanks"])


def sentinel_variants(df: DataFrame, table: str, sentinel: str = fn.SENTINEL) -> DataFrame:
    """Exact spellings of the sentinel that are not the sentinel, per text
    column, with their row counts (values kept byte for byte)."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    hits = F.array(*[F.when(fn.is_near_sentinel(c, sentinel),
                            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                     for c in text])
    found = df.select(F.explode(F.array_compact(hits)).alias("h")).select("h.*")
    return (found.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "row_count"))


def approx_distinct(df: DataFrame, table: str, rsd: float = 0.01) -> DataFrame:
    """Per column: exact rows and an estimate of distinct non-null values
    (HyperLogLog sketches, relative standard deviation about ``rsd``).

    One aggregation with a sketch per column: every task ships one row, and an
    empty table still has a row per column.
    """
    bits = max(4, math.ceil(2 * math.log2(1.04 / rsd)))
    hashed = [F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(f"`{c}`")) for c in df.columns]
    counts = df.agg(F.count(F.lit(1)).alias("rows"), *[
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(h, bits)), F.lit(0)).alias(f"c{i}")
        for i, h in enumerate(hashed)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col("rows").alias("row_count"), F.col(f"c{i}").cast("bigint").alias("approx_distinct"))
        for i, c in enumerate(df.columns)])).alias("c")).select("c.*")
