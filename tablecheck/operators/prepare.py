"""Preparation steps that come before validation.

All are plain DataFrame plans.  Aggregations compute partial results before
their shuffle, so a key holding a large share of the rows is reduced in every
map task first; the one join is an equi-join that adaptive execution splits
when a key is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.functions import columns as fn
from tablecheck.rules import forbid


def drop_sentinel(df: DataFrame, col: str, sentinel: str = fn.SENTINEL) -> DataFrame:
    """Rows whose value is not exactly the sentinel; nulls are kept."""
    return df.where(~fn.as_text(col).eqNullSafe(F.lit(sentinel)))


def distinct_rows(df: DataFrame, cols: Sequence[str], row_id: str = "row_id",
                  group_rows: str | None = "group_rows") -> DataFrame:
    """One row per distinct combination of ``cols`` (nulls equal each other,
    text compared exactly), keeping the group's smallest row id and, when
    ``group_rows`` names a column, how many input rows the group holds."""
    aggs = [F.min(row_id).alias(row_id)]
    if group_rows:
        aggs.append(F.count(F.lit(1)).alias(group_rows))
    return df.groupBy(*cols).agg(*aggs)


def duplicate_members(df: DataFrame, cols: Sequence[str], row_id: str = "row_id") -> DataFrame:
    """One row per row that is not the kept one of its group of identical
    ``cols``: the kept (smallest) row id, the group's size and the dropped
    row id.  Groups are reduced by a partial aggregation and joined back to
    the rows (see ``lookup``), so no group is gathered in one place."""
    kept = (df.groupBy(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(cols)])
            .agg(F.min(row_id).alias("__kept"), F.count(F.lit(1)).alias("group_rows"))
            .where(F.col("group_rows") >= 2))
    rows = df.select(*cols, row_id)
    joined = lookup(rows, kept, list(cols), [f"__k{i}" for i in range(len(cols))], "inner")
    return (joined.where(F.col(row_id) != F.col("__kept"))
            .select(F.col("__kept").alias(row_id), "group_rows",
                    F.col(row_id).alias("dropped_row_id")))


def _keys(k: str | Sequence[str]) -> list[str]:
    return [k] if isinstance(k, str) else list(k)


def _null_safe(left_cols: list, right_cols: list):
    cond = left_cols[0].eqNullSafe(right_cols[0])
    for a, b in zip(left_cols[1:], right_cols[1:]):
        cond = cond & a.eqNullSafe(b)
    return cond


def lookup(left: DataFrame, right: DataFrame, left_on: str | Sequence[str],
           right_on: str | Sequence[str], how: str = "left", cardinality: str = "m:m") -> DataFrame:
    """Equi-join on one or more key columns where nulls match each other (as
    in pandas).

    Spark plans ``<=>`` as an ordinary hash key, so the join shuffles or
    broadcasts as any equi-join, and adaptive execution splits the rows of a key
    that holds many over several tasks.  ``cardinality`` ('1:1', '1:m', 'm:1' or
    'm:m') states which sides must hold each key at most once; a side that
    breaks it raises ``ValueError`` before the join runs.
    """
    lk, rk = _keys(left_on), _keys(right_on)
    if cardinality not in ("1:1", "1:m", "m:1", "m:m"):
        raise ValueError(f"cardinality must be 1:1, 1:m, m:1 or m:m, not {cardinality!r}")
    for side, df, key in (("left", left, lk), ("right", right, rk)):
        unique = cardinality[0 if side == "left" else 2] == "1"
        if unique and df.groupBy(*key).count().where(F.col("count") > 1).limit(1).count():
            raise ValueError(f"{side} side repeats values of {key}, breaking {cardinality}")
    return left.join(right, _null_safe([left[c] for c in lk], [right[c] for c in rk]), how)


def key_counts(df: DataFrame, key: str, name: str = "row_count") -> DataFrame:
    """Rows per key value, null included as a value."""
    return df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias(name))


def duplicate_keys(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                   left_name: str = "left", right_name: str = "right") -> DataFrame:
    """Keys held by two or more rows on either side of a join, with the number
    of rows on the other side that they match (null matching null).

    Both sides are reduced to one row per key before they meet, so the join
    moves key counts, not rows.
    """
    lc = key_counts(left, left_on, "n")
    rc = key_counts(right, right_on, "n")

    def side(mine: DataFrame, other: DataFrame, name: str) -> DataFrame:
        dup = mine.where(F.col("n") >= 2)
        j = dup.join(other.withColumnRenamed("n", "m").withColumnRenamed("key_value", "k2"),
                     F.col("key_value").eqNullSafe(F.col("k2")), "left")
        return j.select(F.lit(name).alias("side"), F.col("key_value").cast("string"),
                        F.col("n").alias("row_count"),
                        F.coalesce(F.col("m"), F.lit(0)).cast("bigint").alias("matches"))

    return side(lc, rc, left_name).unionByName(side(rc, lc, right_name))


def distinct_per_key(df: DataFrame, key: str, col: str, name: str | None = None) -> DataFrame:
    """Distinct non-null values of ``col`` per non-null ``key`` (0 when all are null).

    Spark plans a single distinct count as two aggregations: the first one,
    keyed on (key, value), removes repeats in every map task, so a key with a
    third of all rows only ships its distinct values.
    """
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count_distinct(F.col(col)).alias(name or f"{col}_count")))


def with_row_id(df: DataFrame, key: str | None = None, name: str = "row_id") -> DataFrame:
    """Give rows the identity failures refer to.

    With ``key`` that column is the identity.  Without it, a file-based table
    uses the row's file and its 0-based position in that file, which are
    stable when the same files are read again (``source_file``,
    ``source_row``).
    """
    if key is not None:
        return df.withColumn(name, F.col(key))
    return df.select(F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.row_index").alias("source_row"), *df.columns)


def exact_duplicates(df: DataFrame, ignore: Sequence[str] = ("row_id",), row_id: str = "row_id") -> DataFrame:
    """Rows equal to an earlier row in every column but ``ignore`` (nulls
    equal): one row per repeat with the kept (smallest) row id, the group's
    size and the repeat's row id."""
    return duplicate_members(df, [c for c in df.columns if c not in ignore], row_id)


def max_distinct(df: DataFrame, key: str, col: str, limit: int = 1,
                 code: str | None = None):
    """Per non-null key, distinct non-null values of ``col``, and the rule
    failing keys with more than ``limit`` of them.  Returns (table, rule);
    validate the table with a suite holding the rule."""
    name = f"{col}_count"
    table = distinct_per_key(df, key, col, name)
    return table, forbid(F.col(name) > F.lit(limit), code or f"multiple_{col}")
