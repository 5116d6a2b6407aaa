"""Totals and neighbouring values along an order, for groups of any size.

A plain window sorts a whole group in one task.  Here each group is cut into
blocks along its order: blocks are summed up first, what each block needs to
know of the others is worked out on one row per block, and only rows of one block
meet in a task.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _join_blocks(rows: DataFrame, blocks: DataFrame, by: list[str]) -> DataFrame:
    """Add to each row what is known of its block; nulls in ``by`` match."""
    other = blocks.withColumnsRenamed({c: f"__b_{c}" for c in by})
    same = reduce(and_, (rows[c].eqNullSafe(other[f"__b_{c}"]) for c in by))
    return rows.join(other, same, "left").drop(*[f"__b_{c}" for c in by])


def running_total(df: DataFrame, group: list[str], order: str, amount: str, name: str,
                  block_width: int = 1_000_000) -> DataFrame:
    """Add ``name``: the total of ``amount`` over the group's rows up to and
    including this one, by the whole number ``order`` (ties by amount).

    A block holds the rows of ``block_width`` consecutive numbers, so with unique
    numbers it has at most as many rows.  Decimal amounts add up exactly."""
    rows = df.withColumn("__block", F.expr(f"`{order}` div {block_width}"))
    by = [*group, "__block"]
    earlier = Window.partitionBy(*group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy(*by).agg(F.sum(amount).alias("__sum"))
              .select(*by, F.sum("__sum").over(earlier).alias("__before")))
    inside = Window.partitionBy(*by).orderBy(order, amount).rowsBetween(Window.unboundedPreceding, 0)
    rows = _join_blocks(rows.withColumn(name, F.sum(amount).over(inside)), blocks, by)
    total = F.col(name) + F.coalesce("__before", F.lit(0).cast(blocks.schema["__before"].dataType))
    return rows.withColumn(name, total).drop("__block", "__before")


def nearest_known(df: DataFrame, group: str, block: str, order: str, columns: list[str]) -> DataFrame:
    """Add ``before_<column>`` and ``after_<column>``: the nearest values that
    are not null among the group's earlier and later rows, by (block, order)."""
    by = [group, block]
    back, ahead = ([F.asc(order)], [F.desc(order)])
    nearest = {side: Window.partitionBy(*by).orderBy(*o).rowsBetween(Window.unboundedPreceding, -1)
               for side, o in (("before", back), ("after", ahead))}
    rows = df.select("*", *[F.last(c, ignorenulls=True).over(w).alias(f"{side}_{c}")
                            for side, w in nearest.items() for c in columns])

    at = {c: F.when(F.col(c).isNotNull(), F.col(order)) for c in columns}
    ends = df.groupBy(*by).agg(*[F.max_by(c, at[c]).alias(f"before_{c}") for c in columns],
                               *[F.min_by(c, at[c]).alias(f"after_{c}") for c in columns])
    others = {side: Window.partitionBy(group).orderBy(o).rowsBetween(Window.unboundedPreceding, -1)
              for side, o in (("before", F.asc(block)), ("after", F.desc(block)))}
    names = [f"{side}_{c}" for side in others for c in columns]
    blocks = ends.select(*by, *[F.last(f"{side}_{c}", ignorenulls=True).over(w).alias(f"__{side}_{c}")
                                for side, w in others.items() for c in columns])
    return (_join_blocks(rows, blocks, by)
            .withColumns({n: F.coalesce(n, f"__{n}") for n in names}).drop(*[f"__{n}" for n in names]))
