"""Short labels for error codes, for charts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(summary: DataFrame, labels: DataFrame | dict[str, str],
             code_col: str = "error_code", label_col: str = "short_label") -> DataFrame:
    """The summary with a short label per error code (the code itself when
    no label is known).  Labels are matched by code, never by position."""
    if isinstance(labels, dict):
        labels = summary.sparkSession.createDataFrame(
            list(labels.items()), f"{code_col} string, {label_col} string")
    lab = labels.select(F.col(code_col).alias("__code"), F.col(label_col).alias("__label"))
    j = summary.join(lab, summary["error"] == lab["__code"], "left")
    return j.select(*[c for c in summary.columns if c != "error_count"],
                    F.coalesce("__label", "error").alias("label"), "error_count")
