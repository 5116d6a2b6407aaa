"""Exports without personal identifiers, to share outside.

Identifiers become tokens: a keyed hash (HMAC-SHA-256) of the text.  Equal texts
give equal tokens, so every check gives the same result, and without the secret
nobody can find a text by trying out all possible ones.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.columns import SENTINEL
from tablecheck.plans.common import load, report_path
from tablecheck.session import table_path
from tablecheck.sources.tables import write_report

# Per table, the columns that identify a person.
IDENTIFIERS = {"payroll": ["emirates_id", "phone_number", "email_address", "iban"],
               "players": ["player_emirates_id"]}


def masker(secret: str) -> Callable[[str], Column]:
    """A function that gives a text column's tokens.  Null, empty text and the
    sentinel stay as they are, because checks tell them from values.

    The hash runs in Python: as a Spark expression its key would stand in query
    plans, and so in event logs."""
    if not secret:
        raise ValueError("a secret text is needed")
    key = secret.encode()

    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: hmac.new(key, t.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    token = F.pandas_udf(tokens, "string")
    return lambda c: F.when(F.col(c).isin("", SENTINEL), F.col(c)).otherwise(token(c)).alias(c)


def masked_exports(spark: SparkSession, tables_dir: str, secret: str, report_dir: str | None = None) -> DataFrame:
    """Write payroll and players with masked identifiers below
    ``report_dir``/masked, replacing the previous ones, and return each row's
    tokens.  Tokens depend on the text and the secret alone, not on table or column."""
    mask, out = masker(secret), None
    for name, columns in IDENTIFIERS.items():
        df, path = load(spark, tables_dir, name), table_path(report_path(spark, report_dir, "masked"), name)
        write_report(df.select(*[mask(c) if c in columns else F.col(c) for c in df.columns]), path)
        part = spark.read.schema(df.schema).parquet(path).select(
            F.lit(name).alias("table_name"), "row_id", *[F.col(c).alias(c.removeprefix("player_")) for c in columns])
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out
