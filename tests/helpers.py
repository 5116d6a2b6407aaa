"""Comparison helpers: run a query in Spark and its expected-result SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["sport_events", "players", "trial_balance", "payroll", "vendor_payments",
          "rule_catalog"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return normalise([tuple(r) for r in df.collect()])


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES + ["customer", "orders", "part"]:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return normalise(con.sql(sql).fetchall())


def assert_same(df, sql: str, tables_dir: str) -> None:
    got, want = spark_rows(df), duck_rows(sql, tables_dir)
    assert len(got) == len(want), (len(got), len(want), got[:5], want[:5])
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:5]
