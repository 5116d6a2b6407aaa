"""Where failures concentrate: attribute values, alone or in pairs, whose rows
break a rule much more often than the dataset does."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions import columns as fn
from tablecheck.operators.validation import ValidationResult
from tablecheck.plans import payroll, players, sport_events, trial_balance, vendor_payments
from tablecheck.plans.common import with_dataset
from tablecheck.session import ensure_checkpoint_dir

# Per dataset, its checks and the attributes that may point to a cause.
ATTRIBUTES = {
    "sport_events": (sport_events.checks, ["event_age_group", "event_category", "event_type", "event_venue"]),
    "trial_balance": (trial_balance.checks, ["account_type", "company_code", "fiscal_year"]),
    "payroll": (payroll.checks, ["bank_bankname", "company_description", "pay_period"]),
    "vendor_payments": (vendor_payments.checks, ["name_1", "payment_year", "payt"]),
    "players": (players.player_checks, ["player_classification_en", "player_nationality", "player_sport_en", "player_team"]),
}
_SEGMENT = ["attribute_a", "value_a", "attribute_b", "value_b"]


def segment_counts(res: ValidationResult, attributes: list[str]) -> DataFrame:
    """Rows and failing rows per code of each segment: one value of one
    attribute, one value in each of two, or (with no attribute) all rows.

    Rows are counted per combination of values first, so that a segment with
    very many rows is a few rows per task when segments are formed."""
    values = [F.nullif(fn.as_text(a), F.lit(fn.SENTINEL)).alias(a) for a in attributes]
    combos = res.flagged.groupBy(*values).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.count_if(res.flag(c)) for c in res.codes]).alias("failed"))

    def segment(a: str | None = None, b: str | None = None) -> Column:
        parts = [F.lit(a).cast("string"), F.col(a) if a else F.lit(None).cast("string"),
                 F.lit(b).cast("string"), F.col(b) if b else F.lit(None).cast("string")]
        known = [F.col(c).isNotNull() for c in (a, b) if c]
        out = F.struct(*[p.alias(n) for p, n in zip(parts, _SEGMENT)])
        for k in known:
            out = F.when(k, out)
        return out

    names = sorted(attributes)
    segments = [segment(), *map(segment, names), *(segment(a, b) for a, b in combinations(names, 2))]
    rows = combos.select(F.explode(F.array_compact(F.array(*segments))).alias("s"), "n", "failed").groupBy("s").agg(
        F.sum("n").alias("segment_rows"), *[F.sum(F.col("failed")[i]).alias(f"f{i}") for i in range(len(res.codes))])
    return rows.select("s.*", "segment_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("error"), F.col(f"f{i}").alias("failed_rows")) for i, c in enumerate(res.codes)])).alias("f")
    ).select(*_SEGMENT, "segment_rows", "f.*")


def _at_least(times: int, rows: str, failed: str, than_rows: str, than_failed: str) -> Column:
    """Whether failed / rows is at least ``times`` the other share, without rounding."""
    whole = {c: F.col(c).cast("decimal(19,0)") for c in (rows, failed, than_rows, than_failed)}
    return whole[failed] * whole[than_rows] >= whole[than_failed] * whole[rows] * times


def hotspots(counts: DataFrame, fewest: int = 10, times: int = 2) -> DataFrame:
    """Segments with at least ``fewest`` failing rows of a code and at least
    ``times`` the dataset's failing share.  A pair also needs that many times the
    share of each of its values alone, or the value alone explains it."""
    counts = counts.where(F.col("failed_rows") >= fewest)
    whole = counts.where(F.col("attribute_a").isNull()).select(
        "error", F.col("segment_rows").alias("all_rows"), F.col("failed_rows").alias("all_failed"))
    hot = counts.where(F.col("attribute_a").isNotNull()).join(whole, "error").where(
        _at_least(times, "segment_rows", "failed_rows", "all_rows", "all_failed"))
    alone = counts.where(F.col("attribute_a").isNotNull() & F.col("attribute_b").isNull())
    for side in "ab":
        one = alone.select("error", F.col("attribute_a").alias(f"attribute_{side}"), F.col("value_a").alias(f"value_{side}"),
                           F.col("segment_rows").alias(f"rows_{side}"), F.col("failed_rows").alias(f"failed_{side}"))
        hot = hot.join(one, ["error", f"attribute_{side}", f"value_{side}"], "left")
    stands_out = F.col("attribute_b").isNull() | (_at_least(times, "segment_rows", "failed_rows", "rows_a", "failed_a")
                                                  & _at_least(times, "segment_rows", "failed_rows", "rows_b", "failed_b"))
    share = F.col("failed_rows") / F.col("segment_rows")
    return hot.where(stands_out).select("error", *_SEGMENT, "segment_rows", "failed_rows", share.alias("failed_share"),
                                        (share / (F.col("all_failed") / F.col("all_rows"))).alias("lift"))


def failure_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments of all five datasets in which failures concentrate.  The counts
    per segment are stored once, since each is compared with several others."""
    ensure_checkpoint_dir(spark)
    out = None
    for name, (checks, attributes) in ATTRIBUTES.items():
        part = with_dataset(hotspots(segment_counts(checks(spark, tables_dir), attributes).checkpoint()), name)
        out = part if out is None else out.unionByName(part)
    return out


# Expected-result SQL (DuckDB).
_SOURCES = {"vendor_payments": f"({vendor_payments.VENDOR_PAYMENTS_PREPARED_SQL})"}
_FAILURES = {"sport_events": sport_events.SPORT_EVENTS_FAILURES_SQL, "trial_balance": trial_balance.TRIAL_BALANCE_FAILURES_SQL,
             "payroll": payroll.PAYROLL_FAILURES_SQL, "vendor_payments": vendor_payments.VENDOR_PAYMENTS_FAILURES_SQL,
             "players": players.PLAYERS_SENTINEL_FAILURES_SQL}


def _dataset_sql(name: str, attributes: list[str]) -> str:
    def value(c: str) -> str:
        return f"nullif(CAST({c} AS VARCHAR), 'DNP')"
    segments = [f"SELECT row_id, '{a}' AS a, {value(a)} AS va, NULL AS b, NULL AS vb FROM s WHERE {value(a)} IS NOT NULL" for a in attributes]
    segments += [f"SELECT row_id, '{a}', {value(a)}, '{b}', {value(b)} FROM s WHERE {value(a)} IS NOT NULL AND {value(b)} IS NOT NULL"
                 for a, b in combinations(sorted(attributes), 2)]
    return f"""(
WITH s AS MATERIALIZED (SELECT * FROM {_SOURCES.get(name, name)}), f AS MATERIALIZED ({_FAILURES[name]}),
g AS MATERIALIZED ({' UNION ALL '.join(segments)}),
n AS (SELECT a, va, b, vb, count(*) AS n FROM g GROUP BY ALL),
c AS MATERIALIZED (SELECT k.*, n.n FROM (SELECT error, a, va, b, vb, count(*) AS k FROM g JOIN f USING (row_id) GROUP BY ALL) k
      JOIN n ON n.a = k.a AND n.va = k.va AND n.b IS NOT DISTINCT FROM k.b AND n.vb IS NOT DISTINCT FROM k.vb),
t AS (SELECT error, count(*) AS k, (SELECT count(*) FROM s) AS n FROM f GROUP BY error)
SELECT '{name}' AS dataset, c.error, c.a AS attribute_a, c.va AS value_a, c.b AS attribute_b, c.vb AS value_b,
       c.n AS segment_rows, c.k AS failed_rows, c.k / c.n AS failed_share, (c.k / c.n) / (t.k / t.n) AS lift
FROM c JOIN t ON t.error = c.error
WHERE c.k >= 10 AND c.k * t.n >= 2 * t.k * c.n AND (c.b IS NULL OR NOT EXISTS (
  SELECT 1 FROM c o WHERE o.error = c.error AND o.b IS NULL AND c.k * o.n < 2 * o.k * c.n
  AND ((o.a = c.a AND o.va = c.va) OR (o.a = c.b AND o.va = c.vb)))))"""


FAILURE_HOTSPOTS_SQL = " UNION ALL ".join(f"SELECT * FROM {_dataset_sql(n, a)}" for n, (_, a) in ATTRIBUTES.items())
