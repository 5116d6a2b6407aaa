"""Insight requests and batch calls; approximate profiles."""

import math

import duckdb
from pyspark.sql import functions as F

from tablecheck.plans import insights, profiles, vendor_payments
from tablecheck.plans.insights import interpret, requests_from
from tests.helpers import data_dir


def test_requests_hold_only_codes_and_counts(spark):
    summary = spark.createDataFrame([("a", "z_code", 3), ("a", "b_code", 10), ("b", "c", 1)],
                                    "dataset string, error string, error_count bigint")
    got = {r.dataset: r for r in requests_from(summary).collect()}
    assert got["a"].summary_text == "b_code: 10\nz_code: 3"
    assert (got["a"].temperature, got["a"].top_p, got["a"].max_tokens) == (0.2, 0.2, 2048)


def test_failed_call_fills_call_error(spark, scratch):
    summary = spark.createDataFrame([("a", "x", 3), ("b", "y", 1)],
                                    "dataset string, error string, error_count bigint")

    def complete(req):
        if "Dataset: b" in req["messages"][-1]["content"]:
            raise TimeoutError("model did not answer")
        return "fine"
    got = {r.dataset: r for r in interpret(requests_from(summary), complete,
                                           scratch + "/answers").collect()}
    assert got["a"].insight == "fine" and got["a"].call_error is None
    assert got["b"].insight is None and "TimeoutError" in got["b"].call_error


def test_approx_distinct_within_five_percent(spark):
    d = data_dir()
    con = duckdb.connect()
    for r in profiles.approx_distinct_profile(spark, d).collect():
        n, exact = con.sql(f"SELECT count(*), count(DISTINCT \"{r.column_name}\") FROM "
                           f"read_parquet('{d}/{r.table_name}.parquet')").fetchall()[0]
        assert r.row_count == n
        assert abs(r.approx_distinct - exact) <= 0.05 * exact


def test_delay_quantiles_are_near_exact_ranks(spark):
    d = data_dir()
    got = {r.term_days: r for r in vendor_payments.payment_delay_quantiles(spark, d).collect()}
    prepared = vendor_payments.vendor_payments_prepared(spark, d).where("delay_days IS NOT NULL")
    for term, vals in ((r.term_days, sorted(r.v)) for r in
                       prepared.groupBy("term_days").agg(F.collect_list("delay_days").alias("v"))
                       .collect()):
        g = got[term]
        assert g.payments == len(vals)
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            exact_rank = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * len(vals) + 1


def test_insight_requests_cover_every_dataset(spark):
    got = {r.dataset for r in insights.insight_requests(spark, data_dir()).collect()}
    assert got == {"sport_events", "trial_balance", "payroll", "vendor_payments", "players",
                   "player_events"}


def test_a_restart_repeats_no_finished_call(spark, scratch):
    summary = spark.createDataFrame([("a", o, "x", 3) for o in ["p", "q", None, "bad"]],
                                    "dataset string, owner string, error string, error_count bigint")
    requests = requests_from(summary, ("dataset", "owner"))

    def first(req):
        if "Owner: bad" in req["messages"][-1]["content"]:
            raise TimeoutError("model did not answer")
        return "first"
    got = {r.owner: r for r in interpret(requests, first, scratch, calls_per_write=1).collect()}
    assert [got[o].insight for o in ("p", "q", None, "bad")] == ["first"] * 3 + [None]
    assert got["bad"].call_error and got["p"].summary_text == "x: 3"
    got = {r.owner: r for r in interpret(requests, lambda req: "second", scratch).collect()}
    assert {o: r.insight for o, r in got.items()} == {"p": "first", "q": "first", None: "first", "bad": "second"}
    assert not any(r.call_error for r in got.values())
