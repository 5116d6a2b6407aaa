"""Hand-written cases of repairs, masking, audit samples, history, hotspots and contracts."""

import datetime as dt
import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from tablecheck.operators.validation import validate
from tablecheck.plans import contracts, history, hotspots, masking, payroll, players, repairs
from tablecheck.plans.audit import audit_sample
from tablecheck.plans.common import load
from tablecheck.rules import Suite, not_null
from tests.helpers import data_dir, spark_rows


def test_audit_sample_takes_large_lines_and_selection_points(spark):
    balances = {1: -300.0, 2: 199.99, 3: 0.01, 4: None, 5: float("nan"), 6: float("-inf"), 7: 1000.0, 8: 999.995, 9: 999.99, 10: 0.01, 11: 0.0}
    rows = spark.createDataFrame([(i, None, 2024, b) for i, b in balances.items()],
                                 "row_id long, company_code long, fiscal_year long, ending_balance double")
    got = {r.row_id: r.selection for r in audit_sample(rows, interval=1000).collect()}
    # Totals of the smaller amounts: 300, 499.99, 500 (a point), then 1499.99 and 1500 (the next).
    assert got == {3: "interval", 6: "large", 7: "large", 8: "large", 10: "interval"}


def test_repairs_fill_gaps_on_which_the_neighbours_agree(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 7)]
    ibans = [None, "A", "", "A", None, "B"]  # made up
    joined = ["1/2/2020", "x", "2020-02-01", "2020-02-30", None, "2021-01-01"]
    rows = [{"row_id": 10 - i, "empl_id": 1, "pay_period": m, "iban": a, "joining_date": j}
            for i, (m, a, j) in enumerate(zip(months, ibans, joined))]
    rows.append({"row_id": 20, "pay_period": months[0], "joining_date": "2020/2/1"})
    df = spark.createDataFrame([tuple(r.get(c) for c in payroll.SCHEMA.names) for r in rows], payroll.SCHEMA)
    once = repairs.repaired(df).cache()
    got = {(r.row_id, c.column_name): (c.old_value, c.new_value) for r in once.collect() for c in r.changes}
    assert got == {(10, "iban"): (None, "A"), (8, "iban"): ("", "A"), (10, "joining_date"): ("1/2/2020", "2020-02-01"),
                   (9, "joining_date"): ("x", "2020-02-01"), (20, "joining_date"): ("2020/2/1", "2020-02-01")}
    assert repairs.repaired(once.drop("changes")).where(F.size("changes") > 0).count() == 0


def test_repairs_write_the_whole_table_and_what_remains(spark, scratch):
    d = data_dir("odd")
    repairs.payroll_repairs(spark, d, scratch)
    before, after = load(spark, d, "payroll"), load(spark, f"{scratch}/repairs", "payroll")
    same = [c for c in before.columns if c not in repairs.FIELDS]
    assert after.dtypes == before.dtypes and spark_rows(after.select(same)) == spark_rows(before.select(same))
    left = {r.error: r.error_count for r in spark.read.parquet(f"{scratch}/repairs/remaining").collect()}
    had = {r.error: r.error_count for r in payroll.checks(spark, d).summary().collect()}
    assert left["iban_null"] < had["iban_null"] and left["gross_salary_mismatch"] == had["gross_salary_mismatch"]


def test_masked_exports_give_the_same_results(spark, scratch):
    d, secret = data_dir("odd"), "made-up secret"
    got = masking.masked_exports(spark, d, secret, scratch)
    assert secret not in got._jdf.queryExecution().toString()
    token = {"": "", "DNP": "DNP", None: None}
    for r in load(spark, d, "players").select("player_emirates_id").distinct().collect():
        token.setdefault(r[0], hmac.new(secret.encode(), (r[0] or "").encode(), hashlib.sha256).hexdigest())
    want = [(r.row_id, token[r.player_emirates_id]) for r in load(spark, d, "players").collect()]
    assert sorted(map(repr, want)) == sorted(repr((r.row_id, r.emirates_id)) for r in got.where("table_name = 'players'").collect())
    masked = f"{scratch}/masked"
    load(spark, d, "sport_events").write.parquet(f"{masked}/sport_events.parquet")
    for job in (payroll.payroll_assessment, players.players_assessment):
        assert spark_rows(job(spark, masked, f"{scratch}/a")) == spark_rows(job(spark, d, f"{scratch}/b"))
    with pytest.raises(ValueError):
        masking.masker("")


def test_history_replaces_only_the_periods_of_a_run(spark, scratch):
    def run(rows, number):
        df = spark.createDataFrame([(i, p, v) for i, (p, v) in enumerate(rows)], "row_id long, period long, name string")
        counts = history.period_counts(validate(df, Suite("s", (not_null("name"),))), F.col("period"))
        write = history.append_changes(f"{scratch}/h", history.latest_counts)
        write(counts.select(F.lit("s").alias("dataset"), "*", F.lit(number).cast("long").alias("run")), number)
        kept = history.read_committed(spark, f"{scratch}/h", history._COUNTS)
        return {r.period: (r.total_rows, r.failed_rows, r.change) for r in history.trend(history.latest_counts(kept)).collect()}

    first = run([(1, "a"), (1, None), (2, "a"), (None, None)], 0)
    assert first == {1: (2, 1, None), 2: (1, 0, -0.5), None: (1, 1, None)}
    # A write that was cut off has files but no marker.
    os.makedirs(f"{scratch}/h/data/1-cut-off")
    assert run([(2, None), (3, "a")], 1) == {1: (2, 1, None), 2: (1, 1, 0.5), 3: (1, 0, -1.0), None: (1, 1, None)}
    assert run([(2, None), (3, "a")], 2) == {1: (2, 1, None), 2: (1, 1, 0.5), 3: (1, 0, -1.0), None: (1, 1, None)}


def test_a_pair_must_stand_out_from_its_values(spark):
    # 20 of the 20 rows with both a=x and b=y fail, 10 of all others with a=z.
    rows = [("x", "y", None)] * 20 + [("x", "n", "v")] * 30 + [("w", "y", "v")] * 30 + [("z", "DNP", None)] * 10 + [("w", None, "v")] * 110
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "row_id long, a string, b string, v string")
    res = validate(df, Suite("s", (not_null("v"),)))
    got = {(r.attribute_a, r.value_a, r.attribute_b, r.value_b): (r.segment_rows, r.failed_rows, r.lift)
           for r in hotspots.hotspots(hotspots.segment_counts(res, ["b", "a"])).collect()}
    assert {k: v[:2] for k, v in got.items()} == {
        ("a", "x", None, None): (50, 20), ("a", "z", None, None): (10, 10), ("b", "y", None, None): (50, 20), ("a", "x", "b", "y"): (20, 20)}
    assert got["a", "z", None, None][2] == pytest.approx(200 / 30)


def test_contracts_find_what_a_later_export_breaks(spark):
    def export(rows):
        return spark.createDataFrame(rows, "n string, day string, kind string, note string, x double")
    old = export([("-5", "2024-02-29", "A" if i % 2 else "B", f"n{i}", 1.0) for i in range(200)]
                 + [("007", "2024-02-30", "c", " dnp ", float("nan")), ("DNP", None, " ", "", None)])
    contract = contracts.infer_contract(old)
    assert [tuple(r) for r in contract.collect()] == [
        ("n", 201, "bigint", 1, None, None), ("day", 201, "date", 1, None, None), ("kind", 201, "string", 0, ["A", "B"], 1),
        ("note", 200, "string", 0, None, None), ("x", 200, "double", 0, None, None)]
    new = export([("1.5", "2024-1-1", "a", "?", 2.0), ("7", "DNP", "A", None, None), ("1.5", None, "B", "", None)]).drop("note")
    assert {tuple(r) for r in contracts.contract_breaches(new, contract).collect()} == {
        ("n", "1.5", "type", 2), ("day", "2024-1-1", "type", 1), ("kind", "a", "not allowed", 1), ("note", None, "absent", None)}
