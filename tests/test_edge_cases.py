"""Edge cases with expectations written by hand, on small rows built here."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from tablecheck.functions import columns as fn
from tablecheck.operators.prepare import distinct_per_key, lookup
from tablecheck.operators.validation import validate
from tablecheck.plans import payroll, players, sport_events, trial_balance, vendor_payments
from tablecheck.rules import (Suite, covers, matches, not_null, not_sentinel, payment_terms,
                              reconciles)
from tests.helpers import data_dir


def failing_ids(res, code):
    return sorted(r.row_id for r in res.failures().where(F.col("error") == code).collect())


def test_sentinel_is_exact_and_null_passes(spark):
    df = spark.createDataFrame([(1, "DNP", 5), (2, "dnp", 5), (3, " DNP", 5), (4, None, 5),
                                (5, "DNP ", None)], "row_id bigint, v string, n bigint")
    res = validate(df, Suite("s", (not_sentinel("v", "v_missing"), not_sentinel("n", "n_missing"))))
    assert failing_ids(res, "v_missing") == [1]
    assert failing_ids(res, "n_missing") == []


def test_not_null_counts_nan_but_not_empty_text(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, float("nan"), ""), (3, 1.0, "DNP")],
                               "row_id bigint, d double, t string")
    res = validate(df, Suite("s", (not_null("d", "d_null"), not_null("t", "t_null"))))
    assert failing_ids(res, "d_null") == [1, 2]
    assert failing_ids(res, "t_null") == []


def _events(spark, rows):
    return spark.createDataFrame(rows, sport_events.SCHEMA)


def _event(i, start=dt.datetime(2024, 1, 1), end=dt.datetime(2024, 1, 2),
           medals=("1", "0", "0", "0")):
    return (i, "C1", "n", "c", "t", "v", "a", "w", start, end, *medals)


def test_event_dates_and_medals(spark):
    rows = [_event(1, None, None), _event(2, None), _event(3, medals=("0", "0", "0", "0")),
            _event(4, medals=("DNP",) * 4), _event(5, medals=("DNP", "0", "0", "0")),
            _event(6, medals=(None, "0", "0", "0")), _event(7, medals=(" 0 ", "0.0", "", "0")),
            _event(8, medals=(" 2 ", "1.0", "0", "0"))]
    res = validate(_events(spark, rows), sport_events.suite())
    assert failing_ids(res, "event_dates_missing") == [1]
    assert failing_ids(res, "medals_missing") == [3, 4]
    totals = {r.row_id: r.medal_total for r in
              _events(spark, rows).select("row_id", fn.row_total(
                  [fn.decimal_text(c) for c in sport_events.MEDALS]).alias("medal_total")).collect()}
    assert totals[8] == 3.0 and totals[5] is None and totals[7] is None


def _balance(spark, rows, schema=None):
    return spark.createDataFrame(rows, schema or StructType([
        StructField("row_id", LongType()), StructField("company_code", LongType()),
        StructField("account_type", StringType()), StructField("starting_balance", LongType()),
        StructField("debit_balance", DoubleType()), StructField("credit_balance", DoubleType()),
        StructField("ending_balance", DoubleType())]))


def test_company_code_bounds_and_table_finding(spark):
    df = _balance(spark, [(1, 1009, "Asset", 0, 0.0, 0.0, 0.0),
                          (2, 1010, "Asset", 0, 0.0, 0.0, 0.0),
                          (3, None, "Asset", 0, 0.0, 0.0, 0.0)])
    res = validate(df, trial_balance.suite())
    assert failing_ids(res, "company_code_too_low") == [1, 3]
    tf = {r.error: r.failing_rows for r in res.table_failures().collect()}
    assert tf == {"company_code_has_nulls": 1}
    assert res.verdict().first().passed is False


def test_asset_credit_sign_and_nan(spark):
    df = _balance(spark, [(1, 1010, "Asset", 0, 0.0, -1.0, 0.0),
                          (2, 1010, "Asset", 0, 0.0, 0.0, 0.0),
                          (3, 1010, "Asset", 0, 0.0, 1.0, 0.0),
                          (4, 1010, "Asset", 0, 0.0, None, 0.0),
                          (5, 1010, "Asset", 0, 0.0, float("nan"), 0.0),
                          (6, 1010, "asset", 0, 0.0, -1.0, 0.0)])
    res = validate(df, trial_balance.suite())
    assert failing_ids(res, "asset_with_credit") == [1]
    assert failing_ids(res, "credit_balance_null") == [4, 5]


def test_control_accounts_share_one_code(spark):
    c = trial_balance.CONTROL
    df = _balance(spark, [(1, 1010, c, 0, 0.0, 0.0, 5.0), (2, 1010, c, 0, 0.0, 0.0, -5.0),
                          (3, 1010, c, 0, 0.0, 0.0, 0.0), (4, 1010, c, 0, 0.0, 0.0, -0.0)])
    res = validate(df, trial_balance.suite())
    s = {r.error: r.error_count for r in res.summary().collect()}
    assert s == {"control_account_not_zero": 2}


def test_contract_type_absence_and_extra_columns(spark):
    schema = StructType([StructField("row_id", LongType()), StructField("company_code", LongType()),
                         StructField("starting_balance", DoubleType()),
                         StructField("debit_balance", DoubleType()),
                         StructField("credit_balance", DoubleType()),
                         StructField("ending_balance", DoubleType()),
                         StructField("extra", StringType())])
    df = spark.createDataFrame([(1, 1010, 0.0, 0.0, 0.0, 0.0, "x")], schema)
    res = validate(df, trial_balance.suite())
    tf = {r.error for r in res.table_failures().collect()}
    assert {"account_type_missing", "starting_balance_wrong_type"} <= tf
    # Every rule naming the absent column is reported, not run.
    assert {"asset_with_credit", "control_account_not_zero"} <= tf
    assert "extra_missing" not in tf and "extra_wrong_type" not in tf
    assert res.verdict().first().passed is False


def test_reconciliation_exact_and_with_tolerance(spark):
    df = spark.createDataFrame([(1, 0.3, 0.1, 0.2), (2, 0.3, None, 0.2), (3, 3.0, 1.0, 2.0)],
                               "row_id bigint, total double, a double, b double")
    exact = validate(df, Suite("s", (reconciles("total", ["a", "b"], "m"),)))
    assert failing_ids(exact, "m") == [1, 2]
    loose = validate(df, Suite("s", (reconciles("total", ["a", "b"], "m", 0.005),)))
    assert failing_ids(loose, "m") == [2]


def test_date_shape(spark):
    df = spark.createDataFrame(
        [(1, "2020-13-45"), (2, "٢٠٢٠-٠١-٠٥"),
         (3, "2020/01/05"), (4, "2020-1-5"), (5, None), (6, "2020-01-05\n"),
         (7, "2020-01-05 00:00:00"), (8, "2020-01-05\n\n")], "row_id bigint, d string")
    res = validate(df, Suite("s", (matches("d", "bad"),)))
    assert failing_ids(res, "bad") == [3, 4, 5, 7, 8]


def test_date_shape_on_timestamps(spark):
    df = spark.createDataFrame([(1, dt.datetime(2020, 1, 5)), (2, dt.datetime(2020, 1, 5, 9, 30))],
                               StructType([StructField("row_id", LongType()),
                                           StructField("d", TimestampNTZType())]))
    assert failing_ids(validate(df, Suite("s", (matches("d", "bad"),))), "bad") == [2]


def test_accounts_per_employee(spark):
    df = spark.createDataFrame([(1, 1, "A"), (2, 1, "A"), (3, 2, "A"), (4, 2, None),
                                (5, 3, "A"), (6, 3, "B"), (7, None, "A"), (8, None, "B")],
                               "row_id bigint, empl_id bigint, iban string")
    got = {r.empl_id: r.iban_count for r in distinct_per_key(df, "empl_id", "iban", "n")
           .withColumnRenamed("n", "iban_count").collect()}
    assert got == {1: 1, 2: 1, 3: 2}
    multi = payroll.multiple_accounts(df).collect()
    assert [(r.empl_id, r.ibans, r.payroll_rows) for r in multi] == [(3, ["A", "B"], 2)]


def test_elapsed_days_round_down(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 23), dt.datetime(2020, 1, 2, 1)),
                                (dt.datetime(2020, 1, 1, 1), dt.datetime(2020, 1, 1, 0)),
                                (dt.datetime(2020, 1, 1), None)],
                               StructType([StructField("a", TimestampNTZType()),
                                           StructField("b", TimestampNTZType())]))
    got = [r.d for r in df.select(fn.floor_days(fn.micros_between("a", "b")).alias("d")).collect()]
    assert got == [0, -1, None]


def test_term_days(spark):
    df = spark.createDataFrame([("N030",), ("N120",), ("7",), (None,), ("Z7",), ("NETX",),
                                (" N060",), ("N3O",), ("",)], "p string")
    got = [r.t for r in df.select(fn.term_days("p").alias("t")).collect()]
    assert got == [30, 20, 7, 0, None, None, 60, None, None]


def _payments(spark, rows):
    return spark.createDataFrame(rows, vendor_payments.SCHEMA)


def test_dedup_before_rounding_and_nulls_equal(spark):
    inv = dt.datetime(2020, 1, 1)
    load = dt.datetime(2020, 3, 1)
    rows = [(1, None, "PO1", "V", inv, inv + dt.timedelta(hours=24), "N030", 2020, load),
            (2, None, "PO1", "V", inv, inv + dt.timedelta(hours=25), "N030", 2020, load),
            (3, None, "PO1", "V", inv, inv + dt.timedelta(hours=24), "N030", 2020,
             load + dt.timedelta(days=9)),
            (4, "PR", "PO2", "V", inv, None, None, 2020, load),
            (5, "PR", "PO2", "V", inv, None, None, 2020, load)]
    p = vendor_payments.prepare(_payments(spark, rows))
    got = sorted((r.row_id, r.delay_days, r.group_rows) for r in p.collect())
    assert got == [(1, 1, 2), (2, 1, 1), (4, None, 2)]


def test_payment_term_modes(spark):
    df = spark.createDataFrame([(1, 29, 30), (2, 30, 30), (3, 31, 30), (4, None, 30)],
                               "row_id bigint, delay_days bigint, term_days int")
    for mode, want in [("equal", [2]), ("different", [1, 3]), ("late", [3])]:
        res = validate(df, Suite("s", (payment_terms("delay_days", "term_days", "x", mode),)))
        assert failing_ids(res, "x") == want


def test_null_payt_with_zero_delay_fails_two_codes(spark):
    inv = dt.datetime(2020, 1, 1)
    rows = [(1, "PR", "PO1", "V", inv, inv, None, 2020, inv)]
    res = validate(vendor_payments.prepare(_payments(spark, rows)), vendor_payments.suite())
    assert sorted(r.error for r in res.failures().collect()) == ["payment_terms_check",
                                                                 "payment_terms_null"]
    assert res.annotated(first_only=True).first().error == "payment_terms_null"


def test_null_keys_match_and_pairs_multiply(spark):
    left = spark.createDataFrame([(1, None), (2, "K"), (3, "K"), (4, "Z")], "l bigint, k string")
    right = spark.createDataFrame([(10, None), (11, "K"), (12, "K"), (13, "K")],
                                  "r bigint, k2 string")
    got = sorted((r.l, r.r) for r in lookup(left, right, "k", "k2").collect())
    assert got == [(1, 10), (2, 11), (2, 12), (2, 13), (3, 11), (3, 12), (3, 13), (4, None)]


def _player(i, key, signing, end):
    vals = {c: "x" for c in players.FIELDS}
    vals.update(player_event_category_id=key, player_contract_signing_date=signing,
                player_contract_end_date=end)
    return (i, *[vals[c] for c in players.FIELDS])


def test_contract_coverage(spark):
    ev = _events(spark, [_event(100, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 31))])
    ev = ev.withColumn("event_category_id", F.lit("C1"))
    pl = spark.createDataFrame([
        _player(1, "C1", "2024-01-01", "2024-01-31"),   # identical bounds: covered
        _player(2, "NONE", "2020-01-01", "2030-01-01"),  # unmatched: fails
        _player(3, "C1", "2020-01-01", "DNP"),           # unreadable end: fails
        _player(4, "C1", "DNP", "2030-01-01"),           # dropped from pairs
        _player(5, "C1", "2024/01/01", "2030-01-01"),    # '/' form unreadable: fails
        _player(6, "DNP", "2020-01-01", "2030-01-01"),   # sentinel key: dropped
    ], players.SCHEMA)
    res = validate(players.pair(pl, ev), players.coverage_suite())
    got = {r.player_row_id: r.error for r in res.annotated(columns=["player_row_id"]).collect()}
    assert got == {1: None, 2: players.COVERAGE_CODE, 3: players.COVERAGE_CODE,
                   5: players.COVERAGE_CODE}
    pres = validate(pl, players.player_suite())
    assert failing_ids(pres, "player_contract_signing_date_missing") == [4]


def test_annotated_reports(spark):
    rows = [_event(1, None, None, ("DNP",) * 4), _event(2)]
    res = validate(_events(spark, rows), sport_events.suite())
    multi = sorted((r.row_id, r.error) for r in res.annotated(columns=["row_id"]).collect())
    assert multi == [(1, "event_dates_missing"), (1, "medals_missing"), (2, None)]
    one = sorted((r.row_id, r.error) for r in
                 res.annotated(first_only=True, columns=["row_id"]).collect())
    assert one == [(1, "event_dates_missing"), (2, None)]


def test_clean_and_empty_tables_pass(spark):
    for rows in ([_event(1)], []):
        res = validate(_events(spark, rows), sport_events.suite())
        v = res.verdict().first()
        assert v.passed is True and v.failed_rows == 0 and v.total_rows == len(rows)
        assert res.summary().count() == 0


def test_unresolvable_rule_is_reported_not_run(spark):
    from tablecheck.rules import Rule
    df = spark.createDataFrame([(1, 2)], "row_id bigint, a bigint")
    res = validate(df, Suite("s", (Rule("bad", lambda s: F.expr("nope > 1"), "forbid"),
                                   Rule("good", F.col("a") > 1, "forbid"))))
    assert [r.error for r in res.table_failures().collect()] == ["bad"]
    assert failing_ids(res, "good") == [1]


def test_nan_in_report_is_kept(spark):
    df = _balance(spark, [(1, 1010, "Asset", 0, float("nan"), 0.0, 0.0)])
    row = validate(df, trial_balance.suite()).annotated(first_only=True).first()
    assert math.isnan(row.debit_balance) and row.error == "debit_balance_null"


def test_covers_is_inclusive(spark):
    df = spark.createDataFrame([(1, 1, 5, 1, 5), (2, 2, 5, 1, 5), (3, None, 5, 1, 5)],
                               "row_id bigint, a int, b int, c int, d int")
    res = validate(df, Suite("s", (covers(F.col("a"), F.col("b"), F.col("c"), F.col("d"), "x"),)))
    assert failing_ids(res, "x") == [2, 3]


def test_max_distinct_and_cardinality_guard(spark):
    import pytest
    from tablecheck.operators.prepare import max_distinct
    df = spark.createDataFrame([(1, 1, "A"), (2, 1, "B"), (3, 2, "A")],
                               "row_id bigint, empl_id bigint, iban string")
    table, rule = max_distinct(df, "empl_id", "iban", code="multiple_accounts")
    res = validate(table.withColumnRenamed("empl_id", "row_id"), Suite("s", (rule,)))
    assert failing_ids(res, "multiple_accounts") == [1]
    other = spark.createDataFrame([(1, "x")], "empl_id bigint, v string")
    with pytest.raises(ValueError):
        lookup(df, other, "empl_id", "empl_id", cardinality="1:1")
    assert lookup(other, df, "empl_id", "empl_id", cardinality="1:m").count() == 2


def test_assess_combine_label_and_order(spark):
    from tablecheck.operators.labels import labelled
    from tablecheck.operators.validation import assess
    ev = _events(spark, [_event(1, None, None), _event(2, medals=("0",) * 4),
                         _event(3, None, None, ("0",) * 4)])
    summary = assess({"ev": (ev, sport_events.suite())})
    assert sorted(tuple(r) for r in summary.collect()) == [
        ("ev", "event_dates_missing", 2), ("ev", "medals_missing", 2)]
    lab = labelled(summary, {"medals_missing": "Medals"})
    assert sorted((r.error, r.label) for r in lab.collect()) == [
        ("event_dates_missing", "event_dates_missing"), ("medals_missing", "Medals")]
    res = validate(ev, sport_events.suite())
    assert [r.error for r in res.summary(ordered=True).collect()] == ["event_dates_missing",
                                                                      "medals_missing"]
    assert [r.row_id for r in res.failures(ordered=True).collect()] == [1, 2, 3, 3]
    assert [r.error_count for r in res.summary(first_only=True, ordered=True).collect()] == [2, 1]


def test_column_contract_ddl():
    from tablecheck.rules import column_contract
    c = column_contract(("company_code", "bigint"), ("account_type", "string"))
    assert [(f.name, f.dataType.simpleString()) for f in c.fields] == [
        ("company_code", "bigint"), ("account_type", "string")]


def test_a_key_with_most_rows_is_split_over_tasks(spark):
    small = {"adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "adaptive.skewJoin.skewedPartitionFactor": "1",
             "adaptive.advisoryPartitionSizeInBytes": "1k", "autoBroadcastJoinThreshold": "-1",
             "adaptive.autoBroadcastJoinThreshold": "-1"}
    left = spark.range(20_000, numPartitions=8).selectExpr("id as l", "if(id % 4 = 0, cast(id as string), null) as k")
    right = spark.createDataFrame([(1, None), (2, None), (3, "4")], "r bigint, k2 string")
    before = {c: spark.conf.get(f"spark.sql.{c}", None) for c in small}
    try:
        for c, v in small.items():
            spark.conf.set(f"spark.sql.{c}", v)
        joined = lookup(left, right, "k", "k2")
        assert len(joined.collect()) == 5_000 + 2 * 15_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for c, v in before.items():
            spark.conf.unset(f"spark.sql.{c}") if v is None else spark.conf.set(f"spark.sql.{c}", v)


def test_duplicate_long_and_grouped_forms(spark):
    from tablecheck.operators.prepare import duplicate_members, exact_duplicates
    df = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "a", None), (4, "b", 1),
                                (5, "b", 2), (6, "b", 1)], "row_id bigint, x string, y int")
    want = [(1, 3, 2), (1, 3, 3), (4, 2, 6)]
    assert sorted(tuple(r) for r in exact_duplicates(df).collect()) == want
    assert sorted(tuple(r) for r in duplicate_members(df, ["x", "y"]).collect()) == want


def test_command_line_lists_every_job():
    from tablecheck.__main__ import jobs
    names = set(jobs())
    assert {"combined_summary", "payroll_failures", "players_event_pairs",
            "approx_distinct_profile", "trial_balance_contract"} <= names


def test_assessment_writes_findings_observed_in_the_same_pass(spark, scratch):
    from tablecheck.plans.common import write_and_count
    from tablecheck.sources.tables import read_report
    df = _balance(spark, [(1, 1009, "Asset", None, 0.0, -1.0, 0.0),
                          (2, None, "Asset", 0, 0.0, 0.0, 0.0),
                          (3, 1010, "Asset", 0, 0.0, 0.0, 0.0)])
    res = validate(df, trial_balance.suite())
    counts = write_and_count(spark, res, scratch + "/r", first_only=True,
                             findings_path=scratch + "/f")
    assert sorted(tuple(r) for r in counts.collect()) == [("company_code_too_low", 2)]
    assert sorted((r.error, r.failing_rows) for r in read_report(spark, scratch + "/f").collect()) \
        == [("company_code_has_nulls", 1), ("opening_balance_has_nulls", 1)]
    assert read_report(spark, scratch + "/r").count() == 3


def test_codes_with_any_characters(spark):
    from tablecheck.rules import Rule
    df = spark.createDataFrame([(1, 5), (2, -1)], "row_id bigint, a bigint")
    odd_code = "it's < 0"  # not a plain name: expressions are built column by column
    res = validate(df, Suite("s", (Rule(odd_code, F.col("a") < 0, "forbid"),
                                   Rule("big", F.col("a") > 1, "forbid"))))
    assert sorted(tuple(r) for r in res.failures().collect()) == [(1, "big"), (2, odd_code)]
    assert sorted(tuple(r) for r in res.annotated(first_only=True).collect()) == [
        (1, 5, "big"), (2, -1, odd_code)]


def test_text_in_a_contract_column_fails_the_verdict(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "trial_balance.parquet"))
    text = F.when(F.col("row_id") % 2 == 0, F.concat(F.lit("C"), "company_code")).otherwise(F.col("company_code").cast("string"))
    src.withColumn("company_code", text).write.parquet(f"{scratch}/a/trial_balance.parquet")
    assert trial_balance.trial_balance_verdict(spark, f"{scratch}/a").first().passed is False
    assert trial_balance.trial_balance_failures(spark, f"{scratch}/a").count() > 0
    src.drop("account_type").write.parquet(f"{scratch}/b/trial_balance.parquet")
    found = [r.error for r in trial_balance.trial_balance_table_failures(spark, f"{scratch}/b").collect()]
    assert found.count("account_type_missing") == 1 and len(found) == len(set(found))
    assert "asset_with_credit" not in found
