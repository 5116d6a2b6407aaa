"""Jobs over all five suites."""

import os

import pytest

from tablecheck.plans import combined
from tests.helpers import data_dir


def test_summary_is_complete_or_an_error(spark, scratch):
    d, reports = data_dir(), scratch + "/reports"
    first = combined.combined_summary(spark, d, reports)
    before = sorted(map(tuple, first.collect()))
    for t in ("sport_events", "players", "trial_balance", "vendor_payments", "rule_catalog"):
        os.symlink(f"{d}/{t}.parquet", f"{scratch}/{t}.parquet")  # payroll is missing
    with pytest.raises(RuntimeError, match="payroll"):
        combined.combined_summary(spark, scratch, reports)
    assert sorted(map(tuple, spark.read.parquet(f"{reports}/combined_summary").collect())) == before
    combined.combined_summary(spark, data_dir("sf0.001"), reports)
    assert sorted(map(tuple, first.collect())) == before


def test_custom_rules_see_nan_and_report_what_does_not_resolve(spark, scratch):
    rows = [(1, float("nan")), (2, 1.0), (3, None)]
    spark.createDataFrame(rows, "row_id long, debit_balance double").write.parquet(f"{scratch}/trial_balance.parquet")
    check = lambda p: combined.custom_rule_check(spark, scratch, predicate=p, code="c").collect()
    assert [r.row_id for r in check("isnan(debit_balance)")] == [1]
    for wrong in ("no_such_column > 1", "debit_balance >"):
        with pytest.raises(ValueError, match=r"cannot be evaluated: \S"):
            check(wrong)


def test_command_line_writes_a_job_result(spark, scratch):
    from tablecheck.__main__ import main
    out = scratch + "/out"
    main([data_dir("sf0.001"), "--job", "payroll_accounts_per_employee", "--output", out])
    got = spark.read.parquet(out)
    assert got.columns == ["empl_id", "iban_count"] and got.count() > 0
