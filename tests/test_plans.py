"""The physical plans have the intended shape."""

from tablecheck.plans import combined, sport_events, vendor_payments
from tests.helpers import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_outputs_need_no_shuffle_and_no_python(spark):
    res = sport_events.checks(spark, data_dir())
    for df in (res.failures(), res.annotated(), res.annotated(first_only=True)):
        p = plan(df)
        assert "Exchange" not in p and "Python" not in p and "ArrowEval" not in p


def test_summary_scans_once_with_partial_aggregation(spark):
    p = plan(sport_events.checks(spark, data_dir()).summary())
    assert p.count("FileScan parquet") == 1 and "partial_count" in p


def test_columns_are_pruned_at_the_scan(spark):
    df = vendor_payments.vendor_payments_terms_late(spark, data_dir())
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "loaded_at" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_examples_limit_before_the_shuffle(spark):
    p = plan(combined.failure_examples(spark, data_dir()))
    assert "WindowGroupLimit" in p


def test_dedup_aggregates_partially_before_shuffle(spark):
    p = plan(vendor_payments.vendor_payments_prepared(spark, data_dir()))
    assert "partial_min" in p


def test_no_job_plans_a_cartesian_product_or_row_udf(spark):
    from tests.test_queries_sql import CASES
    d = data_dir("sf0.001")
    for job, _ in CASES:
        p = plan(job(spark, d))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
            assert bad not in p, (job.__name__, bad)


def test_annotated_report_stays_in_code_generation(spark):
    p = plan(sport_events.checks(spark, data_dir()).annotated())
    generate = [line for line in p.splitlines() if "Generate" in line]
    assert generate and all("*(" in line for line in generate)


def test_dedup_is_one_shuffle(spark):
    p = plan(vendor_payments.vendor_payments_prepared(spark, data_dir()))
    assert p.count("Exchange hashpartitioning") == 1


def test_pairing_broadcasts_nothing_beyond_the_size_limit(spark):
    from tablecheck.plans import players
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # every table is beyond it
    try:
        p = plan(players.players_event_pairs(spark, data_dir()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Broadcast" not in p and p.count("SortMergeJoin") == 1
