"""The failure register across runs."""

from pyspark.sql import functions as F

from tablecheck.operators.register import latest, record_run


def failures(spark, rows):
    return spark.createDataFrame(rows, "dataset string, row_id bigint, error string")


def state(df):
    return {(r.dataset, r.row_id, r.error): (r.status, r.first_seen_run, r.opened_run,
                                             r.last_seen_run, r.closed_run, r.times_opened)
            for r in df.collect()}


def test_open_close_reopen(spark, scratch):
    reg = scratch + "/register"
    a, b = ("t", 1, "x"), ("t", 2, "y")
    s1 = state(record_run(spark, reg, failures(spark, [a, b]), "r1"))
    assert s1[a] == ("open", "r1", "r1", "r1", None, 1)
    s2 = state(record_run(spark, reg, failures(spark, [a, a]), "r2"))  # repeats count once
    assert s2[a] == ("open", "r1", "r1", "r2", None, 1)
    assert s2[b] == ("closed", "r1", "r1", "r1", "r2", 1)
    s3 = state(record_run(spark, reg, failures(spark, [b]), "r3"))
    assert s3[a] == ("closed", "r1", "r1", "r2", "r3", 1)
    assert s3[b] == ("open", "r1", "r3", "r3", None, 2)
    # Re-running the same run's failures changes nothing but the snapshot number.
    s4 = state(record_run(spark, reg, failures(spark, [b]), "r3"))
    assert s4 == s3
    assert latest(spark, reg)[1] == 3


def test_empty_register_starts_empty(spark, scratch):
    df, seq = latest(spark, scratch + "/none")
    assert seq == -1 and df.count() == 0


def test_a_snapshot_that_was_cut_off_is_ignored_and_repeated(spark, scratch):
    reg = scratch + "/register"
    first = state(record_run(spark, reg, failures(spark, [("t", 1, "x")]), "r1"))
    # What a stopped run leaves: part of its rows, no marker.
    latest(spark, reg)[0].withColumn("row_id", F.lit(9).cast("long")).write.parquet(f"{reg}/data/1-stopped")
    assert state(latest(spark, reg)[0]) == first and latest(spark, reg)[1] == 0
    again = state(record_run(spark, reg, failures(spark, [("t", 1, "x")]), "r2"))
    assert again == {("t", 1, "x"): ("open", "r1", "r1", "r2", None, 1)}
