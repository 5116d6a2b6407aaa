"""Streams and incremental batches end with the one-shot result, across stops."""

import os

import pytest
from pyspark.sql import functions as F

from tablecheck.plans import payroll, sport_events, vendor_payments
from tablecheck.sources import commits
from tablecheck.sources.commits import committed, read_committed
from tablecheck.streaming import payments as ps
from tablecheck.streaming import payroll as pstream
from tablecheck.streaming import sport_events as sstream
from tests.helpers import data_dir, spark_rows


def split(df, folder, parts, order=None):
    """Write a table as ``parts`` files, rows shuffled across them."""
    df.orderBy(order or F.rand(7)).repartition(parts).write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_sport_event_stream_survives_restart(spark, scratch):
    d = data_dir()
    src, staged = f"{scratch}/src", f"{scratch}/staged"
    files = split(sport_events.load(spark, d, "sport_events"), staged, 4)
    os.makedirs(src)
    for f in files[:2]:
        os.link(f"{staged}/{f}", f"{src}/{f}")
    sstream.start(spark, src, f"{scratch}/sink", f"{scratch}/ck",
                  max_files_per_trigger=1).awaitTermination()
    for f in files[2:]:
        os.link(f"{staged}/{f}", f"{src}/{f}")
    sstream.start(spark, src, f"{scratch}/sink", f"{scratch}/ck").awaitTermination()
    got = spark_rows(spark.read.parquet(f"{scratch}/sink"))
    assert got == spark_rows(sport_events.sport_events_failures(spark, d))


def test_payment_stream_dedups_across_batches_and_restarts(spark, scratch):
    d = data_dir()
    src, staged = f"{scratch}/src", f"{scratch}/staged"
    files = split(vendor_payments.load(spark, d, "vendor_payments", vendor_payments.SCHEMA),
                  staged, 5)
    os.makedirs(src)
    for f in files[:3]:
        os.link(f"{staged}/{f}", f"{src}/{f}")
    ps.start_payment_checks(spark, src, f"{scratch}/state",
                            max_files_per_trigger=1).awaitTermination()
    for f in files[3:]:
        os.link(f"{staged}/{f}", f"{src}/{f}")
    ps.start_payment_checks(spark, src, f"{scratch}/state",
                            max_files_per_trigger=1).awaitTermination()
    got = spark_rows(ps.standing_first_errors(spark, f"{scratch}/state"))
    assert got == spark_rows(vendor_payments.vendor_payments_first_error(spark, d))


def test_payroll_counts_stream_survives_restart(spark, scratch):
    d = data_dir()
    src, staged = f"{scratch}/src", f"{scratch}/staged"
    df = payroll.load(spark, d, "payroll")
    files = split(df, staged, 4)
    os.makedirs(src)
    for f in files[:1]:
        os.link(f"{staged}/{f}", f"{src}/{f}")
    pstream.start(spark, src, f"{scratch}/state", schema=df.schema).awaitTermination()
    for f in files[1:]:
        os.link(f"{staged}/{f}", f"{src}/{f}")
    pstream.start(spark, src, f"{scratch}/state", schema=df.schema,
                  max_files_per_trigger=1).awaitTermination()
    got = spark_rows(pstream.current_counts(spark, f"{scratch}/state"))
    assert got == spark_rows(payroll.payroll_assessment(spark, d))


def test_incremental_batches_rerun_and_resume(spark, scratch):
    d = data_dir()
    pay = vendor_payments.load(spark, d, "vendor_payments", vendor_payments.SCHEMA)
    cuts = pay.agg(F.percentile_approx("loaded_at", [0.2, 0.5, 0.8]).alias("q")).first().q
    bounds = [None, *cuts, None]
    std = f"{scratch}/standing"
    ps.merge_batch(pay, std, 0, bounds[0], bounds[1])
    ps.merge_batch(pay, std, 0, bounds[0], bounds[1])  # a rerun changes nothing
    ps.merge_batch(pay, std, 1, bounds[1], bounds[2])
    for i in (2, 3):
        ps.merge_batch(pay, std, i, bounds[i], bounds[i + 1])
    assert committed(spark, std) == {0, 1, 2, 3}
    got = spark_rows(ps.standing_table(spark, std))
    assert got == spark_rows(vendor_payments.vendor_payments_first_error(spark, d))


def test_late_lines_count_in_their_payment_day(spark, scratch):
    d = data_dir("odd")
    got = spark_rows(ps.failures_per_payment_day(spark, d, f"{scratch}/days"))
    raw = vendor_payments.load(spark, d, "vendor_payments")
    assert sum(r[1] for r in got) == raw.where("payment_date IS NOT NULL").count()


def test_payment_day_counts_survive_restart(spark, scratch):
    d = data_dir()
    src, staged = f"{scratch}/src", f"{scratch}/staged"
    raw = vendor_payments.load(spark, d, "vendor_payments", vendor_payments.SCHEMA)
    files = split(raw, staged, 4)
    os.makedirs(src)
    for f in files[:2]:
        os.link(f"{staged}/{f}", f"{src}/{f}")
    state = f"{scratch}/days"

    def run():
        lines = (spark.readStream.schema(vendor_payments.SCHEMA).option("maxFilesPerTrigger", 1)
                 .parquet(src))
        (ps.day_counts(lines).writeStream.outputMode("update")
         .foreachBatch(ps.append_changes(f"{state}/days", ps.fold_days))
         .option("checkpointLocation", f"{state}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
    run()
    for f in files[2:]:
        os.link(f"{staged}/{f}", f"{src}/{f}")
    run()
    changes = read_committed(spark, f"{state}/days", ps.DAY_SCHEMA)
    got = spark_rows(changes.groupBy("payment_day").agg(*[F.max(c).alias(c)
                                                          for c in ps.DAY_COLUMNS]))
    assert got == spark_rows(ps.day_counts(raw))



def test_streams_read_tables_stored_as_folders(spark, scratch):
    for t in ("sport_events", "vendor_payments", "payroll"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet").repartition(3).write.parquet(f"{scratch}/{t}.parquet")
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(sstream.streaming_sport_event_checks(spark, scratch)) == \
        rows(sport_events.sport_events_failures(spark, scratch))
    assert rows(ps.streaming_payment_checks(spark, scratch)) == rows(vendor_payments.vendor_payments_first_error(spark, scratch))
    assert rows(pstream.streaming_failure_counts(spark, scratch)) == \
        rows(payroll.payroll_assessment(spark, scratch, scratch + "/reports"))
    assert ps.failures_per_payment_day(spark, scratch).count() > 0


def test_incremental_runs_keep_lines_extracted_later(spark, scratch):
    pay = spark.read.parquet(f"{data_dir()}/vendor_payments.parquet")
    middle = pay.selectExpr("percentile_approx(loaded_at, 0.5) m").first().m
    pay.where(pay.loaded_at <= middle).write.parquet(f"{scratch}/a/vendor_payments.parquet")
    pay.write.parquet(f"{scratch}/b/vendor_payments.parquet")
    pay.where("false").write.parquet(f"{scratch}/c/vendor_payments.parquet")
    rows = lambda df: sorted(map(str, df.collect()))
    ps.incremental_payment_checks(spark, f"{scratch}/a", f"{scratch}/standing")
    for batches in (3, 5):
        got = ps.incremental_payment_checks(spark, f"{scratch}/b", f"{scratch}/standing", batches)
        assert rows(got) == rows(vendor_payments.vendor_payments_first_error(spark, f"{scratch}/b"))
    assert ps.incremental_payment_checks(spark, f"{scratch}/c").count() == 0


def test_a_batch_that_was_cut_off_is_run_again(spark, scratch, monkeypatch):
    d, std = data_dir(), f"{scratch}/standing"
    done = []

    def stop_in_third(rows, path, number, whole=False):
        if len(done) == 2:
            rows.limit(20).write.parquet(f"{path}/data/{number}-stopped")
            raise InterruptedError
        commits.commit(rows, path, number, whole)
        done.append(number)

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(ps, "commit", stop_in_third)
        ps.incremental_payment_checks(spark, d, std)
    assert committed(spark, std) == set(done)
    got = spark_rows(ps.incremental_payment_checks(spark, d, std))
    assert got == spark_rows(vendor_payments.vendor_payments_first_error(spark, d))


def test_many_small_writes_are_gathered(spark, scratch, monkeypatch):
    monkeypatch.setattr(commits, "GATHER_AFTER", 3)
    write = commits.append_changes(scratch, lambda rows: rows.groupBy("k").agg(F.max("n").alias("n")))
    for i in [0, 1, 2, 2, 3, 4]:
        write(spark.createDataFrame([(i % 2, i)], "k long, n long"), i)
    got = read_committed(spark, scratch, "k long, n long")
    assert sorted(map(tuple, got.collect())) == [(0, 2), (0, 4), (1, 3)] and len(commits._current(spark, scratch)) == 2
