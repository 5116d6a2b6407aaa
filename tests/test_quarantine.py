import pytest
from pyspark.sql import functions as F

from tablecheck.operators.validation import validate
from tablecheck.plans import combined, quarantine
from tablecheck.plans.common import load
from tablecheck.plans.quarantine import clean_and_quarantine, split_rows
from tablecheck.rules import Suite, not_null
from tests.helpers import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_row_is_in_exactly_one_table(spark, scratch, scale):
    d = data_dir(scale)
    clean_and_quarantine(spark, d, scratch)
    got = clean_and_quarantine(spark, d, scratch)  # a second run leaves one copy
    want = (combined.all_failures(spark, d).groupBy("dataset", "row_id")
            .agg(F.array_sort(F.collect_set("error")).alias("errors")))
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    for name in combined.SCHEMAS:
        rows = load(spark, d, name)
        split = spark.read.parquet(f"{scratch}/split/{name}")
        assert split.where(F.col("errors").isNotNull() != F.col("quarantined")).count() == 0
        if name == "vendor_payments":
            rows = rows.join(combined.vendor_payments.prepared(spark, d).select("row_id"), "row_id", "left_semi")
        split = split.select(rows.columns)
        assert split.dtypes == rows.dtypes
        assert split.exceptAll(rows).count() == rows.exceptAll(split).count() == 0


@pytest.mark.parametrize("rows", [[], [(1, "a")], [(1, None)]])
def test_both_tables_exist_without_rows(spark, scratch, rows):
    df = spark.createDataFrame(rows, "row_id long, name string")
    split_rows(validate(df, Suite("s", (not_null("name"),))), df.columns, scratch)
    sides = [spark.read.parquet(f"{scratch}/{quarantine.QUARANTINED}={s}").count() for s in ("true", "false")]
    assert sum(sides) == len(rows)
