"""A column stored with another type than declared is a finding, not an error."""

import pytest
from pyspark.sql import functions as F

from tablecheck.operators.validation import validate
from tablecheck.plans import combined, trial_balance
from tests.helpers import data_dir


@pytest.mark.parametrize("kind", ["bigint", "string", "double", "int", "date", "boolean", "binary", "array<string>",
                                  "decimal(20,2)", "timestamp"])
def test_every_contract_column_of_any_type_gives_a_verdict(spark, kind):
    rows = spark.createDataFrame([(1, 1010, "Asset", 0, 1.0, 0.0, 1.0), (2, 1010, None, 0, 1.0, 0.0, 1.0)],
                                 "row_id long, company_code long, account_type string, starting_balance long, "
                                 "debit_balance double, credit_balance double, ending_balance double")
    value = F.array(F.lit("1")) if kind.startswith("array") else F.expr(f"try_cast('1' as {kind})")
    for field in trial_balance.CONTRACT.fields:
        res = validate(rows.withColumn(field.name, value), trial_balance.suite())
        same = field.dataType.simpleString() == kind
        found = {r.error for r in res.table_failures().collect()}
        assert (f"{field.name}_wrong_type" in found) != same
        assert len(res.verdict().collect()) == 1
        assert sorted(r.row_id for r in res.annotated(first_only=True).collect()) == [1, 2]


def test_scorecard_counts_findings_about_the_table(spark):
    d = data_dir()
    got = {r.dataset: r.distinct_errors for r in combined.quality_scorecard(spark, d).collect()}
    codes = trial_balance.trial_balance_assessment(spark, d).count()
    assert got["trial_balance"] == codes + 2  # company codes and opening balances with nulls
