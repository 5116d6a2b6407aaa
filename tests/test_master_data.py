"""Hand-written cases of the jobs on employees, vendors, accounts and balances."""

import datetime as dt

from pyspark.sql import functions as F

from tablecheck.functions.columns import date_text
from tablecheck.plans import consistency, payroll, trial_balance, vendor_payments
from tests.helpers import data_dir


def table(spark, folder, name, schema, rows):
    """Write a table of made-up rows; columns that a row doesn't name are null."""
    data = [tuple(r.get(c) for c in schema.names) for r in rows]
    spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")


def test_date_text(spark):
    cases = {"2020-01-31": (2020, 1, 31), "2020/1/3": (2020, 1, 3), "03/02/2020": (2020, 2, 3), "1/2/2020 00:00:00": (2020, 2, 1),
             "٢٠٢٠-٠١-٣١": (2020, 1, 31), "２０２０-1-2": (2020, 1, 2), "2020-02-30": None, "2020-1/2": None, "01-02-2020": None,
             "2020-01-31 10:00:00": None, "20-01-01": None, "": None, " 2020-01-01": None, "2020-01-01\n": None, None: None}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", date_text("t").alias("d")).collect()
    assert {r.t: r.d for r in rows} == {k: v and dt.date(*v) for k, v in cases.items()}


def test_employee_master_takes_the_latest_value_of_each_column(spark, scratch):
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    table(spark, scratch, "payroll", payroll.SCHEMA, [
        {"row_id": 1, "empl_id": 7, "pay_period": feb, "company_description": "B", "iban": "AE1 2", "joining_date": "2020-02-30"},
        {"row_id": 2, "empl_id": 7, "pay_period": feb, "company_description": "C", "iban": " ", "phone_number": ""},
        {"row_id": 3, "empl_id": 7, "pay_period": jan, "company_description": "A", "iban": "AE12", "joining_date": "1/2/2020"},
        {"row_id": 4, "empl_id": 7, "pay_period": jan, "joining_date": "2020-02-01", "phone_number": "5"},
        {"row_id": 5, "pay_period": jan}])
    got = [r.asDict() for r in payroll.employee_master(spark, scratch).collect()]
    assert got == [{"empl_id": 7, "company_description": "C", "emirates_id": None, "phone_number": "5", "email_address": None,
                    "bank_bankname": None, "iban": "AE12", "date_of_birith": None, "joining_date": dt.date(2020, 2, 1),
                    "national_expiry_date": None, "varying": ["company_description"]}]


def test_double_payments_are_runs_exact_to_the_microsecond(spark, scratch):
    start, gap, tick = dt.datetime(2024, 1, 1), dt.timedelta(hours=48), dt.timedelta(microseconds=1)
    paid = [start, start, start + gap, start + 2 * gap, start + 3 * gap + tick, None]
    table(spark, scratch, "vendor_payments", vendor_payments.SCHEMA, [
        {"row_id": i, "purchase_order": "1", "name_1": str(i), "invoice_date": start, "payment_date": p} for i, p in enumerate(paid)])
    got = vendor_payments.vendor_double_payments(spark, scratch).collect()
    assert [tuple(r) for r in got] == [("1", start, start, start + 2 * gap, 3, 4)]


def test_totals_keep_a_null_type_apart_from_the_total(spark, scratch):
    table(spark, scratch, "trial_balance", trial_balance.SCHEMA, [
        {"row_id": 1, "fiscal_year": 2024, "debit_balance": 10.1, "credit_balance": float("nan")},
        {"row_id": 2, "fiscal_year": 2024, "account_type": "Asset", "debit_balance": 0.2, "credit_balance": -10.3}])
    got = {(r.account_type, r.is_total): (r.lines, r.difference, r.balanced) for r in trial_balance.trial_balance_totals(spark, scratch).collect()}
    assert got == {(None, False): (1, 10.1, None), ("Asset", False): (1, -10.1, None), (None, True): (2, 0.0, True)}


def test_consistency_has_all_rows_for_empty_tables(spark, scratch):
    for name in consistency.CHECKS:
        df = spark.read.parquet(f"{data_dir()}/{name}.parquet")
        df.where(F.lit(False)).write.parquet(f"{scratch}/{name}.parquet")
    got = consistency.entity_consistency(spark, scratch).collect()
    assert len(got) == 15 and {(r.entities, r.inconsistent, r.minority_rows) for r in got} == {(0, 0, 0)}


def test_consistency_agrees_with_the_accounts_of_employees(spark):
    d = data_dir()
    iban = consistency.entity_consistency(spark, d).where("table_name = 'payroll' and column_name = 'iban'").first()
    assert iban.inconsistent == payroll.payroll_multiple_accounts(spark, d).count()


