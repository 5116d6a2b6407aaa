"""Properties of validation results over generated tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablecheck.operators.validation import validate
from tablecheck.plans import trial_balance

TYPES = ["Asset", "Liability", "Revenue", "Expense", "Equity",
         trial_balance.CONTROL, "asset", None]
amount = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32),
                   st.sampled_from([0.0, -0.0, 1.0, -1.0]))
row = st.tuples(st.one_of(st.none(), st.integers(1000, 1020)), st.sampled_from(TYPES),
                st.one_of(st.none(), st.sampled_from([0, 5])), amount, amount, amount)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, max_size=40), st.integers(1, 5))
def test_outputs_agree(spark, rows, parts):
    data = [(i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "row_id bigint, company_code bigint, account_type string, "
                               "starting_balance bigint, debit_balance double, "
                               "credit_balance double, ending_balance double")
    res = validate(df.repartition(parts), trial_balance.suite())
    failures = res.failures()
    # Summary counts equal distinct failing rows per code.
    want = {r.error: r.n for r in failures.groupBy("error")
            .agg(F.count_distinct("row_id").alias("n")).collect()}
    assert {r.error: r.error_count for r in res.summary().collect()} == want
    # The one-error report keeps every row once; its counts sum to failing rows.
    one = res.annotated(first_only=True)
    assert one.count() == len(rows)
    v = res.verdict().first()
    assert v.total_rows == len(rows)
    assert sum(r.error_count for r in res.summary(first_only=True).collect()) == v.failed_rows
    assert v.failed_rows == failures.select("row_id").distinct().count()
    # The all-errors report has one row per failure plus one per clean row.
    assert res.annotated().count() == failures.count() + len(rows) - v.failed_rows


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=30))
def test_results_do_not_depend_on_partitioning(spark, rows):
    data = [(i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "row_id bigint, company_code bigint, account_type string, "
                               "starting_balance bigint, debit_balance double, "
                               "credit_balance double, ending_balance double")
    a = sorted(validate(df.coalesce(1), trial_balance.suite()).failures().collect())
    b = sorted(validate(df.repartition(7), trial_balance.suite()).failures().collect())
    assert a == b


_day = 86_400_000_000
pay_row = st.tuples(
    st.sampled_from([None, "PR1", "PR2"]), st.sampled_from(["PO1", "PO2"]),
    st.sampled_from(["V", "v", "V "]), st.integers(0, 3),
    st.one_of(st.none(), st.integers(-2 * _day, 40 * _day)),
    st.sampled_from([None, "N030", "N120", "NETX", "7", " N060", ""]),
    st.sampled_from([2020, 2021]))


def _brute_prepare(rows):
    """De-duplication, delays and terms written out in plain Python."""
    import datetime as dt
    base = dt.datetime(2020, 1, 1)
    groups = {}
    for rid, (req, po, name, inv_day, delay_us, payt, year) in rows:
        inv = base + dt.timedelta(days=inv_day)
        pay = None if delay_us is None else inv + dt.timedelta(microseconds=delay_us)
        exact = None if pay is None else (pay - inv) // dt.timedelta(microseconds=1)
        key = (req, po, name, exact, payt, year)
        groups[key] = min(groups.get(key, rid), rid)
    out = set()
    for (req, po, name, exact, payt, year), rid in groups.items():
        days = None if exact is None else exact // _day
        tail = None if payt is None else payt[-2:]
        term = 0 if payt is None else (int(tail) if tail and tail.isdigit() and tail.isascii()
                                       else None)
        out.add((rid, days, term))
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(pay_row, max_size=40))
def test_payment_preparation_matches_brute_force(spark, rows):
    import datetime as dt

    from tablecheck.plans import vendor_payments
    base = dt.datetime(2020, 1, 1)
    data = []
    for rid, (req, po, name, inv_day, delay_us, payt, year) in enumerate(rows):
        inv = base + dt.timedelta(days=inv_day)
        pay = None if delay_us is None else inv + dt.timedelta(microseconds=delay_us)
        data.append((rid, req, po, name, inv, pay, payt, year, inv))
    df = spark.createDataFrame(data, vendor_payments.SCHEMA)
    got = {(r.row_id, r.delay_days, r.term_days)
           for r in vendor_payments.prepare(df).collect()}
    assert got == _brute_prepare(list(enumerate(rows)))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.sampled_from([None, "a", "b", "c"]), max_size=30),
       st.lists(st.sampled_from([None, "a", "b", "d"]), max_size=12))
def test_null_safe_join_matches_nested_loops(spark, lkeys, rkeys):
    from tablecheck.operators.prepare import lookup
    left = spark.createDataFrame(list(enumerate(lkeys)), "l bigint, k string")
    right = spark.createDataFrame(list(enumerate(rkeys)), "r bigint, k2 string")
    got = sorted((r.l, r.r if r.r is not None else -1)
                 for r in lookup(left, right, "k", "k2").collect())
    want = []
    for i, a in enumerate(lkeys):
        matches = [j for j, b in enumerate(rkeys) if a == b]
        want += [(i, j) for j in matches] or [(i, -1)]
    assert got == sorted(want)
