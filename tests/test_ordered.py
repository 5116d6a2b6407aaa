"""Totals and nearest values along an order, against plain Python."""

import random
from decimal import Decimal

import pytest

from tablecheck.operators.ordered import nearest_known, running_total


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_running_total_is_the_same_for_any_block(spark, width):
    rng = random.Random(width)
    ids = rng.sample(range(200), 120)
    rows = [(i, rng.choice([None, 1, 2]), Decimal(rng.randrange(10_000)) / 100) for i in ids]
    got = running_total(spark.createDataFrame(rows, "id long, g long, amount decimal(28,2)"), ["g"], "id", "amount", "total", width)
    assert got.columns == ["id", "g", "amount", "total"]
    assert {r.id: r.total for r in got.collect()} == {
        i: sum(a for j, h, a in rows if h == g and j <= i) for i, g, _ in rows}


def test_nearest_known_looks_across_blocks(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([1, 2]), rng.randrange(8), rng.choice([None, None, "a", "b"])) for i in range(120)]
    got = nearest_known(spark.createDataFrame(rows, "id long, g long, block int, v string"), "g", "block", "id", ["v"])

    def near(row, forward):
        others = sorted(((b, i, v) for i, g, b, v in rows if g == row[1] and v is not None
                         and ((b, i) > (row[2], row[0]) if forward else (b, i) < (row[2], row[0]))), reverse=not forward)
        return others[0][2] if others else None

    assert {r.id: (r.before_v, r.after_v) for r in got.collect()} == {r[0]: (near(r, False), near(r, True)) for r in rows}
