"""Chances of another order, and amounts that don't fit their parts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Observation
from pyspark.sql import functions as F

from emporium.operators.predictions import reorder_chances, unusual_amounts
from emporium.plans.common import Layers

CUTOFF = dt.datetime(2026, 3, 31)


def ranked_right(pairs):
    """Share of pairs of a customer who reordered and one who didn't in which the first has the higher value."""
    yes, no = [v for v, r in pairs if r], [v for v, r in pairs if not r]
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_chances_rank_customers_and_know_no_later_orders(spark, sf_dir):
    orders = Layers(spark, sf_dir).silver_orders.select("customer_id", "order_date")
    found = reorder_chances(orders, CUTOFF).collect()
    before = {r[0]: r[1] for r in orders.where(F.col("order_date") < F.lit(CUTOFF)).groupBy("customer_id").count().collect()}
    assert {r.customer_id for r in found} == set(before) and len(found) == len(before)
    counted = ranked_right([(before[r.customer_id], r.reordered) for r in found])
    assert ranked_right([(r.probability, r.reordered) for r in found]) >= counted - 0.05
    assert abs(sum(r.probability - r.reordered for r in found)) / len(found) <= 0.08
    cut = reorder_chances(orders.where(F.col("order_date") < F.lit(CUTOFF)), CUTOFF).collect()
    assert {(r.customer_id, r.probability) for r in cut} == {(r.customer_id, r.probability) for r in found}
    assert not any(r.reordered for r in cut)


def test_chances_without_a_past_to_learn_from(spark):
    orders = spark.createDataFrame([(1, dt.datetime(2026, 3, 30)), (1, None), (2, dt.datetime(2026, 4, 1))],
                                   "customer_id long, order_date timestamp_ntz")
    assert [tuple(r) for r in reorder_chances(orders, CUTOFF).collect()] == [(1, 0.5, False)]
    assert reorder_chances(orders.limit(0), CUTOFF).count() == 0


def test_chances_in_a_session_that_has_observed_rows(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    days = [(i, CUTOFF - dt.timedelta(days=30 * n + i)) for i in range(1, 13) for n in range(0, 12, 1 + i % 4)]
    found = reorder_chances(spark.createDataFrame(days, "customer_id long, order_date timestamp_ntz"), CUTOFF).collect()
    assert len(found) == 12 and all(0 <= r.probability <= 1 and not r.reordered for r in found)


def test_amounts_with_nulls_refunds_and_too_few_orders(spark):
    # Made-up orders: total = subtotal - discount + tax + shipping, but for number 7, a refund (8) and missing values.
    schema = "order_id long, total_amount decimal(20,2), " + ", ".join(
        f"{c} decimal(18,2)" for c in ("subtotal_amount", "discount_amount", "tax_amount", "shipping_cost"))
    rows = []
    for n in range(400):
        parts = [Decimal(100 + 37 * n % 900), Decimal(n % 13), Decimal(15 + 11 * n % 90), Decimal(5 * (n % 4))]
        rows.append((n, parts[0] - parts[1] + parts[2] + parts[3], *parts))
    rows[7] = (7, rows[7][1] * 10, *rows[7][2:])
    rows[8] = (8, -rows[8][1], *rows[8][2:])
    rows[9], rows[10] = (9, None, *rows[9][2:]), (10, rows[10][1], None, *rows[10][3:])
    found = {r.order_id: r for r in unusual_amounts(spark.createDataFrame(rows, schema)).collect()}
    assert len(found) == 400 and [i for i, r in found.items() if r.flagged] == [7]
    assert found[9].score == 0 and all(r.score is not None for r in found.values())
    alone = unusual_amounts(spark.createDataFrame([rows[9], rows[10]], schema)).collect()
    assert {(r.order_id, r.score, r.flagged) for r in alone} == {(9, 0.0, False), (10, 0.0, False)}
    assert unusual_amounts(spark.createDataFrame([], schema)).count() == 0
