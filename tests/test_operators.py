"""Operators on small made-up inputs: the edge cases each one must get right."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from emporium.operators import dimensions, facts, history, incremental, marts, quality

PAGE_DDL = "source string, entity string, run_id bigint, page int, fetched_at timestamp_ntz, http_status int, body string"
T0 = dt.datetime(2026, 1, 1)


def page(run_id, n, body, status=200, entity="orders"):
    return ("storefront", entity, run_id, n, T0, status, body)


def envelope(records, more=None):
    pagination = {} if more is None else {"hasMorePages": more}
    return json.dumps({"status": 200, "success": True, "data": records, "pagination": pagination})


def test_calendar_defaults(spark):
    days = dimensions.calendar(spark, 2020, 2030)
    assert days.count() == 4018
    row = days.filter(F.col("full_date") == F.lit("2021-01-03").cast("date")).first()
    assert (row.day_of_week, row.week_of_year, row.year, row.is_weekend, row.date_key) == (7, 53, 2021, True, 20210103)


def test_allocation_adds_up_exactly(spark):
    rows = [
        (1, '[{"total": 10.00}, {"total": 20.00}, {"total": 30.00}]', "10.00", "1.00"),
        (2, '[{"total": 0}, {"total": 0}]', "5.00", None),
        (3, '[{"total": 1.00}, {"total": null}, {"total": 2.00}]', "-0.10", "0.05"),
    ]
    df = spark.createDataFrame(rows, "order_id bigint, items string, d string, t string").select(
        "order_id", "items", F.col("d").cast("decimal(18,2)").alias("discount_amount"),
        F.col("t").cast("decimal(18,2)").alias("tax_amount"))
    lines = facts.order_item_lines(df).orderBy("order_id", "line_number").collect()
    by_order = {}
    for r in lines:
        by_order.setdefault(r.order_id, []).append((r.discount_amount, r.tax_amount))
    assert by_order[1] == [(Decimal("1.67"), Decimal("0.17")), (Decimal("3.33"), Decimal("0.33")),
                           (Decimal("5.00"), Decimal("0.50"))]
    assert by_order[2] == [(Decimal("0.00"), None), (Decimal("5.00"), None)]
    assert sum(d for d, _ in by_order[3]) == Decimal("-0.10") and sum(t for _, t in by_order[3]) == Decimal("0.05")


def test_scd2_versions_and_as_of(spark):
    # Made-up customer fetches for the test: A -> B -> A, a repeat, and a second customer.
    t = [dt.datetime(2025, m, 1) for m in range(1, 6)]
    rows = [
        (1, "Ann", "A", "a@x", "Riyadh", t[0]), (1, "Ann", "A", "a@x", "Jeddah", t[1]),
        (1, "Ann", "B", "a@x", "Riyadh", t[2]), (1, "Ann", "A", "a@x", "Riyadh", t[3]),
        (2, None, None, None, None, t[4]),
    ]
    df = spark.createDataFrame(rows, "id bigint, first_name string, last_name string, email string, city string, "
                                     "fetched_at timestamp_ntz")
    for c in ("mobile", "mobile_code", "country", "gender", "birthday", "status", "avatar", "notes",
              "created_at", "updated_at"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    hist = history.scd2_history(history.cleaned_customer_rows(df, dt.datetime(2026, 7, 1)))
    got = sorted((r.customer_id, r.version, r.full_name, r.effective_date, r.expiration_date, r.is_current)
                 for r in hist.collect())
    end = dt.datetime(9999, 12, 31)
    assert got == [(1, 1, "Ann A", t[0], t[2], False), (1, 2, "Ann B", t[2], t[3], False),
                   (1, 3, "Ann A", t[3], end, True), (2, 1, None, t[4], end, True)]
    at_boundary = {r.customer_id: r.version for r in history.version_as_of(hist, t[2]).collect()}
    assert at_boundary == {1: 2}


def test_revenue_growth_does_not_skip_gaps(spark):
    rows = [(dt.datetime(2025, 1, 5), "100.00"), (dt.datetime(2025, 3, 5), "150.00"), (dt.datetime(2025, 4, 1), "300.00")]
    df = spark.createDataFrame(rows, "OrderDate timestamp_ntz, a string").select(
        "OrderDate", F.col("a").cast("decimal(18,2)").alias("Amount"))
    got = {r.month: r.growth for r in marts.revenue_growth(df).collect()}
    assert got == {dt.date(2025, 1, 1): None, dt.date(2025, 3, 1): None, dt.date(2025, 4, 1): 1.0}


def test_contract_on_empty_frame_only_warns(spark):
    empty = spark.createDataFrame([], "id bigint")
    rows = quality.validate_contract(spark, empty, ["id", "total"], ["id"], {"id": "int"}).collect()
    assert [(r.level, r.check_name) for r in rows] == [("warning", "empty")]


def test_duplicate_rows_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "x")], "a int, b string")
    assert tuple(quality.duplicate_row_count(df).first()) == (4, 2)


def test_profile_of_small_frame(spark):
    df = spark.createDataFrame([(1, "a", 10.99, 100), (2, "b", 20.99, 50), (3, "c", 30.99, 25)],
                               "id bigint, name string, price double, stock bigint")
    prof = {r.column_name: r for r in quality.profile(df).collect()}
    assert len(prof) == 4 and prof["price"].row_count == 3
    assert abs(prof["price"].mean - 20.99) < 1e-9 and abs(prof["price"].std - 10.0) < 1e-9
    assert prof["name"].mean is None and prof["name"].distinct_count == 3


def test_reconcile_thresholds(spark):
    def passed(*rows: int) -> dict[str, bool]:
        return {r.check_name: r.passed for r in quality.reconcile_frames(*map(spark.range, rows)).collect()}

    assert all(passed(100, 90, 81).values())
    assert passed(100, 89, 80) == {"bronze_not_empty": True, "silver_retention": False, "gold_retention": False}
    assert not any(passed(0, 0, 0).values())


def test_watermark_rate_and_windows(spark):
    runs = spark.createDataFrame([
        (1, "p", "orders", dt.datetime(2026, 6, 1, 9, 59, 54, 500000), dt.datetime(2026, 6, 1, 10), "success", 100, 1.0, None),
        (2, "p", "customers", dt.datetime(2026, 6, 1, 10), dt.datetime(2026, 6, 1, 10), "success", 5, 1.0, None),
        (3, "p", "products", dt.datetime(2026, 6, 1, 10), dt.datetime(2026, 6, 1, 11), "success", 0, 1.0, None),
    ], "run_id bigint, pipeline_name string, entity string, start_time timestamp_ntz, end_time timestamp_ntz, "
       "status string, records_processed bigint, memory_mb double, error_message string")
    marks = {r.entity_name: r for r in incremental.watermarks_from_runs(runs).collect()}
    assert marks["orders"].load_rate_records_per_sec == 18.18 and marks["customers"].load_rate_records_per_sec == 0.0
    assert "products" not in marks
    as_of = dt.datetime(2026, 7, 1)
    windows = {r.entity_name: r for r in incremental.incremental_windows(
        spark, incremental.watermarks_from_runs(runs), as_of).collect()}
    assert windows["orders"].window_start == dt.datetime(2026, 6, 1, 9) and not windows["orders"].first_run
    assert windows["products"].window_start == as_of - dt.timedelta(days=30) and windows["products"].first_run
