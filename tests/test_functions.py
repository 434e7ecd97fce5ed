"""Edge cases of the column expressions, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporium.functions import commerce, json as J, text, times
from emporium.functions.commerce import error_category


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_api_timestamps(spark):
    rows = ["2025-01-21T01:45:20", "2025-01-21 01:45:20", "2025-11-04T20:36:31.000Z", "yesterday",
            "31/02/2025", "2025-13-01T00:00:00", "0000-00-00 00:00:00", "", None, " 2025-01-21 01:45:20"]
    got = [r[0] for r in one_col(spark, rows).select(times.parse_api_timestamp("v")).collect()]
    assert got[:3] == [dt.datetime(2025, 1, 21, 1, 45, 20), dt.datetime(2025, 1, 21, 1, 45, 20),
                       dt.datetime(2025, 11, 4, 20, 36, 31)]
    assert got[3:] == [None] * 7


def test_iso_dates_and_prefix(spark):
    rows = ["2001-02-03", "2001-02-30", "2001-2-3", None, "2001-02-03T10:00:00"]
    df = one_col(spark, rows)
    got = [tuple(r) for r in df.select(times.parse_iso_date("v"), times.parse_date_prefix("v")).collect()]
    assert got == [(dt.date(2001, 2, 3), dt.date(2001, 2, 3)), (None, None), (None, None), (None, None),
                   (None, dt.date(2001, 2, 3))]


def test_normalize_text_strips_tabs_and_newlines(spark):
    got = one_col(spark, ["\tpaid\n", None]).select(text.upper_stripped("v")).collect()
    assert [r[0] for r in got] == ["PAID", None]


def test_full_name_skips_null_parts(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None), (None, None), (" A", "B ")], "a string, b string")
    assert [r[0] for r in df.select(text.full_name("a", "b")).collect()] == ["A B", "A", None, "A B"]


def test_items_count(spark):
    got = one_col(spark, ["[1,2]", "[]", "", None, "null", "{bad"]).select(J.json_array_length_or_zero("v")).collect()
    assert [r[0] for r in got] == [2, 0, 0, 0, 0, 0]


def test_json_field(spark):
    got = one_col(spark, ['{"city":"X"}', "{}", "{bad", None]).select(J.json_field_text("v", "city")).collect()
    assert [r[0] for r in got] == ["X", None, None, None]


def test_age_groups(spark):
    as_of = dt.date(2026, 7, 1)
    births = [as_of - dt.timedelta(days=d) for d in (6569, 6570, 23725)] + [dt.date(2030, 1, 1), None]
    df = spark.createDataFrame([(b,) for b in births], "b date")
    got = [r[0] for r in df.select(commerce.age_group("b", as_of)).collect()]
    assert got == ["Under 18", "18-24", "65+", "Under 18", "Unknown"]


def test_price_ratios(spark):
    rows = [(100, 60, 80), (100, None, None), (0, 5, 5), (None, 5, 5)]
    df = spark.createDataFrame(rows, "p int, c int, s int").select(
        *[F.col(c).cast("decimal(18,2)").alias(c) for c in ("p", "c", "s")])
    got = [tuple(r) for r in df.select(commerce.profit_margin("p", "c"), commerce.discount_percentage("p", "s")).collect()]
    assert got == [(40.0, 20.0), (None, None), (0.0, 0.0), (0.0, 0.0)]


def test_is_active(spark):
    got = one_col(spark, ["available", "  available\t", "out_of_stock", None]).select(commerce.is_active_status("v"))
    assert [r[0] for r in got.collect()] == [True, True, False, False]


def test_stock_status_and_view_discount(spark):
    df = spark.createDataFrame([(0,), (-1,), (9,), (10,), (None,)], "q int")
    assert [r[0] for r in df.select(commerce.stock_status("q")).collect()] == [
        "Out of Stock", "Low Stock", "Low Stock", "In Stock", "In Stock"]
    prices = spark.createDataFrame([(30, 20), (30, None), (0, 5)], "p int, s int").select(
        F.col("p").cast("decimal(18,2)").alias("p"), F.col("s").cast("decimal(18,2)").alias("s"))
    got = [r[0] for r in prices.select(commerce.view_discount_percentage("p", "s")).collect()]
    assert got == [33.33, 0.0, None]


def test_customer_segment(spark):
    df = spark.createDataFrame([(0,), (1,), (4,), (5,)], "n bigint")
    assert [r[0] for r in df.select(commerce.customer_segment("n")).collect()] == [
        "Inactive", "One-Time Buyer", "Occasional Buyer", "Regular Customer"]


@pytest.mark.parametrize("message,category", [
    ("database connection lost", "network_error"),
    ("invalid token", "authentication_error"),
    ("invalid sql", "validation_error"),
    ("SQL compilation error", "database_error"),
    ("could not parse value", "transformation_error"),
    ("something else", "unknown_error"),
    (None, "unknown_error"),
])
def test_error_categories(spark, message, category):
    df = spark.createDataFrame([(message,)], "m string")
    assert df.select(error_category("m")).first()[0] == category


def test_json_types_and_absent_keys(spark):
    # Made-up landed records for the test.
    rows = ['{"id": 12, "total": {"amount": "12.345", "currency": null}, "items": [1, 2]}',
            '{"id": "12", "total": null}',
            '{"id": 1.5, "total": {"amount": 12.344}, "items": {}}',
            '{bad']
    v = J.parse(F.col("v"))
    df = one_col(spark, rows).select(
        J.integer_at(v, "$.id", "v"), J.money_at(v, "$.total.amount"), J.is_absent(v, "$.total.currency"),
        J.array_length_at(v, "$.items"))
    got = [tuple(r) for r in df.collect()]
    assert got[0][0] == 12 and float(got[0][1]) == 12.35 and got[0][2] is False and got[0][3] == 2
    assert got[1][0] is None and got[1][1] is None and got[1][2] is True and got[1][3] == 0
    assert got[2][0] is None and float(got[2][1]) == 12.34 and got[2][3] == 0
    assert got[3] == (None, None, True, 0)
