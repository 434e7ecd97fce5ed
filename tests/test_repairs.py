"""Cases that once lost or kept the wrong rows; all records here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from emporium.functions import json as J
from emporium.functions.times import parse_date_prefix, parse_iso_date
from emporium.operators import deadletters
from emporium.operators.dedupe import keep_first, keep_last
from emporium.operators.quality import approx_profile
from emporium.operators.udf import map_records, run_sql_steps
from emporium.plans.runs import layer_retention, load_stages
from emporium.sources.files import new_warehouse

AS_OF = dt.datetime(2026, 7, 1)


def test_rewritten_partition_without_rows_is_emptied(spark):
    warehouse = new_warehouse(spark)
    rows = spark.createDataFrame([(1, 202601), (2, 202602), (3, None)], "id int, order_month int")
    warehouse.append("orders", rows, partition_by=["order_month"])
    moved = spark.createDataFrame([(1, 202602), (2, 202602)], "id int, order_month int")
    touched = spark.createDataFrame([(202601,), (202602,), (None,)], "order_month int")
    warehouse.overwrite_partitions("orders", moved, "order_month", touched)
    assert sorted(map(tuple, warehouse.read("orders").collect())) == [(1, 202602), (2, 202602)]


def test_one_row_per_key_with_a_common_key(spark):
    rows = spark.range(2000).select(F.when(F.col("id") % 10 == 0, 0).otherwise(F.col("id")).alias("k"), "id")
    first = {r.k: r.id for r in keep_first(rows, ["k"], ["id"], order_is_unique=True).collect()}
    last = {r.k: r.id for r in keep_last(rows, ["k"], ["id"]).collect()}
    assert len(first) == len(last) == 1801
    assert (first[0], last[0], first[7]) == (0, 1990, 7)


def test_times_and_integers_are_read_strictly(spark):
    texts = spark.createDataFrame([("2025-01-21",), ("2025-01-21\n",), ("2025-01-21 garbage",), ("2025-01-21T10:00:00Z",)], "t string")
    day = dt.date(2025, 1, 21)
    assert [tuple(r) for r in texts.select(parse_iso_date("t"), parse_date_prefix("t")).collect()] == [
        (day, day), (None, None), (None, None), (None, day)]
    records = spark.createDataFrame([('{"id": 5}',), ('{"id": 5.0}',), ('{"id": "5"}',)], "r string")
    assert [r[0] for r in records.select(J.integer_at(J.parse("r"), "$.id", "r")).collect()] == [5, None, None]


def test_replayed_orders_keep_every_field(spark):
    record = '{"id": 7, "customer_id": 1, "status": "new", "total_amount": 5, "created_at": "x", "notes": "ring twice"}'
    outcomes = spark.createDataFrame([(1, "replayed", record)], "letter_id int, outcome string, record string")
    row = deadletters.replayed_orders(outcomes).first()
    assert (row.id, row.notes, row.coupon_code) == (7, "ring twice", None)


def test_record_function_sees_exact_ids(spark):
    rows = spark.createDataFrame([(9007199254740993,), (None,)], "id bigint").coalesce(1)
    found = map_records(rows, lambda r: {"twin": r["id"]}, "twin bigint", key=["id"]).collect()
    assert [r.twin for r in found] == [9007199254740993, None]


def test_failed_sql_step_keeps_its_whole_error(spark):
    report = run_sql_steps(spark, [("broken", "SELECT * FROM no_such_table", {})], {}).first()
    assert report.status == "failed" and len(report.error.splitlines()) > 1


def test_profile_tells_nested_nulls_apart(spark):
    rows = spark.createDataFrame([(["a", None],), (["a"],)], "tags array<string>")
    assert approx_profile(rows).first().approx_distinct == 2.0


def test_lost_gold_rows_fail_the_layer_check(spark, sf_dir):
    warehouse = load_stages(spark, sf_dir, AS_OF, ["fact_orders"])
    assert all(r.passed for r in layer_retention(warehouse).collect())
    warehouse.replace("fact_orders", warehouse.read("fact_orders").where("order_id % 2 = 0"), ["order_month"])
    assert {r.check_name: r.passed for r in layer_retention(warehouse).collect()} == {
        "bronze_not_empty": True, "silver_retention": True, "gold_retention": False}
