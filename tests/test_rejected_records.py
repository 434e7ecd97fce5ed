"""Records that a load cannot take: quarantine, replay and extracts of older schema versions (all made up)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from emporium.operators import deadletters
from emporium.operators.extracts import ORDER_FIELDS, conform_extract
from emporium.plans import loads
from emporium.plans.intake import shred_raw_orders
from emporium.plans.reports import upsert_summary
from emporium.plans.runs import raw_daily_summary, raw_retention
from emporium.sources.files import new_warehouse

AS_OF = dt.datetime(2026, 7, 1)
PAGE = "source string, entity string, run_id bigint, page int, fetched_at timestamp_ntz, http_status int, body string"


def test_no_letter_leaves_the_queue_unless_its_order_can_be_stored(spark):
    fields = {"id": 1, "customer_id": 2, "status": "new", "total_amount": 5, "created_at": "x"}
    changes = [{}, {"id": 5.0}, {"total_amount": 1e30}, {"total_amount": "5"}, {"customer_id": None}, {"id": 2**70}]
    letters = spark.createDataFrame(
        [(i, "storefront", "orders", 0, json.dumps(fields | change)) for i, change in enumerate(changes)],
        "letter_id bigint, source string, entity_type string, attempts int, record string")
    outcomes = deadletters.replay(letters, "storefront", "orders")
    assert {r.letter_id for r in outcomes.collect() if r.outcome == "replayed"} == {0}
    orders = deadletters.replayed_orders(outcomes).collect()
    assert [(r.id, r.customer_id, float(r.total_amount)) for r in orders] == [(1, 2, 5.0)]


def test_repeated_quarantine_queues_and_logs_each_record_once(spark):
    lines = spark.createDataFrame(
        [(1, None, 2.0, AS_OF), (1, None, 2.0, AS_OF), (2, 7, 1.0, AS_OF), (None, None, None, AS_OF)],
        "order_line_id bigint, order_id bigint, qty double, fetched_at timestamp_ntz")
    warehouse = new_warehouse(spark)
    letters = deadletters.rejected_records(lines, *deadletters.RECORD_CONTRACTS["erp_order_lines"])
    identity = ("entity_type", "record")
    assert loads.quarantine(warehouse, letters, AS_OF, identity) == 2
    warehouse.replace("error_log", warehouse.read("error_log").filter("letter_id = 1"))  # as if a crash cut the log short
    assert loads.quarantine(warehouse, letters, AS_OF, identity) == 0
    assert sorted(r.letter_id for r in warehouse.read("error_log").collect()) == [1, 2]
    assert {(r.record_id, r.error_message) for r in warehouse.read("dead_letter_queue").collect()} == {
        (1, "null: order_id"), (None, "null: order_line_id,order_id,qty")}


def test_extract_of_an_older_schema_version(spark):
    old = spark.sql("SELECT 1.5 AS total_amount, 'x' AS created_at, 'new' AS status, 7 AS customer_id, 1 AS id, 0 AS pos, "
                    "0 AS page, TIMESTAMP_NTZ'2025-01-01 00:00:00' AS fetched_at, 'unknown' AS colour")
    found = conform_extract(old)
    assert found.schema.simpleString() == spark.createDataFrame([], ORDER_FIELDS).schema.simpleString()
    assert (found.first().id, found.first().items, found.first().notes) == (1, None, None)
    with pytest.raises(ValueError, match="lacks required columns: status, total_amount"):
        conform_extract(old.drop("total_amount", "status"))
    warehouse = new_warehouse(spark)
    with pytest.raises(ValueError):
        loads.load_order_extracts(warehouse, [old, old.drop("id")], AS_OF)
    assert not warehouse.exists("bronze_orders")
    assert loads.load_order_extracts(warehouse, [old.withColumn("id", F.lit(2)), old], AS_OF) == 2
    assert {r.items_count for r in warehouse.read("silver_orders").collect()} == {0}


def test_raw_retention_counts_orders_and_not_reads(spark):
    warehouse = new_warehouse(spark)
    records = [(run, 0, pos, pos, json.dumps({"id": pos, "created_at": "2026-01-01" if pos else None}), AS_OF)
               for run in range(3) for pos in range(4)]
    warehouse.append("bronze_raw_orders", spark.createDataFrame(
        records, "run_id bigint, page int, pos int, order_id bigint, raw_data string, extracted_at timestamp_ntz"))
    warehouse.append("silver_orders_raw", shred_raw_orders(warehouse.read("bronze_raw_orders")))
    upsert_summary(warehouse, raw_daily_summary(warehouse.read("silver_orders_raw"), AS_OF))
    assert {r.check_name: (r.left_count, r.right_count, r.passed) for r in raw_retention(warehouse).collect()} == {
        "bronze_not_empty": (4, 4, True), "silver_retention": (4, 4, True), "gold_retention": (4, 3, False)}
