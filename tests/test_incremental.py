"""Loads that read only what is new, and hourly sales from a stream, against one load of everything."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium.plans import daily, loads
from emporium.plans.common import Layers
from emporium.plans.star import read_fact_orders
from emporium.sources.files import new_warehouse, read_source
from emporium.streaming import hourly, ingest
from helpers import assert_rows_match


@pytest.mark.parametrize("dataset", ("sf0.01", "odd"))
def test_daily_loads_match_reference_sql(spark, data_root, dataset):
    source_dir = str(data_root / dataset)
    assert_rows_match(daily.incremental_daily_load(spark, source_dir), source_dir, daily.INCREMENTAL_DAILY_LOAD_SQL)


def test_daily_loads_equal_one_full_load(spark, odd_dir):
    warehouse = new_warehouse(spark, "daily")
    ends = [dt.datetime(2025, 9, 1), dt.datetime(2026, 3, 1), dt.datetime(2026, 7, 1)]
    for end in ends:
        daily.run_daily(warehouse, odd_dir, end)
    assert [row[4] for row in daily.run_daily(warehouse, odd_dir, ends[-1])] == [0, 0, 0]
    layers = Layers(spark, odd_dir)
    for entity in ("orders", "customers", "products"):
        stored, full = (df.drop("loaded_at") for df in (warehouse.read(f"bronze_{entity}"), getattr(layers, f"bronze_{entity}")))
        assert stored.exceptAll(full).isEmpty() and stored.count() == full.count()
    orders = sorted(r.id for r in layers.bronze_orders.select("id").collect())
    assert sorted(r.order_id for r in read_fact_orders(warehouse).select("order_id").collect()) == orders
    assert sorted(r.order_id for r in loads.read_silver_orders(warehouse).select("order_id").collect()) == orders
    letters = warehouse.read("dead_letter_queue")
    assert letters.count() == layers.order_dead_letters.count()


@pytest.mark.parametrize("dataset", ("sf0.01", "odd"))
def test_hourly_sales_match_reference_sql(spark, data_root, dataset):
    source_dir = str(data_root / dataset)
    assert_rows_match(hourly.stream_hourly_sales(spark, source_dir), source_dir, hourly.STREAM_HOURLY_SALES_SQL)


def test_hourly_sales_survive_splits_restarts_and_replays(spark, odd_dir):
    orders = read_source(spark, odd_dir, "shop_orders")
    landing, checkpoint = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="checkpoint-")
    warehouse = new_warehouse(spark, "hourly")
    part = F.pmod(F.xxhash64("fetched_at", "page", "pos"), F.lit(3))  # versions arrive out of order
    for i in range(3):
        orders.where(part == i).coalesce(1).write.mode("append").parquet(landing)
        hourly.start_hourly_sales(spark, landing, warehouse, checkpoint, max_files_per_trigger=1).awaitTermination()
    hourly.update_hourly_sales(warehouse, orders.where(part == 2), 2)  # a batch replayed after a failure
    hourly.update_hourly_sales(warehouse, orders.where(part == 0), 3)  # and one delivered again
    assert_rows_match(hourly.read_hourly_sales(warehouse), odd_dir, hourly.STREAM_HOURLY_SALES_SQL)


def test_hourly_sales_of_an_order_table_in_several_files(spark, sf_dir, tmp_path):
    schema = read_source(spark, sf_dir, "shop_orders").schema
    at = dt.datetime(2026, 5, 2)
    rows = [{"id": i, "customer_id": 1, "status": "completed", "total_amount": Decimal(10), "created_at": "2026-05-01T09:30:00Z",
             "fetched_at": at, "page": 1, "pos": i} for i in range(6)]
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / "shop_orders.parquet"))
    found = hourly.stream_hourly_sales(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [(dt.datetime(2026, 5, 1, 9), 6, Decimal(60), 6)]


def test_stream_ingest_of_an_order_table_in_several_files(spark, sf_dir, tmp_path):
    schema = read_source(spark, sf_dir, "shop_orders").schema
    rows = [{"id": i % 5, "customer_id": i, "total_amount": Decimal(10), "fetched_at": dt.datetime(2026, 5, 2), "page": 1, "pos": i} for i in range(9)]
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / "shop_orders.parquet"))
    found = ingest.stream_ingest(spark, str(tmp_path)).collect()
    assert sorted((r.id, r.customer_id) for r in found) == [(i, i) for i in range(5)]
