"""Laws of the writing jobs: reruns add nothing, keys stay stable, streams equal batches."""

from __future__ import annotations

import datetime as dt
import tempfile
import time
from decimal import Decimal

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from emporium.operators import maintenance
from emporium.plans import loads, operations, runs
from emporium.plans.common import DEFAULT_AS_OF, Layers
from emporium.plans.star import load_star
from emporium.sources.files import Warehouse, read_source
from emporium.streaming.ingest import start_order_ingest, stream_ingest

AS_OF = DEFAULT_AS_OF


def fresh_warehouse(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="emporium-wh-", dir="/tmp"))


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_bronze_rerun_adds_nothing(spark, sf_dir):
    wh = fresh_warehouse(spark)
    fetched = read_source(spark, sf_dir, "shop_orders")
    first = loads.load_bronze_orders(wh, fetched, AS_OF)
    letters = wh.read("dead_letter_queue").count()
    assert first > 0 and loads.load_bronze_orders(wh, fetched, AS_OF) == 0
    assert wh.read("bronze_orders").count() == first and wh.read("dead_letter_queue").count() == letters
    assert wh.read("load_watermarks").filter("entity_name = 'orders'").first().records_loaded == first


def test_quarantine_plus_bronze_covers_input(spark, odd_dir):
    fetched = read_source(spark, odd_dir, "shop_orders")
    layers = Layers(spark, odd_dir, AS_OF)
    failing_slots = layers.order_dead_letters.count()
    passing = fetched.filter("id IS NOT NULL AND customer_id IS NOT NULL AND total_amount IS NOT NULL")
    distinct_slots = fetched.select("fetched_at", "page", "pos").distinct().count()
    assert failing_slots + passing.select("fetched_at", "page", "pos").distinct().count() == distinct_slots


def test_star_reload_keeps_keys(spark, sf_dir):
    wh = fresh_warehouse(spark)
    layers = Layers(spark, sf_dir, AS_OF)
    first = load_star(wh, layers, AS_OF)
    keys = rows_of(wh.read("dim_customers"), ["customer_id", "customer_key"])
    facts_before = rows_of(wh.read("fact_order_items"), ["order_id", "line_number", "order_item_key", "order_key"])
    second = load_star(wh, layers, AS_OF)
    assert all(v > 0 for v in first.values()) and all(v == 0 for v in second.values())
    assert rows_of(wh.read("dim_customers"), ["customer_id", "customer_key"]) == keys
    assert rows_of(wh.read("fact_order_items"), ["order_id", "line_number", "order_item_key", "order_key"]) == facts_before
    months = {r.order_month for r in wh.read("fact_orders").select("order_month").distinct().collect()}
    assert len(months) > 1


def _arrival_chunks(sf_dir: str, parts: int):
    """The fetched orders as contiguous runs in arrival order."""
    table = pq.read_table(f"{sf_dir}/shop_orders.parquet").sort_by(
        [("fetched_at", "ascending"), ("page", "ascending"), ("pos", "ascending")])
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def _land(landing: str, chunks, start: int) -> None:
    for i, chunk in enumerate(chunks, start):
        pq.write_table(chunk, f"{landing}/fetch-{i:03d}.parquet")
        time.sleep(0.05)


def test_stream_equals_batch_and_resumes_after_stop(spark, sf_dir):
    cols = ["id", "status", "customer_id", "total_amount", "created_at"]
    batch = fresh_warehouse(spark)
    loads.load_bronze_orders(batch, read_source(spark, sf_dir, "shop_orders"), AS_OF)
    expected = rows_of(batch.read("bronze_orders"), cols)
    letters = batch.read("dead_letter_queue").count()

    chunks = _arrival_chunks(sf_dir, 4)
    landing = tempfile.mkdtemp(prefix="emporium-landing-", dir="/tmp")
    wh = fresh_warehouse(spark)
    checkpoint = tempfile.mkdtemp(prefix="emporium-ckpt-", dir="/tmp")
    _land(landing, chunks[:2], 0)
    start_order_ingest(spark, landing, wh, checkpoint, AS_OF, max_files_per_trigger=1).awaitTermination()
    # The stream stops; later fetches land; the restarted query resumes from its checkpoint.
    _land(landing, chunks[2:], 2)
    start_order_ingest(spark, landing, wh, checkpoint, AS_OF, max_files_per_trigger=1).awaitTermination()
    start_order_ingest(spark, landing, wh, checkpoint, AS_OF, max_files_per_trigger=1).awaitTermination()
    assert rows_of(wh.read("bronze_orders"), cols) == expected
    assert wh.read("dead_letter_queue").count() == letters


def test_stream_reads_an_order_table_in_several_files(spark, sf_dir, tmp_path):
    schema = read_source(spark, sf_dir, "shop_orders").schema
    rows = [{"id": i % 4, "customer_id": 1, "total_amount": Decimal(i), "fetched_at": dt.datetime(2026, 5, 2), "page": 1, "pos": i} for i in range(6)]
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / "shop_orders.parquet"))
    assert rows_of(stream_ingest(spark, str(tmp_path)), ["id", "total_amount"]) == [(i, Decimal(i)) for i in range(4)]


def test_upsert_in_batches_equals_once(spark, sf_dir):
    fetched = read_source(spark, sf_dir, "shop_orders")
    cut = dt.datetime(2026, 1, 1)
    early, late = fetched.filter(F.col("fetched_at") < cut), fetched.filter(F.col("fetched_at") >= cut)
    once = maintenance.upsert_orders(None, fetched, AS_OF)
    stepwise = maintenance.upsert_orders(maintenance.upsert_orders(None, early, AS_OF), late, AS_OF)
    twice = maintenance.upsert_orders(once, late, AS_OF)
    cols = ["order_id", "order_status", "updated_at", "total_amount"]
    assert rows_of(once, cols) == rows_of(stepwise, cols) == rows_of(twice, cols)


def test_reload_date_is_idempotent(spark, sf_dir):
    wh = fresh_warehouse(spark)
    loads.load_bronze_orders(wh, read_source(spark, sf_dir, "shop_orders"), AS_OF)
    loads.load_silver_orders(wh, AS_OF)
    before = rows_of(wh.read("silver_orders"), ["order_id", "order_status", "order_date"])
    day = dt.date(2026, 3, 15)
    loads.reload_day(wh, day, AS_OF)
    loads.reload_day(wh, day, AS_OF)
    assert rows_of(wh.read("silver_orders"), ["order_id", "order_status", "order_date"]) == before


def test_dead_letters_json_round_trip(spark, odd_dir):
    original = read_source(spark, odd_dir, "dead_letters")
    back = operations.export_dead_letters_json(spark, odd_dir)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, original.select(*back.columns).collect()))


def test_map_records_captures_failures(spark, odd_dir):
    out = runs.map_records(spark, odd_dir)
    total = read_source(spark, odd_dir, "shop_orders").count()
    failed = out.filter(F.col("error").isNotNull()).count()
    assert out.count() == total and failed > 0


def test_sql_steps_stop_at_first_failure(spark, sf_dir):
    from emporium.operators.udf import run_sql_steps

    steps = (("a", "SELECT 1 AS x", {}), ("b", "SELECT * FROM missing_table", {}), ("c", "SELECT 2", {}))
    report = {r.step: r.status for r in run_sql_steps(spark, steps, {}).collect()}
    assert report == {"a": "ok", "b": "failed", "c": "skipped"}


def test_partitioned_upsert_in_batches_equals_once(spark, sf_dir):
    fetched = read_source(spark, sf_dir, "shop_orders")
    cut = dt.datetime(2026, 1, 1)
    cols = ["order_id", "order_status", "updated_at", "total_amount", "order_date"]
    once, steps = fresh_warehouse(spark), fresh_warehouse(spark)
    loads.upsert_silver_orders(once, fetched, AS_OF)
    loads.upsert_silver_orders(steps, fetched.filter(F.col("fetched_at") < cut), AS_OF)
    loads.upsert_silver_orders(steps, fetched.filter(F.col("fetched_at") >= cut), AS_OF)
    loads.upsert_silver_orders(steps, fetched.filter(F.col("fetched_at") >= cut), AS_OF)
    expected = rows_of(maintenance.upsert_orders(None, fetched, AS_OF), cols)
    assert rows_of(once.read("silver_orders_merged"), cols) == expected
    assert rows_of(steps.read("silver_orders_merged"), cols) == expected


def test_daily_run_twice_writes_nothing_new(spark, sf_dir):
    wh = fresh_warehouse(spark)
    first = {stage: (n, status) for stage, n, status in runs.run_daily_load(wh, sf_dir, AS_OF, prefix="rerun_check")}
    tables = {t: wh.read(t).count() for t in ("bronze_orders", "silver_orders", "dim_customers", "fact_orders",
                                              "fact_order_items", "gold_sales_summary", "dead_letter_queue")}
    second = {stage: (n, status) for stage, n, status in runs.run_daily_load(wh, sf_dir, AS_OF, prefix="rerun_check")}
    assert all(status == "ok" for _, status in first.values())
    assert all(n == 0 for stage, (n, _) in second.items() if stage != "sales_summary")
    assert second["sales_summary"] == first["sales_summary"]
    assert {t: wh.read(t).count() for t in tables} == tables
    views = {r.viewName for r in spark.sql("SHOW VIEWS IN rerun_check_bi").collect()}
    assert {"vw_sales_overview", "vw_order_details", "vw_product_performance", "vw_customer_analysis"} <= views
