"""Daily loads that read only what was fetched since the last one.

Each entity has a watermark, the end of the last run that found rows for it. A run reads
from an hour before the watermark to its own end; rows that the overlap brings again are
passed over by the insert-only loads. Only the run's new rows go on to silver and the star schema.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.times import ts_literal
from emporium.operators import bronze, dimensions, facts
from emporium.plans import loads
from emporium.plans.star import read_fact_orders, write_fact_orders
from emporium.sources.files import Warehouse, new_warehouse, read_source

OVERLAP = _dt.timedelta(hours=1)
# Customers and products come first, so that the day's orders find their keys.
ENTITIES = ("customers", "products", "orders")
RUN_ENDS = tuple(_dt.datetime(2026, 6, 29) + _dt.timedelta(days=d) for d in range(3))


def window_start(warehouse: Warehouse, entity: str) -> _dt.datetime | None:
    """Start of the entity's next read; None when it was never loaded."""
    marks = warehouse.read("load_watermarks")
    mark = None if marks is None else marks.where(F.col("entity_name") == entity).select("last_load_timestamp").first()
    return None if mark is None else mark[0] - OVERLAP


def load_window(warehouse: Warehouse, entity: str, fetched: DataFrame, run_end: _dt.datetime) -> tuple[_dt.datetime | None, int, int]:
    """Land the rows fetched since the last load in bronze; returns the window's start, rows read and rows added.

    The watermark moves last: a run that broke off reads the same window again.
    """
    started, start = time.monotonic(), window_start(warehouse, entity)
    window = fetched.where(F.col("fetched_at") <= ts_literal(run_end))
    if start is not None:
        window = window.where(F.col("fetched_at") >= ts_literal(start))
    read, stored = window.count(), warehouse.read(f"bronze_{entity}")
    if entity == "orders":
        rows, letters = bronze.bronze_orders(window, run_end, stored)
        loads.quarantine(warehouse, letters, run_end)
    else:
        rows = (bronze.bronze_customers if entity == "customers" else bronze.bronze_products)(window, run_end, stored)
    added = warehouse.append(f"bronze_{entity}", rows)
    load_onward(warehouse, entity, run_end)
    loads.advance_watermark(warehouse, entity, run_end, read, time.monotonic() - started)
    return start, read, added


def load_onward(warehouse: Warehouse, entity: str, run_end: _dt.datetime) -> None:
    """Take the bronze rows that this run landed to silver, then to the dimensions and order facts."""
    landed = warehouse.read(f"bronze_{entity}").where(F.col("loaded_at") == ts_literal(run_end))
    load_silver = {"orders": loads.load_silver_orders, "customers": loads.load_silver_customers, "products": loads.load_silver_products}
    load_silver[entity](warehouse, run_end, landed)
    fresh = warehouse.read(f"silver_{entity}").where(F.col("processed_at") == ts_literal(run_end))
    if entity != "orders":
        build = dimensions.dim_customers if entity == "customers" else dimensions.dim_products
        warehouse.append(f"dim_{entity}", build(fresh, run_end, warehouse.read(f"dim_{entity}")))
        return
    for table, build in (("dim_payment_method", dimensions.dim_payment_method), ("dim_shipping_method", dimensions.dim_shipping_method)):
        warehouse.append(table, build(fresh, run_end, warehouse.read(table)))
    write_fact_orders(warehouse, facts.fact_orders(
        fresh, warehouse.read("dim_customers"), warehouse.read("dim_payment_method"), warehouse.read("dim_shipping_method"),
        run_end, read_fact_orders(warehouse)))


def run_daily(warehouse: Warehouse, source_dir: str, run_end: _dt.datetime) -> list[tuple]:
    """One day's load of every entity: run_end, entity_name, window_start, rows_read and rows_added of each."""
    return [(run_end, entity, *load_window(warehouse, entity, read_source(warehouse.spark, source_dir, f"shop_{entity}"), run_end))
            for entity in ENTITIES]


def incremental_daily_load(spark: SparkSession, source_dir: str, run_ends: Sequence[_dt.datetime] = RUN_ENDS) -> DataFrame:
    """Loads day after day into a new warehouse, each time only what is new; reports what each load read and added."""
    warehouse = new_warehouse(spark, "daily")
    report = [row for end in run_ends for row in run_daily(warehouse, source_dir, end)]
    return spark.createDataFrame(
        report, "run_end timestamp_ntz, entity_name string, window_start timestamp_ntz, rows_read bigint, rows_added bigint")


# --- reference SQL (DuckDB) -----------------------------------------------------

# Each run's window follows from whether the run before it found rows.
_ENTITY_SQL = """
, {entity}_1 AS (SELECT TIMESTAMP '2026-06-29' AS run_end, CAST(NULL AS TIMESTAMP) AS window_start
), {entity}_2 AS (
    SELECT TIMESTAMP '2026-06-30' AS run_end, CASE WHEN EXISTS (SELECT 1 FROM shop_{entity} s WHERE s.fetched_at <= r.run_end)
           THEN r.run_end - INTERVAL 1 HOUR END AS window_start
    FROM {entity}_1 r
), {entity}_3 AS (
    SELECT TIMESTAMP '2026-07-01' AS run_end, CASE WHEN EXISTS (SELECT 1 FROM shop_{entity} s WHERE s.fetched_at <= r.run_end
                AND (r.window_start IS NULL OR s.fetched_at >= r.window_start))
           THEN r.run_end - INTERVAL 1 HOUR ELSE r.window_start END AS window_start
    FROM {entity}_2 r
), {entity}_runs AS (
    SELECT w.run_end, '{entity}' AS entity_name, window_start, (SELECT count(*) FROM shop_{entity} s
               WHERE s.fetched_at <= w.run_end AND (w.window_start IS NULL OR s.fetched_at >= w.window_start)) AS rows_read,
           (SELECT count(*) FROM (SELECT id, min(fetched_at) AS first FROM shop_{entity} WHERE {valid} GROUP BY id) f
               WHERE f.first <= w.run_end AND (w.window_start IS NULL OR f.first > w.window_start + INTERVAL 1 HOUR)) AS rows_added
    FROM (FROM {entity}_1 UNION ALL FROM {entity}_2 UNION ALL FROM {entity}_3) w
)"""
INCREMENTAL_DAILY_LOAD_SQL = "WITH runs AS (SELECT 3 AS n)" + "".join(_ENTITY_SQL.format(entity=entity, valid=valid) for entity, valid in (
    ("orders", "id IS NOT NULL AND customer_id IS NOT NULL AND total_amount IS NOT NULL"), ("customers", "id IS NOT NULL"),
    ("products", "id IS NOT NULL"))) + " FROM orders_runs UNION ALL FROM customers_runs UNION ALL FROM products_runs"
