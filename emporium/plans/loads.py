"""Bronze and silver load jobs that write warehouse tables.

``load_*`` functions append one load to a :class:`Warehouse` and return the
rows written; they are insert-only, so running a load again with the same
input writes nothing. The query jobs (``bronze_orders_load`` ...) run one
load into a new, empty warehouse under the shared work folder and return
the resulting table.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.commerce import error_category
from emporium.functions.times import ts_literal
from emporium.operators import bronze, deadletters, facts, incremental, maintenance, quality, silver
from emporium.operators.dedupe import new_rows
from emporium.operators.extracts import stack_extracts
from emporium.operators.keys import assign_keys, max_key
from emporium.plans.common import AS_OF_SQL, DEFAULT_AS_OF, SILVER_LAYER_SQL, Layers, api_time_sql, strip_sql
from emporium.sources.files import Warehouse, new_warehouse, read_source

def advance_watermark(warehouse: Warehouse, entity: str, as_of: _dt.datetime, records: int,
                      seconds: float) -> None:
    """Upsert the entity's load watermark; an empty load leaves it untouched."""
    if records <= 0:
        return
    update = incremental.watermark_update(warehouse.spark, entity, as_of, records, seconds)
    warehouse.replace("load_watermarks", incremental.merge_watermarks(warehouse.read("load_watermarks"), update))


def quarantine(warehouse: Warehouse, letters: DataFrame, as_of: _dt.datetime,
               identity: Sequence[str] = bronze.ARRIVAL_ORDER) -> int:
    """Append dead letters not yet queued and log each failure; returns the letters queued.

    ``identity`` names the non-null columns that tell letters apart, by default
    the arrival slot. The error log keeps one row per letter with its category,
    severity and message, for the error summaries. It is filled from the queue,
    so a load repeated after a crash logs no failure twice and misses none.
    """
    stored = warehouse.read("dead_letter_queue")
    rows = new_rows(letters, stored, identity).select(
        ts_literal(as_of).alias("failed_at"), F.lit(None).cast("bigint").alias("run_id"),
        "source", "entity_type", "record_id", "error_type", "error_message", "severity", "record",
        F.lit(None).cast("string").alias("traceback"), F.lit(0).alias("attempts"),
        "fetched_at", "page", "pos",
    )
    queued = warehouse.append("dead_letter_queue",
                              assign_keys(rows, "letter_id", identity, max_key(stored, "letter_id")))
    unlogged = new_rows(warehouse.read("dead_letter_queue"), warehouse.read("error_log"), "letter_id")
    warehouse.append("error_log", unlogged.select(
        "letter_id", ts_literal(as_of).alias("logged_at"), "source", "entity_type", "error_type",
        error_category("error_message").alias("category"), "severity", "error_message",
        "fetched_at", "page", "pos"))
    return queued


def load_bronze_orders(warehouse: Warehouse, fetched: DataFrame, as_of: _dt.datetime) -> int:
    started = time.monotonic()
    rows, letters = bronze.bronze_orders(fetched, as_of, warehouse.read("bronze_orders"))
    quarantine(warehouse, letters, as_of)
    n = warehouse.append("bronze_orders", rows)
    advance_watermark(warehouse, "orders", as_of, n, time.monotonic() - started)
    return n


def load_bronze_customers(warehouse: Warehouse, fetched: DataFrame, as_of: _dt.datetime) -> int:
    started = time.monotonic()
    n = warehouse.append("bronze_customers", bronze.bronze_customers(fetched, as_of, warehouse.read("bronze_customers")))
    advance_watermark(warehouse, "customers", as_of, n, time.monotonic() - started)
    return n


def load_bronze_products(warehouse: Warehouse, fetched: DataFrame, as_of: _dt.datetime) -> int:
    started = time.monotonic()
    n = warehouse.append("bronze_products", bronze.bronze_products(fetched, as_of, warehouse.read("bronze_products")))
    advance_watermark(warehouse, "products", as_of, n, time.monotonic() - started)
    return n


def by_order_month(rows: DataFrame) -> DataFrame:
    """Add the monthly partition column and bring the rows of a month together.

    Each task then writes a few month folders instead of one file per month, and adaptive
    execution spreads a busy month over many tasks. Unlike range partitions, this evaluates ``rows`` only once.
    """
    return rows.withColumn("order_month", maintenance.order_day_partition(F.col("order_date"))).hint("rebalance", F.col("order_month"))


def load_silver_orders(warehouse: Warehouse, as_of: _dt.datetime, bronze_rows: DataFrame | None = None) -> int:
    """Append new bronze orders (the stored bronze table by default) to silver, in monthly partitions."""
    source = warehouse.read("bronze_orders") if bronze_rows is None else bronze_rows
    rows = silver.silver_orders(source, as_of, warehouse.read("silver_orders"))
    return warehouse.append("silver_orders", by_order_month(rows), partition_by=["order_month"])


def upsert_silver_orders(warehouse: Warehouse, batch: DataFrame, as_of: _dt.datetime,
                         table: str = "silver_orders_merged") -> int:
    """Merge a batch of fetched orders into the upserted silver table; returns rows rewritten.

    Only the month partitions the batch touches are rewritten (through
    staging, with dynamic partition overwrite); the rest of the table is
    neither read beyond its key columns nor written.
    """
    updates = by_order_month(maintenance.latest_order_versions(batch, as_of))
    stored = warehouse.read(table)
    if stored is None:
        return warehouse.append(table, updates, partition_by=["order_month"])
    merged = maintenance.merged_partitions(stored, updates, "order_id", "order_month")
    touched = maintenance.touched_partitions(stored, updates, "order_id", "order_month")
    return warehouse.overwrite_partitions(table, merged, "order_month", touched)


def load_order_extracts(warehouse: Warehouse, extracts: Sequence[DataFrame], as_of: _dt.datetime) -> int:
    """Load order extracts of differing schema versions as one load, through bronze into silver.

    An extract without a required column is refused before anything is written.
    Returns the silver rows added.
    """
    load_bronze_orders(warehouse, stack_extracts(extracts), as_of)
    return load_silver_orders(warehouse, as_of)


def load_silver_customers(warehouse: Warehouse, as_of: _dt.datetime, bronze_rows: DataFrame | None = None) -> int:
    source = warehouse.read("bronze_customers") if bronze_rows is None else bronze_rows
    return warehouse.append("silver_customers",
                            silver.silver_customers(source, as_of, warehouse.read("silver_customers")))


def load_silver_products(warehouse: Warehouse, as_of: _dt.datetime, bronze_rows: DataFrame | None = None) -> int:
    source = warehouse.read("bronze_products") if bronze_rows is None else bronze_rows
    return warehouse.append("silver_products",
                            silver.silver_products(source, as_of, warehouse.read("silver_products")))


def read_silver_orders(warehouse: Warehouse) -> DataFrame | None:
    df = warehouse.read("silver_orders")
    return None if df is None else df.select(*silver.SILVER_ORDER_COLUMNS)


# --- query jobs ---------------------------------------------------------------

def bronze_orders_load(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Land fetched orders in an empty bronze table (failing rows quarantined)."""
    wh = new_warehouse(spark, "bronze")
    load_bronze_orders(wh, read_source(spark, source_dir, "shop_orders"), as_of)
    return wh.read("bronze_orders").select(*bronze.BRONZE_ORDER_COLUMNS)


def bronze_customers_load(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    wh = new_warehouse(spark, "bronze")
    load_bronze_customers(wh, read_source(spark, source_dir, "shop_customers"), as_of)
    return wh.read("bronze_customers")


def bronze_products_load(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    wh = new_warehouse(spark, "bronze")
    load_bronze_products(wh, read_source(spark, source_dir, "shop_products"), as_of)
    return wh.read("bronze_products")


def quarantine_orders(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Order rows that fail the contract's non-null checks, appended to the dead-letter queue."""
    wh = new_warehouse(spark, "quarantine")
    quarantine(wh, Layers(spark, source_dir, as_of).order_dead_letters, as_of)
    return wh.read("dead_letter_queue").select(
        "fetched_at", "page", "pos", "source", "entity_type", "error_type", "error_message", "severity", "record")


def quarantine_records(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customer, product and ERP records that miss a required value, appended to the dead-letter queue."""
    wh = new_warehouse(spark, "quarantine")
    letters = [deadletters.rejected_records(read_source(spark, source_dir, table), *contract)
               for table, contract in deadletters.RECORD_CONTRACTS.items()]
    quarantine(wh, reduce(DataFrame.unionByName, letters), as_of, identity=("entity_type", "record"))
    return wh.read("dead_letter_queue").select(
        "source", "entity_type", "record_id", "fetched_at", "error_type", "error_message", "severity", "record")


def silver_orders(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """New silver orders from a first bronze load of the extract, appended to an empty silver table."""
    wh = new_warehouse(spark, "silver")
    load_silver_orders(wh, as_of, Layers(spark, source_dir, as_of).bronze_orders)
    return read_silver_orders(wh)


def silver_customers(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    wh = new_warehouse(spark, "silver")
    load_silver_customers(wh, as_of, Layers(spark, source_dir, as_of).bronze_customers)
    return wh.read("silver_customers")


def silver_products(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    wh = new_warehouse(spark, "silver")
    load_silver_products(wh, as_of, Layers(spark, source_dir, as_of).bronze_products)
    return wh.read("silver_products")


def silver_passthrough(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                       entity: str = "orders") -> DataFrame:
    """New bronze rows copied to silver without cleaning (orders, customers or products)."""
    layers = Layers(spark, source_dir, as_of)
    source = {"orders": lambda: layers.bronze_orders, "customers": lambda: layers.bronze_customers,
              "products": lambda: layers.bronze_products}
    if entity not in source:
        raise ValueError(f"unknown entity: {entity!r}")
    return silver.passthrough(source[entity](), entity, as_of)


def silver_orders_upsert(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Merge every fetched order version into silver through staging; returns the merged table."""
    wh = new_warehouse(spark, "upsert")
    upsert_silver_orders(wh, read_source(spark, source_dir, "shop_orders"), as_of)
    return wh.read("silver_orders_merged").select(*maintenance.UPSERT_ORDER_COLUMNS)


def reload_date(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                day: _dt.date = _dt.date(2026, 3, 15)) -> DataFrame:
    """Rebuild one order date of silver orders in place; returns that day's reloaded rows."""
    wh = new_warehouse(spark, "reload")
    load_bronze_orders(wh, read_source(spark, source_dir, "shop_orders"), as_of)
    load_silver_orders(wh, as_of)
    reload_day(wh, day, as_of)
    stored = wh.read("silver_orders")
    reloaded = stored.filter(F.to_date("order_date") == F.lit(day.isoformat()).cast("date"))
    return reloaded.select("order_id", "order_status", "order_date", "customer_id", "total_amount", "items_count")


def reload_day(warehouse: Warehouse, day: _dt.date, as_of: _dt.datetime) -> int:
    """Replace the silver rows of one order date from bronze, keeping the month's other days."""
    bronze_rows = warehouse.read("bronze_orders")
    day_col = F.lit(day.isoformat()).cast("date")
    rebuilt = silver.clean_orders(bronze_rows.filter(F.to_date("created_at") == day_col), as_of)
    month = maintenance.reload_partition_rows(warehouse.read("silver_orders"), rebuilt, day)
    touched = warehouse.spark.range(1).select(F.lit(day.year * 100 + day.month).alias("order_month"))
    return warehouse.overwrite_partitions("silver_orders", month, "order_month", touched)


def fact_orders_flat(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The flat natural-key order fact over passthrough silver orders."""
    layers = Layers(spark, source_dir, as_of)
    return facts.fact_orders_flat(silver.passthrough(layers.bronze_orders, "orders", as_of), as_of)


def filter_valid_orders(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Fetched orders that pass the documented order validation, one row per id."""
    return quality.valid_orders(read_source(spark, source_dir, "shop_orders"), as_of)


# --- reference SQL (DuckDB) -----------------------------------------------------

SILVER_ORDERS_SQL = SILVER_LAYER_SQL + "SELECT * FROM silver_orders"
SILVER_CUSTOMERS_SQL = SILVER_LAYER_SQL + "SELECT * FROM silver_customers"
SILVER_PRODUCTS_SQL = SILVER_LAYER_SQL + "SELECT * FROM silver_products"

SILVER_PASSTHROUGH_SQL = SILVER_LAYER_SQL + f"""
SELECT id AS order_id, status, customer_id, amount, currency, payment_method, created_at AS order_date,
       loaded_at AS created_at, {AS_OF_SQL} AS updated_at
FROM bronze_orders
"""

FACT_ORDERS_FLAT_SQL = SILVER_LAYER_SQL + f"""
SELECT id AS order_id, customer_id, CAST(1 AS BIGINT) AS product_id, created_at AS order_date,
       CAST(1 AS INTEGER) AS quantity, amount AS unit_price, amount AS total_amount, status,
       {AS_OF_SQL} AS loaded_at
FROM bronze_orders
"""

FILTER_VALID_ORDERS_SQL = f"""
WITH typed AS (
    SELECT id AS order_id, customer_id, total_amount, {api_time_sql('created_at')} AS order_date, status,
           fetched_at, page, pos
    FROM shop_orders
), present AS (
    SELECT * FROM typed
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND total_amount IS NOT NULL AND order_date IS NOT NULL
), latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, page DESC,
                                                pos DESC) AS rn FROM present) WHERE rn = 1
)
SELECT order_id, customer_id, total_amount, order_date, status, fetched_at FROM latest
WHERE total_amount >= 0 AND order_date <= {AS_OF_SQL}
"""

SILVER_ORDERS_UPSERT_SQL = f"""
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn
                   FROM shop_orders
                   WHERE id IS NOT NULL AND customer_id IS NOT NULL AND total_amount IS NOT NULL)
    WHERE rn = 1
)
SELECT id AS order_id, upper({strip_sql('status')}) AS order_status, {api_time_sql('created_at')} AS order_date,
       customer_id, amount AS subtotal_amount, total_amount, currency,
       CAST(coalesce(len(items), 0) AS INTEGER) AS items_count, {api_time_sql('updated_at')} AS updated_at,
       {AS_OF_SQL} AS merged_at
FROM latest
"""

RELOAD_DATE_SQL = SILVER_LAYER_SQL + """
SELECT order_id, order_status, order_date, customer_id, total_amount, items_count
FROM silver_orders WHERE CAST(order_date AS DATE) = DATE '2026-03-15'
"""

BRONZE_ORDERS_LOAD_SQL = SILVER_LAYER_SQL + """
SELECT id, reference_id, status, customer_id, customer_name, customer_email, customer_mobile, amount, discount_amount,
       tax_amount, shipping_cost, total_amount, currency, payment_method, shipping_method,
       to_json(shipping_address) AS shipping_address, to_json(items) AS items, coupon_code, notes, created_at,
       updated_at, loaded_at, source_system
FROM bronze_orders
"""

BRONZE_CUSTOMERS_LOAD_SQL = SILVER_LAYER_SQL + """
SELECT id, first_name, last_name, email, mobile, mobile_code, country, city, gender, birthday, status, avatar, notes,
       to_json(addresses) AS addresses, created_at, updated_at, loaded_at, source_system
FROM bronze_customers
"""

BRONZE_PRODUCTS_LOAD_SQL = SILVER_LAYER_SQL + f"""
SELECT id, name, description, sku, price, sale_price, cost_price, quantity, status, type, weight, weight_unit,
       unlimited_quantity, with_tax, is_taxable, require_shipping, to_json(images) AS images,
       to_json(categories) AS categories, options, metadata_title, metadata_description, created_at, updated_at,
       {AS_OF_SQL} AS loaded_at, 'storefront' AS source_system
FROM bronze_products
"""

QUARANTINE_ORDERS_SQL = """
WITH failing AS (
    SELECT * EXCLUDE (rn)
    FROM (SELECT *, row_number() OVER (PARTITION BY fetched_at, page, pos) AS rn FROM shop_orders
          WHERE id IS NULL OR customer_id IS NULL OR total_amount IS NULL)
    WHERE rn = 1
)
SELECT f.fetched_at, f.page, f.pos, 'storefront' AS source, 'orders' AS entity_type, 'validation_error' AS error_type,
       'null: ' || concat_ws(',', CASE WHEN f.id IS NULL THEN 'id' END,
                             CASE WHEN f.customer_id IS NULL THEN 'customer_id' END,
                             CASE WHEN f.total_amount IS NULL THEN 'total_amount' END) AS error_message,
       'medium' AS severity, to_json(f) AS record
FROM failing f
"""

def _rejected_sql(table: str, source: str, entity_type: str, required: Sequence[str]) -> str:
    named = ", ".join(f"CASE WHEN f.{field} IS NULL THEN '{field}' END" for field in required)
    failing = " OR ".join(f"{field} IS NULL" for field in required)
    return f"""
SELECT '{source}' AS source, '{entity_type}' AS entity_type, f.{required[0]} AS record_id, f.fetched_at,
       'validation_error' AS error_type, 'null: ' || concat_ws(',', {named}) AS error_message,
       'medium' AS severity, to_json(f) AS record
FROM (SELECT DISTINCT * FROM {table} WHERE {failing}) f
"""


QUARANTINE_RECORDS_SQL = "UNION ALL".join(
    _rejected_sql(table, *contract) for table, contract in deadletters.RECORD_CONTRACTS.items())

# The streaming ingest ends with exactly the rows of the batch bronze load.
STREAM_INGEST_SQL = SILVER_LAYER_SQL + """
SELECT id, customer_id, status, total_amount, created_at, loaded_at FROM bronze_orders
"""
