"""Whole runs and generic hooks: the daily load, the raw-JSON run, catalog and views,
parameterised SQL steps, per-record user functions, and a JDBC round trip."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import dimensions, facts, marts, quality
from emporium.operators.udf import map_records as apply_to_records
from emporium.operators.udf import run_sql_steps
from emporium.plans import loads
from emporium.plans.reports import upsert_summary
from emporium.plans.common import AS_OF_SQL, DEFAULT_AS_OF, SILVER_LAYER_SQL, Layers
from emporium.plans.intake import SILVER_ORDERS_FROM_RAW_SQL, land_raw_orders, shred_raw_orders
from emporium.plans.star import CALENDAR_YEARS, STAR_LAYER_SQL, read_fact_orders, write_fact_orders
from emporium.operators.dedupe import new_rows
from emporium.sources import catalog
from emporium.sources.jdbc import round_trip
from emporium.sources.files import Warehouse, new_warehouse, read_source

# Stages of the daily load in run order, each with the stages it reads from.
DAILY_STAGES: Sequence[tuple[str, tuple[str, ...]]] = (
    ("bronze_orders", ()),
    ("bronze_customers", ()),
    ("bronze_products", ()),
    ("silver_orders", ("bronze_orders",)),
    ("silver_customers", ("bronze_customers",)),
    ("silver_products", ("bronze_products",)),
    ("dim_date", ()),
    ("dim_customers", ("silver_customers",)),
    ("dim_products", ("silver_products",)),
    ("dim_payment_method", ("silver_orders",)),
    ("dim_shipping_method", ("silver_orders",)),
    ("fact_orders", ("silver_orders", "dim_customers", "dim_payment_method", "dim_shipping_method")),
    ("fact_order_items", ("fact_orders", "dim_products", "bronze_orders")),
    ("sales_summary", ("silver_orders",)),
)


def upsert_sales_summary(warehouse: Warehouse, as_of: _dt.datetime) -> int:
    """Rebuild the daily summary from silver and upsert it by day; returns rows written."""
    return upsert_summary(warehouse, marts.sales_summary(loads.read_silver_orders(warehouse), as_of))


def _daily_stage(warehouse: Warehouse, spark: SparkSession, source_dir: str, stage: str,
                 as_of: _dt.datetime) -> int:
    def src(name: str) -> DataFrame:
        return read_source(spark, source_dir, name)

    if stage == "bronze_orders":
        return loads.load_bronze_orders(warehouse, src("shop_orders"), as_of)
    if stage == "bronze_customers":
        return loads.load_bronze_customers(warehouse, src("shop_customers"), as_of)
    if stage == "bronze_products":
        return loads.load_bronze_products(warehouse, src("shop_products"), as_of)
    if stage == "silver_orders":
        return loads.load_silver_orders(warehouse, as_of)
    if stage == "silver_customers":
        return loads.load_silver_customers(warehouse, as_of)
    if stage == "silver_products":
        return loads.load_silver_products(warehouse, as_of)
    silver_orders = loads.read_silver_orders(warehouse)
    if stage == "dim_date":
        return warehouse.append("dim_date", dimensions.dim_date(spark, *CALENDAR_YEARS, stored=warehouse.read("dim_date")))
    if stage == "dim_customers":
        return warehouse.append("dim_customers", dimensions.dim_customers(
            warehouse.read("silver_customers"), as_of, warehouse.read("dim_customers")))
    if stage == "dim_products":
        return warehouse.append("dim_products", dimensions.dim_products(
            warehouse.read("silver_products"), as_of, warehouse.read("dim_products")))
    if stage == "dim_payment_method":
        return warehouse.append("dim_payment_method", dimensions.dim_payment_method(
            silver_orders, as_of, warehouse.read("dim_payment_method")))
    if stage == "dim_shipping_method":
        return warehouse.append("dim_shipping_method", dimensions.dim_shipping_method(
            silver_orders, as_of, warehouse.read("dim_shipping_method")))
    if stage == "fact_orders":
        return write_fact_orders(warehouse, facts.fact_orders(
            silver_orders, warehouse.read("dim_customers"), warehouse.read("dim_payment_method"),
            warehouse.read("dim_shipping_method"), as_of, read_fact_orders(warehouse)))
    if stage == "fact_order_items":
        return warehouse.append("fact_order_items", facts.fact_order_items(
            warehouse.read("bronze_orders"), read_fact_orders(warehouse), warehouse.read("dim_products"),
            as_of, warehouse.read("fact_order_items")))
    if stage == "sales_summary":
        return upsert_sales_summary(warehouse, as_of)
    raise ValueError(f"unknown stage: {stage!r}")


def load_stages(spark: SparkSession, source_dir: str, as_of: _dt.datetime, wanted: Sequence[str]) -> Warehouse:
    """A new warehouse holding the tables of the ``wanted`` stages and of all stages they read from."""
    needed = set(wanted)
    for stage, reads in reversed(DAILY_STAGES):
        if stage in needed:
            needed.update(reads)
    warehouse = new_warehouse(spark, "layers")
    for stage, _ in DAILY_STAGES:
        if stage in needed:
            _daily_stage(warehouse, spark, source_dir, stage, as_of)
    return warehouse


def layer_retention(warehouse: Warehouse) -> DataFrame:
    """Retention checks over the order tables that a warehouse holds."""
    return quality.reconcile_frames(warehouse.read("bronze_orders"), loads.read_silver_orders(warehouse),
                                    read_fact_orders(warehouse))


def run_daily_load(warehouse: Warehouse, source_dir: str, as_of: _dt.datetime,
                   prefix: str = "emporium") -> list[tuple[str, int | None, str]]:
    """Run every stage in order; a failed stage stops only the stages that read from it.

    The cause of each failure is kept in the table ``stage_errors``.

    After the stages, the catalog and the four BI views are refreshed and layer
    retention is checked; a failed check raises so a scheduler marks the run failed.
    """
    spark = warehouse.spark
    status: dict[str, str] = {}
    report: list[tuple[str, int | None, str]] = []
    for stage, needs in DAILY_STAGES:
        if any(status.get(n) != "ok" for n in needs):
            status[stage] = "skipped"
            report.append((stage, None, "skipped"))
            continue
        try:
            n = _daily_stage(warehouse, spark, source_dir, stage, as_of)
            status[stage] = "ok"
            report.append((stage, int(n), "ok"))
        except Exception as error:
            status[stage] = "failed"
            warehouse.append("stage_errors", spark.createDataFrame(
                [(stage, as_of, type(error).__name__, str(error))],
                "stage string, failed_at timestamp_ntz, error_type string, error_message string"))
            report.append((stage, None, "failed"))
    if all(s == "ok" for s in status.values()):
        catalog.create_layers(warehouse, prefix)
        catalog.publish_views(spark, as_of.date().isoformat(), prefix, count_rows=False)
        failed = layer_retention(warehouse).filter(~F.col("passed")).select("check_name").collect()
        if failed:
            raise RuntimeError(f"layer reconciliation failed: {[r.check_name for r in failed]}")
    return report


def daily_etl_run(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The whole daily load into empty layers; rows written and status per stage."""
    wh = new_warehouse(spark, "daily")
    report = run_daily_load(wh, source_dir, as_of)
    return spark.createDataFrame(report, "stage string, rows_written bigint, status string")


def raw_etl_run(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Raw-JSON path: land raw order records, shred them to silver, upsert the daily summary."""
    wh = new_warehouse(spark, "raw-run")
    land_raw_orders(wh, spark, source_dir)
    shredded = shred_raw_orders(wh.read("bronze_raw_orders"))
    wh.append("silver_orders_raw", new_rows(shredded, wh.read("silver_orders_raw"), "order_id"))
    silver = wh.read("silver_orders_raw")
    upsert_summary(wh, raw_daily_summary(silver, as_of))
    wh.replace("raw_run_retention", raw_retention(wh))
    return wh.read("gold_sales_summary")


def raw_retention(warehouse: Warehouse) -> DataFrame:
    """Retention of the raw path: orders landed (repeats once), shredded, and counted in the daily summary."""
    return quality.reconcile_counts(
        warehouse.read("bronze_raw_orders").agg(F.count_distinct("order_id")),
        warehouse.read("silver_orders_raw").agg(F.count(F.lit(1))),
        warehouse.read("gold_sales_summary").agg(F.coalesce(F.sum("total_orders"), F.lit(0))),
    )


def raw_daily_summary(silver_raw: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Per order day of the raw path: orders, revenue, customers, mean and completed count."""
    renamed = silver_raw.select(
        "order_id", "customer_id", "total_amount",
        F.col("order_date").cast("timestamp_ntz").alias("order_date"),
        F.col("status").alias("order_status"),
    )
    return marts.sales_summary(renamed, as_of).select(
        "summary_date", "total_orders", "total_revenue", "total_customers", "average_order_value",
        "total_products_sold", "updated_at",
    )


def create_layers(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load every required table, name them in the layer databases, and report which exist."""
    return catalog.create_layers(load_stages(spark, source_dir, as_of, ["fact_orders", "dim_products"]))


def publish_views(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load silver, register it, and (re)define the four BI views; row count per view."""
    wh = load_stages(spark, source_dir, as_of, ["silver_orders", "silver_customers", "silver_products"])
    catalog.create_layers(wh)
    return catalog.publish_views(spark, as_of.date().isoformat())


# Named, parameterised SQL steps over the fetched orders, run in order.
ORDER_SQL_STEPS = (
    ("orders_by_status",
     "SELECT upper(regexp_replace(status, '^\\\\s+|\\\\s+$', '')) AS status, count(*) AS n "
     "FROM shop_orders GROUP BY 1",
     {}),
    ("large_orders",
     "SELECT id, total_amount FROM shop_orders WHERE total_amount >= :min_total",
     {"min_total": 1000}),
    ("orders_per_currency",
     "SELECT currency, sum(total_amount) AS total FROM shop_orders GROUP BY currency",
     {}),
)


def sql_steps(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run the named SQL steps over the fetched orders; step, status and row count."""
    views = {"shop_orders": read_source(spark, source_dir, "shop_orders")}
    return run_sql_steps(spark, ORDER_SQL_STEPS, views)


def normalise_order_record(record: dict) -> dict:
    """Example user function: a clean status and a positive amount check per order record."""
    status = record["status"].strip().upper()
    if record["total_amount"] is None:
        raise ValueError("order has no total")
    return {"id": record["id"], "status": status, "total_amount": float(record["total_amount"])}


def map_records(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                fn: Callable[[dict], dict] = normalise_order_record) -> DataFrame:
    """Apply a user function to every fetched order record, capturing per-record failures."""
    orders = read_source(spark, source_dir, "shop_orders").select(
        "fetched_at", "page", "pos", "id", "status", F.col("total_amount").cast("double").alias("total_amount"))
    return apply_to_records(orders, fn, "id bigint, status string, total_amount double",
                            key=("fetched_at", "page", "pos"))


def jdbc_round_trip(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                    url: str | None = None, table: str = "silver_orders") -> DataFrame:
    """Write silver orders to a relational warehouse over JDBC and read them back.

    Without a ``url`` the round trip goes through an embedded Derby database
    in the shared work folder (in-process, no server).
    """
    silver = Layers(spark, source_dir, as_of).silver_orders.select(
        "order_id", "order_status", "order_date", "customer_id", "total_amount", "currency")
    return round_trip(spark, silver, table, url)


# --- reference SQL (DuckDB) -----------------------------------------------------

DAILY_ETL_RUN_SQL = STAR_LAYER_SQL + """
, summary_days AS (SELECT DISTINCT CAST(order_date AS DATE) AS d FROM silver_orders WHERE order_date IS NOT NULL)
SELECT stage, rows_written, 'ok' AS status FROM (
    SELECT 'bronze_orders' AS stage, count(*) AS rows_written FROM bronze_orders
    UNION ALL SELECT 'bronze_customers', count(*) FROM bronze_customers
    UNION ALL SELECT 'bronze_products', count(*) FROM bronze_products
    UNION ALL SELECT 'silver_orders', count(*) FROM silver_orders
    UNION ALL SELECT 'silver_customers', count(*) FROM silver_customers
    UNION ALL SELECT 'silver_products', count(*) FROM silver_products
    UNION ALL SELECT 'dim_date', 4018
    UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
    UNION ALL SELECT 'dim_products', count(*) FROM dim_products
    UNION ALL SELECT 'dim_payment_method', count(*) FROM dim_payment_method
    UNION ALL SELECT 'dim_shipping_method', count(*) FROM dim_shipping_method
    UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
    UNION ALL SELECT 'fact_order_items', count(*) FROM fact_order_items
    UNION ALL SELECT 'sales_summary', count(*) FROM summary_days
)
"""

PUBLISH_VIEWS_SQL = SILVER_LAYER_SQL + """
SELECT 'vw_sales_overview' AS view_name,
       (SELECT count(*) FROM (SELECT DISTINCT CAST(order_date AS DATE), currency FROM silver_orders)) AS row_count
UNION ALL SELECT 'vw_order_details', (SELECT count(*) FROM silver_orders)
UNION ALL SELECT 'vw_product_performance', (SELECT count(*) FROM silver_products)
UNION ALL SELECT 'vw_customer_analysis', (SELECT count(*) FROM silver_customers)
"""

RAW_ETL_RUN_SQL = SILVER_ORDERS_FROM_RAW_SQL.rstrip().replace(
    "\nSELECT order_id, ", "\n, shredded AS (SELECT order_id, ", 1) + f""")
SELECT order_date AS summary_date, count(*) AS total_orders, sum(total_amount) AS total_revenue,
       count(DISTINCT customer_id) AS total_customers, avg(total_amount) AS average_order_value,
       count_if(coalesce(lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'completed', false)) AS total_products_sold,
       {AS_OF_SQL} AS updated_at
FROM shredded WHERE order_date IS NOT NULL GROUP BY order_date
"""
