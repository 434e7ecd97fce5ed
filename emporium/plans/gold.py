"""Gold query jobs: dimensions, facts, the star load and customer history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.times import ts_literal
from emporium.operators import dimensions, facts, history
from emporium.plans import loads
from emporium.plans.common import DEFAULT_AS_OF, Layers, strip_sql
from emporium.plans.runs import load_stages
from emporium.plans.star import (
    CALENDAR_YEARS, STAR_LAYER_SQL, build_star, fill_customer_keys, load_star, read_fact_orders, rows_written_report, write_fact_orders,
)
from emporium.sources.files import new_warehouse, read_source


def calendar(spark: SparkSession, start_year: int = CALENDAR_YEARS[0],
             end_year: int = CALENDAR_YEARS[1]) -> DataFrame:
    """The calendar dimension on its own, for any span of years."""
    return dimensions.calendar(spark, start_year, end_year)


def dim_date(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The calendar dimension as the gold load over the landed extracts writes it.

    The calendar uses no extract rows; it is written first by the gold load
    and skipped once populated.
    """
    return load_stages(spark, source_dir, as_of, ["dim_date"]).read("dim_date")


def dim_customers(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return build_star(spark, source_dir, as_of).dim_customers


def dim_products(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return build_star(spark, source_dir, as_of).dim_products


def dim_payment_method(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return build_star(spark, source_dir, as_of).dim_payment_method


def dim_shipping_method(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return build_star(spark, source_dir, as_of).dim_shipping_method


def fact_orders(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Order facts written partitioned by order month into an empty gold table, read back."""
    return read_fact_orders(load_stages(spark, source_dir, as_of, ["fact_orders"]))


def fact_order_items(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return build_star(spark, source_dir, as_of).fact_order_items


def gold_star_load(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load the seven gold tables into an empty warehouse; rows written per table."""
    wh = new_warehouse(spark, "gold")
    written = load_star(wh, Layers(spark, source_dir, as_of), as_of)
    return rows_written_report(spark, written)


def late_customer_keys(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                       since: _dt.datetime = _dt.datetime(2026, 1, 1)) -> DataFrame:
    """Order facts that got their customer's key only after the order was loaded.

    The facts are stored while the dimension knows the customers fetched before ``since``. Then the others
    arrive, and the facts that waited for them are filled in.
    """
    wh = new_warehouse(spark, "late-customers")
    fetched = read_source(spark, source_dir, "shop_customers")

    def load_customers(batch: DataFrame) -> None:
        loads.load_bronze_customers(wh, batch, as_of)
        loads.load_silver_customers(wh, as_of)
        wh.append("dim_customers", dimensions.dim_customers(wh.read("silver_customers"), as_of, wh.read("dim_customers")))

    loads.load_silver_orders(wh, as_of, Layers(spark, source_dir, as_of).bronze_orders)
    orders = loads.read_silver_orders(wh)
    load_customers(fetched.where(F.col("fetched_at") < ts_literal(since)))
    write_fact_orders(wh, facts.fact_orders(
        orders, wh.read("dim_customers"), dimensions.dim_payment_method(orders, as_of),
        dimensions.dim_shipping_method(orders, as_of), as_of))
    load_customers(fetched.where(F.col("fetched_at") >= ts_literal(since)))
    return fill_customer_keys(wh, orders)


def date_coverage(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Span and size of the calendar dimension written by the gold load."""
    days = dim_date(spark, source_dir, as_of)
    return days.agg(
        F.min("full_date").alias("first_date"), F.max("full_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
    )


def orders_outside_calendar(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Order dates that the calendar dimension lacks, with their orders; a null date stands for orders without one."""
    orders = Layers(spark, source_dir, as_of).silver_orders.groupBy(F.to_date("order_date").alias("full_date")).agg(
        F.count(F.lit(1)).alias("orders"))
    return orders.join(calendar(spark).select("full_date"), "full_date", "left_anti")


def customer_history(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    rows = history.cleaned_customer_rows(read_source(spark, source_dir, "shop_customers"), as_of)
    return history.scd2_history(rows)


def scd2_customers(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Full type 2 customer history, written as the history table and read back."""
    wh = new_warehouse(spark, "history")
    wh.replace("dim_customers_history", customer_history(spark, source_dir, as_of))
    return wh.read("dim_customers_history")


def customer_as_of(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                   t: _dt.datetime = _dt.datetime(2026, 1, 1)) -> DataFrame:
    """Each customer's version valid at time ``t``."""
    return history.version_as_of(customer_history(spark, source_dir, as_of), t)


# --- reference SQL (DuckDB) -----------------------------------------------------

DIM_CUSTOMERS_SQL = STAR_LAYER_SQL + "SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = STAR_LAYER_SQL + "SELECT * FROM dim_products"
DIM_PAYMENT_METHOD_SQL = STAR_LAYER_SQL + "SELECT * FROM dim_payment_method"
DIM_SHIPPING_METHOD_SQL = STAR_LAYER_SQL + "SELECT * FROM dim_shipping_method"
FACT_ORDERS_SQL = STAR_LAYER_SQL + "SELECT * FROM fact_orders"
FACT_ORDER_ITEMS_SQL = STAR_LAYER_SQL + "SELECT * FROM fact_order_items"

DIM_DATE_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
       CAST(isodow(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year, CAST(week(d) AS INTEGER) AS week_of_year,
       CAST(month(d) AS INTEGER) AS month_number, monthname(d) AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(year(d) AS INTEGER) AS year, isodow(d) >= 6 AS is_weekend, false AS is_holiday,
       CAST(year(d) AS INTEGER) AS fiscal_year, CAST(quarter(d) AS INTEGER) AS fiscal_quarter
FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)
"""

DATE_COVERAGE_SQL = """
SELECT DATE '2020-01-01' AS first_date, DATE '2030-12-31' AS last_date,
       datediff('day', DATE '2020-01-01', DATE '2030-12-31') + 1 AS days
"""

ORDERS_OUTSIDE_CALENDAR_SQL = STAR_LAYER_SQL + """
SELECT CAST(order_date AS DATE) AS full_date, count(*) AS orders FROM silver_orders
WHERE order_date IS NULL OR CAST(order_date AS DATE) NOT BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
GROUP BY 1
"""

LATE_CUSTOMER_KEYS_SQL = STAR_LAYER_SQL + """
, known AS (SELECT DISTINCT id FROM shop_customers WHERE fetched_at < TIMESTAMP '2026-01-01 00:00:00'
), numbered AS (
    SELECT customer_id, k.id IS NULL AS late, row_number() OVER (ORDER BY k.id IS NULL, customer_id) AS customer_key
    FROM silver_customers LEFT JOIN known k ON k.id = customer_id
)
SELECT order_id, customer_id, customer_key, CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS order_date_key
FROM silver_orders JOIN numbered USING (customer_id) WHERE late
"""

GOLD_STAR_LOAD_SQL = STAR_LAYER_SQL + """
SELECT 'dim_date' AS table_name, CAST(4018 AS BIGINT) AS rows_written
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'dim_payment_method', count(*) FROM dim_payment_method
UNION ALL SELECT 'dim_shipping_method', count(*) FROM dim_shipping_method
UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
UNION ALL SELECT 'fact_order_items', count(*) FROM fact_order_items
"""

CUSTOMER_HISTORY_SQL = f"""
WITH cleaned AS (
    SELECT id AS customer_id, fetched_at, updated_at AS u_text, email AS e_text,
           CASE WHEN first_name IS NULL AND last_name IS NULL THEN NULL
                ELSE {strip_sql("concat_ws(' ', first_name, last_name)")} END AS full_name,
           lower({strip_sql('email')}) AS email, city
    FROM shop_customers WHERE id IS NOT NULL
), ordered AS (
    SELECT *, row_number() OVER w AS rn, lag(full_name) OVER w AS prev_name, lag(email) OVER w AS prev_email
    FROM cleaned
    WINDOW w AS (PARTITION BY customer_id ORDER BY fetched_at, u_text NULLS LAST, e_text NULLS LAST,
                 full_name NULLS LAST, email NULLS LAST, city NULLS LAST)
), opens AS (
    SELECT * FROM ordered
    WHERE rn = 1 OR prev_name IS DISTINCT FROM full_name OR prev_email IS DISTINCT FROM email
), versions AS (
    SELECT customer_id, CAST(row_number() OVER v AS INTEGER) AS version, full_name, email, city,
           fetched_at AS effective_date, lead(fetched_at) OVER v AS next_start
    FROM opens
    WINDOW v AS (PARTITION BY customer_id ORDER BY fetched_at, u_text NULLS LAST, e_text NULLS LAST,
                 full_name NULLS LAST, email NULLS LAST, city NULLS LAST)
)
SELECT customer_id, version, full_name, email, city, effective_date,
       coalesce(next_start, TIMESTAMP '9999-12-31 00:00:00') AS expiration_date, next_start IS NULL AS is_current
FROM versions
"""

SCD2_CUSTOMERS_SQL = CUSTOMER_HISTORY_SQL

CUSTOMER_AS_OF_SQL = f"""
SELECT customer_id, version, full_name, email, city, effective_date, expiration_date
FROM ({CUSTOMER_HISTORY_SQL})
WHERE effective_date <= TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00' < expiration_date
"""
