"""Gold star schema jobs: dimensions, facts, and the whole star load.

``load_star`` appends new rows to the seven gold tables of a warehouse in
dependency order and reports rows written per table; running it again with
the same silver input writes nothing and renumbers nothing. ``build_star``
computes the same tables as a first load without a warehouse, for reports.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import dimensions, facts
from emporium.plans.common import AS_OF_SQL, DEFAULT_AS_OF, SILVER_LAYER_SQL, Layers
from emporium.sources.files import Warehouse

CALENDAR_YEARS = (2020, 2030)


class Star:
    """The gold tables of a first load from the landed extracts.

    Each table is built on first use (keys are assigned eagerly then), so a
    report pays only for the dimensions and facts it reads.
    """

    def __init__(self, layers: Layers):
        self.layers = layers
        self.as_of = layers.as_of

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.layers.spark, *CALENDAR_YEARS)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dimensions.dim_customers(self.layers.silver_customers, self.as_of)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dimensions.dim_products(self.layers.silver_products, self.as_of)

    @cached_property
    def dim_payment_method(self) -> DataFrame:
        return dimensions.dim_payment_method(self.layers.silver_orders, self.as_of)

    @cached_property
    def dim_shipping_method(self) -> DataFrame:
        return dimensions.dim_shipping_method(self.layers.silver_orders, self.as_of)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return facts.fact_orders(self.layers.silver_orders, self.dim_customers, self.dim_payment_method,
                                 self.dim_shipping_method, self.as_of)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return facts.fact_order_items(self.layers.bronze_orders, self.fact_orders, self.dim_products, self.as_of)

    # Fact rows without their own surrogate keys, for reports that never read
    # order_key or order_item_key: same rows and dimension keys, no key assignment.

    @cached_property
    def item_lines(self) -> DataFrame:
        """One row per order item (order_id, line_number, product_id, quantity, amounts)."""
        orders = self.layers.bronze_orders.select(
            F.col("id").alias("order_id"), "items", "discount_amount", "tax_amount")
        return facts.order_item_lines(orders)

    @cached_property
    def item_lines_with_product_keys(self) -> DataFrame:
        return facts.with_product_keys(self.item_lines, self.dim_products)

    @cached_property
    def orders_with_customer_keys(self) -> DataFrame:
        """Silver orders with customer_key and order_date_key as the order fact resolves them."""
        return facts.with_customer_keys(self.layers.silver_orders, self.dim_customers)


def build_star(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
               layers: Layers | None = None) -> Star:
    """The (lazily built) gold tables of a first load from the landed extracts."""
    return Star(layers or Layers(spark, source_dir, as_of))


def in_fact_order(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange("order_date_key", "customer_key").sortWithinPartitions("order_date_key", "customer_key")


def write_fact_orders(warehouse: Warehouse, rows: DataFrame) -> int:
    """Append order facts laid out by order month, sorted by date key and customer key.

    Range partitioning on (date key, customer key) spreads a busy month over
    many tasks, and each task writes a few contiguous month folders.
    """
    laid_out = in_fact_order(rows.withColumn("order_month", facts.order_month(F.col("order_date_key"))))
    return warehouse.append("fact_orders", laid_out, partition_by=["order_month"])


def read_fact_orders(warehouse: Warehouse) -> DataFrame | None:
    df = warehouse.read("fact_orders")
    return None if df is None else df.select(*facts.FACT_ORDER_COLUMNS)


def fill_customer_keys(warehouse: Warehouse, silver_orders: DataFrame) -> DataFrame:
    """Give stored order facts without a customer key the key of a customer who has arrived since; returns these facts.

    Only months that hold such a fact are rewritten, with every other column as it was. Run again, it changes nothing.
    """
    stored = warehouse.read("fact_orders")
    customers = warehouse.read("dim_customers").where("is_current").select("customer_id", "customer_key")
    keyless = stored.where("customer_key IS NULL").select("order_id", "order_date_key", "order_month")
    found, filled = warehouse.stage(
        keyless.join(silver_orders.select("order_id", "customer_id"), "order_id").join(customers, "customer_id"))
    if filled:
        months = found.select(F.col("order_month").alias("_month")).distinct()
        held = stored.join(months, F.col("order_month").eqNullSafe(F.col("_month")), "left_semi")
        keys = found.select("order_id", F.col("customer_key").alias("_found"))
        rows = held.join(keys, "order_id", "left").withColumn("customer_key", F.coalesce("customer_key", "_found"))
        warehouse.overwrite_partitions("fact_orders", in_fact_order(rows.select(*stored.columns)), "order_month", found)
    return found.select("order_id", "customer_id", "customer_key", "order_date_key")


def load_star(warehouse: Warehouse, layers: Layers, as_of: _dt.datetime) -> dict[str, int]:
    """Append new gold rows in dependency order; returns rows written per table."""
    spark = layers.spark
    layers.store_orders(warehouse)
    written: dict[str, int] = {}
    stored_date = warehouse.read("dim_date")
    written["dim_date"] = warehouse.append("dim_date", dimensions.dim_date(spark, *CALENDAR_YEARS, stored=stored_date))
    written["dim_customers"] = warehouse.append(
        "dim_customers", dimensions.dim_customers(layers.silver_customers, as_of, warehouse.read("dim_customers")))
    written["dim_products"] = warehouse.append(
        "dim_products", dimensions.dim_products(layers.silver_products, as_of, warehouse.read("dim_products")))
    written["dim_payment_method"] = warehouse.append(
        "dim_payment_method",
        dimensions.dim_payment_method(layers.silver_orders, as_of, warehouse.read("dim_payment_method")))
    written["dim_shipping_method"] = warehouse.append(
        "dim_shipping_method",
        dimensions.dim_shipping_method(layers.silver_orders, as_of, warehouse.read("dim_shipping_method")))
    new_facts = facts.fact_orders(
        layers.silver_orders, warehouse.read("dim_customers"), warehouse.read("dim_payment_method"),
        warehouse.read("dim_shipping_method"), as_of, read_fact_orders(warehouse))
    written["fact_orders"] = write_fact_orders(warehouse, new_facts)
    written["fact_order_items"] = warehouse.append(
        "fact_order_items",
        facts.fact_order_items(layers.bronze_orders, read_fact_orders(warehouse), warehouse.read("dim_products"),
                               as_of, warehouse.read("fact_order_items")))
    return written


def rows_written_report(spark: SparkSession, written: dict[str, int], name_col: str = "table_name",
                        count_col: str = "rows_written") -> DataFrame:
    """A small report DataFrame of per-table (or per-stage) counts."""
    return spark.createDataFrame(
        [(k, int(v)) for k, v in written.items()], f"{name_col} string, {count_col} bigint"
    )


# --- reference SQL (DuckDB) -----------------------------------------------------
# The star of a first load, with surrogate keys numbered in business-key order
# (the order ``assign_keys`` numbers a first load in), and item discount and tax
# shares rounded half up in integer cents.

STAR_LAYER_SQL = SILVER_LAYER_SQL + f"""
, dim_customers AS (
    SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, full_name, first_name,
           last_name, email, mobile, country, city, gender, age_group, customer_status, registration_date,
           last_updated, {AS_OF_SQL} AS effective_date, TIMESTAMP '9999-12-31 00:00:00' AS expiration_date,
           true AS is_current, {AS_OF_SQL} AS created_at, {AS_OF_SQL} AS updated_at
    FROM silver_customers
), dim_products AS (
    SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, product_name,
           product_description, product_type, product_status, sku, regular_price, sale_price,
           discount_percentage, weight, weight_unit, is_active, is_taxable, requires_shipping,
           'General' AS category, {AS_OF_SQL} AS effective_date, TIMESTAMP '9999-12-31 00:00:00' AS expiration_date,
           true AS is_current, {AS_OF_SQL} AS created_at, {AS_OF_SQL} AS updated_at
    FROM silver_products
), dim_payment_method AS (
    SELECT row_number() OVER (ORDER BY payment_method_name) AS payment_method_key, payment_method_name,
           'Online' AS payment_type, true AS is_active, {AS_OF_SQL} AS created_at
    FROM (SELECT DISTINCT payment_method AS payment_method_name FROM silver_orders WHERE payment_method IS NOT NULL)
), dim_shipping_method AS (
    SELECT row_number() OVER (ORDER BY shipping_method_name) AS shipping_method_key, shipping_method_name,
           'Standard' AS shipping_type, true AS is_active, {AS_OF_SQL} AS created_at
    FROM (SELECT DISTINCT shipping_method AS shipping_method_name FROM silver_orders WHERE shipping_method IS NOT NULL)
), fact_orders AS (
    SELECT row_number() OVER (ORDER BY o.order_id) AS order_key, o.order_id, o.reference_id, c.customer_key,
           CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS order_date_key, p.payment_method_key,
           s.shipping_method_key, o.order_status, o.items_count, o.subtotal_amount, o.discount_amount,
           o.tax_amount, o.shipping_cost, o.total_amount, o.currency, o.coupon_code, o.shipping_country,
           o.shipping_city, o.created_at AS order_created_at, o.updated_at AS order_updated_at,
           {AS_OF_SQL} AS loaded_at
    FROM silver_orders o
    LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
    LEFT JOIN dim_payment_method p ON o.payment_method = p.payment_method_name
    LEFT JOIN dim_shipping_method s ON o.shipping_method = s.shipping_method_name
), item_lines AS (
    SELECT b.id AS order_id, b.items, b.discount_amount, b.tax_amount, len(b.items) AS n,
           CAST(list_sum(list_transform(b.items, lambda x: coalesce(x.total, 0))) * 100 AS HUGEINT) AS sum_cents,
           unnest(range(1, len(b.items) + 1)) AS line_number
    FROM bronze_orders b WHERE len(b.items) > 0
), item_shares AS (
    SELECT order_id, line_number, n, items[line_number] AS item, discount_amount, tax_amount,
           CAST(discount_amount * 100 AS HUGEINT) * CAST(coalesce(items[line_number].total, 0) * 100 AS HUGEINT) AS d_num,
           CAST(tax_amount * 100 AS HUGEINT) * CAST(coalesce(items[line_number].total, 0) * 100 AS HUGEINT) AS t_num,
           sum_cents
    FROM item_lines
), item_rounded AS (
    SELECT *,
           CASE WHEN sum_cents = 0 THEN 0
                ELSE (CASE WHEN (d_num < 0) <> (sum_cents < 0) THEN -1 ELSE 1 END)
                     * ((2 * abs(d_num) + abs(sum_cents)) // (2 * abs(sum_cents))) END AS d_cents,
           CASE WHEN sum_cents = 0 THEN 0
                ELSE (CASE WHEN (t_num < 0) <> (sum_cents < 0) THEN -1 ELSE 1 END)
                     * ((2 * abs(t_num) + abs(sum_cents)) // (2 * abs(sum_cents))) END AS t_cents
    FROM item_shares
), fact_order_items AS (
    SELECT row_number() OVER (ORDER BY r.order_id, r.line_number) AS order_item_key, f.order_key, r.order_id,
           CAST(r.line_number AS INTEGER) AS line_number, r.item.product_id AS product_id, p.product_key,
           r.item.quantity AS quantity, r.item.price AS unit_price,
           CASE WHEN r.discount_amount IS NULL THEN NULL
                WHEN r.line_number < r.n THEN CAST(r.d_cents AS DECIMAL(38,0)) / 100
                ELSE r.discount_amount - coalesce(sum(CAST(r.d_cents AS DECIMAL(38,0)) / 100) OVER (
                    PARTITION BY r.order_id ORDER BY r.line_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           END AS discount_amount,
           CASE WHEN r.tax_amount IS NULL THEN NULL
                WHEN r.line_number < r.n THEN CAST(r.t_cents AS DECIMAL(38,0)) / 100
                ELSE r.tax_amount - coalesce(sum(CAST(r.t_cents AS DECIMAL(38,0)) / 100) OVER (
                    PARTITION BY r.order_id ORDER BY r.line_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           END AS tax_amount,
           r.item.total AS total_amount, {AS_OF_SQL} AS loaded_at
    FROM item_rounded r
    JOIN fact_orders f ON f.order_id = r.order_id
    LEFT JOIN dim_products p ON p.product_id = r.item.product_id
)
"""
