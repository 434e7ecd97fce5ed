"""Shared pieces of the jobs: the as-of time and lazily derived layers.

A :class:`Layers` object derives bronze and silver DataFrames from one folder
of landed extracts, each built once per job and reused by every report that
needs it. Nothing is computed until a job writes or returns a result.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import bronze, silver
from emporium.sources.files import Warehouse, read_source

# Load time of the landed extracts: every job stamps and measures against it.
DEFAULT_AS_OF = _dt.datetime(2026, 7, 1, 0, 0, 0)


class Layers:
    """Bronze and silver tables derived from one source folder as a first load."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    @cached_property
    def _orders_load(self) -> tuple[DataFrame, DataFrame]:
        return bronze.bronze_orders(self.source("shop_orders"), self.as_of)

    def store_orders(self, warehouse: Warehouse) -> None:
        """Write the bronze orders once, for jobs that read them several times."""
        stored, _ = warehouse.stage(self.bronze_orders)
        self._orders_load = (stored, self.order_dead_letters)

    @property
    def bronze_orders(self) -> DataFrame:
        return self._orders_load[0]

    @property
    def order_dead_letters(self) -> DataFrame:
        return self._orders_load[1]

    @cached_property
    def bronze_customers(self) -> DataFrame:
        return bronze.bronze_customers(self.source("shop_customers"), self.as_of)

    @cached_property
    def bronze_products(self) -> DataFrame:
        return bronze.bronze_products(self.source("shop_products"), self.as_of)

    @cached_property
    def silver_orders(self) -> DataFrame:
        return silver.clean_orders(self.bronze_orders, self.as_of)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.clean_customers(self.bronze_customers, self.as_of)

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.clean_products(self.bronze_products, self.as_of)


# --- reference SQL (DuckDB) -----------------------------------------------------
# The bronze and silver layers of a first load at 2026-07-01, written as DuckDB
# common table expressions over the landed tables. Query SQL constants beside
# each job start with this WITH clause to state what the job returns.

def api_time_sql(col: str) -> str:
    """DuckDB expression parsing API time text like the bronze loads do."""
    return (f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?Z?') "
            f"THEN try_cast(replace(regexp_replace({col}, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END")


def strip_sql(col: str) -> str:
    """DuckDB expression stripping white space at both ends."""
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


AS_OF_SQL = "TIMESTAMP '2026-07-01 00:00:00'"

# Final tiebreak of the first-arrival choice: every column in table order, NULLs last.
_CUSTOMER_COLUMNS = (
    "first_name", "last_name", "email", "mobile", "mobile_code", "country", "city", "gender", "birthday",
    "status", "avatar", "notes", "addresses", "created_at", "updated_at", "fetched_at",
)
_PRODUCT_COLUMNS = (
    "name", "description", "sku", "price", "sale_price", "cost_price", "quantity", "status", "type", "weight",
    "weight_unit", "unlimited_quantity", "with_tax", "is_taxable", "require_shipping", "images", "categories",
    "options", "metadata_title", "metadata_description", "created_at", "updated_at", "fetched_at",
)
_ALL_CUSTOMER_COLUMNS = ", ".join(f"{c} NULLS LAST" for c in _CUSTOMER_COLUMNS)
_ALL_PRODUCT_COLUMNS = ", ".join(f"{c} NULLS LAST" for c in _PRODUCT_COLUMNS)

SILVER_LAYER_SQL = f"""
WITH bronze_orders AS (
    SELECT id, reference_id, status, customer_id, customer_name, customer_email, customer_mobile,
           amount, discount_amount, tax_amount, shipping_cost, total_amount, currency, payment_method,
           shipping_method, shipping_address, items, coupon_code, notes,
           {api_time_sql('created_at')} AS created_at, {api_time_sql('updated_at')} AS updated_at,
           {AS_OF_SQL} AS loaded_at, 'storefront' AS source_system
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, page, pos) AS rn
          FROM shop_orders
          WHERE id IS NOT NULL AND customer_id IS NOT NULL AND total_amount IS NOT NULL)
    WHERE rn = 1
), silver_orders AS (
    SELECT id AS order_id, reference_id, upper({strip_sql('status')}) AS order_status, created_at AS order_date,
           customer_id, customer_name, customer_email, customer_mobile, payment_method, shipping_method,
           shipping_address.country AS shipping_country, shipping_address.city AS shipping_city,
           shipping_address.address AS shipping_address_line, shipping_address.postal_code AS shipping_postal_code,
           amount AS subtotal_amount, discount_amount, tax_amount, total_amount, shipping_cost, currency,
           coupon_code, notes, CAST(coalesce(len(items), 0) AS INTEGER) AS items_count, created_at, updated_at,
           {AS_OF_SQL} AS processed_at
    FROM bronze_orders
), bronze_customers AS (
    SELECT id, first_name, last_name, email, mobile, mobile_code, country, city, gender,
           CASE WHEN regexp_full_match(birthday, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast(birthday AS DATE) END AS birthday,
           status, avatar, notes, addresses,
           {api_time_sql('created_at')} AS created_at, {api_time_sql('updated_at')} AS updated_at,
           {AS_OF_SQL} AS loaded_at, 'storefront' AS source_system
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, updated_at NULLS LAST,
                                       email NULLS LAST, {_ALL_CUSTOMER_COLUMNS}) AS rn
          FROM shop_customers WHERE id IS NOT NULL)
    WHERE rn = 1
), silver_customers AS (
    SELECT id AS customer_id,
           CASE WHEN first_name IS NULL AND last_name IS NULL THEN NULL
                ELSE {strip_sql("concat_ws(' ', first_name, last_name)")} END AS full_name,
           first_name, last_name, lower({strip_sql('email')}) AS email, mobile, mobile_code, country, city,
           upper({strip_sql('gender')}) AS gender, birthday,
           CASE WHEN birthday IS NULL THEN 'Unknown'
                WHEN floor(datediff('day', birthday, DATE '2026-07-01') / 365.0) >= 65 THEN '65+'
                WHEN floor(datediff('day', birthday, DATE '2026-07-01') / 365.0) >= 55 THEN '55-64'
                WHEN floor(datediff('day', birthday, DATE '2026-07-01') / 365.0) >= 45 THEN '45-54'
                WHEN floor(datediff('day', birthday, DATE '2026-07-01') / 365.0) >= 35 THEN '35-44'
                WHEN floor(datediff('day', birthday, DATE '2026-07-01') / 365.0) >= 25 THEN '25-34'
                WHEN floor(datediff('day', birthday, DATE '2026-07-01') / 365.0) >= 18 THEN '18-24'
                ELSE 'Under 18' END AS age_group,
           status AS customer_status, avatar AS avatar_url, created_at AS registration_date,
           updated_at AS last_updated, {AS_OF_SQL} AS processed_at
    FROM bronze_customers
), bronze_products AS (
    SELECT * EXCLUDE (rn, created_at, updated_at),
           {api_time_sql('created_at')} AS created_at, {api_time_sql('updated_at')} AS updated_at
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, {_ALL_PRODUCT_COLUMNS}) AS rn
          FROM shop_products WHERE id IS NOT NULL)
    WHERE rn = 1
), silver_products AS (
    SELECT id AS product_id, name AS product_name, description AS product_description, type AS product_type,
           upper({strip_sql('status')}) AS product_status, price AS regular_price, sale_price, cost_price,
           CASE WHEN price IS NULL OR price <= 0 THEN 0.0
                ELSE (CAST(price AS DOUBLE) - CAST(cost_price AS DOUBLE)) / CAST(price AS DOUBLE) * 100 END AS profit_margin,
           CASE WHEN price IS NULL OR price <= 0 THEN 0.0
                ELSE (CAST(price AS DOUBLE) - CAST(sale_price AS DOUBLE)) / CAST(price AS DOUBLE) * 100 END AS discount_percentage,
           sku, quantity AS quantity_available, unlimited_quantity AS is_unlimited,
           coalesce(upper({strip_sql('status')}) IN ('ACTIVE', 'AVAILABLE', 'IN_STOCK'), false) AS is_active,
           weight, weight_unit, with_tax, is_taxable, require_shipping AS requires_shipping,
           metadata_title AS meta_title, metadata_description AS meta_description, created_at, updated_at,
           {AS_OF_SQL} AS processed_at
    FROM bronze_products
)
"""
