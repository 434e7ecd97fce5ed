"""Intake jobs: landed API pages, the raw-JSON order path and ERP sale orders."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import json as J
from emporium.functions.times import parse_date_prefix
from emporium.operators.dedupe import keep_first, new_rows
from emporium.plans.common import DEFAULT_AS_OF, SILVER_LAYER_SQL, Layers
from emporium.sources import erp, pages
from emporium.sources.files import Warehouse, new_warehouse, read_source

# Field-mapping rules for ERP headers: (target column, SQL expression, active).
ERP_MAPPING_RULES = (
    ("order_id", "order_id", True),
    ("order_number", r"upper(regexp_replace(order_name, '^\\s+|\\s+$', ''))", True),
    ("order_total", "order_amount_total", True),
    ("order_status", "lower(order_state)", True),
    ("customer_ref", "cast(customer_id as string)", True),
    ("company_name", "company", False),
)


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return pages.ingest_pages(read_source(spark, source_dir, "landed_pages"))


def ingest_pages(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return _records(spark, source_dir).select("source", "entity", "run_id", "page", "pos", "fetched_at", "record")


def bronze_raw(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Order records of the landed pages appended to the raw bronze table, read back."""
    wh = new_warehouse(spark, "raw")
    land_raw_orders(wh, spark, source_dir)
    return wh.read("bronze_raw_orders")


def land_raw_orders(warehouse: Warehouse, spark: SparkSession, source_dir: str) -> int:
    """Append landed order records not yet in the raw bronze table (keyed by run, page, pos)."""
    rows = pages.bronze_raw_orders(_records(spark, source_dir))
    fresh = new_rows(rows, warehouse.read("bronze_raw_orders"), ["run_id", "page", "pos"])
    return warehouse.append("bronze_raw_orders", fresh)


def typed_page_orders(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return pages.typed_orders(_records(spark, source_dir))


def typed_page_customers(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return pages.typed_customers(_records(spark, source_dir))


def typed_page_products(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Landed product records with typed values, and the storefront's defaults for absent keys."""
    return pages.typed_products(_records(spark, source_dir))


def shred_raw_orders(raw: DataFrame) -> DataFrame:
    """Raw order JSON -> silver columns, one row per order id from its earliest record."""
    first = keep_first(raw.filter(F.col("order_id").isNotNull()), ["order_id"],
                       ["extracted_at", "run_id", "page", "pos"], order_is_unique=True)
    v = J.parse(F.col("raw_data"))
    return first.select(
        "order_id",
        J.integer_at(v, "$.customer.id", "raw_data").alias("customer_id"),
        parse_date_prefix(J.string_at(v, "$.created_at")).alias("order_date"),
        J.money_at(v, "$.total.amount").alias("total_amount"),
        J.string_at(v, "$.status").alias("status"),
    )


def silver_orders_from_raw(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """New ids of the raw order records shredded into the raw-path silver table."""
    wh = new_warehouse(spark, "raw")
    land_raw_orders(wh, spark, source_dir)
    rows = shred_raw_orders(wh.read("bronze_raw_orders"))
    wh.append("silver_orders_raw", new_rows(rows, wh.read("silver_orders_raw"), "order_id"))
    return wh.read("silver_orders_raw")


def erp_bronze_load(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Land ERP header and line reads in bronze; returns the header table."""
    wh = new_warehouse(spark, "erp")
    load_erp_bronze(wh, spark, source_dir)
    return wh.read("bronze_erp_orders")


def load_erp_bronze(warehouse: Warehouse, spark: SparkSession, source_dir: str) -> tuple[int, int]:
    headers = erp.bronze_headers(read_source(spark, source_dir, "erp_orders"))
    lines = erp.bronze_lines(read_source(spark, source_dir, "erp_order_lines"))
    stored_h, stored_l = warehouse.read("bronze_erp_orders"), warehouse.read("bronze_erp_order_lines")
    h = warehouse.append("bronze_erp_orders", headers if stored_h is None else headers.exceptAll(stored_h))
    n = warehouse.append("bronze_erp_order_lines", lines if stored_l is None else lines.exceptAll(stored_l))
    return h, n


def _erp_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return erp.bronze_headers(read_source(spark, source_dir, "erp_orders"))


def silver_erp_orders(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return erp.silver_orders(_erp_headers(spark, source_dir))


def silver_erp_order_lines(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    headers = erp.silver_orders(_erp_headers(spark, source_dir))
    lines = erp.bronze_lines(read_source(spark, source_dir, "erp_order_lines")).drop(
        "raw_data", "source_system", "extracted_at")
    return erp.silver_order_lines(lines, headers)


def nest_order_lines(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    headers = erp.silver_orders(_erp_headers(spark, source_dir))
    return erp.nest_lines(headers, read_source(spark, source_dir, "erp_order_lines"))


def split_order_documents(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                          order_names: DataFrame | None = None) -> DataFrame:
    """Split the selected ERP documents into header and line tables; returns headers with line counts.

    With no selection every document is taken. Both tables are written to a
    new warehouse; lines are kept even when their header is missing.
    """
    wh = new_warehouse(spark, "erp-documents")
    headers, lines = erp.split_documents(read_source(spark, source_dir, "erp_orders"),
                                         read_source(spark, source_dir, "erp_order_lines"), order_names)
    wh.append("erp_document_headers", headers)
    wh.append("erp_document_lines", lines)
    counts = wh.read("erp_document_lines").groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    stored = wh.read("erp_document_headers")
    return stored.join(counts, "order_id", "left").withColumn(
        "line_count", F.coalesce("line_count", F.lit(0)).cast("long"))


def apply_schema_mappings(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """ERP headers projected through the active field-mapping rules."""
    return erp.apply_mappings(read_source(spark, source_dir, "erp_orders"), ERP_MAPPING_RULES)


def unify_sources(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Storefront and ERP silver orders in one table keyed by (source_system, order_id)."""
    store = Layers(spark, source_dir, as_of).silver_orders.select(
        F.lit("storefront").alias("source_system"), "order_id", "customer_id",
        F.to_date("order_date").alias("order_date"), "total_amount",
        F.col("order_status").alias("status"), "currency",
    )
    erp_rows = erp.silver_orders(_erp_headers(spark, source_dir)).select(
        F.lit("erp").alias("source_system"), "order_id", "customer_id", "order_date",
        F.col("amount_total").alias("total_amount"), F.col("order_state").alias("status"),
        F.lit(None).cast("string").alias("currency"),
    )
    return store.unionByName(erp_rows)


# --- reference SQL (DuckDB) -----------------------------------------------------

APPLY_SCHEMA_MAPPINGS_SQL = """
SELECT order_id, upper(regexp_replace(order_name, '^\\s+|\\s+$', '', 'g')) AS order_number,
       order_amount_total AS order_total, lower(order_state) AS order_status,
       CAST(customer_id AS VARCHAR) AS customer_ref
FROM erp_orders
"""

_ERP_PLAIN_TIME = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}') "
                   "THEN try_cast(replace({c}, 'T', ' ') AS TIMESTAMP) END")

def _latest_tiebreak(columns) -> str:
    return ", ".join(f"({c}) IS NULL DESC, {c} DESC" for c in columns)


_HEADER_TIEBREAK = _latest_tiebreak(
    [_ERP_PLAIN_TIME.format(c="date_order") if c == "date_order" else c
     for c in erp.HEADER_COLUMNS if c != "order_id"])
_LINE_TIEBREAK = _latest_tiebreak((
    "order_id", "name", "product_name", "product_barcode", "price_without_tax", "price_with_tax", "price_unit",
    "qty", "store_line", "store_line_id"))

SILVER_ERP_ORDERS_SQL = f"""
WITH reads AS (SELECT DISTINCT * FROM erp_orders WHERE fetch_error IS NULL),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, {_HEADER_TIEBREAK}) AS rn
                          FROM reads)
           WHERE rn = 1)
SELECT order_id, order_name, CAST({_ERP_PLAIN_TIME.format(c='date_order')} AS DATE) AS order_date, company,
       order_state, customer_id, customer_name, order_amount_untaxed AS amount_untaxed,
       order_amount_tax AS amount_tax, order_amount_total AS amount_total, store_order AS is_store_order,
       CASE WHEN regexp_full_match(store_order_id, '[+-]?\\d+') THEN try_cast(store_order_id AS BIGINT) END AS store_order_id,
       store_ref_id, is_cod, payment_name, store_status_name AS store_status, ship_to, ship_to_city, shipment_id,
       tracking_number, {_ERP_PLAIN_TIME.format(c='store_update_date')} AS store_updated_at
FROM latest
"""

SILVER_ERP_ORDER_LINES_SQL = f"""
WITH headers AS (SELECT DISTINCT order_id FROM erp_orders WHERE fetch_error IS NULL),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_line_id ORDER BY fetched_at DESC, {_LINE_TIEBREAK}) AS rn
                          FROM (SELECT DISTINCT * FROM erp_order_lines)) WHERE rn = 1)
SELECT order_line_id, order_id, name AS product_description, product_name, product_barcode, price_without_tax,
       price_with_tax, price_unit, qty AS quantity, store_line AS is_store_line, store_line_id
FROM latest WHERE order_id IN (SELECT order_id FROM headers)
"""

UNIFY_SOURCES_SQL = SILVER_LAYER_SQL + f"""
, erp AS ({SILVER_ERP_ORDERS_SQL.replace('WITH reads AS', 'WITH erp_reads AS').replace('FROM reads', 'FROM erp_reads')})
SELECT 'storefront' AS source_system, order_id, customer_id, CAST(order_date AS DATE) AS order_date, total_amount,
       order_status AS status, currency
FROM silver_orders
UNION ALL
SELECT 'erp', order_id, customer_id, order_date, amount_total, order_state, CAST(NULL AS VARCHAR) FROM erp
"""

NEST_ORDER_LINES_SQL = SILVER_ERP_ORDERS_SQL.rstrip().replace(
    "\nSELECT order_id, order_name,", "\n, headers_latest AS (SELECT order_id, order_name,", 1
) + f""")
, line_reads AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_line_id ORDER BY fetched_at DESC, {_LINE_TIEBREAK}) AS rn
                   FROM (SELECT DISTINCT * FROM erp_order_lines)) WHERE rn = 1
), nested AS (
    SELECT order_id, list({{'order_line_id': order_line_id, 'product_name': product_name, 'price_unit': price_unit,
                            'qty': qty}} ORDER BY order_line_id) AS order_lines
    FROM line_reads GROUP BY order_id
)
SELECT h.order_id, h.order_name, h.order_state, h.amount_total, coalesce(n.order_lines, []) AS order_lines
FROM headers_latest h LEFT JOIN nested n ON n.order_id = h.order_id
"""

# Landed pages flattened to records: repeated pages once, usable pages (HTTP 200,
# valid JSON) up to each run's first terminal page (empty or absent data, or
# hasMorePages false or absent), one row per data element.
LANDED_RECORDS_SQL = """
WITH pages AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, entity, run_id, page ORDER BY fetched_at) AS rn
                   FROM landed_pages) WHERE rn = 1
), usable AS (
    SELECT source, entity, run_id, page, fetched_at,
           CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data') END AS data,
           coalesce(TRY_CAST(json_extract_string(body, '$.pagination.hasMorePages') AS BOOLEAN), false) AS more
    FROM pages WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), ends AS (
    SELECT source, entity, run_id, min(page) AS last_page FROM usable
    WHERE coalesce(json_array_length(data), 0) = 0 OR NOT more GROUP BY ALL
), kept AS (
    SELECT u.* FROM usable u LEFT JOIN ends e USING (source, entity, run_id)
    WHERE e.last_page IS NULL OR u.page <= e.last_page
), records AS (
    SELECT source, entity, run_id, page, fetched_at, pos, json_extract(data, '$[' || pos || ']') AS record
    FROM (SELECT *, unnest(range(0, CAST(coalesce(json_array_length(data), 0) AS BIGINT))) AS pos FROM kept)
)
"""


def _json_int(path: str) -> str:
    return f"CASE WHEN json_type(record, '{path}') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(record, '{path}') AS BIGINT) END"


def _json_str(path: str) -> str:
    return f"CASE WHEN json_type(record, '{path}') = 'VARCHAR' THEN json_extract_string(record, '{path}') END"


_JSON_TIME = ("CASE WHEN regexp_full_match({v}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?Z?') "
              "THEN try_cast(replace(regexp_replace({v}, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END")

TYPED_PAGE_ORDERS_SQL = LANDED_RECORDS_SQL + f"""
SELECT run_id, page, CAST(pos AS INTEGER) AS pos, {_json_int('$.id')} AS id, {_json_str('$.status')} AS status,
       {_json_int('$.customer.id')} AS customer_id, {_json_str('$.customer.email')} AS customer_email,
       CASE WHEN json_type(record, '$.total.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
            THEN CAST(round(TRY_CAST(trim(json_extract_string(record, '$.total.amount')) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))
       END AS total_amount,
       CASE WHEN json_type(record, '$.total.currency') IS NULL THEN 'SAR' ELSE {_json_str('$.total.currency')} END AS currency,
       {_json_str('$.payment_method')} AS payment_method, {_json_str('$.channel')} AS channel,
       CAST(CASE WHEN json_type(record, '$.items') = 'ARRAY' THEN json_array_length(record, '$.items') ELSE 0 END AS INTEGER)
         AS items_count,
       {_JSON_TIME.format(v=_json_str('$.created_at'))} AS created_at
FROM records WHERE entity = 'orders'
"""

TYPED_PAGE_CUSTOMERS_SQL = LANDED_RECORDS_SQL + f"""
SELECT run_id, page, CAST(pos AS INTEGER) AS pos, {_json_int('$.id')} AS id, {_json_str('$.first_name')} AS first_name,
       {_json_str('$.last_name')} AS last_name, {_json_str('$.email')} AS email,
       CASE WHEN json_type(record, '$.mobile_code') IS NULL THEN '+966'
            WHEN json_type(record, '$.mobile_code') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
            THEN json_extract_string(record, '$.mobile_code') END AS mobile_code,
       CASE WHEN json_type(record, '$.status') IS NULL THEN 'active' ELSE {_json_str('$.status')} END AS status,
       {_json_str('$.loyalty_tier')} AS loyalty_tier,
       {_JSON_TIME.format(v=_json_str('$.created_at'))} AS created_at
FROM records WHERE entity = 'customers'
"""

def _json_bool(key: str, default: str) -> str:
    return (f"CASE json_type(record, '$.{key}') WHEN 'BOOLEAN' THEN CAST(json_extract_string(record, '$.{key}') AS BOOLEAN) "
            f"ELSE CASE WHEN json_type(record, '$.{key}') IS NULL THEN {default} END END AS {key}")


def _json_money(path: str) -> str:
    return (f"CASE WHEN json_type(record, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') THEN "
            f"CAST(round(TRY_CAST(trim(json_extract_string(record, '{path}')) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END")


TYPED_PAGE_PRODUCTS_SQL = LANDED_RECORDS_SQL + f"""
SELECT run_id, page, CAST(pos AS INTEGER) AS pos, {_json_int('$.id')} AS id, {_json_str('$.name')} AS name,
       {_json_str('$.sku')} AS sku,
       CASE WHEN json_type(record, '$.price') = 'OBJECT' THEN {_json_money('$.price.amount')}
            ELSE {_json_money('$.price')} END AS price,
       {_json_int('$.quantity')} AS quantity, {_json_str('$.status')} AS status,
       CASE WHEN json_type(record, '$.weight_unit') IS NULL THEN 'kg' ELSE {_json_str('$.weight_unit')} END AS weight_unit,
       {_json_bool('unlimited_quantity', 'false')}, {_json_bool('with_tax', 'true')}, {_json_bool('is_taxable', 'true')},
       {_json_bool('require_shipping', 'true')},
       {_JSON_TIME.format(v=_json_str('$.created_at'))} AS created_at
FROM records WHERE entity = 'products'
"""

SILVER_ORDERS_FROM_RAW_SQL = LANDED_RECORDS_SQL + f"""
, raw AS (SELECT run_id, page, pos, fetched_at, record, {_json_int('$.id')} AS order_id FROM records WHERE entity = 'orders')
, firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at, run_id, page, pos) AS rn
                            FROM raw WHERE order_id IS NOT NULL) WHERE rn = 1)
SELECT order_id, {_json_int('$.customer.id')} AS customer_id,
       CASE WHEN regexp_full_match({_json_str('$.created_at')}, '(\\d{{4}}-\\d{{2}}-\\d{{2}})([T ].*)?')
            THEN try_cast(left({_json_str('$.created_at')}, 10) AS DATE) END AS order_date,
       CASE WHEN json_type(record, '$.total.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
            THEN CAST(round(TRY_CAST(trim(json_extract_string(record, '$.total.amount')) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))
       END AS total_amount,
       {_json_str('$.status')} AS status
FROM firsts
"""

ERP_BRONZE_LOAD_SQL = f"""
WITH reads AS (SELECT DISTINCT * FROM erp_orders WHERE fetch_error IS NULL)
SELECT r.order_id, r.order_name, {_ERP_PLAIN_TIME.format(c='r.date_order')} AS date_order, r.company, r.order_state,
       r.customer_id, r.customer_name, r.order_amount_untaxed, r.order_amount_tax, r.order_amount_total,
       r.store_order, r.store_order_id, r.store_ref_id, r.is_cod, r.payment_name, r.store_status_name, r.ship_to,
       r.ship_to_city, r.shipment_id, r.tracking_number, r.store_update_date, to_json(r) AS raw_data,
       'erp' AS source_system, r.fetched_at AS extracted_at
FROM reads r
"""

INGEST_PAGES_SQL = LANDED_RECORDS_SQL + """
SELECT source, entity, run_id, page, CAST(pos AS INTEGER) AS pos, fetched_at, record FROM records
"""

BRONZE_RAW_SQL = LANDED_RECORDS_SQL + f"""
SELECT run_id, page, CAST(pos AS INTEGER) AS pos, {_json_int('$.id')} AS order_id, record AS raw_data,
       'storefront' AS source_system, fetched_at AS extracted_at
FROM records WHERE entity = 'orders'
"""
