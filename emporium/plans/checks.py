"""Data-quality jobs over the landed extracts and the loaded layers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import quality
from emporium.operators.marts import one_row
from emporium.plans.common import AS_OF_SQL, DEFAULT_AS_OF, SILVER_LAYER_SQL, Layers, api_time_sql
from emporium.plans.intake import LANDED_RECORDS_SQL
from emporium.plans.runs import layer_retention, load_stages
from emporium.plans.star import STAR_LAYER_SQL
from emporium.sources import pages
from emporium.sources.files import new_warehouse, read_source

# Landed source tables every table-level check covers.
SOURCE_TABLES = (
    "shop_orders", "shop_customers", "shop_products", "erp_orders", "erp_order_lines",
    "landed_pages", "request_log", "run_log", "dead_letters",
)

# The order data contract: required columns, non-nullable columns, type families.
ORDER_CONTRACT = {
    "required": ("id", "customer_id", "status", "total_amount", "created_at"),
    "non_nullable": ("id", "customer_id", "total_amount"),
    "types": {"id": "int", "customer_id": "int", "status": "string", "total_amount": "float",
              "created_at": "datetime"},
}


def _sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, source_dir, name) for name in SOURCE_TABLES}


def validate_contract(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Findings of the fetched orders against the order data contract."""
    return quality.validate_contract(spark, read_source(spark, source_dir, "shop_orders"),
                                     ORDER_CONTRACT["required"], ORDER_CONTRACT["non_nullable"],
                                     ORDER_CONTRACT["types"])


def duplicate_rows(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return quality.per_table(spark, _sources(spark, source_dir), quality.duplicate_row_count)


def null_cells(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return quality.per_table(spark, _sources(spark, source_dir), quality.null_cell_count)


def quality_suite(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return quality.quality_suite(read_source(spark, source_dir, "shop_orders"))


def configured_rules(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return quality.configured_rules(read_source(spark, source_dir, "shop_orders"), as_of)


def profile(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return quality.profile(read_source(spark, source_dir, "shop_products"))


def approx_profile(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return quality.approx_profile(read_source(spark, source_dir, "shop_orders"))


def null_rate_metric(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The day's null-customer share as a quality metric, appended to data_quality_metrics."""
    wh = new_warehouse(spark, "quality")
    wh.append("data_quality_metrics", quality.null_rate_metric(read_source(spark, source_dir, "shop_orders"), as_of))
    return wh.read("data_quality_metrics")


def duplicate_keys(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return quality.duplicate_keys(read_source(spark, source_dir, "shop_orders"), "id")


def check_constraints(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Primary and foreign key violations across the storefront and ERP extracts."""
    orders = read_source(spark, source_dir, "shop_orders")
    customers = read_source(spark, source_dir, "shop_customers")
    products = read_source(spark, source_dir, "shop_products")
    erp_orders = read_source(spark, source_dir, "erp_orders")
    erp_lines = read_source(spark, source_dir, "erp_order_lines")
    items = orders.select(F.explode("items").alias("item"))
    return (
        quality.foreign_key_violations(orders, F.col("customer_id"), customers, "id", "orders_customer_fk")
        .unionByName(quality.foreign_key_violations(items, F.col("item.product_id"), products, "id",
                                                    "items_product_fk"))
        .unionByName(quality.foreign_key_violations(erp_lines, F.col("order_id"), erp_orders, "order_id",
                                                    "lines_order_fk"))
        .unionByName(quality.primary_key_violations(products, "id", "products_pk"))
    )


def reconcile_layers(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Order retention from bronze to silver to the gold fact, counted in the tables that a load stored."""
    return layer_retention(load_stages(spark, source_dir, as_of, ["fact_orders"]))


def validate_payloads(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return pages.validate_payloads(pages.ingest_pages(read_source(spark, source_dir, "landed_pages")))


def batch_validation_report(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return pages.batch_validation(pages.ingest_pages(read_source(spark, source_dir, "landed_pages")))


def schema_drift(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Field drift between the first and the last order fetch run."""
    records = pages.ingest_pages(read_source(spark, source_dir, "landed_pages"))
    orders = records.filter(F.col("entity") == "orders")
    runs = pages.first_and_last_run(orders, "orders")
    if runs is None:
        return spark.createDataFrame([], "field string, status string, type_a string, type_b string")
    return pages.schema_drift(orders, *runs)


def warehouse_stats(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row of stored row counts per layer, and the silver order amount total and mean."""
    warehouse = load_stages(spark, source_dir, as_of, ["fact_orders", "dim_products"])

    def rows(table: str, name: str) -> DataFrame:
        return warehouse.read(table).agg(F.count(F.lit(1)).alias(name))

    amounts = warehouse.read("silver_orders").agg(
        F.coalesce(F.sum("subtotal_amount"), F.lit(0)).cast("decimal(28,2)").alias("total_sales"),
        F.coalesce(F.try_divide(F.sum("subtotal_amount").cast("double"), F.count("subtotal_amount")), F.lit(0.0)).alias("avg_order_value"),
    )
    return one_row(
        rows("bronze_orders", "bronze_orders"), rows("bronze_customers", "bronze_customers"),
        rows("bronze_products", "bronze_products"), rows("silver_orders", "silver_orders"),
        rows("silver_customers", "silver_customers"), rows("silver_products", "silver_products"),
        rows("dim_customers", "gold_dim_customers"), rows("dim_products", "gold_dim_products"),
        rows("fact_orders", "gold_fact_orders"), amounts,
    )


def layer_freshness(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Row count and latest load time of the stored order table of each layer."""
    warehouse = load_stages(spark, source_dir, as_of, ["fact_orders"])

    def layer(table: str, label: str, ts: str) -> DataFrame:
        return warehouse.read(table).agg(F.max(ts).alias("last_load"), F.count(F.lit(1)).alias("record_count")).select(
            F.lit(label).alias("layer"), "last_load", "record_count")

    return (
        layer("bronze_orders", "Bronze Orders", "loaded_at")
        .unionByName(layer("silver_orders", "Silver Orders", "processed_at"))
        .unionByName(layer("fact_orders", "Gold Fact Orders", "loaded_at"))
    )


def latest_load_times(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row with the latest bronze load and silver processing times (aggregated first, never paired)."""
    layers = Layers(spark, source_dir, as_of)
    return one_row(
        layers.bronze_orders.agg(F.max("loaded_at").alias("latest_bronze_load")),
        layers.silver_orders.agg(F.max("processed_at").alias("latest_silver_load")),
    )


# --- reference SQL (DuckDB) -----------------------------------------------------

DUPLICATE_KEYS_SQL = """
SELECT id, count(*) AS row_count FROM shop_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

NULL_RATE_METRIC_SQL = """
WITH recent AS (SELECT * FROM shop_orders WHERE fetched_at >= TIMESTAMP '2026-07-01' - INTERVAL 1 DAY),
v AS (SELECT CASE WHEN count(*) > 0
                  THEN CAST(round(CAST(count_if(customer_id IS NULL) AS DECIMAL(38,6)) * 100 / count(*), 2) AS DECIMAL(18,2))
             END AS metric_value FROM recent)
SELECT DATE '2026-07-01' AS metric_date, 'shop_orders' AS table_name, 'null_customer_pct' AS metric_name,
       metric_value, CAST(5.00 AS DECIMAL(18,2)) AS threshold_value,
       CASE WHEN metric_value IS NULL THEN 'WARN' WHEN metric_value > 5.00 THEN 'FAIL' ELSE 'PASS' END AS status
FROM v
"""

CONFIGURED_RULES_SQL = f"""
WITH t AS (
    SELECT *, {api_time_sql('created_at')} AS c_ts, {api_time_sql('updated_at')} AS u_ts FROM shop_orders
), counts AS (
    SELECT count(*) - count(DISTINCT id) - count_if(id IS NULL) AS duplicates,
           count_if(id IS NULL OR customer_id IS NULL OR total_amount IS NULL) AS critical_nulls,
           count_if((created_at IS NOT NULL AND c_ts IS NULL) OR (updated_at IS NOT NULL AND u_ts IS NULL)) AS valid_types,
           count_if(coalesce(c_ts < TIMESTAMP '2020-01-01' OR c_ts > TIMESTAMP '2026-07-01', false)) AS date_range
    FROM t
)
SELECT 'duplicates' AS rule_name, 'error' AS severity, duplicates AS failing_rows, duplicates = 0 AS passed FROM counts
UNION ALL SELECT 'critical_nulls', 'error', critical_nulls, critical_nulls = 0 FROM counts
UNION ALL SELECT 'valid_types', 'warning', valid_types, valid_types = 0 FROM counts
UNION ALL SELECT 'date_range', 'warning', date_range, date_range = 0 FROM counts
"""

CHECK_CONSTRAINTS_SQL = """
SELECT 'orders_customer_fk' AS constraint_name, customer_id AS key_value, count(*) AS rows
FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM shop_customers WHERE id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'items_product_fk', item.product_id, count(*)
FROM (SELECT unnest(items) AS item FROM shop_orders)
WHERE item.product_id IS NOT NULL AND item.product_id NOT IN (SELECT id FROM shop_products WHERE id IS NOT NULL)
GROUP BY item.product_id
UNION ALL
SELECT 'lines_order_fk', order_id, count(*)
FROM erp_order_lines WHERE order_id NOT IN (SELECT order_id FROM erp_orders WHERE order_id IS NOT NULL)
GROUP BY order_id
UNION ALL
SELECT 'products_pk', id, count(*) FROM shop_products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in SOURCE_TABLES
)

LATEST_LOAD_TIMES_SQL = SILVER_LAYER_SQL + """
SELECT (SELECT max(loaded_at) FROM bronze_orders) AS latest_bronze_load,
       (SELECT max(processed_at) FROM silver_orders) AS latest_silver_load
"""

LAYER_FRESHNESS_SQL = STAR_LAYER_SQL + """
SELECT 'Bronze Orders' AS layer, max(loaded_at) AS last_load, count(*) AS record_count FROM bronze_orders
UNION ALL SELECT 'Silver Orders', max(processed_at), count(*) FROM silver_orders
UNION ALL SELECT 'Gold Fact Orders', max(loaded_at), count(*) FROM fact_orders
"""

WAREHOUSE_STATS_SQL = STAR_LAYER_SQL + """
SELECT (SELECT count(*) FROM bronze_orders) AS bronze_orders, (SELECT count(*) FROM bronze_customers) AS bronze_customers,
       (SELECT count(*) FROM bronze_products) AS bronze_products, (SELECT count(*) FROM silver_orders) AS silver_orders,
       (SELECT count(*) FROM silver_customers) AS silver_customers, (SELECT count(*) FROM silver_products) AS silver_products,
       (SELECT count(*) FROM dim_customers) AS gold_dim_customers, (SELECT count(*) FROM dim_products) AS gold_dim_products,
       (SELECT count(*) FROM fact_orders) AS gold_fact_orders,
       (SELECT coalesce(sum(subtotal_amount), 0) FROM silver_orders) AS total_sales,
       (SELECT coalesce(avg(subtotal_amount), 0) FROM silver_orders) AS avg_order_value
"""

RECONCILE_LAYERS_SQL = STAR_LAYER_SQL + """
, c AS (SELECT (SELECT count(*) FROM bronze_orders) AS b, (SELECT count(*) FROM silver_orders) AS s,
               (SELECT count(*) FROM fact_orders) AS g)
SELECT 'bronze_not_empty' AS check_name, b AS left_count, b AS right_count,
       CASE WHEN b > 0 THEN 1.0 END AS ratio, b > 0 AS passed FROM c
UNION ALL SELECT 'silver_retention', b, s, CASE WHEN b > 0 THEN s / b END, b > 0 AND s >= 0.9 * b FROM c
UNION ALL SELECT 'gold_retention', s, g, CASE WHEN s > 0 THEN g / s END, s > 0 AND g >= 0.9 * s FROM c
"""

VALIDATE_PAYLOADS_SQL = LANDED_RECORDS_SQL + """
, required AS (
    SELECT * FROM (VALUES ('orders', ['id', 'customer', 'status', 'total', 'created_at']),
                          ('customers', ['id', 'email', 'first_name', 'last_name', 'created_at']),
                          ('products', ['id', 'name', 'sku', 'price', 'created_at'])) v(entity, keys)
), checked AS (
    SELECT r.run_id, r.page, CAST(r.pos AS INTEGER) AS pos, r.entity,
           list_filter(q.keys, lambda k: NOT list_contains(
               CASE WHEN json_type(r.record) = 'OBJECT' THEN json_keys(r.record) ELSE [] END, k)) AS missing_keys
    FROM records r JOIN required q ON q.entity = r.entity
)
SELECT * FROM checked WHERE len(missing_keys) > 0
"""


BATCH_VALIDATION_REPORT_SQL = VALIDATE_PAYLOADS_SQL.rstrip().replace(
    "\nSELECT * FROM checked WHERE len(missing_keys) > 0", "") + """
, batch AS (
    SELECT r.run_id, r.page, CAST(json(r.record) AS VARCHAR) AS canonical, c.missing_keys
    FROM records r JOIN checked c ON c.run_id = r.run_id AND c.page = r.page AND c.pos = r.pos
    WHERE r.entity = 'products'
)
SELECT run_id, page, count(*) AS records, count_if(len(missing_keys) > 0) AS missing_required,
       count(*) - count(DISTINCT canonical) AS duplicate_records, count_if(len(missing_keys) > 0) = 0 AS passed
FROM batch GROUP BY run_id, page
"""

VALIDATE_CONTRACT_SQL = """
WITH nulls AS (
    SELECT 'id' AS column_name, count_if(id IS NULL) AS bad_rows FROM shop_orders
    UNION ALL SELECT 'customer_id', count_if(customer_id IS NULL) FROM shop_orders
    UNION ALL SELECT 'total_amount', count_if(total_amount IS NULL) FROM shop_orders
)
SELECT 'error' AS level, 'null_values' AS check_name, column_name, bad_rows FROM nulls WHERE bad_rows > 0
UNION ALL SELECT 'warning', 'type_mismatch', 'created_at', CAST(NULL AS BIGINT)
"""

# Floating columns of the landed tables, whose NaN values count as null cells.
_FLOAT_COLUMNS = {"request_log": ("duration_seconds", "memory_mb"), "run_log": ("memory_mb",),
                  "shop_products": ("weight",)}


def _null_cells_sql(table: str) -> str:
    nans = " + ".join(f"(SELECT count_if(isnan({c})) FROM {table})" for c in _FLOAT_COLUMNS.get(table, ()))
    base = (f"(SELECT sum(n) FROM (UNPIVOT (SELECT count_if(COLUMNS(*) IS NULL) FROM {table}) "
            f"ON COLUMNS(*) INTO NAME k VALUE n))")
    return f"SELECT '{table}' AS table_name, CAST({base}{' + ' + nans if nans else ''} AS BIGINT) AS null_cells"


NULL_CELLS_SQL = "\nUNION ALL\n".join(_null_cells_sql(t) for t in SOURCE_TABLES)

QUALITY_SUITE_SQL = f"""
WITH checks AS (
    SELECT 'no_duplicate_rows' AS check_name,
           (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS value
    UNION ALL SELECT 'no_null_values', null_cells FROM ({_null_cells_sql('shop_orders')})
)
SELECT check_name, CAST(value AS BIGINT) AS value, value = 0 AS passed FROM checks
UNION ALL SELECT 'overall', count_if(value <> 0), count_if(value <> 0) = 0 FROM checks
"""

SCHEMA_DRIFT_SQL = LANDED_RECORDS_SQL + """
, orders AS (SELECT run_id, record FROM records WHERE entity = 'orders' AND json_type(record) = 'OBJECT')
, bounds AS (SELECT min(run_id) AS run_a, max(run_id) AS run_b FROM orders)
, fields AS (
    SELECT run_id, k AS field,
           CASE json_type(record, '$."' || k || '"')
                WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
    FROM (SELECT run_id, record, unnest(json_keys(record)) AS k FROM orders)
), typed AS (
    SELECT run_id, field,
           coalesce(nullif(array_to_string(list_filter(['string', 'number', 'boolean', 'object', 'array'],
                    lambda x: list_contains(list(kind), x)), '|'), ''), 'null') AS type
    FROM fields GROUP BY run_id, field
), a AS (SELECT field, type AS type_a FROM typed WHERE run_id = (SELECT run_a FROM bounds)),
   b AS (SELECT field, type AS type_b FROM typed WHERE run_id = (SELECT run_b FROM bounds))
SELECT coalesce(a.field, b.field) AS field,
       CASE WHEN a.field IS NULL THEN 'added' WHEN b.field IS NULL THEN 'removed'
            WHEN type_a <> type_b THEN 'type_changed' ELSE 'same' END AS status,
       type_a, type_b
FROM a FULL OUTER JOIN b ON a.field = b.field
"""

# shop_products columns with their Spark type names, in table order.
_PRODUCT_TYPES = (
    ("id", "bigint"), ("name", "string"), ("description", "string"), ("sku", "string"),
    ("price", "decimal(18,2)"), ("sale_price", "decimal(18,2)"), ("cost_price", "decimal(18,2)"),
    ("quantity", "int"), ("status", "string"), ("type", "string"), ("weight", "double"),
    ("weight_unit", "string"), ("unlimited_quantity", "boolean"), ("with_tax", "boolean"),
    ("is_taxable", "boolean"), ("require_shipping", "boolean"), ("images", "array<string>"),
    ("categories", "array<struct<id:bigint,name:string>>"), ("options", "string"), ("metadata_title", "string"),
    ("metadata_description", "string"), ("created_at", "string"), ("updated_at", "string"),
    ("fetched_at", "timestamp_ntz"),
)
_NUMERIC_TYPE_NAMES = ("bigint", "int", "double", "decimal(18,2)", "boolean")


def _profile_column_sql(column: str, type_name: str) -> str:
    value = f"CAST(CAST({column} AS INTEGER) AS DOUBLE)" if type_name == "boolean" else f"CAST({column} AS DOUBLE)"
    numeric = type_name in _NUMERIC_TYPE_NAMES
    stats = (f"avg({value}) AS mean, stddev_samp({value}) AS std, min({value}) AS min, max({value}) AS max"
             if numeric else
             "CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, "
             "CAST(NULL AS DOUBLE) AS max")
    return (f"SELECT '{column}' AS column_name, '{type_name}' AS data_type, count(*) AS row_count, "
            f"count(*) - count({column}) AS null_count, "
            f"CASE WHEN count(*) > 0 THEN (count(*) - count({column})) * 100.0 / count(*) END AS null_pct, "
            f"count(DISTINCT {column}) AS distinct_count, {stats} FROM shop_products")


PROFILE_SQL = "\nUNION ALL\n".join(_profile_column_sql(c, t) for c, t in _PRODUCT_TYPES)
