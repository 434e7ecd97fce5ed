"""Jobs on the stored type 2 customer history: merging new batches, and reading it beside orders."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.times import ts_literal
from emporium.operators import history
from emporium.operators.dedupe import new_rows
from emporium.plans.common import DEFAULT_AS_OF, SILVER_LAYER_SQL, Layers
from emporium.plans.gold import CUSTOMER_HISTORY_SQL, customer_history
from emporium.sources.files import Warehouse, new_warehouse, read_source

TABLE = "dim_customers_history"
COLUMNS = ("customer_id", "version", "full_name", "email", "city", "effective_date", "expiration_date", "is_current")
# Customers fetched from then on arrive as a batch after the history is stored.
FIRST_BATCH = _dt.datetime(2025, 3, 1)


def read_history(warehouse: Warehouse) -> DataFrame:
    """The stored history; the folder names that hold is_current are read as text."""
    return warehouse.read(TABLE).withColumn("is_current", F.col("is_current").cast("boolean")).select(*COLUMNS)


def merge_customer_batch(warehouse: Warehouse, fetched: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Merge fetched customer rows into the stored history; returns the versions it closed or opened.

    Closed versions never change again and are only appended to; the current versions are read and written
    back. Batches come in fetch order. A merge that broke off or is repeated adds nothing twice.
    """
    rows = history.cleaned_customer_rows(fetched, as_of)
    if not warehouse.exists(TABLE):
        first, _ = warehouse.stage(history.scd2_history(rows))
        warehouse.append(TABLE, first, partition_by=["is_current"])
        return first.select("customer_id", "version", F.lit("opened").alias("action"), *COLUMNS[2:])
    stored = read_history(warehouse)
    merged, _ = warehouse.stage(history.merged_versions(stored, rows))
    warehouse.append(TABLE, new_rows(merged.where("NOT is_current").select(*COLUMNS), stored.where("NOT is_current"),
                                     ["customer_id", "version"]), partition_by=["is_current"])
    unchanged = new_rows(stored.where("is_current"), merged, "customer_id")
    current = unchanged.unionByName(merged.where("is_current").select(*COLUMNS))
    warehouse.overwrite_partitions(TABLE, current, "is_current", warehouse.spark.range(1).select(F.lit(True).alias("is_current")))
    action = F.when(~F.col("was_stored"), "opened").when(~F.col("is_current"), "closed")
    return merged.withColumn("action", action).where("action IS NOT NULL").select("customer_id", "version", "action", *COLUMNS[2:])


def customer_history_merge(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                           since: _dt.datetime = FIRST_BATCH) -> DataFrame:
    """Stores the history of customers fetched before ``since`` and merges all later ones as one batch."""
    warehouse = new_warehouse(spark, "history")
    fetched = read_source(spark, source_dir, "shop_customers")
    merge_customer_batch(warehouse, fetched.where(F.col("fetched_at") < ts_literal(since)), as_of)
    return merge_customer_batch(warehouse, fetched.where(F.col("fetched_at") >= ts_literal(since)), as_of)


def customer_history_changes(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """How many customers change their name or email each month."""
    return history.version_changes(customer_history(spark, source_dir, as_of))


def orders_at_customer_version(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every order with its customer's details as they were at order time."""
    orders = Layers(spark, source_dir, as_of).silver_orders.select("order_id", "customer_id", "order_date", "total_amount")
    return history.at_customer_version(orders, customer_history(spark, source_dir, as_of))


# --- reference SQL (DuckDB) -----------------------------------------------------

CUSTOMER_HISTORY_MERGE_SQL = f"""
WITH now AS ({CUSTOMER_HISTORY_SQL}), before AS (
    {CUSTOMER_HISTORY_SQL.replace('WHERE id IS NOT NULL', "WHERE id IS NOT NULL AND fetched_at < TIMESTAMP '2025-03-01 00:00:00'")})
SELECT customer_id, version, CASE WHEN b.version IS NULL THEN 'opened' ELSE 'closed' END AS action, n.full_name, n.email, n.city,
       n.effective_date, n.expiration_date, n.is_current
FROM now n LEFT JOIN before b USING (customer_id, version)
WHERE b.version IS NULL OR b.is_current AND NOT n.is_current
"""

CUSTOMER_HISTORY_CHANGES_SQL = f"""
WITH versions AS (
    SELECT *, lag(full_name) OVER w AS old_name, lag(email) OVER w AS old_email
    FROM ({CUSTOMER_HISTORY_SQL}) WINDOW w AS (PARTITION BY customer_id ORDER BY version)
), changes AS (
    SELECT *, 'full_name' AS changed_column FROM versions WHERE version > 1 AND full_name IS DISTINCT FROM old_name
    UNION ALL SELECT *, 'email' FROM versions WHERE version > 1 AND email IS DISTINCT FROM old_email
)
SELECT CAST(date_trunc('month', effective_date) AS DATE) AS change_month, changed_column, count(*) AS versions_opened,
       count(DISTINCT customer_id) AS customers
FROM changes GROUP BY 1, 2
"""

ORDERS_AT_CUSTOMER_VERSION_SQL = SILVER_LAYER_SQL + f"""
, history AS ({CUSTOMER_HISTORY_SQL})
SELECT o.order_id, o.customer_id, o.order_date, o.total_amount, h.version, h.full_name, h.email, h.city
FROM silver_orders o LEFT JOIN history h
  ON h.customer_id = o.customer_id AND h.effective_date <= o.order_date AND o.order_date < h.expiration_date
"""
