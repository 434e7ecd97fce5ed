"""Jobs on how orders and customers behave over time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import behaviour, identities
from emporium.operators.bronze import ARRIVAL_ORDER, split_valid_orders
from emporium.operators.dedupe import keep_first
from emporium.operators.maintenance import latest_order_versions
from emporium.plans.common import DEFAULT_AS_OF, SILVER_LAYER_SQL, Layers, strip_sql
from emporium.plans.intake import SILVER_ERP_ORDERS_SQL, silver_erp_orders
from emporium.plans.loads import SILVER_ORDERS_UPSERT_SQL
from emporium.sources.files import read_source


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products ordered together and how much more often than chance, for cross-selling."""
    valid, _ = split_valid_orders(read_source(spark, source_dir, "shop_orders"))
    return behaviour.product_pairs(keep_first(valid, ["id"], list(ARRIVAL_ORDER), order_is_unique=True))


def order_status_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves between order statuses and how long orders wait before them, to find where fulfilment stalls."""
    return behaviour.status_moves(read_source(spark, source_dir, "shop_orders"))


def customer_cohorts(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """How many of each month's new customers order again later, and what they spend."""
    return behaviour.cohorts(Layers(spark, source_dir, as_of).silver_orders)


def order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and amount that stood in each status at the end of every day, to see backlogs build up and clear."""
    return behaviour.daily_backlog(read_source(spark, source_dir, "shop_orders"))


def customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer accounts that belong to the same person, found by shared email addresses and mobile numbers."""
    return identities.persons(read_source(spark, source_dir, "shop_customers"))


def erp_store_match(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Storefront orders against their ERP orders: differences, and orders that one side lacks."""
    store = latest_order_versions(read_source(spark, source_dir, "shop_orders"), as_of)
    return behaviour.match_erp_orders(store, silver_erp_orders(spark, source_dir))


# --- reference SQL (DuckDB) -----------------------------------------------------

PRODUCTS_BOUGHT_TOGETHER_SQL = SILVER_LAYER_SQL + """
, held AS (
    SELECT DISTINCT id, item.product_id AS product FROM (SELECT id, unnest(items) AS item FROM bronze_orders) WHERE item.product_id IS NOT NULL
), each AS (SELECT product, count(*) AS orders FROM held GROUP BY 1
), pairs AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together
             FROM held a JOIN held b ON a.id = b.id AND a.product < b.product GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together * CAST((SELECT count(DISTINCT id) FROM held) AS DOUBLE) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN each a ON a.product = product_a JOIN each b ON b.product = product_b
"""

ORDER_STATUS_FLOW_SQL = f"""
WITH known AS (
    SELECT id, fetched_at, page, pos, upper({strip_sql('status')}) AS status FROM shop_orders WHERE id IS NOT NULL AND status IS NOT NULL
), seen AS (SELECT *, lag(status) OVER (PARTITION BY id ORDER BY fetched_at, page, pos) AS before FROM known
), entered AS (SELECT *, lag(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at, page, pos) AS since
               FROM seen WHERE before IS NULL OR before <> status)
SELECT before AS from_status, status AS to_status, count(*) AS moves, count(DISTINCT id) AS orders,
       avg(datediff('microsecond', since, fetched_at)) / 86400e6 AS mean_days
FROM entered WHERE before IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_COHORTS_SQL = SILVER_LAYER_SQL + """
, dated AS (
    SELECT customer_id, total_amount, date_trunc('month', order_date) AS month,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS cohort
    FROM silver_orders WHERE order_date IS NOT NULL
), sizes AS (SELECT cohort, count(DISTINCT customer_id) AS size FROM dated GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS customers, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT customer_id) / any_value(size) AS retention
FROM dated JOIN sizes USING (cohort) GROUP BY 1, 2
"""

ORDER_BACKLOG_SQL = f"""
WITH known AS (
    SELECT id, fetched_at, page, pos, upper({strip_sql('status')}) AS order_status, coalesce(total_amount, 0) AS amount
    FROM shop_orders WHERE id IS NOT NULL AND status IS NOT NULL
), days AS (
    SELECT CAST(unnest(generate_series(min(fetched_at)::DATE, max(fetched_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS backlog_date FROM known
), latest AS (
    SELECT backlog_date, order_status, amount FROM days JOIN known ON CAST(fetched_at AS DATE) <= backlog_date
    QUALIFY row_number() OVER (PARTITION BY backlog_date, id ORDER BY fetched_at DESC, page DESC, pos DESC) = 1
)
SELECT backlog_date, order_status, count(*) AS orders, sum(amount) AS amount FROM latest GROUP BY 1, 2
"""

ERP_STORE_MATCH_SQL = f"""
WITH store AS ({SILVER_ORDERS_UPSERT_SQL}), erp AS ({SILVER_ERP_ORDERS_SQL})
SELECT CASE WHEN s.order_id IS NULL THEN 'erp_only' WHEN e.order_id IS NULL THEN 'storefront_only' ELSE 'matched' END AS match,
       s.order_id, e.order_id AS erp_order_id, e.order_name AS erp_order_name, s.order_status, e.store_status AS erp_store_status,
       e.order_state AS erp_order_state, s.total_amount, e.amount_total AS erp_amount_total,
       e.amount_total - s.total_amount AS amount_difference,
       CASE WHEN s.order_id IS NOT NULL AND e.order_id IS NOT NULL
            THEN upper({strip_sql('s.order_status')}) IS DISTINCT FROM upper({strip_sql('e.store_status')}) END AS status_differs
FROM store s FULL JOIN erp e ON e.store_order_id = s.order_id
WHERE s.order_id IS NOT NULL OR e.store_order_id IS NOT NULL OR e.is_store_order
"""
