"""Report jobs: the BI views and marts computed from landed extracts.

Each job takes the Spark session and the folder of landed extracts, derives
the silver tables it needs as a first load at ``as_of``, and returns the
report as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.times import date_key
from emporium.operators import facts, maintenance, marts
from emporium.plans.common import AS_OF_SQL, DEFAULT_AS_OF, SILVER_LAYER_SQL, Layers
from emporium.plans.star import STAR_LAYER_SQL, build_star
from emporium.sources.files import Warehouse, new_warehouse


def sales_overview(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily sales per order day and currency (the sales overview view)."""
    return marts.sales_overview(Layers(spark, source_dir, as_of).silver_orders)


def order_details_view(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    layers = Layers(spark, source_dir, as_of)
    return marts.order_details(layers.silver_orders, layers.silver_customers)


def product_performance_view(spark: SparkSession, source_dir: str,
                             as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return marts.product_performance(Layers(spark, source_dir, as_of).silver_products)


def customer_analysis(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    layers = Layers(spark, source_dir, as_of)
    return marts.customer_analysis(layers.silver_customers, layers.silver_orders, as_of)


def upsert_summary(warehouse: Warehouse, summary: DataFrame) -> int:
    """Upsert daily summary rows into gold_sales_summary by day; returns the rows merged."""
    staged, n = warehouse.stage(summary)
    merged = maintenance.merge_upsert(warehouse.read("gold_sales_summary"), staged, "summary_date")
    warehouse.replace("gold_sales_summary", merged)
    return n


def sales_summary(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Gold daily summary from silver orders, upserted by day into gold_sales_summary."""
    wh = new_warehouse(spark, "gold-marts")
    upsert_summary(wh, marts.sales_summary(Layers(spark, source_dir, as_of).silver_orders, as_of))
    return wh.read("gold_sales_summary")


def customer_metrics(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per-customer metrics, replacing gold_customer_metrics."""
    layers = Layers(spark, source_dir, as_of)
    wh = new_warehouse(spark, "gold-marts")
    wh.replace("gold_customer_metrics", marts.customer_metrics(layers.silver_customers, layers.silver_orders, as_of))
    return wh.read("gold_customer_metrics")


def daily_revenue(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Revenue per order day and payment method, replacing gold_daily_revenue."""
    wh = new_warehouse(spark, "gold-marts")
    wh.replace("gold_daily_revenue", marts.daily_revenue(Layers(spark, source_dir, as_of).silver_orders, as_of))
    return wh.read("gold_daily_revenue")


def product_sales(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per-product sales through order items, replacing gold_product_performance."""
    star = build_star(spark, source_dir, as_of)
    layers = star.layers
    wh = new_warehouse(spark, "gold-marts")
    wh.replace("gold_product_performance",
               marts.product_sales(layers.silver_products, layers.bronze_products, star.item_lines, as_of))
    return wh.read("gold_product_performance")


def top_products(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    star = build_star(spark, source_dir, as_of)
    return marts.top_products(star.dim_products, star.item_lines_with_product_keys)


def sales_by_customer(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    star = build_star(spark, source_dir, as_of)
    return marts.sales_by_customer(star.orders_with_customer_keys, star.dim_customers)


def daily_sales(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    star = build_star(spark, source_dir, as_of)
    orders = star.layers.silver_orders.withColumn("order_date_key", date_key("order_date"))
    return marts.daily_sales(orders, star.dim_date)


def star_join_year_sales(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                         year: int = 2025) -> DataFrame:
    star = build_star(spark, source_dir, as_of)
    return marts.star_join_year_sales(star.orders_with_customer_keys, star.dim_customers, star.dim_date, year)


def sales_kpis(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    layers = Layers(spark, source_dir, as_of)
    return marts.sales_kpis(marts.sales_overview(layers.silver_orders), layers.silver_customers)


def profit_by_category(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """What each product category earned each month, after the cost of the goods."""
    layers = Layers(spark, source_dir, as_of)
    dated = layers.bronze_orders.where("created_at IS NOT NULL").select(
        F.col("id").alias("order_id"), F.trunc(F.to_date("created_at"), "month").alias("month"), "items", "discount_amount", "tax_amount")
    return marts.profit_by_category(facts.order_item_lines(dated, keep=("month",)), layers.bronze_products)


def segment_counts(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return marts.segment_counts(customer_analysis(spark, source_dir, as_of))


def city_sales(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return marts.city_sales(customer_analysis(spark, source_dir, as_of))


def revenue_growth(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Month-over-month growth of order amounts.

    The order details view holds exactly one row per silver order, so its
    OrderDate and Amount are read straight from silver without the customer join.
    """
    orders = Layers(spark, source_dir, as_of).silver_orders
    return marts.revenue_growth(orders.select(F.col("order_date").alias("OrderDate"),
                                              F.col("subtotal_amount").alias("Amount")))


# --- reference SQL (DuckDB) -----------------------------------------------------

def _status_count(value: str) -> str:
    return f"count_if(coalesce(lower(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) = '{value}', false))"


SALES_OVERVIEW_SQL = SILVER_LAYER_SQL + f"""
SELECT CAST(order_date AS DATE) AS OrderDate, count(DISTINCT order_id) AS TotalOrders,
       count(DISTINCT customer_id) AS UniqueCustomers, sum(subtotal_amount) AS TotalSales,
       avg(subtotal_amount) AS AverageOrderValue, currency AS Currency,
       {_status_count('completed')} AS CompletedOrders, {_status_count('pending')} AS PendingOrders,
       {_status_count('cancelled')} AS CancelledOrders
FROM silver_orders GROUP BY CAST(order_date AS DATE), currency
"""

ORDER_DETAILS_SQL = SILVER_LAYER_SQL + """
SELECT o.order_id AS OrderID, o.reference_id AS ReferenceID, o.order_date AS OrderDate,
       o.order_status AS OrderStatus, o.subtotal_amount AS Amount, o.currency AS Currency,
       o.payment_method AS PaymentMethod, c.customer_id AS CustomerID, c.full_name AS CustomerName,
       c.email AS CustomerEmail, c.city AS CustomerCity, c.country AS CustomerCountry,
       o.created_at AS CreatedAt, o.updated_at AS UpdatedAt
FROM silver_orders o LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
"""

PRODUCT_PERFORMANCE_SQL = SILVER_LAYER_SQL + """
SELECT product_id AS ProductID, product_name AS ProductName, sku AS SKU, regular_price AS Price,
       sale_price AS SalePrice, cost_price AS CostPrice, quantity_available AS CurrentStock,
       product_status AS Status,
       CASE WHEN quantity_available = 0 THEN 'Out of Stock' WHEN quantity_available < 10 THEN 'Low Stock'
            ELSE 'In Stock' END AS StockStatus,
       CASE WHEN sale_price IS NULL THEN 0.0 WHEN regular_price IS NULL OR regular_price = 0 THEN NULL
            ELSE CAST(round((regular_price - sale_price) * 100 / CAST(regular_price AS DECIMAL(38,10)), 2) AS DOUBLE)
       END AS DiscountPercentage,
       coalesce(sale_price, regular_price) AS EffectivePrice, created_at AS CreatedAt, updated_at AS UpdatedAt
FROM silver_products
"""

_CUSTOMER_ORDERS_SQL = """
    SELECT customer_id, count(DISTINCT order_id) AS orders, sum({amount}) AS spent, avg({amount}) AS mean,
           min(order_date) AS first_order, max(order_date) AS last_order
    FROM silver_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_ANALYSIS_SQL = SILVER_LAYER_SQL + f"""
, per_customer AS ({_CUSTOMER_ORDERS_SQL.format(amount='subtotal_amount')})
SELECT c.customer_id AS CustomerID, c.full_name AS CustomerName, c.first_name AS FirstName,
       c.last_name AS LastName, c.email AS Email, c.mobile AS Mobile, c.gender AS Gender, c.city AS City,
       c.country AS Country, c.registration_date AS RegistrationDate, coalesce(o.orders, 0) AS TotalOrders,
       o.spent AS TotalSpent, o.mean AS AverageOrderValue, o.last_order AS LastOrderDate,
       o.first_order AS FirstOrderDate,
       CAST(datediff('day', CAST(c.registration_date AS DATE), DATE '2026-07-01') AS INTEGER) AS DaysSinceRegistration,
       CASE WHEN coalesce(o.orders, 0) = 0 THEN 'Inactive' WHEN o.orders = 1 THEN 'One-Time Buyer'
            WHEN o.orders <= 4 THEN 'Occasional Buyer' ELSE 'Regular Customer' END AS CustomerSegment
FROM silver_customers c LEFT JOIN per_customer o ON c.customer_id = o.customer_id
"""

SALES_SUMMARY_SQL = SILVER_LAYER_SQL + f"""
SELECT CAST(order_date AS DATE) AS summary_date, count(DISTINCT order_id) AS total_orders,
       sum(total_amount) AS total_revenue, count(DISTINCT customer_id) AS total_customers,
       avg(total_amount) AS average_order_value, {_status_count('completed')} AS total_products_sold,
       {AS_OF_SQL} AS updated_at
FROM silver_orders WHERE order_date IS NOT NULL GROUP BY 1
"""

CUSTOMER_METRICS_SQL = SILVER_LAYER_SQL + f"""
, per_customer AS ({_CUSTOMER_ORDERS_SQL.format(amount='total_amount')})
SELECT c.customer_id, c.full_name AS customer_name, c.email, coalesce(o.orders, 0) AS total_orders,
       o.spent AS total_spent, o.mean AS average_order_value,
       CAST(o.first_order AS DATE) AS first_order_date, CAST(o.last_order AS DATE) AS last_order_date,
       CAST(datediff('day', CAST(o.first_order AS DATE), CAST(o.last_order AS DATE)) AS INTEGER) AS customer_lifetime_days,
       coalesce(lower(regexp_replace(c.customer_status, '^\\s+|\\s+$', '', 'g')) = 'active', false) AS is_active,
       {AS_OF_SQL} AS updated_at
FROM silver_customers c LEFT JOIN per_customer o ON c.customer_id = o.customer_id
"""

DAILY_REVENUE_SQL = SILVER_LAYER_SQL + f"""
SELECT CAST(order_date AS DATE) AS revenue_date, payment_method, sum(total_amount) AS daily_revenue,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       avg(total_amount) AS avg_order_value, {AS_OF_SQL} AS updated_at
FROM silver_orders WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

SEGMENT_COUNTS_SQL = CUSTOMER_ANALYSIS_SQL.rstrip().replace(
    "SELECT c.customer_id AS CustomerID", ", analysis AS (SELECT c.customer_id AS CustomerID", 1
) + """)
SELECT CustomerSegment, count(DISTINCT CustomerID) AS customers FROM analysis GROUP BY CustomerSegment
"""

CITY_SALES_SQL = CUSTOMER_ANALYSIS_SQL.rstrip().replace(
    "SELECT c.customer_id AS CustomerID", ", analysis AS (SELECT c.customer_id AS CustomerID", 1
) + """)
SELECT City, sum(TotalOrders) AS total_orders, sum(TotalSpent) AS total_spent, count(CustomerID) AS customers
FROM analysis GROUP BY City
"""

REVENUE_GROWTH_SQL = SILVER_LAYER_SQL + """
, monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS month, sum(subtotal_amount) AS revenue
    FROM silver_orders WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT m.month, m.revenue, p.revenue AS prior_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth
FROM monthly m LEFT JOIN monthly p ON p.month = m.month - INTERVAL 1 MONTH
"""

SALES_KPIS_SQL = SALES_OVERVIEW_SQL.rstrip().replace(
    "\nSELECT CAST(order_date AS DATE) AS OrderDate", "\n, overview AS (SELECT CAST(order_date AS DATE) AS OrderDate", 1
) + """)
, per_customer AS (SELECT customer_id FROM silver_customers)
SELECT (SELECT sum(TotalSales) FROM overview) AS total_sales,
       (SELECT sum(TotalOrders) FROM overview) AS total_orders,
       (SELECT sum(UniqueCustomers) FROM overview) AS daily_customers,
       (SELECT sum(CompletedOrders) FROM overview) AS completed_orders,
       (SELECT sum(PendingOrders) FROM overview) AS pending_orders,
       (SELECT sum(CancelledOrders) FROM overview) AS cancelled_orders,
       (SELECT avg(AverageOrderValue) FROM overview) AS mean_daily_order_value,
       (SELECT sum(subtotal_amount) FROM silver_orders) AS total_revenue,
       (SELECT CAST(sum(subtotal_amount) AS DOUBLE) FROM silver_orders)
         / NULLIF((SELECT count(DISTINCT customer_id) FROM silver_customers), 0) AS clv
"""

PROFIT_BY_CATEGORY_SQL = STAR_LAYER_SQL + """
, lines AS (
    SELECT i.order_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
           CASE WHEN p.id IS NULL THEN 'Unknown' ELSE coalesce(p.categories[1].name, 'General') END AS category,
           coalesce(i.total_amount, 0) - coalesce(i.discount_amount, 0) AS net, i.quantity * p.cost_price AS cost
    FROM fact_order_items i JOIN silver_orders o ON o.order_id = i.order_id LEFT JOIN bronze_products p ON p.id = i.product_id
    WHERE o.order_date IS NOT NULL
), levels AS (
    SELECT CASE grouping(month, category) WHEN 0 THEN 'month_category' WHEN 1 THEN 'month' WHEN 2 THEN 'category' ELSE 'total' END AS level,
           month, category, count(DISTINCT order_id) AS orders, sum(net) AS revenue,
           coalesce(sum(net) FILTER (cost IS NOT NULL), 0) AS costed_revenue, coalesce(sum(cost), 0) AS cost
    FROM lines GROUP BY CUBE (month, category) HAVING count(*) > 0
)
SELECT *, costed_revenue - cost AS profit,
       CASE WHEN costed_revenue <> 0 THEN CAST(costed_revenue - cost AS DOUBLE) / CAST(costed_revenue AS DOUBLE) END AS margin
FROM levels
"""

PRODUCT_SALES_SQL = STAR_LAYER_SQL + f"""
, sold AS (
    SELECT product_id, count(DISTINCT order_id) AS orders, sum(quantity) AS units, sum(total_amount) AS revenue
    FROM fact_order_items WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT p.product_id, p.product_name, p.sku, coalesce(b.categories[1].name, 'General') AS category,
       coalesce(s.orders, 0) AS total_orders, CAST(coalesce(s.units, 0) AS BIGINT) AS total_quantity_sold,
       coalesce(s.revenue, 0) AS total_revenue,
       CASE WHEN coalesce(s.units, 0) <> 0 THEN CAST(s.revenue AS DOUBLE) / s.units END AS average_price,
       p.quantity_available AS current_stock, p.is_active, {AS_OF_SQL} AS updated_at
FROM silver_products p
LEFT JOIN bronze_products b ON b.id = p.product_id
LEFT JOIN sold s ON s.product_id = p.product_id
"""

TOP_PRODUCTS_SQL = STAR_LAYER_SQL + """
, counts AS (
    SELECT product_key, count(DISTINCT order_id) AS order_count FROM fact_order_items
    WHERE product_key IS NOT NULL GROUP BY product_key
)
SELECT CAST(row_number() OVER (ORDER BY c.order_count DESC, p.sku ASC NULLS LAST, p.product_id) AS INTEGER) AS rank,
       p.product_id, p.product_name, p.sku, c.order_count
FROM dim_products p JOIN counts c ON c.product_key = p.product_key
WHERE p.is_current
QUALIFY rank <= 10
"""

SALES_BY_CUSTOMER_SQL = STAR_LAYER_SQL + """
SELECT c.full_name, count(*) AS total_orders, sum(f.total_amount) AS total_sales
FROM fact_orders f JOIN dim_customers c ON c.customer_key = f.customer_key AND c.is_current
GROUP BY c.full_name
"""

DAILY_SALES_SQL = STAR_LAYER_SQL + """
, dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
           CAST(year(d) AS INTEGER) AS year, monthname(d) AS month_name
    FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)
)
SELECT d.full_date, d.year, d.month_name, sum(f.total_amount) AS daily_sales,
       count(DISTINCT f.order_id) AS order_count, avg(f.total_amount) AS avg_order_value
FROM fact_orders f JOIN dim_date d ON d.date_key = f.order_date_key
GROUP BY d.full_date, d.year, d.month_name
"""

STAR_JOIN_YEAR_SALES_SQL = STAR_LAYER_SQL + """
SELECT f.order_id, c.full_name, CAST(strptime(CAST(f.order_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS full_date,
       f.total_amount
FROM fact_orders f JOIN dim_customers c ON c.customer_key = f.customer_key AND c.is_current
WHERE f.order_date_key BETWEEN 20250101 AND 20251231
"""
