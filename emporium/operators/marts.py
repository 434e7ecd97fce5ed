"""Reporting: the four BI views and the gold marts.

All are exact aggregations over silver or gold tables. Aggregations run with
partial (map-side) aggregation; the one hot customer (a guest account) is
therefore folded inside each input partition before any shuffle. Silver
order tables hold one row per ``order_id`` by construction, so distinct order
counts are plain counts of the key unless a join could repeat it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.commerce import (
    customer_segment,
    effective_price,
    status_is,
    stock_status,
    view_discount_percentage,
)
from emporium.functions.times import date_literal, ts_literal


def _mean_double(c: str) -> F.Column:
    """Mean of non-null values as double, from the exact decimal sum."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def _count_status(status_col: str, value: str) -> F.Column:
    return F.count_if(status_is(status_col, value))


# --- BI views ---------------------------------------------------------------

def sales_overview(silver_orders: DataFrame) -> DataFrame:
    """Per order day and currency: orders, customers, sales, mean order value, status counts."""
    return (
        silver_orders.groupBy(F.to_date("order_date").alias("OrderDate"), F.col("currency").alias("Currency"))
        .agg(
            F.count("order_id").alias("TotalOrders"),
            F.count_distinct("customer_id").alias("UniqueCustomers"),
            F.sum("subtotal_amount").alias("TotalSales"),
            _mean_double("subtotal_amount").alias("AverageOrderValue"),
            _count_status("order_status", "completed").alias("CompletedOrders"),
            _count_status("order_status", "pending").alias("PendingOrders"),
            _count_status("order_status", "cancelled").alias("CancelledOrders"),
        )
        .select("OrderDate", "TotalOrders", "UniqueCustomers", "TotalSales", "AverageOrderValue",
                "Currency", "CompletedOrders", "PendingOrders", "CancelledOrders")
    )


def order_details(silver_orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Every order with its customer's descriptive fields; orphans keep NULL customer fields."""
    customers = silver_customers.select(
        F.col("customer_id").alias("_cid"), "full_name", F.col("email").alias("_email"),
        F.col("city").alias("_city"), F.col("country").alias("_country"),
    )
    joined = silver_orders.join(customers, silver_orders["customer_id"] == customers["_cid"], "left")
    return joined.select(
        F.col("order_id").alias("OrderID"),
        F.col("reference_id").alias("ReferenceID"),
        F.col("order_date").alias("OrderDate"),
        F.col("order_status").alias("OrderStatus"),
        F.col("subtotal_amount").alias("Amount"),
        F.col("currency").alias("Currency"),
        F.col("payment_method").alias("PaymentMethod"),
        F.col("_cid").alias("CustomerID"),
        F.col("full_name").alias("CustomerName"),
        F.col("_email").alias("CustomerEmail"),
        F.col("_city").alias("CustomerCity"),
        F.col("_country").alias("CustomerCountry"),
        F.col("created_at").alias("CreatedAt"),
        F.col("updated_at").alias("UpdatedAt"),
    )


def product_performance(silver_products: DataFrame) -> DataFrame:
    """One row per product: prices, stock band, discount and effective price."""
    return silver_products.select(
        F.col("product_id").alias("ProductID"),
        F.col("product_name").alias("ProductName"),
        F.col("sku").alias("SKU"),
        F.col("regular_price").alias("Price"),
        F.col("sale_price").alias("SalePrice"),
        F.col("cost_price").alias("CostPrice"),
        F.col("quantity_available").alias("CurrentStock"),
        F.col("product_status").alias("Status"),
        stock_status("quantity_available").alias("StockStatus"),
        view_discount_percentage("regular_price", "sale_price").alias("DiscountPercentage"),
        effective_price("regular_price", "sale_price").cast("decimal(18,2)").alias("EffectivePrice"),
        F.col("created_at").alias("CreatedAt"),
        F.col("updated_at").alias("UpdatedAt"),
    )


def _orders_per_customer(silver_orders: DataFrame, amount: str) -> DataFrame:
    """Order aggregates per non-null customer id (pre-aggregated before the join)."""
    return (
        silver_orders.filter(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("_cid"))
        .agg(
            F.count("order_id").alias("_orders"),
            F.sum(amount).alias("_spent"),
            _mean_double(amount).alias("_mean"),
            F.min("order_date").alias("_first"),
            F.max("order_date").alias("_last"),
        )
    )


def customer_analysis(silver_customers: DataFrame, silver_orders: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Per customer: orders, spend, first/last order, days since registration, segment."""
    per = _orders_per_customer(silver_orders, "subtotal_amount")
    joined = silver_customers.join(per, silver_customers["customer_id"] == per["_cid"], "left")
    orders = F.coalesce(F.col("_orders"), F.lit(0)).cast("long")
    return joined.select(
        F.col("customer_id").alias("CustomerID"),
        F.col("full_name").alias("CustomerName"),
        F.col("first_name").alias("FirstName"),
        F.col("last_name").alias("LastName"),
        F.col("email").alias("Email"),
        F.col("mobile").alias("Mobile"),
        F.col("gender").alias("Gender"),
        F.col("city").alias("City"),
        F.col("country").alias("Country"),
        F.col("registration_date").alias("RegistrationDate"),
        orders.alias("TotalOrders"),
        F.col("_spent").alias("TotalSpent"),
        F.col("_mean").alias("AverageOrderValue"),
        F.col("_last").alias("LastOrderDate"),
        F.col("_first").alias("FirstOrderDate"),
        F.datediff(date_literal(as_of.date()), F.to_date("registration_date")).alias("DaysSinceRegistration"),
        customer_segment(orders).alias("CustomerSegment"),
    )


# --- gold marts -------------------------------------------------------------

def sales_summary(silver_orders: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Per order day: orders, revenue, customers, mean value and completed-order count."""
    return (
        silver_orders.filter(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("summary_date"))
        .agg(
            F.count("order_id").alias("total_orders"),
            F.sum("total_amount").alias("total_revenue"),
            F.count_distinct("customer_id").alias("total_customers"),
            _mean_double("total_amount").alias("average_order_value"),
            _count_status("order_status", "completed").alias("total_products_sold"),
        )
        .withColumn("updated_at", ts_literal(as_of))
    )


def customer_metrics(silver_customers: DataFrame, silver_orders: DataFrame, as_of: _dt.datetime) -> DataFrame:
    per = _orders_per_customer(silver_orders, "total_amount")
    joined = silver_customers.join(per, silver_customers["customer_id"] == per["_cid"], "left")
    first, last = F.to_date("_first"), F.to_date("_last")
    return joined.select(
        "customer_id",
        F.col("full_name").alias("customer_name"),
        "email",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.col("_spent").alias("total_spent"),
        F.col("_mean").alias("average_order_value"),
        first.alias("first_order_date"),
        last.alias("last_order_date"),
        F.datediff(last, first).alias("customer_lifetime_days"),
        status_is("customer_status", "active").alias("is_active"),
        ts_literal(as_of).alias("updated_at"),
    )


def first_category(categories: str) -> F.Column:
    """Name of the first of a product's categories (JSON text); 'General' when it has none."""
    parsed = F.from_json(F.col(categories), "array<struct<id:bigint,name:string>>")
    return F.coalesce(F.get(parsed, 0).getField("name"), F.lit("General"))


def profit_by_category(lines: DataFrame, bronze_products: DataFrame) -> DataFrame:
    """Revenue, cost and profit per month and category, with subtotals per month, per category and overall.

    ``lines`` are order item lines with the month of their order. Lines whose quantity or cost price is
    unknown count as revenue but neither as cost nor as profit. Amounts are summed up per order first, so
    the four levels are built from one row per order, month and category.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    products = bronze_products.select(F.col("id").alias("_product"), "cost_price", first_category("categories").alias("_category"))
    sold = lines.join(products, F.col("product_id") == F.col("_product"), "left")
    net = F.coalesce("total_amount", zero) - F.coalesce("discount_amount", zero)
    cost = F.col("quantity") * F.col("cost_price")
    per_order = sold.groupBy("order_id", "month", F.coalesce("_category", F.lit("Unknown")).alias("category")).agg(
        F.sum(net).cast("decimal(28,2)").alias("revenue"),
        F.sum(F.when(cost.isNotNull(), net)).cast("decimal(28,2)").alias("costed_revenue"),
        F.sum(cost).cast("decimal(28,2)").alias("cost"))
    amounts = [F.coalesce(F.sum(c), zero).cast("decimal(28,2)").alias(c) for c in ("revenue", "costed_revenue", "cost")]
    # An order has one month and one row for each of its categories, so levels without a category count its first row.
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    levels = per_order.withColumn("_first", F.when(first, F.col("order_id"))).cube("month", "category").agg(
        F.grouping_id().alias("_missing"), F.count("order_id").alias("_in_category"), F.count("_first").alias("_in_all"), *amounts)
    orders = F.when(F.col("_missing").isin(0, 2), F.col("_in_category")).otherwise(F.col("_in_all"))
    names = F.array(*[F.lit(n) for n in ("month_category", "month", "category", "total")])
    profit = (F.col("costed_revenue") - F.col("cost")).cast("decimal(28,2)")
    return levels.select(
        F.get(names, F.col("_missing").cast("int")).alias("level"), "month", "category", orders.alias("orders"), "revenue", "costed_revenue", "cost",
        profit.alias("profit"),
        F.when(F.col("costed_revenue") != 0, profit.cast("double") / F.col("costed_revenue").cast("double")).alias("margin"))


def product_sales(silver_products: DataFrame, bronze_products: DataFrame, order_items: DataFrame,
                  as_of: _dt.datetime) -> DataFrame:
    """Per product: distinct orders, units, revenue, average price, category, stock, active."""
    sold = (
        order_items.filter(F.col("product_id").isNotNull())
        .groupBy(F.col("product_id").alias("_pid"))
        .agg(
            F.count_distinct("order_id").alias("_orders"),
            F.sum("quantity").alias("_units"),
            F.sum("total_amount").alias("_revenue"),
        )
    )
    category = bronze_products.select(F.col("id").alias("_bid"), first_category("categories").alias("category"))
    base = silver_products.join(category, silver_products["product_id"] == category["_bid"], "left")
    joined = base.join(sold, base["product_id"] == sold["_pid"], "left")
    units = F.coalesce(F.col("_units"), F.lit(0)).cast("long")
    revenue = F.coalesce(F.col("_revenue"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")
    return joined.select(
        "product_id", "product_name", "sku",
        F.coalesce(F.col("category"), F.lit("General")).alias("category"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("long").alias("total_orders"),
        units.alias("total_quantity_sold"),
        revenue.alias("total_revenue"),
        F.when(units != 0, revenue.cast("double") / units.cast("double")).alias("average_price"),
        F.col("quantity_available").alias("current_stock"),
        "is_active",
        ts_literal(as_of).alias("updated_at"),
    )


def daily_revenue(silver_orders: DataFrame, as_of: _dt.datetime) -> DataFrame:
    return (
        silver_orders.filter(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("revenue_date"), "payment_method")
        .agg(
            F.sum("total_amount").alias("daily_revenue"),
            F.count("order_id").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            _mean_double("total_amount").alias("avg_order_value"),
        )
        .withColumn("updated_at", ts_literal(as_of))
    )


def top_products(dim_products: DataFrame, fact_items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` current products in the most distinct orders (a top-k report)."""
    counts = (
        fact_items.filter(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.count_distinct("order_id").alias("order_count"))
    )
    current = dim_products.filter("is_current").select("product_key", "product_id", "product_name", "sku")
    ranked = current.join(counts, "product_key").orderBy(
        F.col("order_count").desc(), F.col("sku").asc_nulls_last(), F.col("product_id").asc()
    ).limit(n)
    w = Window.orderBy(F.col("order_count").desc(), F.col("sku").asc_nulls_last(), F.col("product_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "product_id", "product_name", "sku", "order_count"
    )


def sales_by_customer(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    current = dim_customers.filter("is_current").select("customer_key", "full_name")
    per_key = (
        fact_orders.filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_s"))
    )
    return (
        per_key.join(current, "customer_key")
        .groupBy("full_name")
        .agg(F.sum("_n").cast("long").alias("total_orders"), F.sum("_s").cast("decimal(28,2)").alias("total_sales"))
        .orderBy(F.col("total_sales").desc_nulls_last())
    )


def daily_sales(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    per_day = (
        fact_orders.filter(F.col("order_date_key").isNotNull())
        .groupBy("order_date_key")
        .agg(
            F.sum("total_amount").alias("daily_sales"),
            F.count("order_id").alias("order_count"),
            _mean_double("total_amount").alias("avg_order_value"),
        )
    )
    days = dim_date.select(F.col("date_key").alias("order_date_key"), "full_date", "year", "month_name")
    return per_day.join(days, "order_date_key").select(
        "full_date", "year", "month_name", "daily_sales", "order_count", "avg_order_value"
    )


def sales_kpis(overview: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """One row of dashboard figures from the daily sales overview and the number of customers.

    The overview counts every order once, so its sales add up to the revenue of all orders.
    """
    a = overview.agg(
        F.sum("TotalSales").cast("decimal(28,2)").alias("total_sales"),
        F.sum("TotalOrders").cast("long").alias("total_orders"),
        F.sum("UniqueCustomers").cast("long").alias("daily_customers"),
        F.sum("CompletedOrders").cast("long").alias("completed_orders"),
        F.sum("PendingOrders").cast("long").alias("pending_orders"),
        F.sum("CancelledOrders").cast("long").alias("cancelled_orders"),
        F.avg("AverageOrderValue").cast("double").alias("mean_daily_order_value"),
    )
    b = silver_customers.agg(F.count("customer_id").alias("_customers"))
    one = one_row(a, b).withColumn("total_revenue", F.col("total_sales"))
    return one.select(
        "total_sales", "total_orders", "daily_customers", "completed_orders", "pending_orders",
        "cancelled_orders", "mean_daily_order_value", "total_revenue",
        F.when(F.col("_customers") > 0, F.col("total_revenue").cast("double") / F.col("_customers")).alias("clv"),
    )


def segment_counts(analysis: DataFrame) -> DataFrame:
    return analysis.groupBy("CustomerSegment").agg(F.count_distinct("CustomerID").alias("customers"))


def city_sales(analysis: DataFrame) -> DataFrame:
    return analysis.groupBy("City").agg(
        F.sum("TotalOrders").cast("long").alias("total_orders"),
        F.sum("TotalSpent").cast("decimal(28,2)").alias("total_spent"),
        F.count("CustomerID").alias("customers"),
    )


def revenue_growth(details: DataFrame) -> DataFrame:
    """Monthly revenue and growth over the immediately preceding calendar month."""
    monthly = (
        details.filter(F.col("OrderDate").isNotNull())
        .groupBy(F.trunc(F.to_date("OrderDate"), "month").alias("month"))
        .agg(F.sum("Amount").cast("decimal(28,2)").alias("revenue"))
    )
    prior = monthly.select(
        F.add_months("month", 1).alias("month"), F.col("revenue").alias("prior_revenue")
    )
    joined = monthly.join(prior, "month", "left")
    return joined.select(
        "month", "revenue", "prior_revenue",
        F.when(F.col("prior_revenue") != 0,
               (F.col("revenue") - F.col("prior_revenue")).cast("double") / F.col("prior_revenue").cast("double"))
        .alias("growth"),
    )


def star_join_year_sales(fact_orders: DataFrame, dim_customers: DataFrame, dim_date: DataFrame, year: int) -> DataFrame:
    current = dim_customers.filter("is_current").select("customer_key", "full_name")
    days = dim_date.filter(F.col("year") == year).select(F.col("date_key").alias("order_date_key"), "full_date")
    lo, hi = year * 10000 + 101, year * 10000 + 1231
    facts = fact_orders.filter(F.col("order_date_key").between(lo, hi)).select(
        "order_id", "customer_key", "order_date_key", "total_amount"
    )
    return facts.join(days, "order_date_key").join(current, "customer_key").select(
        "order_id", "full_name", "full_date", "total_amount"
    )


def one_row(*single_rows: DataFrame) -> DataFrame:
    """Combine single-row aggregates with distinct columns into one row (no cross product)."""
    stacked = single_rows[0]
    for other in single_rows[1:]:
        stacked = stacked.unionByName(other, allowMissingColumns=True)
    columns = []
    for df in single_rows:
        columns.extend(df.columns)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])
