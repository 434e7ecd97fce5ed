"""How orders and customers behave over time: baskets, status moves, cohorts, and matching with the ERP."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.text import upper_stripped
from emporium.functions.times import seconds_between
from emporium.operators.bronze import ARRIVAL_ORDER
from emporium.operators.dedupe import keep_last


def product_pairs(orders: DataFrame) -> DataFrame:
    """Pairs of products that occur in one order, with counts and lift; ``orders`` has one row per order with ``items``.

    Pairs are formed inside each order and summed up before the shuffle, so
    a product in most orders is no more work for one task than any other.
    """
    ids = F.array_sort(F.array_distinct(F.filter(F.transform("items", lambda i: i["product_id"]), lambda p: p.isNotNull())))
    baskets = orders.select(ids.alias("products")).where("size(products) > 0")
    total = baskets.count()
    each = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    pairs = baskets.select(F.explode("products").alias("product_a"), "products").select(
        "product_a", F.explode(F.filter("products", lambda p: p > F.col("product_a"))).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    a, b = (each.select(F.col("product").alias(f"product_{s}"), F.col("orders").alias(f"orders_{s}")) for s in "ab")
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def status_moves(shop_orders: DataFrame) -> DataFrame:
    """Moves between statuses over all fetches of each order: how many, of how many orders, after how long.

    Rows that repeat the status before them are no move; the stay in a status starts with its first row.
    """
    known = shop_orders.where("id IS NOT NULL AND status IS NOT NULL").select("id", *ARRIVAL_ORDER, upper_stripped("status").alias("status"))
    arrival = Window.partitionBy("id").orderBy(*ARRIVAL_ORDER)
    entered = known.withColumn("_before", F.lag("status").over(arrival)).where("_before IS NULL OR _before <> status")
    moves = entered.select("id", F.col("_before").alias("from_status"), F.col("status").alias("to_status"),
                           seconds_between(F.lag("fetched_at").over(arrival), "fetched_at").alias("_stay")).where("from_status IS NOT NULL")
    return moves.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("id").alias("orders"), (F.avg("_stay") / 86400).alias("mean_days"))


def daily_backlog(shop_orders: DataFrame) -> DataFrame:
    """Orders and their amount in each status at the end of every day, from the first fetch to the last.

    Each order counts where its latest fetched row so far puts it. Its moves are added up per day and status
    first; running sums over these give the totals, and a total stands until the day before the next change.
    """
    known = shop_orders.where("id IS NOT NULL AND status IS NOT NULL").select(
        "id", F.to_date("fetched_at").alias("day"), *ARRIVAL_ORDER, upper_stripped("status").alias("status"),
        F.coalesce("total_amount", F.lit(0)).cast("decimal(18,2)").alias("amount"))
    last_day = known.agg(F.max("day")).first()[0]
    ends = keep_last(known, ["id", "day"], list(ARRIVAL_ORDER), order_is_unique=True)
    before = F.lag(F.struct("status", "amount")).over(Window.partitionBy("id").orderBy("day"))
    entered = F.struct(F.col("status").alias("order_status"), F.lit(1).alias("n"), F.col("amount").alias("a"))
    left = F.struct(F.col("_before.status").alias("order_status"), F.lit(-1).alias("n"), (-F.col("_before.amount")).alias("a"))
    moves = ends.withColumn("_before", before).select("day", F.inline(F.array(entered, left))).where("order_status IS NOT NULL")
    changes = moves.groupBy("order_status", "day").agg(F.sum("n").alias("n"), F.sum("a").alias("a"))
    in_time = Window.partitionBy("order_status").orderBy("day")
    totals = changes.select(
        "order_status", "day", F.sum("n").over(in_time).alias("orders"), F.sum("a").over(in_time).cast("decimal(28,2)").alias("amount"),
        F.coalesce(F.date_sub(F.lead("day").over(in_time), 1), F.lit(last_day).cast("date")).alias("_until"))
    return totals.where("orders > 0").select(
        F.explode(F.sequence("day", "_until")).alias("backlog_date"), "order_status", "orders", "amount")


def cohorts(silver_orders: DataFrame) -> DataFrame:
    """Per month of first order and month since: customers who ordered, their orders, revenue and share of the cohort.

    Orders are summed up per customer and month first, so a customer with very many has a few rows from there on.
    """
    month = F.trunc(F.to_date("order_date"), "month").alias("month")
    monthly = silver_orders.where("order_date IS NOT NULL").groupBy("customer_id", month).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    dated = monthly.withColumn("cohort_month", first).withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int"))
    grouped = dated.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return grouped.withColumn("retention", F.col("customers") / size)


def match_erp_orders(store: DataFrame, erp: DataFrame) -> DataFrame:
    """Storefront orders beside the ERP orders that name them, and what is left on either side.

    ``store`` has order_id, order_status and total_amount, ``erp`` the columns of the silver ERP orders. ERP
    orders that name no storefront order stay out of the join, where they would all meet in one task.
    """
    sold = erp.select(
        F.col("store_order_id").alias("_named"), F.col("order_id").alias("erp_order_id"), F.col("order_name").alias("erp_order_name"),
        F.col("store_status").alias("erp_store_status"), F.col("order_state").alias("erp_order_state"),
        F.col("amount_total").alias("erp_amount_total"), "is_store_order")
    bought = store.select("order_id", "order_status", "total_amount")
    met = bought.join(sold.where("_named IS NOT NULL"), F.col("order_id") == F.col("_named"), "full_outer")
    rows = met.unionByName(sold.where("_named IS NULL AND is_store_order"), allowMissingColumns=True)
    both = F.col("order_id").isNotNull() & F.col("erp_order_id").isNotNull()
    match = F.when(both, "matched").when(F.col("order_id").isNotNull(), "storefront_only").otherwise("erp_only")
    differs = F.when(both, ~upper_stripped("order_status").eqNullSafe(upper_stripped("erp_store_status")))
    difference: Column = (F.col("erp_amount_total") - F.col("total_amount")).cast("decimal(19,2)")
    return rows.select(
        match.alias("match"), "order_id", "erp_order_id", "erp_order_name", "order_status", "erp_store_status", "erp_order_state",
        "total_amount", "erp_amount_total", difference.alias("amount_difference"), differs.alias("status_differs"))
