"""Gold facts: orders and order items, plus the flat natural-key order fact.

Dimension keys are resolved at load time with left joins, so an order whose
customer or method is unknown is kept with a NULL key. Item discount and tax
allocation is computed inside each order row with array functions before
the items are exploded, so it needs no shuffle and no window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.times import date_key, ts_literal
from emporium.operators.dedupe import new_rows
from emporium.operators.keys import assign_keys, max_key

ITEM_SCHEMA = "array<struct<product_id:bigint,quantity:int,price:decimal(18,2),total:decimal(18,2)>>"

FACT_ORDER_COLUMNS = (
    "order_key", "order_id", "reference_id", "customer_key", "order_date_key", "payment_method_key",
    "shipping_method_key", "order_status", "items_count", "subtotal_amount", "discount_amount",
    "tax_amount", "shipping_cost", "total_amount", "currency", "coupon_code", "shipping_country",
    "shipping_city", "order_created_at", "order_updated_at", "loaded_at",
)
FACT_ITEM_COLUMNS = (
    "order_item_key", "order_key", "order_id", "line_number", "product_id", "product_key",
    "quantity", "unit_price", "discount_amount", "tax_amount", "total_amount", "loaded_at",
)


def order_month(order_date_key: Column) -> Column:
    """Partition value of the order fact: yyyymm of the order date key."""
    return (order_date_key / 100).cast("int")


def with_customer_keys(orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders with the key of their customer's current version (NULL when none) and date key."""
    customers = dim_customers.filter("is_current").select(F.col("customer_id").alias("_cust"), "customer_key")
    joined = orders.join(customers, orders["customer_id"] == customers["_cust"], "left").drop("_cust")
    return joined.withColumn("order_date_key", date_key("order_date"))


def with_product_keys(lines: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Item lines with the key of their product's current version (NULL when none)."""
    products = dim_products.filter("is_current").select(F.col("product_id").alias("_prod"), "product_key")
    return lines.join(products, F.col("product_id") == F.col("_prod"), "left").drop("_prod")


def fact_orders(silver_orders: DataFrame, dim_customers: DataFrame, dim_payment: DataFrame,
                dim_shipping: DataFrame, as_of: _dt.datetime, stored: DataFrame | None = None) -> DataFrame:
    """New order fact rows with dimension keys resolved now; misses give NULL keys."""
    fresh = new_rows(silver_orders, stored, "order_id")
    customers = dim_customers.filter("is_current").select(
        F.col("customer_id").alias("_cust"), "customer_key"
    )
    payment = dim_payment.select(F.col("payment_method_name").alias("_pay"), "payment_method_key")
    shipping = dim_shipping.select(F.col("shipping_method_name").alias("_ship"), "shipping_method_key")
    joined = (
        fresh.join(customers, fresh["customer_id"] == customers["_cust"], "left")
        .join(payment, fresh["payment_method"] == payment["_pay"], "left")
        .join(shipping, fresh["shipping_method"] == shipping["_ship"], "left")
    )
    rows = joined.select(
        "order_id", "reference_id", "customer_key",
        date_key("order_date").alias("order_date_key"),
        "payment_method_key", "shipping_method_key", "order_status", "items_count",
        "subtotal_amount", "discount_amount", "tax_amount", "shipping_cost", "total_amount",
        "currency", "coupon_code", "shipping_country", "shipping_city",
        F.col("created_at").alias("order_created_at"),
        F.col("updated_at").alias("order_updated_at"),
        ts_literal(as_of).alias("loaded_at"),
    )
    return assign_keys(rows, "order_key", ["order_id"], max_key(stored, "order_key"))


def _line_total(item: Column) -> Column:
    return F.coalesce(item.getField("total"), F.lit(0).cast("decimal(18,2)"))


def _cents(x: Column) -> Column:
    return (x * 100).cast("decimal(38,0)")


def share_half_up(amount: Column, part: Column, whole: Column) -> Column:
    """``amount * part / whole`` rounded half up (away from zero) to cents, exactly.

    In integer cents, q = floor((2|a*p| + |w|) / 2|w|); the numerator is made
    exactly divisible first (minus its remainder), so no intermediate decimal
    rounding can shift the result.
    """
    num = _cents(amount) * _cents(part)
    den = _cents(whole)
    magnitude = (F.abs(num) * 2 + F.abs(den)).cast("decimal(38,0)")
    divisor = (F.abs(den) * 2).cast("decimal(38,0)")
    quotient = ((magnitude - F.try_mod(magnitude, divisor)) / divisor).cast("decimal(38,0)")
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -quotient).otherwise(quotient)
    return F.when(den == 0, F.lit(0).cast("decimal(18,2)")).otherwise((signed / 100).cast("decimal(18,2)"))


def allocate(df: DataFrame, amount: str, items: str, line_sum: str, out: str) -> DataFrame:
    """Add ``out``: ``amount`` split over ``items`` in proportion to item totals (NULL totals count 0).

    Every line but the last gets its share rounded half up to cents; the last
    gets the remainder, so the lines add up to ``amount`` exactly. With a zero
    total, earlier lines get 0. A NULL amount gives NULL on every line.
    The steps are separate projections so the parsed items, their total and
    the shares are each computed once per order, not once per element.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    whole = F.col(line_sum)
    shares = df.withColumn(
        f"{out}_shares",
        F.transform(F.col(items), lambda x: F.when(whole == 0, zero).otherwise(
            share_half_up(F.col(amount), _line_total(x), whole))),
    )
    summed = shares.withColumns({
        f"{out}_sum": F.aggregate(F.col(f"{out}_shares"), F.lit(0).cast("decimal(28,2)"),
                                  lambda acc, v: (acc + v).cast("decimal(28,2)")),
        f"{out}_lastshare": F.element_at(F.col(f"{out}_shares"), -1),
    })
    n = F.size(F.col(items))
    last = (F.col(amount) - (F.col(f"{out}_sum") - F.col(f"{out}_lastshare"))).cast("decimal(18,2)")
    allocated = F.when(F.col(amount).isNull(), F.transform(F.col(items), lambda x: F.lit(None).cast("decimal(18,2)"))) \
        .otherwise(F.transform(F.col(f"{out}_shares"), lambda v, i: F.when(i == n - 1, last).otherwise(v)))
    return summed.withColumn(out, allocated).drop(f"{out}_shares", f"{out}_sum", f"{out}_lastshare")


def order_item_lines(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per item element of order rows (``order_id``, ``items`` JSON text,
    ``discount_amount``, ``tax_amount``), with allocated discount and tax."""
    parsed = orders.select(
        "order_id", *keep, "discount_amount", "tax_amount",
        F.from_json(F.col("items"), ITEM_SCHEMA).alias("_items"),
    ).withColumn("_line_sum", F.aggregate(
        F.col("_items"), F.lit(0).cast("decimal(28,2)"), lambda acc, x: (acc + _line_total(x)).cast("decimal(28,2)")))
    with_discount = allocate(parsed, "discount_amount", "_items", "_line_sum", "_discount")
    with_tax = allocate(with_discount, "tax_amount", "_items", "_line_sum", "_tax")
    # One transform builds each output line as a struct and ``inline`` emits
    # them; exploding a zipped array and extracting fields afterwards lets the
    # optimizer push each field access into the generator, recomputing the arrays.
    lines = F.transform(
        F.arrays_zip(F.col("_items").alias("item"), F.col("_discount").alias("discount"),
                     F.col("_tax").alias("tax")),
        lambda z, i: F.struct(
            (i + 1).cast("int").alias("line_number"),
            z.item.product_id.alias("product_id"),
            z.item.quantity.alias("quantity"),
            z.item.price.alias("unit_price"),
            z.discount.alias("discount_amount"),
            z.tax.alias("tax_amount"),
            z.item.total.alias("total_amount"),
        ),
    )
    return with_tax.select("order_id", *keep, F.inline(lines))


def fact_order_items(bronze_orders: DataFrame, fact_orders_table: DataFrame, dim_products: DataFrame,
                     as_of: _dt.datetime, stored: DataFrame | None = None) -> DataFrame:
    """Item fact rows for fact orders whose items are not stored yet."""
    orders = fact_orders_table.select("order_id", "order_key")
    if stored is not None:
        orders = new_rows(orders, stored, "order_id")
    source = bronze_orders.select(
        F.col("id").alias("order_id"), "items", "discount_amount", "tax_amount"
    ).join(orders, "order_id")
    lines = order_item_lines(source, keep=("order_key",))
    products = dim_products.filter("is_current").select(F.col("product_id").alias("_prod"), "product_key")
    joined = lines.join(products, F.col("product_id") == F.col("_prod"), "left")
    rows = joined.select(
        "order_key", "order_id", "line_number", "product_id", "product_key", "quantity",
        "unit_price", "discount_amount", "tax_amount", "total_amount",
        ts_literal(as_of).alias("loaded_at"),
    )
    keyed = assign_keys(rows, "order_item_key", ["order_id", "line_number"], max_key(stored, "order_item_key"))
    return keyed.select(*FACT_ITEM_COLUMNS)


def fact_orders_flat(silver_passthrough_orders: DataFrame, as_of: _dt.datetime,
                     stored: DataFrame | None = None) -> DataFrame:
    """Natural-key order fact with one placeholder product line (product 1, quantity 1)."""
    fresh = new_rows(silver_passthrough_orders, stored, "order_id")
    return fresh.select(
        "order_id", "customer_id",
        F.lit(1).cast("long").alias("product_id"),
        "order_date",
        F.lit(1).cast("int").alias("quantity"),
        F.col("amount").alias("unit_price"),
        F.col("amount").alias("total_amount"),
        "status",
        ts_literal(as_of).alias("loaded_at"),
    )
