"""Bronze: land fetched storefront records, one row per id, first arrival wins.

Input rows are the records as an extract fetched them (``shop_orders``,
``shop_customers``, ``shop_products``). Bronze keeps source values, turns API
time text into timestamps, keeps nested values as JSON text, and stamps the
load time and source system. Loads are insert-only: an id already stored is
never loaded again, so rerunning a load adds nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.json import row_json, to_json_text
from emporium.functions.times import parse_api_timestamp, parse_iso_date, ts_literal
from emporium.operators.dedupe import keep_first, new_rows, nulls_last

STOREFRONT = "storefront"
ARRIVAL_ORDER = ("fetched_at", "page", "pos")
# Non-nullable fields of the order contract; a row null in any is quarantined.
ORDER_REQUIRED_NON_NULL = ("id", "customer_id", "total_amount")

BRONZE_ORDER_COLUMNS = (
    "id", "reference_id", "status", "customer_id", "customer_name", "customer_email",
    "customer_mobile", "amount", "discount_amount", "tax_amount", "shipping_cost",
    "total_amount", "currency", "payment_method", "shipping_method", "shipping_address",
    "items", "coupon_code", "notes", "created_at", "updated_at", "loaded_at", "source_system",
)


def null_fields_message(fields: Sequence[str]) -> F.Column:
    """'null: <fields>' naming those of the non-nullable ``fields`` that are null; NULL when the row passes."""
    parts = [F.when(F.col(c).isNull(), F.lit(c)) for c in fields]
    names = F.concat_ws(",", *parts)
    return F.when(names != "", F.concat(F.lit("null: "), names))


def split_valid_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, failing rows with an ``error_message`` column).

    The passing side is plain IS NOT NULL predicates, which reach the Parquet
    scan as pushed filters.
    """
    passes = F.lit(True)
    for c in ORDER_REQUIRED_NON_NULL:
        passes = passes & F.col(c).isNotNull()
    good = orders.filter(passes)
    bad = orders.filter(~passes).withColumn("error_message", null_fields_message(ORDER_REQUIRED_NON_NULL))
    return good, bad


def order_dead_letters(failing: DataFrame) -> DataFrame:
    """Dead letters of failing order rows; exact repeats (same arrival slot) once."""
    source_cols = [c for c in failing.columns if c != "error_message"]
    one_per_slot = keep_first(failing, list(ARRIVAL_ORDER), [F.lit(0)], order_is_unique=True)
    return one_per_slot.select(
        "fetched_at", "page", "pos",
        F.lit(STOREFRONT).alias("source"),
        F.lit("orders").alias("entity_type"),
        F.col("id").alias("record_id"),
        F.lit("validation_error").alias("error_type"),
        "error_message",
        F.lit("medium").alias("severity"),
        row_json(one_per_slot, source_cols).alias("record"),
    )


def project_orders(df: DataFrame, as_of: _dt.datetime) -> DataFrame:
    return df.select(
        "id", "reference_id", "status", "customer_id", "customer_name", "customer_email",
        "customer_mobile", "amount", "discount_amount", "tax_amount", "shipping_cost",
        "total_amount", "currency", "payment_method", "shipping_method",
        to_json_text(F.col("shipping_address")).alias("shipping_address"),
        to_json_text(F.col("items")).alias("items"),
        "coupon_code", "notes",
        parse_api_timestamp("created_at").alias("created_at"),
        parse_api_timestamp("updated_at").alias("updated_at"),
        ts_literal(as_of).alias("loaded_at"),
        F.lit(STOREFRONT).alias("source_system"),
    )


def bronze_orders(shop_orders: DataFrame, as_of: _dt.datetime, stored: DataFrame | None = None,
                  arrival: tuple[str, ...] = ARRIVAL_ORDER) -> tuple[DataFrame, DataFrame]:
    """(new bronze order rows, dead letters) for one load of fetched order records."""
    good, bad = split_valid_orders(shop_orders)
    first = keep_first(good, ["id"], list(arrival), order_is_unique=arrival == ARRIVAL_ORDER)
    fresh = new_rows(first, stored, "id")
    return project_orders(fresh, as_of), order_dead_letters(bad)


def bronze_customers(shop_customers: DataFrame, as_of: _dt.datetime,
                     stored: DataFrame | None = None) -> DataFrame:
    """New bronze customer rows: earliest fetch per id, then smallest updated_at and email."""
    src = shop_customers.filter(F.col("id").isNotNull())
    order = ["fetched_at", *nulls_last("updated_at"), *nulls_last("email")]
    first = keep_first(src, ["id"], order)
    fresh = new_rows(first, stored, "id")
    return fresh.select(
        "id", "first_name", "last_name", "email", "mobile", "mobile_code", "country", "city",
        "gender", parse_iso_date("birthday").alias("birthday"), "status", "avatar", "notes",
        to_json_text(F.col("addresses")).alias("addresses"),
        parse_api_timestamp("created_at").alias("created_at"),
        parse_api_timestamp("updated_at").alias("updated_at"),
        ts_literal(as_of).alias("loaded_at"),
        F.lit(STOREFRONT).alias("source_system"),
    )


def bronze_products(shop_products: DataFrame, as_of: _dt.datetime,
                    stored: DataFrame | None = None) -> DataFrame:
    """New bronze product rows, one per id (earliest fetch if an id repeats)."""
    src = shop_products.filter(F.col("id").isNotNull())
    first = keep_first(src, ["id"], ["fetched_at"])
    fresh = new_rows(first, stored, "id")
    return fresh.select(
        "id", "name", "description", "sku", "price", "sale_price", "cost_price", "quantity",
        "status", "type", "weight", "weight_unit", "unlimited_quantity", "with_tax",
        "is_taxable", "require_shipping",
        to_json_text(F.col("images")).alias("images"),
        to_json_text(F.col("categories")).alias("categories"),
        "options", "metadata_title", "metadata_description",
        parse_api_timestamp("created_at").alias("created_at"),
        parse_api_timestamp("updated_at").alias("updated_at"),
        ts_literal(as_of).alias("loaded_at"),
        F.lit(STOREFRONT).alias("source_system"),
    )
