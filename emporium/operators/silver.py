"""Silver: cleaned, renamed and enriched storefront tables.

Every function takes bronze rows (and optionally the stored silver table) and
returns the new silver rows. Cleaning is column expressions only, so each
table is one projection fused into whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.commerce import age_group, discount_percentage, is_active_status, profit_margin
from emporium.functions.json import json_array_length_or_zero
from emporium.functions.text import full_name, lower_stripped, upper_stripped
from emporium.functions.times import ts_literal
from emporium.operators.dedupe import new_rows

ADDRESS_SCHEMA = "address string, city string, country string, postal_code string"

SILVER_ORDER_COLUMNS = (
    "order_id", "reference_id", "order_status", "order_date", "customer_id", "customer_name",
    "customer_email", "customer_mobile", "payment_method", "shipping_method", "shipping_country",
    "shipping_city", "shipping_address_line", "shipping_postal_code", "subtotal_amount",
    "discount_amount", "tax_amount", "total_amount", "shipping_cost", "currency", "coupon_code",
    "notes", "items_count", "created_at", "updated_at", "processed_at",
)


def clean_orders(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Bronze order rows -> silver order rows (no key filtering)."""
    # A column of its own, so that each address is parsed once and not for every field.
    address = F.col("_address")
    return bronze.withColumn("_address", F.from_json("shipping_address", ADDRESS_SCHEMA)).select(
        F.col("id").alias("order_id"),
        "reference_id",
        upper_stripped("status").alias("order_status"),
        F.col("created_at").alias("order_date"),
        "customer_id", "customer_name", "customer_email", "customer_mobile",
        "payment_method", "shipping_method",
        address.getField("country").alias("shipping_country"),
        address.getField("city").alias("shipping_city"),
        address.getField("address").alias("shipping_address_line"),
        address.getField("postal_code").alias("shipping_postal_code"),
        F.col("amount").alias("subtotal_amount"),
        "discount_amount", "tax_amount", "total_amount", "shipping_cost", "currency",
        "coupon_code", "notes",
        json_array_length_or_zero(F.col("items")).cast("int").alias("items_count"),
        "created_at", "updated_at",
        ts_literal(as_of).alias("processed_at"),
    )


def silver_orders(bronze: DataFrame, as_of: _dt.datetime, stored: DataFrame | None = None) -> DataFrame:
    """New silver orders: bronze ids not yet in silver, cleaned."""
    fresh = new_rows(bronze, stored, "id", "order_id")
    return clean_orders(fresh, as_of)


def clean_customers(bronze: DataFrame, as_of: _dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze customer rows -> silver customer rows; ``keep`` carries extra columns along."""
    return bronze.select(
        F.col("id").alias("customer_id"),
        full_name("first_name", "last_name").alias("full_name"),
        "first_name", "last_name",
        lower_stripped("email").alias("email"),
        "mobile", "mobile_code", "country", "city",
        upper_stripped("gender").alias("gender"),
        "birthday",
        age_group("birthday", as_of.date()).alias("age_group"),
        F.col("status").alias("customer_status"),
        F.col("avatar").alias("avatar_url"),
        F.col("created_at").alias("registration_date"),
        F.col("updated_at").alias("last_updated"),
        ts_literal(as_of).alias("processed_at"),
        *keep,
    )


def silver_customers(bronze: DataFrame, as_of: _dt.datetime, stored: DataFrame | None = None) -> DataFrame:
    fresh = new_rows(bronze, stored, "id", "customer_id")
    return clean_customers(fresh, as_of)


def clean_products(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    status = upper_stripped("status")
    return bronze.select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("description").alias("product_description"),
        F.col("type").alias("product_type"),
        status.alias("product_status"),
        F.col("price").alias("regular_price"),
        "sale_price", "cost_price",
        profit_margin("price", "cost_price").alias("profit_margin"),
        discount_percentage("price", "sale_price").alias("discount_percentage"),
        "sku",
        F.col("quantity").alias("quantity_available"),
        F.col("unlimited_quantity").alias("is_unlimited"),
        is_active_status("status").alias("is_active"),
        "weight", "weight_unit", "with_tax", "is_taxable",
        F.col("require_shipping").alias("requires_shipping"),
        F.col("metadata_title").alias("meta_title"),
        F.col("metadata_description").alias("meta_description"),
        "created_at", "updated_at",
        ts_literal(as_of).alias("processed_at"),
    )


def silver_products(bronze: DataFrame, as_of: _dt.datetime, stored: DataFrame | None = None) -> DataFrame:
    fresh = new_rows(bronze, stored, "id", "product_id")
    return clean_products(fresh, as_of)


def passthrough(bronze: DataFrame, entity: str, as_of: _dt.datetime,
                stored: DataFrame | None = None) -> DataFrame:
    """Copy new bronze rows to silver uncleaned, mapping bronze times to silver times."""
    now = ts_literal(as_of)
    if entity == "orders":
        fresh = new_rows(bronze, stored, "id", "order_id")
        return fresh.select(
            F.col("id").alias("order_id"), "status", "customer_id", "amount", "currency",
            "payment_method", F.col("created_at").alias("order_date"),
            F.col("loaded_at").alias("created_at"), now.alias("updated_at"),
        )
    if entity == "customers":
        fresh = new_rows(bronze, stored, "id", "customer_id")
        return fresh.select(
            F.col("id").alias("customer_id"), "first_name", "last_name",
            F.concat_ws(" ", "first_name", "last_name").alias("full_name"), "email", "status",
            F.col("created_at").alias("registration_date"),
            F.col("loaded_at").alias("created_at"), now.alias("updated_at"),
        )
    if entity == "products":
        fresh = new_rows(bronze, stored, "id", "product_id")
        return fresh.select(
            F.col("id").alias("product_id"), F.col("name").alias("product_name"), "sku",
            "price", "quantity", "status", F.col("created_at").alias("product_created_at"),
            F.col("loaded_at").alias("created_at"), now.alias("updated_at"),
        )
    raise ValueError(f"unknown entity: {entity!r}")
