"""Gold dimensions: customers, products, calendar, payment and shipping methods.

Customer and product loads are insert-only: a silver row whose business key
has no current version is appended as a new current version; existing
versions are never closed or changed (full type 2 history lives in
:mod:`emporium.operators.history`). Keys come from
:func:`emporium.operators.keys.assign_keys`, so reloads never renumber.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.times import END_OF_TIME, date_key, date_literal, ts_literal
from emporium.operators.dedupe import new_rows
from emporium.operators.keys import assign_keys, max_key

DIM_CUSTOMER_COLUMNS = (
    "customer_id", "full_name", "first_name", "last_name", "email", "mobile", "country", "city",
    "gender", "age_group", "customer_status", "registration_date", "last_updated",
)
DIM_PRODUCT_COLUMNS = (
    "product_id", "product_name", "product_description", "product_type", "product_status", "sku",
    "regular_price", "sale_price", "discount_percentage", "weight", "weight_unit", "is_active",
    "is_taxable", "requires_shipping",
)


def _validity(as_of: _dt.datetime) -> list[F.Column]:
    now = ts_literal(as_of)
    return [
        now.alias("effective_date"),
        ts_literal(END_OF_TIME).alias("expiration_date"),
        F.lit(True).alias("is_current"),
        now.alias("created_at"),
        now.alias("updated_at"),
    ]


def _current(stored: DataFrame | None) -> DataFrame | None:
    return None if stored is None else stored.filter("is_current")


def dim_customers(silver_customers: DataFrame, as_of: _dt.datetime, stored: DataFrame | None = None) -> DataFrame:
    """New current customer versions for ids with no current row."""
    fresh = new_rows(silver_customers, _current(stored), "customer_id")
    rows = fresh.select(*DIM_CUSTOMER_COLUMNS, *_validity(as_of))
    return assign_keys(rows, "customer_key", ["customer_id"], max_key(stored, "customer_key"))


def dim_products(silver_products: DataFrame, as_of: _dt.datetime, stored: DataFrame | None = None) -> DataFrame:
    fresh = new_rows(silver_products, _current(stored), "product_id")
    rows = fresh.select(*DIM_PRODUCT_COLUMNS, F.lit("General").alias("category"), *_validity(as_of))
    return assign_keys(rows, "product_key", ["product_id"], max_key(stored, "product_key"))


def calendar(spark: SparkSession, start_year: int = 2020, end_year: int = 2030) -> DataFrame:
    """One row per day from Jan 1 of ``start_year`` to Dec 31 of ``end_year``.

    Days are generated by a distributed ``range``; nothing passes through the driver.
    """
    first = _dt.date(start_year, 1, 1)
    n_days = (_dt.date(end_year, 12, 31) - first).days + 1
    d = F.date_add(date_literal(first), F.col("id").cast("int"))
    days = spark.range(n_days).select(d.alias("full_date"))
    dow = F.dayofweek("full_date")  # Sunday = 1 ... Saturday = 7
    iso_dow = ((dow + 5) % 7 + 1).cast("int")  # Monday = 1 ... Sunday = 7
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        iso_dow.alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.dayofmonth("full_date").alias("day_of_month"),
        F.dayofyear("full_date").alias("day_of_year"),
        F.weekofyear("full_date").alias("week_of_year"),
        F.month("full_date").alias("month_number"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
        (iso_dow >= 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        F.year("full_date").alias("fiscal_year"),
        F.quarter("full_date").alias("fiscal_quarter"),
    )


def dim_date(spark: SparkSession, start_year: int = 2020, end_year: int = 2030,
             stored: DataFrame | None = None) -> DataFrame:
    """The calendar, or no rows when the stored dimension is already populated."""
    days = calendar(spark, start_year, end_year)
    if stored is not None and not stored.isEmpty():
        return days.limit(0)
    return days


def _method_dimension(silver_orders: DataFrame, column: str, prefix: str, kind: str,
                      as_of: _dt.datetime, stored: DataFrame | None) -> DataFrame:
    name_col = f"{prefix}_method_name"
    names = (
        silver_orders.select(F.col(column).alias(name_col))
        .filter(F.col(name_col).isNotNull())
        .distinct()
    )
    fresh = new_rows(names, stored, name_col)
    rows = fresh.select(
        name_col,
        F.lit(kind).alias(f"{prefix}_type"),
        F.lit(True).alias("is_active"),
        ts_literal(as_of).alias("created_at"),
    )
    key = f"{prefix}_method_key"
    return assign_keys(rows, key, [name_col], max_key(stored, key))


def dim_payment_method(silver_orders: DataFrame, as_of: _dt.datetime, stored: DataFrame | None = None) -> DataFrame:
    return _method_dimension(silver_orders, "payment_method", "payment", "Online", as_of, stored)


def dim_shipping_method(silver_orders: DataFrame, as_of: _dt.datetime, stored: DataFrame | None = None) -> DataFrame:
    return _method_dimension(silver_orders, "shipping_method", "shipping", "Standard", as_of, stored)
