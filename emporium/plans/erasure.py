"""Erasure requests: removing customers from the landed extracts and from every stored layer."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.text import lower_stripped
from emporium.operators import erasure
from emporium.plans.common import DEFAULT_AS_OF
from emporium.plans.gold import customer_history
from emporium.plans.history import TABLE as HISTORY
from emporium.plans.runs import load_stages
from emporium.sources.files import Warehouse, read_source

LANDED = ("shop_customers", "shop_orders", "landed_pages", "dead_letters")
# Stored tables: customer column, columns to null (none: the whole row goes), and partition columns.
# Order facts point to dim_customers, so its rows stay, without anything that tells who it was.
STORED = {
    "bronze_customers": ("id", (), []),
    "silver_customers": ("customer_id", (), []),
    HISTORY: ("customer_id", (), []),
    "dim_customers": ("customer_id", ("full_name", "first_name", "last_name", "email", "mobile", "country", "city", "gender", "age_group"), []),
    "bronze_orders": ("customer_id", erasure.ORDER_DETAILS, []),
    "silver_orders": ("customer_id", (*erasure.ORDER_DETAILS[:3], "shipping_country", "shipping_city", "shipping_address_line",
                                      "shipping_postal_code", "notes"), ["order_month"]),
}


def erase_stored(warehouse: Warehouse, requests: DataFrame) -> None:
    """Erase the requested customers in every layer table that the warehouse holds."""
    for name, (key, details, partitions) in STORED.items():
        table = warehouse.read(name)
        if table is not None:
            left = erasure.without_details(table, key, requests, details) if details else erasure.without_rows(table, key, requests)
            warehouse.replace(name, left, partitions)


def blocked_customers(shop_customers: DataFrame) -> DataFrame:
    """Customers to erase: those with a row whose status is 'blocked'."""
    return shop_customers.where(lower_stripped("status") == "blocked").select(F.col("id").alias("customer_id")).distinct()


def erase_customer_data(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Erases blocked customers from copies of the landed tables and from the layers loaded from them; what was found for each.

    What can't be searched is listed in the table ``erasure_unsearched``.
    """
    warehouse = load_stages(spark, source_dir, as_of, ["dim_customers", "silver_orders"])
    warehouse.replace(HISTORY, customer_history(spark, source_dir, as_of))
    tables = {name: read_source(spark, source_dir, name) for name in LANDED}
    requests, _ = warehouse.stage(blocked_customers(tables["shop_customers"]))
    erased, found, unsearched = erasure.erase_customers(tables, requests)
    for name, table in erased.items():
        warehouse.replace(name, table)
    warehouse.replace("erasure_unsearched", unsearched)
    warehouse.replace("erasure_matches", found)
    erase_stored(warehouse, requests)
    return warehouse.read("erasure_matches")
