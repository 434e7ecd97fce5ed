"""Erasing the personal data of customers who asked for it, from landed and from stored tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from emporium.functions import json as J
from emporium.functions.erasing import customers_on_page, without_customers
from emporium.sources.files import scratch_table

ORDER_DETAILS = ("customer_name", "customer_email", "customer_mobile", "shipping_address", "notes")


@F.pandas_udf(ArrayType(LongType()))
def _customers_on_pages(bodies: pd.Series, entities: pd.Series) -> pd.Series:
    return pd.Series([customers_on_page(b, e) for b, e in zip(bodies, entities)], dtype=object)


@F.pandas_udf(StringType())
def _pages_without(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for bodies, entities, ids in batches:
        yield pd.Series([without_customers(b, e, {int(i) for i in found}) for b, e, found in zip(bodies, entities, ids)], dtype=object)


def _sent_id(record: Column, path: str) -> Column:
    """An id in JSON text, sent as an integer or as text of digits."""
    text = J.string_at(record, path)
    return F.coalesce(J.integer_at(record, path, "record"), F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint")))


def letter_customers(letters: DataFrame) -> DataFrame:
    """letter_id and customer_id of the customers whom the records of dead letters name."""
    record = J.parse(F.col("record"))
    own = F.when(F.col("entity_type") == "customers", _sent_id(record, "$.id"))
    named = F.array_distinct(F.array_compact(F.array(_sent_id(record, "$.customer_id"), own)))
    return letters.select("letter_id", F.explode(named).alias("customer_id"))


def without_rows(table: DataFrame, key: str, requests: DataFrame) -> DataFrame:
    return table.join(requests.select(F.col("customer_id").alias(key)), key, "left_anti").select(*table.columns)


def without_details(table: DataFrame, key: str, requests: DataFrame, details: Sequence[str]) -> DataFrame:
    """``table`` with the columns ``details`` null in the rows of the requested customers."""
    asked = requests.select(F.col("customer_id").alias("_asked"))
    met = table.join(asked, F.col(key) == F.col("_asked"), "left")
    return met.select(*[F.when(F.col("_asked").isNull(), F.col(c)).alias(c) if c in details else c for c in table.columns])


def erase_customers(tables: Mapping[str, DataFrame], requests: DataFrame) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """The landed tables without the customers in ``requests`` (distinct customer_id), what was found, and what can't be searched.

    ``tables`` holds shop_customers, shop_orders, landed_pages and dead_letters. Found are the rows (on pages:
    the records) of each requested customer and table. Pages and dead letters that are no valid JSON are listed
    by table and key and stay as they are. Erasing twice leaves the same tables as erasing once.
    """
    customers, orders, pages, letters = (tables[t] for t in ("shop_customers", "shop_orders", "landed_pages", "dead_letters"))
    page = F.sha2(F.concat_ws(":", "entity", "body"), 256)
    # Pages are few rows with much text: they are spread over all tasks, and their text is searched only once.
    pages = pages.repartition("run_id", "page")
    read = scratch_table(pages.select("run_id", "page", page.alias("_page"), _customers_on_pages("body", "entity").alias("_ids")), "page-customers")
    on_pages = read.select("_page", F.explode("_ids").alias("customer_id")).join(requests, "customer_id")
    in_letters = scratch_table(letter_customers(letters).join(requests, "customer_id"), "letter-customers")

    # A page holds a bounded number of records, so its ids fit in one row.
    asked = on_pages.groupBy("_page").agg(F.collect_set("customer_id").alias("_asked"))
    met = pages.withColumn("_page", page).join(asked, "_page", "left")
    edited = met.where("_asked IS NOT NULL").withColumn("body", _pages_without("body", "entity", "_asked"))
    erased = {
        "shop_customers": without_rows(customers, "id", requests),
        "shop_orders": without_details(orders, "customer_id", requests, ORDER_DETAILS),
        "landed_pages": edited.unionByName(met.where("_asked IS NULL")).select(*pages.columns),
        "dead_letters": letters.join(in_letters.select("letter_id").distinct().withColumn("_asked", F.lit(True)), "letter_id", "left").select(
            *[F.when(F.col("_asked").isNull(), F.col(c)).alias(c) if c in ("record", "traceback") else c for c in letters.columns]),
    }
    places = {"shop_customers": customers.select(F.col("id").alias("customer_id")), "shop_orders": orders.select("customer_id"),
              "landed_pages": on_pages.select("customer_id"), "dead_letters": in_letters.select("customer_id")}
    found = [rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("matches")).join(requests, "customer_id").select(
        "customer_id", F.lit(name).alias("table_name"), "matches") for name, rows in places.items()]
    unread = read.where("_ids IS NULL").select(F.lit("landed_pages").alias("table_name"), F.concat_ws("/", "run_id", "page").alias("key")).unionByName(
        letters.where(F.col("record").isNotNull() & J.parse(F.col("record")).isNull()).select(
            F.lit("dead_letters").alias("table_name"), F.col("letter_id").cast("string").alias("key")))
    return erased, reduce(DataFrame.unionByName, found), unread
