"""Type 2 customer history and point-in-time lookups.

Every fetched customer row is cleaned like silver, then ordered per
customer by arrival. A row opens a new version when it is the customer's
first or when a tracked column (full name, email) differs null-safely from
the previous row; other rows only confirm the open version. Versions are
half-open ranges ``[effective_date, expiration_date)`` that tile time.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.times import END_OF_TIME, parse_api_timestamp, parse_iso_date, ts_literal
from emporium.operators.silver import clean_customers

TRACKED = ("full_name", "email")


def cleaned_customer_rows(shop_customers: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Every fetched customer row cleaned per row as silver cleans it, with its arrival keys."""
    typed = shop_customers.filter(F.col("id").isNotNull()).select(
        "*",
        F.col("fetched_at").alias("_fetched"),
        F.col("updated_at").alias("_updated_text"),
        F.col("email").alias("_email_text"),
    ).withColumns({
        "birthday": parse_iso_date("birthday"),
        "created_at": parse_api_timestamp("created_at"),
        "updated_at": parse_api_timestamp("updated_at"),
    })
    return clean_customers(typed, as_of, keep=("_fetched", "_updated_text", "_email_text"))


def scd2_history(rows: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Versions per customer from cleaned rows carrying arrival keys."""
    # Arrival order; rows that tie on it are ordered by the values a version
    # takes, so the history is the same on every run.
    order = [
        F.col("_fetched").asc(), F.col("_updated_text").asc_nulls_last(), F.col("_email_text").asc_nulls_last(),
        F.col("full_name").asc_nulls_last(), F.col("email").asc_nulls_last(), F.col("city").asc_nulls_last(),
    ]
    w = Window.partitionBy("customer_id").orderBy(*order)
    first = F.row_number().over(w) == 1
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.lag(F.col(c)).over(w).eqNullSafe(F.col(c))
    opens = rows.withColumn("_opens", first | changed).filter("_opens")
    v = Window.partitionBy("customer_id").orderBy(*order)
    versions = opens.select(
        "customer_id",
        F.row_number().over(v).cast("int").alias("version"),
        "full_name", "email", "city",
        F.col("_fetched").alias("effective_date"),
        F.lead("_fetched").over(v).alias("_next"),
    )
    return versions.select(
        "customer_id", "version", "full_name", "email", "city", "effective_date",
        F.coalesce(F.col("_next"), ts_literal(END_OF_TIME)).alias("expiration_date"),
        F.col("_next").isNull().alias("is_current"),
    )


def version_as_of(history: DataFrame, t: _dt.datetime) -> DataFrame:
    """The version of each customer valid at ``t`` (effective <= t < expiration)."""
    at = ts_literal(t)
    return history.filter((F.col("effective_date") <= at) & (at < F.col("expiration_date"))).drop("is_current")


def merged_versions(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Versions of the customers in ``rows`` from their current stored version on, as they are after the merge.

    ``rows`` are cleaned like :func:`cleaned_customer_rows` and come in fetch order from batch to batch. Rows
    fetched no later than the current version are known already. A version that was stored has ``was_stored``.
    """
    current = stored.where("is_current")
    open_since = current.select("customer_id", F.col("effective_date").alias("_since"), F.col("version").alias("_stored"))
    columns = ["customer_id", "full_name", "email", "city", "_fetched", "_updated_text", "_email_text"]
    met = rows.select(*columns).join(open_since, "customer_id", "left")
    fresh = met.where("_since IS NULL OR _fetched > _since").select(*columns)
    touched = current.join(fresh.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id", "full_name", "email", "city", F.col("effective_date").alias("_fetched"),
        F.lit(None).cast("string").alias("_updated_text"), F.lit(None).cast("string").alias("_email_text"))
    # The current version is the first row again, so versions are counted on from it.
    versions = scd2_history(touched.unionByName(fresh)).join(open_since, "customer_id", "left")
    return versions.withColumns({
        "version": (F.col("version") + F.coalesce("_stored", F.lit(1)) - 1).cast("int"),
        "was_stored": F.col("_stored").isNotNull() & (F.col("version") == 1),
    }).drop("_since", "_stored")


def version_changes(history: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Versions opened per month and tracked column, each customer's first version left out."""
    in_order = Window.partitionBy("customer_id").orderBy("version")
    differs = [F.when(~F.lag(c).over(in_order).eqNullSafe(F.col(c)), F.lit(c)) for c in tracked]
    changed = history.select("customer_id", "version", F.trunc(F.to_date("effective_date"), "month").alias("change_month"),
                             F.array_compact(F.array(*differs)).alias("columns")).where("version > 1")
    return changed.select("customer_id", "change_month", F.explode("columns").alias("changed_column")).groupBy(
        "change_month", "changed_column").agg(F.count(F.lit(1)).alias("versions_opened"), F.count_distinct("customer_id").alias("customers"))


def at_customer_version(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Every order with version, full_name, email and city of its customer at ``order_date``; null where there was none.

    Orders meet one row per customer and month, which holds the versions of that month and the one open
    before it. So an order never meets all versions of its customer, and Spark can split a busy customer's orders.
    """
    month = F.trunc(F.to_date("at"), "month").alias("month")
    version = F.struct("at", "version", "full_name", "email", "city")
    opened = history.withColumnRenamed("effective_date", "at").groupBy("customer_id", month).agg(
        F.array_sort(F.collect_list(version)).alias("opened"))
    ordered = orders.withColumnRenamed("order_date", "at").where("customer_id IS NOT NULL AND at IS NOT NULL").select("customer_id", month)
    months = ordered.distinct().join(opened, ["customer_id", "month"], "full_outer")
    before = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.try_element_at("opened", F.lit(-1)), ignorenulls=True).over(before)
    known = F.concat(F.array_compact(F.array(last)), F.coalesce("opened", F.array().cast(opened.schema["opened"].dataType)))
    lookup = months.select(F.col("customer_id").alias("_customer"), F.col("month").alias("_month"), known.alias("_versions"))
    same = (F.col("customer_id") == F.col("_customer")) & (F.trunc(F.to_date("order_date"), "month") == F.col("_month"))
    valid = F.filter("_versions", lambda v: v["at"] <= F.col("order_date"))
    return orders.join(lookup, same, "left").withColumn("_version", F.try_element_at(valid, F.lit(-1))).select(
        *orders.columns, *[F.col("_version")[c].alias(c) for c in ("version", "full_name", "email", "city")])
