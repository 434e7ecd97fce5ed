"""Where fetched order records went: stored, passed over for an earlier record, or rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.times import parse_api_timestamp
from emporium.operators.bronze import ARRIVAL_ORDER, ORDER_REQUIRED_NON_NULL, split_valid_orders


def record_outcomes(shop_orders: DataFrame) -> DataFrame:
    """One row per fetched record (arrival slot) with its outcome, the record stored for its order, and its sales day.

    The stored record of an order is its first valid arrival, as the bronze load chooses it.
    """
    records = shop_orders.groupBy(*ARRIVAL_ORDER).agg(
        F.count(F.lit(1)).alias("copies"), F.any_value("id").alias("order_id"), F.any_value("created_at").alias("_created"),
        *[F.any_value(c).alias(f"_{c}") for c in ORDER_REQUIRED_NON_NULL])
    passes = F.lit(True)
    for c in ORDER_REQUIRED_NON_NULL:
        passes = passes & F.col(f"_{c}").isNotNull()
    valid, _ = split_valid_orders(shop_orders)
    stored = valid.groupBy(F.col("id").alias("_stored_id")).agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("_stored"))
    # Rejected records have no key to join on, so they take no part in the join.
    met = records.withColumn("_key", F.when(passes, F.col("order_id"))).join(stored, F.col("_key") == F.col("_stored_id"), "left")
    loaded = F.col("_stored") == F.struct(*ARRIVAL_ORDER)
    return met.select(
        *ARRIVAL_ORDER, "copies", "order_id",
        F.when(F.col("_key").isNull(), "rejected").when(loaded, "loaded").otherwise("passed_over").alias("outcome"),
        *[F.col("_stored")[c].alias(f"stored_{c}") for c in ARRIVAL_ORDER],
        F.when(loaded, F.to_date(parse_api_timestamp("_created"))).alias("summary_date"))
