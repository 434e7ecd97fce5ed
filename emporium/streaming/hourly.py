"""Hourly sales kept current from the stream of fetched orders.

An order arrives again whenever it changes. A ledger holds what every version added to its hour and
what the next version took back, one folder per micro-batch; hourly sales are sums over it. A
batch that is replayed after a failure writes its folder again, and versions no newer than the known one add nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.bronze import ARRIVAL_ORDER, split_valid_orders
from emporium.operators.dedupe import keep_last
from emporium.functions.text import upper_stripped
from emporium.functions.times import parse_api_timestamp
from emporium.plans.loads import SILVER_ORDERS_UPSERT_SQL
from emporium.sources.files import Warehouse, new_warehouse, shared_work_dir
from emporium.streaming.ingest import order_stream

LEDGER, HOURLY = "order_sales_ledger", "hourly_sales"
MEASURES = ("orders", "sales", "completed_orders")


def order_contributions(batch: DataFrame) -> DataFrame:
    """What the latest version of each valid order in the batch adds to its hour: order_id, arrived, order_hour and the measures."""
    valid, _ = split_valid_orders(batch)
    latest = keep_last(valid, ["id"], list(ARRIVAL_ORDER), order_is_unique=True)
    completed = F.coalesce(upper_stripped("status") == "COMPLETED", F.lit(False)).cast("bigint")
    return latest.select(
        F.col("id").alias("order_id"), F.struct(*ARRIVAL_ORDER).alias("arrived"),
        F.date_trunc("hour", parse_api_timestamp("created_at")).cast("timestamp_ntz").alias("order_hour"),
        F.lit(1).cast("bigint").alias("orders"), F.col("total_amount").cast("decimal(28,2)").alias("sales"), completed.alias("completed_orders"))


def ledger_entries(batch: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """New versions of orders, and the negated entries of the versions that they replace."""
    new = order_contributions(batch)
    if ledger is None:
        return new
    known = ledger.where("orders > 0").join(new.select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(
        F.max(F.struct("arrived", "order_hour", *MEASURES)).alias("old"))
    newer = new.join(known, "order_id", "left").where("old IS NULL OR arrived > old.arrived")
    taken_back = newer.where("old IS NOT NULL").select(
        "order_id", "old.arrived", "old.order_hour", *[(-F.col("old")[m]).cast(new.schema[m].dataType).alias(m) for m in MEASURES])
    return newer.drop("old").unionByName(taken_back)


def update_hourly_sales(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Write the batch's ledger entries, then sum up the days that they touch again."""
    ledger = warehouse.read(LEDGER)
    others = None if ledger is None else ledger.where(F.col("batch") != batch_id).drop("batch")
    entries, _ = warehouse.stage(ledger_entries(batch, others))
    entries.write.mode("overwrite").parquet(f"{warehouse.path(LEDGER)}/batch={batch_id}")
    day = F.to_date("order_hour").alias("order_day")
    touched = entries.where("order_hour IS NOT NULL").select(day).distinct()
    sums = warehouse.read(LEDGER).select(day, "order_hour", *MEASURES).join(touched, "order_day", "left_semi").groupBy(
        "order_day", "order_hour").agg(*[F.sum(m).cast(entries.schema[m].dataType).alias(m) for m in MEASURES])
    warehouse.overwrite_partitions(HOURLY, sums.where("orders > 0"), "order_day", touched)


def start_hourly_sales(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint: str,
                       file_glob: str = "*.parquet", max_files_per_trigger: int | None = None):
    """Start or resume the stream over the landing folder; it stops once the files present are drained.

    One ledger belongs to one checkpoint folder, whose batch numbers name its parts.
    """
    stream = order_stream(spark, landing_dir, file_glob, max_files_per_trigger)
    return (stream.writeStream.foreachBatch(lambda batch, batch_id: update_hourly_sales(warehouse, batch, batch_id))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_hourly_sales(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(HOURLY).select("order_hour", *MEASURES)


def stream_hourly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams all fetched orders into an empty hourly table; returns the table."""
    warehouse = new_warehouse(spark, "hourly")
    checkpoint = f"{shared_work_dir(spark)}/hourly-checkpoint-{uuid.uuid4().hex}"
    start_hourly_sales(spark, source_dir, warehouse, checkpoint, file_glob="shop_orders.parquet").awaitTermination()
    return read_hourly_sales(warehouse)


# --- reference SQL (DuckDB) -----------------------------------------------------

STREAM_HOURLY_SALES_SQL = f"""
SELECT date_trunc('hour', order_date) AS order_hour, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS sales,
       count(*) FILTER (order_status = 'COMPLETED') AS completed_orders
FROM ({SILVER_ORDERS_UPSERT_SQL}) WHERE order_date IS NOT NULL GROUP BY 1
"""
