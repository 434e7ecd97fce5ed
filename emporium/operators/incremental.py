"""Load watermarks, incremental extract windows and high-water-mark reads.

A watermark is one row per entity recording its last non-empty successful
load: when it ended, how many records it brought, how long it took and the
resulting rate. The next extract of an entity covers the time from the last
load minus a one-hour overlap (absorbed later by the insert-only loads) up to
the run's as-of time, or the last 30 days on a first run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.times import seconds_between, ts_literal

EXTRACT_ENTITIES = ("orders", "customers", "products", "erp_orders")


def load_rate(records, seconds) -> F.Column:
    """Records per second rounded half up to 2 places; 0 when the duration is <= 0."""
    records = F.col(records) if isinstance(records, str) else records
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    exact = records.cast("decimal(38,6)") / seconds.cast("decimal(38,6)")
    return F.when(seconds > 0, F.round(exact, 2).cast("double")).otherwise(F.lit(0.0))


def watermarks_from_runs(run_log: DataFrame) -> DataFrame:
    """Replay run metadata as watermark upserts: per entity, its latest qualifying run.

    Qualifying runs succeeded, ended, and loaded at least one record. Runs
    are applied in end-time order (ties: larger run id later); created_at
    keeps the end time of the entity's first qualifying run.
    """
    runs = run_log.filter(
        (F.col("status") == "success") & F.col("end_time").isNotNull() & (F.col("records_processed") > 0)
    )
    latest = F.max_by(
        F.struct("end_time", "start_time", "records_processed"), F.struct("end_time", "run_id")
    )
    per_entity = runs.groupBy(F.col("entity").alias("entity_name")).agg(
        latest.alias("_last"), F.min("end_time").alias("created_at")
    )
    duration = seconds_between(F.col("_last.start_time"), F.col("_last.end_time"))
    return per_entity.select(
        "entity_name",
        F.col("_last.end_time").alias("last_load_timestamp"),
        F.col("_last.records_processed").alias("records_loaded"),
        duration.alias("load_duration_seconds"),
        load_rate(F.col("_last.records_processed"), duration).alias("load_rate_records_per_sec"),
        "created_at",
        F.col("_last.end_time").alias("updated_at"),
    )


def watermark_update(spark: SparkSession, entity: str, loaded_at: _dt.datetime, records: int,
                     duration_seconds: float) -> DataFrame:
    """One watermark upsert row for a finished load (empty when nothing was loaded)."""
    row = spark.createDataFrame(
        [(entity, records, float(duration_seconds))], "entity_name string, records_loaded bigint, d double"
    ).filter(F.col("records_loaded") > 0)
    return row.select(
        "entity_name",
        ts_literal(loaded_at).alias("last_load_timestamp"),
        "records_loaded",
        F.col("d").alias("load_duration_seconds"),
        load_rate("records_loaded", "d").alias("load_rate_records_per_sec"),
        ts_literal(loaded_at).alias("created_at"),
        ts_literal(loaded_at).alias("updated_at"),
    )


def merge_watermarks(stored: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert by entity: updates replace stored rows but keep their created_at."""
    if stored is None:
        return updates
    kept = stored.join(updates.select("entity_name"), "entity_name", "left_anti")
    created = stored.select("entity_name", F.col("created_at").alias("_created"))
    merged = updates.join(created, "entity_name", "left").withColumn(
        "created_at", F.coalesce("_created", "created_at")
    ).drop("_created")
    return kept.unionByName(merged)


def incremental_windows(spark: SparkSession, watermarks: DataFrame, as_of: _dt.datetime,
                        entities=EXTRACT_ENTITIES, lookback_days: int = 30,
                        overlap: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """Per entity, the inclusive time range the next extract must cover."""
    wanted = spark.createDataFrame([(e,) for e in entities], "entity_name string")
    marks = watermarks.select("entity_name", "last_load_timestamp")
    joined = wanted.join(marks, "entity_name", "left")
    first_run = F.col("last_load_timestamp").isNull()
    start = F.when(first_run, ts_literal(as_of - _dt.timedelta(days=lookback_days))).otherwise(
        F.col("last_load_timestamp") - F.expr(f"INTERVAL {int(overlap.total_seconds())} SECONDS")
    )
    return joined.select(
        "entity_name",
        start.cast("timestamp_ntz").alias("window_start"),
        ts_literal(as_of).alias("window_end"),
        first_run.alias("first_run"),
    )


def rows_after(df: DataFrame, ts: F.Column, last_timestamp: _dt.datetime) -> DataFrame:
    """Rows whose time is strictly after the high-water mark (NULL times excluded)."""
    return df.filter(ts > ts_literal(last_timestamp))


def late_arrivals(first_arrivals: DataFrame, late_after: _dt.timedelta = _dt.timedelta(days=7)) -> DataFrame:
    """Per fetch month: orders first fetched, how many came later than ``late_after`` after their
    order time, their share, and the longest delay in whole days.

    ``first_arrivals`` holds one row per order with ``fetched_at`` and a typed ``created_at``;
    orders without an order time count as fetched but never as late.
    """
    delay = seconds_between(F.col("created_at"), F.col("fetched_at"))
    late = F.coalesce(delay > F.lit(late_after.total_seconds()), F.lit(False))
    return first_arrivals.groupBy(F.trunc(F.to_date("fetched_at"), "month").alias("fetch_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(late).alias("late_orders"),
        (F.count_if(late) / F.count(F.lit(1))).alias("late_share"),
        F.max(F.floor(delay / 86400)).cast("int").alias("max_delay_days"),
    )
