"""Table maintenance: upserts, date reloads, archiving, change feeds and capped batches."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.times import parse_api_timestamp, ts_literal
from emporium.operators.bronze import ARRIVAL_ORDER, project_orders, split_valid_orders
from emporium.operators.dedupe import keep_last
from emporium.operators.incremental import rows_after
from emporium.operators.silver import clean_orders

UPSERT_ORDER_COLUMNS = (
    "order_id", "order_status", "order_date", "customer_id", "subtotal_amount", "total_amount",
    "currency", "items_count", "updated_at", "merged_at",
)


def merge_upsert(target: DataFrame | None, updates: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """MERGE semantics: matched rows replaced by updates, new rows inserted, others kept."""
    if target is None:
        return updates
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def latest_order_versions(shop_orders: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Latest arrival of each valid order id, cleaned as silver cleans bronze, with merged_at."""
    good, _ = split_valid_orders(shop_orders)
    latest = keep_last(good, ["id"], list(ARRIVAL_ORDER), order_is_unique=True)
    cleaned = clean_orders(project_orders(latest, as_of), as_of)
    return cleaned.withColumn("merged_at", ts_literal(as_of)).select(*UPSERT_ORDER_COLUMNS)


def upsert_orders(stored: DataFrame | None, batch: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Merge a batch of fetched order rows into the upserted silver table (whole-table form)."""
    return merge_upsert(stored, latest_order_versions(batch, as_of), "order_id")


def touched_partitions(stored: DataFrame, updates: DataFrame, key: str, partition_col: str) -> DataFrame:
    """Partition values an upsert must rewrite: the updates' own, plus those holding a matched key.

    Only the key and partition columns of the stored table are read.
    """
    own = updates.select(partition_col)
    matched = stored.select(key, partition_col).join(updates.select(key), key, "left_semi").select(partition_col)
    return own.unionByName(matched).distinct()


def merged_partitions(stored: DataFrame, updates: DataFrame, key: str, partition_col: str) -> DataFrame:
    """New content of the touched partitions: their unmatched stored rows plus the updates."""
    touched = touched_partitions(stored, updates, key, partition_col).withColumnRenamed(partition_col, "_touched")
    # NULL is a partition value too (rows without an order date), so compare NULL-safely.
    in_touched = stored.join(touched, stored[partition_col].eqNullSafe(touched["_touched"]), "left_semi")
    kept = in_touched.join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates.select(*stored.columns))


def order_day_partition(order_date: F.Column) -> F.Column:
    """Monthly partition value (yyyymm) of silver orders."""
    return (F.year(order_date) * 100 + F.month(order_date)).cast("int")


def reload_partition_rows(stored: DataFrame, reloaded_day: DataFrame, day: _dt.date) -> DataFrame:
    """Full content of the day's monthly partition: its other days as stored plus the reloaded day."""
    month = day.year * 100 + day.month
    others = stored.filter(
        (F.col("order_month") == month) & (F.to_date("order_date") != F.lit(day.isoformat()).cast("date"))
    )
    return others.unionByName(reloaded_day.withColumn("order_month", F.lit(month)))


def archive_split(rows: DataFrame, ts: str, cutoff: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(old rows, live rows) around a cutoff; NULL times stay live."""
    old = F.coalesce(F.col(ts) < ts_literal(cutoff), F.lit(False))
    return rows.filter(old), rows.filter(~old)


def outcome_counts(rows: DataFrame, ts: str, cutoff: _dt.datetime, table: str,
                   old_label: str, live_label: str) -> DataFrame:
    """Two rows (table, outcome, rows) counting rows before and not before the cutoff."""
    old = F.coalesce(F.col(ts) < ts_literal(cutoff), F.lit(False))
    one = rows.agg(F.count_if(old).alias("o"), F.count_if(~old).alias("l"))
    return one.select(F.explode(F.array(
        F.struct(F.lit(table).alias("table_name"), F.lit(old_label).alias("outcome"), F.col("o").alias("rows")),
        F.struct(F.lit(table).alias("table_name"), F.lit(live_label).alias("outcome"), F.col("l").alias("rows")),
    )).alias("r")).select(
        F.col("r.table_name").alias("table_name"), F.col("r.outcome").alias("outcome"),
        F.col("r.rows").cast("long").alias("rows"),
    )


def snapshot(orders: DataFrame, t: _dt.datetime) -> DataFrame:
    """Latest fetched row per non-null id among rows fetched before ``t``."""
    before = orders.filter((F.col("fetched_at") < ts_literal(t)) & F.col("id").isNotNull())
    return keep_last(before, ["id"], list(ARRIVAL_ORDER), order_is_unique=True)


def change_feed(orders: DataFrame, t1: _dt.datetime, t2: _dt.datetime) -> DataFrame:
    """Ids inserted or updated between the snapshots at t1 and t2 (null-safe row comparison)."""
    compared = [c for c in orders.columns if c not in (*ARRIVAL_ORDER, "id")]
    old = snapshot(orders, t1).select("id", F.struct(*compared).alias("_old"))
    new = snapshot(orders, t2)
    joined = new.join(old, "id", "left")
    same = F.col("_old").eqNullSafe(F.struct(*[F.col(c) for c in compared]))
    change = F.when(F.col("_old").isNull(), "insert").when(~same, "update")
    return joined.select("id", change.alias("change_type"), "status", "total_amount", "updated_at",
                         "fetched_at").filter(F.col("change_type").isNotNull())


def cap_batch(orders: DataFrame, n: int = 1000, offset: int = 0) -> DataFrame:
    """The first ``n`` fetched rows in arrival order after ``offset`` (a distributed top-n)."""
    order = [F.col(c).asc() for c in ARRIVAL_ORDER]
    top = orders.orderBy(*order).offset(offset).limit(n) if offset else orders.orderBy(*order).limit(n)
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) + offset).cast("int").alias("seq"),
        "id", "fetched_at", "page", "pos",
    )


def rows_updated_after(orders: DataFrame, last_timestamp: _dt.datetime) -> DataFrame:
    """Fetched rows whose parsed updated_at is strictly after the mark; copies of an arrival slot count once."""
    updated = parse_api_timestamp("updated_at")
    late = rows_after(orders, updated, last_timestamp).select(
        "id", "status", updated.alias("updated_at"), *ARRIVAL_ORDER
    )
    return late.dropDuplicates()
