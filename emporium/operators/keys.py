"""Surrogate keys that stay stable across loads.

New rows get keys above every stored key. Numbering must not run in one
task (a global ``row_number``) and must not change when a task is retried
(``monotonically_increasing_id`` over a recomputed shuffle). So the new rows
are sorted by their business key into range partitions and checkpointed to
the shared checkpoint folder; each partition's offset comes from a per-
partition count (one row per partition, a bounded table), and a row's key is
``max stored key + partition offset + position in partition``. Stored rows are
never renumbered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.sources.files import shared_work_dir


def max_key(target: DataFrame | None, key: str) -> int:
    """Largest stored key, 0 for an empty or missing table."""
    if target is None:
        return 0
    value = target.agg(F.max(key)).first()[0]
    return int(value or 0)


def assign_keys(df: DataFrame, key: str, order_by: Sequence[str], start_after: int = 0) -> DataFrame:
    """Add ``key`` numbering ``df``'s rows ``start_after + 1 ...`` in ``order_by`` order.

    ``order_by`` must be unique per row (a business key) and ``df`` must be
    deterministic as a set of rows. Range bounds are fixed once, so every
    row lands in the same range partition however often it is recomputed;
    the sorted partitions are checkpointed, so positions are read from fixed
    files and a retried task sees exactly the same positions (the optimizer
    may drop a local sort whose order no later operator needs, so the order
    is materialised rather than relied on).
    """
    spark = df.sparkSession
    shared_work_dir(spark)
    # No fixed partition count: adaptive execution sizes the range partitions
    # to the data (a handful of rows makes one partition), and the checkpoint
    # then fixes them.
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    positioned = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    offsets = (
        positioned.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            "_part",
            (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
            .alias("_offset"),
        )
        .fillna(0, subset=["_offset"])
    )
    local_index = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    keyed = positioned.join(F.broadcast(offsets), "_part").withColumn(
        key, (F.lit(start_after) + F.col("_offset") + local_index + 1).cast("long")
    )
    return keyed.select(key, *df.columns)
