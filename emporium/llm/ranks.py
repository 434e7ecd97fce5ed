"""Running totals over groups that may hold most of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slices of a group, each summed up by itself; a hot group is spread over as many tasks.
SLICES = 256


def total_before(df: DataFrame, group: Sequence[str], order: Sequence[str], amount: Column, name: str,
                 seed: int = 0) -> DataFrame:
    """Adds ``name``: the total ``amount`` of the rows of the same group that come before a row.

    Rows are in a random order that ``seed`` and the columns of ``order`` fix:
    by hashed slice, then by hash. A slice starts at the total of the slices before it.
    ``df`` is read twice and must give the same rows each time; ``group`` must hold no null.
    """
    mixed = F.xxhash64(F.lit(seed), *order)
    sliced = df.withColumns({"_slice": F.pmod(mixed, F.lit(SLICES)), "_mixed": mixed, "_amount": amount})
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy(*group, "_slice").agg(F.sum("_amount").alias("_total"))
    starts = starts.select(*group, "_slice", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    inside = (Window.partitionBy(*group, "_slice").orderBy("_mixed", *order).rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(F.sum("_amount").over(inside), F.lit(0))
    counted = sliced.withColumn("_before", before).join(starts, [*group, "_slice"])
    return counted.select(*df.columns, (F.col("_start") + F.col("_before")).alias(name))
