"""Jobs that learn from past orders."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import predictions
from emporium.plans.common import DEFAULT_AS_OF, Layers


def predict_reorders(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                     cutoff: _dt.datetime = _dt.datetime(2026, 3, 31)) -> DataFrame:
    """How likely each customer is to order again within 90 days of ``cutoff``, for retention campaigns."""
    return predictions.reorder_chances(Layers(spark, source_dir, as_of).silver_orders, cutoff)
