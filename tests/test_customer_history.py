"""Customer history merged in parts, orders at their customer's version, and jobs on behaviour over time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporium.plans import behaviour, history
from emporium.plans.common import DEFAULT_AS_OF
from emporium.plans.gold import customer_history
from emporium.sources.files import new_warehouse, read_source
from helpers import assert_rows_match

CASES = {
    "products_bought_together": (behaviour.products_bought_together, behaviour.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "order_status_flow": (behaviour.order_status_flow, behaviour.ORDER_STATUS_FLOW_SQL),
    "customer_cohorts": (behaviour.customer_cohorts, behaviour.CUSTOMER_COHORTS_SQL),
    "erp_store_match": (behaviour.erp_store_match, behaviour.ERP_STORE_MATCH_SQL),
    "customer_history_merge": (history.customer_history_merge, history.CUSTOMER_HISTORY_MERGE_SQL),
    "customer_history_changes": (history.customer_history_changes, history.CUSTOMER_HISTORY_CHANGES_SQL),
    "orders_at_customer_version": (history.orders_at_customer_version, history.ORDERS_AT_CUSTOMER_VERSION_SQL),
}


@pytest.mark.parametrize("dataset", ("sf0.01", "odd"))
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, dataset, name):
    job, sql = CASES[name]
    source_dir = str(data_root / dataset)
    assert_rows_match(job(spark, source_dir), source_dir, sql)


def test_history_merged_in_parts_equals_one_build(spark, odd_dir):
    fetched = read_source(spark, odd_dir, "shop_customers")
    warehouse = new_warehouse(spark, "history")
    ends = [dt.datetime(2025, 2, 1), dt.datetime(2025, 7, 1), dt.datetime(2026, 1, 1), dt.datetime(2027, 1, 1)]
    for start, end in zip([dt.datetime(2000, 1, 1), *ends], ends):
        part = fetched.where((F.col("fetched_at") >= F.lit(start)) & (F.col("fetched_at") < F.lit(end)))
        history.merge_customer_batch(warehouse, part, DEFAULT_AS_OF)
        assert history.merge_customer_batch(warehouse, part, DEFAULT_AS_OF).count() == 0
    merged, built = history.read_history(warehouse), customer_history(spark, odd_dir)
    assert sorted(map(str, merged.collect())) == sorted(map(str, built.collect()))
