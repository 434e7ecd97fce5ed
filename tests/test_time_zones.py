"""Results do not depend on the session time zone: every time is wall-clock (timestamp_ntz)."""

from __future__ import annotations

import pytest

from emporium.plans import gold, loads, operations
from helpers import assert_rows_match

CASES = {
    "bronze_orders_load": (loads.bronze_orders_load, loads.BRONZE_ORDERS_LOAD_SQL),
    "quarantine_orders": (loads.quarantine_orders, loads.QUARANTINE_ORDERS_SQL),
    "scd2_customers": (gold.scd2_customers, gold.SCD2_CUSTOMERS_SQL),
    "update_watermark": (operations.update_watermark, operations.UPDATE_WATERMARK_SQL),
    "late_arrivals": (operations.late_arrivals, operations.LATE_ARRIVALS_SQL),
}


@pytest.fixture
def daylight_saving_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_rows_in_another_time_zone(spark, sf_dir, daylight_saving_zone, name):
    job, sql = CASES[name]
    assert_rows_match(job(spark, sf_dir), sf_dir, sql)
