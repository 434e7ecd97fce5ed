"""Each query with reference SQL returns exactly the rows DuckDB computes from the same extracts."""

from __future__ import annotations

import pytest

from emporium.plans import checks, gold, intake, loads, operations, reports, runs
from emporium.streaming import ingest
from helpers import assert_rows_match

CASES = {
    "sales_overview": (reports.sales_overview, reports.SALES_OVERVIEW_SQL),
    "order_details_view": (reports.order_details_view, reports.ORDER_DETAILS_SQL),
    "product_performance_view": (reports.product_performance_view, reports.PRODUCT_PERFORMANCE_SQL),
    "customer_analysis": (reports.customer_analysis, reports.CUSTOMER_ANALYSIS_SQL),
    "sales_summary": (reports.sales_summary, reports.SALES_SUMMARY_SQL),
    "customer_metrics": (reports.customer_metrics, reports.CUSTOMER_METRICS_SQL),
    "daily_revenue": (reports.daily_revenue, reports.DAILY_REVENUE_SQL),
    "segment_counts": (reports.segment_counts, reports.SEGMENT_COUNTS_SQL),
    "city_sales": (reports.city_sales, reports.CITY_SALES_SQL),
    "revenue_growth": (reports.revenue_growth, reports.REVENUE_GROWTH_SQL),
    "sales_kpis": (reports.sales_kpis, reports.SALES_KPIS_SQL),
}


DATASETS = ("sf0.01", "odd")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, dataset, name):
    job, sql = CASES[name]
    source_dir = str(data_root / dataset)
    assert_rows_match(job(spark, source_dir), source_dir, sql)


STAR_CASES = {
    "bronze_orders_load": (loads.bronze_orders_load, loads.BRONZE_ORDERS_LOAD_SQL),
    "bronze_customers_load": (loads.bronze_customers_load, loads.BRONZE_CUSTOMERS_LOAD_SQL),
    "bronze_products_load": (loads.bronze_products_load, loads.BRONZE_PRODUCTS_LOAD_SQL),
    "quarantine_orders": (loads.quarantine_orders, loads.QUARANTINE_ORDERS_SQL),
    "quarantine_records": (loads.quarantine_records, loads.QUARANTINE_RECORDS_SQL),
    "silver_orders": (loads.silver_orders, loads.SILVER_ORDERS_SQL),
    "silver_customers": (loads.silver_customers, loads.SILVER_CUSTOMERS_SQL),
    "silver_products": (loads.silver_products, loads.SILVER_PRODUCTS_SQL),
    "silver_passthrough": (loads.silver_passthrough, loads.SILVER_PASSTHROUGH_SQL),
    "fact_orders_flat": (loads.fact_orders_flat, loads.FACT_ORDERS_FLAT_SQL),
    "filter_valid_orders": (loads.filter_valid_orders, loads.FILTER_VALID_ORDERS_SQL),
    "silver_orders_upsert": (loads.silver_orders_upsert, loads.SILVER_ORDERS_UPSERT_SQL),
    "reload_date": (loads.reload_date, loads.RELOAD_DATE_SQL),
    "dim_customers": (gold.dim_customers, gold.DIM_CUSTOMERS_SQL),
    "dim_products": (gold.dim_products, gold.DIM_PRODUCTS_SQL),
    "dim_payment_method": (gold.dim_payment_method, gold.DIM_PAYMENT_METHOD_SQL),
    "dim_shipping_method": (gold.dim_shipping_method, gold.DIM_SHIPPING_METHOD_SQL),
    "dim_date": (gold.dim_date, gold.DIM_DATE_SQL),
    "date_coverage": (gold.date_coverage, gold.DATE_COVERAGE_SQL),
    "orders_outside_calendar": (gold.orders_outside_calendar, gold.ORDERS_OUTSIDE_CALENDAR_SQL),
    "fact_orders": (gold.fact_orders, gold.FACT_ORDERS_SQL),
    "fact_order_items": (gold.fact_order_items, gold.FACT_ORDER_ITEMS_SQL),
    "gold_star_load": (gold.gold_star_load, gold.GOLD_STAR_LOAD_SQL),
    "product_sales": (reports.product_sales, reports.PRODUCT_SALES_SQL),
    "top_products": (reports.top_products, reports.TOP_PRODUCTS_SQL),
    "sales_by_customer": (reports.sales_by_customer, reports.SALES_BY_CUSTOMER_SQL),
    "daily_sales": (reports.daily_sales, reports.DAILY_SALES_SQL),
    "star_join_year_sales": (reports.star_join_year_sales, reports.STAR_JOIN_YEAR_SALES_SQL),
}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(STAR_CASES))
def test_layer_matches_reference_sql(spark, data_root, dataset, name):
    job, sql = STAR_CASES[name]
    source_dir = str(data_root / dataset)
    assert_rows_match(job(spark, source_dir), source_dir, sql)


OPERATION_CASES = {
    "request_stats": (operations.request_stats, operations.REQUEST_STATS_SQL),
    "run_alerts": (operations.run_alerts, operations.RUN_ALERTS_SQL),
    "update_watermark": (operations.update_watermark, operations.UPDATE_WATERMARK_SQL),
    "incremental_window": (operations.incremental_window, operations.INCREMENTAL_WINDOW_SQL),
    "rows_after_watermark": (operations.rows_after_watermark, operations.ROWS_AFTER_WATERMARK_SQL),
    "archive_expired": (operations.archive_expired, operations.ARCHIVE_EXPIRED_SQL),
    "change_feed": (operations.change_feed, operations.CHANGE_FEED_SQL),
    "cap_batch": (operations.cap_batch, operations.CAP_BATCH_SQL),
    "categorize_errors": (operations.categorize_errors, operations.CATEGORIZE_ERRORS_SQL),
    "error_summary": (operations.error_summary, operations.ERROR_SUMMARY_SQL),
    "list_dead_letters": (operations.list_dead_letters, operations.LIST_DEAD_LETTERS_SQL),
    "recent_errors": (operations.recent_errors, operations.RECENT_ERRORS_SQL),
    "duplicate_keys": (checks.duplicate_keys, checks.DUPLICATE_KEYS_SQL),
    "null_rate_metric": (checks.null_rate_metric, checks.NULL_RATE_METRIC_SQL),
    "configured_rules": (checks.configured_rules, checks.CONFIGURED_RULES_SQL),
    "check_constraints": (checks.check_constraints, checks.CHECK_CONSTRAINTS_SQL),
    "duplicate_rows": (checks.duplicate_rows, checks.DUPLICATE_ROWS_SQL),
    "latest_load_times": (checks.latest_load_times, checks.LATEST_LOAD_TIMES_SQL),
    "layer_freshness": (checks.layer_freshness, checks.LAYER_FRESHNESS_SQL),
    "warehouse_stats": (checks.warehouse_stats, checks.WAREHOUSE_STATS_SQL),
    "reconcile_layers": (checks.reconcile_layers, checks.RECONCILE_LAYERS_SQL),
    "apply_schema_mappings": (intake.apply_schema_mappings, intake.APPLY_SCHEMA_MAPPINGS_SQL),
    "silver_erp_orders": (intake.silver_erp_orders, intake.SILVER_ERP_ORDERS_SQL),
    "silver_erp_order_lines": (intake.silver_erp_order_lines, intake.SILVER_ERP_ORDER_LINES_SQL),
    "unify_sources": (intake.unify_sources, intake.UNIFY_SOURCES_SQL),
    "nest_order_lines": (intake.nest_order_lines, intake.NEST_ORDER_LINES_SQL),
    "erp_bronze_load": (intake.erp_bronze_load, intake.ERP_BRONZE_LOAD_SQL),
    "ingest_pages": (intake.ingest_pages, intake.INGEST_PAGES_SQL),
    "bronze_raw": (intake.bronze_raw, intake.BRONZE_RAW_SQL),
    "stream_ingest": (ingest.stream_ingest, loads.STREAM_INGEST_SQL),
    "export_dead_letters_json": (operations.export_dead_letters_json, operations.EXPORT_DEAD_LETTERS_JSON_SQL),
    "replay_dead_letters": (operations.replay_dead_letters, operations.REPLAY_DEAD_LETTERS_SQL),
    "batch_validation_report": (checks.batch_validation_report, checks.BATCH_VALIDATION_REPORT_SQL),
    "validate_contract": (checks.validate_contract, checks.VALIDATE_CONTRACT_SQL),
    "null_cells": (checks.null_cells, checks.NULL_CELLS_SQL),
    "profile": (checks.profile, checks.PROFILE_SQL),
    "schema_drift": (checks.schema_drift, checks.SCHEMA_DRIFT_SQL),
    "load_health": (operations.load_health, operations.LOAD_HEALTH_SQL),
    "late_arrivals": (operations.late_arrivals, operations.LATE_ARRIVALS_SQL),
    "dead_letter_age": (operations.dead_letter_age, operations.DEAD_LETTER_AGE_SQL),
    "quality_suite": (checks.quality_suite, checks.QUALITY_SUITE_SQL),
    "daily_etl_run": (runs.daily_etl_run, runs.DAILY_ETL_RUN_SQL),
    "publish_views": (runs.publish_views, runs.PUBLISH_VIEWS_SQL),
    "raw_etl_run": (runs.raw_etl_run, runs.RAW_ETL_RUN_SQL),
    "scd2_customers": (gold.scd2_customers, gold.SCD2_CUSTOMERS_SQL),
    "customer_as_of": (gold.customer_as_of, gold.CUSTOMER_AS_OF_SQL),
    "typed_page_orders": (intake.typed_page_orders, intake.TYPED_PAGE_ORDERS_SQL),
    "typed_page_products": (intake.typed_page_products, intake.TYPED_PAGE_PRODUCTS_SQL),
    "typed_page_customers": (intake.typed_page_customers, intake.TYPED_PAGE_CUSTOMERS_SQL),
    "validate_payloads": (checks.validate_payloads, checks.VALIDATE_PAYLOADS_SQL),
    "silver_orders_from_raw": (intake.silver_orders_from_raw, intake.SILVER_ORDERS_FROM_RAW_SQL),
}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(OPERATION_CASES))
def test_operation_matches_reference_sql(spark, data_root, dataset, name):
    job, sql = OPERATION_CASES[name]
    source_dir = str(data_root / dataset)
    assert_rows_match(job(spark, source_dir), source_dir, sql)
