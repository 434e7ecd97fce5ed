"""Physical plans stay on the JVM and never pair tables row by row."""

from __future__ import annotations

import contextlib
import io

import pytest

from emporium.plans import checks, gold, intake, loads, operations, reports, runs
from emporium.plans.common import Layers

JOBS = {
    "sales_overview": reports.sales_overview, "order_details_view": reports.order_details_view,
    "customer_analysis": reports.customer_analysis, "sales_kpis": reports.sales_kpis,
    "revenue_growth": reports.revenue_growth, "top_products": reports.top_products,
    "sales_by_customer": reports.sales_by_customer, "daily_sales": reports.daily_sales,
    "star_join_year_sales": reports.star_join_year_sales, "fact_order_items": gold.fact_order_items,
    "customer_as_of": gold.customer_as_of, "warehouse_stats": checks.warehouse_stats,
    "latest_load_times": checks.latest_load_times, "layer_freshness": checks.layer_freshness,
    "reconcile_layers": checks.reconcile_layers, "check_constraints": checks.check_constraints,
    "duplicate_rows": checks.duplicate_rows, "profile": checks.profile, "approx_profile": checks.approx_profile,
    "schema_drift": checks.schema_drift, "typed_page_orders": intake.typed_page_orders,
    "nest_order_lines": intake.nest_order_lines, "unify_sources": intake.unify_sources,
    "change_feed": operations.change_feed, "run_alerts": operations.run_alerts,
    "error_summary": operations.error_summary, "filter_valid_orders": loads.filter_valid_orders,
    "late_arrivals": operations.late_arrivals,
}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas")


def physical_plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_row_pairing_or_python(spark, sf_dir, name):
    plan = physical_plan(JOBS[name](spark, sf_dir))
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name}: {found}"


def test_sales_overview_scan_is_pruned_and_filtered(spark, sf_dir):
    plan = physical_plan(reports.sales_overview(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(id), IsNotNull(customer_id), IsNotNull(total_amount)]" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and all("notes" not in line and "shipping_address" not in line for line in read_schema)


def test_record_hook_is_the_only_python(spark, sf_dir):
    plan = physical_plan(runs.map_records(spark, sf_dir))
    assert "MapInArrow" in plan


def test_profit_levels_keep_no_sets_of_orders(spark, sf_dir):
    # Each level would hold every order id in memory.
    assert "distinct" not in physical_plan(reports.profit_by_category(spark, sf_dir))


def test_silver_load_parses_each_address_once(spark, sf_dir):
    assert physical_plan(Layers(spark, sf_dir).silver_orders).count("from_json(") == 1
