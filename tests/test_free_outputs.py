"""Queries whose output is not fixed by SQL, checked against brute-force versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from emporium.plans import checks, intake, runs
from emporium.sources.files import read_source


def test_approx_profile_within_five_percent(spark, sf_dir):
    orders = read_source(spark, sf_dir, "shop_orders")
    estimates = {r.column_name: r for r in checks.approx_profile(spark, sf_dir).collect()}
    assert set(estimates) == set(orders.columns)
    for f in orders.schema.fields:
        c = F.col(f.name)
        exact_distinct = orders.filter(c.isNotNull()).select(f.name).distinct().count()
        exact_nulls = orders.filter(c.isNull()).count()
        row = estimates[f.name]
        assert row.null_count == exact_nulls
        assert row.data_type == f.dataType.simpleString()
        assert abs(row.approx_distinct - exact_distinct) <= 0.05 * max(exact_distinct, 1), f.name


def test_split_documents_match_brute_force(spark, odd_dir):
    headers = intake.split_order_documents(spark, odd_dir).collect()
    reads = read_source(spark, odd_dir, "erp_orders")
    lines = read_source(spark, odd_dir, "erp_order_lines").distinct()
    expected_headers = reads.filter(F.col("fetch_error").isNull()).distinct().count()
    assert len(headers) == expected_headers
    per_order = {r.order_id: r["count"] for r in lines.groupBy("order_id").count().collect()}
    assert all(h.line_count == per_order.get(h.order_id, 0) for h in headers)


def test_create_layers_reports_required_tables(spark, sf_dir):
    report = {(r.layer, r.table_name): r.exists for r in runs.create_layers(spark, sf_dir).collect()}
    assert len(report) == 9 and all(report.values())
