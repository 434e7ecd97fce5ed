"""Following records, orders, accounts and money: lineage, backlog, identities, late customer keys and profit."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporium.operators import dimensions, facts, identities
from emporium.plans import behaviour, gold, operations, reports, runs
from emporium.plans.common import DEFAULT_AS_OF, Layers
from emporium.plans.star import fill_customer_keys, read_fact_orders, write_fact_orders
from emporium.sources.files import new_warehouse, read_source
from helpers import assert_rows_match

CASES = {
    "order_backlog": (behaviour.order_backlog, behaviour.ORDER_BACKLOG_SQL),
    "record_lineage": (operations.record_lineage, operations.RECORD_LINEAGE_SQL),
    "profit_by_category": (reports.profit_by_category, reports.PROFIT_BY_CATEGORY_SQL),
    "late_customer_keys": (gold.late_customer_keys, gold.LATE_CUSTOMER_KEYS_SQL),
}


@pytest.mark.parametrize("dataset", ("sf0.01", "odd"))
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, dataset, name):
    job, sql = CASES[name]
    source_dir = str(data_root / dataset)
    assert_rows_match(job(spark, source_dir), source_dir, sql)


def smallest_by_walking(rows):
    """Person of each account, found by walking from account to account over equal contact details."""
    holders, contacts = {}, {}
    for r in rows:
        if r.id is None:
            continue
        email, code, mobile = ((getattr(r, c) or "").strip(" \t\n") for c in ("email", "mobile_code", "mobile"))
        mine = contacts.setdefault(r.id, set())
        mine |= {("email", email.lower())} if email else set()
        mine |= {(code, mobile, "mobile")} if code and mobile else set()
        for contact in mine:
            holders.setdefault(contact, set()).add(r.id)
    person = {}
    for start in sorted(contacts):
        waiting = [] if start in person else [start]
        while waiting:
            one = waiting.pop()
            if one not in person:
                person[one] = start
                waiting += [other for contact in contacts[one] for other in holders[contact]]
    sizes = {p: sum(q == p for q in person.values()) for p in set(person.values())}
    return {(i, p, sizes[p]) for i, p in person.items()}


@pytest.mark.parametrize("dataset", ("sf0.001", "odd"))
def test_identities_equal_a_plain_walk(spark, data_root, dataset):
    found = behaviour.customer_identities(spark, str(data_root / dataset)).collect()
    rows = read_source(spark, str(data_root / dataset), "shop_customers").collect()
    assert len(found) == len({r.customer_id for r in found})
    assert {tuple(r) for r in found} == smallest_by_walking(rows)


def test_a_long_chain_of_accounts_is_one_person(spark):
    # Made-up accounts: each shares its email with the one before and its number with the one after.
    order = [(7 * i) % 101 for i in range(101)]
    rows = [(i, f" P{n // 2}@Example.org\t" if i is not None else None, "+1", str((n + 1) // 2)) for n, i in enumerate(order)]
    rows += [(500, None, "+1", None), (501, " ", None, "3"), (None, "p1@example.org", "+1", "1")]
    customers = spark.createDataFrame(rows, "id long, email string, mobile_code string, mobile string")
    found = {r.customer_id: (r.person_id, r.accounts) for r in identities.persons(customers).collect()}
    assert found == {i: (0, 101) for i in range(101)} | {500: (500, 1), 501: (501, 1)}
    assert identities.persons(customers.limit(0)).count() == 0


def test_filling_customer_keys_changes_nothing_else(spark, odd_dir):
    layers = Layers(spark, odd_dir)
    warehouse = new_warehouse(spark, "late")
    customers, orders = layers.silver_customers, layers.silver_orders
    early = customers.where("customer_id % 2 = 0")
    warehouse.append("dim_customers", dimensions.dim_customers(early, DEFAULT_AS_OF))
    methods = dimensions.dim_payment_method(orders, DEFAULT_AS_OF), dimensions.dim_shipping_method(orders, DEFAULT_AS_OF)
    write_fact_orders(warehouse, facts.fact_orders(orders, warehouse.read("dim_customers"), *methods, DEFAULT_AS_OF))
    before = {r.order_id: r for r in read_fact_orders(warehouse).collect()}
    warehouse.append("dim_customers", dimensions.dim_customers(customers, DEFAULT_AS_OF, warehouse.read("dim_customers")))
    filled = {r.order_id: r.customer_key for r in fill_customer_keys(warehouse, orders).collect()}
    assert filled and all(before[i].customer_key is None for i in filled)
    after = read_fact_orders(warehouse).collect()
    assert len(after) == len(before)
    for row in after:
        old = before[row.order_id].asDict()
        assert row.asDict() == old | {"customer_key": filled.get(row.order_id, old["customer_key"])}
    assert fill_customer_keys(warehouse, orders).count() == 0


def test_lineage_adds_up(spark, odd_dir):
    traced = operations.record_lineage(spark, odd_dir)
    rows = read_source(spark, odd_dir, "shop_orders").count()
    assert traced.agg(F.sum("copies")).first()[0] == rows
    per_day = {r[0]: r[1] for r in traced.where("summary_date IS NOT NULL").groupBy("summary_date").count().collect()}
    assert per_day == {r.summary_date: r.total_orders for r in reports.sales_summary(spark, odd_dir).collect()}


def test_a_failed_stage_keeps_its_cause(spark, tmp_path):
    warehouse = new_warehouse(spark, "failing")
    report = {stage: status for stage, _, status in runs.run_daily_load(warehouse, str(tmp_path), dt.datetime(2026, 7, 1))}
    assert report["bronze_orders"] == "failed" and report["silver_orders"] == "skipped"
    errors = {r.stage: r.error_message for r in warehouse.read("stage_errors").collect()}
    assert "shop_orders" in errors["bronze_orders"]
