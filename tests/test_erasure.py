"""Erased customers leave no trace, and nothing else changes."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from emporium.functions.erasing import customers_on_page, without_customers
from emporium.operators.erasure import ORDER_DETAILS, erase_customers
from emporium.plans import erasure
from emporium.plans.runs import load_stages
from emporium.plans.common import DEFAULT_AS_OF
from emporium.sources.files import read_source


def test_only_the_named_customers_leave_a_page():
    # Made-up pages.
    page = '{"data": [ {"id": 1, "n": 5.0}, {"id":"2"},{"id": 3.0}, 7 , {"id": true}], "more" : 1e2}'
    assert customers_on_page(page, "customers") == [1, 2]
    assert without_customers(page, "customers", {2}) == '{"data": [ {"id": 1, "n": 5.0},{"id": 3.0},7,{"id": true}], "more" : 1e2}'
    assert without_customers('{"data":[{"id":1}]}', "customers", {1}) == '{"data":[]}'
    orders = '{"data":[{"id":1,"customer":{"email":"a@b.example","id":9}},{"id":9,"customer":null},{"customer":{"id":8,"email":"c"}}]}'
    assert customers_on_page(orders, "orders") == [9, 8] and customers_on_page(orders, "products") == []
    assert without_customers(orders, "orders", {9}) == orders.replace('"email":"a@b.example",', "")
    for broken in (None, "", "{", '{"data": [NaN]}', "[" * 100_000):
        assert customers_on_page(broken, "orders") is None
    assert customers_on_page("[1]", "orders") == customers_on_page('{"data": {}}', "orders") == []


def plain_matches(tables, asked):
    """Matches per customer and table, counted row by row."""
    def number(v):
        return int(v) if isinstance(v, int) and not isinstance(v, bool) or isinstance(v, str) and v.isdigit() else None

    n = Counter()
    n.update((r.id, "shop_customers") for r in tables["shop_customers"].collect())
    n.update((r.customer_id, "shop_orders") for r in tables["shop_orders"].collect())
    for r in tables["landed_pages"].where("entity <> 'products'").collect():
        try:
            data = json.loads(r.body).get("data") or []
        except ValueError:
            continue
        people = data if r.entity == "customers" else [e.get("customer") or {} for e in data]
        n.update((number(p.get("id")), "landed_pages") for p in people)
    for r in tables["dead_letters"].collect():
        try:
            record = json.loads(r.record or "")
        except ValueError:
            continue
        own = [record.get("id")] if r.entity_type == "customers" else []
        n.update((i, "dead_letters") for i in {number(v) for v in [record.get("customer_id"), *own]})
    return {(i, table, count) for (i, table), count in n.items() if i in asked}


def test_erasing_finds_every_match_and_is_done_once(spark, odd_dir):
    tables = {name: read_source(spark, odd_dir, name) for name in erasure.LANDED}
    requests = tables["shop_customers"].where("id % 5 = 0").select(F.col("id").alias("customer_id")).distinct()
    asked = {r.customer_id for r in requests.collect()}
    erased, found, _ = erase_customers(tables, requests)
    found = [tuple(r) for r in found.collect()]
    assert set(found) == plain_matches(tables, asked) and len({r[1] for r in found}) == 4 and len(found) == len(set(found))
    again, left, _ = erase_customers(erased, requests)
    assert {r.table_name for r in left.collect()} <= {"shop_orders", "landed_pages"}
    for name, table in erased.items():
        assert sorted(map(str, table.collect())) == sorted(map(str, again[name].collect()))
        assert table.schema == tables[name].schema
    others = F.col("customer_id").isNull() | (F.col("customer_id") % 5 != 0)
    for rows, columns in ((others, tables["shop_orders"].columns), (F.lit(True), [c for c in tables["shop_orders"].columns if c not in ORDER_DETAILS])):
        before, after = (sorted(map(str, t["shop_orders"].where(rows).select(*columns).collect())) for t in (tables, erased))
        assert before == after


def test_stored_layers_forget_the_customer(spark, odd_dir):
    warehouse = load_stages(spark, odd_dir, DEFAULT_AS_OF, ["dim_customers", "silver_orders"])
    one = warehouse.read("silver_customers").join(warehouse.read("silver_orders").select("customer_id"), "customer_id", "left_semi").select("customer_id").limit(1)
    asked = one.first().customer_id
    n = {name: warehouse.read(name).count() for name in ("silver_customers", "dim_customers", "silver_orders")}
    erasure.erase_stored(warehouse, spark.createDataFrame([(asked,)], "customer_id long"))
    assert warehouse.read("silver_customers").count() == n["silver_customers"] - 1
    assert warehouse.read("dim_customers").count() == n["dim_customers"] and warehouse.read("silver_orders").count() == n["silver_orders"]
    assert warehouse.read("dim_customers").where("full_name IS NULL AND email IS NULL").where(F.col("customer_id") == asked).count() == 1
    assert warehouse.read("silver_orders").where(F.col("customer_id") == asked).where("customer_name IS NOT NULL OR shipping_city IS NOT NULL").isEmpty()
