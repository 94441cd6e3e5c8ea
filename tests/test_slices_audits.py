"""KPI slices, estimates and status audits against plain loops over the same facts."""

from __future__ import annotations

from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from shopstar.operators.measures import Slice, slice_measures
from shopstar.plans import audits, kpis
from shopstar.plans.layers import materialize
from shopstar.plans.model import RetailModel


@pytest.fixture(scope="module")
def model(spark, odd_dir):
    built = RetailModel.from_folder(spark, odd_dir)
    for name in ("fact_orders", "fact_payments"):
        built.use_stored(name, materialize(spark, getattr(built, name), "test", name))
    return built


@pytest.fixture(scope="module")
def facts(model):
    return [r.asDict() for r in model.fact_orders.collect()]


def plain_kpis(groups):
    """Revenue, orders, people, order value, delivered share and days of each group of fact rows."""
    out = {}
    for key, own in groups.items():
        prices = [r["price"] for r in own if r["price"] is not None]
        orders = {r["order_id"] for r in own}
        days = [r["delivery_days"] for r in own if r["order_item_id"] and r["delivery_days"] is not None]
        revenue = sum(prices) if prices else None
        out[key] = (revenue, len(orders), len({r["customer_unique_id"] for r in own} - {None}),
                    None if revenue is None else revenue / len(orders),
                    len({r["order_id"] for r in own if r["order_status"] == "delivered"}) / len(orders),
                    mean(days) if days else None)
    return out


def same(df, keys, want):
    got = {tuple(r[:keys]): tuple(r[keys:]) for r in df.collect()}
    assert set(got) == set(want)
    for key, values in want.items():
        assert got[key] == pytest.approx(values, abs=1e-6), key


def kpi_slice(model, by):
    return slice_measures(kpis.retail_star(model), kpis.kpi_measures(with_payments=False), Slice(by))


def test_kpis_by_seller_state(model, facts):
    states = defaultdict(set)
    for r in model.dim_sellers.collect():
        states[r["seller_id"]].add(r["seller_state"])
    groups = defaultdict(list)
    for r in facts:
        for state in states.get(r["seller_id"], ()):
            groups[state,].append(r)
    same(kpi_slice(model, ["dim_sellers.seller_state"]), 1, plain_kpis(groups))


def test_kpis_by_quarter_and_category(model, facts):
    category = {r["product_id"]: r["product_category"] for r in model.dim_product.collect()}
    groups = defaultdict(list)
    for r in facts:
        day = r["order_purchase_date"]
        if day and 2016 <= day.year <= 2018 and r["product_id"] in category:
            groups[day.year, (day.month + 2) // 3, category[r["product_id"]]].append(r)
    same(kpi_slice(model, ["dim_date.year", "dim_date.quarter", "dim_product.product_category"]), 3,
         plain_kpis(groups))


def test_status_audit_finds_orphans_and_nulls(spark):
    def fact(statuses):
        return spark.createDataFrame([(s,) for s in statuses], "order_status string")

    class Facts:  # only what the audit reads
        dim_order_status = fact(["delivered", "shipped"])
        order_lines = fact(["delivered", "lost", "lost", None, "LOST"])
        fact_payments = fact(["shipped", "delivered"])

    assert sorted(map(tuple, audits.status_domain_audit_of(Facts).collect())) == [
        ("1. dim_order_status values", "delivered", None), ("1. dim_order_status values", "shipped", None),
        ("2. Orphan in fact_orders", "LOST", "1"), ("2. Orphan in fact_orders", "lost", "2"),
        ("4. NULL status fact_orders", "null_count", "1"), ("5. NULL status fact_payments", "null_count", "0")]


def test_census_counts_rows_and_distinct_orders(model, facts):
    found = {r["table_name"]: (r["rows"], r["distinct_orders"]) for r in audits.gold_census_of(model).collect()}
    assert found["fact_orders"] == (len(facts), len({r["order_id"] for r in facts}))
    assert found["fact_payments"][0] == model.fact_payments.count()
    assert found["dim_customer"] == (len({r["customer_unique_id"] for r in model.customers.select(
        "customer_unique_id").collect()}), None)
    assert found["dim_date"] == (1096, None) and len(found) == 6
