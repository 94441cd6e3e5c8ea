"""Customer history, retention, geography, reviews, lanes, baskets, rejected rows and SQL names,
against answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from shopstar.functions import plain_name
from shopstar.plans import baskets, buyers, catalog, forecast, layers, quarantine, shipping
from shopstar.plans.model import GOLD_TABLES, RetailModel
from shopstar.session import new_run_dir
from shopstar.sources.raw import RAW_SCHEMAS
from shopstar.sources.warehouse import Warehouse


def order(order_id, customer_id, bought, delivered=None, estimated="2018-12-01 00:00:00"):
    return (order_id, customer_id, "delivered", bought, None, None, delivered, estimated)


def raw_tables() -> dict[str, list[tuple]]:
    """A few made-up orders of two people, two of them in need of repair."""
    return {
        "shop_orders": [
            order("o1", "c1", "2018-01-05 10:00:00", "2018-01-08 09:00:00"),
            order("o2", "c2", "2018-01-20 10:00:00", "2018-01-22 09:00:00", "2018-01-21 00:00:00"),
            order("o3", "c3", "2018-03-01 10:00:00"),
            order("o4", "c4", "2018-03-02 10:00:00"),
            order("o5", "c5", "2018-02-02 10:00:00"),
            order("o6", "unknown", "2018-02-02 10:00:00"),
            order("o7", "c1", "not a time")],
        "order_customers": [
            ("c1", "ana", "10", "são  paulo", "SP"), ("c2", "ana", "10", "SAO PAULO ", "sp"),
            ("c3", "ana", "20", "rio", "RJ"), ("c4", "ana", "10", "sao paulo", "SP"),
            ("c5", "bo", "30", None, "RJ")],
        "order_items": [
            ("o1", 1, "p1", "s1", "", 10.0, 1.0), ("o1", 2, "p2", "s1", "", 5.0, 3.0),
            ("o1", 3, "p1", "s1", "", 10.0, None), ("o2", 1, "p1", "s1", "", 7.0, 2.0),
            ("o2", 2, "p2", "s2", "", 7.0, 2.0), ("o3", 1, "p3", "s2", "", 1.0, 1.0),
            ("o3", 2, "p1", "s9", "", 1.0, 1.0), ("o6", 1, "p1", "s1", "", 4.0, 1.0),
            ("lost", 1, "p1", "s1", "", 3.0, 1.0)],
        "order_payments": [("o1", 1, "voucher", 1, 29.0), ("lost", 1, "voucher", 1, None)],
        "order_reviews": [
            ("r1", "o1", 4, None, "b", "2018-01-09 00:00:00", "2018-01-11 23:00:00"),
            ("r1", "o1", 5, None, "a", "2018-01-09 00:00:00", "2018-01-11 23:00:00"),
            ("r1", "o2", None, None, None, "2018-01-23 00:00:00", "late"),
            ("r2", "lost", 1, None, None, "2018-01-23 00:00:00", None)],
        "products": [], "category_translation": [],
        "sellers": [("s1", "20", "rio", "RJ"), ("s1", "10", "sao paulo", "SP"),
                    ("s2", "99", "x", None)],
        "geolocation": [
            ("10", 0.0, 0.0, "São Paulo", "SP"), ("10", 1.0, 0.0, " sao  paulo", "sp"),
            ("10", 5.0, 0.0, "aaa", "SP"), ("20", 1.0, 1.0, "rio", "RJ"),
            ("20", 1.0, 2.0, None, "RJ"), ("30", 2.0, 2.0, None, None)],
    }


@pytest.fixture(scope="module")
def model(spark):
    return RetailModel(spark, {t: spark.createDataFrame(rows, RAW_SCHEMAS[t])
                               for t, rows in raw_tables().items()})


def rows(df, *columns):
    found = df.select(*columns) if columns else df
    return sorted(map(tuple, found.collect()), key=repr)


def test_plain_names(spark):
    df = spark.createDataFrame([("  São \tJoão ",), ("São",), ("Ệ ß",), ("",), (None,)],
                               "name string")
    assert [r[0] for r in df.select(plain_name("name")).collect()] == [
        "Sao Joao", "Sao", "E ß", "", None]


def test_history_starts_a_version_when_the_place_changes(model):
    found = rows(buyers.dim_customer_history_of(model), "customer_unique_id", "version",
                 "customer_state", "valid_from", "valid_to", "is_current")
    first, moved, back = (dt.datetime(2018, m, d, 10) for m, d in ((1, 5), (3, 1), (3, 2)))
    assert found == [("ana", 1, "SP", first, moved, False), ("ana", 2, "RJ", moved, back, False),
                     ("ana", 3, "SP", back, None, True),
                     ("bo", 1, "RJ", dt.datetime(2018, 2, 2, 10), None, True)]


def test_retention_counts_each_person_once_a_month(model):
    assert rows(buyers.customer_retention_of(model)) == [
        (dt.date(2018, 1, 1), 0, 1, 1, 1.0), (dt.date(2018, 1, 1), 2, 1, 1, 1.0),
        (dt.date(2018, 2, 1), 0, 1, 1, 1.0)]


def test_geography_takes_medians_and_the_most_frequent_name(model):
    assert rows(shipping.dim_geography_of(model)) == [
        ("10", 1.0, 0.0, "Sao Paulo", "SP", 3), ("20", 1.0, 1.5, "Rio", "RJ", 2),
        ("30", 2.0, 2.0, None, None, 1)]


def test_median_is_exact_for_any_cell_width(spark):
    rng = random.Random(5)
    data = [(k, rng.choice([None, rng.uniform(-9, 9), 1.25])) for k in ("a", "b", None) for _ in range(101)]
    df = spark.createDataFrame(data, "k string, v double")
    want = {k: statistics.median(v for key, v in data if key == k and v is not None)
            for k in ("a", "b", None)}
    for cell in (0.001, 1.0, 100.0):
        assert dict(map(tuple, shipping.exact_median(df, "k", "v", cell).collect())) == \
            pytest.approx(want)


def test_reviews_keep_one_row_per_review_and_order(model):
    assert rows(shipping.fact_reviews_of(model), "review_id", "order_id", "review_score",
                "answer_days", "delivery_days", "is_late_delivery") == [
        ("r1", "o1", 4, 2, 3, False), ("r1", "o2", None, None, 2, True)]


def test_lanes_measure_distance_between_zip_prefixes(model):
    found = {r[:2]: r[2:] for r in rows(
        shipping.shipping_lanes_of(model, shipping.dim_geography_of(model)))}
    # s1 counts as its row that sorts first: prefix 10, the buyers' own
    assert found["SP", "SP"] == (3, 3, 0.0, 2.0, 3.0, 0.0)
    assert found["SP", "sp"] == (1, 1, 0.0, 2.0, 2.0, 1.0)
    assert found[None, "RJ"] == (1, 0, None, 1.0, None, None)
    assert set(found) == {("SP", "SP"), ("SP", "sp"), (None, "sp"), (None, "RJ")}


def test_distance_of_one_degree_on_the_equator(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    assert df.select(shipping.distance_km("a", "b", "c", "d")).first()[0] == pytest.approx(111.1949, abs=1e-4)


def test_companions_rank_by_shared_orders(model):
    # five orders hold products; p1 is in all of them, p2 in two, p3 in one
    assert rows(baskets.products_bought_together_of(model)) == [
        ("p1", 1, "p2", 2, 1.0), ("p1", 2, "p3", 1, 1.0), ("p2", 1, "p1", 2, 1.0),
        ("p3", 1, "p1", 1, 1.0)]
    assert len(rows(baskets.products_bought_together_of(model, companions=1))) == 3


def test_rejected_rows_and_facts_account_for_all_money(model):
    found = quarantine.rejected_rows_of(model)
    assert set(rows(found, "table_name", "order_id", "line_number", "customer_id", "reason", "amount")) == {
        ("orders", "o6", None, "unknown", "no customer", None),
        ("order_items", "o6", 1, "unknown", "no customer", 4.0),
        ("order_items", "lost", 1, None, "no order", 3.0),
        ("order_payments", "lost", 1, None, "no order", None)}
    price = lambda df, c: df.selectExpr(f"sum({c})").first()[0]
    assert price(model.order_items, "price") == price(model.fact_orders, "price") + price(
        found.where("table_name = 'order_items'"), "amount")


def test_gold_tables_follow_a_new_refresh_by_name(spark, model):
    warehouse = Warehouse(spark, new_run_dir(spark, "named"))
    fewer = {**model.raw, "shop_orders": model.raw["shop_orders"].where("order_id <> 'o1'")}
    for tables in (model.raw, fewer):
        fresh = RetailModel(spark, tables)
        layers.write_model_tables(spark, fresh, GOLD_TABLES, warehouse=warehouse)
        catalog.register_gold(warehouse, "gold_by_name")
        want = RetailModel(spark, tables).fact_orders.count()
        assert spark.sql("SELECT count(*) FROM gold_by_name.fact_orders").first()[0] == want
        assert catalog.planner_rows(spark, "gold_by_name.fact_orders") == want


def test_delivery_days_come_from_the_route_then_the_state_then_all(spark):
    days = [("SP", "RJ", 4)] * 3 + [("SP", "MG", 8)] * 2 + [("BA", None, 20)] + [("SP", "RJ", 90)]
    orders = spark.createDataFrame(
        [(a, b, d, dt.datetime(2018, 1, 1) if d < 90 else dt.datetime(2018, 9, 1)) for a, b, d in days],
        "customer_state string, seller_state string, delivery_days int, "
        "order_delivered_customer_date timestamp_ntz")
    fitted = forecast.fit_delivery_days(orders, dt.date(2018, 7, 1))
    asked = spark.createDataFrame([("SP", "RJ"), ("SP", "MG"), ("BA", None), (None, None)],
                                  "customer_state string, seller_state string")
    assert {r[:2]: r[2] for r in rows(forecast.predict(asked, fitted, least_orders=3))} == {
        ("SP", "RJ"): 4.0, ("SP", "MG"): 4.0, ("BA", None): 4.0, (None, None): 4.0}
    assert {r[:2]: r[2] for r in rows(forecast.predict(asked, fitted, least_orders=1))} == {
        ("SP", "RJ"): 4.0, ("SP", "MG"): 8.0, ("BA", None): 20.0, (None, None): 4.0}
    assert {r[2] for r in rows(forecast.predict(asked, fitted.limit(0)))} == {0.0}
