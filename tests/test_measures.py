"""The measure slicer: no fan-out from repeated dimension keys, facts matched null-safely
after aggregation, and no silent unfiltered totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopstar.operators.measures import Base, Measure, Relationship, Slice, Star, slice_measures
from shopstar.plans.kpis import kpis_by_status


@pytest.fixture(scope="module")
def star(spark):
    sales = spark.createDataFrame(
        [("o1", "s1", "x", 10.0), ("o2", "s1", None, 5.0), ("o3", "s2", "x", 7.0),
         ("o4", None, "y", 1.0)],
        "order_id string, seller_id string, grp string, amount double")
    pays = spark.createDataFrame([("x", 3.0), (None, 4.0), ("z", 2.0)],
                                 "grp string, paid double")
    # s1 is listed twice with two spellings of its city, as a repeated dimension key.
    sellers = spark.createDataFrame([("s1", "Sao Paulo"), ("s1", "SAO PAULO"),
                                     ("s2", "Curitiba")], "seller_id string, city string")
    groups = spark.createDataFrame([("x", None), ("y", "Y"), ("z", "Z")],
                                   "grp string, label string")
    return Star(facts={"sales": sales, "pays": pays},
                dimensions={"sellers": sellers, "groups": groups},
                relationships=[Relationship("sales", "seller_id", "sellers", "seller_id"),
                               Relationship("sales", "grp", "groups", "grp"),
                               Relationship("pays", "grp", "groups", "grp")],
                unique_keys=frozenset({"groups"}))


REVENUE = Measure({"rev": Base("sales", lambda: F.sum("amount"))}, lambda c: c["rev"])
ORDERS = Measure({"n": Base("sales", lambda: F.countDistinct("order_id"), empty=0)},
                 lambda c: c["n"])
PAID = Measure({"paid": Base("pays", lambda: F.sum("paid"))}, lambda c: c["paid"])


def test_repeated_dimension_key_does_not_multiply_facts(star):
    rows = {r["seller_id"]: (r["revenue"], r["orders"]) for r in slice_measures(
        star, {"revenue": REVENUE, "orders": ORDERS}, Slice(["sellers.seller_id"])).collect()}
    assert rows == {"s1": (15.0, 2), "s2": (7.0, 1)}


def test_facts_meet_null_safely_after_aggregation(star):
    rows = {r["label"]: (r["revenue"], r["orders"], r["paid"]) for r in slice_measures(
        star, {"revenue": REVENUE, "orders": ORDERS, "paid": PAID},
        Slice(["groups.label"])).collect()}
    # A null label is one slice on both sides; a slice present in one fact gets the other's
    # empty value (0 for counts, null for sums). Rows with a null or unknown group drop out.
    assert rows == {None: (17.0, 2, 3.0), "Y": (1.0, 1, None), "Z": (None, 0, 2.0)}
    with pytest.raises(ValueError):
        slice_measures(star, {"revenue": REVENUE, "paid": PAID}, Slice(["sales.grp"]))


def test_filters_reach_the_fact_and_unrelated_dimensions_raise(star):
    got = slice_measures(star, {"revenue": REVENUE},
                         Slice(where={"sellers.city": ["Curitiba"]})).first()["revenue"]
    assert got == 7.0
    with pytest.raises(ValueError):
        slice_measures(star, {"paid": PAID}, Slice(["sellers.city"]))


def test_orders_of_a_frequent_status_do_not_meet_in_one_task(spark, odd_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = kpis_by_status(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning(order_status#" in plan  # the few sums per status
    assert not [line for line in plan.splitlines() if "SortMergeJoin [order_status#" in line and "Inner" in line]
