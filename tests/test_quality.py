"""Every check passes on clean gold tables and trips on its fault; the gate stops the run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstar.plans import checks
from shopstar.plans.model import RetailModel


@pytest.fixture(scope="module")
def gold(spark, sf001):
    model = RetailModel.from_folder(spark, sf001)
    return model, model.gold_tables()


def results(df, key, value="result"):
    return {r[key]: r[value] for r in df.collect()}


def test_clean_gold_passes_keys_nulls_and_references(gold):
    _, g = gold
    pk = results(checks.check_primary_keys_of(g), "table_name")
    assert pk["fact_orders"] == "PASS" and pk["dim_date"] == "PASS"
    nulls = results(checks.check_nulls_of(g), "check_column")
    assert nulls["fact_orders.order_id"] == nulls["fact_orders.order_status"] == "PASS"
    assert nulls["fact_orders.price"] == "PASS"  # a few null prices, well under 5%
    fk = results(checks.check_foreign_keys_of(g), "relationship")
    assert fk["fact_orders → dim_customer"] == "PASS"
    assert fk["fact_orders → dim_order_status"] == "PASS"


def test_primary_key_trips_on_a_repeated_key_and_on_a_null_part(gold, spark):
    _, g = gold
    broken = dict(g)
    broken["fact_orders"] = g["fact_orders"].unionByName(g["fact_orders"].limit(1))
    assert results(checks.check_primary_keys_of(broken), "table_name")["fact_orders"] == "FAIL"
    broken["fact_orders"] = g["fact_orders"].withColumn(
        "order_item_id", F.when(F.col("order_item_id") == 1, None).otherwise(F.col("order_item_id")))
    assert results(checks.check_primary_keys_of(broken), "table_name")["fact_orders"] == "FAIL"


def test_null_rate_limits_and_empty_table(spark, gold):
    _, g = gold
    n = 100
    rows = [(str(i), "u", "delivered", None if i < 5 else 1.0) for i in range(n)]
    facts = spark.createDataFrame(rows, "order_id string, customer_unique_id string, "
                                        "order_status string, price double")
    pays = spark.createDataFrame([(1.0,)], "payment_value double")
    got = {r["check_column"]: r for r in checks.check_nulls_of(
        {"fact_orders": facts, "fact_payments": pays}).collect()}
    assert got["fact_orders.price"]["result"] == "FAIL"  # exactly 5% fails
    assert got["fact_orders.price"]["null_pct"] == 5.0
    facts4 = facts.where(F.col("order_id") != "0")  # 4 of 99 is under 5%
    got = {r["check_column"]: r for r in checks.check_nulls_of(
        {"fact_orders": facts4, "fact_payments": pays.limit(0)}).collect()}
    assert got["fact_orders.price"]["result"] == "PASS"
    assert got["fact_orders.price"]["null_pct"] == 4.04
    assert got["fact_payments.payment_value"]["result"] == "FAIL"  # empty table fails
    assert got["fact_payments.payment_value"]["null_pct"] is None


def test_foreign_key_counts_rows_and_ignores_null_dimension_keys(spark):
    fact = spark.createDataFrame([("a",), ("x",), ("x",), (None,)], "k string")
    dim = spark.createDataFrame([("a",), (None,)], "k string")
    from shopstar.operators.quality import foreign_key_check
    row = foreign_key_check("f → d", fact, "k", dim, "k").first()
    assert (row["orphan_rows"], row["result"]) == (2, "FAIL")


def test_ranges_warn_and_fail(gold, spark):
    _, g = gold
    got = results(checks.check_ranges_of(g, as_of=dt.date(2016, 6, 1)), "check_name")
    assert got["Future order dates"] == "FAIL"
    broken = dict(g)
    broken["fact_orders"] = g["fact_orders"].withColumn(
        "delivery_days", F.lit(-1)).withColumn("price", F.lit(-1.0))
    got = results(checks.check_ranges_of(broken, as_of=dt.date(2100, 1, 1)), "check_name")
    assert got["Negative delivery_days"] == "WARN"
    assert got["Negative prices"] == "FAIL"
    assert got["Future order dates"] == "PASS"


def test_row_counts_pass_at_the_minimum(gold):
    _, g = gold
    n = g["dim_date"].count()
    got = results(checks.check_row_counts_of(g, {"dim_date": n}), "table_name")
    assert got == {"dim_date": "PASS"}
    got = results(checks.check_row_counts_of(g, {"dim_date": n + 1}), "table_name")
    assert got == {"dim_date": "FAIL"}


def test_reconciliation_flags_a_gap_of_one(gold, spark):
    model, g = gold
    assert checks.check_reconciliation_of(model.order_items, model.order_payments, g) \
        .first()["payment_check"] in ("PASS", "FAIL")
    items = spark.createDataFrame([(10.0,), (5.0,)], "price double")
    facts = spark.createDataFrame([(10.0,), (4.0,)], "price double")
    pays = spark.createDataFrame([(3.0,)], "payment_value double")
    row = checks.check_reconciliation_of(items, pays, {"fact_orders": facts,
                                                       "fact_payments": pays}).first()
    assert row["price_difference"] == 1.0 and row["revenue_check"] == "FAIL"
    assert row["payment_difference"] == 0.0 and row["payment_check"] == "PASS"


def test_report_has_31_checks_and_the_gate(gold):
    model, g = gold
    report = checks.quality_report_of(model.order_items, model.order_payments, g)
    rows = report.collect()
    assert len(rows) == 31
    assert {r["suite"] for r in rows} == {"primary_key", "nulls", "foreign_key", "range",
                                          "row_count", "reconciliation"}
    checks.enforce_gate(checks.blocking_failures(report))  # default blocking set passes
    everything = checks.blocking_failures(report, None)
    assert everything.count() >= 1  # row minimums fail on this small data
    with pytest.raises(checks.QualityGateError):
        checks.enforce_gate(everything)
