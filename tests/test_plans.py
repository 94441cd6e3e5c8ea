"""Physical plans: built-in expressions only, filters and projections reach the scan, facts
are aggregated before they meet, and hot keys are combined before shuffles."""

from __future__ import annotations

import re

import pytest

from shopstar.operators.measures import Slice, slice_measures
from shopstar.plans import kpis
from shopstar.plans.model import RetailModel


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def model(spark, sf001):
    return RetailModel.from_folder(spark, sf001)


def test_filter_and_projection_reach_the_parquet_scan(model):
    from pyspark.sql import functions as F
    df = model.raw["shop_orders"].where(F.col("order_status") == "delivered").select("order_id")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)]" in plan
    assert "ReadSchema: struct<order_id:string,order_status:string>" in plan


def test_facts_meet_only_after_aggregation(model):
    df = slice_measures(kpis.retail_star(model), kpis.kpi_measures(),
                        Slice(["dim_order_status.order_status"]))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    # the only join between the two facts' branches is the full outer join of aggregates
    assert text.count("FullOuter") == 1


def test_dedup_and_person_pick_combine_before_the_shuffle(model):
    for df in (model.orders, model.dim_customer):
        plan = plan_of(df)
        assert "WindowGroupLimit" in plan[plan.index("Exchange"):]


def test_distinct_counts_do_not_multiply_fact_rows(model):
    star = kpis.retail_star(model)
    for spec in (Slice(), Slice(["dim_date.year", "dim_date.month_number"]), Slice(["dim_order_status.order_status"])):
        assert "Expand" not in plan_of(slice_measures(star, kpis.kpi_measures(), spec))
