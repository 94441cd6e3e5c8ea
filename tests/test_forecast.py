"""Category revenue forecast: hand-worked values, no look ahead, and its error on the tables."""

from __future__ import annotations

import datetime as dt
import logging

import pytest

from shopstar.plans.forecast import fit_category_sales, forecast_category_sales, weekly_revenue

CUT = dt.date(2018, 10, 1)


def facts(spark, rows):
    return spark.createDataFrame(
        [(category, CUT + dt.timedelta(days=day), price) for category, day, price in rows],
        "product_category string, order_purchase_date date, price double")


def test_shares_of_the_shops_usual_week(spark):
    # each week a sells 30 and b 10; one week has a sale, and c was sold without a price
    past = [row for week in range(1, 9) for row in (("a", -7 * week, 30.0), ("b", -7 * week + 6, 10.0))]
    odd = [("c", -3, None), (None, -2, 99.0), ("a", -14, 3000.0), ("b", -14, 1000.0)]
    found = {r[0]: r[1:] for r in fit_category_sales(weekly_revenue(facts(spark, past + odd), CUT)).collect()}
    assert found["a"] == pytest.approx((30.0, 405.0))
    assert found["b"] == pytest.approx((10.0, 135.0))
    assert found["c"] == (0.0, 0.0)

    later = facts(spark, past + odd + [("a", 0, 500.0), ("d", 3, 5.0)])
    assert {r[0]: r[1:] for r in fit_category_sales(weekly_revenue(later, CUT)).collect()} == found
    assert fit_category_sales(weekly_revenue(facts(spark, [("a", 1, 5.0)]), CUT)).count() == 0


def test_error_is_near_or_below_that_of_the_recent_mean(spark, sf001, caplog):
    with caplog.at_level(logging.INFO, "shopstar.plans.forecast"):
        found = forecast_category_sales(spark, sf001)
    model, recent = next(r.args for r in caplog.records if "root mean square" in r.msg)
    assert model <= 1.1 * recent  # few sales a week here: chance decides between the two
    rows = found.collect()
    assert len(rows) == 12 * len({r["product_category"] for r in rows}) > 0
    assert {r["week_start"] for r in rows} == {CUT + dt.timedelta(weeks=w) for w in range(12)}
    assert all(r["predicted_revenue"] >= 0 and r["actual_revenue"] is not None for r in rows)
