"""Forecasts: days until a delivery, from past ones between the same states, and coming weeks' revenue."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.money import MONEY_DECIMAL
from shopstar.plans.gold import delivery_metrics
from shopstar.plans.layers import fact_orders_table, materialize
from shopstar.plans.model import RetailModel

log = logging.getLogger(__name__)

ROUTE = ("customer_state", "seller_state")


def delivered_orders(model: RetailModel) -> DataFrame:
    """Each order delivered 0 or more days after its purchase, with the states it travels between.

    An order with several sellers counts as its first line's.
    """
    first = model.order_items.groupBy("order_id").agg(
        F.min_by("seller_id", "order_item_id").alias("seller_id"))
    states = model.sellers.groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    buyers = model.customers.select("customer_id", "customer_state")
    return (delivery_metrics(model.orders.join(buyers, "customer_id")).where("delivery_days >= 0")
            .join(first, "order_id", "left").join(states, "seller_id", "left"))


def fit_delivery_days(orders: DataFrame, cut: dt.date) -> DataFrame:
    """Median delivery days per route, per buyer state and overall, of orders delivered before ``cut``.

    ``level`` is 0 for a route, 1 for a buyer state and 3 for all orders.
    """
    return (orders.where(F.col("order_delivered_customer_date") < F.lit(cut)).rollup(*ROUTE).agg(
        F.grouping_id().cast("int").alias("level"), F.count("*").alias("orders"),
        F.percentile_approx("delivery_days", 0.5).cast("double").alias("days")))


def predict(orders: DataFrame, fitted: DataFrame, least_orders: int = 30) -> DataFrame:
    """Add ``predicted_days``: the median of the order's route, or if fewer than ``least_orders``
    were learned from there, of its buyer's state, or else of all orders (0 if there were none)."""
    enough = fitted.where(F.col("orders") >= least_orders)
    route = enough.where("level = 0").select(
        F.col(ROUTE[0]).alias("_buyer"), F.col(ROUTE[1]).alias("_seller"), F.col("days").alias("_route"))
    state = enough.where("level = 1").select(F.col(ROUTE[0]).alias("_state"), F.col("days").alias("_near"))
    overall = fitted.where("level = 3").select(F.col("days").alias("_all"))
    return (orders.join(route, F.col(ROUTE[0]).eqNullSafe(F.col("_buyer"))
                        & F.col(ROUTE[1]).eqNullSafe(F.col("_seller")), "left")
            .join(state, F.col(ROUTE[0]).eqNullSafe(F.col("_state")), "left")
            .join(overall, F.lit(True), "left")
            .withColumn("predicted_days", F.coalesce("_route", "_near", "_all", F.lit(0.0)))
            .select(*orders.columns, "predicted_days"))


def predict_delivery_days(spark: SparkSession, source_dir: str,
                          cut: dt.date = dt.date(2018, 7, 1)) -> DataFrame:
    """Learn from deliveries before ``cut``, keep the fitted medians as a table, and predict every
    order bought since. Logs the mean absolute error beside that of the overall median."""
    orders = delivered_orders(RetailModel.from_folder(spark, source_dir))
    fitted = materialize(spark, fit_delivery_days(orders, cut), "models", "delivery_days")
    since = orders.where(F.col("order_purchase_timestamp") >= F.lit(cut))
    found = materialize(spark, predict(since, fitted).select(
        "order_id", "predicted_days", F.col("delivery_days").alias("actual_days")),
        "gold", "predicted_delivery_days")
    median = fitted.where("level = 3").select("days").first()
    error = lambda guess: F.avg(F.abs(guess - F.col("actual_days")))
    log.info("mean absolute error in days: model %s, overall median %s", *found.agg(
        error(F.col("predicted_days")), error(F.lit(median["days"] if median else 0.0))).first())
    return found


def weekly_revenue(facts: DataFrame, cut: dt.date) -> DataFrame:
    """Revenue per category and week; ``week`` 0 starts on ``cut``, the week before is -1."""
    week = F.floor(F.datediff("order_purchase_date", F.lit(cut)) / 7).cast("int")
    return (facts.where("product_category is not null and order_purchase_date is not null")
            .groupBy("product_category", week.alias("week"))
            .agg(F.coalesce(F.sum(F.col("price").cast(MONEY_DECIMAL)), F.lit(0)).cast("double").alias("revenue")))


def fit_category_sales(weekly: DataFrame, half_life: float = 13.0, recent: int = 8) -> DataFrame:
    """Each category's expected weekly revenue, learned from the weeks before week 0.

    A category's own weeks are few and noisy, the shop's as a whole are not. So the level is the median of the
    shop's last ``recent`` weeks, which one sale can't lift, and a category gets its share of all revenue,
    where a week counts half as much as one ``half_life`` weeks later. ``recent_mean`` is the category's plain
    mean over the recent weeks, to compare with.
    """
    past = weekly.where("week < 0")
    weeks = weekly.sparkSession.range(-recent, 0).select(F.col("id").cast("int").alias("week"))
    level = (past.groupBy("week").agg(F.sum("revenue").alias("revenue")).join(weeks, "week", "right")
             .agg(F.median(F.coalesce("revenue", F.lit(0.0))).alias("level")))
    weight = F.pow(F.lit(0.5), -F.col("week") / half_life)
    own = past.groupBy("product_category").agg(
        F.greatest(F.sum(F.col("revenue") * weight), F.lit(0.0)).alias("weighted"),
        (F.sum(F.when(F.col("week") >= -recent, F.col("revenue")).otherwise(0.0)) / recent).alias("recent_mean"))
    whole = own.agg(F.sum("weighted").alias("whole"))
    share = F.when(F.col("whole") > 0, F.col("weighted") / F.col("whole")).otherwise(0.0)
    # both added frames have one row
    return own.crossJoin(level).crossJoin(whole).select(
        "product_category", (share * F.greatest("level", F.lit(0.0))).alias("weekly_revenue"), "recent_mean")


def forecast_category_sales(spark: SparkSession, source_dir: str, cut: dt.date = dt.date(2018, 10, 1),
                            weeks: int = 12) -> DataFrame:
    """Each category's revenue in the ``weeks`` weeks from ``cut`` on, beside what was sold.

    Learns from rows purchased before ``cut`` alone and keeps what it learned as a table. Logs the root mean
    square error beside that of the mean of the last eight weeks.
    """
    weekly = materialize(spark, weekly_revenue(fact_orders_table(spark, source_dir), cut), "gold", "weekly_revenue")
    fitted = materialize(spark, fit_category_sales(weekly), "models", "category_sales")
    coming = fitted.withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
    found = materialize(spark, coming.join(weekly, ["product_category", "week"], "left").select(
        F.date_add(F.lit(cut), F.col("week") * 7).alias("week_start"), "product_category",
        F.col("weekly_revenue").alias("predicted_revenue"),
        F.coalesce("revenue", F.lit(0.0)).alias("actual_revenue"), "recent_mean"), "gold", "category_forecast")
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col(guess) - F.col("actual_revenue"), 2)))
    log.info("root mean square error of weekly revenue: model %s, mean of eight weeks %s",
             *found.agg(error("predicted_revenue"), error("recent_mean")).first())
    return found.drop("recent_mean")
