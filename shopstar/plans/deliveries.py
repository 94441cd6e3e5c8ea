"""How long deliveries take, with orders still under way counted for as long as they have waited."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.plans.gold import delivery_metrics
from shopstar.plans.model import RetailModel


def delivery_time_curve_of(model: RetailModel, as_of: dt.date = dt.date(2018, 12, 31)) -> DataFrame:
    """Per buyer state and days on which orders were delivered: the share not delivered by then.

    A mean over delivered orders is too low while slow ones are still open. Here an open order counts as
    waiting until ``as_of`` and then leaves (the product-limit estimate). Canceled and unavailable orders
    without a delivery, and durations below 0, take no part.
    """
    orders = delivery_metrics(model.orders.join(
        model.customers.select("customer_id", "customer_state"), "customer_id"))
    arrived = F.coalesce(F.to_date("order_delivered_customer_date") <= F.lit(as_of), F.lit(False))
    waited = F.datediff(F.lit(as_of), F.to_date("order_purchase_timestamp"))
    given_up = F.col("order_status").isin("canceled", "unavailable") & F.col(
        "order_delivered_customer_date").isNull()
    counts = (orders.where(~F.coalesce(given_up, F.lit(False)))
              .select("customer_state", arrived.alias("arrived"),
                      F.when(arrived, F.col("delivery_days")).otherwise(waited).alias("days"))
              .where("days >= 0").groupBy("customer_state", "days")
              .agg(F.count("*").alias("lasting"), F.count_if("arrived").alias("delivered")))
    state = Window.partitionBy("customer_state")  # a row a day, not an order
    upwards = state.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    downwards = state.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum("lasting").over(downwards)).where("delivered > 0")
    return at_risk.select("customer_state", "days", "at_risk", "delivered", F.product(
        1 - F.col("delivered") / F.col("at_risk")).over(upwards).alias("undelivered_share"))


def delivery_time_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_time_curve_of(RetailModel.from_folder(spark, source_dir))
