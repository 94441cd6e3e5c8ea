"""People over time: where they had orders sent, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.functions import plain_name
from shopstar.operators.asof import join_valid
from shopstar.plans.layers import materialize
from shopstar.plans.model import RetailModel


def purchases(model: RetailModel) -> DataFrame:
    """Every order with a purchase time and a buyer record, whatever its status."""
    return (model.orders.where("order_purchase_timestamp is not null")
            .select("order_id", "customer_id", "order_purchase_timestamp")
            .join(model.customers.select("customer_id", "customer_unique_id", "customer_city",
                                         "customer_state"), "customer_id"))


def dim_customer_history_of(model: RetailModel) -> DataFrame:
    """One row per person and period of orders sent to the same place.

    Places are compared without case, accents and extra white space, and null equals null.
    Returning to an earlier place starts a new period. Both windows share one shuffle.
    """
    person = Window.partitionBy("customer_unique_id")
    in_order = person.orderBy("order_purchase_timestamp", "order_id")
    place = F.struct(F.lower(plain_name("customer_city")), F.lower(plain_name("customer_state")))
    starts = (purchases(model).withColumn("_place", place)
              .withColumn("_before", F.lag("_place").over(in_order))
              .where(~F.col("_place").eqNullSafe(F.col("_before"))))
    next_start = F.lead("order_purchase_timestamp").over(in_order)
    return starts.select(
        "customer_unique_id", F.row_number().over(in_order).alias("version"), "customer_city",
        "customer_state", F.col("order_purchase_timestamp").alias("valid_from"),
        next_start.alias("valid_to"), next_start.isNull().alias("is_current"))


def dim_customer_history_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension with history, written and read back."""
    model = RetailModel.from_folder(spark, source_dir)
    return materialize(spark, dim_customer_history_of(model), "gold", "dim_customer_history")


def customer_retention_of(model: RetailModel) -> DataFrame:
    """Per month of first purchase and months since: how many of these people bought again.

    Purchases shrink to one row per person and month before any window sees them.
    """
    month = F.trunc("order_purchase_timestamp", "month")
    active = purchases(model).select("customer_unique_id", month.alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    since = (12 * (F.year("month") - F.year("cohort_month"))
             + F.month("month") - F.month("cohort_month"))
    buyers = (active.withColumn("cohort_month", first)
              .groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count("*").alias("buyers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(
        Window.partitionBy("cohort_month"))
    return (buyers.withColumn("cohort_size", size)
            .select("cohort_month", "months_since", "cohort_size", "buyers",
                    (F.col("buyers") / F.col("cohort_size")).alias("retention")))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_retention_of(RetailModel.from_folder(spark, source_dir))


def order_customer_versions_of(model: RetailModel) -> DataFrame:
    """Each order with the version of its buyer's address that was valid at purchase.

    ``has_moved`` tells whether the person has a later version. Orders without a purchase time keep
    nulls.
    """
    orders = model.orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        model.customers.select("customer_id", "customer_unique_id"), "customer_id")
    return join_valid(orders, dim_customer_history_of(model), "customer_unique_id",
                      "order_purchase_timestamp", "valid_from", "version",
                      ["version", "customer_city", "customer_state", "is_current"]).select(
        "order_id", "customer_unique_id", "version", "customer_city", "customer_state",
        (~F.col("is_current")).alias("has_moved"))


def order_customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_customer_versions_of(RetailModel.from_folder(spark, source_dir))
