"""Rows that the gold facts drop, set aside for repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.plans.layers import materialize
from shopstar.plans.model import RetailModel


def rejected_rows_of(model: RetailModel) -> DataFrame:
    """Orders without a buyer record, and lines and payments without an order or its buyer.

    With the facts, these rows account for every price and payment in silver.
    """
    orders = model.orders.select("order_id", "customer_id")
    orphans = orders.join(model.customers.select("customer_id"), "customer_id", "left_anti")

    def lines(df: DataFrame, table: str, number: str, amount: str) -> DataFrame:
        rows = df.select(F.lit(table).alias("table_name"), "order_id",
                         F.col(number).alias("line_number"), F.col(amount).alias("amount"))
        lost = rows.join(orders, "order_id", "left_anti").withColumns(
            {"customer_id": F.lit(None).cast("string"), "reason": F.lit("no order")})
        return lost.unionByName(rows.join(orphans, "order_id").withColumn("reason", F.lit("no customer")))

    rejected = orphans.select(
        F.lit("orders").alias("table_name"), "order_id", F.lit(None).cast("int").alias("line_number"),
        "customer_id", F.lit("no customer").alias("reason"), F.lit(None).cast("double").alias("amount"))
    found = (rejected
             .unionByName(lines(model.order_items, "order_items", "order_item_id", "price"))
             .unionByName(lines(model.order_payments, "order_payments", "payment_sequential",
                                "payment_value")))
    return found.select("table_name", "order_id", "line_number", "customer_id", "reason", "amount")


def quarantine_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rejected rows, written and read back."""
    model = RetailModel.from_folder(spark, source_dir)
    return materialize(spark, rejected_rows_of(model), "quarantine", "rejected_rows")
