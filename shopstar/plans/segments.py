"""Whom to address: every person scored by how recently, how often and for how much they bought."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.money import MONEY_DECIMAL
from shopstar.operators.ranking import with_running_totals
from shopstar.plans.layers import materialize
from shopstar.plans.model import RetailModel

#: The score for each property of a person.
SCORES = {"last_purchase": "recency_score", "orders": "frequency_score", "revenue": "revenue_score"}


def fifths(people: DataFrame, column: str, score: str, total: int) -> DataFrame:
    """Each value of ``column`` with its score: 1 plus the fifths of all people that have less.

    Values are counted first, so people with equal values get equal scores, and a value that most people
    share is one row.
    """
    values = people.groupBy(column).agg(F.count("*").alias("n"))
    upto = with_running_totals(values, [F.col(column)], {"upto": F.col("n")})
    return upto.selectExpr(f"row.{column}", f"cast(1 + 5 * (upto - row.n) div {total} as int) as {score}")


def customer_segments_of(model: RetailModel, as_of: dt.date = dt.date(2018, 12, 31)) -> DataFrame:
    """One row per person who bought by ``as_of``, with three scores from 1 to 5 (best)."""
    orders = (model.order_lines.where(F.col("order_purchase_date") <= F.lit(as_of))
              .groupBy("customer_unique_id", "order_id").agg(
        F.max("order_purchase_date").alias("day"), F.sum(F.col("price").cast(MONEY_DECIMAL)).alias("revenue")))
    people = materialize(model.spark, orders.groupBy("customer_unique_id").agg(
        F.max("day").alias("last_purchase"), F.count("*").alias("orders"),
        F.coalesce(F.round(F.sum("revenue"), 2), F.lit(0)).cast("double").alias("revenue")),
        "gold", "customer_totals")
    total = people.count()
    scored = people
    for column, score in SCORES.items():
        scored = scored.join(fifths(people, column, score, total), column)
    return scored.select("customer_unique_id", *SCORES, *SCORES.values())


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_segments_of(RetailModel.from_folder(spark, source_dir))
