"""How many people buy within a period, counted exactly for any period from one stored table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.plans.buyers import purchases
from shopstar.plans.layers import materialize
from shopstar.plans.model import RetailModel


def buying_days_of(model: RetailModel) -> DataFrame:
    """One row per person and day with a purchase, with the person's next such day (null: none yet).

    A person who bought within a period has exactly one row whose day is in it and whose next day isn't, that
    of the last purchase. So counting people over any period is a filter and a count.
    """
    days = purchases(model).select(
        "customer_unique_id", F.to_date("order_purchase_timestamp").alias("day")).distinct()
    return days.withColumn("next_day", F.lead("day").over(
        Window.partitionBy("customer_unique_id").orderBy("day")))


def active_between(buying_days: DataFrame, start: dt.date, end: dt.date) -> int:
    """The number of people who bought from ``start`` to ``end``, both included."""
    return buying_days.where(F.col("day").between(F.lit(start), F.lit(end)) & (
        F.col("next_day").isNull() | (F.col("next_day") > F.lit(end)))).count()


def active_customers_of(buying_days: DataFrame, calendar: DataFrame, periods: Iterable[int] = (7, 28, 90)
                        ) -> DataFrame:
    """Per day of ``calendar`` (date_key): the people who bought within the last ``periods`` days.

    A purchase makes its person active from its day until the period is over or the next purchase takes
    over; these changes are added up per day. Only as many rows as there are days meet in one task.
    """
    names = {f"active_{n}_days": n for n in periods}
    alike = buying_days.groupBy("day", "next_day").agg(F.count("*").alias("people"))
    none = F.lit(0).cast("long")

    def change(day: F.Column, people: F.Column, only: str | None = None) -> F.Column:
        return F.struct(day.alias("date_key"), *(
            (people if only in (None, name) else none).alias(name) for name in names))

    ends = [change(F.least(F.date_add("day", n), F.col("next_day")), -F.col("people"), name)
            for name, n in names.items()]
    changes = alike.select(F.explode(F.array(change(F.col("day"), F.col("people")), *ends)).alias("c")
                           ).select("c.*", F.lit(False).alias("wanted"))
    wanted = calendar.select("date_key", *(none.alias(name) for name in names), F.lit(True).alias("wanted"))
    daily = changes.unionByName(wanted).groupBy("date_key").agg(
        *(F.sum(name).alias(name) for name in names), F.max("wanted").alias("wanted"))
    so_far = Window.orderBy("date_key").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("date_key", *(F.sum(name).over(so_far).alias(name) for name in names), "wanted"
                        ).where("wanted").drop("wanted")


def active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores each day's people, then counts those of the last 7, 28 and 90 days for every day."""
    model = RetailModel.from_folder(spark, source_dir)
    stored = materialize(spark, buying_days_of(model), "gold", "buying_days")
    return active_customers_of(stored, model.dim_date)
