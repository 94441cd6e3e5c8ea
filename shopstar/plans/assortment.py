"""Which products earn most of the revenue, and on which days sales were out of the ordinary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.functions.money import MONEY_DECIMAL
from shopstar.operators.ranking import with_running_totals
from shopstar.plans.buyers import purchases
from shopstar.plans.layers import fact_orders_table, materialize
from shopstar.plans.model import RetailModel


def revenue_classes(lines: DataFrame, limits: tuple[float, float] = (0.8, 0.95)) -> DataFrame:
    """All products by revenue: 'A' earn the first limit's share, 'B' the second's, 'C' the rest.

    A product belongs to a class if those ranked before it earn less than the limit. Ranks and running
    totals come from ordered ranges of products, never from one task that sorts all.
    """
    sold = materialize(lines.sparkSession, lines.where("product_id is not null").groupBy("product_id").agg(
        F.coalesce(F.round(F.sum(F.col("price").cast(MONEY_DECIMAL)), 2), F.lit(0)).cast("decimal(28,2)")
        .alias("revenue")), "gold", "product_revenue")
    total = sold.agg(F.sum("revenue")).first()[0]
    ranked = with_running_totals(sold, [F.desc("revenue"), F.col("product_id")],
                                 {"running": F.col("revenue")})

    def share(amount: F.Column) -> F.Column:
        return amount.cast("double") / F.lit(float(total)) if total and total > 0 else F.lit(None).cast("double")

    before = share(F.col("running") - F.col("row.revenue"))
    return ranked.select(
        "row.product_id", "rank", F.col("row.revenue").cast("double").alias("revenue"),
        share(F.col("running")).alias("running_share"),
        F.when(before < limits[0], "A").when(before < limits[1], "B").otherwise("C").alias("revenue_class"))


def product_revenue_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_classes(RetailModel.from_folder(spark, source_dir).order_lines)


def _median(ordered: F.Column, n: int) -> F.Column:
    return (F.get(ordered, F.lit((n - 1) // 2)) + F.get(ordered, F.lit(n // 2))) / 2


def unusual_days(orders: DataFrame, category_orders: DataFrame, start: dt.date, end: dt.date,
                 weeks: int = 8, factor: float = 6.0) -> DataFrame:
    """Days whose orders differ from the same weekday's median over the ``weeks`` before by more than
    ``factor`` times their usual spread.

    ``orders`` has sales_date per order, ``category_orders`` sales_date and product_category per order and
    category. Judged are the days from ``start`` to ``end`` that have all weeks before them, for the whole
    shop (product_category null) and each category; days without orders count 0. Medians keep one spike from
    hiding the next or raising an alarm a week later.
    """
    scope = ["product_category", "sales_date"]
    counts = orders.withColumn("product_category", F.lit(None).cast("string")).select(*scope).unionByName(
        category_orders.where("product_category is not null").select(*scope)).groupBy(*scope).agg(
        F.count("*").alias("orders"))
    # every scope gets all days, so that days without orders are there
    days = F.explode(F.sequence(F.lit(start), F.lit(end)))
    calendar = counts.select("product_category").distinct().select(
        "product_category", days.alias("sales_date"), F.lit(0).cast("long").alias("orders"))
    daily = counts.where(F.col("sales_date").between(F.lit(start), F.lit(end))).unionByName(calendar).groupBy(
        *scope).agg(F.sum("orders").alias("orders"))
    before = Window.partitionBy("product_category", F.dayofweek("sales_date")).orderBy("sales_date")
    usual = daily.withColumn("past", F.array_sort(F.collect_list("orders").over(
        before.rowsBetween(-weeks, -1)))).where(F.size("past") == weeks).withColumn(
        "usual_orders", _median(F.col("past"), weeks))
    apart = F.array_sort(F.transform("past", lambda n: F.abs(n - F.col("usual_orders"))))
    limit = factor * F.greatest(_median(apart, weeks), F.sqrt("usual_orders"), F.lit(1.0))
    return usual.where(F.abs(F.col("orders") - F.col("usual_orders")) > limit).select(
        "sales_date", "product_category", "orders", "usual_orders")


def unusual_sales_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unusual days of the shop and of each product category over the default calendar."""
    facts = fact_orders_table(spark, source_dir)
    model = RetailModel.from_folder(spark, source_dir)
    day = F.col("order_purchase_date").alias("sales_date")
    return unusual_days(
        purchases(model).select(F.to_date("order_purchase_timestamp").alias("sales_date")),
        facts.select("order_id", day, "product_category").distinct(), *model.calendar)
