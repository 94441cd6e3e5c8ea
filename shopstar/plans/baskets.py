"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.plans.model import RetailModel


def products_bought_together_of(model: RetailModel, companions: int = 5) -> DataFrame:
    """For each product, the ``companions`` products most often held by the same orders.

    Orders with a single product leave before the self-join, and each pair is counted in one
    direction only. An order gives as many pairs as its distinct products do, which a basket keeps small.
    """
    baskets = (model.order_items.where("order_id is not null and product_id is not null")
               .select("order_id", "product_id").distinct())
    holding = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    orders = baskets.select("order_id").distinct().agg(F.count("*").alias("all_orders"))
    several = baskets.groupBy("order_id").count().where("count > 1").select("order_id")
    shared = baskets.join(several, "order_id")
    pairs = (shared.withColumnRenamed("product_id", "a")
             .join(shared.withColumnRenamed("product_id", "b"), "order_id").where("a < b")
             .groupBy("a", "b").agg(F.count("*").alias("orders_together")))
    both = pairs.toDF("product_id", "companion_id", "orders_together").union(
        pairs.select("b", "a", "orders_together"))
    best = Window.partitionBy("product_id").orderBy(
        F.desc("orders_together"), "companion_orders", "companion_id")
    ranked = (both.join(holding.toDF("companion_id", "companion_orders"), "companion_id")
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= companions))
    lift = (F.col("orders_together") * F.col("all_orders")
            / (F.col("n") * F.col("companion_orders")))
    return (ranked.join(holding, "product_id").crossJoin(F.broadcast(orders))
            .select("product_id", "rank", "companion_id", "orders_together", lift.alias("lift")))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return products_bought_together_of(RetailModel.from_folder(spark, source_dir))
