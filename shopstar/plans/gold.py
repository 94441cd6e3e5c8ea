"""Gold layer: the star schema of two facts and five dimensions plus the daily summary.

The two facts have different grains (order line and payment line) and are never joined row
to row; they meet only after each is aggregated to a shared dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.functions import exact_sum, humanize_label, title_case
from shopstar.operators.dedup import keep_first_per_key

DEFAULT_CALENDAR = (dt.date(2016, 1, 1), dt.date(2018, 12, 31))

FACT_ORDERS_COLUMNS = (
    "order_id", "order_item_id", "customer_id", "customer_unique_id", "order_status",
    "order_purchase_timestamp", "order_purchase_date", "order_approved_at",
    "order_delivered_customer_date", "order_estimated_delivery_date", "customer_city",
    "customer_state", "product_id", "seller_id", "product_category", "price", "freight_value",
    "delivery_days", "is_late_delivery",
)

FACT_PAYMENTS_COLUMNS = (
    "order_id", "payment_sequential", "customer_id", "order_status", "payment_type",
    "payment_installments", "payment_value", "order_purchase_timestamp", "order_purchase_date",
    "customer_state",
)


def delivery_metrics(df: DataFrame) -> DataFrame:
    """Add ``delivery_days`` (calendar days purchase to delivery, may be negative, null when
    either is missing) and ``is_late_delivery`` (delivered strictly after the estimate; false,
    never null, when either time is missing)."""
    delivered = F.col("order_delivered_customer_date")
    return df.withColumns({
        "delivery_days": F.datediff(F.to_date(delivered), F.to_date("order_purchase_timestamp")),
        "is_late_delivery": F.coalesce(delivered > F.col("order_estimated_delivery_date"),
                                       F.lit(False)),
    })


def fact_orders(orders: DataFrame, customers: DataFrame, items: DataFrame,
                products: DataFrame | None = None) -> DataFrame:
    """One row per silver line of each order that has a buyer record, or one row with
    ``order_item_id`` 0 for an order without lines.

    Orders meet their lines in an inner join plus an anti join for orders without lines,
    rather than one outer join: adaptive execution can split a skewed partition on either
    side of an inner join, so an order or product holding a large share of the lines is
    spread over several tasks. Both joins read the same two shuffles by order_id. The
    lines meet the products first, so orders without lines take no part in that join; the
    result then meets the buyers. Without ``products`` that join and the column
    ``product_category`` are left out, for uses that don't need the category.
    """
    lines = items.select("order_id", "order_item_id", "product_id", "seller_id", "price",
                         "freight_value")
    buyers = customers.select("customer_id", "customer_unique_id", "customer_city",
                              "customer_state")
    columns = [c for c in FACT_ORDERS_COLUMNS if products is not None or c != "product_category"]
    if products is not None:
        category = humanize_label("product_category_name_english").alias("product_category")
        lines = lines.join(products.select("product_id", category), "product_id", "left")
    with_lines = orders.join(lines, "order_id", "inner")
    # a join drops null keys before it shuffles, so both joins only share a shuffle without them
    known = orders.where(F.col("order_id").isNotNull())
    no_lines = known.join(items.select("order_id"), "order_id", "left_anti").unionByName(
        orders.where(F.col("order_id").isNull()))
    without_lines = no_lines.withColumns({
        "order_item_id": F.lit(0),
        "product_id": F.lit(None).cast("string"),
        "seller_id": F.lit(None).cast("string"),
        "price": F.lit(None).cast("double"),
        "freight_value": F.lit(None).cast("double"),
        **({"product_category": F.lit(None).cast("string")} if products is not None else {}),
    })
    joined = (with_lines.unionByName(without_lines)
              .join(buyers, "customer_id", "inner")
              .withColumn("order_purchase_date", F.to_date("order_purchase_timestamp")))
    return delivery_metrics(joined).select(*columns)


def fact_payments(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per silver payment line whose order has a buyer record."""
    order_side = orders.select("order_id", "customer_id", "order_status",
                               "order_purchase_timestamp")
    buyers = customers.select("customer_id", "customer_state")
    joined = (payments.join(order_side, "order_id", "inner")
              .join(buyers, "customer_id", "inner")
              .withColumns({
                  "payment_type": humanize_label("payment_type"),
                  "order_purchase_date": F.to_date("order_purchase_timestamp"),
              }))
    return joined.select(*FACT_PAYMENTS_COLUMNS)


def daily_sales_summary(facts: DataFrame) -> DataFrame:
    """Per purchase day and non-null category: distinct orders, revenue and freight.

    Sums are exact and rounded half up to 2 decimals. ``total_orders`` does not add up across
    categories, since one order may span several.
    """
    return (facts.where(F.col("product_category").isNotNull())
            .groupBy(F.col("order_purchase_date").alias("sales_date"), "product_category")
            .agg(F.countDistinct("order_id").alias("total_orders"),
                 exact_sum("price").alias("total_revenue"),
                 exact_sum("freight_value").alias("total_freight")))


def dim_date(spark, start: dt.date = DEFAULT_CALENDAR[0],
             end: dt.date = DEFAULT_CALENDAR[1]) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; Sunday is day 1."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date_key"))
    dow = F.dayofweek("date_key")
    return days.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.month("date_key").alias("month_number"),
        F.date_format("date_key", "MMMM").alias("month_name"),
        F.quarter("date_key").alias("quarter"),
        F.date_format("date_key", "EEEE").alias("day_of_week"),
        dow.alias("day_number"),
        dow.isin(1, 7).alias("is_weekend"),
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """One row per person, with city and state taken together from the record with the
    smallest customer_id. The pick is a per-person group limit applied before the shuffle,
    so a person with a very large number of records does not overload one task."""
    first = keep_first_per_key(customers.select("customer_unique_id", "customer_id",
                                                "customer_city", "customer_state"),
                               ["customer_unique_id"], order_by=["customer_id"])
    return first.select("customer_unique_id", "customer_city", "customer_state")


def dim_product(products: DataFrame) -> DataFrame:
    """Silver products (already one per id) with the readable English category."""
    return products.select(
        "product_id",
        humanize_label("product_category_name_english").alias("product_category"),
        F.col("product_category_name").alias("product_category_portuguese"),
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Distinct sellers with title-cased (not trimmed) city; case-only variants collapse."""
    return sellers.select("seller_id", title_case("seller_city").alias("seller_city"),
                          "seller_state").distinct()


def dim_order_status(facts: DataFrame) -> DataFrame:
    """Distinct non-null statuses of fact_orders, compared exactly."""
    return facts.select("order_status").where(F.col("order_status").isNotNull()).distinct()
