"""The retail star model, composed lazily from raw frames.

``RetailModel`` builds each silver and gold DataFrame once per instance and reuses the same
object, so a query that needs fact_orders twice shares one plan fragment (and Spark reuses the
exchange). Nothing is cached in memory and nothing runs until an action.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopstar.plans import gold, silver
from shopstar.sources.raw import load_raw

SILVER_TABLES = ("orders", "customers", "products", "order_items", "order_payments", "sellers",
                 "order_reviews", "geolocation")
GOLD_TABLES = ("fact_orders", "fact_payments", "daily_sales_summary", "dim_date", "dim_customer",
               "dim_product", "dim_sellers", "dim_order_status")

# Gold tables built from another gold table; writing that one first lets them read it.
GOLD_DEPENDS = {"daily_sales_summary": "fact_orders", "dim_order_status": "fact_orders"}


def write_waves(names) -> list[list[str]]:
    """``names`` in waves: a table comes after the table it is built from, when both are
    written; tables within a wave are independent of each other."""
    names = list(names)
    first = [n for n in names if GOLD_DEPENDS.get(n) not in names]
    later = [n for n in names if n not in first]
    return [w for w in (first, later) if w]


class RetailModel:
    """Silver and gold frames over a set of raw frames keyed by raw table name."""

    def __init__(self, spark: SparkSession, raw: Mapping[str, DataFrame],
                 calendar: tuple[dt.date, dt.date] = gold.DEFAULT_CALENDAR,
                 silver_tables: Mapping[str, DataFrame] | None = None):
        """``silver_tables`` supplies already-written silver tables by name (``orders``,
        ``customers``, ...); gold is then built from them instead of from ``raw``."""
        self.spark = spark
        self.raw = dict(raw)
        self.calendar = calendar
        self._given = dict(silver_tables or {})
        self._stored: set[str] = set()

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> RetailModel:
        return cls(spark, load_raw(spark, folder), **kwargs)

    # silver
    @cached_property
    def orders(self) -> DataFrame:
        if "orders" in self._given:
            return self._given["orders"]
        return silver.silver_orders(self.raw["shop_orders"])

    @cached_property
    def customers(self) -> DataFrame:
        if "customers" in self._given:
            return self._given["customers"]
        return silver.silver_customers(self.raw["order_customers"])

    @cached_property
    def products(self) -> DataFrame:
        if "products" in self._given:
            return self._given["products"]
        return silver.silver_products(self.raw["products"], self.raw["category_translation"])

    @cached_property
    def order_items(self) -> DataFrame:
        if "order_items" in self._given:
            return self._given["order_items"]
        return silver.silver_order_items(self.raw["order_items"])

    @cached_property
    def order_payments(self) -> DataFrame:
        if "order_payments" in self._given:
            return self._given["order_payments"]
        return silver.silver_order_payments(self.raw["order_payments"])

    @cached_property
    def sellers(self) -> DataFrame:
        if "sellers" in self._given:
            return self._given["sellers"]
        return silver.silver_sellers(self.raw["sellers"])

    @cached_property
    def order_reviews(self) -> DataFrame:
        if "order_reviews" in self._given:
            return self._given["order_reviews"]
        return silver.silver_order_reviews(self.raw["order_reviews"])

    @cached_property
    def geolocation(self) -> DataFrame:
        if "geolocation" in self._given:
            return self._given["geolocation"]
        return silver.silver_geolocation(self.raw["geolocation"])

    # gold
    @cached_property
    def fact_orders(self) -> DataFrame:
        return gold.fact_orders(self.orders, self.customers, self.order_items, self.products)

    @cached_property
    def order_lines(self) -> DataFrame:
        """fact_orders for uses that need no product category: built without the product join."""
        if "fact_orders" in self._stored:
            return self.fact_orders
        return gold.fact_orders(self.orders, self.customers, self.order_items)

    @cached_property
    def fact_payments(self) -> DataFrame:
        return gold.fact_payments(self.order_payments, self.orders, self.customers)

    @cached_property
    def daily_sales_summary(self) -> DataFrame:
        return gold.daily_sales_summary(self.fact_orders)

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.spark, *self.calendar)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(self.customers)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.products)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return gold.dim_sellers(self.sellers)

    @cached_property
    def dim_order_status(self) -> DataFrame:
        if "fact_orders" in self._stored:
            return gold.dim_order_status(self.fact_orders)
        # Every order with a buyer record has at least one fact_orders row (the item-0 row
        # when it has no lines), so its status domain is that of those orders; this skips the
        # line and product joins that building fact_orders would repeat.
        return gold.dim_order_status(self.orders.join(
            self.customers.select("customer_id"), "customer_id", "left_semi"))

    def use_stored(self, name: str, df: DataFrame) -> None:
        """Serve ``name`` from a stored copy from now on, so every table derived from it
        later (the summary and status dimension from fact_orders, gold from silver) reads
        the stored files instead of recomputing it."""
        if name not in SILVER_TABLES and name not in GOLD_TABLES:
            raise KeyError(name)
        self.__dict__[name] = df
        self._stored.add(name)

    def silver_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SILVER_TABLES}

    def gold_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in GOLD_TABLES}
