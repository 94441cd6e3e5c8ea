"""Streams of landed order and line files into silver orders and the daily sales summary.

The file source records which files each micro-batch read in its checkpoint; ``foreachBatch``
merges the batch into bucketed tables whose manifests remember the last applied batch id, so a
batch replayed after a restart is not applied twice. No watermark is set: a row that arrives
weeks late is merged like any other and updates the day it belongs to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructField, StructType

from shopstar.operators.merge import BucketedTable, stored
from shopstar.plans import gold, silver
from shopstar.plans.incremental import OrdersUpsert, first_per
from shopstar.sources.raw import RAW_SCHEMAS


def read_landed(spark: SparkSession, folder: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` for a raw table."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_orders_to_silver(spark: SparkSession, landing: str, table_root: str,
                           checkpoint: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True, buckets: int = 64) -> StreamingQuery:
    """Upsert every landed order row into silver orders by order_id.

    With ``available_now`` the query processes what has landed and stops; run it again
    after more files land. Otherwise it keeps running with the default trigger."""
    upsert = OrdersUpsert(spark, table_root, buckets)
    stream = read_landed(spark, landing, "shop_orders", max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda df, batch_id: upsert.merge(df, batch_id))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def silver_orders_from(spark: SparkSession, table_root: str, buckets: int = 64) -> DataFrame:
    return OrdersUpsert(spark, table_root, buckets).silver()


SUMMARY_SCHEMA = StructType([StructField("sales_date", DateType())]).add(
    "product_category", "string").add("total_orders", "long").add(
    "total_revenue", "double").add("total_freight", "double")

DAY_LINE_SCHEMA = StructType([StructField("order_purchase_date", DateType())]).add(
    "order_id", "string").add("order_item_id", "integer").add("product_category", "string").add(
    "price", "double").add("freight_value", "double")

#: Stands for null in the state's days: a day that no order has.
NO_DAY = dt.date(9999, 12, 31)

ORDER_DAY_SCHEMA = StructType([StructField("order_id", StringType()),
                               StructField("order_purchase_date", DateType())])


class StreamingDailySales:
    """The daily sales summary maintained from streams of order rows and order lines.

    Buyer records and products come as tables (``customers`` and ``products`` are their silver
    forms); they are stored in buckets once, when the object is made, and batches read only the
    buckets of their own buyers and products. State: surviving raw orders and lines, bucketed by
    order_id, and the summary's input lines (fact_orders rows with a category), bucketed by
    purchase day. Each micro-batch merges into the order or line state, rebuilds the fact
    lines of just the orders it names, moves them into their day buckets (an order whose
    winning row changed can leave one day for another), and recomputes the summary rows of
    exactly the days touched. The day each order is counted on is recorded last, so a batch that
    is replayed after a crash still knows the day to take the order from. Every read is limited to
    the buckets of the batch's own keys, not to the history. Orders without a readable purchase time
    share a day of their own, which the summary shows as null.
    """

    def __init__(self, spark: SparkSession, root: str, customers: DataFrame,
                 products: DataFrame, buckets: int = 64):
        self.spark = spark
        self.changed = f"{root}/changed"
        self.customers = self._stored(f"{root}/customers", customers, "customer_id", buckets)
        self.products = self._stored(f"{root}/products", products, "product_id", buckets)
        self.orders = BucketedTable(spark, f"{root}/orders", RAW_SCHEMAS["shop_orders"],
                                    ["order_id"], buckets, first_per("order_id"))
        self.items = BucketedTable(spark, f"{root}/order_items", RAW_SCHEMAS["order_items"],
                                   ["order_id"], buckets, first_per("order_id", "order_item_id"))
        self.order_days = BucketedTable(spark, f"{root}/order_days", ORDER_DAY_SCHEMA,
                                        ["order_id"], buckets)
        self.day_lines = BucketedTable(spark, f"{root}/day_lines", DAY_LINE_SCHEMA,
                                       ["order_purchase_date"], buckets)
        self.summary = BucketedTable(spark, f"{root}/daily_sales_summary", SUMMARY_SCHEMA,
                                     ["sales_date"], buckets)

    def _stored(self, root: str, rows: DataFrame, key: str, buckets: int) -> BucketedTable:
        table = BucketedTable(self.spark, root, rows.schema, [key], buckets)
        table.replace(rows)
        return table

    def merge_orders(self, batch: DataFrame, batch_id: int) -> None:
        self.orders.add(batch, batch_id)
        self._refresh(batch.select("order_id").distinct())

    def merge_items(self, batch: DataFrame, batch_id: int) -> None:
        self.items.add(batch, batch_id)
        self._refresh(batch.select("order_id").distinct())

    def _refresh(self, ids: DataFrame) -> None:
        """Replace the day lines of orders ``ids`` and recompute every day they touch."""
        ids = stored(ids, self.changed)
        orders = stored(silver.parse_order_times(self.orders.rows_of(ids)), self.changed)
        items = stored(self.items.rows_of(ids), self.changed)
        lines = (gold.fact_orders(orders, self.customers.read_for(orders), items,
                                  self.products.read_for(items))
                 .where(F.col("product_category").isNotNull())
                 .withColumn("order_purchase_date", F.coalesce("order_purchase_date", F.lit(NO_DAY)))
                 .select(*DAY_LINE_SCHEMA.fieldNames()))
        now = orders.select("order_id", F.coalesce(F.to_date("order_purchase_timestamp"), F.lit(NO_DAY))
                            .alias("order_purchase_date"))
        before = self.order_days.read_for(ids).join(ids, "order_id", "left_semi")
        # one row per day, so the calendar bounds the list
        days = sorted(r[0] for r in before.union(now).select("order_purchase_date").distinct().collect())
        if not days:
            return
        touched = self.spark.createDataFrame([(d,) for d in days], "order_purchase_date date")
        self.day_lines.merge(touched, lambda cur: cur.join(ids, "order_id", "left_anti")
                             .unionByName(lines))
        on_days = self.day_lines.read_for(touched).join(touched, "order_purchase_date",
                                                        "left_semi")
        fresh = gold.daily_sales_summary(on_days)
        keys = touched.select(F.col("order_purchase_date").alias("sales_date"))
        self.summary.merge(keys, lambda cur: cur.join(keys, "sales_date", "left_anti")
                           .unionByName(fresh))
        self.order_days.merge(ids, lambda cur: cur.join(ids, "order_id", "left_anti").union(now))

    def start(self, orders_landing: str, items_landing: str, checkpoint: str,
              max_files_per_trigger: int | None = None) -> None:
        """Process every file landed so far in both folders, then stop. Progress is kept in
        ``checkpoint``; call again after more files land."""
        for name, folder, step in (("shop_orders", orders_landing, self.merge_orders),
                                   ("order_items", items_landing, self.merge_items)):
            query = (read_landed(self.spark, folder, name, max_files_per_trigger)
                     .writeStream.foreachBatch(step)
                     .option("checkpointLocation", f"{checkpoint}/{name}")
                     .trigger(availableNow=True).start())
            query.awaitTermination()

    def read(self) -> DataFrame:
        return self.summary.read().withColumn("sales_date", F.nullif("sales_date", F.lit(NO_DAY)))
