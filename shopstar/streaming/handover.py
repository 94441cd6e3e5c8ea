"""Warnings of goods that sellers haven't handed to the carrier by the shipping deadline.

Orders and order lines arrive as two streams, in any order and however late. The rows that silver would keep
so far are stored in buckets by order. Each micro-batch adds its rows to them, judges the orders it names and
appends what it found to the log. Reading the log's last word on each order, at any moment, gives the warnings
that are due; a late handover takes a warning back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstar.functions import parse_timestamp
from shopstar.operators.merge import BucketedTable
from shopstar.plans.incremental import first_per
from shopstar.sources.raw import RAW_SCHEMAS
from shopstar.streaming.orders import read_landed


def judge_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order's sellers whose goods came too late or not yet; a row without seller if there are none."""
    deadlines = (items.where("seller_id is not null").groupBy("order_id", "seller_id")
                 .agg(F.min(parse_timestamp("shipping_limit_date")).alias("deadline")))
    handed_over = orders.select("order_id", "order_status", parse_timestamp("order_delivered_carrier_date")
                                .alias("handed_over_at"))
    late = F.col("deadline").isNotNull() & F.coalesce(F.col("handed_over_at") > F.col("deadline"), F.lit(True))
    return handed_over.join(deadlines, "order_id", "left").select(
        "order_id", F.when(late, F.col("seller_id")).alias("seller_id"), "order_status", "deadline",
        "handed_over_at")


class HandoverWatch:
    """The orders and lines seen so far, under ``root``, and the log of what was found about them."""

    def __init__(self, spark: SparkSession, root: str, log: str, buckets: int = 64):
        self.log = log
        self.tables = {name: BucketedTable(spark, f"{root}/{name}", RAW_SCHEMAS[name], ["order_id"], buckets,
                                           first_per(*keys))
                       for name, keys in (("shop_orders", ["order_id"]),
                                          ("order_items", ["order_id", "order_item_id"]))}

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Take in rows of both tables, told apart by ``_table``. A batch that is repeated after a stop adds
        nothing to the tables and says the same again in the log."""
        for name, table in self.tables.items():
            table.add(batch.where(F.col("_table") == name), batch_id)
        ids = batch.select("order_id").distinct()
        orders, items = (table.rows_of(ids) for table in self.tables.values())
        (judge_orders(orders, items).withColumn("change", F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(self.log))


def start_handover_watch(spark: SparkSession, orders_landing: str, items_landing: str, log: str,
                         checkpoint: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True, buckets: int = 64) -> StreamingQuery:
    """Follow the files landing for shop_orders and order_items, appending to the Parquet table ``log``.

    With ``available_now`` the query takes in what has landed and stops; start it again for more. The
    checkpoint folder holds the rows seen and which files were read, so stops lose and repeat nothing. No row
    is too late: the rows of an order stay.
    """
    watch = HandoverWatch(spark, f"{checkpoint}/rows", log, buckets)
    orders, items = (read_landed(spark, folder, name, max_files_per_trigger)
                     .select(*RAW_SCHEMAS[name].fieldNames(), F.lit(name).alias("_table"))
                     for folder, name in ((orders_landing, "shop_orders"), (items_landing, "order_items")))
    writer = (orders.unionByName(items, allowMissingColumns=True).writeStream.foreachBatch(watch.merge)
              .option("checkpointLocation", f"{checkpoint}/progress"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def missed_handovers(log: DataFrame, now: F.Column | None = None) -> DataFrame:
    """The warnings that stand: goods handed over after their deadline, or not at all.

    Deadlines after ``now`` give no warning yet; without it, every deadline counts as past.
    """
    newest = Window.partitionBy("order_id").orderBy(F.desc("change"))
    found = (log.withColumn("_age", F.rank().over(newest)).where("_age = 1 and seller_id is not null")
             .select("order_id", "seller_id", "order_status", "deadline", "handed_over_at").distinct())
    return found if now is None else found.where(F.col("deadline") < now)
