"""Ranks and running totals over all rows of a table, without sorting them in one task.

Rows are dealt into ordered ranges. Each range is numbered and summed by itself, and then raised
by the count and sums of the ranges before it, which are as few as the partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.session import new_run_dir

#: monotonically_increasing_id counts rows in its lower 33 bits and partitions above them.
_PARTITION = 1 << 33


def with_running_totals(rows: DataFrame, order: list[F.Column], totals: dict[str, F.Column] | None = None
                        ) -> DataFrame:
    """Each row as the struct ``row``, its ``rank`` from 1, and running totals that include it.

    ``order`` must put any two different rows apart, or their ranks may change between runs.
    ``totals`` maps new names to the columns to add up; nulls count as 0. Rows that repeat each
    other get ranks of their own; an empty table gives an empty result.
    """
    totals = totals or {}
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place"),
                      *(F.coalesce(amount, F.lit(0)).alias(name) for name, amount in totals.items())))
    path = new_run_dir(rows.sparkSession, "ranked")
    placed.write.parquet(path)  # sampled ranges would differ if they were computed again
    placed = rows.sparkSession.read.schema(placed.schema).parquet(path).withColumn(
        "part", F.shiftright("place", 33))

    sizes = placed.groupBy("part").agg(
        F.count("*").alias("rank"), *(F.sum(name).alias(name) for name in totals))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row a partition
    earlier = F.broadcast(sizes.select("part", F.struct(*(
        F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name)
        for name in ["rank", *totals])).alias("earlier")))
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(earlier, "part").select(
        "row", (F.col("earlier.rank") + F.col("place") % _PARTITION + 1).alias("rank"),
        *((F.col("earlier")[name] + F.sum(name).over(within)).alias(name) for name in totals))
