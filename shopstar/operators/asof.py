"""As-of join: what was valid at the time of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_valid(events: DataFrame, versions: DataFrame, by: str, at: str, since: str, version: str,
               take: list[str]) -> DataFrame:
    """Each event with the columns ``take`` of the version valid ``at`` its time.

    That is, of the versions with the same ``by`` whose ``since`` isn't later, the one with the latest
    ``since``, ties to the highest ``version``. Events and versions are merged in one sorted pass per key, so
    a key with many of both costs their sum, not their product. Events without a time or an earlier version
    keep nulls; events without a key match versions without one.
    """
    marks = events.select(F.col(by).alias("by"), F.col(at).alias("at"), F.struct("*").alias("event"))
    known = versions.select(F.col(by).alias("by"), F.col(since).alias("at"), F.col(version).alias("order"),
                            F.struct(*take).alias("valid")).where("at is not null")
    # at the same time, versions come before events
    in_order = Window.partitionBy("by").orderBy("at", F.col("event").isNotNull(), "order").rowsBetween(
        Window.unboundedPreceding, 0)
    return (marks.unionByName(known, allowMissingColumns=True)
            .withColumn("valid", F.last("valid", ignorenulls=True).over(in_order))
            .where("event is not null").select("event.*", "valid.*"))
