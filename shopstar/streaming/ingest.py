"""Append only newly landed files to bronze.

Each raw table's landing folder is read as a file stream. The stream's checkpoint records
every file it has read, and the Parquet file sink commits each micro-batch through its own
metadata log, so a rerun with no new file adds nothing and a run stopped midway and rerun
loads each file exactly once. ``availableNow`` makes each run a bounded job: it processes the
files present at start, possibly in several batches, and stops.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.sources.raw import RAW_SCHEMAS, RAW_TABLES


def ingest_new_files_run(spark: SparkSession, landing: str, bronze: str, checkpoint: str,
                         tables: Iterable[str] = RAW_TABLES,
                         loaded_at: dt.datetime | None = None,
                         max_files_per_trigger: int | None = None) -> None:
    """One ingestion run: every file landed under ``landing/<table>/`` and not yet loaded is
    appended to ``bronze/<table>`` with ``_ingestion_timestamp`` (this run's start) and
    ``_source_file`` (the file's bare name)."""
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    for t in tables:
        reader = spark.readStream.schema(RAW_SCHEMAS[t])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(f"{landing}/{t}").withColumns({
            "_ingestion_timestamp": F.lit(loaded_at).cast("timestamp"),
            "_source_file": F.col("_metadata.file_name"),
        })
        query = (stream.writeStream.format("parquet")
                 .option("checkpointLocation", f"{checkpoint}/{t}")
                 .trigger(availableNow=True).start(f"{bronze}/{t}"))
        query.awaitTermination()


def bronze_row_counts(spark: SparkSession, bronze: str,
                      tables: Iterable[str] = RAW_TABLES) -> DataFrame:
    """(table_name, row_count) of each bronze table. Reading a file-sink folder lists only
    committed files, so a half-written batch is never counted."""
    parts = [spark.read.parquet(f"{bronze}/{t}").agg(F.lit(t).alias("table_name"),
                                                     F.count(F.lit(1)).alias("row_count"))
             for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
