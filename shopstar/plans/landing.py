"""Landing and bronze jobs: file manifests, bronze ingestion, CSV landing round trips and
table previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.operators.layout import fingerprints_equal
from shopstar.plans.pipeline import ingest_bronze_run
from shopstar.session import new_run_dir
from shopstar.sources.files import list_files, read_csv, write_csv
from shopstar.sources.raw import RAW_SCHEMAS, RAW_TABLES, read_raw
from shopstar.sources.warehouse import Warehouse


def landing_manifest_of(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Files directly in ``folder``: bare name and size in MiB rounded half up to 2 places."""
    files = list_files(spark, folder, glob)
    hundredths = F.expr("(length * 100 + 524288) div 1048576")
    return files.select("file_name", (hundredths / 100).alias("size_mib"))


def landing_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed raw table files of ``source_dir`` (one ``<table>.parquet`` per raw table)."""
    return landing_manifest_of(spark, source_dir, "{" + ",".join(RAW_TABLES) + "}.parquet")


def ingest_bronze(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every raw table written unchanged to bronze with load time and source file; returns
    the rows written per table. A rerun into the same ``root`` writes a new run and
    publishes it, replacing the bronze tables readers see."""
    wh = Warehouse(spark, root or new_run_dir(spark, "bronze"))
    run_id = wh.new_run_id()
    counts = ingest_bronze_run(spark, source_dir, wh, run_id, wh.started(run_id))
    wh.publish(run_id)
    return counts


def landing_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land each raw table as headed CSV in a new folder, read it back with the declared
    schema and compare row multisets (repeats counted)."""
    landing = new_run_dir(spark, "landing-csv")
    parts = []
    for t in RAW_TABLES:
        raw = read_raw(spark, source_dir, t)
        path = f"{landing}/{t}"
        write_csv(raw, path)
        back = read_csv(spark, path, RAW_SCHEMAS[t])
        cmp = fingerprints_equal(raw, back)
        parts.append(cmp.select(F.lit(t).alias("table_name"),
                                F.col("rows_a").alias("rows_written"),
                                F.col("rows_b").alias("rows_read"), "same_rows"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def table_preview_of(df: DataFrame, columns: list[str] | None = None, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of a table, optionally only ``columns``. Which rows is not defined;
    the limit lets Spark stop reading once it has them."""
    return (df.select(*columns) if columns else df).limit(n)


def table_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten rows of the raw orders table with all its columns."""
    return table_preview_of(read_raw(spark, source_dir, "shop_orders"))


# Reference SQL ---------------------------------------------------------------------------

RAW_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES)

LANDING_CSV_ROUNDTRIP_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written, count(*) AS rows_read, "
    f"true AS same_rows FROM {t}" for t in RAW_TABLES)
