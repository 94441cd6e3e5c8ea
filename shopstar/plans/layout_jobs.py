"""Layout and statistics jobs over the gold tables: compaction, clustering and profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.operators.layout import (
    cluster_by, compact, data_files, file_ranges, files_for_size, fingerprints_equal,
    path_bytes, zorder)
from shopstar.operators.profile import column_profiles
from shopstar.plans.layers import write_model_tables
from shopstar.plans.model import GOLD_TABLES, RetailModel
from shopstar.plans.pipeline import MIN_CLUSTERED_FILES, TARGET_FILE_BYTES
from shopstar.sources.warehouse import Warehouse


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def write_gold(spark: SparkSession, source_dir: str, tables=GOLD_TABLES
               ) -> tuple[Warehouse, str, dict[str, DataFrame]]:
    """Build and write the named gold tables as Spark partitions them; return them read back."""
    return write_model_tables(spark, RetailModel.from_folder(spark, source_dir), tables)


def compact_tables_of(spark: SparkSession, wh: Warehouse, run: str, tables=GOLD_TABLES,
                      target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite each table as about size/target files (at least one, never more than before)
    into a new run, verify that every table kept its rows, then publish the new run. Readers
    keep seeing the old copy until all compacted copies are complete and verified."""
    new_run = wh.new_run_id()
    parts = []
    for name in tables:
        src = wh.table_path(run, "gold", name)
        dst = wh.table_path(new_run, "gold", name)
        before = spark.read.parquet(src)
        files_before = len(data_files(spark, src))
        n = min(max(1, files_before), files_for_size(path_bytes(spark, src), target_bytes))
        compact(before, dst, n)
        after = spark.read.parquet(dst)
        cmp = fingerprints_equal(before, after)
        parts.append(cmp.select(
            F.lit(name).alias("table_name"), F.col("rows_a").alias("rows_before"),
            F.col("rows_b").alias("rows_after"), F.lit(files_before).cast("bigint")
            .alias("files_before"), F.lit(len(data_files(spark, dst))).cast("bigint")
            .alias("files_after"), "same_rows"))
    report = wh.write(_union(parts), new_run, "audit", "compaction")
    result = spark.read.parquet(report)
    if result.where(~F.col("same_rows")).isEmpty():
        wh.publish(new_run)
    return result


def compact_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the gold tables, compacts each and reports rows and files before and after."""
    wh, run, _ = write_gold(spark, source_dir)
    return compact_tables_of(spark, wh, run)


def clustered_table(spark: SparkSession, source_dir: str, name: str, columns: tuple[str, ...],
                    target_bytes: int = TARGET_FILE_BYTES,
                    min_files: int = MIN_CLUSTERED_FILES) -> tuple[DataFrame, DataFrame]:
    """Write a gold table, rewrite it clustered on ``columns`` and record each file's min and
    max of those columns. Returns (rows as rewritten, per-file ranges)."""
    wh, run, written = write_gold(spark, source_dir, (name,))
    src = wh.table_path(run, "gold", name)
    n = files_for_size(path_bytes(spark, src), target_bytes, min_files)
    laid = zorder(written[name], columns, n) if len(columns) > 1 else \
        cluster_by(written[name], columns[0], n)
    dst = wh.table_path(run, "clustered", name)
    laid.write.mode("overwrite").parquet(dst)
    ranges = file_ranges(spark, dst, columns)
    ranges.write.mode("overwrite").parquet(wh.table_path(run, "clustered", f"{name}_file_ranges"))
    return spark.read.parquet(dst), spark.read.parquet(
        wh.table_path(run, "clustered", f"{name}_file_ranges"))


def zorder_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """fact_orders Z-ordered by purchase date and buyer state."""
    return clustered_table(spark, source_dir, "fact_orders",
                           ("order_purchase_date", "customer_state"))[0]


def zorder_fact_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """fact_payments Z-ordered by purchase date and payment type."""
    return clustered_table(spark, source_dir, "fact_payments",
                           ("order_purchase_date", "payment_type"))[0]


def cluster_daily_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily summary range-clustered by date: files hold disjoint date ranges."""
    return clustered_table(spark, source_dir, "daily_sales_summary", ("sales_date",))[0]


def column_stats_of(tables: dict[str, DataFrame], exact: bool = True,
                    rsd: float = 0.008) -> DataFrame:
    """Profiles of the given tables; ``exact=False`` estimates distinct counts (relative
    standard error ``rsd``; 0.008 keeps every estimate well inside 5%)."""
    return column_profiles(tables, exact=exact, rsd=rsd, lengths=exact)


def column_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact profile of every column of the eight gold tables, recorded with the tables."""
    wh, run, gold = write_gold(spark, source_dir)
    stats = column_stats_of(gold)
    wh.write(stats, run, "audit", "column_stats")
    return wh.read_run(run, "audit", "column_stats")


def approx_column_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cheap profile: estimated distinct counts (one HyperLogLog++ sketch per column), exact
    nulls, min and max."""
    wh, run, gold = write_gold(spark, source_dir)
    stats = column_stats_of(gold, exact=False).select(
        "table_name", "column_name", "null_count", "distinct_count", "min_value", "max_value")
    wh.write(stats, run, "audit", "approx_column_stats")
    return wh.read_run(run, "audit", "approx_column_stats")


# Reference SQL ---------------------------------------------------------------------------

# Column kinds of the eight gold tables, in table order: 's' text, anything else not text.
GOLD_COLUMNS = {
    "fact_orders": "order_id s, order_item_id i, customer_id s, customer_unique_id s, "
                   "order_status s, order_purchase_timestamp t, order_purchase_date d, "
                   "order_approved_at t, order_delivered_customer_date t, "
                   "order_estimated_delivery_date t, customer_city s, customer_state s, "
                   "product_id s, seller_id s, product_category s, price f, freight_value f, "
                   "delivery_days i, is_late_delivery b",
    "fact_payments": "order_id s, payment_sequential i, customer_id s, order_status s, "
                     "payment_type s, payment_installments i, payment_value f, "
                     "order_purchase_timestamp t, order_purchase_date d, customer_state s",
    "daily_sales_summary": "sales_date d, product_category s, total_orders i, total_revenue f, "
                           "total_freight f",
    "dim_date": "date_key d, year i, month_number i, month_name s, quarter i, day_of_week s, "
                "day_number i, is_weekend b",
    "dim_customer": "customer_unique_id s, customer_city s, customer_state s",
    "dim_product": "product_id s, product_category s, product_category_portuguese s, "
                   "product_weight_g i, product_length_cm i, product_height_cm i, "
                   "product_width_cm i",
    "dim_sellers": "seller_id s, seller_city s, seller_state s",
    "dim_order_status": "order_status s",
}


def _stats_sql(table: str, column: str, kind: str) -> str:
    text = kind == "s"
    lengths = (f"CAST(max(length({column})) AS INTEGER), avg(length({column}))" if text
               else "CAST(NULL AS INTEGER), CAST(NULL AS DOUBLE)")
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"CAST(min({column}) AS VARCHAR) AS min_value, "
            f"CAST(max({column}) AS VARCHAR) AS max_value, "
            f"count(*) FILTER (WHERE {column} IS NULL) AS null_count, "
            f"count(DISTINCT {column}) AS distinct_count, {lengths} FROM {table}")


def _column_stats_sql() -> str:
    from shopstar.plans.star_sql import with_tables
    parts = []
    for table, spec in GOLD_COLUMNS.items():
        for item in spec.split(","):
            column, kind = item.split()
            parts.append(_stats_sql(table, column, kind))
    return with_tables(*GOLD_COLUMNS) + "\nUNION ALL ".join(parts)


COLUMN_STATS_SQL = _column_stats_sql()
