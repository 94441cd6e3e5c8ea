"""Generic data audits: repeated rows per key, references to nothing, unparseable values.

Each returns a small DataFrame; the heavy work (distinct rows, anti joins, unpivoting) runs
distributed, and only the final one-row-per-table summaries are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.functions.time import is_bad_timestamp


def duplicate_key_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows, distinct_rows, distinct_keys, repeated_rows, conflicting_keys.

    Distinct rows treat null as equal to null; null key parts form one key. Conflicting keys
    are keys with two or more distinct rows. Two grouped aggregations, both combined
    map-side, so a hot key is reduced before it is shuffled.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*keys).agg(F.count(F.lit(1)).alias("_variants"),
                                         F.sum("_copies").alias("_rows"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_variants") >= 2).alias("conflicting_keys"),
    ).select("rows", "distinct_rows", "distinct_keys",
             (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
             "conflicting_keys")


def orphan_summary(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """One row: orphan_rows (child rows whose non-null value matches no parent key exactly)
    and orphan_values (their distinct values). Child rows are counted per value before the anti
    join, which can sort-merge, so neither side has to fit in memory; a null parent key hides
    nothing."""
    values = (child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_n")))
    keys = parent.select(F.col(key).alias("_v")).where(F.col("_v").isNotNull())
    missing = values.join(keys, "_v", "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_rows"),
                       F.count(F.lit(1)).alias("orphan_values"))


def bad_timestamp_values(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, raw_value, row_count) for non-null values of ``columns`` that
    are not valid 'yyyy-MM-dd HH:mm:ss' timestamps. One scan: the columns are unpivoted."""
    long = df.select(*columns).unpivot([], list(columns), "column_name", "raw_value")
    return (long.where(is_bad_timestamp("raw_value"))
            .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "raw_value",
                    "row_count"))
