"""Deterministic de-duplication.

``keep_first_per_key`` keeps, for each key, the whole row whose other columns sort first
(column order, ascending, nulls last), as ``row_number() = 1`` over a window partitioned by
the key. Spark plans that filter as a group limit on both sides of the shuffle: every task
first keeps only its best row per key, so a key holding a large share of all rows is reduced
map-side instead of landing whole in one task, and the answer does not depend on row order or
partitioning (rows that tie on every column are identical).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first_per_key(df: DataFrame, keys: Sequence[str],
                       order_by: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key: the row whose ``order_by`` columns sort first.

    ``order_by`` defaults to every non-key column in schema order. Null key parts form one
    group. Columns keep their order and types.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(order_by) if order_by is not None else rest
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return (df.withColumn("_first", F.row_number().over(window))
            .where(F.col("_first") == 1).drop("_first"))


def distinct_rows(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Drop rows equal in every column except ``ignore`` (null equals null).

    Lineage columns are ignored by default callers so that loads from several files dedup too.
    """
    compare = [c for c in df.columns if c not in set(ignore)]
    if len(compare) == len(df.columns):
        return df.distinct()
    return df.dropDuplicates(compare)
