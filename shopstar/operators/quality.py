"""Declarative data-quality checks. Each returns a small DataFrame of observed numbers and a
result; rules over one table share one aggregate, so a table is scanned once per suite.

Results are ``PASS``, ``WARN`` and ``FAIL``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.functions.money import MONEY_DECIMAL

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_check(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """table_name, pk, total_rows, distinct_keys, result. Passes when every row has a
    distinct, complete key: a repeated key or a null key part fails; an empty table passes.
    A multi-column distinct count cannot collide the way concatenated keys can."""
    return df.agg(
        F.lit(name).alias("table_name"), F.lit(", ".join(keys)).alias("pk"),
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct(*[F.col(k) for k in keys]).alias("distinct_keys"),
    ).withColumn("result", F.when(F.col("total_rows") == F.col("distinct_keys"), PASS)
                 .otherwise(FAIL))


def null_checks(name: str, df: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """One row per column: check_column, null_count, total_rows, null_pct, result.

    ``limits`` maps a column to its allowed null rate in percent: 0 means no nulls; otherwise
    the unrounded rate must be strictly below the limit. An empty table fails. null_pct is
    rounded half up to 2 places in integer arithmetic, so it is exact.
    """
    counts = df.agg(F.count(F.lit(1)).alias("total_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"n{i}")
                      for i, c in enumerate(limits)])
    rows = []
    for i, (col, limit) in enumerate(limits.items()):
        n, t = F.col(f"n{i}"), F.col("total_rows")
        pct = F.when(t > 0, F.floor((n * 20000 + t) / (t * 2)) / 100.0)
        ok = (n == 0) if not limit else ((n == 0) | (n * 100 < t * F.lit(limit)))
        rows.append(counts.select(
            F.lit(f"{name}.{col}").alias("check_column"), n.alias("null_count"),
            t.alias("total_rows"), pct.cast("double").alias("null_pct"),
            F.when((t > 0) & ok, PASS).otherwise(FAIL).alias("result")))
    return _union(rows)


def foreign_key_check(label: str, fact: DataFrame, column: str, dim: DataFrame,
                      key: str) -> DataFrame:
    """relationship, orphan_rows, result: fact rows whose non-null key is absent from the
    dimension. An anti join on non-null keys, so a null dimension key hides nothing; the fact's
    rows are counted per key first, so a frequent key is one row of the join."""
    keys = dim.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull())
    found = (fact.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k"))
             .agg(F.count(F.lit(1)).alias("_n")))
    missing = found.join(keys, "_k", "left_anti")
    return missing.agg(F.lit(label).alias("relationship"),
                       F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_rows")).withColumn(
        "result", F.when(F.col("orphan_rows") == 0, PASS).otherwise(FAIL))


@dataclass(frozen=True)
class RangeRule:
    """Rows matching ``violation`` break the rule; null matches never count."""
    name: str
    table: str
    violation: Column
    severity: str = FAIL


def range_checks(tables: Mapping[str, DataFrame], rules: Sequence[RangeRule]) -> DataFrame:
    """check_name, count, result for each rule; rules on one table share one scan."""
    out = []
    by_table: dict[str, list[RangeRule]] = {}
    for r in rules:
        by_table.setdefault(r.table, []).append(r)
    for table, group in by_table.items():
        counts = tables[table].agg(*[F.count_if(F.coalesce(r.violation, F.lit(False)))
                                     .alias(f"c{i}") for i, r in enumerate(group)])
        for i, r in enumerate(group):
            c = F.col(f"c{i}")
            out.append(counts.select(F.lit(r.name).alias("check_name"), c.alias("count"),
                                     F.when(c == 0, PASS).otherwise(r.severity).alias("result")))
    return _union(out)


def row_count_checks(tables: Mapping[str, DataFrame], minimums: Mapping[str, int]) -> DataFrame:
    """table_name, row_count, min_expected, result: passes when rows >= the minimum."""
    return _union([
        tables[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        .withColumn("min_expected", F.lit(minimum).cast("bigint"))
        .withColumn("result", F.when(F.col("row_count") >= F.col("min_expected"), PASS)
                    .otherwise(FAIL))
        for name, minimum in minimums.items()])


def total_gap_check(left: DataFrame, right: DataFrame, column: str, tolerance: float = 1.0,
                    prefix: tuple[str, str] = ("left", "right")) -> DataFrame:
    """One row: both exact totals rounded half up to 2 places, their absolute difference and
    a result (PASS when strictly below ``tolerance``; a null total fails)."""
    def total(df: DataFrame, alias: str) -> DataFrame:
        return df.agg(F.round(F.sum(F.col(column).cast(MONEY_DECIMAL)), 2).alias(alias))

    a, b = prefix
    both = total(left, a).crossJoin(total(right, b))
    diff = F.abs(F.col(a) - F.col(b))
    return both.select(
        F.col(a).cast("double").alias(a), F.col(b).cast("double").alias(b),
        diff.cast("double").alias("difference"),
        F.when(diff < F.lit(tolerance), PASS).otherwise(FAIL).alias("result"))
