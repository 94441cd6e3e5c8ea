"""The 31 gold-layer quality checks, the combined report and the gate that stops a run.

Suites: primary keys (7), nulls (5), foreign keys (5), value ranges (5), row counts (7) and
silver-to-gold reconciliation (2).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.money import MONEY_DECIMAL
from shopstar.operators.quality import (
    FAIL, PASS, WARN, RangeRule, foreign_key_check, null_checks, primary_key_check,
    range_checks, row_count_checks, total_gap_check)
from shopstar.plans.model import RetailModel
from shopstar.plans.star_sql import with_tables

PRIMARY_KEYS = {
    "fact_orders": ["order_id", "order_item_id"],
    "fact_payments": ["order_id", "payment_sequential"],
    "dim_customer": ["customer_unique_id"],
    "dim_product": ["product_id"],
    "dim_sellers": ["seller_id"],
    "dim_date": ["date_key"],
    "dim_order_status": ["order_status"],
}

# Default minimum rows per gold table, sized for a marketplace of about 100,000 orders; pass
# minimums that fit the data being loaded.
DEFAULT_MINIMUMS = {
    "fact_orders": 100_000, "fact_payments": 90_000, "dim_customer": 90_000,
    "dim_product": 30_000, "dim_sellers": 3_000, "dim_date": 1_000, "dim_order_status": 5,
}

FOREIGN_KEYS = (
    ("fact_orders → dim_customer", "fact_orders", "customer_unique_id", "dim_customer",
     "customer_unique_id"),
    ("fact_orders → dim_product", "fact_orders", "product_id", "dim_product", "product_id"),
    ("fact_orders → dim_sellers", "fact_orders", "seller_id", "dim_sellers", "seller_id"),
    ("fact_orders → dim_order_status", "fact_orders", "order_status", "dim_order_status",
     "order_status"),
    ("fact_payments → dim_order_status", "fact_payments", "order_status", "dim_order_status",
     "order_status"),
)

DEFAULT_BLOCKING = frozenset({("primary_key", "fact_orders")})


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), list(frames))


def check_primary_keys_of(gold: Mapping[str, DataFrame]) -> DataFrame:
    return _union(primary_key_check(t, gold[t], k) for t, k in PRIMARY_KEYS.items())


def check_nulls_of(gold: Mapping[str, DataFrame]) -> DataFrame:
    orders = null_checks("fact_orders", gold["fact_orders"],
                         {"order_id": 0, "customer_unique_id": 0, "order_status": 0, "price": 5})
    pays = null_checks("fact_payments", gold["fact_payments"], {"payment_value": 0})
    return orders.unionByName(pays)


def check_foreign_keys_of(gold: Mapping[str, DataFrame]) -> DataFrame:
    return _union(foreign_key_check(label, gold[f], fc, gold[d], dk)
                  for label, f, fc, d, dk in FOREIGN_KEYS)


def range_rules(as_of: dt.date | None = None) -> list[RangeRule]:
    today: Column = F.lit(as_of) if as_of else F.current_date()
    return [
        RangeRule("Negative prices", "fact_orders", F.col("price") < 0),
        RangeRule("Negative freight", "fact_orders", F.col("freight_value") < 0),
        RangeRule("Negative payment_value", "fact_payments", F.col("payment_value") < 0),
        RangeRule("Future order dates", "fact_orders", F.col("order_purchase_date") > today),
        RangeRule("Negative delivery_days", "fact_orders", F.col("delivery_days") < 0, WARN),
    ]


def check_ranges_of(gold: Mapping[str, DataFrame], as_of: dt.date | None = None) -> DataFrame:
    return range_checks(gold, range_rules(as_of))


def check_row_counts_of(gold: Mapping[str, DataFrame],
                        minimums: Mapping[str, int] = DEFAULT_MINIMUMS) -> DataFrame:
    return row_count_checks(gold, minimums)


def check_reconciliation_of(silver_items: DataFrame, silver_payments: DataFrame,
                            gold: Mapping[str, DataFrame], tolerance: float = 1.0) -> DataFrame:
    price = total_gap_check(silver_items, gold["fact_orders"], "price", tolerance,
                            ("silver_price", "gold_price"))
    pay = total_gap_check(silver_payments, gold["fact_payments"], "payment_value", tolerance,
                          ("silver_payments", "gold_payments"))
    return price.select("silver_price", "gold_price",
                        F.col("difference").alias("price_difference"),
                        F.col("result").alias("revenue_check")).crossJoin(
        pay.select("silver_payments", "gold_payments",
                   F.col("difference").alias("payment_difference"),
                   F.col("result").alias("payment_check")))


def plain_number(c: Column) -> Column:
    """A number as plain decimal text: no exponent, trailing zeros dropped ('0.5', '12.0')."""
    text = c.cast("decimal(38,2)").cast("string")
    return F.regexp_replace(F.regexp_replace(text, "0+$", ""), "\\.$", ".0")


NULL_LIMITS = {
    "fact_orders": {"order_id": 0, "customer_unique_id": 0, "order_status": 0, "price": 5},
    "fact_payments": {"payment_value": 0},
}

RECONCILED = {"fact_orders": ("price", "revenue"), "fact_payments": ("payment_value", "payments")}


def _report_rows(*rows: Column) -> Column:
    return F.inline(F.array(*rows))


def _row(suite: str, check: str, target: Column, observed: Column, status: Column) -> Column:
    return F.struct(F.lit(suite).alias("suite"), F.lit(check).alias("check"),
                    target.alias("target"), observed.alias("observed"), status.alias("status"))


def _table_report(name: str, df: DataFrame, rules: list[RangeRule],
                  minimums: Mapping[str, int]) -> DataFrame:
    """Every per-table check of one gold table from a single aggregate (one scan): key
    uniqueness, null counts, range rules, row count and the reconciled money total."""
    limits = NULL_LIMITS.get(name, {})
    mine = [r for r in rules if r.table == name]
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.countDistinct(*[F.col(k) for k in PRIMARY_KEYS[name]]).alias("keys")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(limits)]
    aggs += [F.count_if(F.coalesce(r.violation, F.lit(False))).alias(f"rule_{i}")
             for i, r in enumerate(mine)]
    if name in RECONCILED:
        col = RECONCILED[name][0]
        aggs.append(F.round(F.sum(F.col(col).cast(MONEY_DECIMAL)), 2).alias("total"))
    m = df.agg(*aggs)
    rows_, keys = F.col("rows"), F.col("keys")
    out = [_row("primary_key", name, F.lit("0"), (rows_ - keys).cast("string"),
                F.when(rows_ == keys, PASS).otherwise(FAIL))]
    for i, (c, limit) in enumerate(limits.items()):
        n = F.col(f"null_{i}")
        ok = (n == 0) if not limit else ((n == 0) | (n * 100 < rows_ * F.lit(limit)))
        pct = F.when(rows_ > 0, F.floor((n * 20000 + rows_) / (rows_ * 2)) / 100.0)
        out.append(_row("nulls", f"{name}.{c}", F.lit(f"<{limit}" if limit else "0"),
                        plain_number(pct) if limit else n.cast("string"),
                        F.when((rows_ > 0) & ok, PASS).otherwise(FAIL)))
    for i, r in enumerate(mine):
        c = F.col(f"rule_{i}")
        out.append(_row("range", r.name, F.lit("0"), c.cast("string"),
                        F.when(c == 0, PASS).otherwise(r.severity)))
    if name in minimums:
        out.append(_row("row_count", name, F.lit(f">={minimums[name]}"), rows_.cast("string"),
                        F.when(rows_ >= minimums[name], PASS).otherwise(FAIL)))
    report = m.select(_report_rows(*out))
    if name in RECONCILED:
        return report, m.select(F.col("total").alias(f"gold_{name}"))
    return report, None


def quality_report_of(silver_items: DataFrame, silver_payments: DataFrame,
                      gold: Mapping[str, DataFrame], as_of: dt.date | None = None,
                      minimums: Mapping[str, int] = DEFAULT_MINIMUMS) -> DataFrame:
    """All 31 checks as suite, check, target, observed, status.

    Each gold table is scanned once for all of its own checks; the five reference checks
    are anti joins; reconciliation compares the silver totals with the totals already taken
    in the fact scans."""
    rules = range_rules(as_of)
    parts, totals = [], {}
    for name in PRIMARY_KEYS:
        report, total = _table_report(name, gold[name], rules, minimums)
        parts.append(report)
        if total is not None:
            totals[name] = total
    fk = check_foreign_keys_of(gold).select(
        F.lit("foreign_key").alias("suite"), F.col("relationship").alias("check"),
        F.lit("0").alias("target"), F.col("orphan_rows").cast("string").alias("observed"),
        F.col("result").alias("status"))
    parts.append(fk)
    silver = {"fact_orders": silver_items.agg(
        F.round(F.sum(F.col("price").cast(MONEY_DECIMAL)), 2).alias("silver_fact_orders")),
              "fact_payments": silver_payments.agg(
        F.round(F.sum(F.col("payment_value").cast(MONEY_DECIMAL)), 2)
        .alias("silver_fact_payments"))}
    for name, (_, check) in RECONCILED.items():
        diff = F.abs(F.col(f"silver_{name}") - F.col(f"gold_{name}"))
        parts.append(silver[name].crossJoin(totals[name]).select(_report_rows(
            _row("reconciliation", check, F.lit("<1"), plain_number(diff),
                 F.when(diff < 1, PASS).otherwise(FAIL)))))
    return _union(parts)


def blocking_failures(report: DataFrame,
                      blocking: Iterable[tuple[str, str]] | None = DEFAULT_BLOCKING) -> DataFrame:
    """Report rows that fail and are blocking (suite, check, status). ``None`` blocks on every
    check; WARN never blocks."""
    failed = report.where(F.col("status") == FAIL)
    if blocking is not None:
        pairs = [F.struct(F.lit(s), F.lit(c)) for s, c in blocking]
        key = F.struct(F.col("suite"), F.col("check"))
        failed = failed.where(key.isin(*pairs)) if pairs else failed.limit(0)
    return failed.select("suite", "check", "status")


class QualityGateError(RuntimeError):
    """Raised when a blocking check fails; the message names the failing checks."""


def enforce_gate(failures: DataFrame) -> None:
    """Raise when any blocking check failed. At most one row per check reaches the driver."""
    bad = failures.collect()
    if bad:
        names = ", ".join(f"{r['suite']}/{r['check']}" for r in bad)
        raise QualityGateError(f"blocking quality checks failed: {names}")


# Jobs over a raw folder ------------------------------------------------------------------

def _gold(spark: SparkSession, source_dir: str,
          names=tuple(PRIMARY_KEYS)) -> tuple[RetailModel, dict[str, DataFrame]]:
    """The named gold tables, written once and read back: each check then scans stored
    files instead of recomputing the joins behind fact_orders in every branch."""
    from shopstar.plans.layers import write_model_tables
    model = RetailModel.from_folder(spark, source_dir)
    order = [n for n in ("fact_orders", "fact_payments", "dim_customer", "dim_product",
                         "dim_sellers", "dim_date", "dim_order_status") if n in names]
    return model, write_model_tables(spark, model, order)[2]


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_primary_keys_of(_gold(spark, source_dir)[1])


def check_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_nulls_of(_gold(spark, source_dir, ("fact_orders", "fact_payments"))[1])


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_foreign_keys_of(_gold(spark, source_dir, (
        "fact_orders", "fact_payments", "dim_customer", "dim_product", "dim_sellers",
        "dim_order_status"))[1])


def check_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_ranges_of(_gold(spark, source_dir, ("fact_orders", "fact_payments"))[1])


def check_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_row_counts_of(_gold(spark, source_dir)[1])


def check_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    model, gold = _gold(spark, source_dir, ("fact_orders", "fact_payments"))
    return check_reconciliation_of(model.order_items, model.order_payments, gold)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 31 checks, written as a report table and read back."""
    from shopstar.plans.layers import materialize
    model, gold = _gold(spark, source_dir)
    report = quality_report_of(model.order_items, model.order_payments, gold)
    return materialize(spark, report, "gold", "quality_report")


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The blocking failures of the report (default: the fact_orders key check). Raises
    ``QualityGateError`` naming them when there are any; returns the empty result otherwise."""
    failures = blocking_failures(quality_report(spark, source_dir))
    enforce_gate(failures)
    return failures


# Reference SQL ---------------------------------------------------------------------------

_GOLD = with_tables("fact_orders", "fact_payments", "dim_customer", "dim_product",
                    "dim_sellers", "dim_date", "dim_order_status", "silver_order_items",
                    "silver_order_payments")


def _pk_sql(t: str, keys: list[str]) -> str:
    nonnull = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (f"SELECT '{t}' AS table_name, '{', '.join(keys)}' AS pk, count(*) AS total_rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {t} WHERE {nonnull}))"
            f" AS distinct_keys FROM {t}")


CHECK_PRIMARY_KEYS_SQL = _GOLD + "SELECT *, CASE WHEN total_rows = distinct_keys THEN 'PASS' " \
    "ELSE 'FAIL' END AS result FROM (" + "\nUNION ALL ".join(
        _pk_sql(t, k) for t, k in PRIMARY_KEYS.items()) + ")"


def _null_sql(t: str, c: str, limit: int) -> str:
    n = f"count(*) FILTER (WHERE {c} IS NULL)"
    ok = f"{n} = 0" if not limit else f"({n} = 0 OR {n} * 100 < count(*) * {limit})"
    return (f"SELECT '{t}.{c}' AS check_column, {n} AS null_count, count(*) AS total_rows, "
            f"CASE WHEN count(*) > 0 THEN floor(({n} * 20000 + count(*)) / (count(*) * 2)) / 100.0"
            f" END AS null_pct, CASE WHEN count(*) > 0 AND {ok} THEN 'PASS' ELSE 'FAIL' END"
            f" AS result FROM {t}")


_NULL_RULES = [("fact_orders", "order_id", 0), ("fact_orders", "customer_unique_id", 0),
               ("fact_orders", "order_status", 0), ("fact_payments", "payment_value", 0),
               ("fact_orders", "price", 5)]

CHECK_NULLS_SQL = _GOLD + "\nUNION ALL ".join(_null_sql(*r) for r in _NULL_RULES)

CHECK_FOREIGN_KEYS_SQL = _GOLD + "SELECT *, CASE WHEN orphan_rows = 0 THEN 'PASS' ELSE 'FAIL' " \
    "END AS result FROM (" + "\nUNION ALL ".join(
        f"SELECT '{label}' AS relationship, count(*) AS orphan_rows FROM {f} x "
        f"WHERE {fc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {d} y WHERE y.{dk} = x.{fc})"
        for label, f, fc, d, dk in FOREIGN_KEYS) + ")"

_RANGE_SQL = [("Negative prices", "fact_orders", "price < 0", "FAIL"),
              ("Negative freight", "fact_orders", "freight_value < 0", "FAIL"),
              ("Negative payment_value", "fact_payments", "payment_value < 0", "FAIL"),
              ("Future order dates", "fact_orders", "order_purchase_date > current_date", "FAIL"),
              ("Negative delivery_days", "fact_orders", "delivery_days < 0", "WARN")]

CHECK_RANGES_SQL = _GOLD + "\nUNION ALL ".join(
    f"SELECT '{n}' AS check_name, count(*) FILTER (WHERE {p}) AS count, "
    f"CASE WHEN count(*) FILTER (WHERE {p}) = 0 THEN 'PASS' ELSE '{s}' END AS result FROM {t}"
    for n, t, p, s in _RANGE_SQL)

CHECK_ROW_COUNTS_SQL = _GOLD + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({m} AS BIGINT) AS min_expected, "
    f"CASE WHEN count(*) >= {m} THEN 'PASS' ELSE 'FAIL' END AS result FROM {t}"
    for t, m in DEFAULT_MINIMUMS.items())
