"""Audit reports over raw, silver and gold tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions import exact_sum
from shopstar.operators.audit import bad_timestamp_values, duplicate_key_summary, orphan_summary
from shopstar.plans.model import RetailModel
from shopstar.plans.star_sql import money_sum_sql, parse_ts_sql, with_tables
from shopstar.sources.raw import load_raw


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def gold_census_of(model: RetailModel) -> DataFrame:
    """Row counts of both facts and four dimensions; distinct orders for the facts only."""
    def facts(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                      F.countDistinct("order_id").alias("distinct_orders"))

    def dims(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                      F.lit(None).cast("bigint").alias("distinct_orders"))

    return _union([facts("fact_orders", model.order_lines),
                   facts("fact_payments", model.fact_payments),
                   dims("dim_customer", model.dim_customer), dims("dim_product", model.dim_product),
                   dims("dim_sellers", model.dim_sellers), dims("dim_date", model.dim_date)])


def gold_census(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_census_of(RetailModel.from_folder(spark, source_dir))


def status_domain_audit_of(model: RetailModel) -> DataFrame:
    """Five labelled sections: the status domain, orphan statuses of each fact with their row
    counts, and each fact's null-status count (always one row)."""
    domain = model.dim_order_status

    def orphans(label: str, fact: DataFrame) -> DataFrame:
        found = (fact.where(F.col("order_status").isNotNull()).groupBy("order_status")
                 .agg(F.count(F.lit(1)).alias("n")))
        return (found.join(domain, "order_status", "left_anti")
                .select(F.lit(label).alias("test"), "order_status",
                        F.col("n").cast("string").alias("cnt")))

    def nulls(label: str, fact: DataFrame) -> DataFrame:
        return fact.agg(F.lit(label).alias("test"), F.lit("null_count").alias("order_status"),
                        F.count_if(F.col("order_status").isNull()).cast("string").alias("cnt"))

    values = domain.select(F.lit("1. dim_order_status values").alias("test"), "order_status",
                           F.lit(None).cast("string").alias("cnt"))
    return _union([values,
                   orphans("2. Orphan in fact_orders", model.order_lines),
                   orphans("3. Orphan in fact_payments", model.fact_payments),
                   nulls("4. NULL status fact_orders", model.order_lines),
                   nulls("5. NULL status fact_payments", model.fact_payments)])


def status_domain_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_domain_audit_of(RetailModel.from_folder(spark, source_dir))


def status_drill_across_of(model: RetailModel) -> DataFrame:
    """Each fact aggregated by status first, then matched on equal status (null unmatched)."""
    orders = model.order_lines.groupBy("order_status").agg(
        F.countDistinct("order_id").alias("order_count"),
        exact_sum("price").alias("item_revenue"))
    pays = model.fact_payments.groupBy(F.col("order_status").alias("_status")).agg(
        F.count(F.lit(1)).alias("payment_count"),
        exact_sum("payment_value").alias("payment_total"))
    joined = orders.join(pays, orders["order_status"] == pays["_status"], "full")
    return joined.select(F.coalesce("order_status", "_status").alias("order_status"),
                         "order_count", "item_revenue", "payment_count", "payment_total")


def status_drill_across(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_drill_across_of(RetailModel.from_folder(spark, source_dir))


TIME_COLUMNS = {
    "shop_orders": ["order_purchase_timestamp", "order_approved_at",
                    "order_delivered_carrier_date", "order_delivered_customer_date",
                    "order_estimated_delivery_date"],
    "order_items": ["shipping_limit_date"],
    "order_reviews": ["review_creation_date", "review_answer_timestamp"],
}


def timestamp_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw time values that are not valid timestamps, per table and column, with counts."""
    raw = load_raw(spark, source_dir, TIME_COLUMNS)
    return _union([bad_timestamp_values(raw[t], t, cols) for t, cols in TIME_COLUMNS.items()])


NATURAL_KEYS = {
    "shop_orders": ["order_id"],
    "order_customers": ["customer_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id"],
    "products": ["product_id"],
    "sellers": ["seller_id"],
    "category_translation": ["product_category_name"],
}


def duplicate_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated and conflicting rows per raw table and its natural key."""
    raw = load_raw(spark, source_dir, NATURAL_KEYS)
    return _union([
        duplicate_key_summary(raw[t], keys).select(
            F.lit(t).alias("table_name"), F.lit(", ".join(keys)).alias("key_columns"), "*")
        for t, keys in NATURAL_KEYS.items()])


def orphan_rows_audit_of(model: RetailModel) -> DataFrame:
    """Silver rows whose reference matches no parent value, relationship by relationship."""
    rels = [
        ("order_items", "order_id", "orders", "order_id"),
        ("order_payments", "order_id", "orders", "order_id"),
        ("order_reviews", "order_id", "orders", "order_id"),
        ("orders", "customer_id", "customers", "customer_id"),
        ("order_items", "product_id", "products", "product_id"),
        ("order_items", "seller_id", "sellers", "seller_id"),
        ("products", "product_category_name", "category_translation", "product_category_name"),
    ]
    tables = dict(model.silver_tables())
    tables["category_translation"] = model.raw["category_translation"]
    return _union([
        orphan_summary(tables[c], cc, tables[p], pc).select(
            F.lit(f"{c}.{cc} -> {p}.{pc}").alias("relationship"), "orphan_rows", "orphan_values")
        for c, cc, p, pc in rels])


def orphan_rows_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_rows_audit_of(RetailModel.from_folder(spark, source_dir))


# Reference SQL ---------------------------------------------------------------------------

def _bad_ts_sql(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value, "
            f"count(*) AS row_count FROM {table} WHERE {column} IS NOT NULL AND "
            f"({parse_ts_sql(column)}) IS NULL GROUP BY {column}")


TIMESTAMP_PARSE_AUDIT_SQL = "\nUNION ALL ".join(
    _bad_ts_sql(t, c) for t, cols in TIME_COLUMNS.items() for c in cols)


def _dup_sql(table: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    return f"""SELECT '{table}' AS table_name, '{k}' AS key_columns,
  CAST(sum(_rows) AS BIGINT) AS rows, CAST(sum(_variants) AS BIGINT) AS distinct_rows,
  count(*) AS distinct_keys, CAST(sum(_rows) - sum(_variants) AS BIGINT) AS repeated_rows,
  count(*) FILTER (WHERE _variants >= 2) AS conflicting_keys
FROM (SELECT {k}, count(*) AS _variants, sum(_copies) AS _rows
      FROM (SELECT *, count(*) AS _copies FROM {table} GROUP BY ALL) GROUP BY {k})"""


DUPLICATE_KEY_AUDIT_SQL = "\nUNION ALL ".join(_dup_sql(t, k) for t, k in NATURAL_KEYS.items())

ORPHAN_ROWS_AUDIT_SQL = with_tables(
    "silver_orders", "silver_customers", "silver_products", "silver_order_items",
    "silver_order_payments", "silver_sellers", "silver_order_reviews") + "\nUNION ALL ".join(
    f"""SELECT '{c}.{cc} -> {p}.{pc}' AS relationship, count(*) AS orphan_rows,
  count(DISTINCT {cc}) AS orphan_values FROM {cs} x WHERE {cc} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {ps} y WHERE y.{pc} = x.{cc})"""
    for c, cc, p, pc, cs, ps in [
        ("order_items", "order_id", "orders", "order_id", "silver_order_items", "silver_orders"),
        ("order_payments", "order_id", "orders", "order_id", "silver_order_payments",
         "silver_orders"),
        ("order_reviews", "order_id", "orders", "order_id", "silver_order_reviews",
         "silver_orders"),
        ("orders", "customer_id", "customers", "customer_id", "silver_orders",
         "silver_customers"),
        ("order_items", "product_id", "products", "product_id", "silver_order_items",
         "silver_products"),
        ("order_items", "seller_id", "sellers", "seller_id", "silver_order_items",
         "silver_sellers"),
        ("products", "product_category_name", "category_translation", "product_category_name",
         "silver_products", "category_translation"),
    ])
