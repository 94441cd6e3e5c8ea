"""Silver layer: typed, tidied, one row per natural key.

Every survivor rule is ``keep_first_per_key`` over the raw (or tidied) values, so a rerun on
silver output changes nothing and the result does not depend on file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.operators.clean import cast_timestamps, enrich_lookup, normalize_text
from shopstar.operators.dedup import distinct_rows, keep_first_per_key

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)


def parse_order_times(orders: DataFrame) -> DataFrame:
    """Parse the five milestone columns to ``timestamp_ntz``; bad text becomes null."""
    return cast_timestamps(orders, ORDER_TIME_COLUMNS)


def silver_orders(raw_orders: DataFrame) -> DataFrame:
    """One row per order_id: the raw row that sorts first, then its times parsed."""
    return parse_order_times(keep_first_per_key(raw_orders, ["order_id"]))


def silver_customers(raw_customers: DataFrame) -> DataFrame:
    """Title-cased, space-trimmed city and trimmed state; then one record per customer_id."""
    tidy = normalize_text(raw_customers, title=["customer_city"], trim=["customer_state"])
    return keep_first_per_key(tidy, ["customer_id"])


def silver_products(raw_products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add the English category name, then keep one row per product_id.

    The lookup join comes first, so a category translated twice can only add candidate rows
    that the key dedup then removes. The translation table is small and fixed, so the planner
    broadcasts it from its file-size estimate; no hint is forced.
    """
    enriched = enrich_lookup(raw_products, translation, "product_category_name",
                             ["product_category_name_english"])
    return keep_first_per_key(enriched, ["product_id"])


def silver_order_items(raw_items: DataFrame) -> DataFrame:
    """One row per (order_id, order_item_id); values unchanged, unknown orders kept."""
    return keep_first_per_key(raw_items, ["order_id", "order_item_id"])


def silver_order_payments(raw_payments: DataFrame) -> DataFrame:
    """One row per (order_id, payment_sequential); values unchanged."""
    return keep_first_per_key(raw_payments, ["order_id", "payment_sequential"])


def silver_sellers(raw_sellers: DataFrame) -> DataFrame:
    """Exact repeats dropped; a seller with two city spellings keeps both rows."""
    return distinct_rows(raw_sellers)


def silver_order_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Exact repeats dropped; text is compared exactly, line breaks included."""
    return distinct_rows(raw_reviews)


def silver_geolocation(raw_geolocation: DataFrame) -> DataFrame:
    """Exact repeats dropped; wrong coordinates are kept as they are."""
    return distinct_rows(raw_geolocation)
