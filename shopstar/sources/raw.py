"""The nine raw landing tables: declared schemas and readers.

Schemas are declared rather than inferred so that codes such as zip prefixes keep their
leading zeros and timestamps stay text until silver parses them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType


def _schema(spec: str) -> StructType:
    types = {"string": StringType(), "int": IntegerType(), "double": DoubleType()}
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


RAW_SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string,"
        " order_approved_at string, order_delivered_carrier_date string,"
        " order_delivered_customer_date string, order_estimated_delivery_date string"),
    "order_customers": _schema(
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string,"
        " customer_city string, customer_state string"),
    "order_items": _schema(
        "order_id string, order_item_id int, product_id string, seller_id string,"
        " shipping_limit_date string, price double, freight_value double"),
    "order_payments": _schema(
        "order_id string, payment_sequential int, payment_type string,"
        " payment_installments int, payment_value double"),
    "order_reviews": _schema(
        "review_id string, order_id string, review_score int, review_comment_title string,"
        " review_comment_message string, review_creation_date string,"
        " review_answer_timestamp string"),
    "products": _schema(
        "product_id string, product_category_name string, product_name_length int,"
        " product_description_length int, product_photos_qty int, product_weight_g int,"
        " product_length_cm int, product_height_cm int, product_width_cm int"),
    "sellers": _schema(
        "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string"),
    "geolocation": _schema(
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double,"
        " geolocation_city string, geolocation_state string"),
    "category_translation": _schema(
        "product_category_name string, product_category_name_english string"),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def raw_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw table from a folder holding ``<table>.parquet``, with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(folder, table))


def load_raw(spark: SparkSession, folder: str,
             tables: Iterable[str] = RAW_TABLES) -> dict[str, DataFrame]:
    """Lazy DataFrames for the named raw tables; nothing is read until an action runs."""
    return {t: read_raw(spark, folder, t) for t in tables}


def as_raw(frames: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Project given frames onto the declared raw columns, in declared order."""
    return {t: df.select(*RAW_SCHEMAS[t].fieldNames()) for t, df in frames.items()}
