"""Jobs that build one silver or gold table from a raw folder, write it and return it.

Each job takes ``(spark, source_dir)``: the folder holding the raw ``<table>.parquet`` files.
It writes the table into a fresh warehouse under the session's shared folder and returns the
written table read back, so callers see exactly what was stored and the lineage is cut.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopstar.functions import is_bad_timestamp, parse_timestamp
from shopstar.operators.dedup import keep_first_per_key
from shopstar.plans import silver
from shopstar.plans.model import RetailModel, write_waves
from shopstar.session import new_run_dir, run_concurrently
from shopstar.sources.raw import read_raw
from shopstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def materialize(spark: SparkSession, df: DataFrame, layer: str, name: str,
                warehouse: Warehouse | None = None) -> DataFrame:
    """Write ``df`` as ``layer.name`` in a new run, publish the run and read the table back."""
    wh = warehouse or Warehouse(spark, new_run_dir(spark, f"{layer}-{name}"))
    run = wh.new_run_id()
    wh.write(df, run, layer, name)
    wh.publish(run)
    return wh.read(layer, name)


def write_model_tables(spark: SparkSession, model: RetailModel, names, layer: str = "gold",
                       warehouse: Warehouse | None = None
                       ) -> tuple[Warehouse, str, dict[str, DataFrame]]:
    """Write the named model tables in order, each read back and substituted into the model
    so later tables build on the stored copy. Publishes the run; returns the tables."""
    wh = warehouse or Warehouse(spark, new_run_dir(spark, layer))
    run = wh.new_run_id()
    out = {}
    for wave in write_waves(names):
        frames = {name: getattr(model, name) for name in wave}
        run_concurrently({name: (lambda n=name: wh.write(frames[n], run, layer, n))
                          for name in wave})
        for name in wave:
            out[name] = wh.read_run(run, layer, name)
            model.use_stored(name, out[name])
    wh.publish(run)
    return wh, run, {name: out[name] for name in names}


def silver_orders_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders; logs how many milestone values could not be parsed."""
    survivors = keep_first_per_key(read_raw(spark, source_dir, "shop_orders"), ["order_id"])
    bad = Observation("unparseable_times")
    watched = survivors.observe(bad, *[F.count_if(is_bad_timestamp(c)).alias(c)
                                       for c in silver.ORDER_TIME_COLUMNS])
    out = materialize(spark, silver.parse_order_times(watched), "silver", "orders")
    counts = bad.get
    log.info("unparseable time values in silver orders: %s (total %d)", counts,
             sum(v or 0 for v in counts.values()))
    return out


def _silver_job(attr: str, layer_name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        model = RetailModel.from_folder(spark, source_dir)
        return materialize(spark, getattr(model, attr), "silver", layer_name)
    job.__name__ = f"silver_{layer_name}_table"
    job.__doc__ = f"Silver {layer_name}: built from the raw folder, written and read back."
    return job


silver_customers_table = _silver_job("customers", "customers")
silver_products_table = _silver_job("products", "products")
silver_order_items_table = _silver_job("order_items", "order_items")
silver_order_payments_table = _silver_job("order_payments", "order_payments")
silver_sellers_table = _silver_job("sellers", "sellers")
silver_order_reviews_table = _silver_job("order_reviews", "order_reviews")
silver_geolocation_table = _silver_job("geolocation", "geolocation")


def _gold_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        model = RetailModel.from_folder(spark, source_dir)
        return materialize(spark, getattr(model, name), "gold", name)
    job.__name__ = f"{name}_table"
    job.__doc__ = f"Gold {name}: built from the raw folder through silver, written and read back."
    return job


fact_orders_table = _gold_job("fact_orders")
fact_payments_table = _gold_job("fact_payments")
daily_sales_summary_table = _gold_job("daily_sales_summary")
dim_customer_table = _gold_job("dim_customer")
dim_product_table = _gold_job("dim_product")
dim_sellers_table = _gold_job("dim_sellers")
dim_order_status_table = _gold_job("dim_order_status")


def dim_date_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar, written with the gold model.

    Its rows depend on the calendar bounds alone. The job also counts the raw order rows purchased
    outside the calendar, repeated ones included, since those fall out of every monthly slice.
    """
    model = RetailModel.from_folder(spark, source_dir)
    start, end = model.calendar
    outside = (model.raw["shop_orders"].select(F.to_date(parse_timestamp("order_purchase_timestamp")).alias("d"))
               .where(~F.col("d").between(F.lit(start), F.lit(end))).count())
    log.info("order rows purchased outside the calendar %s..%s: %d", start, end, outside)
    return materialize(spark, model.dim_date, "gold", "dim_date")
