"""Streaming jobs load each landed file exactly once across reruns and failures."""

from __future__ import annotations

import pytest
from shopstar.plans.model import RetailModel
from shopstar.session import new_run_dir
from shopstar.sources.raw import RAW_SCHEMAS
from shopstar.streaming.ingest import bronze_row_counts, ingest_new_files_run
from shopstar.streaming.orders import StreamingDailySales


def land(spark, rows, table, folder):
    """Write rows as one more Parquet file in a landing folder (made-up rows for the test)."""
    spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.mode("append") \
        .parquet(folder)


def test_reruns_never_load_a_file_twice(spark):
    root = new_run_dir(spark, "ingest-test")
    landing, bronze, ckpt = f"{root}/landing", f"{root}/bronze", f"{root}/ckpt"
    table = "category_translation"
    land(spark, [("a", "A"), ("b", "B")], table, f"{landing}/{table}")
    ingest_new_files_run(spark, landing, bronze, ckpt, tables=[table])
    ingest_new_files_run(spark, landing, bronze, ckpt, tables=[table])
    assert bronze_row_counts(spark, bronze, [table]).first()["row_count"] == 2
    land(spark, [("c", "C")], table, f"{landing}/{table}")
    land(spark, [("a", "A")], table, f"{landing}/{table}")  # a repeat in a new file loads
    ingest_new_files_run(spark, landing, bronze, ckpt, tables=[table], max_files_per_trigger=1)
    out = spark.read.parquet(f"{bronze}/{table}")
    assert out.count() == 4
    assert out.select("_source_file").distinct().count() == 3
    assert out.columns[-2:] == ["_ingestion_timestamp", "_source_file"]


def order(oid, status, bought="2017-01-01 10:00:00"):
    return (oid, "c1", status, bought, None, None, None, "2017-01-10 00:00:00")


def test_orders_without_a_readable_date_have_their_own_day(spark):
    raw = {
        "shop_orders": [order("o1", "delivered"), order("o2", "delivered", "n/a"), order("o3", "shipped", "n/a")],
        "order_customers": [("c1", "ana", "10", "x", "SP")],
        "order_items": [(o, 1, "p1", "s1", "", 5.0, 1.0) for o in ("o1", "o2", "o3")],
        "products": [("p1", "casa", None, None, None, None, None, None, None)],
        "category_translation": [("casa", "home")]}
    frames = {t: spark.createDataFrame(rows, RAW_SCHEMAS[t]) for t, rows in raw.items()}

    def summary(df):
        return sorted(map(tuple, df.collect()), key=repr)

    model = RetailModel(spark, frames)
    job = StreamingDailySales(spark, new_run_dir(spark, "no-day-test"), model.customers, model.products, 4)
    job.merge_orders(frames["shop_orders"], 0)
    job.merge_items(frames["order_items"], 0)
    assert summary(job.read()) == summary(model.daily_sales_summary)
    assert None in [r[0] for r in summary(job.read())]

    # an earlier-sorting row of o2 has a date, so the order moves there
    later = spark.createDataFrame([order("o2", "canceled")], RAW_SCHEMAS["shop_orders"])
    job.merge_orders(later, 1)
    moved = RetailModel(spark, frames | {"shop_orders": frames["shop_orders"].union(later)})
    assert summary(job.read()) == summary(moved.daily_sales_summary)
