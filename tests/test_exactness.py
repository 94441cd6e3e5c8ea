"""Cases where a small slip would go unnoticed: nulls in fingerprints, line breaks after times,
rounding, load times, partial publications and crashes between two merges."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from shopstar.functions.time import parse_timestamp
from shopstar.plans import audits, gold
from shopstar.plans.landing import landing_manifest_of
from shopstar.plans.model import RetailModel
from shopstar.session import new_run_dir
from shopstar.sources.raw import RAW_SCHEMAS
from shopstar.sources.warehouse import Warehouse
from shopstar.streaming.orders import StreamingDailySales


def test_times_followed_by_a_line_break_are_no_times(spark):
    df = spark.createDataFrame([("2017-01-01 10:00:00\n",), ("2017-01-01 10:00:00",)], "t string")
    assert [r[0] for r in df.select(parse_timestamp("t")).collect()] == [
        None, dt.datetime(2017, 1, 1, 10)]


def test_file_sizes_are_rounded_once(spark, tmp_path):
    for name, size in (("a", 26_214), ("b", 26_215), ("c", 5_243)):
        (tmp_path / name).write_bytes(b"x" * size)
    found = {r.file_name: r.size_mib for r in landing_manifest_of(spark, str(tmp_path)).collect()}
    assert found == {"a": 0.02, "b": 0.03, "c": 0.01}


def test_publishing_some_tables_leaves_the_others_visible(spark):
    wh = Warehouse(spark, new_run_dir(spark, "publish-test"))
    for run, tables in (("one", ("silver", "gold")), ("two", ("gold",))):
        for layer in tables:
            wh.write(spark.createDataFrame([(run,)], "run string"), run, layer, "t")
        wh.publish(run)
    assert wh.read("silver", "t").first()["run"] == "one"
    assert wh.read("gold", "t").first()["run"] == "two"
    with pytest.raises(FileNotFoundError):
        wh.read("bronze", "t")


def test_a_replayed_batch_moves_an_order_to_its_new_day_once(spark):
    def rows(table, *values):
        return spark.createDataFrame(values, RAW_SCHEMAS[table])

    def order(status, day):  # made up; "approved" sorts before "created" and so wins
        return ("o1", "c1", status, f"{day} 10:00:00", None, None, None, "2017-02-01 00:00:00")

    customers = spark.createDataFrame([("c1", "u1", "x", "SP")], "customer_id string, "
                                      "customer_unique_id string, customer_city string, "
                                      "customer_state string")
    products = spark.createDataFrame([("p1", "toys")],
                                     "product_id string, product_category_name_english string")
    root = new_run_dir(spark, "replay-test")
    job = StreamingDailySales(spark, root, customers, products, 2)
    job.merge_orders(rows("shop_orders", order("created", "2017-01-01")), 0)
    job.merge_items(rows("order_items", ("o1", 1, "p1", "s1", "2017-01-05 00:00:00", 5.0, 1.0)), 0)

    moved = rows("shop_orders", order("approved", "2017-01-02"))
    stopped = StreamingDailySales(spark, root, customers, products, 2)
    stopped._refresh = lambda ids: (_ for _ in ()).throw(RuntimeError("made-up crash"))
    with pytest.raises(RuntimeError):
        stopped.merge_orders(moved, 1)
    job.merge_orders(moved, 1)
    assert [(r.sales_date, r.total_orders) for r in job.read().collect()] == [
        (dt.date(2017, 1, 2), 1)]
