"""Differences between table versions, and handover warnings from streams against the whole tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shopstar.operators.changes import changed_rows
from shopstar.plans.gold import fact_orders
from shopstar.plans.model import RetailModel
from shopstar.functions import parse_timestamp
from shopstar.session import new_run_dir
from shopstar.sources.raw import read_raw
from shopstar.streaming.handover import missed_handovers, start_handover_watch

SCHEMA = "id int, part int, name string, price double, `group` int"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_changes_equal_a_full_comparison(spark):
    chance = random.Random(8)
    before = {(i, p): (chance.choice(["a", None, ""]), chance.choice([1.0, None]), 1) for i in range(900)
              for p in (0, 1)}
    after = dict(before)
    for key in chance.sample(sorted(before), 30):
        del after[key]
    for key in chance.sample(sorted(after), 60):
        after[key] = (chance.choice(["a", None, ""]), chance.choice([1.0, None]), chance.choice([1, None]))
    after |= {(i, 0): ("new", None, None) for i in range(2000, 2020)}
    want = []
    for key in {*before, *after}:
        a, b = before.get(key), after.get(key)
        if a != b:
            names = ",".join(n for n, x, y in zip(("name", "price", "group"), a or (), b or ()) if x != y)
            want.append((*key, "inserted" if not a else "deleted" if not b else "changed", names or None))
    old, new = (spark.createDataFrame([(*k, *v) for k, v in t.items()], SCHEMA) for t in (before, after))
    assert rows(changed_rows(old, new, ["id", "part"])) == sorted(want, key=repr)
    assert changed_rows(old, old, ["id", "part"]).isEmpty()
    assert changed_rows(old.limit(0), new, ["id", "part"]).where("change = 'inserted'").count() == len(after)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_version_is_shuffled_once(spark):
    old, new = (spark.range(n).selectExpr("id", "string(id) name") for n in (90, 100))
    assert plan_of(changed_rows(old, new, ["id"])).count("Exchange hashpartitioning") == 2


def test_orders_are_shuffled_once_for_both_joins_with_lines(spark, sf001):
    model = RetailModel.from_folder(spark, sf001)
    root = new_run_dir(spark, "fact-test")
    stored = {}
    for name in ("orders", "customers", "order_items"):
        getattr(model, name).write.parquet(f"{root}/{name}")
        stored[name] = spark.read.parquet(f"{root}/{name}")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = fact_orders(stored["orders"], stored["customers"], stored["order_items"])
        facts.collect()
        assert "ReusedExchange" in plan_of(facts)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def land(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_warnings_equal_the_whole_tables_after_restarts(spark, odd_dir):
    scratch = new_run_dir(spark, "handover-test")
    raw = {t: read_raw(spark, odd_dir, t) for t in ("shop_orders", "order_items")}
    parts = {t: df.withColumn("at", F.pmod(F.xxhash64(*df.columns), F.lit(3))) for t, df in raw.items()}
    seen = []
    for step in range(3):
        for t, df in parts.items():
            land(df.where(F.col("at") == step).drop("at"), f"{scratch}/{t}", f"part={step}")
        query = start_handover_watch(spark, f"{scratch}/shop_orders", f"{scratch}/order_items", f"{scratch}/log",
                                     f"{scratch}/ckpt")
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]  # orders wait in files, not one by one in memory
        seen.append(set(rows(missed_handovers(spark.read.parquet(f"{scratch}/log")))))
    model = RetailModel.from_folder(spark, odd_dir)
    due = model.order_items.groupBy("order_id", "seller_id").agg(
        F.min(parse_timestamp("shipping_limit_date")).alias("deadline"))
    handed = F.col("order_delivered_carrier_date")
    want = rows(due.join(model.orders, "order_id").where(
        F.col("deadline").isNotNull() & F.col("seller_id").isNotNull() & (handed.isNull() | (handed > F.col("deadline"))))
        .select("order_id", "seller_id", "order_status", "deadline", handed))
    assert sorted(seen[-1], key=repr) == want
    assert seen[0] and seen[0] - seen[-1]  # some early warnings were corrected
    log = spark.read.parquet(f"{scratch}/log")
    early = missed_handovers(log, F.lit("2017-06-01").cast("timestamp_ntz")).count()
    assert 0 < early < len(want)
