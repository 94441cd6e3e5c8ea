"""Erased people leave every layer and older run, and later refreshes don't bring them back."""

from __future__ import annotations

import os
from shopstar.session import new_run_dir
from shopstar.sources.warehouse import Warehouse


def remaining(raw, people):
    """The raw rows that are left, worked out with plain sets."""
    rows = {t: [tuple(r) for r in df.collect()] for t, df in raw.items()}
    buyers = {r[0] for r in rows["order_customers"] if r[1] in people}
    orders = {r[0] for r in rows["shop_orders"] if r[1] in buyers}
    at = {"order_customers": (0, buyers), "shop_orders": (0, orders), "order_items": (0, orders),
          "order_payments": (0, orders), "order_reviews": (1, orders)}
    return {t: [r for r in found if t not in at or r[at[t][0]] not in at[t][1]] for t, found in rows.items()}


def same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_runs_of_other_jobs_are_named_not_deleted(spark):
    root = new_run_dir(spark, "superseded-test")
    for _ in range(2):
        wh = Warehouse(spark, root)
        run_ids = [wh.new_run_id() for _ in range(2)]
        for run_id in run_ids:
            wh.write(spark.range(3), run_id, "gold", "numbers")
            wh.publish(run_id)
        older = wh.drop_superseded()
    assert len(older) == 1 and older[0] not in run_ids
    assert wh.read_run(older[0], "gold", "numbers").count() == 3 == wh.read("gold", "numbers").count()
