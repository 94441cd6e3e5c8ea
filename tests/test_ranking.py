"""Ranks and running totals over all rows equal those of one sorted list."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from shopstar.operators.ranking import with_running_totals


def test_ranks_and_totals_equal_a_sorted_list(spark):
    chance = random.Random(1)
    rows = [(i, chance.choice([None, 0, 3, 3, chance.randint(-50, 50)]), f"{i % 7}") for i in range(3000)]
    table = spark.createDataFrame(rows, "id long, rank int, row string").repartition(9)
    found = with_running_totals(table, [F.desc_nulls_last("rank"), F.col("id")],
                                {"total": F.col("rank").cast("decimal(20,0)"), "n": F.lit(1)})
    want, total = [], 0
    for at, row in enumerate(sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0])), 1):
        total += row[1] or 0
        want.append((row, at, Decimal(total), at))
    got = sorted(((tuple(r["row"]), r["rank"], r["total"], r["n"]) for r in found.collect()),
                 key=lambda r: r[1])
    assert got == want


def test_empty_table_has_no_ranks(spark):
    table = spark.createDataFrame([], "id long")
    assert with_running_totals(table, [F.col("id")], {"n": F.lit(1)}).count() == 0
