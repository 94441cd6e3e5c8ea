"""Deterministic de-duplication: the survivor is the row whose other columns sort first."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopstar.operators.dedup import distinct_rows, keep_first_per_key

SCHEMA = "k string, a string, b int, c double"
ROWS = [
    ("k1", "b", 1, 1.0), ("k1", "a", 5, None), ("k1", "a", None, 2.0), ("k1", "a", 5, 0.5),
    ("k2", None, 1, 1.0), ("k2", "z", 1, 1.0),
    (None, "x", 1, 1.0), (None, "w", 2, 1.0),
    ("k3", "é", 1, 1.0), ("k3", "f", 1, 1.0),
]


def test_keeps_the_row_that_sorts_first_with_nulls_last(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["k"]: tuple(r) for r in keep_first_per_key(df, ["k"]).collect()}
    assert got["k1"] == ("k1", "a", 5, 0.5)
    assert got["k2"] == ("k2", "z", 1, 1.0)
    assert got[None] == (None, "w", 2, 1.0)
    assert got["k3"] == ("k3", "f", 1, 1.0)  # code-point order: 'f' < 'é'
    assert len(got) == 4


def test_independent_of_partitioning_and_idempotent(spark):
    df = spark.createDataFrame(ROWS * 3, SCHEMA)
    one = sorted(map(tuple, keep_first_per_key(df.repartition(1), ["k"]).collect()),
                 key=str)
    many = sorted(map(tuple, keep_first_per_key(df.repartition(5, "a"), ["k"]).collect()),
                  key=str)
    assert one == many
    again = keep_first_per_key(keep_first_per_key(df, ["k"]), ["k"])
    assert sorted(map(tuple, again.collect()), key=str) == one


def test_keeps_schema_and_column_order(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = keep_first_per_key(df, ["k"])
    assert out.schema == df.schema or [f.dataType for f in out.schema] == \
        [f.dataType for f in df.schema]
    assert out.columns == df.columns


def test_composite_keys(spark):
    df = spark.createDataFrame([("o1", 1, "p2"), ("o1", 1, "p1"), ("o1", 2, "p9")],
                               "o string, i int, p string")
    got = sorted(map(tuple, keep_first_per_key(df, ["o", "i"]).collect()))
    assert got == [("o1", 1, "p1"), ("o1", 2, "p9")]


def test_distinct_rows_treats_nulls_as_equal_and_can_ignore_columns(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", None, 1), ("a", None, 2)],
                               "x string, y string, lineage int")
    assert distinct_rows(df).count() == 2
    assert distinct_rows(df, ignore=["lineage"]).count() == 1


def test_hot_key_is_combined_before_the_shuffle(spark):
    df = spark.range(20000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("k"),
        F.col("id").cast("string").alias("v"))
    plan = keep_first_per_key(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.index("Exchange"):]
    assert "WindowGroupLimit" in before_shuffle
    assert keep_first_per_key(df, ["k"]).where("k = 'hot'").first()["v"] == "0"
