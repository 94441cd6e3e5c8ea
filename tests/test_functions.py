"""Column expressions: title case, labels, timestamp parsing and money rounding."""

from __future__ import annotations

import datetime as dt


from shopstar.functions import (
    exact_sum, humanize_label, is_bad_timestamp, parse_timestamp, rounded_half_up, tidy_name,
    title_case)


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_title_case_splits_on_spaces_only(spark):
    df = one_column(spark, ["MOGI-GUACU", "santa barbara d'oeste", "\tsao paulo",
                            "são  josé", None, ""])
    got = [r[0] for r in df.select(title_case("x")).collect()]
    assert got == ["Mogi-guacu", "Santa Barbara D'oeste", "\tsao Paulo", "São  José", None, ""]


def test_tidy_name_trims_spaces_but_not_tabs(spark):
    df = one_column(spark, ["  SAO PAULO ", "\trio\t", " a  b "])
    got = [r[0] for r in df.select(tidy_name("x")).collect()]
    assert got == ["Sao Paulo", "\trio\t", "A  B"]


def test_humanize_label(spark):
    df = one_column(spark, ["credit_card", "not_defined", "boleto", None])
    got = [r[0] for r in df.select(humanize_label("x")).collect()]
    assert got == ["Credit Card", "Not Defined", "Boleto", None]


def test_parse_timestamp_accepts_only_the_raw_layout(spark):
    values = ["2017-10-02 23:59:00", "2017-02-30 10:00:00", "0000-00-00 00:00:00", "",
              "n/a", "2017/05/04 10:22", "2017-10-02", "2017-1-05 10:00:00",
              "2017-10-02 24:00:00", " 2017-10-02 10:00:00", None]
    rows = one_column(spark, values).select(parse_timestamp("x").alias("t"),
                                            is_bad_timestamp("x").alias("bad")).collect()
    assert rows[0]["t"] == dt.datetime(2017, 10, 2, 23, 59)
    assert all(r["t"] is None for r in rows[1:])
    assert [r["bad"] for r in rows] == [False] + [True] * 9 + [False]
    assert one_column(spark, values[:1]).select(parse_timestamp("x")).schema[0].dataType \
        .typeName() == "timestamp_ntz"


def test_money_rounds_half_up_on_the_decimal_value(spark):
    df = one_column(spark, [1.005, 2.675, 0.125], "double")
    got = [r[0] for r in df.select(rounded_half_up("x")).collect()]
    assert got == [1.01, 2.68, 0.13]
    assert df.select(exact_sum("x")).first()[0] == 3.81


def test_exact_sum_is_null_when_all_null_and_ignores_nulls(spark):
    df = one_column(spark, [None, None], "double")
    assert df.select(exact_sum("x")).first()[0] is None
    df = one_column(spark, [0.1, None, 0.2], "double")
    assert df.select(exact_sum("x")).first()[0] == 0.3


def test_exact_sum_does_not_depend_on_partitioning(spark):
    values = [0.1 * i + 0.005 for i in range(500)]
    df = one_column(spark, values, "double")
    a = df.repartition(1).select(exact_sum("x")).first()[0]
    b = df.repartition(7).select(exact_sum("x")).first()[0]
    assert a == b
