"""Edge cases of the cleaning rules, keys and per-key operators, on small
rows built here."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cargoline.functions import cleanse as C
from cargoline.functions.keys import date_key, key_if_present, surrogate_key
from cargoline.operators.relational import (
    after_high_water_mark,
    first_per_key,
    lookup,
    one_row_per_key,
    upsert_by_key,
)
from cargoline.plans.dimensions import dim_date


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr("x").alias("y")).collect()]


def test_country_standardized(spark):
    got = col_values(spark, [" ee. uu. ", " Puerto Rico", None, "EE. UU."], C.standardize_country)
    assert got == ["United States", "Puerto Rico", None, "United States"]


def test_digit_states_nulled_before_trim(spark):
    got = col_values(spark, ["12345", " 123 ", " CA ", "", "12\n"], C.null_if_digits)
    assert got == [None, "123", "CA", "", "12\n"]
    lenient = col_values(spark, ["12345", ""], lambda c: C.null_if_digits(c, null_empty=True))
    assert lenient == [None, None]


def test_country_repair_by_exact_trimmed_match(spark):
    got = col_values(spark, [" Mï؟½xico ", "Unmappï؟½d", "Etiopï؟½a", None], C.repair_country)
    assert got == ["Mexico", "Unmappï؟½d", "Etiopía", None]


def test_mojibake_and_question_mark(spark):
    assert col_values(spark, [" Sï؟½o Paulo? "], C.repair_mojibake) == ["São Paulo@"]


def test_trim_leaves_tabs(spark):
    assert col_values(spark, ["\t a \t", "  b  "], C.trim_spaces) == ["\t a \t", "b"]


def test_default_description(spark):
    assert col_values(spark, [None, "  "], C.default_text) == ["No description available", ""]


def test_money_half_up_from_shortest_text(spark):
    got = col_values(spark, [None, -3.456, 1.005, 2.675], lambda c: C.decimal_or_zero(c, 2), "double")
    assert got == [Decimal("0.00"), Decimal("-3.46"), Decimal("1.01"), Decimal("2.68")]


def test_money_overflow_raises(spark):
    with pytest.raises(Exception):
        col_values(spark, [1e20], lambda c: C.decimal_or_zero(c, 2), "double")


def test_strict_dates(spark):
    got = col_values(spark, ["1/3/2018 2:05", "01/03/2018 02:05", None], lambda c: C.parse_date_strict(c, C.ORDER_TS_FORMAT, "d"))
    assert got == [datetime.date(2018, 1, 3)] * 2 + [None]
    with pytest.raises(Exception):
        col_values(spark, ["junk"], lambda c: C.parse_date_strict(c, C.ORDER_TS_FORMAT, "d"))


def test_lenient_dates(spark):
    got = col_values(spark, ["1/3/2018", "2/30/2018", "junk", "1/3/2018 2:05", "1/3/2018 2:05:09"], C.parse_date_lenient)
    assert got == [datetime.date(2018, 1, 3), None, None, datetime.date(2018, 1, 3), datetime.date(2018, 1, 3)]


def test_surrogate_keys(spark):
    df = spark.createDataFrame([(1, "Ann", None)], "a bigint, b string, c string")
    r = df.select(surrogate_key("a").alias("k1"), surrogate_key("b", "c").alias("k2"), key_if_present("b", "c").alias("k3")).first()
    assert r.k1 == "c4ca4238a0b923820dcc509a6f75849b"
    assert r.k2 == "ba2079821b1d59dc26bd3e45025b7b84"
    assert r.k3 is None


def test_date_key(spark):
    df = spark.createDataFrame([(datetime.date(2024, 3, 9),), (None,)], "d date")
    assert [r[0] for r in df.select(date_key("d")).collect()] == [20240309, None]


def test_first_per_key_lowest_item_nulls_last(spark):
    # Items 7 and 3 of one order disagree on status; a null item id never wins.
    df = spark.createDataFrame(
        [(1, 7, "B"), (1, 3, "A"), (1, None, "Z"), (2, None, "Q"), (None, 5, "N")],
        "order_id bigint, order_item_id bigint, status string",
    )
    got = {r.order_id: r.status for r in first_per_key(df, ["order_id"], ["order_item_id"]).collect()}
    assert got == {1: "A", 2: "Q", None: "N"}


def test_lookup_null_parts_never_match_but_null_safe_does(spark):
    df = spark.createDataFrame([("a", None), ("a", 1), (None, 1)], "k string, z bigint")
    dim = spark.createDataFrame([("a", None, "x"), ("a", 1, "y"), (None, 1, "n")], "k string, z bigint, v string")
    plain = sorted(repr((r.k, r.z, r.v)) for r in lookup(df, dim, ["k", "z"]).collect())
    assert plain == sorted(repr(t) for t in [("a", None, None), ("a", 1, "y"), (None, 1, None)])
    safe = sorted(repr((r.k, r.z, r.v)) for r in lookup(df, dim, ["k", "z"], null_safe=["z"]).collect())
    assert safe == sorted(repr(t) for t in [("a", None, "x"), ("a", 1, "y"), (None, 1, None)])


def test_lookup_repeats_rows_per_match(spark):
    df = spark.createDataFrame([("p",)], "k string")
    dim = spark.createDataFrame([("p", 1), ("p", 2)], "k string, v int")
    assert sorted(r.v for r in lookup(df, dim, ["k"]).collect()) == [1, 2]


def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "z")], "id bigint, v string")
    source = one_row_per_key(spark.createDataFrame([(2, "B"), (2, "B"), (3, "c")], "id bigint, v string"), "id")
    got = sorted(((r.id or 0), r.v) for r in upsert_by_key(target, source, "id").collect())
    assert got == [(0, "z"), (1, "a"), (1, "a"), (2, "B"), (3, "c")]


def test_latest_arrival_wins(spark):
    df = spark.createDataFrame([(1, "old", 1), (1, "new", 2)], "id bigint, v string, ts int")
    assert one_row_per_key(df, "id", latest_by=["ts"]).first().v == "new"


def test_high_water_mark(spark):
    target = spark.createDataFrame([(datetime.date(2024, 1, 5),), (None,)], "d date")
    source = spark.createDataFrame(
        [(datetime.date(2024, 1, d),) for d in (4, 5, 6)] + [(None,)], "d date"
    )
    assert [r.d.day for r in after_high_water_mark(source, target, "d").collect()] == [6]
    empty = spark.createDataFrame([], "d date")
    assert after_high_water_mark(source, empty, "d").count() == 4


def test_calendar_span_and_names(spark):
    stg = spark.createDataFrame(
        [(datetime.date(2015, 6, 1), datetime.date(2018, 2, 1), None)],
        "order_date date, shipping_date date, movement_date date",
    )
    cal = dim_date(stg)
    assert cal.count() == 5113
    last = cal.orderBy(F.col("full_date").desc()).first()
    assert last.full_date == datetime.date(2023, 12, 31) and last.date_key == 20231231
    first = cal.orderBy("full_date").first()
    assert (first.full_date, first.day_name, first.month_name) == (datetime.date(2010, 1, 1), "Fri", "Jan")
    none = spark.createDataFrame([(None, None, None)], "order_date date, shipping_date date, movement_date date")
    assert dim_date(none).count() == 0
