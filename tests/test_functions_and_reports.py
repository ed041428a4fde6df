"""Hand-made rows for the column functions and report operators, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimstar.functions.scalar import (concat_name, currency_text, date_to_key, key_to_date,
                                      month_name, null_default, price_band, ratio_or,
                                      weight_to_kg)
from dimstar.operators import reports
from dimstar.plans import sales_reports


def test_concat_name_keeps_the_space(spark):
    df = spark.createDataFrame([("Ann", None), (None, "Lee"), (None, None)],
                               "first string, last string")
    got = [r[0] for r in df.select(concat_name("first", "last")).collect()]
    assert got == ["Ann ", " Lee", " "]


def test_date_key_round_trip_and_bad_key(spark):
    df = spark.createDataFrame([(dt.date(2012, 2, 29),)], "d date")
    row = df.select(date_to_key("d").alias("k")).select("k", key_to_date("k").alias("back")).first()
    assert row["k"] == 20120229 and row["back"] == dt.date(2012, 2, 29)
    bad = spark.createDataFrame([(20130229,)], "k int")
    with pytest.raises(Exception):
        bad.select(key_to_date("k")).collect()


def test_price_band_edges(spark):
    prices = ["19.99", "20", "75", "75.01", "750", "750.01", None]
    df = spark.createDataFrame([(Decimal(p) if p else None,) for p in prices], "p decimal(19,4)")
    got = [r[0] for r in df.select(price_band("p")).collect()]
    assert got == ["Inexpensive", "Regular", "Regular", "High", "High", "Expensive", "Expensive"]


def test_weight_to_kg_units(spark):
    rows = [(Decimal("10"), "LB"), (Decimal("435"), "G"), (Decimal("2"), "KG"), (None, "LB"),
            (None, None), (Decimal("5"), "lb ")]
    df = spark.createDataFrame(rows, "w decimal(8,2), u string")
    got = [r[0] for r in df.select(weight_to_kg("w", "u")).collect()]
    assert got == [Decimal("4.54"), Decimal("0.44"), Decimal("0.00"), None, Decimal("0.00"),
                   Decimal("0.00")]


def test_currency_text_rounds_half_up(spark):
    df = spark.createDataFrame([(1234567.805,), (0.005,), (12.0,)], "x double")
    got = [r[0] for r in df.select(currency_text("x")).collect()]
    assert got == ["$1,234,567.81", "$0.01", "$12.00"]


def test_extreme_rows_pattern_guards_only_the_minimum(spark):
    rows = [(1, "Ridge A", Decimal("1.00")), (2, "Other", Decimal("1.00")),
            (3, "Other", Decimal("9.00")), (4, "Ridge B", Decimal("5.00")), (5, None, None)]
    df = spark.createDataFrame(rows, "id int, name string, weight decimal(8,2)")
    all_scope = reports.extreme_rows(df, "weight", "name", "%Ridge%", "all")
    assert sorted(r["id"] for r in all_scope.collect()) == [1, 3]
    match_scope = reports.extreme_rows(df, "weight", "name", "%Ridge%", "match")
    assert sorted(r["id"] for r in match_scope.collect()) == [1, 4]
    none = reports.extreme_rows(df, "weight", "name", "%Nothing%", "match")
    assert none.count() == 0


def test_above_average_is_exact(spark):
    rows = [(1, Decimal("1.0000")), (2, Decimal("2.0000")), (3, Decimal("2.0000")),
            (4, None)]
    df = spark.createDataFrame(rows, "id int, v decimal(19,4)")
    # mean of 1, 2, 2 is 1.6666..., so 2 and 2 are above it and 1 is not
    got = sorted(r["id"] for r in reports.above_average(df, "v", df, "v").collect())
    assert got == [2, 3]


def test_profile_of_empty_category(spark):
    rows = [("Services", None, None), ("Bikes", 1, "Road"), ("Bikes", 2, "Road"),
            ("Bikes", 3, None)]
    df = spark.createDataFrame(rows, "cat string, product_id int, name string")
    got = {r["category_name"]: r for r in
           reports.name_profile(df, "cat", "product_id", "name", "category_name").collect()}
    s = got["Services"]
    assert (s["number_of_products"], s["number_of_null_names"], s["neutral_category_name"]) == \
        (0, 1, "Not NULL")
    b = got["Bikes"]
    assert (b["number_of_products"], b["number_of_null_names"], b["greatest_name"],
            b["number_of_different_names"]) == (3, 1, "Road", 1)


def test_pivot_row_of_zeros_for_null_or_other_colour(spark):
    rows = [("Cap", None, 5), ("Cap", "Teal", 7), ("Bike", "Red", 3), ("Bike", "Red", 4)]
    df = spark.createDataFrame(rows, "name string, color string, stock int")
    colors = ("Black", "Blue", "Grey", "Multi", "Red", "Silver", "White", "Yellow")
    got = {r["name"]: tuple(r)[1:] for r in
           reports.pivot_sum(df, "name", "color", colors, "stock").collect()}
    assert got["Cap"] == (0,) * 8
    assert got["Bike"] == (0, 0, 0, 0, 7, 0, 0, 0)


def test_reports_come_sorted(spark, data_root):
    data = f"{data_root}/sf0.001"
    totals = [r["total_purchases"] for r in sales_reports.customer_purchases(spark, data).collect()]
    assert totals == sorted(totals, reverse=True)
    rollup = sales_reports.rollup_product_date(spark, data).collect()
    assert rollup[0]["level"] == 0
    first_name = next(r["product_name"] for r in rollup if r["level"] > 0)
    group = [r for r in rollup if r["product_name"] == first_name]
    assert group[0]["level"] == 1 and group[0]["order_year"] is None
    loc = sales_reports.totals_by_location(spark, data).collect()
    assert loc[0]["level"] == 0
    kg = [r["weight_kg"] for r in sales_reports.weight_in_kg(spark, data).collect()]
    assert kg == sorted(kg, key=lambda v: (v is not None, v))


def test_month_name_default_and_guarded_division(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), None, 6, 0), (dt.date(2024, 9, 1), "x", 6, 3)],
                               "d date, s string, a int, b int")
    got = df.select(month_name("d"), null_default("s", "Unknown"), ratio_or("a", "b")).collect()
    assert [tuple(r) for r in got] == [("January", "Unknown", None), ("September", "x", 2.0)]


def test_transaction_view_is_queryable_with_sql(spark, data_root):
    view = sales_reports.create_transaction_view(spark, f"{data_root}/sf0.001", "tv_case")
    got = spark.sql("SELECT count(*) AS n, sum(transaction_quantity) AS q FROM tv_case").first()
    assert got["n"] == view.count()
    assert got["q"] == view.agg(F.sum("transaction_quantity")).first()[0]
