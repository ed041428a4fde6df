"""Approximate distinct counts stay within 5 % of the exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimstar.operators.cleaning import current_headers
from dimstar.plans import sales_reports
from dimstar.sources.tables import Extract


def _within(estimate, exact, rel=0.05):
    return abs(estimate - exact) <= rel * max(exact, 1)


def test_approx_profile_matches_exact_profile(spark, data_root):
    data = f"{data_root}/sf0.01"
    exact = {r["category_name"]: r for r in sales_reports.profile_categories(spark, data).collect()}
    approx = sales_reports.approx_profile_categories(spark, data).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r["category_name"]]
        assert _within(r["approx_products"], e["number_of_products"])
        assert _within(r["approx_different_names"], e["number_of_different_names"])
        assert (r["number_of_null_names"], r["greatest_name"], r["least_name"]) == \
            (e["number_of_null_names"], e["greatest_name"], e["least_name"])


def test_approx_customers_per_month(spark, data_root):
    data = f"{data_root}/sf0.1"
    h = current_headers(Extract(spark, data).order_headers,
                        ["order_id", "order_date", "customer_id"])
    exact = {(r[0], r[1]): r[2] for r in
             h.groupBy(F.year("order_date"), F.month("order_date"))
             .agg(F.count_distinct("customer_id")).collect()}
    got = sales_reports.approx_distinct_customers_by_month(spark, data).collect()
    assert len(got) == len(exact)
    for r in got:
        assert _within(r["approx_customers"], exact[(r["order_year"], r["order_month"])])
