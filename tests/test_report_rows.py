"""Sales reports over a few made-up orders, with the results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from dimstar.plans import sales_reports
from dimstar.sources.tables import SCHEMAS, table_path

DAY = dt.datetime(2022, 1, 5)


def _header(order_id, revision, customer_id, sub_total, total_due, address_id):
    return {"order_id": order_id, "revision": revision, "customer_id": customer_id, "order_date": DAY,
            "sub_total": Decimal(sub_total), "total_due": Decimal(total_due),
            "ship_to_address_id": address_id}


def _line(line_id, order_id, product_id, qty, price):
    return {"line_id": line_id, "order_id": order_id, "product_id": product_id, "order_qty": qty,
            "unit_price": Decimal(price)}


#: Order 1 has two revisions, line 10 is repeated, line 99 has no order and product 3 no category.
TABLES = {
    "product_categories": [{"category_id": 1, "name": "Bikes"}],
    "product_subcategories": [{"subcategory_id": 10, "category_id": 1, "name": "Road"}],
    "special_offers": [{"offer_id": 1, "discount_pct": Decimal("0")},
                       {"offer_id": 2, "discount_pct": Decimal("0.3")}],
    "products": [
        {"product_id": 1, "name": "P1", "color": "Yellow", "subcategory_id": 10, "offer_ids": [1, 2]},
        {"product_id": 2, "name": "P2", "color": "Red", "weight": Decimal("1"), "subcategory_id": 10,
         "offer_ids": [1]},
        {"product_id": 3, "name": "P3", "weight": Decimal("3.10"), "offer_ids": [2]},
        {"product_id": 4, "name": "P4", "color": "Blue"}],
    "vendor_products": [
        {"vendor_id": 1, "vendor_name": "Acme", "product_id": 1},
        {"vendor_id": 1, "vendor_name": "Acme", "product_id": 1},
        {"vendor_id": 1, "vendor_name": "Acme", "product_id": 2},
        {"vendor_id": 2, "vendor_name": "Best", "product_id": 3}],
    "customer_accounts": [
        {"customer_id": 1, "person_id": 5, "first_name": "Ann", "last_name": "Lee", "store_id": 7,
         "store_name": "Shop"},
        {"customer_id": 2, "person_id": 6, "first_name": "Bo", "last_name": "Ray"},
        {"customer_id": 3, "store_id": 8, "store_name": "Mart"}],
    "addresses": [
        {"address_id": a, "city": city, "state_province_code": "WA", "state_province_name": "Washington",
         "country_region_code": "US", "country_region_name": "United States"}
        for a, city in ((1, "Seattle"), (2, "Tacoma"))],
    "order_headers": [_header(1, 1, 1, "50", "55", 1), _header(1, 2, 1, "100", "110", 1),
                      _header(2, 1, 2, "30", "33", 2), _header(3, 1, 3, "5", "7", None)],
    "order_lines": [_line(10, 1, 1, 2, "3"), _line(10, 1, 1, 2, "3"), _line(11, 1, 2, 1, "4"),
                    _line(12, 2, 1, 1, "3"), _line(13, 2, 3, 1, "9"), _line(14, 3, 2, 1, "4"),
                    _line(99, 77, 1, 1, "3")],
}


@pytest.fixture(scope="module")
def orders(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("orders"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(folder, name))
    return folder


def test_vendor_sales_count_a_subtotal_once_per_line(spark, orders):
    # P1: 100 + 30, P2: 100 + 5, P3: 30
    got = [tuple(r) for r in sales_reports.vendor_sales(spark, orders).collect()]
    assert got == [("Acme", Decimal("235")), ("Best", Decimal("30"))]


def test_customer_purchases_leave_out_customers_without_a_person(spark, orders):
    got = [tuple(r) for r in sales_reports.customer_purchases(spark, orders).collect()]
    assert got == [(1, "Ann Lee", Decimal("100")), (2, "Bo Ray", Decimal("30"))]


def test_discount_counts_every_offer_of_a_store_line(spark, orders):
    # Shop: offers of 0 and 0.3 for P1, 0 for P2; Mart has only an offer of 0
    (row,) = sales_reports.discount_having(spark, orders).collect()
    assert tuple(row)[:3] == ("Bikes", "Road", "Shop")
    assert row["avg_discount"] == pytest.approx(0.1)


def test_transactions_are_lines_of_categorised_products(spark, orders):
    got = {r["line_id"]: tuple(r)[1:] for r in sales_reports.transaction_view(spark, orders).collect()}
    assert got == {10: (Decimal("6"), 2, 1, 2022, "P1", "Bikes", "Road"),
                   11: (Decimal("4"), 1, 1, 2022, "P2", "Bikes", "Road"),
                   12: (Decimal("3"), 1, 1, 2022, "P1", "Bikes", "Road"),
                   14: (Decimal("4"), 1, 1, 2022, "P2", "Bikes", "Road")}


def test_location_totals_nest(spark, orders):
    got = sorted((r["level"], r["country_code"] or "", r["state_code"] or "", r["city"] or "",
                  r["total_sales"])
                 for r in sales_reports.totals_by_location(spark, orders).collect())
    assert got == [(0, "", "", "", 143), (1, "US", "", "", 143), (2, "US", "WA", "", 143),
                   (3, "US", "WA", "Seattle", 110), (3, "US", "WA", "Tacoma", 33)]


def test_color_or_weight_keeps_yellow_and_weighed_products(spark, orders):
    got = sales_reports.products_color_or_weight(spark, orders).collect()
    assert sorted(r["product_id"] for r in got) == [1, 2, 3]
