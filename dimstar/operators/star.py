"""Building the sales star: dimensions, the date calendar and the fact.

Every function maps raw extract DataFrames to a star table as a lazy plan.
Dimensions are flattened with joins that Spark may broadcast once their
measured size is below the broadcast threshold; the fact joins lines to their
current header on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstar.functions.scalar import date_to_key, key_day, key_month, key_year
from dimstar.operators.cleaning import current_headers, distinct_lines

#: Constant columns the dimension loads fill in (their column defaults).
DIM_CUSTOMER_DEFAULTS = {"country_region_code": "000", "group_name": "Unknown"}
DIM_SALESPERSON_DEFAULTS = {"country_region_code": "000", "group_name": "Unknown"}

FACT_COLUMNS = ("line_id", "product_id", "customer_id", "salesperson_id", "order_date_key",
                "ship_date_key", "order_qty", "unit_price", "unit_price_discount", "line_total")


def dim_customer(accounts: DataFrame, addresses: DataFrame, territories: DataFrame) -> DataFrame:
    """Customers with both a person and a store, with every city of the store.

    A store with addresses in two cities gives its customers two rows, which
    breaks the key; ``quality.repeated_keys`` reports that.
    """
    acc = (accounts
           .where(F.col("person_id").isNotNull() & F.col("store_id").isNotNull())
           .select("customer_id", "first_name", "last_name", "title", "store_id", "territory_id"))
    addr = addresses.select(F.col("entity_id").alias("store_id"), "city")
    terr = territories.select("territory_id", F.col("name").alias("territory_name"))
    return (acc.join(addr, "store_id")
            .join(terr, "territory_id")
            .select("customer_id", "first_name", "last_name", "title", "city", "territory_name")
            .distinct()
            .withColumn("country_region_code", F.lit(DIM_CUSTOMER_DEFAULTS["country_region_code"]))
            .withColumn("group_name", F.lit(DIM_CUSTOMER_DEFAULTS["group_name"])))


def dim_product(products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Products flattened with their subcategory and category; uncategorised ones kept."""
    sub = subcategories.select("subcategory_id", "category_id",
                               F.col("name").alias("subcategory_name"))
    cat = categories.select("category_id", F.col("name").alias("category_name"))
    return (products.select("product_id", "name", "list_price", "color", "weight", "size",
                            "subcategory_id")
            .join(sub, "subcategory_id", "left")
            .join(cat, "category_id", "left")
            .select("product_id", "name", "list_price", "color", "subcategory_name",
                    "category_name", "weight", "size",
                    F.lit(None).cast("boolean").alias("is_purchased")))


def dim_salesperson(staff: DataFrame, territories: DataFrame) -> DataFrame:
    """Sales staff whose territory exists, with the territory's country code."""
    terr = territories.select("territory_id", "country_region_code")
    return (staff.select("salesperson_id", "first_name", "last_name", "title", "territory_id")
            .join(terr, "territory_id")
            .select("salesperson_id", "first_name", "last_name", "title",
                    F.lit(None).cast("string").alias("gender"), "country_region_code",
                    F.lit(DIM_SALESPERSON_DEFAULTS["group_name"]).alias("group_name")))


def calendar_rows(keys: DataFrame, key: str = "date_key") -> DataFrame:
    """Calendar rows (date_key, year, month, day) for a DataFrame of distinct keys."""
    k = F.col(key)
    return keys.select(k.alias("date_key"), key_year(k).cast("smallint").alias("year"),
                       key_month(k).cast("smallint").alias("month"),
                       key_day(k).cast("smallint").alias("day"))


def ship_date_keys(current: DataFrame) -> DataFrame:
    """Distinct ship-date keys of current headers: the calendar the fact load checks."""
    return (current.where(F.col("ship_date").isNotNull())
            .select(date_to_key("ship_date").alias("date_key")).distinct())


def order_date_keys(current: DataFrame) -> DataFrame:
    return current.select(date_to_key("order_date").alias("date_key")).distinct()


def new_calendar_keys(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Keys among ``candidates`` that the existing calendar lacks (an anti-join)."""
    return candidates.join(existing.select("date_key"), "date_key", "left_anti")


def judged_headers(headers: DataFrame, staff: DataFrame, territories: DataFrame,
                   both_date_roles: bool = False, headers_are_current: bool = False) -> DataFrame:
    """Current headers with their fact columns and the reason their lines are dropped, if any.

    The salesperson and the order date belong to the order, so they are tested
    here, once per order, and lines need a single join. ``drop_reason`` is the
    first failing test (``salesperson`` or ``order_date``), else NULL.

    The calendar checked against holds the ship dates of current orders; with
    ``both_date_roles`` it also holds their order dates, so no order is lost
    for being placed on a day without shipments. ``headers_are_current`` says
    the headers already hold one current row per order (a maintained table),
    which skips the revision aggregation.
    """
    cols = ["order_id", "customer_id", "salesperson_id", "order_date", "ship_date"]
    current = headers.select(*cols) if headers_are_current else current_headers(headers, cols)
    calendar = ship_date_keys(current)
    if both_date_roles:
        calendar = calendar.unionByName(order_date_keys(current)).distinct()
    days = calendar.select(F.col("date_key").alias("order_date_key"), F.lit(True).alias("_date_ok"))
    people = (dim_salesperson(staff, territories).select("salesperson_id")
              .withColumn("_sp_ok", F.lit(True)))
    reason = (F.when(F.col("_sp_ok").isNull(), "salesperson")
              .when(F.col("_date_ok").isNull(), "order_date"))
    # a calendar has one row a day, so its size is bounded whatever the number of orders
    return (current.select("order_id", "customer_id", "salesperson_id",
                           date_to_key("order_date").alias("order_date_key"),
                           date_to_key("ship_date").alias("ship_date_key"))
            .join(people, "salesperson_id", "left")
            .join(F.broadcast(days), "order_date_key", "left")
            .select("order_id", "customer_id", "salesperson_id", "order_date_key",
                    "ship_date_key", reason.alias("drop_reason")))


def fact_lines(lines: DataFrame) -> DataFrame:
    """Each order line once, with the columns the fact takes from it."""
    return distinct_lines(lines, ["line_id", "order_id", "product_id", "order_qty", "unit_price",
                                  "unit_price_discount", "line_total"])


def classify_lines(headers: DataFrame, lines: DataFrame, staff: DataFrame,
                   territories: DataFrame) -> DataFrame:
    """Every distinct order line with its fact columns and the reason it is dropped.

    ``drop_reason`` is NULL for lines the fact keeps, else ``no_header`` or
    the failing test of the order (see ``judged_headers``). Kept and dropped
    lines therefore add up to the distinct lines by construction.
    """
    judged = judged_headers(headers, staff, territories).withColumn("_has_header", F.lit(True))
    reason = F.when(F.col("_has_header").isNull(), "no_header").otherwise(F.col("drop_reason"))
    return (fact_lines(lines).join(judged, "order_id", "left")
            .select(*FACT_COLUMNS, reason.alias("drop_reason")))


def fact_sales(headers: DataFrame, lines: DataFrame, staff: DataFrame,
               territories: DataFrame, both_date_roles: bool = False,
               headers_are_current: bool = False) -> DataFrame:
    """The sales fact: one row per order line whose salesperson and order date exist."""
    kept = (judged_headers(headers, staff, territories, both_date_roles, headers_are_current)
            # implied by the test of the salesperson; said here, it drops these orders before any join
            .where(F.col("salesperson_id").isNotNull() & F.col("drop_reason").isNull()))
    return fact_lines(lines).join(kept, "order_id").select(*FACT_COLUMNS)


def dropped_lines(headers: DataFrame, lines: DataFrame, staff: DataFrame,
                  territories: DataFrame) -> DataFrame:
    """Lines the fact load leaves out, with the first reason."""
    return (classify_lines(headers, lines, staff, territories)
            .where(F.col("drop_reason").isNotNull())
            .select("line_id", F.col("drop_reason").alias("reason")))


def calendar_from_fact(fact: DataFrame) -> DataFrame:
    """Calendar of every order and ship date key used in the fact, in one scan."""
    keys = (fact.select(F.explode(F.array("order_date_key", "ship_date_key")).alias("date_key"))
            .where(F.col("date_key").isNotNull())
            .distinct())
    return calendar_rows(keys)
