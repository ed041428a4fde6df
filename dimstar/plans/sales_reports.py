"""Reports over the sales extract: product lists, profiles, pivots, rollups and totals.

Each public function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
Aggregating reports reduce the order lines to the grain they need before
joining dimensions, so a best-selling product or a dominant customer is
combined map-side instead of landing whole in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.functions.scalar import (MONTH_NAMES, concat_name, exact_mean, price_band,
                                      weight_to_kg)
from dimstar.operators import cube, reports
from dimstar.operators.cleaning import current_headers, distinct_lines
from dimstar.plans.sales_star import CURRENT_HEADERS_SQL, DISTINCT_LINES_SQL
from dimstar.sources.tables import Extract

#: Colours that get their own column in the stock pivot, in column order.
STOCK_COLORS = ("Black", "Blue", "Grey", "Multi", "Red", "Silver", "White", "Yellow")
#: Name pattern of the lightest/heaviest product report (case-sensitive LIKE).
EXTREME_NAME_PATTERN = "%Ridge%"
#: Colour of the single-colour product list.
PRODUCT_COLOR = "Red"


# --- product lists -------------------------------------------------------------

def products_fully_defined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose name, colour, weight and size are all defined."""
    p = Extract(spark, data_dir).products
    rows = reports.filter_defined(p, ["name", "color", "weight", "size"]).select(
        "product_id", "name", "color", "weight", "size")
    return reports.sort_report(rows, "color", "weight", "size")


def products_of_color(spark: SparkSession, data_dir: str, color: str = PRODUCT_COLOR) -> DataFrame:
    """Products of one colour, compared exactly."""
    p = Extract(spark, data_dir).products
    return reports.filter_equals(p, "color", color).select("product_id", "name", "color")


def products_color_or_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour-or-weight filter as written, AND binding before OR.

    ``color = 'Yellow' OR weight = 3.10 AND color IS NOT NULL OR weight IS NOT NULL``
    keeps yellow products and every product that has a weight.
    """
    p = Extract(spark, data_dir).products
    cond = ((F.col("color") == "Yellow")
            | ((F.col("weight") == F.lit(3.10).cast("decimal(8,2)")) & F.col("color").isNotNull())
            | F.col("weight").isNotNull())
    return p.where(cond).select("product_id", "name", "color", "weight")


def heavy_size_50_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products heavier than 10 (stored number, any unit) whose size is the text '50'."""
    p = Extract(spark, data_dir).products
    return (p.where((F.col("weight") > 10) & (F.col("size") == "50"))
            .select("product_id", "name", "size", "weight"))


def extreme_weight_all_scope(spark: SparkSession, data_dir: str,
                             pattern: str = EXTREME_NAME_PATTERN) -> DataFrame:
    """Lightest matching and heaviest products, bounds taken over all products."""
    p = Extract(spark, data_dir).products
    return reports.extreme_rows(p, "weight", "name", pattern, "all").select(
        "product_id", "name", "weight")


def extreme_weight_match_scope(spark: SparkSession, data_dir: str,
                               pattern: str = EXTREME_NAME_PATTERN) -> DataFrame:
    """Lightest matching and heaviest products, bounds taken over matching products."""
    p = Extract(spark, data_dir).products
    return reports.extreme_rows(p, "weight", "name", pattern, "match").select(
        "product_id", "name", "weight")


def extreme_weight_guarded(spark: SparkSession, data_dir: str,
                           pattern: str = EXTREME_NAME_PATTERN) -> DataFrame:
    """Lightest and heaviest matching products: the pattern guards both ends."""
    p = Extract(spark, data_dir).products
    return reports.extreme_rows(p, "weight", "name", pattern, "match", guard_both=True).select(
        "product_id", "name", "weight")


def products_above_avg_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose standard cost is above the average standard cost."""
    p = Extract(spark, data_dir).products
    return reports.above_average(p, "standard_cost", p, "standard_cost").select(
        "product_id", "name", "standard_cost")


def products_above_avg_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products listed above the unweighted average unit price of the order lines."""
    x = Extract(spark, data_dir)
    lines = x.order_lines.select("line_id", "unit_price").dropDuplicates(["line_id"])
    return reports.above_average(x.products, "list_price", lines, "unit_price").select(
        "product_id", "name", "list_price")


def product_weight_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least, greatest and average stored weight, NULLs ignored."""
    p = Extract(spark, data_dir).products
    return p.agg(F.min("weight").alias("min_weight"), F.max("weight").alias("max_weight"),
                 exact_mean("weight").alias("avg_weight"))


def product_stock_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coloured products with their stock level (the reorder point)."""
    p = Extract(spark, data_dir).products
    return p.where(F.col("color").isNotNull()).select(
        "product_id", F.col("name").alias("product_name"), "color",
        F.col("reorder_point").alias("items_in_stock"))


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's list price with its price band."""
    p = Extract(spark, data_dir).products
    return p.select("product_id", "list_price", price_band("list_price").alias("price_category"))


def weight_in_kg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product weight in kilograms from pounds or grams; other units give zero."""
    p = Extract(spark, data_dir).products
    rows = p.select("product_id", "name",
                    weight_to_kg("weight", "weight_unit").alias("weight_kg"))
    return reports.sort_report(rows, "weight_kg")


# --- profiles ------------------------------------------------------------------

def _categories_down(x: Extract) -> DataFrame:
    cat = x.product_categories.select("category_id", F.col("name").alias("category_name"))
    sub = x.product_subcategories.select("subcategory_id", "category_id")
    prod = x.products.select("product_id", "name", "subcategory_id")
    return cat.join(sub, "category_id", "left").join(prod, "subcategory_id", "left")


def _products_up(x: Extract) -> DataFrame:
    cat = x.product_categories.select("category_id", F.col("name").alias("category_name"))
    sub = x.product_subcategories.select("subcategory_id", "category_id")
    prod = x.products.select("product_id", "name", "subcategory_id")
    return prod.join(sub, "subcategory_id", "left").join(cat, "category_id", "left")


def profile_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name profile per category, driven from categories so empty ones appear."""
    return reports.name_profile(_categories_down(Extract(spark, data_dir)), "category_name",
                                "product_id", "name", "category_name")


def profile_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name profile per category, driven from products; uncategorised ones form a NULL group."""
    return reports.name_profile(_products_up(Extract(spark, data_dir)), "category_name",
                                "product_id", "name", "category_name")


def name_frequency_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truly most and least common product name per category (NULL category for the rest)."""
    return reports.name_frequencies(_products_up(Extract(spark, data_dir)), "category_name",
                                    "name", "category_name")


def approx_profile_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category name profile with HyperLogLog++ distinct counts (about 1 % error)."""
    return reports.name_profile(_categories_down(Extract(spark, data_dir)), "category_name",
                                "product_id", "name", "category_name", approximate=True)


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per order month."""
    h = current_headers(Extract(spark, data_dir).order_headers,
                        ["order_id", "order_date", "customer_id"])
    return (h.groupBy(F.year("order_date").alias("order_year"),
                      F.month("order_date").alias("order_month"))
            .agg(F.approx_count_distinct("customer_id", 0.01).cast("double")
                 .alias("approx_customers")))


def ship_before_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders shipped before they were ordered, with the days between."""
    h = current_headers(Extract(spark, data_dir).order_headers,
                        ["order_id", "order_date", "ship_date"])
    return (h.where(F.col("ship_date") < F.col("order_date"))
            .select("order_id", "order_date", "ship_date",
                    F.datediff("order_date", "ship_date").cast("int").alias("days_early")))


# --- joins and aggregates over orders ---------------------------------------------

def category_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average list price per category, through the products' subcategories."""
    x = Extract(spark, data_dir)
    cat = x.product_categories.select("category_id", F.col("name").alias("category_name"))
    sub = x.product_subcategories.select("subcategory_id", "category_id")
    rows = (x.products.select("subcategory_id", "list_price")
            .join(sub, "subcategory_id").join(cat, "category_id")
            .groupBy("category_id", "category_name")
            .agg(exact_mean("list_price").alias("avg_price")))
    return reports.sort_report(rows, "avg_price", descending=True)


def customer_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of order subtotals per customer with a person, with the full name.

    Orders are summed per customer id before the names are joined, so
    namesakes stay apart and a dominant customer is combined map-side.
    """
    x = Extract(spark, data_dir)
    h = current_headers(x.order_headers, ["order_id", "customer_id", "sub_total"])
    totals = h.groupBy("customer_id").agg(F.sum("sub_total").alias("total_purchases"))
    people = (x.customer_accounts.where(F.col("person_id").isNotNull())
              .select("customer_id", concat_name("first_name", "last_name").alias("customer_name")))
    rows = (people.join(totals, "customer_id")
            .select("customer_id", "customer_name",
                    F.col("total_purchases").cast("decimal(29,4)").alias("total_purchases")))
    return reports.sort_report(rows, "total_purchases", descending=True)


def _lines_with_header(x: Extract, header_cols, line_cols) -> DataFrame:
    h = current_headers(x.order_headers, ["order_id", *header_cols])
    ln = distinct_lines(x.order_lines, ["line_id", "order_id", *line_cols])
    return ln.join(h, "order_id")


def vendor_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order subtotals per vendor name, counted once per line of each supplied product.

    Subtotals are summed per product first; each distinct (vendor, product)
    pair then contributes its product's sum, so the bridge join touches one
    row per product instead of one per line.
    """
    x = Extract(spark, data_dir)
    per_product = (_lines_with_header(x, ["sub_total"], ["product_id"])
                   .groupBy("product_id").agg(F.sum("sub_total").alias("product_total")))
    pairs = x.vendor_products.select("vendor_id", "vendor_name", "product_id").distinct()
    rows = (pairs.join(per_product, "product_id")
            .groupBy("vendor_name")
            .agg(F.sum("product_total").cast("decimal(29,4)").alias("total_sales")))
    return reports.sort_report(rows, "total_sales", descending=True)


def discount_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average offer discount per category, subcategory and store, kept when above zero.

    Every offer listed for a product counts for each of its store-order lines,
    applied or not. Lines are counted per (customer, product) first and offers
    summed per product, so the average is sum(n * discount) / sum(n * offers)
    without materialising one row per line and offer.
    """
    x = Extract(spark, data_dir)
    per_customer = (_lines_with_header(x, ["customer_id"], ["product_id"])
                    .groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n")))
    stores = (x.customer_accounts.where(F.col("store_id").isNotNull())
              .select("customer_id", "store_name"))
    per_store = per_customer.join(stores, "customer_id")
    offers = x.special_offers.select("offer_id", "discount_pct")
    per_product = (x.products.select("product_id",
                                     F.explode(F.array_distinct("offer_ids")).alias("offer_id"))
                   .join(offers, "offer_id")
                   .groupBy("product_id")
                   .agg(F.sum("discount_pct").alias("d_sum"), F.count(F.lit(1)).alias("d_n")))
    cat = x.product_categories.select("category_id", F.col("name").alias("category"))
    sub = x.product_subcategories.select("subcategory_id", "category_id",
                                         F.col("name").alias("subcategory"))
    prod = (x.products.select("product_id", "subcategory_id")
            .join(sub, "subcategory_id").join(cat, "category_id"))
    grouped = (per_store.join(per_product, "product_id").join(prod, "product_id")
               .groupBy("category", "subcategory", F.col("store_name").alias("seller"))
               .agg((F.sum(F.col("n") * F.col("d_sum")).cast("double")
                     / F.sum(F.col("n") * F.col("d_n"))).alias("avg_discount")))
    return grouped.where(F.col("avg_discount") > 0)


def _transaction_rows(x: Extract) -> DataFrame:
    cat = x.product_categories.select("category_id", F.col("name").alias("product_category"))
    sub = x.product_subcategories.select("subcategory_id", "category_id",
                                         F.col("name").alias("product_subcategory"))
    prod = (x.products.select("product_id", F.col("name").alias("product_name"), "subcategory_id")
            .join(sub, "subcategory_id").join(cat, "category_id"))
    lines = _lines_with_header(x, ["order_date"], ["product_id", "unit_price", "order_qty"])
    return lines.join(prod, "product_id")


def transaction_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per categorised order line: value (price x quantity), quantity, month, year, names."""
    t = _transaction_rows(Extract(spark, data_dir))
    return t.select("line_id",
                    (F.col("unit_price") * F.col("order_qty")).alias("transaction_value"),
                    F.col("order_qty").alias("transaction_quantity"),
                    F.month("order_date").alias("transaction_month"),
                    F.year("order_date").alias("transaction_year"),
                    "product_name", "product_category", "product_subcategory")


def create_transaction_view(spark: SparkSession, data_dir: str,
                            name: str = "transaction_view") -> DataFrame:
    """Register the transaction rows as a temporary view for SQL users; return them."""
    view = transaction_view(spark, data_dir)
    view.createOrReplaceTempView(name)
    return view


def sales_by_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction value and quantity rolled up over category, subcategory and year."""
    x = Extract(spark, data_dir)
    lines = _lines_with_header(x, ["order_date"], ["product_id", "unit_price", "order_qty"])
    per_product_year = (lines.groupBy("product_id", F.year("order_date").alias("transaction_year"))
                        .agg(F.sum(F.col("unit_price") * F.col("order_qty")).alias("v"),
                             F.sum(F.col("order_qty").cast("bigint")).alias("q")))
    cat = x.product_categories.select("category_id", F.col("name").alias("product_category"))
    sub = x.product_subcategories.select("subcategory_id", "category_id",
                                         F.col("name").alias("product_subcategory"))
    prod = (x.products.select("product_id", "subcategory_id")
            .join(sub, "subcategory_id").join(cat, "category_id"))
    rows = per_product_year.join(prod, "product_id")
    return cube.rollup_levels(rows, ["product_category", "product_subcategory", "transaction_year"],
                              [cube.Measure("total_value", "v", "decimal(35,4)"),
                               cube.Measure("total_quantity", "q", "bigint")])


def pivot_stock_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safety stock per product name in eight fixed colour columns, zero-filled."""
    p = Extract(spark, data_dir).products.select(F.col("name").alias("product_name"), "color",
                                                 "safety_stock_level")
    return reports.pivot_sum(p, "product_name", "color", STOCK_COLORS, "safety_stock_level")


def pivot_avg_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average order subtotal, years on rows and month names on columns."""
    h = current_headers(Extract(spark, data_dir).order_headers,
                        ["order_id", "order_date", "sub_total"])
    h = h.select(F.year("order_date").alias("order_year"),
                 F.month("order_date").alias("order_month"), "sub_total")
    return reports.pivot_avg(h, "order_year", "order_month", list(range(1, 13)), "sub_total",
                             MONTH_NAMES)


def totals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount due per order year plus a grand total row (year NULL)."""
    h = current_headers(Extract(spark, data_dir).order_headers,
                        ["order_id", "order_date", "total_due"])
    rows = h.select(F.year("order_date").alias("order_year"), "total_due")
    out = cube.rollup_levels(rows, ["order_year"],
                             [cube.Measure("total_sales", "total_due", "decimal(29,4)")])
    return out.select("order_year", "total_sales")


def rollup_product_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount due rolled up over product name, order year, month and day (five levels).

    The header's total_due counts once per joined line. Lines are summed per
    (product, day) before the product names are joined.
    """
    x = Extract(spark, data_dir)
    lines = _lines_with_header(x, ["order_date", "total_due"], ["product_id"])
    per_day = (lines.groupBy("product_id", F.year("order_date").alias("order_year"),
                             F.month("order_date").alias("order_month"),
                             F.dayofmonth("order_date").alias("order_day"))
               .agg(F.sum("total_due").alias("amount")))
    prod = x.products.select("product_id", F.col("name").alias("product_name"))
    rows = per_day.join(prod, "product_id")
    out = cube.rollup_levels(rows, ["product_name", "order_year", "order_month", "order_day"],
                             [cube.Measure("total_sales", "amount", "decimal(29,4)")],
                             at_leaf=True)
    return reports.sort_report(out, "product_name", "order_year", "order_month", "order_day",
                               "level")


def totals_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount due over nested ship-to groupings: all, country, state, city."""
    x = Extract(spark, data_dir)
    h = current_headers(x.order_headers, ["order_id", "ship_to_address_id", "total_due"])
    per_address = (h.groupBy(F.col("ship_to_address_id").alias("address_id"))
                   .agg(F.sum("total_due").alias("amount")))
    addr = x.addresses.select("address_id", F.col("country_region_code").alias("country_code"),
                              F.col("country_region_name").alias("country_name"),
                              F.col("state_province_code").alias("state_code"),
                              F.col("state_province_name").alias("state_name"), "city")
    rows = per_address.join(addr, "address_id")
    sets = [[], ["country_code", "country_name"],
            ["country_code", "country_name", "state_code", "state_name"],
            ["country_code", "country_name", "state_code", "state_name", "city"]]
    out = cube.grouping_set_levels(rows, sets,
                                   [cube.Measure("total_sales", "amount", "decimal(29,4)")])
    return reports.sort_report(out, "country_code", "state_code", "city", "level")


# --- SQL statements of the same results (DuckDB dialect, raw tables as views) ---

PRODUCTS_FULLY_DEFINED_SQL = """SELECT product_id, name, color, weight, size FROM products
WHERE name IS NOT NULL AND color IS NOT NULL AND weight IS NOT NULL AND size IS NOT NULL"""

PRODUCTS_OF_COLOR_SQL = "SELECT product_id, name, color FROM products WHERE color = 'Red'"

PRODUCTS_COLOR_OR_WEIGHT_SQL = """SELECT product_id, name, color, weight FROM products
WHERE color = 'Yellow' OR weight = 3.10 AND color IS NOT NULL OR weight IS NOT NULL"""

HEAVY_SIZE_50_PRODUCTS_SQL = """SELECT product_id, name, size, weight FROM products
WHERE weight > 10 AND size = '50'"""

EXTREME_WEIGHT_ALL_SCOPE_SQL = """SELECT product_id, name, weight FROM products
WHERE name LIKE '%Ridge%' AND weight = (SELECT min(weight) FROM products)
   OR weight = (SELECT max(weight) FROM products)"""

EXTREME_WEIGHT_MATCH_SCOPE_SQL = """SELECT product_id, name, weight FROM products
WHERE name LIKE '%Ridge%' AND weight = (SELECT min(weight) FROM products WHERE name LIKE '%Ridge%')
   OR weight = (SELECT max(weight) FROM products WHERE name LIKE '%Ridge%')"""

EXTREME_WEIGHT_GUARDED_SQL = """SELECT product_id, name, weight FROM products
WHERE name LIKE '%Ridge%'
  AND (weight = (SELECT min(weight) FROM products WHERE name LIKE '%Ridge%')
       OR weight = (SELECT max(weight) FROM products WHERE name LIKE '%Ridge%'))"""

PRODUCTS_ABOVE_AVG_COST_SQL = """SELECT product_id, name, standard_cost FROM products
WHERE standard_cost > (SELECT avg(standard_cost) FROM products)"""

PRODUCTS_ABOVE_AVG_UNIT_PRICE_SQL = f"""WITH {DISTINCT_LINES_SQL}
SELECT product_id, name, list_price FROM products
WHERE list_price > (SELECT avg(unit_price) FROM distinct_lines)"""

PRODUCT_WEIGHT_STATS_SQL = """SELECT min(weight) AS min_weight, max(weight) AS max_weight,
       CAST(avg(weight) AS DOUBLE) AS avg_weight FROM products"""

PRODUCT_STOCK_LIST_SQL = """SELECT product_id, name AS product_name, color,
       reorder_point AS items_in_stock FROM products WHERE color IS NOT NULL"""

PRICE_BANDS_SQL = """SELECT product_id, list_price,
       CASE WHEN list_price < 20 THEN 'Inexpensive'
            WHEN list_price BETWEEN 20 AND 75 THEN 'Regular'
            WHEN list_price > 75 AND list_price <= 750 THEN 'High'
            ELSE 'Expensive' END AS price_category
FROM products"""

WEIGHT_IN_KG_SQL = """SELECT product_id, name,
       CAST(CASE WHEN weight_unit = 'LB' THEN weight * 0.453592
                 WHEN weight_unit = 'G' THEN weight / 1000
                 ELSE 0 END AS DECIMAL(10,2)) AS weight_kg
FROM products"""

_PROFILE_COLUMNS_SQL = """count(DISTINCT p.product_id) AS number_of_products,
       count(*) FILTER (WHERE p.name IS NULL) AS number_of_null_names,
       max(p.name) AS greatest_name, min(p.name) AS least_name,
       count(DISTINCT p.name) AS number_of_different_names,
       CASE WHEN count(DISTINCT p.name) = 1 AND max(p.name) IS NULL THEN 'NULL'
            ELSE 'Not NULL' END AS neutral_category_name"""

PROFILE_CATEGORIES_SQL = f"""SELECT c.name AS category_name, {_PROFILE_COLUMNS_SQL}
FROM product_categories c
LEFT JOIN product_subcategories s ON s.category_id = c.category_id
LEFT JOIN products p ON p.subcategory_id = s.subcategory_id
GROUP BY c.name"""

PROFILE_PRODUCTS_SQL = f"""SELECT c.name AS category_name, {_PROFILE_COLUMNS_SQL}
FROM products p
LEFT JOIN product_subcategories s ON s.subcategory_id = p.subcategory_id
LEFT JOIN product_categories c ON c.category_id = s.category_id
GROUP BY c.name"""

NAME_FREQUENCY_BY_CATEGORY_SQL = """WITH counts AS (
  SELECT c.name AS category_name, p.name, count(*) AS n
  FROM products p
  LEFT JOIN product_subcategories s ON s.subcategory_id = p.subcategory_id
  LEFT JOIN product_categories c ON c.category_id = s.category_id
  WHERE p.name IS NOT NULL GROUP BY c.name, p.name),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY n DESC, name) AS most,
            row_number() OVER (PARTITION BY category_name ORDER BY n, name) AS least
  FROM counts)
SELECT m.category_name, m.name AS most_common_name, m.n AS most_common_count,
       l.name AS least_common_name, l.n AS least_common_count
FROM ranked m JOIN ranked l ON l.category_name IS NOT DISTINCT FROM m.category_name
WHERE m.most = 1 AND l.least = 1"""

SHIP_BEFORE_ORDER_CHECK_SQL = f"""WITH {CURRENT_HEADERS_SQL}
SELECT order_id, order_date, ship_date,
       CAST(date_diff('day', CAST(ship_date AS DATE), CAST(order_date AS DATE)) AS INTEGER)
         AS days_early
FROM current_headers WHERE ship_date < order_date"""

CATEGORY_AVG_PRICE_SQL = """SELECT c.category_id, c.name AS category_name,
       CAST(avg(p.list_price) AS DOUBLE) AS avg_price
FROM products p JOIN product_subcategories s ON s.subcategory_id = p.subcategory_id
JOIN product_categories c ON c.category_id = s.category_id
GROUP BY c.category_id, c.name"""

CUSTOMER_PURCHASES_SQL = f"""WITH {CURRENT_HEADERS_SQL}
SELECT a.customer_id,
       coalesce(a.first_name, '') || ' ' || coalesce(a.last_name, '') AS customer_name,
       CAST(sum(h.sub_total) AS DECIMAL(29,4)) AS total_purchases
FROM customer_accounts a JOIN current_headers h ON h.customer_id = a.customer_id
WHERE a.person_id IS NOT NULL
GROUP BY a.customer_id, a.first_name, a.last_name"""

VENDOR_SALES_SQL = f"""WITH {CURRENT_HEADERS_SQL}, {DISTINCT_LINES_SQL},
pairs AS (SELECT DISTINCT vendor_id, vendor_name, product_id FROM vendor_products)
SELECT v.vendor_name, CAST(sum(h.sub_total) AS DECIMAL(29,4)) AS total_sales
FROM pairs v JOIN distinct_lines l ON l.product_id = v.product_id
JOIN current_headers h ON h.order_id = l.order_id
GROUP BY v.vendor_name"""

DISCOUNT_HAVING_SQL = f"""WITH {CURRENT_HEADERS_SQL}, {DISTINCT_LINES_SQL},
product_offers AS (SELECT DISTINCT product_id, unnest(offer_ids) AS offer_id FROM products)
SELECT c.name AS category, s.name AS subcategory, a.store_name AS seller,
       CAST(avg(o.discount_pct) AS DOUBLE) AS avg_discount
FROM distinct_lines l
JOIN current_headers h ON h.order_id = l.order_id
JOIN customer_accounts a ON a.customer_id = h.customer_id AND a.store_id IS NOT NULL
JOIN products p ON p.product_id = l.product_id
JOIN product_subcategories s ON s.subcategory_id = p.subcategory_id
JOIN product_categories c ON c.category_id = s.category_id
JOIN product_offers po ON po.product_id = p.product_id
JOIN special_offers o ON o.offer_id = po.offer_id
GROUP BY c.name, s.name, a.store_name
HAVING avg(o.discount_pct) > 0"""

TRANSACTION_VIEW_SQL = f"""WITH {CURRENT_HEADERS_SQL}, {DISTINCT_LINES_SQL}
SELECT l.line_id, l.unit_price * l.order_qty AS transaction_value,
       l.order_qty AS transaction_quantity, month(h.order_date) AS transaction_month,
       year(h.order_date) AS transaction_year, p.name AS product_name,
       c.name AS product_category, s.name AS product_subcategory
FROM distinct_lines l JOIN current_headers h ON h.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id
JOIN product_subcategories s ON s.subcategory_id = p.subcategory_id
JOIN product_categories c ON c.category_id = s.category_id"""

SALES_BY_CATEGORY_ROLLUP_SQL = f"""SELECT
  CAST(3 - grouping(product_category) - grouping(product_subcategory)
         - grouping(transaction_year) AS INTEGER) AS level,
  product_category, product_subcategory, transaction_year,
  CAST(sum(transaction_value) AS DECIMAL(35,4)) AS total_value,
  CAST(sum(transaction_quantity) AS BIGINT) AS total_quantity
FROM ({TRANSACTION_VIEW_SQL}) t
GROUP BY ROLLUP (product_category, product_subcategory, transaction_year)"""

PIVOT_STOCK_BY_COLOR_SQL = "SELECT name AS product_name, " + ", ".join(
    f"CAST(coalesce(sum(safety_stock_level) FILTER (WHERE color = '{c}'), 0) AS BIGINT)"
    f" AS {c.lower()}" for c in STOCK_COLORS) + " FROM products GROUP BY name"

PIVOT_AVG_BY_MONTH_SQL = (f"WITH {CURRENT_HEADERS_SQL} SELECT year(order_date) AS order_year, "
                          + ", ".join(
                              f"CAST(avg(sub_total) FILTER (WHERE month(order_date) = {i + 1})"
                              f" AS DOUBLE) AS {m}" for i, m in enumerate(MONTH_NAMES))
                          + " FROM current_headers GROUP BY year(order_date)")

TOTALS_BY_YEAR_SQL = f"""WITH {CURRENT_HEADERS_SQL}
SELECT year(order_date) AS order_year, CAST(sum(total_due) AS DECIMAL(29,4)) AS total_sales
FROM current_headers GROUP BY ROLLUP (year(order_date))"""

ROLLUP_PRODUCT_DATE_SQL = f"""WITH {CURRENT_HEADERS_SQL}, {DISTINCT_LINES_SQL},
r AS (SELECT p.name AS product_name, year(h.order_date) AS order_year,
             month(h.order_date) AS order_month, day(h.order_date) AS order_day, h.total_due
      FROM distinct_lines l JOIN current_headers h ON h.order_id = l.order_id
      JOIN products p ON p.product_id = l.product_id)
SELECT CAST(4 - grouping(product_name) - grouping(order_year) - grouping(order_month)
            - grouping(order_day) AS INTEGER) AS level,
       product_name, order_year, order_month, order_day,
       CAST(sum(total_due) AS DECIMAL(29,4)) AS total_sales
FROM r GROUP BY ROLLUP (product_name, order_year, order_month, order_day)"""

TOTALS_BY_LOCATION_SQL = f"""WITH {CURRENT_HEADERS_SQL},
r AS (SELECT a.country_region_code AS country_code, a.country_region_name AS country_name,
             a.state_province_code AS state_code, a.state_province_name AS state_name,
             a.city, h.total_due
      FROM current_headers h JOIN addresses a ON a.address_id = h.ship_to_address_id)
SELECT CAST(CASE WHEN grouping(country_code) = 1 THEN 0 WHEN grouping(state_code) = 1 THEN 1
                 WHEN grouping(city) = 1 THEN 2 ELSE 3 END AS INTEGER) AS level,
       country_code, country_name, state_code, state_name, city,
       CAST(sum(total_due) AS DECIMAL(29,4)) AS total_sales
FROM r GROUP BY GROUPING SETS ((), (country_code, country_name),
  (country_code, country_name, state_code, state_name),
  (country_code, country_name, state_code, state_name, city))"""
