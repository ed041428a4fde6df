"""Sales star queries over an extract folder: dimensions, fact, calendar and checks.

Each public function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over the raw
tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimstar.operators import cube, quality, star
from dimstar.operators.cleaning import current_headers
from dimstar.sources.tables import Extract


def _fact(x: Extract) -> DataFrame:
    return star.fact_sales(x.order_headers, x.order_lines, x.sales_staff, x.sales_territories)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: store customers with their store's city and territory."""
    x = Extract(spark, data_dir)
    return star.dim_customer(x.customer_accounts, x.addresses, x.sales_territories)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension flattened with subcategory and category names."""
    x = Extract(spark, data_dir)
    return star.dim_product(x.products, x.product_subcategories, x.product_categories)


def dim_salesperson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salesperson dimension: staff with a territory, with its country code."""
    x = Extract(spark, data_dir)
    return star.dim_salesperson(x.sales_staff, x.sales_territories)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact: lines whose salesperson and order date exist in their dimensions."""
    return _fact(Extract(spark, data_dir))


def fact_sales_both_date_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact checked against a calendar seeded with both order and ship dates.

    Unlike ``fact_sales``, a line ordered on a day without any shipment is
    kept; only lines without a header or a known salesperson drop out.
    """
    x = Extract(spark, data_dir)
    return star.fact_sales(x.order_headers, x.order_lines, x.sales_staff, x.sales_territories,
                           both_date_roles=True)


def fact_dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the fact load leaves out, each with its first failing test."""
    x = Extract(spark, data_dir)
    return star.dropped_lines(x.order_headers, x.order_lines, x.sales_staff, x.sales_territories)


def dim_time_from_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar of every order and ship date key used in the fact."""
    return star.calendar_from_fact(_fact(Extract(spark, data_dir)))


def dim_time_new_ship_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship dates missing from a calendar of order dates (the rows an incremental load adds)."""
    x = Extract(spark, data_dir)
    cur = current_headers(x.order_headers, ["order_id", "order_date", "ship_date"])
    new = star.new_calendar_keys(star.ship_date_keys(cur), star.order_date_keys(cur))
    return star.calendar_rows(new)


def dim_customer_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys held by more than one dimension row."""
    return quality.repeated_keys(dim_customer(spark, data_dir), "customer_id")


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys with no parent row in their dimension; NULL keys pass."""
    x = Extract(spark, data_dir)
    fact = _fact(x)
    cur = current_headers(x.order_headers, ["order_id", "ship_date"])
    ship_keys = star.ship_date_keys(cur)
    parents = {
        "product_id": dim_product(spark, data_dir).select("product_id"),
        "customer_id": dim_customer(spark, data_dir).select("customer_id"),
        "salesperson_id": dim_salesperson(spark, data_dir).select("salesperson_id"),
        "order_date_key": ship_keys,
        "ship_date_key": ship_keys,
    }
    return quality.orphan_keys(fact, "line_id", parents)


def star_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """A status for each primary and foreign key of the sales star, with the rows and values that break it."""
    x = Extract(spark, data_dir)
    current = current_headers(x.order_headers, ["order_id", "ship_date"])
    dimensions = {
        "DIM_CUSTOMER": (dim_customer(spark, data_dir), "customer_id"),
        "DIM_PRODUCT": (x.products, "product_id"),  # the dimension has one row for each of these
        "DIM_SALESPERSON": (dim_salesperson(spark, data_dir), "salesperson_id"),
        "DIM_TIME": (star.ship_date_keys(current), "date_key"),
    }
    return quality.key_status(dimensions, "FACT_SALES", _fact(x), {
        "product_id": "DIM_PRODUCT", "customer_id": "DIM_CUSTOMER", "salesperson_id": "DIM_SALESPERSON",
        "order_date_key": "DIM_TIME", "ship_date_key": "DIM_TIME"})


def line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines delivered more than once as whole-row copies."""
    return quality.whole_row_duplicates(Extract(spark, data_dir).order_lines, "line_id")


def flagship_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line total by order year and month with subtotals, from the freshly built fact."""
    fact = cube.with_order_date_parts(_fact(Extract(spark, data_dir)))
    return (cube.rollup_levels(fact, ["order_year", "order_month"],
                               [cube.Measure("total_line", "line_total", "decimal(38,6)")])
            .select("level", "order_year", "order_month", "total_line"))


# --- SQL statements of the same results (DuckDB dialect, raw tables as views) ---

CURRENT_HEADERS_SQL = """current_headers AS (
  SELECT * FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1)"""

DISTINCT_LINES_SQL = """distinct_lines AS (SELECT DISTINCT ON (line_id) * FROM order_lines)"""


def key_sql(c: str) -> str:
    return f"CAST(year({c}) * 10000 + month({c}) * 100 + day({c}) AS INTEGER)"


FACT_SALES_CTES_SQL = f"""{CURRENT_HEADERS_SQL},
{DISTINCT_LINES_SQL},
staff_with_territory AS (
  SELECT s.salesperson_id FROM sales_staff s JOIN sales_territories t USING (territory_id)),
ship_calendar AS (
  SELECT DISTINCT {key_sql('ship_date')} AS date_key FROM current_headers
  WHERE ship_date IS NOT NULL),
fact AS (
  SELECT l.line_id, l.product_id, h.customer_id, h.salesperson_id,
         {key_sql('h.order_date')} AS order_date_key, {key_sql('h.ship_date')} AS ship_date_key,
         l.order_qty, l.unit_price, l.unit_price_discount, l.line_total
  FROM distinct_lines l JOIN current_headers h USING (order_id)
  WHERE h.salesperson_id IN (SELECT salesperson_id FROM staff_with_territory)
    AND {key_sql('h.order_date')} IN (SELECT date_key FROM ship_calendar))"""

FACT_SALES_SQL = f"WITH {FACT_SALES_CTES_SQL} SELECT * FROM fact"

FLAGSHIP_SALES_BY_MONTH_SQL = f"""WITH {FACT_SALES_CTES_SQL}
SELECT CAST(2 - grouping(order_year) - grouping(order_month) AS INTEGER) AS level,
       order_year, order_month, CAST(sum(line_total) AS DECIMAL(38,6)) AS total_line
FROM (SELECT order_date_key // 10000 AS order_year, order_date_key // 100 % 100 AS order_month,
             line_total FROM fact) t
GROUP BY ROLLUP (order_year, order_month)"""

DIM_CUSTOMER_SQL = """SELECT DISTINCT a.customer_id, a.first_name, a.last_name, a.title, ad.city,
       t.name AS territory_name, '000' AS country_region_code, 'Unknown' AS group_name
FROM customer_accounts a
JOIN addresses ad ON ad.entity_id = a.store_id
JOIN sales_territories t ON t.territory_id = a.territory_id
WHERE a.person_id IS NOT NULL AND a.store_id IS NOT NULL"""

DIM_PRODUCT_SQL = """SELECT p.product_id, p.name, p.list_price, p.color, s.name AS subcategory_name,
       c.name AS category_name, p.weight, p.size, CAST(NULL AS BOOLEAN) AS is_purchased
FROM products p
LEFT JOIN product_subcategories s ON s.subcategory_id = p.subcategory_id
LEFT JOIN product_categories c ON c.category_id = s.category_id"""

DIM_SALESPERSON_SQL = """SELECT s.salesperson_id, s.first_name, s.last_name, s.title,
       CAST(NULL AS VARCHAR) AS gender, t.country_region_code, 'Unknown' AS group_name
FROM sales_staff s JOIN sales_territories t ON t.territory_id = s.territory_id"""

FACT_DROPPED_LINES_SQL = f"""WITH {FACT_SALES_CTES_SQL}
SELECT l.line_id,
       CASE WHEN h.order_id IS NULL THEN 'no_header'
            WHEN h.salesperson_id IS NULL
                 OR h.salesperson_id NOT IN (SELECT salesperson_id FROM staff_with_territory)
                 THEN 'salesperson'
            ELSE 'order_date' END AS reason
FROM distinct_lines l LEFT JOIN current_headers h USING (order_id)
WHERE l.line_id NOT IN (SELECT line_id FROM fact)"""

DIM_TIME_FROM_FACT_SQL = f"""WITH {FACT_SALES_CTES_SQL}
SELECT date_key, CAST(date_key // 10000 AS SMALLINT) AS year,
       CAST(date_key // 100 % 100 AS SMALLINT) AS month, CAST(date_key % 100 AS SMALLINT) AS day
FROM (SELECT order_date_key AS date_key FROM fact UNION SELECT ship_date_key FROM fact) k
WHERE date_key IS NOT NULL"""

DIM_TIME_NEW_SHIP_DATES_SQL = f"""WITH {CURRENT_HEADERS_SQL}
SELECT date_key, CAST(date_key // 10000 AS SMALLINT) AS year,
       CAST(date_key // 100 % 100 AS SMALLINT) AS month, CAST(date_key % 100 AS SMALLINT) AS day
FROM (SELECT DISTINCT {key_sql('ship_date')} AS date_key FROM current_headers
      WHERE ship_date IS NOT NULL) s
WHERE date_key NOT IN (SELECT {key_sql('order_date')} FROM current_headers)"""

DIM_CUSTOMER_KEY_VIOLATIONS_SQL = f"""SELECT customer_id, count(*) AS copies
FROM ({DIM_CUSTOMER_SQL}) d GROUP BY customer_id HAVING count(*) > 1"""

FACT_ORPHAN_KEYS_SQL = f"""WITH {FACT_SALES_CTES_SQL},
dp AS ({DIM_PRODUCT_SQL}), dc AS ({DIM_CUSTOMER_SQL}), ds AS ({DIM_SALESPERSON_SQL})
SELECT line_id, 'product_id' AS key_column, product_id AS key_value FROM fact
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dp)
UNION ALL
SELECT line_id, 'customer_id', customer_id FROM fact
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dc)
UNION ALL
SELECT line_id, 'salesperson_id', salesperson_id FROM fact
  WHERE salesperson_id IS NOT NULL AND salesperson_id NOT IN (SELECT salesperson_id FROM ds)
UNION ALL
SELECT line_id, 'order_date_key', order_date_key FROM fact
  WHERE order_date_key IS NOT NULL AND order_date_key NOT IN (SELECT date_key FROM ship_calendar)
UNION ALL
SELECT line_id, 'ship_date_key', ship_date_key FROM fact
  WHERE ship_date_key IS NOT NULL AND ship_date_key NOT IN (SELECT date_key FROM ship_calendar)"""

LINE_DUPLICATES_SQL = """SELECT line_id, count(*) AS copies FROM order_lines
GROUP BY line_id, order_id, product_id, special_offer_id, order_qty, unit_price,
         unit_price_discount, line_total, carrier_tracking, modified_at
HAVING count(*) > 1"""

COPY_DIM_PRODUCT_SQL = f"""SELECT product_id, name, list_price, coalesce(color, 'Unknown') AS color,
       coalesce(subcategory_name, 'Unknown') AS subcategory_name, category_name, weight, size,
       is_purchased
FROM ({DIM_PRODUCT_SQL}) d"""

CURRENT_ORDER_HEADERS_SQL = f"WITH {CURRENT_HEADERS_SQL} SELECT * FROM current_headers"

DAILY_SALES_SQL = f"""WITH {CURRENT_HEADERS_SQL}, {DISTINCT_LINES_SQL}
SELECT CAST(h.order_date AS DATE) AS order_date,
       CAST(sum(l.line_total) AS DECIMAL(38,6)) AS total_line, count(*) AS line_count
FROM distinct_lines l JOIN current_headers h USING (order_id)
GROUP BY CAST(h.order_date AS DATE)"""

FACT_SALES_BOTH_DATE_ROLES_SQL = FACT_SALES_SQL.replace(
    "WHERE ship_date IS NOT NULL)",
    f"WHERE ship_date IS NOT NULL UNION SELECT {key_sql('order_date')} FROM current_headers)")

STAR_KEY_CHECKS_SQL = f"""WITH {FACT_SALES_CTES_SQL},
held AS (
  SELECT 'DIM_CUSTOMER' AS table_name, 'customer_id' AS key_column, customer_id AS v FROM ({DIM_CUSTOMER_SQL}) c
  UNION ALL SELECT 'DIM_PRODUCT', 'product_id', product_id FROM ({DIM_PRODUCT_SQL}) p
  UNION ALL SELECT 'DIM_SALESPERSON', 'salesperson_id', salesperson_id FROM ({DIM_SALESPERSON_SQL}) s
  UNION ALL SELECT 'DIM_TIME', 'date_key', date_key FROM ship_calendar),
bad AS (
  SELECT table_name, key_column, 'primary' AS key_type, v,
         v IS NULL OR count(*) OVER (PARTITION BY table_name, v) > 1 AS broken FROM held
  UNION ALL
  SELECT 'FACT_SALES', k.key_column, 'foreign', k.v,
         k.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM held h WHERE h.table_name = k.parent AND h.v = k.v)
  FROM (SELECT 'product_id' AS key_column, 'DIM_PRODUCT' AS parent, product_id AS v FROM fact
        UNION ALL SELECT 'customer_id', 'DIM_CUSTOMER', customer_id FROM fact
        UNION ALL SELECT 'salesperson_id', 'DIM_SALESPERSON', salesperson_id FROM fact
        UNION ALL SELECT 'order_date_key', 'DIM_TIME', order_date_key FROM fact
        UNION ALL SELECT 'ship_date_key', 'DIM_TIME', ship_date_key FROM fact) k)
SELECT table_name, key_column, key_type, count(*) FILTER (WHERE broken) AS bad_rows,
       count(DISTINCT v) FILTER (WHERE broken) AS bad_keys,
       CASE WHEN count(*) FILTER (WHERE broken) > 0 THEN 'Failed' ELSE 'Success' END AS status
FROM bad GROUP BY ALL"""
