"""Sales cube queries: measures by attributes, subtotals, roles, members, calculations and KPIs.

Each public function takes ``(spark, data_dir)`` and returns a lazy DataFrame
over the sales fact. ``sales_star`` describes the cube (the fact, its
dimensions and the calendar in two date roles); a query joins only the
dimensions holding the attributes it asks for. Where a date attribute is all
a query needs, it is read from the integer date key without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.operators import cube, star
from dimstar.operators.numbering import dense_number
from dimstar.plans.sales_star import FACT_SALES_CTES_SQL
from dimstar.sources.tables import Extract

#: Goal of the unit-price KPI.
KPI_GOAL = 50000
#: Upper bounds (order_date_key) of the fact's storage partitions.
PARTITION_BOUNDS = (20210701, 20220101, 20230101, 20240101)


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Extract(spark, data_dir)
    f = star.fact_sales(x.order_headers, x.order_lines, x.sales_staff, x.sales_territories)
    return cube.with_order_date_parts(f)


def _salespeople(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Extract(spark, data_dir)
    return star.dim_salesperson(x.sales_staff, x.sales_territories)


def sales_star(spark: SparkSession, data_dir: str) -> cube.StarQuery:
    """The sales cube: the fact with salesperson, customer, product and two date roles.

    A customer whose store has addresses in two cities has no single city, so
    a query by ``customer.city`` fails when there is one.
    """
    x = Extract(spark, data_dir)
    fact = star.fact_sales(x.order_headers, x.order_lines, x.sales_staff, x.sales_territories)
    return cube.StarQuery(fact, {
        "salesperson": cube.Dimension(star.dim_salesperson(x.sales_staff, x.sales_territories),
                                      "salesperson_id", "salesperson_id"),
        "customer": cube.Dimension(star.dim_customer(x.customer_accounts, x.addresses,
                                                     x.sales_territories),
                                   "customer_id", "customer_id"),
        "product": cube.Dimension(star.dim_product(x.products, x.product_subcategories,
                                                   x.product_categories),
                                  "product_id", "product_id"),
        "order_date": cube.DateRole("order_date_key"),
        "ship_date": cube.DateRole("ship_date_key"),
    })


def cube_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales measures by the salesperson's country and the order year."""
    out = sales_star(spark, data_dir).aggregate(
        ["salesperson.country_region_code", "order_date.year"], cube.SALES_MEASURES)
    return out.select(F.col("salesperson_country_region_code").alias("country_region_code"),
                      F.col("order_date_year").cast("int").alias("order_year"),
                      *[m.name for m in cube.SALES_MEASURES])


def cube_sales_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales measures of red products by the salesperson's country and the order year."""
    out = sales_star(spark, data_dir).aggregate(
        ["salesperson.country_region_code", "order_date.year"], cube.SALES_MEASURES,
        members={"product.color": ["Red"]})
    return out.select(F.col("salesperson_country_region_code").alias("country_region_code"),
                      F.col("order_date_year").cast("int").alias("order_year"),
                      *[m.name for m in cube.SALES_MEASURES])


def cube_all_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subset of (order year, order month, salesperson) with its totals."""
    return cube.cube_all(_fact(spark, data_dir), ["order_year", "order_month", "salesperson_id"],
                         cube.LINE_TOTAL)


def cube_date_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by order year and ship year: one calendar in two roles."""
    out = sales_star(spark, data_dir).aggregate(["order_date.year", "ship_date.year"],
                                                cube.LINE_TOTAL)
    return out.select(F.col("order_date_year").cast("int").alias("order_year"),
                      F.col("ship_date_year").cast("int").alias("ship_year"),
                      "total_line", "fact_count")


def cube_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill through year, month and day of the order date with subtotals at each level."""
    return cube.rollup_levels(_fact(spark, data_dir), ["order_year", "order_month", "order_day"],
                              cube.LINE_TOTAL)


def cube_unknown_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by ship year; rows without a ship date count under 'Unknown'."""
    out = sales_star(spark, data_dir).aggregate(["ship_date.year"], cube.LINE_TOTAL,
                                                unknown="Unknown")
    return out.select(F.col("ship_date_year").alias("ship_year"), "total_line", "fact_count")


def cube_member_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salesperson members ordered by country code, then key, and numbered from 1."""
    people = _salespeople(spark, data_dir).select("salesperson_id", "country_region_code")
    numbered = dense_number(people, "country_region_code", ["salesperson_id"], "ordinal")
    return numbered.select("salesperson_id", "country_region_code",
                           F.col("ordinal").cast("int").alias("ordinal"))


def cube_calculated_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per (salesperson, year): summed quantity times summed unit price.

    The product is worked out in each cell after summing, so it is not revenue
    and does not add up across cells.
    """
    cells = cube.aggregate(_fact(spark, data_dir), ["salesperson_id", "order_year"],
                           [cube.SALES_MEASURES[0], cube.SALES_MEASURES[1]])
    return cells.withColumn("total_amount", cube.calculated_product("sum_qty", "sum_unit_price"))


def cube_currency_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calculated total amount per cell shown as currency text, value unchanged."""
    cells = cube_calculated_measure(spark, data_dir).select("salesperson_id", "order_year",
                                                           "total_amount")
    return cube.with_currency_text(cells, "total_amount", "total_amount_text")


def cube_kpi(spark: SparkSession, data_dir: str, goal: int = KPI_GOAL) -> DataFrame:
    """Summed unit price per salesperson and order month scored against a goal."""
    cells = cube.aggregate(_fact(spark, data_dir), ["salesperson_id", "order_year", "order_month"],
                           [cube.Measure("kpi_value", "unit_price", "decimal(29,4)")])
    return cells.select("salesperson_id", "order_year", "order_month", "kpi_value",
                        F.lit(goal).cast("int").alias("kpi_goal"),
                        cube.kpi_status("kpi_value", goal).alias("kpi_status"))


def leaf_summary(fact: DataFrame) -> DataFrame:
    """The fact summed at (order date, salesperson, product) grain: the stored cube."""
    return cube.aggregate(fact, ["order_date_key", "salesperson_id", "product_id"],
                          cube.SALES_MEASURES)


def partition_label(key: str = "order_date_key", bounds=PARTITION_BOUNDS):
    """Disjoint range label: before the first bound, between bounds, from the last bound."""
    k = F.col(key)
    expr = F.when(k < bounds[0], F.lit(f"before_{bounds[0]}"))
    for lo, hi in zip(bounds, bounds[1:]):
        expr = expr.when((k >= lo) & (k < hi), F.lit(f"{lo}_{hi}"))
    return expr.when(k >= bounds[-1], F.lit(f"from_{bounds[-1]}"))


def cumulative_labels(key: str = "order_date_key", bounds=PARTITION_BOUNDS):
    """Every overlapping partition a row falls in: 'before_B' for each bound B above its key."""
    k = F.col(key)
    return F.filter(F.array(*[F.when(k < b, F.lit(f"before_{b}")) for b in bounds]),
                    lambda x: x.isNotNull())


def fact_partitions_overlapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and line total of the four cumulative partitions (rows counted in each)."""
    rows = _fact(spark, data_dir).select(
        F.explode(cumulative_labels()).alias("partition"), "line_total")
    return cube.aggregate(rows, ["partition"],
                          [cube.Measure("row_count", F.lit(1), "bigint"),
                           cube.Measure("total_line", "line_total", "decimal(38,6)")])


# --- SQL statements of the same results (DuckDB dialect, raw tables as views) ---

_FACT_PARTS_SQL = f"""{FACT_SALES_CTES_SQL},
f AS (SELECT *, CAST(order_date_key // 10000 AS INTEGER) AS order_year,
             CAST(order_date_key // 100 % 100 AS INTEGER) AS order_month,
             CAST(order_date_key % 100 AS INTEGER) AS order_day FROM fact)"""

CUBE_SALES_SQL = f"""WITH {_FACT_PARTS_SQL}
SELECT t.country_region_code, f.order_year, CAST(sum(f.order_qty) AS BIGINT) AS sum_qty,
       CAST(sum(f.unit_price) AS DECIMAL(29,4)) AS sum_unit_price,
       CAST(sum(f.unit_price_discount) AS DECIMAL(29,4)) AS sum_discount,
       CAST(sum(f.line_total) AS DECIMAL(38,6)) AS sum_line_total, count(*) AS fact_count
FROM f JOIN sales_staff s ON s.salesperson_id = f.salesperson_id
JOIN sales_territories t ON t.territory_id = s.territory_id
GROUP BY t.country_region_code, f.order_year"""

CUBE_SALES_SLICE_SQL = CUBE_SALES_SQL.replace(
    "GROUP BY t.", "WHERE f.product_id IN (SELECT product_id FROM products WHERE color = 'Red') GROUP BY t.")

CUBE_ALL_TOTALS_SQL = f"""WITH {_FACT_PARTS_SQL}
SELECT CAST(grouping(order_year, order_month, salesperson_id) AS INTEGER) AS grouping_id,
       order_year, order_month, salesperson_id,
       CAST(sum(line_total) AS DECIMAL(38,6)) AS total_line, count(*) AS fact_count
FROM f GROUP BY CUBE (order_year, order_month, salesperson_id)"""

CUBE_DATE_ROLES_SQL = f"""WITH {_FACT_PARTS_SQL}
SELECT order_year, CAST(ship_date_key // 10000 AS INTEGER) AS ship_year,
       CAST(sum(line_total) AS DECIMAL(38,6)) AS total_line, count(*) AS fact_count
FROM f GROUP BY ALL"""

CUBE_HIERARCHY_SQL = f"""WITH {_FACT_PARTS_SQL}
SELECT CAST(3 - grouping(order_year) - grouping(order_month) - grouping(order_day) AS INTEGER)
         AS level, order_year, order_month, order_day,
       CAST(sum(line_total) AS DECIMAL(38,6)) AS total_line, count(*) AS fact_count
FROM f GROUP BY ROLLUP (order_year, order_month, order_day)"""

CUBE_UNKNOWN_MEMBER_SQL = f"""WITH {_FACT_PARTS_SQL}
SELECT coalesce(CAST(ship_date_key // 10000 AS VARCHAR), 'Unknown') AS ship_year,
       CAST(sum(line_total) AS DECIMAL(38,6)) AS total_line, count(*) AS fact_count
FROM f GROUP BY ALL"""

CUBE_MEMBER_ORDER_SQL = """SELECT s.salesperson_id, t.country_region_code,
       CAST(row_number() OVER (ORDER BY t.country_region_code, s.salesperson_id) AS INTEGER)
         AS ordinal
FROM sales_staff s JOIN sales_territories t ON t.territory_id = s.territory_id"""

CUBE_CALCULATED_MEASURE_SQL = f"""WITH {_FACT_PARTS_SQL}
SELECT salesperson_id, order_year, CAST(sum(order_qty) AS BIGINT) AS sum_qty,
       CAST(sum(unit_price) AS DECIMAL(29,4)) AS sum_unit_price,
       CAST(sum(order_qty) AS DOUBLE) * CAST(sum(unit_price) AS DOUBLE) AS total_amount
FROM f GROUP BY salesperson_id, order_year"""

CUBE_CURRENCY_FORMAT_SQL = f"""SELECT salesperson_id, order_year, total_amount,
       '$' || format('{{:,.2f}}', round(CAST(total_amount AS DECIMAL(38,4)), 2))
         AS total_amount_text
FROM ({CUBE_CALCULATED_MEASURE_SQL}) c"""

CUBE_KPI_SQL = f"""WITH {_FACT_PARTS_SQL}
SELECT salesperson_id, order_year, order_month,
       CAST(sum(unit_price) AS DECIMAL(29,4)) AS kpi_value, {KPI_GOAL} AS kpi_goal,
       CASE WHEN sum(unit_price) < {KPI_GOAL} THEN -1
            WHEN sum(unit_price) > {KPI_GOAL} THEN 1 ELSE 0 END AS kpi_status
FROM f GROUP BY salesperson_id, order_year, order_month"""

LEAF_SUMMARY_SQL = f"""WITH {FACT_SALES_CTES_SQL}
SELECT order_date_key, salesperson_id, product_id, CAST(sum(order_qty) AS BIGINT) AS sum_qty,
       CAST(sum(unit_price) AS DECIMAL(29,4)) AS sum_unit_price,
       CAST(sum(unit_price_discount) AS DECIMAL(29,4)) AS sum_discount,
       CAST(sum(line_total) AS DECIMAL(38,6)) AS sum_line_total, count(*) AS fact_count
FROM fact GROUP BY order_date_key, salesperson_id, product_id"""

DISJOINT_LABEL_SQL = """CASE WHEN order_date_key < 20210701 THEN 'before_20210701'
     WHEN order_date_key < 20220101 THEN '20210701_20220101'
     WHEN order_date_key < 20230101 THEN '20220101_20230101'
     WHEN order_date_key < 20240101 THEN '20230101_20240101'
     ELSE 'from_20240101' END"""

FACT_PARTITIONS_DISJOINT_SQL = f"""WITH {FACT_SALES_CTES_SQL}
SELECT {DISJOINT_LABEL_SQL} AS partition, count(*) AS row_count,
       CAST(sum(line_total) AS DECIMAL(38,6)) AS total_line
FROM fact GROUP BY 1"""

FACT_PARTITIONS_OVERLAPPING_SQL = f"""WITH {FACT_SALES_CTES_SQL},
b AS (SELECT unnest([20210701, 20220101, 20230101, 20240101]) AS bound)
SELECT 'before_' || CAST(b.bound AS VARCHAR) AS partition, count(*) AS row_count,
       CAST(sum(f.line_total) AS DECIMAL(38,6)) AS total_line
FROM fact f JOIN b ON f.order_date_key < b.bound GROUP BY b.bound"""
