"""A sales star that keeps every order line.

Each dimension has an unknown member with key -1. A line whose product,
customer, salesperson or date is missing, or not known to its dimension, refers
to that member, so every key holds and no sales are lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstar.functions.scalar import date_to_key
from dimstar.operators import star
from dimstar.operators.cleaning import current_headers
from dimstar.operators.quality import key_status
from dimstar.plans.releases import PartedTables
from dimstar.plans.sales_star import CURRENT_HEADERS_SQL, DISTINCT_LINES_SQL, key_sql
from dimstar.plans.store import SUCCESS, namespace_for
from dimstar.session import warehouse_root
from dimstar.sources.tables import Extract

UNKNOWN_KEY = -1
UNKNOWN_TEXT = "Unknown"
FACT = "fact_sales"
DIMENSION_KEYS = {"dim_product": "product_id", "dim_customer": "customer_id",
                  "dim_salesperson": "salesperson_id", "dim_date": "date_key"}
REFERENCES = {"product_id": "dim_product", "customer_id": "dim_customer", "salesperson_id": "dim_salesperson",
              "order_date_key": "dim_date", "ship_date_key": "dim_date"}


def with_unknown_member(rows: DataFrame, key: str) -> DataFrame:
    """A dimension with one row per key, and the unknown member.

    Rows without a key are left out; of several rows with one key the smallest counts.
    """
    others = [c for c in rows.columns if c != key]
    members = (rows.where(F.col(key).isNotNull() & (F.col(key) != UNKNOWN_KEY)).groupBy(key)
               .agg(F.min(F.struct(*others)).alias("_row")).select(key, "_row.*"))
    unknown = [F.lit(UNKNOWN_KEY if f.name == key else UNKNOWN_TEXT if f.dataType == T.StringType() else None)
               .cast(f.dataType).alias(f.name) for f in members.schema.fields]
    return members.union(rows.sparkSession.range(1).select(*unknown))


def complete_dimensions(x: Extract) -> dict[str, DataFrame]:
    """The four dimensions, each with its unknown member."""
    headers = current_headers(x.order_headers, ["order_id", "order_date", "ship_date"])
    days = headers.select(F.explode(F.array(date_to_key("order_date"), date_to_key("ship_date"))).alias("date_key"))
    rows = {
        "dim_product": x.products.select("product_id", "name", "color", "list_price"),
        "dim_customer": x.customer_accounts.select("customer_id", "first_name", "last_name", "store_name"),
        "dim_salesperson": star.dim_salesperson(x.sales_staff, x.sales_territories).select(
            "salesperson_id", "first_name", "last_name", "country_region_code"),
        "dim_date": star.calendar_rows(days.where("date_key is not null").distinct()),
    }
    return {name: with_unknown_member(rows[name], key) for name, key in DIMENSION_KEYS.items()}


def _known(key: Column, found: Column) -> Column:
    return F.when(found, key).otherwise(F.lit(UNKNOWN_KEY))


def complete_fact(headers: DataFrame, lines: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Every order line once, with keys that all exist in their dimensions.

    Customer, salesperson and dates are looked up once per order, the product once per line.
    """
    def members(table: str) -> DataFrame:
        return dimensions[table].select(DIMENSION_KEYS[table], F.lit(True).alias(f"_{table}"))

    orders = (current_headers(headers, ["order_id", "customer_id", "salesperson_id", "order_date", "ship_date"])
              .join(members("dim_customer"), "customer_id", "left")
              .join(members("dim_salesperson"), "salesperson_id", "left")
              .select("order_id", _known(F.col("customer_id"), F.col("_dim_customer")).alias("customer_id"),
                      _known(F.col("salesperson_id"), F.col("_dim_salesperson")).alias("salesperson_id"),
                      date_to_key("order_date").alias("order_date_key"),
                      date_to_key("ship_date").alias("ship_date_key")))
    missing = F.lit(UNKNOWN_KEY)
    return (star.fact_lines(lines).join(members("dim_product"), "product_id", "left").join(orders, "order_id", "left")
            .select("line_id", _known(F.col("product_id"), F.col("_dim_product")).alias("product_id"),
                    *[F.coalesce(c, missing).alias(c)
                      for c in ("customer_id", "salesperson_id", "order_date_key", "ship_date_key")],
                    "order_qty", "unit_price", "unit_price_discount", "line_total"))


def complete_star_tables(spark: SparkSession, data_dir: str) -> PartedTables:
    """The published tables of the complete star of a data folder."""
    return PartedTables(spark, f"{warehouse_root(spark)}/{namespace_for(data_dir, 'complete_star')}")


def load_complete_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star that keeps every order line, and return its fact.

    The dimensions are written first, then the fact. All nine keys are checked
    on the written tables before the five are published at once; a broken key
    fails the load and leaves the last star in place.
    """
    x = Extract(spark, data_dir)
    tables = complete_star_tables(spark, data_dir)
    written, rows = {}, {}
    for name, made in complete_dimensions(x).items():
        written[name] = tables.write(name, made.withColumn("part", F.lit("all")))
        rows[name] = tables.open(written[name].values(), made.schema)
    fact = complete_fact(x.order_headers, x.order_lines, rows)
    written[FACT] = tables.write(FACT, fact.withColumn("part", F.floor(F.col("order_date_key") / 100).cast("int")))
    rows[FACT] = tables.open(written[FACT].values(), fact.schema)
    status = key_status({name: (rows[name], key) for name, key in DIMENSION_KEYS.items()}, FACT, rows[FACT], REFERENCES)
    broken = [f"{r['table_name']}.{r['key_column']}" for r in status.where(F.col("status") != SUCCESS).collect()]
    if broken:
        raise ValueError(f"star not published, broken keys: {', '.join(broken)}")
    tables.publish({name: dict.fromkeys(tables.parts.get(name, {})) | parts for name, parts in written.items()})
    return rows[FACT]


LOAD_COMPLETE_STAR_SQL = f"""WITH {CURRENT_HEADERS_SQL}, {DISTINCT_LINES_SQL},
people AS (SELECT s.salesperson_id FROM sales_staff s JOIN sales_territories t USING (territory_id))
SELECT l.line_id,
       CASE WHEN l.product_id IN (SELECT product_id FROM products) THEN l.product_id ELSE -1 END AS product_id,
       CASE WHEN h.customer_id IN (SELECT customer_id FROM customer_accounts) THEN h.customer_id ELSE -1 END
         AS customer_id,
       CASE WHEN h.salesperson_id IN (SELECT salesperson_id FROM people) THEN h.salesperson_id ELSE -1 END
         AS salesperson_id,
       coalesce({key_sql('h.order_date')}, -1) AS order_date_key,
       coalesce({key_sql('h.ship_date')}, -1) AS ship_date_key,
       l.order_qty, l.unit_price, l.unit_price_discount, l.line_total
FROM distinct_lines l LEFT JOIN current_headers h USING (order_id)"""
