"""Table specs of the stars: typed columns, primary key, column defaults and foreign keys.

A spec is the single declaration of a table. It creates the empty typed
table, conforms inserted rows to the schema and drives the key checks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str
    key: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    foreign_keys: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)


STAR_SPECS = (
    TableSpec("DIM_CUSTOMER",
              "customer_id bigint, first_name string, last_name string, title string, "
              "city string, territory_name string, country_region_code string, group_name string",
              ("customer_id",), {"country_region_code": "000", "group_name": "Unknown"}),
    TableSpec("DIM_PRODUCT",
              "product_id bigint, name string, list_price decimal(19,4), color string, "
              "subcategory_name string, category_name string, weight decimal(8,2), size string, "
              "is_purchased boolean",
              ("product_id",), {"color": "Unknown", "subcategory_name": "Unknown"}),
    TableSpec("DIM_SALESPERSON",
              "salesperson_id bigint, first_name string, last_name string, title string, "
              "gender string, country_region_code string, group_name string",
              ("salesperson_id",), {"country_region_code": "000", "group_name": "Unknown"}),
    TableSpec("DIM_TIME", "date_key int, year smallint, month smallint, day smallint",
              ("date_key",)),
    TableSpec("FACT_SALES",
              "line_id bigint, product_id bigint, customer_id bigint, salesperson_id bigint, "
              "order_date_key int, ship_date_key int, order_qty smallint, "
              "unit_price decimal(19,4), unit_price_discount decimal(19,4), "
              "line_total decimal(38,6)",
              foreign_keys={"product_id": ("DIM_PRODUCT", "product_id"),
                            "customer_id": ("DIM_CUSTOMER", "customer_id"),
                            "salesperson_id": ("DIM_SALESPERSON", "salesperson_id"),
                            "order_date_key": ("DIM_TIME", "date_key"),
                            "ship_date_key": ("DIM_TIME", "date_key")}),
)
STAR = {s.name: s for s in STAR_SPECS}


def create_tables(spark: SparkSession, namespace: str, specs: Iterable[TableSpec],
                  root: str) -> None:
    """Create the namespace and each missing table, empty and typed, under ``root``."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    for spec in specs:
        name = f"{namespace}.{spec.name.lower()}"
        if not spark.catalog.tableExists(name):
            path = f"{root}/{spec.name}/empty"
            spark.createDataFrame([], spec.schema).write.mode("overwrite").parquet(path)
            spark.catalog.createTable(name, path=path, source="parquet", schema=spec.schema)


def insert_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows for an insert by column list: an omitted column takes its default (or NULL).

    A NULL supplied in a listed column stays NULL; columns are cast to the
    table's types, so a value that does not fit is an error under ANSI mode.
    """
    cols = []
    for f in spec.schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(spec.defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def insert_values(spark: SparkSession, rows: Iterable[tuple], columns: Iterable[str],
                  spec: TableSpec) -> DataFrame:
    """Literal rows for an insert by column list, conformed like ``insert_columns``."""
    cols = list(columns)
    fields = {f.name: f for f in spec.schema.fields}
    schema = T.StructType([fields[c] for c in cols])
    return insert_columns(spark.createDataFrame(list(rows), schema), spec)


def fill_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Bulk-load form: every NULL in a column with a default becomes that default."""
    return df.select(*[F.coalesce(F.col(c), F.lit(spec.defaults[c])).alias(c)
                       if c in spec.defaults else F.col(c) for c in df.columns])
