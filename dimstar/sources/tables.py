"""Readers for the raw extract tables.

Each table is one Parquet dataset named after the table inside a data folder.
Reading goes through ``spark.read.parquet`` so that column pruning and filter
push-down reach the scan; callers select only the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables of the retail sales extract and the daily price files.
SALES_TABLES = (
    "product_categories", "product_subcategories", "sales_territories", "special_offers",
    "sales_staff", "products", "vendor_products", "addresses", "customer_accounts",
    "order_headers", "order_lines",
)
PRICE_TABLES = ("price_quotes",)

#: Declared schemas of the extract tables, so reads never infer them.
SCHEMAS = {
    "product_categories": "category_id int, name string, modified_at timestamp_ntz",
    "product_subcategories": "subcategory_id int, category_id int, name string, "
                             "modified_at timestamp_ntz",
    "sales_territories": "territory_id int, name string, country_region_code string, "
                         "territory_group string, sales_ytd decimal(19,4), "
                         "modified_at timestamp_ntz",
    "special_offers": "offer_id int, description string, discount_pct decimal(10,4), "
                      "offer_type string, offer_category string, start_date date, "
                      "end_date date, min_qty int, max_qty int",
    "sales_staff": "salesperson_id bigint, title string, first_name string, middle_name string, "
                   "last_name string, gender string, territory_id int, "
                   "sales_quota decimal(19,4), bonus decimal(19,4), "
                   "commission_pct decimal(10,4), hire_date date",
    "products": "product_id bigint, product_number string, name string, color string, "
                "size string, weight decimal(8,2), weight_unit string, "
                "standard_cost decimal(19,4), list_price decimal(19,4), reorder_point int, "
                "safety_stock_level int, subcategory_id int, make_flag boolean, "
                "sell_start_date date, sell_end_date date, offer_ids array<int>, "
                "modified_at timestamp_ntz",
    "vendor_products": "vendor_id bigint, vendor_name string, credit_rating smallint, "
                       "preferred boolean, active boolean, product_id bigint, "
                       "standard_price decimal(19,4), lead_time_days int, min_order_qty int, "
                       "on_order_qty int, modified_at timestamp_ntz",
    "addresses": "address_id bigint, entity_id bigint, address_type string, "
                 "address_line1 string, address_line2 string, city string, "
                 "state_province_code string, state_province_name string, "
                 "country_region_code string, country_region_name string, "
                 "postal_code string, modified_at timestamp_ntz",
    "customer_accounts": "customer_id bigint, account_number string, person_id bigint, "
                         "title string, first_name string, middle_name string, "
                         "last_name string, store_id bigint, store_name string, "
                         "territory_id int, modified_at timestamp_ntz",
    "order_headers": "order_id bigint, revision smallint, order_date timestamp_ntz, "
                     "due_date timestamp_ntz, ship_date timestamp_ntz, status smallint, "
                     "online_flag boolean, customer_id bigint, salesperson_id bigint, "
                     "ship_to_address_id bigint, ship_method string, sub_total decimal(19,4), "
                     "tax_amt decimal(19,4), freight decimal(19,4), total_due decimal(19,4), "
                     "comment string, modified_at timestamp_ntz",
    "order_lines": "line_id bigint, order_id bigint, product_id bigint, special_offer_id int, "
                   "order_qty smallint, unit_price decimal(19,4), "
                   "unit_price_discount decimal(19,4), line_total decimal(38,6), "
                   "carrier_tracking string, modified_at timestamp_ntz",
    "price_quotes": "symbol string, line_no bigint, trade_date string, open string, "
                    "high string, low string, close string, adj_close string, volume string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one extract table with its declared schema (Catalyst prunes unused columns)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Extract:
    """Lazy accessor for the tables of one data folder: ``Extract(spark, d).products``.

    Each table is opened once per accessor, so a query that uses a table in
    several branches lists its files and reads its footer only once.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in SALES_TABLES or name in PRICE_TABLES:
            if name not in self._opened:
                self._opened[name] = read_table(self.spark, self.data_dir, name)
            return self._opened[name]
        raise AttributeError(name)
