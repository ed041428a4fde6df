"""Load jobs: full star refresh, bulk copy, price staging, market star and table upkeep.

Each job takes ``(spark, data_dir)``, writes versioned tables into the
namespace of that source folder (see ``store.TableStore``) and returns a small
DataFrame describing what it wrote. Checks run on the written files, which
also cuts the lineage of the plans that produced them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dimstar.operators import market, quality, star
from dimstar.operators.cleaning import current_headers, latest_version
from dimstar.plans.releases import path_exists
from dimstar.plans.sales_cube import leaf_summary, partition_label
from dimstar.plans.specs import STAR, STAR_SPECS, create_tables, fill_defaults
from dimstar.plans.store import FAILED, RESET, SUCCESS, TableStore, namespace_for
from dimstar.session import new_run_id
from dimstar.sources.prices import (PRICE_FIELDS, good_lines, good_lines_or_fail, rejected_lines,
                                    validate_lines)
from dimstar.sources.tables import Extract

#: Star tables in load order: dimensions first, then the fact.
STAR_TABLES = ("DIM_CUSTOMER", "DIM_PRODUCT", "DIM_SALESPERSON", "DIM_TIME", "FACT_SALES")
#: Primary keys of the star dimensions.
STAR_KEYS = {"DIM_CUSTOMER": "customer_id", "DIM_PRODUCT": "product_id",
             "DIM_SALESPERSON": "salesperson_id", "DIM_TIME": "date_key"}
#: Column defaults applied when copying the star (NULL becomes the default).
STAR_DEFAULTS = {name: dict(spec.defaults) for name, spec in STAR.items()}
MARKET_TABLES = ("dim_date", "fact_prices", "dim_rsi", "fact_rsi")


def sales_store(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore(spark, namespace_for(data_dir, "sales_star"))


def market_store(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore(spark, namespace_for(data_dir, "market_star"))


def _star_sources(x: Extract) -> dict[str, DataFrame]:
    cur = current_headers(x.order_headers, ["order_id", "ship_date"])
    return {
        "DIM_CUSTOMER": star.dim_customer(x.customer_accounts, x.addresses, x.sales_territories),
        "DIM_PRODUCT": star.dim_product(x.products, x.product_subcategories, x.product_categories),
        "DIM_SALESPERSON": star.dim_salesperson(x.sales_staff, x.sales_territories),
        "DIM_TIME": star.calendar_rows(star.ship_date_keys(cur)),
        "FACT_SALES": star.fact_sales(x.order_headers, x.order_lines, x.sales_staff,
                                      x.sales_territories),
    }


def _fact_parents(dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "product_id": dims["DIM_PRODUCT"].select("product_id"),
        "customer_id": dims["DIM_CUSTOMER"].select("customer_id"),
        "salesperson_id": dims["DIM_SALESPERSON"].select("salesperson_id"),
        "order_date_key": dims["DIM_TIME"].select("date_key"),
        "ship_date_key": dims["DIM_TIME"].select("date_key"),
    }


def _check(table: str, written: DataFrame, dims: dict[str, DataFrame]) -> bool:
    """True when the written table keeps its keys (primary, or foreign for the fact)."""
    if table == "FACT_SALES":
        return quality.orphan_key_values(written, _fact_parents(dims)).isEmpty()
    return quality.key_violations(written, STAR_KEYS[table]).isEmpty()


def load_star(spark: SparkSession, tables: dict[str, DataFrame], store: TableStore,
              run_id: str | None = None) -> str:
    """Write, check, publish and log star tables; return the run id.

    The dimensions are written and checked as concurrent Spark jobs, then
    published and logged in load order in one commit. The fact follows: it is
    written, checked against the written dimensions and logged last. A table that fails its check is logged
    as failed and not published, so its previous version stays current.
    """
    run_id = run_id or new_run_id()
    create_tables(spark, store.namespace, STAR_SPECS, store.root)

    def write(table: str):
        typed = tables[table].to(STAR[table].schema)
        path, rows = store.write_version(table, typed, run_id)
        return table, path, rows, spark.read.parquet(path)

    def finish(first_seq: int, results) -> None:
        entries = []
        for seq, (table, path, rows, out, ok) in enumerate(results, first_seq):
            if ok:
                store.publish(table, path, out.schema)
            entries.append((run_id, seq, table, rows, SUCCESS if ok else FAILED, path))
        store.append_log(entries)

    *dims, fact = STAR_TABLES
    with ThreadPoolExecutor(max_workers=len(dims)) as pool:
        written = {w[0]: w for w in pool.map(write, dims)}
        checks = list(pool.map(lambda t: _check(t, written[t][3], {}), dims))
    finish(0, [(*written[t], ok) for t, ok in zip(dims, checks)])
    written[fact] = write(fact)
    ok = _check(fact, written[fact][3], {t: written[t][3] for t in dims})
    finish(len(dims), [(*written[fact], ok)])
    return run_id


def rebuild_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the sales star with key checks and a load log.

    Returns this run's log: table_name, row_count, status and logged_at.
    """
    store = sales_store(spark, data_dir)
    run_id = load_star(spark, _star_sources(Extract(spark, data_dir)), store)
    return store.run_log(run_id)


def _nulls_filled(df: DataFrame, defaults: dict[str, str]):
    if not defaults:
        return F.lit(0).cast("bigint")
    total = F.lit(0)
    for c in defaults:
        total = total + F.count_if(F.col(c).isNull())
    return total.cast("bigint")


def copy_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the five star tables into a new namespace, dimensions first, filling defaults.

    The source is the latest written version of each table of the sales star
    (built first when none exists), whatever its check status. The copy goes
    through ``load_star``, so it is written, key-checked, published and logged
    like a load. Returns table_name, row_count and nulls_filled per table.
    """
    src = sales_store(spark, data_dir)
    if any(src.latest_written_path(t) is None for t in STAR_TABLES):
        load_star(spark, _star_sources(Extract(spark, data_dir)), src)
    dst = TableStore(spark, namespace_for(data_dir, "sales_star_copy"))
    run_id = new_run_id()
    tables, observed = {}, {}
    for table in STAR_TABLES:
        source = spark.read.parquet(src.latest_written_path(table))
        observed[table] = Observation(f"filled_{table}_{run_id}")
        counted = source.observe(observed[table],
                                 _nulls_filled(source, STAR_DEFAULTS[table]).alias("filled"))
        tables[table] = fill_defaults(counted, STAR[table])
    load_star(spark, tables, dst, run_id)
    rows = {r["table_name"]: r["row_count"] for r in dst.run_log(run_id).collect()}
    return spark.createDataFrame(
        [(t, rows[t], int(observed[t].get["filled"])) for t in STAR_TABLES],
        "table_name string, row_count bigint, nulls_filled bigint")


def copy_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-copy the product dimension with NULL colour and subcategory name as 'Unknown'."""
    x = Extract(spark, data_dir)
    dim = star.dim_product(x.products, x.product_subcategories, x.product_categories)
    dst = TableStore(spark, namespace_for(data_dir, "sales_star_copy"))
    path, _ = dst.write_version("DIM_PRODUCT_COPY", fill_defaults(dim, STAR["DIM_PRODUCT"]),
                                new_run_id())
    return spark.read.parquet(path)


def reset_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty the star: drop the fact, then the dimensions, then the namespace.

    Safe when nothing exists. Version folders are kept; the log marks each
    table as reset, so no version is current afterwards.
    """
    store = sales_store(spark, data_dir)
    run_id = new_run_id()
    actions = []
    for seq, table in enumerate(reversed(STAR_TABLES)):
        store.drop(table)
        actions.append((run_id, seq, table, 0, RESET, None))
    store.append_log(actions)
    store.drop_namespace()
    return spark.createDataFrame([(t, "dropped") for (_, _, t, _, _, _) in actions],
                                 "table_name string, action string")


def dim_time_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the stored calendar of order dates only the ship dates it lacks.

    The calendar is kept between calls, so a second call appends nothing.
    Returned are all ship dates that any call has added.
    """
    store = sales_store(spark, data_dir)
    cur = current_headers(Extract(spark, data_dir).order_headers,
                          ["order_id", "order_date", "ship_date"])
    path = f"{store.root}/calendar"
    if not spark.catalog.tableExists(f"{store.namespace}.calendar"):
        seed = star.calendar_rows(star.order_date_keys(cur)).withColumn("load_id", F.lit("seed"))
        seed.write.mode("overwrite").parquet(path)
        store.publish("calendar", path, seed.schema)
    append_missing_dates(spark, path, star.ship_date_keys(cur))
    return spark.read.parquet(path).where("load_id <> 'seed'").drop("load_id")


def append_missing_dates(spark: SparkSession, calendar_path: str, candidates: DataFrame) -> DataFrame:
    """Append calendar rows for candidate keys the calendar lacks; return the appended rows."""
    load_id = new_run_id()
    existing = spark.read.parquet(calendar_path).select("date_key")
    new = star.calendar_rows(star.new_calendar_keys(candidates, existing))
    new.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(calendar_path)
    return (spark.read.parquet(calendar_path).where(F.col("load_id") == load_id)
            .drop("load_id"))


def cube_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sales cube at leaf grain (order date, salesperson, product) and read it back."""
    x = Extract(spark, data_dir)
    fact = star.fact_sales(x.order_headers, x.order_lines, x.sales_staff, x.sales_territories)
    store = sales_store(spark, data_dir)
    path, rows = store.write_version("CUBE_SALES_LEAF", leaf_summary(fact), new_run_id())
    return spark.read.parquet(path)


def store_fact_by_range(spark: SparkSession, data_dir: str) -> str:
    """Write the sales fact partitioned by disjoint order-date range; return its folder."""
    x = Extract(spark, data_dir)
    fact = star.fact_sales(x.order_headers, x.order_lines, x.sales_staff, x.sales_territories)
    store = sales_store(spark, data_dir)
    path, _ = store.write_version("FACT_SALES_BY_RANGE",
                                  fact.withColumn("partition", partition_label()),
                                  new_run_id(), partition_by=["partition"])
    return path


def fact_partitions_disjoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact partitioned by disjoint order-date ranges; report rows and totals.

    The report reads the stored table; a filter on ``partition`` prunes to
    that range's folder (see ``read_fact_partition``).
    """
    stored = spark.read.parquet(store_fact_by_range(spark, data_dir))
    return stored.groupBy("partition").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("line_total").cast("decimal(38,6)").alias("total_line"))


def read_fact_partition(spark: SparkSession, path: str, label: str) -> DataFrame:
    """Rows of one stored range; the partition filter means only its folder is listed and read."""
    return spark.read.parquet(path).where(F.col("partition") == label)


# --- price files -------------------------------------------------------------------

STAGED_SCHEMA = ("symbol string, line_no bigint, trade_date date, open_price double, "
                 "high_price double, low_price double, close_price double, adj_close double, "
                 "volume bigint")
REJECTED_SCHEMA = ("symbol string, line_no bigint, reason string, "
                   + ", ".join(f"{f} string" for f in PRICE_FIELDS))
#: A price line is the same line in every delivery that brings it.
LINE_KEY = ["symbol", "line_no"]


def _delivered(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Each line that deliveries added below ``path`` once; none before the first.

    Loads that run at once may add the same new lines, each in its own folder.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop("delivery").dropDuplicates(LINE_KEY)


def staged_lines(store: TableStore) -> DataFrame:
    """The price staging table: each good line of all deliveries once."""
    return _delivered(store.spark, f"{store.root}/staged_prices", STAGED_SCHEMA)


def quarantined_lines(store: TableStore) -> DataFrame:
    """Rejected lines with their reason, without those that a later delivery corrected."""
    rejected = _delivered(store.spark, f"{store.root}/rejected_prices", REJECTED_SCHEMA)
    return rejected.join(staged_lines(store).select(*LINE_KEY), LINE_KEY, "left_anti")


def stage_prices(raw: DataFrame, store: TableStore, on_error: str = "quarantine") -> DataFrame:
    """Add a delivery's new lines to the staging table and the quarantine; return the former.

    Each delivery has a folder of its own and adds only lines that no earlier
    one brought, so a repeated delivery, a rerun, a restart after a stop or
    loads at once leave each line exactly once and touch nothing loaded before. With
    ``on_error='fail'`` any bad line fails the load instead and nothing is
    added.
    """
    validated = validate_lines(raw)
    delivery = f"delivery={new_run_id()}"
    good = good_lines_or_fail(validated) if on_error == "fail" else good_lines(validated)
    known = staged_lines(store).select(*LINE_KEY)
    good.join(known, LINE_KEY, "left_anti").write.parquet(f"{store.root}/staged_prices/{delivery}")
    if on_error != "fail":
        known = _delivered(store.spark, f"{store.root}/rejected_prices", REJECTED_SCHEMA).select(*LINE_KEY)
        (rejected_lines(validated, keep_text=True).join(known, LINE_KEY, "left_anti")
         .write.parquet(f"{store.root}/rejected_prices/{delivery}"))
    return staged_lines(store)


def load_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed load of the price lines into staging; bad lines go to the quarantine."""
    store = market_store(spark, data_dir)
    return stage_prices(Extract(spark, data_dir).price_quotes, store)


def build_market_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market star from staged prices; publish all four tables together.

    Keys are checked on the written tables (primary keys of the two
    dimensions, foreign keys to them) before one log append publishes the
    four versions at once. Returns table_name and row_count.
    """
    store = market_store(spark, data_dir)
    staged = stage_prices(Extract(spark, data_dir).price_quotes, store)
    daily = market.rsi_daily(market.gain_loss(market.fact_prices(staged)))
    tables = {"dim_date": market.dim_date(staged), "fact_prices": market.fact_prices(staged),
              "dim_rsi": market.dim_rsi(daily)}
    run_id = new_run_id()
    paths, counts, written = {}, {}, {}
    for t in MARKET_TABLES:
        if t == "fact_rsi":
            tables[t] = market.fact_rsi(written["dim_rsi"])
        paths[t], counts[t] = store.write_version(t, tables[t], run_id)
        written[t] = spark.read.parquet(paths[t])
    dates = written["dim_date"].select("date_key")
    ok = (quality.key_violations(written["dim_date"], "date_key").isEmpty()
          and quality.key_violations(written["dim_rsi"], "rsi_key").isEmpty()
          and quality.key_violations(written["dim_rsi"], ["symbol", "date_key"]).isEmpty()
          and quality.orphan_key_values(written["fact_prices"], {"date_key": dates}).isEmpty()
          and quality.orphan_key_values(written["dim_rsi"], {"date_key": dates}).isEmpty()
          and quality.orphan_key_values(written["fact_rsi"],
                                        {"date_key": dates,
                                         "rsi_key": written["dim_rsi"].select("rsi_key")})
          .isEmpty())
    status = SUCCESS if ok else FAILED
    if ok:
        for t in MARKET_TABLES:
            store.publish(t, paths[t], written[t].schema)
    store.append_log([(run_id, i, t, counts[t], status, paths[t])
                      for i, t in enumerate(MARKET_TABLES)])
    return spark.createDataFrame([(t, counts[t]) for t in MARKET_TABLES],
                                 "table_name string, row_count bigint")


# --- current orders ------------------------------------------------------------------

def read_current_orders(spark: SparkSession, path: str) -> DataFrame:
    """The current-orders table stored at ``path``: per order its row of highest revision.

    The rows come out partitioned by ``order_id``, as a join to order lines needs them.
    """
    return latest_version(spark.read.parquet(path).drop("merge"), "order_id", "revision")


def upsert_current_orders(spark: SparkSession, updates: DataFrame, path: str) -> None:
    """Merge header revisions into the current-orders table stored at ``path``.

    A merge adds a folder with the revisions newer than the stored ones, and
    reading picks the newest of each order. No stored file is ever replaced, so
    results read earlier stay readable, merges can run at once, and repeating
    one, or sending an older revision late, changes nothing.
    """
    spark.createDataFrame([], updates.schema).write.mode("ignore").parquet(f"{path}/merge=none")
    stored = read_current_orders(spark, path).select("order_id", F.col("revision").alias("_stored"))
    (latest_version(updates, "order_id", "revision").join(stored, "order_id", "left")
     .where(F.col("_stored").isNull() | (F.col("revision") > F.col("_stored")))
     .select(*updates.columns).write.parquet(f"{path}/merge={new_run_id()}"))


def current_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all order header revisions into the current-orders table and return it."""
    path = f"{sales_store(spark, data_dir).root}/order_revisions"
    updates = Extract(spark, data_dir).order_headers
    upsert_current_orders(spark, updates, path)
    return read_current_orders(spark, path).select(*updates.columns)
