"""Load jobs and streams: publishing, failed loads, reruns and restarts."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimstar.operators.cleaning import current_headers, distinct_lines
from dimstar.plans import jobs, market, sales_star
from dimstar.plans.specs import STAR, create_tables, fill_defaults, insert_values
from dimstar.plans.store import TableStore
from dimstar.sources.prices import (RAW_PRICE_SCHEMA, read_price_csv, rejected_lines,
                                    validate_lines)
from dimstar.sources.tables import Extract
from dimstar.streaming import loads
from tests.compare import same_rows


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_rebuild_star_logs_real_outcomes(spark, small):
    log = jobs.rebuild_star(spark, small).collect()
    assert [r["table_name"] for r in log] == list(jobs.STAR_TABLES)
    status = {r["table_name"]: r["status"] for r in log}
    counts = {r["table_name"]: r["row_count"] for r in log}
    cust_bad = not sales_star.dim_customer_key_violations(spark, small).isEmpty()
    fact_bad = not sales_star.fact_orphan_keys(spark, small).isEmpty()
    assert status["DIM_CUSTOMER"] == ("Failed" if cust_bad else "Success")
    assert status["FACT_SALES"] == ("Failed" if fact_bad else "Success")
    assert status["DIM_PRODUCT"] == status["DIM_SALESPERSON"] == status["DIM_TIME"] == "Success"
    assert counts["FACT_SALES"] == sales_star.fact_sales(spark, small).count()
    assert counts["DIM_PRODUCT"] == sales_star.dim_product(spark, small).count()
    store = jobs.sales_store(spark, small)
    assert store.read("DIM_PRODUCT").count() == counts["DIM_PRODUCT"]
    assert spark.table(f"{store.namespace}.dim_product").count() == counts["DIM_PRODUCT"]


def _tiny_star(spark, product_ids):
    rows = {
        "DIM_CUSTOMER": ([(1, "Oslo")], ["customer_id", "city"]),
        "DIM_PRODUCT": ([(p, "x") for p in product_ids], ["product_id", "name"]),
        "DIM_SALESPERSON": ([(7,)], ["salesperson_id"]),
        "DIM_TIME": ([(20220105,)], ["date_key"]),
        "FACT_SALES": ([(1, 5, 1, 7, 20220105, None)],
                       ["line_id", "product_id", "customer_id", "salesperson_id",
                        "order_date_key", "ship_date_key"]),
    }
    return {t: insert_values(spark, r, cols, STAR[t]) for t, (r, cols) in rows.items()}


def test_failed_table_keeps_the_last_good_version(spark, scratch_dir):
    store = TableStore(spark, "tiny_star_case", root=scratch_dir)
    jobs.load_star(spark, _tiny_star(spark, [5]), store)
    good = store.current_path("DIM_PRODUCT")
    assert good is not None and store.current_path("FACT_SALES") is not None
    jobs.load_star(spark, _tiny_star(spark, [5, 5]), store)
    assert store.current_path("DIM_PRODUCT") == good
    statuses = [r["status"] for r in store.log().where("table_name = 'DIM_PRODUCT'")
                .orderBy("logged_at").collect()]
    assert statuses == ["Success", "Failed"]


def test_copy_star_fills_defaults_and_counts_them(spark, small):
    out = {r["table_name"]: r for r in jobs.copy_star(spark, small).collect()}
    dim = sales_star.dim_product(spark, small)
    expected_nulls = dim.where(F.col("color").isNull()).count() + \
        dim.where(F.col("subcategory_name").isNull()).count()
    assert out["DIM_PRODUCT"]["nulls_filled"] == expected_nulls
    assert out["DIM_PRODUCT"]["row_count"] == dim.count()
    copied = jobs.copy_dim_product(spark, small)
    assert copied.where(F.col("color").isNull() | F.col("subcategory_name").isNull()).count() == 0
    assert copied.where(F.col("category_name").isNull()).count() == \
        dim.where(F.col("category_name").isNull()).count()


def test_reset_is_safe_when_nothing_exists(spark, scratch_dir):
    data = f"{scratch_dir}/never-loaded"
    assert jobs.reset_star(spark, data).count() == 5
    assert jobs.reset_star(spark, data).count() == 5
    assert jobs.sales_store(spark, data).current_path("FACT_SALES") is None


def test_market_star_counts_match_the_queries(spark, small):
    got = {r["table_name"]: r["row_count"] for r in jobs.build_market_star(spark, small).collect()}
    assert got == {"dim_date": market.dim_date(spark, small).count(),
                   "fact_prices": market.fact_prices(spark, small).count(),
                   "dim_rsi": market.dim_rsi(spark, small).count(),
                   "fact_rsi": market.fact_rsi(spark, small).count()}


def test_price_load_rerun_keeps_each_line_once(spark, small):
    first = jobs.load_price_files(spark, small).count()
    assert jobs.load_price_files(spark, small).count() == first
    assert first + market.price_load_rejects(spark, small).count() == \
        Extract(spark, small).price_quotes.count()


def _land(spark, df, folder, parts):
    """Write ``df`` as several Parquet files into a landing folder (one arrival)."""
    df.repartition(parts).write.mode("append").parquet(folder)


def test_price_stream_restarts_without_loss_or_repeats(spark, small, scratch_dir):
    raw = Extract(spark, small).price_quotes
    landing = f"{scratch_dir}/landing"
    first, second = raw.randomSplit([0.5, 0.5], seed=11)
    store = TableStore(spark, "price_stream_case", root=scratch_dir)
    _land(spark, first, landing, 3)
    loads.ingest_prices(spark, loads.read_new_files(spark, landing, RAW_PRICE_SCHEMA,
                                                    max_files_per_trigger=1), store)
    _land(spark, second, landing, 2)
    staging, quarantine = loads.ingest_prices(
        spark, loads.read_new_files(spark, landing, RAW_PRICE_SCHEMA), store)
    loads.ingest_prices(spark, loads.read_new_files(spark, landing, RAW_PRICE_SCHEMA), store)
    ok, why = same_rows(loads.read_batches(spark, staging).collect(),
                        market.staged_price_lines(spark, small).collect())
    assert ok, why
    rejected = loads.read_batches(spark, quarantine).select("symbol", "line_no", "reason")
    ok, why = same_rows(rejected.collect(), market.price_load_rejects(spark, small).collect())
    assert ok, why


def test_fact_stream_with_copies_and_late_lines_ends_as_the_batch_fact(spark, small, scratch_dir):
    x = Extract(spark, small)
    lines = x.order_lines
    landing = f"{scratch_dir}/lines"
    late = lines.where(F.col("line_id") % 7 == 0)
    _land(spark, lines.where(F.col("line_id") % 7 != 0), landing, 3)
    store = TableStore(spark, "fact_stream_case", root=scratch_dir)
    schema = lines.schema
    current = current_headers(x.order_headers)
    loads.append_fact_stream(spark, loads.read_new_files(spark, landing, schema), current,
                             x.sales_staff, x.sales_territories, store)
    _land(spark, late.unionByName(late.limit(20)), landing, 2)
    path = loads.append_fact_stream(spark, loads.read_new_files(spark, landing, schema), current,
                                    x.sales_staff, x.sales_territories, store)
    ok, why = same_rows(spark.read.parquet(path).collect(),
                        sales_star.fact_sales(spark, small).collect())
    assert ok, why


def test_daily_totals_stream_updates_a_day_for_late_lines(spark, small, scratch_dir):
    x = Extract(spark, small)
    lines = x.order_lines
    landing = f"{scratch_dir}/daily"
    store = TableStore(spark, "daily_stream_case", root=scratch_dir)
    _land(spark, lines.where(F.col("line_id") % 5 != 0), landing, 2)
    current = current_headers(x.order_headers)
    loads.keep_daily_totals(spark, loads.read_new_files(spark, landing, lines.schema),
                            current, store)
    _land(spark, lines.where(F.col("line_id") % 5 == 0), landing, 2)
    path = loads.keep_daily_totals(spark, loads.read_new_files(spark, landing, lines.schema),
                                   current, store)
    got = loads.current_daily_totals(spark, path).collect()
    cur = current_headers(x.order_headers, ["order_id", "order_date"])
    expected = (distinct_lines(lines).join(cur, "order_id")
                .groupBy(F.to_date("order_date").alias("d"))
                .agg(F.sum("line_total"), F.count(F.lit(1))).collect())
    ok, why = same_rows(got, expected)
    assert ok, why
    assert all(isinstance(r["total_line"], Decimal) for r in got)


def test_insert_by_column_list_takes_defaults_only_for_omitted_columns(spark):
    spec = STAR["DIM_PRODUCT"]
    rows = insert_values(spark, [(1, None), (2, "Red")], ["product_id", "color"], spec).collect()
    assert [(r["product_id"], r["color"], r["subcategory_name"]) for r in rows] == \
        [(1, None, "Unknown"), (2, "Red", "Unknown")]
    filled = fill_defaults(spark.createDataFrame([(1, None, None)], "product_id bigint, "
                                                 "color string, category_name string"), spec)
    assert tuple(filled.first()) == (1, "Unknown", None)


def test_typed_tables_exist_before_the_first_load(spark, scratch_dir):
    create_tables(spark, "empty_star_case", STAR.values(), scratch_dir)
    for name, spec in STAR.items():
        t = spark.table(f"empty_star_case.{name.lower()}")
        assert t.count() == 0 and t.schema == spec.schema


def test_price_csv_files_read_as_written(spark, scratch_dir):
    # made-up price file: header ends in CRLF, rows in LF, a 'null' line, a repeated
    # header and an empty volume
    text = ("Date,Open,High,Low,Close,Adj Close,Volume\r\n"
            "2024-01-02,1.5,2.0,1.0,1.75,1.7,100\n"
            "2024-01-03,null,null,null,null,null,null\n"
            "Date,Open,High,Low,Close,Adj Close,Volume\n"
            "2024-01-04,1.5,2.0,1.0,1.75,1.7,\n")
    with open(f"{scratch_dir}/XQ.csv", "w", encoding="cp1252", newline="") as fh:
        fh.write(text)
    raw = read_price_csv(spark, scratch_dir)
    assert [(r["symbol"], r["line_no"], r["volume"]) for r in raw.orderBy("line_no").collect()] == \
        [("XQ", 2, "100"), ("XQ", 3, "null"), ("XQ", 4, "Volume"), ("XQ", 5, "")]
    bad = {r["line_no"]: r["reason"] for r in rejected_lines(validate_lines(raw)).collect()}
    assert bad == {3: "conversion", 4: "conversion", 5: "conversion"}


def test_current_orders_keep_the_newest_revision_and_earlier_results(spark, scratch_dir):
    # made-up revisions of four orders
    schema = "order_id bigint, revision smallint, sub_total decimal(19,4)"
    path = f"{scratch_dir}/current"

    def merge(*rows):
        jobs.upsert_current_orders(spark, spark.createDataFrame(
            [(o, r, Decimal(v)) for o, r, v in rows], schema), path)
        return jobs.read_current_orders(spark, path)

    def rows(df):
        return sorted((r["order_id"], r["revision"], int(r["sub_total"])) for r in df.collect())

    first = merge((5, 1, 1), (150, 1, 2), (150, 1, 2))
    merge((5, 3, 3), (250, 1, 4))
    last = merge((5, 1, 1), (5, 2, 9), (5, 3, 3))
    assert rows(last) == [(5, 3, 3), (150, 1, 2), (250, 1, 4)]
    assert rows(first) == [(5, 1, 1), (150, 1, 2)]
    assert spark.read.parquet(path).count() == 4


def test_order_revision_stream_ends_with_the_current_orders(spark, small, scratch_dir):
    headers = Extract(spark, small).order_headers
    landing = f"{scratch_dir}/revisions"
    path = f"{scratch_dir}/current_orders"
    newest_first = headers.where("revision > 1")
    _land(spark, newest_first, landing, 2)
    loads.merge_order_stream(spark, loads.read_new_files(spark, landing, headers.schema),
                             path, "orders", "order_stream_case")
    _land(spark, headers, landing, 3)
    loads.merge_order_stream(spark, loads.read_new_files(spark, landing, headers.schema,
                                                         max_files_per_trigger=1),
                             path, "orders", "order_stream_case")
    got = jobs.read_current_orders(spark, path)
    ok, why = same_rows(got.select(*headers.columns).collect(),
                        current_headers(headers).select(*headers.columns).collect())
    assert ok, why


def test_strict_price_load_fails_and_keeps_the_last_staging(spark, scratch_dir):
    # made-up price lines for one instrument; the second load has a 'null' line
    good = [("XA", 2, "2024-01-02", "1.5", "2.0", "1.0", "1.75", "1.7", "10")]
    bad = good + [("XA", 3, "2024-01-03", "null", "null", "null", "null", "null", "null")]
    store = TableStore(spark, "strict_price_case", root=scratch_dir)
    jobs.stage_prices(spark.createDataFrame(good, RAW_PRICE_SCHEMA), store, on_error="fail")
    with pytest.raises(Exception, match="rejected price line"):
        jobs.stage_prices(spark.createDataFrame(bad, RAW_PRICE_SCHEMA), store, on_error="fail")
    assert [r["line_no"] for r in jobs.staged_lines(store).collect()] == [2]


def test_price_deliveries_add_up(spark, scratch_dir):
    # made-up price lines; line 3 is sent broken at first and corrected later
    numbers = ("1.5", "2.0", "1.0", "1.75", "1.7", "10")
    first = [("0700", 2, "2024-01-02", *numbers), ("0700", 3, "2024-01-03", *["null"] * 6)]
    second = [("0700", 4, "2024-01-04", *numbers), ("0700", 5, "2024-01-05", *numbers[:5], "100\r")]
    corrected = [first[0], ("0700", 3, "2024-01-03", *numbers)]
    store = TableStore(spark, "price_delivery_case", root=scratch_dir)

    def after(lines):
        staged = jobs.stage_prices(spark.createDataFrame(lines, RAW_PRICE_SCHEMA), store)
        return [sorted((r["symbol"], r["line_no"]) for r in df.collect())
                for df in (staged, jobs.quarantined_lines(store))]

    assert after(first) == [[("0700", 2)], [("0700", 3)]]
    both = [[("0700", 2), ("0700", 4)], [("0700", 3), ("0700", 5)]]
    assert after(second) == both
    assert after(second) == both
    assert after(corrected) == [[("0700", 2), ("0700", 3), ("0700", 4)], [("0700", 5)]]


def test_price_csv_counts_blank_lines_and_rejects_surplus_fields(spark, scratch_dir):
    # made-up price file with a blank line and a thousands separator that splits a field
    with open(f"{scratch_dir}/XT.csv", "w", encoding="utf-8") as fh:
        fh.write("Date,Open,High,Low,Close,Adj Close,Volume\n\n2024-01-02,1,2,1,2,2,7\n"
                 "2024-01-03,1,234.5,1,2,2,7,9000\n2024-01-04,1,2\n")
    lines = validate_lines(read_price_csv(spark, scratch_dir, encoding="utf-8"))
    assert sorted((r["line_no"], r["reject_reason"]) for r in lines.collect()) == [
        (3, None), (4, "conversion"), (5, "conversion")]


def test_streams_read_tables_stored_in_parts(spark, small, scratch_dir):
    lines = Extract(spark, small).price_quotes
    lines.repartition(3).write.parquet(f"{scratch_dir}/price_quotes.parquet")
    got = loads.stream_price_ingest(spark, scratch_dir)
    assert got.count() == jobs.load_price_files(spark, small).count() > 0


def test_second_calendar_load_appends_nothing(spark, small):
    first = jobs.dim_time_incremental(spark, small).collect()
    path = f"{jobs.sales_store(spark, small).root}/calendar"
    stored = spark.read.parquet(path).count()
    assert same_rows(jobs.dim_time_incremental(spark, small).collect(), first)[0]
    assert spark.read.parquet(path).count() == stored


def test_price_csv_symbol_from_folder(spark, scratch_dir):
    # made-up price files laid out one folder per instrument
    for sym, close in (("XR", "1.5"), ("XS", "2.5")):
        os.makedirs(f"{scratch_dir}/symbol={sym}")
        with open(f"{scratch_dir}/symbol={sym}/part.csv", "w", encoding="utf-8") as fh:
            fh.write("Date,Open,High,Low,Close,Adj Close,Volume\n"
                     f"2024-01-02,1.0,3.0,0.5,{close},{close},7\n")
    rows = sorted((r["symbol"], r["line_no"], r["close"])
                  for r in read_price_csv(spark, scratch_dir, encoding="utf-8").collect())
    assert rows == [("XR", 2, "1.5"), ("XS", 2, "2.5")]


def test_calendar_append_twice_adds_nothing_the_second_time(spark, scratch_dir):
    path = f"{scratch_dir}/calendar"
    seed = spark.createDataFrame([(20240102, 2024, 1, 2, "seed")],
                                 "date_key int, year smallint, month smallint, day smallint, "
                                 "load_id string")
    seed.write.parquet(path)
    candidates = spark.createDataFrame([(20240102,), (20240103,), (20240104,)], "date_key int")
    first = sorted(r["date_key"] for r in jobs.append_missing_dates(spark, path, candidates)
                   .collect())
    assert first == [20240103, 20240104]
    assert jobs.append_missing_dates(spark, path, candidates).count() == 0
    assert spark.read.parquet(path).count() == 3


def test_a_stopped_load_leaves_the_last_star_and_a_rerun_publishes(spark, scratch_dir):
    store = TableStore(spark, "stopped_star_case", root=scratch_dir)
    jobs.load_star(spark, _tiny_star(spark, [5]), store)
    good = store.current_path("DIM_PRODUCT")
    # a run that stopped after writing one table: the folder exists but was never logged
    store.write_version("DIM_PRODUCT", _tiny_star(spark, [5, 6])["DIM_PRODUCT"], "stopped")
    assert store.current_path("DIM_PRODUCT") == good
    jobs.load_star(spark, _tiny_star(spark, [5, 6]), store)
    fresh = store.current_path("DIM_PRODUCT")
    assert fresh != good and not fresh.endswith("run=stopped")
    assert sorted(r[0] for r in store.read("DIM_PRODUCT").select("product_id").collect()) == [5, 6]


def test_price_loads_at_once_stage_each_line_once(spark, small, scratch_dir):
    raw = Extract(spark, small).price_quotes
    store = TableStore(spark, "loads_at_once", root=scratch_dir)
    good = validate_lines(raw).where("reject_reason is null").count()
    for lines in (raw.where("line_no < 300"), raw):  # the first load into empty tables, and a later one
        with ThreadPoolExecutor(3) as pool:
            list(pool.map(lambda _: jobs.stage_prices(lines, store), range(3)))
    assert jobs.staged_lines(store).count() == good
    assert jobs.quarantined_lines(store).count() == raw.count() - good
