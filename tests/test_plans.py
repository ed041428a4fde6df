"""Physical plan shape: no row-at-a-time Python, no fact-sized single-task windows, pruning."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest
from pyspark.sql import functions as F

from dimstar.plans import jobs, market, sales_cube, sales_reports, sales_star

#: Queries that number rows in a global order: their only single-partition
#: exchange carries one row per bucket (date or country), not the data.
NUMBERED = {"dim_rsi", "fact_rsi", "cube_rsi_signals", "cube_reference_dimension",
            "volatility_rsi_monthly", "cube_member_order"}


def _queries():
    out = []
    for mod in (sales_star, sales_reports, market, sales_cube):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            returns = inspect.signature(fn).return_annotation
            if fn.__module__ == mod.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "data_dir"] and returns == "DataFrame":
                out.append((name, fn))
    return out


QUERIES = _queries()


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(sales_reports.customer_purchases(spark, f"{data_root}/sf0.001"))
    header_schema = [ln for ln in plan.splitlines()
                     if "ReadSchema" in ln and "revision" in ln][0]
    assert "comment" not in header_schema and "sub_total" in header_schema


def test_range_partitioned_fact_prunes_to_one_folder(spark, data_root):
    data = f"{data_root}/sf0.001"
    path = jobs.store_fact_by_range(spark, data)
    one = jobs.read_fact_partition(spark, path, "from_20240101")
    plan = _plan(one)
    assert "PartitionFilters" in plan and "from_20240101" in plan
    assert one.where(F.col("partition") != "from_20240101").count() == 0


def test_lines_are_shuffled_only_by_line_and_order(spark, data_root):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(sales_star.fact_sales(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    exchanges = [node for node in plan.split("\n\n") if ") Exchange" in node and "line_id" in node]
    assert len(exchanges) == 2
    assert not any(f"hashpartitioning({key}" in node for node in exchanges
                   for key in ("order_date_key", "salesperson_id"))
    assert "SortAggregate" not in plan


def test_orphan_keys_build_the_fact_at_most_twice(spark, data_root):
    plan = _plan(sales_star.fact_orphan_keys(spark, f"{data_root}/sf0.001"))
    assert plan.count("ReadSchema: struct<line_id") <= 2
