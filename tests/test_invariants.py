"""Invariants on the test tables: results do not depend on partitioning and totals add up."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimstar.plans import jobs, market, sales_cube, sales_reports, sales_star
from tests.compare import same_rows


def test_partition_count_changes_no_result(spark, data_root):
    data = f"{data_root}/sf0.001"
    queries = (market.dim_rsi, sales_cube.cube_all_totals, sales_cube.cube_member_order,
               market.rsi_wilder, sales_star.fact_sales)
    before = {q.__name__: q(spark, data).collect() for q in queries}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        for q in queries:
            ok, why = same_rows(q(spark, data).collect(), before[q.__name__])
            assert ok, f"{q.__name__}: {why}"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_disjoint_partitions_hold_each_fact_row_once(spark, data_root):
    data = f"{data_root}/sf0.001"
    parts = jobs.fact_partitions_disjoint(spark, data).collect()
    fact = sales_star.fact_sales(spark, data)
    assert sum(r["row_count"] for r in parts) == fact.count()
    assert sum(r["total_line"] for r in parts) == fact.agg(F.sum("line_total")).first()[0]


def test_rollup_levels_add_up_to_the_grand_total(spark, data_root):
    data = f"{data_root}/sf0.001"
    rows = sales_reports.rollup_product_date(spark, data).collect()
    total = [r["total_sales"] for r in rows if r["level"] == 0]
    assert len(total) == 1
    for level in range(1, 5):
        assert sum(r["total_sales"] for r in rows if r["level"] == level) == total[0]
    year_rows = sales_reports.totals_by_year(spark, data).collect()
    grand = [r["total_sales"] for r in year_rows if r["order_year"] is None][0]
    assert sum(r["total_sales"] for r in year_rows if r["order_year"] is not None) == grand


def test_kept_and_dropped_lines_make_up_the_distinct_lines(spark, odd_dir):
    data = odd_dir
    kept = sales_star.fact_sales(spark, data).select("line_id")
    dropped = sales_star.fact_dropped_lines(spark, data).select("line_id")
    both = kept.unionByName(dropped)
    distinct = spark.read.parquet(f"{data}/order_lines.parquet").select("line_id").distinct()
    assert both.count() == both.distinct().count() == distinct.count()
    assert both.exceptAll(distinct).count() == 0
