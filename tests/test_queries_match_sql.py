"""Every query with a SQL statement of its result gives the same rows as DuckDB.

The sweep runs on the smallest scale and on the odd tables (NULLs, repeated
rows and repeated keys).
"""

from __future__ import annotations

import inspect

import pytest

from dimstar.plans import jobs, market, sales_cube, sales_reports, sales_star
from dimstar.streaming import loads
from tests.compare import same_rows
from tests.conftest import duck_views


def _pairs():
    out = []
    for mod in (sales_star, sales_reports, market, sales_cube):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == mod.__name__ and not name.startswith("_") and sql
                    and params[:2] == ["spark", "data_dir"]):
                out.append((name, fn, sql))
    out += [
        ("copy_dim_product", jobs.copy_dim_product, sales_star.COPY_DIM_PRODUCT_SQL),
        ("dim_time_incremental", jobs.dim_time_incremental,
         sales_star.DIM_TIME_NEW_SHIP_DATES_SQL),
        ("cube_materialize", jobs.cube_materialize, sales_cube.LEAF_SUMMARY_SQL),
        ("fact_partitions_disjoint", jobs.fact_partitions_disjoint,
         sales_cube.FACT_PARTITIONS_DISJOINT_SQL),
        ("load_price_files", jobs.load_price_files, market.STAGED_PRICE_LINES_SQL),
        ("current_order_headers", jobs.current_order_headers,
         sales_star.CURRENT_ORDER_HEADERS_SQL),
        ("stream_price_ingest", loads.stream_price_ingest, market.STAGED_PRICE_LINES_SQL),
        ("stream_fact_append", loads.stream_fact_append, sales_star.FACT_SALES_SQL),
        ("stream_daily_sales", loads.stream_daily_sales, sales_star.DAILY_SALES_SQL),
    ]
    return out


PAIRS = _pairs()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    if request.param == "odd":
        return request.getfixturevalue("odd_dir")
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    return duck_views(folder)


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql(spark, folder, duck, name, fn, sql):
    actual = fn(spark, folder).collect()
    expected = duck.execute(sql).fetchall()
    ok, why = same_rows(actual, expected)
    assert ok, f"{name}: {why}"


def test_pairs_cover_the_modules():
    assert len(PAIRS) >= 70
