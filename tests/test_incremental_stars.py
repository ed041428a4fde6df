"""Tables kept in parts: refreshing the sales fact and its cube, and the star that keeps every line."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimstar.operators.changes import row_changes
from dimstar.plans import complete_star, sales_cube, sales_refresh, sales_star
from dimstar.plans.releases import PartedTables
from dimstar.sources.tables import Extract
from tests.compare import same_rows
from tests.conftest import duck_views

CUT = dt.datetime(2024, 1, 1)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_row_changes_tells_inserts_updates_and_deletes(spark):
    old = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (4, "d")], "id int, v string")
    new = spark.createDataFrame([(1, "a"), (2, None), (3, "x"), (5, "e")], "id int, v string")
    found = {r["id"]: r["change"] for r in row_changes(old, new, ["id"]).collect()}
    assert found == {3: "update", 4: "delete", 5: "insert"}
    looked_at = new.where("id in (1, 3)").withColumn("here", F.col("id") == 1)
    found = {r["id"]: r["change"] for r in row_changes(old, looked_at, ["id"], F.col("here")).collect()}
    assert found == {3: "delete"}


def test_only_the_first_of_two_loads_publishes(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "v int, part string")
    first, second = PartedTables(spark, scratch_dir), PartedTables(spark, scratch_dir)
    first.publish({"t": first.write("t", rows)})
    with pytest.raises(Exception, match="already exists|exist"):
        second.publish({"t": second.write("t", rows.where("v = 1"))})
    now = PartedTables(spark, scratch_dir)
    assert _rows(now.read("t", "v int")) == [(1,), (2,)]
    now.publish({"t": {"a": None}})
    assert _rows(PartedTables(spark, scratch_dir).read("t", "v int")) == [(2,)]


@pytest.fixture(scope="module")
def refreshed(spark, data_root, tmp_path_factory):
    """A fact loaded before the cut, refreshed with everything after it, and what the steps reported."""
    x = Extract(spark, f"{data_root}/sf0.001")
    tables = PartedTables(spark, str(tmp_path_factory.mktemp("refresh")))
    cut = F.lit(CUT).cast("timestamp_ntz")
    old = [t.where(F.col("modified_at") < cut) for t in (x.order_headers, x.order_lines)]
    staff = [x.sales_staff, x.sales_territories]
    sales_refresh.store_sales_fact(tables, *old, *staff)
    before = tables.read(sales_refresh.FACT, sales_refresh.FACT_SCHEMA)
    kept = _rows(before)
    sales_refresh.process_sales_cube(tables)
    source = [x.order_headers, x.order_lines, *staff]
    changes = _rows(sales_refresh.refresh_sales_fact(tables, *source, CUT))
    report = _rows(sales_refresh.process_sales_cube(tables))
    return tables, source, before, kept, changes, report


def test_refresh_brings_the_stored_fact_to_the_source(spark, data_root, refreshed):
    tables, source, before, kept, changes, _ = refreshed
    stored = tables.read(sales_refresh.FACT, sales_refresh.FACT_SCHEMA)
    new = sales_star.fact_sales(spark, f"{data_root}/sf0.001")
    assert changes and _rows(stored.select(*new.columns)) == _rows(new)
    assert _rows(before) == kept  # results read before the refresh stay readable
    release = tables.release
    assert sales_refresh.refresh_sales_fact(tables, *source, CUT).isEmpty()
    assert tables.release == release


def test_a_stopped_refresh_leaves_the_last_fact(spark, refreshed, monkeypatch):
    tables, source, *_ = refreshed
    good = _rows(PartedTables(spark, tables.root).read(sales_refresh.FACT, sales_refresh.FACT_SCHEMA))
    moved = source[0].withColumn("customer_id", F.col("customer_id") + 1)

    def stop(*_):
        raise RuntimeError("stopped")

    opened = PartedTables(spark, tables.root)
    monkeypatch.setattr(opened, "publish", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        sales_refresh.refresh_sales_fact(opened, moved, *source[1:], dt.datetime(2000, 1, 1))
    assert _rows(PartedTables(spark, tables.root).read(sales_refresh.FACT, sales_refresh.FACT_SCHEMA)) == good


def test_cube_follows_the_fact_range_by_range(spark, data_root, refreshed):
    tables, _, _, _, _, report = refreshed
    duck = duck_views(f"{data_root}/sf0.001")
    cells = tables.read(sales_refresh.CELLS, sales_refresh.CELLS_SCHEMA).collect()
    assert same_rows(cells, duck.execute(sales_cube.LEAF_SUMMARY_SQL).fetchall()) == (True, "")
    totals = [(r[0], r[5], r[6]) for r in report]
    assert same_rows(totals, duck.execute(sales_cube.FACT_PARTITIONS_DISJOINT_SQL).fetchall()) == (True, "")
    parts = dict(tables.parts[sales_refresh.CELLS])
    again = sales_refresh.process_sales_cube(tables).collect()
    assert all(r["cells_added"] == r["cells_removed"] == r["cells_changed"] == 0 for r in again)
    assert tables.parts[sales_refresh.CELLS] == parts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_complete_star_keeps_every_line(spark, data_root, folder, request):
    path = f"{data_root}/{folder}" if folder != "odd" else request.getfixturevalue("odd_dir")
    fact = complete_star.load_complete_star(spark, path).collect()
    expected = duck_views(path).execute(complete_star.LOAD_COMPLETE_STAR_SQL).fetchall()
    assert same_rows(fact, expected) == (True, "")
    tables = complete_star.complete_star_tables(spark, path)
    assert set(tables.parts) == {complete_star.FACT, *complete_star.DIMENSION_KEYS}
    for name, key in complete_star.DIMENSION_KEYS.items():
        keys = [r[0] for r in tables.read(name, f"{key} bigint" if key != "date_key" else "date_key int").collect()]
        assert keys.count(complete_star.UNKNOWN_KEY) == 1 and len(set(keys)) == len(keys)


def test_a_broken_key_leaves_the_last_complete_star(spark, data_root, monkeypatch):
    path = f"{data_root}/sf0.001"
    complete_star.load_complete_star(spark, path)
    release = complete_star.complete_star_tables(spark, path).release
    made = complete_star.complete_fact
    lost = F.lit(-7).cast("bigint")
    monkeypatch.setattr(complete_star, "complete_fact", lambda *a: made(*a).withColumn("product_id", lost))
    with pytest.raises(ValueError, match="fact_sales.product_id"):
        complete_star.load_complete_star(spark, path)
    assert complete_star.complete_star_tables(spark, path).release == release
