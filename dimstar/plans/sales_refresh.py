"""Keeping a stored sales fact, its calendar and its cube up to date with the source.

The fact is stored by order month. A refresh works out the orders that source
changes can reach, compares only their lines with the stored ones and writes
again only the months that differ. The cube's summary is kept by date range in
the same way.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstar.operators import cube, star
from dimstar.operators.changes import row_changes
from dimstar.operators.cleaning import current_headers
from dimstar.plans.releases import PartedTables
from dimstar.plans.sales_cube import leaf_summary, partition_label
from dimstar.plans.specs import STAR

FACT, CALENDAR, CELLS = "fact_sales", "calendar", "sales_cells"
FACT_SCHEMA = STAR["FACT_SALES"].ddl
#: Dates stay in the calendar for good; ``in_use`` says whether a current order ships on them.
CALENDAR_SCHEMA = "date_key int, year smallint, month smallint, day smallint, in_use boolean"
CELLS_SCHEMA = ("order_date_key int, salesperson_id bigint, product_id bigint, "
                + ", ".join(f"{m.name} {m.dtype}" for m in cube.SALES_MEASURES))
CELL_KEY = ["order_date_key", "salesperson_id", "product_id"]


def _month(order_date_key: Column) -> Column:
    return F.floor(order_date_key / 100).cast("int")


def _by_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("part", _month(F.col("order_date_key")))


def _calendar(tables: PartedTables, headers: DataFrame) -> DataFrame:
    """The stored calendar with the current ship dates added; ``was_in_use`` is its last state."""
    shipped = star.ship_date_keys(current_headers(headers, ["order_id", "ship_date"]))
    known = tables.read(CALENDAR, CALENDAR_SCHEMA).select("date_key", F.col("in_use").alias("was_in_use"))
    days = (shipped.withColumn("in_use", F.lit(True)).join(known, "date_key", "full")
            .fillna(False, ["in_use", "was_in_use"]))
    return star.calendar_rows(days.select("date_key")).join(days, "date_key")


def store_sales_fact(tables: PartedTables, headers: DataFrame, lines: DataFrame, staff: DataFrame,
                     territories: DataFrame) -> None:
    """Load the fact and its calendar from scratch, replacing what is stored."""
    fact = star.fact_sales(headers, lines, staff, territories).to(STAR["FACT_SALES"].schema)
    days = _calendar(tables, headers).drop("was_in_use").withColumn("part", F.lit("all"))
    old = {part: None for part in tables.parts.get(FACT, {})}
    tables.publish({FACT: old | tables.write(FACT, _by_month(fact)), CALENDAR: tables.write(CALENDAR, days)})


def refresh_sales_fact(tables: PartedTables, headers: DataFrame, lines: DataFrame, staff: DataFrame,
                       territories: DataFrame, since: _dt.datetime) -> DataFrame:
    """Apply the source changes since a time to the stored fact; return the rows that changed.

    ``headers`` and ``lines`` are the whole source; ``since`` must not be later
    than the last load, and an earlier time only costs work. An order is looked
    at if one of its rows was modified since, or if its order date became or
    ceased to be a day with shipments. Returned are (line_id, change,
    ship_date_key, line_total) with the new values, for a delete the old ones.
    Nothing is published when nothing changed.
    """
    days = tables.write(CALENDAR, _calendar(tables, headers).withColumn("part", F.lit("all")))
    calendar = tables.open(days.values(), CALENDAR_SCHEMA + ", was_in_use boolean")
    judged = star.judged_headers(headers, staff, territories)
    touched = [rows.where(F.col("modified_at").isNull() | (F.col("modified_at") >= F.lit(since).cast("timestamp_ntz")))
               .select("order_id") for rows in (headers, lines)]
    switched = calendar.where("in_use <> was_in_use").select(F.col("date_key").alias("order_date_key"))
    # a calendar has one row a day, so its size is bounded whatever the number of orders
    reopened = judged.join(F.broadcast(switched), "order_date_key", "left_semi").select("order_id")
    orders = touched[0].union(touched[1]).union(reopened).distinct()
    kept = (judged.where("salesperson_id is not null and drop_reason is null").drop("drop_reason")
            .withColumn("_kept", F.lit(True)))
    now = (star.fact_lines(lines.join(orders, "order_id", "left_semi")).join(kept, "order_id", "left")
           .select(*star.FACT_COLUMNS, "_kept"))
    stored = tables.read(FACT, FACT_SCHEMA)
    changes = tables.keep("fact_changes", row_changes(stored, now, ["line_id"], F.coalesce("_kept", F.lit(False))))

    months = [str(r[0]) for r in changes.select(F.explode(F.array(
        _month(F.col("old.order_date_key")), _month(F.col("new.order_date_key")))).alias("part"))
        .where("part is not null").distinct().collect()]
    if months:
        unchanged = tables.read(FACT, FACT_SCHEMA, months).join(changes.select("line_id"), "line_id", "left_anti")
        renewed = unchanged.unionByName(changes.where("new is not null").select("new.*"))
        tables.publish({FACT: dict.fromkeys(months) | tables.write(FACT, _by_month(renewed)), CALENDAR: days})
    row = F.coalesce("new", "old")
    return changes.select("line_id", "change", row["ship_date_key"].alias("ship_date_key"),
                          row["line_total"].alias("line_total"))


def process_sales_cube(tables: PartedTables) -> DataFrame:
    """Bring the stored summary in line with the stored fact, range by range; report each range.

    Only ranges with added, removed or changed cells are written again. The
    totals come from the stored summary.
    """
    cells = leaf_summary(tables.read(FACT, FACT_SCHEMA)).to(tables.read(CELLS, CELLS_SCHEMA).schema)
    found = row_changes(tables.read(CELLS, CELLS_SCHEMA), cells, CELL_KEY)
    changes = tables.keep("cell_changes", found.withColumn("partition", partition_label()))
    counts = changes.groupBy("partition").agg(
        F.count_if(F.col("change") == "insert").alias("cells_added"),
        F.count_if(F.col("change") == "delete").alias("cells_removed"),
        F.count_if(F.col("change") == "update").alias("cells_changed"))
    ranges = [r["partition"] for r in counts.select("partition").collect()]
    if ranges:
        kept = tables.read(CELLS, CELLS_SCHEMA, ranges).join(changes.select(*CELL_KEY), CELL_KEY, "left_anti")
        renewed = kept.unionByName(changes.where("new is not null").select("new.*"))
        tables.publish({CELLS: dict.fromkeys(ranges)
                        | tables.write(CELLS, renewed.withColumn("part", partition_label()))})
    total = F.sum("sum_line_total").cast("decimal(38,6)")
    after = (tables.read(CELLS, CELLS_SCHEMA).groupBy(partition_label().alias("partition"))
             .agg(F.count(F.lit(1)).alias("cell_count"), F.sum("fact_count").alias("fact_count"),
                  total.alias("total_line")))
    numbers = ["cells_added", "cells_removed", "cells_changed", "cell_count", "fact_count"]
    return (after.join(counts, "partition", "full")
            .select("partition", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in numbers],
                    F.coalesce("total_line", F.lit(0).cast("decimal(38,6)")).alias("total_line")))
