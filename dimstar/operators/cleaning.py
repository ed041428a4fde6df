"""Turning raw extract rows into one current row per entity.

Order headers arrive as revisions and both headers and lines contain repeated
copies. Both helpers are single hash aggregations with map-side partial
aggregation, so one shuffle on the entity key suffices and a key's revisions
never need sorting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Types that a hash aggregation keeps in place; others make Spark sort before it aggregates.
FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def latest_version(df: DataFrame, key: str, version: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per ``key``, the row with the highest ``version``.

    Rows equal in (key, version) must be copies, so the pick is deterministic.
    Rows without a key identify no entity and are left out.
    Only ``columns`` (default: all) are carried, which keeps the aggregation
    buffer narrow; select the columns a query needs. Columns of fixed width are
    picked one by one, which Spark plans as a hash aggregation.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    if key not in cols:
        cols = [key] + cols
    carried = [c for c in cols if c != key]
    if version not in carried:
        carried.append(version)
    rows = df.select(key, *carried).where(F.col(key).isNotNull())
    if all(isinstance(rows.schema[c].dataType, FIXED_WIDTH) for c in carried):
        return rows.groupBy(key).agg(*[F.max_by(c, version).alias(c) for c in carried]).select(*cols)
    picked = rows.groupBy(key).agg(F.max_by(F.struct(*carried), F.col(version)).alias("_row"))
    return picked.select(*[F.col(c) if c == key else F.col("_row")[c].alias(c) for c in cols])


def current_headers(headers: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current order headers: per ``order_id`` the row of highest ``revision``."""
    cols = list(columns) if columns is not None else list(headers.columns)
    if "order_id" not in cols:
        cols = ["order_id"] + cols
    return latest_version(headers, "order_id", "revision", cols)


def distinct_lines(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Order lines with each ``line_id`` once (repeated rows are identical copies).

    De-duplication is an aggregation on ``line_id`` with map-side partial
    aggregation, so even a line copied millions of times collapses before the
    shuffle instead of landing whole in one task. The join to the header then
    shuffles on ``order_id``; adaptive execution splits an order whose lines
    form a skewed partition.
    """
    cols = list(columns) if columns is not None else lines.columns
    for k in ("line_id", "order_id"):
        if k not in cols:
            cols = [k] + cols
    return lines.select(*cols).dropDuplicates(["line_id"])
