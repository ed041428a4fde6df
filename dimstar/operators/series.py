"""Ordered-series operations that never gather one series into one task.

A window partitioned by the series key sorts each series inside a single
task, which stalls when one instrument holds a large share of the rows.
Here rows are ranked inside small ordered buckets of their series (a month
of a daily series), shifted by the sizes of the earlier buckets, and
neighbours are reached by joining on (key, position), which hash-partitions
evenly however long a series is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(df: DataFrame, key: str, order: Sequence[str], bucket: Column,
              out: str = "pos") -> DataFrame:
    """Add the 0-based position of each row within its ``key`` in ``order``.

    ``bucket`` must not decrease along ``order`` (for daily series, the
    month of the date key); (key, *order) must identify a row. Rows are
    ranked inside each (key, bucket) -- a bounded group -- and shifted by the
    rows of their key in earlier buckets, summed over a table of one row per
    key and bucket. Everything is deterministic, so a recomputed task gets
    the same positions.
    """
    rows = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(key, "_bucket").orderBy(*order)
    ranked = rows.withColumn("_rank", F.row_number().over(inside) - 1)
    counts = rows.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy(key).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(key, "_bucket",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (ranked.join(offsets, [key, "_bucket"])
            .withColumn(out, (F.col("_offset") + F.col("_rank")).cast("bigint"))
            .drop("_bucket", "_rank", "_offset"))


def previous_in_order(df: DataFrame, key: str, order: Sequence[str], bucket: Column,
                      cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Values of ``cols`` on the previous row of the series (NULL for the first row).

    The previous row is found inside each (key, bucket) with a window, and
    the first row of a bucket takes the last row of the key's previous
    non-empty bucket from a table of one row per key and bucket. ``bucket``
    must not decrease along ``order``.
    """
    rows = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(key, "_bucket").orderBy(*order)
    rows = rows.select("*", F.row_number().over(inside).alias("_rn"),
                       *[F.lag(c).over(inside).alias(f"_lag_{c}") for c in cols])
    last = rows.groupBy(key, "_bucket").agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_last"))
    before = Window.partitionBy(key).orderBy("_bucket")
    carried = last.select(key, "_bucket", F.lag("_last").over(before).alias("_carry"))
    joined = rows.join(carried, [key, "_bucket"], "left")
    first = F.col("_rn") == 1
    out = joined.select(*df.columns, *[F.when(first, F.col("_carry")[c])
                                       .otherwise(F.col(f"_lag_{c}")).alias(prefix + c)
                                       for c in cols])
    return out


def trailing_sums(df: DataFrame, key: str, pos: str, cols: Sequence[str], rows: int,
                  suffix: str = "_sum") -> DataFrame:
    """Sums of ``cols`` over each row and the ``rows - 1`` rows before it in its series.

    Each row is copied to the ``rows`` frames it belongs to and the copies
    are summed per frame end. Copies of neighbouring rows meet in the same
    range, so the map-side partial sums send about one row per frame through
    the shuffle. ``frame_rows`` counts the rows in the frame.
    """
    spread = df.select(key, F.explode(F.sequence(F.col(pos), F.col(pos) + (rows - 1)))
                       .alias("_end"), *cols)
    sums = spread.groupBy(key, F.col("_end").alias(pos)).agg(
        *[F.sum(c).alias(c + suffix) for c in cols], F.count(F.lit(1)).alias("frame_rows"))
    return df.join(sums, [key, pos], "left")


def ahead(df: DataFrame, key: str, pos: str, cols: Sequence[str], rows: int, prefix: str = "later_") -> DataFrame:
    """Each row with the values of ``cols`` from ``rows`` rows later in its series; the last ``rows`` rows are left out.

    Rows meet by their position, so neighbours may lie in different tasks and files.
    """
    later = df.select(key, (F.col(pos) - rows).alias(pos), *[F.col(c).alias(prefix + c) for c in cols])
    return df.join(later, [key, pos])
