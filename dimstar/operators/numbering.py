"""Dense row numbers in a global order without a single-partition window.

An unpartitioned ``row_number()`` moves every row into one task. Instead the
rows are numbered within ordered buckets (e.g. dates) in parallel, and each
bucket is shifted by the number of rows in all earlier buckets. Only the
per-bucket counts -- one row per bucket -- pass through a global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_number(df: DataFrame, bucket: str, order: Sequence[str], out: str,
                 start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in order of (bucket, *order).

    (bucket, *order) must identify a row, so the numbering is deterministic.
    """
    counts = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(bucket, F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    within = Window.partitionBy(bucket).orderBy(*order)
    return (df.join(offsets, bucket)
            .withColumn(out, (F.row_number().over(within) + F.col("_offset") + (start - 1))
                        .cast("bigint"))
            .drop("_offset"))
