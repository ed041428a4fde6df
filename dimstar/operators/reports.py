"""Report building blocks: filters, scalar-subquery comparisons, profiles and pivots.

The functions take column names as parameters so the same operator serves
several reports. Comparisons against a table-wide aggregate use Spark's
scalar subqueries (``DataFrame.scalar``), which run the aggregate once as its
own job instead of joining every row to a one-row table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstar.functions.scalar import exact_mean


def filter_defined(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every column in ``cols`` is non-NULL (empty text counts as defined)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly (binary text comparison)."""
    return df.where(F.col(col) == F.lit(value))


def above_average(df: DataFrame, col: str, source: DataFrame, source_col: str) -> DataFrame:
    """Rows whose ``col`` is above the mean of ``source_col`` over ``source``.

    The comparison is exact: ``value * count > sum`` with decimal arithmetic,
    where sum and count are scalar subqueries computed once.
    """
    total = source.agg(F.sum(source_col)).scalar()
    count = source.agg(F.count(source_col)).scalar()
    return df.where(F.col(col) * count > total)


def extreme_rows(df: DataFrame, value: str, name: str, pattern: str,
                 scope: str = "all", guard_both: bool = False) -> DataFrame:
    """Lightest and heaviest rows, ties kept.

    ``scope='all'`` takes the bounds over every row, ``scope='match'`` over the
    rows whose name matches ``pattern`` (a SQL LIKE pattern, case-sensitive).
    By default the pattern guards only the minimum, so a non-matching row at
    the maximum is kept; ``guard_both`` applies it to both ends.
    """
    matches = F.col(name).like(pattern)
    source = df if scope == "all" else df.where(matches)
    lo = source.agg(F.min(value)).scalar()
    hi = source.agg(F.max(value)).scalar()
    if guard_both:
        return df.where(matches & ((F.col(value) == lo) | (F.col(value) == hi)))
    return df.where((matches & (F.col(value) == lo)) | (F.col(value) == hi))


def name_frequencies(df: DataFrame, by: str, name: str, out_by: str) -> DataFrame:
    """Most and least frequent non-NULL name per group, ties broken by the smaller name.

    Names are counted per (group, name) first, so the per-group step sees one
    row per distinct name; the picks are min/max over (count, name) structs.
    """
    counts = (df.where(F.col(name).isNotNull())
              .groupBy(F.col(by).alias(out_by), F.col(name).alias("_name"))
              .agg(F.count(F.lit(1)).alias("_n")))
    picked = counts.groupBy(out_by).agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("_name").alias("name")))
        .alias("_most"),
        F.min(F.struct(F.col("_n").alias("n"), F.col("_name").alias("name"))).alias("_least"))
    return picked.select(out_by,
                         F.col("_most.name").alias("most_common_name"),
                         (-F.col("_most.neg")).alias("most_common_count"),
                         F.col("_least.name").alias("least_common_name"),
                         F.col("_least.n").alias("least_common_count"))


def name_profile(df: DataFrame, by: str, item: str, name: str, out_by: str,
                 approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Profile of item names per group.

    Counts distinct items and names, rows with a NULL name, and the greatest and
    least name (code-point order). The neutral flag is ``'NULL'`` only when a
    single distinct name exists and the greatest name is NULL, which cannot
    both hold, so it always reads ``'Not NULL'``. With ``approximate`` the two
    distinct counts are HyperLogLog++ estimates with relative error ``rsd``.
    """
    if approximate:
        items = F.approx_count_distinct(item, rsd).cast("double").alias("approx_products")
        names = F.approx_count_distinct(name, rsd).cast("double").alias("approx_different_names")
    else:
        items = F.count_distinct(F.col(item)).alias("number_of_products")
        names = F.count_distinct(F.col(name)).alias("number_of_different_names")
    agg = df.groupBy(F.col(by).alias(out_by)).agg(
        items,
        F.count_if(F.col(name).isNull()).alias("number_of_null_names"),
        F.max(name).alias("greatest_name"),
        F.min(name).alias("least_name"),
        names,
    )
    if approximate:
        return agg.select(out_by, "approx_products", "number_of_null_names", "greatest_name",
                          "least_name", "approx_different_names")
    neutral = (F.when((F.col("number_of_different_names") == 1)
                      & F.col("greatest_name").isNull(), "NULL")
               .otherwise("Not NULL").alias("neutral_category_name"))
    return agg.select(out_by, "number_of_products", "number_of_null_names", "greatest_name",
                      "least_name", "number_of_different_names", neutral)


def pivot_sum(df: DataFrame, rows: str, on: str, values: Sequence[str], amount: str,
              names: Sequence[str] | None = None, fill=0, dtype: str = "bigint") -> DataFrame:
    """Sum ``amount`` into one column per listed value of ``on``; missing cells are ``fill``.

    Rows whose ``on`` is NULL or unlisted still produce their row, of fills.
    """
    names = list(names) if names is not None else [v.lower() for v in values]
    piv = df.groupBy(rows).pivot(on, list(values)).agg(F.sum(amount))
    return piv.select(rows, *[F.coalesce(F.col(f"`{v}`"), F.lit(fill)).cast(dtype).alias(n)
                              for v, n in zip(values, names)])


def pivot_avg(df: DataFrame, rows: str, on: str, values: Sequence, amount: str,
              names: Sequence[str]) -> DataFrame:
    """Average ``amount`` into one column per listed value of ``on``; empty cells stay NULL."""
    piv = df.groupBy(rows).pivot(on, list(values)).agg(exact_mean(amount))
    return piv.select(rows, *[F.col(f"`{v}`").alias(n) for v, n in zip(values, names)])


def sort_report(df: DataFrame, *keys: str, descending: bool = False) -> DataFrame:
    """Sort for presentation with NULL as the lowest value.

    Ascending puts NULLs (subtotal rows) before the details they sum;
    descending puts them last. A global sort is a range-partitioned shuffle,
    so it stays distributed.
    """
    order = [F.col(k).desc_nulls_last() if descending else F.col(k).asc_nulls_first()
             for k in keys]
    return df.orderBy(*order)
