"""Cube-style aggregation over a star.

A cube query names attributes and measures; only the dimensions holding the
requested attributes are joined. Rollups and cubes first aggregate to the leaf
grain of the requested attributes, so Spark's ``Expand`` (one copy per
grouping set) runs over the small leaf table rather than over the fact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstar.functions.scalar import currency_text, key_day, key_month, key_year


@dataclass(frozen=True)
class Measure:
    """An additive measure: ``sum(expr)`` cast to ``dtype``.

    ``expr`` is a column name, a Column, or None for a row count (``sum(1)``).
    """
    name: str
    expr: Column | str | None
    dtype: str

    def column(self) -> Column:
        if self.expr is None:
            return F.lit(1)
        return F.col(self.expr) if isinstance(self.expr, str) else self.expr


def count_measure(name: str = "fact_count") -> Measure:
    return Measure(name, None, "bigint")


#: Sales cube measures over the fact (quantity is summed as 64-bit).
SALES_MEASURES = (
    Measure("sum_qty", "order_qty", "bigint"),
    Measure("sum_unit_price", "unit_price", "decimal(29,4)"),
    Measure("sum_discount", "unit_price_discount", "decimal(29,4)"),
    Measure("sum_line_total", "line_total", "decimal(38,6)"),
    count_measure(),
)

LINE_TOTAL = (Measure("total_line", "line_total", "decimal(38,6)"), count_measure())


def with_order_date_parts(fact: DataFrame) -> DataFrame:
    """Add order_year, order_month and order_day read from ``order_date_key``."""
    k = F.col("order_date_key")
    return fact.select("*", key_year(k).alias("order_year"), key_month(k).alias("order_month"),
                       key_day(k).alias("order_day"))


def aggregate(df: DataFrame, by: Sequence[str | Column], measures: Sequence[Measure]) -> DataFrame:
    """Plain ``groupBy(by)`` with the given additive measures."""
    return df.groupBy(*by).agg(*[F.sum(m.column()).cast(m.dtype).alias(m.name)
                                 for m in measures])


def _leaf(df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(m.column()).alias(m.name) for m in measures])


def _resum(measures: Sequence[Measure]) -> list[Column]:
    return [F.sum(m.name).cast(m.dtype).alias(m.name) for m in measures]


def _anchored(leaf: DataFrame, keys: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """The leaf rows plus one anchor row with NULL keys that holds no data.

    Spark's rollup, cube and grouping sets return no row at all for empty
    input, where SQL returns the grand total. The anchor row guarantees the
    grand total (sums stay NULL, counts 0); ``_real`` counts the data rows
    so that groups holding only the anchor can be dropped afterwards.
    """
    rows = leaf.withColumn("_real", F.lit(1).cast("bigint"))
    types = dict(rows.dtypes)
    anchor = leaf.sparkSession.range(1).select(
        *[F.lit(None).cast(types[k]).alias(k) for k in keys],
        *[(F.lit(0) if m.expr is None else F.lit(None)).cast(types[m.name]).alias(m.name)
          for m in measures],
        F.lit(0).cast("bigint").alias("_real"))
    return rows.unionByName(anchor)


def _real_groups(out: DataFrame, total: Column) -> DataFrame:
    """Drop groups that hold only the anchor row, keeping the grand total."""
    return out.where(total | (F.col("_real") > 0)).drop("_real")


def rollup_levels(df: DataFrame, keys: Sequence[str], measures: Sequence[Measure],
                  level: str = "level", at_leaf: bool = False) -> DataFrame:
    """Rollup over ordered ``keys`` with a ``level`` column (0 = grand total).

    Level n groups by the first n keys; deeper keys are NULL. The input is
    aggregated to leaf grain first, then rolled up; ``at_leaf`` says the
    input is already (about) one row per leaf and skips that step.
    """
    leaf = df.select(*keys, *[m.column().alias(m.name) for m in measures]) if at_leaf \
        else _leaf(df, keys, measures)
    lvl = sum((1 - F.grouping(k) for k in keys), F.lit(0)).cast("int").alias(level)
    out = (_anchored(leaf, keys, measures).rollup(*keys)
           .agg(*_resum(measures), F.sum("_real").alias("_real"), lvl)
           .select(level, *keys, *[m.name for m in measures], "_real"))
    return _real_groups(out, F.col(level) == 0)


def grouping_set_levels(df: DataFrame, sets: Sequence[Sequence[str]], measures: Sequence[Measure],
                        level: str = "level") -> DataFrame:
    """Aggregate nested grouping sets; ``level`` is the index of the set in ``sets``.

    Sets must be nested (each extends the previous), so the number of columns
    still grouped identifies the set.
    """
    keys = list(dict.fromkeys(c for s in sets for c in s))
    leaf = _leaf(df, keys, measures)
    sizes = [len(s) for s in sets]
    present = sum((1 - F.grouping(k) for k in keys), F.lit(0))
    lvl = F.lit(None)
    for i, n in enumerate(sizes):
        lvl = F.when(present == n, F.lit(i)) if i == 0 else lvl.when(present == n, F.lit(i))
    out = _anchored(leaf, keys, measures).groupingSets([list(s) for s in sets], *keys).agg(
        *_resum(measures), F.sum("_real").alias("_real"), lvl.cast("int").alias(level))
    out = out.select(level, *keys, *[m.name for m in measures], "_real")
    empty_sets = [i for i, n in enumerate(sizes) if n == 0]
    total = F.col(level) == empty_sets[0] if empty_sets else F.lit(False)
    return _real_groups(out, total)


def cube_all(df: DataFrame, keys: Sequence[str], measures: Sequence[Measure],
             gid: str = "grouping_id") -> DataFrame:
    """Every subset of ``keys`` with its totals and Spark's ``grouping_id`` bit mask.

    The first key carries the highest bit; a rolled-up key is NULL.
    """
    leaf = _leaf(df, keys, measures)
    out = (_anchored(leaf, keys, measures).cube(*keys)
           .agg(*_resum(measures), F.sum("_real").alias("_real"),
                F.grouping_id().cast("int").alias(gid))
           .select(gid, *keys, *[m.name for m in measures], "_real"))
    return _real_groups(out, F.col(gid) == 2 ** len(keys) - 1)


def calculated_product(left: str, right: str) -> Column:
    """A calculated measure worked out per cell as the product of two aggregates."""
    return F.col(left).cast("double") * F.col(right).cast("double")


def kpi_status(value: str, goal) -> Column:
    """-1 below the goal, 1 above, 0 on it."""
    v = F.col(value)
    return F.when(v < goal, -1).when(v > goal, 1).otherwise(0).cast("int")


def with_currency_text(df: DataFrame, amount: str, out: str, symbol: str = "$") -> DataFrame:
    return df.withColumn(out, currency_text(amount, symbol))


def unknown_member(c: Column, label: str = "Unknown") -> Column:
    """Label a missing attribute as a visible member before aggregating."""
    return F.coalesce(c, F.lit(label))


@dataclass(frozen=True)
class Dimension:
    """A dimension of a star: its table, its key and the fact column referring to it."""
    table: DataFrame
    key: str
    fact_key: str


@dataclass(frozen=True)
class DateRole:
    """A calendar role of a fact's date key: year, month and day, read from the key without a join."""
    fact_key: str

    def attribute(self, name: str) -> Column:
        return {"year": key_year, "month": key_month, "day": key_day}[name](F.col(self.fact_key))


def _members(dim_name: str, dim: Dimension, columns: Sequence[str]) -> DataFrame:
    """One row per key with the given attributes, named after the dimension.

    Rows of one key that differ in these attributes would count facts more
    than once, so the query fails at them.
    """
    row = F.struct(*[F.col(c).alias(f"{dim_name}_{c}") for c in columns])
    message = F.concat(F.lit(f"dimension {dim_name} has differing rows for key "),
                       F.col(f"_{dim_name}_key").cast("string"))
    one = (F.when(F.col("_least").eqNullSafe(F.col("_most")), F.col("_least"))
           .otherwise(F.raise_error(message)))
    return (dim.table.where(F.col(dim.key).isNotNull())
            .groupBy(F.col(dim.key).alias(f"_{dim_name}_key"))
            .agg(F.min(row).alias("_least"), F.max(row).alias("_most"))
            .select(f"_{dim_name}_key", one.alias("_row"))
            .select(f"_{dim_name}_key", "_row.*"))


class StarQuery:
    """Cube questions over a fact and named dimensions.

    Attributes are written ``"<dimension>.<column>"``; a query joins only the
    dimensions whose attributes it uses (left joins, so facts without a
    member stay and group under NULL, or under a label via ``unknown``). One
    calendar can appear under several names, once per date role. ``members``
    slices a query: it maps attributes, of any dimension, to the values to keep.
    """

    def __init__(self, fact: DataFrame, dimensions: Mapping[str, Dimension | DateRole]):
        self.fact = fact
        self.dimensions = dimensions

    def _resolve(self, attrs: Sequence[str],
                 members: Mapping[str, Sequence] | None = None) -> tuple[DataFrame, list[str]]:
        """The sliced fact with the attributes joined, and the attributes' column names."""
        members = members or {}
        wanted: dict[str, list[str]] = {}
        for attr in dict.fromkeys([*attrs, *members]):
            dim_name, _, column = attr.partition(".")
            if column:  # otherwise a column of the fact itself
                wanted.setdefault(dim_name, []).append(column)
        rows = self.fact
        for dim_name, columns in wanted.items():
            dim = self.dimensions[dim_name]
            if isinstance(dim, DateRole):
                rows = rows.withColumns({f"{dim_name}_{c}": dim.attribute(c) for c in columns})
            else:
                side = _members(dim_name, dim, columns)
                rows = rows.join(side, rows[dim.fact_key] == side[f"_{dim_name}_key"], "left")
        for attr, values in members.items():
            rows = rows.where(F.col(attr.replace(".", "_", 1)).isin(list(values)))
        return rows, [attr.replace(".", "_", 1) for attr in attrs]

    def aggregate(self, by: Sequence[str], measures: Sequence[Measure],
                  where: Column | None = None, unknown: str | None = None,
                  members: Mapping[str, Sequence] | None = None) -> DataFrame:
        """Measures by the given attributes; ``where`` is a condition on columns of the fact."""
        rows, names = self._resolve(by, members)
        if where is not None:
            rows = rows.where(where)
        if unknown is not None:
            rows = rows.select(*[unknown_member(F.col(n).cast("string"), unknown).alias(n)
                                 for n in names],
                               *[m.column().alias(f"_m{i}") for i, m in enumerate(measures)])
            measures = [Measure(m.name, f"_m{i}", m.dtype) for i, m in enumerate(measures)]
        return aggregate(rows, names, measures)

    def rollup(self, levels: Sequence[str], measures: Sequence[Measure],
               members: Mapping[str, Sequence] | None = None) -> DataFrame:
        """Drill through ordered levels (a hierarchy) with a subtotal at each depth."""
        rows, names = self._resolve(levels, members)
        return rollup_levels(rows, names, measures)

    def cube(self, by: Sequence[str], measures: Sequence[Measure],
             members: Mapping[str, Sequence] | None = None) -> DataFrame:
        """Every subset of the given attributes with its totals."""
        rows, names = self._resolve(by, members)
        return cube_all(rows, names, measures)


def resum(summary: DataFrame, by: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """Answer a query from a stored summary by summing its measures again."""
    return summary.groupBy(*by).agg(*[F.sum(m.name).cast(m.dtype).alias(m.name)
                                      for m in measures])


def by_each_attribute(df: DataFrame, attributes: Mapping[str, Column], measures: Sequence[Measure],
                      by: Sequence[str] = (), levels: Sequence[str] = ()) -> DataFrame:
    """Measures by each of several attributes alone, drilled down through ``levels``.

    ``attributes`` maps names to whole-number columns. Returned are (*by,
    attribute, member, level, *levels, measures): level 0 has one row per member
    with all level columns NULL, and each further level tells one more of them
    apart. The rows are read and summed once, to their finest grain; the
    attributes and levels are then made from these sums.
    """
    rows = df.withColumns({f"_{name}": c.cast("int") for name, c in attributes.items()})
    leaf = _leaf(rows, [*by, *levels, *[f"_{name}" for name in attributes]], measures)
    members = F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(f"_{name}").alias("member"))
                        for name in attributes])
    spread = (leaf.withColumn("_of", F.explode(members))
              .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(len(levels)))))
              .withColumns({c: F.when(F.col("level") > i, F.col(c)) for i, c in enumerate(levels)}))
    return (spread.groupBy(*by, F.col("_of.attribute").alias("attribute"), F.col("_of.member").alias("member"),
                           "level", *levels).agg(*_resum(measures)))
