"""Data checks that stand in for primary and foreign key constraints.

Parquet tables enforce no keys, so loads check them as distributed jobs:
repeated keys are a grouped count, orphans an anti-join per relationship.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, key: str | Sequence[str], copies: str = "copies") -> DataFrame:
    """Key values held by more than one row, with their number of rows."""
    keys = [key] if isinstance(key, str) else list(key)
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(copies))
            .where(F.col(copies) > 1))


def key_violations(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Primary-key violations: NULL keys (copies 0 marks them) and repeated keys."""
    keys = [key] if isinstance(key, str) else list(key)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    nulls = (df.where(any_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
             .withColumn("problem", F.lit("null_key")))
    dups = repeated_keys(df.where(~any_null), keys).withColumn("problem", F.lit("repeated_key"))
    return nulls.unionByName(dups)


def _foreign_keys(child: DataFrame, columns: Iterable[str], *kept: str) -> DataFrame:
    """A row (*kept, key_column, key_value) for each non-NULL foreign key, in one pass over ``child``."""
    keys = F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).cast("bigint").alias("key_value"))
                     for c in columns])
    return (child.select(*kept, F.explode(keys).alias("_key"))
            .select(*kept, "_key.key_column", "_key.key_value")
            .where(F.col("key_value").isNotNull()))


def orphan_key_values(child: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL foreign key values of ``child`` with no parent: (key_column, key_value).

    Keys are made distinct before the anti-join, so a key used by a third of
    the rows collapses map-side and the anti-join runs on distinct keys only.
    """
    known = reduce(DataFrame.unionByName, [
        parent.select(F.lit(column).alias("key_column"),
                      F.col(parent.columns[0]).cast("bigint").alias("key_value"))
        for column, parent in parents.items()])
    return (_foreign_keys(child, parents).distinct()
            .join(known, ["key_column", "key_value"], "left_anti"))


def orphan_keys(child: DataFrame, row_id: str, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of ``child`` whose non-NULL foreign key has no parent: (row_id, key_column, key_value).

    The orphan values of all keys are found together on distinct keys
    (``orphan_key_values``); one semi-join then picks the rows holding them.
    """
    return (_foreign_keys(child, parents, row_id)
            .join(orphan_key_values(child, parents), ["key_column", "key_value"], "left_semi")
            .select(row_id, "key_column", "key_value"))


def whole_row_duplicates(df: DataFrame, report: str, copies: str = "copies") -> DataFrame:
    """Rows occurring more than once (equal in every column), reported by ``report``."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))
            .where(F.col(copies) > 1)
            .select(report, copies))


def key_status(dimensions: Mapping[str, tuple[DataFrame, str]], fact_name: str, fact: DataFrame,
               references: Mapping[str, str]) -> DataFrame:
    """One row for each primary and foreign key of a star: how many rows and values break it.

    ``dimensions`` maps a table's name to its rows and key column; ``references``
    maps foreign keys of the fact to those names. Columns: table_name,
    key_column, key_type, bad_rows, bad_keys and status (``Failed`` or
    ``Success``). A primary key is broken by NULLs and by every row that shares
    its value, a foreign key by values in no row of the dimension. All keys are
    counted by value first, so a value in a third of the rows is one row from then on.
    """
    keys = reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("_parent"), F.lit(key).alias("key_column"),
                    F.col(key).cast("bigint").alias("key_value"))
        for name, (rows, key) in dimensions.items()])
    keys = keys.groupBy("_parent", "key_column", "key_value").agg(F.count(F.lit(1)).alias("_n"))
    primary = keys.select(F.col("_parent").alias("table_name"), "key_column", "key_value", "_n",
                          (F.col("key_value").isNull() | (F.col("_n") > 1)).alias("_bad"))
    parent = F.create_map(*[F.lit(x) for pair in references.items() for x in pair])[F.col("key_column")]
    used = (_foreign_keys(fact, references).groupBy("key_column", "key_value").agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_parent", parent))
    foreign = (used.join(keys.select("_parent", "key_value").where("key_value is not null"),
                         ["_parent", "key_value"], "left_anti")
               .select(F.lit(fact_name).alias("table_name"), "key_column", "key_value", "_n", F.lit(True).alias("_bad")))
    broken = (primary.unionByName(foreign).where("_bad").groupBy("table_name", "key_column")
              .agg(F.sum("_n").alias("bad_rows"), F.count("key_value").alias("bad_keys")))
    listed = [(name, key, "primary") for name, (_, key) in dimensions.items()]
    listed += [(fact_name, key, "foreign") for key in references]
    none = F.lit(0).cast("bigint")
    return (fact.sparkSession.createDataFrame(listed, "table_name string, key_column string, key_type string")
            .join(broken, ["table_name", "key_column"], "left")
            .select("table_name", "key_column", "key_type", F.coalesce("bad_rows", none).alias("bad_rows"),
                    F.coalesce("bad_keys", none).alias("bad_keys"),
                    F.when(F.col("bad_rows") > 0, "Failed").otherwise("Success").alias("status")))
