"""Comparing two states of a table row by row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_changes(old: DataFrame, new: DataFrame, key: list[str], present: Column | None = None) -> DataFrame:
    """The rows in which two states of a table differ: (*key, change, old, new).

    ``change`` is ``insert``, ``update`` or ``delete``; ``old`` and ``new`` hold
    the whole row of each state, NULL where it has none. Two NULLs are equal.
    Without ``present``, ``new`` is the complete new state. With it, ``new``
    names every key that may have changed, and the row exists where ``present``
    is true; all other rows of ``old`` count as unchanged.
    """
    columns = old.columns
    row = F.struct(*columns)
    before = old.select(*key, row.alias("old"))
    after = new.select(*key, (row if present is None else F.when(present, row)).alias("new"))
    change = (F.when(F.col("old").isNull() & F.col("new").isNotNull(), "insert")
              .when(F.col("old").isNotNull() & F.col("new").isNull(), "delete")
              .when(~F.col("old").eqNullSafe(F.col("new")), "update"))
    return (after.join(before, key, "full" if present is None else "left")
            .select(*key, change.alias("change"), "old", "new").where("change is not null"))
