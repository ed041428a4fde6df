"""Reading and appending whole tables over a database connection.

Extraction is split into parallel range reads on a numeric key, so a large
table is read by many tasks instead of one connection; appends write each
partition over its own connection in batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Least and greatest key, read with one aggregate pushed to the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def jdbc_source(spark: SparkSession, url: str, table: str, key: str | None = None,
                partitions: int = 64, properties: dict[str, str] | None = None) -> DataFrame:
    """Extract a whole table; with ``key``, as ``partitions`` parallel range reads."""
    props = dict(properties or {})
    if key is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = key_bounds(spark, url, table, key, props)
    return spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=partitions, properties=props)


def jdbc_sink(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
              batch_size: int = 10000) -> None:
    """Append a DataFrame to an existing table."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode="append", properties=props)

