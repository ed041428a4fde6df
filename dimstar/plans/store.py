"""Versioned Parquet tables with a load log, published through the catalog.

Parquet has no multi-table transaction, so each load writes a new version
folder per table (``<root>/<TABLE>/run=<run_id>``), checks it, and only then
publishes it: a catalog table is pointed at the folder and a row is appended
to the load log. Readers take the latest published version, so a failed or
stopped run never replaces the last good table. Each write and each log
append is one Spark job commit.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstar.session import warehouse_root

LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("path", T.StringType()),
])

SUCCESS, FAILED, RESET = "Success", "Failed", "Reset"


def namespace_for(data_dir: str, prefix: str = "dimstar") -> str:
    """A stable namespace per source folder, so loads of different extracts never mix."""
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return f"{prefix}_{digest}"


class TableStore:
    """Versioned tables of one namespace under ``root``, with their load log."""

    def __init__(self, spark: SparkSession, namespace: str, root: str | None = None):
        self.spark = spark
        self.namespace = namespace
        self.root = (root or warehouse_root(spark)).rstrip("/") + "/" + namespace
        self.log_path = f"{self.root}/_load_log"

    # -- writing -------------------------------------------------------------
    def version_path(self, table: str, run_id: str) -> str:
        return f"{self.root}/{table}/run={run_id}"

    def write_version(self, table: str, df: DataFrame, run_id: str,
                      partition_by: list[str] | None = None) -> tuple[str, int]:
        """Write ``df`` as a new version of ``table``; return its path and row count.

        The count is observed while writing, so the data is read once. The
        version folder is unique to the run, so a rerun never mixes files.
        """
        path = self.version_path(table, run_id)
        obs = Observation(f"rows_{table}_{run_id}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path, int(obs.get["rows"])

    def append_log(self, entries: list[tuple]) -> None:
        """Append (run_id, seq, table_name, row_count, status, path) entries in one commit.

        Each append has a folder of its own, so loads that run at once cannot
        remove each other's unfinished files.
        """
        now = _dt.datetime.now()
        rows = [(r, s, t, c, st, now, p) for (r, s, t, c, st, p) in entries]
        self._ensure_log()
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write \
            .parquet(f"{self.log_path}/append-{uuid.uuid4().hex}")

    # -- catalog -------------------------------------------------------------
    def ensure_namespace(self) -> None:
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}")

    def publish(self, table: str, path: str, schema: T.StructType) -> None:
        """Point the catalog table at ``path``, creating the typed table if missing."""
        self.ensure_namespace()
        name = f"{self.namespace}.{table.lower()}"
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {name}")
        else:
            self.spark.catalog.createTable(name, path=path, source="parquet", schema=schema)

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.namespace}.{table.lower()}")

    def drop_namespace(self) -> None:
        self.spark.sql(f"DROP NAMESPACE IF EXISTS {self.namespace} CASCADE")

    # -- reading -------------------------------------------------------------
    @property
    def log_table(self) -> str:
        return f"{self.namespace}.load_log"

    def _ensure_log(self) -> None:
        """Register the log as a catalog table over its folder (empty until the first load)."""
        self.ensure_namespace()
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.log_table} "
                       f"({LOG_SCHEMA.toDDL()}) USING parquet OPTIONS (recursiveFileLookup 'true') "
                       f"LOCATION '{self.log_path}'")

    def log(self) -> DataFrame:
        """The load log; empty before the first load."""
        self._ensure_log()
        self.spark.sql(f"REFRESH TABLE {self.log_table}")
        return self.spark.table(self.log_table)

    def _latest(self, table: str, statuses: tuple[str, ...]) -> str | None:
        rows = (self.log().where(F.col("table_name") == table)
                .orderBy(F.col("logged_at").desc(), F.col("seq").desc()).limit(1).collect())
        if not rows or rows[0]["status"] not in statuses:
            return None
        return rows[0]["path"]

    def current_path(self, table: str) -> str | None:
        """Path of the latest published version (None when never loaded or reset).

        Failed versions are skipped: the last good version stays current.
        """
        rows = (self.log().where((F.col("table_name") == table)
                                 & F.col("status").isin(SUCCESS, RESET))
                .orderBy(F.col("logged_at").desc(), F.col("seq").desc()).limit(1).collect())
        if not rows or rows[0]["status"] == RESET:
            return None
        return rows[0]["path"]

    def latest_written_path(self, table: str) -> str | None:
        """Path of the latest written version, whatever its check status."""
        return self._latest(table, (SUCCESS, FAILED))

    def read(self, table: str, path: str | None = None) -> DataFrame:
        p = path or self.current_path(table)
        if p is None:
            raise LookupError(f"{self.namespace}.{table} has no published version")
        return self.spark.read.parquet(p)

    def run_log(self, run_id: str) -> DataFrame:
        return (self.log().where(F.col("run_id") == run_id)
                .orderBy("seq").select("table_name", "row_count", "status", "logged_at"))

