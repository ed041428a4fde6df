"""Spark session settings and shared locations.

The library never hard-codes storage paths. Published tables live under the
warehouse root and intermediate or streaming state under the cluster's
checkpoint directory; both are read from the running session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job in this library relies on. Adaptive execution re-plans
#: joins at runtime (broadcasting a side only once its measured size is below
#: the threshold) and splits skewed shuffle partitions; RocksDB keeps streaming
#: state on disk so de-duplication state can grow past executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    # price files are written in code page 1252, which Spark 4 decodes only with Java charsets
    "spark.sql.legacy.javaCharsets": "true",
}

WAREHOUSE_CONF = "spark.dimstar.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "dimstar",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for published star tables.

    Taken from ``spark.dimstar.warehouse.dir`` when set, else a ``dimstar``
    folder under ``spark.sql.warehouse.dir``.
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/dimstar"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and streaming checkpoints.

    This is the folder the cluster names in ``spark.checkpoint.dir``; it must
    be set, because a machine-local folder does not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for the cluster")
    return root.rstrip("/")


def new_run_id() -> str:
    """A unique, sortable-enough identifier for one job run."""
    return uuid.uuid4().hex[:16]
