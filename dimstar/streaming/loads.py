"""Incremental loads with Structured Streaming.

New files in a source folder are picked up as micro-batches. Progress lives
in a checkpoint under the shared ``spark.checkpoint.dir``; sinks are either
Spark's exactly-once file sink or ``foreachBatch`` writes keyed by batch id,
so a restart after a stop neither loses nor repeats rows. Each load runs with
the ``availableNow`` trigger: it processes what has arrived and stops, which
suits scheduled runs; a long-running deployment uses a processing-time
trigger instead.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimstar.operators import star
from dimstar.plans.jobs import current_order_headers, upsert_current_orders
from dimstar.plans.store import TableStore, namespace_for
from dimstar.session import checkpoint_root
from dimstar.sources.prices import RAW_PRICE_SCHEMA, good_lines, validate_lines, rejected_lines
from dimstar.sources.tables import Extract


def read_new_files(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` with a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_table_files(spark: SparkSession, data_dir: str, table: str, schema) -> DataFrame:
    """Stream the files of one extract table, stored as a single file or as a folder of parts."""
    # Only a pattern may name a single file as a stream's source.
    return read_new_files(spark, f"{data_dir.rstrip('/')}/{{{table}.parquet}}", schema)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def _checkpoint(spark: SparkSession, namespace: str, name: str, sink: str) -> str:
    """Checkpoint folder of one sink: progress belongs to the output it describes."""
    digest = hashlib.sha1(sink.encode()).hexdigest()[:10]
    return f"{checkpoint_root(spark)}/{namespace}/{name}-{digest}"


def ingest_prices(spark: SparkSession, lines: DataFrame, store: TableStore,
                  name: str = "price_ingest") -> tuple[str, str]:
    """Validate streamed price lines: good ones to staging, bad ones to the quarantine.

    One query reads each micro-batch once and writes both outputs under the
    batch id; a batch replayed after a restart rewrites the same folders, so
    every line lands exactly once. Returns the staging and quarantine paths
    (read them with ``read_batches``).
    """
    staging = f"{store.root}/{name}_staging"
    quarantine = f"{store.root}/{name}_quarantine"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        validated = validate_lines(batch).persist()
        good_lines(validated).write.mode("overwrite").parquet(f"{staging}/batch={batch_id}")
        (rejected_lines(validated, keep_text=True).write.mode("overwrite")
         .parquet(f"{quarantine}/batch={batch_id}"))
        validated.unpersist()

    q = (lines.writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", _checkpoint(spark, store.namespace, name, staging))
         .trigger(availableNow=True).queryName(f"{store.namespace}_{name}")
         .start())
    _run(q)
    return staging, quarantine


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by a batch-keyed stream output, without the batch column."""
    return spark.read.parquet(path).drop("batch")


def stream_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the price lines of ``data_dir`` as a stream; return the staging table."""
    store = TableStore(spark, namespace_for(data_dir, "market_stream"))
    lines = read_table_files(spark, data_dir, "price_quotes", RAW_PRICE_SCHEMA)
    staging, _ = ingest_prices(spark, lines, store)
    return read_batches(spark, staging)


def append_fact_stream(spark: SparkSession, lines: DataFrame, current: DataFrame,
                       staff: DataFrame, territories: DataFrame, store: TableStore,
                       name: str = "fact_sales_stream") -> str:
    """Append streamed order lines that pass the fact checks to the sales fact.

    ``current`` holds one current header per order (the table kept by
    ``upsert_current_orders``), read whole on each micro-batch, so a line
    arriving late still joins its order. Repeated copies of a line are
    dropped by streaming de-duplication on the line id, with state kept in
    the checkpoint (on disk with RocksDB).
    """
    kept = star.fact_sales(current, lines, staff, territories, headers_are_current=True)
    path = f"{store.root}/{name}"
    q = (kept.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", _checkpoint(spark, store.namespace, name, path))
         .trigger(availableNow=True).queryName(f"{store.namespace}_{name}")
         .start(path))
    _run(q)
    return path


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order lines of ``data_dir`` into the sales fact; return the fact."""
    x = Extract(spark, data_dir)
    store = TableStore(spark, namespace_for(data_dir, "sales_stream"))
    lines = read_table_files(spark, data_dir, "order_lines", x.order_lines.schema)
    path = append_fact_stream(spark, lines, current_order_headers(spark, data_dir), x.sales_staff,
                              x.sales_territories, store)
    return spark.read.parquet(path)


def daily_sales_updates(lines: DataFrame, current: DataFrame) -> DataFrame:
    """Running line totals per order date over a stream of lines (each line id once).

    ``current`` holds one current header per order.
    """
    return (lines.select("line_id", "order_id", "line_total")
            .dropDuplicates(["line_id"])
            .join(current.select("order_id", "order_date"), "order_id")
            .groupBy(F.to_date("order_date").alias("order_date"))
            .agg(F.sum("line_total").cast("decimal(38,6)").alias("total_line"),
                 F.count(F.lit(1)).alias("line_count")))


def keep_daily_totals(spark: SparkSession, lines: DataFrame, current: DataFrame,
                      store: TableStore, name: str = "daily_sales") -> str:
    """Maintain the daily totals table from a line stream; return the updates folder.

    Each micro-batch emits the new totals of the days it changed and writes
    them under its batch id (rewriting that folder if the batch is replayed).
    The table is the latest row per day across batches (``current_daily_totals``).
    """
    path = f"{store.root}/{name}_updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{path}/batch={batch_id}"))

    q = (daily_sales_updates(lines, current).writeStream.outputMode("update")
         .foreachBatch(write_batch)
         .option("checkpointLocation", _checkpoint(spark, store.namespace, name, path))
         .trigger(availableNow=True).queryName(f"{store.namespace}_{name}")
         .start())
    _run(q)
    return path


def current_daily_totals(spark: SparkSession, updates_path: str) -> DataFrame:
    """The daily totals table: per order date the row of the latest batch."""
    u = spark.read.parquet(updates_path)
    return (u.groupBy("order_date")
            .agg(F.max_by(F.struct("total_line", "line_count"), "batch_id").alias("r"))
            .select("order_date", "r.total_line", "r.line_count"))


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order lines of ``data_dir`` into running daily totals; return the totals."""
    x = Extract(spark, data_dir)
    store = TableStore(spark, namespace_for(data_dir, "sales_stream"))
    lines = read_table_files(spark, data_dir, "order_lines", x.order_lines.schema)
    current = current_order_headers(spark, data_dir)
    return current_daily_totals(spark, keep_daily_totals(spark, lines, current, store))


def merge_order_stream(spark: SparkSession, revisions: DataFrame, path: str,
                       checkpoint_name: str, namespace: str) -> None:
    """Upsert a stream of order header revisions into the current-orders table.

    Each micro-batch is merged with ``upsert_current_orders``; the merge is
    idempotent and order-free, so a batch replayed after a restart, or a late
    older revision, leaves the table unchanged.
    """
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_current_orders(batch.sparkSession, batch, path)

    q = (revisions.writeStream.foreachBatch(merge_batch)
         .option("checkpointLocation", _checkpoint(spark, namespace, checkpoint_name, path))
         .trigger(availableNow=True).queryName(f"{namespace}_{checkpoint_name}")
         .start())
    _run(q)
