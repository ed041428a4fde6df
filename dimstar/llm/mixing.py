"""Mix sources to target weights by weighted fair queueing.

Every document waits in the queue of its source, in shuffled order, as often as
the source may be repeated. Its virtual finish time is the number of words its
source has sent by its end, divided by the source's weight. Taking documents in
order of finish time until the budget is used serves all sources in proportion
to their weights, and passes on what an exhausted source leaves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimstar.llm.shared import checkpoint

#: Rows of one task when running totals are summed within a slice of a queue.
SLICE_ROWS = 10_000


def word_count(text: Column) -> Column:
    """Number of words parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   repeats: int) -> DataFrame:
    """Weight and target of each source, from a row for each with its ``source_size``.

    The sources, by code point with null last, take the weights in turn. They
    share ``share`` times all words; a source's target stops at ``repeats``
    times its size, and the excess goes to the others by weight. In order of
    cap per weight, the sources that reach their caps come first, so running
    sums over the sources find the level at which the rest share what is left.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("_queue") % len(weights))
    early = Window.orderBy("_full_at", F.col("source").isNull(), "source")
    before = early.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    zero = F.lit(0.0)
    leveled = (
        sizes.withColumn("_queue", F.row_number().over(named) - 1)
        .withColumn("weight", weight)
        .withColumn("_cap", F.col("source_size") * F.lit(float(repeats)))
        .withColumn("_full_at", F.col("_cap") / F.col("weight"))
        .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_left", F.col("_budget") - F.coalesce(F.sum("_cap").over(before), zero))
        .withColumn("_sharing", F.sum("weight").over(everything)
                    - F.coalesce(F.sum("weight").over(before), zero))
        .withColumn("_level", F.when(F.col("_left") < F.col("_full_at") * F.col("_sharing"),
                                     F.col("_left") / F.col("_sharing")))
        .withColumn("_level", F.max("_level").over(everything)))
    return leveled.select(
        "source", "source_size", "weight", "_rows", "_queue", F.col("_budget").alias("budget"),
        F.least("_cap", F.coalesce(F.col("_level") * F.col("weight"), F.col("_cap")))
        .alias("target"))


def running_total(df: DataFrame, queue: Sequence[str], slices: str, order: Sequence[str],
                  value: str, out: str) -> DataFrame:
    """Sum of ``value`` up to and with each row of its queue, in order of (slices, *order).

    ``slices`` cuts each queue into parts that are summed apart; only one row
    per part passes through a window over a whole queue.
    """
    parts = df.groupBy(*queue, slices).agg(F.sum(value).alias("_part"))
    before = Window.partitionBy(*queue).orderBy(slices).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*queue, slices, F.coalesce(F.sum("_part").over(before), F.lit(0))
                         .alias("_before"))
    within = (Window.partitionBy(*queue, slices).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, 0))
    return (df.join(parts, [*queue, slices])
            .withColumn(out, F.sum(value).over(within) + F.col("_before")).drop("_before"))


def mix_sources(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                repeats: int = 2, seed: int = 7) -> DataFrame:
    """What the mix takes of each document, one row per row of ``docs``.

    Returned: ``doc_id``, ``source``, ``size`` in words, ``source_size`` and
    ``target`` (the source's), ``finish`` (virtual time at which the first copy
    ends; sort by it for the order of the mix), ``copies`` and ``taken`` (words
    of all copies). Null and empty texts have size 0 and are taken whenever
    their place in the queue is; a null source is a source of its own; equal
    rows queue one after the other. The order depends on ids and ``seed``
    alone, so reruns agree. An empty table gives no rows.
    """
    sized = checkpoint(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
        word_count(F.col(text)).alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count(F.lit(1)).alias("_rows"))
    sources = source_targets(totals, weights, share, repeats)
    queued = (sized.withColumnRenamed("source", "_source")
              .join(sources, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
              .withColumn("_place", F.xxhash64("doc_id", F.lit(seed)))
              .withColumn("_slice", F.pmod("_place", F.ceil(F.col("_rows") / SLICE_ROWS))))
    sent = running_total(queued, ["_queue"], "_slice", ["_place", "doc_id", "size"], "size", "_sent")
    sent = checkpoint(sent.drop("_place", "_slice", "_rows", "_queue"))

    def finish(copy: Column | int) -> Column:
        return (F.col("_sent") + copy * F.col("source_size")) / F.col("weight")

    turns = sent.select("doc_id", "size", "budget", F.explode(
        F.array(*[finish(k) for k in range(repeats)])).alias("finish"))
    line = checkpoint(turns.repartitionByRange("finish", "doc_id")
                      .select("*", F.spark_partition_id().alias("_slot"), F.lit(0).alias("_all")))
    line = running_total(line, ["_all"], "_slot", ["finish", "doc_id"], "size", "_total")
    end = line.where(F.col("_total") <= F.col("budget")).agg(F.max("finish")).first()[0]
    copies = sum((F.when(finish(k) <= F.lit(end), 1).otherwise(0) for k in range(repeats)), F.lit(0))
    return (sent.withColumn("finish", finish(0)).withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "finish", "copies",
                    (F.col("copies") * F.col("size")).cast("long").alias("taken")))
