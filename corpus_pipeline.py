"""Prepare a corpus for training: judge quality, remove copies and test passages, mix sources.

Each stage takes the documents that the one before left, with the data folder
for the tables it learns from, and returns documents. Run all with ``run``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimstar.llm.decontamination import find_contamination
from dimstar.llm.mixing import mix_sources, word_count
from dimstar.llm.near_duplicates import find_near_duplicates
from dimstar.llm.quality_classifier import fit_quality_model, score_quality
from dimstar.llm.repeated_passages import remove_repeated_passages
from dimstar.llm.shared import checkpoint, new_folder
from dimstar.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the nearest labelled texts call good."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    scored = score_quality(docs, fit_quality_model(docs, labels))
    return scored.where("predicted = 1").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates.

    Rows that share an id or have none are told apart by their text, and come
    after all others in their group.
    """
    rows = docs.withColumn("_row", F.col("doc_id").cast("bigint"))
    shared = checkpoint(docs.groupBy(F.col("doc_id").alias("_shared")).count()
                        .where("count > 1 or _shared is null").select("_shared"))
    if not shared.isEmpty():
        same = F.col("doc_id").eqNullSafe(F.col("_shared"))
        last = F.lit(1 << 62)
        told_apart = (rows.join(shared, same, "left_semi").dropDuplicates(["doc_id", "text"])
                      .withColumn("_row", F.xxhash64("doc_id", "text").bitwiseAND(last - 1).bitwiseOR(last)))
        rows = checkpoint(rows.join(shared, same, "left_anti").unionByName(told_apart))
    extra = find_near_duplicates(rows, doc_id="_row").where(~F.col("kept")).select(F.col("doc_id").alias("_row"))
    return rows.join(extra, "_row", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those that lose every word go."""
    cut = remove_repeated_passages(docs)
    left = cut.where("n_removed = 0 or n_removed < n_words")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which under 5 % are passages of benchmark items."""
    found = find_contamination(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return found.where(~F.col("contaminated")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the mix with the number of copies to train on, by their place in the mix."""
    # ids may be null or repeated: rows that are equal to the mix are told apart by number
    key = [F.col("doc_id"), F.col("source").cast("string"), F.col("_size")]
    rows = docs.withColumn("_size", word_count(F.col("text")))
    rows = rows.withColumn("_row", F.struct(*key, F.row_number().over(
        Window.partitionBy(*key).orderBy(F.xxhash64(*docs.columns)))))
    mixed = mix_sources(docs).withColumnRenamed("size", "_size")
    mixed = mixed.select(F.struct(*key, F.row_number().over(Window.partitionBy(*key).orderBy("finish"))).alias("_mixed"),
                         "copies", "taken", "finish").where("copies > 0")
    return (rows.join(mixed, F.col("_row") == F.col("_mixed")).drop("_size", "_row", "_mixed")
            .orderBy("finish", "doc_id"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_folder(spark, "corpus")
    for step, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{step}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
