"""The text operators over the tables of a data folder, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.llm.collocations import find_collocations
from dimstar.llm.decontamination import find_contamination
from dimstar.llm.language import identify_language, train_language_model
from dimstar.llm.mixing import mix_sources
from dimstar.llm.near_duplicates import find_near_duplicates
from dimstar.llm.personal_data import KINDS, find_personal_data, spans_text
from dimstar.llm.quality_classifier import fit_quality_model, score_quality
from dimstar.llm.quality_rules import judge_quality, word_weights
from dimstar.llm.repeated_passages import remove_repeated_passages
from dimstar.llm.shared import new_folder
from dimstar.llm.url_filter import filter_urls
from dimstar.llm.warc import digest_records, read_warc, write_warc
from dimstar.sources.tables import table_path


#: Listed URL rules: verdict, host with its subdomains, start of the path.
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"),
             ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(folds: int) -> Column:
    """Fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in each document, and whether they make up 5 % of it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, _table(spark, data_dir, "benchmark"), keep_text=False)
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3, 1, 2 in turn, takes of each document."""
    mixed = mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "finish")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from two of three folds of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(_fold(3) != 1))
    found = identify_language(docs.select("doc_id", "text"), model, keep_text=False)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learned from three of four folds of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(_fold(4) != 2)
    found = score_quality(docs, fit_quality_model(docs, labels), keep_text=False)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts of each document and whether its words are those of good texts."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    # labels grow with the corpus, so texts are dealt by id; hashing the ids spares sorting the texts
    good = (_table(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct()
            .withColumn("trusted", F.lit(True)).hint("shuffle_hash"))
    weights = word_weights(docs.join(good, "doc_id", "left"), F.col("trusted"))
    judged = judge_quality(docs, weights)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "log_ratio")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by the listed rules or by those mined from them."""
    found = filter_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload length, digest and type of each page's record, read back from written archives."""
    path = new_folder(spark, "warc")
    write_warc(_table(spark, data_dir, "pages"), path)
    records = digest_records(read_warc(spark, path))
    return records.select(F.col("page_id").cast("long").alias("page_id"), "payload_bytes",
                          "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"), "intact")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of each document under links of 80 % common word pairs, and the one to keep of each."""
    return find_near_duplicates(_table(spark, data_dir, "documents"), shingle=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-word passages of earlier ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, keep_text=False)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers of persons in each document: counts of the known forms, and the places of all."""
    found = find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [F.expr(f"cast(size(filter(known, s -> s.kind = {k})) as bigint) as n_{name}")
              for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(spans_text("known"), 256).alias("base_sha256"),
                        spans_text(F.sort_array(F.concat("known", "learned"))).alias("spans"),
                        F.size("learned").cast("long").alias("n_learned"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return find_collocations(_table(spark, data_dir, "documents"))
