"""The stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

from collections import Counter

from corpus_pipeline import (
    cut_repeated_passages, drop_contaminated, keep_good_quality, keep_one_of_near_duplicates, run)

DOCS = "doc_id bigint, source string, text string, n_chars bigint"


def documents(spark, texts):
    """Documents from (id, text) pairs."""
    return spark.createDataFrame([(i, "s", t, len(t or "")) for i, t in texts], DOCS)


def kept(docs) -> Counter:
    return Counter((r["doc_id"], r["text"]) for r in docs.collect())


def test_near_duplicates_are_told_apart_by_row(spark, prose):
    one, two, three, four = (prose(80, seed) for seed in range(4))
    rows = [(3, one), (7, one), (7, two), (7, two), (8, three), (None, three), (None, four), (None, four), (9, None)]
    got = keep_one_of_near_duplicates(spark, documents(spark, rows), "")
    assert kept(got) == Counter([(3, one), (7, two), (8, three), (None, four), (9, None)])
    unique = documents(spark, [(1, two), (2, two + " end"), (4, four)])
    assert kept(keep_one_of_near_duplicates(spark, unique, "")) == Counter([(1, two), (4, four)])
    assert keep_one_of_near_duplicates(spark, unique.where("false"), "").count() == 0


def test_repeated_passages_go_and_lengths_follow(spark, prose):
    shared, own = prose(60, 1), prose(70, 2)
    got = cut_repeated_passages(spark, documents(spark, [(1, shared), (2, f"{own} {shared}"), (3, shared)]), "")
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in got.collect()} == {
        1: (shared, len(shared)), 2: (own, len(own))}


def test_whole_pipeline(spark, prose, scratch_dir):
    good = {i: prose(90, i) for i in range(60)}
    bad = {100 + i: " ".join(f"{w}##" for w in prose(90, 100 + i).split()) for i in range(60)}
    leaked = {200: prose(90, 200)}
    docs = documents(spark, [*good.items(), *bad.items(), *leaked.items(), (300, good[5] + " tail")])
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i < 100)) for i in [*good, *bad] if i % 3]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, leaked[200][:300])], "item_id bigint, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    judged = {r["doc_id"] for r in keep_good_quality(spark, docs, scratch_dir).collect()}
    assert judged == {*good, 200, 300}
    clean = {r["doc_id"] for r in drop_contaminated(spark, docs, scratch_dir).collect()}
    assert clean == {*good, *bad, 300}
    mixed = run(spark, scratch_dir)
    assert {r["doc_id"] for r in mixed.collect()} <= set(good) and mixed.count() > 0
