"""Personal data, phrases and hard negatives against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimstar.llm import collocations
from dimstar.llm.collocations import find_collocations
from dimstar.llm.personal_data import KINDS, find_personal_data

FORMS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def _valid(kind: int, value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == 1:
        return all(int(part) < 256 for part in value.split("."))
    if kind == 2:
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind != 3 or 9 <= len(digits) <= 15


def _known(text: str | None) -> list[tuple[int, int, int]]:
    return sorted((m.start(), kind, m.end()) for kind, form in enumerate(FORMS)
                  for m in re.finditer(form, text or "") if _valid(kind, m.group()))


def _spans(row, column):
    return [tuple(s) for s in row[column]]


def test_known_forms_match_plain_expressions(spark):
    # invented identifiers, whole and damaged, between signs that end or join them
    parts = ["a.b@c.de", "@", "x@y", "é@b.c", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111", "+49 (30) 1234-567",
             "+1", "0", " ", "-", ".", "..", "\n", "ü", "\U0001f600", "(", "9" * 25, "a@b.c@d.e.f", "+"]
    texts = ["".join(random.Random(seed).choices(parts, k=12)) for seed in range(400)] + [None, "", "7" * 50_000, "a" * 50_000]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, known string")
    found = find_personal_data(rows).collect()
    assert len(found) == len(texts) and "text" not in found[0].asDict()
    for row in found:
        assert _spans(row, "known") == _known(texts[row["id"]]), texts[row["id"]]


def test_numbers_after_a_learned_pattern_are_found(spark, prose):
    # invented phone numbers; those without a country code are known only by the words before them
    texts = [f"{prose(20, i)} call me on +49 30 {1000 + i} {200 + i} {prose(5, i)}" for i in range(20)]
    local = [f"{prose(20, i)} call me on 030 {5000 + i} {700 + i} {prose(5, i)}" for i in range(8)]
    plain = [f"{prose(20, i)} {600_000 + i} {prose(20, i + 1)}" for i in range(50)]
    rows = spark.createDataFrame(list(enumerate(texts + local + plain)), "id int, text string")
    for row in find_personal_data(rows).collect():
        learned = [(KINDS[kind], (texts + local + plain)[row["id"]][start:end]) for start, kind, end in row["learned"]]
        number = row["id"] - len(texts)
        assert learned == ([("phone", f"030 {5000 + number} {700 + number}")] if 0 <= number < len(local) else [])
    assert find_personal_data(rows.where("id < 0")).count() == 0


def _phrases(rows, support, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for k in range(1, 6):
                counts[lang].update(tuple(found[i:i + k]) for i in range(len(found) - k + 1))
    out = []
    for lang, held in counts.items():
        frequent = {p: a for p, a in held.items() if a >= support and len(p) > 1}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p))
                  for i in range(len(p) - k + 1) if a >= held[p[i:i + k]]}
        scored = []
        for p, a in frequent.items():
            score, k = min((1000 * a * words[lang] // (held[p[:k]] * held[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                scored.append((-score, -a, " ".join(p), held[p[:k]], held[p[k:]]))
        out += [(lang, rank, p, -a, left, right, words[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard", [50, 2_000_000])
def test_collocations_match_full_counts(spark, prose, monkeypatch, shard):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard)
    rows = [(prose(200, i), ("en", "de", None)[i % 3]) for i in range(30)]
    rows += [("New York\tCity, new york city. New  York\vcity " * 9, "en"), (None, "en"), ("", None), (" .\n", "fr"),
             ("é b é b É " * 20, "de"), ("a a a a a a a a " * 10, "en"), ("a a a a a a a a " * 10, "en")]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("n", F.lit(0)).repartition(5)
    found = sorted(tuple(r) for r in find_collocations(docs, support=12, top=40).collect())
    assert found == _phrases(rows, 12, 40)
    assert find_collocations(docs.where("n > 0")).count() == 0


def test_long_phrases_take_no_more_rows_than_words(spark, monkeypatch):
    made, plain = [], collocations._map
    monkeypatch.setattr(collocations, "_map", lambda *args: made.append(plain(*args)) or made[-1])
    docs = spark.createDataFrame([("one two three four five six seven", "en")] * 8, "text string, lang string").coalesce(1)
    found = collocations.frequent_phrases(docs, collocations._count_words(docs, 8), 8).where("size > 1").collect()
    assert sorted(r["size"] for r in found) == [2] * 6 + [3] * 5 + [4] * 4 + [5] * 3 and {r["f"] for r in found} == {8}
    # all phrases are frequent; counted length by length, they would take 18 rows for these seven words
    assert sum(df.count() for df in made if "word" not in df.columns) <= 7


@pytest.mark.parametrize("bits", [1, 12, 15, 21, 31])
def test_packed_numbers_keep_their_order(bits):
    numbers = list(np.random.default_rng(bits).integers(0, 1 << bits, (collocations.LONGEST, 500)))
    packed = list(collocations._pack(numbers, bits).values())
    assert (np.array(collocations._unpack(packed, bits)) == numbers).all()
    assert (np.lexsort(packed) == np.lexsort(numbers[::-1])).all()


def test_frequent_phrases_may_go_on_in_other_tasks(spark, monkeypatch):
    # runs of the same first words fill several batches and tasks
    monkeypatch.setattr(collocations, "BATCH", 3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        rows = [(f"new york {word} {other} new york", "en") for word in "abcde" for other in "vwxyz"] * 2
        docs = spark.createDataFrame(rows, "text string, lang string").repartition(6)
        assert sorted(tuple(r) for r in find_collocations(docs, support=2, top=500).collect()) == _phrases(rows, 2, 500)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_only_frequent_phrases_are_written_out(spark, prose, monkeypatch):
    made = []
    monkeypatch.setattr(collocations, "checkpoint", lambda df: made.append(df) or df.localCheckpoint())
    docs = spark.createDataFrame([(prose(200, i), "en") for i in range(20)], "text string, lang string").repartition(5)
    assert find_collocations(docs, support=2).count()
    # phrases are dealt and counted by number; their texts, made in every part of the corpus, would fill memory
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in made if "size" in df.columns]
    assert len(plans) == 1 and "hashpartitioning(" in plans[0] and "hashpartitioning(lang" not in plans[0]


def _hard_negatives(rows, positives, negatives):
    kept = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(x is not None and np.isfinite(x) for x in vector):
            kept[vec_id] = min(kept.get(vec_id, (99, [])), (label, [int(np.floor(256 * x)) for x in vector]))
    out = []
    for anchor, (label, v) in kept.items():
        if anchor % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), other, of) for other, (of, w) in kept.items() if other != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [(s, other) for s, other, of in scored if of != label and 30 * -p <= 100 * -s <= 90 * -p]
            out += [(anchor, positive, rank, other, -p, -s) for rank, (s, other) in enumerate(inside[:negatives], 1)]
    return sorted(out)
