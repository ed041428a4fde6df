"""The text operators against brute-force versions on small made-up documents."""

from __future__ import annotations

import hashlib
import math
import json
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import mix_to_weights
from dimstar.llm import near_duplicates
from dimstar.llm.components import connected_components
from dimstar.llm.decontamination import find_contamination
from dimstar.llm.language import identify_language, train_language_model
from dimstar.llm.mixing import mix_sources
from dimstar.llm.near_duplicates import find_near_duplicates
from dimstar.llm.passage_index import PassageIndex
from dimstar.llm.quality_classifier import fit_quality_model, score_quality
from dimstar.llm.quality_rules import BUCKETS, judge_quality, word_weights
from dimstar.llm.repeated_passages import remove_repeated_passages
from dimstar.llm.tool_calls import link_tool_calls
from dimstar.llm.url_filter import filter_urls
from dimstar.llm.warc import digest_records, read_warc, write_warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def empty(df):
    return df.where("false")


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_are_those_of_all_pairs(corpus, size):
    sets, group = {}, {}
    for row in corpus.collect():
        words = WORD.findall(lower(row["text"] or ""))
        k = min(size, len(words))
        sets[row["doc_id"]] = {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if k else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if a < b and common and 100 * common >= 80 * union and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = by_id(find_near_duplicates(corpus, shingle=size))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert find_near_duplicates(empty(corpus)).count() == 0


def groups_by_all_pairs(texts: dict[int, str], percent: int = 80) -> dict[int, int]:
    """Group of each text under links of ``percent`` common word pairs."""
    words = {i: t.split() for i, t in texts.items()}
    known: dict[tuple, int] = {}
    held = np.zeros((len(texts), sum(map(len, words.values()))), np.float32)
    for row, w in enumerate(words.values()):
        held[row, [known.setdefault(pair, len(known)) for pair in zip(w, w[1:])]] = 1
    held = held[:, :len(known)]
    common, size = held @ held.T, held.sum(axis=1)
    linked = 100 * common >= percent * (size[:, None] + size - common)
    group = np.array(list(texts))
    while True:
        least = np.where(linked, group, group.max()).min(axis=1)
        if (least == group).all():
            return dict(zip(texts, group.tolist()))
        group = least


@pytest.mark.parametrize("node_size", [near_duplicates.NODE_SIZE, 60_000])
def test_near_duplicates_around_the_limit_are_all_confirmed(spark, monkeypatch, node_size):
    monkeypatch.setattr(near_duplicates, "NODE_SIZE", node_size)
    # made-up texts that all vary one text, most pairs a little below or above the limit
    texts = {}
    for i in range(700):
        pick = random.Random(i)
        words = [f"w{k}" for k in range(120)]
        for at in pick.sample(range(120), 4 + i % 3):
            words[at] = f"v{pick.randrange(10**6)}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {r["doc_id"]: r["component_id"] for r in find_near_duplicates(docs, shingle=2).collect()}
    want = groups_by_all_pairs(texts)
    assert 1 < len(set(want.values())) < 700
    assert got == want


def test_repeated_passages_are_those_of_all_windows(corpus):
    seen, expected = set(), {}
    for row in sorted(corpus.collect(), key=lambda r: r["doc_id"]):
        words = WORD.findall(row["text"] or "")
        windows = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 50)}
        seen |= set(windows)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected[row["doc_id"]] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    got = by_id(remove_repeated_passages(corpus))
    assert {i: (r["n_words"], r["n_removed"], r["kept_sha256"], " ".join(WORD.findall(r["text"])))
            for i, r in got.items()} == expected
    assert remove_repeated_passages(empty(corpus)).count() == 0


@pytest.mark.parametrize("index_words", [100, 1_500, 10**6])  # cut to whole windows, cut once or twice, never
def test_a_common_line_does_not_fill_one_index(spark, prose, index_words):
    line, copied = prose(12, 5), prose(60, 6)
    texts = {i: f"{prose(60, 900 + i)} {line} {prose(60, 500 + i)}" for i in range(60)}
    texts |= {i: f"{prose(30, i)} {copied} {line} {copied}" for i in (70, 71)}
    texts |= {i: f"{line} " * i for i in (80, 81)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    seen, want = set(), {}
    for i, text in texts.items():
        words = text.split()
        own = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(own) if w in seen for j in range(50)}
        seen |= set(own)
        want[i] = len(gone)
    got = remove_repeated_passages(docs, index_words=index_words)
    assert {i: r["n_removed"] for i, r in by_id(got).items()} == want
    assert want[71] > 100


def test_passage_index_finds_the_earliest_owner():
    rnd = np.random.Generator(np.random.PCG64(1))
    rows = [rnd.integers(0, 3, n).astype(np.uint32) for n in (4, 40, 90, 7, 60)]
    owners = np.array([9, 5, 7, 3, 8])
    for window in (2, 5, 6):
        index = PassageIndex(rows, owners, window)
        found, first = index.earliest_owners(), {}
        for row, owner in zip(rows, owners):
            for i in range(len(row) - window + 1):
                key = row[i:i + window].tobytes()
                first[key] = min(owner, first.get(key, owner))
        at = 0
        for row in rows:
            for i in range(len(row) + 1):
                key = row[i:i + window].tobytes() if i + window <= len(row) else None
                assert found[at + i] == first.get(key, -1)
            at += len(row) + 1


def test_benchmark_passages_are_found_wherever_they_occur(spark, corpus, prose, monkeypatch):
    text = {r["doc_id"]: r["text"] for r in corpus.collect()}
    items = [(1, " ".join(text[3].split()[5:30])), (2, text[44].upper()[:400]), (3, "two words"), (4, None),
             (5, "..."), (1, " ".join(text[3].split()[5:30])), (None, text[5]), (6, "one")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    tokens = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    windows = {}
    for item, t in items:
        words = tokens(t)
        k = min(13, len(words))
        for i in range(len(words) - k + 1 if k and item is not None else 0):
            windows.setdefault(tuple(words[i:i + k]), set()).add(str(item))
    expected = {}
    for i, t in text.items():
        words, hit, found = tokens(t), set(), set()
        for w, owners in windows.items():
            for j in range(len(words) - len(w) + 1):
                if tuple(words[j:j + len(w)]) == w:
                    hit |= set(range(j, j + len(w)))
                    found |= owners
        expected[i] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    for block in (10**6, 20):  # one pass, then several
        monkeypatch.setattr("dimstar.llm.decontamination.BLOCK_WORDS", block)
        got = by_id(find_contamination(corpus, table))
        assert {i: (r["n_words"], r["n_hit"], sorted(r["item_ids"]), r["contaminated"])
                for i, r in got.items()} == expected
    assert find_contamination(corpus, empty(table)).where("n_hit > 0").count() == 0


def test_quality_rules_count_repeats(spark, corpus):
    weights = word_weights(corpus, F.col("doc_id") < 20)
    got = by_id(judge_quality(corpus, weights))
    for row in corpus.collect():
        text = row["text"] or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        count = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 3)}
        r = got[row["doc_id"]]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
    lines = spark.createDataFrame([(1, "a #\n\n\na #\n b|\na #\n b|"), (2, None)], "doc_id int, text string")
    got = by_id(judge_quality(lines, weights))
    assert (got[1]["n_dup_lines"], got[1]["n_symbols"], got[2]["n_words"]) == (3, 5, 0)


def test_quality_rules_know_word_pairs(spark):
    # made-up texts of the same words, each as often: trusted ones in one order, the others in the opposite one
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words[i:] + words[:i]), True) for i in range(20)]
    rows += [(i, " ".join(reversed(words[i:] + words[:i])), False) for i in range(20, 40)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, good boolean")
    got = by_id(judge_quality(docs, word_weights(docs, F.col("good"), smoothing=0.001)))
    assert not any(r["base_failed"] for r in got.values())
    assert {i for i, r in got.items() if r["kept"]} == set(range(20))


def test_quality_ratio_is_that_of_all_words_and_pairs(spark, corpus):
    docs = corpus.where("doc_id < 30")
    texts = {r["doc_id"]: WORD.findall(r["text"]) for r in docs.collect()}
    grams = {i: [*w, *zip(w, w[1:])] for i, w in texts.items()}
    raw, good = Counter(), Counter()
    for i, found in grams.items():
        raw.update(found)
        good.update(found if i < 10 else ())
    ratio = {g: math.log((good[g] + 1) / (good.total() + BUCKETS) * (raw.total() + BUCKETS) / (n + 1)) for g, n in raw.items()}
    got = by_id(judge_quality(docs, word_weights(docs, F.col("doc_id") < 10)))
    for i, found in grams.items():  # a few of the 1,800 pairs and words share a bucket
        assert got[i]["log_ratio"] == pytest.approx(sum(map(ratio.get, found)) / len(found), abs=0.03)


def test_mix_meets_its_targets(corpus):
    first, again = by_id(mix_sources(corpus)), by_id(mix_sources(corpus.repartition(5)))
    assert first == again and len(first) == corpus.count()
    sources = {}
    for r in first.values():
        sources.setdefault(r["source"], []).append(r)
    total = sum(r["size"] for r in first.values())
    assert sum(rows[0]["target"] for rows in sources.values()) == pytest.approx(1.5 * total)
    longest = max(r["size"] for r in first.values())
    for rows in sources.values():
        size = sum(r["size"] for r in rows)
        assert rows[0]["source_size"] == size and rows[0]["target"] <= 2 * size
        assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= longest
        assert all(r["taken"] <= 2 * r["size"] for r in rows)
    assert mix_sources(empty(corpus)).count() == 0


def test_mixed_corpus_keeps_rows_with_null_and_repeated_ids(spark, prose):
    rows = [(None, prose(20, 1), "a"), (None, prose(20, 2), "a"), (None, prose(30, 3), None),
            (1, prose(20, 4), "a"), (1, prose(20, 4), "a"), (1, prose(25, 5), "b"), (2, prose(40, 6), "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    want = Counter((r["doc_id"], r["source"], r["taken"], r["copies"])
                   for r in mix_sources(docs).where("copies > 0").collect())
    got = mix_to_weights(spark, docs, "").collect()
    assert Counter((r["doc_id"], r["source"], r["taken"], r["copies"]) for r in got) == want
    assert all(r["taken"] == r["copies"] * len(r["text"].split()) for r in got)
    assert any(r["doc_id"] is None for r in got)
    assert not Counter((r["doc_id"], r["text"], r["source"]) for r in got) - Counter(rows)


def test_language_and_quality_of_unseen_texts(spark):
    # made-up languages: the same words with other endings; bad texts are full of signs
    rnd = random.Random(3)
    rows = []
    for i in range(240):
        lang, good = ("xa", "yo")[i % 2], i % 3 > 0
        words = [rnd.choice(["bak", "del", "fir", "gom"]) + ("ax" if lang == "xa" else "oy") for _ in range(40)]
        rows.append((i, " ".join(w if good else f"{w}##" for w in words), lang, int(good)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int")
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "12 #")], "doc_id bigint, text string")
    model = train_language_model(docs.where("doc_id < 120"))
    got = identify_language(docs, model).where("doc_id >= 120")
    assert got.where("lang = lang_pred").count() == 120
    assert {r["lang_pred"] for r in identify_language(odd, model).collect()} == {"und"}
    quality = fit_quality_model(docs, docs.where("doc_id < 120").select("doc_id", "quality"))
    got = score_quality(docs, quality).where("doc_id >= 120")
    assert got.where("quality = predicted").count() == 120
    assert all(0 <= r["score"] <= 1 for r in score_quality(odd, quality).collect())


def test_archives_return_what_was_written(spark, scratch_dir):
    same = "<p>é</p>\r\n\r\nWARC/1.0\r\n" * 3000
    rows = [(1, "http://a/", same), (2, "http://b/\r\nX: y", same), (3, None, None), (4, "http://c/", "short"),
            (5, "http://d/", "short"), (6, "http://e/", "x" * 1000), (6, "http://e/", "x" * 1000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    write_warc(pages, f"{scratch_dir}/warc")
    got = digest_records(read_warc(spark, f"{scratch_dir}/warc")).collect()
    found = sorted((int(r["page_id"]), r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"])
                   for r in got)
    data = [(i, (h or "").encode()) for i, _, h in rows]
    assert found == [(i, len(d), hashlib.sha1(d).hexdigest(), "revisit" if i == 1 else "response",
                      "2" if i == 1 else None) for i, d in data]
    assert all(r["intact"] for r in got)


def test_archive_of_a_very_long_payload(spark, scratch_dir):
    page = "é\r\n\U0001f600 x" * 1_000_000
    pages = spark.createDataFrame([(1, "http://a/", page), (2, None, "")], "page_id int, url string, html string")
    write_warc(pages, f"{scratch_dir}/warc")
    chunks = read_warc(spark, f"{scratch_dir}/warc")
    assert chunks.where("length(data) > 4 * 16384").count() == 0
    got = {r["page_id"]: (r["payload_digest"], r["intact"]) for r in digest_records(chunks).collect()}
    assert got == {"1": (hashlib.sha1(page.encode()).hexdigest(), True), "2": (hashlib.sha1(b"").hexdigest(), True)}


def test_urls_follow_the_longest_rule_then_mined_ones(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/")]
    urls = (["http://A.example.NET/en/1?x"] * 5 + ["http://b.net/de/1#y"] * 5 + ["http://c.org/de/2", "ftp:/x", None]
            + ["http://xexample.net/en/1", "http://net"])
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in filter_urls(pages, rules).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[5] == ("b.net", "/de/1", "net/", "block")
    assert got[10] == ("c.org", "/de/2", None, "block")  # mined: /de comes with block
    assert got[11] == got[12] == ("", "", None, "allow")
    assert got[13][2] == "net/" and got[14][:3] == ("net", "", None)
    assert filter_urls(empty(pages), rules).count() == 0
    clashing = pages.selectExpr("*", "'kept' tokens", "'old' mined_rule", "'old' mined_verdict")
    again = {r["page_id"]: r for r in filter_urls(clashing, rules).collect()}
    assert {i: (r["host"], r["path"], r["rule"], r["verdict"]) for i, r in again.items()} == got
    assert {r["tokens"] for r in again.values()} == {"kept"} and again[11]["mined_rule"] is None


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # made-up chat turns with calls out of order
    rows = [(1, 1, "user", "hi", None, None, None), (1, 2, "assistant", None, "b", "f", '{"x": "$call:a"}'),
            (1, 3, "tool", "rb", "b", None, None), (1, 5, "tool", "ra", "a", None, None),
            (1, 6, "assistant", None, "a", "f", '{ "y": 1, "x": "é" }'), (1, 7, "assistant", None, "c", "f", "{"),
            (1, 8, "tool", "?", "z", None, None), (1, 9, "assistant", None, "d", "f", '{"x": "$call:d"}')]
    messages = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, call_id string, "
                                           "name string, arguments string")
    schema = {"f": {"type": "object", "properties": {"x": {"type": "string"}, "y": {"type": "string"}}}}
    got = link_tool_calls(messages, schema).orderBy("conv_id", "at", "depth", "turn").collect()
    linked = [(r["role"], r["call_id"]) for r in got if r["call_id"] in ("a", "b")]
    assert linked == [("assistant", "a"), ("tool", "a"), ("assistant", "b"), ("tool", "b")]
    problem = {(r["role"], r["call_id"]): r["problem"] for r in got}
    assert problem["assistant", "a"] == "arguments.y is not of type string"
    assert problem["assistant", "c"] == "arguments are not JSON"
    assert problem["tool", "z"] == "result without call" and problem["assistant", "d"] == "references in a circle"
    record = next(r["record"] for r in got if r["turn"] == 6)
    assert record == json.dumps(json.loads(record), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
