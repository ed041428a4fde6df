"""Remove passages that an earlier document holds as well.

Each run of neighbouring 50-word windows with the same smallest 8-word hash is a
segment. Equal windows have equal hashes, so a passage can only recur under the
same hash: segments whose hash occurs in one document alone are left aside, and
the others are dealt to shards by it. Each shard indexes its distinct segments
and looks up every window in the index. Where a common line stands in ever
different text, one hash can have more segments than an index holds. Those are cut
in two, and dealt by a longer run of words that all windows of a part share. This
is repeated until each hash fits; at full length only equal windows are left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstar.llm import text as tx
from dimstar.llm.passage_index import PassageIndex
from dimstar.llm.shared import checkpoint

GRAM = 8
#: Words in one index; segments of one hash that hold more are dealt by longer runs of words.
INDEX_WORDS = 1_000_000
RESULT = "n_words bigint, n_removed bigint, kept_sha256 string"


def _anchors(words: np.ndarray, window: int) -> np.ndarray:
    """Smallest hash of a run of ``GRAM`` words in the window that starts at each word."""
    least, size, wanted = tx.hash_windows(words, GRAM), 1, window - GRAM + 1
    while size * 2 <= wanted:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    rest = wanted - size
    return np.minimum(least[:-rest], least[rest:]) if rest else least


def _segments(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first word and end of each segment of a text."""
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    anchors = _anchors(words, window)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    return anchors[first].astype(np.int64), first, np.append(first[1:], len(anchors)) + window - 1


def _longer(run: int, window: int) -> int:
    """Words of the run by which parts are dealt after runs of ``run`` words."""
    return run + (window - run + 1) // 2


def _parts(words: np.ndarray, window: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first word and end of the parts of a segment whose windows share a run of ``run`` words.

    The run starts as the first smallest one of ``GRAM`` words and grows by half of
    the window's other words, on the side that has more of them. So it depends on
    the window alone, and equal windows have the same key in every text.
    """
    words = words.astype(np.uint64)
    least = tx.hash_windows(words, GRAM)
    at = np.arange(len(least))
    size, wanted = 1, window - GRAM + 1
    while size < wanted:
        step = min(size, wanted - size)
        right = least[step:] < least[:-step]
        least, at = np.where(right, least[step:], least[:-step]), np.where(right, at[step:], at[:-step])
        size += step
    start, size = np.arange(len(at)), GRAM
    while size < run:
        more = _longer(size, window) - size
        at = np.where(2 * (at - start) > window - size, at - more, at)
        size += more
    keys = tx.hash_windows(words, size)[at].astype(np.int64)
    # a line repeated over and over stays in one part, until only equal windows are left
    change = np.concatenate([[True], (keys[1:] != keys[:-1]) | (run == window)])
    first = np.flatnonzero(change)
    return keys[first], first, np.append(first[1:], len(at)) + window - 1


def _key(words: np.ndarray) -> tuple[int, int]:
    """128-bit hash of a word sequence."""
    digest = hashlib.blake2b(words.tobytes(), digest_size=16).digest()
    return tuple(np.frombuffer(digest, np.int64).tolist())


def _words(data: np.ndarray | None) -> np.ndarray:
    return np.zeros(0, np.uint64) if data is None else tx.word_hashes(data)


def _describe(texts: pa.Array, window: int) -> dict:
    rows = [_words(x) for x in tx.byte_texts(texts)]
    keys = [_key(w) for w in rows]
    return {"size": [len(w) for w in rows], "text_a": [k[0] for k in keys], "text_b": [k[1] for k in keys],
            "anchors": [np.unique(_segments(w, window)[0]) for w in rows]}


SEGMENT = "doc_id bigint, anchor bigint, first int, key_a bigint, key_b bigint, words binary"


def _segment_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                      names=["doc_id", "anchor", "first", "key_a", "key_b", "words"])


def _cut_segments(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The segments of (doc_id, text, anchors) rows that belong to one of the row's anchors."""
    for batch in batches:
        for part in tx.clip(batch, 256):
            rows = []
            for doc, data, shared in zip(part.column(0).to_pylist(), tx.byte_texts(part.column(1)), part.column(2)):
                words = _words(data)
                anchors, first, end = _segments(words, window)
                short = words.astype(np.uint32)
                for k in np.flatnonzero(np.isin(anchors, shared.values.to_numpy())).tolist():
                    own = short[first[k]:end[k]]
                    rows.append((doc, int(anchors[k]), int(first[k]), *_key(own), own.tobytes()))
            if rows:
                yield _segment_rows(rows)


def _cut_parts(batches: Iterable[pa.RecordBatch], window: int, run: int) -> Iterator[pa.RecordBatch]:
    """Segments (doc_id, first, words) in parts dealt by runs of ``run`` words."""
    rows = []
    for batch in batches:
        for doc, start, data in zip(*(c.to_pylist() for c in batch.columns)):
            words = np.frombuffer(data, np.uint32)
            for key, first, end in zip(*(x.tolist() for x in _parts(words, window, run))):
                own = words[first:end]
                rows.append((doc, key, start + first, *_key(own), own.tobytes()))
                if len(rows) >= 4096:
                    yield _segment_rows(rows)
                    rows = []
    if rows:
        yield _segment_rows(rows)


def _deal(segments: DataFrame, window: int, index_words: int) -> DataFrame:
    """``segments``, with those of an anchor that has more words than one index holds cut into parts."""
    dealt, run = None, GRAM
    while run < window:
        sizes = segments.groupBy("anchor", "key_a", "key_b").agg(F.first(F.length("words") / 4).alias("_size"))
        large = checkpoint(sizes.groupBy("anchor").agg(F.sum("_size").alias("_size"), F.count(F.lit(1)).alias("_n"))
                           .where((F.col("_size") > index_words) & (F.col("_n") > 1)).select("anchor"))
        if large.isEmpty():
            break
        run = _longer(run, window)
        small = segments.join(large, "anchor", "left_anti").select(*segments.columns)
        dealt = small if dealt is None else dealt.unionByName(small)
        segments = checkpoint(segments.join(large, "anchor", "left_semi").select("doc_id", "first", "words")
                              .mapInArrow(partial(_cut_parts, window=window, run=run), SEGMENT))
    return segments if dealt is None else dealt.unionByName(segments)


def _look_up(batches: Iterable[pa.RecordBatch], window: int, index_words: int) -> Iterator[pa.RecordBatch]:
    """Earliest document of each window of the segments (anchor, key_a, key_b, owner, words)."""
    held, size, last = [], 0, None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= index_words and row[0] != last:
                yield _earliest(held, window)
                held, size = [], 0
            held.append(row)
            size, last = size + len(row[4]) // 4, row[0]
    if held:
        yield _earliest(held, window)


def _earliest(rows: list[tuple], window: int) -> pa.RecordBatch:
    """Runs of windows (first, last) of each segment with the same earliest document."""
    index = PassageIndex([np.frombuffer(r[4], np.uint32) for r in rows],
                         np.array([r[3] for r in rows], np.int64), window)
    found = index.earliest_owners()
    starts = np.append(0, index.ends[:-1] + 1)
    segment = np.repeat(np.arange(len(rows)), index.ends + 1 - starts)
    at = np.flatnonzero(found >= 0) if len(found) else found
    change = np.ones(len(at), bool)
    change[1:] = (found[at[1:]] != found[at[:-1]]) | (segment[at[1:]] != segment[at[:-1]])
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(at)) - 1
    own = segment[at[first]]
    keys = np.array([r[1:3] for r in rows], np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[own, 0]), pa.array(keys[own, 1]), pa.array((at[first] - starts[own]).astype(np.int32)),
         pa.array((at[last] - starts[own] + window).astype(np.int32)), pa.array(found[at[first]])],
        names=["key_a", "key_b", "from", "to", "earliest"])


def _remove(texts: pa.Array, spans: pa.Array, copies: pa.Array, window: int, keep_text: bool) -> dict:
    out = {"n_words": [], "n_removed": [], "kept_sha256": [], "_kept_text": []}
    for data, cuts, copy in zip(tx.byte_texts(texts), spans.to_pylist(), copies.to_pylist()):
        data = np.zeros(0, np.uint8) if data is None else data
        starts, ends = tx.word_bounds(data)
        kept = np.full(len(starts), not (copy and len(starts) >= window))
        for cut in cuts or ():
            kept[cut["from"]:cut["to"]] = False
        raw = data.tobytes()
        edges = np.flatnonzero(np.diff(kept, prepend=False, append=False)).reshape(-1, 2).tolist()
        runs = [raw[starts[a]:ends[b - 1]] for a, b in edges]
        words = b" ".join(w for r in runs for w in r.translate(_BLANKS).split(b" ") if w)
        out["n_words"].append(len(starts))
        out["n_removed"].append(int(len(starts) - kept.sum()))
        out["kept_sha256"].append(hashlib.sha256(words).hexdigest())
        if keep_text:
            out["_kept_text"].append((raw if kept.all() else b"\n".join(runs)).decode())
    return out


_BLANKS = bytes(32 if 9 <= c <= 13 else c for c in range(256))


def remove_repeated_passages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                             window: int = 50, keep_text: bool = True,
                             index_words: int = INDEX_WORDS) -> DataFrame:
    """``docs`` without the passages of ``window`` or more words that a smaller id's text also holds.

    Windows are judged on the texts as given. Added: ``n_words``, ``n_removed``
    and ``kept_sha256`` (of the kept words, joined by blanks). The text column
    holds what is left, or is dropped if ``keep_text`` is false; null texts
    become empty. Equal texts lose all but the first; rows without an id or
    with fewer words than ``window`` are left as they are. Rows that share an
    id count as one document. Added columns replace columns of the same name.
    ``index_words`` bounds what a task indexes at once and changes no result.
    """
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    described = checkpoint(tx.add_columns(
        source.where("doc_id is not null"), ["text"], partial(_describe, window=window),
        "size bigint, text_a bigint, text_b bigint, anchors array<bigint>", drop=["text"]))
    text_key = ["text_a", "text_b", "size"]
    long = described.where(F.col("size") >= window)
    firsts = long.groupBy(*text_key).agg(F.min("doc_id").alias("doc_id"), F.first("anchors").alias("anchors"))
    copies = (long.join(firsts.select(*text_key, F.col("doc_id").alias("_first")), text_key)
              .where("doc_id > _first").select("doc_id", F.lit(True).alias("copy")))
    anchors = firsts.select("doc_id", F.explode("anchors").alias("anchor"))
    shared = (anchors.groupBy("anchor")
              .agg(F.min("doc_id").alias("_a"), F.max("doc_id").alias("_b"))
              .where("_a < _b").select("anchor"))
    wanted = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    segments = _deal(checkpoint(source.join(wanted, "doc_id").select("doc_id", "text", "anchors").mapInArrow(
        partial(_cut_segments, window=window), SEGMENT)), window, index_words)
    distinct = (segments.groupBy("anchor", "key_a", "key_b")
                .agg(F.min("doc_id").alias("owner"), F.first("words").alias("words"))
                .repartition("anchor").sortWithinPartitions("anchor", "key_a", "key_b"))
    known = distinct.mapInArrow(partial(_look_up, window=window, index_words=index_words),
                                "key_a bigint, key_b bigint, `from` int, `to` int, earliest bigint")
    spans = (segments.drop("words", "anchor").join(known, ["key_a", "key_b"]).where("earliest < doc_id")
             .groupBy("doc_id").agg(F.collect_list(F.struct(
                 (F.col("from") + F.col("first")).alias("from"), (F.col("to") + F.col("first")).alias("to")))
                 .alias("_spans")))
    marks = spans.join(copies.distinct(), "doc_id", "full").withColumnRenamed("doc_id", "_id")
    joined = docs.join(marks, docs[f"`{doc_id}`"].cast("bigint") == marks["_id"], "left").drop("_id")
    fields = RESULT + (", _kept_text string" if keep_text else "")
    made = tx.add_columns(joined, [text, "_spans", "copy"], partial(_remove, window=window, keep_text=keep_text),
                          fields, drop=["_spans", "copy", text])
    return made.withColumnRenamed("_kept_text", text)
