"""Personal identifiers in texts: known forms, and others that stand where known ones usually stand.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
They are the seeds: words that nearly always come before them are patterns,
what else follows a pattern is believed to be such an identifier too, and
these beliefs support further patterns, over a few rounds on Spark.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstar.llm.hash_filter import build_filter, passes
from dimstar.llm.shared import checkpoint
from dimstar.llm.text import ALPHANUMERIC, LOWER, add_columns, byte_texts, hash_windows, word_bounds, word_hashes

KINDS = ("email", "ip", "card", "phone")

#: Different identifiers that a pattern needs, the share of its places that hold one, and rounds of learning.
LEAST_SEEDS = 5
CONFIDENCE = 0.5
ROUNDS = 3
#: Words before an identifier that make up a pattern.
CONTEXTS = (1, 2)

_DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a match never starts inside a run of digits, so no run is tried twice
_IP = re.compile(rb"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(rb"(?<![0-9A-Za-z])[0-9](?:[\x20()./-]{0,2}[0-9])+(?![0-9A-Za-z])")
_AT = re.compile(rb"@|\x20?[\[(]at[\])]\x20?")
_HOST = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*")
_NOT_DIGIT = bytes(set(range(256)) - set(b"0123456789"))

_LOCAL = np.zeros(256, bool)
_LOCAL[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"]] = True

Span = tuple[int, int]


def _addresses(text: bytes, data: np.ndarray, at: re.Pattern[bytes], host: re.Pattern[bytes]) -> Iterator[Span]:
    """Runs of local-part characters before each match of ``at`` that a host follows, from left to right."""
    signs = list(at.finditer(text))
    if not signs:
        return
    outside = np.flatnonzero(~_LOCAL[data])
    end = 0
    for sign in signs:
        before = int(np.searchsorted(outside, sign.start()))
        start = max(end, int(outside[before - 1]) + 1 if before else 0)
        found = host.match(text, sign.end()) if start < sign.start() else None
        if found:
            end = found.end()
            yield start, end


def _luhn(digits: bytes) -> bool:
    doubled = sum(sum(divmod(2 * (d - 48), 10)) for d in digits[-2::-2])
    return (doubled + sum(d - 48 for d in digits[::-2])) % 10 == 0


def _known_forms(text: bytes, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) in bytes of the identifiers that their form gives away."""
    for start, end in _addresses(text, data, re.compile(b"@"), _DOMAIN):
        yield start, 0, end
    for found in _IP.finditer(text):
        parts = [part.lstrip(b"0") for part in found.group().split(b".")]
        if all(len(part) < 4 and int(part or b"0") < 256 for part in parts):
            yield found.start(), 1, found.end()
    for found in _CARD.finditer(text):
        digits = found.group().translate(None, _NOT_DIGIT)
        if 12 <= len(digits) <= 19 and _luhn(digits):
            yield found.start(), 2, found.end()
    for found in _PHONE.finditer(text):
        if 9 <= len(found.group().translate(None, _NOT_DIGIT)) <= 15:
            yield found.start(), 3, found.end()


def _other_forms(text: bytes, data: np.ndarray) -> Iterator[Span]:
    """Numbers of six digits or more, and names at a host, however written."""
    for found in _NUMBER.finditer(text):
        if len(found.group().translate(None, _NOT_DIGIT)) >= 6:
            yield found.span()
    yield from _addresses(text, data, _AT, _HOST)


def _instance(value: bytes) -> int:
    """Hash of an identifier that is the same for all ways to write it."""
    at = _AT.search(value)
    plain = value.lower().replace(at.group(), b"@") if at else value.translate(None, _NOT_DIGIT)
    return int.from_bytes(hashlib.blake2b(plain, digest_size=8).digest(), signed=True)


def _mentions(data: np.ndarray) -> list[dict]:
    text = data.tobytes()
    found = sorted(_known_forms(text, data))
    ends = np.maximum.accumulate([end for _, _, end in found]) if found else np.zeros(0, int)
    starts = np.array([start for start, _, _ in found], int)
    for start, end in _other_forms(text, data):
        before = int(np.searchsorted(starts, end))  # known forms that begin before this one ends
        if not before or ends[before - 1] <= start:
            found.append((start, -1, end))
    if not found:
        return []
    lower = LOWER[data]
    hashes, words_end = word_hashes(lower, ALPHANUMERIC), word_bounds(lower, ALPHANUMERIC)[1]
    windows = {size: hash_windows(hashes, size).view(np.int64) for size in CONTEXTS}
    point = np.cumsum((data & 0xC0) != 0x80)  # code points up to and including each byte
    rows = []
    for start, kind, end in found:
        words = int(np.searchsorted(words_end, start, side="right"))
        rows.append({"start": int(point[start]) - 1, "kind": kind, "end": int(point[end - 1]),
                     "instance": _instance(text[start:end]),
                     "contexts": [int(windows[size][words - size]) for size in CONTEXTS if words >= size]})
    return rows


def _find_mentions(texts: pa.Array) -> dict[str, list]:
    return {"mentions": [[] if data is None else _mentions(data) for data in byte_texts(texts)]}


def _context_totals(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """How often each of the contexts occurs in all texts, whatever follows."""
    known = texts.sparkSession.sparkContext.broadcast(build_filter(contexts))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data in byte_texts(batch.column(0)):
                if data is not None:
                    hashes = word_hashes(LOWER[data], ALPHANUMERIC)
                    for size in CONTEXTS:
                        windows = hash_windows(hashes, size)
                        found.append(windows[passes(known.value, windows)])
            if found:
                context, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_pydict({"context": context.view(np.int64), "total": n})

    return (texts.mapInArrow(count, "context bigint, total bigint").groupBy("context").agg(F.sum("total").alias("total"))
            .join(contexts, "context", "left_semi"))


def _patterns(texts: DataFrame, mentions: DataFrame, seeds: int, confidence: float, rounds: int) -> DataFrame:
    """Contexts that announce an identifier: (context, kind, confidence)."""
    edges = (mentions.select("instance", "kind", F.explode("contexts").alias("context"))
             .groupBy("context", "instance").agg(F.count(F.lit(1)).alias("n"), F.max("kind").alias("kind")))
    # most contexts are chance words before a single identifier and can never become patterns
    promising = checkpoint(edges.groupBy("context").agg(F.count_if(F.col("kind") >= 0).alias("seeds"))
                           .where(F.col("seeds") >= seeds).select("context"))
    edges = checkpoint(edges.join(promising, "context"))
    totals = checkpoint(_context_totals(texts, promising)) if not promising.isEmpty() else \
        promising.withColumn("total", F.lit(0).cast("bigint"))
    known = seeded = edges.where("kind >= 0").select("instance", "kind", F.lit(1.0).alias("belief")).distinct()
    links = edges.select("context", "instance", "n")
    for last in [False] * (rounds - 1) + [True]:
        patterns = (links.join(known, "instance").groupBy("context", "kind")
                    .agg(F.sum(F.col("n") * F.col("belief")).alias("hits"), F.sum("belief").alias("support"))
                    .join(totals, "context").withColumn("confidence", F.least(F.lit(1.0), F.col("hits") / F.col("total")))
                    .where((F.col("support") >= seeds) & (F.col("confidence") >= confidence))
                    .select("context", "kind", "confidence"))
        patterns = checkpoint(patterns)
        if not last:
            believed = (links.join(patterns, "context").groupBy("instance", "kind")
                        .agg((1 - F.product(1 - F.col("confidence"))).alias("belief")))
            known = seeded.union(believed).groupBy("instance", "kind").agg(F.max("belief").alias("belief"))
    return patterns


def find_personal_data(docs: DataFrame, *, seeds: int = LEAST_SEEDS, confidence: float = CONFIDENCE,
                       rounds: int = ROUNDS) -> DataFrame:
    """Identifiers in each text, by their form and by learned patterns.

    Adds ``known`` and ``learned``, arrays of (start, kind, end) in code points,
    ``kind`` being a position in ``KINDS``. A pattern is the word or the two
    words before an identifier. It counts once ``seeds`` different
    identifiers of a kind followed it, and if at least ``confidence`` of all its
    places in the corpus hold one. Learned are numbers of six digits or more,
    and names at a host, that follow a pattern and overlap no known identifier.

    A NULL or empty text has none, and repeated rows are read each on its own.
    ``text`` is left out of the result; other columns stay, except those named
    like a new one, which are replaced.
    """
    span = "array<struct<start:int,kind:int,end:int>>"
    others = docs.drop("known", "learned", "_row", "mentions")
    found = checkpoint(
        add_columns(others, ["text"], _find_mentions, "mentions array<struct<start:int,kind:int,end:int,"
                    "instance:bigint,contexts:array<bigint>>>", drop=["text"])
        .withColumn("_row", F.monotonically_increasing_id()))
    mentions = found.select("_row", F.inline("mentions"))
    patterns = _patterns(docs.select("text"), mentions, seeds, confidence, rounds)
    learned = (mentions.where("kind < 0").select("_row", "start", "end", F.explode("contexts").alias("context"))
               .join(patterns, "context").groupBy("_row", "start", "end")
               .agg(F.max(F.struct("confidence", (-F.col("kind")).alias("kind")))["kind"].alias("kind"))
               .groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("start", (-F.col("kind")).alias("kind"), "end")))
                                    .alias("learned")))
    known = F.expr("transform(filter(mentions, m -> m.kind >= 0), m -> struct(m.start, m.kind, m.end))")
    return (found.withColumn("known", F.sort_array(known.cast(span))).join(learned, "_row", "left")
            .withColumn("learned", F.coalesce(F.col("learned").cast(span), F.array().cast(span)))
            .drop("_row", "mentions"))


def spans_text(column: str | Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
