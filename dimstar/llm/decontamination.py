"""Find passages of benchmark items in documents by Wu-Manber multi-pattern search.

Patterns are runs of words: every 13-word window of an item, or the whole item
if it is shorter. The search looks at the last two words of a possible match.
A shift table over hashed word pairs says how far the search may jump; where it
says zero, a table of patterns by their last pair selects candidates, which are
compared word by word. Texts are searched in many places at once, so that the
jumps are numpy operations.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dimstar.llm import text as tx

WINDOW = 13
#: Search positions per lane; each lane of a batch advances by its own jumps.
LANE = 192
#: Items are searched in blocks of at most so many words, which bounds the tables sent to tasks.
BLOCK_WORDS = 500_000
SHIFT_BITS = 18
RESULT = ("n_words bigint, n_hit bigint, n_items bigint, item_ids array<string>, "
          "items_sha256 string, contaminated boolean")
SPANS = "_spans array<struct<first: int, last: int, items: array<string>>>"


def _pairs(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    return tx.mix(before * np.uint64(0x9E3779B97F4A7C15) + last)


class PatternSet:
    """Search tables of all patterns of one length, as rows of word hashes."""

    def __init__(self, patterns: np.ndarray, owners: list[list[str]]):
        self.length = patterns.shape[1]
        tails = self._tail(patterns[:, -2] if self.length > 1 else None, patterns[:, -1])
        order = np.argsort(tails, kind="stable")
        self.patterns, self.owners = patterns[order], [owners[i] for i in order]
        self.tails, self.first = np.unique(tails[order], return_index=True)
        self.count = np.diff(self.first, append=len(order))
        # farthest safe jump for each pair that may end at the search position
        self.shift = np.full(1 << SHIFT_BITS, max(1, self.length - 1), np.int64)
        for end in range(1, self.length):
            pair = _pairs(patterns[:, end - 1], patterns[:, end])
            self.shift[pair >> np.uint64(64 - SHIFT_BITS)] = self.length - 1 - end
        if self.length == 1:
            self.shift[:] = 0

    @staticmethod
    def _tail(before: np.ndarray | None, last: np.ndarray) -> np.ndarray:
        return last if before is None else _pairs(before, last)

    def find(self, words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start of each occurrence and its pattern; ``begins``: where each word's text begins."""
        m = self.length
        at = np.arange(m - 1, len(words), LANE)
        stop = np.minimum(at + LANE, len(words))
        found_at, found = [], []
        while len(at):
            tail = self._tail(words[at - 1] if m > 1 else None, words[at])
            jump = self.shift[tail >> np.uint64(64 - SHIFT_BITS)]
            ready = np.flatnonzero((jump == 0) & (begins[at] <= at - m + 1))
            if len(ready):
                place = np.minimum(np.searchsorted(self.tails, tail[ready]), len(self.tails) - 1)
                same = self.tails[place] == tail[ready]
                ends, place = at[ready[same]], place[same]
                for k in range(int(self.count[place].max(initial=0))):
                    more = self.count[place] > k
                    ends, place = ends[more], place[more]
                    pattern = self.first[place] + k
                    equal = np.ones(len(ends), bool)
                    for j in range(m):
                        equal &= words[ends - m + 1 + j] == self.patterns[pattern, j]
                    found_at.append(ends[equal] - m + 1)
                    found.append(pattern[equal])
            at = at + np.maximum(jump, 1)
            live = at < stop
            at, stop = at[live], stop[live]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(found_at), np.concatenate(found)


def _words(data: np.ndarray | None) -> np.ndarray:
    if data is None:
        return np.zeros(0, np.uint64)
    return tx.word_hashes(tx.LOWER[data], tx.ALPHANUMERIC)


def pattern_sets(items: list[tuple[object, str | None]], window: int = WINDOW) -> list[PatternSet]:
    """Search tables for (item_id, text) rows, one for each pattern length."""
    owners: dict[bytes, set[str]] = defaultdict(set)
    for item_id, text in items:
        words = _words(np.frombuffer((text or "").encode(), np.uint8))
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            owners[words[i:i + size].tobytes()].add(str(item_id))
    by_length = defaultdict(list)
    for key in sorted(owners):
        by_length[len(key) // 8].append(key)
    return [PatternSet(np.frombuffer(b"".join(keys), np.uint64).reshape(-1, length),
                       [sorted(owners[k]) for k in keys])
            for length, keys in sorted(by_length.items())]


def _item_blocks(items: DataFrame, item_id: str, text: str):
    """The items in blocks of bounded size, streamed from the cluster one partition at a time."""
    block, size = [], 0
    known = items.where(items[item_id].isNotNull()).select(items[item_id], items[text])
    for row in known.toLocalIterator():
        block.append((row[0], row[1]))
        size += 1 + len(row[1] or "") // 2
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def _find_spans(texts: pa.Array, sets: list[PatternSet]) -> tuple[list[int], list[list[dict]]]:
    """Words of each text, and first word, last word and items of each occurrence in it."""
    words = [_words(x) for x in tx.byte_texts(texts)]
    sizes = np.array([len(w) for w in words], np.int64)
    starts = np.cumsum(sizes) - sizes
    every, text_of = np.concatenate(words), np.repeat(np.arange(len(words)), sizes)
    spans = [[] for _ in words]
    for s in sets:
        for at, pattern in zip(*(x.tolist() for x in s.find(every, starts[text_of]))):
            k = int(text_of[at])
            first = at - int(starts[k])
            spans[k].append({"first": first, "last": first + s.length - 1,
                             "items": s.owners[pattern]})
    return sizes.tolist(), spans


def _summary(size: int, spans: list[dict]) -> dict:
    hit = np.zeros(size, bool)
    for s in spans:
        hit[s["first"]:s["last"] + 1] = True
    items, n = sorted({i for s in spans for i in s["items"]}), int(hit.sum())
    return {"n_words": size, "n_hit": n, "n_items": len(items), "item_ids": items,
            "items_sha256": hashlib.sha256(",".join(items).encode()).hexdigest(),
            "contaminated": n > 0 and 20 * n >= size}


def _search(texts: pa.Array, *earlier: pa.Array, sets: list[PatternSet]) -> dict:
    """Occurrences of this block's patterns, after those that earlier blocks found."""
    spans = _find_spans(texts, sets)[1]
    for column in earlier:
        spans = [a + b for a, b in zip(column.to_pylist(), spans)]
    return {"_spans": spans}


def _search_last(texts: pa.Array, *earlier: pa.Array, sets: list[PatternSet]) -> dict:
    sizes, spans = _find_spans(texts, sets)
    for column in earlier:
        spans = [a + b for a, b in zip(column.to_pylist(), spans)]
    rows = [_summary(n, s) for n, s in zip(sizes, spans)]
    return {name: [r[name] for r in rows] for name in rows[0]}


def find_contamination(docs: DataFrame, items: DataFrame, *, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text",
                       window: int = WINDOW, keep_text: bool = True) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    Added: ``n_words``; ``n_hit``, words inside any occurrence; ``n_items``,
    ``item_ids`` and ``items_sha256``, the items found; ``contaminated``, true
    if at least 5 % of the words are hit. Texts that are null or without words
    have zero counts and are clean; items without words or id are never found;
    rows repeated in ``items`` count once. Added columns replace columns of the
    same name. Items beyond one block are searched in further passes over the
    texts, each with tables of bounded size.
    """
    blocks = _item_blocks(items, item_id, item_text)
    block, following, earlier = next(blocks), next(blocks, None), []
    while following is not None:
        search = partial(_search, sets=pattern_sets(block, window))
        docs = tx.add_columns(docs, [text, *earlier], search, SPANS)
        block, following, earlier = following, next(blocks, None), ["_spans"]
    search = partial(_search_last, sets=pattern_sets(block, window))
    return tx.add_columns(docs, [text, *earlier], search, RESULT,
                          drop=earlier if keep_text else [text, *earlier])
