"""Phrases whose words occur together more often than their parts would by chance.

A phrase is never more frequent than its words, so only frequent words are looked
at. They are numbered, and from each one on, the next frequent words up to the
length of the longest phrase make one row. Once these rows are sorted, those that
start with the same phrase are neighbours, so phrases of all lengths are counted
exactly from one row a word. Only phrases found frequent are written out as text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimstar.llm.shared import checkpoint
from dimstar.llm.text import LOWER, byte_texts, clip

LONGEST = 5
#: Language of texts that have none.
UNKNOWN = "und"

#: Words of a shard, which bounds a task's memory.
SHARD_WORDS = 2_000_000
#: Texts that are split at a time, and rows that a task hands to Spark at a time.
TEXTS = 64
BATCH = 65_536

_SPLIT = np.zeros(256, bool)
_SPLIT[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_SPLIT
_WORD[[0x20, 0x09]] = False

#: Numbers of a phrase's words, from 1; 0 where it is shorter.
_NUMBERS = [f"word_{k}" for k in range(1, LONGEST + 1)]


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and which of them follow the word before in the same piece."""
    held = [text for text in byte_texts(texts) if text is not None]
    data = LOWER[np.concatenate([*held, np.zeros(0, np.uint8)])]
    first = np.zeros(len(data) + 1, bool)
    first[np.cumsum([0, *map(len, held)])] = True
    inside = _WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    starts = np.flatnonzero(starts)
    pieces = np.cumsum(_SPLIT[data] | first[:-1], dtype=np.int32)[starts]
    # without the bytes between them, each word ends where the next one starts
    letters = data[inside]
    bounds = np.append(np.cumsum(inside, dtype=np.int32)[starts] - 1, len(letters)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(letters))
    return words, np.diff(pieces, prepend=-1) == 0


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.ChunkedArray, np.ndarray]]:
    """The words of many texts of one language at a time."""
    held: dict[str, list] = defaultdict(list)

    def joined() -> Iterator[tuple[str, pa.ChunkedArray, np.ndarray]]:
        while held:
            lang, parts = held.popitem()
            yield lang, pa.chunked_array([words for words, _ in parts], pa.string()), np.concatenate([f for _, f in parts])

    size = 0
    for batch in batches:
        for lang in batch.column(1).unique().to_pylist():
            for texts in clip(batch.filter(pc.equal(batch.column(1), lang)), TEXTS):
                held[lang].append(_split(texts.column(0)))
                size += len(held[lang][-1][0])
                if size >= SHARD_WORDS:
                    yield from joined()
                    size = 0
    yield from joined()


def _map(docs: DataFrame, work: Callable[[str, pa.ChunkedArray, np.ndarray], Iterator[dict]], fields: str) -> DataFrame:
    schema = StructType.fromDDL(fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            for rows in work(*shard):
                yield from pa.table(rows).select(arrow.names).cast(arrow).to_batches(BATCH)

    return docs.mapInArrow(run, schema)


def _count_words(docs: DataFrame, support: int) -> DataFrame:
    """(lang, word, f) of the words that occur ``support`` times or more; a NULL word counts all of its language."""
    def count(lang: str, words: pa.ChunkedArray, _: np.ndarray) -> Iterator[dict]:
        found = words.value_counts()
        yield {"lang": pa.repeat(lang, len(found) + 1), "word": pa.concat_arrays([found.field(0), pa.nulls(1, pa.string())]),
               "f": np.append(found.field(1), len(words))}

    return (_map(docs, count, "lang string, word string, f bigint").groupBy("lang", "word").agg(F.sum("f").alias("f"))
            .where(F.col("word").isNull() | (F.col("f") >= support)))


def _pack(numbers: list[np.ndarray], bits: int) -> dict[str, np.ndarray]:
    """``LONGEST`` numbers of ``bits`` bits in as few 64-bit columns as hold them, to be sorted from the last column to the first.

    The first numbers come last, next to the count: there, what sorted rows have in common compresses best.
    """
    fit = 63 // bits
    return {f"words_{at}": reduce(lambda packed, number: packed << bits | number, numbers[at:at + fit], np.int64(0))
            for at in reversed(range(0, LONGEST, fit))}


def _unpack(columns: list[np.ndarray], bits: int) -> list[np.ndarray]:
    numbers: list[np.ndarray] = []
    for column in reversed(columns):
        held = min(63 // bits, LONGEST - len(numbers))
        numbers += [column >> bits * k & (1 << bits) - 1 for k in reversed(range(held))]
    return numbers


def _runs(docs: DataFrame, vocabulary: Broadcast, bits: int) -> DataFrame:
    """From each frequent word on, up to ``LONGEST`` frequent words in a row; at most one row for each word of the texts."""
    def count(lang: str, words: pa.ChunkedArray, follows: np.ndarray) -> Iterator[dict]:
        own = pc.equal(vocabulary.value["lang"], lang)
        known = np.append(np.flatnonzero(own) + 1, 0).astype(np.int32)
        at = pc.index_in(words, vocabulary.value["word"].filter(own)).fill_null(len(known) - 1)
        run = [known[at.to_numpy()]]
        joined = np.append(run[0] * follows, np.zeros(LONGEST, np.int32))
        for k in range(1, LONGEST):
            run.append(joined[k:k + len(words)] * (run[-1] > 0))
        packed = _pack([number[run[1] > 0] for number in run], bits)
        order = np.lexsort(list(packed.values()))
        packed = {name: column[order] for name, column in packed.items()}
        first = np.ones(len(order), bool)
        first[1:] = np.any([column[1:] != column[:-1] for column in packed.values()], axis=0)
        first = np.flatnonzero(first)
        yield {**{name: column[first] for name, column in packed.items()}, "f": np.diff(first, append=len(order))}

    names = _pack([np.zeros(0, np.int64)] * LONGEST, bits)
    return _map(docs, count, ", ".join(f"{name} bigint" for name in [*names, "f"]))


def _frequent_starts(runs: DataFrame, bits: int, support: int) -> DataFrame:
    """Phrases of two words or more that ``support`` runs or more start with.

    Runs that start alike are neighbours once sorted, wherever Spark parts them, so a
    very frequent phrase is spread over tasks. Phrases at the ends of a batch may go on
    in the next one; only their counts are added up afterwards.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            *columns, f = (column.to_numpy() for column in batch.columns)
            numbers = _unpack(columns, bits)
            first = np.ones(len(f), bool)
            first[1:] = numbers[0][1:] != numbers[0][:-1]
            for size, newest in enumerate(numbers[1:], 2):
                first[1:] |= newest[1:] != newest[:-1]
                at = np.flatnonzero(first)
                total = np.add.reduceat(f, at)
                kept = total >= support
                kept[[0, -1]] = True
                kept &= newest[at] > 0
                at, total = at[kept], total[kept]
                yield pa.record_batch([*(number[at] for number in numbers[:size]),
                                       *[np.zeros_like(total)] * (LONGEST - size), total], names=[*_NUMBERS, "f"])

    return (runs.orderBy(*runs.columns[-2::-1]).mapInArrow(count, ", ".join(f"{name} bigint" for name in [*_NUMBERS, "f"]))
            .groupBy(*_NUMBERS).agg(F.sum("f").alias("f")).where(F.col("f") >= support))


def _write_out(phrases: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """(lang, phrase, size, f) of phrases given by the numbers of their words."""
    schema = StructType.fromDDL("lang string, phrase string, size int, f bigint")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *numbers, f = (column.to_numpy() for column in batch.columns)
            words = [vocabulary.value["word"].take(pa.array(n - 1, mask=n == 0)).combine_chunks() for n in numbers]
            yield from pa.table({
                "lang": vocabulary.value["lang"].take(pa.array(numbers[0] - 1)),
                "phrase": pc.binary_join_element_wise(*words, " ", null_handling="skip"),
                "size": np.sum([n > 0 for n in numbers], axis=0), "f": f}).cast(arrow).to_batches()

    return phrases.select(*_NUMBERS, "f").mapInArrow(run, schema)


def frequent_phrases(docs: DataFrame, words: DataFrame, support: int) -> DataFrame:
    """Phrases of one to five words that occur ``support`` times or more, exactly counted per language."""
    single = words.where("word IS NOT NULL")
    plain = pa.schema({"lang": pa.string(), "word": pa.string()})
    listed = single.select("lang", "word").toArrow().cast(plain).combine_chunks()
    vocabulary, bits = docs.sparkSession.sparkContext.broadcast(listed), max(1, len(listed).bit_length())
    longer = _frequent_starts(_runs(docs, vocabulary, bits), bits, support)
    return (single.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "f")
            .union(_write_out(longer, vocabulary)))


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Each phrase of two words or more at its lowest-scoring cut."""
    parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("f"))
    cuts = (phrases.where("size > 1").select("lang", "phrase", F.col("f").alias("a"), "size",
                                             F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)")))
    left = parts.select("lang", F.col("part").alias("first"), F.col("f").alias("l"))
    right = parts.select("lang", F.col("part").alias("rest"), F.col("f").alias("r"))
    # products of two counts pass 64 bits
    a, n, left_count, right_count = (F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r"))
    cuts = (cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(words, "lang")
            .withColumn("above", a * n * 1000).withColumn("below", left_count * right_count)
            .withColumn("score", F.expr("above div below")))
    return (cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def _never_alone(phrases: DataFrame) -> DataFrame:
    """Phrases that occur only inside one longer frequent phrase.

    If a much longer phrase is as frequent, so is each one between, so it is enough to look one word ahead.
    """
    inner = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    return (phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("f").alias("a"))
            .distinct())


def _first_per_language(rows: DataFrame, size: int, slices: int = 64) -> DataFrame:
    """The best ``size`` rows of each language, first of each slice of it, so no task sorts a whole language."""
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(slices)))
    for keys in (["lang", "slice"], ["lang"]):
        window = Window.partitionBy(*keys).orderBy(*order)
        sliced = sliced.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= size)
    return sliced.drop("slice")


def find_collocations(docs: DataFrame, *, support: int = 100, top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of two to five words of each language whose parts belong together most.

    ``docs`` has text and lang. A-Z is lower-cased, texts are split at
    ``.,;:!?`` and line ends, and words are parted by spaces and tabs. A phrase
    needs ``support`` occurrences. It is scored by its weakest cut: 1000 * a * n / (l * r),
    rounded down, with the counts a of the phrase, l and r of both parts and n
    of all words of the language; of equal cuts the first counts. Phrases that
    occur only inside one longer frequent phrase are left out. Equal scores are
    ordered by a, then by the phrase. Returned are lang, rank, phrase, a, l, r, n and score.

    A NULL or empty text has no words, texts without a language belong to
    ``und``, and repeated rows count each time. Other columns are ignored.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    words = checkpoint(_count_words(docs, support))
    phrases = checkpoint(frequent_phrases(docs, words, support))
    totals = words.where("word IS NULL").select("lang", F.col("f").alias("n"))
    free = _scored(phrases, totals).join(_never_alone(phrases), ["lang", "phrase", "a"], "left_anti")
    return _first_per_language(free, top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
