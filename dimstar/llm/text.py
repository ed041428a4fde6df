"""Words of UTF-8 texts as numpy arrays, for functions that run on Arrow batches.

A text is a byte array; a word is a run of bytes of one class, so no text is
decoded and no Python object is made per word. Words are compared by 64-bit
hashes computed for all words of a text at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

_random = np.random.Generator(np.random.PCG64(20240229))
_LETTER = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}

#: Byte classes: words parted by ASCII white space, and runs of digits, a-z and non-ASCII letters.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def byte_texts(column: pa.Array) -> Iterator[np.ndarray | None]:
    """Each text of a string column as its UTF-8 bytes, without copying; None for null."""
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].tolist()
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    nulls = column.is_null().to_pylist() if column.null_count else None
    for i in range(len(column)):
        yield None if nulls and nulls[i] else data[bounds[i]:bounds[i + 1]]


def word_bounds(data: np.ndarray, inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word, a word being a run of bytes of the class ``inside``."""
    member = np.zeros(len(data) + 2, bool)
    np.take(inside, data, out=member[1:-1])
    edges = np.flatnonzero(member[1:] != member[:-1])
    return edges[::2], edges[1::2]


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(1 << max(16, (n - 1).bit_length()), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table, out=table)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them serves as a hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; equal spans have equal hashes in all texts."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_UNBASE, len(data))[starts])


def word_hashes(data: np.ndarray, inside: np.ndarray = NOT_SPACE) -> np.ndarray:
    return hash_spans(data, *word_bounds(data, inside))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; empty if there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:k + n]
    return mix(total)


def clip(table: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``rows`` rows, which bounds what a function holds at once."""
    for start in range(0, table.num_rows, rows):
        yield table.slice(start, rows)


def add_columns(docs: DataFrame, inputs: Sequence[str], compute: Callable[..., dict],
                fields: str, *, drop: Sequence[str] = (), rows: int = 512) -> DataFrame:
    """``docs``, less the columns in ``drop``, with those ``compute`` makes from the input columns.

    ``compute`` gets a slice of each input column and returns lists or arrays by
    column name. New columns replace columns of the same name.
    """
    new = T.StructType.fromDDL(fields)
    kept = [f for f in docs.schema.fields if f.name not in [*new.names, *drop]]
    schema = T.StructType([*kept, *new.fields])
    arrow = to_arrow_schema(new)
    names = [f.name for f in kept]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in clip(batch, rows):
                columns = part.columns
                made = compute(*columns[len(names):])
                yield pa.RecordBatch.from_arrays(
                    columns[:len(names)] + [pa.array(made[f.name], f.type) for f in arrow],
                    names=[*names, *arrow.names])

    return docs.select(*[docs[f"`{n}`"] for n in names],
                       *[docs[f"`{c}`"].alias(f"_input_{i}") for i, c in enumerate(inputs)]
                       ).mapInArrow(run, schema)
