"""Word and character work on Arrow text columns, vectorised over whole batches.

A text column is one byte buffer with row offsets.  Words are found and hashed on
that buffer with numpy, so no Python object exists per word.  A word's hash depends
on its bytes alone: it is the same in every task and every run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Texts are handled in slices of about this size, so that a task's arrays stay
# small however many rows an Arrow batch has.  A longer text is a slice of its own.
SLICE_BYTES = 1 << 17

_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    member = np.zeros(256, bool)
    for low, high in ranges:
        member[low:high + 1] = True
    return member


# Bytes that belong to words: everything but ASCII white space, or only ASCII
# letters and digits and all bytes of non-ASCII characters.
NOT_SPACE = ~_byte_set((0x09, 0x0D), (0x20, 0x20))
LETTER_OR_DIGIT = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_CODES = np.random.RandomState(20).randint(0, 1 << 62, 256).astype(np.uint64) * np.uint64(4) + np.uint64(1)
# The same codes with A-Z read as a-z.
_FOLDED = _CODES.copy()
_FOLDED[0x41:0x5B] = _CODES[0x61:0x7B]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, 4 * SLICE_BYTES)
        for name, base in (("up", _STEP), ("down", _UNSTEP)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row offsets and the UTF-8 bytes of a text column; null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def find_words(offsets: np.ndarray, data: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every maximal run of ``member`` bytes, and per row its first word's index.

    Words never cross from one row into the next.  The third array has one more
    element than there are rows.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = member[data]
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    cuts = offsets[1:-1]
    cuts = cuts[cuts < len(data)]
    opens[cuts] = inside[cuts]
    closes = inside[:-1] & ~inside[1:]
    before = cuts[cuts > 0] - 1
    closes[before] = inside[before]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _CODES)[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``limit`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


_kept: list = []


def kept_in_worker(make: Callable) -> Callable:
    """Call ``make`` once per Python worker, which Spark uses for many tasks, and keep what it returns.

    A task of ``map_texts`` that starts nothing frees it, so that it doesn't take memory from other steps.
    """
    cached = lru_cache(maxsize=1)(make)
    _kept.append(cached)
    return cached


def map_texts(frame: DataFrame, schema: T.StructType, compute: Callable[[pa.RecordBatch], dict], text: str = "text",
              start: Callable[[], object] | None = None) -> DataFrame:
    """Apply ``compute`` to slices of rows; it returns the columns of ``schema`` by name.

    With ``start``, each task calls it once and passes what it returns as the second
    argument of ``compute``: the place for models and caches.
    """
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = (start(),) if start else ()
        for cached in () if start else _kept:
            cached.cache_clear()
        for batch in batches:
            for part in slices(batch, text):
                columns = compute(part, *state)
                yield pa.RecordBatch.from_arrays(
                    [as_array(columns[field.name], field.type) for field in arrow], schema=arrow)

    return frame.mapInArrow(run, schema)


def as_array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if isinstance(values, pa.Array):
        return values if values.type == kind else values.cast(kind)
    return pa.array(values, kind)


def list_array(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """A list column over flat values with row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, kind))


def with_columns_schema(frame: DataFrame, added: list[T.StructField]) -> tuple[list[str], T.StructType]:
    """The input columns that stay beside ``added`` ones, and the schema of both.

    An input column with the name of an added one, whatever its case, is replaced.
    """
    names = {field.name.lower() for field in added}
    kept = [field for field in frame.schema if field.name.lower() not in names]
    return [field.name for field in kept], T.StructType([*kept, *added])
