"""Pack documents into fixed-length training sequences with as little padding as possible.

The plan needs only how many pieces there are of each length, at most ``capacity``
numbers, so it stays small at any corpus size.  Pieces then look up their place by
their rank among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from grantlake.sinks.intermediate import save
from grantlake.llm.text_arrays import as_array, map_texts, text_buffer
from grantlake.llm.word_ids import WordIds, default_vocabulary, worker_words

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()), T.StructField("ids", T.BinaryType()),
    T.StructField("task", T.IntegerType()), T.StructField("place", T.LongType())])


def cut_pieces(documents: DataFrame, capacity: int, end_id: int, vocabulary: str, with_ids: bool) -> DataFrame:
    """Encode documents, close each with ``end_id`` and cut those over ``capacity``.

    ``place`` counts the pieces of one length within a task.
    """
    end = int(end_id).to_bytes(4, "little")

    def compute(part: pa.RecordBatch, state: tuple[WordIds, Counter]) -> dict:
        words, placed = state
        offsets, data = text_buffer(part.column("text"))
        data, task = data.tobytes(), TaskContext.get().partitionId()
        rows = []
        for doc_id, at, to in zip(part.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
            ids = b"".join(words.words(data[at:to])) + end
            for piece, first in enumerate(range(0, len(ids), 4 * capacity)):
                own = ids[first:first + 4 * capacity]
                length = len(own) // 4
                rows.append((doc_id, piece, first // 4, length, zlib.crc32(own), own if with_ids else None,
                             task, placed[length]))
                placed[length] += 1
        return dict(zip(PIECES.names, zip(*rows)))

    return map_texts(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), PIECES, compute,
                     start=lambda: (worker_words(vocabulary), Counter()))


def _complement(gap: int, free: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap`` exactly, the longest first."""
    if free[gap]:
        return (gap,)
    pair = _pair(gap, free)
    if pair:
        return pair
    for first in np.flatnonzero(free[:gap])[::-1].tolist():
        if 3 * first < gap:
            return None
        free[first] -= 1
        pair = _pair(gap - first, free, first)
        free[first] += 1
        if pair:
            return (first, *pair)
    return None


def _pair(gap: int, free: np.ndarray, most: int | None = None) -> tuple[int, int] | None:
    short = np.arange(1, gap // 2 + 1)
    fits = np.minimum(free[short], free[gap - short])
    if gap % 2 == 0 and gap:
        fits[-1] = free[gap // 2] // 2
    if most:
        fits[gap - short > most] = 0
    if not len(fits) or not fits.any():
        return None
    best = int(np.argmax(fits)) + 1
    return gap - best, best


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how often to use each, so that all pieces are placed.

    The longest open length sets a gap.  Lengths whose single, pair or triple sum is
    exactly the gap fill it as often as they are available.  Where no sum is exact,
    the longest length that fits goes in and the rest of the gap is looked up anew.
    """
    free = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        free[length] = count
    plan = []
    for longest in range(capacity, 0, -1):
        while free[longest]:
            chosen, gap = [longest], capacity - longest
            left = free.copy()
            left[longest] -= 1
            while gap:
                exact = _complement(gap, left)
                if exact is None:
                    fitting = np.flatnonzero(left[:gap + 1])
                    exact = (int(fitting[-1]),) if len(fitting) else ()
                for length in exact:
                    left[length] -= 1
                chosen += exact
                gap -= sum(exact)
                if not exact:
                    break
            times = min(int(free[length]) // uses for length, uses in Counter(chosen).items())
            for length in chosen:
                free[length] -= times
            plan.append((tuple(chosen), times))
    return plan


def pack_documents(documents: DataFrame, capacity: int = 2048, end_id: int = 0, vocabulary: str | None = None,
                   with_ids: bool = False) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence,
    and with ``with_ids`` the piece's ``ids`` as little-endian 32-bit integers.  A null
    or empty text is one piece that holds only the end token.  Rows with equal doc_id
    are packed one by one.  Other input columns are ignored.  An empty table gives no rows.
    """
    pieces = save(cut_pieces(documents, capacity, end_id, vocabulary or default_vocabulary(), with_ids), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    counts = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}

    # For each length, runs of ranks that share a place in consecutive sequences.
    places: dict[int, list[tuple[int, int, int]]] = {length: [] for length in counts}
    used, sequence = Counter(), 0
    for lengths, times in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            places[length].append((used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    runs = {length: np.array(rows, np.int64).T for length, rows in places.items()}

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    ranked = pieces.join(per_task, ["length", "task"]).select(*columns, (F.col("place") + F.col("earlier")).alias("rank"))
    schema = T.StructType([*(PIECES[name] for name in columns), T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    arrow = to_arrow_schema(schema)

    def locate(batches):
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            found = np.zeros((2, len(length)), np.int64)
            for value in np.unique(length).tolist():
                rows = np.flatnonzero(length == value)
                first, sequences, offsets = runs[value]
                at = np.searchsorted(first, rank[rows], side="right") - 1
                found[0, rows] = sequences[at] + rank[rows] - first[at]
                found[1, rows] = offsets[at]
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in columns] + [as_array(values, pa.int64()) for values in found], schema=arrow)

    return ranked.mapInArrow(locate, schema)
