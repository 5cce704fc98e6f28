"""Compressed token-id files: adaptive context mixing with a range coder.

Ids are cut into blocks that start from a fresh model and carry a checksum, so any
block can be read alone and damage stays in one block.  In a block, three predictors
share the probability of the next id: the id that last followed the previous two ids,
the id that last followed the previous one, and adaptive frequencies of id ranges.
How much each gets follows how often it was right.  The blocks of a segment are coded
side by side with numpy, one step of all blocks at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from grantlake.llm.text_arrays import text_buffer
from grantlake.llm.word_ids import default_vocabulary, worker_words

BLOCK_IDS = 2048
SEGMENT_BLOCKS = 1024
MAGIC = b"ids1"
MAX_ID = (1 << 16) - 2

_U = np.uint64
_TOTAL_BITS = 16
_CONTEXTS = 1024
_LEAST = 8             # share of 65536 that a symbol keeps when it is never used
_REFRESH = 32          # steps between two looks at the range frequencies

# Ids fall into ranges that double every four: the range is coded, the place in it
# is stored in plain bits.
_exponent = np.frexp(np.arange(1 << 16) + 4)[1].astype(np.int64) - 3
_RANGE = (_exponent * 4 + ((np.arange(1 << 16) + 4) >> _exponent) - 4).astype(np.int64)
N_RANGES = int(_RANGE[-1]) + 1
_FIRST = np.searchsorted(_RANGE, np.arange(N_RANGES)).astype(np.int64)
_WIDTH = _exponent[_FIRST]
_SYMBOLS = N_RANGES + 2


class _Mixture:
    """The shared model of coder and decoder for all blocks of a segment.

    A step codes one symbol: 0 if the guess from two ids is right, 1 if only the guess
    from one id is, else 2 plus the range of the id.
    """

    def __init__(self, blocks: int):
        self.rows = np.arange(blocks)
        self.base = self.rows * _CONTEXTS
        # Guesses are kept plus one: 0 stands for none.
        self.by_two, self.by_one = (np.zeros(blocks * _CONTEXTS, np.uint16) for _ in range(2))
        self.at_two, self.at_one = self.base, self.base
        # One row per symbol, so that a step reads the same symbol of all blocks side by side.
        self.counts = np.full(_SYMBOLS * blocks, 4, np.int64)
        # Where the symbols since the last look at the frequencies belong in the counts.
        self.coded: list[np.ndarray] = []
        self.before = np.zeros(blocks, np.int64)
        self._share()

    def _share(self) -> None:
        """Give each symbol its share of the probability, by how often it came so far."""
        if self.coded:
            self.counts += 24 * np.bincount(np.concatenate(self.coded), minlength=len(self.counts))
            self.coded.clear()
        sums = np.zeros((_SYMBOLS + 1, len(self.rows)), np.int64)
        # Row by row, which is many times faster than a cumulative sum across rows.
        for symbol, counts in enumerate(self.counts.reshape(_SYMBOLS, -1)):
            np.add(sums[symbol], counts, out=sums[symbol + 1])
        free = (1 << _TOTAL_BITS) - _LEAST * _SYMBOLS
        bounds = (sums * (free / sums[-1])).astype(np.int64) + _LEAST * np.arange(_SYMBOLS + 1)[:, None]
        self.bounds, self.inner = bounds.ravel().view(_U), bounds[1:-1].astype(np.uint16)

    def guess(self) -> tuple[np.ndarray, np.ndarray]:
        return self.by_two.take(self.at_two), self.by_one.take(self.at_one)

    def span(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the symbol's share of the probability."""
        at = symbol * len(self.rows) + self.rows
        self.coded.append(at)
        start = self.bounds.take(at)
        return start, self.bounds.take(at + len(self.rows)) - start

    def find(self, point: np.ndarray) -> np.ndarray:
        """The symbol whose share holds the point."""
        passed = self.inner <= point.astype(np.uint16)
        return np.add.reduce(passed.view(np.uint8), axis=0, dtype=np.uint8).astype(np.int64)

    def learn(self, ids: np.ndarray, kept: np.ndarray) -> None:
        self.by_two[self.at_two] = kept
        self.by_one[self.at_one] = kept
        self.at_two = self.base + ((ids * 5 + self.before * 1237) & _CONTEXTS - 1)
        self.at_one = self.base + (ids & _CONTEXTS - 1)
        self.before = ids
        if len(self.coded) == _REFRESH:
            self._share()


# The coder's interval: 48 bits, of which 16 leave as soon as it is narrower than 32.
_WHOLE, _NARROW, _REST = _U((1 << 48) - 1), _U(1 << 32), _U((1 << 32) - 1)
# What stays of the interval's start: all of it, or what is below the bits that leave.
_KEPT = np.array([(1 << 64) - 1, _REST], _U)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """The ids, each below 65535, in blocks of ``BLOCK_IDS``; the last may be shorter."""
    if len(ids) and ids.max() > MAX_ID:
        raise ValueError(f"ids over {MAX_ID} don't fit the format")
    blocks = -(-len(ids) // BLOCK_IDS)
    if not blocks:
        return []
    sizes = np.full(blocks, BLOCK_IDS)
    sizes[-1] = len(ids) - BLOCK_IDS * (blocks - 1)
    padded = np.zeros(blocks * BLOCK_IDS, np.int64)
    padded[:len(ids)] = ids
    steps = padded.reshape(blocks, BLOCK_IDS).T.copy()
    keeps, symbols = (steps + 1).astype(np.uint16), _RANGE[steps] + 2
    model = _Mixture(blocks)
    low, width = np.zeros(blocks, _U), np.full(blocks, _WHOLE)
    out = np.zeros((blocks, BLOCK_IDS + 3), np.uint32)
    places, firsts = out.ravel(), model.rows * out.shape[1]
    at = firsts.copy()

    for step in range(int(sizes.max())):
        kept = keeps[step]
        two, one = model.guess()
        symbol = symbols[step]
        symbol -= (one == kept) * (symbol - 1)
        symbol *= two != kept
        start, size = model.span(symbol)
        width >>= _U(_TOTAL_BITS)
        low += width * start
        width *= size
        # Every block writes its next 16 bits; only where they are final does it go on to the next place.
        narrow = width < _NARROW
        places[at] = low >> _U(32)
        at += narrow
        shift = narrow * _U(16)
        low &= _KEPT.take(narrow)
        low <<= shift
        width <<= shift
        model.learn(steps[step], kept)
    for _ in range(3):
        places[at] = low >> _U(32)
        at += 1
        low = (low & _REST) << _U(16)
    used = at - firsts
    # A word may have grown past 16 bits: what is over belongs to the word before it.
    while (over := out >> 16).any():
        out &= 0xFFFF
        out[:, :-1] += over[:, 1:]

    # The places inside the ranges, as plain bits in order.  Block by block, so that all arrays stay in the cache.
    ranged, words, result = (symbols > 1).T.copy(), out.astype("<u2"), []
    for block, (own, size) in enumerate(zip(padded.reshape(blocks, BLOCK_IDS), sizes.tolist())):
        own = own[:size][ranged[block, :size]]
        kinds = _RANGE[own]
        coded = words[block, :used[block]].tobytes()
        body = size.to_bytes(4, "little") + len(coded).to_bytes(4, "little") + coded + _pack(own - _FIRST[kinds], _WIDTH[kinds])
        result.append(MAGIC + zlib.crc32(body).to_bytes(4, "little") + body)
    return result


def _pack(values: np.ndarray, widths: np.ndarray) -> bytes:
    """The lowest ``widths`` bits of the values in a row."""
    to = np.cumsum(widths)
    length = int(to[-1]) + 7 >> 3 if len(to) else 0
    at = to - widths
    # A value touches three bytes at most, and no bit twice, so bytes add up.  One without bits may start at the end.
    window, byte = values << (24 - widths - (at & 7)), at >> 3
    data = sum(np.bincount(byte + i, window >> (16 - 8 * i) & 255, length + 3) for i in range(3))
    return data[:length].astype(np.uint8).tobytes()


def decode_blocks(blocks: list[bytes]) -> np.ndarray:
    """The ids of consecutive blocks; a damaged block raises ``ValueError``."""
    if not blocks:
        return np.zeros(0, np.int64)
    for number, block in enumerate(blocks):
        if block[:4] != MAGIC or zlib.crc32(block[8:]) != int.from_bytes(block[4:8], "little"):
            raise ValueError(f"block {number} is damaged")
    sizes = np.array([int.from_bytes(block[8:12], "little") for block in blocks])
    coded = [int.from_bytes(block[12:16], "little") for block in blocks]
    # A block that is shorter than the others goes on with zeros, which nobody reads.
    words = np.zeros((len(blocks), int(sizes.max()) + 4), _U)
    for row, (block, size) in enumerate(zip(blocks, coded)):
        words[row, :size // 2] = np.frombuffer(block, "<u2", size // 2, 16)
    model = _Mixture(len(blocks))
    width, read = np.full(len(blocks), _WHOLE), model.rows * words.shape[1] + 3
    # How far the coded number lies above the start of the interval.
    above = words[:, 0] << _U(32) | words[:, 1] << _U(16) | words[:, 2]
    ids = np.zeros((int(sizes.max()), len(blocks)), np.int64)
    # Three bytes of the plain bits from each byte on, so that a place is one look-up.
    bits = np.frombuffer(b"".join(block[16 + size:] + bytes(3) for block, size in zip(blocks, coded)) + bytes(2), np.uint8).astype(np.int32)
    windows = bits[:-2] << 16 | bits[1:-1] << 8 | bits[2:]
    ends = np.cumsum([8 * (len(block) - 13 - size) for block, size in zip(blocks, coded)])
    cursor, last = np.concatenate([[0], ends[:-1]]), ends - 8
    # By symbol; the two guesses need no plain bits.
    first, wide_of = (np.concatenate([[0, 0], table]) for table in (_FIRST + 1, _WIDTH))

    for step in range(len(ids)):
        two, one = model.guess()
        width >>= _U(_TOTAL_BITS)
        symbol = model.find(np.minimum(above // width, _U((1 << _TOTAL_BITS) - 1)))
        wide = wide_of.take(symbol)
        place = windows.take(np.minimum(cursor, last) >> 3) >> (24 - wide - (cursor & 7)) & (1 << wide) - 1
        kept = np.concatenate([two, one, first.take(symbol) + place]).take(np.minimum(symbol, 2) * len(blocks) + model.rows)
        start, size = model.span(symbol)
        cursor += wide
        above -= width * start
        width *= size
        narrow = width < _NARROW
        shift = narrow * _U(16)
        above <<= shift
        above |= words.take(read) * narrow
        read += narrow
        width <<= shift
        now = ids[step]
        np.subtract(kept, 1, out=now)
        model.learn(now, kept.astype(np.uint16))
    return np.concatenate([ids[:size, block] for block, size in enumerate(sizes.tolist())])


SEGMENTS = T.StructType([
    T.StructField("shard", T.IntegerType()), T.StructField("segment", T.IntegerType()),
    T.StructField("doc_ids", T.ArrayType(T.LongType())), T.StructField("doc_tokens", T.ArrayType(T.LongType())),
    T.StructField("blocks", T.ArrayType(T.BinaryType()))])


def write_token_files(documents: DataFrame, path: str, end_id: int = 2, vocabulary: str | None = None,
                      shards: int | None = None) -> None:
    """Write the ids of all documents in ascending doc_id order, each closed by ``end_id``.

    A file row is a segment: whole documents, their ids and lengths, and the coded
    blocks.  Shard numbers rise with doc_id.  Rows with equal doc_id are ordered by text.
    """
    spark = documents.sparkSession
    words_path = vocabulary or default_vocabulary()
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    arrow, end = to_arrow_schema(SEGMENTS), int(end_id).to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, segment = worker_words(words_path), TaskContext.get().partitionId(), 0
        doc_ids, texts, held = [], [], 0

        def close() -> pa.RecordBatch:
            blocks = encode_blocks(np.frombuffer(b"".join(texts), "<u4"))
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "segment": segment, "doc_ids": doc_ids,
                "doc_tokens": [len(ids) // 4 for ids in texts], "blocks": blocks}], schema=arrow)

        for batch in batches:
            offsets, data = text_buffer(batch.column("text"))
            data = data.tobytes()
            for doc_id, at, to in zip(batch.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                ids = b"".join(words.words(data[at:to])) + end
                if texts and held + len(ids) > 4 * BLOCK_IDS * SEGMENT_BLOCKS:
                    yield close()
                    doc_ids, texts, held, segment = [], [], 0, segment + 1
                doc_ids.append(doc_id)
                texts.append(ids)
                held += len(ids)
        if texts:
            yield close()

    ordered = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, SEGMENTS).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Decode token files: one row per document.

    ``start`` is the number of ids of all documents before it, ``n_tokens`` includes the
    end id, ``ids_crc32`` is the checksum of the ids as little-endian 32-bit integers.
    With ``with_ids`` the ``ids`` come too.  Empty files give no rows.
    """
    files = spark.read.schema(SEGMENTS).parquet(path)
    sizes = files.select("shard", "segment", F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    # One number per shard: as many as the files were written with.
    per_shard = sorted((row.shard, row.n) for row in sizes.groupBy("shard").agg(F.sum("n").alias("n")).collect())
    shard_starts, total = {}, 0
    for shard, n in per_shard:
        shard_starts[shard] = total
        total += n
    before = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "segment", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("in_shard"))
    schema = T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids_crc32", T.LongType()),
        *([T.StructField("ids", T.ArrayType(T.LongType()))] if with_ids else [])])
    located = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("segment", T.IntegerType()), *schema])
    arrow = to_arrow_schema(located)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, segment, doc_ids, lengths, blocks = (column[row].as_py() for column in batch.columns)
                ids = decode_blocks(blocks)
                data = ids.astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                begins = ends - lengths
                columns = [[shard] * len(doc_ids), [segment] * len(doc_ids), doc_ids, begins + shard_starts[shard], lengths,
                           [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]]
                if with_ids:
                    columns.append([ids[a:b] for a, b in zip(begins.tolist(), ends.tolist())])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    decoded = files.mapInArrow(read, located)
    return decoded.join(F.broadcast(starts) if len(per_shard) < 10_000 else starts, ["shard", "segment"]) \
        .withColumn("start", F.col("start") + F.col("in_shard")).select(*schema.names)
