"""Keep one copy of each line that repeats across a corpus, small changes included.

Lines get MinHash signatures over their character shingles.  Lines that share a band of
the signature are all compared, first by signature and then by exact Jaccard similarity,
and union-find joins the pairs.  The first line of a component, by document and position, stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlake.llm.links import bounded, bucket_links
from grantlake.llm.ngram_join import compare_blocks
from grantlake.llm.text_arrays import LETTER_OR_DIGIT, NOT_SPACE, find_words, hash_spans, map_texts, mix, text_buffer
from grantlake.operators.components import connected_components
from grantlake.sinks.intermediate import save

SHINGLE_BYTES = 8
# Twelve bands of five: lines of similarity 0.8 meet with probability 0.99, of 0.9 always.
BANDS, BAND_ROWS = 12, 5
# Signatures of short lines stray from the similarity by up to this much.
MARGIN = 0.3
_EMPTY = np.uint64((1 << 64) - 1)

LINES = T.StructType([
    T.StructField("doc_key", T.LongType()), T.StructField("doc_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.LongType()), T.StructField("signature", T.BinaryType())])


def _shingles(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one integer."""
    padded = np.concatenate([data, np.zeros(SHINGLE_BYTES, np.uint8)])
    return np.ndarray(len(data), "<u8", padded.tobytes(), strides=(1,))


def _line_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all lines of a column, and where each line's start."""
    offsets, data = text_buffer(column)
    counts = np.maximum(np.diff(offsets) - SHINGLE_BYTES + 1, 1)
    rows = np.concatenate([[0], np.cumsum(counts)])
    return _shingles(data)[np.arange(rows[-1]) + np.repeat(offsets[:-1] - rows[:-1], counts)], rows


def signatures(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One-permutation MinHash of each span's shingles, a byte a bin; empty bins take the value of a later one."""
    bins = BANDS * BAND_ROWS
    counts = np.maximum(ends - starts - SHINGLE_BYTES + 1, 1)
    owner = np.repeat(np.arange(len(starts)), counts)
    at = np.arange(len(owner)) + np.repeat(starts - (np.cumsum(counts) - counts), counts)
    hashes = mix(_shingles(data)[at])
    found = np.full(len(starts) * bins, _EMPTY)
    np.minimum.at(found, owner * bins + (hashes >> np.uint64(40)).astype(np.int64) % bins, hashes & np.uint64((1 << 40) - 1))
    found = found.reshape(-1, bins)
    filled = found.copy()
    for step in range(1, bins):
        gaps = filled == _EMPTY
        if not gaps.any():
            break
        moved = np.roll(found, -step, axis=1)
        filled[gaps] = np.where(moved[gaps] == _EMPTY, _EMPTY, moved[gaps] + np.uint64(step << 40))
    return (mix(filled) >> np.uint64(56)).astype(np.uint8)


def _line_table(documents: DataFrame, min_chars: int, min_words: int) -> DataFrame:
    """All lines with a letter or digit or of some length; short ones have no signature."""
    def compute(part: pa.RecordBatch) -> dict:
        offsets, data = text_buffer(part.column("text"))
        starts, ends, rows = find_words(offsets, data, data_lines)
        words, word_ends, _ = find_words(offsets, data, NOT_SPACE)
        # Lines are counted by the line breaks before them in their text.
        breaks = np.flatnonzero(data == 10)
        owner = np.repeat(np.arange(part.num_rows), np.diff(rows))
        number = np.searchsorted(breaks, starts) - np.searchsorted(breaks, offsets[owner])
        first, last = np.searchsorted(words, starts), np.searchsorted(words, ends)
        filled = np.flatnonzero(last > first)
        if not len(filled):
            return {name: [] for name in LINES.names}
        owner, number, first, last = owner[filled], number[filled], first[filled], last[filled]
        # Space around a line doesn't count.
        starts, ends = words[first], word_ends[last - 1]
        count = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[np.stack([starts, ends])], axis=0)[0]
        long = (count((data & 0xC0) != 0x80) >= min_chars) | (last - first >= min_words)
        # Short lines of signs alone, such as brackets and rules, are structure.
        kept = np.flatnonzero(long | (count(LETTER_OR_DIGIT[data]) > 0))
        starts, ends, owner, number, long = starts[kept], ends[kept], owner[kept], number[kept], long[kept]
        signed = np.full(len(kept), None, object)
        signed[long] = [row.tobytes() for row in signatures(data, starts[long], ends[long])]
        picked = {name: part.column(name).take(pa.array(owner)) for name in ("doc_key", "doc_id")}
        return picked | {"line_no": number, "line": hash_spans(data, starts, ends).view(np.int64),
                         "signature": signed}

    data_lines = np.ones(256, bool)
    data_lines[10] = False
    return map_texts(documents, LINES, compute)


def find_repeated_lines(documents: DataFrame, similarity: float = 0.8, min_chars: int = 20, min_words: int = 5,
                        min_documents: int = 10) -> DataFrame:
    """``doc_key`` and the numbers (from 0) of the ``repeated`` lines of each document that has any."""
    lines = save(_line_table(documents, min_chars, min_words), "lines")
    place = F.struct("doc_id", "doc_key", "line_no")
    distinct = save(lines.where("signature is not null").groupBy("line").agg(
        F.min(place).alias("first"), F.count("*").alias("n"), F.first("signature").alias("signature")), "distinct-lines")
    pairs = bucket_links(distinct.select(F.col("line").alias("member"), "signature"), BANDS, BAND_ROWS, BAND_ROWS, similarity - MARGIN)
    groups = connected_components(pairs)

    wanted = save(distinct.join(groups, distinct.line == groups.node).select("root", "line", "first.doc_key", "first.line_no"), "wanted-lines")
    texts = documents.join(bounded(wanted.groupBy("doc_key").agg(F.collect_list(F.struct("line_no", "line", "root")).alias("wanted"))), "doc_key")
    texts = texts.select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("one")).select(
        "one.root", F.col("one.line").alias("words"),
        F.regexp_replace(F.get("lines", F.col("one.line_no")), r"^[ \t\r\x0B\f]+|[ \t\r\x0B\f]+$", "").alias("text"))
    texts = save(texts.dropDuplicates(["words"]), "line-texts")
    found = save(compare_blocks(texts, _line_shingles, similarity), "line-links")
    groups = connected_components(found.where("b is not null").select("a", "b"))

    # The first place of a component is that of its first line.
    grouped = distinct.join(groups.withColumnRenamed("node", "line"), "line").select("line", "root", "first")
    firsts = grouped.groupBy("root").agg(F.min("first").alias("keep"))
    grouped = grouped.join(firsts, "root").select("line", "keep")
    keep = distinct.where("n > 1").select("line", F.col("first").alias("keep")).join(grouped.select("line"), "line", "left_anti").union(grouped)
    short = lines.where("signature is null").groupBy("line").agg(F.min(place).alias("keep"), F.count_distinct("doc_key").alias("n"))
    keep = keep.union(short.where(F.col("n") >= min_documents).select("line", "keep"))
    repeated = lines.select("line", "doc_key", "line_no").join(keep, "line").where(
        "doc_key != keep.doc_key or line_no != keep.line_no")
    return repeated.groupBy("doc_key").agg(F.collect_set("line_no").alias("repeated"))


def remove_repeated_lines(documents: DataFrame, similarity: float = 0.8, min_chars: int = 20, min_words: int = 5,
                          min_documents: int = 10) -> DataFrame:
    """Take repeated lines out of the texts; adds ``removed_lines``, their numbers from 0.

    Lines end at a line feed.  A line of fewer than ``min_chars`` characters and ``min_words``
    words says little on its own: it goes only as an exact copy of a line that at least
    ``min_documents`` documents have, and stays when it has no letter or digit.  Null and empty texts stay as they are.  Rows that
    are equal in doc_id and text count as one document and stay alike.  An input column
    ``removed_lines`` is replaced.
    """
    columns = [name for name in documents.columns if name.lower() != "removed_lines"]
    key = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keyed = documents.select(key.alias("doc_key"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    repeated = find_repeated_lines(keyed, similarity, min_chars, min_words, min_documents)
    # The one-element array lets the text be split once for all its lines.
    rest = F.transform(F.array(F.split("_text", "\n", -1)), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_removed")), lambda i: F.get(lines, i)), "\n"))
    text = F.when(F.col("_removed").isNull(), F.col("_text")).otherwise(F.get(rest, F.lit(0)))
    joined = documents.select(F.struct(*columns).alias("_row"), F.col("text").alias("_text"), key.alias("doc_key")).join(
        repeated.withColumnRenamed("repeated", "_removed"), "doc_key", "left")
    return joined.select(*(text.alias(name) if name == "text" else F.col("_row")[name].alias(name) for name in columns),
                         F.coalesce(F.array_sort("_removed"), F.array().cast("array<int>")).alias("removed_lines"))
