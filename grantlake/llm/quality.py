"""Judge documents by how far their make-up departs from their language's.

Each text has two histograms: kinds of characters, and common words against all
others.  The references are the summed histograms of all documents of a language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlake.llm.text_arrays import NOT_SPACE, find_words, hash_spans, map_texts, text_buffer, with_columns_schema

# Frequent function words of English, German, Spanish and French.
COMMON_WORDS = """a al an and are as at au aus avec be but by con dans das de del dem den der des die du ein eine el en
es est et for from für has have he i il in is ist it la las le les lo los mit no not of on or par pas para por pour que qui
se sich sie sind son su sur that the this to un una und une von was which with y you zu""".split()

# Kinds of bytes: lower case, upper case, digit, white space, everyday punctuation,
# brackets and quotes, other symbols, control characters, non-ASCII.
_KIND = np.full(256, 6, np.int64)
_KIND[0x61:0x7B], _KIND[0x41:0x5B], _KIND[0x30:0x3A], _KIND[:0x20], _KIND[0x80:] = 0, 1, 2, 7, 8
_KIND[[0x20, *range(0x09, 0x0E)]] = 3
_KIND[list(b".,;:!?-")] = 4
_KIND[list(b"()[]'\"")] = 5
N_KINDS = 9
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_PUNCTUATION = b".,;:!?()[]'\""


def _common_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(COMMON_WORDS).encode(), np.uint8)
    starts, ends, _ = find_words(np.array([0, len(data)]), data, NOT_SPACE)
    return np.sort(hash_spans(data, starts, ends))


_COMMON = _common_hashes()
N_BINS = N_KINDS + len(_COMMON) + 1
# Beyond this length word distances hardly shrink further.
MAX_SCALED_WORDS = 4096
# The least spread of a language's distances as a share of their median: a few documents may agree by chance.
MIN_SPREAD = 0.2


def _histograms(offsets: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Per row: bytes of each kind, then uses of each common word, then other words."""
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    kinds = np.bincount(owner * N_KINDS + _KIND[data], minlength=n * N_KINDS).reshape(n, N_KINDS)
    # Common words are found with punctuation around them taken off.
    edge = np.zeros(256, bool)
    edge[list(_PUNCTUATION)] = True
    starts = starts + edge[data[starts]]
    ends = np.maximum(ends - edge[data[ends - 1]], starts)
    hashes = hash_spans(data, starts, ends, fold_case=True)
    at = np.minimum(np.searchsorted(_COMMON, hashes), len(_COMMON) - 1)
    at = np.where(_COMMON[at] == hashes, at, len(_COMMON))
    owner = np.repeat(np.arange(n), np.diff(rows))
    words = np.bincount(owner * (len(_COMMON) + 1) + at, minlength=n * (len(_COMMON) + 1))
    return np.concatenate([kinds, words.reshape(n, -1)], axis=1)


def _distance(own: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row to its reference, from 0 to 1."""
    p = own / np.maximum(own.sum(axis=1, keepdims=True), 1)
    q = reference / np.maximum(reference.sum(axis=1, keepdims=True), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.clip(parts.sum(axis=1) / 2, 0, 1))


def language_references(documents: DataFrame) -> dict[str | None, list[int]]:
    """Summed histograms of all documents, per language and, under None, of all together."""
    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("bins", T.ArrayType(T.LongType()))])

    def compute(part: pa.RecordBatch) -> dict:
        offsets, data = text_buffer(part.column("text"))
        sums = _histograms(offsets, data, *find_words(offsets, data, NOT_SPACE))
        langs, codes = np.unique(np.array([lang or "" for lang in part.column("lang").to_pylist()], object).astype(str), return_inverse=True)
        return {"lang": langs.tolist(), "bins": [sums[codes == code].sum(axis=0) for code in range(len(langs))]}

    rows = map_texts(documents.select(F.col("lang").cast("string"), F.col("text").cast("string")), schema, compute)
    bins = [F.sum(F.get("bins", F.lit(i))).alias(f"b{i}") for i in range(N_BINS)]
    found = {row[0]: list(row[1:]) for row in rows.groupBy("lang").agg(*bins).collect()}
    found[None] = [sum(values) for values in zip(*found.values())] if found else [0] * N_BINS
    return found


def _scaled(distances: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Word distances made comparable: by chance alone they shrink with the root of a text's length."""
    return distances * np.sqrt(np.minimum(n_words, MAX_SCALED_WORDS))


def word_limits(documents: DataFrame, references: dict[str | None, list[int]], spreads: float, min_words: int) -> dict[str | None, float]:
    """The largest usual scaled word distance of each language, from the spread of its own documents.

    The spread is taken below the median, where poor documents don't widen it.
    """
    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("distance", T.DoubleType())])

    def compute(part: pa.RecordBatch) -> dict:
        offsets, data = text_buffer(part.column("text"))
        starts, ends, rows = find_words(offsets, data, NOT_SPACE)
        own = _histograms(offsets, data, starts, ends, rows)[:, N_KINDS:]
        langs = [lang or None for lang in part.column("lang").to_pylist()]
        reference = np.array([references.get(lang, references[None]) for lang in langs], float)[:, N_KINDS:]
        long = np.flatnonzero(np.diff(rows) >= min_words)
        return {"lang": [langs[i] for i in long], "distance": _scaled(_distance(own, reference), np.diff(rows))[long]}

    rows = map_texts(documents.select(F.col("lang").cast("string"), F.col("text").cast("string")), schema, compute)
    found = rows.groupBy("lang").agg(F.percentile_approx("distance", [0.25, 0.5]).alias("q")).collect()
    # A quarter of a normal distribution lies 0.6745 deviations below its median.
    return {row.lang: row.q[1] + spreads * max((row.q[1] - row.q[0]) / 0.6745, MIN_SPREAD * row.q[1]) for row in found}


def judge_quality(documents: DataFrame, max_kind_distance: float = 0.3, max_word_spreads: float = 3.0,
                  min_characters: int = 200, min_words: int = 100) -> DataFrame:
    """Add text counts, both distances to the language's reference and a verdict.

    Words are separated by ASCII white space.  Adds ``n_words``, ``word_chars`` (characters
    in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in three-word windows that occur at least twice),
    ``kind_distance``, ``word_distance`` and ``typical``.  The limit for words follows from how
    far the documents of a language usually are from its reference.  A text under the minimum length for
    a histogram isn't judged by it: too few characters or words say nothing.  A null or
    unknown language uses the reference of all documents.  A null or empty text has no
    words and counts as typical.  Input columns with these names are replaced.
    """
    references = language_references(documents)
    limits = word_limits(documents, references, max_word_spreads, min_words)
    kept, schema = with_columns_schema(documents, [
        *(T.StructField(name, T.LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        T.StructField("kind_distance", T.DoubleType()), T.StructField("word_distance", T.DoubleType()),
        T.StructField("typical", T.BooleanType())])

    def compute(part: pa.RecordBatch) -> dict:
        offsets, data = text_buffer(part.column("text"))
        starts, ends, rows = find_words(offsets, data, NOT_SPACE)
        counts = {"n_words": np.diff(rows)}
        sums = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])
        counts["word_chars"] = sums(NOT_SPACE[data] & ((data & 0xC0) != 0x80))
        counts["n_symbols"] = sums(_SYMBOL[data])
        counts["n_dup_lines"] = _repeated_lines(data.tobytes(), offsets)
        counts["n_repeat_words"] = _repeated_words(hash_spans(data, starts, ends), rows)
        own = _histograms(offsets, data, starts, ends, rows)
        langs = [str(lang) if lang is not None else None for lang in part.column("lang").to_pylist()]
        reference = np.array([references.get(lang or None, references[None]) for lang in langs], float)
        kinds = _distance(own[:, :N_KINDS], reference[:, :N_KINDS])
        words = _distance(own[:, N_KINDS:], reference[:, N_KINDS:])
        odd = (np.diff(offsets) >= min_characters) & (kinds > max_kind_distance)
        limit = np.array([limits.get(lang or None, np.inf) for lang in langs])
        odd |= (counts["n_words"] >= min_words) & (_scaled(words, counts["n_words"]) > limit)
        return {name: part.column(name) for name in kept} | counts | {
            "kind_distance": kinds, "word_distance": words, "typical": ~odd}

    return map_texts(documents, schema, compute)


def _repeated_lines(data: bytes, offsets: np.ndarray) -> list[int]:
    found = []
    for at, to in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        lines = [line for line in data[at:to].split(b"\n") if line.strip(b" \t\r\v\f")]
        found.append(len(lines) - len(set(lines)))
    return found


def _repeated_words(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Per row, the words covered by three-word windows that occur twice or more in it."""
    n = len(hashes)
    covered = np.zeros(n + 1, bool)
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    if n >= 3:
        first = np.flatnonzero(owner[:-2] == owner[2:])
        # Words become small numbers, so that a window and its row are told apart exactly.
        words, codes = np.unique(hashes, return_inverse=True)
        pairs, codes2 = np.unique(codes[first] * len(words) + codes[first + 1], return_inverse=True)
        triples, codes3 = np.unique(codes2 * len(words) + codes[first + 2], return_inverse=True)
        windows = codes3 * len(rows) + owner[first]
        _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
        repeated = first[counts[inverse] > 1]
        for shift in range(3):
            covered[repeated + shift] = True
    return np.diff(np.concatenate([[0], np.cumsum(covered)])[rows])
