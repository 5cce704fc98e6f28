"""Finds the names of a large dictionary in texts.

Names and texts are compared word by word.  Every task gets a bitmap of fixed size that
marks the hashes of all names.  Runs of words whose hash isn't marked are no names; only
the few others are joined with the dictionary, so neither the dictionary's size nor the
length of the texts matters to a task's memory.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from grantlake.operators.joins import join_dimension
from grantlake.sinks.intermediate import save

# Runs inside Python workers; ship by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")
# Bits of the bitmap: two megabytes.  Few runs pass by chance up to some millions of names.
BITS = 1 << 24
_STEP = np.uint64(0x9E3779B97F4A7C15)

NAMES = T.StructType([T.StructField("name", T.StringType()), T.StructField("n_words", T.IntegerType()), T.StructField("bit", T.LongType())])


def find_words(text: str | None) -> list[str]:
    """The runs of letters, combining marks and digits in NFKC, lower-cased."""
    return WORD.findall(unicodedata.normalize("NFKC", text or "").lower())


@lru_cache(maxsize=200_000)
def _hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word)


def run_bits(words: list[str], longest: int) -> list[np.ndarray]:
    """For each run length up to ``longest`` the bit (from 1) of the run that starts at each word."""
    hashes = np.fromiter(map(_hash, words), np.uint64, len(words))
    runs, found = np.zeros(len(words), np.uint64), []
    for length in range(1, min(longest, len(words)) + 1):
        runs = runs[:len(words) - length + 1] * _STEP + hashes[length - 1:]
        found.append((runs >> np.uint64(40)).astype(np.int64) % BITS + 1)
    return found


def known_names(names: DataFrame, least_words: int) -> DataFrame:
    """The different names of a one-column table as single-spaced words, with their length and bit."""
    arrow = to_arrow_schema(NAMES)

    def run(batches):
        for batch in batches:
            found = [words for words in map(find_words, batch.column(0).to_pylist()) if len(words) >= least_words]
            bits = [int(run_bits(words, len(words))[-1][0]) for words in found]
            yield pa.RecordBatch.from_arrays([pa.array(map(" ".join, found), pa.string()), pa.array(map(len, found), pa.int32()), pa.array(bits, pa.int64())], schema=arrow)

    return names.distinct().mapInArrow(run, NAMES).distinct()


def find_names(texts: DataFrame, names: DataFrame, least_words: int = 2) -> DataFrame:
    """The names mentioned in each text, with ``name`` and ``n_mentions`` beside the columns that identify it.

    ``texts`` has a column ``text``; its other columns identify a text, and rows that are equal in
    them are counted together.  A text is read from its first word on: the longest name that starts
    at a word is a mention, and reading goes on after it.  Names of fewer words than
    ``least_words`` are left out.
    """
    known = save(known_names(names, least_words), "known-names")
    bitmap = np.zeros(BITS, bool)
    marked = known.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    for bucket, bits in marked.collect():
        part = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little").astype(bool)
        bitmap[(bucket - 1) * len(part):bucket * len(part)] = part
    lengths = {row.n_words for row in known.select("n_words").distinct().collect()}
    keys = [field for field in texts.schema if field.name != "text"]
    numbered = texts.withColumn("_text", F.monotonically_increasing_id())
    schema = T.StructType([*keys, *(T.StructField(name, kind) for name, kind in (
        ("_text", T.LongType()), ("_from", T.IntegerType()), ("_to", T.IntegerType()), ("name", T.StringType())))])
    arrow, packed = to_arrow_schema(schema), np.packbits(bitmap)

    def run(batches):
        marks = np.unpackbits(packed).astype(bool)
        for batch in batches:
            row, start, end, name = [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                words = find_words(text)
                for length, bits in enumerate(run_bits(words, max(lengths, default=0)), 1):
                    if length in lengths:
                        for at in np.flatnonzero(marks[bits - 1]).tolist():
                            row.append(i)
                            start.append(at)
                            end.append(at + length)
                            name.append(" ".join(words[at:at + length]))
            taken = batch.take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays([*(taken.column(field.name) for field in keys), taken.column("_text"), pa.array(start, pa.int32()),
                                              pa.array(end, pa.int32()), pa.array(name, pa.string())], schema=arrow)

    found = join_dimension(numbered.mapInArrow(run, schema), known.select("name"), "name", "left_semi")
    identity = [field.name for field in keys]
    places = found.groupBy(*identity, "_text").agg(F.sort_array(F.collect_list(F.struct("_from", (-F.col("_to")).alias("minus_to"), "name"))).alias("places"))
    # Of the names at one place the longest comes first; those that start inside a mention are skipped.
    nothing = F.struct(F.lit(0).alias("free"), F.array().cast("array<string>").alias("names"))
    mentions = F.aggregate("places", nothing, lambda read, place: F.when(
        place["_from"] >= read["free"], F.struct((-place["minus_to"]).alias("free"), F.array_append(read["names"], place["name"]).alias("names"))).otherwise(read))
    return places.select(*identity, F.explode(mentions["names"]).alias("name")).groupBy(*identity, "name").agg(F.count("*").alias("n_mentions"))
