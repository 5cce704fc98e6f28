"""Groups spelling variants: rare words beside a frequent word that differs in one letter.

A word is taken as the multiset of its letters, a binary vector in which the k-th
occurrence of a letter is one dimension.  One inserted or deleted letter changes one
dimension, one replaced letter two.  The dimensions are dealt over parts, so vectors that
near agree wholly outside one or two parts.  A signature is made for each way to leave
these out; near words share one, and the pairs that share one are compared exactly.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from grantlake.llm.text_arrays import list_array, mix
from grantlake.sinks.intermediate import save

WORD = r"[A-Za-zÀ-ÿ]+"
# More parts make signatures stricter but more numerous: one for each part and each pair of parts.
PARTS = 8


def text_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """One row per word of each text: ``doc_id`` and ``word``, a run of Latin letters with A-Z lower-cased."""
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))
    # For words of ASCII letters alone, the quicker function means the same.
    ascii_only = F.octet_length("word") == F.char_length("word")
    return runs.withColumn("word", F.when(ascii_only, F.lower("word")).otherwise(
        F.translate("word", string.ascii_uppercase, string.ascii_lowercase)))


def group_spellings(words: DataFrame, least_length: int = 6, least_count: int = 5, dominance: int = 5) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has one row per occurrence, in column ``word``; other columns don't matter, nulls
    are left out.  Shorter and rarer words than the parameters ask for are left out too.  ``n_near``
    counts the words at edit distance one.  ``form`` is the most frequent of them (the first in
    code-point order among equals) if it occurs at least ``dominance`` times as often, else null.
    ``root`` is the end of the chain of forms that starts at the word.
    """
    if dominance < 2:
        raise ValueError("dominance must be at least 2, else forms could lead in a circle")
    counted = words.groupBy("word").agg(F.count("*").alias("n")).where((F.col("n") >= least_count) & (F.char_length("word") >= least_length))
    signed = save(with_signatures(counted), "spellings")
    near = near_words(signed).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form"))).alias("best"))
    found = signed.select("word", "n").join(near, "word", "left")
    follows = -F.col("best.minus_n") >= dominance * F.col("n")
    found = save(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(follows, F.col("best.form")).alias("form"),
                              F.when(follows, -F.col("best.minus_n")).alias("form_n")), "forms")
    roots = follow_forms(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_words(signed: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words at edit distance one, in both directions."""
    entries = signed.select("word", "n", "letters", F.explode("signatures").alias("signature"))
    a, b = entries.alias("a"), entries.alias("b")
    # Words with the same letters differ in none or several places, never in one.
    pairs = a.join(b, "signature").where("a.letters < b.letters and levenshtein(a.word, b.word, 1) = 1")
    pairs = pairs.select(F.struct("a.word", "a.n").alias("x"), F.struct("b.word", "b.n").alias("y")).distinct()
    both = pairs.select(F.explode(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))).alias("p"))
    return both.select(F.col("p.x.word").alias("word"), F.col("p.y.word").alias("near"), F.col("p.y.n").alias("near_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form on its way; each step doubles the way covered."""
    links = forms.select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        links = save(links.join(further, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "roots")
        if links.where("moved").isEmpty():
            return links.drop("moved")


def with_signatures(words: DataFrame) -> DataFrame:
    """Add ``letters``, a hash of the word's letters in any order, and its ``signatures``."""
    schema = T.StructType([*words.schema, T.StructField("letters", T.LongType()), T.StructField("signatures", T.ArrayType(T.LongType()))])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, signatures = sign(batch.column("word").to_pylist())
            lists = list_array(signatures.reshape(-1).view(np.int64), np.arange(len(signatures) + 1) * signatures.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(letters.view(np.int64)), lists], schema=arrow)

    return words.mapInArrow(run, schema)


def sign(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word's letters, and one row of signatures per word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    row = np.repeat(np.arange(len(words)), lengths)
    letter = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    # The how-manieth occurrence of the letter in its word this is.
    together = np.sort((row << 21) | letter)
    first = np.flatnonzero(np.append(True, together[1:] != together[:-1])[:len(together)])
    occurrence = np.arange(len(together)) - np.repeat(first, np.diff(np.append(first, len(together))))
    dimension = mix((((together & 0x1FFFFF) << 32) | occurrence).astype(np.uint64) + np.uint64(1))
    sums = np.zeros((len(words), PARTS), np.uint64)
    np.add.at(sums, (together >> 21, (dimension >> np.uint64(40)) % np.uint64(PARTS)), dimension)
    total = sums.sum(axis=1)
    # A replaced letter leaves the length as it is, so words that differ in two parts must be equally long.
    size = mix(lengths.astype(np.uint64))
    pairs = list(combinations(range(PARTS), 2))
    without_two = [total - sums[:, i] - sums[:, j] + size + mix(np.uint64([i * PARTS + j + 1])) for i, j in pairs]
    without_one = [total - sums[:, i] + mix(np.uint64([(i + 1) << 32])) for i in range(PARTS)]
    return total, np.stack([*without_two, *without_one], axis=1)
