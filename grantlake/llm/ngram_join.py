"""Find documents that share most of their word 5-grams.

A document's MinHash values form the labels of several prefix tries, the LSH forest.
The prefix that two documents must share is shortened until alike documents meet with
the wanted probability.  All documents with a common prefix are compared by their
labels, and the groups found that way exactly, both block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from grantlake.llm.links import bounded, bucket_links, unite
from grantlake.llm.text_arrays import LETTER_OR_DIGIT, find_words, hash_spans, map_texts, mix, slices, text_buffer
from grantlake.operators.components import PAIRS, connected_components
from grantlake.sinks.intermediate import save

TREES, DEPTH = 16, 8
# Texts of one block, and their size in bytes unless one alone is longer; two blocks are compared in one step.
BLOCK, BLOCK_BYTES = 128, 1 << 21
# Estimates from 128 values of 8 bits stray from the similarity by 0.15 once in ten thousand.
MARGIN = 0.17

_random = np.random.RandomState(11)
_FACTORS = _random.randint(0, 1 << 31, TREES * DEPTH).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _random.randint(0, 1 << 31, TREES * DEPTH).astype(np.uint32)


def prefix_depth(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """Shorten the common prefix until documents of this similarity meet in some tree with probability ``recall``."""
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def word_shingles(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words, and per row where its runs start.

    A text of fewer words, but not none, has one shorter run.
    """
    offsets, data = text_buffer(column)
    starts, ends, rows = find_words(offsets, data, LETTER_OR_DIGIT)
    words = np.concatenate([hash_spans(data, starts, ends, fold_case=True), np.zeros(n, np.uint64)])
    counts = np.diff(rows)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    at = np.arange(runs.sum()) + np.repeat(rows[:-1] - (np.cumsum(runs) - runs), runs)
    left = np.repeat(rows[1:], runs) - at
    hashes = np.zeros(len(at), np.uint64)
    for i in range(n):
        hashes = mix(hashes + np.where(left > i, words[at + i], np.uint64(0)) + np.uint64(1))
    return hashes, np.concatenate([[0], np.cumsum(runs)])


TEXTS = T.StructType([T.StructField("doc_key", T.LongType()), T.StructField("doc_id", T.LongType()),
                      T.StructField("words", T.LongType()), T.StructField("labels", T.BinaryType())])


def _sign(documents: DataFrame, n: int) -> DataFrame:
    """Per document a hash of its set of shingles (null without words) and its trie labels."""
    def compute(part: pa.RecordBatch) -> dict:
        hashes, rows = word_shingles(part.column("text"), n)
        filled = np.flatnonzero(np.diff(rows))
        labels, sets = [None] * part.num_rows, [None] * part.num_rows
        if len(filled):
            small = (hashes >> np.uint64(32)).astype(np.uint32)
            values = np.empty((len(filled), TREES * DEPTH), np.uint32)
            for i, (factor, mask) in enumerate(zip(_FACTORS, _MASKS)):
                values[:, i] = np.minimum.reduceat((small ^ mask) * factor, rows[filled])
            values = ((values ^ (values >> 15)) * np.uint32(0x9E3779B1)) >> np.uint32(24)
            for row, own in zip(filled.tolist(), values.astype(np.uint8)):
                labels[row] = own.tobytes()
                distinct = np.unique(hashes[rows[row]:rows[row + 1]])
                sets[row] = int(mix(distinct + np.uint64(len(distinct))).sum(dtype=np.uint64).view(np.int64))
        return {"doc_key": part.column("doc_key"), "doc_id": part.column("doc_id"), "words": sets, "labels": labels}

    return map_texts(documents, TEXTS, compute)


FOUND = T.StructType([*PAIRS, T.StructField("links", T.LongType())])


def compare_blocks(members: DataFrame, shingles: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], similarity: float) -> DataFrame:
    """Exact comparison inside groups: links per text (b null), and pairs that connect the linked texts.

    ``shingles`` gives the hashes of all texts of a column and where each text's start.  A
    group is cut into blocks of about ``BLOCK`` texts, fewer if they are long, and every two
    blocks meet in one task, so no task holds a whole large group and no row per pair is made.
    """
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES), F.lit(1))
    sizes = members.groupBy("root").agg(blocks.cast("int").alias("blocks"))
    placed = members.join(sizes, "root").withColumn("own", F.pmod(F.xxhash64("words"), F.col("blocks")).cast("int"))
    placed = placed.select("root", "words", "text", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = placed.select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "words", "text")
    order = ["root", "i", "j", "words"]
    arrow = to_arrow_schema(FOUND)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        found: list[tuple] = []
        key = None
        for batch in (part for whole in batches for part in slices(whole, "text")):
            for root, i, j, own, words, text in zip(*(batch.column(c).to_pylist() for c in ("root", "i", "j", "own", "words", "text"))):
                if (root, i, j) != key:
                    if len(held) > 1:
                        found += _links(held, key[1] != key[2], shingles, similarity)
                    held, key = [], (root, i, j)
                held.append((words, own, text))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], schema=arrow)
                found = []
        if len(held) > 1 and (found := _links(held, key[1] != key[2], shingles, similarity)):
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], schema=arrow)

    return placed.repartition("root", "i", "j").sortWithinPartitions(*order).mapInArrow(compare, FOUND)


def _links(held: list[tuple], across: bool, shingles: Callable, similarity: float) -> list[tuple]:
    words = np.array([row[0] for row in held])
    hashes, rows = shingles(pa.array([row[2] for row in held], pa.string()))
    owner = np.repeat(np.arange(len(held)), np.diff(rows))
    _, codes = np.unique(hashes, return_inverse=True)
    cells = np.unique(codes * len(held) + owner)
    codes, owner = cells // len(held), cells % len(held)
    sizes = np.bincount(owner, minlength=len(held))
    shared = np.zeros((len(held), len(held)), np.float32)
    width = min(max(1, (1 << 19) // len(held)), int(codes[-1]) + 1)
    for start in range(0, int(codes[-1]) + 1, width):
        a, b = np.searchsorted(codes, [start, start + width])
        table = np.zeros((len(held), width), np.float32)
        table[owner[a:b], codes[a:b] - start] = 1
        shared += table @ table.T
    alike = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-4
    np.fill_diagonal(alike, False)
    if across:
        side = np.array([row[1] for row in held])
        alike &= side[:, None] != side[None, :]
    counts = alike.sum(axis=1)
    linked = np.flatnonzero(counts)
    a, b = np.nonzero(np.triu(alike))
    root = unite(np.arange(len(held)), a, b)
    joined = np.flatnonzero(root != np.arange(len(held)))
    return [*((word, None, n) for word, n in zip(words[linked].tolist(), counts[linked].tolist())),
            *((word, first, 0) for word, first in zip(words[joined].tolist(), words[root[joined]].tolist()))]


def join_similar(documents: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """One row per document: ``doc_id``, ``cluster_id``, ``n_links``, ``n_copies``, ``doc_key`` and ``cluster_key``.

    Documents belong together when their sets of word n-grams have at least this Jaccard
    similarity, directly or through others.  ``cluster_id`` is the smallest doc_id of the
    cluster, ``n_links`` the number of different texts this similar to the document's own and
    ``n_copies`` the number of documents with the same n-grams, itself included.  Words are
    runs of letters, digits and non-ASCII characters, with A-Z read as a-z.  A document
    without words, null or empty, is alone.  ``doc_key`` tells rows of equal doc_id apart,
    ``cluster_key`` clusters whose smallest doc_id is equal.
    """
    key = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keyed = documents.select(key.alias("doc_key"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = save(_sign(keyed, n), "signatures")
    texts = save(signed.where("words is not null").groupBy("words").agg(
        F.min(F.struct("doc_id", "doc_key")).alias("first"), F.count("*").alias("n_copies"), F.first("labels").alias("labels")), "texts")
    pairs = bucket_links(texts.select(F.col("words").alias("member"), F.col("labels").alias("signature")),
                         TREES, DEPTH, prefix_depth(similarity, recall), similarity - MARGIN)
    groups = save(connected_components(pairs), "groups")

    wanted = save(groups.join(texts, groups.node == texts.words).select("root", "words", F.col("first.doc_key").alias("doc_key")), "members")
    members = keyed.join(bounded(wanted), "doc_key").dropDuplicates(["words"]).select("root", "words", "text")
    found = save(compare_blocks(members, lambda column: word_shingles(column, n), similarity), "found")
    links = found.where("b is null").groupBy(F.col("a").alias("words")).agg(F.sum("links").alias("n_links"))
    clusters = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "words")
    named = texts.select("words", "first.doc_id", "n_copies").join(clusters, "words", "left").join(links, "words", "left")
    named = named.withColumn("root", F.coalesce("root", "words"))
    roots = named.groupBy("root").agg(F.min("doc_id").alias("cluster_id"))
    named = named.join(roots, "root").select("words", "root", "cluster_id", "n_links", "n_copies")
    return signed.select("doc_id", "doc_key", "words").join(named, "words", "left").select(
        "doc_id", F.coalesce("cluster_id", "doc_id").alias("cluster_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"), "doc_key",
        F.coalesce("root", "doc_key").alias("cluster_key"))


def keep_one_per_cluster(documents: DataFrame, n: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents without near duplicates: the smallest doc_id of each cluster stays.

    Documents without words all stay, equal rows become one.  Columns stay as they are.
    """
    joined = join_similar(documents, n, similarity)
    keep = joined.groupBy("cluster_key").agg(F.min(F.struct("doc_id", "doc_key")).alias("keep")).select("keep.doc_key")
    key = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # The rows travel as one column, so none of theirs can clash with the key.
    rows = documents.select(F.struct(*documents.columns).alias("row"), key.alias("doc_key")).join(keep, "doc_key", "left_semi")
    return rows.dropDuplicates(["doc_key"]).select("row.*")
