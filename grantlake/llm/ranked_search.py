"""Ranked lexical search over all documents with exact results.

The documents are split into ranges.  A range holds, for every query term, the documents
that contain it and how strongly (its posting list), with a sparse table that gives the
strongest document between any two places of the list.  The sum of these maxima over an
item's terms bounds the score of every document of an interval.  The search looks into
the interval with the highest bound first, scores its strongest document, splits the
interval there, and ends when no bound reaches the k-th best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from grantlake.llm.text_arrays import LETTER_OR_DIGIT, find_words, hash_spans, list_array, map_texts, text_buffer
from grantlake.sinks.intermediate import save

# Items whose terms are sent to all tasks at once, by bytes of text.  Further items take further passes.
MAX_QUERY_BYTES = 4 << 20
# Documents and postings of one range; its tables take about 60 bytes a posting.
RANGE_DOCUMENTS = 8192
RANGE_POSTINGS = 1 << 20
# Intervals that are split in one step.
STEP = 256

_NO_ID = (1 << 63) - 1
POSTINGS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("n_terms", T.LongType()),
                         T.StructField("terms", T.ArrayType(T.IntegerType())), T.StructField("counts", T.ArrayType(T.IntegerType()))])


def find_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of each text in order, and the row offsets.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z are lower-cased.
    """
    offsets, data = text_buffer(column)
    starts, ends, rows = find_words(offsets, data, LETTER_OR_DIGIT)
    return hash_spans(data, starts, ends, fold_case=True), rows


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Documents with equal scores rank by ascending ``doc_id``, null last; only scores above 0 count.
    Repeated documents count and rank each for itself.  Items with the same id are one item
    with the terms of all their texts; a null text has no terms, and an item without terms no rows.
    ``doc_id`` is an integer.  Without documents or items the result is empty.
    """
    found = [_search_block(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), block, items.schema["item_id"].dataType, k)
             for block in _blocks(items)]
    if not found:
        return documents.sparkSession.createDataFrame([], _result_schema(items.schema["item_id"].dataType))
    result = found[0]
    for other in found[1:]:
        result = result.union(other)
    return result


def _result_schema(item_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("item_id", item_type), T.StructField("rank", T.IntegerType()),
                         T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, np.ndarray]]]:
    """Items with their distinct terms, in blocks that are small enough for every task."""
    texts = items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_set("text")).alias("text"))
    block, size = [], 0
    for row in texts.toLocalIterator():
        terms = np.unique(find_terms(pa.array([row.text]))[0])
        if not len(terms):
            continue
        if block and size + len(row.text) > MAX_QUERY_BYTES:
            yield block
            block, size = [], 0
        block.append((row.item_id, terms))
        size += len(row.text)
    if block:
        yield block


def _search_block(documents: DataFrame, items: list[tuple[object, np.ndarray]], item_type: T.DataType, k: int) -> DataFrame:
    spark = documents.sparkSession
    vocabulary = np.unique(np.concatenate([terms for _, terms in items]))
    postings = save(count_terms(documents, vocabulary), "postings")
    total = postings.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    if not total[1]:
        return spark.createDataFrame([], _result_schema(item_type))
    frequencies = postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, n in frequencies:
        weights[term] = math.floor(1000 * math.log((2 * total[0] + 2) / (2 * n + 1)))
    queries = [np.searchsorted(vocabulary, terms) for _, terms in items]
    best = _best_of_ranges(postings, queries, weights, total[0], total[1], k)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)],
                                  T.StructType([T.StructField("item", T.IntegerType()), T.StructField("item_id", item_type)]))
    return best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def count_terms(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms, and which of the sorted term hashes it holds how often."""
    def compute(part: pa.RecordBatch) -> dict:
        hashes, rows = find_terms(part.column("text"))
        row = np.repeat(np.arange(part.num_rows), np.diff(rows))
        term = np.searchsorted(vocabulary, hashes)
        known = vocabulary[np.minimum(term, len(vocabulary) - 1)] == hashes
        held, counts = np.unique(row[known] * len(vocabulary) + term[known], return_counts=True)
        starts = np.searchsorted(held, np.arange(part.num_rows + 1) * len(vocabulary))
        return {"doc_id": part.column("doc_id"), "n_terms": np.diff(rows),
                "terms": list_array((held % len(vocabulary)).astype(np.int32), starts), "counts": list_array(counts.astype(np.int32), starts)}

    return map_texts(documents, POSTINGS, compute)


def _best_of_ranges(postings: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_documents: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of each task for each item."""
    schema = T.StructType([T.StructField("item", T.IntegerType()), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for table in _ranges(batches):
            lists = PostingLists(table, len(weights), n_documents, n_terms)
            for terms, found in zip(queries, best):
                lists.search(terms, weights[terms], found)
        for item, found in enumerate(best):
            ids = pa.array(found.ids, pa.int64())
            ids = pc.if_else(pc.equal(ids, _NO_ID), pa.scalar(None, pa.int64()), ids)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item, np.int32)), ids, pa.array(found.scores, pa.int64())], schema=arrow)

    return postings.mapInArrow(run, schema)


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in runs with a bounded number of documents and postings."""
    held, documents, size = [], 0, 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column("terms")), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = min(int(np.searchsorted(ends, done + RANGE_POSTINGS - size, side="right")), at + RANGE_DOCUMENTS - documents)
            to = max(to, at + (not held))
            if to > at:
                held.append(batch.slice(at, to - at))
                documents, size, at = documents + to - at, size + int(ends[to - 1] - done), to
            if at < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, documents, size = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


class Best:
    """The ``k`` best documents so far, best first; equal scores by ascending id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids[scores > 0]), np.append(self.scores, scores[scores > 0])
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]

    def may_hold(self, bounds: np.ndarray, lowest_ids: np.ndarray) -> np.ndarray:
        """Whether a document with such a score and id could still be among the best."""
        if len(self.ids) < self.k:
            return bounds > 0
        return (bounds > self.scores[-1]) | (bounds == self.scores[-1]) & (lowest_ids < self.ids[-1])


class PostingLists:
    """The posting lists of one range of documents, each with a sparse table of its strongest places."""

    def __init__(self, table: pa.Table, n_vocabulary: int, n_documents: int, n_terms: int):
        ids = pc.fill_null(table.column("doc_id"), _NO_ID).to_numpy()
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        lengths = table.column("n_terms").to_numpy()
        slack = 100 - 90 + (90 * lengths * n_documents) // n_terms
        held = pc.list_value_length(table.column("terms")).to_numpy()
        document = np.repeat(place, held)
        term = pc.list_flatten(table.column("terms")).to_numpy().astype(np.int64)
        count = pc.list_flatten(table.column("counts")).to_numpy().astype(np.int64)
        # One sorted array of places holds all lists: term by term, and by document in each.
        self.width = len(ids)
        key = term * self.width + document
        sort = np.argsort(key)
        self.keys = np.append(key[sort], n_vocabulary * self.width)
        strength = ((1_000_000_000 * count) // (1000 * count + 8 * np.repeat(slack, held)))[sort]
        self.strength = np.append(strength, 0)
        # table[j][i] is the strongest place among the 2**j places from i on.
        longest = int(np.bincount(term).max(initial=1))
        strongest = [np.arange(len(strength) + 1, dtype=np.int32)]
        for j in range(longest.bit_length() - 1):
            low = strongest[-1]
            high = np.append(low[1 << j:], np.full(min(1 << j, len(low)), len(strength), np.int32))
            strongest.append(np.where(self.strength[high] > self.strength[low], high, low))
        self.table = np.stack(strongest)

    def strongest_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place with the greatest strength from each start up to before each end; the last place of all if there is none."""
        width = ends - starts
        level = np.frexp(np.maximum(width, 1))[1] - 1
        low = self.table[level, starts]
        high = self.table[level, np.maximum(ends - (1 << level), 0)]
        best = np.where(self.strength[high] > self.strength[low], high, low)
        return np.where(width > 0, best, len(self.strength) - 1)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add the documents of this range that belong to the best ones for an item."""
        first = terms * self.width
        # An interval of documents: its bounds, and between which places each term's postings lie.
        low, high = np.zeros(1, np.int64), np.full(1, self.width)
        starts, ends = (np.searchsorted(self.keys, first + edge)[None] for edge in (0, self.width))
        present = starts[0] < ends[0]
        first, weights, starts, ends = first[present], weights[present], starts[:, present], ends[:, present]
        if not len(first):
            return
        places = self.strongest_between(starts, ends)
        shares = weights * self.strength[places]
        bounds = shares.sum(axis=1)
        while True:
            keep = best.may_hold(bounds, self.ids[np.minimum(low, self.width - 1)])
            low, high, starts, ends, places, shares, bounds = (x[keep] for x in (low, high, starts, ends, places, shares, bounds))
            if not len(low):
                return
            # The intervals with the highest bounds are split at the document with the greatest share.
            now = np.argpartition(-bounds, STEP)[:STEP] if len(bounds) > STEP else np.arange(len(bounds))
            chosen = places[now, shares[now].argmax(axis=1)]
            document = self.keys[chosen] % self.width
            middle = np.searchsorted(self.keys, first + document[:, None])
            hit = self.keys[middle] == first + document[:, None]
            best.add(self.ids[document], (weights * self.strength[middle] * hit).sum(axis=1))
            rest = np.ones(len(low), bool)
            rest[now] = False
            new_low, new_high = np.append(low[now], document + 1), np.append(document, high[now])
            new_starts, new_ends = np.concatenate([starts[now], middle + hit]), np.concatenate([middle, ends[now]])
            new_places = self.strongest_between(new_starts, new_ends)
            new_shares = weights * self.strength[new_places]
            low, high = np.append(low[rest], new_low), np.append(high[rest], new_high)
            starts, ends = np.concatenate([starts[rest], new_starts]), np.concatenate([ends[rest], new_ends])
            places, shares = np.concatenate([places[rest], new_places]), np.concatenate([shares[rest], new_shares])
            bounds = np.append(bounds[rest], new_shares.sum(axis=1))
