"""Find and remove benchmark passages in training documents.

The items' words form a generalised suffix automaton.  Document words stream through
it, which gives the longest match that ends at every word.  Only runs of words whose
neighbours also stand side by side in some item can match, so everything else is
skipped with array look-ups.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlake.llm.text_arrays import (LETTER_OR_DIGIT, find_words, hash_spans, map_texts, text_buffer,
                                       with_columns_schema)

# Text of benchmark items that one automaton may hold; more items go into further ones.
MAX_ITEM_BYTES = 16 << 20


@dataclass
class SuffixAutomaton:
    """All substrings of several word sequences, and which items own the windows that count."""

    window: int
    moves: list[dict[int, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    longest: list[int] = field(default_factory=lambda: [0])

    def __post_init__(self) -> None:
        self.owners: dict[int, set[int]] = {}
        self.short: dict[int, set[int]] = {}

    def _state(self, longest: int, moves: dict[int, int], link: int) -> int:
        self.moves.append(moves)
        self.longest.append(longest)
        self.links.append(link)
        return len(self.moves) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the sequence so far plus ``word``."""
        moves, links, longest = self.moves, self.links, self.longest
        if word in moves[last]:
            return self._split(last, word)
        new, at = self._state(longest[last] + 1, {}, 0), last
        while at >= 0 and word not in moves[at]:
            moves[at][word] = new
            at = links[at]
        if at >= 0:
            links[new] = self._split(at, word)
        return new

    def _split(self, at: int, word: int) -> int:
        """The target of ``at`` by ``word``, holding no sequence longer than the one through ``at``."""
        moves, links, longest = self.moves, self.links, self.longest
        target = moves[at][word]
        if longest[target] == longest[at] + 1:
            return target
        copy = self._state(longest[at] + 1, dict(moves[target]), links[target])
        links[target] = copy
        while at >= 0 and moves[at].get(word) == target:
            moves[at][word] = copy
            at = links[at]
        return copy

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)

    def own(self, item: int, words: list[int]) -> None:
        """Mark the windows of an item; call it when all items are added."""
        if not words:
            return
        if len(words) < self.window:
            state = 0
            for word in words:
                state = self.moves[state][word]
            self.short.setdefault(state, set()).add(item)
            return
        for state, length in self.follow(words):
            if length >= self.window:
                self.owners.setdefault(self.cut(state), set()).add(item)

    def cut(self, state: int) -> int:
        """The state of a match's last ``window`` words."""
        while self.longest[self.links[state]] >= self.window:
            state = self.links[state]
        return state

    def follow(self, words: list[int]):
        """State and length of the longest match that ends at each word."""
        state, length = 0, 0
        for word in words:
            while state and word not in self.moves[state]:
                state = self.links[state]
                length = self.longest[state]
            if word in self.moves[state]:
                state, length = self.moves[state][word], length + 1
            yield state, length

    def matches(self, words: list[int]):
        """(first word, end word, items) of every window that occurs."""
        for end, (state, length) in enumerate(self.follow(words), 1):
            if length >= self.window:
                yield end - self.window, end, self.owners[self.cut(state)]
            while self.short and state > 0:
                # Only a whole short item counts, and it is the longest sequence of its state.
                if state in self.short and self.longest[state] <= length:
                    yield end - self.longest[state], end, self.short[state]
                state = self.links[state]


class BenchmarkIndex:
    """The automaton of some items, with sorted look-ups that rule out most document words."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.ids = [item_id for item_id, _ in items]
        offsets, data = text_buffer(pa.array([text for _, text in items], pa.string()))
        starts, ends, rows = find_words(offsets, data, LETTER_OR_DIGIT)
        self.words, codes = np.unique(hash_spans(data, starts, ends, fold_case=True), return_inverse=True)
        sequences = [codes[a:b].tolist() for a, b in zip(rows[:-1], rows[1:])]
        self.automaton = SuffixAutomaton(window)
        for words in sequences:
            self.automaton.add(words)
        for item, words in enumerate(sequences):
            self.automaton.own(item, words)
        pairs = codes[:-1] * len(self.words) + codes[1:]
        inside = np.ones(len(pairs), bool)
        inside[rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] <= len(pairs))] - 1] = False
        self.pairs = np.unique(pairs[inside])
        self.least = min([window, *(len(words) for words in sequences if words)])

    def search(self, hashes: np.ndarray, rows: np.ndarray) -> list[tuple[int, int, set[int]]]:
        """Windows in a batch of documents; ``rows`` has each document's first word."""
        if not len(self.words) or not len(hashes):
            return []
        codes = np.searchsorted(self.words, hashes)
        known = self.words[np.minimum(codes, len(self.words) - 1)] == hashes
        first, second = np.flatnonzero(known[:-1] & known[1:]), None
        second = codes[first] * len(self.words) + codes[first + 1]
        at = np.minimum(np.searchsorted(self.pairs, second), max(len(self.pairs) - 1, 0))
        joined = np.zeros(len(hashes) + 1, bool)
        if len(self.pairs):
            joined[first[self.pairs[at] == second] + 1] = True
        joined[rows[:-1]] = False
        joined[-1] = False
        # A run is a known word and the words joined to it.
        opens = np.flatnonzero(known & ~joined[:-1])
        breaks = np.flatnonzero(~joined)
        closes = breaks[np.searchsorted(breaks, opens, side="right")]
        found = []
        for start, end in zip(opens[closes - opens >= self.least].tolist(), closes[closes - opens >= self.least].tolist()):
            found += [(start + a, start + b, items) for a, b, items in self.automaton.matches(codes[start:end].tolist())]
        return found


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_benchmark_spans(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Add what each document shares with the benchmark.

    Words are runs of letters, digits and non-ASCII characters, with A-Z read as a-z.
    A document word is hit when it lies in ``window`` consecutive words of an item; an
    item with fewer words counts whole.  Adds ``n_words``, ``n_hit``, ``hit_words`` (merged
    word ranges, end exclusive), ``hit_bytes`` (the same in UTF-8 bytes of the text) and
    ``hit_items`` (sorted item ids).  Null or empty texts and items have no words.  Items
    without an id are searched but not listed.  Input columns with these names are replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // MAX_ITEM_BYTES
    added = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
             T.StructField("hit_words", SPANS), T.StructField("hit_bytes", SPANS),
             T.StructField("hit_items", T.ArrayType(T.StringType()))]
    kept, schema = with_columns_schema(documents, added)
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == group).collect()
        documents = _search(documents, [tuple(row) for row in rows], window, kept, schema, again=group > 0)
    return documents


def _search(documents: DataFrame, items: list[tuple], window: int, kept: list[str], schema: T.StructType,
            again: bool) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def compute(part: pa.RecordBatch, index: BenchmarkIndex) -> dict:
        offsets, data = text_buffer(part.column("text"))
        starts, ends, rows = find_words(offsets, data, LETTER_OR_DIGIT)
        spans = [[] for _ in range(part.num_rows)]
        found = [set() for _ in range(part.num_rows)]
        if again:
            for row, (old, ids) in enumerate(zip(part.column("hit_words").to_pylist(), part.column("hit_items").to_pylist())):
                spans[row] = [(span["start"], span["end"]) for span in old]
                found[row] = set(ids)
        for start, end, owners in index.search(hash_spans(data, starts, ends, fold_case=True), rows):
            row = int(np.searchsorted(rows, start, side="right")) - 1
            spans[row].append((start - int(rows[row]), end - int(rows[row])))
            found[row] |= {index.ids[item] for item in owners if index.ids[item] is not None}
        spans = [_merge(own) for own in spans]
        in_bytes = [[(int(starts[first + a] - offset), int(ends[first + b - 1] - offset)) for a, b in own]
                    for own, first, offset in zip(spans, rows.tolist(), offsets.tolist())]
        return {name: part.column(name) for name in kept} | {
            "n_words": np.diff(rows), "n_hit": [sum(b - a for a, b in own) for own in spans],
            "hit_words": [[{"start": a, "end": b} for a, b in own] for own in spans],
            "hit_bytes": [[{"start": a, "end": b} for a, b in own] for own in in_bytes],
            "hit_items": [sorted(ids) for ids in found]}

    return map_texts(documents, schema, compute, start=lambda: BenchmarkIndex(shared.value, window))


def remove_benchmark_spans(documents: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.8) -> DataFrame:
    """Cut shared passages out of the texts; the columns stay those of ``documents``.

    A document with more than ``max_coverage`` of its words in such passages goes as a
    whole.  Texts without a hit, null and empty ones included, stay as they are.
    """
    found = find_benchmark_spans(documents, benchmark, window)
    kept = found.where(F.col("n_hit") <= max_coverage * F.col("n_words"))
    raw = F.encode("text", "utf-8")
    spans = F.col("hit_bytes")
    # Between two spans lies the text from the end of one to the start of the next.
    pieces = F.transform(F.sequence(F.lit(0), F.size(spans)), lambda i: F.decode(F.substring(
        raw,
        F.when(i == 0, F.lit(1)).otherwise(F.get(spans, i - 1)["end"] + 1),
        F.coalesce(F.get(spans, i)["start"], F.octet_length("text")) - F.when(i == 0, F.lit(0)).otherwise(F.get(spans, i - 1)["end"])), "utf-8"))
    text = F.when(F.size(spans) == 0, F.col("text")).otherwise(F.array_join(pieces, ""))
    return kept.withColumn("text", text).select(*documents.columns)
