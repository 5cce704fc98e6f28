"""Encoding and decoding with merge-type (BPE) SentencePiece vocabularies.

A text starts as single characters.  All adjacent pairs that form a piece wait in an
agenda ordered by score, best first and leftmost first among equals; the top pair is
merged and its new neighbours join the agenda, until none is left.  Each worker keeps the
ids of the runs of letters it has met, and checks the new ones of every Arrow batch
against the sentencepiece library.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from grantlake.llm.text_arrays import kept_in_worker, map_texts, with_columns_schema

WORD_START = "▁"
# Runs that a worker keeps the ids of, and their greatest length: about 150 MB.
MAX_CACHED_RUNS = 600_000
MAX_CACHED_LENGTH = 48


def default_pieces() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceEncoder(dict):
    """Maps a run of characters to its piece ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.library = library = SentencePieceProcessor(model_file=path)
        self._unchecked: list[tuple[str, bytes]] = []
        self._ids, self._cost, self._bytes = {}, {}, {}
        for i in range(library.vocab_size()):
            piece = library.id_to_piece(i)
            if library.is_unused(i):
                raise ValueError(f"{path} has unused pieces, which this encoder can't split again")
            if library.is_byte(i):
                self._bytes[int(piece[1:-1], 16)] = i
            elif not library.is_control(i) and not library.is_unknown(i):
                self._ids[piece], self._cost[piece] = i, -library.get_score(i)
        self._runs = self._find_cuts()
        self._begin, self._end = (array("I", [i]).tobytes() for i in (library.bos_id(), library.eos_id()))

    def _find_cuts(self) -> re.Pattern:
        """The finest way to cut texts into runs that no piece crosses, so that each run is merged alone.

        A cut depends only on the kinds of the two characters around it.
        """
        letters = "".join(sorted({c for piece in self._ids for c in piece if c.isalpha()}))
        by_kind = rf"{WORD_START}*[{letters}]+|{WORD_START}*[^{WORD_START}{letters}]+|{WORD_START}+"
        by_word = rf"{WORD_START}*[^{WORD_START}]+|{WORD_START}+"
        return next(cut for cut in map(re.compile, (by_kind, by_word, r"(?s:.+)")) if all(map(cut.fullmatch, self._ids)))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text with the begin and end ids."""
        if len(self) > MAX_CACHED_RUNS:
            self.clear()
        return b"".join([self._begin, *map(self.__getitem__, self._runs.findall(self.library.normalize(text))), self._end])

    def _ids_of(self, run: str) -> bytes:
        """The ids of a run, merged anew."""
        ids = array("I")
        for piece in self.merge(run):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._bytes:
                ids.extend(self._bytes[byte] for byte in piece.encode())
            else:
                ids.append(self.library.unk_id())
        return ids.tobytes()

    def __missing__(self, run: str) -> bytes:
        found = self._ids_of(run)
        self._unchecked.append((run, found))
        if len(run) <= MAX_CACHED_LENGTH:
            self[run] = found
        return found

    def check(self) -> None:
        """Compare the ids of all runs that are new since the last check with the library's.

        The runs go through the library as lines of one text; a line break is never part of a piece.
        """
        runs, ids = zip(*self._unchecked) if self._unchecked else ((), ())
        self._unchecked = []
        # The library puts a word start before the text; here that is a line of its own.
        lines = "".join("\n" + run.replace(WORD_START, " ") for run in runs)
        line_break = self._ids_of("\n")
        expected = array("I", self.library.encode(lines, num_threads=1)).tobytes()
        if runs and self._ids_of(WORD_START) + b"".join(line_break + found for found in ids) != expected:
            raise ValueError("the merged pieces differ from those of the sentencepiece library")

    def merge(self, run: str) -> list[str]:
        """The pieces of a run, by merging the best adjacent pair until no pair forms a piece."""
        size, cost = len(run), self._cost
        # A part starts at i, ends before ends[i], and the part before it starts at before[i].
        ends, before = [*range(1, size + 1), 0], [*range(-1, size)]
        agenda = [(cost[pair], i, i + 2) for i in range(size - 1) if (pair := run[i:i + 2]) in cost]
        heapq.heapify(agenda)
        while agenda:
            _, i, end = heapq.heappop(agenda)
            middle = ends[i]
            # An entry is out of date once either part has been merged with another neighbour.
            if not middle or middle >= end or ends[middle] != end:
                continue
            ends[i], ends[middle], before[end] = end, 0, i
            left = before[i]
            if left >= 0 and (joined := run[left:end]) in cost:
                heapq.heappush(agenda, (cost[joined], left, end))
            if end < size and (joined := run[i:ends[end]]) in cost:
                heapq.heappush(agenda, (cost[joined], i, ends[end]))
        return [run[i:end] for i, end in enumerate(ends) if end]


@kept_in_worker
def worker_encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker."""
    return PieceEncoder(path)


def encode_pieces(documents: DataFrame, model: str | None = None, text: str = "text") -> DataFrame:
    """Add ``piece_ids`` to each document: the ids of its whole text with the begin and end ids.

    They are stored as little-endian unsigned 32-bit integers.  A null or empty text has the
    begin and end ids alone.  Repeated rows are encoded each for itself.  An input column
    with this name is replaced.  The job fails if the library's ids differ.
    """
    path = model or default_pieces()
    kept, schema = with_columns_schema(documents, [T.StructField("piece_ids", T.BinaryType())])

    def compute(part: pa.RecordBatch, encoder: PieceEncoder) -> dict:
        ids = [encoder.encode(value or "") for value in part.column(text).to_pylist()]
        encoder.check()
        return {name: part.column(name) for name in kept} | {"piece_ids": ids}

    return map_texts(documents, schema, compute, text, start=lambda: worker_encoder(path))


def decode_pieces(encoded: DataFrame, model: str | None = None, ids: str = "piece_ids") -> DataFrame:
    """Replace the ids of each row by the text that the library decodes from them, in column ``decoded``.

    Null ids decode to null.
    """
    path = model or default_pieces()
    kept, schema = with_columns_schema(encoded.drop(ids), [T.StructField("decoded", T.StringType())])

    def compute(part: pa.RecordBatch, encoder: PieceEncoder) -> dict:
        rows = [value and np.frombuffer(value, "<u4").tolist() for value in part.column(ids).to_pylist()]
        return {name: part.column(name) for name in kept} | {
            "decoded": [None if row is None else encoder.library.decode(row) if row else "" for row in rows]}

    return map_texts(encoded, schema, compute, ids, start=lambda: worker_encoder(path))
