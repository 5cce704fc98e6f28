"""Exact token counts at every prefix of a text.

The count up to word k is the count up to word k-1 plus the tokens of word k, since no
token crosses white space.  The running counts are stored, so questions about
truncation and token budgets need no second encoding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlake.llm.text_arrays import list_array, map_texts, text_buffer, with_columns_schema
from grantlake.llm.word_ids import WordIds, default_vocabulary, worker_words


def count_prefix_tokens(documents: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``prefix_tokens`` to each document.

    ``prefix_tokens[k]`` is the number of tokens of the first k space-separated words;
    it starts with 0 and ends with ``n_tokens``.  A null or empty text has no words and
    no tokens.  Input columns with these names are replaced.  Special tokens inside a
    text count as the tokenizer reads them.
    """
    path = vocabulary or default_vocabulary()
    kept, schema = with_columns_schema(documents, [
        T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("prefix_tokens", T.ArrayType(T.IntegerType()))])

    def compute(part: pa.RecordBatch, ids: WordIds) -> dict:
        offsets, data = text_buffer(part.column(text))
        data = data.tobytes()
        prefixes = []
        for at, to in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            words = ids.words(data[at:to])
            counts = np.zeros(len(words) + 1, np.int32)
            np.cumsum(np.fromiter(map(len, words), np.int32, len(words)) // 4, out=counts[1:])
            prefixes.append(counts)
        rows = np.concatenate([[0], np.cumsum([len(counts) for counts in prefixes])])
        return {name: part.column(name) for name in kept} | {
            "n_bytes": np.diff(offsets), "n_tokens": np.array([counts[-1] for counts in prefixes], np.int64),
            "prefix_tokens": list_array(np.concatenate(prefixes), rows)}

    return map_texts(documents, schema, compute, text, start=lambda: worker_words(path))


def words_within(prefix_tokens: Column, budget: int) -> Column:
    """How many leading words fit into ``budget`` tokens."""
    return F.size(F.filter(prefix_tokens, lambda count: count <= budget)) - 1


def tokens_at(text: str, prefix_tokens: list[int], position: int, ids: WordIds) -> int:
    """The token count of ``text[:position]``; only a word that is cut there is encoded."""
    words = text[:position].encode().split()
    if not words:
        return 0
    return int(prefix_tokens[len(words) - 1]) + len(ids[words[-1]]) // 4
