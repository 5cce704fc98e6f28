"""The repeated blocks of web pages (cards, table rows, list items), found without rules for the site.

Two elements are of one kind if they and all their ancestors have the same tags and class
attributes, level by level, and their first child elements have the same tag.  The blocks
of a listing are of one kind, since one template writes them all.
"""

from __future__ import annotations

import hashlib
import sys
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from grantlake.operators import html_nodes as hn

# Runs inside Python workers; ship by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCKS = T.StructType([
    # The page's visible text runs; a block holds those from ``first`` up to before ``end``.
    T.StructField("runs", T.ArrayType(T.StringType())),
    T.StructField("blocks", T.ArrayType(T.StructType([
        T.StructField("kind", T.LongType()), T.StructField("first", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
    # Each kind once: the text of all its blocks in characters, its first block, and whether one parent holds several.
    T.StructField("kinds", T.ArrayType(T.StructType([
        T.StructField("kind", T.LongType()), T.StructField("chars", T.LongType()), T.StructField("place", T.IntegerType()),
        T.StructField("repeats", T.BooleanType())]))),
])


class _BlockBuilder(hn._TreeBuilder):
    """Keeps which text runs each element holds."""

    def __init__(self) -> None:
        super().__init__()
        self.spans: dict[int, tuple[int, int]] = {}

    def _pop(self) -> None:
        element, first = self.stack[-1], self.words_before[-1]
        super()._pop()
        self.spans[element] = (first, len(self.words))

    def handle_endtag(self, tag):
        # Browsers make an empty paragraph of an end tag that has none to close.
        if tag == "p" and not self.open_tags["p"]:
            self.handle_starttag("p", [])
        super().handle_endtag(tag)


def _hash(*parts: object) -> int:
    return int.from_bytes(hashlib.blake2b(repr(parts).encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


def find_blocks(html: str | None) -> dict:
    """The elements inside the body that have child elements, in document order, with their kinds."""
    builder = _BlockBuilder()
    builder.feed(html or "")
    nodes = builder.finish()
    around = {tag: next((node["attrs"].get("class", "") for node in nodes if node["tag"] == tag), "") for tag in ("html", "body")}
    paths, seen = {-1: _hash(around["html"], around["body"])}, {}
    first_child: dict[int, str] = {}
    for node in nodes:
        if node["tag"] == hn.TEXT_TAG:
            continue
        own, parent = node["node_id"], node["parent_id"]
        if node["tag"] in ("html", "head", "body"):
            paths[own] = paths[-1]
            continue
        level = (paths[parent], node["tag"], node["attrs"].get("class", ""))
        paths[own] = seen[level] = seen.get(level) or _hash(*level)
        first_child.setdefault(parent, node["tag"])
    blocks, siblings = [], Counter()
    for node in nodes:
        own = node["node_id"]
        if own in first_child and node["in_body"] and node["tag"] not in ("html", "head", "body"):
            kind = (paths[own], first_child[own])
            kind = seen[kind] = seen.get(kind) or _hash(*kind)
            siblings[node["parent_id"], kind] += 1
            blocks.append((kind, *builder.spans[own]))
    repeated = {kind for (_, kind), n in siblings.items() if n > 1}
    length = [0, *accumulate(len(word) + 1 for word in builder.words)]
    kinds: dict[int, dict] = {}
    for place, (kind, first, end) in enumerate(blocks):
        entry = kinds.setdefault(kind, {"kind": kind, "chars": 0, "place": place, "repeats": kind in repeated})
        entry["chars"] += max(0, length[end] - length[first] - 1)
    return {"runs": builder.words, "blocks": [dict(zip(("kind", "first", "end"), block)) for block in blocks], "kinds": list(kinds.values())}


def with_blocks(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the markup of each page by its ``runs``, ``blocks`` and ``kinds``."""
    kept = [field for field in pages.schema if field.name != html]
    schema = T.StructType([*kept, *BLOCKS])
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, hn.PARSE_SLICE_ROWS):
                part = batch.slice(start, hn.PARSE_SLICE_ROWS)
                found = [find_blocks(text) for text in part.column(html).to_pylist()]
                columns = [pa.array([page[field.name] for page in found], arrow.field(field.name).type) for field in BLOCKS]
                yield pa.RecordBatch.from_arrays([*(part.column(field.name) for field in kept), *columns], schema=arrow)

    return pages.mapInArrow(run, schema)
