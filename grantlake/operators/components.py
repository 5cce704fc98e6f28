"""Connected components of a link table.

Work grows with the number of links, never with the pairs of a group.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from grantlake.sinks.intermediate import save

# Runs inside Python workers; ship by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of an edge (``a``, ``b``).

    Each round links every node's larger neighbours, then its smaller ones, to the
    smallest node around it.  The links of a component end as a star; the rounds grow
    with the logarithm of its diameter.  Links are written after each round.
    """
    links = save(_contract(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.union(links.select("b", "a"))
        around = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.join(around, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x")
        ).select("x.*").where("a != b").distinct()
        links = save(small, "links")
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _contract(edges: DataFrame) -> DataFrame:
    """Replace the edges within each task by links to the smallest node they connect."""
    arrow = to_arrow_schema(PAIRS)

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = unite_pairs(batch.column("a").to_pylist(), batch.column("b").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(list(side), pa.int64()) for side in (links.keys(), links.values())], schema=arrow)

    return edges.mapInArrow(unite, PAIRS)


def unite_pairs(a: list[int], b: list[int]) -> dict[int, int]:
    """Union-find over pairs: each node that isn't the smallest of its set, with the smallest."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.get(top, top) != top:
            top = parent[top]
        while parent.get(x, x) != top:
            parent[x], x = top, parent[x]
        return top

    for x, y in zip(a, b):
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    return {x: root(x) for x in list(parent)}
