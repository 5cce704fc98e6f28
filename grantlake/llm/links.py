"""From signatures to links: everything that shares a band is compared, block by block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from grantlake.llm.text_arrays import text_buffer
from grantlake.operators.components import PAIRS
from grantlake.sinks.intermediate import save

# Rows of three integers that may be sent to every executor: some tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
# Signatures compared with each other in one step.
BLOCK = 1024


def bucket_links(signed: DataFrame, bands: int, step: int, width: int, least: float) -> DataFrame:
    """Pairs that connect the members whose signatures agree in at least the share ``least`` of their bytes.

    ``signed`` has one row per ``member`` with its ``signature``, all of one length.  Two members
    meet when ``width`` bytes agree in one of the ``bands``, which start every ``step`` bytes.  All
    members of such a bucket are compared: a large one is cut into blocks and every two
    blocks meet in one task.  Pairs that others connect already are left out.
    """
    keys = (F.xxhash64(F.lit(i), F.substring("signature", i * step + 1, width)) for i in range(bands))
    entries = signed.select("member", F.explode(F.array(*keys)).alias("bucket"))
    crowds = entries.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("member")).alias("members")).where("n > 1")
    # Buckets with the same members are compared once.
    crowds = save(crowds.groupBy("n", "members").agg(F.min("bucket").alias("bucket")).select(
        "bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "crowds")
    placed = entries.join(bounded(crowds), "bucket").join(signed, "member")
    placed = placed.withColumn("own", F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int"))
    placed = placed.select("bucket", "member", "signature", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = placed.select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "member", "signature")
    arrow = to_arrow_schema(PAIRS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
            # The last group may go on in the next batch.
            cut = int(_group_starts(table)[-1])
            if cut:
                yield _connect(table.slice(0, cut), least, arrow)
            held = table.slice(cut)
        if held is not None:
            yield _connect(held, least, arrow)

    return placed.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j", "member").mapInArrow(compare, PAIRS)


def _group_starts(table: pa.RecordBatch) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for name in ("bucket", "i", "j"):
        values = table.column(name).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _connect(table: pa.RecordBatch, least: float, arrow: pa.Schema) -> pa.RecordBatch:
    """Compare all members of each group, nearest rows first, and link each to the first that it is connected with."""
    starts = _group_starts(table)
    ends = np.repeat(np.append(starts[1:], table.num_rows), np.diff(np.append(starts, table.num_rows)))
    across, own, member = (table.column("i").to_numpy() != table.column("j").to_numpy(), table.column("own").to_numpy(), table.column("member").to_numpy())
    signatures = text_buffer(table.column("signature"))[1].reshape(table.num_rows, -1)
    root, left, gap = np.arange(table.num_rows), np.arange(table.num_rows), 0
    while len(left):
        gap += 1
        left = left[left + gap < ends[left]]
        a = left[(root[left] != root[left + gap]) & (~across[left] | (own[left] != own[left + gap]))]
        a = a[(signatures[a] == signatures[a + gap]).mean(axis=1) >= least]
        root = unite(root, a, a + gap)
    linked = np.flatnonzero(root != np.arange(len(root)))
    a, b = member[linked], member[root[linked]]
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], schema=arrow)


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place connected with each place, after the pairs (a, b) are joined to those of ``root``."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def bounded(frame: DataFrame) -> DataFrame:
    """Mark a saved table for broadcast if it is small; beyond that, joins shuffle it."""
    return F.broadcast(frame) if frame.count() <= MAX_BROADCAST_ROWS else frame
