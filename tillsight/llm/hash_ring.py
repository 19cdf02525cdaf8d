"""Documents to shards by a consistent-hash ring with bounded loads.

Every shard owns many small arcs of a ring, and a document belongs to the shard
whose arc its key falls into.  No shard takes more than its even share of the
documents: those beyond it continue clockwise to the next shard with room.  So
the shards' row counts differ by one at most, and a new shard takes about its
share of rows from all others while the rest stay where they are.

The ring has a fixed number of cells.  Only the number of documents in each cell
goes to the driver, which settles how many of them each shard takes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.hashing import digest

CELL_BITS = 16
CELLS = 2**CELL_BITS


def assign_shards(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text",
                  virtual_nodes: int = 128) -> DataFrame:
    """One row per document: its key, ``size`` (UTF-8 bytes of the text, plus 1),
    ``text_crc32``, ``shard``, and ``slot``, its place in the shard, from 0 without gaps.

    A null text counts as empty, a null key is a key like any other, and repeated
    rows are dealt like different ones.  Other columns are not read; an empty table
    gives an empty result.  The result does not depend on the order of the rows."""
    if shards < 1 or virtual_nodes < 1:
        raise ValueError("a ring needs at least one shard and one virtual node")
    content = F.encode(F.coalesce(text, F.lit("")), "UTF-8")
    place = F.xxhash64(key)
    cell = F.shiftrightunsigned(place, 64 - CELL_BITS).cast("int")
    found = docs.groupBy(cell.alias("cell")).count().collect()
    counts = np.zeros(CELLS, np.int64)
    for c, n in found:
        counts[c] = n
    order = Window.partitionBy("cell").orderBy("place", key, "size", "text_crc32")
    ranked = (docs.select(F.col(key), (F.length(content) + 1).cast("long").alias("size"),
                          F.crc32(content).alias("text_crc32"), cell.alias("cell"), place.alias("place"))
              .withColumn("rank", F.row_number().over(order) - 1))
    # At most one row per cell and a few for each that is split: under 3 MB.
    shares = F.broadcast(docs.sparkSession.createDataFrame(
        settle(counts, ring(shards, virtual_nodes), shards),
        "cell int, shard int, first long, after long, slot long"))
    return (ranked.join(shares, "cell").where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("after")))
            .select(key, "size", "text_crc32", "shard",
                    (F.col("slot") + F.col("rank") - F.col("first")).alias("slot")))


def ring(shards: int, virtual_nodes: int) -> np.ndarray:
    """For every cell the shards in clockwise order, its owner first.

    A node's place depends on its shard's number and its own only, so nodes stay
    where they are when shards are added."""
    nodes = sorted((digest(b"%d/%d" % (s, v)), s) for s in range(shards) for v in range(virtual_nodes))
    places = np.array([place >> (64 - CELL_BITS) for place, _ in nodes])
    follow = np.zeros((len(nodes), shards), np.int32)
    clockwise: list[int] = list(range(shards))
    for _, s in reversed(nodes):  # one round before the first, so that the order has closed
        clockwise = [s, *(o for o in clockwise if o != s)]
    for k in range(len(nodes) - 1, -1, -1):
        s = nodes[k][1]
        clockwise = [s, *(o for o in clockwise if o != s)]
        follow[k] = clockwise
    return follow[np.searchsorted(places, np.arange(CELLS)) % len(nodes)]


def settle(counts: np.ndarray, clockwise: np.ndarray, shards: int) -> pd.DataFrame:
    """Which shard takes which documents of a cell, by their rank in the cell.

    Shards first take documents of their own cells, as many as they have room for;
    the others then continue clockwise."""
    total = int(counts.sum())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    shares, waiting = [], [(int(c), 0) for c in np.flatnonzero(counts)]
    for nth in range(shards):
        still = []
        for c, first in waiting:
            s = int(clockwise[c, nth])
            taken = min(int(counts[c]) - first, room[s] - used[s])
            if taken:
                shares.append((c, s, first, first + taken, used[s]))
                used[s] += taken
            if first + taken < counts[c]:
                still.append((c, first + taken))
        waiting = still
    return pd.DataFrame(shares, columns=["cell", "shard", "first", "after", "slot"])
