"""Hard negatives for contrastive training, from embeddings with labels.

Every anchor is compared with all rows, in blocks.  The anchors of a block hang in
a spanning tree of short edges.  A row's score with a parent and the length of the
edge bound its score with the child (Cauchy-Schwarz), and only rows whose bounds
reach the wanted scores are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.text import written

ANCHOR_BLOCK = 1_024
ROW_BLOCK = 16_384
SCALE = 256  # vectors are compared as whole numbers, in steps of 1/256


def mine_hard_negatives(rows: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label") -> DataFrame:
    """For every anchor and each of its positives the best-scored rows of other
    labels that score at least ``least_percent`` of the positive, and not more.

    Anchors are the rows whose key is divisible by ``every``; an anchor's positives
    are the rows of its label with the highest scores.  Scores are inner products of
    the vectors in whole steps; ties go to the smaller key.

    Rows without key or label, without a vector, or with a component that is null or
    not finite take no part.  Of rows with one key, the one with the smallest label
    and vector counts.  Missing components of shorter vectors are 0.  Other columns
    are not read; an empty table gives an empty result.  Scores must fit in 64 bits."""
    component = F.col(vector)
    sound = (F.col(key).isNotNull() & F.col(label).isNotNull() & component.isNotNull()
             & ~F.exists(component, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    table = written(
        rows.where(sound).groupBy(F.col(key).cast("long").alias("id"))
        .agg(F.min(F.struct(F.col(label).alias("label"), component.alias("vector"))).alias("row"))
        .select("id", F.xxhash64("row.label").alias("kind"), "row.vector"), "vectors")
    is_anchor = F.col("id") % every == 0
    n, n_anchors = table.agg(F.count(F.lit(1)), F.count_if(is_anchor)).first()
    row_blocks, anchor_blocks = -(-n // ROW_BLOCK) or 1, -(-n_anchors // ANCHOR_BLOCK) or 1

    def compared(anchors: DataFrame, search: Callable, schema: str) -> DataFrame:
        """Every block of anchors with every block of rows."""
        each = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        left = (anchors.toDF(*anchors.columns).withColumn("a_block", F.pmod(F.xxhash64("id"), F.lit(anchor_blocks)).cast("int"))
                .withColumn("r_block", each(row_blocks)).groupBy("a_block", "r_block"))
        right = (table.withColumn("r_block", F.pmod(F.xxhash64("id"), F.lit(row_blocks)).cast("int"))
                 .withColumn("a_block", each(anchor_blocks)).groupBy("a_block", "r_block"))
        return left.cogroup(right).applyInArrow(search, schema)

    best = lambda *group: F.row_number().over(
        Window.partitionBy(*group).orderBy(F.desc("score"), "other_id")).alias("rank")
    near = (compared(table.where(is_anchor), lambda a, r: find_positives(a, r, positives),
                     "id long, other_id long, score long")
            .select("*", best("id")).where(F.col("rank") <= positives))
    wanted = written(near.groupBy("id").agg(F.collect_list("other_id").alias("positive_ids"),
                                            F.collect_list("score").alias("positive_scores")), "positives")
    far = (compared(table.where(is_anchor).join(wanted, "id"), lambda a, r: find_negatives(a, r, negatives, least_percent),
                    "id long, positive_id long, positive_score long, other_id long, score long")
           .select("*", best("id", "positive_id")).where(F.col("rank") <= negatives))
    return far.select(F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("other_id").alias("negative_id"),
                      "positive_score", F.col("score").alias("negative_score"))


def find_positives(anchors: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """The best ``count`` rows of each anchor's label within one block of rows."""
    found = []

    def same_label(k: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        able = np.flatnonzero((kinds == anchor_kinds[k]) & (ids != anchor_ids[k]))
        if len(able) > count:  # as many rows surely reach the last of the best lower bounds
            able = able[high[able] >= np.partition(low[able], -count)[-count]]
        return able

    anchor_ids, anchor_kinds, ids, kinds, scored = scores_by_tree(anchors, rows, same_label)
    for k, able, score in scored:
        first = np.lexsort((ids[able], -score))[:count]
        found.append((np.full(len(first), anchor_ids[k]), ids[able[first]], score[first]))
    return columns(found, ["id", "other_id", "score"])


def find_negatives(anchors: pa.Table, rows: pa.Table, count: int, least_percent: int) -> pa.Table:
    """For each positive of each anchor the best ``count`` rows of other labels
    within its window of scores, in one block of rows."""
    found = []
    positives = list(zip(anchors["positive_ids"].to_pylist(), anchors["positive_scores"].to_pylist()))
    least = lambda score: -(-least_percent * score // 100)

    def in_reach(k: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        scores = positives[k][1]
        return np.flatnonzero((kinds != anchor_kinds[k]) & (high >= min(map(least, scores))) & (low <= max(scores)))

    anchor_ids, anchor_kinds, ids, kinds, scored = scores_by_tree(anchors, rows, in_reach)
    for k, able, score in scored:
        inside = (score >= min(map(least, positives[k][1]))) & (score <= max(positives[k][1]))
        able, score = able[inside], score[inside]
        order = np.lexsort((ids[able], -score))
        able, score = able[order], score[order]
        for positive_id, top in zip(*positives[k]):
            start = np.searchsorted(-score, -top)
            first = slice(start, min(start + count, np.searchsorted(-score, -least(top), side="right")))
            n = len(score[first])
            found.append((np.full(n, anchor_ids[k]), np.full(n, positive_id), np.full(n, top), ids[able[first]],
                          score[first]))
    return columns(found, ["id", "positive_id", "positive_score", "other_id", "score"])


def columns(found: list[tuple], names: list[str]) -> pa.Table:
    parts = list(zip(*found)) or [[] for _ in names]
    return pa.table({name: np.concatenate([np.zeros(0, np.int64), *part]).astype(np.int64)
                     for name, part in zip(names, parts)})


def scores_by_tree(anchors: pa.Table, rows: pa.Table, select: Callable) -> tuple:
    """Exact scores of the rows that ``select`` picks for each anchor by their bounds.

    Returns keys and labels of anchors and rows, and an iterator over anchor, places
    of the picked rows, and their scores."""
    width = max([0, *lengths(anchors), *lengths(rows)])
    a, r = matrix(anchors, width), matrix(rows, width)
    norms = np.sqrt(np.square(r).sum(axis=1))
    if norms.max(initial=0) * np.sqrt(np.square(a).sum(axis=1)).max(initial=0) >= 2**53:
        a, r = a.astype(np.int64), r.astype(np.int64)  # slower, but exact further on

    def visit() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        if not len(a) or not len(r):
            return
        children, edge = spanning_tree(a.astype(np.float64))
        endless = np.full(len(r), np.inf)
        waiting = [(0, -endless, endless)]
        while waiting:
            k, low, high = waiting.pop()
            reach = edge[k] * norms * (1 + 1e-9) + 1
            low, high = low - reach, high + reach
            picked = select(k, low, high) if k else np.arange(len(r))
            score = r[picked] @ a[k]
            low[picked] = high[picked] = score
            if not k:
                picked = select(k, low, high)
                score = score[picked]
            yield k, picked, score.astype(np.int64)
            # The largest subtree comes last, when no other needs this anchor's bounds.
            waiting += [(child, low, high) for child in children[k]]

    kept = [t[c].to_numpy() for t in (anchors, rows) for c in ("id", "kind")]
    return *kept, visit()


def lengths(table: pa.Table) -> np.ndarray:
    return np.diff(table["vector"].combine_chunks().offsets.to_numpy()) if table.num_rows else np.zeros(0, int)


def matrix(table: pa.Table, width: int) -> np.ndarray:
    """The vectors in whole steps, one a row."""
    out = np.zeros((table.num_rows, width))
    if table.num_rows:
        size = lengths(table)
        values = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
        place = np.arange(len(values)) - np.repeat(np.cumsum(size) - size, size)
        out[np.repeat(np.arange(len(size)), size), place] = np.floor(SCALE * values)
    return out


def spanning_tree(points: np.ndarray) -> tuple[list[list[int]], np.ndarray]:
    """Minimum spanning tree from point 0: children of every point, the one with the
    largest subtree first, and the length of the edge to its parent."""
    n = len(points)
    parent, edge = np.zeros(n, np.int64), np.full(n, np.inf)
    outside = np.ones(n, bool)
    order = [0]
    while True:
        k = order[-1]
        outside[k] = False
        away = np.sqrt(np.square(points - points[k]).sum(axis=1))
        nearer = outside & (away < edge)
        parent[nearer], edge[nearer] = k, away[nearer]
        if len(order) == n:
            break
        order.append(int(np.argmin(np.where(outside, edge, np.inf))))
    edge[0] = 0
    size = np.ones(n, np.int64)
    for k in reversed(order[1:]):
        size[parent[k]] += size[k]
    children: list[list[int]] = [[] for _ in range(n)]
    for k in order[1:]:
        children[parent[k]].append(k)
    return [sorted(c, key=lambda k: -size[k]) for c in children], edge
