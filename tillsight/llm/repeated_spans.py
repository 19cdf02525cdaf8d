"""Removal of long passages that occur more than once in a corpus.

Every window of ``window`` words is known by its anchor, the run of ``kmer`` words
with the smallest hash in it, so equal windows have equal anchors in equal places.
Neighbouring windows that share an anchor form one path.  Paths are counted
whole, so a path that occurs again is settled at once; only where paths with one
anchor differ, their windows are compared one by one, by hashes of all 64 bits.  The places of repeated
windows, held as document and word number, finally mark the words to take out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.hashing import Runs, WordHashes, key_filter, passes
from tillsight.llm.text import written

WINDOW = 35
KMER = 10


def paths(words: np.ndarray, window: int, kmer: int) -> tuple[np.ndarray, ...]:
    """Per path: anchor hash, first window, number of windows, place of the
    anchor in the first window, hash of all its words; and the window hashes."""
    if len(words) < window:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, empty, empty, empty
    runs = Runs(words)
    edges = runs.windows(kmer)
    view = np.lib.stride_tricks.sliding_window_view(edges, window - kmer + 1)
    n = len(view)
    anchor = view.argmin(axis=1) + np.arange(n)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    last = np.r_[first[1:], n]
    at = anchor[first]
    return (edges[at].view(np.int64), first, last - first, at - first,
            runs.between(first, last - 1 + window).view(np.int64),
            runs.windows(window).view(np.int64))


def _anchors(docs: DataFrame, window: int, kmer: int) -> DataFrame:
    """Anchor and hash of every path."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [paths(hashes.of((t.as_py() or "").encode().split()), window, kmer)
                     for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.int64), *[p[k] for p in found]])) for k in (0, 4)],
                ["anchor", "path"])

    return docs.select("text").mapInArrow(run, "anchor bigint, path bigint")


def _repeated_paths(docs: DataFrame, shown: np.ndarray, forked: np.ndarray, window: int, kmer: int) -> DataFrame:
    """Paths whose anchor the first filter shows, with their place and number of
    windows; and the window hashes where the second filter shows it too."""
    field = docs.sparkSession.sparkContext.broadcast(shown)
    forks = docs.sparkSession.sparkContext.broadcast(forked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            columns: list[list] = [[] for _ in range(8)]
            for row, text in enumerate(batch.column("text")):
                anchor, first, n, place, path, every = paths(
                    hashes.of((text.as_py() or "").encode().split()), window, kmer)
                shows = passes(field.value, anchor)
                keep, compared = np.flatnonzero(shows), shows & passes(forks.value, anchor)
                if len(keep):
                    for c, values in zip(columns, (np.full(len(keep), row), first[keep], anchor[keep],
                                                   place[keep], path[keep], n[keep], (n * compared)[keep])):
                        c.append(values)
                    columns[7].append(every[np.repeat(compared, n)])
            if columns[0]:
                row, first, anchor, place, path, n, listed, every = map(np.concatenate, columns)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(row)), pa.array(first, pa.int32()), pa.array(anchor),
                     pa.array(place, pa.int32()), pa.array(path), pa.array(n, pa.int32()),
                     pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(listed)], pa.int32()), pa.array(every))],
                    ["row", "first", "anchor", "place", "path", "size", "windows"])

    return docs.mapInArrow(run, "row bigint, first int, anchor bigint, place int, "
                                "path bigint, size int, windows array<bigint>")


def repeated_windows(docs: DataFrame, window: int = WINDOW, kmer: int = KMER) -> DataFrame:
    """For texts with a key ``row``: the first word, and as a bit mask the
    repeated windows, of every path that has any."""
    anchors = written(_anchors(docs, window, kmer).groupBy("anchor")
                      .agg(F.count("*").alias("n"), (F.min("path") != F.max("path")).alias("forked"))
                      .where("n > 1").select("anchor", "forked"), "repeated_anchors")
    found = written(_repeated_paths(docs, key_filter(anchors.select("anchor")),
                                    key_filter(anchors.where("forked").select("anchor")), window, kmer),
                    "repeated_paths")
    distinct = written(found.groupBy("anchor", "place", "path", "size", "windows").agg(F.count("*").alias("n")),
                       "distinct_paths")
    whole = distinct.where("n > 1").select("anchor", "path", F.expr("shiftleft(1L, size) - 1").alias("mask"))
    forked = (distinct.groupBy("anchor").agg(F.min("n").alias("least"), F.count("*").alias("paths"))
              .where("least = 1 and paths > 1").select("anchor"))
    # A window is known by its anchor, the anchor's place in it, and its own hash.
    every = (distinct.join(forked, "anchor", "left_semi")
             .select("anchor", "path", "place", "n", F.posexplode("windows").alias("k", "window"))
             .select("anchor", "path", "n", "k", "window", (F.col("place") - F.col("k")).alias("at")))
    repeated = (every.groupBy("anchor", "at", "window").agg(F.sum("n").alias("n"))
                .where("n > 1").drop("n"))
    partial = (every.where("n = 1").join(repeated, ["anchor", "at", "window"], "left_semi").groupBy("anchor", "path")
               .agg(F.expr("bit_or(shiftleft(1L, k))").alias("mask")))
    return (found.select("row", "first", "anchor", "path").join(whole.unionByName(partial), ["anchor", "path"])
            .select("row", "first", "mask"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW, kmer: int = KMER) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed`` and ``clean_text``,
    the words left over, joined by one space.

    A word goes when a window of ``window`` words covers it that starts
    anywhere else too, in the same document included.  A null text has no
    words.  Repeated rows repeat all their windows, so long ones lose every
    word.  An empty table gives an empty result."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(id_col, text_col).alias("row"),
                       F.col(text_col).cast("string").alias("text"))
    places = (repeated_windows(rows, window, kmer).groupBy("row")
              .agg(F.collect_set(F.struct("first", "mask")).alias("places")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, left = [], [], []
            for text, first, mask in zip(batch.column("text"), batch.column("first"), batch.column("mask")):
                words = (text.as_py() or "").encode().split()
                gone = np.zeros(len(words) + 1, np.int64)
                if first.is_valid:
                    starts, masks = first.values.to_numpy(), mask.values.to_numpy()
                    for k in range(window - kmer + 1):
                        hit = starts[masks >> k & 1 == 1] + k
                        np.add.at(gone, hit, 1)
                        np.add.at(gone, hit + window, -1)
                cut = np.cumsum(gone[:-1]) > 0
                total.append(len(words))
                removed.append(int(cut.sum()))
                left.append(b" ".join([w for w, c in zip(words, cut.tolist()) if not c]).decode()
                            if removed[-1] else b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(left, pa.string())], [id_col, "n_words", "n_removed", "clean_text"])

    return rows.join(places, "row", "left").select(
        "doc", "text", F.col("places.first").alias("first"), F.col("places.mask").alias("mask")).mapInArrow(
        run, f"`{id_col}` bigint, n_words bigint, n_removed bigint, clean_text string")
