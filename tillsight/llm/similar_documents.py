"""Near-duplicate documents: an exact join by Jaccard similarity of shingles.

The Jaccard distance (1 - similarity) is a metric, and the join uses it so:

1. Shingles that occur once can't be shared.  A document with too many of them
   is linked with nothing and leaves at once; equal sets go on as one.
2. With rare shingles first, two linked documents share one among the first few
   of each.  Of all sets that meet in a shingle the smallest id is the *pivot*;
   its region holds every set that meets it, so sets near a border are copied
   into several regions and every possible link lies within one region.
3. Each set is compared with its pivots.  Those within the allowed distance are
   in one component and need no comparison with each other.  Only the others
   are compared with the rest of the region.  For that, a region is divided
   around further pivots, again and again, into near and far sets.  By the
   triangle inequality, the distances of linked sets to a pivot differ by no more
   than the allowed distance, so only sets that close to the border go to both.
4. The links are merged into components.

Where links are to be counted, all sets of a region are compared, near ones too.
Two sets may meet in several regions; the one with the smallest pivot counts.

Sets and shingles are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.components import connected_components
from tillsight.llm.hashing import Runs, WordHashes, digest, key_filter, passes
from tillsight.llm.text import ROW, carry, written

SHINGLE_WORDS = 5
PERCENT = 80
BLOCK_ROWS = 2000
SMALL_REGION = 64
TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingles(text: str | None, hashes: WordHashes, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; of the whole text
    where it has fewer words; none without words."""
    words = (text or "").encode().translate(TO_LOWER).split()
    if not words:
        return np.zeros(0, np.int64)
    return np.unique(Runs(hashes.of(words)).windows(min(size, len(words))).view(np.int64))


def least_common(n: Column, percent: int) -> Column:
    """How many of its ``n`` shingles a set shares with any linked one, at least."""
    return F.ceil(n * percent / F.lit(100)).cast("int")


def repeated_shingles(texts: DataFrame, size: int) -> DataFrame:
    """Shingles that occur in more than one document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            every = [shingles(t.as_py(), hashes, size) for t in batch.column("text")]
            keys, n = np.unique(np.concatenate(every or [np.zeros(0, np.int64)]), return_counts=True)
            # Two rows say "more than once" as well as thousands do.
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(keys, np.minimum(n, 2)))], ["shingle"])

    return (texts.select("text").mapInArrow(run, "shingle bigint")
            .repartition("shingle").groupBy("shingle").count().where("count > 1").select("shingle"))


def profile(texts: DataFrame, repeated: np.ndarray, size: int, percent: int) -> DataFrame:
    """Per document: id, set size, hash of the set, and its repeated shingles
    where there are enough of them for a link (else null)."""
    field = texts.sparkSession.sparkContext.broadcast(repeated)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            n, keys, shared = [], [], []
            for text in batch.column("text"):
                own = shingles(text.as_py(), hashes, size)
                hits = own[passes(field.value, own)]
                n.append(len(own))
                keys.append(digest(own.tobytes()))
                shared.append(hits if len(own) and 100 * len(hits) >= percent * len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(n, pa.int64()), pa.array(np.array(keys, np.uint64).view(np.int64)),
                 pa.array(shared, pa.list_(pa.int64()))], ["doc", "n", "set_id", "shared"])

    return texts.mapInArrow(run, "doc bigint, n bigint, set_id bigint, shared array<bigint>")


def candidate_sets(profiles: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Distinct sets that may have a link, with the shingles they share with
    other sets, and the shingles by which each must meet any partner."""
    sets = (profiles.where("shared is not null").groupBy("set_id")
            .agg(F.first("n").alias("n"), F.first("shared").alias("shared"), F.count(F.lit(1)).alias("copies")))
    tokens = sets.select("set_id", "n", "copies", F.explode("shared").alias("shingle"))
    counts = tokens.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    # Shingles of one set only come first in the order and meet nothing.
    single = F.col("n") - F.size("rare_first")
    sets = (tokens.join(counts, "shingle").groupBy("set_id", "n", "copies")
            .agg(F.array_sort(F.collect_list(F.struct("df", "shingle"))).alias("rare_first"))
            .withColumn("meet", F.col("n") - least_common(F.col("n"), percent) + 1 - single)
            .where("meet > 0")
            .select("set_id", "n", "copies", F.col("rare_first.shingle").alias("shared"), "meet"))
    sets = written(sets, "similar_sets")
    meeting = sets.select("set_id", F.explode(F.slice("shared", F.lit(1), F.col("meet").cast("int"))).alias("shingle"))
    return sets.drop("meet"), meeting


def pivot_distances(sets: DataFrame, meeting: DataFrame) -> DataFrame:
    """Every set with each pivot whose region it lies in, all its pivots, and the similarity."""
    pivots = (meeting.groupBy("shingle").agg(F.min("set_id").alias("pivot"), F.count("*").alias("k"))
              .where("k > 1").drop("k"))
    # Shingles that a set shares with a pivot are many, but few pivots.
    members = (meeting.join(pivots, "shingle").groupBy("set_id").agg(F.array_sort(F.collect_set("pivot")).alias("pivots"))
               .join(sets, "set_id").withColumn("pivot", F.explode("pivots")))
    center = sets.select(F.col("set_id").alias("pivot"), F.col("n").alias("pivot_n"), F.col("shared").alias("pivot_shared"))
    common = F.size(F.array_intersect("shared", "pivot_shared"))
    return (members.join(center, "pivot")
            .withColumn("common", common)
            .select("pivot", "set_id", "n", "copies", "pivots", "shared", "common", (F.col("n") + F.col("pivot_n") - F.col("common")).alias("all")))


class Region:
    """Sets of one region as rows of a sparse matrix."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> None:
        self.sizes, self.percent = sizes, percent
        self.lengths = np.fromiter(map(len, sets), np.int64, len(sets))
        self.starts = np.r_[0, np.cumsum(self.lengths)]
        self.columns = np.unique(np.concatenate(sets), return_inverse=True)[1]
        self.mark = np.zeros(len(self.columns) + 1, bool)

    def similarity(self, row: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of shingles in common with, and in the union with, each row."""
        own = self.columns[self.starts[row]:self.starts[row + 1]]
        self.mark[own] = True
        at = np.repeat(self.starts[others] - np.r_[0, np.cumsum(self.lengths[others])[:-1]], self.lengths[others])
        hits = np.r_[0, np.cumsum(self.mark[self.columns[at + np.arange(len(at))]])]
        ends = np.cumsum(self.lengths[others])
        common = hits[ends] - hits[ends - self.lengths[others]]
        self.mark[own] = False
        return common, self.sizes[row] + self.sizes[others] - common

    def links(self, outer: np.ndarray, rest: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For rows of ``outer``, the rows of ``rest`` they link with."""
        if min(len(outer), len(rest)) > SMALL_REGION:
            everyone = np.r_[outer, rest]
            common, union = self.similarity(int(outer[0]), everyone)
            far = 1 - common / union
            middle, reach = np.median(far), 1 - self.percent / 100 + 1e-9
            inner, beyond = far <= middle, far >= middle - reach
            if max(inner.sum(), beyond.sum()) < 0.8 * len(everyone):
                for part in (inner, beyond):
                    yield from self.links(outer[part[:len(outer)]], rest[part[len(outer):]])
                return
        if len(rest):
            for row in outer:
                common, union = self.similarity(int(row), rest)
                yield int(row), rest[100 * common >= self.percent * union]


def all_links(region: Region, sets: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """For the sets that ask, all others of the block they link with, but for those
    they also meet in the region of a smaller pivot."""
    pivot, ids, asks = sets["pivot"].iloc[0], sets["set_id"].to_numpy(), sets["asks"].to_numpy()
    starts = np.r_[0, np.cumsum(sets["pivots"].map(len).to_numpy())]
    flat = np.concatenate(sets["pivots"].to_list())
    home = flat[starts[:-1]]
    # Sets with the same smaller pivot have been compared in its region.
    tasks = [(asks & (home == pivot), ~asks)]
    tasks += [(asks & (home == h), ~asks & (home != h)) for h in np.unique(home[asks & (home != pivot)])]
    for outer, rest in tasks:
        # A border set is in both parts of a divided region and may be found twice.
        found: dict[int, list[np.ndarray]] = {}
        if outer.any() and rest.any():
            for row, others in region.links(np.flatnonzero(outer), np.flatnonzero(rest)):
                found.setdefault(row, []).append(others)
        for row, parts in found.items():
            others = parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))
            others = others[ids[others] != ids[row]]
            if home[row] != pivot and len(others):
                smaller = flat[starts[row]:starts[row + 1]]
                met = np.isin(flat, smaller[smaller < pivot])
                others = others[~np.logical_or.reduceat(met, starts[:-1])[others]]
            yield row, others


def join_regions(members: DataFrame, percent: int, block_rows: int, count: bool = False) -> DataFrame:
    """Links (a, b) of the sets that are too far from their pivot, with at least
    one for each component of the region that a set touches.

    With ``count`` all sets are compared, and further rows say how many documents
    ``a`` links with (``links``; ``b`` is null).  A large region is dealt out in
    blocks: every block of asking sets meets every block of the region, so no task
    holds more than two blocks."""
    outer = 100 * F.col("common") < percent * F.col("all")
    asking = F.lit(True) if count else outer
    blocks = (members.groupBy("pivot").agg(F.count("*").alias("k"), F.count_if(asking).alias("k_asking"))
              .where("k > 1 and k_asking > 0")
              .select("pivot", F.ceil(F.col("k") / block_rows).cast("int").alias("across"),
                      F.ceil(F.col("k_asking") / block_rows).cast("int").alias("down")))
    slot = lambda n: F.pmod(F.xxhash64("set_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["pivot", "set_id", "n", "shared", outer.alias("outer"), *(["copies", "pivots"] if count else [])]
    rows = members.join(blocks, "pivot")
    dealt = (rows.select(*columns, F.lit(False).alias("asks"), slot("across").alias("j"), every("down").alias("i"))
             .unionByName(rows.where(asking).select(*columns, F.lit(True).alias("asks"), slot("down").alias("i"),
                                                    every("across").alias("j"))))

    def join_block(group: pd.DataFrame) -> pd.DataFrame:
        region = Region(list(group["shared"]), group["n"].to_numpy(), percent)
        ids = group["set_id"].to_numpy()
        far = group["outer"].to_numpy()
        asks = group["asks"].to_numpy()
        copies = group["copies"].to_numpy() if count else None
        root = {int(i): int(i) for i in ids}
        root |= {int(i): -1 for i in ids[~far]}  # these hang together already

        def find(x: int) -> int:
            while x in root and root[x] != x:
                x = root[x]
            return x

        root[-1] = -1
        found = []
        for row, others in (all_links(region, group) if count else
                            region.links(np.flatnonzero(asks), np.flatnonzero(~asks))):
            if count and len(others):
                found.append((ids[row], None, copies[others].sum()))
            for other in others.tolist() if far[row] else ():
                a, b = find(int(ids[row])), find(int(ids[other]))
                if a != b:
                    root[max(a, b)] = min(a, b)
                    found.append((ids[row], ids[other], None))
        return pd.DataFrame({c: pd.array(v, "Int64") for c, v in zip(("a", "b", "links"), zip(*found) if found else [[]] * 3)})

    return dealt.groupBy("pivot", "i", "j").applyInPandas(join_block, "a bigint, b bigint, links bigint")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                   block_rows: int = BLOCK_ROWS, count_links: bool = False) -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``, the
    smallest id that links lead to, its own included.  With ``count_links`` also
    ``n_links``, the number of documents it links with, which takes longer.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  Two
    documents link when the shingles they share are at least ``percent`` of
    those that either has.  A null or empty text has no shingles and no links.
    Repeated rows link like any equal texts; a null id counts only where a
    component has no other.  An empty table gives an empty result."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    repeated = key_filter(repeated_shingles(texts, shingle_words))
    profiles = written(profile(texts, repeated, shingle_words, percent), "shingle_profiles")
    sets, meeting = candidate_sets(profiles, percent)
    members = pivot_distances(sets, meeting)
    members = written(members if count_links else members.drop("copies", "pivots"), "pivot_distances")
    direct = (members.where((F.col("pivot") != F.col("set_id")) & (100 * F.col("common") >= percent * F.col("all")))
              .select(F.col("pivot").alias("a"), F.col("set_id").alias("b")))
    joined = join_regions(members, percent, block_rows, count_links)
    joined = written(joined, "set_links") if count_links else joined
    roots = connected_components(direct.unionByName(joined.where("b is not null").select("a", "b")))
    linked = (profiles.where("shared is not null").select("doc", "n", "set_id")
              .join(roots, F.col("set_id") == F.col("node"), "left")
              .withColumn("root", F.coalesce("root", "set_id")))
    smallest = linked.groupBy("root").agg(F.min("doc").alias("component"))
    alone = profiles.where("shared is null").select("doc", "n", F.col("doc").alias("component"))
    columns = [F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.col("component").alias("component_id")]
    if not count_links:
        return linked.join(smallest, "root").select("doc", "n", "component").unionByName(alone).select(*columns)
    # Equal sets link with each other, and alike with others.
    links = (joined.select(F.col("a").alias("set_id"), "links")
             .unionByName(profiles.where("shared is not null").groupBy("set_id").agg((F.count("*") - 1).alias("links")))
             .groupBy("set_id").agg(F.sum("links").alias("n_links")))
    return (linked.join(smallest, "root").join(links, "set_id").select("doc", "n", "component", "n_links")
            .unionByName(alone.withColumn("n_links", F.lit(0).cast("long"))).select(*columns, "n_links"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without near duplicates: of each component the row with
    the smallest id stays, with all its columns."""
    groups = similar_groups(docs, id_col, text_col, **options)
    gone = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("gone")).distinct()
    rows = carry(docs, id=F.col(id_col))
    return rows.join(gone, F.col("id") == F.col("gone"), "left_anti").select(f"{ROW}.*")
