"""Exact duplicates of texts, with frequent texts kept out of the shuffle.

A Misra-Gries style sketch over the digests of all texts names the frequent
ones.  Their exact counts and surviving ids are then taken from the data and
broadcast (at most ``heavy_limit`` rows), so copies of frequent texts are
settled where they are read.  Only the survivors of frequent texts and the
rarer texts are shuffled by digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.text import ROW, carry, fold_ascii

# Digests the sketch tracks; any text with more than about 1/TRACKED of all
# rows is among them.  HEAVY_LIMIT bounds the broadcast table.
TRACKED = 4096
HEAVY_LIMIT = 1000


def _heavy(keyed: DataFrame, heavy_limit: int, tracked: int) -> DataFrame:
    frequent = (keyed.agg(F.expr(f"approx_top_k(digest, {heavy_limit}, {tracked})").alias("top"))
                .select(F.explode("top").alias("t"))
                .where("t.count > 1")
                .select(F.col("t.item").alias("digest")))
    return (keyed.join(F.broadcast(frequent), "digest", "left_semi")
            .groupBy("digest").agg(F.max("id").alias("heavy_keep"), F.count("*").alias("heavy_size"))
            .where("heavy_size > 1"))


def _marked(docs: DataFrame, id_col: str, text_col: str, heavy_limit: int, tracked: int) -> DataFrame:
    keyed = carry(docs, id=F.col(id_col), digest=F.sha2(fold_ascii(F.col(text_col)), 256))
    known = keyed.join(F.broadcast(_heavy(keyed, heavy_limit, tracked)), "digest", "left")
    settled = F.col("heavy_size").isNotNull() & ~F.col("id").eqNullSafe(F.col("heavy_keep"))
    group = Window.partitionBy("digest")
    copies = known.where(settled).select(
        ROW, "digest", "id", F.col("heavy_keep").alias("keep_id"),
        F.col("heavy_size").alias("group_size"), F.lit(False).alias("kept"))
    rest = known.where(~settled).select(
        ROW, "digest", "id", F.max("id").over(group).alias("keep_id"),
        F.coalesce("heavy_size", F.count("*").over(group)).alias("group_size"),
        (F.row_number().over(group.orderBy(F.desc_nulls_last("id"))) == 1).alias("kept"))
    return copies.unionByName(rest)


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    heavy_limit: int = HEAVY_LIMIT, tracked: int = TRACKED) -> DataFrame:
    """One row per input row: ``id_col``, ``keep_id`` (largest id among equal
    texts), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they match after lower-casing A-Z; null counts as the
    empty text.  Exactly one row of each group is kept: the one with the
    largest id, any one of them where that row is repeated.  A null id is
    smaller than every other.  An empty table gives an empty result."""
    return _marked(docs, id_col, text_col, heavy_limit, tracked).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept",
        F.col("digest").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    heavy_limit: int = HEAVY_LIMIT, tracked: int = TRACKED) -> DataFrame:
    """The rows that :func:`mark_duplicates` keeps, with all their columns."""
    return _marked(docs, id_col, text_col, heavy_limit, tracked).where("kept").select(f"{ROW}.*")
