"""Mixing of sources to target weights by pivotal dependent rounding.

Every document of a source should enter the mix ``target / source size`` times.
The whole part of that rate is taken as full copies.  The fractional part is
rounded in pairs: two documents exchange words at random, the expected number
of copies of each unchanged, until one of them is in or out for good; the other
meets the next document.  The words a source gives thus stay at its target but
for one document's fraction.  Each leaf (a hash share of one source) leaves one
open document; these meet in a reduction tree with ``fan_in`` branches.

A document that holds over ``LARGE`` of its source's target could leave the
source far off.  Such documents, few by their size, are rounded first, and the
others of the source get what is then left of the target.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.text import ROW, carry, word_count, written
from tillsight.session import checkpoint_root

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
LEAF_ROWS = 5_000
FAN_IN = 64
LARGE = 0.01
EPS = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Target words per source from rows of ``source`` and ``size``.

    Sources in code point order, null last, take the weights in turn and share
    all words by them.  No target exceeds ``max_copies`` times its source; what
    is above is shared again by weight.  With the sources ordered by cap per
    weight, the capped ones come first, so running sums find them all."""
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    by_cap = Window.orderBy("cap_per_weight", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    w = F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1)
    cap = max_copies * F.col("source_size")
    level = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
            .withColumn("source_no", F.row_number().over(in_order) - 1)
            .withColumn("weight", w)
            .withColumn("cap_per_weight", cap / F.col("weight"))
            .withColumn("free", F.sum("source_size").over(everything)
                        - F.coalesce(F.sum(cap).over(by_cap), F.lit(0)))
            .withColumn("free_weight", F.sum("weight").over(everything)
                        - F.coalesce(F.sum("weight").over(by_cap), F.lit(0)))
            .withColumn("capped", F.col("free") / F.col("free_weight") > F.col("cap_per_weight"))
            .withColumn("left", F.sum("source_size").over(everything)
                        - F.coalesce(F.sum(F.when(F.col("capped"), cap)).over(everything), F.lit(0)))
            .withColumn("target", F.when(F.col("capped"), cap.cast("double"))
                        .otherwise(F.least(cap.cast("double"), F.col("left") * F.col("weight") / level)))
            .select("source", "source_no", "source_size", "n_docs", "target"))


def round_in_pairs(group: pd.DataFrame) -> pd.DataFrame:
    """Settle ``share`` of all rows but one at 0 or 1, by descending size, so
    that the row left open is a small one.  ``luck`` is each row's own draw."""
    group = group.sort_values(["size", "luck", "leaf"], ascending=[False, True, True], kind="stable")
    share, size, luck = (group[c].tolist() for c in ("share", "size", "luck"))
    held = -1
    for i, f in enumerate(share):
        if not EPS < f < 1 - EPS:
            share[i] = float(round(f))
        elif not size[i]:
            share[i] = float(luck[i] < f)
        elif held < 0:
            held = i
        else:
            a, b = share[held] * size[held], f * size[i]
            up, down = min(a, size[i] - b), min(b, size[held] - a)
            moved = up if luck[i] * (up + down) < down else -down
            share[held], share[i] = (a - moved) / size[held], (b + moved) / size[i]
            for k in (held, i):
                if not EPS < share[k] < 1 - EPS:
                    share[k] = float(round(share[k]))
            held = next((k for k in (i, held) if 0 < share[k] < 1), -1)
    return group.assign(share=share)


def round_large(group: pd.DataFrame) -> pd.DataFrame:
    """Settle the large documents of one source, the largest first, each against
    all that are smaller: it goes by its luck, and they make up for it.  Only
    where they could not, it goes the way that ends nearer to the target."""
    group = group.sort_values(["size", "luck"], ascending=[False, True], kind="stable")
    left, rest, most = (group[c].iloc[0] for c in ("target", "source_size", "max_copies"))
    taken = []
    for size, luck in zip(group["size"].tolist(), group["luck"].tolist()):
        rate = min(max(left / rest, 0.0), most)
        copies = int(rate + EPS)
        rest -= size
        if rate - copies > EPS:
            short = max(0.0, left - copies * size - rest * most)
            over = max(0.0, (copies + 1) * size - left)
            copies += luck < rate - copies if short == over else over < short
        left -= copies * size
        taken.append(copies)
    return group.assign(whole=taken, share=0.0)


def _settle(open_rows: DataFrame, *keys: str, how=round_in_pairs) -> DataFrame:
    return open_rows.groupBy(*keys).applyInPandas(how, open_rows.schema)


def _with_rate(rows: DataFrame, rate: Column) -> DataFrame:
    return (rows.withColumn("rate", rate).withColumn("whole", F.floor(F.col("rate") + EPS))
            .withColumn("share", F.greatest(F.lit(0.0), F.col("rate") - F.col("whole"))))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[int, ...] = WEIGHTS,
                max_copies: int = MAX_COPIES, seed: int = 0, leaf_rows: int = LEAF_ROWS,
                fan_in: int = FAN_IN) -> DataFrame:
    """One row per document: id, ``size`` (words), ``source_size``, ``target``
    (of its source), ``copies`` in the mix, and ``taken`` = copies * size.

    The draw depends only on ids, texts and ``seed``, so reruns agree.  A null
    source is a source of its own, named last; a null text has size 0, and such
    documents are drawn at their source's rate too.  Repeated rows are drawn
    each on its own.  An empty table gives an empty result."""
    checkpoint_root(docs.sparkSession)
    sizes = written(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))).alias("luck")), "document_sizes")
    targets = source_targets(sizes, weights, max_copies)
    is_large = F.col("size") > LARGE * F.col("target")
    rows = (sizes.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
            .withColumn("large", is_large)
            .withColumn("leaf", F.pmod(F.xxhash64("luck"), F.ceil(F.col("n_docs") / leaf_rows)))
            .withColumn("luck", F.pmod("luck", F.lit(2**40)) / F.lit(float(2**40))))
    limit = lambda rate: F.greatest(F.lit(0.0), F.least(rate, F.lit(float(max_copies))))

    # What the large documents of each source take, and what is left for the others.
    large = (rows.where("large").withColumn("max_copies", F.lit(max_copies))
             .withColumn("whole", F.lit(0).cast("long")).withColumn("share", F.lit(0.0)))
    large = _settle(large, "source_no", how=round_large).checkpoint()
    copies = (F.col("whole") + F.round("share")).cast("long")
    gone = large.groupBy("source_no").agg(F.sum(copies * F.col("size")).alias("large_taken"),
                                          F.sum("size").alias("large_size"))
    left = F.col("target") - F.coalesce("large_taken", F.lit(0))
    rest_size = F.col("source_size") - F.coalesce("large_size", F.lit(0))
    rest = _with_rate(rows.where("not large").join(gone, "source_no", "left"),
                      limit(F.when(rest_size > 0, left / rest_size).otherwise(F.lit(0.0))))
    columns = ["id", "size", "source_no", "source_size", "target", "whole", "share", "leaf", "luck"]
    settled = _settle(rest.select(*columns), "source_no", "leaf").checkpoint()

    is_open = (F.col("share") > 0) & (F.col("share") < 1)
    # One open row at most is left by each (source, leaf), which names it from here on.
    tree = settled.where(is_open).select("source_no", "leaf", "size", "share", "luck",
                                         F.col("leaf").alias("from_leaf"))
    decided = None
    while tree.agg(F.max("leaf")).first()[0]:
        tree = _settle(tree.withColumn("leaf", F.floor(F.col("leaf") / fan_in)), "source_no", "leaf").checkpoint()
        done = tree.where(~is_open)
        decided = done if decided is None else decided.unionByName(done)
        tree = tree.where(is_open)
    last_ones = tree.withColumn("share", (F.col("luck") < F.col("share")).cast("double"))
    decided = last_ones if decided is None else decided.unionByName(last_ones)
    decided = decided.select("source_no", F.col("from_leaf").alias("leaf"), F.col("share").alias("late_share"))
    settled = (settled.join(decided, ["source_no", "leaf"], "left")
               .withColumn("share", F.when(is_open, F.col("late_share")).otherwise(F.col("share"))))
    return (settled.select(*columns).unionByName(large.select(*columns))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).alias("taken")))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", **options) -> DataFrame:
    """The mix itself: every document as often as :func:`mix_sources` takes it,
    with all its columns.  Rows that share an id are taken alike."""
    copies = (mix_sources(docs, id_col, text_col, source_col, **options)
              .groupBy(F.col(id_col).alias("mix_id")).agg(F.max("copies").alias("copies"))
              .where("copies > 0"))
    rows = carry(docs, id=F.col(id_col))
    return (rows.join(copies, F.col("id").eqNullSafe(F.col("mix_id")))
            .select(ROW, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select(f"{ROW}.*"))
