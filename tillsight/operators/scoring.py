"""RFM scoring: quintile scores, score code and segment name.

Scores are right-closed equal-count bins with interpolated edges.  Recency and
monetary bins compare each value with literal edges (a narrow projection).
The frequency score bins the unique rank by (frequency, id), so equal
frequencies can score differently; the rank is a distributed global row
number, never a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.segments import SEGMENT_RULES, rfm_code, segment_label
from tillsight.operators.quantiles import (
    DuplicateEdgesError,
    bin_by_edges,
    bin_edges,
    global_row_number,
    rank_bin,
)

RFM_COLUMNS = ["recency", "frequency", "monetary", "recency_score",
               "frequency_score", "monetary_score", "rfm_code", "segment"]


def frequency_rank(customers: DataFrame, key: str = "customer_id",
                   bins: int = 5, n: int | None = None) -> tuple[DataFrame, int]:
    """Add ``frequency_rank`` (1..n by frequency, then id) and its score."""
    ranked, n = global_row_number(customers, ["frequency", key], "frequency_rank", n=n)
    if n < 2:
        raise DuplicateEdgesError("frequency score needs at least two customers")
    return ranked.withColumn("frequency_score", rank_bin("frequency_rank", n, bins).cast("int")), n


def score_rfm(customers: DataFrame, key: str = "customer_id", bins: int = 5,
              rules: Sequence[tuple[str, str]] = SEGMENT_RULES) -> DataFrame:
    """Scores, code and segment for a table of (key, recency, frequency,
    monetary).  The input should be persisted: edges and ranks read it a few
    times.  Raises ``DuplicateEdgesError`` when bin edges coincide.
    """
    edges, counts = bin_edges(customers, {"recency": bins, "monetary": bins})
    n = counts["recency"]
    ranked, _ = frequency_rank(customers, key, bins, n=n)
    return (ranked
            .withColumn("recency_score",
                        (F.lit(bins + 1) - bin_by_edges("recency", edges["recency"][1:-1])).cast("int"))
            .withColumn("monetary_score", bin_by_edges("monetary", edges["monetary"][1:-1]).cast("int"))
            .withColumn("rfm_code", rfm_code("recency_score", "frequency_score"))
            .withColumn("segment", segment_label("rfm_code", rules))
            .select(key, "recency", "frequency", "monetary", "recency_score",
                    "frequency_score", "monetary_score", "rfm_code", "segment"))


VALUE_TIERS = ("D", "C", "B", "A")


def value_tiers(df: DataFrame, column: str, labels: Sequence[str] = VALUE_TIERS,
                name: str = "segment") -> DataFrame:
    """Equal-count tiers of ``column`` (lowest label first), right-closed, with
    interpolated edges over the non-null values.  Null values get a null tier;
    coinciding edges raise ``DuplicateEdgesError``."""
    edges, _ = bin_edges(df, {column: len(labels)})
    inner = edges[column][1:-1]
    return df.withColumn(name, F.element_at(F.array(*[F.lit(x) for x in labels]),
                                            bin_by_edges(column, inner)))


# ---------------------------------------------------------------------------
# Scores within groups (countries, snapshot dates)
# ---------------------------------------------------------------------------

def rank_within_groups(df: DataFrame, group: str, order_cols: Sequence[str],
                        name: str) -> DataFrame:
    """1-based rank within each group plus the group size ``_gn``.

    A global row number over (group, order...) becomes a rank within the group
    by subtracting the group's first row number.  Firsts and sizes come from
    one aggregate by group (one row per group); the join back is left to
    adaptive execution, which broadcasts that table when its measured size
    is small and otherwise keeps a shuffle join with skew splitting.
    """
    ranked, _ = global_row_number(df, [group, *order_cols], "_grank")
    ranked = ranked.persist(StorageLevel.MEMORY_AND_DISK)
    firsts = ranked.groupBy(group).agg(F.min("_grank").alias("_gfirst"),
                                       F.count(F.lit(1)).alias("_gn"))
    return (ranked.join(firsts, group)
            .withColumn(name, F.col("_grank") - F.col("_gfirst") + 1)
            .drop("_grank", "_gfirst"))


def _interpolate(lo: Column, hi: Column, t: Column) -> Column:
    """``lerp`` as a column expression (same arithmetic, so same doubles)."""
    diff = hi - lo
    return (F.when(t == 0, lo)
            .when(t >= 0.5, hi - diff * (F.lit(1.0) - t))
            .otherwise(lo + diff * t))


def _group_edges(df: DataFrame, group: str, value: str, key: str, bins: int) -> DataFrame:
    """Per group: inner bin edges ``_e1.._e{bins-1}`` of ``value`` and ``_ok``
    (at least two rows and strictly increasing edges).

    Edge ``j`` sits at position ``j(n-1)/bins`` of the group's sorted values;
    the two values around it are picked by an aggregate by group, so nothing
    per group passes through the driver.
    """
    ranked = rank_within_groups(df, group, [value, key], "_r")
    p = F.col("_r") - 1
    picks = []
    for j in range(bins + 1):
        lo = F.expr(f"({j} * (_gn - 1)) div {bins}")
        hi = F.expr(f"({j} * (_gn - 1) + {bins - 1}) div {bins}")
        v = F.col(value).cast("double")
        picks += [F.max(F.when(p == lo, v)).alias(f"_lo{j}"), F.max(F.when(p == hi, v)).alias(f"_hi{j}")]
    picked = ranked.groupBy(group).agg(F.max("_gn").alias("_gn"), *picks)
    edges = []
    for j in range(bins + 1):
        t = F.expr(f"CAST(({j} * (_gn - 1)) % {bins} AS DOUBLE) / {bins}")
        edges.append(_interpolate(F.col(f"_lo{j}"), F.col(f"_hi{j}"), t))
    increasing = F.lit(True)
    for a, b in zip(edges, edges[1:]):
        increasing = increasing & (a < b)
    ok = (F.col("_gn") >= 2) & F.coalesce(increasing, F.lit(False))
    return picked.select(group, ok.alias("_ok"),
                         *[F.when(F.col("_gn") >= 2, edges[j]).alias(f"_e{j}") for j in range(1, bins)])


def score_rfm_grouped(customers: DataFrame, group: str, key: str = "customer_id", bins: int = 5,
                      rules: Sequence[tuple[str, str]] = SEGMENT_RULES,
                      drop_failed: bool = False) -> DataFrame:
    """RFM scores computed separately within each ``group``.

    A group with fewer than two customers, or whose recency or monetary edges
    coincide, gets null scores (or is dropped with ``drop_failed``).
    """
    def edges(value, tag):
        e = _group_edges(customers, group, value, key, bins)
        return e.select(group, F.col("_ok").alias(f"_ok_{tag}"),
                        *[F.col(f"_e{j}").alias(f"_{tag}{j}") for j in range(1, bins)])

    r_edges, m_edges = edges("recency", "r"), edges("monetary", "m")
    ranked = rank_within_groups(customers, group, ["frequency", key], "_fr")
    # One row per group on the right: adaptive execution broadcasts these
    # when small (the usual case) and shuffles otherwise.
    scored = (ranked.join(r_edges, group).join(m_edges, group)
              .withColumn("_ok", F.col("_ok_r") & F.col("_ok_m") & (F.col("_gn") >= 2)))
    if drop_failed:
        scored = scored.where(F.col("_ok"))

    def bin_cols(value, tag):
        total = F.lit(1)
        for j in range(1, bins):
            total = total + F.when(F.col(value) > F.col(f"_{tag}{j}"), 1).otherwise(0)
        return total

    fscore = F.lit(1)
    for k in range(1, bins):
        fscore = fscore + F.when(F.lit(k) * (F.col("_gn") - 1) < (F.col("_fr") - 1) * bins, 1).otherwise(0)
    ok = F.col("_ok")
    out = (scored
           .withColumn("recency_score", F.when(ok, F.lit(bins + 1) - bin_cols("recency", "r")).cast("int"))
           .withColumn("frequency_score", F.when(ok, fscore).cast("int"))
           .withColumn("monetary_score", F.when(ok, bin_cols("monetary", "m")).cast("int"))
           .withColumn("rfm_code", F.when(ok, rfm_code("recency_score", "frequency_score")))
           .withColumn("segment", F.when(ok, segment_label("rfm_code", rules))))
    return out.select(group, key, "recency", "frequency", "monetary", "recency_score",
                      "frequency_score", "monetary_score", "rfm_code", "segment")
