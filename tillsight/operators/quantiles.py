"""Exact and approximate quantiles, quantile bins and global ranks at scale.

Spark's exact ``percentile`` merges every distinct value of a column into one
task, and an unpartitioned window moves every row to one task.  Neither
survives a customer table with hundreds of millions of rows, so this module
uses two distributed patterns instead:

* **Selection by bucket counts** (``order_statistics``).  Approximate split
  points come from ``percentile_approx`` (a mergeable sketch), rows are
  assigned to range buckets by a literal comparison tree (a narrow
  projection, no shuffle), the exact size of every bucket is counted with a
  hash aggregate, and only the few buckets that contain a wanted position are
  sorted.  A bucket that is still too large is refined recursively.  Results
  are exact; only counts and a handful of values reach the driver.  One scan
  serves any number of columns.

* **Global row numbers by range buckets** (``global_row_number``).  Split
  points are taken from a bounded sample, frozen as literals, and each row's
  rank is its row number inside its bucket plus the exact count of rows in
  earlier buckets.  The split key includes a unique tiebreaker, so one hot
  value is spread over many buckets.  Every step is deterministic, so a lost
  executor recomputes the same answer.

Quantile bins follow the right-closed convention with interpolated edges:
``bin = 1 + #{inner edges e : value > e}``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256
# Largest bucket sorted in a single task during exact selection.
REFINE_LIMIT = 2_000_000
# Target rows per bucket for global row numbers.
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 1024


class DuplicateEdgesError(ValueError):
    """Quantile bin edges coincide, so the bins are not well defined."""


# ---------------------------------------------------------------------------
# Range buckets
# ---------------------------------------------------------------------------

def _lex_le(keys: Sequence[Column], split: Sequence) -> Column:
    """keys <= split in lexicographic order (keys are non-null)."""
    k, s = keys[0], F.lit(split[0])
    if len(keys) == 1:
        return k <= s
    return (k < s) | ((k == s) & _lex_le(keys[1:], split[1:]))


def range_bucket(keys: Sequence[Column], splits: Sequence[Sequence]) -> Column:
    """Bucket index of a key against sorted split points.

    Bucket ``i`` holds keys with ``splits[i-1] < key <= splits[i]``; there are
    ``len(splits) + 1`` buckets.  Built as a balanced tree of comparisons, so a
    row costs ``log2(buckets)`` comparisons inside generated code.
    """
    keys = list(keys)

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(_lex_le(keys, splits[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(splits))


# ---------------------------------------------------------------------------
# Exact order statistics
# ---------------------------------------------------------------------------

def _pick_in_buckets(counted: DataFrame, wanted: dict[int, list[int]]) -> dict[tuple[int, int], object]:
    """Value at each local position inside the given buckets.

    ``counted`` has a row for each bucket ``_b`` and distinct value ``_v`` with
    the number ``_n`` of its copies, so ties cost one row each.
    """
    if not wanted:
        return {}
    w = Window.partitionBy("_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cum = (counted.where(F.col("_b").isin(list(wanted)))
           .withColumn("_hi", F.sum("_n").over(w)).withColumn("_lo", F.col("_hi") - F.col("_n")))
    cond = F.lit(False)
    for b, positions in wanted.items():
        for p in positions:
            cond = cond | ((F.col("_b") == b) & (F.col("_lo") <= p) & (F.col("_hi") > p))
    rows = cum.where(cond).select("_b", "_v", "_lo", "_hi").collect()
    return {(b, p): r["_v"] for b, positions in wanted.items() for p in positions
            for r in rows if r["_b"] == b and r["_lo"] <= p < r["_hi"]}


def _bucket_sizes(counted: DataFrame) -> dict[int, tuple[int, int]]:
    """Rows and distinct values of every bucket."""
    return {r["_b"]: (r["rows"], r["values"]) for r in counted.groupBy("_b").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("values")).collect()}


def _select(counted: DataFrame, wanted: dict[int, list[int]], sizes: dict[int, tuple[int, int]],
            buckets: int, refine_limit: int) -> dict[tuple[int, int], object]:
    """Values at the wanted positions of every bucket of ``counted``.

    A bucket with more distinct values than one task should sort is split at
    approximate quantiles of its distinct values, so every level has fewer of
    them, however often a single value occurs.  All buckets are split together."""
    large = [b for b in wanted if sizes[b][1] > refine_limit]
    out = _pick_in_buckets(counted, {b: ps for b, ps in wanted.items() if b not in large})
    if not large:
        return out
    inside = counted.where(F.col("_b").isin(large))
    probs = [i / buckets for i in range(1, buckets)]
    splits = {r["_b"]: sorted(set(r["_s"])) for r in inside.groupBy("_b").agg(
        F.percentile_approx("_v", probs, 10 * buckets).alias("_s")).collect()}
    bucket = F.lit(None).cast("int")
    for k, b in enumerate(large):
        part = F.lit(k * buckets) + range_bucket([F.col("_v")], [(s,) for s in splits[b]])
        bucket = F.when(F.col("_b") == b, part).otherwise(bucket)
    parts = inside.withColumn("_b", bucket)
    part_sizes = _bucket_sizes(parts)
    inner: dict[int, list[int]] = {}
    origin: dict[tuple[int, int], tuple[int, int]] = {}
    for k, b in enumerate(large):
        start = 0
        for part in range(k * buckets, (k + 1) * buckets):
            rows = part_sizes.get(part, (0, 0))[0]
            for p in wanted[b]:
                if start <= p < start + rows:
                    inner.setdefault(part, []).append(p - start)
                    origin[part, p - start] = b, p
            start += rows
    found = _select(parts, inner, part_sizes, buckets, refine_limit)
    return out | {origin[at]: value for at, value in found.items()}


def order_statistics(df: DataFrame, column: str, positions: Sequence[int], *,
                     buckets: int = DEFAULT_BUCKETS, refine_limit: int = REFINE_LIMIT) -> dict[int, object]:
    """Exact values at 0-based ``positions`` of the ascending non-null values."""
    counted = (df.select(F.lit(0).alias("_b"), F.col(column).alias("_v")).where(F.col("_v").isNotNull())
               .groupBy("_b", "_v").agg(F.count(F.lit(1)).alias("_n")).persist())
    try:
        sizes = _bucket_sizes(counted)
        if not sizes:
            raise ValueError(f"no non-null values in column {column!r}")
        wanted = sorted({int(p) for p in positions})
        if wanted and (wanted[0] < 0 or wanted[-1] >= sizes[0][0]):
            raise ValueError("position outside the column")
        return {p: v for (_, p), v in _select(counted, {0: wanted}, sizes, buckets, refine_limit).items()}
    finally:
        counted.unpersist()


def _as_fraction(q) -> Fraction:
    if isinstance(q, Fraction):
        return q
    if isinstance(q, int):
        return Fraction(q)
    return Fraction(repr(float(q)))


def lerp(lo: float, hi: float, t: float) -> float:
    """Linear interpolation, written as NumPy's quantile does it."""
    diff = hi - lo
    if t >= 0.5:
        return hi - diff * (1 - t)
    return lo + diff * t


def column_quantiles(df: DataFrame, spec: dict, *, buckets: int = DEFAULT_BUCKETS,
                     refine_limit: int = REFINE_LIMIT) -> tuple[dict, dict]:
    """Interpolated quantiles of several columns: ``{column: [probs]}``.

    Probabilities are taken as exact decimals (or ``Fraction``s), so the position
    q(n-1) is exact.  One scan counts the distinct values of all columns; the rest
    works on these counts, for all columns together.  Returns ``({column:
    quantiles}, {column: non-null count})``.
    """
    names = list(spec)
    pairs = F.array(*[F.struct(F.lit(i).alias("_b"), F.col(c).cast("double").alias("_v"))
                      for i, c in enumerate(names)])
    counted = (df.select(F.inline(pairs)).where(F.col("_v").isNotNull())
               .groupBy("_b", "_v").agg(F.count(F.lit(1)).alias("_n")).persist())
    try:
        sizes = _bucket_sizes(counted)
        plans = {}
        for i, c in enumerate(names):
            if i not in sizes:
                raise ValueError(f"no non-null values in column {c!r}")
            at = [_as_fraction(q) * (sizes[i][0] - 1) for q in spec[c]]
            plans[i] = [(math.floor(p), math.ceil(p), float(p - math.floor(p))) for p in at]
        wanted = {i: sorted({p for lo, hi, _ in plan for p in (lo, hi)}) for i, plan in plans.items()}
        stats = _select(counted, wanted, sizes, buckets, refine_limit)
    finally:
        counted.unpersist()
    out = {c: [lerp(float(stats[i, lo]), float(stats[i, hi]), t) for lo, hi, t in plans[i]]
           for i, c in enumerate(names)}
    return out, {c: sizes[i][0] for i, c in enumerate(names)}


def bin_edges(df: DataFrame, bins: dict, **kw) -> tuple[dict, dict]:
    """Edges of equal-count bins for several columns: ``{column: bins}``.

    Raises ``DuplicateEdgesError`` when two consecutive edges of a column are
    equal.
    """
    spec = {c: [Fraction(j, k) for j in range(k + 1)] for c, k in bins.items()}
    edges, counts = column_quantiles(df, spec, **kw)
    for c, e in edges.items():
        for a, b in zip(e, e[1:]):
            if not a < b:
                raise DuplicateEdgesError(f"bin edges of {c!r} are not unique: {e}")
    return edges, counts


def bin_by_edges(value: str | Column, inner_edges: Sequence[float]) -> Column:
    """1-based right-closed bin: 1 + number of inner edges strictly below."""
    v = F.col(value) if isinstance(value, str) else value
    total = F.lit(1)
    for e in inner_edges:
        total = total + F.when(v > F.lit(e), 1).otherwise(0)
    return F.when(v.isNotNull(), total)


def rank_bin(rank: str | Column, n: int, bins: int) -> Column:
    """Right-closed equal-count bin of a unique rank in 1..n.

    The edges over ranks are ``1 + k(n-1)/bins``; a rank is above edge ``k``
    exactly when ``k(n-1) < bins(rank-1)``, compared in integers.
    """
    r = F.col(rank) if isinstance(rank, str) else rank
    total = F.lit(1)
    for k in range(1, bins):
        total = total + F.when(F.lit(k * (n - 1)) < (r - 1) * bins, 1).otherwise(0)
    return total


def labelled(bin_col: Column, labels: Sequence) -> Column:
    """Map 1-based bins to labels (null stays null)."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), bin_col)


# ---------------------------------------------------------------------------
# Approximate quantiles (one pass, mergeable sketch)
# ---------------------------------------------------------------------------

def approximate_quantiles(df: DataFrame, column: str, probs: Sequence[float],
                          accuracy: int = 10_000) -> list:
    """Quantiles from ``percentile_approx``: each is a value of the column
    whose rank is within ``n / accuracy`` of the exact position."""
    row = df.agg(F.percentile_approx(F.col(column), list(map(float, probs)), accuracy)).first()
    return list(row[0]) if row[0] is not None else []


# ---------------------------------------------------------------------------
# Global row numbers
# ---------------------------------------------------------------------------

def global_row_number(df: DataFrame, order_cols: Sequence[str], name: str = "row_number",
                      *, rows_per_bucket: int = ROWS_PER_BUCKET,
                      max_buckets: int = MAX_BUCKETS, seed: int = 17,
                      n: int | None = None) -> tuple[DataFrame, int]:
    """Add a 1-based row number over the ascending, unique, non-null key
    ``order_cols``, without moving all rows to one task.

    Returns the numbered DataFrame and the row count.
    """
    keys = [F.col(c) for c in order_cols]
    if n is None:
        n = df.count()
    n_buckets = max(1, min(max_buckets, math.ceil(n / rows_per_bucket)))
    if n_buckets > 1:
        target = 40 * n_buckets
        fraction = min(1.0, target / n)
        sample = sorted(tuple(r) for r in df.select(*keys).sample(False, fraction, seed).collect())
        step = len(sample) / n_buckets
        splits = sorted({sample[int(step * i) - 1] for i in range(1, n_buckets) if int(step * i) >= 1})
        bucket = range_bucket(keys, splits) if splits else F.lit(0)
    else:
        bucket = F.lit(0)
    tagged = df.withColumn("_rb", bucket)
    counts = dict(tagged.groupBy("_rb").count().collect())
    offsets, acc = [], 0
    for b in range(max(counts) + 1 if counts else 1):
        offsets.append(acc)
        acc += counts.get(b, 0)
    w = Window.partitionBy("_rb").orderBy(*keys)
    numbered = (tagged
                .withColumn(name, (F.row_number().over(w)
                                   + F.element_at(F.array(*[F.lit(o) for o in offsets]),
                                                  F.col("_rb") + 1)).cast("long"))
                .drop("_rb"))
    return numbered, n
