"""Outlier limits from the 1% and 99% quantiles, and capping to them.

limits: low = p01 - 1.5 (p99 - p01), high = p99 + 1.5 (p99 - p01), with p01
and p99 linearly interpolated.  All requested columns share one count
aggregate and one selection job; capping is a narrow projection with the
limits as literals, so nothing is joined or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.operators.quantiles import approximate_quantiles, column_quantiles


@dataclass(frozen=True)
class Limits:
    column: str
    p01: float
    p99: float
    low: float
    high: float


def _limits(column: str, lo_q: float, hi_q: float, factor: float) -> Limits:
    spread = hi_q - lo_q
    return Limits(column, lo_q, hi_q, lo_q - factor * spread, hi_q + factor * spread)


def outlier_limits(df: DataFrame, columns: Sequence[str], low: str | float = "0.01",
                   high: str | float = "0.99", factor: float = 1.5) -> dict[str, Limits]:
    """Exact interpolated limits for each column (nulls ignored)."""
    qs, _ = column_quantiles(df, {c: [low, high] for c in columns})
    return {c: _limits(c, qs[c][0], qs[c][1], factor) for c in columns}


def approximate_outlier_limits(df: DataFrame, columns: Sequence[str], low: float = 0.01,
                               high: float = 0.99, factor: float = 1.5,
                               accuracy: int = 10_000) -> dict[str, Limits]:
    """Limits from ``percentile_approx`` in one pass (rank error n/accuracy)."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), [low, high], accuracy).alias(c)
                   for c in columns]).first()
    out = {}
    for c in columns:
        lo_q, hi_q = (float(v) for v in row[c])
        out[c] = _limits(c, lo_q, hi_q, factor)
    return out


def cap_to_limits(df: DataFrame, limits: dict[str, Limits]) -> DataFrame:
    """Clamp each limited column to [low, high] as a double; nulls stay null
    and every row is kept."""
    repl = {}
    for c, lim in limits.items():
        v = F.col(c).cast("double")
        repl[c] = (F.when(v < F.lit(lim.low), F.lit(lim.low))
                   .when(v > F.lit(lim.high), F.lit(lim.high))
                   .otherwise(v))
    return df.withColumns(repl)


LIMITS_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("p01", T.DoubleType()),
    T.StructField("p99", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
])


def limits_frame(spark: SparkSession, limits: dict[str, Limits]) -> DataFrame:
    """The limits as a small DataFrame, one row per column."""
    return spark.createDataFrame(
        [(lim.column, lim.p01, lim.p99, lim.low, lim.high) for lim in limits.values()],
        LIMITS_SCHEMA)


__all__ = ["Limits", "outlier_limits", "approximate_outlier_limits", "cap_to_limits",
           "limits_frame", "approximate_quantiles"]
