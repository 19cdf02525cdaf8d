"""Column profiles: null counts and numeric summaries.

Each profile is one aggregate over the table (plus one selection job for
exact quartiles), returned as one row per column via ``stack``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.operators.quantiles import column_quantiles

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def _stack(row_exprs: list[list], names: list[str]) -> str:
    body = ", ".join(", ".join(r) for r in row_exprs)
    return f"stack({len(row_exprs)}, {body}) AS ({', '.join(names)})"


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, null_count) for every column; NaN counts as null."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).cast("long").alias(f"n{i}"))
    row = df.agg(*aggs)
    rows = [[f"'{f.name}'", f"n{i}"] for i, f in enumerate(df.schema.fields)]
    return row.selectExpr(_stack(rows, ["column_name", "null_count"]))


def describe_columns(df: DataFrame, columns: Sequence[str], exact: bool = True,
                     accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std, min, p25/p50/p75 (linear interpolation) and
    max of each column over its non-null values."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"c{i}"), F.avg(v).alias(f"m{i}"),
                 F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
        if not exact:
            aggs.append(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
    base = df.agg(*aggs)
    if exact:
        stats = base.first()
        counts = {c: int(stats[f"c{i}"]) for i, c in enumerate(columns)}
        nonempty = [c for c in columns if counts[c] > 0]
        qs = {}
        if nonempty:
            qs, _ = column_quantiles(df.select(*[F.col(c).cast("double").alias(c) for c in nonempty]),
                                     {c: ["0.25", "0.5", "0.75"] for c in nonempty})
        spark = df.sparkSession
        rows = []
        for i, c in enumerate(columns):
            q = qs.get(c, [None, None, None])
            rows.append((c, counts[c], stats[f"m{i}"], stats[f"s{i}"], stats[f"lo{i}"],
                         q[0], q[1], q[2], stats[f"hi{i}"]))
        return spark.createDataFrame(rows, DESCRIBE_SCHEMA)
    rows = [[f"'{c}'", f"CAST(c{i} AS BIGINT)", f"m{i}", f"s{i}", f"lo{i}",
             f"q{i}[0]", f"q{i}[1]", f"q{i}[2]", f"hi{i}"] for i, c in enumerate(columns)]
    return base.selectExpr(_stack(rows, ["column_name", "count", "mean", "std", "min",
                                         "p25", "p50", "p75", "max"]))


DESCRIBE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("p25", T.DoubleType()),
    T.StructField("p50", T.DoubleType()),
    T.StructField("p75", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
])
