"""Top-k selection with a stable rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: str, k: int, tiebreak: Sequence[str], rank_name: str = "rank",
          descending: bool = True) -> DataFrame:
    """The ``k`` rows with the highest (or lowest) non-null ``by``.

    Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k followed by
    a merge of k rows per partition (``TakeOrderedAndProject``), so the rank
    window afterwards only ever sees ``k`` rows.
    """
    order = [F.col(by).desc() if descending else F.col(by).asc()] + [F.col(c).asc() for c in tiebreak]
    best = df.where(F.col(by).isNotNull()).orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
