"""Scoring a lifetime summary with fitted models (narrow projections only)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.models import (
    PurchaseModel,
    SpendModel,
    clv_from_expected,
    expected_order_value,
    expected_purchases,
    month_horizons,
)


def with_expected_purchases(df: DataFrame, model: PurchaseModel, horizons: dict[str, float],
                            x="frequency", tx="span_weeks", T="age_weeks") -> DataFrame:
    """Add one expected-purchases column per ``{name: weeks}``."""
    return df.withColumns({name: expected_purchases(model, t, x, tx, T)
                           for name, t in horizons.items()})


def with_expected_order_value(df: DataFrame, model: SpendModel, name="expected_order_value",
                              x="frequency", m="monetary") -> DataFrame:
    return df.withColumn(name, expected_order_value(model, x, m))


def with_clv(df: DataFrame, purchase: PurchaseModel, value_col: str,
             months: int | Sequence[int], name: str | Sequence[str] = "clv",
             discount_rate: float = 0.01,
             x="frequency", tx="span_weeks", T="age_weeks") -> DataFrame:
    """Add discounted lifetime value over ``months`` (or several horizons).

    Expected purchases at each month end are computed once as temporary
    columns and shared by all horizons.
    """
    horizons = [months] if isinstance(months, int) else list(months)
    names = [name] if isinstance(name, str) else list(name)
    longest = max(horizons)
    weeks = month_horizons(longest)
    tmp = [f"_cum_e{i}" for i in range(1, longest + 1)]
    out = df.withColumns({c: expected_purchases(purchase, w, x, tx, T) for c, w in zip(tmp, weeks)})
    value = F.col(value_col)
    out = out.withColumns({
        nm: clv_from_expected([F.col(c) for c in tmp[:h]], value, discount_rate)
        for nm, h in zip(names, horizons)})
    return out.drop(*tmp)
