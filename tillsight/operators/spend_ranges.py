"""Ranges for the spend of each customer, under the purchase and spend models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.models import PurchaseModel, SpendModel, still_active

LEVELS = {"spend_low": 0.1, "spend_median": 0.5, "spend_high": 0.9}
DRAWS = 20_000


def with_spend_ranges(summary: DataFrame, purchases: PurchaseModel, spend: SpendModel, weeks: float = 12.0,
                      draws: int = DRAWS) -> DataFrame:
    """Add ``buy_chance``, the chance of any order in the next ``weeks``, and the
    10 %, 50 % and 90 % quantiles of spend, to a lifetime summary.

    The chance is exact.  Quantiles above 0 are read from ``draws`` simulated
    futures of each customer: at 20,000, their level is off by under 0.01 for
    about 99.5 % of customers at worst.  Draws depend on the customer's id only."""
    r, alpha, a, b = purchases.r, purchases.alpha, purchases.a, purchases.b
    p, q, v = spend.p, spend.q, spend.v

    def spends(row, rng: np.random.Generator) -> np.ndarray:
        """Spend in the futures with an order, of a customer who is active now."""
        x = row.frequency
        due = rng.poisson(rng.gamma(r + x, 1 / (alpha + row.age_weeks), draws) * weeks)
        due = due[due > 0]
        # The order after which they stop, by a chance of their own; beyond what fits, never.
        stop = np.maximum(rng.beta(a, b + x, len(due)), 1e-12)
        orders = np.minimum(due, rng.geometric(stop))
        return rng.gamma(p * orders) / rng.gamma(p * x + q, 1 / (v + x * row.monetary), len(due))

    def simulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ranges = np.zeros((len(batch), len(LEVELS)))
            for n, row in enumerate(batch.itertuples()):
                # Levels among the futures with an order; all others spend nothing.
                levels = [1 - (1 - level) / row.buy_chance if row.buy_chance > 1 - level else None for level in LEVELS.values()]
                if any(level is not None for level in levels):
                    found = spends(row, np.random.default_rng(row.seed))
                    if len(found):
                        ranges[n] = [0 if level is None else np.quantile(found, level) for level in levels]
            yield batch.drop(columns="seed").assign(**dict(zip(LEVELS, ranges.T)))

    order = 1 - F.pow((alpha + F.col("age_weeks")) / (alpha + F.col("age_weeks") + weeks), r + F.col("frequency"))
    known = summary.withColumn("buy_chance", still_active(purchases) * order)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in known.schema)
    return (known.withColumn("seed", F.xxhash64("customer_id").bitwiseAND(F.lit(2**62 - 1)))
            .mapInPandas(simulate, schema + "".join(f", {c} double" for c in LEVELS)))
