"""What customers may buy and spend next, against plain Python."""

import itertools
from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import data_dir
from tillsight.functions.models import PurchaseModel, SpendModel
from tillsight.operators.spend_ranges import with_spend_ranges
from tillsight.plans import next_purchase


def test_pairs_are_returned_once_for_a_group_of_customers(spark, monkeypatch):
    """However many parts a shuffle has: every part returns sums for all pairs."""
    parts, count = [], next_purchase.bought_together
    monkeypatch.setattr(next_purchase, "bought_together", lambda *args: parts.append(args[2]) or count(*args))
    next_purchase.product_recommendations(spark, data_dir("sf0.001"))
    assert parts == [1]


def follows(purchases: list, sequence: tuple) -> bool:
    end = None
    for product in sequence:
        later = [d for d, p in purchases if p == product and (end is None or d > end)]
        if not later:
            return False
        end = min(later)
    return True


def test_sequences_of_products(spark, tmp_path):
    """On made-up purchases of five products, against every sequence of up to four."""
    rng = np.random.default_rng(3)
    rows = [(f"i{c}-{day}", "ABCDE"[min(int(rng.exponential(1.2)), 4)], f"2024-01-{day:02d} 10:00:00", c)
            for c in range(60) for day in rng.integers(1, 9, rng.integers(1, 9)) for _ in range(2)]
    spark.createDataFrame(rows, "invoice string, stock_code string, at string, customer_id long").selectExpr(
        "invoice", "stock_code", "'thing' AS description", "2L AS quantity", "CAST(at AS TIMESTAMP_NTZ) AS invoice_date",
        "1.5D AS price", "customer_id", "'France' AS country", "CAST(at AS TIMESTAMP_NTZ) AS ingested_at",
    ).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    history = defaultdict(list)
    for _, product, at, customer in rows:
        history[customer].append((at, product))
    count = lambda s: sum(follows(h, s) for h in history.values())
    want = {s: count(s) for size in (2, 3, 4) for s in itertools.product("ABCDE", repeat=size)}
    want = {s: n for s, n in want.items() if n >= 0.1 * len(history)}
    got = next_purchase.product_sequences(spark, str(tmp_path), min_share=0.1).collect()
    assert {tuple(r.products): r.customers for r in got if len(r.products) <= 4} == want
    assert any(len(s) == 4 for s in want)
    for r in got:
        assert r.share == pytest.approx(r.customers / len(history))
        assert r.next_share == pytest.approx(r.customers / count(tuple(r.products[:-1])))


def test_sequences_nobody_follows_are_not_stored(spark, tmp_path):
    """Made-up customers who bought 120 products at once and two of them again."""
    spark.range(300).selectExpr("id AS customer_id", "explode(sequence(0, 121)) AS n").selectExpr(
        "concat('i', customer_id, '-', n div 120) AS invoice", "concat('P', n % 120) AS stock_code", "'thing' AS description",
        "2L AS quantity", "make_timestamp_ntz(2024, 1, 1 + n div 120, 10, 0, 0) AS invoice_date", "1.5D AS price", "customer_id",
        "'France' AS country", "TIMESTAMP_NTZ'2024-02-01 00:00:00' AS ingested_at",
    ).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    stored = lambda: sum(i.memSize() + i.diskSize() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo())
    before = stored()
    got = next_purchase.product_sequences(spark, str(tmp_path), min_share=0.1)
    assert stored() - before < 100_000
    assert {(*r.products, r.customers) for r in got.collect()} == {(f"P{n}", p, 300) for n in range(120) for p in ("P0", "P1")}


def test_spend_ranges(spark):
    """Against a known case, and against exact chances of an order."""
    summary = spark.createDataFrame([(1, 2, 30.43, 38.86, 22.35), (2, 40, 50.0, 50.2, 10.0), (3, 2, 1.0, 90.0, 5.0)],
                                    "customer_id long, frequency long, span_weeks double, age_weeks double, monetary double")
    got = with_spend_ranges(summary, PurchaseModel(0.243, 4.414, 0.793, 2.426), SpendModel(6.25, 3.74, 15.44)).toPandas()
    first, often, gone = got.sort_values("customer_id").itertuples()
    assert first.buy_chance == pytest.approx(0.307, abs=5e-4)
    assert (first.spend_low, first.spend_median) == (0, 0) and first.spend_high == pytest.approx(36.7, rel=0.05)
    assert often.buy_chance > 0.9 and 0 < often.spend_low < often.spend_median < often.spend_high
    assert gone.buy_chance < 0.1 and gone.spend_high == 0
