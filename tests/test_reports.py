"""Reports over segments, tiers and returns against pandas."""

import pandas as pd
import pytest

from tillsight.plans import lines, omnichannel, predicted


def test_returns_take_the_latest_earlier_sale(spark, sf0001):
    got = lines.match_returns_to_sales(spark, sf0001).toPandas()
    rows = pd.read_parquet(f"{sf0001}/invoice_lines.parquet").dropna(subset=["customer_id"])
    rows = rows.drop(columns="ingested_at").drop_duplicates()
    cancelled = rows.invoice.str.contains("C")
    returned = rows[cancelled & (rows.quantity < 0)]
    sales = rows[~cancelled & (rows.quantity > 0)]
    keys = ["invoice", "stock_code", "customer_id", "invoice_date"]
    assert len(got) == len(returned.drop_duplicates(keys)) > 0
    assert got.returned_quantity.sum() == -returned.quantity.sum()
    for r in got.itertuples():
        own = sales[(sales.customer_id == r.customer_id) & (sales.stock_code == r.stock_code)
                    & (sales.invoice_date <= r.invoice_date)]
        if own.empty:
            assert r.sale_invoice is None and pd.isna(r.days_to_return)
        else:
            latest = own[own.invoice_date == own.invoice_date.max()]
            assert (r.sale_invoice, r.sale_date) == (latest.invoice.min(), own.invoice_date.max())
            assert r.days_to_return == (r.invoice_date - r.sale_date).days


def test_predicted_tier_profile_adds_up(spark, sf0001):
    got = predicted.predicted_tier_profile(spark, sf0001).toPandas().set_index("segment")
    table = predicted.predicted_clv_tiers(spark, sf0001).toPandas()
    want = table.groupby("segment")
    assert got.customers.to_dict() == want.size().to_dict()
    for c in ("clv", "frequency", "purchases_4w"):
        assert got[f"{c}_mean"].to_dict() == pytest.approx(want[c].mean().to_dict())
        assert got[f"{c}_sum"].to_dict() == pytest.approx(want[c].sum().to_dict())


def test_active_probability_falls_with_silence(spark, sf0001):
    got = predicted.active_probability(spark, sf0001).toPandas()
    assert got.p_active.between(0, 1).all() and got.customer_id.is_unique
    assert got.p_active.rank().corr(got.weeks_silent.rank()) < -0.3


def test_category_interest_counts_every_customer(spark, sf0001):
    got = omnichannel.omnichannel_category_interest(spark, sf0001).toPandas()
    people = omnichannel.omnichannel_rfm_segmentation(spark, sf0001).toPandas()
    raw = pd.read_parquet(f"{sf0001}/omni_customers.parquet").drop_duplicates("master_id").set_index("master_id")
    want = {}
    for r in people.itertuples():
        text = raw.interested_in_categories_12[r.master_id]
        items = {c.strip() for c in (text or "").strip("[]").split(",")} - {""}
        for c in items or {None}:
            want[c, r.segment] = want.get((c, r.segment), 0) + 1
    assert {(None if pd.isna(r.category) else r.category, r.segment): r.customers for r in got.itertuples()} == want
