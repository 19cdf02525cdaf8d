"""Views built on other jobs' tables, checked against pandas brute force over
the same inputs."""

import math

import pandas as pd
import pytest

from tests.conftest import data_dir
from tests.helpers import assert_frames_match
from tillsight.operators.fitting import NoMinimumError
from tillsight.plans import predicted, rfm

# The smallest scale, and the copy with nulls, repeated rows and repeated keys.
SOURCES = ["sf0.001", "odd"]


def _model_lines(source_dir: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{source_dir}/invoice_lines.parquet")
    keep = (df["description"].notna() & df["customer_id"].notna()
            & ~df["invoice"].fillna("").str.contains("C", regex=False)
            & (df["quantity"] > 0) & (df["price"] > 0))
    return df[keep]


def test_forecast_is_refused_where_no_fit_is_best(spark):
    with pytest.raises(NoMinimumError, match="span of 0"):
        predicted.clv_by_country(spark, data_dir("odd"))


def test_clv_by_country_matches_per_customer_table(spark):
    source = data_dir("sf0.001")
    got = predicted.clv_by_country(spark, source).toPandas()
    table = predicted.predicted_clv_tiers(spark, source).toPandas()
    lines = _model_lines(source)
    last = lines.groupby(["customer_id", "country"])["invoice_date"].max().reset_index()
    best = last.groupby("customer_id")["invoice_date"].transform("max")
    country = (last[last["invoice_date"] == best].groupby("customer_id")["country"].min()
               .reset_index())
    merged = table.merge(country, on="customer_id")
    assert len(merged) == len(table)
    want = merged.groupby("country").agg(
        customers=("customer_id", "size"), clv_sum=("clv", "sum"), clv_mean=("clv", "mean"),
        purchases_12w_mean=("purchases_12w", "mean"),
        expected_order_value_mean=("expected_order_value", "mean")).reset_index()
    for t in "abcd":
        counts = merged[merged["segment"] == t.upper()].groupby("country").size()
        want[f"tier_{t}"] = want["country"].map(counts).fillna(0).astype("int64")
    want["top_tier_share"] = want["tier_a"] / want["customers"]
    assert_frames_match(got, want[list(got.columns)], ["country"], rel=1e-7)
    assert got["customers"].sum() == len(table)


@pytest.mark.parametrize("scale", SOURCES)
def test_segment_transitions_pair_consecutive_months(spark, scale):
    snaps = rfm.monthly_rfm_snapshots(spark, data_dir(scale))
    got = rfm.segment_transitions(snaps).toPandas()
    s = snaps.select("customer_id", "snapshot_date", "segment").toPandas()
    s = s.sort_values(["customer_id", "snapshot_date"])
    s["next_snapshot_date"] = s.groupby("customer_id")["snapshot_date"].shift(-1)
    s["segment_to"] = s.groupby("customer_id")["segment"].shift(-1)
    one_month = s["snapshot_date"] + pd.DateOffset(months=1)
    pairs = s[s["next_snapshot_date"] == one_month].rename(columns={"segment": "segment_from"})
    want = (pairs.groupby(["snapshot_date", "next_snapshot_date", "segment_from", "segment_to"])
            .size().rename("customers").reset_index())
    want["share"] = want["customers"] / want.groupby(["snapshot_date", "segment_from"])[
        "customers"].transform("sum")
    keys = ["snapshot_date", "segment_from", "segment_to"]
    assert len(want) > 0
    assert_frames_match(got, want, keys)
    shares = got.groupby(["snapshot_date", "segment_from"])["share"].sum()
    assert all(math.isclose(v, 1.0) for v in shares)


@pytest.mark.parametrize("scale", SOURCES)
def test_rfm_score_grid_matches_per_customer_table(spark, scale):
    got = rfm.rfm_score_grid(spark, data_dir(scale)).toPandas()
    table = rfm.rfm_segmentation(spark, data_dir(scale)).toPandas()
    want = (table.groupby(["recency_score", "frequency_score", "segment"])
            .agg(customers=("customer_id", "size"), monetary_sum=("monetary", "sum"),
                 monetary_mean=("monetary", "mean"), recency_mean=("recency", "mean"),
                 frequency_mean=("frequency", "mean"))
            .reset_index())
    assert_frames_match(got, want, ["recency_score", "frequency_score"], rel=1e-7)
    assert got["customers"].sum() == len(table)
    # Every cell maps to exactly one segment.
    assert not got.duplicated(["recency_score", "frequency_score"]).any()
