"""Product, timing and campaign jobs recomputed in plain Python and pandas."""

import datetime as dt
import itertools
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans

from tests.conftest import data_dir
from tests.helpers import assert_frames_match
from tillsight.plans import campaigns, products, rfm, timing

SOURCES = ["sf0.001", "odd"]


def sales(scale: str, positive=("quantity",)) -> pd.DataFrame:
    df = pd.read_parquet(f"{data_dir(scale)}/invoice_lines.parquet")
    df = df[df.description.notna() & df.customer_id.notna() & ~df.invoice.str.contains("C")]
    for c in positive:
        df = df[df[c] > 0]
    return df


@pytest.mark.parametrize("scale", SOURCES)
def test_products_by_segment(spark, scale):
    segments = rfm.rfm_segmentation(spark, data_dir(scale)).toPandas()[["customer_id", "segment"]]
    bought = sales(scale).merge(segments, on="customer_id")
    got = products.segment_product_preferences(spark, data_dir(scale)).toPandas()
    names = set(zip(bought.stock_code, bought.description))
    assert all((r.stock_code, r.description) in names for r in got.itertuples())
    want = bought.groupby(["segment", "stock_code"]).customer_id.nunique().rename("buyers").reset_index()
    want["reach"] = want.buyers / want.segment.map(segments.groupby("segment").size())
    want["lift"] = want.reach / (want.stock_code.map(bought.groupby("stock_code").customer_id.nunique()) / len(segments))
    assert_frames_match(got.drop(columns="description"), want, ["segment", "stock_code"])


def test_products_on_the_same_invoice(spark):
    """Against every set of two or three products on every invoice."""
    share = 0.02
    baskets = [sorted(set(g)) for _, g in sales("sf0.001").groupby("invoice").stock_code]
    single = Counter(p for b in baskets for p in b)
    frequent = {p for p, n in single.items() if n >= share * len(baskets)}
    counts = Counter(s for b in baskets for size in (2, 3) for s in itertools.combinations([p for p in b if p in frequent], size))
    got = products.products_bought_together(spark, data_dir("sf0.001"), share).collect()
    assert all(list(r.products) == sorted(r.products) for r in got)
    assert {tuple(r.products): r.invoices for r in got if len(r.products) <= 3} == {
        s: n for s, n in counts.items() if n >= share * len(baskets)}
    for r in got:
        assert r.share == pytest.approx(r.invoices / len(baskets))
        assert r.lift == pytest.approx(r.share / np.prod([single[p] / len(baskets) for p in r.products]))


def test_common_sets_are_found_once(spark, monkeypatch):
    """Reading the result searches the invoices no more, and small blocks change nothing."""
    rows = lambda df: sorted((tuple(r.products), r.invoices) for r in df.collect())
    whole = products.products_bought_together(spark, data_dir("sf0.001"), 0.02)
    assert "InMemoryTableScan" not in whole._jdf.queryExecution().toString()
    monkeypatch.setattr(products, "BLOCK_SETS", 50)
    monkeypatch.setattr(products, "CHUNK", 7)
    assert rows(products.products_bought_together(spark, data_dir("sf0.001"), 0.02)) == rows(whole)


def test_least_count_is_exact():
    assert products.least_count(0.01, 700) == 7 and products.least_count(0.01, 701) == 8


@pytest.mark.parametrize("scale", SOURCES)
def test_time_to_next_purchase(spark, scale):
    lines = sales(scale, ("quantity", "price"))
    end = lines.invoice_date.max().normalize() + dt.timedelta(days=2)
    waits = defaultdict(list)
    for _, dates in lines.groupby(["customer_id", "invoice"]).invoice_date.min().groupby("customer_id"):
        dates = sorted(dates)
        for n, (start, after) in enumerate(itertools.zip_longest(dates, dates[1:]), 1):
            waits[n].append((((after or end) - start).days, after is not None))
    want = []
    for n, listed in waits.items():
        waiting = 1.0
        for days in sorted({d for d, ended in listed if ended}):
            at_risk, bought = sum(d >= days for d, _ in listed), sum(e and d == days for d, e in listed)
            waiting *= 1 - bought / at_risk
            want.append((n, days, at_risk, bought, waiting))
    columns = ["purchase_number", "days", "at_risk", "bought", "share_waiting"]
    assert_frames_match(timing.time_to_next_purchase(spark, data_dir(scale)).toPandas(),
                        pd.DataFrame(want, columns=columns), columns[:2])


def test_days_that_stand_out(spark):
    lines = sales("sf0.01", ())
    revenue = (lines.quantity * lines.price).groupby([lines.country, lines.invoice_date.dt.normalize()]).sum()
    last, want = lines.invoice_date.max().normalize(), []
    for country in revenue.index.levels[0]:
        days = revenue[country]
        days = days.reindex(pd.date_range(days.index.min(), last), fill_value=0.0)
        for day, value in days.items():
            around = [days[o] for k in range(-8, 9) if k and (o := day + dt.timedelta(weeks=k)) in days.index]
            if around:
                expected = np.median(around)
                spread = np.median(np.abs(np.array(around) - expected))
                if spread >= 0.01 and abs(value - expected) > 5 * spread:
                    want.append((country, day.date(), value, expected, (value - expected) / spread))
    assert len(want) > 5
    assert_frames_match(timing.unusual_sales_days(spark, data_dir("sf0.01")).toPandas(),
                        pd.DataFrame(want, columns=["country", "day", "revenue", "expected", "score"]),
                        ["country", "day"], rel=1e-6, abs_=1e-6)


def test_controls_are_alike_and_drawn_by_the_seed(spark):
    first, again, other = (campaigns.campaign_control_groups(spark, data_dir("sf0.01"), seed=s).toPandas()
                           for s in (1, 1, 2))
    arms = lambda df: dict(zip(df.customer_id, df.arm))
    assert arms(first) == arms(again) != arms(other)
    for _, group in first.groupby("segment"):
        group = group.assign(spend=-group.monetary.round(2)).sort_values(["spend", "customer_id"])
        held = (group.arm == "control").to_numpy()
        for k in range(0, len(held), 10):
            assert held[k:k + 10].sum() == 1 or len(held[k:k + 10]) < 10 and not held[k:k + 10].any()


def test_groups_without_rules(spark):
    got = campaigns.customer_groups(spark, data_dir("sf0.01")).toPandas()
    points = np.log(np.stack([got.recency + 1, got.frequency, got.monetary], axis=1))
    points = (points - points.min(0)) / (points.max(0) - points.min(0))
    centres = np.stack([points[got.group_id == g].mean(0) for g in range(1, 11)])
    away = ((points[:, None] - centres[None]) ** 2).sum(-1)
    own = away[np.arange(len(got)), got.group_id - 1]
    assert (own > away.min(1) + 1e-12).mean() <= 0.001
    rng = np.random.default_rng(0)
    best = np.inf
    for _ in range(30):  # plain k-means from random customers
        c = points[rng.choice(len(points), 10, replace=False)]
        for _ in range(60):
            near = ((points[:, None] - c[None]) ** 2).sum(-1).argmin(1)
            c = np.stack([points[near == g].mean(0) if (near == g).any() else c[g] for g in range(10)])
        best = min(best, ((points - c[near]) ** 2).sum())
    assert own.sum() <= 1.1 * best
    means = got.groupby("group_id").monetary.mean().sort_index()
    assert list(means.index) == list(range(1, 11)) and means.is_monotonic_decreasing


def test_segment_value_by_month(spark):
    source = data_dir("sf0.001")
    got = rfm.segment_value_by_month(spark, source).toPandas()
    snapshots = rfm.monthly_rfm_snapshots(spark, source).toPandas()
    lines = sales("sf0.001")
    want = []
    for date, table in snapshots.groupby("snapshot_date"):
        before = lines[lines.invoice_date < date]
        totals = before.assign(price=before.quantity * before.price).groupby("customer_id").agg(
            n=("invoice", "nunique"), price=("price", "sum"))
        churn = 1 - (totals.n > 1).mean()
        clv = (totals.price / totals.n * (totals.n / len(totals)) / churn * (0.1 * totals.price)) if churn else totals.n * np.nan
        table = table.assign(clv=table.customer_id.map(clv))
        for segment, g in table.groupby("segment"):
            want.append((date, segment, len(g), g.clv.sum(min_count=1), g.clv.mean(), g.monetary.sum()))
    assert_frames_match(got, pd.DataFrame(want, columns=list(got.columns)), ["snapshot_date", "segment"])


def test_k_means_stores_its_own_vectors(spark, monkeypatch):
    """It does so only when the table it is given is not stored."""
    stored, fit = [], KMeans.fit
    monkeypatch.setattr(KMeans, "fit", lambda self, points: stored.append(points.storageLevel.useMemory) or fit(self, points))
    campaigns.customer_groups(spark, data_dir("sf0.01"))
    assert stored == [False] * 3


def test_lines_pass_the_segments_unsorted(spark):
    """A very large account's lines are not gathered for sorting when segments are attached."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = rfm.lines_with_segment(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan.split("InMemoryRelation")[0]
