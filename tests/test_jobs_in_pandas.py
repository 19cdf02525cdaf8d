"""Jobs recomputed in pandas from the tables or from the tables they build on."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.helpers import assert_frames_match
from tillsight.functions.models import PurchaseModel, expected_purchases
from tillsight.plans import historical, history, lines, omnichannel, predicted, rfm
from tillsight.schemas import OMNI_MEASURES
from tillsight.streaming import jobs as streaming


@pytest.fixture(scope="module")
def raw(sf0001):
    return pd.read_parquet(f"{sf0001}/invoice_lines.parquet")


@pytest.fixture(scope="module")
def clean(raw):
    return raw[raw.description.notna() & raw.customer_id.notna() & ~raw.invoice.str.contains("C")]


@pytest.fixture(scope="module")
def segments(spark, sf0001):
    return rfm.rfm_segmentation(spark, sf0001).toPandas()


@pytest.fixture(scope="module")
def tiers(spark, sf0001):
    return historical.historical_clv_tiers(spark, sf0001).toPandas()


@pytest.fixture(scope="module")
def forecast(spark, sf0001):
    return predicted.predicted_clv_tiers(spark, sf0001).toPandas()


def limits(values):
    low, high = np.quantile(values, [0.01, 0.99])
    return low - 1.5 * (high - low), high + 1.5 * (high - low)


def test_profiles_of_segments_and_tiers(spark, sf0001, segments, tiers):
    want = segments.groupby("segment").agg(
        customers=("customer_id", "size"), recency_mean=("recency", "mean"),
        frequency_mean=("frequency", "mean"), monetary_mean=("monetary", "mean")).reset_index()
    assert_frames_match(rfm.rfm_segment_profile(spark, sf0001).toPandas(), want, ["segment"])
    share = rfm.segment_revenue_share(spark, sf0001).toPandas().set_index("segment").share.to_dict()
    assert share == pytest.approx((segments.groupby("segment").monetary.sum() / segments.monetary.sum()).to_dict())
    got = historical.tier_profile(spark, sf0001).toPandas().set_index("segment")
    for c in ("total_transaction", "total_price", "customer_value", "clv"):
        assert got[f"{c}_mean"].to_dict() == pytest.approx(tiers.groupby("segment")[c].mean().to_dict())
        assert got[f"{c}_sum"].to_dict() == pytest.approx(tiers.groupby("segment")[c].sum().to_dict())


def test_top_customers(spark, sf0001, tiers, forecast):
    for got, table in ((historical.top_customers_by_value(spark, sf0001), tiers),
                       (predicted.top_predicted_customers(spark, sf0001), forecast)):
        got = got.orderBy("rank").toPandas()
        best = table.sort_values(["clv", "customer_id"], ascending=[False, True]).head(len(got))
        assert len(got) >= 5 and list(got.customer_id) == list(best.customer_id)


def test_lines_keep_their_rows_with_a_segment(spark, sf0001, raw, segments):
    got = rfm.lines_with_segment(spark, sf0001).toPandas()
    want = raw[raw.customer_id.notna()].merge(segments[["customer_id", "segment"]], "left", "customer_id")
    count = lambda df: df.assign(segment=df.segment.fillna("")).groupby(
        ["invoice", "stock_code", "quantity", "customer_id", "segment"]).size().to_dict()
    assert count(got) == count(want)


def test_customers_move_between_segments(spark, sf0001, clean, segments):
    day = (clean.invoice_date.max().normalize() + pd.Timedelta(days=2)) - pd.Timedelta(days=91)
    earlier = clean[clean.invoice_date < day]
    spend = (earlier.quantity * earlier.price).groupby(earlier.customer_id).sum()
    got = rfm.segment_migration(spark, sf0001).toPandas()
    before, after = set(spend[spend > 0].index), set(segments.customer_id)
    assert got.customers.sum() == len(before | after)
    assert got[got.segment_before.notna()].customers.sum() == len(before)
    assert got[got.segment_after.notna()].groupby("segment_after").customers.sum().to_dict() == \
        segments.groupby("segment").size().to_dict()


def test_segments_within_each_country(spark, sf0001, clean, segments):
    got = rfm.country_rfm_segmentation(spark, sf0001).toPandas()
    last = clean[clean.invoice_date == clean.groupby("customer_id").invoice_date.transform("max")]
    country = last.groupby("customer_id").country.min()
    assert dict(zip(got.customer_id, got.country)) == country[segments.customer_id].to_dict()
    for _, group in got.groupby("country"):
        edges = np.quantile(group.monetary, [0.2, 0.4, 0.6, 0.8])
        if group.monetary_score.notna().all():
            assert list(group.monetary_score) == list(1 + np.searchsorted(edges, group.monetary, "left"))


def test_line_profiles(spark, sf0001, raw):
    got = lines.describe_columns_job(spark, sf0001).toPandas().set_index("column_name")
    want = raw[["quantity", "price", "customer_id"]].astype("float64").describe().T
    assert got.to_numpy(float) == pytest.approx(want.loc[got.index].to_numpy())
    nulls = lines.null_counts_job(spark, sf0001).toPandas().set_index("column_name").null_count
    assert nulls.to_dict() == raw.isna().sum().to_dict()
    per_country = lines.approx_customer_counts(spark, sf0001).toPandas().set_index("country")
    groups = raw.groupby("country", dropna=False)
    assert per_country.customers.to_dict() == groups.customer_id.nunique().to_dict()
    assert per_country.lines.to_dict() == groups.size().to_dict()


def test_outliers_of_lines_and_invoices(spark, sf0001, clean):
    kept = clean[(clean.quantity > 0) & (clean.price > 0)]
    got = lines.cap_line_outliers(spark, sf0001).toPandas()
    assert len(got) == len(kept)
    for c in ("quantity", "price"):
        assert sorted(got[c]) == pytest.approx(sorted(kept[c].astype(float).clip(*limits(kept[c]))))
    totals = (clean.quantity * clean.price).groupby(clean.invoice).sum()
    low, high = limits(totals)
    outside = lines.invoice_size_outliers(spark, sf0001).toPandas()
    assert set(outside.invoice) == set(totals[(totals < low) | (totals > high)].index)


def test_approximate_edges_stay_near_the_exact_ones(spark, sf0001, tiers, segments):
    rank = {t: k for k, t in enumerate("DCBA")}
    got = historical.approx_value_tiers(spark, sf0001).toPandas().merge(tiers, on="customer_id")
    step = (got.segment_x.map(rank) - got.segment_y.map(rank)).abs()
    assert len(got) == len(tiers) and step.max() <= 1 and step.sum() <= 3 * (0.002 * len(got) + 1)
    scores = rfm.approx_rfm_scores(spark, sf0001).toPandas().merge(segments, on="customer_id")
    assert len(scores) == len(segments)
    for c in ("frequency_score", "monetary_score"):
        step = (scores[f"{c}_x"] - scores[f"{c}_y"]).abs()
        assert step.max() <= 1 and step.sum() <= 4 * (0.002 * len(scores) + 1)


def test_holdout_actuals(spark, sf0001):
    capped = lines.cap_line_outliers(spark, sf0001).toPandas()
    end = capped.invoice_date.max().normalize() + pd.Timedelta(days=2)
    cutoff = end - pd.Timedelta(days=182)
    before, after = capped[capped.invoice_date < cutoff], capped[capped.invoice_date >= cutoff]
    orders = before.groupby("customer_id").invoice.nunique()
    repeat = orders[orders > 1].index
    bought = after.groupby("customer_id").invoice.nunique().reindex(repeat, fill_value=0)
    spent = (after.quantity * after.price).groupby(after.customer_id).sum().reindex(repeat, fill_value=0)
    report = {}
    got = predicted.holdout_purchase_check(spark, sf0001, report=report).toPandas().set_index("customer_id")
    assert got.actual.to_dict() == bought.to_dict() and {"r", "alpha", "a", "b"} <= set(report)
    both = predicted.holdout_spend_check(spark, sf0001).toPandas().set_index("customer_id")
    assert both.actual_spend.to_dict() == pytest.approx(spent.to_dict())
    assert both.predicted_purchases.to_dict() == pytest.approx(got.predicted.to_dict(), rel=1e-6)
    assert 0.3 < both.predicted_purchases.sum() / bought.sum() < 3


def test_forecast_tiers_against_segments(spark, sf0001, segments, forecast):
    both = segments.merge(forecast, on="customer_id", suffixes=("", "_clv"))
    want = both.groupby(["segment", "segment_clv"]).clv.agg(["size", "sum", "mean"]).reset_index()
    want.columns = ["segment", "clv_tier", "customers", "clv_sum", "clv_mean"]
    assert_frames_match(predicted.clv_segment_crosstab(spark, sf0001).toPandas(), want, ["segment", "clv_tier"],
                        rel=1e-6)
    edges = np.quantile(forecast.clv, [0.25, 0.5, 0.75])
    assert list(forecast.segment) == ["DCBA"[k] for k in np.searchsorted(edges, forecast.clv, "left")]


def test_returning_customers(spark, sf0001, raw):
    older = history.ingest_workbooks(spark, sf0001).toPandas()
    older = older[older.customer_id.notna() & ~older.invoice.str.contains("C")]
    later = set(raw[raw.customer_id.notna() & ~raw.invoice.str.contains("C")].customer_id)
    months = older.groupby(older.invoice_date.dt.strftime("%Y-%m-01")).customer_id.agg(set)
    got = history.returning_customers(spark, sf0001).toPandas()
    assert {str(r.month): (r.active, r.returned) for r in got.itertuples()} == {
        m: (len(c), len(c & later)) for m, c in months.items()}
    report = history.workbook_ingest_report(spark, sf0001).toPandas()
    assert report.lines.sum() == history.ingest_workbooks(spark, sf0001).count()
    assert (report["rows"] == 1 + report.lines + report.rejected + report.skipped).all()
    assert history.ingest_workbooks(spark, sf0001, sheet="no such sheet").count() == 0


def test_first_purchases(spark, sf0001, raw):
    kept = raw[raw.customer_id.notna() & ~raw.invoice.str.contains("C")]
    first = kept[kept.invoice_date == kept.groupby("customer_id").invoice_date.transform("min")]
    want = first.groupby("customer_id").agg(
        first_purchase=("invoice_date", "min"), first_invoice=("invoice", "min"), first_country=("country", "min"),
        detected_at=("ingested_at", "min")).reset_index()
    assert_frames_match(streaming.streaming_first_purchases(spark, sf0001).toPandas(), want, ["customer_id"])


def test_omnichannel_summary_and_tiers(spark, sf0001):
    people = omnichannel.ingest_omnichannel(spark, sf0001).toPandas()
    for c in OMNI_MEASURES:
        people[c] = people[c].clip(*limits(people[c]))
    orders = people.order_num_total_ever_online + people.order_num_total_ever_offline
    spend = people.customer_value_total_ever_online + people.customer_value_total_ever_offline
    end = people.last_order_date.max() + pd.Timedelta(days=2)
    want = pd.DataFrame({
        "master_id": people.master_id,
        "span_weeks": (people.last_order_date - people.first_order_date).dt.days // 7,
        "age_weeks": (end - people.first_order_date).dt.days // 7,
        "frequency": orders.astype(int), "monetary": spend / orders})[orders > 1]
    got = omnichannel.omnichannel_lifetime_summary(spark, sf0001).toPandas()
    assert_frames_match(got, want, ["master_id"])
    table = omnichannel.omnichannel_clv_tiers(spark, sf0001).toPandas()
    assert_frames_match(table[list(want.columns)], want, ["master_id"])
    edges = np.quantile(table.purchases_24w, [0.25, 0.5, 0.75])
    assert list(table.segment) == ["DCBA"[k] for k in np.searchsorted(edges, table.purchases_24w, "left")]
    assert (table.purchases_24w > table.purchases_12w).all()
    value = omnichannel.omnichannel_historical_clv(spark, sf0001).toPandas()
    churn = 1 - (value.total_transaction > 1).mean()
    assert list(value.clv) == pytest.approx(
        list(value.total_price / len(value) / churn * 0.1 * value.total_price), nan_ok=True)


def test_customers_with_one_code(spark, sf0001, segments):
    got = rfm.customers_by_code(spark, sf0001, "55").toPandas()
    assert len(got) > 0
    assert_frames_match(got, segments[segments.rfm_code == "55"].reset_index(drop=True), ["customer_id"])


def test_preview_takes_the_first_lines(spark, sf0001, raw):
    got = lines.preview_lines(spark, sf0001, 20).toPandas()
    order = ["invoice_date", "invoice", "stock_code", "description", "quantity", "price", "customer_id", "country",
             "ingested_at"]
    want = raw.sort_values(order, na_position="first").head(20).reset_index(drop=True)
    assert list(got.position) == list(range(1, 21))
    for c in ("invoice", "stock_code", "quantity", "price", "country"):
        assert list(got[c]) == list(want[c])


def test_value_table_as_csv(spark, sf0001, tiers, tmp_path):
    path = str(tmp_path / "value")
    historical.historical_clv_tiers(spark, sf0001, csv_path=path)
    back = spark.read.option("header", True).schema(
        historical.historical_clv_tiers(spark, sf0001).schema).csv(path).toPandas()
    assert_frames_match(back, tiers, ["customer_id"])


def test_calibration_counts_customers_by_purchases(spark, sf0001):
    summary = predicted.lifetime_summary_job(spark, sf0001).toPandas()
    got = predicted.frequency_calibration(spark, sf0001).toPandas().set_index("k")
    r, alpha, a, b = 0.243, 4.414, 0.793, 2.426
    T = summary.age_weeks.to_numpy()
    beta = lambda u, v: math.exp(math.lgamma(u) + math.lgamma(v) - math.lgamma(u + v))
    nb = [math.gamma(r + j) / math.gamma(r) / math.factorial(j) * (alpha / (alpha + T)) ** r * (T / (alpha + T)) ** j
          for j in range(7)]
    for k in range(7):
        p = beta(a, b + k) / beta(a, b) * nb[k]
        if k:
            p = p + beta(a + 1, b + k - 1) / beta(a, b) * (1 - sum(nb[:k]))
        assert got.expected[k] == pytest.approx(p.sum(), rel=1e-9)
        assert got.actual[k] == (summary.frequency == k).sum()


def test_settings_are_judged_by_their_holdout_error(spark, sf0001):
    got = predicted.forecast_settings_check(spark, sf0001, penalties=(0.01, 0.1)).toPandas()
    usual = predicted.holdout_spend_check(spark, sf0001).toPandas()
    row = got[(got.counting == "invoices") & (got.penalty == 0.01)].iloc[0]
    known = usual[usual.expected_order_value.notna()]
    assert row.purchase_error == pytest.approx((usual.predicted_purchases - usual.actual_purchases).abs().mean())
    assert row.purchase_ratio == pytest.approx(usual.predicted_purchases.sum() / usual.actual_purchases.sum())
    assert row.spend_error == pytest.approx((known.predicted_spend - known.actual_spend).abs().mean())
    assert row.spend_ratio == pytest.approx(known.predicted_spend.sum() / known.actual_spend.sum())
    assert len(got) == 4 and got.spend_error[got.best].tolist() == [got.spend_error.min()]


def test_forecast_from_repeat_purchases(spark, sf0001):
    report = {}
    table = predicted.predicted_clv_tiers(spark, sf0001, report=report, repeat_only=True)
    fit = predicted.repeat_only_purchase_model(spark, sf0001).first()
    assert (report["r"], report["b"]) == pytest.approx((fit["r"], fit["b"]), rel=1e-9)
    model = PurchaseModel(fit["r"], fit["alpha"], fit["a"], fit["b"])
    again = table.withColumn("x", table.frequency - 1).select("purchases_4w", expected_purchases(model, 4, "x"))
    assert all(row[0] == pytest.approx(row[1], rel=1e-6) for row in again.collect())
