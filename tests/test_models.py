"""Model formulas against published-formula values, and the fits against an
independent NumPy objective (brute force around the optimum)."""

import math

import numpy as np
import pandas as pd
import pytest

from tillsight.functions.models import (
    PurchaseModel,
    SpendModel,
    count_probabilities,
    expected_order_value,
    expected_purchases,
    still_active,
)
from tillsight.operators.fitting import (
    NoMinimumError,
    fit_both_models,
    fit_purchase_model,
    fit_settings,
    fit_spend_model,
)
from tillsight.operators.lifetime import with_clv, with_expected_order_value

PM = PurchaseModel(0.243, 4.414, 0.793, 2.426)
SM = SpendModel(6.25, 3.74, 15.44)


@pytest.fixture(scope="module")
def one_customer(spark):
    return spark.createDataFrame([(2, 30.43, 38.86, 22.35)],
                                 "frequency long, span_weeks double, age_weeks double, monetary double")


def test_expected_purchases(one_customer):
    row = one_customer.select(*[expected_purchases(PM, t).alias(str(t)) for t in (1, 4, 12, 24, 39)]).first()
    assert list(row) == pytest.approx([0.037448, 0.147334, 0.424116, 0.802290, 1.226028], abs=1e-6)


def test_expected_purchases_many_purchases(spark):
    df = spark.createDataFrame([(200, 52.0, 53.0)], "frequency long, span_weeks double, age_weeks double")
    assert df.select(expected_purchases(PM, 12)).first()[0] == pytest.approx(34.242220, abs=1e-6)


def test_expected_purchases_where_a_is_one(one_customer):
    at = lambda a: one_customer.select(expected_purchases(PurchaseModel(0.243, 4.414, a, 2.426), 12)).first()[0]
    assert at(1.0) == pytest.approx((at(1.001) + at(0.999)) / 2, rel=1e-6)


def test_still_active(one_customer):
    assert one_customer.select(still_active(PM)).first()[0] == pytest.approx(0.726579, abs=1e-6)


def test_order_value_and_clv(one_customer):
    assert one_customer.select(expected_order_value(SM)).first()[0] == pytest.approx(24.663714, abs=1e-6)
    scored = with_clv(with_expected_order_value(one_customer, SM), PM, "expected_order_value",
                      [3, 6], ["c3", "c6"])
    row = scored.select("c3", "c6").first()
    assert (row["c3"], row["c6"]) == pytest.approx((11.085822, 20.600636), abs=1e-6)


def test_count_probabilities(spark):
    df = spark.createDataFrame([(39.0,)], "T double")
    probs = count_probabilities(PM, "T", [0, 1, 2, 3])
    got = df.select(*[probs[k] for k in range(4)]).first()
    assert list(got) == pytest.approx([0.573786, 0.199395, 0.085430, 0.045860], abs=1e-6)


def _bgnbd_objective(params, x, tx, T, lam):
    r, al, a, b = params
    lg = np.vectorize(math.lgamma)
    A1 = lg(r + x) - math.lgamma(r) + r * math.log(al)
    A2 = lg(a + b) + lg(b + x) - lg(b) - lg(a + b + x)
    A3 = -(r + x) * np.log(al + T)
    A4 = np.log(a) - np.log(b + np.maximum(x, 1) - 1) - (r + x) * np.log(tx + al)
    m = np.maximum(A3, A4)
    ll = A1 + A2 + m + np.log(np.exp(A3 - m) + np.exp(A4 - m) * (x > 0))
    return -ll.mean() + lam * float(np.sum(np.square(params)))


def _gg_objective(params, x, m, lam):
    p, q, v = params
    lg = np.vectorize(math.lgamma)
    ll = (lg(p * x + q) - lg(p * x) - math.lgamma(q) + q * math.log(v) + (p * x - 1) * np.log(m)
          + p * x * np.log(x) - (p * x + q) * np.log(x * m + v))
    return -ll.mean() + lam * float(np.sum(np.square(params)))


@pytest.fixture(scope="module")
def synthetic_summary(spark):
    rng = np.random.default_rng(11)
    n = 600
    T = rng.uniform(5, 100, n).round(3)
    x = rng.poisson(2.5, n) + 2
    tx = (T * rng.uniform(0.1, 1.0, n)).round(3)
    m = rng.gamma(4.0, 10.0, n).round(2) + 0.5
    pdf = pd.DataFrame({"customer_id": np.arange(n), "span_weeks": tx, "age_weeks": T,
                        "frequency": x, "monetary": m})
    return spark.createDataFrame(pdf).persist(), pdf


def test_purchase_fit_is_a_minimum(synthetic_summary):
    df, pdf = synthetic_summary
    fit = fit_purchase_model(df)
    S = pdf.age_weeks.max()
    x, tx, T = pdf.frequency.to_numpy(float), pdf.span_weeks.to_numpy() / S, pdf.age_weeks.to_numpy() / S
    r, al, a, b = fit.params
    best = np.array([r, al / S, a, b])
    f0 = _bgnbd_objective(best, x, tx, T, 0.01)
    assert f0 == pytest.approx(fit.objective, rel=1e-9)
    rng = np.random.default_rng(0)
    for _ in range(40):
        trial = best * np.exp(rng.normal(0, 0.02, 4))
        assert _bgnbd_objective(trial, x, tx, T, 0.01) >= f0 - 1e-12
    assert fit.converged


def test_spend_fit_is_a_minimum(synthetic_summary):
    df, pdf = synthetic_summary
    fit = fit_spend_model(df)
    x, m = pdf.frequency.to_numpy(float), pdf.monetary.to_numpy()
    best = np.array(fit.params)
    f0 = _gg_objective(best, x, m, 0.01)
    assert f0 == pytest.approx(fit.objective, rel=1e-9)
    rng = np.random.default_rng(1)
    for _ in range(40):
        trial = best * np.exp(rng.normal(0, 0.02, 3))
        assert _gg_objective(trial, x, m, 0.01) >= f0 - 1e-12


def test_joint_fit_equals_separate_fits(synthetic_summary):
    """Both searches share each round's aggregate but must not influence
    each other, including after one of them has finished."""
    df, _ = synthetic_summary
    purchase, spend = fit_both_models(df)
    alone_p, alone_s = fit_purchase_model(df), fit_spend_model(df)
    for got, want in ((purchase, alone_p), (spend, alone_s)):
        assert got.params == pytest.approx(want.params, rel=1e-12)
        assert got.objective == pytest.approx(want.objective, rel=1e-12)
        assert got.iterations == want.iterations


def test_fit_rejects_span_beyond_age(spark):
    bad = spark.createDataFrame([(2, 10.0, 5.0)], "frequency long, span_weeks double, age_weeks double")
    with pytest.raises(ValueError):
        fit_purchase_model(bad)


def test_unfinished_fit_is_refused(synthetic_summary):
    df, _ = synthetic_summary
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_both_models(df, max_iter=1)
    assert not fit_purchase_model(df, max_iter=1, allow_unconverged=True).converged


def test_fits_of_several_settings_equal_separate_fits(synthetic_summary):
    df, _ = synthetic_summary
    settings = [(0, 0.01), (1, 0.01), (1, 0.1)]
    purchase, spend = fit_settings(df, settings)
    for less, penalizer in settings:
        alone = fit_purchase_model(df.selectExpr("frequency - %d AS frequency" % less, "span_weeks", "age_weeks"),
                                   penalizer=penalizer)
        assert purchase[less, penalizer].params == pytest.approx(alone.params, rel=1e-9)
    for penalizer in (0.01, 0.1):
        assert spend[penalizer].params == pytest.approx(fit_spend_model(df, penalizer=penalizer).params, rel=1e-9)


def test_customers_without_a_span_are_named_as_the_cause(spark):
    """Two purchases at one moment fit the better the smaller alpha is."""
    rows = [(2, 0.0, 20.0)] * 50 + [(3, 10.0, 30.0)] * 50
    df = spark.createDataFrame(rows, "frequency long, span_weeks double, age_weeks double")
    with pytest.raises(NoMinimumError, match="50 of 100 customers have purchases but a span of 0"):
        fit_purchase_model(df)
