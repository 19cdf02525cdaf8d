"""Column formulas of the BG/NBD purchase model and the Gamma-Gamma spend model.

References: Fader, Hardie and Lee (2005), "'Counting Your Customers' the Easy
Way: An Alternative to the Pareto/NBD Model", Marketing Science 24(2); Fader,
Hardie and Lee (2005), "RFM and CLV: Using Iso-Value Curves for Customer Base
Analysis", JMR 42(4); Fader and Hardie (2013), "The Gamma-Gamma Model of
Monetary Value".

All formulas are built-in Column expressions, evaluated in the JVM.  The
Gauss hypergeometric function is summed with ``aggregate`` over a per-row
``sequence`` whose length is sized from ``z``, in Horner form so the
accumulator is a single double.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weeks per month used to turn monthly horizons into weekly model time.
WEEKS_PER_MONTH = 4.345
# Truncation error allowed in the hypergeometric series (absolute, series
# terms are bounded by z**j once the ratio falls below z).
SERIES_EPS = 1e-17


@dataclass(frozen=True)
class PurchaseModel:
    """BG/NBD parameters; ``alpha`` in weeks."""
    r: float
    alpha: float
    a: float
    b: float


@dataclass(frozen=True)
class SpendModel:
    """Gamma-Gamma parameters."""
    p: float
    q: float
    v: float


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def _series_terms(z: Column, growth: float) -> Column:
    """Number of terms after which the remaining series is below SERIES_EPS.

    Past ``j0 = 2 * growth * z / (1 - z)`` the term ratio is below ``(1+z)/2``,
    so ``log(eps) / log((1+z)/2)`` more terms bound the tail.
    """
    zz = F.least(F.greatest(z, F.lit(1e-300)), F.lit(1 - 1e-16))
    base = F.ceil(F.lit(math.log(SERIES_EPS)) / F.log((F.lit(1.0) + zz) / 2)) + 2
    lead = F.ceil(F.lit(2.0 * max(growth, 0.0)) * zz / (F.lit(1.0) - zz))
    return F.greatest(F.lit(1), (base + lead).cast("int"))


def hyp2f1_series(A: float, B: float, C: Column, z: Column, growth: float) -> Column:
    """Gauss 2F1(A, B; C; z) for 0 <= z < 1 by its power series.

    Horner form: 1 + t0 (1 + t1 (1 + ...)), t_j = (A+j)(B+j) z / ((C+j)(j+1)).
    ``growth`` bounds how far the term ratio can exceed z (max(0, A+B-C)).
    """
    n = _series_terms(z, growth)
    steps = F.sequence(n - 1, F.lit(0), F.lit(-1))
    return F.aggregate(
        steps, F.lit(1.0),
        lambda acc, j: F.lit(1.0) + (F.lit(A) + j) * (F.lit(B) + j) * z
        / ((C + j) * (j + F.lit(1.0))) * acc)


def dropout_log_odds(model: PurchaseModel, x="frequency", tx="span_weeks", T="age_weeks") -> Column:
    """Log odds that a customer with repeat purchases has stopped buying."""
    x, tx, T = _c(x), _c(tx), _c(T)
    return (F.lit(math.log(model.a)) - F.log(F.lit(model.b - 1) + x)
            + (F.lit(model.r) + x) * (F.log(F.lit(model.alpha) + T) - F.log(F.lit(model.alpha) + tx)))


def still_active(model: PurchaseModel, x="frequency", tx="span_weeks", T="age_weeks") -> Column:
    """BG/NBD probability that a repeat customer has not dropped out."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(dropout_log_odds(model, x, tx, T)))


def expected_purchases(model: PurchaseModel, t, x="frequency", tx="span_weeks",
                       T="age_weeks") -> Column:
    """BG/NBD expected number of purchases in the next ``t`` weeks.

    E(t) = (a+b+x-1)/(a-1) [1 - (1-z)^(r+x) 2F1(r+x, b+x; a+b+x-1; z)]
           / [1 + [x>0] a/(b+x-1) ((alpha+T)/(alpha+tx))^(r+x)],  z = t/(alpha+T+t).
    Euler's transformation rewrites (1-z)^(r+x) 2F1(...) as
    (1-z)^(a-1) 2F1(a+b-1-r, a-1; a+b+x-1; z), whose terms stay small.
    """
    r, alpha, a, b = model.r, model.alpha, model.a, model.b
    if abs(a - 1) < 1e-7:  # the formula has a limit at a = 1, but divides by a - 1
        a = 1 + 1e-7
    x, tx, T, t = _c(x), _c(tx), _c(T), _c(t)
    z = t / (F.lit(alpha) + T + t)
    A, B = a + b - 1 - r, a - 1
    series = hyp2f1_series(A, B, F.lit(a + b - 1) + x, z, growth=a - 2 - r)
    head = (F.lit(a + b - 1) + x) / F.lit(a - 1)
    numer = head * (F.lit(1.0) - F.pow(F.lit(1.0) - z, F.lit(a - 1)) * series)
    denom = F.lit(1.0) + F.when(x > 0, F.exp(dropout_log_odds(model, x, tx, T))).otherwise(F.lit(0.0))
    return F.when(t <= 0, F.lit(0.0)).otherwise(numer / denom)


def count_probabilities(model: PurchaseModel, T, ks) -> dict[int, Column]:
    """P(X(T) = k) under BG/NBD for each k in ``ks``.

    nb(j) = G(r+j)/(G(r) j!) (alpha/(alpha+T))^r (T/(alpha+T))^j and
    P(k) = B(a,b+k)/B(a,b) nb(k) + [k>0] B(a+1,b+k-1)/B(a,b) (1 - sum_{j<k} nb(j)).
    Gamma and beta ratios depend only on the parameters and k, so they are
    literals; the per-customer part is powers of T.
    """
    r, alpha, a, b = model.r, model.alpha, model.a, model.b
    T = _c(T)
    p0 = F.lit(alpha) / (F.lit(alpha) + T)
    p1 = T / (F.lit(alpha) + T)
    lg = math.lgamma

    def log_beta(u, v):
        return lg(u) + lg(v) - lg(u + v)

    kmax = max(ks)
    nb = [F.exp(F.lit(lg(r + j) - lg(r) - lg(j + 1)) + F.lit(r) * F.log(p0)
                + (F.lit(float(j)) * F.log(p1) if j else F.lit(0.0)))
          for j in range(kmax + 1)]
    out = {}
    for k in ks:
        term = F.lit(math.exp(log_beta(a, b + k) - log_beta(a, b))) * nb[k]
        if k > 0:
            tail = F.lit(1.0)
            for j in range(k):
                tail = tail - nb[j]
            coef = math.exp(log_beta(a + 1, b + k - 1) - log_beta(a, b))
            term = term + F.lit(coef) * tail
        out[k] = term
    return out


def expected_order_value(model: SpendModel, x="frequency", m="monetary") -> Column:
    """Gamma-Gamma posterior mean spend per order: p (v + x m) / (p x + q - 1),
    null when p x + q <= 1 (the posterior mean does not exist)."""
    p, q, v = model.p, model.q, model.v
    x, m = _c(x), _c(m)
    denom = F.lit(p) * x + F.lit(q - 1)
    return F.when(F.lit(p) * x + F.lit(q) > 1, F.lit(p) * (F.lit(v) + x * m) / denom)


def clv_from_expected(cumulative: list[Column], spend_value: Column,
                      discount_rate: float = 0.01) -> Column:
    """Discounted value from cumulative expected purchases at the end of months
    1..H (already computed columns): sum_i (E_i - E_{i-1}) / (1+rate)^i times
    the expected order value."""
    total = F.lit(0.0)
    prev = F.lit(0.0)
    for i, cur in enumerate(cumulative, start=1):
        total = total + (cur - prev) / F.lit((1.0 + discount_rate) ** i)
        prev = cur
    return total * spend_value


def month_horizons(months: int, weeks_per_month: float = WEEKS_PER_MONTH) -> list[float]:
    """Model time in weeks at the end of each month 1..months."""
    return [weeks_per_month * i for i in range(1, months + 1)]
