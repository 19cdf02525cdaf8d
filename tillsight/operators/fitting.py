"""Penalised maximum-likelihood fits of the BG/NBD and Gamma-Gamma models.

The customer table never leaves the cluster.  Each likelihood splits into

* terms that depend only on a customer's purchase count ``x`` -- the
  log-gamma parts -- summed on the driver from the histogram of ``x`` (one
  row per distinct count, so its size is bounded by the number of distinct
  counts, not by the number of customers);
* per-customer terms that need only ``log``/``exp`` -- summed by one Spark
  aggregate per iteration, which returns the value, gradient and Hessian
  sums in a single row.

Damped Newton steps on the log-parameters (with a Levenberg shift when the
Hessian is not positive definite and a backtracking line search) need few
iterations, so a fit costs a handful of jobs over the persisted summary.
When both models are fitted to one summary, their searches advance in
lockstep and share each round's job.

Objective (per customer mean, penalised): ``-mean(ln L) + lam * sum(theta^2)``.
The purchase model is fitted on time divided by the largest age ``S``; the
reported ``alpha`` is scaled back to weeks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.models import PurchaseModel, SpendModel
from tillsight.functions.special import digamma, lgamma, trigamma

# Log-parameters are kept inside this box so that a degenerate data set
# cannot drive a parameter to exactly zero or overflow.
LOG_BOUNDS = (-30.0, 12.0)


@dataclass(frozen=True)
class FitResult:
    params: tuple[float, ...]
    objective: float
    customers: int
    iterations: int
    converged: bool
    gradient_norm: float


class NoMinimumError(RuntimeError):
    """The search for the parameters ended before it reached a minimum."""


# Shares of the Newton step to try, one round each: the full step first, and
# only when it is rejected the shorter ones, together in one job.
STEP_ROUNDS = ((1.0,), (0.5, 0.25, 0.0625), *(tuple(s / 32**k for s in (1.0, 0.5, 0.25, 0.0625))
                                              for k in range(1, 6)))


def _newton_search(phi0: np.ndarray, max_iter: int = 100, tol: float = 1e-10):
    """Damped Newton minimisation as a generator.

    It yields lists of points and is sent back ``[(f, grad, hess), ...]`` for
    them; it returns ``(phi, f, grad, iterations, converged)``.  Each
    iteration asks for the Newton point and, where that fails the Armijo test,
    for a few shorter steps at once, of which it keeps the longest that passes.
    """
    phi = np.array(phi0, dtype=float)
    f, g, H = (yield [phi])[0]
    it = 0
    converged = False
    for it in range(1, max_iter + 1):
        if np.max(np.abs(g)) < tol:
            converged = True
            break
        mu = 0.0
        eye = np.eye(len(phi))
        while True:
            try:
                L = np.linalg.cholesky(H + mu * eye)
                step = -np.linalg.solve(L.T, np.linalg.solve(L, g))
                break
            except np.linalg.LinAlgError:
                mu = max(2 * mu, 1e-8 * max(1.0, float(np.max(np.abs(H)))))
        biggest = float(np.max(np.abs(step)))
        if biggest > 3.0:
            step *= 3.0 / biggest
        slope = float(g @ step)
        accepted = None
        for steps in STEP_ROUNDS:
            trials = [np.clip(phi + s * step, *LOG_BOUNDS) for s in steps]
            results = yield trials
            for s, trial, (ft, gt, Ht) in zip(steps, trials, results):
                if np.isfinite(ft) and ft <= f + 1e-4 * s * slope:
                    accepted = (trial, ft, gt, Ht)
                    break
            if accepted:
                break
        if accepted is None:
            # No step improves: at a stationary point only rounding is left.
            converged = bool(np.max(np.abs(g)) < 1e-6)
            break
        trial, ft, gt, Ht = accepted
        improvement = f - ft
        phi, f, g, H = trial, ft, gt, Ht
        if improvement <= 1e-15 * max(1.0, abs(f)) and np.max(np.abs(g)) < 1e-6:
            converged = True
            break
    return phi, f, g, it, converged


def _run_in_lockstep(data: DataFrame, problems: list, max_iter: int,
                     allow_unconverged: bool) -> list[FitResult]:
    """Run one Newton search per problem over the same rows.

    Every round gathers the points all unfinished searches ask for and
    evaluates them in a single aggregate over ``data``, so fitting several
    models costs as many jobs as the slowest search needs, not their sum.
    A search that ends before it reaches a minimum raises, unless
    ``allow_unconverged``; the result's ``converged`` then tells.
    """
    searches = [_newton_search(np.full(p.size, 0.1), max_iter) for p in problems]
    asked = [next(s) for s in searches]
    done: list = [None] * len(problems)
    while any(a is not None for a in asked):
        answers = _evaluate_round(data, problems, asked)
        for i, search in enumerate(searches):
            if asked[i] is None:
                continue
            try:
                asked[i] = search.send(answers[i])
            except StopIteration as stop:
                done[i] = problems[i].result(*stop.value)
                asked[i] = None
    for problem, fit in zip(problems, done):
        if not (fit.converged or allow_unconverged):
            raise NoMinimumError(f"the {problem.name} model did not converge in {fit.iterations} iterations "
                                 f"(gradient {fit.gradient_norm:.2g}){problem.why_unbounded()}")
    return done


def _evaluate_round(data: DataFrame, problems: list, asked: list) -> list:
    """Objective, gradient and Hessian for every asked point of every problem.

    Problems of one kind need the same terms, so their points are lined up, and
    point ``k`` of each kind rides in the same struct; a kind with fewer points
    gets nulls there, and its sums for that ``k`` are not read.  Each customer
    row is repeated once per ``k`` by exploding one constant array, which Spark
    folds into a single literal object, so the generated code is the same in
    every round and is compiled once.
    """
    points: dict[str, list] = {}
    for i, problem in enumerate(problems):
        for phi in asked[i] or []:
            points.setdefault(problem.name, []).append((i, np.exp(phi)))
    kinds = {problem.name: problem for problem in problems}
    candidates = []
    for k in range(max(map(len, points.values()))):
        fields = [F.lit(k).alias("_k")]
        for name, kind in kinds.items():
            values = [None] * len(kind.params)
            if k < len(points.get(name, ())):
                i, theta = points[name][k]
                values = [float(v) for v in problems[i].row_params(theta)]
            fields += [F.lit(v).cast("double").alias(param) for param, v in zip(kind.params, values)]
        candidates.append(F.struct(*fields))
    d = data.select("*", F.inline(F.array(*candidates)))
    for name in points:
        d = kinds[name].prepare(d)
    aggs = [F.expr(e) for name in points for e in kinds[name].aggs]
    rows = {r["_k"]: r.asDict() for r in d.groupBy("_k").agg(*aggs).collect()}
    answers: list = [[] if a is not None else None for a in asked]
    for listed in points.values():
        for k, (i, theta) in enumerate(listed):
            answers[i].append(problems[i].objective(theta, rows[k]))
    return answers


def _histogram(df: DataFrame, x: str) -> tuple[np.ndarray, np.ndarray]:
    rows = df.groupBy(x).count().collect()
    xs = np.array([float(r[0]) for r in rows])
    ns = np.array([float(r[1]) for r in rows])
    return xs, ns


# ---------------------------------------------------------------------------
# BG/NBD
# ---------------------------------------------------------------------------

# Per-customer part of the BG/NBD log-likelihood (the log-sum-exp term) and
# its first and second derivatives in (r, alpha, a, b), as SQL expressions
# evaluated in stages so each expression stays small.
_BGNBD_STAGES = [
    ["*", "_x - _less AS px"],
    ["*",
     "_pr + px AS rx",
     "_pal + _T AS alpha_T",
     "CASE WHEN px > 0 THEN _pal + _tx ELSE 1.0 END AS alpha_tx",
     "CASE WHEN px > 0 THEN _pb - 1.0 + px ELSE 1.0 END AS bx"],
    ["*", "-rx * ln(alpha_T) AS lA",
     "CASE WHEN px > 0 THEN ln(_pa) - ln(bx) - rx * ln(alpha_tx) END AS lB"],
    ["*", "CASE WHEN px > 0 THEN greatest(lA, lB) ELSE lA END AS mx"],
    ["*", "mx + ln(exp(lA - mx) + CASE WHEN px > 0 THEN exp(lB - mx) ELSE 0.0 END) AS h"],
    ["*", "exp(lA - h) AS wA",
     "CASE WHEN px > 0 THEN exp(lB - h) ELSE 0.0 END AS wB",
     "-ln(alpha_T) AS dA0", "-rx / alpha_T AS dA1",
     "CASE WHEN px > 0 THEN -ln(alpha_tx) ELSE 0.0 END AS dB0",
     "CASE WHEN px > 0 THEN -rx / alpha_tx ELSE 0.0 END AS dB1",
     "1.0 / _pa AS dB2",
     "CASE WHEN px > 0 THEN -1.0 / bx ELSE 0.0 END AS dB3"],
    ["*", "wA * wB AS ww", "dA0 - dB0 AS e0", "dA1 - dB1 AS e1", "-dB2 AS e2", "-dB3 AS e3"],
]
_BGNBD_SECOND = {
    (0, 1): "- wA / alpha_T - wB / alpha_tx",
    (1, 1): "+ wA * rx / (alpha_T * alpha_T) + wB * rx / (alpha_tx * alpha_tx)",
    (2, 2): "- wB / (_pa * _pa)",
    (3, 3): "+ wB / (bx * bx)",
}
_BGNBD_AGGS = ["sum(h) AS h", "sum(wA * dA0 + wB * dB0) AS g0", "sum(wA * dA1 + wB * dB1) AS g1",
               "sum(wB * dB2) AS g2", "sum(wB * dB3) AS g3"] + [
    f"sum(ww * e{i} * e{j} {_BGNBD_SECOND.get((i, j), '')}) AS H{i}{j}"
    for i in range(4) for j in range(i, 4)]


class _PurchaseProblem:
    """BG/NBD terms over rows with ``_x`` and time columns scaled by ``S``.

    ``less`` is taken off every purchase count: 1 counts repeat purchases only."""

    name = "purchase"
    size = 4
    params = ["_pr", "_pal", "_pa", "_pb", "_less"]
    aggs = _BGNBD_AGGS

    def row_params(self, theta):
        return [*theta, self.less]

    def __init__(self, summary: DataFrame, x: str, tx: str, T: str, penalizer: float,
                 histogram: tuple[np.ndarray, np.ndarray] | None = None, less: int = 0):
        base = summary.select((F.col(x).cast("double") - less).alias("_x"), F.col(tx).cast("double").alias("_tx"),
                              F.col(T).cast("double").alias("_T"))
        check = base.agg(F.count(F.lit(1)).alias("n"), F.max("_T").alias("S"),
                         F.count_if(F.col("_tx") > F.col("_T")).alias("bad_span"),
                         F.count_if(F.col("_tx") < 0).alias("neg_span"),
                         F.count_if(F.col("_x") < 0).alias("neg_x"),
                         F.count_if((F.col("_tx") == 0) & (F.col("_x") > 0)).alias("no_span"),
                         F.count_if(F.col("_x").isNull() | F.col("_tx").isNull() | F.col("_T").isNull())
                         .alias("nulls")).first()
        n = int(check["n"])
        if n == 0:
            raise ValueError("cannot fit the purchase model on an empty summary")
        if check["bad_span"] or check["neg_span"] or check["neg_x"] or check["nulls"]:
            raise ValueError(
                f"invalid lifetime summary: {check['bad_span']} rows with span > age, "
                f"{check['neg_span']} with negative span, {check['neg_x']} with negative "
                f"frequency, {check['nulls']} with nulls")
        self.S = float(check["S"])
        if not self.S > 0:
            raise ValueError("the largest customer age must be positive")
        self.n = n
        self.N = float(n)
        self.no_span = int(check["no_span"])
        self.penalizer = penalizer
        self.less = float(less)
        xs, self.ns = histogram if histogram is not None else _histogram(summary.select(F.col(x).cast("double")), x)
        self.xs = xs - less
        self.columns = [F.col(x).cast("double").alias("_x"),
                        (F.col(tx).cast("double") / self.S).alias("_tx"),
                        (F.col(T).cast("double") / self.S).alias("_T")]

    def why_unbounded(self) -> str:
        """What keeps these rows from having a best fit, for the error message.

        Purchases within a span of 0 are the likelier the shorter the typical
        time between purchases, without end, so alpha runs towards 0."""
        if not self.no_span:
            return ""
        return (f": {self.no_span} of {self.n} customers have purchases but a span of 0, which makes the "
                "likelihood grow without bound as alpha nears 0; leave them out, or give them a span")

    @staticmethod
    def prepare(d: DataFrame) -> DataFrame:
        for stage in _BGNBD_STAGES:
            d = d.selectExpr(*stage)
        return d

    def objective(self, theta, s):
        xs, ns, N, penalizer = self.xs, self.ns, self.N, self.penalizer
        r, al, a, b = theta
        hist = float(np.sum(ns * (lgamma(r + xs) - lgamma(r) + lgamma(b + xs) - lgamma(b)
                                  + lgamma(a + b) - lgamma(a + b + xs))))
        ll = hist + N * r * math.log(al) + s["h"]
        dr = float(np.sum(ns * (digamma(r + xs) - digamma(r)))) + N * math.log(al)
        dal = N * r / al
        dab = float(np.sum(ns * (digamma(a + b) - digamma(a + b + xs))))
        db = float(np.sum(ns * (digamma(b + xs) - digamma(b)))) + dab
        grad = np.array([dr + s["g0"], dal + s["g1"], dab + s["g2"], db + s["g3"]])
        hrr = float(np.sum(ns * (trigamma(r + xs) - trigamma(r))))
        tab = float(np.sum(ns * (trigamma(a + b) - trigamma(a + b + xs))))
        hbb = float(np.sum(ns * (trigamma(b + xs) - trigamma(b)))) + tab
        hess = np.zeros((4, 4))
        for i in range(4):
            for j in range(i, 4):
                hess[i, j] = hess[j, i] = s[f"H{i}{j}"]
        hess[0, 0] += hrr
        hess[0, 1] += N / al
        hess[1, 0] += N / al
        hess[1, 1] += -N * r / (al * al)
        hess[2, 2] += tab
        hess[2, 3] += tab
        hess[3, 2] += tab
        hess[3, 3] += hbb
        f = -ll / N + penalizer * float(np.sum(theta ** 2))
        g_theta = -grad / N + 2 * penalizer * theta
        H_theta = -hess / N + 2 * penalizer * np.eye(4)
        g_phi = theta * g_theta
        H_phi = np.outer(theta, theta) * H_theta + np.diag(g_phi)
        return f, g_phi, H_phi

    def result(self, phi, f, g, it, ok) -> FitResult:
        r, al, a, b = np.exp(phi)
        return FitResult((float(r), float(al * self.S), float(a), float(b)), float(f), self.n, it, ok,
                         float(np.max(np.abs(g))))


def fit_purchase_model(summary: DataFrame, x: str = "frequency", tx: str = "span_weeks",
                       T: str = "age_weeks", penalizer: float = 0.01,
                       max_iter: int = 100, allow_unconverged: bool = False) -> FitResult:
    """Fit BG/NBD (r, alpha, a, b) by penalised maximum likelihood.

    ``summary`` should be persisted; it is read once per iteration.  Fails on
    ``tx > T``, negative ``tx`` or negative ``x``, and when no minimum is
    reached in ``max_iter`` iterations, unless ``allow_unconverged``.
    """
    problem = _PurchaseProblem(summary, x, tx, T, penalizer)
    return _run_in_lockstep(summary.select(*problem.columns), [problem], max_iter, allow_unconverged)[0]


def purchase_model(result: FitResult) -> PurchaseModel:
    return PurchaseModel(*result.params)


# ---------------------------------------------------------------------------
# Gamma-Gamma
# ---------------------------------------------------------------------------

# Per-customer sums of the Gamma-Gamma likelihood that depend on v.
_GG_AGGS = ["sum(_x * ln(vm)) AS A", "sum(ln(vm)) AS B", "sum(_x / vm) AS A1",
            "sum(1.0 / vm) AS B1", "sum(_x / (vm * vm)) AS A2", "sum(1.0 / (vm * vm)) AS B2"]


class _SpendProblem:
    """Gamma-Gamma terms over rows with ``_x`` and ``_m``."""

    name = "spend"
    size = 3
    # Only v enters the per-customer terms.
    params = ["_pv"]
    aggs = _GG_AGGS

    def row_params(self, theta):
        return [theta[2]]

    def __init__(self, summary: DataFrame, x: str, m: str, penalizer: float,
                 histogram: tuple[np.ndarray, np.ndarray] | None = None):
        data = summary.select(F.col(x).cast("double").alias("_x"), F.col(m).cast("double").alias("_m"))
        stats = data.agg(F.count(F.lit(1)).alias("n"),
                         F.count_if((F.col("_m") <= 0) | F.col("_m").isNull()).alias("bad_m"),
                         F.count_if((F.col("_x") < 1) | F.col("_x").isNull()).alias("bad_x"),
                         F.sum(F.col("_x") * F.log("_m")).alias("xlnm"),
                         F.sum(F.log("_m")).alias("lnm"),
                         F.sum(F.col("_x") * F.log("_x")).alias("xlnx")).first()
        n = int(stats["n"])
        if n == 0:
            raise ValueError("cannot fit the spend model on an empty summary")
        if stats["bad_m"] or stats["bad_x"]:
            raise ValueError(f"invalid spend summary: {stats['bad_m']} rows with monetary <= 0, "
                             f"{stats['bad_x']} with frequency < 1")
        self.n = n
        self.N = float(n)
        self.penalizer = penalizer
        self.xs, self.ns = histogram if histogram is not None else _histogram(data, "_x")
        self.const = float(stats["xlnm"]) + float(stats["xlnx"])
        self.lnm = float(stats["lnm"])
        self.columns = [F.col(x).cast("double").alias("_x"), F.col(m).cast("double").alias("_m")]

    @staticmethod
    def why_unbounded() -> str:
        return ""

    @staticmethod
    def prepare(d: DataFrame) -> DataFrame:
        return d.withColumn("vm", F.col("_pv") + F.col("_x") * F.col("_m"))

    def objective(self, theta, s):
        xs, ns, N, penalizer, const, lnm = self.xs, self.ns, self.N, self.penalizer, self.const, self.lnm
        p, q, v = (float(t) for t in theta)
        px = p * xs
        ll = (float(np.sum(ns * (lgamma(px + q) - lgamma(px)))) - N * math.lgamma(q)
              + N * q * math.log(v) + p * const - lnm - (p * s["A"] + q * s["B"]))
        grad = np.array([
            float(np.sum(ns * xs * (digamma(px + q) - digamma(px)))) + const - s["A"],
            float(np.sum(ns * digamma(px + q))) - N * float(digamma([q])[0]) + N * math.log(v) - s["B"],
            N * q / v - (p * s["A1"] + q * s["B1"]),
        ])
        t_pq = trigamma(px + q)
        hess = np.array([
            [float(np.sum(ns * xs * xs * (t_pq - trigamma(px)))), float(np.sum(ns * xs * t_pq)), -s["A1"]],
            [0.0, float(np.sum(ns * t_pq)) - N * float(trigamma([q])[0]), N / v - s["B1"]],
            [0.0, 0.0, -N * q / (v * v) + p * s["A2"] + q * s["B2"]],
        ])
        hess = np.triu(hess) + np.triu(hess, 1).T
        f = -ll / N + penalizer * float(np.sum(theta ** 2))
        g_theta = -grad / N + 2 * penalizer * theta
        H_theta = -hess / N + 2 * penalizer * np.eye(3)
        g_phi = theta * g_theta
        H_phi = np.outer(theta, theta) * H_theta + np.diag(g_phi)
        return f, g_phi, H_phi

    def result(self, phi, f, g, it, ok) -> FitResult:
        p, q, v = np.exp(phi)
        return FitResult((float(p), float(q), float(v)), float(f), self.n, it, ok,
                         float(np.max(np.abs(g))))


def fit_spend_model(summary: DataFrame, x: str = "frequency", m: str = "monetary",
                    penalizer: float = 0.01, max_iter: int = 100,
                    allow_unconverged: bool = False) -> FitResult:
    """Fit Gamma-Gamma (p, q, v) by penalised maximum likelihood (no
    rescaling).  Fails on ``m <= 0`` or ``x < 1``."""
    problem = _SpendProblem(summary, x, m, penalizer)
    return _run_in_lockstep(summary.select(*problem.columns), [problem], max_iter, allow_unconverged)[0]


def fit_both_models(summary: DataFrame, x: str = "frequency", tx: str = "span_weeks",
                    T: str = "age_weeks", m: str = "monetary", penalizer: float = 0.01,
                    max_iter: int = 100, allow_unconverged: bool = False,
                    repeat_only: bool = False) -> tuple[FitResult, FitResult]:
    """Fit BG/NBD and Gamma-Gamma to the same summary together: each Newton
    round of both fits is one aggregate over the summary.  The results equal
    those of ``fit_purchase_model`` and ``fit_spend_model`` run apart.  With
    ``repeat_only`` the purchase model counts one purchase less."""
    less = int(repeat_only)
    purchase, spend = fit_settings(summary, [(less, penalizer)], x, tx, T, m, max_iter, allow_unconverged)
    return purchase[less, penalizer], spend[penalizer]


def fit_settings(summary: DataFrame, settings: list[tuple[int, float]], x: str = "frequency",
                 tx: str = "span_weeks", T: str = "age_weeks", m: str = "monetary", max_iter: int = 100,
                 allow_unconverged: bool = False) -> tuple[dict[tuple[int, float], FitResult], dict[float, FitResult]]:
    """Purchase models for every setting ``(less, penalizer)`` and a spend model
    for every penalizer, all fitted in shared passes over the summary.

    ``less`` is taken off every customer's purchase count in the purchase model."""
    counts = _histogram(summary.select(F.col(x).cast("double").alias("_x")), "_x")
    penalizers = list(dict.fromkeys(p for _, p in settings))
    purchase = [_PurchaseProblem(summary, x, tx, T, p, counts, less) for less, p in settings]
    spend = [_SpendProblem(summary, x, m, p, counts) for p in penalizers]
    data = summary.select(*purchase[0].columns, F.col(m).cast("double").alias("_m"))
    fits = _run_in_lockstep(data, purchase + spend, max_iter, allow_unconverged)
    return dict(zip(settings, fits)), dict(zip(penalizers, fits[len(settings):]))


def spend_model(result: FitResult) -> SpendModel:
    return SpendModel(*result.params)
