"""Predicted lifetime value from invoice lines (BG/NBD x Gamma-Gamma).

Lines: complete, non-cancelled, positive quantity and price; quantity and
price capped to their outlier limits.  Lifetime summary per repeat customer
(span and age in fractional weeks, distinct invoices, spend per invoice),
persisted because the two fits and the scoring read it repeatedly.  Both
models are fitted as distributed aggregations; scoring is column arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import naive_literal
from tillsight.functions.models import PurchaseModel, SpendModel, expected_order_value, expected_purchases, still_active
from tillsight.operators.cleaning import model_lines
from tillsight.operators.customers import lifetime_summary
from tillsight.operators.fitting import (
    FitResult,
    fit_both_models,
    fit_purchase_model,
    fit_settings,
    fit_spend_model,
    purchase_model,
    spend_model,
)
from tillsight.operators.lifetime import with_clv, with_expected_order_value, with_expected_purchases
from tillsight.operators.outliers import Limits, cap_to_limits, outlier_limits
from tillsight.operators.scoring import value_tiers
from tillsight.operators.spend_ranges import LEVELS, with_spend_ranges
from tillsight.sources.sinks import write_table
from tillsight.sources.tables import read_invoice_lines

# Line columns clamped to their outlier limits before summarising.
CAPPED_COLUMNS = ("quantity", "price")
PURCHASE_HORIZONS = {"purchases_1w": 1.0, "purchases_4w": 4.0, "purchases_12w": 12.0}


@dataclass(frozen=True)
class FittedModels:
    purchase: FitResult
    spend: FitResult

    @property
    def purchase_model(self) -> PurchaseModel:
        return purchase_model(self.purchase)

    @property
    def spend_model(self) -> SpendModel:
        return spend_model(self.spend)

    def report(self) -> dict:
        r, alpha, a, b = self.purchase.params
        p, q, v = self.spend.params
        return {"r": r, "alpha": alpha, "a": a, "b": b,
                "purchase_objective": self.purchase.objective,
                "purchase_converged": self.purchase.converged,
                "p": p, "q": q, "v": v, "spend_objective": self.spend.objective,
                "spend_converged": self.spend.converged,
                "customers": self.purchase.customers}


def capped_model_lines(lines: DataFrame) -> tuple[DataFrame, dict[str, Limits]]:
    """Model lines with quantity and price clamped to their outlier limits."""
    kept = model_lines(lines)
    limits = outlier_limits(kept, CAPPED_COLUMNS)
    return cap_to_limits(kept, limits), limits


def persisted_summary(capped_lines: DataFrame, analysis_date=None) -> DataFrame:
    return lifetime_summary(capped_lines, analysis_date).persist(StorageLevel.MEMORY_AND_DISK)


def fit_models(summary: DataFrame, penalizer: float = 0.01, repeat_only: bool = False) -> FittedModels:
    return FittedModels(*fit_both_models(summary, penalizer=penalizer, repeat_only=repeat_only))


def purchase_count(repeat_only: bool):
    """The purchases the purchase model sees: all invoices, or repeat ones only."""
    return F.col("frequency") - int(repeat_only)


def score_summary(summary: DataFrame, models: FittedModels, months: int = 3,
                  horizons: dict[str, float] | None = None, tier_by: str = "clv",
                  discount_rate: float = 0.01, repeat_only: bool = False) -> DataFrame:
    """Forecast columns, discounted CLV and quartile tiers for a summary."""
    x = purchase_count(repeat_only)
    scored = with_expected_purchases(summary, models.purchase_model, horizons or PURCHASE_HORIZONS, x)
    scored = with_expected_order_value(scored, models.spend_model)
    scored = with_clv(scored, models.purchase_model, "expected_order_value", months, "clv",
                      discount_rate, x)
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    return value_tiers(scored, tier_by)


PREDICTED_COLUMNS = ["customer_id", "span_weeks", "age_weeks", "frequency", "monetary",
                     "purchases_1w", "purchases_4w", "purchases_12w",
                     "expected_order_value", "clv", "segment"]


def predict_from_lines(lines: DataFrame, analysis_date=None, months: int = 3,
                       penalizer: float = 0.01, tier_by: str = "clv", repeat_only: bool = False):
    """Whole predicted-CLV flow over raw lines; returns (table, models)."""
    capped, _ = capped_model_lines(lines)
    summary = persisted_summary(capped, analysis_date)
    models = fit_models(summary, penalizer, repeat_only)
    scored = score_summary(summary, models, months, tier_by=tier_by, repeat_only=repeat_only)
    return scored.select(*PREDICTED_COLUMNS), models


def predicted_clv_tiers(spark: SparkSession, source_dir: str, analysis_date=None,
                        months: int = 3, table_path: str | None = None,
                        report: dict | None = None, repeat_only: bool = False) -> DataFrame:
    """Forecast purchases, order value and discounted CLV per repeat customer,
    with quartile tiers by CLV.  Fitted parameters go into ``report`` (a dict
    the caller passes) and, with ``table_path``, the scored table is written.
    With ``repeat_only`` the purchase model counts invoices after the first."""
    table, models = predict_from_lines(read_invoice_lines(spark, source_dir), analysis_date, months,
                                       repeat_only=repeat_only)
    if report is not None:
        report.update(models.report())
    if table_path:
        write_table(table, table_path)
        table = spark.read.parquet(table_path)
    return table


def lifetime_summary_job(spark: SparkSession, source_dir: str, analysis_date=None) -> DataFrame:
    """Per repeat customer: span and age in weeks, invoices and spend per invoice."""
    capped, _ = capped_model_lines(read_invoice_lines(spark, source_dir))
    return persisted_summary(capped, analysis_date)


# ---------------------------------------------------------------------------
# Fits and fixed-parameter scoring as their own jobs
# ---------------------------------------------------------------------------

# Default parameter sets for scoring without a fit (fixed-parameter runs
# and examples): BG/NBD r, alpha, a, b and Gamma-Gamma p, q, v.
DEFAULT_PURCHASE = PurchaseModel(r=0.243, alpha=4.414, a=0.793, b=2.426)
DEFAULT_SPEND = SpendModel(p=6.25, q=3.74, v=15.44)


def _summary(spark: SparkSession, source_dir: str, analysis_date=None) -> DataFrame:
    capped, _ = capped_model_lines(read_invoice_lines(spark, source_dir))
    return persisted_summary(capped, analysis_date)


def _one_row(spark: SparkSession, values: dict, types: dict) -> DataFrame:
    schema = ", ".join(f"{k} {types.get(k, 'double')}" for k in values)
    return spark.createDataFrame([tuple(values.values())], schema)


def fit_purchase_model_job(spark: SparkSession, source_dir: str, penalizer: float = 0.01,
                           repeat_only: bool = False) -> DataFrame:
    """One row: fitted r, alpha (weeks), a, b, the objective and customers.

    With ``repeat_only`` the frequency is counted as repeat purchases
    (invoices minus one), as the model defines it."""
    summary = _summary(spark, source_dir)
    if repeat_only:
        summary = summary.withColumn("frequency", F.col("frequency") - 1)
    fit = fit_purchase_model(summary, penalizer=penalizer)
    r, alpha, a, b = fit.params
    return _one_row(spark, {"r": r, "alpha": alpha, "a": a, "b": b, "objective": fit.objective,
                            "customers": fit.customers}, {"customers": "bigint"})


def repeat_only_purchase_model(spark: SparkSession, source_dir: str, penalizer: float = 0.01) -> DataFrame:
    """Purchase model fitted with frequency counted as repeat purchases."""
    return fit_purchase_model_job(spark, source_dir, penalizer, repeat_only=True)


def fit_spend_model_job(spark: SparkSession, source_dir: str, penalizer: float = 0.01) -> DataFrame:
    """One row: fitted p, q, v, the objective and customers."""
    fit = fit_spend_model(_summary(spark, source_dir), penalizer=penalizer)
    p, q, v = fit.params
    return _one_row(spark, {"p": p, "q": q, "v": v, "objective": fit.objective,
                            "customers": fit.customers}, {"customers": "bigint"})


def expected_purchases_job(spark: SparkSession, source_dir: str,
                           model: PurchaseModel = DEFAULT_PURCHASE) -> DataFrame:
    """Expected purchases in the next 1, 4 and 12 weeks under given parameters."""
    scored = with_expected_purchases(_summary(spark, source_dir), model, PURCHASE_HORIZONS)
    return scored.select("customer_id", *PURCHASE_HORIZONS)


def expected_order_value_job(spark: SparkSession, source_dir: str,
                             model: SpendModel = DEFAULT_SPEND) -> DataFrame:
    """Posterior mean spend per order for each customer under given spend parameters."""
    return with_expected_order_value(_summary(spark, source_dir), model).select(
        "customer_id", "expected_order_value")


def discounted_clv_job(spark: SparkSession, source_dir: str, months: int = 3,
                       purchase: PurchaseModel = DEFAULT_PURCHASE,
                       spend: SpendModel = DEFAULT_SPEND) -> DataFrame:
    """Discounted expected spend per customer over ``months`` under given parameters."""
    scored = with_expected_order_value(_summary(spark, source_dir), spend)
    return with_clv(scored, purchase, "expected_order_value", months, "clv").select("customer_id", "clv")


def clv_horizons(spark: SparkSession, source_dir: str,
                 purchase: PurchaseModel = DEFAULT_PURCHASE,
                 spend: SpendModel = DEFAULT_SPEND) -> DataFrame:
    """Discounted CLV over 1, 3, 6 and 12 months (month-end forecasts shared)."""
    scored = with_expected_order_value(_summary(spark, source_dir), spend)
    names = ["clv_1m", "clv_3m", "clv_6m", "clv_12m"]
    return with_clv(scored, purchase, "expected_order_value", [1, 3, 6, 12], names).select(
        "customer_id", *names)


def calibration_table(summary: DataFrame, model: PurchaseModel, kmax: int = 6,
                      x: str = "frequency", T: str = "age_weeks") -> DataFrame:
    """Actual and expected customers per purchase count k = 0..kmax, in one
    aggregate over the summary (no open-ended last bucket)."""
    from tillsight.functions.models import count_probabilities

    probs = count_probabilities(model, F.col(T).cast("double"), list(range(kmax + 1)))
    aggs = []
    for k in range(kmax + 1):
        aggs += [F.count_if(F.col(x) == k).alias(f"a{k}"), F.sum(probs[k]).alias(f"e{k}")]
    row = summary.agg(*aggs)
    body = ", ".join(f"{k}, CAST(a{k} AS BIGINT), coalesce(e{k}, 0.0)" for k in range(kmax + 1))
    return row.selectExpr(f"stack({kmax + 1}, {body}) AS (k, actual, expected)").select(
        F.col("k").cast("int"), "actual", "expected")


def frequency_calibration(spark: SparkSession, source_dir: str,
                          model: PurchaseModel = DEFAULT_PURCHASE) -> DataFrame:
    """Actual and model-expected customer counts per purchase count."""
    return calibration_table(_summary(spark, source_dir), model)


def purchase_forecast_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartile tiers of repeat customers by expected purchases in 12 weeks."""
    table, _ = predict_from_lines(read_invoice_lines(spark, source_dir), tier_by="purchases_12w")
    return table.select("customer_id", "purchases_12w", "segment")


TOP_BY = ("purchases_1w", "purchases_4w", "purchases_12w", "expected_order_value", "clv")


def top_predicted_customers(spark: SparkSession, source_dir: str, by: str = "clv",
                            k: int = 10) -> DataFrame:
    """The k customers with the highest forecast column ``by``."""
    from tillsight.operators.ranking import top_k

    if by not in TOP_BY:
        raise ValueError(f"by must be one of {TOP_BY}")
    table, _ = predict_from_lines(read_invoice_lines(spark, source_dir))
    return top_k(table, by, k, ["customer_id"]).select("rank", "customer_id",
                                                       F.col(by).alias("value"))


def tier_audience_export(spark: SparkSession, source_dir: str, tier: str = "A",
                         csv_path: str | None = None) -> DataFrame:
    """Customers of one predicted-value tier (ids and clv); optionally CSV."""
    from tillsight.sources.sinks import export_csv

    table, _ = predict_from_lines(read_invoice_lines(spark, source_dir))
    ids = table.where(F.col("segment") == F.lit(tier)).select("customer_id", "clv")
    if csv_path:
        export_csv(ids, csv_path)
    return ids


# ---------------------------------------------------------------------------
# Holdout checks
# ---------------------------------------------------------------------------

def _holdout_split(spark: SparkSession, source_dir: str, cutoff=None):
    import datetime as dt

    capped, _ = capped_model_lines(read_invoice_lines(spark, source_dir))
    capped = (capped.select("customer_id", "invoice", "invoice_date", "quantity", "price")
              .persist(StorageLevel.MEMORY_AND_DISK))
    latest = capped.agg(F.max("invoice_date")).first()[0]
    if latest is None:
        raise ValueError("no model lines")
    D = dt.datetime.combine(latest.date(), dt.time()) + dt.timedelta(days=2)
    C = cutoff if cutoff is not None else D - dt.timedelta(days=182)
    calibration = capped.where(F.col("invoice_date") < naive_literal(C))
    holdout = capped.where((F.col("invoice_date") >= naive_literal(C)) & (F.col("invoice_date") < naive_literal(D)))
    summary = lifetime_summary(calibration, C).persist(StorageLevel.MEMORY_AND_DISK)
    weeks = (D - C).total_seconds() / (7 * 86400)
    actual = (holdout.groupBy("customer_id", "invoice")
              .agg(F.sum(F.col("quantity") * F.col("price")).alias("_rev"))
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).cast("long").alias("actual_purchases"),
                   F.sum("_rev").alias("actual_spend")))
    return summary, actual, weeks


def holdout_purchase_check(spark: SparkSession, source_dir: str, cutoff=None,
                           report: dict | None = None) -> DataFrame:
    """Purchase-model forecast over the holdout period against actual invoices."""
    summary, actual, weeks = _holdout_split(spark, source_dir, cutoff)
    fit = fit_purchase_model(summary)
    if report is not None:
        report.update(dict(zip(("r", "alpha", "a", "b"), fit.params)), objective=fit.objective)
    return (summary.select("customer_id",
                           expected_purchases(purchase_model(fit), weeks).alias("predicted"))
            .join(actual, "customer_id", "left")
            .select("customer_id", "predicted",
                    F.coalesce(F.col("actual_purchases"), F.lit(0)).cast("long").alias("actual")))


def holdout_spend_check(spark: SparkSession, source_dir: str, cutoff=None,
                        report: dict | None = None) -> DataFrame:
    """Forecast spend (purchases x expected order value) over the holdout
    period against actual spend and purchases."""
    summary, actual, weeks = _holdout_split(spark, source_dir, cutoff)
    models = fit_models(summary)
    out = (summary.select("customer_id",
                          expected_purchases(models.purchase_model, weeks).alias("predicted_purchases"),
                          expected_order_value(models.spend_model).alias("expected_order_value"))
           .withColumn("predicted_spend", F.col("predicted_purchases") * F.col("expected_order_value"))
           .join(actual, "customer_id", "left")
           .select("customer_id", "predicted_purchases", "expected_order_value", "predicted_spend",
                   F.coalesce(F.col("actual_purchases"), F.lit(0)).cast("long").alias("actual_purchases"),
                   F.coalesce(F.col("actual_spend"), F.lit(0.0)).alias("actual_spend")))
    if report is not None:
        report.update(models.report())
        totals = out.agg(F.sum("predicted_spend"), F.sum("actual_spend")).first()
        report.update(predicted_spend_total=totals[0], actual_spend_total=totals[1])
    return out


PENALTIES = (0.001, 0.01, 0.1)
COUNTINGS = {"invoices": False, "repeats": True}


def forecast_settings_check(spark: SparkSession, source_dir: str, cutoff=None,
                            penalties: tuple[float, ...] = PENALTIES) -> DataFrame:
    """Forecast error on the holdout period for every way of counting purchases
    and every penalty, with the best setting by spend marked.

    All models are fitted in shared passes over the calibration summary, and all
    forecasts are judged in one more."""
    summary, actual, weeks = _holdout_split(spark, source_dir, cutoff)
    settings = [(int(repeat_only), p) for repeat_only in COUNTINGS.values() for p in penalties]
    purchase, spend = fit_settings(summary, settings)
    names = {int(repeat_only): name for name, repeat_only in COUNTINGS.items()}
    forecasts = F.array(*[F.struct(
        F.lit(names[less]).alias("counting"), F.lit(p).alias("penalty"),
        expected_purchases(purchase_model(purchase[less, p]), weeks, F.col("frequency") - less).alias("purchases"),
        expected_order_value(spend_model(spend[p])).alias("value")) for less, p in settings])
    judged = (summary.join(actual, "customer_id", "left").na.fill(0, ["actual_purchases", "actual_spend"])
              .select("actual_purchases", "actual_spend", F.inline(forecasts))
              .withColumn("spend", F.col("purchases") * F.col("value"))
              .withColumn("spent", F.when(F.col("value").isNotNull(), F.col("actual_spend"))))
    errors = judged.groupBy("counting", "penalty").agg(
        F.avg(F.abs(F.col("purchases") - F.col("actual_purchases"))).alias("purchase_error"),
        F.try_divide(F.sum("purchases"), F.sum("actual_purchases")).alias("purchase_ratio"),
        F.avg(F.abs(F.col("spend") - F.col("spent"))).alias("spend_error"),
        F.try_divide(F.sum("spend"), F.sum("spent")).alias("spend_ratio"))
    # Six rows at most by default: one window over them all is small.
    place = F.row_number().over(Window.orderBy(F.col("spend_error").asc_nulls_last(), "penalty", "counting"))
    return errors.withColumn("best", (place == 1) & F.col("spend_error").isNotNull())


# ---------------------------------------------------------------------------
# Cross views with the RFM and historical tables
# ---------------------------------------------------------------------------

def predicted_tier_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, mean and sum of every forecast measure per predicted tier
    (null tier too), to see what sets the tiers apart."""
    table, _ = predict_from_lines(read_invoice_lines(spark, source_dir))
    measures = [c for c in PREDICTED_COLUMNS if c not in ("customer_id", "segment")]
    return table.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        *[f(c).alias(f"{c}_{name}") for c in measures for name, f in (("mean", F.avg), ("sum", F.sum))])


def active_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each repeat customer still buys, under the fitted
    purchase model, with their RFM segment and usual spend: valuable customers
    about to be lost have a low one."""
    from tillsight.plans.rfm import scored_customers

    lines = read_invoice_lines(spark, source_dir)
    capped, _ = capped_model_lines(lines)
    summary = persisted_summary(capped)
    model = fit_models(summary).purchase_model
    segments = scored_customers(lines).select("customer_id", "segment")
    return (summary.withColumn("p_active", still_active(model)).join(segments, "customer_id", "left")
            .select("customer_id", "frequency", "monetary",
                    (F.col("age_weeks") - F.col("span_weeks")).alias("weeks_silent"), "p_active", "segment"))


def spend_forecast_ranges(spark: SparkSession, source_dir: str, weeks: float = 12.0) -> DataFrame:
    """How little and how much each repeat customer may spend in the next
    ``weeks``, and the chance that they buy at all."""
    capped, _ = capped_model_lines(read_invoice_lines(spark, source_dir))
    summary = persisted_summary(capped)
    models = fit_models(summary)
    # Few bytes a customer, but much work: spread them over all cores.
    spread = summary.repartition(max(spark.sparkContext.defaultParallelism, summary.rdd.getNumPartitions()), "customer_id")
    return (with_spend_ranges(spread, models.purchase_model, models.spend_model, weeks)
            .select("customer_id", "buy_chance", *LEVELS))


def clv_segment_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and predicted CLV per (RFM segment, predicted tier)."""
    from tillsight.plans.rfm import scored_customers

    lines = read_invoice_lines(spark, source_dir)
    segments = scored_customers(lines).select("customer_id", "segment")
    table, _ = predict_from_lines(lines)
    tiers = table.select("customer_id", F.col("segment").alias("clv_tier"), "clv")
    return (segments.join(tiers, "customer_id")
            .groupBy("segment", "clv_tier")
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 F.sum("clv").alias("clv_sum"), F.avg("clv").alias("clv_mean")))


def customer_value_profile(spark: SparkSession, source_dir: str,
                           profile_path: str | None = None) -> DataFrame:
    """One row per customer: RFM segment, historical value and tier, predicted
    value and tier (full outer join on customer_id).  With ``profile_path``
    the rows are upserted into a Parquet profile table keyed by customer_id."""
    from tillsight.plans.historical import historical_table
    from tillsight.plans.rfm import scored_customers
    from tillsight.sources.sinks import upsert_table

    lines = read_invoice_lines(spark, source_dir)
    rfm = scored_customers(lines).select("customer_id", F.col("segment").alias("rfm_segment"))
    hist = historical_table(lines).select("customer_id", F.col("clv").alias("historical_clv"),
                                          F.col("segment").alias("historical_tier"))
    table, _ = predict_from_lines(lines)
    pred = table.select("customer_id", F.col("clv").alias("predicted_clv"),
                        F.col("segment").alias("predicted_tier"))
    profile = (rfm.join(hist, "customer_id", "full").join(pred, "customer_id", "full")
               .select("customer_id", "rfm_segment", "historical_clv", "historical_tier",
                       "predicted_clv", "predicted_tier"))
    if profile_path:
        profile = upsert_table(spark, profile, profile_path, ["customer_id"])
    return profile


def clv_by_country(spark: SparkSession, source_dir: str, months: int = 3) -> DataFrame:
    """Predicted CLV and value-tier mix per country, from one fit over all
    countries, so markets are compared under the same models.

    A customer counts towards the country of their latest model line.  The
    scored table and the customer countries both have one row per customer,
    so they meet in one join on ``customer_id``; the result has one row per
    country."""
    from tillsight.operators.customers import customer_country
    from tillsight.operators.scoring import VALUE_TIERS

    lines = read_invoice_lines(spark, source_dir)
    table, _ = predict_from_lines(lines, months=months)
    countries = customer_country(model_lines(lines))
    tier_counts = [F.count_if(F.col("segment") == F.lit(t)).cast("long").alias(f"tier_{t.lower()}")
                   for t in reversed(VALUE_TIERS)]
    return (table.select("customer_id", "clv", "purchases_12w", "expected_order_value", "segment")
            .join(countries, "customer_id")
            .groupBy("country")
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 F.sum("clv").alias("clv_sum"), F.avg("clv").alias("clv_mean"),
                 F.avg("purchases_12w").alias("purchases_12w_mean"),
                 F.avg("expected_order_value").alias("expected_order_value_mean"),
                 *tier_counts)
            .withColumn("top_tier_share", F.col("tier_a") / F.col("customers")))
