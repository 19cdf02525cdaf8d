"""Lifetime value and RFM for the omnichannel customer summary.

Input is one row per customer with per-channel order counts and spend (no
invoice lines), so the summary needs no grouping: a projection with the four
measures capped to their outlier limits, followed by the same fits and
scoring as for invoice lines.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import elapsed_days, naive_literal, whole_weeks
from tillsight.operators.customers import default_analysis_date
from tillsight.operators.fitting import fit_both_models
from tillsight.operators.lifetime import with_clv, with_expected_order_value, with_expected_purchases
from tillsight.operators.outliers import cap_to_limits, outlier_limits
from tillsight.operators.profiling import describe_columns
from tillsight.operators.ranking import top_k
from tillsight.operators.scoring import score_rfm, value_tiers
from tillsight.plans.historical import historical_values, tiered
from tillsight.plans.predicted import FittedModels, calibration_table
from tillsight.schemas import OMNI_CUSTOMERS, OMNI_MEASURES, OMNI_ORDER_COLUMNS, OMNI_VALUE_COLUMNS
from tillsight.sources import omnichannel as omni
from tillsight.sources.sinks import export_csv, replace_table, write_table
from tillsight.sources.tables import read_omni_customers, read_omni_updates

OMNI_HORIZONS = {"purchases_12w": 12.0, "purchases_24w": 24.0}


def _orders() -> F.Column:
    return F.col(OMNI_ORDER_COLUMNS[0]) + F.col(OMNI_ORDER_COLUMNS[1])


def _spend() -> F.Column:
    return F.col(OMNI_VALUE_COLUMNS[0]) + F.col(OMNI_VALUE_COLUMNS[1])


# ---------------------------------------------------------------------------
# Ingest, quarantine, merge
# ---------------------------------------------------------------------------

def ingest_omnichannel(spark: SparkSession, source_dir: str, table_path: str | None = None,
                       quarantine_path: str | None = None) -> DataFrame:
    """Typed customer table, one row per valid master_id; optionally writes
    the table and the rejected customers."""
    raw = read_omni_customers(spark, source_dir)
    table = omni.ingest_customers(raw)
    if quarantine_path:
        write_table(omni.quarantine_customers(raw), quarantine_path)
    if table_path:
        write_table(table, table_path)
        table = spark.read.parquet(table_path)
    return table


def quarantine_omnichannel_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the omnichannel customers that fail validation, with a reason."""
    return omni.quarantine_customers(read_omni_customers(spark, source_dir))


def merge_omnichannel_updates(spark: SparkSession, source_dir: str, as_of=None,
                              table_path: str | None = None) -> DataFrame:
    """Customer table after applying the change extracts (upsert/delete).

    With ``table_path`` the merged rows are written there as the new version of
    the whole table, deleted customers gone (earlier versions stay readable)."""
    customers = omni.ingest_customers(read_omni_customers(spark, source_dir))
    merged = omni.merge_updates(customers, read_omni_updates(spark, source_dir), as_of)
    if table_path:
        merged = replace_table(spark, merged, table_path)
    return merged


def omnichannel_as_of(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The table as it stood at ``as_of`` (all extracts when not given)."""
    return merge_omnichannel_updates(spark, source_dir, as_of)


# ---------------------------------------------------------------------------
# Lifetime summary, fits, scoring
# ---------------------------------------------------------------------------

def capped_customers(customers: DataFrame) -> DataFrame:
    """Each of the four measures clamped to its own outlier limits."""
    return cap_to_limits(customers, outlier_limits(customers, OMNI_MEASURES))


def lifetime_summary(customers: DataFrame, analysis_date=None) -> DataFrame:
    """Whole-week span and age, orders (truncated last) and spend per order.

    Spend per order and the ``orders > 1`` filter use the capped, possibly
    fractional order count; truncation to an integer frequency comes last.
    """
    capped = capped_customers(customers)
    if analysis_date is None:
        analysis_date = default_analysis_date(customers, "last_order_date")
    capped = capped.withColumn("_D", naive_literal(analysis_date))
    return (capped.withColumn("_orders", _orders())
            .where(F.col("_orders") > 1)
            .select("master_id",
                    whole_weeks("first_order_date", "last_order_date").alias("span_weeks"),
                    whole_weeks("first_order_date", "_D").alias("age_weeks"),
                    F.col("_orders").cast("long").alias("frequency"),
                    (_spend() / F.col("_orders")).alias("monetary")))


def _summary(spark: SparkSession, source_dir: str) -> DataFrame:
    # One row per customer: small next to the extract, read by the limit,
    # analysis-date and summary passes, so it is kept once validated.
    customers = (omni.ingest_customers(read_omni_customers(spark, source_dir))
                 .persist(StorageLevel.MEMORY_AND_DISK))
    return lifetime_summary(customers).persist(StorageLevel.MEMORY_AND_DISK)


def omnichannel_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per repeat omnichannel customer: whole-week span and age, orders, spend per order."""
    return _summary(spark, source_dir)


def _fit(summary: DataFrame) -> FittedModels:
    return FittedModels(*fit_both_models(summary))


def scored(spark: SparkSession, source_dir: str, months: int = 6, tier_by: str = "purchases_24w",
           report: dict | None = None):
    summary = _summary(spark, source_dir)
    models = _fit(summary)
    if report is not None:
        report.update(models.report())
    out = with_expected_purchases(summary, models.purchase_model, OMNI_HORIZONS)
    out = with_expected_order_value(out, models.spend_model)
    out = with_clv(out, models.purchase_model, "expected_order_value", months, "clv")
    out = out.persist(StorageLevel.MEMORY_AND_DISK)
    return value_tiers(out, tier_by), summary, models


OMNI_CLV_COLUMNS = ["master_id", "span_weeks", "age_weeks", "frequency", "monetary",
                    "purchases_12w", "purchases_24w", "expected_order_value", "clv", "segment"]


def omnichannel_clv_tiers(spark: SparkSession, source_dir: str, months: int = 6,
                          table_path: str | None = None, report: dict | None = None) -> DataFrame:
    """Six-month CLV per omnichannel customer, tiered by expected 24-week
    purchases; fitted parameters go into ``report``."""
    table, _, _ = scored(spark, source_dir, months, report=report)
    table = table.select(*OMNI_CLV_COLUMNS)
    if table_path:
        write_table(table, table_path)
        table = spark.read.parquet(table_path)
    return table


def omnichannel_clv_value_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Omnichannel customers in quartile tiers by predicted six-month CLV."""
    table, _, _ = scored(spark, source_dir, tier_by="clv")
    return table.select("master_id", "clv", "segment")


def omnichannel_frequency_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual and expected customers per order count under the fitted purchase model."""
    summary = _summary(spark, source_dir)
    models = _fit(summary)
    return calibration_table(summary, models.purchase_model)


def omnichannel_top_customers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k omnichannel customers with the highest predicted six-month CLV."""
    table, _, _ = scored(spark, source_dir)
    return top_k(table, "clv", k, ["master_id"]).select(
        "rank", "master_id", "frequency", "monetary", "purchases_24w", "clv", "segment")


def omnichannel_segment_audience(spark: SparkSession, source_dir: str, tier: str = "A",
                                 csv_path: str | None = None) -> DataFrame:
    """Ids of omnichannel customers in one predicted tier; optionally written as CSV."""
    table, _, _ = scored(spark, source_dir)
    ids = table.where(F.col("segment") == F.lit(tier)).select("master_id")
    if csv_path:
        export_csv(ids, csv_path)
    return ids


def omnichannel_model_fits(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row with both fitted models' parameters for the omnichannel summary."""
    models = _fit(_summary(spark, source_dir))
    r, alpha, a, b = models.purchase.params
    p, q, v = models.spend.params
    return spark.createDataFrame(
        [(r, alpha, a, b, models.purchase.objective, p, q, v, models.spend.objective,
          models.purchase.customers)],
        "r double, alpha double, a double, b double, purchase_objective double, p double, "
        "q double, v double, spend_objective double, customers bigint")


# ---------------------------------------------------------------------------
# RFM, historical value, channel reports
# ---------------------------------------------------------------------------

def omnichannel_rfm_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM scores from the summary rows (no capping)."""
    customers = (omni.ingest_customers(read_omni_customers(spark, source_dir))
                 .persist(StorageLevel.MEMORY_AND_DISK))
    d = default_analysis_date(customers, "last_order_date")
    metrics = (customers
               .select("master_id",
                       elapsed_days("last_order_date", naive_literal(d)).alias("recency"),
                       _orders().cast("long").alias("frequency"),
                       _spend().alias("monetary"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    return score_rfm(metrics, key="master_id")


def omnichannel_historical_clv(spark: SparkSession, source_dir: str, margin: float = 0.10) -> DataFrame:
    """Historical CLV and quartile tier of each omnichannel customer."""
    customers = omni.ingest_customers(read_omni_customers(spark, source_dir))
    totals = customers.select("master_id", _orders().cast("long").alias("total_transaction"),
                              _spend().alias("total_price"))
    values = historical_values(totals, margin, key="master_id").persist(StorageLevel.MEMORY_AND_DISK)
    return tiered(values)


def channel_mix_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, orders and spend by first and last order channel, with the online share."""
    customers = omni.ingest_customers(read_omni_customers(spark, source_dir))
    online = F.sum("customer_value_total_ever_online")
    offline = F.sum("customer_value_total_ever_offline")
    return (customers.groupBy("order_channel", "last_order_channel")
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 F.sum("order_num_total_ever_online").alias("online_orders"),
                 F.sum("order_num_total_ever_offline").alias("offline_orders"),
                 online.alias("online_value"), offline.alias("offline_value"))
            .withColumn("online_share",
                        F.try_divide(F.col("online_value"), F.col("online_value") + F.col("offline_value"))))


def channel_outlier_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outlier limits of the four channel measures and how many customers fall outside."""
    customers = omni.ingest_customers(read_omni_customers(spark, source_dir)).persist(
        StorageLevel.MEMORY_AND_DISK)
    limits = outlier_limits(customers, OMNI_MEASURES)
    aggs = []
    for i, c in enumerate(OMNI_MEASURES):
        lim = limits[c]
        aggs += [F.count_if(F.col(c) < F.lit(lim.low)).alias(f"b{i}"),
                 F.count_if(F.col(c) > F.lit(lim.high)).alias(f"a{i}")]
    row = customers.agg(*aggs)
    body = ", ".join(
        f"'{c}', CAST({limits[c].p01!r} AS DOUBLE), CAST({limits[c].p99!r} AS DOUBLE), "
        f"CAST({limits[c].low!r} AS DOUBLE), CAST({limits[c].high!r} AS DOUBLE), "
        f"CAST(b{i} AS BIGINT), CAST(a{i} AS BIGINT)"
        for i, c in enumerate(OMNI_MEASURES))
    return row.selectExpr(f"stack({len(OMNI_MEASURES)}, {body}) "
                          "AS (column_name, p01, p99, low, high, below, above)")


def omnichannel_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of all twelve columns and statistics of the four measures
    over the raw extract (repeated rows included)."""
    from tillsight.operators.profiling import null_counts

    raw = read_omni_customers(spark, source_dir)
    nulls = null_counts(raw)
    stats = describe_columns(raw, OMNI_MEASURES)
    cols = [f.name for f in OMNI_CUSTOMERS.fields]
    return (nulls.join(F.broadcast(stats), "column_name", "left")
            .select("column_name", "null_count", "count", "mean", "std", "min", "p25", "p50",
                    "p75", "max")
            .where(F.col("column_name").isin(cols)))


def omnichannel_category_interest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, orders and spend per category of interest and RFM segment, to
    size category campaigns.  A customer counts in full in each category, and
    under a null one without any."""
    text = F.regexp_replace(F.trim("interested_in_categories_12"), r"^\[|\]\z", "")
    items = F.array_distinct(F.filter(F.transform(F.split(text, ","), lambda c: F.trim(c)), lambda c: c != ""))
    interests = (omni.ingest_customers(read_omni_customers(spark, source_dir))
                 .select("master_id", F.explode_outer(items).alias("category")))
    return (omnichannel_rfm_segmentation(spark, source_dir).join(interests, "master_id")
            .groupBy("category", "segment")
            .agg(F.count(F.lit(1)).cast("long").alias("customers"), F.sum("frequency").alias("orders"),
                 F.sum("monetary").alias("spend")))
