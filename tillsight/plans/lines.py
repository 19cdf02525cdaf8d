"""Reports over invoice lines: profiles, invoice totals, cleaning previews,
outlier limits, cancellations and guest sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import days_after_midnight, elapsed_days
from tillsight.operators.cleaning import (
    is_cancellation,
    line_revenue,
    model_lines,
    sale_lines,
)
from tillsight.operators.outliers import (
    approximate_outlier_limits,
    cap_to_limits,
    limits_frame,
    outlier_limits,
)
from tillsight.operators.profiling import describe_columns, null_counts
from tillsight.sources.tables import read_invoice_lines

DESCRIBED = ["quantity", "price", "customer_id"]
LINE_COLUMNS = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price",
                "customer_id", "country", "ingested_at"]


def null_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of missing values in every column of the invoice lines."""
    return null_counts(read_invoice_lines(spark, source_dir))


def describe_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, spread, extremes and exact quartiles of each numeric line column."""
    return describe_columns(read_invoice_lines(spark, source_dir), DESCRIBED)


def approx_describe_columns(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Same summary with approximate quartiles, in a single pass."""
    return describe_columns(read_invoice_lines(spark, source_dir), DESCRIBED, exact=False,
                            accuracy=accuracy)


def preview_lines(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` lines in a total, stable order (nulls first)."""
    order = [F.col(c).asc_nulls_first() for c in
             ["invoice_date", "invoice", "stock_code", "description", "quantity", "price",
              "customer_id", "country", "ingested_at"]]
    first = read_invoice_lines(spark, source_dir).orderBy(*order).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                        *LINE_COLUMNS)


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Revenue and line count per sale invoice."""
    return (sale_lines(lines).groupBy("invoice")
            .agg(F.sum(line_revenue()).alias("revenue"), F.count(F.lit(1)).cast("long").alias("lines")))


def invoice_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of each sale invoice, after dropping incomplete lines and cancellations."""
    return invoice_totals(read_invoice_lines(spark, source_dir))


def analysis_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest purchase among sale lines and the analysis date two days later."""
    latest = sale_lines(read_invoice_lines(spark, source_dir)).agg(
        F.max("invoice_date").alias("latest_purchase"))
    checked = F.when(F.col("latest_purchase").isNull(),
                     F.raise_error(F.lit("no invoice line remains after cleaning"))
                     ).otherwise(F.col("latest_purchase")).cast("timestamp_ntz")
    return latest.select(checked.alias("latest_purchase"),
                         days_after_midnight(checked).alias("analysis_date"))


def clean_lines_with_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines kept for the lifetime-value models, with their revenue."""
    kept = model_lines(read_invoice_lines(spark, source_dir))
    return kept.select(*[c for c in LINE_COLUMNS if c != "ingested_at"],
                       line_revenue().alias("revenue"))


def outlier_limits_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lower and upper outlier limits of quantity and price over the model lines."""
    kept = model_lines(read_invoice_lines(spark, source_dir))
    return limits_frame(spark, outlier_limits(kept, ["quantity", "price"]))


def approx_outlier_limits(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Outlier limits of quantity and price from one-pass approximate percentiles."""
    kept = model_lines(read_invoice_lines(spark, source_dir))
    return limits_frame(spark, approximate_outlier_limits(kept, ["quantity", "price"],
                                                          accuracy=accuracy))


def cap_line_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model lines with quantity and price clamped to their outlier limits."""
    kept = model_lines(read_invoice_lines(spark, source_dir))
    return cap_to_limits(kept, outlier_limits(kept, ["quantity", "price"])).select(*LINE_COLUMNS)


def cancellation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales against cancellations per customer (not matched to each other)."""
    lines = read_invoice_lines(spark, source_dir).where(F.col("customer_id").isNotNull())
    per_invoice = (lines.groupBy("customer_id", "invoice")
                   .agg(F.sum(line_revenue()).alias("_rev"))
                   .withColumn("_c", is_cancellation("invoice")))
    return (per_invoice.groupBy("customer_id")
            .agg(F.count_if(~F.col("_c")).cast("long").alias("invoices"),
                 F.count_if(F.col("_c")).cast("long").alias("cancellations"),
                 F.coalesce(F.sum(F.when(~F.col("_c"), F.col("_rev"))), F.lit(0.0)).alias("sold_value"),
                 F.coalesce(-F.sum(F.when(F.col("_c"), F.col("_rev"))), F.lit(0.0)).alias("cancelled_value"))
            .withColumn("cancel_rate", F.col("cancellations") / (F.col("invoices") + F.col("cancellations"))))


def guest_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of sales without a customer id, per country."""
    lines = read_invoice_lines(spark, source_dir).where(
        ~is_cancellation("invoice", "C") & ~is_cancellation("invoice", "A"))
    guest = F.col("customer_id").isNull()
    rev = line_revenue()
    return (lines.groupBy("country")
            .agg(F.count(F.lit(1)).cast("long").alias("lines"),
                 F.count_if(guest).cast("long").alias("guest_lines"),
                 F.sum(rev).alias("revenue"),
                 F.coalesce(F.sum(F.when(guest, rev)), F.lit(0.0)).alias("guest_revenue"))
            .withColumn("guest_share", F.try_divide(F.col("guest_revenue"), F.col("revenue"))))


def approx_customer_counts(spark: SparkSession, source_dir: str, log_entries: int = 16) -> DataFrame:
    """Exact line counts and approximate distinct customers per country.

    One pass: a sketch of ``2**log_entries`` customers per country counts up to
    about that many exactly and estimates more within about 0.4%."""
    return (read_invoice_lines(spark, source_dir).groupBy("country")
            .agg(F.count(F.lit(1)).cast("long").alias("lines"),
                 F.count_if(F.col("customer_id").isNull()).cast("long").alias("guest_lines"),
                 F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", log_entries))
                 .cast("double").alias("customers")))


def invoice_size_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale invoices whose total lies outside the outlier limits of totals."""
    totals = invoice_totals(read_invoice_lines(spark, source_dir)).select(
        "invoice", F.col("revenue").alias("total")).persist()
    lim = outlier_limits(totals, ["total"])["total"]
    side = (F.when(F.col("total") < F.lit(lim.low), F.lit("low"))
            .when(F.col("total") > F.lit(lim.high), F.lit("high")))
    return (totals.withColumn("side", side).where(F.col("side").isNotNull())
            .select("invoice", "total", "side", F.lit(lim.low).alias("low"),
                    F.lit(lim.high).alias("high")))


def match_returns_to_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every returned product with the customer's latest earlier sale of it
    (null without one) and the days in between.

    Sales and returns of a customer and product are put in order of time, sales
    first, and each return takes the last sale before it: one shuffle, no join."""
    lines = (read_invoice_lines(spark, source_dir).where(F.col("customer_id").isNotNull())
             .drop("ingested_at").distinct())
    cancelled = is_cancellation("invoice")
    returned = (lines.where(cancelled & (F.col("quantity") < 0))
                .groupBy("invoice", "stock_code", "customer_id", "invoice_date")
                .agg((-F.sum("quantity")).alias("returned_quantity"),
                     (-F.sum(line_revenue())).alias("returned_value")))
    # Of sales at one moment the smallest invoice counts.
    sales = (lines.where(~cancelled & (F.col("quantity") > 0))
             .groupBy("stock_code", "customer_id", "invoice_date").agg(F.min("invoice").alias("sale_invoice"))
             .withColumn("sale_date", F.col("invoice_date")))
    before = (Window.partitionBy("customer_id", "stock_code")
              .orderBy("invoice_date", F.col("sale_invoice").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = lambda c: F.last(c, ignorenulls=True).over(before).alias(c)
    keep = ["invoice", "stock_code", "customer_id", "invoice_date", "returned_quantity", "returned_value"]
    return (returned.unionByName(sales, allowMissingColumns=True)
            .select(*keep, last("sale_invoice"), last("sale_date")).where(F.col("invoice").isNotNull())
            .withColumn("days_to_return", elapsed_days("sale_date", "invoice_date")))
