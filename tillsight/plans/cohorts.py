"""Purchase cohorts: customers grouped by the month of their first purchase,
and how many of each cohort buy again in each later month.

Lines: complete, non-cancelled, positive quantity (the historical-value
recipe), so returns and stock adjustments do not count as purchases.

Plan: one aggregation by customer gathers the set of months in which the
customer bought.  The set is built map-side first (partial ``collect_set``),
so even an account holding a large share of all lines sends at most one
value per month and map task through the shuffle, and a customer's set never
holds more values than there are months of history.  Exploding the set
against its minimum gives (cohort, offset) pairs that a second, small
aggregation counts; cohort sizes are the offset-0 counts, read with a window
over the small (cohort, offset) table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.operators.cleaning import purchase_lines
from tillsight.sources.tables import read_invoice_lines

COHORT_COLUMNS = ["cohort_month", "months_since_first", "cohort_size", "customers", "retention"]


def cohort_retention_table(lines: DataFrame) -> DataFrame:
    """One row per (cohort month, months since first purchase) with at least
    one active customer: cohort size, active customers and their share."""
    month = F.trunc(F.to_date("invoice_date"), "month")
    months = (purchase_lines(lines)
              .groupBy("customer_id").agg(F.collect_set(month).alias("_months")))
    active = (months
              .select(F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("_month"))
              .select("cohort_month",
                      F.months_between("_month", "cohort_month").cast("int").alias("months_since_first"))
              .groupBy("cohort_month", "months_since_first")
              .agg(F.count(F.lit(1)).cast("long").alias("customers")))
    # Offset 0 is every customer of the cohort; the table has at most one row
    # per pair of months, so the window is small.
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_size", size)
            .withColumn("retention", F.col("customers") / F.col("cohort_size"))
            .select(*COHORT_COLUMNS))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by month of first purchase and the share of each cohort buying in each later month."""
    return cohort_retention_table(read_invoice_lines(spark, source_dir))


REVENUE_COLUMNS = ["cohort_month", "months_since_first", "revenue", "first_month_revenue",
                   "revenue_retention"]


def cohort_revenue_table(lines: DataFrame) -> DataFrame:
    """One row per (cohort month, months since first purchase) with spend:
    the cohort's spend that month, its spend in its first month, and the
    ratio of the two.

    Spend is first summed per (customer, month); each customer's months then
    travel as one small array (at most one entry per month of history), so
    the cohort of every (customer, month) row is known without a join."""
    month = F.trunc(F.to_date("invoice_date"), "month")
    revenue = F.col("quantity") * F.col("price")
    per_month = (purchase_lines(lines)
                 .groupBy("customer_id", month.alias("_month"))
                 .agg(F.sum(revenue).alias("_revenue")))
    per_customer = per_month.groupBy("customer_id").agg(
        F.collect_list(F.struct("_month", "_revenue")).alias("_spend"))
    spend = (per_customer
             .select(F.array_min(F.transform("_spend", lambda s: s["_month"])).alias("cohort_month"),
                     F.explode("_spend").alias("_s"))
             .select("cohort_month",
                     F.months_between(F.col("_s._month"), F.col("cohort_month")).cast("int")
                     .alias("months_since_first"),
                     F.col("_s._revenue").alias("_revenue"))
             .groupBy("cohort_month", "months_since_first")
             .agg(F.sum("_revenue").alias("revenue")))
    first = F.max(F.when(F.col("months_since_first") == 0, F.col("revenue"))).over(
        Window.partitionBy("cohort_month"))
    return (spend.withColumn("first_month_revenue", first)
            .withColumn("revenue_retention", F.try_divide(F.col("revenue"), F.col("first_month_revenue")))
            .select(*REVENUE_COLUMNS))


def cohort_revenue_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend of each first-purchase cohort in each later month, against its first-month spend."""
    return cohort_revenue_table(read_invoice_lines(spark, source_dir))
