"""When customers buy: waits between purchases, and days that stand out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import elapsed_days
from tillsight.operators.cleaning import line_revenue, model_lines, sale_lines
from tillsight.operators.customers import invoice_rollup, with_analysis_date
from tillsight.operators.scoring import rank_within_groups
from tillsight.sources.tables import read_invoice_lines

WEEKS_COMPARED = 8
LEAST_SPREAD = 0.01


def time_to_next_purchase(spark: SparkSession, source_dir: str, analysis_date=None) -> DataFrame:
    """Share of customers still waiting, by days since their n-th purchase.

    Customers who have not bought again count as waiting up to the analysis date
    (Kaplan-Meier).  Purchases are numbered by a distributed rank, so an account
    with very many invoices is spread over tasks."""
    invoices = invoice_rollup(model_lines(read_invoice_lines(spark, source_dir)))
    dated = with_analysis_date(invoices, analysis_date)
    bought = rank_within_groups(dated, "customer_id", ["first_date", "invoice"], "purchase_number").select(
        "customer_id", "purchase_number", "first_date", "analysis_date")
    following = bought.select("customer_id", (F.col("purchase_number") - 1).alias("purchase_number"),
                              F.col("first_date").alias("next_date"))
    waits = bought.join(following, ["customer_id", "purchase_number"], "left").select(
        "purchase_number", elapsed_days("first_date", F.coalesce("next_date", "analysis_date")).alias("days"),
        F.col("next_date").isNotNull().cast("long").alias("ended"))
    counts = waits.groupBy("purchase_number", "days").agg(F.count(F.lit(1)).alias("waits"), F.sum("ended").alias("bought"))
    # One row per length of a wait from here on: no more than there are days.
    by_length = Window.partitionBy("purchase_number").orderBy("days")
    longer = by_length.rowsBetween(0, Window.unboundedFollowing)
    return (counts.withColumn("at_risk", F.sum("waits").over(longer)).where(F.col("bought") > 0)
            .select("purchase_number", "days", "at_risk", "bought",
                    F.product(F.lit(1.0) - F.col("bought") / F.col("at_risk")).over(by_length).alias("share_waiting")))


def median(values: Column) -> Column:
    """Middle of an array's values, the mean of both where there are two."""
    ordered, n = F.array_sort(values), F.size(values)
    at = lambda k: F.get(ordered, F.floor(k).cast("int"))
    return (at((n - 1) / 2) + at(n / 2)) / 2


def unusual_sales_days(spark: SparkSession, source_dir: str, threshold: float = 5.0,
                       weeks: int = WEEKS_COMPARED) -> DataFrame:
    """Days on which a country's revenue is far from what the same weekday brought
    in the weeks around it, measured in medians, which no single day can move."""
    sold = (sale_lines(read_invoice_lines(spark, source_dir))
            .groupBy("country", F.to_date("invoice_date").alias("day")).agg(F.sum(line_revenue()).alias("revenue")))
    last = F.max("day").over(Window.partitionBy())  # over one row per country
    spans = sold.groupBy("country").agg(F.min("day").alias("first"), F.max("day").alias("day")).withColumn("last", last)
    calendar = spans.select("country", F.explode(F.sequence("first", "last")).alias("day"))
    weekday = Window.partitionBy("country", F.dayofweek("day")).orderBy("day")
    around = F.concat(F.collect_list("revenue").over(weekday.rowsBetween(-weeks, -1)),
                      F.collect_list("revenue").over(weekday.rowsBetween(1, weeks)))
    judged = (calendar.join(sold, ["country", "day"], "left").na.fill(0.0, ["revenue"])
              .withColumn("around", around).where(F.size("around") > 0)
              .withColumn("expected", median(F.col("around")))
              .withColumn("spread", median(F.transform("around", lambda r: F.abs(r - F.col("expected")))))
              .where(F.col("spread") >= LEAST_SPREAD))
    return (judged.withColumn("score", (F.col("revenue") - F.col("expected")) / F.col("spread"))
            .where(F.abs("score") > threshold).select("country", "day", "revenue", "expected", "score"))
