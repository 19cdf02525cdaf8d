"""Historical lifetime value by the margin-over-churn formula.

Lines: complete, non-cancelled, positive quantity (price is not filtered).
Per customer: distinct invoices and spend.  Population scalars (customer count
N and churn rate) are one aggregate row, read back as two constants:

    average_order_value = total_price / total_transaction
    purchase_frequency  = total_transaction / N
    profit_margin       = margin * total_price
    customer_value      = average_order_value * purchase_frequency
    clv                 = customer_value / churn * profit_margin   (null if churn = 0)
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.cleaning import purchase_lines
from tillsight.operators.customers import customer_totals
from tillsight.operators.quantiles import approximate_quantiles, bin_by_edges
from tillsight.operators.ranking import top_k
from tillsight.operators.scoring import VALUE_TIERS, value_tiers
from tillsight.sources.sinks import export_csv
from tillsight.sources.tables import read_invoice_lines

HISTORICAL_COLUMNS = ["total_transaction", "total_price", "average_order_value",
                      "purchase_frequency", "profit_margin", "customer_value", "clv"]


def population_rates(totals: DataFrame) -> DataFrame:
    """One row: customers, repeat customers, repeat and churn rate."""
    return (totals.agg(F.count(F.lit(1)).alias("customers"),
                       F.count_if(F.col("total_transaction") > 1).alias("repeat_customers"))
            .select(F.col("customers").cast("long"), F.col("repeat_customers").cast("long"),
                    F.try_divide(F.col("repeat_customers").cast("double"), F.col("customers"))
                    .alias("repeat_rate"))
            .withColumn("churn_rate", F.lit(1.0) - F.col("repeat_rate")))


def historical_values(totals: DataFrame, margin: float = 0.10, key: str = "customer_id") -> DataFrame:
    """Apply the margin-over-churn formula to (key, total_transaction, total_price)."""
    rates = population_rates(totals).first()
    customers, churn = rates["customers"], rates["churn_rate"]
    aov = F.try_divide(F.col("total_price"), F.col("total_transaction"))
    clv = (F.col("customer_value") / F.lit(churn) * F.col("profit_margin")
           if churn else F.lit(None).cast("double"))
    return (totals
            .withColumn("average_order_value", aov)
            .withColumn("purchase_frequency",
                        F.try_divide(F.col("total_transaction").cast("double"), F.lit(customers)))
            .withColumn("profit_margin", F.col("total_price") * F.lit(margin))
            .withColumn("customer_value", F.col("average_order_value") * F.col("purchase_frequency"))
            .withColumn("clv", clv)
            .select(key, *HISTORICAL_COLUMNS))


def tiered(df: DataFrame, column: str = "clv", name: str = "segment") -> DataFrame:
    """Quartile tiers over non-null values; all-null input gets null tiers."""
    if df.where(F.col(column).isNotNull()).limit(1).count() == 0:
        return df.withColumn(name, F.lit(None).cast("string"))
    return value_tiers(df, column, VALUE_TIERS, name)


def historical_table(lines: DataFrame, margin: float = 0.10) -> DataFrame:
    totals = customer_totals(purchase_lines(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    values = historical_values(totals, margin).persist(StorageLevel.MEMORY_AND_DISK)
    return tiered(values)


def historical_clv_tiers(spark: SparkSession, source_dir: str, margin: float = 0.10,
                         csv_path: str | None = None) -> DataFrame:
    """Historical CLV per customer with quartile tiers D (lowest) to A.
    With ``csv_path`` the customer value table is written as CSV with header."""
    table = historical_table(read_invoice_lines(spark, source_dir), margin)
    if csv_path:
        export_csv(table, csv_path)
    return table


def customer_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: distinct sale invoices and total spend over purchase lines."""
    return customer_totals(purchase_lines(read_invoice_lines(spark, source_dir)))


def population_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: customers, repeat customers, repeat rate and churn rate."""
    return population_rates(customer_totals_job(spark, source_dir))


def tier_profile(spark: SparkSession, source_dir: str, margin: float = 0.10) -> DataFrame:
    """Count, mean and sum of every value measure per tier (null tier too)."""
    table = historical_table(read_invoice_lines(spark, source_dir), margin)
    aggs = [F.count(F.lit(1)).cast("long").alias("customers")]
    for c in HISTORICAL_COLUMNS:
        total = F.sum(c).cast("long" if c == "total_transaction" else "double")
        aggs += [F.avg(c).alias(f"{c}_mean"), total.alias(f"{c}_sum")]
    return table.groupBy("segment").agg(*aggs)


def top_customers_by_value(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k customers with the highest historical CLV (ties: smaller id)."""
    table = historical_table(read_invoice_lines(spark, source_dir))
    return top_k(table, "clv", k, ["customer_id"]).select(
        "rank", "customer_id", "total_transaction", "total_price", "clv", "segment")


def approx_value_tiers(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quartile tiers from approximate edges (one sketch pass, no sort)."""
    totals = customer_totals(purchase_lines(read_invoice_lines(spark, source_dir)))
    values = historical_values(totals).persist(StorageLevel.MEMORY_AND_DISK)
    edges = approximate_quantiles(values.where(F.col("clv").isNotNull()), "clv",
                                  [0.25, 0.5, 0.75], accuracy)
    labels = F.array(*[F.lit(x) for x in VALUE_TIERS])
    seg = F.element_at(labels, bin_by_edges("clv", edges)) if edges else F.lit(None).cast("string")
    return values.select("customer_id", "clv", seg.alias("segment"))


def repeat_rate_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, repeat customers and rates within each country (a customer
    counts in every country where they bought, with that country's invoices)."""
    lines = purchase_lines(read_invoice_lines(spark, source_dir))
    per_customer = (lines.groupBy("country", "customer_id", "invoice").agg(F.count(F.lit(1)).alias("_l"))
                    .groupBy("country", "customer_id").agg(F.count(F.lit(1)).alias("_inv")))
    return (per_customer.groupBy("country")
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 F.count_if(F.col("_inv") > 1).cast("long").alias("repeat_customers"))
            .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))
            .withColumn("churn_rate", F.lit(1.0) - F.col("repeat_rate")))
