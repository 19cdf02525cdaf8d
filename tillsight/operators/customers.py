"""Per-customer aggregates over cleaned invoice lines.

Distinct invoice counts are computed in two explicit hash-aggregation levels:
first per ``(customer, invoice)``, then per customer.  The first level spreads
a very large account over many tasks by invoice, and the second level is
partially aggregated before its shuffle, so one customer holding a large share
of all lines never lands on a single task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import days_after_midnight, elapsed_days, naive_literal
from tillsight.operators.cleaning import line_revenue


def invoice_rollup(lines: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row per (customer, invoice): revenue, line count, first/last date."""
    return (lines.groupBy(key, "invoice")
            .agg(F.sum(line_revenue()).alias("revenue"),
                 F.count(F.lit(1)).alias("lines"),
                 F.min("invoice_date").alias("first_date"),
                 F.max("invoice_date").alias("last_date")))


def customer_rollup(lines: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row per customer: distinct invoices, spend, first and last date."""
    return (invoice_rollup(lines, key).groupBy(key)
            .agg(F.count(F.lit(1)).alias("frequency"),
                 F.sum("revenue").alias("monetary"),
                 F.min("first_date").alias("first_date"),
                 F.max("last_date").alias("last_date")))


def default_analysis_date(customers: DataFrame, column: str = "last_date"):
    """00:00 two days after the latest ``column`` of a (persisted) table."""
    latest = customers.agg(days_after_midnight(F.max(column))).first()[0]
    if latest is None:
        raise ValueError("no purchase to derive the analysis date from")
    return latest


def with_analysis_date(customers: DataFrame, analysis_date=None,
                       name: str = "analysis_date") -> DataFrame:
    """Attach the analysis date D to every customer row.

    Without an explicit date, D is 00:00 two days after the latest purchase.
    The customer rollup is persisted and D is read from it, so the lines are
    scanned and aggregated once (a broadcast self-join would plan the whole
    aggregation a second time).
    """
    if analysis_date is None:
        customers = customers.persist(StorageLevel.MEMORY_AND_DISK)
        analysis_date = default_analysis_date(customers)
    return customers.withColumn(name, naive_literal(analysis_date))


def rfm_metrics(clean_lines: DataFrame, analysis_date=None,
                key: str = "customer_id") -> DataFrame:
    """Recency (whole days from the last purchase to D), frequency (distinct
    invoices) and monetary (net spend) per customer, before any filtering."""
    customers = with_analysis_date(customer_rollup(clean_lines, key), analysis_date)
    return customers.select(
        key,
        elapsed_days("last_date", "analysis_date").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"))


def customer_totals(clean_lines: DataFrame, key: str = "customer_id") -> DataFrame:
    """Distinct invoices and total spend per customer."""
    return (invoice_rollup(clean_lines, key).groupBy(key)
            .agg(F.count(F.lit(1)).cast("long").alias("total_transaction"),
                 F.sum("revenue").cast("double").alias("total_price")))


def lifetime_summary(clean_lines: DataFrame, analysis_date=None, key: str = "customer_id",
                     min_frequency: int = 1) -> DataFrame:
    """Model inputs per repeat customer.

    span_weeks = whole days first -> last purchase / 7; age_weeks = whole days
    first purchase -> D / 7; frequency = distinct invoices; monetary = spend
    per invoice.  Customers with frequency <= ``min_frequency`` are dropped.
    """
    customers = with_analysis_date(customer_rollup(clean_lines, key), analysis_date)
    return (customers
            .where(F.col("frequency") > min_frequency)
            .select(key,
                    (elapsed_days("first_date", "last_date") / F.lit(7.0)).alias("span_weeks"),
                    (elapsed_days("first_date", "analysis_date") / F.lit(7.0)).alias("age_weeks"),
                    F.col("frequency").cast("long").alias("frequency"),
                    (F.col("monetary") / F.col("frequency")).alias("monetary")))


def customer_country(clean_lines: DataFrame, key: str = "customer_id") -> DataFrame:
    """Country of each customer's latest line; ties go to the smallest name.

    Lines are first reduced to one row per (customer, time), so a customer's
    many lines are combined where they are read."""
    per_time = clean_lines.groupBy(key, "invoice_date").agg(F.min("country").alias("country"))
    return per_time.groupBy(key).agg(F.max_by("country", "invoice_date").alias("country"))
