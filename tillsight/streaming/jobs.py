"""Streaming jobs over invoice lines and omnichannel change extracts.

Every job states its result as the final table after all input has
arrived; lines may arrive in any order and in any batches, late ones
included (nothing is dropped for lateness, so no watermark bounds the
state).  A batch is aggregated by key where that makes it smaller; its rows are
combined with those of other batches by key when the table is read.  To go on with a table
when more input has arrived, pass its path again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import elapsed_days, naive_literal
from tillsight.operators.cleaning import is_cancellation, line_revenue, sale_lines
from tillsight.operators.customers import default_analysis_date
from tillsight.schemas import OMNI_MEASURES
from tillsight.sources import omnichannel as omni
from tillsight.sources.tables import read_omni_customers
from tillsight.streaming.runner import new_table_path, run_incremental, stream_table

LINE_KEY = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price",
            "customer_id", "country"]


# ---------------------------------------------------------------------------
# Clean lines table with repeated deliveries folded
# ---------------------------------------------------------------------------

def delivered_lines(batch: DataFrame) -> DataFrame:
    """The lines of a batch as they are stored: one copy each, in the order they came.

    Few lines are delivered twice, so folding them here would move all of them for little."""
    return batch.select(*LINE_KEY, F.col("ingested_at").alias("first_ingested_at"), F.lit(1).cast("long").alias("copies"))


def ingest_invoice_lines(spark: SparkSession, source_dir: str, table_path: str | None = None) -> DataFrame:
    """One row per distinct line (nulls equal), with the earliest ingest time
    and the number of copies delivered.

    Copies meet by invoice, so its lines move together, where they compress well."""
    rows = run_incremental(stream_table(spark, source_dir, "invoice_lines"),
                           table_path or new_table_path(spark, "lines"), delivered_lines)
    return rows.repartition("invoice", "invoice_date", "customer_id", "country").groupBy(*LINE_KEY).agg(F.min("first_ingested_at").alias("first_ingested_at"),
                                       F.sum("copies").cast("long").alias("copies"))


# ---------------------------------------------------------------------------
# RFM metrics
# ---------------------------------------------------------------------------

def streaming_rfm_metrics(spark: SparkSession, source_dir: str, analysis_date=None,
                          table_path: str | None = None) -> DataFrame:
    """Per-customer recency, frequency and spend kept current as lines arrive.

    The table holds one row per (customer, invoice) with its spend and last
    date; metrics per customer are read from it with the analysis date D.
    """
    def partial(batch):
        return (sale_lines(batch).groupBy("customer_id", "invoice")
                .agg(F.sum(line_revenue()).alias("revenue"), F.max("invoice_date").alias("last_date")))

    rows = run_incremental(stream_table(spark, source_dir, "invoice_lines"),
                           table_path or new_table_path(spark, "rfm"), partial)
    table = rows.groupBy("customer_id", "invoice").agg(F.sum("revenue").alias("revenue"),
                                                       F.max("last_date").alias("last_date"))
    per_customer = table.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("frequency"), F.sum("revenue").alias("monetary"),
        F.max("last_date").alias("last_date"))
    per_customer = per_customer.persist(StorageLevel.MEMORY_AND_DISK)
    if analysis_date is None:
        analysis_date = default_analysis_date(per_customer)
    per_customer = per_customer.withColumn("_D", naive_literal(analysis_date))
    return per_customer.select("customer_id", elapsed_days("last_date", "_D").alias("recency"),
                               "frequency", "monetary")


# ---------------------------------------------------------------------------
# Daily revenue
# ---------------------------------------------------------------------------

def streaming_daily_revenue(spark: SparkSession, source_dir: str, table_path: str | None = None) -> DataFrame:
    """Lines, sale and cancellation invoices, revenue and customers per day;
    a day's row changes whenever late lines for it arrive."""
    keys = ["day", "invoice", "customer_id"]

    def partial(batch):
        return (batch.withColumn("day", F.to_date("invoice_date")).groupBy(*keys)
                .agg(F.count(F.lit(1)).cast("long").alias("lines"),
                     F.sum(line_revenue()).alias("revenue")))

    rows = run_incremental(stream_table(spark, source_dir, "invoice_lines"),
                           table_path or new_table_path(spark, "daily"), partial)
    cancel = is_cancellation("invoice")
    return (rows.groupBy("day")
            .agg(F.sum("lines").cast("long").alias("lines"),
                 F.count_distinct(F.when(~cancel, F.col("invoice"))).cast("long").alias("invoices"),
                 F.count_distinct(F.when(cancel, F.col("invoice"))).cast("long").alias("cancellations"),
                 F.sum("revenue").alias("revenue"),
                 F.count_distinct("customer_id").cast("long").alias("customers")))


# ---------------------------------------------------------------------------
# First purchases
# ---------------------------------------------------------------------------

def streaming_first_purchases(spark: SparkSession, source_dir: str, table_path: str | None = None) -> DataFrame:
    """Each customer's first purchase time, invoice, country and when it was
    first seen; a customer's row is replaced when an earlier purchase
    arrives late."""
    cols = ["first_purchase", "first_invoice", "first_country", "detected_at"]

    def earliest(df):
        per_date = (df.groupBy("customer_id", "first_purchase")
                    .agg(F.min("first_invoice").alias("first_invoice"),
                         F.min("first_country").alias("first_country"),
                         F.min("detected_at").alias("detected_at")))
        return (per_date.groupBy("customer_id").agg(F.min(F.struct(*cols)).alias("_s"))
                .select("customer_id", *[F.col(f"_s.{c}").alias(c) for c in cols]))

    def partial(batch):
        kept = batch.where(F.col("customer_id").isNotNull() & ~is_cancellation("invoice"))
        return earliest(kept.select("customer_id", F.col("invoice_date").alias("first_purchase"),
                                    F.col("invoice").alias("first_invoice"),
                                    F.col("country").alias("first_country"),
                                    F.col("ingested_at").alias("detected_at")))

    return earliest(run_incremental(stream_table(spark, source_dir, "invoice_lines"),
                                    table_path or new_table_path(spark, "first"), partial))


# ---------------------------------------------------------------------------
# Omnichannel change extracts
# ---------------------------------------------------------------------------

MERGE_COLUMNS = ["master_id", "first_order_date", "last_order_date", *OMNI_MEASURES, "updated_at"]


def streaming_omnichannel_merge(spark: SparkSession, source_dir: str,
                                table_path: str | None = None) -> DataFrame:
    """Customer table kept current from streaming change extracts.

    The table holds the extracts.  They are applied to the customers by the time of
    each change, so an extract arriving after a newer one for the same customer never
    overrides it, and one delivered again changes nothing.
    """
    updates = run_incremental(stream_table(spark, source_dir, "omni_updates"),
                              table_path or new_table_path(spark, "omni"), lambda batch: batch.distinct())
    customers = omni.ingest_customers(read_omni_customers(spark, source_dir))
    return omni.merge_updates(customers, updates).select(*MERGE_COLUMNS)
