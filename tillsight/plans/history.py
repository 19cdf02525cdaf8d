"""Jobs over the spreadsheet year of older lines, alone or together with the
current invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.cleaning import is_cancellation
from tillsight.plans.predicted import predict_from_lines
from tillsight.plans.rfm import scored_customers
from tillsight.sources import workbooks
from tillsight.sources.sinks import write_table
from tillsight.sources.tables import read_invoice_lines, read_sheet_rows

HISTORY_COLUMNS = ["invoice", "description", "quantity", "invoice_date", "price", "customer_id"]


def ingest_workbooks(spark: SparkSession, source_dir: str, table_path: str | None = None,
                     quarantine_path: str | None = None, sheet: str | None = None) -> DataFrame:
    """Typed invoice lines from spreadsheet rows; optionally writes the lines
    table and the rejected rows, or reads only the sheet with one name."""
    rows = workbooks.of_sheet(read_sheet_rows(spark, source_dir), sheet)
    lines = workbooks.ingest(rows)
    if quarantine_path:
        write_table(workbooks.quarantine(rows), quarantine_path)
    if table_path:
        write_table(lines, table_path)
        lines = spark.read.parquet(table_path)
    return lines


def quarantine_sheet_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spreadsheet data rows that cannot become invoice lines, with a reason."""
    return workbooks.quarantine(read_sheet_rows(spark, source_dir))


def workbook_ingest_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per workbook: rows that became lines, were rejected or were skipped."""
    return workbooks.report(read_sheet_rows(spark, source_dir))


def full_history_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spreadsheet lines and current invoice lines on the shared columns."""
    older = workbooks.ingest(read_sheet_rows(spark, source_dir)).select(*HISTORY_COLUMNS)
    return older.unionByName(read_invoice_lines(spark, source_dir).select(*HISTORY_COLUMNS))


def rfm_segmentation_full_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM segments over the spreadsheet year together with the current lines."""
    return scored_customers(full_history_lines(spark, source_dir))


def predicted_clv_full_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted CLV and tiers with the spreadsheet year added to the history."""
    table, _ = predict_from_lines(full_history_lines(spark, source_dir))
    return table


def returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of the spreadsheet year: active customers and how many of
    them bought again in the current lines."""
    def customer_lines(df):
        return df.where(F.col("customer_id").isNotNull() & ~is_cancellation("invoice"))

    earlier = customer_lines(workbooks.ingest(read_sheet_rows(spark, source_dir)))
    later = customer_lines(read_invoice_lines(spark, source_dir)).select("customer_id").distinct()
    active = (earlier.select(F.trunc(F.to_date("invoice_date"), "month").alias("month"), "customer_id")
              .distinct())
    flagged = active.join(later.withColumn("_back", F.lit(1)), "customer_id", "left")
    return (flagged.groupBy("month")
            .agg(F.count(F.lit(1)).cast("long").alias("active"),
                 F.count(F.col("_back")).cast("long").alias("returned"))
            .withColumn("return_rate", F.col("returned") / F.col("active")))
