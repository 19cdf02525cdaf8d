"""Ingest of raw spreadsheet rows (older invoice lines) into typed lines.

Input rows are ``(workbook, sheet, row_number, cells)``; row 1 of each
workbook is its header.  Parsing is column expressions only (regular
expressions and safe casts), so it runs as one narrow projection.

Rules for a data row (row_number > 1):

* blank (every cell empty) or total row (first cell empty): skipped;
* otherwise it must have exactly eight cells, and
  quantity is an optional minus sign and digits,
  invoice_date is a spreadsheet serial day number (days after 1899-12-30,
  fraction = time of day, rounded to the nearest second) or text
  'YYYY-MM-DD HH:MM:SS',
  price is a decimal number written with a point,
  customer_id is empty (no customer) or a whole number written like
  '12480.0';
* any failing row is rejected with the first rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header names expected in row 1, left to right.
HEADER = ("Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price",
          "Customer ID", "Country")

QUANTITY_RE = r"^-?[0-9]+\z"
SERIAL_RE = r"^[0-9]+(\.[0-9]+)?\z"
DATETIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
PRICE_RE = r"^-?[0-9]+(\.[0-9]+)?\z"
CUSTOMER_RE = r"^[0-9]+(\.0+)?\z"


def _cell(i: int) -> Column:
    return F.element_at(F.col("cells"), i + 1)


def _serial_to_timestamp(text: Column) -> Column:
    seconds = F.round(text.try_cast("decimal(30,12)") * F.lit(86400), 0).cast("long")
    return F.timestamp_add("SECOND", seconds, F.lit("1899-12-30 00:00:00").cast("timestamp_ntz"))


def _text_to_timestamp(text: Column) -> Column:
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    return F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                    part(18, 2))


def parsed_date(text: Column) -> Column:
    return (F.when(text.rlike(SERIAL_RE), _serial_to_timestamp(text))
            .when(text.rlike(DATETIME_RE), _text_to_timestamp(text)))


def classify(rows: DataFrame) -> DataFrame:
    """Add ``_kind`` ('header', 'skipped', 'line', 'rejected') and ``reason``."""
    empty_all = F.forall(F.col("cells"), lambda c: c == F.lit(""))
    first_empty = F.coalesce(_cell(0) == F.lit(""), F.lit(True))
    qty, date, price, cust = _cell(3), _cell(4), _cell(5), _cell(6)
    reason = (F.when(F.size("cells") != len(HEADER), F.lit("row does not have eight cells"))
              .when(~qty.rlike(QUANTITY_RE) | qty.try_cast("long").isNull(), F.lit("quantity is not a whole number"))
              .when(parsed_date(date).isNull(), F.lit("invoice date is neither a serial number nor a date-time text"))
              .when(~price.rlike(PRICE_RE), F.lit("price is not a decimal number with a point"))
              .when((cust != F.lit("")) & ~cust.rlike(CUSTOMER_RE), F.lit("customer id is not a whole number")))
    kind = (F.when(F.col("row_number") == 1, F.lit("header"))
            .when(empty_all | first_empty, F.lit("skipped"))
            .when(reason.isNull(), F.lit("line"))
            .otherwise(F.lit("rejected")))
    return rows.withColumn("_kind", kind).withColumn("reason", F.when(kind == "rejected", reason))


def header_ok() -> Column:
    return (F.col("row_number") == 1) & (F.col("cells") == F.array(*[F.lit(h) for h in HEADER]))


def header_check(rows: DataFrame) -> DataFrame:
    """(workbook, header_ok) for every workbook; missing header row is not ok."""
    return rows.groupBy("workbook").agg(F.coalesce(F.max(F.when(F.col("row_number") == 1,
                                                                header_ok().cast("int"))), F.lit(0))
                                        .cast("boolean").alias("header_ok"))


def typed_lines(classified: DataFrame) -> DataFrame:
    ok = classified.where(F.col("_kind") == "line")
    cust = _cell(6)
    return ok.select(
        "workbook", "row_number",
        _cell(0).alias("invoice"), _cell(1).alias("stock_code"),
        F.when(_cell(2) != F.lit(""), _cell(2)).alias("description"),
        _cell(3).try_cast("long").alias("quantity"),
        parsed_date(_cell(4)).alias("invoice_date"),
        _cell(5).try_cast("double").alias("price"),
        F.when(cust != F.lit(""), F.split(cust, r"\.").getItem(0).try_cast("long")).alias("customer_id"),
        _cell(7).alias("country"))


def of_sheet(rows: DataFrame, sheet: str | None) -> DataFrame:
    """The rows of the sheet with this name; all rows without a name."""
    return rows if sheet is None else rows.where(F.col("sheet") == sheet)


def ingest(rows: DataFrame, check_header: bool = True) -> DataFrame:
    """Typed invoice lines from sheet rows; fails if any header is wrong."""
    if check_header:
        bad = header_check(rows).where(~F.col("header_ok")).select("workbook").orderBy("workbook").limit(10)
        names = [r["workbook"] for r in bad.collect()]
        if names:
            raise ValueError(f"unexpected header in workbooks: {names}")
    return typed_lines(classify(rows))


def quarantine(rows: DataFrame) -> DataFrame:
    return (classify(rows).where(F.col("_kind") == "rejected")
            .select("workbook", "row_number", "cells", "reason"))


def report(rows: DataFrame) -> DataFrame:
    """Per workbook: rows, lines, rejected, skipped and header_ok."""
    kinds = (classify(rows).groupBy("workbook")
             .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                  F.count_if(F.col("_kind") == "line").cast("long").alias("lines"),
                  F.count_if(F.col("_kind") == "rejected").cast("long").alias("rejected"),
                  F.count_if(F.col("_kind") == "skipped").cast("long").alias("skipped"),
                  F.coalesce(F.max(F.when(F.col("row_number") == 1, header_ok().cast("int"))),
                             F.lit(0)).cast("boolean").alias("header_ok")))
    return kinds
