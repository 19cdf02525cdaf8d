"""Row filters and derived line columns for invoice lines.

Each job cleans differently, so the recipes below are separate functions
rather than one shared step:

* ``sale_lines``      -- complete lines that are not cancellations (RFM)
* ``purchase_lines``  -- ... and with positive quantity (historical value)
* ``model_lines``     -- ... and with positive price (lifetime-value models)
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns whose nulls make a line unusable: a line without a customer cannot
# be attributed, and a line without a description is an incomplete record.
REQUIRED_COLUMNS = ("description", "customer_id")


def is_cancellation(invoice: str | Column = "invoice", marker: str = "C") -> Column:
    """True when the invoice text contains ``marker`` anywhere (case counts).

    A null invoice is not a cancellation.
    """
    c = F.col(invoice) if isinstance(invoice, str) else invoice
    return F.coalesce(F.instr(c, marker) > 0, F.lit(False))


def drop_incomplete(df: DataFrame, subset: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop lines with a null in any of ``subset`` (plain IS NOT NULL
    predicates, which Parquet scans use to skip row groups)."""
    cond = F.lit(True)
    for c in subset:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def drop_cancellations(df: DataFrame, invoice: str = "invoice") -> DataFrame:
    return df.where(~is_cancellation(invoice))


def keep_positive(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows whose listed columns are all > 0 (null fails)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c) > 0)
    return df.where(cond)


def line_revenue(quantity: str = "quantity", price: str = "price") -> Column:
    return F.col(quantity) * F.col(price)


def with_revenue(df: DataFrame, name: str = "revenue") -> DataFrame:
    return df.withColumn(name, line_revenue())


def sale_lines(lines: DataFrame) -> DataFrame:
    """Complete, non-cancelled lines (returns inside sales are kept)."""
    return drop_cancellations(drop_incomplete(lines))


def purchase_lines(lines: DataFrame) -> DataFrame:
    """Sale lines with a positive quantity; price is not filtered."""
    return keep_positive(sale_lines(lines), "quantity")


def model_lines(lines: DataFrame) -> DataFrame:
    """Sale lines with positive quantity and positive price."""
    return keep_positive(sale_lines(lines), "quantity", "price")
