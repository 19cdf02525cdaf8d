"""Shared pieces of the text operators: what a word is, and how rows travel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.session import work_path

# A word is a run of anything but ASCII white space; bytes.split() cuts alike.
WORD = r"[^\x20\x09-\x0D]+"
ROW = "__row"


def read_documents(spark, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null counts as empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(text, F.lit("")), upper, upper.lower())


def carry(rows: DataFrame, **computed: Column) -> DataFrame:
    """The computed columns beside the whole input row as one struct, so that
    no column of the input can clash with a computed one.  Spark prunes the
    fields that nothing reads."""
    return rows.select(F.struct("*").alias(ROW), *[c.alias(n) for n, c in computed.items()])


def written(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once to the shared work folder and read from there,
    so that neither a lost executor nor a second use computes them again."""
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
