"""Table readers with declared schemas.

Tables live as ``<source_dir>/<name>.parquet``, or as ``<name>.csv`` (a file
or a folder of part files, with a header row) for extracts delivered as
text.  Parquet is used when present.  Readers declare the schema,
normalise NaN to null in floating columns (Spark treats ``NaN > 0`` as true,
which would let NaN prices through the positivity filters) and otherwise leave
projection and filter pushdown to Catalyst.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.schemas import SCHEMAS


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


# Column that says why a row of a text extract could not be read.
UNREADABLE = "_unreadable"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every double/float column (same column order)."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(field.name)
            cols.append(F.when(F.isnan(c), F.lit(None).cast(field.dataType))
                        .otherwise(c).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a text extract of one of the known flat tables.

    Columns are found by their name in the header row, in any order; part files
    whose headers differ fail, and so does a missing column.  The extra column
    ``_unreadable`` names the first value that does not parse as its column's
    type, and is null for sound rows."""
    schema = SCHEMAS[name]
    if any(isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) for f in schema.fields):
        raise ValueError(f"table {name!r} has nested columns and cannot be read from CSV")
    # Spaces inside values are data (product texts vary by a trailing space).
    # Records stay one per line, so large files split across tasks.
    text = (spark.read.option("header", True).option("enforceSchema", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
    missing = [c for c in schema.names if c not in text.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    problem = F.coalesce(*[
        F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(),
               F.lit(f"{f.name} is not readable as {f.dataType.simpleString()}")) for f in schema.fields])
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields],
                       problem.alias(UNREADABLE))


def read_table(spark: SparkSession, source_dir: str, name: str, keep_unreadable: bool = False) -> DataFrame:
    """Read one of the known tables with its declared schema, NaN as null:
    ``<name>.parquet`` when present, else ``<name>.csv``.

    Rows of a text extract with a value that does not parse are left out, since
    a null in its place would mean something else (a sale without a customer).
    With ``keep_unreadable`` they stay, and ``_unreadable`` says why."""
    schema = SCHEMAS[name]
    try:
        df = spark.read.schema(schema).parquet(table_path(source_dir, name))
        if keep_unreadable:
            df = df.withColumn(UNREADABLE, F.lit(None).cast("string"))
    except AnalysisException as parquet_error:
        try:
            df = read_csv_table(spark, table_path(source_dir, name, "csv"), name)
        except AnalysisException:
            raise parquet_error from None
        if not keep_unreadable:
            df = df.where(F.col(UNREADABLE).isNull()).drop(UNREADABLE)
    return nan_to_null(df)


def unreadable_rows(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The rows that :func:`read_table` leaves out, with the reason."""
    return read_table(spark, source_dir, name, keep_unreadable=True).where(F.col(UNREADABLE).isNotNull())


def read_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "invoice_lines")


def read_sheet_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sheet_rows")


def read_omni_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """All rows: one that is not readable rejects the other rows of its customer too."""
    return read_table(spark, source_dir, "omni_customers", keep_unreadable=True)


def read_omni_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "omni_updates")
