"""Writers: CSV exports with a header, Parquet tables, keyed upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV into the folder ``path``: one part file per task,
    each starting with the header row.  An audience can hold a large share of
    all customers, so it is never funnelled through one task; readers of the
    export take every ``part-*.csv`` file in the folder."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> str:
    """Write a Parquet table (overwrite), optionally partitioned."""
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_table(spark, rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as the next version of the versioned table at ``path`` and
    return that version; earlier ones stay untouched."""
    from tillsight.sources import versioned

    current = versioned.latest(spark, path)
    return spark.read.parquet(versioned.write_version(rows, path, 0 if current is None else current[0] + 1))


def upsert_table(spark, updates: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Upsert ``updates`` into the versioned Parquet table at ``path``.

    The new version holds the rows of the latest committed version whose key
    is not updated plus every update row.  Earlier versions stay untouched,
    so a failed run never damages the table.  Returns the new version.
    """
    from tillsight.sources import versioned

    current = versioned.latest(spark, path)
    merged = updates
    number = 0
    if current is not None:
        number = current[0] + 1
        old = spark.read.parquet(current[1])
        merged = old.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    return spark.read.parquet(versioned.write_version(merged, path, number))
