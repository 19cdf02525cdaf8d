"""Tables kept current from a stream with ``foreachBatch``.

Each micro-batch is reduced to partial aggregates, which overwrite the partition
``batch_id`` of one Parquet table.  Replaying a batch after a stop (Spark runs the
last uncommitted one again) writes the same partition again, so nothing is counted
twice, and nothing is lost, because the checkpoint only advances after the batch is
written.  Readers combine the partitions' rows by key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.schemas import SCHEMAS
from tillsight.session import work_path
from tillsight.sources.tables import nan_to_null


def stream_table(spark: SparkSession, source_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one table with its schema: ``<name>*.parquet``, each
    a single file or a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return nan_to_null(reader.parquet(f"{source_dir.rstrip('/')}/{name}*.parquet"))


def run_incremental(stream: DataFrame, table_path: str, partial: Callable[[DataFrame], DataFrame],
                    timeout_seconds: float | None = None) -> DataFrame:
    """Add everything available to the table, then return the rows of all batches.

    The stream's checkpoint lies in the table's folder, so the two always agree; call
    again with the same path to go on.  A run that takes longer than
    ``timeout_seconds`` is stopped and raises."""
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        (partial(batch).withColumn("batch_id", F.lit(batch_id)).write.partitionBy("batch_id").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(table_path))

    query = (stream.writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{table_path}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"the stream did not finish within {timeout_seconds} seconds")
    if query.exception() is not None:
        raise RuntimeError(f"streaming job failed: {query.exception()}")
    schema = partial(spark.createDataFrame([], stream.schema)).schema
    return spark.read.schema(schema).parquet(table_path)


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh place for a stream's table under the shared checkpoint folder."""
    return work_path(spark, "streams", name)
