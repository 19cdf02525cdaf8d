"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (partition coalescing
# and skew-join splitting), UTC wall clock, Arrow for the few pandas steps.
# Shuffle partitions: set spark.sql.shuffle.partitions high enough for the
# largest stage (about its input bytes / 128 MB); adaptive execution merges
# the small partitions of the aggregated, per-customer stages, keeping at
# least the cluster's default parallelism.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tillsight",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and work tables.

    Uses the directory already registered with the SparkContext, else the
    ``spark.checkpoint.dir`` setting.  Raises when neither is configured: on a
    cluster this must be shared storage, so it is never invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to shared storage")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Register ``fallback`` as checkpoint folder only if none is configured."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the shared checkpoint folder for one run's outputs."""
    return "/".join([checkpoint_root(spark), "tillsight", *parts, uuid.uuid4().hex])
