"""Versioned Parquet tables: each write is a new folder, nothing is deleted.

A table at ``path`` is a set of folders ``v=<n>_<token>``; a folder counts
once Spark's ``_SUCCESS`` marker is in it (written after every task has
committed).  Readers take the committed folder with the highest ``n``.  A
crashed write leaves an uncommitted folder that is simply ignored, and a
retried write of the same version goes to a fresh folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, root, root.getFileSystem(spark._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """{version: folder} of committed versions (the last folder per version)."""
    jvm, root, fs = _fs(spark, path)
    if not fs.exists(root):
        return {}
    found: dict[int, str] = {}
    for status in fs.listStatus(root):
        prefix, _, name = status.getPath().getName().partition("=")
        if not (status.isDirectory() and prefix == "v"):
            continue
        number = name.split("_", 1)[0]
        if number.isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found[int(number)] = status.getPath().toString()
    return found


def latest(spark: SparkSession, path: str) -> tuple[int, str] | None:
    versions = committed_versions(spark, path)
    if not versions:
        return None
    v = max(versions)
    return v, versions[v]


def write_version(df: DataFrame, path: str, version: int) -> str:
    folder = f"{path.rstrip('/')}/v={version}_{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(folder)
    return folder
