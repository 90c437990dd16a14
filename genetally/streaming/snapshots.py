"""Versioned snapshot tables for exactly-once upserts from ``foreachBatch``.

Micro-batch ``b`` writes the complete new state of a table to ``<table>/v=<b>``,
computed from the newest committed snapshot older than ``b``. A batch that is
re-run after a failure rewrites the same snapshot from the same input, so results
neither lose nor double rows; readers take the newest committed snapshot
(one carrying Spark's ``_SUCCESS`` marker). The file system is reached through
Hadoop's API, so the tables may live on any shared store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """Newest committed snapshot (older than ``before`` when given), or an empty table."""
    versions = [v for v in committed_versions(spark, table) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/v={versions[-1]:012d}")


def write(df: DataFrame, table: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/v={version:012d}")
