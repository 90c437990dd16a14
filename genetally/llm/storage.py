"""Intermediate tables in the session's shared folder, and Python code for the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genetally.session import ship_package, work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back.

    The copy outlives lost executors, is computed once however often it is read, and
    has a known size, so the planner broadcasts it only when it is small.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents_of(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read a table of a folder; make this package importable on the executors and bound their Arrow batches."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
