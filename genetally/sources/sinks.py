"""Writers for the published tables: parquet, tab-separated and comma-separated text."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_tsv(df: DataFrame, path: str, partition_by: list[str] | None = None,
              mode: str = "overwrite") -> str:
    """Tab-separated text with a header line, no index column."""
    writer = df.write.mode(mode).option("sep", "\t").option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Comma-separated text with a header line."""
    df.write.mode(mode).option("header", True).csv(path)
    return path
