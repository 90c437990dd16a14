"""Gene x sample matrices in long form: zero-gene filter, names, TPM, FPKM, wide export."""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, Window, functions as F


TASK_CELLS = 1 << 21  # cells of a wide matrix that one task builds


def row_total(samples: list[str]) -> F.Column:
    """Sum of the sample columns of a wide matrix row."""
    if not samples:
        return F.lit(0).cast("bigint")
    return reduce(lambda a, b: a + b, [F.col(f"`{s}`") for s in samples])


def drop_zero_genes_wide(wide: DataFrame, samples: list[str]) -> DataFrame:
    """Keep rows of a wide matrix whose counts summed over all samples are above 0 (no shuffle)."""
    return wide.where(row_total(samples) > 0)


def drop_zero_genes(long: DataFrame, value: str = "read_count") -> DataFrame:
    """Keep genes of a long matrix whose values summed over samples are above 0."""
    w = Window.partitionBy("gene_id")
    return long.withColumn("_total", F.sum(value).over(w)).where(F.col("_total") > 0).drop("_total")


def library_size(long: DataFrame) -> DataFrame:
    """Per sample: total assigned reads and genes with at least one read."""
    return long.groupBy("sample_id").agg(
        F.sum("read_count").cast("bigint").alias("library_size"),
        F.count_if(F.col("read_count") > 0).alias("n_genes_detected"))


def with_names(long: DataFrame, names: DataFrame) -> DataFrame:
    """Left-join one name per gene (``names`` has gene_id, symbol; one row per gene)."""
    return long.join(names.select("gene_id", F.col("symbol").alias("gene_name")), "gene_id", "left")


def tpm(long: DataFrame, lengths: DataFrame) -> DataFrame:
    """Transcripts per million: (count / length) / sum over the sample's genes * 1e6.

    The per-sample denominator is a window sum partitioned by sample; a sample
    whose rates sum to 0 gets null TPM.
    """
    rate = long.join(lengths.select("gene_id", "length"), "gene_id").withColumn(
        "rate", F.try_divide(F.col("read_count").cast("double"), F.col("length")))
    total = F.sum("rate").over(Window.partitionBy("sample_id"))
    return rate.select("gene_id", "sample_id",
                       F.when(total > 0, F.col("rate") / total * 1e6).alias("tpm"))


def fpkm(long: DataFrame, lengths: DataFrame, lib_sizes: DataFrame) -> DataFrame:
    """Fragments per kilobase per million: count * 1e9 / (length * N); null when N is 0."""
    joined = (long.join(lengths.select("gene_id", "length"), "gene_id")
              .join(lib_sizes.select("sample_id", "library_size"), "sample_id"))
    denom = F.col("length").cast("double") * F.col("library_size")
    return joined.select("gene_id", "sample_id",
                         F.when(F.col("library_size") > 0,
                                F.try_divide(F.col("read_count") * 1e9, denom)).alias("fpkm"))


def to_wide(long: DataFrame, keys: list[str], sample_col: str, value: str,
            samples: list[str], suffix: str = "", n_rows: int | None = None) -> DataFrame:
    """Pivot a long matrix to one column per sample, in the given sample order.

    A gene's values meet in one task before they are pivoted, so its wide row is built once, and
    tasks are as many as the matrix needs: their memory grows neither with genes nor samples.
    ``n_rows`` passes the number of wide rows (or a bound) when it is known; otherwise they are counted.
    """
    if n_rows is None:
        n_rows = long.select(*keys).distinct().count()
    tasks = max(1, ceil(n_rows * len(samples) / TASK_CELLS))
    pivoted = long.repartition(tasks, *keys).groupBy(*keys).pivot(sample_col, samples).agg(F.first(value))
    return pivoted.select(*keys, *[F.col(f"`{s}`").alias(f"{s}{suffix}") for s in samples])
