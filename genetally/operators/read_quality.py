"""Figures per read position, from histograms that add up, and the checks of a read file built on them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from genetally.functions.quality import PHRED_OFFSET
from genetally.session import ship_package

POSITION = ["sample_id", "mate", "position"]
SLICE = 4_000_000     # characters of a batch that are counted at once

# Limits of the checks: (name, whether low values are bad, limit for a warning, limit for failure).
CHECKS = (("median_quality", True, 25, 20), ("quartile_quality", True, 10, 5), ("base_balance", False, 10, 20),
          ("n_content", False, 5, 20), ("unique_reads", True, 70, 50), ("frequent_sequence", False, 0.1, 1))


def _count_characters(batches):
    for pdf in batches:
        lengths = pdf["text"].str.len().to_numpy()
        part = np.cumsum(lengths) // SLICE
        for (sample, mate, _), rows in pdf.groupby(["sample_id", "mate", part], sort=False):
            n = rows["text"].str.len().to_numpy()
            codes = np.frombuffer("".join(rows["text"]).encode("utf-32-le"), dtype="<u4").astype(np.int64)
            position = np.arange(1, len(codes) + 1) - np.repeat(np.cumsum(n) - n, n)
            pairs, counts = np.unique(position << 32 | codes, return_counts=True)
            yield pd.DataFrame({"sample_id": sample, "mate": mate, "position": pairs >> 32, "code": pairs & 0xFFFFFFFF, "n": counts})


def character_counts(reads: DataFrame, column: str) -> DataFrame:
    """How often each character code stands at each position of ``column``: ``(sample_id, mate, position, code, n)``.

    Tasks count whole batches in numpy, so what is shuffled grows with positions and distinct
    characters, not with bases.
    """
    ship_package(reads.sparkSession)
    return (reads.select("sample_id", "mate", F.col(column).alias("text"))
            .mapInPandas(_count_characters, "sample_id string, mate int, position int, code int, n long")
            .groupBy(*POSITION, "code").agg(F.sum("n").alias("n")))


def position_qualities(reads: DataFrame, percents: dict[str, int]) -> DataFrame:
    """Bases, mean quality, share below 20 and the named exact percentiles at every position.

    The p-th percentile of n ascending qualities is number ceil(n * p / 100).
    """
    at = Window.partitionBy(*POSITION)
    ranked = (character_counts(reads, "qual").withColumn("q", F.col("code") - PHRED_OFFSET)
              .withColumn("upto", F.sum("n").over(at.orderBy("code"))).withColumn("n_bases", F.sum("n").over(at)))
    below = F.sum(F.when(F.col("q") < 20, F.col("n")).otherwise(0))
    return ranked.groupBy(*POSITION, "n_bases").agg(
        (F.sum(F.col("q") * F.col("n")) / F.col("n_bases")).alias("mean_quality"), (below * 100.0 / F.col("n_bases")).alias("pct_below_20"),
        *[F.min(F.when(F.col("upto") * 100 >= F.col("n_bases") * p, F.col("q"))).alias(name) for name, p in percents.items()])


def position_bases(reads: DataFrame) -> DataFrame:
    """Difference of paired bases among A, C, G and T, and share of N, in percent at every position."""
    count = lambda base: F.sum(F.when(F.col("code") == ord(base), F.col("n")).otherwise(0))
    a, c, g, t = (F.col(base) for base in "ACGT")
    called = a + c + g + t
    return (character_counts(reads, "seq").groupBy(*POSITION).agg(F.sum("n").alias("all"), *[count(base).alias(base) for base in "ACGTN"])
            .select(*POSITION, F.coalesce(F.try_divide(F.greatest(F.abs(a - t), F.abs(g - c)) * 100.0, called), F.lit(0.0)).alias("base_balance"),
                    (F.col("N") * 100.0 / F.col("all")).alias("n_content")))


def quality_checks(positions: DataFrame, reads: DataFrame) -> DataFrame:
    """Six checks per sample and mate, each with its value and whether it passes, warns or fails.

    ``positions`` joins :func:`position_qualities`, with ``median_quality`` and ``quartile_quality``,
    to :func:`position_bases`. Reads are counted per sequence before they are
    shuffled, so a sequence that dominates a file is no hot key.
    """
    file = ["sample_id", "mate"]
    worst = positions.groupBy(*file).agg(*[(F.min if low else F.max)(name).cast("double").alias(name) for name, low, *_ in CHECKS[:4]])
    copies = reads.groupBy(*file, "seq").agg(F.count(F.lit(1)).alias("n")).groupBy(*file).agg(
        (F.count(F.lit(1)) * 100.0 / F.sum("n")).alias("unique_reads"), (F.max("n") * 100.0 / F.sum("n")).alias("frequent_sequence"))

    def check(name: str, low: bool, warn: float, fail: float):
        value = F.col(name)
        beyond = (lambda limit: value < limit) if low else (lambda limit: value > limit)
        status = F.when(beyond(fail), "fail").when(beyond(warn), "warn").otherwise("pass")
        return F.struct(F.lit(name).alias("check_name"), value.alias("value"), status.alias("status"))

    return (worst.join(copies, file).select(*file, F.explode(F.array(*[check(*c) for c in CHECKS])).alias("c")).select(*file, "c.*"))
