"""Samples whose expression is more like another group's than their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def sample_swaps(tpm: DataFrame, sheet: DataFrame) -> DataFrame:
    """Compare every sample with the mean profile of each (cell type, treatment) group, itself left out.

    ``tpm`` is a long matrix with zeros, ``sheet`` has one row per sample. Profiles are ln(TPM + 1) and
    compared by Pearson correlation. A group's sum serves as its mean, as correlation doesn't depend on
    scale, and a member's own values are taken off it. Groups without another sample and
    undefined correlations are left out; a sample without any comparison keeps its row with nulls.
    """
    group = ["cell_type", "treatment"]
    values = tpm.where(F.col("tpm").isNotNull()).join(sheet, "sample_id").withColumn("value", F.log1p("tpm"))
    samples = values.select("sample_id", *group).distinct()
    sizes = samples.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    sums = (values.groupBy("gene_id", *group).agg(F.sum("value").alias("total")).join(sizes, group)
            .select("gene_id", "total", "n", F.struct(*group).alias("other")))
    own = F.struct(*group) == F.col("other")
    rest = F.col("total") - F.when(own, F.col("value")).otherwise(0.0)
    likeness = (values.join(sums, "gene_id").where(~own | (F.col("n") > 1))
                .groupBy("sample_id", "other", own.alias("own")).agg(F.corr("value", rest).alias("r"))
                .where(F.col("r").isNotNull() & ~F.isnan("r")))
    order = Window.partitionBy("sample_id").orderBy(F.desc("r"), F.desc("own"), "other.cell_type", "other.treatment")
    ranked = likeness.withColumn("rank", F.row_number().over(order))
    best = ranked.groupBy("sample_id").agg(
        F.max(F.when(F.col("own"), F.col("r"))).alias("own_correlation"),
        F.max(F.when(F.col("rank") == 1, F.struct("other", "r", "own"))).alias("best"))
    return samples.join(best, "sample_id", "left").select(
        "sample_id", *group, "own_correlation", F.col("best.other.cell_type").alias("best_cell_type"),
        F.col("best.other.treatment").alias("best_treatment"), F.col("best.r").alias("best_correlation"),
        F.when(F.col("own_correlation").isNotNull(), ~F.col("best.own")).alias("suspect"))
