"""Share of each transcript in its gene's expression, compared between two groups of samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from genetally.operators.transcripts import parse_attributes


def isoform_usage(transcript_quant: DataFrame, cells: DataFrame) -> DataFrame:
    """Mean share of every transcript per comparison on the control and the treated side, and its change.

    ``cells`` are the (comparison_id, side, sample_id) of the comparisons. Rows without gene,
    transcript or FPKM are left out and repeated ones add up. A share is undefined where the gene
    has no expression in a sample; a transcript that a sample lacks has share 0 there, which the
    sums over the side's samples take in without a row for it. Genes with one transcript only,
    and comparisons without quantified samples on both sides, give no rows.
    """
    rows = (parse_attributes(transcript_quant)
            .where((F.col("feature") == "transcript") & F.col("gene_id").isNotNull()
                   & F.col("transcript_id").isNotNull() & F.col("fpkm").isNotNull())
            .groupBy("sample_id", "gene_id", "transcript_id").agg(F.sum("fpkm").alias("fpkm")))
    sides = cells.select("comparison_id", "side", "sample_id").distinct().join(rows.select("sample_id").distinct(), "sample_id")
    both = sides.groupBy("comparison_id").agg(F.count_distinct("side").alias("n")).where("n = 2").select("comparison_id")
    sides = sides.join(both, "comparison_id")

    totals = rows.groupBy("sample_id", "gene_id").agg(F.sum("fpkm").alias("total"))
    side = lambda name, value: F.when(F.col("side") == name, value)
    defined = (totals.where("total > 0").join(sides, "sample_id").groupBy("comparison_id", "gene_id")
               .agg(F.count(side("ctrl", 1)).alias("n_ctrl"), F.count(side("treat", 1)).alias("n_treat")))
    share = F.coalesce(F.try_divide("fpkm", "total"), F.lit(0.0))
    sums = (rows.join(totals, ["sample_id", "gene_id"]).withColumn("share", share).join(sides, "sample_id")
            .groupBy("comparison_id", "gene_id", "transcript_id")
            .agg(F.coalesce(F.sum(side("ctrl", F.col("share"))), F.lit(0.0)).alias("ctrl"),
                 F.coalesce(F.sum(side("treat", F.col("share"))), F.lit(0.0)).alias("treat")))
    several = sums.groupBy("comparison_id", "gene_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return (sums.join(several, ["comparison_id", "gene_id"]).join(defined, ["comparison_id", "gene_id"], "left")
            .select("comparison_id", "gene_id", "transcript_id", F.try_divide("ctrl", "n_ctrl").alias("ctrl_share"),
                    F.try_divide("treat", "n_treat").alias("treat_share"))
            .withColumn("share_change", F.col("treat_share") - F.col("ctrl_share")))
