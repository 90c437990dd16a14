"""Jobs that look behind the published tables: transcript coverage, isoform switches, outliers, swapped samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from genetally.operators import abundance, counting, coverage, de, design, extremes, isoforms, outliers, swaps
from genetally.plans import counts
from genetally.plans.analysis import HIT_LFC, HIT_P, ExpressionModel
from genetally.session import stored, work_dir
from genetally.sources.tables import Tables


def transcript_coverage(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Covered bases and mean depth per sample and transcript of a reverse-stranded library.

    Writes the annotation lines of each sample's fully covered transcripts, one folder a sample.
    """
    t = Tables(spark, folder)
    out = out_dir or work_dir(spark, "transcript_coverage")
    table = coverage.transcript_coverage(t.alignments, t.gene_features)
    table.write.mode("overwrite").parquet(f"{out}/coverage")
    table = spark.read.schema(table.schema).parquet(f"{out}/coverage")
    coverage.covered_lines(table, t.gene_features).write.mode("overwrite").partitionBy("sample_id").text(f"{out}/fully_covered")
    return table


def transcript_abundance(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Expected reads, FPKM and TPM of every transcript per sample, estimated from the alignments.

    Writes one tab-separated quantification per sample.
    """
    t = Tables(spark, folder)
    table = stored(abundance.transcript_abundance(t.alignments, t.gene_features), "transcript_abundance")
    (table.write.mode("overwrite").partitionBy("sample_id").option("sep", "\t").option("header", True)
     .csv(f"{out_dir or work_dir(spark, 'quantification')}/quantification"))
    return table


def isoform_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Change of every transcript's share of its gene's expression per comparison."""
    t = Tables(spark, folder)
    cells = design.comparison_cells(t.contrasts, t.seq_samples, counting.alignment_samples(t.alignments))
    return isoforms.isoform_usage(t.transcript_quant, cells)


def hit_outlier_check(spark: SparkSession, folder: str, p_cut: float = HIT_P, lfc_cut: float = HIT_LFC) -> DataFrame:
    """Significant genes of every comparison with the sample on which their call depends most."""
    model = ExpressionModel(spark, folder)
    tested = model.de_parts[2]
    found = outliers.leave_one_out(de.gene_rows(model.norm, model.de_design), tested, model.de_design, p_cut, lfc_cut)
    return found.withColumnRenamed("scope", "comparison_id")


def sample_swap_check(spark: SparkSession, folder: str) -> DataFrame:
    """Samples whose expression is more like another group's than their own."""
    t = Tables(spark, folder)
    tpm = counts.tpm_matrix(spark, folder)
    return swaps.sample_swaps(tpm, design.clean_sheet(t.seq_samples))


def outlier_guarded_results(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Test results in which no hit rests on one absurd count: such counts are replaced, or their genes withheld.

    Writes the extreme counts with their sample, distance and replacement.
    """
    m = ExpressionModel(spark, folder)
    genewise, trend, tested = m.de_parts
    judged = m._persist(extremes.judge_counts(de.gene_rows(m.norm, m.de_design), tested, trend), "judged_counts")
    samples = m.de_design.groupBy("scope").agg(F.array_sort(F.collect_list("sample_id")).alias("samples"))
    found = judged.select("scope", "gene_id", F.explode("extreme").alias("e")).join(samples, "scope").select(
        F.col("scope").alias("comparison_id"), "gene_id", F.get("samples", F.col("e.sample")).alias("sample_id"), "e.count", "e.distance", "e.replacement")
    found.write.mode("overwrite").parquet(f"{out_dir or work_dir(spark, 'extreme_counts')}/extreme_counts")
    return extremes.guarded_results(tested, judged, genewise, trend).select(
        F.col("scope").alias("comparison_id"), "gene_id", "robust_dispersion", "n_extreme", "n_replaced", "log2_fold_change", "pvalue", "padj")
