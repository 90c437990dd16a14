"""Per-sample transcript quantifications: attribute parsing and merged FPKM tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from genetally.functions import gtf, names

TRANSCRIPT_KEY = ["transcript_id", "start", "end", "gene_id", "gene_name"]


def parse_attributes(transcript_quant: DataFrame) -> DataFrame:
    """Typed columns of every quantification row, parsed by attribute key."""
    a = F.col("attributes")
    return transcript_quant.select(
        names.quant_sample(F.col("file_path")).alias("sample_id"),
        "seqname", "feature", "start", "end", "strand",
        gtf.gene_id(a).alias("gene_id"), gtf.transcript_id(a).alias("transcript_id"),
        gtf.gene_name(a).alias("gene_name"),
        gtf.numeric_attr(a, "exon_number", "int").alias("exon_number"),
        gtf.numeric_attr(a, "cov").alias("cov"), gtf.numeric_attr(a, "FPKM").alias("fpkm"),
        gtf.numeric_attr(a, "TPM").alias("tpm"))


def kept_transcripts(transcript_quant: DataFrame) -> DataFrame:
    """Transcript FPKM rows of transcripts present in every sample, none null, mean not 0.

    Replaces a fold of N inner joins by one grouping: a transcript (null names equal)
    is kept when its distinct samples equal the table's sample count. Identical
    repeated rows count once. The distinct-sample count is the largest dense rank
    of the sample within the transcript's window, so no per-row sample set is built;
    all windows share one partitioning by the transcript key.
    """
    parsed = parse_attributes(transcript_quant)
    n_samples = F.lit(transcript_quant.select(names.quant_sample(F.col("file_path"))).distinct().count())
    tx = (parsed.where(F.col("feature") == "transcript")
          .select("sample_id", *TRANSCRIPT_KEY, "fpkm").distinct())
    w = Window.partitionBy(*TRANSCRIPT_KEY)
    return (tx.withColumn("_rank", F.dense_rank().over(w.orderBy("sample_id")))
              .withColumn("_n", F.max("_rank").over(w))
              .withColumn("_nulls", F.count_if(F.col("fpkm").isNull()).over(w))
              .withColumn("_mean", F.avg("fpkm").over(w))
              .where((F.col("_n") == n_samples) & (F.col("_nulls") == 0) & (F.col("_mean") != 0))
              .drop("_rank", "_n", "_nulls", "_mean"))


def transcript_fpkm(transcript_quant: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Kept transcripts inner-joined to their descriptions (one row per description)."""
    kept = kept_transcripts(transcript_quant)
    desc = descriptions.select(F.col("ensembl_id").alias("transcript_id"), "description")
    return kept.join(desc, "transcript_id").select(
        "transcript_id", "gene_id", "gene_name", "start", "end", "sample_id", "fpkm", "description")


def gene_fpkm(transcript_quant: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Kept transcript FPKM summed per gene, name and sample, joined to gene descriptions."""
    sums = (kept_transcripts(transcript_quant)
            .groupBy("gene_id", "gene_name", "sample_id").agg(F.sum("fpkm").alias("fpkm")))
    desc = descriptions.select(F.col("ensembl_id").alias("gene_id"), "description")
    return sums.join(desc, "gene_id").select("gene_id", "gene_name", "sample_id", "fpkm", "description")
