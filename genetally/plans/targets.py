"""Workflow targets: the count-only run, the full run and the QC roll-up.

Each target writes its published tables under ``out_dir`` and returns one of them.
Intermediate tables shared by several outputs (record assignments, read
decisions) are written once and read back, which cuts lineage and lets a lost
executor recompute only from the last written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from genetally.operators import alignments as aln, annotation, design, matrix, qclogs, reads
from genetally.plans import counts as count_jobs
from genetally.plans import steps
from genetally.session import work_dir
from genetally.sources import checked, files, sinks
from genetally.sources.tables import Tables


def qc_rollup_table(read_summary: DataFrame, mapping: DataFrame, assignment: DataFrame) -> DataFrame:
    """One row per sample from read QC, mapping rate and assignment figures (full outer)."""
    mate1 = read_summary.where(F.col("mate") == 1)
    reads_part = mate1.groupBy("sample_id").agg(
        F.max(F.when(F.col("phase") == "before", F.col("total_reads"))).alias("raw_reads"),
        F.max(F.when(F.col("phase") == "after", F.col("total_reads"))).alias("passed_reads"))
    map_part = mapping.select("sample_id", "mapped_pct")
    asg_part = assignment.groupBy("sample_id").agg(
        F.sum(F.when(F.col("status") == "assigned", F.col("n_records"))).cast("bigint").alias("assigned"),
        F.sum("n_records").alias("_all"))
    asg_part = asg_part.select("sample_id", "assigned",
                               F.try_divide(F.col("assigned") * 100.0, F.col("_all")).alias("assigned_pct"))
    return (reads_part.join(map_part, "sample_id", "full_outer")
            .join(asg_part, "sample_id", "full_outer")
            .select("sample_id", "raw_reads", "passed_reads", "mapped_pct", "assigned", "assigned_pct"))


def qc_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sample QC roll-up of read filtering, alignment and assignment."""
    t = Tables(spark, folder)
    summary = count_jobs.counting.assignment_summary(
        count_jobs.counting.record_assignments(t.alignments, t.gene_features))
    return qc_rollup_table(reads.read_qc_summary(t.fastq_records), aln.mapping_rate(t.alignments), summary)


def run_counts(tables: Tables, out: str, organism: str = annotation.HUMAN,
               n_records: int | None = None) -> tuple[DataFrame, count_jobs.CountResult, DataFrame]:
    """Count-only workflow body: manifest with its reports, read filter, counting, published counts.

    ``n_records`` passes the number of alignment records when it is known.
    """
    spark = tables.spark
    sinks.write_parquet(design.discover_samples(tables.seq_samples, tables.fastq_files),
                        f"{out}/sample_manifest")
    sinks.write_parquet(design.unknown_read_files(tables.seq_samples, tables.fastq_files),
                        f"{out}/unknown_read_files")
    sinks.write_parquet(design.samples_without_files(tables.seq_samples, tables.fastq_files),
                        f"{out}/samples_without_reads")
    decisions = steps.filter_reads(tables, f"{out}/filtered")
    result = count_jobs.count_reads(tables, persist_dir=f"{out}/counting", n_records=n_records)
    count_jobs.write_raw_matrix(result, out)
    published = count_jobs.published_counts(tables, result, organism)
    sinks.write_parquet(published, f"{out}/published_counts_long")
    published = spark.read.parquet(f"{out}/published_counts_long")
    count_jobs.write_published(published, result.samples, f"{out}/counts")
    return published, result, decisions


def count_run(spark: SparkSession, folder: str, out_dir: str | None = None, organism: str = annotation.HUMAN) -> DataFrame:
    """Count-only workflow end to end; returns the published count rows."""
    out = out_dir or work_dir(spark, "count_run")
    published, _, _ = run_counts(Tables(spark, folder), out, organism)
    return published


def raw_file_run(spark: SparkSession, sheet: str, reads_folder: str, alignments: str, annotation_path: str, gene_symbols: DataFrame,
                 organism: str = annotation.HUMAN, out_dir: str | None = None) -> DataFrame:
    """Count-only workflow from the raw text files of a project; returns the published count rows.

    ``sheet`` is the sample sheet (comma-separated, with a header), ``reads_folder`` holds the
    FASTQ files, ``alignments`` the SAM files and ``annotation_path`` the GTF. Names come from the
    rows of ``gene_symbols`` with ``organism``. Malformed lines of the three large kinds are kept
    under ``malformed_lines`` in ``out_dir``, with their file, and change no count.
    """
    out = out_dir or work_dir(spark, "raw_file_run")
    listing = files.list_read_files(spark, reads_folder)
    parts = {
        "fastq_records": checked.read_fastq(spark, listing, f"{out}/parsed/fastq"),
        "alignments": checked.read_sam(spark, alignments, f"{out}/parsed/sam"),
        "gene_features": checked.read_gtf(spark, annotation_path, f"{out}/parsed/gtf"),
    }
    for name, part in parts.items():
        part.malformed.write.mode("overwrite").parquet(f"{out}/malformed_lines/table={name}")
    tables = Tables(spark, given={"seq_samples": files.read_sample_sheet(spark, sheet), "fastq_files": listing, "gene_symbols": gene_symbols,
                                  **{name: part.rows for name, part in parts.items()}})
    return run_counts(tables, out, organism, parts["alignments"].n_rows)[0]


def full_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Full workflow: counts, TPM, FPKM merges, read-QC table and QC roll-up; returns the roll-up."""
    t = Tables(spark, folder)
    out = out_dir or work_dir(spark, "full_run")
    _, result, decisions = run_counts(t, out)
    tpm = count_jobs.tpm_table(t, result)
    sinks.write_parquet(tpm, f"{out}/tpm_long")
    tpm_wide = matrix.to_wide(spark.read.parquet(f"{out}/tpm_long"), ["gene_id"], "sample_id", "tpm", result.samples)
    sinks.write_tsv(tpm_wide, f"{out}/TPM")
    steps.fpkm_merge_transcripts(spark, t.folder, out_dir=f"{out}/fpkm_transcripts")
    steps.fpkm_merge_genes(spark, t.folder, out_dir=f"{out}/fpkm_genes")
    sinks.write_tsv(qclogs.qc_table(t.qc_logs).orderBy("sample_name").coalesce(1), f"{out}/qc_table")
    read_summary = reads.read_qc_summary(t.fastq_records, decisions)
    rollup = qc_rollup_table(read_summary, aln.mapping_rate(t.alignments), result.summary)
    sinks.write_parquet(rollup, f"{out}/qc_rollup")
    return spark.read.parquet(f"{out}/qc_rollup")
