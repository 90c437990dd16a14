"""Count matrix jobs: assignment, raw matrix, library sizes, published counts, TPM, FPKM."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from genetally.operators import annotation, counting, matrix
from genetally.session import work_dir
from genetally.sources import sinks
from genetally.sources.tables import Tables


@dataclass
class CountResult:
    """Outputs of one counting pass."""
    summary: DataFrame
    samples: list[str]
    genes: DataFrame
    wide: DataFrame
    long: DataFrame
    kept: DataFrame


def count_reads(tables: Tables, *, stranded: str = "none", persist_dir: str | None = None,
                n_records: int | None = None) -> CountResult:
    """Assign every alignment record and build the zero-filled count matrix.

    When ``persist_dir`` is given the records per sample, status and gene are written there once and
    read back, so counts, the assignment summary and the sample list share one pass over the alignments;
    otherwise counts are built from countable records only (a smaller shuffle), the sample list comes
    from a one-column distinct over the alignment files and the summary stays a lazy plan of its own.
    ``n_records`` passes the number of alignment records when it is known.
    """
    stats = counting.exon_bin_stats(counting.binned_exons(tables.gene_features))
    full = counting.record_assignments(tables.alignments, tables.gene_features, stranded=stranded,
                                       exon_stats=stats, n_records=n_records)
    if persist_dir:
        counting.assignment_counts(full).write.mode("overwrite").parquet(f"{persist_dir}/assignment_counts")
        full = tables.spark.read.parquet(f"{persist_dir}/assignment_counts")
        countable = full
    else:
        countable = counting.record_assignments(tables.alignments, tables.gene_features,
                                                stranded=stranded, countable_only=True, exon_stats=stats,
                                                n_records=n_records)
    summary = counting.assignment_summary(full)
    if persist_dir:
        summary.write.mode("overwrite").parquet(f"{persist_dir}/assignment_summary")
        summary = tables.spark.read.parquet(f"{persist_dir}/assignment_summary")
    samples = counting.sample_list(counting.alignment_samples(full if persist_dir else tables.alignments))
    counts = counting.assigned_counts(countable, tables.gene_features, n_genes=stats.n_genes)
    genes = annotation.exon_lists(tables.gene_features).join(
        annotation.gene_lengths(tables.gene_features).select("gene_id", "length"), "gene_id")
    wide = counting.counts_wide(counts, genes, samples, n_genes=stats.n_genes)
    # The long tables need only the gene ids, not the exon lists and lengths of ``genes``.
    gene_ids = annotation.gene_exons(tables.gene_features).select("gene_id").distinct()
    long = counting.counts_filled(counts, gene_ids, samples)
    kept = counting.counts_filled(counts, gene_ids, samples, kept_only=True)
    return CountResult(summary, samples, genes, wide, long, kept)


def write_raw_matrix(result: CountResult, out: str) -> None:
    """Raw count matrix (gene id, exon lists, length, one column per sample) and the assignment summary.

    Both are tab-separated. The matrix is written by the tasks that build it, so a large
    one is a folder of several files, each with the header line.
    """
    sinks.write_tsv(result.wide, f"{out}/raw_counts")
    sinks.write_tsv(result.summary.orderBy("sample_id", "status").coalesce(1), f"{out}/raw_counts_summary")


def gene_feature_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Raw read counts per gene and sample by exon overlap, zeros included.

    Writes the wide raw matrix and the per-sample assignment summary beside it; the
    records are assigned once for both.
    """
    out = out_dir or work_dir(spark, "gene_counts")
    result = count_reads(Tables(spark, folder), persist_dir=f"{out}/counting")
    write_raw_matrix(result, out)
    return result.long


def stranded_gene_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Gene counts of a reverse-stranded library (strand-aware exon overlap)."""
    return count_reads(Tables(spark, folder), stranded="reverse").long


def library_strandedness(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each sample's library is stranded, told from the strands of its assigned reads."""
    t = Tables(spark, folder)
    return counting.strandedness(t.alignments, t.gene_features)


def assignment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample, records assigned / ambiguous / without feature / multi-mapping / unmapped."""
    t = Tables(spark, folder)
    return counting.assignment_summary(counting.record_assignments(t.alignments, t.gene_features))


def library_size(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample, assigned reads and detected genes."""
    return matrix.library_size(count_reads(Tables(spark, folder)).long)


def published_counts(tables: Tables, result: CountResult, organism: str = annotation.HUMAN) -> DataFrame:
    """Counts of genes with reads in some sample, with one gene name of ``organism`` per gene."""
    long = result.kept
    names = annotation.gene_names(tables.gene_symbols, organism)
    return matrix.with_names(long, names).select("gene_id", "gene_name", "sample_id", "read_count")


def write_published(published: DataFrame, samples: list[str], path: str) -> None:
    """Wide published table: gene id, gene name, then one count column per sample."""
    sinks.write_tsv(matrix.to_wide(published, ["gene_id", "gene_name"], "sample_id", "read_count", samples), path)


def count_postprocess(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Published count matrix: all-zero genes removed, one gene name attached.

    Writes the wide published table (gene id, gene name, one column per sample).
    """
    t = Tables(spark, folder)
    out = out_dir or work_dir(spark, "published_counts")
    result = count_reads(t)
    published = published_counts(t, result)
    sinks.write_parquet(published, f"{out}/long")
    published = spark.read.parquet(f"{out}/long")
    write_published(published, result.samples, f"{out}/counts")
    return published


def tpm_table(tables: Tables, result: CountResult) -> DataFrame:
    return matrix.tpm(result.kept, result.genes)


def tpm_matrix(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """TPM per kept gene and sample from assigned counts and gene length.

    Writes the wide TPM table keeping the gene id column.
    """
    t = Tables(spark, folder)
    out = out_dir or work_dir(spark, "tpm")
    result = count_reads(t)
    tpm = tpm_table(t, result)
    sinks.write_parquet(tpm, f"{out}/long")
    tpm = spark.read.parquet(f"{out}/long")
    sinks.write_tsv(matrix.to_wide(tpm, ["gene_id"], "sample_id", "tpm", result.samples), f"{out}/TPM")
    return tpm


def fpkm_from_counts(spark: SparkSession, folder: str) -> DataFrame:
    """FPKM per gene and sample from assigned counts, gene length and library size."""
    res = count_reads(Tables(spark, folder))
    return matrix.fpkm(res.long, res.genes, matrix.library_size(res.long))
