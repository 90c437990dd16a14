"""Workflow steps as jobs over a data folder: each takes (spark, folder) and returns a DataFrame.

Steps that publish tables take ``out_dir``; when it is not given, a fresh folder
under the session's checkpoint folder is used. Such steps return the table read
back from what was written, so callers reuse it instead of recomputing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from genetally.operators import (alignments as aln, annotation, design, genesets, normalise, qclogs,
                                 read_quality, reads, transcripts)
from genetally.plans import counts as count_jobs
from genetally.session import stored, work_dir
from genetally.sources import sinks
from genetally.sources.tables import Tables


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or work_dir(spark, name)


# ---- alignments -------------------------------------------------------------------------

def alignment_filter_sort(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Aligned records written per sample, ordered by reference name and position.

    Each sample's folder holds part files that, taken in name order, list its records
    by (rname, pos); the returned table is that output, read back.
    """
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "sorted_alignments")
    ordered = aln.sorted_by_position(aln.aligned_records(t.alignments))
    ordered.write.mode("overwrite").partitionBy("sample_id").parquet(out)
    back = spark.read.schema(ordered.schema).parquet(out)  # keeps numeric sample names as text
    return back.select("sample_id", "qname", "flag", "rname", "pos", "mapq", "cigar", "nh")


def mapping_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample primary, mapped, unique and multi-mapped records and the mapped share."""
    return aln.mapping_rate(Tables(spark, folder).alignments)


def cigar_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Reference blocks of every aligned record's CIGAR."""
    return aln.cigar_blocks(Tables(spark, folder).alignments)


def junction_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Reads spanning each intron per sample, and whether the annotation knows the intron."""
    t = Tables(spark, folder)
    return aln.junction_reads(t.alignments, annotation.splice_junctions(t.gene_features))


def sample_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sample id and group name per alignment file."""
    return aln.sample_groups(Tables(spark, folder).alignments)


def count_samples(tables: Tables) -> DataFrame:
    """Sample ids that have alignment files."""
    return tables.alignments.select("bam_path").distinct().select(
        aln.names.bam_sample_id(F.col("bam_path")).alias("sample_id")).distinct()


# ---- annotation -------------------------------------------------------------------------

def gene_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Gene length as distinct bases covered by exons, and distinct exon intervals."""
    return annotation.gene_lengths(Tables(spark, folder).gene_features)


def exon_lists(spark: SparkSession, folder: str) -> DataFrame:
    """';'-joined exon seqname, start, end and strand lists per gene."""
    return annotation.exon_lists(Tables(spark, folder).gene_features)


def exon_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Islands of overlapping exons per gene and seqname."""
    return annotation.exon_islands(Tables(spark, folder).gene_features)


def splice_junctions(spark: SparkSession, folder: str) -> DataFrame:
    """Introns between consecutive exons of annotated transcripts."""
    return annotation.splice_junctions(Tables(spark, folder).gene_features)


def gene_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Display label per annotated gene (first human symbol, else gene id)."""
    t = Tables(spark, folder)
    return annotation.gene_labels(t.gene_features, t.gene_symbols)


def duplicate_gene_check(spark: SparkSession, folder: str) -> DataFrame:
    """Gene ids with repeated dictionary rows or several names."""
    return annotation.duplicate_genes(Tables(spark, folder).gene_symbols)


def organism_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Ids per organism label by prefix, with dictionary disagreements."""
    return annotation.organism_counts(Tables(spark, folder).gene_symbols)


# ---- sample sheet -----------------------------------------------------------------------

def fastq_sample_discovery(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Sample manifest: sheet rows matched to raw read files, with SE/PE layout.

    Writes the manifest, the read files whose stem is not in the sheet and the
    sheet samples without a mate-1 file.
    """
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "manifest")
    manifest = design.discover_samples(t.seq_samples, t.fastq_files)
    sinks.write_parquet(manifest, f"{out}/sample_manifest")
    sinks.write_parquet(design.unknown_read_files(t.seq_samples, t.fastq_files), f"{out}/unknown_read_files")
    sinks.write_parquet(design.samples_without_files(t.seq_samples, t.fastq_files),
                        f"{out}/samples_without_reads")
    return spark.read.parquet(f"{out}/sample_manifest")


def comparison_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Control and treated samples of each listed comparison."""
    t = Tables(spark, folder)
    return design.comparison_cells(t.contrasts, t.seq_samples, count_samples(t))


def sample_mismatch_check(spark: SparkSession, folder: str) -> DataFrame:
    """Samples only in the count data or only in the sheet."""
    t = Tables(spark, folder)
    return design.sample_mismatches(count_samples(t), t.seq_samples)


# ---- raw reads --------------------------------------------------------------------------

def filter_reads(tables: Tables, out: str) -> DataFrame:
    """Write every record with its decision, split into passed / failed folders; return decisions."""
    dec = reads.quality_decisions(tables.fastq_records, keep_sequences=True)
    status = F.when(F.col("passed"), "passed").otherwise("failed")
    dec.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(f"{out}/reads")
    return tables.spark.read.parquet(f"{out}/reads")


def read_quality_filter(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Pass/fail decision per raw record; passing and failing records are written apart."""
    t = Tables(spark, folder)
    dec = filter_reads(t, _out(spark, out_dir, "read_filter"))
    return dec.select("file_path", "rec_no", "sample_id", "mate", "read_len", "n_bases",
                      "low_qual_bases", "reason", "passed")


def read_qc_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reads, bases, Q20 and Q30 bases per sample, mate and phase."""
    return reads.read_qc_summary(Tables(spark, folder).fastq_records)


def per_cycle_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Mean quality and share below Q20 per sample, mate and read position."""
    return reads.per_cycle_quality(Tables(spark, folder).fastq_records)


def approx_quality_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quality percentiles per sample, mate and read position."""
    return reads.quality_quantiles(Tables(spark, folder).fastq_records)


def read_quality_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Six read-quality checks per filtered read file, each passed, warned about or failed.

    Writes the figures per read position behind the checks.
    """
    decided = reads.quality_decisions(Tables(spark, folder).fastq_records, keep_sequences=True)
    passing = stored(decided.where(F.col("passed") & F.col("sample_id").isNotNull()).select("sample_id", "mate", "seq", "qual"), "passing_reads")
    positions = (read_quality.position_qualities(passing, {"median_quality": 50, "quartile_quality": 25})
                 .join(read_quality.position_bases(passing), read_quality.POSITION))
    path = f"{_out(spark, out_dir, 'read_quality')}/positions"
    positions.write.mode("overwrite").parquet(path)
    return read_quality.quality_checks(spark.read.schema(positions.schema).parquet(path), passing)


def gc_content(spark: SparkSession, folder: str) -> DataFrame:
    """Per-read GC percentage histogram per sample and mate."""
    return reads.gc_content(Tables(spark, folder).fastq_records)


def frequent_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences that make up more than 0.1 % of a sample's passing reads, such as adapters or contamination."""
    return reads.frequent_sequences(Tables(spark, folder).fastq_records)


def duplication_level(spark: SparkSession, folder: str) -> DataFrame:
    """Duplication-level histogram per sample and mate."""
    return reads.duplication_levels(Tables(spark, folder).fastq_records)


def approx_duplication(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct sequences and duplication rate per sample and mate."""
    return reads.approx_duplication(Tables(spark, folder).fastq_records)


def read_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Reads of each length per sample, mate and phase."""
    t = Tables(spark, folder)
    return reads.read_length_distribution(reads.quality_decisions(t.fastq_records))


def fastq_pair_check(spark: SparkSession, folder: str) -> DataFrame:
    """Mate-file consistency of paired samples."""
    return reads.pair_check(Tables(spark, folder).fastq_records)


# ---- trimmer logs -----------------------------------------------------------------------

def qc_log_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """QC table from trimmer logs, written as tab-separated text ordered by sample_name."""
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "qc_table")
    table = qclogs.qc_table(t.qc_logs)
    sinks.write_tsv(table.orderBy("sample_name").coalesce(1), f"{out}/qc_table")
    return table


def qc_value_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed counts and percentages of the logs' metric values."""
    return qclogs.qc_values(Tables(spark, folder).qc_logs)


# ---- transcript quantification -----------------------------------------------------------

def gtf_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed attribute columns of the per-sample transcript quantifications."""
    return transcripts.parse_attributes(Tables(spark, folder).transcript_quant)


def _write_wide_fpkm(long: DataFrame, keys: list[str], path: str) -> None:
    samples = [r[0] for r in long.select("sample_id").distinct().orderBy("sample_id").collect()]
    wide = (long.groupBy(*keys).pivot("sample_id", samples).agg(F.first("fpkm"))
            .select(*keys, *[F.col(f"`{s}`").alias(f"{s}_FPKM") for s in samples]))
    sinks.write_csv(wide, path)


def fpkm_merge_transcripts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Transcript FPKM over all samples (present everywhere, expressed), with descriptions."""
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "transcript_fpkm")
    long = transcripts.transcript_fpkm(t.transcript_quant, t.descriptions)
    sinks.write_parquet(long, f"{out}/long")
    long = spark.read.parquet(f"{out}/long")
    _write_wide_fpkm(long, ["transcript_id", "gene_id", "gene_name", "start", "end", "description"],
                     f"{out}/transcript_FPKM")
    return long


def fpkm_merge_genes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Gene FPKM summed from kept transcripts, with gene descriptions."""
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "gene_fpkm")
    long = transcripts.gene_fpkm(t.transcript_quant, t.descriptions)
    sinks.write_parquet(long, f"{out}/long")
    long = spark.read.parquet(f"{out}/long")
    _write_wide_fpkm(long, ["gene_id", "gene_name", "description"], f"{out}/gene_FPKM")
    return long


# ---- gene sets --------------------------------------------------------------------------

def gene_set_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Gene-set members, one row per collection, set and symbol."""
    return genesets.parse_sets(Tables(spark, folder).gene_set_lines)


def gene_set_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Set sizes within the annotation's named genes and the 15-500 window flag."""
    t = Tables(spark, folder)
    return genesets.set_sizes(t.gene_set_lines, t.gene_features)


# ---- normalisation ----------------------------------------------------------------------

def scoped_inputs(tables: Tables, result: count_jobs.CountResult | None = None):
    """Counts per scope and scope membership, from the count matrix and comparisons."""
    result = result or count_jobs.count_reads(tables)
    samples = count_jobs.counting.alignment_samples(tables.alignments)
    cells = design.comparison_cells(tables.contrasts, tables.seq_samples, samples)
    members = normalise.scope_members(samples, cells)
    return normalise.scoped_counts(result.long, members), members, cells


def size_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Median-of-ratios size factors over all samples and within each comparison."""
    scoped, members, _ = scoped_inputs(Tables(spark, folder))
    return normalise.size_factors(scoped, members)


def normalized_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size-factor normalised counts with per-gene mean and variance, per scope."""
    scoped, members, _ = scoped_inputs(Tables(spark, folder))
    factors = normalise.size_factors(scoped, members)
    return normalise.normalized_counts(scoped, factors).select(
        "scope", "gene_id", "sample_id", "norm_count", "base_mean", "base_var")
