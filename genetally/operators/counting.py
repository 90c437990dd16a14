"""Read counting by exon overlap (the raw count matrix) and read assignment status.

Plan, for alignment tables far larger than the annotation:

1. Distinct alignment records are never materialised separately: every record's
   aligned blocks are exploded and cut into fixed-width genome bins.
2. Blocks are matched to exon bins with an equi join on (seqname, bin [, strand])
   plus an overlap residual. The exon side is annotation-sized; it is broadcast
   after a row-count check, otherwise the join is a shuffle join on the bin key
   where AQE splits skewed bins (chrM).
3. One aggregation keyed by the full record both removes identical repeated rows
   and decides each record's hit set (min and max gene id suffice to tell none,
   one or several genes). Records are dealt out by that key first, to as many tasks
   as their number needs, so a task's memory doesn't grow with the reads.
4. Assigned records are counted per (gene, sample) with map-side partial sums, so
   genes holding a large share of the reads do not create a hot task.
"""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, Window, functions as F

from genetally.functions import names
from genetally.functions.cigar import aligned_blocks
from genetally.operators import annotation, matrix
from genetally.operators.alignments import (FIRST, PAIRED, RECORD_COLUMNS, REVERSE, SECOND,
                                            SECONDARY, UNMAPPED, has_bit)
from genetally.operators.sizing import DEFAULT_BROADCAST_ROWS, maybe_broadcast

# Width of the genome bins of the overlap join (bases). Reads span one or two bins.
BIN_WIDTH = 4096

# Alignment records that one task holds while it decides on them.
TASK_RECORDS = 1 << 18

STATUSES = ("assigned", "ambiguous", "no_features", "multi_mapping", "unmapped")


def genome_bins(start: F.Column, end: F.Column, width: int) -> F.Column:
    """Bins covered by [start, end]; empty when end < start."""
    first, last = F.floor(start / F.lit(width)).cast("bigint"), F.floor(end / F.lit(width)).cast("bigint")
    return F.when(end >= start, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def exon_strand(flag: F.Column) -> F.Column:
    """Strand of the exons that a read of a reverse-stranded library tells of; null for a mate of unknown order."""
    read_strand = F.when(has_bit(flag, REVERSE), F.lit("-")).otherwise(F.lit("+"))
    opposite = F.when(read_strand == "+", F.lit("-")).otherwise(F.lit("+"))
    return F.when(has_bit(flag, FIRST) | ~has_bit(flag, PAIRED), opposite).when(has_bit(flag, SECOND), read_strand)


def countable() -> F.Column:
    """Whether a record can count for a gene: mapped, primary and the read's only alignment."""
    return (~has_bit(F.col("flag"), UNMAPPED) & ~has_bit(F.col("flag"), SECONDARY)
            & (F.col("nh").isNull() | (F.col("nh") == 1)))


def binned_exons(gene_features: DataFrame, width: int = BIN_WIDTH,
                 feature_type: str = "exon", group_key: str = "gene_id") -> DataFrame:
    """Distinct exons of every gene, one row per genome bin they touch, with a gene key."""
    ex = annotation.gene_exons(gene_features, feature_type, group_key)
    return ex.select(
        F.col("gene_id"), F.xxhash64("gene_id").alias("gene_key"),
        F.col("seqname").alias("x_seqname"), F.col("strand").alias("x_strand"),
        F.col("start").alias("x_start"), F.col("end").alias("x_end"),
        F.explode(genome_bins(F.col("start"), F.col("end"), width)).alias("x_bin"))


class ExonBinStats(NamedTuple):
    """Figures of the binned annotation measured by :func:`exon_bin_stats`."""
    n_bins: int
    keys_unique: bool
    n_genes: int


def exon_bin_stats(exon_bins: DataFrame) -> ExonBinStats:
    """Rows of the exon bins, whether no two gene ids share a 64-bit gene key, and the gene count (one job)."""
    row = exon_bins.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("gene_id").alias("g"),
                        F.countDistinct("gene_key").alias("k")).first()
    return ExonBinStats(row["n"], row["g"] == row["k"], row["g"])


def record_assignments(alignments: DataFrame, gene_features: DataFrame, *, stranded: str = "none",
                       width: int = BIN_WIDTH, broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                       feature_type: str = "exon", group_key: str = "gene_id",
                       countable_only: bool = False, exon_stats: ExonBinStats | None = None,
                       with_strand: bool = False, n_records: int | None = None, dealt: int = 0) -> DataFrame:
    """One row per distinct alignment record: sample_id, status and the gene it is assigned to.

    ``stranded`` is 'none' (strand ignored) or 'reverse' (first-in-pair and unpaired
    reads on the strand opposite to the exon, second-in-pair on the same strand).
    With ``countable_only`` unmapped, secondary and multi-mapped records are dropped
    before the per-record shuffle: enough for counts, which only use assigned records.
    ``with_strand`` adds ``reverse``: whether some exon that the record overlaps lies on the
    strand that the 'reverse' rule asks for.

    The per-record decision aggregates a 64-bit key of the gene id so the
    aggregation stays hash-based; the gene id is restored by a join on that key
    afterwards. Should two gene ids of the annotation share a key, the exact
    string aggregation is used instead. ``exon_stats`` passes the result of
    :func:`exon_bin_stats` when it is known already (one annotation job saved), and
    ``n_records`` the number of rows of ``alignments`` (one scan saved). ``dealt`` tells among how
    many tasks equal records lie together already; they are dealt out anew only if a task holds too many.
    """
    flag = F.col("flag")
    recs = alignments.select(*RECORD_COLUMNS)
    if countable_only:
        recs = recs.where(countable())
    if n_records is None:
        n_records = alignments.count()
    tasks = ceil(n_records / TASK_RECORDS)
    if not dealt or tasks > dealt:
        recs = recs.repartition(max(alignments.sparkSession.sparkContext.defaultParallelism, tasks), *RECORD_COLUMNS)
    recs = recs.withColumn(
        "blocks", F.when(countable(), aligned_blocks()).otherwise(
            F.array().cast("array<struct<block_start:bigint,block_end:bigint>>")))
    if stranded == "reverse" or with_strand:
        recs = recs.withColumn("want_strand", exon_strand(flag))
    if stranded not in ("none", "reverse"):
        raise ValueError(f"unknown strandedness {stranded!r}")

    blocks = (recs.withColumn("b", F.explode_outer("blocks")).drop("blocks")
              .withColumn("b_bin", F.explode_outer(
                  genome_bins(F.col("b.block_start"), F.col("b.block_end"), width))))
    exon_bins = binned_exons(gene_features, width, feature_type, group_key)
    n_bins, hashed, _ = exon_stats or exon_bin_stats(exon_bins)
    gene_col = "gene_key" if hashed else "gene_id"
    side = maybe_broadcast(exon_bins.drop("gene_id" if hashed else "gene_key"), broadcast_rows, rows=n_bins)
    cond = ((F.col("rname") == F.col("x_seqname")) & (F.col("b_bin") == F.col("x_bin"))
            & (F.col("b.block_start") <= F.col("x_end")) & (F.col("b.block_end") >= F.col("x_start")))
    if stranded == "reverse":
        cond = cond & (F.col("want_strand") == F.col("x_strand"))
    hits = blocks.join(side, cond, "left")

    per_record = hits.groupBy(*RECORD_COLUMNS).agg(
        F.min(gene_col).alias("first_gene"), F.max(gene_col).alias("last_gene"),
        *([F.max(F.col("want_strand") == F.col("x_strand")).alias("reverse")] if with_strand else []))
    status = (F.when(has_bit(flag, UNMAPPED), "unmapped")
              .when(has_bit(flag, SECONDARY) | (F.col("nh") > 1), "multi_mapping")
              .when(F.col("first_gene").isNull(), "no_features")
              .when(F.col("first_gene") == F.col("last_gene"), "assigned")
              .otherwise("ambiguous"))
    out = per_record.select(
        names.bam_sample_id(F.col("bam_path")).alias("sample_id"), "qname", "flag",
        status.alias("status"),
        F.when(status == "assigned", F.col("first_gene")).alias(gene_col), *(["reverse"] if with_strand else []))
    return out


def strandedness(alignments: DataFrame, gene_features: DataFrame) -> DataFrame:
    """Per sample, the assigned records that obey the strand rule of a reverse-stranded library, and the kind this suggests.

    Reverse-stranded libraries have nearly all of them, forward ones nearly none, unstranded ones half.
    """
    assigned = record_assignments(alignments, gene_features, countable_only=True, with_strand=True).where(F.col("status") == "assigned")
    found = assigned.groupBy("sample_id").agg(F.count("*").alias("n"), F.count_if("reverse").alias("r"))
    reads, pct = F.coalesce("n", F.lit(0)), F.col("reverse_pct")
    return (alignment_samples(alignments).join(found, "sample_id", "left")
            .select("sample_id", reads.alias("n_reads"), F.coalesce("r", F.lit(0)).alias("n_reverse"), (F.col("r") * 100.0 / F.col("n")).alias("reverse_pct"))
            .withColumn("library", F.when(pct > 75, "reverse").when(pct < 25, "forward").when(pct.isNotNull(), "unstranded")))


def _gene_key_table(gene_features: DataFrame, feature_type: str = "exon",
                    group_key: str = "gene_id") -> DataFrame:
    ex = annotation.gene_exons(gene_features, feature_type, group_key)
    return ex.select("gene_id").distinct().withColumn("gene_key", F.xxhash64("gene_id"))


def assignment_counts(assignments: DataFrame) -> DataFrame:
    """Records per sample, status and gene (``n_records``), which gives the counts and the summary without a row per read."""
    gene = "gene_id" if "gene_id" in assignments.columns else "gene_key"
    return assignments.groupBy("sample_id", "status", gene).agg(F.count(F.lit(1)).alias("n_records"))


def _n_records(assignments: DataFrame) -> F.Column:
    return F.col("n_records") if "n_records" in assignments.columns else F.lit(1)


def assigned_counts(assignments: DataFrame, gene_features: DataFrame | None = None,
                    broadcast_rows: int = DEFAULT_BROADCAST_ROWS, n_genes: int | None = None) -> DataFrame:
    """Non-zero read counts per (gene_id, sample_id) from record assignments or their counts.

    Counts are summed per gene key first (map-side partial sums), then the small
    result is joined to the annotation's gene ids (broadcast behind a row check;
    ``n_genes`` passes the gene count when it is measured already).
    """
    assigned = assignments.where(F.col("status") == "assigned")
    if "gene_id" in assignments.columns:
        return assigned.groupBy("gene_id", "sample_id").agg(F.sum(_n_records(assignments)).alias("read_count"))
    if gene_features is None:
        raise ValueError("gene_features is needed to restore gene ids from gene keys")
    per_key = assigned.groupBy("gene_key", "sample_id").agg(F.sum(_n_records(assignments)).alias("read_count"))
    keys = maybe_broadcast(_gene_key_table(gene_features), broadcast_rows, rows=n_genes)
    return per_key.join(keys, "gene_key").select("gene_id", "sample_id", "read_count")


def assignment_summary(assignments: DataFrame) -> DataFrame:
    """Per sample, records of each of the five statuses (zeros included)."""
    per = assignments.groupBy("sample_id").agg(
        *[F.sum(F.when(F.col("status") == s, _n_records(assignments)).otherwise(0)).alias(s) for s in STATUSES])
    stack = ", ".join(f"'{s}', `{s}`" for s in STATUSES)
    return per.select("sample_id", F.expr(f"stack({len(STATUSES)}, {stack}) AS (status, n_records)"))


def alignment_samples(alignments: DataFrame) -> DataFrame:
    """Distinct sample ids of the alignment files (a one-column scan and a distinct).

    Record assignments or their counts, which name the sample of every record, serve as well.
    """
    sample = names.bam_sample_id(F.col("bam_path")) if "bam_path" in alignments.columns else F.col("sample_id")
    return alignments.select(sample.alias("sample_id")).distinct()


def sample_list(samples: DataFrame) -> list[str]:
    """Sorted sample ids of a per-sample table (bounded by the number of samples)."""
    return [r[0] for r in samples.select("sample_id").distinct().orderBy("sample_id").collect()]


def counts_wide(counts: DataFrame, genes: DataFrame, samples: list[str], n_genes: int | None = None) -> DataFrame:
    """Wide matrix: ``genes`` columns then one count column per sample, zeros filled.

    The pivot names its sample values explicitly (fixed column order); genes without any
    assigned read come from the left join. ``n_genes`` passes the gene count when it is known.
    """
    pivoted = matrix.to_wide(counts, ["gene_id"], "sample_id", "read_count", samples, n_rows=n_genes)
    wide = genes.join(pivoted, "gene_id", "left")
    return wide.select(*genes.columns,
                       *[F.coalesce(F.col(f"`{s}`"), F.lit(0)).cast("bigint").alias(s) for s in samples])


def counts_filled(counts: DataFrame, genes: DataFrame, samples: list[str], kept_only: bool = False) -> DataFrame:
    """Long (gene_id, sample_id, read_count) for every gene of ``genes`` and every sample, zeros included.

    A zero row for every gene and sample is added to the counts and both are summed, so
    the work grows in proportion to genes x samples. With ``kept_only`` only genes having
    reads in some sample are kept; one shuffle by gene serves the sum and that test.
    """
    sample_arr = F.array(*[F.lit(x) for x in samples]) if samples else F.array().cast("array<string>")
    ids = genes.select("gene_id").distinct()
    zeros = ids.select("gene_id", F.explode(sample_arr).alias("sample_id"), F.lit(0).cast("bigint").alias("read_count"))
    filled = (counts.select("gene_id", "sample_id", "read_count").unionByName(zeros).repartition("gene_id")
              .groupBy("gene_id", "sample_id").agg(F.sum("read_count").alias("read_count")))
    if not kept_only:
        return filled
    most = F.max("read_count").over(Window.partitionBy("gene_id"))
    return filled.withColumn("most", most).where("most > 0").drop("most")


def counts_long(wide: DataFrame, samples: list[str]) -> DataFrame:
    """Long (gene_id, sample_id, read_count) rows of a wide count matrix."""
    if not samples:
        return wide.select("gene_id", F.lit(None).cast("string").alias("sample_id"),
                           F.lit(None).cast("bigint").alias("read_count")).limit(0)
    return (wide.select("gene_id", *[F.col(f"`{s}`") for s in samples])
            .unpivot("gene_id", samples, "sample_id", "read_count"))
