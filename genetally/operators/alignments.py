"""Alignment records: de-duplication, sample ids, filtering, blocks, mapping rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from genetally.functions import names
from genetally.functions.cigar import aligned_blocks, skipped_regions

# SAM flag bits used by the workflow.
PAIRED, PROPER, UNMAPPED, MATE_UNMAPPED = 1, 2, 4, 8
REVERSE, MATE_REVERSE, FIRST, SECOND, SECONDARY = 16, 32, 64, 128, 256

RECORD_COLUMNS = ("bam_path", "qname", "flag", "rname", "pos", "mapq", "cigar", "nh")


def has_bit(flag: Column, bit: int) -> Column:
    return (flag.bitwiseAND(bit)) != 0


def distinct_records(alignments: DataFrame) -> DataFrame:
    """Alignment records with identical repeats counted once, plus ``sample_id``."""
    return (alignments.select(*RECORD_COLUMNS).distinct()
            .withColumn("sample_id", names.bam_sample_id(F.col("bam_path"))))


def aligned_records(alignments: DataFrame) -> DataFrame:
    """Distinct records without the unmapped bit, all columns kept (secondaries stay)."""
    return (distinct_records(alignments)
            .where(~has_bit(F.col("flag"), UNMAPPED))
            .select("sample_id", "qname", "flag", "rname", "pos", "mapq", "cigar", "nh"))


def cigar_blocks(alignments: DataFrame) -> DataFrame:
    """One row per reference block of every aligned record's CIGAR."""
    recs = distinct_records(alignments).where(
        ~has_bit(F.col("flag"), UNMAPPED) & (F.col("cigar") != "*"))
    return (recs.select("sample_id", "qname", "flag", "rname",
                        F.posexplode(aligned_blocks()).alias("i", "b"))
            .select("sample_id", "qname", "flag", "rname",
                    (F.col("i") + 1).cast("int").alias("block_no"),
                    F.col("b.block_start").alias("block_start"),
                    F.col("b.block_end").alias("block_end")))


def mapping_rate(alignments: DataFrame) -> DataFrame:
    """Per sample: primary records, mapped, unique, multi and the mapped share."""
    recs = distinct_records(alignments).where(~has_bit(F.col("flag"), SECONDARY))
    mapped = ~has_bit(F.col("flag"), UNMAPPED)
    agg = recs.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(mapped).alias("mapped"),
        F.count_if(mapped & (F.col("nh").isNull() | (F.col("nh") == 1))).alias("unique"),
        F.count_if(mapped & (F.col("nh") > 1)).alias("multi"))
    return agg.withColumn("mapped_pct", F.try_divide(F.col("mapped") * 100.0, F.col("total_records")))


def sample_groups(alignments: DataFrame) -> DataFrame:
    """Per alignment file: cleaned sample id (replicate tag removed) and its group name."""
    paths = alignments.select("bam_path").distinct()
    sid = names.strip_replicate_tag(names.bam_sample_id(F.col("bam_path")))
    return paths.select("bam_path", sid.alias("sample_id")).withColumn(
        "group_name", names.group_name(F.col("sample_id")))


def sorted_by_position(aligned: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Range-partition on (sample, rname, pos) and sort inside partitions.

    Range partitioning splits a sample that holds a large share of the records
    across many tasks; the part files of a sample, in partition order, form one
    position-sorted output.
    """
    keys = ["sample_id", "rname", "pos"]
    ranged = (aligned.repartitionByRange(n_partitions, *keys) if n_partitions
              else aligned.repartitionByRange(*keys))
    return ranged.sortWithinPartitions(*keys)


def junction_reads(alignments: DataFrame, annotated: DataFrame) -> DataFrame:
    """Per sample and intron spanned by spliced reads: supporting reads and whether it is annotated.

    Distinct records that count (mapped, primary, unique: nh null or 1) contribute one
    read per N op of their CIGAR. Counting is a partial-aggregated grouping by
    (sample, seqname, intron); ``annotated`` holds the annotation's introns
    (seqname, intron_start, intron_end) and is joined on those keys.
    """
    flag = F.col("flag")
    recs = distinct_records(alignments).where(
        ~has_bit(flag, UNMAPPED) & ~has_bit(flag, SECONDARY) & (F.col("nh").isNull() | (F.col("nh") == 1))
        & F.col("cigar").contains("N"))
    gaps = recs.select("sample_id", F.col("rname").alias("seqname"), F.explode(skipped_regions()).alias("g"))
    counts = gaps.groupBy("sample_id", "seqname", F.col("g.intron_start").alias("intron_start"),
                          F.col("g.intron_end").alias("intron_end")).agg(F.count(F.lit(1)).alias("n_reads"))
    known = (annotated.select("seqname", "intron_start", "intron_end").distinct()
             .withColumn("annotated", F.lit(True)))
    return (counts.join(known, ["seqname", "intron_start", "intron_end"], "left")
            .select("sample_id", "seqname", "intron_start", "intron_end", "n_reads",
                    F.coalesce("annotated", F.lit(False)).alias("annotated")))
