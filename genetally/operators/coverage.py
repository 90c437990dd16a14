"""How far and how deeply the reads of each sample cover the annotated transcripts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from genetally.functions.cigar import aligned_blocks
from genetally.operators import annotation
from genetally.operators.alignments import UNMAPPED, distinct_records, has_bit
from genetally.operators.counting import BIN_WIDTH, exon_strand, genome_bins


def merged_spans(spans: DataFrame, keys: list[str], total: str | None = None) -> DataFrame:
    """Unite overlapping ``start`` to ``end`` spans (closed) that have the same ``keys``; ``total`` names a column to add up."""
    totals = [F.sum(total).alias(total)] if total else []
    order = Window.partitionBy(*keys).orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= reach, 0).otherwise(1)
    different = spans.groupBy(*keys, "start", "end").agg(*totals) if total else spans.select(*keys, "start", "end").distinct()
    return (different.withColumn("opens", opens)
            .withColumn("span", F.sum("opens").over(order))
            .groupBy(*keys, "span").agg(F.min("start").alias("start"), F.max("end").alias("end"), *totals).drop("span"))


def _bases(spans: DataFrame, keys: list[str], name: str, *others: Column) -> DataFrame:
    return spans.groupBy(*keys).agg(F.sum(F.col("end") - F.col("start") + 1).alias(name), *others)


def transcript_coverage(alignments: DataFrame, gene_features: DataFrame, width: int = BIN_WIDTH) -> DataFrame:
    """Length, covered bases and mean depth of every transcript that a sample's reads touch.

    For reverse-stranded libraries: a read counts for the exons whose strand it tells of, and for
    every transcript there. Aligned blocks meet the exons in fixed genome bins; a pair
    that shares several bins counts in the first. The depths of equal overlaps are added up before
    the shuffle, so a transcript with very many reads has no more rows than it has
    places for a block to lie. Depth and covered bases come from the same rows, so blocks and exons are joined once.
    Reads without a file belong to no sample and are left out.
    """
    exons = annotation.exons(gene_features, group_key="transcript_id").where("end >= start").drop("gene_id")
    length = _bases(merged_spans(exons, ["transcript_id", "seqname"]), ["transcript_id"], "length")
    bins = (merged_spans(exons, ["transcript_id", "seqname", "strand"])
            .withColumn("bin", F.explode(genome_bins(F.col("start"), F.col("end"), width))))
    blocks = (distinct_records(alignments).where(F.col("bam_path").isNotNull() & ~has_bit(F.col("flag"), UNMAPPED) & (F.col("cigar") != "*"))
              .select("sample_id", F.col("rname").alias("seqname"), exon_strand(F.col("flag")).alias("strand"),
                      F.explode(aligned_blocks()).alias("b"))
              .withColumn("bin", F.explode(genome_bins(F.col("b.block_start"), F.col("b.block_end"), width))))
    start, end = F.greatest("start", "b.block_start"), F.least("end", "b.block_end")
    overlaps = (blocks.join(bins, ["seqname", "strand", "bin"])
                .where((start <= end) & (F.col("bin") == F.floor(start / F.lit(width))))
                .select("sample_id", "transcript_id", "seqname", start.alias("start"), end.alias("end"), (end - start + 1).alias("depth")))
    keys = ["sample_id", "transcript_id"]
    covered = _bases(merged_spans(overlaps, [*keys, "seqname"], "depth"), keys, "covered_bases", F.sum("depth").alias("depth"))
    return (covered.join(length, "transcript_id")
            .select(*keys, "length", "covered_bases", (F.col("depth") / F.col("length")).alias("mean_depth"),
                    (F.col("covered_bases") == F.col("length")).alias("fully_covered")))


def covered_lines(coverage: DataFrame, gene_features: DataFrame) -> DataFrame:
    """Annotation lines of each sample's fully covered transcripts: ``(sample_id, value)``."""
    columns = ["seqname", "source", "feature", "start", "end", "score", "strand", "frame", "attributes"]
    lines = gene_features.select(annotation.gtf.transcript_id(F.col("attributes")).alias("transcript_id"),
                                 F.concat_ws("\t", *columns).alias("value")).where(F.col("transcript_id").isNotNull())
    return coverage.where("fully_covered").select("sample_id", "transcript_id").join(lines, "transcript_id").select("sample_id", "value")
