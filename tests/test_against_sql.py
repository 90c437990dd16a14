"""Every job with an exactly stated result against its plain-SQL statement (DuckDB).

Run on the smallest generated tables and on the 'odd' copy that carries nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

import oracle
from genetally.plans import counts, plain_sql, steps, targets
from genetally.streaming import jobs as streaming

CASES = {
    "alignment_filter_sort": (steps.alignment_filter_sort, plain_sql.ALIGNMENT_FILTER_SORT),
    "mapping_rate": (steps.mapping_rate, plain_sql.MAPPING_RATE),
    "cigar_blocks": (steps.cigar_blocks, plain_sql.CIGAR_BLOCKS),
    "gene_lengths": (steps.gene_lengths, plain_sql.GENE_LENGTHS),
    "exon_merge": (steps.exon_merge, plain_sql.EXON_MERGE),
    "exon_lists": (steps.exon_lists, plain_sql.EXON_LISTS),
    "splice_junctions": (steps.splice_junctions, plain_sql.SPLICE_JUNCTIONS),
    "gene_labels": (steps.gene_labels, plain_sql.GENE_LABELS),
    "organism_detect": (steps.organism_detect, plain_sql.ORGANISM_DETECT),
    "sample_groups": (steps.sample_groups, plain_sql.SAMPLE_GROUPS),
    "duplicate_gene_check": (steps.duplicate_gene_check, plain_sql.DUPLICATE_GENE_CHECK),
    "gene_feature_counts": (counts.gene_feature_counts, plain_sql.GENE_FEATURE_COUNTS),
    "stranded_gene_counts": (counts.stranded_gene_counts, plain_sql.STRANDED_GENE_COUNTS),
    "assignment_summary": (counts.assignment_summary, plain_sql.ASSIGNMENT_SUMMARY),
    "library_size": (counts.library_size, plain_sql.LIBRARY_SIZE),
    "count_postprocess": (counts.count_postprocess, plain_sql.COUNT_POSTPROCESS),
    "tpm_matrix": (counts.tpm_matrix, plain_sql.TPM_MATRIX),
    "fpkm_from_counts": (counts.fpkm_from_counts, plain_sql.FPKM_FROM_COUNTS),
    "sample_mismatch_check": (steps.sample_mismatch_check, plain_sql.SAMPLE_MISMATCH_CHECK),
    "fastq_sample_discovery": (steps.fastq_sample_discovery, plain_sql.FASTQ_SAMPLE_DISCOVERY),
    "comparison_cells": (steps.comparison_cells, plain_sql.COMPARISON_CELLS),
    "read_quality_filter": (steps.read_quality_filter, plain_sql.READ_QUALITY_FILTER),
    "read_qc_summary": (steps.read_qc_summary, plain_sql.READ_QC_SUMMARY),
    "read_length_distribution": (steps.read_length_distribution, plain_sql.READ_LENGTH_DISTRIBUTION),
    "per_cycle_quality": (steps.per_cycle_quality, plain_sql.PER_CYCLE_QUALITY),
    "gc_content": (steps.gc_content, plain_sql.GC_CONTENT),
    "duplication_level": (steps.duplication_level, plain_sql.DUPLICATION_LEVEL),
    "frequent_sequences": (steps.frequent_sequences, plain_sql.FREQUENT_SEQUENCES),
    "read_quality_report": (steps.read_quality_report, plain_sql.READ_QUALITY_REPORT),
    "fastq_pair_check": (steps.fastq_pair_check, plain_sql.FASTQ_PAIR_CHECK),
    "qc_log_table": (steps.qc_log_table, plain_sql.QC_LOG_TABLE),
    "qc_value_parse": (steps.qc_value_parse, plain_sql.QC_VALUE_PARSE),
    "gtf_attributes": (steps.gtf_attributes, plain_sql.GTF_ATTRIBUTES),
    "fpkm_merge_transcripts": (steps.fpkm_merge_transcripts, plain_sql.FPKM_MERGE_TRANSCRIPTS),
    "fpkm_merge_genes": (steps.fpkm_merge_genes, plain_sql.FPKM_MERGE_GENES),
    "gene_set_parse": (steps.gene_set_parse, plain_sql.GENE_SET_PARSE),
    "gene_set_sizes": (steps.gene_set_sizes, plain_sql.GENE_SET_SIZES),
    "manifest_upsert": (streaming.manifest_upsert, plain_sql.MANIFEST_UPSERT),
    "size_factors": (steps.size_factors, plain_sql.SIZE_FACTORS),
    "normalized_counts": (steps.normalized_counts, plain_sql.NORMALIZED_COUNTS),
    "qc_rollup": (targets.qc_rollup, plain_sql.QC_ROLLUP),
    "count_run": (targets.count_run, plain_sql.COUNT_RUN),
    "full_run": (targets.full_run, plain_sql.FULL_RUN),
    "streaming_gene_counts": (streaming.streaming_gene_counts, plain_sql.STREAMING_GENE_COUNTS),
    "streaming_qc_ingest": (streaming.streaming_qc_ingest, plain_sql.STREAMING_QC_INGEST),
    "junction_reads": (steps.junction_reads, plain_sql.JUNCTION_READS),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, dataset, name):
    job, sql = CASES[name]
    folder = f"{data_root}/{dataset}"
    only_spark, only_sql = oracle.diff(job(spark, folder), folder, sql)
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])
