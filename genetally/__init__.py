"""genetally: bulk RNA-seq expression analytics as Spark jobs.

Alignments, raw read records, trimmer logs, gene annotation, per-sample
transcript quantifications, sample sheets and gene sets come in as Spark
DataFrames; read counts by exon overlap, quality-control tables, TPM/FPKM,
size factors, differential-expression tests, enrichment scores and sample
embeddings come out, as long tables for SQL and wide tables for export.
"""

__version__ = "0.1.0"
