"""Gene annotation: exons, gene lists, lengths, islands, splice junctions, names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from genetally.functions import gtf

HUMAN = "hsapiens_gene_ensembl"
MOUSE = "mmusculus_gene_ensembl"


def exons(gene_features: DataFrame, feature_type: str = "exon", group_key: str = "gene_id") -> DataFrame:
    """Exon rows of the annotation: seqname, start, end, strand, gene_id, transcript_id."""
    return (gene_features
            .where(F.col("feature") == feature_type)
            .select("seqname", "start", "end", "strand",
                    gtf.attr(F.col("attributes"), group_key).alias("gene_id"),
                    gtf.transcript_id(F.col("attributes")).alias("transcript_id"))
            .where(F.col("gene_id").isNotNull()))


def gene_exons(gene_features: DataFrame, feature_type: str = "exon", group_key: str = "gene_id") -> DataFrame:
    """Distinct (gene_id, seqname, start, end, strand) intervals used for read assignment."""
    return exons(gene_features, feature_type, group_key).select(
        "gene_id", "seqname", "start", "end", "strand").distinct()


def exon_lists(gene_features: DataFrame) -> DataFrame:
    """Per gene the ';'-joined seqname, start, end and strand lists of its distinct exons."""
    per_gene = (gene_exons(gene_features)
                .groupBy("gene_id")
                .agg(F.array_sort(F.collect_set(F.struct("seqname", "start", "end", "strand"))).alias("x")))
    return per_gene.select(
        "gene_id",
        F.array_join(F.transform("x", lambda e: e["seqname"]), ";").alias("chr_list"),
        F.array_join(F.transform("x", lambda e: e["start"].cast("string")), ";").alias("start_list"),
        F.array_join(F.transform("x", lambda e: e["end"].cast("string")), ";").alias("end_list"),
        F.array_join(F.transform("x", lambda e: e["strand"]), ";").alias("strand_list"),
    )


def exon_islands(gene_features: DataFrame) -> DataFrame:
    """Merge each gene's exons sharing at least one base (directly or by chain) into islands.

    Gaps-and-islands over the distinct intervals of a gene (each with its number of
    exon rows), ordered by (start, end) so the order has no ties: carry the running
    maximum end of the previous intervals; an interval starting after it opens a
    new island. Touching exons (end + 1 = next start) stay apart. Windows are
    partitioned by gene and seqname.
    """
    ex = (exons(gene_features).groupBy("gene_id", "seqname", "start", "end")
          .agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("gene_id", "seqname").orderBy("start", "end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    flagged = (ex.withColumn("reach", F.max("end").over(before))
                 .withColumn("opens", F.when(F.col("reach").isNull() | (F.col("start") > F.col("reach")), 1)
                             .otherwise(0))
                 .withColumn("island", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (flagged.groupBy("gene_id", "seqname", "island")
            .agg(F.min("start").alias("island_start"), F.max("end").alias("island_end"),
                 F.sum("n").alias("n_exons"))
            .drop("island"))


def gene_lengths(gene_features: DataFrame) -> DataFrame:
    """Gene length = distinct (seqname, position) bases covered by the gene's exons."""
    islands = exon_islands(gene_features)
    length = islands.groupBy("gene_id").agg(
        F.sum(F.col("island_end") - F.col("island_start") + 1).alias("length"))
    n_exons = (exons(gene_features).select("gene_id", "seqname", "start", "end").distinct()
               .groupBy("gene_id").agg(F.count(F.lit(1)).alias("n_exons")))
    return length.join(n_exons, "gene_id")


def splice_junctions(gene_features: DataFrame) -> DataFrame:
    """Introns between consecutive exons (by start) of each annotated transcript."""
    ex = (exons(gene_features).where(F.col("transcript_id").isNotNull())
          .select("transcript_id", "seqname", "strand", "start", "end"))
    w = Window.partitionBy("transcript_id").orderBy("start", "end")
    pairs = ex.withColumn("next_start", F.lead("start").over(w))
    introns = (pairs.where(F.col("next_start") > F.col("end") + 1)
               .select("transcript_id", "seqname", "strand",
                       (F.col("end") + 1).alias("intron_start"),
                       (F.col("next_start") - 1).alias("intron_end")))
    return (introns.groupBy("seqname", "intron_start", "intron_end", "strand")
            .agg(F.countDistinct("transcript_id").alias("n_transcripts")))


def gene_names(gene_symbols: DataFrame, organism: str = HUMAN) -> DataFrame:
    """Per gene id of ``organism``: least non-null name (byte order) and number of distinct names."""
    return (gene_symbols.where(F.col("organism") == organism)
            .groupBy(F.col("gene_stable_id").alias("gene_id"))
            .agg(F.min("gene_name").alias("symbol"), F.countDistinct("gene_name").alias("n_names")))


def annotated_gene_ids(gene_features: DataFrame) -> DataFrame:
    """Distinct gene_id attribute values over all annotation rows."""
    return (gene_features.select(gtf.gene_id(F.col("attributes")).alias("gene_id"))
            .where(F.col("gene_id").isNotNull()).distinct())


def gene_labels(gene_features: DataFrame, gene_symbols: DataFrame, organism: str = HUMAN) -> DataFrame:
    """One display label per annotated gene: first symbol, else the gene id."""
    names = gene_names(gene_symbols, organism)
    return (annotated_gene_ids(gene_features).join(names, "gene_id", "left")
            .select("gene_id", "symbol", F.coalesce("symbol", "gene_id").alias("label"),
                    F.coalesce("n_names", F.lit(0)).cast("bigint").alias("n_names")))


def duplicate_genes(gene_symbols: DataFrame, organism: str = HUMAN) -> DataFrame:
    """Gene ids that would give several matrix rows: repeated dictionary rows or several names."""
    return (gene_symbols.where(F.col("organism") == organism)
            .groupBy("gene_stable_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("gene_name").alias("n_names"))
            .where(F.col("n_rows") > 1))


def organism_of(gene_id: F.Column) -> F.Column:
    """Organism label from the id prefix: ENSMUSG mouse, ENSG human, else unknown."""
    return (F.when(gene_id.startswith("ENSMUSG"), "mouse")
            .when(gene_id.startswith("ENSG"), "human").otherwise("unknown"))


def organism_counts(gene_symbols: DataFrame) -> DataFrame:
    """Per organism label: distinct ids and ids whose dictionary rows name another organism."""
    per_id = (gene_symbols.select("gene_stable_id", "organism")
              .withColumn("label", organism_of(F.col("gene_stable_id")))
              .withColumn("bad", F.when(F.col("label") == "human", F.col("organism") != HUMAN)
                          .when(F.col("label") == "mouse", F.col("organism") != MOUSE)
                          .otherwise(F.lit(False)))
              .groupBy("gene_stable_id", "label").agg(F.max(F.col("bad").cast("int")).alias("bad")))
    return (per_id.groupBy(F.col("label").alias("organism"))
            .agg(F.count(F.lit(1)).alias("n_ids"), F.sum("bad").cast("bigint").alias("n_mismatch")))
