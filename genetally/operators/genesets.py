"""Gene-set files (one tab-separated line per set): members and sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from genetally.functions import gtf

MIN_SET_SIZE, MAX_SET_SIZE = 15, 500


def parse_sets(gene_set_lines: DataFrame) -> DataFrame:
    """One row per (collection, set_name, symbol); a set named twice pools its members."""
    fields = gene_set_lines.select("collection", "line_no", F.split("line", "\t", -1).alias("f"))
    sets = fields.where(F.size("f") >= 3).select(
        "collection", "line_no", F.col("f")[0].alias("set_name"), F.col("f")[1].alias("url"),
        F.explode(F.slice("f", 3, 1 << 30)).alias("symbol"))
    sets = sets.where(F.col("symbol") != "")
    return (sets.groupBy("collection", "set_name", "symbol")
            .agg(F.min_by("url", "line_no").alias("url")))


def named_universe(gene_features: DataFrame) -> DataFrame:
    """Distinct gene_name attribute values of the annotation."""
    return (gene_features.select(gtf.attr(F.col("attributes"), "gene_name").alias("symbol"))
            .where(F.col("symbol").isNotNull()).distinct())


def set_sizes(gene_set_lines: DataFrame, gene_features: DataFrame,
              min_size: int = MIN_SET_SIZE, max_size: int = MAX_SET_SIZE) -> DataFrame:
    """Listed members, members in the annotation's named genes, and the size-window flag."""
    members = parse_sets(gene_set_lines)
    universe = named_universe(gene_features).withColumn("known", F.lit(1))
    sizes = (members.join(universe, "symbol", "left")
             .groupBy("collection", "set_name")
             .agg(F.count(F.lit(1)).alias("n_listed"), F.count("known").alias("n_in_universe")))
    return sizes.withColumn("in_window", F.col("n_in_universe").between(min_size, max_size))
