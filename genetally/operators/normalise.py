"""Scopes (all samples, each comparison), median-of-ratios size factors, normalised counts, VST."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

ALL_SCOPE = "all"


def scope_members(samples: DataFrame, cells: DataFrame) -> DataFrame:
    """(scope, sample_id): every sample in scope 'all', plus each comparison's samples."""
    everyone = samples.select(F.lit(ALL_SCOPE).alias("scope"), "sample_id").distinct()
    per_comp = cells.select(F.col("comparison_id").alias("scope"), "sample_id").distinct()
    return everyone.unionByName(per_comp)


def scoped_counts(long: DataFrame, members: DataFrame) -> DataFrame:
    """Counts of each scope's samples: (scope, gene_id, sample_id, read_count).

    ``members`` is one row per (scope, sample); being sheet-sized, AQE turns this into a
    broadcast join once its runtime size is known.
    """
    return long.join(members, "sample_id").select("scope", "gene_id", "sample_id", "read_count")


def size_factors(scoped: DataFrame, members: DataFrame) -> DataFrame:
    """Median-of-ratios size factor of every (scope, sample).

    Genes with a positive count in every scope sample are used; g = mean log count;
    factor = exp(median over used genes of (log count - g)). No used gene: null.
    """
    n_scope = members.groupBy("scope").agg(F.count(F.lit(1)).alias("n_scope"))
    w = Window.partitionBy("scope", "gene_id")
    ranked = (scoped.join(n_scope, "scope")
              .withColumn("n_pos", F.count_if(F.col("read_count") > 0).over(w))
              .where(F.col("n_pos") == F.col("n_scope"))
              .withColumn("lc", F.log(F.col("read_count").cast("double")))
              .withColumn("g", F.avg("lc").over(w)))
    per = ranked.groupBy("scope", "sample_id").agg(
        F.exp(F.median(F.col("lc") - F.col("g"))).alias("size_factor"),
        F.count(F.lit(1)).alias("n_genes_used"))
    return (members.join(per, ["scope", "sample_id"], "left")
            .select("scope", "sample_id", "size_factor",
                    F.coalesce("n_genes_used", F.lit(0)).cast("bigint").alias("n_genes_used")))


def model_factors(scoped: DataFrame, members: DataFrame) -> DataFrame:
    """Size factors for the models: never null, also where no gene has reads in every sample.

    Such scopes compare each sample's positive counts with the gene's geometric mean, in which zeros
    weigh as ones, and scale the factors to a product of 1. A sample without reads gets factor 1.
    """
    exact = size_factors(scoped, members).select("scope", "sample_id", "size_factor")
    sparse = exact.where(F.col("size_factor").isNull()).groupBy("scope").agg(F.count(F.lit(1)).alias("n_scope"))
    logs = scoped.where(F.col("read_count") > 0).join(sparse, "scope").withColumn("lc", F.log(F.col("read_count").cast("double")))
    mean = F.sum("lc").over(Window.partitionBy("scope", "gene_id")) / F.col("n_scope")
    per = logs.withColumn("ratio", F.col("lc") - mean).groupBy("scope", "sample_id").agg(F.median("ratio").alias("ratio"))
    fallback = per.select("scope", "sample_id", F.exp(F.col("ratio") - F.avg("ratio").over(Window.partitionBy("scope"))).alias("fallback"))
    return exact.join(fallback, ["scope", "sample_id"], "left").select(
        "scope", "sample_id", F.coalesce("size_factor", "fallback", F.lit(1.0)).alias("size_factor"))


def normalized_counts(scoped: DataFrame, factors: DataFrame) -> DataFrame:
    """Counts over size factors, with per (scope, gene) mean and sample variance."""
    w = Window.partitionBy("scope", "gene_id")
    joined = scoped.join(factors.select("scope", "sample_id", "size_factor"),
                         ["scope", "sample_id"])
    norm = joined.withColumn("norm_count", F.try_divide(F.col("read_count").cast("double"),
                                                        F.col("size_factor")))
    return norm.select("scope", "gene_id", "sample_id", "read_count", "size_factor", "norm_count",
                       F.avg("norm_count").over(w).alias("base_mean"),
                       F.var_samp("norm_count").over(w).alias("base_var"))


def vst_expr(q: F.Column, asympt: F.Column, extra: F.Column) -> F.Column:
    """Closed-form variance-stabilising transform for dispersion(mu) = asympt + extra / mu.

    log2 of (1 + extra + 2 a q + 2 sqrt(a q (1 + extra + a q))) / (4 a); with a
    non-positive asymptotic dispersion the transform falls back to log2(q + 1).
    """
    a = asympt
    inner = (F.lit(1.0) + extra + F.lit(2.0) * a * q
             + F.lit(2.0) * F.sqrt(a * q * (F.lit(1.0) + extra + a * q)))
    return F.when(a > 0, F.log2(inner / (F.lit(4.0) * a))).otherwise(F.log2(q + F.lit(1.0)))
