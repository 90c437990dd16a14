"""Expression-analysis jobs: dispersions, tests, transformed values, tables behind the plots.

:class:`ExpressionModel` builds, for one data folder, the chain counts -> published
counts -> scopes (all samples, each comparison) -> size factors -> dispersions ->
tests. Model tables that feed several outputs are written once under a work
folder and read back (lineage cut, reuse across outputs).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

import numpy as np

from genetally.operators import annotation, clustering, de, design, embedding, genesets, gsea, matrix, normalise
from genetally.plans import counts as count_jobs
from genetally.session import work_dir
from genetally.sources.tables import Tables

# Thresholds of the result tables.
HIT_P, HIT_LFC = 0.05, 0.7
STRICT_PADJ, STRICT_LFC = 0.05, 1.0
VOLCANO_P, VOLCANO_LFC = 1e-13, 2.0
TOP_GENES = 30


class ExpressionModel:
    """Lazily built model tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str, out_dir: str | None = None):
        self.spark = spark
        self.tables = Tables(spark, folder)
        self.out = out_dir or work_dir(spark, "model")

    def _persist(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.out}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def counts(self) -> count_jobs.CountResult:
        return count_jobs.count_reads(self.tables, persist_dir=f"{self.out}/counting")

    @cached_property
    def published(self) -> DataFrame:
        """Counts of genes with reads somewhere: the matrix the enrichment step reads."""
        return self._persist(self.counts.kept, "published_counts")

    @cached_property
    def cells(self) -> DataFrame:
        samples = self.counts.summary.select("sample_id").distinct()
        return design.comparison_cells(self.tables.contrasts, self.tables.seq_samples, samples)

    @cached_property
    def members(self) -> DataFrame:
        samples = self.counts.summary.select("sample_id").distinct()
        return normalise.scope_members(samples, self.cells)

    @cached_property
    def norm(self) -> DataFrame:
        scoped = normalise.scoped_counts(self.published, self.members)
        factors = normalise.model_factors(scoped, self.members)
        return self._persist(normalise.normalized_counts(scoped, factors), "normalized")

    @cached_property
    def de_design(self) -> DataFrame:
        """(scope, sample_id, grp): control 0, treated 1, for comparisons with both sides."""
        c = self.cells.select(F.col("comparison_id").alias("scope"), "sample_id",
                              F.when(F.col("side") == "treat", 1).otherwise(0).alias("grp"))
        clean = c.groupBy("scope", "sample_id").agg(F.count(F.lit(1)).alias("n"), F.max("grp").alias("grp"))
        clean = clean.where(F.col("n") == 1).drop("n")
        both = clean.groupBy("scope").agg(F.countDistinct("grp").alias("k")).where(F.col("k") == 2)
        return clean.join(both.select("scope"), "scope")

    @cached_property
    def blind_design(self) -> DataFrame:
        """(scope, sample_id, 0) for every scope: the intercept-only layout of the transform."""
        return self.members.select("scope", "sample_id", F.lit(0).alias("grp"))

    def _dispersions(self, layout: DataFrame, name: str):
        rows = de.gene_rows(self.norm, layout)
        genewise = self._persist(de.genewise_dispersions(rows), f"{name}_genewise")
        trend = de.dispersion_trend(genewise)
        trend = self._persist(trend, f"{name}_trend")
        return rows, genewise, trend

    @cached_property
    def de_parts(self):
        rows, genewise, trend = self._dispersions(self.de_design, "de")
        prior = de.prior_variance(genewise, trend)
        tested = self._persist(de.shrink_and_test(rows, genewise, trend, prior), "de_tested")
        return genewise, trend, tested

    @cached_property
    def results(self) -> DataFrame:
        """Per comparison and gene: base mean, log2 fold change, SE, Wald stat, p, BH padj."""
        _, _, tested = self.de_parts
        adj = de.bh_adjust(tested)
        return self._persist(adj.withColumnRenamed("scope", "comparison_id"), "de_results")

    @cached_property
    def blind_trend(self) -> DataFrame:
        return self._dispersions(self.blind_design, "blind")[2]

    @cached_property
    def vst(self) -> DataFrame:
        """Variance-stabilised values per (scope, gene, sample) with the scope's blind trend."""
        v = self.norm.join(self.blind_trend.select("scope", "a0", "a1"), "scope", "left")
        return self._persist(v.select(
            "scope", "gene_id", "sample_id", "norm_count",
            normalise.vst_expr(F.col("norm_count"), F.coalesce("a0", F.lit(0.0)),
                               F.coalesce("a1", F.lit(0.0))).alias("vst")), "vst")

    @cached_property
    def first_symbol(self) -> DataFrame:
        return annotation.gene_names(self.tables.gene_symbols).select("gene_id", "symbol")


def _model(spark: SparkSession, folder: str) -> ExpressionModel:
    return ExpressionModel(spark, folder)


def de_results(spark: SparkSession, folder: str) -> DataFrame:
    """Wald test results of every comparison, with BH-adjusted p-values."""
    return _model(spark, folder).results.select(
        "comparison_id", "gene_id", "base_mean", "log2_fold_change", "lfc_se", "stat", "pvalue", "padj")


def bh_adjust(spark: SparkSession, folder: str) -> DataFrame:
    """BH-adjusted p-values per comparison over the model's p-values."""
    return _model(spark, folder).results.select("comparison_id", "gene_id", "pvalue", "padj")


def dispersion_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Method-of-moments dispersion per comparison and gene."""
    genewise, _, _ = _model(spark, folder).de_parts
    return genewise.select(F.col("scope").alias("comparison_id"), "gene_id", "base_mean", "base_var",
                           "disp_moments")


def dispersion_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Parametric dispersion trend a0 + a1 / mean per comparison."""
    _, trend, _ = _model(spark, folder).de_parts
    return trend.select(F.col("scope").alias("comparison_id"), F.col("a0").alias("asympt_disp"),
                        F.col("a1").alias("extra_pois"), "n_genes")


def dispersion_map(spark: SparkSession, folder: str) -> DataFrame:
    """Gene-wise ML, trend, MAP and final dispersions per comparison and gene."""
    _, _, tested = _model(spark, folder).de_parts
    return tested.select(F.col("scope").alias("comparison_id"), "gene_id", "base_mean", "disp_gene",
                         "disp_trend", "disp_map", "dispersion", "prior_var")


def independent_filtering(spark: SparkSession, folder: str) -> DataFrame:
    """Base-mean filter maximising discoveries at 0.1; filtered genes get null padj."""
    res = _model(spark, folder).results.withColumnRenamed("comparison_id", "scope")
    out = de.independent_filter(res)
    return out.select(F.col("scope").alias("comparison_id"), "gene_id", "base_mean", "pvalue", "padj",
                      "padj_filtered", "filtered", "theta", "cutoff", "rejections")


def vst(spark: SparkSession, folder: str) -> DataFrame:
    """Variance-stabilised expression per gene and sample, globally and per comparison."""
    return _model(spark, folder).vst


def wide_count_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Published counts exported wide: gene id, gene name, one column per sample in sheet order."""
    t = Tables(spark, folder)
    res = count_jobs.count_reads(t)
    pub = count_jobs.published_counts(t, res)
    wide = matrix.to_wide(pub, ["gene_id", "gene_name"], "sample_id", "read_count", res.samples)
    out = out_dir or work_dir(spark, "wide_counts")
    wide.write.mode("overwrite").option("sep", "\t").option("header", True).csv(out)
    return wide


def de_significant_table(spark: SparkSession, folder: str, out_dir: str | None = None,
                         model: ExpressionModel | None = None) -> DataFrame:
    """Genes with p < 0.05 and |log2FC| > 0.7 per comparison, with counts and first symbol."""
    m = model or _model(spark, folder)
    sig = m.results.where((F.col("pvalue") < HIT_P) & (F.abs("log2_fold_change") > HIT_LFC))
    cells = m.cells.select("comparison_id", "sample_id", "side")
    joined = (sig.join(m.first_symbol, "gene_id", "left")
              .join(cells, "comparison_id")
              .join(m.published, ["gene_id", "sample_id"]))
    out = joined.select("comparison_id", "gene_id", "symbol", "base_mean", "log2_fold_change", "lfc_se",
                        "stat", "pvalue", "padj", "side", "sample_id", "read_count")
    path = out_dir or work_dir(spark, "significant")
    out.write.mode("overwrite").partitionBy("comparison_id").parquet(path)
    return spark.read.parquet(path)


def volcano_table(spark: SparkSession, folder: str, model: ExpressionModel | None = None) -> DataFrame:
    """Direction labels, volcano classes and labels of the 30 best genes per comparison."""
    m = model or _model(spark, folder)
    res = m.results.join(m.first_symbol, "gene_id", "left").withColumn(
        "symbol", F.coalesce("symbol", "gene_id"))
    lfc, p, padj = F.col("log2_fold_change"), F.col("pvalue"), F.col("padj")
    direction = (F.when((lfc > STRICT_LFC) & (padj < STRICT_PADJ), "Up")
                 .when((lfc < -STRICT_LFC) & (padj < STRICT_PADJ), "Down").otherwise("No Significant"))
    big_p, big_fc = p < VOLCANO_P, F.abs(lfc) > VOLCANO_LFC
    vclass = (F.when(big_p & big_fc, "p-value and log2 FC").when(big_p, "p-value")
              .when(big_fc, "log2 FC").otherwise("NS"))
    w = Window.partitionBy("comparison_id").orderBy(F.col("padj").asc_nulls_last(), "gene_id")
    ranked = res.withColumn("rank", F.row_number().over(w))
    return ranked.select("comparison_id", "gene_id", "symbol", "log2_fold_change", "pvalue", "padj",
                         direction.alias("direction"), vclass.alias("volcano_class"), "rank",
                         F.when((F.col("rank") <= TOP_GENES) & padj.isNotNull(), F.col("symbol"))
                         .otherwise(F.lit("")).alias("label"))


def top_genes_heatmap(spark: SparkSession, folder: str, n: int = TOP_GENES,
                      model: ExpressionModel | None = None) -> DataFrame:
    """The n genes of smallest padj per comparison with clipped row z-scores of VST values."""
    m = model or _model(spark, folder)
    w = Window.partitionBy("comparison_id").orderBy(F.col("padj").asc_nulls_last(), "gene_id")
    top = (m.results.where(F.col("padj").isNotNull()).withColumn("rank", F.row_number().over(w))
           .where(F.col("rank") <= n).select("comparison_id", "gene_id", "rank", "padj"))
    v = m.vst.withColumnRenamed("scope", "comparison_id").join(top, ["comparison_id", "gene_id"])
    g = Window.partitionBy("comparison_id", "gene_id")
    z = F.try_divide(F.col("vst") - F.avg("vst").over(g), F.stddev_samp("vst").over(g))
    zc = F.greatest(F.lit(-2.0), F.least(F.lit(2.0), z))
    return (v.withColumn("z", zc)
            .select("comparison_id", "gene_id", "rank", "padj", "sample_id", "vst", "z",
                    F.least(F.lit(254), F.floor((F.col("z") + 2.0) / 4.0 * 254).cast("int") + 1).alias("colour_bin")))


def heatmap_clustering(spark: SparkSession, folder: str, n: int = TOP_GENES) -> DataFrame:
    """Similarity order and trees of the n best strict hits of every comparison, and of its samples."""
    m = _model(spark, folder)
    hits = m.results.where((F.col("padj") < STRICT_PADJ) & (F.abs("log2_fold_change") > STRICT_LFC))
    w = Window.partitionBy("comparison_id").orderBy("padj", "gene_id")
    top = hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return clustering.heatmap_trees(m.vst.withColumnRenamed("scope", "comparison_id"), top)


# ---- embeddings -------------------------------------------------------------------------

def _gram_of(values: DataFrame):
    vec = embedding.gene_vectors(values)
    return embedding.gram(vec), embedding.sample_index(vec)


def sample_pca(spark: SparkSession, folder: str, components: tuple[int, int] = (1, 2),
               model: ExpressionModel | None = None) -> DataFrame:
    """PCA scores and percent variance of samples, globally and per comparison."""
    m = model or _model(spark, folder)
    vectors = m._persist(embedding.gene_vectors(m.vst), "gene_vectors")
    scores = embedding.principal_components(vectors, components)
    sheet = design.clean_sheet(m.tables.seq_samples)
    return scores.join(sheet, "sample_id", "left")


def pca_top_variable(spark: SparkSession, folder: str, ntop: int = 500) -> DataFrame:
    """PCA of samples on the ntop most variable transformed genes (all samples)."""
    m = _model(spark, folder)
    allv = m.vst.where(F.col("scope") == normalise.ALL_SCOPE)
    var = allv.groupBy("gene_id").agg(F.var_samp("vst").alias("v"))
    top = var.orderBy(F.col("v").desc(), "gene_id").limit(ntop).select("gene_id")
    vectors = m._persist(embedding.gene_vectors(allv.join(top, "gene_id")), "top_gene_vectors")
    scores = embedding.principal_components(vectors)
    sheet = design.clean_sheet(m.tables.seq_samples)
    return scores.join(sheet, "sample_id", "left")


def sample_knn(spark: SparkSession, folder: str, k: int = embedding.DEFAULT_NEIGHBOURS) -> DataFrame:
    """The k nearest samples of every sample by transformed expression (all samples)."""
    m = _model(spark, folder)
    G, idx = _gram_of(m.vst.where(F.col("scope") == normalise.ALL_SCOPE))
    return embedding.nearest_samples(G, idx, k).drop("scope")


def umap_embedding(spark: SparkSession, folder: str, k: int = embedding.DEFAULT_NEIGHBOURS,
                   model: ExpressionModel | None = None) -> DataFrame:
    """Two-dimensional UMAP layout of samples from the nearest-sample graph."""
    m = model or _model(spark, folder)
    G, idx = _gram_of(m.vst.where(F.col("scope") == normalise.ALL_SCOPE))
    names = {r["i"]: r["sample_id"] for r in idx.collect()}
    n = len(names)
    M = np.zeros((n, n))
    for r in G.collect():
        M[r["i"], r["j"]] = r["g"]
    dg = np.diag(M)
    dist = np.sqrt(np.maximum(dg[:, None] + dg[None, :] - 2 * M, 0.0))
    Y = embedding.umap_layout(dist, k)
    rows = [(names[i], float(Y[i, 0]), float(Y[i, 1])) for i in range(n)]
    out = spark.createDataFrame(rows, "sample_id string, umap_1 double, umap_2 double")
    return out.join(design.clean_sheet(m.tables.seq_samples), "sample_id", "left")


# ---- enrichment -------------------------------------------------------------------------

def _all_symbols(tables: Tables) -> DataFrame:
    return (tables.gene_symbols.where(F.col("organism") == annotation.HUMAN)
            .select(F.col("gene_stable_id").alias("gene_id"), F.col("gene_name").alias("symbol")))


def _enrichment(spark: SparkSession, folder: str, cut: gsea.Cut = gsea.SIGNIFICANT, model: ExpressionModel | None = None):
    m = model or _model(spark, folder)
    rank = m._persist(gsea.ranking(m.results, _all_symbols(m.tables), cut), "gsea_ranking")
    members = genesets.parse_sets(m.tables.gene_set_lines)
    return rank, m._persist(gsea.enrichment_scores(rank, members), "gsea_scores")


def gsea_ranking(spark: SparkSession, folder: str, cut: gsea.Cut = gsea.SIGNIFICANT) -> DataFrame:
    """Per comparison, symbols ranked by the mean Wald statistic of their genes within ``cut``.

    All enrichment jobs rank these genes. The default cut leaves few of them where a
    comparison changes little; ``gsea.ALL`` ranks every tested gene.
    """
    m = _model(spark, folder)
    return gsea.ranking(m.results, _all_symbols(m.tables), cut)


def gsea_enrichment_scores(spark: SparkSession, folder: str, cut: gsea.Cut = gsea.SIGNIFICANT) -> DataFrame:
    """Enrichment score and size of every set per comparison and collection."""
    return _enrichment(spark, folder, cut)[1].select("comparison_id", "collection", "set_name", "size", "es", "peak_rank")


def leading_edge(spark: SparkSession, folder: str, cut: gsea.Cut = gsea.SIGNIFICANT) -> DataFrame:
    """Member symbols ranked before the enrichment peak, joined with ', '."""
    return _enrichment(spark, folder, cut)[1].select("comparison_id", "collection", "set_name", "es", "leading_edge")


def gsea_null_pvalues(spark: SparkSession, folder: str, cut: gsea.Cut = gsea.SIGNIFICANT, model: ExpressionModel | None = None) -> DataFrame:
    """P-values under random sets, NES and BH padj per set, comparison and collection."""
    return gsea.with_pvalues(*_enrichment(spark, folder, cut, model))


def gsea_updown_tables(spark: SparkSession, folder: str, cut: gsea.Cut = gsea.SIGNIFICANT, model: ExpressionModel | None = None) -> DataFrame:
    """UP and DOWN enriched sets per comparison and collection, with the strong top ten flagged."""
    return gsea.updown_tables(gsea_null_pvalues(spark, folder, cut, model))


CUTS = {"all": gsea.ALL, "significant": gsea.SIGNIFICANT, "strict": gsea.STRICT}


def enrichment_by_cut(spark: SparkSession, folder: str, cuts: dict[str, gsea.Cut] = CUTS, out_dir: str | None = None) -> DataFrame:
    """Hit selection and enrichment repeated under several cuts, to see how far findings depend on them.

    Writes the UP and DOWN set tables in folders by comparison and cut, and returns counts of
    genes, ranked symbols and sets for every comparison, cut and collection.
    """
    m = _model(spark, folder)
    members = m._persist(genesets.parse_sets(m.tables.gene_set_lines), "gene_sets")
    hits = gsea.under_cuts(m.results, cuts)
    rank = m._persist(gsea.ranking(hits, _all_symbols(m.tables), gsea.ALL), "ranking_by_cut")
    scores = m._persist(gsea.enrichment_scores(rank, members), "scores_by_cut")
    directed = gsea.split_cut(gsea.updown_tables(m._persist(gsea.with_pvalues(rank, scores), "pvalues_by_cut")))
    out = out_dir or work_dir(spark, "enrichment_by_cut")
    directed.write.mode("overwrite").partitionBy("comparison_id", "cut").parquet(f"{out}/updown")
    directed = spark.read.schema(directed.schema).parquet(f"{out}/updown")
    collections = sorted(row.collection for row in members.select("collection").distinct().collect())  # one per gene-set file
    return gsea.cut_counts(m.results, hits, rank, scores, directed, cuts, collections)


# ---- additive model over all samples ------------------------------------------------------

def glm_design(sheet_rows: list) -> tuple[np.ndarray, list[str], list[str], list[int]]:
    """Design matrix ~ treatment + cell_type (first level of each factor, by name, as reference).

    ``sheet_rows`` are (sample_id, cell_type, treatment) of the modelled samples.
    Returns X (samples in id order), term names, sample ids and one-way cell labels.
    """
    rows = sorted(sheet_rows)
    treatments = sorted({r[2] for r in rows})
    cells = sorted({r[1] for r in rows})
    terms = ["intercept"] + [f"treatment_{t}" for t in treatments[1:]] + [f"cell_type_{c}" for c in cells[1:]]
    X = np.zeros((len(rows), len(terms)))
    combos = sorted({(r[1], r[2]) for r in rows})
    labels = []
    for i, (_, cell, treat) in enumerate(rows):
        X[i, 0] = 1.0
        if treat != treatments[0]:
            X[i, terms.index(f"treatment_{treat}")] = 1.0
        if cell != cells[0]:
            X[i, terms.index(f"cell_type_{cell}")] = 1.0
        labels.append(combos.index((cell, treat)))
    return X, terms, [r[0] for r in rows], labels


def de_glm_multifactor(spark: SparkSession, folder: str, model: ExpressionModel | None = None) -> DataFrame:
    """Additive treatment + cell-type NB model over all sheet samples with counts."""
    m = model or _model(spark, folder)
    samples = m.counts.summary.select("sample_id").distinct()
    sheet = design.clean_sheet(m.tables.seq_samples).join(samples, "sample_id")
    sheet_rows = [(r["sample_id"], r["cell_type"], r["treatment"]) for r in sheet.collect()]
    X, terms, ids, labels = glm_design(sheet_rows)
    layout = spark.createDataFrame([("glm", s, g) for s, g in zip(ids, labels)],
                                   "scope string, sample_id string, grp int")
    norm_all = m.norm.where(F.col("scope") == normalise.ALL_SCOPE).withColumn("scope", F.lit("glm"))
    rows = de.gene_rows(norm_all, layout)
    genewise = m._persist(de.genewise_dispersions(rows), "glm_genewise")
    trend = m._persist(de.dispersion_trend(genewise), "glm_trend")
    prior = de.prior_variance(genewise, trend)
    disp = m._persist(de.shrink_and_test(rows, genewise, trend, prior), "glm_dispersion")
    fit = de.fit_glm(rows, disp, X, terms).withColumn("scope", F.col("term"))
    return de.bh_adjust(fit).drop("scope")


# ---- enrichment target ------------------------------------------------------------------

def enrichment_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The enrichment target: global model and overview, per-comparison tables in comparison folders.

    Writes the global additive-model fit, transformed values, PCA and UMAP tables,
    then for every comparison (as ``comparison_id=<id>`` folders): test results,
    significant genes with counts, heatmap and volcano tables, and UP/DOWN
    enrichment tables. Returns the UP/DOWN enrichment rows.
    """
    out = out_dir or work_dir(spark, "enrichment_run")
    m = ExpressionModel(spark, folder, out_dir=f"{out}/model")

    def put(df: DataFrame, name: str, per_comparison: bool = True) -> None:
        writer = df.write.mode("overwrite")
        if per_comparison:
            writer = writer.partitionBy("comparison_id")
        writer.parquet(f"{out}/{name}")

    # One model serves every output: counts, factors, dispersions and tests are computed once.
    put(de_glm_multifactor(spark, folder, model=m), "global_model", per_comparison=False)
    put(m.vst, "vst", per_comparison=False)
    put(sample_pca(spark, folder, model=m), "pca", per_comparison=False)
    put(umap_embedding(spark, folder, model=m), "umap", per_comparison=False)
    put(m.results, "results")
    put(de_significant_table(spark, folder, out_dir=f"{out}/significant_tmp", model=m), "significant")
    put(top_genes_heatmap(spark, folder, model=m), "heatmap")
    put(volcano_table(spark, folder, model=m), "volcano")
    updown = gsea_updown_tables(spark, folder, model=m)
    put(updown, "enrichment")
    return spark.read.schema(updown.schema).parquet(f"{out}/enrichment").select(*updown.columns)


def breadth_table(results: DataFrame, p_cut: float = HIT_P, lfc_cut: float = HIT_LFC) -> DataFrame:
    """Per gene: comparisons that call it a hit, up and down, and whether the call is specific.

    A hit uses the significant-gene rule of the result tables (p below ``p_cut`` and
    absolute log2 fold change above ``lfc_cut``). One aggregation keyed by gene; the
    comparison lists are bounded by the number of comparisons.
    """
    lfc = F.col("log2_fold_change")
    hit = (F.col("pvalue") < p_cut) & (F.abs(lfc) > lfc_cut)
    up, down = hit & (lfc > 0), hit & (lfc < 0)
    per = results.groupBy("gene_id").agg(
        F.count_if(F.col("pvalue").isNotNull()).alias("n_tested"),
        F.count_if(up).alias("n_up"), F.count_if(down).alias("n_down"),
        F.array_join(F.array_sort(F.collect_list(F.when(up, F.col("comparison_id")))), ";").alias("up_in"),
        F.array_join(F.array_sort(F.collect_list(F.when(down, F.col("comparison_id")))), ";").alias("down_in"))
    n_hit = F.col("n_up") + F.col("n_down")
    return (per.where(n_hit > 0)
            .withColumn("specific", n_hit == 1)
            .select("gene_id", "n_tested", "n_up", "n_down", "up_in", "down_in", "specific"))


def response_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Genes called significant in several comparisons versus in one only (shared or specific responses)."""
    return breadth_table(_model(spark, folder).results)
