"""Differential expression per comparison: dispersions, trend, shrinkage, Wald tests, BH.

Model (after the published DESeq2 method, not bit-equal to its implementation):
counts follow a negative binomial with mean s_j * mu_group and dispersion alpha.

* gene-wise dispersion: Cox-Reid adjusted maximum likelihood (per gene, numpy in
  Arrow batches via ``mapInPandas``; genes are independent, so this is
  embarrassingly parallel over gene rows);
* trend alpha(mu) = a0 + a1 / mu: gamma-family GLM with identity link fitted by
  iteratively reweighted least squares, each iteration one aggregation per scope;
* shrinkage: maximum a posteriori dispersion with a log-normal prior around the
  trend, prior variance from the MAD of log residuals minus trigamma((n - p) / 2);
* Wald test of log2(mu_treat / mu_ctrl) with the Fisher-information standard error;
* Benjamini-Hochberg per comparison by two windows partitioned by comparison.

Every step is keyed by ``scope`` (a comparison id, or 'all'), so all comparisons
run in one job and nothing loops on the driver over comparisons.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F, types as T

from genetally.functions.stats import erfc_py
from genetally.operators import nbmodel as nb
from genetally.session import ship_package

TREND_ITERATIONS = 10


def gene_rows(norm: DataFrame, design: DataFrame) -> DataFrame:
    """One row per (scope, gene): count, size-factor and group arrays in sample order.

    ``norm`` comes from :func:`normalise.normalized_counts`; ``design`` holds
    (scope, sample_id, grp INT) for the samples of each scope. Arrays are bounded by
    the number of samples of a scope.
    """
    rows = norm.join(design, ["scope", "sample_id"])
    agg = rows.groupBy("scope", "gene_id").agg(
        F.array_sort(F.collect_list(F.struct("sample_id", "grp", "read_count", "size_factor"))).alias("x"),
        F.first("base_mean").alias("base_mean"), F.first("base_var").alias("base_var"))
    return agg.select(
        "scope", "gene_id", "base_mean", "base_var",
        F.transform("x", lambda e: e["read_count"].cast("double")).alias("y"),
        F.transform("x", lambda e: e["size_factor"]).alias("s"),
        F.transform("x", lambda e: e["grp"]).alias("g"))


def stack(pdf: pd.DataFrame):
    y = np.stack(pdf["y"].to_numpy()).astype(float)
    s = np.stack(pdf["s"].to_numpy()).astype(float)
    g = np.asarray(pdf["g"].iloc[0], dtype=int)
    return y, s, g


def by_layout(pdf: pd.DataFrame):
    """Split a batch into blocks of rows that share a sample layout."""
    key = pdf["g"].map(lambda a: tuple(a)).astype(str) + "|" + pdf["scope"]
    for _, block in pdf.groupby(key, sort=False):
        yield block


_GENEWISE_SCHEMA = T.StructType([
    T.StructField("scope", T.StringType()), T.StructField("gene_id", T.StringType()),
    T.StructField("base_mean", T.DoubleType()), T.StructField("base_var", T.DoubleType()),
    T.StructField("n_samples", T.IntegerType()), T.StructField("n_groups", T.IntegerType()),
    T.StructField("disp_moments", T.DoubleType()), T.StructField("disp_gene", T.DoubleType()),
])


def _genewise(batches):
    for pdf in batches:
        out = []
        for block in by_layout(pdf):
            y, s, g = stack(block)
            n_groups = int(g.max()) + 1
            bm = block["base_mean"].to_numpy(dtype=float)
            bv = block["base_var"].fillna(0.0).to_numpy(dtype=float)
            mom = nb.moments_dispersion(bm, bv, float(np.mean(1.0 / s[0])))
            disp = np.full(len(block), np.nan)
            ok = (bm > 0) & np.isfinite(s).all(axis=1)
            if ok.any():
                mu = nb.fitted_mu(y[ok], s[ok], g, n_groups)
                disp[ok] = np.exp(nb.maximise_log_alpha(y[ok], mu, g, n_groups))
            mom = np.where(bm > 0, mom, np.nan)
            out.append(pd.DataFrame({
                "scope": block["scope"].to_numpy(), "gene_id": block["gene_id"].to_numpy(),
                "base_mean": bm, "base_var": block["base_var"].to_numpy(dtype=float),
                "n_samples": y.shape[1], "n_groups": n_groups,
                "disp_moments": mom, "disp_gene": disp}))
        if out:
            yield pd.concat(out, ignore_index=True)


def genewise_dispersions(rows: DataFrame) -> DataFrame:
    """Moments and Cox-Reid maximum-likelihood dispersion of every (scope, gene)."""
    ship_package(rows.sparkSession)
    return rows.mapInPandas(_genewise, _GENEWISE_SCHEMA)


def dispersion_trend(genewise: DataFrame, iterations: int = TREND_ITERATIONS,
                     tolerance: float = 1e-6) -> DataFrame:
    """Fit alpha(mu) = a0 + a1 / mu per scope (gamma GLM, identity link, IRLS).

    Genes with base mean above 0 and gene-wise dispersion at least 100 times the
    minimum take part; in each iteration genes whose ratio to the current fit lies
    outside (1e-4, 15) are left out. Each iteration is one grouped aggregation over
    the gene rows; its result, one coefficient row per scope, is brought back and
    fed to the next iteration as a small literal table (no lineage grows across
    iterations). Iteration stops when, in every scope, the squared relative changes
    of the two coefficients sum to at most ``tolerance``, or after ``iterations`` rounds.
    """
    spark = genewise.sparkSession
    schema = "scope string, a0 double, a1 double, n_genes bigint"
    use = genewise.where((F.col("base_mean") > 0) & (F.col("disp_gene") >= 100 * nb.MIN_DISP)).select(
        "scope", (F.lit(1.0) / F.col("base_mean")).alias("x"), F.col("disp_gene").alias("yv"))
    current = {r["scope"]: (0.1, 1.0, 0) for r in use.select("scope").distinct().collect()}
    for _ in range(iterations):
        coefs = spark.createDataFrame([(k, a0, a1) for k, (a0, a1, _) in current.items()],
                                      "scope string, a0 double, a1 double")
        fit = use.join(coefs, "scope").withColumn("fit", F.col("a0") + F.col("a1") * F.col("x"))
        ratio = F.col("yv") / F.col("fit")
        fit = fit.where((F.col("fit") > 0) & (ratio > 1e-4) & (ratio < 15)).withColumn(
            "w", F.lit(1.0) / (F.col("fit") * F.col("fit")))
        sums = fit.groupBy("scope").agg(
            F.sum("w").alias("S"), F.sum(F.col("w") * F.col("x")).alias("Sx"),
            F.sum(F.col("w") * F.col("x") * F.col("x")).alias("Sxx"),
            F.sum(F.col("w") * F.col("yv")).alias("Sy"), F.sum(F.col("w") * F.col("x") * F.col("yv")).alias("Sxy"),
            F.count(F.lit(1)).alias("n_genes"))
        det = F.col("S") * F.col("Sxx") - F.col("Sx") * F.col("Sx")
        a1 = F.when(F.abs(det) > 0, (F.col("S") * F.col("Sxy") - F.col("Sx") * F.col("Sy")) / det).otherwise(0.0)
        a1 = F.greatest(a1, F.lit(0.0))
        a0 = F.greatest((F.col("Sy") - a1 * F.col("Sx")) / F.col("S"), F.lit(nb.MIN_DISP))
        fresh = {r["scope"]: (r["a0"], r["a1"], r["n_genes"])
                 for r in sums.select("scope", a0.alias("a0"), a1.alias("a1"), "n_genes").collect()}
        # Convergence: squared relative change of both coefficients, summed, per scope.
        moved = max((sum(((fresh[k][i] - current[k][i]) / (abs(fresh[k][i]) + abs(current[k][i]) + 1e-12)) ** 2
                         for i in (0, 1)) for k in fresh if k in current), default=0.0)
        current = {**current, **fresh}
        if moved <= tolerance:
            break
    return spark.createDataFrame([(k, a0, a1, n) for k, (a0, a1, n) in current.items()], schema)


def prior_variance(genewise: DataFrame, trend: DataFrame) -> DataFrame:
    """Per scope: squared MAD of log(gene-wise / trend) dispersion residuals."""
    res = (genewise.where((F.col("base_mean") > 0) & (F.col("disp_gene") >= 100 * nb.MIN_DISP))
           .join(trend, "scope")
           .withColumn("lr", F.log(F.col("disp_gene")) - F.log(F.col("a0") + F.col("a1") / F.col("base_mean"))))
    med = res.groupBy("scope").agg(F.median("lr").alias("m"))
    mad = (res.join(med, "scope").groupBy("scope")
           .agg(F.median(F.abs(F.col("lr") - F.col("m"))).alias("mad")))
    return mad.select("scope", ((F.col("mad") * 1.4826) ** 2).alias("var_log_disp"))


_TEST_SCHEMA = T.StructType([
    T.StructField("scope", T.StringType()), T.StructField("gene_id", T.StringType()),
    T.StructField("base_mean", T.DoubleType()), T.StructField("disp_gene", T.DoubleType()),
    T.StructField("disp_trend", T.DoubleType()), T.StructField("disp_map", T.DoubleType()),
    T.StructField("dispersion", T.DoubleType()), T.StructField("prior_var", T.DoubleType()),
    T.StructField("log2_fold_change", T.DoubleType()), T.StructField("lfc_se", T.DoubleType()),
    T.StructField("stat", T.DoubleType()), T.StructField("pvalue", T.DoubleType()),
])


def wald_test(y: np.ndarray, s: np.ndarray, alpha: np.ndarray, groups: np.ndarray):
    """Log2 fold change of group 1 over group 0 with standard error, Wald statistic and p-value, per gene."""
    mus, info = nb.group_mle(y, s, alpha, groups, 2)
    lfc = np.log2(mus[:, 1]) - np.log2(mus[:, 0])
    se = np.sqrt((1.0 / np.maximum(info, 1e-300)).sum(axis=1)) / math.log(2.0)
    stat = lfc / se
    return lfc, se, stat, np.array([min(1.0, erfc_py(abs(z) / math.sqrt(2.0))) for z in stat])


def _shrink_and_test(batches):
    for pdf in batches:
        out = []
        for block in by_layout(pdf):
            y, s, g = stack(block)
            n_groups = int(g.max()) + 1
            n = y.shape[1]
            bm = block["base_mean"].to_numpy(dtype=float)
            trend = block["a0"].to_numpy(dtype=float) + block["a1"].to_numpy(dtype=float) / np.where(bm > 0, bm, np.nan)
            dg = block["disp_gene"].to_numpy(dtype=float)
            var_log = float(block["var_log_disp"].fillna(0.0).iloc[0])
            dof = n - n_groups
            prior_var = max(var_log - (nb.trigamma(dof / 2.0) if dof > 0 else 0.0), 0.25)
            k = len(block)
            disp_map = np.full(k, np.nan)
            final = np.full(k, np.nan)
            lfc = np.full(k, np.nan)
            se = np.full(k, np.nan)
            stat = np.full(k, np.nan)
            pval = np.full(k, np.nan)
            ok = (bm > 0) & np.isfinite(trend) & np.isfinite(s).all(axis=1)
            if ok.any():
                yo, so = y[ok], s[ok]
                mu = nb.fitted_mu(yo, so, g, n_groups)
                lt = np.log(trend[ok])
                disp_map[ok] = np.exp(nb.maximise_log_alpha(yo, mu, g, n_groups, prior_mean=lt,
                                                            prior_var=prior_var))
                outlier = np.log(dg[ok]) > lt + 2.0 * math.sqrt(max(var_log, 0.0))
                final[ok] = np.where(outlier, dg[ok], disp_map[ok])
                if n_groups == 2:
                    lfc[ok], se[ok], stat[ok], pval[ok] = wald_test(yo, so, final[ok], g)
            out.append(pd.DataFrame({
                "scope": block["scope"].to_numpy(), "gene_id": block["gene_id"].to_numpy(),
                "base_mean": bm, "disp_gene": dg, "disp_trend": trend, "disp_map": disp_map,
                "dispersion": final, "prior_var": prior_var, "log2_fold_change": lfc,
                "lfc_se": se, "stat": stat, "pvalue": pval}))
        if out:
            yield pd.concat(out, ignore_index=True)


def shrink_and_test(rows: DataFrame, genewise: DataFrame, trend: DataFrame, prior: DataFrame) -> DataFrame:
    """MAP dispersions and (for two-group scopes) Wald tests of every (scope, gene)."""
    joined = (rows.drop("base_mean", "base_var")
              .join(genewise.select("scope", "gene_id", "base_mean", "disp_gene"), ["scope", "gene_id"])
              .join(trend.select("scope", "a0", "a1"), "scope", "left")
              .join(prior, "scope", "left"))
    ship_package(rows.sparkSession)
    return joined.mapInPandas(_shrink_and_test, _TEST_SCHEMA)


def bh_adjust(df: DataFrame, group: str = "scope", p: str = "pvalue", out: str = "padj",
              key: str = "gene_id") -> DataFrame:
    """Benjamini-Hochberg adjusted p-values within each ``group`` (nulls stay null).

    Rank ascending, raw = p * m / rank, then the running minimum from the largest
    p downwards, capped at 1. Both windows are partitioned by ``group``.
    """
    tested = df.where(F.col(p).isNotNull())
    up = Window.partitionBy(group).orderBy(F.col(p), F.col(key))
    down = (Window.partitionBy(group).orderBy(F.col(p).desc(), F.col(key).desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (tested.withColumn("_rank", F.row_number().over(up))
              .withColumn("_m", F.count(F.lit(1)).over(Window.partitionBy(group)))
              .withColumn("_raw", F.col(p) * F.col("_m") / F.col("_rank"))
              .withColumn(out, F.least(F.lit(1.0), F.min("_raw").over(down)))
              .drop("_rank", "_m", "_raw"))
    untested = df.where(F.col(p).isNull()).withColumn(out, F.lit(None).cast("double"))
    return ranked.unionByName(untested)


def independent_filter(results: DataFrame, alpha: float = 0.1,
                       quantiles: tuple[float, ...] = tuple(i / 20 for i in range(20))) -> DataFrame:
    """Choose per comparison the base-mean quantile cut that maximises rejections at ``alpha``.

    Each candidate cut re-runs BH on the genes above it; the cut with most
    adjusted p-values below ``alpha`` wins (ties: the lowest cut). Genes under the
    chosen cut get a null adjusted p-value.
    """
    tested = results.where(F.col("pvalue").isNotNull())
    cuts = tested.groupBy("scope").agg(
        F.percentile("base_mean", list(quantiles)).alias("cut"))
    grid = cuts.select("scope", F.posexplode("cut").alias("i", "cutoff")).withColumn(
        "theta", F.element_at(F.array(*[F.lit(q) for q in quantiles]), F.col("i") + 1))
    cand = tested.select("scope", "gene_id", "base_mean", "pvalue").join(grid, "scope").where(
        (F.col("i") == 0) | (F.col("base_mean") > F.col("cutoff")))
    cand = cand.withColumn("cand", F.concat_ws("#", "scope", F.col("i").cast("string")))
    adj = bh_adjust(cand, group="cand", out="padj_cand")
    score = adj.groupBy("scope", "i", "theta", "cutoff").agg(
        F.count_if(F.col("padj_cand") < alpha).alias("rejections"))
    best_w = Window.partitionBy("scope").orderBy(F.col("rejections").desc(), F.col("i"))
    best = score.withColumn("_r", F.row_number().over(best_w)).where(F.col("_r") == 1).drop("_r")
    chosen = adj.join(best.select("scope", "i"), ["scope", "i"]).select(
        "scope", "gene_id", F.col("padj_cand").alias("padj_filtered"))
    return (results.join(best.select("scope", "theta", "cutoff", "rejections"), "scope", "left")
            .join(chosen, ["scope", "gene_id"], "left")
            .withColumn("filtered", F.col("pvalue").isNotNull() & F.col("padj_filtered").isNull()))


def _irls_factory(X: np.ndarray, terms: list[str]):
    ln2 = math.log(2.0)
    factors = [columns for prefix in ("treatment_", "cell_type_") if (columns := [k for k, t in enumerate(terms) if t.startswith(prefix)])]

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            y = np.stack(pdf["y"].to_numpy()).astype(float)
            s = np.stack(pdf["s"].to_numpy()).astype(float)
            alpha = pdf["dispersion"].fillna(nb.MIN_DISP).to_numpy(dtype=float)
            ok = (y.sum(axis=1) > 0) & np.isfinite(s).all(axis=1)
            beta = np.full((len(pdf), X.shape[1]), np.nan)
            se = np.full_like(beta, np.nan)
            if ok.any():
                b, e = nb.irls_glm(y[ok], s[ok], X, alpha[ok], factors)
                beta[ok], se[ok] = b, e
            frames = []
            for k, term in enumerate(terms):
                with np.errstate(invalid="ignore", divide="ignore"):
                    stat = beta[:, k] / se[:, k]
                pval = np.array([min(1.0, erfc_py(abs(z) / math.sqrt(2.0))) if np.isfinite(z) else np.nan
                                 for z in stat])
                frames.append(pd.DataFrame({
                    "gene_id": pdf["gene_id"].to_numpy(), "term": term,
                    "coefficient": beta[:, k] / ln2, "se": se[:, k] / ln2, "stat": stat, "pvalue": pval,
                    "dispersion": alpha}))
            yield pd.concat(frames, ignore_index=True)
    return run


_GLM_SCHEMA = T.StructType([
    T.StructField("gene_id", T.StringType()), T.StructField("term", T.StringType()),
    T.StructField("coefficient", T.DoubleType()), T.StructField("se", T.DoubleType()),
    T.StructField("stat", T.DoubleType()), T.StructField("pvalue", T.DoubleType()),
    T.StructField("dispersion", T.DoubleType()),
])


def fit_glm(rows: DataFrame, dispersions: DataFrame, X: np.ndarray, terms: list[str]) -> DataFrame:
    """Per-gene NB GLM (log link, size-factor offsets) of ``X``; log2 coefficients with Wald tests.

    ``rows`` are gene rows whose arrays follow the row order of ``X``.
    """
    joined = rows.join(dispersions.select("scope", "gene_id", "dispersion"), ["scope", "gene_id"])
    ship_package(rows.sparkSession)
    return joined.select("gene_id", "y", "s", "dispersion").mapInPandas(_irls_factory(X, terms), _GLM_SCHEMA)
