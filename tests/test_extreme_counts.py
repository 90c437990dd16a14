"""Extreme counts planted in random ones are found and replaced, or their genes withheld; others stay as they are."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from genetally.operators import de, extremes
from genetally.plans import reviews


def draw(genes: int, samples: int, mean: float, dispersion: float, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.poisson(rng.gamma(1 / dispersion, dispersion * mean, (genes, samples))).astype(float)


def test_limit_is_the_f_quantile():
    assert np.allclose([extremes.limit(n) for n in (4, 6, 12)], [99.0, 18.0, 7.559], rtol=1e-3)


@pytest.mark.parametrize("samples, mean, found", [(3, 0.5, 0.8), (3, 200, 0.5), (5, 5, 0.85), (5, 200, 0.95), (10, 0.5, 0.5), (10, 5, 0.99), (10, 200, 0.99)])
def test_ordinary_counts_are_not_extreme_and_planted_ones_mostly_are(samples, mean, found):
    groups, ones = np.repeat([0, 1], samples), np.ones((2000, 2 * samples))
    counts, alpha = draw(2000, 2 * samples, mean, 0.05), np.full(2000, 0.05)
    counts = counts[counts.sum(axis=1) > 0]
    ones, alpha = ones[:len(counts)], alpha[:len(counts)]
    robust = extremes.robust_dispersion(counts, groups, alpha, alpha * 0)
    far = extremes.distances(counts, ones, alpha, robust, groups)
    assert (far > extremes.limit(2 * samples)).any(axis=1).mean() < 0.01
    counts[:, 1] = 300 * (mean + 5)
    moved = extremes.robust_dispersion(counts, groups, alpha, alpha * 0)
    assert np.median(moved / robust) < 2
    far = extremes.distances(counts, ones, alpha, moved, groups)
    assert (far[:, 1] > extremes.limit(2 * samples)).mean() > found


@pytest.mark.parametrize("samples", [4, 8])
def test_no_hit_rests_on_a_planted_count(spark, samples):
    counts = draw(300, 2 * samples, 40, 0.02, 3)
    counts[:20, samples:] *= 6          # real changes
    counts[20:30, 0] = 30_000           # absurd counts
    counts[30, :], counts[30, 1] = 0, 5000
    rows = [("c", f"g{g}", f"s{j:02}", int(counts[g, j]), int(j >= samples)) for g in range(300) for j in range(2 * samples)]
    norm = spark.createDataFrame(rows, "scope string, gene_id string, sample_id string, read_count long, grp int").withColumn("size_factor", F.lit(1.0))
    moments = norm.groupBy("scope", "gene_id").agg(F.avg("read_count").alias("base_mean"), F.var_samp("read_count").alias("base_var"))
    table = de.gene_rows(norm.drop("grp").join(moments, ["scope", "gene_id"]), norm.select("scope", "sample_id", "grp").distinct()).cache()
    genewise = de.genewise_dispersions(table).cache()
    trend = de.dispersion_trend(genewise)
    tested = de.shrink_and_test(table, genewise, trend, de.prior_variance(genewise, trend)).cache()
    judged = extremes.judge_counts(table, tested, trend).cache()
    found = {r.gene_id: r for r in extremes.guarded_results(tested, judged, genewise, trend).collect()}
    before = {r.gene_id: r for r in tested.collect()}
    assert len(found) == 300
    for n in range(20, 31):
        row = found[f"g{n}"]
        assert row.n_extreme == 1 and row.n_replaced == int(samples == 8)
        assert row.pvalue is None if samples == 4 else row.pvalue > 0.001 and abs(row.log2_fold_change) < 1
    assert (found["g30"].pvalue, found["g30"].log2_fold_change) == (1, 0) if samples == 8 else found["g30"].padj is None
    assert sum(found[f"g{n}"].pvalue is not None and found[f"g{n}"].pvalue < 1e-4 for n in range(20)) >= 18
    same = [g for g, r in found.items() if r.n_extreme == 0]
    assert len(same) > 270 and all((found[g].pvalue, found[g].log2_fold_change) == (before[g].pvalue, before[g].log2_fold_change) for g in same)


def test_guarded_results_of_a_data_folder(spark, data_root, tmp_path):
    rows = reviews.outlier_guarded_results(spark, f"{data_root}/sf0.001", str(tmp_path)).collect()
    assert rows and len({(r.comparison_id, r.gene_id) for r in rows}) == len(rows)
    assert all(r.n_replaced <= r.n_extreme and (r.pvalue is None) == (r.padj is None) for r in rows)
    assert spark.read.parquet(f"{tmp_path}/extreme_counts").count() == sum(r.n_extreme for r in rows)
