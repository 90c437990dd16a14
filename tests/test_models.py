"""Invariants of the model jobs whose values follow a statistical method, not a fixed rule."""

from __future__ import annotations

import math

import pytest

from genetally.operators import gsea
from genetally.plans import analysis


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_de_results_bounds_and_bh_order(spark, folder):
    rows = analysis.de_results(spark, folder).collect()
    assert rows
    keys = {(r.comparison_id, r.gene_id) for r in rows}
    assert len(keys) == len(rows)
    by_comp: dict[str, list] = {}
    for r in rows:
        if r.pvalue is None:
            assert r.padj is None
            continue
        assert 0.0 <= r.pvalue <= 1.0
        assert r.pvalue <= r.padj + 1e-15 and r.padj <= 1.0
        assert r.lfc_se is None or r.lfc_se > 0
        if r.lfc_se and r.stat is not None:
            assert math.isclose(r.stat, r.log2_fold_change / r.lfc_se, rel_tol=1e-6, abs_tol=1e-9)
        by_comp.setdefault(r.comparison_id, []).append((r.pvalue, r.padj))
    for pairs in by_comp.values():
        padj_in_p_order = [a for _, a in sorted(pairs)]
        assert all(x <= y + 1e-15 for x, y in zip(padj_in_p_order, padj_in_p_order[1:]))


def test_enrichment_bounds(spark, folder):
    rows = analysis.gsea_null_pvalues(spark, folder, gsea.ALL).collect()
    assert rows
    for r in rows:
        assert -1.0 <= r.es <= 1.0
        assert 0.0 < r.pval <= 1.0
        assert r.padj is None or r.pval <= r.padj + 1e-15 <= 1.0 + 1e-15
        assert 15 <= r.size <= 500


def test_heatmap_rows_are_clipped_top_genes(spark, folder):
    rows = analysis.top_genes_heatmap(spark, folder).collect()
    assert rows
    for r in rows:
        assert 1 <= r.rank <= analysis.TOP_GENES
        assert r.z is None or -2.0 <= r.z <= 2.0
        assert r.colour_bin is None or 1 <= r.colour_bin <= 254


def test_neighbours_are_nearest_first_and_not_self(spark, folder):
    rows = analysis.sample_knn(spark, folder).collect()
    per: dict[str, list] = {}
    for r in rows:
        assert r.sample_id != r.neighbour_id
        per.setdefault(r.sample_id, []).append((r.rank, r.distance))
    for pairs in per.values():
        pairs.sort()
        assert len(pairs) <= 15
        assert [p[0] for p in pairs] == list(range(1, len(pairs) + 1))
        assert all(a[1] <= b[1] + 1e-12 for a, b in zip(pairs, pairs[1:]))


def test_pca_variance_shares(spark, folder):
    rows = analysis.sample_pca(spark, folder).collect()
    shares: dict[tuple, float] = {}
    for r in rows:
        assert 0.0 <= r.pct_variance <= 100.0 + 1e-9
        shares[(r.scope, r.component)] = r.pct_variance
    per_scope: dict[str, float] = {}
    for (scope, _), v in shares.items():
        per_scope[scope] = per_scope.get(scope, 0.0) + v
    assert all(v <= 100.0 + 1e-6 for v in per_scope.values())


def test_tests_and_enrichment_do_not_depend_on_partitioning(spark, data_root):
    folder = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            de_rows = {(r.comparison_id, r.gene_id): (r.log2_fold_change, r.pvalue)
                       for r in analysis.de_results(spark, folder).collect()}
            gsea_rows = {(r.comparison_id, r.collection, r.set_name): (r.es, r.pval)
                         for r in analysis.gsea_null_pvalues(spark, folder, gsea.ALL).collect()}
            results.append((de_rows, gsea_rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    (de_a, gsea_a), (de_b, gsea_b) = results
    assert de_a.keys() == de_b.keys() and gsea_a.keys() == gsea_b.keys()
    for k, (lfc, p) in de_a.items():
        assert (lfc is None and de_b[k][0] is None) or math.isclose(lfc, de_b[k][0], rel_tol=1e-9, abs_tol=1e-12)
        assert (p is None and de_b[k][1] is None) or math.isclose(p, de_b[k][1], rel_tol=1e-9, abs_tol=1e-12)
    for k, (es, p) in gsea_a.items():
        assert math.isclose(es, gsea_b[k][0], abs_tol=1e-12) and p == gsea_b[k][1]
