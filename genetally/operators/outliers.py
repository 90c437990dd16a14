"""Significant genes whose call hangs on one extreme sample."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from genetally.operators import de
from genetally.session import ship_package

_SCHEMA = ("scope string, gene_id string, pvalue double, log2_fold_change double, sample_id string, "
           "pvalue_without double, lfc_without double, driven boolean")


def _refits(p_cut: float, lfc_cut: float):
    def run(batches):
        for pdf in batches:
            for block in de.by_layout(pdf):
                y, s, groups = de.stack(block)
                alpha, lfc = (block[c].to_numpy(dtype=float) for c in ("dispersion", "log2_fold_change"))
                worst, lfc_then = np.full(len(block), -1.0), np.zeros(len(block))
                sample, driven = np.full(len(block), None, dtype=object), np.zeros(len(block), dtype=bool)
                for at, name in enumerate(block["samples"].iloc[0]):
                    rest = np.arange(len(groups)) != at
                    if not (groups[rest] == groups[at]).any():
                        continue
                    lfc_now, _, _, p_now = de.wald_test(y[:, rest], s[:, rest], alpha, groups[rest])
                    silent = y[:, rest].sum(axis=1) == 0
                    lfc_now, p_now = np.where(silent, 0.0, lfc_now), np.where(silent, 1.0, p_now)
                    driven |= ~((p_now < p_cut) & (np.abs(lfc_now) > lfc_cut) & (np.sign(lfc_now) == np.sign(lfc)))
                    more = p_now > worst
                    worst, lfc_then, sample = np.where(more, p_now, worst), np.where(more, lfc_now, lfc_then), np.where(more, name, sample)
                tried = worst >= 0
                known = lambda values: [v if ok else None for v, ok in zip(values.tolist(), tried)]
                yield pd.DataFrame({
                    "scope": block["scope"].to_numpy(), "gene_id": block["gene_id"].to_numpy(),
                    "pvalue": block["pvalue"].to_numpy(), "log2_fold_change": lfc, "sample_id": known(sample),
                    "pvalue_without": known(worst), "lfc_without": known(lfc_then), "driven": pd.Series(known(driven), dtype=object)})
    return run


def leave_one_out(rows: DataFrame, tested: DataFrame, design: DataFrame, p_cut: float, lfc_cut: float) -> DataFrame:
    """Fit every hit again without each of its samples and report the fit of the greatest p-value.

    ``rows`` and ``tested`` are the gene rows and tests of the comparisons, ``design`` their samples. Size factors
    and the gene's dispersion stay as they were. A hit is ``driven`` if some fit misses a cut or turns
    the fold change. The only sample of a side is never left out; where that holds for both
    sides the last four columns are null.
    """
    hits = tested.where((F.col("pvalue") < p_cut) & (F.abs("log2_fold_change") > lfc_cut)).select(
        "scope", "gene_id", "dispersion", "pvalue", "log2_fold_change")
    samples = design.groupBy("scope").agg(F.array_sort(F.collect_list("sample_id")).alias("samples"))
    ship_package(rows.sparkSession)
    return (rows.select("scope", "gene_id", "y", "s", "g").join(hits, ["scope", "gene_id"]).join(samples, "scope")
            .mapInPandas(_refits(p_cut, lfc_cut), _SCHEMA))
