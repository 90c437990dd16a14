"""Coverage, isoform usage, outliers and sample swaps on small rows made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from genetally.operators import coverage, isoforms, normalise, outliers, swaps
from test_operators import FEATURE_SCHEMA, RECORD_SCHEMA, _exon


def test_transcript_coverage_equals_counting_every_base(spark):
    rng = random.Random(4)
    exons = [("chr1", start, start + rng.randint(0, 60), f"T{n % 9}", rng.choice("+-")) for n in range(25) for start in [rng.randint(1, 900)]]
    reads = [(f"b/s{n % 2}.sorted.bam", f"q{n}", rng.choice([0, 16, 65, 81, 129, 145, 4, 256, 1]), "chr1", rng.randint(1, 950), 60,
              rng.choice(["30M", "8M40N9M", "5S12M"]), rng.choice([None, 1, 3])) for n in range(60)]
    blocks = {"30M": [(0, 30)], "8M40N9M": [(0, 8), (48, 57)], "5S12M": [(0, 12)]}
    want = {}
    for sample in ("s0", "s1"):
        for name in {e[3] for e in exons}:
            own = [e for e in exons if e[3] == name]
            bases = {p for e in own for p in range(e[1], e[2] + 1)}
            depth = dict.fromkeys(bases, 0)
            for bam, _, flag, _, pos, _, cigar, _ in reads:
                if flag & 4 or sample not in bam:
                    continue
                strand = "-" if flag & 16 else "+"
                if flag & 64 or not flag & 1:
                    strand = "+-"[strand == "+"]
                elif not flag & 128:
                    continue
                for a, b in blocks[cigar]:
                    for p in range(pos + a, pos + b):
                        depth[p] = depth.get(p, 0) + any(e[1] <= p <= e[2] and e[4] == strand for e in own)
            covered = sum(depth[p] > 0 for p in bases)
            if covered:
                want[sample, name] = (len(bases), covered, sum(depth[p] for p in bases) / len(bases), covered == len(bases))
    features = spark.createDataFrame([_exon(c, s, e, "G", strand, tx) for c, s, e, tx, strand in exons], FEATURE_SCHEMA)
    alignments = spark.createDataFrame(reads + reads[:9], RECORD_SCHEMA)
    table = coverage.transcript_coverage(alignments, features, width=64)
    got = {(r.sample_id, r.transcript_id): tuple(r)[2:] for r in table.collect()}
    assert got.keys() == want.keys() and len(got) > 10
    for key, (length, covered, mean, full) in want.items():
        assert got[key][:2] == (length, covered) and math.isclose(got[key][2], mean) and got[key][3] == full
    lines = coverage.covered_lines(table.withColumn("fully_covered", F.lit(True)), features).where("sample_id = 's0'").collect()
    assert all(r.value.count("\t") == 8 for r in lines) and lines


def test_coverage_meets_the_exons_once_and_needs_a_sample(spark):
    features = spark.createDataFrame([_exon("chr1", 1, 20, "G", "-", "T"), _exon("chr1", 11, 30, "G", "-", "T")], FEATURE_SCHEMA)
    rows = [("b/s.bam", f"q{n}", 0, "chr1", 5, 60, "10M", 1) for n in range(3)] + [("b/s.bam", "q9", 0, "chr1", 12, 60, "40M", 1)]
    odd = [(None, "q", 0, "chr1", 5, 60, "10M", 1), ("b/odd.bam", "q", None, "chr1", 5, 60, "10M", 1), ("b/odd.bam", "q", 0, None, 5, 60, "10M", 1),
           ("b/odd.bam", "q", 0, "chr1", None, 60, "10M", 1), ("b/odd.bam", "q", 0, "chr1", 5, 60, None, 1)]
    table = coverage.transcript_coverage(spark.createDataFrame(rows + rows[:2] + odd, RECORD_SCHEMA), features)
    assert [tuple(r) for r in table.collect()] == [("s.bam", "T", 30, 26, (3 * 10 + 19) / 30, False)]
    plan = table._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert len([line for line in plan if "LogicalRDD" in line and "cigar#" in line]) == 1


def test_isoform_shares(spark):
    def line(sample, gene, transcript, fpkm, feature="transcript"):
        attributes = f'gene_id "{gene}"; transcript_id "{transcript}"; FPKM "{fpkm}";'
        return (f"results/quant/{sample}/transcript.gtf", "chr1", "x", feature, 1, 9, ".", "+", ".", attributes)

    rows = [line("a", "g", "t1", 1.0), line("a", "g", "t1", 2.0), line("a", "g", "t2", 1.0), line("b", "g", "t1", 0.0), line("b", "g", "t2", 0.0),
            line("c", "g", "t2", 5.0), line("c", "g", "t2", 5.0, "exon"), line("c", "g", "t3", "nan"), line("a", "single", "s1", 4.0), line("a", "h", "h1", 2.0), line("a", "h", "h2", 2.0)]
    quant = spark.createDataFrame(rows, "file_path string, " + FEATURE_SCHEMA)
    cells = spark.createDataFrame([("x", "ctrl", "a"), ("x", "ctrl", "b"), ("x", "treat", "c"), ("y", "ctrl", "a"), ("y", "treat", "unread")],
                                  "comparison_id string, side string, sample_id string")
    got = {(r.comparison_id, r.transcript_id): tuple(r)[3:] for r in isoforms.isoform_usage(quant, cells).collect()}
    assert got == {("x", "t1"): (0.75, 0.0, -0.75), ("x", "t2"): (0.25, 1.0, 0.75), ("x", "h1"): (0.5, None, None), ("x", "h2"): (0.5, None, None)}


def test_swapped_sample_is_suspect(spark):
    rng = np.random.default_rng(2)
    profiles = {"k1": rng.uniform(0, 9, 80), "k2": rng.uniform(0, 9, 80)}
    labels = {"a": "k1", "b": "k1", "c": "k1", "d": "k2", "e": "k2", "f": "k2", "swapped": "k1", "alone": "k3"}
    true = {**labels, "swapped": "k2", "alone": "k2"}
    values = {s: profiles[k] + rng.normal(0, 0.1, 80) for s, k in true.items()}
    tpm = spark.createDataFrame([(f"g{n}", s, float(np.expm1(max(v, 0)))) for s, x in values.items() for n, v in enumerate(x)] + [("g0", "unread", None)],
                                "gene_id string, sample_id string, tpm double")
    sheet = spark.createDataFrame([(s, k, "t") for s, k in labels.items()], "sample_id string, cell_type string, treatment string")
    got = {r.sample_id: r for r in swaps.sample_swaps(tpm, sheet).collect()}
    assert {s: r.suspect for s, r in got.items()} == {**dict.fromkeys("abcdef", False), "swapped": True, "alone": None}
    assert got["swapped"].best_cell_type == "k2" and got["alone"].own_correlation is None
    x = {s: np.log1p(np.expm1(np.maximum(v, 0))) for s, v in values.items()}
    assert math.isclose(got["a"].own_correlation, np.corrcoef(x["a"], x["b"] + x["c"] + x["swapped"])[0, 1], rel_tol=1e-9)


def test_hit_of_one_extreme_sample_is_driven(spark):
    design = spark.createDataFrame([("x", s, int(s > "c")) for s in "abcdef"] + [("y", "a", 0), ("y", "d", 1)], "scope string, sample_id string, grp int")
    schema = "scope string, gene_id string, y array<double>, s array<double>, g array<int>, dispersion double, pvalue double, log2_fold_change double"
    groups, ones = [0, 0, 0, 1, 1, 1], [1.0] * 6
    rows = [("x", "steady", [10.0, 11.0, 9.0, 99.0, 95.0, 104.0], ones, groups, 0.01, 1e-9, 3.2),
            ("x", "extreme", [10.0, 11.0, 9.0, 10.0, 900.0, 9.0], ones, groups, 0.3, 1e-4, 4.9),
            ("x", "no_hit", [1.0] * 6, ones, groups, 0.3, 0.9, 0.0), ("y", "pair", [1.0, 99.0], ones[:2], [0, 1], 0.1, 1e-4, 6.6)]
    table = spark.createDataFrame(rows, schema)
    got = {r.gene_id: r for r in outliers.leave_one_out(table.select("scope", "gene_id", "y", "s", "g"), table, design, 0.05, 0.7).collect()}
    assert {g: r.driven for g, r in got.items()} == {"steady": False, "extreme": True, "pair": None}
    assert got["extreme"].sample_id == "e" and got["extreme"].pvalue_without > 0.5 and got["pair"].sample_id is None


def test_models_get_factors_without_a_gene_read_everywhere(spark):
    counts = {"a": [10, 20, 0, 40], "b": [20, 40, 60, 0], "c": [0, 60, 90, 120], "d": [5, 0, 15, 20], "empty": [0] * 4}
    scoped = spark.createDataFrame([("all", f"g{n}", s, v) for s, x in counts.items() for n, v in enumerate(x)], "scope string, gene_id string, sample_id string, read_count long")
    members = scoped.select("scope", "sample_id").distinct()
    assert normalise.size_factors(scoped, members).where("size_factor is not null").count() == 0
    got = {r.sample_id: r.size_factor for r in normalise.model_factors(scoped, members).collect()}
    assert got["empty"] == 1.0 and got["d"] < got["a"] < got["b"] < got["c"]
