"""Operators on small hand-built rows, checked against brute-force Python versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import Window, functions as F

from genetally.operators import alignments, counting, de, embedding, gsea, matrix, normalise, qclogs
from genetally.plans.counts import CountResult, write_published, write_raw_matrix

RECORD_SCHEMA = "bam_path string, qname string, flag int, rname string, pos bigint, mapq int, cigar string, nh int"
FEATURE_SCHEMA = ("seqname string, source string, feature string, start bigint, end bigint, score string, "
                  "strand string, frame string, attributes string")


def _exon(chrom, start, end, gene, strand="+", tx=None):
    attrs = f'gene_id "{gene}"; transcript_id "{tx or gene + ".1"}"; exon_number "1";'
    return (chrom, "test", "exon", start, end, ".", strand, ".", attrs)


def test_cigar_blocks_cover_reference_ops(spark):
    rows = [
        ("x/s1.sorted.bam", "r1", 0, "chr1", 100, 60, "10M5N20M", 1),
        ("x/s1.sorted.bam", "r1", 0, "chr1", 100, 60, "10M5N20M", 1),  # repeated row counts once
        ("x/s1.sorted.bam", "r2", 0, "chr1", 1, 60, "5S10M2I3M", 1),
        ("x/s1.sorted.bam", "r3", 16, "chr2", 50, 60, "3=2X1D4M", None),
        ("x/s1.sorted.bam", "r4", 4, "*", 0, 0, "*", None),
        ("x/s1.sorted.bam", "r5", 0, "chr1", 7, 60, "12Q", 1),  # does not parse
        ("x/s1.sorted.bam", "r6", 4, "chr1", 7, 60, "10M", 1),  # unmapped bit
    ]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    got = sorted((r.qname, r.block_no, r.block_start, r.block_end)
                 for r in alignments.cigar_blocks(df).collect())
    assert got == [("r1", 1, 100, 109), ("r1", 2, 115, 134),
                   ("r2", 1, 1, 10), ("r2", 2, 11, 13),
                   ("r3", 1, 50, 52), ("r3", 2, 53, 54), ("r3", 3, 56, 59)]


def _brute_force_counts(reads, exons):
    counts = {}
    for bam, qname, flag, chrom, pos, _mapq, cigar, nh in set(reads):
        if flag & 4 or flag & 256 or (nh is not None and nh > 1):
            continue
        length = int(cigar[:-1])
        genes = {g for (c, s, e, g) in exons if c == chrom and pos <= e and pos + length - 1 >= s}
        if len(genes) == 1:
            key = (genes.pop(), bam.split("/")[-1].removesuffix(".sorted.bam"))
            counts[key] = counts.get(key, 0) + 1
    return counts


def test_binned_overlap_counts_equal_brute_force(spark):
    rng = random.Random(7)
    exons = []
    for g in range(40):
        chrom = f"chr{rng.randint(1, 3)}"
        for _ in range(rng.randint(1, 4)):
            s = rng.randint(1, 60_000)
            exons.append((chrom, s, s + rng.randint(0, 3000), f"G{g:03d}"))
    reads = []
    for i in range(3000):
        flag = rng.choice([0, 0, 0, 16, 4, 256])
        nh = rng.choice([None, 1, 1, 2])
        reads.append((f"b/s{i % 3}.sorted.bam", f"q{i}", flag, f"chr{rng.randint(1, 3)}",
                      rng.randint(1, 64_000), 60, f"{rng.randint(1, 9000)}M", nh))
    reads += reads[:50]  # identical repeats count once
    feats = spark.createDataFrame([_exon(c, s, e, g) for c, s, e, g in exons], FEATURE_SCHEMA)
    alns = spark.createDataFrame(reads, RECORD_SCHEMA)
    asg = counting.record_assignments(alns, feats, width=1024)
    got = {(r.gene_id, r.sample_id): r.read_count
           for r in counting.assigned_counts(asg, feats).collect()}
    assert got == _brute_force_counts(reads, exons)


def test_tasks_decide_on_a_bounded_number_of_records(spark, monkeypatch):
    monkeypatch.setattr(counting, "TASK_RECORDS", 100)
    feats = spark.createDataFrame([_exon("chr1", 1, 5000, "G1")], FEATURE_SCHEMA)
    alns = spark.createDataFrame([("b/s1.sorted.bam", f"q{i}", 0, "chr1", 1 + i, 60, "50M", 1) for i in range(2000)], RECORD_SCHEMA)
    held = counting.record_assignments(alns, feats).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in held) == 2000
    assert max(r["count"] for r in held) < 200


def test_record_counts_name_every_sample(spark):
    """Samples without a counted read, and files without a name, belong to the list as well."""
    feats = spark.createDataFrame([_exon("chr1", 1, 90, "G1")], FEATURE_SCHEMA)
    alns = spark.createDataFrame([("b/s1.sorted.bam", "q", 0, "chr1", 5, 60, "9M", 1), ("b/s1.sorted.bam", "q", 0, "chr1", 5, 60, "9M", 1),
                                  ("b/s2.sorted.bam.sorted.bam", "q", 4, "*", 0, 0, "*", None), ("b/s3.bam", None, None, None, None, None, None, None),
                                  (None, "q", 0, "chr1", 5, 60, "9M", 1)], RECORD_SCHEMA)
    counts = counting.assignment_counts(counting.record_assignments(alns, feats, n_records=5))
    assert counting.sample_list(counting.alignment_samples(counts)) == [None, "s1", "s2.sorted.bam", "s3.bam"]
    assert counting.sample_list(counting.alignment_samples(alns)) == [None, "s1", "s2.sorted.bam", "s3.bam"]


def test_bh_adjust_matches_definition(spark):
    rng = np.random.default_rng(3)
    p = np.concatenate([rng.uniform(size=200), rng.uniform(0, 1e-4, size=20)])
    rows = [("c1", f"g{i:04d}", float(v)) for i, v in enumerate(p)] + [("c1", "gnull", None)]
    df = spark.createDataFrame(rows, "scope string, gene_id string, pvalue double")
    got = {r.gene_id: r.padj for r in de.bh_adjust(df).collect()}
    order = np.argsort(p, kind="stable")
    m = len(p)
    adj = np.empty(m)
    running = 1.0
    for k in range(m - 1, -1, -1):
        running = min(running, p[order[k]] * m / (k + 1))
        adj[order[k]] = running
    assert got["gnull"] is None
    for i in range(m):
        assert math.isclose(got[f"g{i:04d}"], adj[i], rel_tol=1e-12)


def _brute_force_es(stats, members):
    ranked = sorted(stats.items(), key=lambda kv: (-kv[1], kv[0]))
    hits = [s for s, _ in ranked if s in members]
    n_r, n_h = len(ranked), len(hits)
    w_total = sum(abs(stats[s]) for s in hits)
    run, best = 0.0, 0.0
    for s, v in ranked:
        run += abs(v) / w_total if s in members else -1.0 / (n_r - n_h)
        if abs(run) > abs(best):
            best = run
    return best


def test_enrichment_score_equals_running_sum(spark):
    rng = random.Random(11)
    stats = {f"S{i:03d}": rng.gauss(0, 2) for i in range(120)}
    sets = {f"set{k}": set(rng.sample(sorted(stats), rng.randint(15, 40))) for k in range(6)}
    rank_rows = [("cmp", s, v) for s, v in stats.items()]
    rank = (spark.createDataFrame(rank_rows, "comparison_id string, symbol string, stat double")
            .withColumn("rank", F.row_number().over(
                Window.partitionBy("comparison_id").orderBy(F.col("stat").desc(), "symbol")))
            .withColumn("n_ranked", F.lit(len(stats))))
    members = spark.createDataFrame([("go", k, s) for k, v in sets.items() for s in v],
                                    "collection string, set_name string, symbol string")
    got = {r.set_name: r.es for r in gsea.enrichment_scores(rank, members).collect()}
    for name, mem in sets.items():
        assert math.isclose(got[name], _brute_force_es(stats, mem), abs_tol=1e-12)


def test_size_factors_follow_sample_scaling(spark):
    rng = random.Random(5)
    base = {f"g{i}": rng.randint(1, 500) for i in range(50)}
    scale = {"a": 1, "b": 2, "c": 3}
    rows = [(g, s, c * k) for g, c in base.items() for s, k in scale.items()]
    counts = spark.createDataFrame(rows, "gene_id string, sample_id string, read_count bigint")
    members = spark.createDataFrame([("all", s) for s in scale], "scope string, sample_id string")
    scoped = normalise.scoped_counts(counts, members)
    f = {r.sample_id: r.size_factor for r in normalise.size_factors(scoped, members).collect()}
    assert math.isclose(f["b"] / f["a"], 2.0, rel_tol=1e-9)
    assert math.isclose(f["c"] / f["a"], 3.0, rel_tol=1e-9)
    assert math.isclose(f["a"] * f["b"] * f["c"], 1.0, rel_tol=1e-9)


def test_qc_log_sections_single_end_and_other_files(spark):
    lines = ["Read1 before filtering:", "total reads: 100", "total bases: 5000",
             "Q20 bases: 4900(98.0%)", "Q30 bases: 4500(90.0%)", "",
             "Read1 after filtering:", "total reads: 90", "total bases: 4400",
             "Q20 bases: 4350(98.9%)", "Q30 bases: 4000(90.9%)", "", "Filtering result:",
             "reads passed filter: 90"]
    rows = [("results/qc/s9.log.txt", i + 1, t) for i, t in enumerate(lines)]
    rows += [("results/qc/s9.json", 1, "total reads: 7")]
    logs = spark.createDataFrame(rows, "log_path string, line_no int, line string")
    got = [r.asDict() for r in qclogs.qc_table(logs).collect()]
    assert got == [{"sample_name": "s9_1", "before_total_reads": "100", "before_total_bases": "5000",
                    "before_q20_bases": "4900(98.0%)", "before_q30_bases": "4500(90.0%)",
                    "after_total_reads": "90", "after_total_bases": "4400",
                    "after_q20_bases": "4350(98.9%)", "after_q30_bases": "4000(90.9%)"}]


def test_response_breadth_counts_hits_per_gene(spark):
    from genetally.plans.analysis import breadth_table

    rows = [("c1", "g1", 1e-4, 2.0), ("c2", "g1", 1e-3, -1.5), ("c3", "g1", 0.5, 3.0),
            ("c1", "g2", 1e-5, 0.5), ("c2", "g2", 0.01, 0.9), ("c1", "g3", None, None),
            ("c2", "g3", 0.2, 0.1)]
    res = spark.createDataFrame(rows, "comparison_id string, gene_id string, pvalue double, "
                                      "log2_fold_change double")
    got = {r.gene_id: r.asDict() for r in breadth_table(res).collect()}
    assert set(got) == {"g1", "g2"}
    assert (got["g1"]["n_tested"], got["g1"]["n_up"], got["g1"]["n_down"]) == (3, 1, 1)
    assert (got["g1"]["up_in"], got["g1"]["down_in"], got["g1"]["specific"]) == ("c1", "c2", False)
    assert (got["g2"]["n_up"], got["g2"]["up_in"], got["g2"]["specific"]) == (1, "c2", True)


def test_sorted_alignment_files_are_in_position_order(spark, data_root, tmp_path):
    import glob
    import os

    import pyarrow.parquet as pq

    from genetally.plans import steps

    out = str(tmp_path / "sorted")
    steps.alignment_filter_sort(spark, f"{data_root}/sf0.001", out_dir=out)
    samples = sorted(glob.glob(os.path.join(out, "sample_id=*")))
    assert samples
    for folder in samples:
        keys = []
        for part in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
            t = pq.read_table(part, columns=["rname", "pos", "flag"])
            keys += list(zip(t.column("rname").to_pylist(), t.column("pos").to_pylist()))
            assert all(f & 4 == 0 for f in t.column("flag").to_pylist())
        as_bytes = [(r.encode(), p) for r, p in keys]
        assert as_bytes == sorted(as_bytes)


def test_junction_reads_count_introns_of_unique_spliced_reads(spark):
    rows = [
        ("x/s1.sorted.bam", "r1", 0, "chr1", 100, 60, "10M90N20M", 1),    # intron 110-199
        ("x/s1.sorted.bam", "r1", 0, "chr1", 100, 60, "10M90N20M", 1),    # repeated row counts once
        ("x/s1.sorted.bam", "r2", 16, "chr1", 105, 60, "5M90N5M10N5M", None),  # 110-199 and 205-214
        ("x/s1.sorted.bam", "r3", 256, "chr1", 100, 60, "10M90N20M", 1),  # secondary: ignored
        ("x/s1.sorted.bam", "r4", 0, "chr1", 100, 60, "10M90N20M", 3),    # multi-mapped: ignored
        ("x/s2.sorted.bam", "r5", 0, "chr2", 1, 60, "2S8M5D3M", 1),       # no intron
    ]
    alns = spark.createDataFrame(rows, RECORD_SCHEMA)
    known = spark.createDataFrame([("chr1", 110, 199)], "seqname string, intron_start bigint, intron_end bigint")
    got = sorted(tuple(r) for r in alignments.junction_reads(alns, known).collect())
    assert got == [("s1", "chr1", 110, 199, 2, True), ("s1", "chr1", 205, 214, 1, False)]


def test_large_raw_matrix_is_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(matrix, "TASK_CELLS", 10)
    genes = spark.createDataFrame([(f"g{n:02}", n) for n in range(40)], "gene_id string, length int")
    long = spark.createDataFrame([(f"g{n:02}", s, n) for n in range(40) for s in ("a", "b")], "gene_id string, sample_id string, read_count long")
    summary = spark.createDataFrame([("a", "assigned", 1)], "sample_id string, status string, n_records long")
    wide = counting.counts_wide(long, genes, ["a", "b"], n_genes=40).repartition(4)
    write_raw_matrix(CountResult(summary, ["a", "b"], genes, wide, long, long), str(tmp_path))
    write_published(long.withColumn("gene_name", F.when(F.col("gene_id") > "g20", "name")), ["a", "b"], f"{tmp_path}/counts")
    for table in ("raw_counts", "counts"):
        assert len(list((tmp_path / table).glob("part-*"))) > 1
        rows = spark.read.csv(str(tmp_path / table), sep="\t", header=True).select("gene_id", "a", "b").collect()
        assert sorted(map(tuple, rows)) == [(f"g{n:02}", str(n), str(n)) for n in range(40)]


def test_gram_matrix_comes_in_small_parts():
    X = np.random.default_rng(1).normal(size=(3, 900))
    parts = list(embedding._partial_gram([pd.DataFrame({"scope": "all", "x": list(X)})]))
    assert max(map(len, parts)) <= 1 << 18
    whole = pd.concat(parts)
    G = np.full((900, 900), np.nan)
    G[whole["i"], whole["j"]] = whole["g"]
    assert len(whole) == G.size and np.allclose(G, X.T @ X)
