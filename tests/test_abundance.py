"""Transcript abundance on small annotations and reads made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from genetally.operators import abundance, groups
from test_operators import FEATURE_SCHEMA, RECORD_SCHEMA, _exon

BLOCKS = {"30M": [(0, 30)], "8M40N9M": [(0, 8), (48, 57)], "5S12M": [(0, 12)]}


def _exon_strand(flag):
    read = "-" if flag & 16 else "+"
    if flag & 64 or not flag & 1:
        return "+-"[read == "+"]
    return read if flag & 128 else None


def _fits(exons, flag, pos, cigar):
    """Transcripts that a read fits, by looking at every base."""
    blocks = BLOCKS[cigar]
    aligned = {pos + i for a, b in blocks for i in range(a, b)}
    skipped = set(range(pos, pos + blocks[-1][1])) - aligned
    held = {}
    for name in {e[3] for e in exons}:
        own = [e for e in exons if e[3] == name]
        if not any(e[1] <= p <= e[2] for e in own for p in skipped):
            held[name] = sum(any(e[1] <= p <= e[2] and e[4] == _exon_strand(flag) for e in own) for p in aligned)
    most = max(held.values(), default=0)
    return tuple(sorted(t for t, bases in held.items() if bases == most)) if most else ()


def _likelihood(counts, share, length):
    return sum(n * math.log(sum(share[t] / length[t] for t in fits)) for fits, n in counts.items())


def test_shares_are_the_likeliest_ones(spark):
    rng = random.Random(7)
    exons = [("chr1", start, start + rng.randint(0, 90), f"T{n % 11}", "+-"[n % 11 % 2]) for n in range(40) for start in [rng.randint(1, 900)]]
    reads = [(f"b/s{n % 2}.sorted.bam", f"q{n}", rng.choice([0, 16, 65, 81, 129, 145, 4, 256, 1]), "chr1", rng.randint(1, 950), 60,
              rng.choice(list(BLOCKS)), rng.choice([None, 1, 1, 3])) for n in range(400)] + [("b/none.sorted.bam", "q", 4, "*", 0, 0, "*", None)]
    features = spark.createDataFrame([_exon(c, s, e, "G", strand, tx) for c, s, e, tx, strand in exons], FEATURE_SCHEMA)
    table = abundance.transcript_abundance(spark.createDataFrame(reads + reads[:20], RECORD_SCHEMA), features, width=64).collect()
    length = {t: len({p for e in exons if e[3] == t for p in range(e[1], e[2] + 1)}) for t in {e[3] for e in exons}}
    assert len(table) == 3 * len(length) and all(r.length == length[r.transcript_id] for r in table)
    assert all((r.n_reads, r.fpkm, r.tpm) == (0, None, None) for r in table if r.sample_id == "none")
    for sample in ("s0", "s1"):
        counts = Counter(_fits(exons, flag, pos, cigar) for bam, _, flag, _, pos, _, cigar, nh in reads
                         if sample in bam and not flag & 260 and nh in (None, 1))
        counts.pop((), None)
        total = sum(counts.values())
        rows = {r.transcript_id: r for r in table if r.sample_id == sample}
        share = dict.fromkeys(length, 1 / len(length))
        for _ in range(3000):     # plain expectation maximisation over all transcripts at once
            new = dict.fromkeys(length, 0.0)
            for fits, n in counts.items():
                whole = sum(share[t] / length[t] for t in fits)
                for t in fits:
                    new[t] += n / total * share[t] / length[t] / whole
            share = new
        assert any(len(fits) > 1 for fits in counts) and math.isclose(sum(r.n_reads for r in rows.values()), total)
        got = _likelihood(counts, {t: r.n_reads / total for t, r in rows.items()}, length)
        assert got > _likelihood(counts, share, length) - 1e-3
        assert math.isclose(sum(r.tpm for r in rows.values()), 1e6)
        assert all(math.isclose(r.fpkm, r.n_reads * 1e9 / (r.length * total), abs_tol=1e-9) for r in rows.values())


def test_planted_shares_are_recovered(spark):
    """A long isoform and a short one that lies within it, with 30 % and 70 % of the molecules' bases."""
    rng = np.random.default_rng(1)
    features = spark.createDataFrame([_exon("chr1", 1001, 3000, "G", "-", "long"), _exon("chr1", 1001, 1500, "G", "-", "short")], FEATURE_SCHEMA)
    origin = rng.random(6000) < 0.3
    starts = np.where(origin, rng.integers(1001, 3001, 6000), rng.integers(1001, 1501, 6000))
    reads = [("b/s.sorted.bam", f"q{n}", 0, "chr1", int(start), 60, "1M", 1) for n, start in enumerate(starts)]
    got = {r.transcript_id: r.n_reads / 6000 for r in abundance.transcript_abundance(spark.createDataFrame(reads, RECORD_SCHEMA), features).collect()}
    assert got["long"] == pytest.approx(0.3, abs=0.03) and got["short"] == pytest.approx(0.7, abs=0.03)


def test_without_reads_or_annotation_nothing_fails(spark):
    features = spark.createDataFrame([_exon("chr1", 1, 9, "G", "-", "T")], FEATURE_SCHEMA)
    reads = spark.createDataFrame([("b/s.sorted.bam", "q", 0, "chr1", 1, 60, "5M", 1)], RECORD_SCHEMA)
    assert abundance.transcript_abundance(reads.limit(0), features).count() == 0
    assert abundance.transcript_abundance(reads, features.limit(0)).count() == 0


def test_long_chains_of_links_are_one_group(spark):
    links = [(n, item) for n in range(60) for item in (f"{n * 37 % 61:02}", f"{(n + 1) * 37 % 61:02}")] + [(99, "x"), (99, "y"), (98, "alone")]
    got = {r["item"]: r["group"] for r in groups.linked_groups(spark.createDataFrame(links, "bundle long, item string")).collect()}
    assert {got[f"{n:02}"] for n in range(61)} == {"00"} and (got["x"], got["y"], got["alone"]) == ("x", "x", "alone")
