"""How much of each annotated transcript a sample holds, when reads fit several of them.

Reads are reduced to places (position, CIGAR, strand) before they meet the annotation, and then to
counts of reads that fit the same transcripts. Only these counts, which grow with the
annotation rather than with the reads, enter the model. Transcripts that share no reads, not even
through others, don't influence each other, so every such group of a sample is solved on its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from genetally.functions.cigar import aligned_blocks, skipped_regions
from genetally.operators import annotation
from genetally.operators.alignments import SECONDARY, UNMAPPED, distinct_records, has_bit
from genetally.operators.counting import BIN_WIDTH, alignment_samples, exon_strand, genome_bins, sample_list
from genetally.operators.coverage import merged_spans
from genetally.operators.groups import linked_groups
from genetally.session import ship_package, stored

PLACE = ["seqname", "pos", "cigar", "strand"]
GAP = 1e-10      # log-likelihood per read by which shares may fall short of the best ones
_STEPS = 300


def transcripts(gene_features: DataFrame) -> DataFrame:
    """``(transcript_id, length, spans)``: distinct exon bases of every transcript, as disjoint spans."""
    exons = annotation.exons(gene_features, group_key="transcript_id").where("end >= start")
    return (merged_spans(exons, ["transcript_id", "seqname"]).groupBy("transcript_id")
            .agg(F.sum(F.col("end") - F.col("start") + 1).alias("length"), F.collect_list(F.struct("seqname", "start", "end")).alias("spans")))


def read_places(alignments: DataFrame) -> DataFrame:
    """Unique, primary reads per sample and place, with the strand of the exons that they tell of."""
    flag = F.col("flag")
    return (distinct_records(alignments)
            .where(~has_bit(flag, UNMAPPED) & ~has_bit(flag, SECONDARY) & (F.col("nh").isNull() | (F.col("nh") == 1)))
            .select("sample_id", F.col("rname").alias("seqname"), "pos", "cigar", exon_strand(flag).alias("strand"))
            .where(F.col("strand").isNotNull()).groupBy("sample_id", *PLACE).agg(F.count(F.lit(1)).alias("n")))


def fitting_transcripts(places: DataFrame, gene_features: DataFrame, known: DataFrame, width: int = BIN_WIDTH) -> DataFrame:
    """For every place the transcripts, with lengths, whose exons hold the most of its aligned bases.

    Transcripts with an exon base in a part that the read skips don't fit. ``known`` is
    :func:`transcripts` of the annotation.
    """
    exons = annotation.exons(gene_features, group_key="transcript_id").where("end >= start")
    bins = (merged_spans(exons, ["transcript_id", "seqname", "strand"])
            .withColumn("bin", F.explode(genome_bins(F.col("start"), F.col("end"), width))))
    blocks = (places.select(*PLACE, F.explode(aligned_blocks()).alias("b"))
              .withColumn("bin", F.explode(genome_bins(F.col("b.block_start"), F.col("b.block_end"), width))))
    start, end = F.greatest("start", "b.block_start"), F.least("end", "b.block_end")
    # A block and a span that share several bins meet in the first only.
    held = (blocks.join(bins, ["seqname", "strand", "bin"]).where((start <= end) & (F.col("bin") == F.floor(start / F.lit(width))))
            .groupBy(*PLACE, "transcript_id").agg(F.sum(end - start + 1).alias("bases")))
    skips = F.exists("skipped", lambda gap: F.exists("spans", lambda exon: (exon["seqname"] == F.col("seqname")) & (
        exon["start"] <= gap["intron_end"]) & (exon["end"] >= gap["intron_start"])))
    fit = F.struct("transcript_id", "length")
    candidates = held.join(known, "transcript_id").withColumn("skipped", skipped_regions()).where(~skips)
    return (candidates.groupBy(*PLACE).agg(F.max("bases").alias("most"), F.collect_list(F.struct("bases", fit.alias("fit"))).alias("all"))
            .select(*PLACE, F.array_sort(F.transform(F.filter("all", lambda x: x["bases"] == F.col("most")), lambda x: x["fit"])).alias("fits")))


def likeliest_shares(A: np.ndarray, n: np.ndarray, gap: float = GAP) -> np.ndarray:
    """Shares p (sum 1) that maximise the sum of n * log(A p), to within ``gap`` per read.

    A primal-dual interior-point method. As the function is concave, the largest slope at p
    bounds what is missing to the maximum, which tells when to stop.
    """
    A, same = np.unique(A, axis=1, return_inverse=True)     # what no read can tell apart gets equal shares
    same, A, w = same.ravel(), A / A.max(), n / n.sum()
    q = np.full(A.shape[1], 1.0 / A.shape[1])
    slack = np.ones_like(q)
    best, least = q, np.inf
    for _ in range(_STEPS):
        p = q / q.sum()
        missing = (A.T @ (w / (A @ p))).max() - 1.0
        if missing < least:
            best, least = p, missing
        if missing <= gap:
            break
        f = A @ q
        slope, centre = A.T @ (w / f), 0.1 * (q @ slack) / len(q)
        H = (A * (w / f ** 2)[:, None]).T @ A + np.diag(slack / q)
        dq = np.linalg.solve(H, slope - 1.0 + centre / q)
        ds = centre / q - slack - slack / q * dq
        q = q + dq * min(1.0, 0.95 / max((-dq / q).max(), 1e-300))
        slack = slack + ds * min(1.0, 0.95 / max((-ds / slack).max(), 1e-300))
    return (best / np.bincount(same))[same]


def _share_out(batches):
    """Expected reads of each transcript of a group, from its counts of reads that fit the same ones."""
    for pdf in batches:
        rows = []
        for sample, classes in zip(pdf["sample_id"], pdf["classes"]):
            lengths = {fit["transcript_id"]: fit["length"] for c in classes for fit in c["fits"]}
            place = {name: i for i, name in enumerate(sorted(lengths))}
            A, n = np.zeros((len(classes), len(place))), np.array([c["n"] for c in classes], dtype=float)
            for row, c in zip(A, classes):
                for fit in c["fits"]:
                    row[place[fit["transcript_id"]]] = 1.0 / fit["length"]
            p = likeliest_shares(A, n) if len(place) > 1 else np.ones(1)
            rows += zip([sample] * len(place), place, (n.sum() * p).tolist())
        yield pd.DataFrame(rows, columns=["sample_id", "transcript_id", "n_reads"])


def transcript_abundance(alignments: DataFrame, gene_features: DataFrame, width: int = BIN_WIDTH) -> DataFrame:
    """Expected reads, FPKM and TPM of every annotated transcript in every sample, zeros included.

    The model: a read stems from a transcript with that one's share as probability and from all its
    bases equally often. The shares are those under which a sample's reads are likeliest. For
    reverse-stranded libraries. FPKM and TPM are null in samples without a fitting read.
    One task holds a table of transcripts x read classes of a group, which the annotation bounds.
    """
    ship_package(alignments.sparkSession)
    known = stored(transcripts(gene_features), "transcripts")
    places = stored(read_places(alignments), "read_places")
    fitting = fitting_transcripts(places.select(*PLACE).distinct(), gene_features, known, width)
    classes = stored(places.join(fitting, PLACE).groupBy("sample_id", "fits").agg(F.sum("n").alias("n")), "read_classes")

    # Should two classes have the same hash, their groups are solved together, with the same result.
    groups = linked_groups(classes.select(F.xxhash64("fits").alias("bundle"), F.explode("fits.transcript_id").alias("item")))
    shared = (classes.withColumn("item", F.col("fits")[0]["transcript_id"]).join(groups, "item").groupBy("sample_id", "group")
              .agg(F.collect_list(F.struct("fits", "n")).alias("classes"))
              .select("sample_id", "classes").mapInPandas(_share_out, "sample_id string, transcript_id string, n_reads double"))
    shared = stored(shared, "shared_reads")

    keys = ["sample_id", "transcript_id"]
    totals = (shared.join(known, "transcript_id").groupBy("sample_id")
              .agg(F.sum("n_reads").alias("total"), F.sum(F.col("n_reads") / F.col("length")).alias("density")))
    samples = [F.lit(name) for name in sample_list(alignment_samples(alignments))]
    every = known.select("transcript_id", "length", F.explode(F.array(*samples).cast("array<string>")).alias("sample_id"))
    reads = F.coalesce("n_reads", F.lit(0.0))
    return (every.join(shared, keys, "left").join(totals, "sample_id", "left")
            .select(*keys, "length", reads.alias("n_reads"), (reads * 1e9 / (F.col("length") * F.col("total"))).alias("fpkm"),
                    (reads / F.col("length") / F.col("density") * 1e6).alias("tpm")))
