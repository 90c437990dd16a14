"""Strandedness of libraries from a few records laid out by hand."""

from __future__ import annotations

from genetally.operators import counting


def test_kind_follows_the_strands_of_assigned_reads(spark):
    exon = lambda gene, start, end, strand: ("chr1", "s", "exon", start, end, ".", strand, ".", f'gene_id "{gene}";')
    genes = spark.createDataFrame([exon("A", 1, 100, "+"), exon("A", 90, 120, "-"), exon("B", 500, 600, "-")],
                                  "seqname string, source string, feature string, start long, end long, score string, strand string, frame string, attributes string")
    # Flag 16 is a read on the reverse strand; 64 and 128 mark first and second mates.
    reads = {"reverse": [(16, 10), (16, 20), (0, 510), (65, 520)], "forward": [(0, 10), (16, 510), (129 + 16, 30)], "mixed": [(0, 10), (16, 10)],
             "both": [(0, 85), (16, 85)], "silent": [(4, 0), (0, 300)]}
    rows = [(f"x/{name}.sorted.bam", f"q{n}", flag, "chr1", pos, 60, "20M" if flag != 4 else "*", 1) for name, found in reads.items() for n, (flag, pos) in enumerate(found)]
    alignments = spark.createDataFrame(rows, "bam_path string, qname string, flag int, rname string, pos long, mapq int, cigar string, nh int")
    found = {r.sample_id: tuple(r)[1:] for r in counting.strandedness(alignments, genes).collect()}
    assert found == {"reverse": (4, 4, 100.0, "reverse"), "forward": (3, 0, 0.0, "forward"), "mixed": (2, 1, 50.0, "unstranded"),
                     "both": (2, 2, 100.0, "reverse"), "silent": (0, 0, None, None)}
