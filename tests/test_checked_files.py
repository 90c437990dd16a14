"""Malformed lines are set apart with their file and change nothing else. All records are made up."""

from __future__ import annotations

import gzip

from genetally.plans import targets
from genetally.sources import checked, files


def lines_of(part) -> set[tuple]:
    return {(r.file_path.rsplit("/", 1)[-1], r.line) for r in part.malformed.collect()}


def test_gtf(spark, tmp_path):
    exon = lambda start, end="20", strand="+": "\t".join(["chr1", "s", "exon", start, end, ".", strand, ".", 'gene_id "G1";'])
    bad = [exon("x"), exon("21"), exon("1", strand="?"), "chr1\ts\texon", exon("1") + "\tmore", " "]
    (tmp_path / "a b+c.gtf").write_text("\n".join(["# comment", "", exon("5"), *bad, exon("7", strand="-")]) + "\n")
    found = checked.read_gtf(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted((r.start, r.end, r.strand, r["attributes"]) for r in found.rows.collect()) == [(5, 20, "+", 'gene_id "G1";'), (7, 20, "-", 'gene_id "G1";')]
    assert lines_of(found) == {("a b+c.gtf", line) for line in bad}
    assert found.rows.schema == files.GTF_SCHEMA


def test_sam(spark, tmp_path):
    record = lambda pos="9", cigar="5M", flag="0", tag="\tNH:i:2": "\t".join(["q", flag, "chr1", pos, "60", cigar, "*", "0", "0", "*", "*"]) + tag
    bad = [record("x"), record("-1"), record(cigar="M5"), record(flag=""), "q\t0\tchr1"]
    (tmp_path / "s.sorted.sam").write_text("\n".join(["@HD\tVN:1.6", record(), *bad, record(tag=""), record("0", "*", "4")]))
    found = checked.read_sam(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted((r.pos, r.cigar, r.flag, r.nh or 0) for r in found.rows.collect()) == [(0, "*", 4, 2), (9, "5M", 0, 0), (9, "5M", 0, 2)]
    assert {r.bam_path.rsplit("/", 1)[-1] for r in found.rows.collect()} == {"s.sorted.bam"}
    assert lines_of(found) == {("s.sorted.sam", line) for line in bad}
    assert found.n_rows == 3


def test_fastq_goes_on_after_a_bad_line(spark, tmp_path):
    (tmp_path / "s_1.fastq").write_text("@a\nAC\n+\nII\njunk\n@b\nGT\n+\n@I\n@cut\nAC\n")
    with gzip.open(tmp_path / "s_2.fq.gz", "wt") as out:
        out.write("@a\nAC\n+a\nII\n@b\nAC\nII\n@c\nNN\n+\n##\n")
    (tmp_path / "empty_1.fastq").write_text("")
    found = checked.read_fastq(spark, files.list_read_files(spark, str(tmp_path)), str(tmp_path.parent / "fastq_out"))
    rows = sorted((r.file_path[-9:], r.rec_no, r.header, r.seq, r.qual) for r in found.rows.collect())
    assert rows == [("s_1.fastq", 1, "@a", "AC", "II"), ("s_1.fastq", 2, "@b", "GT", "@I"), ("s_2.fq.gz", 1, "@a", "AC", "II"), ("s_2.fq.gz", 2, "@c", "NN", "##")]
    assert lines_of(found) == {("s_1.fastq", line) for line in ("junk", "@cut", "AC")} | {("s_2.fq.gz", line) for line in ("@b", "AC", "II")}


def test_counting_from_raw_files_names_genes_of_the_organism(spark, tmp_path):
    for folder in ("reads", "sam"):
        (tmp_path / folder).mkdir()
    (tmp_path / "sheet.csv").write_text("sample_name,cell_type,treatment\ns1.fq.gz,c,ctrl\ns2,c,drug\n")
    (tmp_path / "reads" / "s1_1.fastq").write_text("@a\nACGTACGTACGTACGT\n+\nIIIIIIIIIIIIIIII\nbad\n")
    for sample, positions in {"s1": ["1", "5", "x"], "s2": ["900"]}.items():
        (tmp_path / "sam" / f"{sample}.sorted.sam").write_text("\n".join(
            f"q{n}\t0\tchr1\t{pos}\t60\t10M\t*\t0\t0\t*\t*\tNH:i:1" for n, pos in enumerate(positions)))
    (tmp_path / "genes.gtf").write_text('chr1\ts\texon\t1\t50\t.\t+\t.\tgene_id "ENSMUSG1";\nchr1\ts\texon\ty\t50\t.\t+\t.\tgene_id "ENSMUSG2";\n')
    names = spark.createDataFrame([("ENSMUSG1", "Abc", "mouse"), ("ENSMUSG1", "ABC", "human")], "gene_stable_id string, gene_name string, organism string")
    found = targets.raw_file_run(spark, str(tmp_path / "sheet.csv"), str(tmp_path / "reads"), str(tmp_path / "sam"), str(tmp_path / "genes.gtf"),
                                 names, "mouse", str(tmp_path / "out"))
    assert sorted(map(tuple, found.collect())) == [("ENSMUSG1", "Abc", "s1", 2), ("ENSMUSG1", "Abc", "s2", 0)]
    kept = spark.read.parquet(str(tmp_path / "out" / "malformed_lines"))
    assert {(r.table, r.line.split("\t")[0]) for r in kept.collect()} == {("alignments", "q2"), ("gene_features", "chr1"), ("fastq_records", "bad")}
    assert spark.read.parquet(str(tmp_path / "out" / "samples_without_reads")).first().sample_id == "s2"


def test_lines_are_written_as_they_are_read(spark, tmp_path):
    """A folder for each kind would have every task hold and sort the lines of its part."""
    (tmp_path / "s1.sam").write_text("\t".join(["q1", "0", "chr1", "7", "60", "5M", "*", "0", "0", "*", "*"]) + "\nbroken\n")
    found = checked.read_sam(spark, str(tmp_path / "s1.sam"), str(tmp_path / "parsed"))
    assert [r.qname for r in found.rows.collect()] == ["q1"] and [r.line for r in found.malformed.collect()] == ["broken"]
    assert not [path for path in (tmp_path / "parsed").iterdir() if path.is_dir()]
