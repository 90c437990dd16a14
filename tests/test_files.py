"""Raw-file readers: tables written out as text files and read back give the same rows."""

from __future__ import annotations

import gzip
import os

import pandas as pd
import pytest

from genetally.sources import files
from genetally.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def _table(spark, folder, name) -> pd.DataFrame:
    return read_table(spark, folder, name).toPandas()


def _base(path: str) -> str:
    return path.rstrip("/").split("/")[-1]


def test_gtf_round_trip(spark, small, tmp_path):
    feats = _table(spark, small, "gene_features")
    path = tmp_path / "genome.gtf"
    with open(path, "w") as out:
        out.write("#!genome-build test\n")
        for r in feats.itertuples(index=False):
            out.write("\t".join(str(v) for v in r) + "\n")
    got = files.read_gtf(spark, str(path)).toPandas()
    assert sorted(map(tuple, got.astype(str).values)) == sorted(map(tuple, feats.astype(str).values))


def test_transcript_gtfs_round_trip(spark, small, tmp_path):
    quant = _table(spark, small, "transcript_quant")
    for file_path, rows in quant.groupby("file_path"):
        sample = file_path.split("/")[-2]
        os.makedirs(tmp_path / "quant" / sample)
        with open(tmp_path / "quant" / sample / "transcript.gtf", "w") as out:
            out.write("# quantifier header\n")
            for r in rows.drop(columns="file_path").itertuples(index=False):
                out.write("\t".join(str(v) for v in r) + "\n")
    got = files.read_transcript_gtfs(spark, str(tmp_path / "quant")).toPandas()
    got["file_path"] = got["file_path"].map(lambda p: p.split("/")[-2])
    quant["file_path"] = quant["file_path"].map(lambda p: p.split("/")[-2])
    assert sorted(map(tuple, got.astype(str).values)) == sorted(map(tuple, quant.astype(str).values))


def test_qc_logs_round_trip(spark, small, tmp_path):
    logs = _table(spark, small, "qc_logs").drop_duplicates()
    os.makedirs(tmp_path / "qc")
    want = set()
    for log_path, rows in logs.groupby("log_path"):
        rows = rows.sort_values("line_no")
        assert list(rows["line_no"]) == list(range(1, len(rows) + 1))
        with open(tmp_path / "qc" / _base(log_path), "w") as out:
            out.write("\n".join(rows["line"]) + "\n")
        want |= {(_base(log_path), n, t) for n, t in zip(rows["line_no"], rows["line"])}
    got = files.read_qc_logs(spark, str(tmp_path / "qc")).collect()
    assert {(_base(r.log_path), r.line_no, r.line) for r in got} == want


def test_gmt_round_trip(spark, small, tmp_path):
    lines = _table(spark, small, "gene_set_lines").drop_duplicates()
    for collection, rows in lines.groupby("collection"):
        rows = rows.sort_values("line_no")
        path = tmp_path / f"{collection}.gmt"
        path.write_text("\n".join(rows["line"]) + "\n")
        got = files.read_gmt(spark, str(path), collection).orderBy("line_no").collect()
        assert [r.line for r in got] == list(rows["line"])
        assert {r.collection for r in got} == {collection}


def test_sam_round_trip(spark, small, tmp_path):
    alns = _table(spark, small, "alignments")
    os.makedirs(tmp_path / "align")
    for bam_path, rows in alns.groupby("bam_path"):
        with open(tmp_path / "align" / _base(bam_path), "w") as out:
            out.write("@HD\tVN:1.6\tSO:coordinate\n@SQ\tSN:chr1\tLN:248956422\n")
            for r in rows.itertuples(index=False):
                tags = "" if pd.isna(r.nh) else f"\tNH:i:{int(r.nh)}"
                out.write(f"{r.qname}\t{r.flag}\t{r.rname}\t{r.pos}\t{r.mapq}\t{r.cigar}\t*\t0\t0\tACGT\tIIII"
                          f"\tAS:i:0{tags}\n")
    got = files.read_sam(spark, str(tmp_path / "align")).collect()
    key = lambda t: tuple("" if v is None or (isinstance(v, float) and pd.isna(v)) else str(v) for v in t)
    got_rows = sorted(key((_base(r.bam_path), r.qname, r.flag, r.rname, r.pos, r.mapq, r.cigar,
                           r.nh)) for r in got)
    want_rows = sorted(key((_base(r.bam_path), r.qname, r.flag, r.rname, r.pos, r.mapq, r.cigar,
                            None if pd.isna(r.nh) else int(r.nh))) for r in alns.itertuples(index=False))
    assert got_rows == want_rows


def test_fastq_listing_and_records_round_trip(spark, small, tmp_path):
    recs = _table(spark, small, "fastq_records").drop_duplicates(["file_path", "rec_no"])
    raw = tmp_path / "raw"
    os.makedirs(raw)
    want = set()
    for file_path, rows in recs.groupby("file_path"):
        rows = rows.sort_values("rec_no")
        assert list(rows["rec_no"]) == list(range(1, len(rows) + 1))
        text = "".join(f"{h}\n{s}\n+\n{q}\n" for h, s, q in zip(rows["header"], rows["seq"], rows["qual"]))
        name = _base(file_path)
        if name.endswith(".gz"):
            with gzip.open(raw / name, "wt") as out:
                out.write(text)
        else:
            (raw / name).write_text(text)
        want |= {(name, n, h, s, q) for n, h, s, q in zip(rows["rec_no"], rows["header"], rows["seq"], rows["qual"])}
    listing = files.list_read_files(spark, str(raw))
    assert {_base(r.path) for r in listing.collect()} == {w[0] for w in want}
    got = files.read_fastq(spark, listing).collect()
    assert {(_base(r.file_path), r.rec_no, r.header, r.seq, r.qual) for r in got} == want


def test_sheet_and_comparisons(spark, tmp_path):
    # Made-up sheets: a title line, a note, two comparison lines, one with blanks.
    (tmp_path / "sheet.csv").write_text("sample_name,cell_type,treatment\nA_ctrl_1 ,A,ctrl\nA_dexa_1.fq.gz,A,\n")
    (tmp_path / "comparisons.csv").write_text("Comparisons\nnote: control first\nA,ctrl,A,dexa\n B , ctrl ,B,\n")
    sheet = files.read_sample_sheet(spark, str(tmp_path / "sheet.csv")).collect()
    assert [tuple(r) for r in sheet] == [("A_ctrl_1 ", "A", "ctrl"), ("A_dexa_1.fq.gz", "A", None)]
    comps = files.read_comparison_sheet(spark, str(tmp_path / "comparisons.csv")).orderBy("line_no").collect()
    assert [tuple(r) for r in comps] == [(1, "Comparisons", None, None, None),
                                        (2, "note: control first", None, None, None),
                                        (3, "A", "ctrl", "A", "dexa"), (4, "B", "ctrl", "B", None)]


def test_count_matrix_to_long(spark, tmp_path):
    # Made-up counter output: comment line, annotation columns, two alignment columns.
    (tmp_path / "counts.txt").write_text(
        "# Program:counter; Command:...\n"
        "Geneid\tChr\tStart\tEnd\tStrand\tLength\tres/align/s1.sorted.bam\tres/align/s2.sorted.bam\n"
        "G1\tchr1;chr1\t10;50\t20;60\t+;+\t22\t5\t0\n"
        "G2\tchr2\t5\t9\t-\t5\t0\t7\n")
    got = {tuple(r) for r in files.read_count_matrix(spark, str(tmp_path / "counts.txt")).collect()}
    assert got == {("G1", "s1", 5), ("G1", "s2", 0), ("G2", "s1", 0), ("G2", "s2", 7)}


def test_published_counts_to_long(spark, tmp_path):
    # Made-up published table: gene id, gene name (one missing), two samples.
    (tmp_path / "counts.tsv").write_text("Geneid\tGene name\ts1\ts2\nG1\tABC1\t5\t0\nG2\t\t0\t7\n")
    got = {tuple(r) for r in files.read_published_counts(spark, str(tmp_path / "counts.tsv")).collect()}
    assert got == {("G1", "ABC1", "s1", 5), ("G1", "ABC1", "s2", 0), ("G2", None, "s1", 0), ("G2", None, "s2", 7)}
