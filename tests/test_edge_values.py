"""Odd cells, silent genes and empty log sections, each with its expected result written out."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from genetally.functions import gtf, names
from genetally.operators import design, nbmodel, qclogs
from genetally.sources import files


def test_a_gene_silent_in_one_group_is_significant():
    counts = np.array([[0, 0, 0, 1000, 1100, 900], [100, 110, 90, 1000, 1100, 900], [5, 4, 6, 5, 6, 4]], dtype=float)
    groups, factors, alpha = np.array([0, 0, 0, 1, 1, 1]), np.ones(6), np.full(3, 0.02)
    mean, information = nbmodel.group_mle(counts, np.broadcast_to(factors, counts.shape), alpha, groups, 2)
    z = np.log(mean[:, 1] / mean[:, 0]) / np.sqrt((1 / information).sum(axis=1))
    assert z[0] > 5 and z[1] > 10 and abs(z[2]) < 1
    design_matrix = np.stack([np.ones(6), groups], axis=1)
    beta, error = nbmodel.irls_glm(counts, np.broadcast_to(factors, counts.shape), design_matrix, alpha)
    z = beta[:, 1] / error[:, 1]
    assert z[0] > 5 and z[1] > 10 and abs(z[2]) < 1


def test_text_that_is_no_finite_number_is_null(spark):
    row = spark.createDataFrame([('FPKM "nan"; TPM "2.5"; cov "inf";',)], "a string")
    found = row.select(*[gtf.numeric_attr(F.col("a"), k) for k in ("FPKM", "TPM", "cov")]).first()
    assert tuple(found) == (None, 2.5, None)


def test_all_white_space_around_a_sheet_name_goes(spark):
    assert spark.createDataFrame([("\ts1.fq.gz \n",)], "a string").select(names.sheet_sample_id(F.col("a"))).first()[0] == "s1"


def test_a_log_section_without_values_keeps_its_row(spark):
    lines = ["Read1 before filtering:", "total reads: 5", "Q20 bases: 0(nan%)", "", "Read2 before filtering:", ""]
    log = spark.createDataFrame([("qc/s1.log.txt", n, line) for n, line in enumerate(lines)], "log_path string, line_no int, line string")
    assert sorted(r.sample_name for r in qclogs.qc_table(log).collect()) == ["s1_1", "s1_2"]
    assert [r.pct for r in qclogs.qc_values(log).where("raw like '%nan%'").collect()] == [None]


def test_reports_use_every_sheet_line(spark):
    sheet = spark.createDataFrame([("a", "x", None), ("b", "x", "t")], "sample_name string, cell_type string, treatment string")
    listing = spark.createDataFrame([("raw/a_1.fq.gz", 1), ("raw/c_1.fq.gz", 1)], "path string, modified_at int")
    assert [r.sample_id for r in design.unknown_read_files(sheet, listing).collect()] == ["c"]
    assert [r.sample_id for r in design.samples_without_files(sheet, listing).collect()] == ["b"]


def test_a_malformed_annotation_line_is_reported(spark, tmp_path):
    line = 'chr1\tx\texon\t{}\t20\t.\t+\t.\tgene_id "g";\n'
    (tmp_path / "a.gtf").write_text("#comment\n" + line.format(1) + line.format("1e3"))
    with pytest.raises(Exception, match="(?i)malformed"):
        files.read_gtf(spark, str(tmp_path / "a.gtf")).collect()
