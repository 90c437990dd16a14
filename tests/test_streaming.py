"""Streaming jobs resume from their checkpoint without losing or doubling rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from genetally.operators import counting
from genetally.sources.tables import Tables
from genetally.streaming import jobs
from test_operators import FEATURE_SCHEMA, RECORD_SCHEMA, _exon


def _rows(df):
    return {tuple(r) for r in df.select("gene_id", "sample_id", "read_count").collect()}


def test_gene_counts_resume_after_stop(spark, data_root, tmp_path):
    tables = Tables(spark, f"{data_root}/sf0.001")
    alignments = tables.alignments
    first = alignments.where(F.xxhash64("qname") % 2 == 0)
    # The second delivery repeats part of the first one: repeats must count once.
    second = alignments.where(F.xxhash64("qname") % 2 != 0).unionByName(first.limit(200))
    inbox, table, ckpt = str(tmp_path / "inbox"), str(tmp_path / "counts"), str(tmp_path / "ckpt")

    first.repartition(3).write.mode("append").parquet(inbox)
    jobs.stream_gene_counts(spark, inbox, tables.gene_features, table, ckpt, max_files=1)
    second.repartition(2).write.mode("append").parquet(inbox)
    got = jobs.stream_gene_counts(spark, inbox, tables.gene_features, table, ckpt, max_files=1)
    # A further run with nothing new changes nothing.
    got = jobs.stream_gene_counts(spark, inbox, tables.gene_features, table, ckpt)

    asg = counting.record_assignments(alignments, tables.gene_features)
    want = counting.assigned_counts(asg, tables.gene_features)
    assert _rows(got) == _rows(want)


@pytest.mark.parametrize("task_records, shuffled", [(1000, False), (2, True)])
def test_new_records_are_shuffled_again_only_if_a_task_holds_too_many(spark, tmp_path, monkeypatch, task_records, shuffled):
    monkeypatch.setattr(counting, "TASK_RECORDS", task_records)
    features = spark.createDataFrame([_exon("chr1", 1, 50, "G1"), _exon("chr1", 40, 90, "G2")], FEATURE_SCHEMA)
    record = lambda name, flag=0, pos=5, nh=1, bam="b/s1.sorted.bam": (bam, name, flag, "chr1", pos, 60, "9M", nh)
    rows = [*[record(f"q{n}") for n in range(30)], record("q1"), record("no tag", nh=None), record("no file", bam=None), record("none", flag=None),
            record("unmapped", 4), record("secondary", 256), record("multi", nh=2), record("both genes", pos=40), record("outside", pos=200)]
    for n in range(2):  # the second delivery repeats the first
        spark.createDataFrame(rows + [record(f"late{n}", pos=70)], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/inbox")
    plans, write = [], jobs.snapshots.write
    monkeypatch.setattr(jobs.snapshots, "write", lambda df, *args: (plans.append(df._jdf.queryExecution().executedPlan().toString()), write(df, *args)))
    found = jobs.stream_gene_counts(spark, f"{tmp_path}/inbox", features, f"{tmp_path}/table", f"{tmp_path}/checkpoint", max_files=1)
    assert _rows(found) == {("G1", "s1", 31), ("G1", None, 1), ("G2", "s1", 2)}
    assert len(plans) == 2 and ("Exchange hashpartitioning(bam_path" in plans[0]) == shuffled


def test_manifest_upsert_is_idempotent(spark, data_root, tmp_path):
    listing = Tables(spark, f"{data_root}/sf0.001").fastq_files
    inbox, table, ckpt = str(tmp_path / "inbox"), str(tmp_path / "manifest"), str(tmp_path / "ckpt")
    listing.repartition(2).write.mode("append").parquet(inbox)
    once = jobs.stream_manifest(spark, inbox, table, ckpt, max_files=1)
    before = {tuple(r) for r in once.collect()}
    # The same listing delivered again: the manifest stays as it is.
    listing.repartition(1).write.mode("append").parquet(inbox)
    again = {tuple(r) for r in jobs.stream_manifest(spark, inbox, table, ckpt).collect()}
    assert before == again
    want = {tuple(r) for r in jobs.manifest_from_versions(
        listing.select("path", "size_bytes", "modified_at").distinct()).collect()}
    assert again == want
