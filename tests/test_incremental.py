"""The published counts follow deliveries of samples; runs that stop are made good."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from genetally.plans import incremental
from genetally.streaming import snapshots
from test_operators import FEATURE_SCHEMA, RECORD_SCHEMA, _exon


def _reads(sample, *starts):
    return [(f"b/{sample}.sorted.bam", f"q{n}", 0, "chr1", start, 60, "5M", 1) for n, start in enumerate(starts)]


def test_only_new_and_changed_samples_are_counted(spark, tmp_path, monkeypatch):
    features = spark.createDataFrame([_exon("chr1", 1, 50, "g1", "+", "t1"), _exon("chr1", 101, 150, "g2", "+", "t2"), _exon("chr1", 201, 250, "unread", "+", "t3")], FEATURE_SCHEMA)
    symbols = spark.createDataFrame([("g1", "ONE", incremental.annotation.HUMAN)], "gene_stable_id string, gene_name string, organism string")
    table = lambda rows: spark.createDataFrame(rows, RECORD_SCHEMA)
    update = lambda rows, exons=features: {(r.gene_id, r.sample_id): (r.gene_name, r.read_count, r.counted_in) for r in
                                           incremental.update_counts(table(rows), exons, symbols, str(tmp_path / "store")).collect()}
    same, grown, new = _reads("same", 1, 2), _reads("grown", 3), _reads("new", 900)
    assert update(same + grown) == {("g1", "same"): ("ONE", 2, 1), ("g1", "grown"): ("ONE", 1, 1)}

    second = same[::-1] + same + _reads("grown", 3, 101) + new
    want = {("g1", "same"): ("ONE", 2, 1), ("g1", "grown"): ("ONE", 1, 2), ("g1", "new"): ("ONE", 0, 2),
            ("g2", "same"): (None, 0, 1), ("g2", "grown"): (None, 1, 2), ("g2", "new"): (None, 0, 2)}
    write = snapshots.write
    for stop in ("samples", "published"):     # the run stops before either list is written
        def stopping(df, path, version):
            if path.endswith(stop):
                raise OSError("stopped")
            write(df, path, version)
        monkeypatch.setattr(snapshots, "write", stopping)
        with pytest.raises(OSError):
            update(second)
    monkeypatch.setattr(snapshots, "write", write)
    assert update(second) == want
    assert update(second) == want and snapshots.committed_versions(spark, str(tmp_path / "store/samples")) == [1, 2]
    assert update(new) == want     # samples that a delivery lacks stay
    assert update(second, features.where(~F.col("attributes").contains("g2"))) == {
        ("g1", "same"): ("ONE", 2, 3), ("g1", "grown"): ("ONE", 1, 3), ("g1", "new"): ("ONE", 0, 3)}
