"""Per-position counts and read-quality checks on reads made up for the tests."""

from __future__ import annotations

from collections import Counter

import pandas as pd

from genetally.operators import read_quality


def test_characters_are_counted_in_slices(monkeypatch):
    monkeypatch.setattr(read_quality, "SLICE", 7)
    texts = ["ACGT", "", "NN", "ACé🧬A", "TTTTTTTTTTTT"]
    pdf = pd.DataFrame({"sample_id": ["a", "a", "b", "a", "b"], "mate": [1, 1, 2, 1, 2], "text": texts})
    got = Counter()
    for part in read_quality._count_characters([pdf, pdf]):
        for r in part.itertuples():
            got[r.sample_id, r.mate, r.position, chr(r.code)] += r.n
    assert got == Counter((s, m, i, c) for s, m, text in [*pdf.itertuples(index=False)] * 2 for i, c in enumerate(text, 1))


def test_each_check_warns_and_fails(spark):
    def status(seqs, quals):
        table = spark.createDataFrame([("s", 1, s, "".join(chr(33 + q) for q in qual)) for s, qual in zip(seqs, quals)], "sample_id string, mate int, seq string, qual string")
        positions = (read_quality.position_qualities(table, {"median_quality": 50, "quartile_quality": 25})
                     .join(read_quality.position_bases(table), read_quality.POSITION))
        return {r.check_name: (r.value, r.status) for r in read_quality.quality_checks(positions, table).collect()}

    assert status(["AC", "TG", "CA", "GT"], [[30, 30]] * 4) == {
        "median_quality": (30.0, "pass"), "quartile_quality": (30.0, "pass"), "base_balance": (0.0, "pass"), "n_content": (0.0, "pass"),
        "unique_reads": (100.0, "pass"), "frequent_sequence": (25.0, "fail")}
    assert status(["AN", "AN", "T", "C", "G"], [[24, 4], [24, 19], [9], [40], [40]]) == {
        "median_quality": (4.0, "fail"), "quartile_quality": (4.0, "fail"), "base_balance": (20.0, "warn"), "n_content": (100.0, "fail"),
        "unique_reads": (80.0, "pass"), "frequent_sequence": (40.0, "fail")}
