"""Keeping the published counts up to date while samples arrive or are delivered again.

A store folder holds, for every run, the counts of the samples that it counted (``counts/run=<n>``),
the list of samples with the run that holds their latest counts (``samples``) and the published
table (``published``). A run counts if its list of samples is complete, which is written after the counts;
a run that stopped earlier is repeated under the same number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from genetally.functions import names
from genetally.operators import annotation, counting, matrix
from genetally.operators.alignments import RECORD_COLUMNS
from genetally.session import stored
from genetally.streaming import snapshots

_COUNTS = "gene_id string, sample_id string, read_count long"
_SAMPLES = "sample_id string, digest string, run int"
_PUBLISHED = "gene_id string, gene_name string, sample_id string, read_count long, counted_in int"


def _digest(rows: DataFrame, by: list[str]) -> DataFrame:
    """One text per group that tells sets of rows apart; order and repeated rows don't matter."""
    columns = [c for c in rows.columns if c not in by]
    # A null changes no hash, so columns could trade places unnoticed without their nulls' pattern.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    hashes = rows.select(*by, F.xxhash64(*columns, nulls).alias("a"), F.xxhash64(F.lit(1), nulls, *reversed(columns)).alias("b")).distinct()
    total = lambda name: F.sum(F.col(name).cast("decimal(38,0)")).cast("string")
    return hashes.groupBy(*by).agg(F.concat_ws(":", F.count(F.lit(1)), total("a"), total("b")).alias("digest"))


def update_counts(alignments: DataFrame, gene_features: DataFrame, gene_symbols: DataFrame, store: str,
                  organism: str = annotation.HUMAN) -> DataFrame:
    """Take in a delivery of samples and return the published counts of all samples so far.

    ``alignments`` holds whole samples, which replace their earlier versions. Only samples that are new
    or whose records differ are counted, and all of the delivery if the exons changed. ``counted_in`` is
    the run, from 1, that counted the sample. Delivering the same again changes nothing. One
    run at a time may use a ``store``.
    """
    spark = alignments.sparkSession
    samples, published = f"{store}/samples", f"{store}/published"
    known = snapshots.latest(spark, samples, _SAMPLES)
    run = max(snapshots.committed_versions(spark, samples), default=0) + 1

    records = alignments.select(*RECORD_COLUMNS).withColumn("sample_id", names.bam_sample_id(F.col("bam_path")))
    exons = _digest(annotation.gene_exons(gene_features), []).first()["digest"]
    found = _digest(records, ["sample_id"]).withColumn("digest", F.concat_ws("/", "digest", F.lit(exons)))
    changed = stored(found.join(known, ["sample_id", "digest"], "left_anti"), "changed_samples")
    if not changed.isEmpty():
        assigned = counting.record_assignments(records.join(changed, "sample_id", "left_semi"), gene_features, countable_only=True)
        counting.assigned_counts(assigned, gene_features).write.mode("overwrite").parquet(f"{store}/counts/run={run}")
        after = known.join(changed, "sample_id", "left_anti").unionByName(changed.withColumn("run", F.lit(run)))
        snapshots.write(after, samples, run)

    latest = max(snapshots.committed_versions(spark, samples), default=0)
    if latest not in snapshots.committed_versions(spark, published) and latest:
        snapshots.write(_published(snapshots.latest(spark, samples, _SAMPLES), gene_features, gene_symbols, store, organism), published, latest)
    return snapshots.latest(spark, published, _PUBLISHED)


def _published(samples: DataFrame, gene_features: DataFrame, gene_symbols: DataFrame, store: str, organism: str) -> DataFrame:
    spark = samples.sparkSession
    runs = [row["run"] for row in samples.select("run").distinct().collect()]
    counts = (spark.read.schema(f"{_COUNTS}, run int").option("basePath", f"{store}/counts").parquet(*[f"{store}/counts/run={n}" for n in runs])
              .join(samples.select("sample_id", "run"), ["sample_id", "run"]))
    genes = annotation.gene_exons(gene_features).select("gene_id").distinct()
    filled = counting.counts_filled(counts, genes, counting.sample_list(samples), kept_only=True)
    return (matrix.with_names(filled, annotation.gene_names(gene_symbols, organism)).join(samples, "sample_id")
            .select("gene_id", "gene_name", "sample_id", "read_count", F.col("run").alias("counted_in")))
