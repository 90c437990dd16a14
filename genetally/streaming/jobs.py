"""Streaming jobs: gene counts, QC-table ingest and the raw-file manifest.

Each job reads its input as a stream (file source over a folder of parquet
files, any order and batch split), upserts every micro-batch into a snapshot
table (see :mod:`genetally.streaming.snapshots`) and keeps its progress in a
checkpoint folder, so a stopped job resumes without losing or doubling rows.
``trigger(availableNow=True)`` processes what is there and stops; a long-running
deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from genetally.functions import names
from genetally.operators import counting, qclogs
from genetally.operators.alignments import RECORD_COLUMNS
from genetally.session import work_dir
from genetally.sources.tables import read_table
from genetally.streaming import snapshots

COUNTS_SCHEMA = "gene_id string, sample_id string, read_count bigint"
MANIFEST_SCHEMA = "path string, size_bytes bigint, modified_at timestamp, first_seen timestamp, versions bigint"
VERSIONS_SCHEMA = "path string, size_bytes bigint, modified_at timestamp"
LINES_SCHEMA = "log_path string, line_no int, line string"
QC_SCHEMA = ", ".join(["sample_name string"] + [f"{p}_{m} string" for p in qclogs.PHASES
                                                  for _, m in qclogs.METRICS])


def _run(stream: DataFrame, handler, checkpoint: str, max_files: int | None = None) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _source(spark: SparkSession, path: str, schema, max_files: int | None):
    """File stream over ``path``: a folder of parquet files, or one parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fs, p, _ = snapshots._fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def stream_gene_counts(spark: SparkSession, alignments_path: str, gene_features: DataFrame,
                       table: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Maintain per-gene, per-sample counts of assigned reads from streamed alignment files.

    Records that can't count are left out first. Identical records are dropped across batches by
    the stream's de-duplication state; each batch's new records are assigned with the batch
    counting plan, in the tasks where that left them, and their counts added to the previous snapshot.
    """
    schema = spark.read.parquet(alignments_path).schema
    # Batches keep their partitioning by these columns only under names of their own.
    keys = [f"record_{c}" for c in RECORD_COLUMNS]
    stream = _source(spark, alignments_path, schema, max_files).where(counting.countable()).select(
        *[F.col(c).alias(key) for c, key in zip(RECORD_COLUMNS, keys)]).dropDuplicates(keys)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        asg = counting.record_assignments(batch.toDF(*RECORD_COLUMNS), gene_features, dealt=batch.rdd.getNumPartitions())
        inc = counting.assigned_counts(asg, gene_features)
        prev = snapshots.latest(spark, table, COUNTS_SCHEMA, before=batch_id)
        merged = prev.unionByName(inc).groupBy("gene_id", "sample_id").agg(
            F.sum("read_count").cast("bigint").alias("read_count"))
        snapshots.write(merged, table, batch_id)

    _run(stream, upsert, checkpoint)
    return snapshots.latest(spark, table, COUNTS_SCHEMA)


def stream_qc_ingest(spark: SparkSession, logs_path: str, table: str, checkpoint: str,
                     max_files: int | None = None) -> DataFrame:
    """Build the QC table while log lines arrive; rows are upserted by sample_name.

    Lines are kept in a line table; a batch recomputes the QC rows of the logs it
    touched from all their lines so far (sections follow line_no, not arrival).
    """
    lines_table, qc_table = f"{table}/lines", f"{table}/qc"
    stream = _source(spark, logs_path, LINES_SCHEMA, max_files).select("log_path", "line_no", "line")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        prev_lines = snapshots.latest(spark, lines_table, LINES_SCHEMA, before=batch_id)
        lines = prev_lines.unionByName(batch).distinct()
        snapshots.write(lines, lines_table, batch_id)
        lines = snapshots.latest(spark, lines_table, LINES_SCHEMA)
        touched = batch.select(names.log_sample(F.col("log_path")).alias("sample")).distinct()
        affected = lines.join(touched, names.log_sample(F.col("log_path")) == F.col("sample"),
                              "left_semi")
        fresh = qclogs.qc_table(affected)
        prev = snapshots.latest(spark, qc_table, QC_SCHEMA, before=batch_id)
        keep = prev.withColumn("sample", F.regexp_replace("sample_name", "_[12]$", "")).join(
            touched, "sample", "left_anti").drop("sample")
        snapshots.write(keep.unionByName(fresh), qc_table, batch_id)

    _run(stream, upsert, checkpoint)
    return snapshots.latest(spark, qc_table, QC_SCHEMA)


def manifest_from_versions(versions: DataFrame) -> DataFrame:
    """Current manifest row per path from all (path, size, modified) versions seen."""
    return versions.groupBy("path").agg(
        F.max_by("size_bytes", F.struct("modified_at", "size_bytes")).alias("size_bytes"),
        F.max("modified_at").alias("modified_at"), F.min("modified_at").alias("first_seen"),
        F.count(F.lit(1)).alias("versions"))


def stream_manifest(spark: SparkSession, listing_path: str, table: str, checkpoint: str,
                    max_files: int | None = None) -> DataFrame:
    """Upsert raw-file listings into a manifest keyed by path; the latest version wins."""
    versions_table, manifest_table = f"{table}/versions", f"{table}/manifest"
    stream = _source(spark, listing_path, VERSIONS_SCHEMA, max_files).select("path", "size_bytes", "modified_at")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        prev_versions = snapshots.latest(spark, versions_table, VERSIONS_SCHEMA, before=batch_id)
        snapshots.write(prev_versions.unionByName(batch).distinct(), versions_table, batch_id)
        versions = snapshots.latest(spark, versions_table, VERSIONS_SCHEMA)
        touched = batch.select("path").distinct()
        fresh = manifest_from_versions(versions.join(touched, "path", "left_semi"))
        prev = snapshots.latest(spark, manifest_table, MANIFEST_SCHEMA, before=batch_id)
        snapshots.write(prev.join(touched, "path", "left_anti").unionByName(fresh), manifest_table, batch_id)

    _run(stream, upsert, checkpoint)
    return snapshots.latest(spark, manifest_table, MANIFEST_SCHEMA)


def streaming_gene_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Counts of a folder's alignments computed as a stream (rows with read_count above 0)."""
    out = out_dir or work_dir(spark, "stream_counts")
    genes = read_table(spark, folder, "gene_features")
    return stream_gene_counts(spark, f"{folder.rstrip('/')}/alignments.parquet", genes,
                              f"{out}/table", f"{out}/checkpoint")


def streaming_qc_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """QC table of a folder's trimmer logs built as a stream."""
    out = out_dir or work_dir(spark, "stream_qc")
    return stream_qc_ingest(spark, f"{folder.rstrip('/')}/qc_logs.parquet", f"{out}/table",
                            f"{out}/checkpoint")


def manifest_upsert(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Raw-file manifest of a folder's listing, upserted as a stream."""
    out = out_dir or work_dir(spark, "manifest")
    return stream_manifest(spark, f"{folder.rstrip('/')}/fastq_files.parquet", f"{out}/table",
                           f"{out}/checkpoint")
