"""Session helpers: building a session and finding shared work folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings every job relies on: UTC timestamps, AQE with skew-join
# splitting and partition coalescing. Joins with small derived tables (per-sample
# or per-comparison figures) carry no broadcast hint: AQE measures their actual
# size at run time and broadcasts them only below the threshold, otherwise the
# join stays a sort-merge join.
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Per-gene model rows carry one value per sample; smaller Arrow batches keep a
    # Python worker's batch bounded when comparisons hold many samples.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    # Streaming de-duplication keeps one key per distinct record; RocksDB keeps that
    # state on local disk of the executors instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "genetally", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Build (or fetch) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**_DEFAULTS, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, setting one only when none is configured.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as is.
    Only when it is unset (a local test session) is ``fallback`` (or a fresh local
    folder) installed.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if fallback is None:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            import tempfile
            fallback = tempfile.mkdtemp(prefix="genetally-ckpt-")
        configured = fallback
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job's outputs."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/genetally/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back, which cuts its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local folders can be listed by Python code."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)


_SHIPPED_FLAG = "spark.genetally.pyfiles.shipped"
BATCH_BYTES = "8MB"  # of an Arrow batch: a row holds a value per sample, or megabytes of text, so a row count bounds nothing


def ship_package(spark: SparkSession) -> None:
    """Make the ``genetally`` package importable by Python workers (once per session) and bound their Arrow batches.

    Python steps (``mapInPandas``) unpickle functions by module reference, so the
    workers need the package. When it is installed on the executors this is a no-op
    in effect; otherwise the package is zipped on the driver and added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    import shutil
    import tempfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="genetally-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "genetally"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="genetally")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")
