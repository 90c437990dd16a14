"""Loading the workflow's input tables from a folder of parquet files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Input tables of the workflow, one parquet dataset each.
TABLE_NAMES = (
    "seq_samples", "contrasts", "fastq_files", "fastq_records", "qc_logs", "alignments",
    "gene_features", "transcript_quant", "gene_symbols", "gene_set_lines", "descriptions",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the input tables of one data folder.

    Tables in ``given`` are taken as they are, such as those read from raw files; a job whose
    tables are all given needs no folder.
    """

    def __init__(self, spark: SparkSession, folder: str = "", given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.given = given or {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        if not self.folder:
            raise KeyError(f"no folder to read {name} from, and it isn't given")
        return read_table(self.spark, self.folder, name)

    @cached_property
    def seq_samples(self) -> DataFrame:
        return self["seq_samples"]

    @cached_property
    def contrasts(self) -> DataFrame:
        return self["contrasts"]

    @cached_property
    def fastq_files(self) -> DataFrame:
        return self["fastq_files"]

    @cached_property
    def fastq_records(self) -> DataFrame:
        return self["fastq_records"]

    @cached_property
    def qc_logs(self) -> DataFrame:
        return self["qc_logs"]

    @cached_property
    def alignments(self) -> DataFrame:
        return self["alignments"]

    @cached_property
    def gene_features(self) -> DataFrame:
        return self["gene_features"]

    @cached_property
    def transcript_quant(self) -> DataFrame:
        return self["transcript_quant"]

    @cached_property
    def gene_symbols(self) -> DataFrame:
        return self["gene_symbols"]

    @cached_property
    def gene_set_lines(self) -> DataFrame:
        return self["gene_set_lines"]

    @cached_property
    def descriptions(self) -> DataFrame:
        return self["descriptions"]
