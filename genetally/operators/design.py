"""Sample sheet, raw-file discovery, comparisons and sample-set checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from genetally.functions import names


def clean_sheet(seq_samples: DataFrame) -> DataFrame:
    """Sheet rows with cleaned sample ids; null, repeated and conflicting rows resolved.

    Rows with a null cell_type or treatment are dropped, identical rows count once,
    and a sample id given different cell types or treatments is dropped.
    """
    rows = (seq_samples.where(F.col("cell_type").isNotNull() & F.col("treatment").isNotNull())
            .select(names.sheet_sample_id(F.col("sample_name")).alias("sample_id"),
                    "cell_type", "treatment").distinct())
    w = Window.partitionBy("sample_id")
    return (rows.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") == 1).drop("_n"))


def sheet_ids(seq_samples: DataFrame) -> DataFrame:
    """Cleaned sample ids of every sheet row, including rows with nulls."""
    return seq_samples.select(names.sheet_sample_id(F.col("sample_name")).alias("sample_id")).distinct()


def listed_read_files(fastq_files: DataFrame) -> DataFrame:
    """Raw read files named '<stem>_<1|2>.fastq' or '.fq.gz': the latest path per (stem, mate).

    Ties on modified_at go to the greater path.
    """
    files = (fastq_files
             .select("path", "modified_at",
                     names.read_file_stem(F.col("path"), strict=True).alias("sample_id"),
                     names.read_file_mate(F.col("path"), strict=True).alias("mate"))
             .where(F.col("sample_id").isNotNull()))
    return (files.groupBy("sample_id", "mate")
            .agg(F.max_by("path", F.struct("modified_at", "path")).alias("path")))


def discover_samples(seq_samples: DataFrame, fastq_files: DataFrame) -> DataFrame:
    """Manifest: sheet samples with their mate-1 and mate-2 files and the library layout."""
    sheet = clean_sheet(seq_samples)
    files = listed_read_files(fastq_files)
    per_sample = files.groupBy("sample_id").agg(
        F.max(F.when(F.col("mate") == 1, F.col("path"))).alias("fq1"),
        F.max(F.when(F.col("mate") == 2, F.col("path"))).alias("fq2"))
    return (sheet.join(per_sample, "sample_id")
            .where(F.col("fq1").isNotNull())
            .select("sample_id", "cell_type", "treatment", "fq1", "fq2",
                    F.when(F.col("fq2").isNotNull(), "PE").otherwise("SE").alias("layout")))


def unknown_read_files(seq_samples: DataFrame, fastq_files: DataFrame) -> DataFrame:
    """Listed read files whose stem names no sheet sample."""
    files = fastq_files.select(
        "path", names.read_file_stem(F.col("path"), strict=True).alias("sample_id")
    ).where(F.col("sample_id").isNotNull())
    return files.join(sheet_ids(seq_samples), "sample_id", "left_anti")


def samples_without_files(seq_samples: DataFrame, fastq_files: DataFrame) -> DataFrame:
    """Sample ids of the sheet, those of incomplete rows included, without a mate-1 read file."""
    mate1 = listed_read_files(fastq_files).where(F.col("mate") == 1).select("sample_id")
    return sheet_ids(seq_samples).join(mate1, "sample_id", "left_anti")


def comparisons(contrasts: DataFrame) -> DataFrame:
    """Comparison lines (after the two leading lines), trimmed, with a comparison id."""
    cols = ["ctrl_cell_type", "ctrl_group", "treat_cell_type", "treat_group"]
    lines = contrasts.where(F.col("line_no") > 2).select(*[names.trimmed(F.col(c)).alias(c) for c in cols])
    lines = lines.where(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False)).distinct()
    cid = F.concat(F.col("ctrl_cell_type"), F.lit("_"), F.col("ctrl_group"), F.lit("_vs_"),
                   F.col("treat_cell_type"), F.lit("_"), F.col("treat_group"))
    return lines.select(cid.alias("comparison_id"), *cols).distinct()


def comparison_cells(contrasts: DataFrame, seq_samples: DataFrame, count_samples: DataFrame) -> DataFrame:
    """Control and treated samples of every comparison (one row per comparison, side, sample).

    ``count_samples`` holds the sample ids that have alignments. Both sides of every
    comparison resolve in one join (the sheet is small, so AQE broadcasts it once its
    size is measured), without a driver loop over comparisons.
    """
    sheet = clean_sheet(seq_samples).join(count_samples.select("sample_id").distinct(), "sample_id")
    comps = comparisons(contrasts)
    sides = comps.select("comparison_id", F.explode(F.array(
        F.struct(F.lit("ctrl").alias("side"), F.col("ctrl_cell_type").alias("cell_type"),
                 F.col("ctrl_group").alias("treatment")),
        F.struct(F.lit("treat").alias("side"), F.col("treat_cell_type").alias("cell_type"),
                 F.col("treat_group").alias("treatment")))).alias("s")
    ).select("comparison_id", "s.*")
    return (sides.join(sheet, ["cell_type", "treatment"])
            .select("comparison_id", "side", "sample_id", "cell_type", "treatment").distinct())


def sample_mismatches(count_samples: DataFrame, seq_samples: DataFrame) -> DataFrame:
    """Sample ids found only in the count data ('not_in_sheet') or only in the sheet ('no_counts')."""
    counted = count_samples.select("sample_id").distinct().withColumn("in_counts", F.lit(True))
    sheet = sheet_ids(seq_samples).withColumn("in_sheet", F.lit(True))
    both = counted.join(sheet, "sample_id", "full_outer")
    return (both.where(F.col("in_counts").isNull() | F.col("in_sheet").isNull())
            .select("sample_id", F.when(F.col("in_sheet").isNull(), "not_in_sheet")
                    .otherwise("no_counts").alias("problem")))
