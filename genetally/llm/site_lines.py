"""Boilerplate lines of a site, by the share of its pages that have them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genetally.llm.storage import documents_of, stored

MOST_PAGES = 0.1        # a line on a larger share of a host's pages is boilerplate ...
MOST_PAGES_LONG = 0.01  # ... as is a long one, which hardly repeats by chance, on a larger share than this ...
LEAST_PAGES = 5         # ... if it is on so many pages at least
LONG_LINE = 30          # characters of a long line
OWN_TEXT = 1 / 3        # pages with a smaller share of lines of their own are near copies of others and tell nothing about their lines


def _pages(documents: DataFrame, host: str) -> DataFrame:
    """``(site, page, lines)``: the distinct texts of every host with their distinct lines, blank ones left out."""
    lines = F.transform(F.split(F.col("text"), "\n"), lambda line: F.struct(F.xxhash64(F.trim(line)).alias("key"), F.length(F.trim(line)).alias("size")))
    return (documents.where(F.col(host).isNotNull() & F.col("text").isNotNull())
            .select(F.col(host).alias("site"), F.xxhash64("text").alias("page"), F.array_distinct(F.filter(lines, lambda x: x["size"] > 0)).alias("lines"))
            .dropDuplicates(["site", "page"]))


def _frequent(pages: DataFrame, totals: DataFrame, most: float, most_long: float, least: int) -> DataFrame:
    """``(site, common)``: the lines that more than ``most`` of a host's pages have, or ``most_long`` if they are long."""
    counts = pages.select("site", F.explode("lines").alias("line")).groupBy("site", F.col("line.key").alias("key")).agg(F.count("*").alias("n"), F.max("line.size").alias("size"))
    share = F.when(F.col("size") >= LONG_LINE, most_long).otherwise(most)
    # A host has fewer such lines than an average page has lines, divided by the share.
    return (counts.where(F.col("n") >= least).join(totals, "site").where(F.col("n") > share * F.col("pages"))
            .groupBy("site").agg(F.collect_set("key").alias("common")))


def _boilerplate(documents: DataFrame, host: str, most: float, most_long: float, least: int) -> DataFrame:
    """``(site, common)``: the frequent lines of a host that stand on pages with enough other text.

    Near copies of one document share most of their lines, which are its content and no boilerplate.
    """
    pages = stored(_pages(documents, host), "site_pages")
    totals = stored(pages.groupBy("site").agg(F.count("*").alias("pages")), "site_totals")
    frequent = stored(_frequent(pages, totals, most, most_long, least), "frequent_lines")
    size = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda total, x: total + x["size"])
    shared = (pages.join(frequent, "site").select("site", size(F.col("lines")).alias("size"), F.filter("lines", lambda x: F.array_contains("common", x["key"])).alias("lines"))
              .where(F.size("lines") > 0))
    return stored(_frequent(shared.where(F.col("size") - size(F.col("lines")) >= OWN_TEXT * F.col("size")), totals, most, most_long, least), "site_lines")


def without_site_lines(documents: DataFrame, host: str = "source", most: float = MOST_PAGES,
                       most_long: float = MOST_PAGES_LONG, least: int = LEAST_PAGES) -> DataFrame:
    """Drop the lines that more than ``most`` of a host's pages have, ``most_long`` for long lines, from every page of the host.

    Returns all rows and columns of ``documents`` with ``text`` cleaned, and two more columns,
    ``n_lines`` and ``n_dropped``, in place of any of the same name. Lines are compared without
    surrounding blanks; a repeated line counts once a page and is dropped each time. Pages of the
    same text count once. Blank lines stay. Pages without a host or text are left as they are, and
    so are those that have no other lines.
    """
    common = _boilerplate(documents, host, most, most_long, least).select(F.col("site").alias("_site"), F.col("common").alias("_common"))
    joined = (documents.join(common, F.col(host) == F.col("_site"), "left").withColumn("_lines", F.split(F.col("text"), "\n"))
              .withColumn("_kept", F.when(F.col("_common").isNotNull(), F.filter("_lines", lambda line: ~F.array_contains("_common", F.xxhash64(F.trim(line)))))))
    cleaned = F.coalesce(F.exists("_kept", lambda line: F.trim(line) != ""), F.lit(False))
    joined = joined.withColumn("_kept", F.when(cleaned & (F.size("_kept") < F.size("_lines")), F.col("_kept")))
    count = F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines")).cast("long")
    dropped = F.when(F.col("_kept").isNull(), 0).otherwise(F.size("_lines") - F.size("_kept")).cast("long")
    text = F.coalesce(F.array_join("_kept", "\n"), F.col("text"))
    others = [F.col(c) if c != "text" else text.alias("text") for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*others, count.alias("n_lines"), dropped.alias("n_dropped"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table without the boilerplate lines of each source."""
    return without_site_lines(documents_of(spark, folder)).select("doc_id", "source", "n_lines", "n_dropped", "text")
