"""Boilerplate lines, judged by how much of their own site repeats them.

For every host, the pages that contain a line are divided by all pages of the
host.  Lines above the ratio are navigation, notices and the like and go from
every page of that host; the same line elsewhere stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.session import fresh_folder
from tabletext.sources.tables import read_table

# One page in fifty: a notice may stand in one section of a site only, but a line written for its page hardly recurs that often.
BOILERPLATE_RATIO = 0.02
# A line must be on this many different pages of a host, so that small hosts keep their text.
MIN_PAGES = 5


def line_key(line: Column) -> Column:
    """What lines are compared by: a hash of the line without outer spaces."""
    return F.xxhash64(F.trim(line))


def boilerplate_lines(
    pages: DataFrame, *, host: str = "source", text: str = "text", ratio: float = BOILERPLATE_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``(host, line, pages, share)`` of the lines on more than ``ratio`` of a host's pages.

    ``line`` is a hash (see :func:`line_key`); blank lines never count.
    Exact copies of a page are one page.  Pages without a host are a host of
    their own.
    """
    key = pages.select(F.col(host).alias("host"), F.xxhash64(text).alias("page"), F.col(text).alias("text"))
    totals = key.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("total"))
    text_lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    lines = key.select("host", "page", F.explode(F.transform(text_lines, line_key)).alias("line"))
    counts = lines.distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("pages"))
    joined = counts.where(F.col("pages") >= min_pages).alias("c").join(
        totals.alias("t"), F.col("c.host").eqNullSafe(F.col("t.host"))
    )
    share = F.col("pages") / F.col("total")
    return joined.select("c.host", "line", "pages", share.alias("share")).where(F.col("share") > ratio)


def drop_boilerplate(
    docs: DataFrame, *, host: str = "source", text: str = "text", ratio: float = BOILERPLATE_RATIO, min_pages: int = MIN_PAGES,
    counted: str | None = "dropped_lines",
) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``; the column ``counted`` tells how many.

    It takes the place of a column of that name; without a name there is no
    such column.  Every row stays, also one whose lines all go.  A NULL text stays NULL.
    """
    spark = docs.sparkSession
    found = boilerplate_lines(docs, host=host, text=text, ratio=ratio, min_pages=min_pages)
    # A page of n lines has at most n / ratio boilerplate lines' worth on its host, so each host's list is short.
    per_host = found.groupBy("host").agg(F.collect_list("line").alias("_lines")).withColumnRenamed("host", "_host")
    # Written and read back, the lists have a known size: Spark broadcasts them only if that is small.
    folder = fresh_folder(spark, "boilerplate")
    per_host.write.parquet(folder)
    whole = docs.select(F.struct("*").alias("_doc"))
    joined = whole.join(spark.read.parquet(folder), F.col("_doc")[host].eqNullSafe(F.col("_host")), "left")
    old = F.col("_doc")[text]
    lines = F.split(old, "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("_lines", line_key(line)))
    cut = F.when(F.col("_lines").isNull(), old).otherwise(F.array_join(kept, "\n"))
    dropped = F.when(F.col("_lines").isNull() | old.isNull(), F.lit(0)).otherwise(F.size(lines) - F.size(kept))
    done = joined.select("_doc", cut.alias("_cut"), dropped.alias("_dropped"))
    columns = [(F.col("_cut") if c == text else F.col("_doc")[c]).alias(c) for c in docs.columns if c != counted]
    return done.select(*columns, *([F.col("_dropped").alias(counted)] if counted else []))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that over a fiftieth of its source's documents repeat."""
    return drop_boilerplate(read_table(spark, folder, "documents"))
