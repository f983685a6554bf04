"""Plain text in and out: one row per line, no header, no quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletext.session import checkpoint_root


def read_lines(spark: SparkSession, path: str, *, line_sep: str | None = None) -> DataFrame:
    """Read text files (a file, folder or glob) as one ``line`` row per line.

    Blank lines are kept.  By default a line ends at ``\\n``, and one carriage
    return before it is not part of the line; others stay.  Pass
    ``line_sep="\\n"`` to keep that one too, as when reading back text this
    library wrote.  Large files are split across tasks.
    """
    lines = spark.read.option("lineSep", line_sep or "\n").text(path)
    return lines.select((F.col("value") if line_sep else _without_return("value")).alias("line"))


def _without_return(line: str) -> Column:
    """``line`` without one carriage return at its end."""
    return F.when(F.endswith(F.col(line), F.lit("\r")), F.expr(f"left({line}, length({line}) - 1)")).otherwise(F.col(line))


def write_lines(df: DataFrame, line: Column | str, path: str, *, mode: str = "errorifexists") -> None:
    """Write one text line per row into the folder ``path``.

    The default mode fails when the folder exists, so an earlier export is
    never overwritten by accident.  Lines are separated by ``\\n`` only.  Part
    files are numbered in partition order, so a globally sorted ``df`` reads
    back in order when its files are read in name order.
    """
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.cast("string").alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back a folder written by :func:`write_lines`, byte for byte."""
    return read_lines(spark, path, line_sep="\n")


def read_numbered_lines(spark: SparkSession, path: str, name: str = "place") -> DataFrame:
    """Like :func:`read_written_lines`, with each line's 1-based place ``name`` in the files read in name order.

    Nothing is sorted but one small row per file split, which says how many
    lines lie before it.
    """
    checkpoint_root(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.struct("_metadata.file_name", "_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
    ).checkpoint()  # the ids must be the same for the counts and the lines
    splits = lines.groupBy("_split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("_split", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return lines.join(F.broadcast(starts), "_split").select(place.alias(name), "line")


def corpus_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files (a file, folder or glob) as corpus lines: ``line_id``, ``source``, ``line``.

    ``source`` is the file's path and ``line_id`` a unique id that increases
    along each file split (consecutive ids are not promised); both are the
    same on every read of the same files.  A carriage return before a line
    feed ends the line and is not part of it.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("source"),
        _without_return("value").alias("line"),
    )
