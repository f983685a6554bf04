"""Tables of a data folder: ``<name>.parquet``, or else a headed ``<name>.csv``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tabletext.sources.csv import read_csv_text

# The six raw inputs the jobs work on.
PEOPLE_TABLES = ("person_demo", "person_health", "person_insurance")
MATCH_TABLES = ("odi_matches", "ground_hosts")
CORPUS_TABLES = ("book_lines",)
ALL_TABLES = PEOPLE_TABLES + MATCH_TABLES + CORPUS_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *, null_token: str | None = None) -> DataFrame:
    """Read table ``name`` of ``folder``.

    ``<folder>/<name>.parquet`` (a file or a folder of part files) is read when
    it exists; projections and filters applied later reach the Parquet scan.
    Otherwise ``<folder>/<name>.csv`` is read as headed CSV with every column
    as text: an unquoted empty field is NULL (or ``null_token``, if given) and
    a quoted empty field the empty string.  Quoted fields may hold line
    breaks, so each CSV file is read by one task: store a large CSV table as a
    folder of many part files.
    """
    try:
        return spark.read.parquet(table_path(folder, name))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    return read_csv_text(spark, f"{folder.rstrip('/')}/{name}.csv", null_token=null_token, multi_line=True)


def stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    Spark's file stream source lists a folder or a glob; a plain file path is
    rejected.  Wrapping the last character in a character class turns a
    single-file table into a one-file glob without changing what is read.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_table_stream(spark: SparkSession, folder: str, name: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of appended Parquet files.

    ``<folder>/<name>.parquet`` may be one file or a folder that new part files
    are appended to; each micro-batch picks up the files not yet seen.
    """
    return read_parquet_stream(spark, table_path(folder, name), max_files_per_trigger=max_files_per_trigger)


def read_parquet_stream(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a file or a folder of part files)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))


def inclusive_range(spark: SparkSession, first: int, last: int, partitions: int | None = None) -> DataFrame:
    """A distributed table ``value`` of the integers ``first`` to ``last``, both included.

    Generated on the executors in ``partitions`` slices (default: one per
    core); nothing is built on the driver.
    """
    parts = partitions or spark.sparkContext.defaultParallelism
    return spark.range(first, last + 1, 1, parts).withColumnRenamed("id", "value")
