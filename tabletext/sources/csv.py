"""Headed CSV in and out, every column as nullable text.

Reading keeps an empty field apart from a missing one: a quoted empty field
(``""``) reads as the empty string and an unquoted empty field as NULL, unless
the caller names a NULL token such as ``null``.  Writing never trims values,
quotes empty strings and writes NULL as the given token, so that text, empty
strings and NULLs survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEFAULT_ENCODING = "UTF-8"

# Stands for "no NULL token": a value no CSV field can hold, so that only an
# unquoted empty field reads as NULL and a quoted empty field stays "".
_NO_NULL_TOKEN = "\u0000\u0001"


def read_csv_text(
    spark: SparkSession,
    path: str,
    *,
    columns: list[str] | None = None,
    encoding: str = DEFAULT_ENCODING,
    null_token: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read headed CSV with every column as nullable ``string``.

    Column names come from the header in header order; no type is inferred.
    Pass ``columns`` to declare the schema up front and skip the header pass
    that names them (the header line is still skipped).  ``multi_line`` allows
    quoted line breaks but makes each file a single task, so it is off by
    default.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("encoding", encoding)
        .option("nullValue", null_token if null_token is not None else _NO_NULL_TOKEN)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
    )
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType(), True) for c in columns]))
        # The declared names are applied by position; the header line is
        # skipped, not checked against them.
        reader = reader.option("enforceSchema", True)
    return reader.csv(path)


def write_csv_text(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    encoding: str = DEFAULT_ENCODING,
    null_token: str = "null",
    single_file: bool = False,
) -> None:
    """Write ``df`` as headed CSV into the folder ``path``.

    Each part file carries the header once.  Values are written untrimmed;
    the empty string is written as ``""`` and NULL as ``null_token``.  Quotes
    inside values are doubled, so any text reads back unchanged.
    ``single_file`` funnels the rows through one task to produce one part
    file; it is meant for small results only.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode(mode)
        .option("header", True)
        .option("encoding", encoding)
        .option("nullValue", null_token)
        .option("emptyValue", '""')
        .option("quoteAll", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
