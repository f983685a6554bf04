"""Word counts kept current as corpus lines arrive.

Lines stream in as appended Parquet files; tokens are counted by a streaming
aggregation whose running counts live in the query's state store, and every
micro-batch upserts the words whose counts changed into a counts table keyed
by word.  No window or watermark applies, so late lines always count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabletext.plans.corpus import kept_tokens, word_counts
from tabletext.session import fresh_folder
from tabletext.sources.tables import read_table_stream
from tabletext.streaming.sink import UpsertTable, run_to_table

SCHEMA = "word string, count long"


def counts_table(work: str) -> UpsertTable:
    return UpsertTable(f"{work}/counts", ["word"], SCHEMA)


def start(lines: DataFrame, work: str, *, available_now: bool = True):
    """Count the words of a stream of lines into ``<work>/counts`` (checkpoint in ``<work>/checkpoint``)."""
    return run_to_table(word_counts(kept_tokens(lines)), counts_table(work), f"{work}/checkpoint", available_now=available_now)


def word_count_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the corpus table through the counter and return the counts table."""
    work = work or fresh_folder(spark, "word_count_stream")
    start(read_table_stream(spark, folder, "book_lines"), work)
    return counts_table(work).read(spark)
