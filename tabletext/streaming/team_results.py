"""The focus team's result percentages kept current as match results arrive.

Match rows stream in (old results may arrive last); the host listing is a
fixed table looked up per micro-batch.  A streaming count per result keeps
the running totals in the state store and upserts the changed counts into a
table keyed by result; percentages are computed when the table is read, so
they always reflect every row seen so far.  No watermark applies, so no row
is ever dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.operators.aggregates import grouped_rows, with_percent_of_total
from tabletext.plans.matches import FOCUS_TEAM, team_matches
from tabletext.session import fresh_folder
from tabletext.sources.tables import read_table, read_table_stream
from tabletext.streaming.sink import UpsertTable, run_to_table

SCHEMA = "match_result string, n long"


def counts_table(work: str) -> UpsertTable:
    return UpsertTable(f"{work}/counts", ["match_result"], SCHEMA)


def start(matches: DataFrame, grounds: DataFrame, work: str, team: str = FOCUS_TEAM, *, available_now: bool = True):
    counts = grouped_rows(team_matches(matches, grounds, team), ["match_result"], "n")
    return run_to_table(counts, counts_table(work), f"{work}/checkpoint", available_now=available_now)


def shares(counts: DataFrame) -> DataFrame:
    return with_percent_of_total(counts, "n", "match_result_percent").select("match_result", F.col("match_result_percent"))


def team_results_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the match table against the fixed host listing; return the current percentages."""
    work = work or fresh_folder(spark, "team_results_stream")
    start(read_table_stream(spark, folder, "odi_matches"), read_table(spark, folder, "ground_hosts"), work)
    return shares(counts_table(work).read(spark))
