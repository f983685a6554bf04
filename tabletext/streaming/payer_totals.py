"""Per-payer insured totals kept current as policies arrive.

A streaming sum per payer (exact payer text; NULL is one group) whose running
totals live in the state store; each micro-batch upserts the changed payers'
totals into a table keyed by payer.  Repeated rows count each time they
arrive, and the checkpoint makes every row count exactly once across
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabletext.plans.records import payer_totals
from tabletext.session import fresh_folder
from tabletext.sources.tables import read_table_stream
from tabletext.streaming.sink import UpsertTable, run_to_table

SCHEMA = "payer string, total_amount double"


def totals_table(work: str) -> UpsertTable:
    return UpsertTable(f"{work}/totals", ["payer"], SCHEMA)


def start(policies: DataFrame, work: str, *, available_now: bool = True):
    return run_to_table(payer_totals(policies), totals_table(work), f"{work}/checkpoint", available_now=available_now)


def payer_totals_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the policy table through the totals and return the totals table."""
    work = work or fresh_folder(spark, "payer_totals_stream")
    start(read_table_stream(spark, folder, "person_insurance"), work)
    return totals_table(work).read(spark)
