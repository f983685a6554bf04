"""Visits from a stream of events: late events, restarts, and the same result as the reference SQL.  The events are made up."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from helpers import assert_same_rows, duckdb_rows
from tabletext.sources.tables import read_parquet_stream
from tabletext.streaming import visits

NOON = datetime(2024, 5, 1, 12)


def at(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def arrive(spark, folder: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, "user_id long, ts timestamp_ntz").coalesce(1).write.mode("append").parquet(f"{folder}/events")
    visits.start(read_parquet_stream(spark, f"{folder}/events"), f"{folder}/work")


def current(spark, folder: str) -> set[tuple]:
    return {tuple(r) for r in visits.visits(visits.parts_table(f"{folder}/work").read(spark)).collect()}


def test_late_events_join_visits_across_restarts(spark, scratch):
    arrive(spark, scratch, [(1, at(0)), (1, at(0)), (1, at(50)), (2, at(29)), (2, at(59)), (None, at(1)), (3, None)])
    assert current(spark, scratch) == {(1, at(0), at(0), 2), (1, at(50), at(50), 1), (2, at(29), at(29), 1), (2, at(59), at(59), 1)}
    arrive(spark, scratch, [(1, at(25)), (2, at(-1)), (2, at(58.99))])
    assert current(spark, scratch) == {(1, at(0), at(50), 4), (2, at(-1), at(-1), 1), (2, at(29), at(59), 3)}
    visits.start(read_parquet_stream(spark, f"{scratch}/events"), f"{scratch}/work")  # nothing new: nothing counted twice
    assert sum(n for *_, n in current(spark, scratch)) == 8


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(visits.event_sessions_stream(spark, path), *duckdb_rows(path, visits.EVENT_SESSIONS_SQL))
