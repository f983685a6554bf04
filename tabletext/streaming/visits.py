"""Each user's visits kept current as events arrive in any order.

A pause of 30 minutes ends a visit, so events of one user within the same half
hour of the clock always belong together.  The stream keeps the first time, the
last time and the number of events per user and half hour, which later events
can only widen, and upserts the changed ones into a table.  Reading the table
joins neighbouring half hours into visits.  A late event may thus lengthen a
visit or turn two into one, without anything to take back.

No watermark applies, because no event may be dropped for lateness: the state
keeps one short row per user and active half hour.  However busy a user is,
they have at most 48 rows a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletext.session import fresh_folder
from tabletext.sources.tables import read_table_stream
from tabletext.streaming.sink import UpsertTable, run_to_table

PAUSE = "30 minutes"
SCHEMA = "user_id long, half_hour timestamp_ntz, session_start timestamp_ntz, session_end timestamp_ntz, n_events long"

EVENT_SESSIONS_SQL = """
WITH marked AS (
    SELECT user_id, ts,
           CASE WHEN ts - lag(ts) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
    SELECT user_id, ts, sum(opens) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events
FROM numbered GROUP BY user_id, visit
"""


def half_hours(events: DataFrame) -> DataFrame:
    """Events (user_id, ts) summed up per user and half hour of the clock; those without user or time are left out."""
    return (
        events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("user_id", F.window("ts", PAUSE).alias("window"))
        .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("n_events"))
        .select("user_id", F.col("window.start").alias("half_hour"), "session_start", "session_end", "n_events")
    )


def visits(parts: DataFrame) -> DataFrame:
    """Visits from the rows of ``half_hours``: one row per user and visit."""
    in_order = Window.partitionBy("user_id").orderBy("half_hour")
    ended = F.lag("session_end").over(in_order)
    opens = F.coalesce(F.col("session_start") >= ended + F.expr(f"INTERVAL {PAUSE}"), F.lit(True))
    numbered = parts.withColumn("_opens", opens.cast("int")).withColumn("_visit", F.sum("_opens").over(in_order))
    return (
        numbered.groupBy("user_id", "_visit")
        .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("n_events").alias("n_events"))
        .drop("_visit")
    )


def parts_table(work: str) -> UpsertTable:
    return UpsertTable(f"{work}/half_hours", ["user_id", "half_hour"], SCHEMA)


def start(events: DataFrame, work: str, *, available_now: bool = True):
    return run_to_table(half_hours(events), parts_table(work), f"{work}/checkpoint", available_now=available_now)


def event_sessions_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the events table and return every user's visits."""
    work = work or fresh_folder(spark, "event_sessions_stream")
    start(read_table_stream(spark, folder, "events"), work)
    return visits(parts_table(work).read(spark))
