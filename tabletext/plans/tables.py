"""Single-table operations shown on the match list and its host listing.

Projection, distinct rows, key normalization, grouped counts, multi-column
sorting with positions, concatenation, one-way and two-way table
comparison, row counts of every input, and per-partition processing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.functions.matches import normalize_key as normalize_key_col
from tabletext.operators.aggregates import grouped_count as grouped_count_op
from tabletext.operators.partitions import apply_partitions, range_partitions, tag_partition
from tabletext.operators.ranking import with_position
from tabletext.operators.setops import compare_columns
from tabletext.operators.setops import except_rows as except_rows_op
from tabletext.operators.setops import table_diff as table_diff_op
from tabletext.operators.setops import union_all as union_all_op
from tabletext.sources.tables import ALL_TABLES, inclusive_range, read_table


def _matches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "odi_matches")


def _grounds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ground_hosts")


def project(spark: SparkSession, folder: str) -> DataFrame:
    """The host listing as host_country then ground."""
    return _grounds(spark, folder).select("host_country", "ground")


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw (ground, host_country) pairs of the host listing."""
    return _grounds(spark, folder).select("ground", "host_country").distinct()


def normalize_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct ground with its matching key: outer spaces trimmed, lower-cased."""
    grounds = _grounds(spark, folder).select("ground").distinct()
    return grounds.select("ground", normalize_key_col("ground").alias("ground_key"))


def grouped_count(spark: SparkSession, folder: str) -> DataFrame:
    """Matches per raw ground spelling; the NULL ground group counts 0."""
    return grouped_count_op(_matches(spark, folder), ["ground"], "ground", "count_ground")


def sort_multi(spark: SparkSession, folder: str) -> DataFrame:
    """Matches by team 1, team 2, scorecard (ascending, NULLs first) with a 1-based position."""
    rows = _matches(spark, folder).select("scorecard", "team_1", "team_2")
    order = [F.asc_nulls_first("team_1"), F.asc_nulls_first("team_2"), F.asc_nulls_first("scorecard")]
    return with_position(rows, order, "position").select("position", "scorecard", "team_1", "team_2")


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Scorecard and ground of the match list followed by those of the host listing, repeats kept."""
    return union_all_op(_matches(spark, folder).select("scorecard", "ground"), _grounds(spark, folder).select("scorecard", "ground"))


def except_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (scorecard, ground) pairs of the match list that the host listing lacks."""
    return except_rows_op(_matches(spark, folder).select("scorecard", "ground"), _grounds(spark, folder).select("scorecard", "ground"))


def table_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus copies of each (scorecard, team_1, team_2) row on either side of match list versus host listing."""
    cols = ["scorecard", "team_1", "team_2"]
    return table_diff_op(_matches(spark, folder).select(*cols), _grounds(spark, folder).select(*cols))


def table_comparison_report(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Match list against host listing, column by column: names that one lacks, and values that disagree per match."""
    return compare_columns(_matches(spark, folder), _grounds(spark, folder), "scorecard", strict=strict)


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every input table; Parquet answers a bare count from file footers."""
    counts = [
        read_table(spark, folder, name).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name in ALL_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def range_source(spark: SparkSession, folder: str) -> DataFrame:
    """The integers 1 to n, both included, n being the roster's row count, as a distributed table."""
    n = read_table(spark, folder, "person_demo").count()
    return inclusive_range(spark, 1, n)


def partition_listing(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Run a per-partition function over the corpus line ids split into contiguous ranges.

    Each executor task receives its range as Arrow batches and lists the
    values with its partition id; nothing passes through the driver.
    """
    parts = partitions or spark.sparkContext.defaultParallelism
    ids = range_partitions(read_table(spark, folder, "book_lines").select("line_id"), "line_id", parts)
    return apply_partitions(ids, tag_partition, "partition_id int, value long")


# Reference SQL (DuckDB).

PROJECT_SQL = "SELECT host_country, ground FROM ground_hosts"
DISTINCT_ROWS_SQL = "SELECT DISTINCT ground, host_country FROM ground_hosts"
NORMALIZE_KEY_SQL = "SELECT DISTINCT ground, lower(trim(ground, ' ')) AS ground_key FROM ground_hosts"
GROUPED_COUNT_SQL = "SELECT ground, count(ground) AS count_ground FROM odi_matches GROUP BY ground"
SORT_MULTI_SQL = """
SELECT row_number() OVER (ORDER BY team_1 NULLS FIRST, team_2 NULLS FIRST, scorecard NULLS FIRST) AS position,
  scorecard, team_1, team_2
FROM odi_matches ORDER BY position
"""
UNION_ALL_SQL = "SELECT scorecard, ground FROM odi_matches UNION ALL SELECT scorecard, ground FROM ground_hosts"
EXCEPT_ROWS_SQL = "SELECT scorecard, ground FROM odi_matches EXCEPT SELECT scorecard, ground FROM ground_hosts"
TABLE_DIFF_SQL = """
WITH tagged AS (
  SELECT scorecard, team_1, team_2, 1 AS d FROM odi_matches
  UNION ALL SELECT scorecard, team_1, team_2, -1 AS d FROM ground_hosts),
net AS (SELECT scorecard, team_1, team_2, sum(d) AS n FROM tagged GROUP BY ALL)
SELECT scorecard, team_1, team_2, CASE WHEN n > 0 THEN 'left' ELSE 'right' END AS side, CAST(abs(n) AS BIGINT) AS n_extra
FROM net WHERE n <> 0
"""
_SHARED_COLUMNS = ("scorecard", "team_1", "team_2", "ground")
TABLE_COMPARISON_REPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{c}' AS column_name, 'both' AS side,
  (SELECT count(*) FROM (SELECT scorecard, {c} AS v FROM odi_matches EXCEPT SELECT scorecard, {c} FROM ground_hosts)) AS n_left_only,
  (SELECT count(*) FROM (SELECT scorecard, {c} AS v FROM ground_hosts EXCEPT SELECT scorecard, {c} FROM odi_matches)) AS n_right_only"""
    for c in _SHARED_COLUMNS
) + """
UNION ALL SELECT unnest(['winner', 'margin', 'match_date']), 'left', NULL, NULL
UNION ALL SELECT 'host_country', 'right', NULL, NULL
"""
RANGE_SOURCE_SQL = "SELECT range AS value FROM range(1, (SELECT count(*) FROM person_demo) + 1)"
ROW_COUNT_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in ALL_TABLES)
