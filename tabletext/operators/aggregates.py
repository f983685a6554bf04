"""Grouped counts, shares of a total, sums and means.

All of these are hash aggregates with a partial (map-side) step, so a hot
group is combined inside each task before anything is shuffled.  Shares of a
total divide by a scalar subquery over the aggregated groups, which avoids
both a single-partition window and a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grouped_count(df: DataFrame, keys: list[str], counted: str, name: str) -> DataFrame:
    """Per group of ``keys``, the number of non-NULL values of ``counted``.

    Counting a column rather than rows makes a group whose ``counted`` value
    is NULL show 0, which is what counting the grouping column itself means.
    """
    return df.groupBy(*keys).agg(F.count(F.col(counted)).alias(name))


def grouped_rows(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per group of ``keys``, its number of rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def with_percent_of_total(counts: DataFrame, count_col: str, name: str) -> DataFrame:
    """Add ``count / sum(count) * 100`` as an unrounded double."""
    total = counts.select(F.sum(count_col)).scalar()
    return counts.withColumn(name, F.col(count_col) / total * F.lit(100))


def percent_of_total(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Each group's rows as a percentage of all rows, unrounded."""
    n = "_tt_n"
    return with_percent_of_total(grouped_rows(df, keys, n), n, name).drop(n)


def sum_by(df: DataFrame, keys: list[str], value: Column, name: str) -> DataFrame:
    """Sum of ``value`` per group; NULL values are skipped and an all-NULL group gives NULL."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def avg_by(df: DataFrame, keys: list[str], value: Column, name: str) -> DataFrame:
    """Mean of ``value`` per group; NULL values count in neither sum nor count."""
    return df.groupBy(*keys).agg(F.avg(value).alias(name))

