"""Approximate distinct counts and frequent items with stated error bounds.

* :func:`approx_distinct` uses Spark's HyperLogLog++ aggregate.  Register
  merges are order-independent, so the estimate does not change with the
  partitioning, and no value is shuffled.
* :func:`frequent_items` keeps a Misra-Gries summary of ``k`` counters per
  partition (in Arrow, inside the task) and sums the summaries by value.
  Each summary undercounts a value by at most ``n_i / (k + 1)`` for a
  partition of ``n_i`` items, so the summed estimate is within ``N / (k + 1)``
  of the exact count.  At most ``k`` rows per partition are shuffled, instead
  of every distinct value.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Task code in this module is shipped to executors by value, so the Python
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct(df: DataFrame, value: Column | str, relative_sd: float = 0.01) -> DataFrame:
    """One row: the estimated number of distinct values (NULL not counted)."""
    c = F.col(value) if isinstance(value, str) else value
    return df.agg(F.approx_count_distinct(c, rsd=relative_sd).cast("double").alias("estimate"))


def _reduce(counts: pa.Table, k: int) -> pa.Table:
    """Merge equal values, then keep the ``k`` largest less the (k+1)-th largest count, never below 0."""
    grouped = counts.group_by("value").aggregate([("count", "sum")])
    counts = pa.table({"value": grouped.column("value"), "count": grouped.column("count_sum")})
    if counts.num_rows <= k:
        return counts
    top = pc.select_k_unstable(counts, k + 1, [("count", "descending")])
    counts = counts.take(top)
    cut = pc.min(counts.column("count")).as_py()
    kept = counts.slice(0, k)
    return kept.set_column(1, "count", pc.subtract(kept.column("count"), cut))


def _summaries(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        rows = 0
        for batch in batches:
            vc = pc.value_counts(batch.column(0))
            pending.append(pa.table({"value": vc.field("values"), "count": vc.field("counts")}))
            rows += len(vc)
            if rows > 4 * k:
                merged = _reduce(pa.concat_tables(pending), k)
                pending, rows = [merged], merged.num_rows
        if pending:
            merged = _reduce(pa.concat_tables(pending), k)
            yield from merged.to_batches()

    return run


def frequent_items(df: DataFrame, value: str, n: int, k: int) -> DataFrame:
    """The ``n`` values with the largest estimated counts and their estimates.

    Estimates never exceed the exact count and fall short of it by at most
    ``N / (k + 1)`` for ``N`` non-NULL items.
    """
    items = df.select(F.col(value).cast("string").alias("value")).where(F.col("value").isNotNull())
    summaries = items.mapInArrow(_summaries(k), "value string, count long")
    merged = summaries.groupBy("value").agg(F.sum("count").alias("est_count"))
    return merged.orderBy(F.desc("est_count"), F.asc("value")).limit(n)
