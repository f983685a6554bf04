"""Concatenation and comparison of tables.

Rows compare as exact values with NULL equal to NULL, as in SQL's set
operations.  :func:`table_diff` counts copies on both sides in one grouped
aggregate: each distinct row is shuffled once, after a map-side combine, so
a row repeated millions of times costs one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(first: DataFrame, second: DataFrame) -> DataFrame:
    """Rows of ``first`` then ``second``, matched by position, duplicates kept."""
    return first.union(second)


def _same_columns(left: DataFrame, right: DataFrame) -> list[str]:
    """The columns of both tables; an error names those that only one has, and lists both tables' columns."""
    lacking = {"right": set(left.columns) - set(right.columns), "left": set(right.columns) - set(left.columns)}
    if any(lacking.values()):
        told = [f"the {side} table lacks {sorted(names)}" for side, names in lacking.items() if names]
        raise ValueError("; ".join([*told, f"left columns: {left.columns}", f"right columns: {right.columns}"]))
    return left.columns


def except_rows(x: DataFrame, y: DataFrame) -> DataFrame:
    """Distinct rows of ``x`` that equal no row of ``y`` (one-way, NULL equals NULL).

    Both tables go through one grouped aggregate that combines before the
    shuffle, so a row repeated in half a table costs one partial row per task.
    """
    cols = _same_columns(x, y)
    tagged = x.select(*cols, F.lit(True).alias("_left")).unionByName(y.select(*cols, F.lit(False).alias("_left")))
    return tagged.groupBy(*cols).agg(F.bool_and("_left").alias("_left")).where("_left").select(*cols)


def table_diff(left: DataFrame, right: DataFrame, side: str = "side", extra: str = "n_extra") -> DataFrame:
    """Surplus copies of each distinct row on either side.

    A row with ``l`` copies on the left and ``r`` on the right gives one row
    ``side='left', n_extra=l-r`` if ``l > r``, ``side='right', n_extra=r-l`` if
    ``r > l``, and nothing if they are equal.
    """
    cols = _same_columns(left, right)
    tagged = left.select(*cols, F.lit(1).alias("_d")).unionByName(right.select(*cols, F.lit(-1).alias("_d")))
    net = tagged.groupBy(*cols).agg(F.sum("_d").alias("_net")).where(F.col("_net") != 0)
    return net.select(
        *cols,
        F.when(F.col("_net") > 0, F.lit("left")).otherwise(F.lit("right")).alias(side),
        F.abs(F.col("_net")).cast("bigint").alias(extra),
    )


def compare_columns(left: DataFrame, right: DataFrame, key: str, *, strict: bool = False) -> DataFrame:
    """One row per column name of either table: who has the column, and where shared ones disagree.

    ``side`` is ``both``, ``left`` or ``right``.  For a column of both tables,
    ``n_left_only`` and ``n_right_only`` count the distinct (key, value) pairs,
    as text, that only one table has; NULL equals NULL.  Both are NULL for other
    columns.  All columns are compared in one aggregate.  With ``strict``,
    differing column names are an error that lists both tables' names.
    """
    if strict:
        _same_columns(left, right)
    shared = [c for c in left.columns if c in right.columns]
    if key not in shared:
        raise ValueError(f"both tables need the key column {key!r}; left columns: {left.columns}, right columns: {right.columns}")

    def pairs(table: DataFrame, on_left: bool) -> DataFrame:
        values = [F.struct(F.lit(c).alias("column_name"), table[c].cast("string").alias("value")) for c in shared]
        return table.select(table[key].cast("string").alias("key"), F.lit(on_left).alias("on_left"), F.inline(F.array(*values)))

    found = pairs(left, True).unionByName(pairs(right, False)).groupBy("column_name", "key", "value").agg(
        F.bool_and("on_left").alias("left_only"), F.bool_and(~F.col("on_left")).alias("right_only")
    )
    counts = found.groupBy("column_name").agg(
        F.count_if("left_only").alias("n_left_only"), F.count_if("right_only").alias("n_right_only")
    )
    sides = [(c, "both" if c in shared else "left") for c in left.columns] + [(c, "right") for c in right.columns if c not in shared]
    names = left.sparkSession.createDataFrame(sides, "column_name string, side string")
    in_both = [F.when(F.col("side") == "both", F.coalesce(n, F.lit(0))).alias(n) for n in ("n_left_only", "n_right_only")]
    return names.join(counts, "column_name", "left").select("column_name", "side", *in_both)
