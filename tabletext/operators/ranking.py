"""Sorting, global positions, top rows per group and top shares.

A global position (``row_number`` over the whole table) written as a window
without ``partitionBy`` runs in a single task.  :func:`with_position` instead
sorts with Spark's range-partitioned sort, freezes the sorted rows with a
checkpoint, counts the rows of each sorted partition (one small row per
partition) and adds each partition's offset to the row's place inside it.
Every step is distributed; only the per-partition counts are broadcast, and
their number is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletext.session import checkpoint_root

_PID, _MID, _OFF = "_tt_pid", "_tt_mid", "_tt_off"


def _positions(df: DataFrame, order: list[Column], name: str) -> tuple[DataFrame, Column]:
    """Rows of ``df`` with a 1-based position in ``order``, and their total as a scalar."""
    checkpoint_root(df.sparkSession)
    sorted_rows = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias(_PID), F.monotonically_increasing_id().alias(_MID)
    )
    # Freeze the sort so that the partition counts and the rows agree even if
    # part of the plan has to be recomputed after an executor loss.
    frozen = sorted_rows.checkpoint(eager=True)
    sizes = frozen.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        _PID,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFF),
    )
    inner_index = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    ranked = frozen.join(F.broadcast(offsets), _PID).select(
        *[frozen[c] for c in df.columns],
        (F.col(_OFF) + inner_index + 1).alias(name),
    )
    # The frozen partitions hold consecutive position ranges in partition
    # order, and the broadcast join keeps them, so sorting inside each
    # partition yields the global position order without a second shuffle.
    return ranked.sortWithinPartitions(name), sizes.select(F.sum("_n")).scalar()


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order`` (which should be a total order).

    The result comes back in position order: partition ``i`` holds positions
    below those of partition ``i + 1``, each sorted.  Ties in ``order`` get
    distinct positions in an unspecified but stable order.
    """
    return _positions(df, order, name)[0]


def top_share(df: DataFrame, order: list[Column], fraction: float, name: str = "rank") -> DataFrame:
    """The first ``floor(n * fraction)`` rows of ``df`` in ``order``, with their rank.

    ``n`` is the sum of the per-partition row counts of the same frozen sort
    that assigns the ranks, so the cut and the ranks always agree and no
    extra pass counts the rows.
    """
    ranked, total = _positions(df, order, name)
    return ranked.where(F.col(name) <= F.floor(total * F.lit(fraction)))


def top_per_group(df: DataFrame, group: list[str], best: list[Column], keep: list[str]) -> DataFrame:
    """Exactly one row per group: the first in ``best`` order.

    ``best`` lists sort keys, ascending (negate a measure to prefer large
    values).  Implemented as a ``min_by`` aggregate, so each task keeps one
    candidate per group before the shuffle and a hot group costs no more than
    any other.
    """
    packed = F.struct(*[F.col(c) for c in keep])
    order_key = F.struct(*[b.alias(f"_k{i}") for i, b in enumerate(best)])
    return df.groupBy(*group).agg(F.min_by(packed, order_key).alias("_best")).select(
        *group, *[F.col(f"_best.{c}").alias(c) for c in keep]
    )


def first_rows(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``; each task keeps its own top ``n`` before merging."""
    return df.orderBy(*order).limit(n)
