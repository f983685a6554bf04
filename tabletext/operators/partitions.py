"""Running caller code on each partition, on the executors.

The function receives the partition's rows as Arrow record batches and
returns batches of the declared output schema; rows never pass through the
driver.  The partition id comes from the task context, so a function can
tag or summarize its own partition.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Task code in this module is shipped to executors by value, so the Python
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PartitionFn = Callable[[int, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def apply_partitions(df: DataFrame, fn: PartitionFn, schema: str) -> DataFrame:
    """Apply ``fn(partition_id, batches)`` to every partition of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        pid = context.partitionId() if context is not None else 0
        yield from fn(pid, batches)

    return df.mapInArrow(run, schema)


def tag_partition(pid: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List every value of a partition with the partition's id."""
    for batch in batches:
        yield pa.record_batch(
            [pa.array(np.full(batch.num_rows, pid, dtype=np.int32)), batch.column(0)],
            names=["partition_id", "value"],
        )


def range_partitions(df: DataFrame, column: str, partitions: int) -> DataFrame:
    """Split ``df`` into ``partitions`` contiguous ranges of ``column``."""
    return df.repartitionByRange(partitions, F.col(column))
