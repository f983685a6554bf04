"""A keyed table that streaming queries upsert into, one micro-batch at a time.

Layout under the table folder, with batches grouped into epochs of
``compact_every`` consecutive batch ids:

* ``changes/epoch=<e>/batch_id=<n>/``: the rows whose totals changed in
  micro-batch ``n`` (epoch ``e = n // compact_every``).  A batch replayed
  after a failure carries the same id and rewrites the same folder, so every
  batch lands exactly once; together with the query's checkpoint (offsets
  and aggregation state) a stop and restart neither loses nor double-counts
  input.
* ``snapshots/upto=<n>/``: at the last batch of every epoch, the whole
  current table as of batch ``n``.
* ``complete/upto=<n>/``: one row, written after that snapshot.  A snapshot
  without it was interrupted and is never read; the replayed batch writes it
  anew from the snapshot before.

Reading takes the latest complete snapshot and only the one epoch of changes
after it, keeping for every key the row of the latest batch that changed it,
NULL keys included.  A running stream removes what it wrote itself once two
newer snapshots make it useless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
EPOCH_COLUMN = "epoch"
SNAPSHOT_COLUMN = "upto"


def _if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if nothing was written there yet."""
    try:
        return read()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None


class UpsertTable:
    def __init__(self, path: str, keys: list[str], schema: str, *, compact_every: int = 20):
        if compact_every < 1:
            raise ValueError("compact_every must be at least 1")
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.compact_every = compact_every
        self._written: dict[str, int] = {}

    @property
    def changes(self) -> str:
        return f"{self.path}/changes"

    @property
    def snapshots(self) -> str:
        return f"{self.path}/snapshots"

    def _epoch(self, batch_id: int) -> int:
        return batch_id // self.compact_every

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        """Write the changed rows of micro-batch ``batch_id`` (idempotent per batch id)."""
        spark = changed.sparkSession
        epoch = self._epoch(batch_id)
        self._write(changed, f"{self.changes}/{EPOCH_COLUMN}={epoch}/{BATCH_COLUMN}={batch_id}", epoch)
        if (batch_id + 1) % self.compact_every or batch_id in self._complete(spark):
            return
        current = self.read(spark, upto=batch_id)
        self._write(current, f"{self.snapshots}/{SNAPSHOT_COLUMN}={batch_id}", epoch + 1)
        done = spark.range(1).select(F.lit(batch_id).alias("done"))
        self._write(done, f"{self.path}/complete/{SNAPSHOT_COLUMN}={batch_id}", epoch + 1)
        self._remove_older(spark, epoch)

    def _write(self, rows: DataFrame, folder: str, last_use: int) -> None:
        """Write a folder that no reader needs once the snapshot of an epoch after ``last_use`` is complete."""
        rows.write.mode("overwrite").parquet(folder)
        self._written[folder] = last_use

    def _remove_older(self, spark: SparkSession, epoch: int) -> None:
        """Delete folders that this object wrote and that the last two snapshots replace."""
        jvm = spark.sparkContext._jvm
        for folder in [f for f, last_use in self._written.items() if last_use < epoch]:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            del self._written[folder]

    def _complete(self, spark: SparkSession) -> set[int]:
        """Batch ids of the complete snapshots."""
        found = _if_present(lambda: spark.read.parquet(f"{self.path}/complete"))
        return set() if found is None else {r["done"] for r in found.select("done").collect()}

    def _latest_snapshot(self, spark: SparkSession, upto: int | None) -> int | None:
        return max((i for i in self._complete(spark) if upto is None or i <= upto), default=None)

    def _changes_of_epoch(self, spark: SparkSession, epoch: int) -> DataFrame | None:
        folder = f"{self.changes}/{EPOCH_COLUMN}={epoch}"
        return _if_present(lambda: spark.read.option("basePath", self.changes).parquet(folder))

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The current table (or as of batch ``upto``): per key, the values of its latest change."""
        base = self._latest_snapshot(spark, upto)
        epoch = 0 if base is None else self._epoch(base) + 1
        changes = self._changes_of_epoch(spark, epoch)
        snapshot = None if base is None else spark.read.parquet(f"{self.snapshots}/{SNAPSHOT_COLUMN}={base}")
        if changes is None and snapshot is None:
            return spark.createDataFrame([], self.schema)
        parts = []
        if changes is not None:
            changes = changes.drop(EPOCH_COLUMN)
            if upto is not None:
                changes = changes.where(F.col(BATCH_COLUMN) <= upto)
            parts.append(changes)
        if snapshot is not None:
            parts.append(snapshot.withColumn(BATCH_COLUMN, F.lit(base)))
        rows = parts[0]
        for more in parts[1:]:
            rows = rows.unionByName(more)
        values = [c for c in rows.columns if c not in self.keys and c != BATCH_COLUMN]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_to_table(
    aggregated: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    *,
    available_now: bool = True,
    name: str | None = None,
):
    """Start ``aggregated`` in update mode, upserting each micro-batch into ``table``.

    With ``available_now`` the query processes everything present and stops;
    the returned query handle is already finished.  Otherwise the caller owns
    the running query.
    """
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(table.upsert)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
