"""Session helpers: where jobs may write intermediate and output folders.

Jobs never pick a machine-local folder on their own.  Intermediate tables,
streaming checkpoints and default export folders all live under the folder
the cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster).  Only a local-mode session without that setting gets a private
temporary folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode.

    ``DataFrame.checkpoint()`` writes below this folder.  On a cluster the
    setting must come from the cluster configuration; a missing setting is an
    error there rather than a silent fallback to a node-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) so that checkpoints survive executor loss"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabletext-ckpt-"))
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the checkpoint root.

    Used for job outputs and streaming state when the caller gives no path.
    The unique suffix keeps concurrent or repeated runs apart.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tabletext/{name}-{uuid.uuid4().hex[:12]}"
