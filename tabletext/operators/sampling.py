"""Reproducible samples keyed by a row id.

Spark's own ``DataFrame.sample(False, fraction, seed)`` draws per partition,
so its result changes with the partitioning.  These samples decide per key with a hash, so the same keys
are kept on any cluster, and a fixed-size sample takes the keys with the
smallest hashes (each task keeps its own best ``n`` before a final merge).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletext.functions.sampling import in_hash_sample, key_hash32


def sample_fraction(df: DataFrame, key: str | Column, fraction: float, seed: int) -> DataFrame:
    """Rows whose key hash falls in the lowest ``fraction`` of the hash range."""
    return df.where(in_hash_sample(seed, key, fraction))


def sample_fixed(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """The ``n`` rows with the smallest key hash, ties broken by the smaller key."""
    return df.orderBy(key_hash32(seed, key), F.col(key)).limit(n)

