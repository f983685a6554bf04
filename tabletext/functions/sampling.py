"""Key-hash sampling that does not depend on how the data is split.

A row is kept when the first eight hex digits of ``md5('<seed>:<key>')``,
read as an unsigned 32-bit integer, fall below ``floor(fraction * 2^32)``.
The same keys are always kept, on any number of partitions or executors, and
the test runs on the executors with no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash32(seed: int, key: Column | str) -> Column:
    """Unsigned 32-bit hash of ``<seed>:<key>`` from the leading MD5 hex digits."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_threshold(fraction: float) -> int:
    """Rows whose hash is below this value make up ``fraction`` of the keys."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    return math.floor(fraction * 2**32)


def in_hash_sample(seed: int, key: Column | str, fraction: float) -> Column:
    return key_hash32(seed, key) < F.lit(hash_threshold(fraction))
