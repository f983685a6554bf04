"""Outer equi-joins that stay balanced when a few keys hold much of a table.

A plain shuffle join sends every row of a key to one task, so a key holding
a tenth (or a third) of a table makes one task do that share of the work.
Spark's adaptive skew handling can split only the preserved side of an outer
join, while here the hot keys usually sit on the other side.  The joins below
therefore salt hot keys themselves, in a single pass over each input:

* keys hot on the non-preserved side: those rows are spread over ``S`` salt
  values and the preserved rows of the same keys are copied to every salt;
* keys hot only on the preserved side: the preserved rows are spread and the
  other side's rows are copied;
* every other key joins as usual on salt 0.

Hot keys come from a small sample and are a plain Python list whose length is
bounded by ``1 / min_share``, so shipping them in the plan is safe at any data size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


SALT = "_tt_salt"


def hot_keys_of(
    sides: dict[str, tuple[DataFrame, str | Column]],
    *,
    sample_fraction: float = 0.01,
    min_share: float = 0.001,
    seed: int = 17,
) -> dict[str, list[tuple[object, float]]]:
    """Hot keys of several tables in one Spark job.

    ``sides`` maps a name to ``(table, key column)``.  For each name, returns
    the keys holding at least ``min_share`` of that table's rows, with their
    estimated share, largest first.  Each table's key column is sampled
    (Bernoulli, ``sample_fraction``); the samples are tagged and counted with a
    rollup, whose per-table subtotal rows give each table's sample size in the
    same aggregate.  Every returned key occurs in its table; NULL keys are
    never returned.  At most ``1 / min_share`` keys per table can qualify, a
    bound independent of the data size.
    """
    names = list(sides)
    samples = []
    key_types = []
    for i, name in enumerate(names):
        df, key = sides[name]
        k = F.col(key) if isinstance(key, str) else key
        key_types.append(df.select(k).schema.fields[0].dataType)
        samples.append(
            df.select(F.lit(i).alias("_t"), k.cast("string").alias("_k"))
            .where(F.col("_k").isNotNull())
            .sample(False, sample_fraction, seed + i)
        )
    tagged = samples[0]
    for more in samples[1:]:
        tagged = tagged.unionByName(more)
    counts = tagged.rollup("_t", "_k").agg(F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_g"))
    per_key = counts.where(F.col("_g") == 0)
    totals = counts.where(F.col("_g") == 1).select("_t", F.col("_n").alias("_total"))
    # One total row per table: broadcasting it is bounded by the table count.
    shares = per_key.join(F.broadcast(totals), "_t").select(
        "_t", "_k", (F.col("_n") / F.col("_total")).alias("_share"), "_n"
    )
    # Shares within a table sum to 1, so at most 1 / min_share keys per table
    # pass this filter: the collected rows are bounded whatever the data size.
    hot = shares.where(F.col("_share") >= F.lit(min_share))
    found: dict[str, list[tuple[object, float]]] = {name: [] for name in names}
    for r in hot.collect():
        t = r["_t"]
        found[names[t]].append((_from_text(r["_k"], key_types[t]), float(r["_share"])))
    for keys in found.values():
        keys.sort(key=lambda ks: (-ks[1], str(ks[0])))
    return found


def _from_text(value: str, data_type: T.DataType):
    """Give a key sampled as text back its column's type (keys are unioned as text)."""
    if isinstance(data_type, T.IntegralType):
        return int(value)
    if isinstance(data_type, T.FractionalType) and not isinstance(data_type, T.DecimalType):
        return float(value)
    return value


def hot_keys(df: DataFrame, key: str | Column, **options) -> list[tuple[object, float]]:
    """Keys that hold at least ``min_share`` of the rows of ``df`` (see :func:`hot_keys_of`)."""
    return hot_keys_of({"t": (df, key)}, **options)["t"]


def salt_count(shares: list[float], partitions: int, *, max_salts: int | None = None) -> int:
    """Salts for the hottest key: its rows split into pieces of about half a shuffle partition.

    A key holding ``share`` of the rows fills ``share * partitions`` shuffle
    partitions' worth; twice that many salts keeps every piece well below one
    partition.  The count is at least 2 and at most ``max_salts`` (by default
    the shuffle partition count), so it grows with the cluster's shuffle
    rather than stopping at a fixed number.  Salting copies the other side's
    rows of that key to every salt; those are few unless the key is hot on
    both sides, where the join's own output is larger still.
    """
    if not shares:
        return 1
    cap = max(2, max_salts if max_salts is not None else partitions)
    return max(2, min(cap, math.ceil(max(shares) * partitions * 2)))


def _member(c: Column, keys: list) -> Column:
    if not keys:
        return F.lit(False)
    return F.coalesce(c.isin(keys), F.lit(False))


def salted_left_join(
    preserved: DataFrame,
    other: DataFrame,
    left_on: str,
    right_on: str,
    *,
    hot_other: list | None = None,
    hot_preserved: list | None = None,
    salts: int = 2,
    other_spread: list[str] | None = None,
    preserved_spread: list[str] | None = None,
) -> DataFrame:
    """``preserved LEFT OUTER JOIN other ON preserved[left_on] = other[right_on]``.

    ``hot_other`` keys must occur in ``other`` (as :func:`hot_keys` returns):
    a copied preserved row that finds no partner in some salt is then known
    to be matched in another one, and its NULL-padded row is dropped.  The
    result holds every preserved column followed by every ``other`` column,
    with exactly the rows of the plain outer join.

    Rows of a hot key are spread over the salts by their position in the
    input, which is stable when that side is read straight from files (a
    retried task reads the same rows in the same order).  For a side that is
    itself the output of a shuffle, pass ``other_spread`` /
    ``preserved_spread``: columns whose values tell rows apart and were fixed
    before the shuffle (for example positions taken at the scan); the salt
    is then a hash of them, the same on every retry.
    """
    hot_other = list(hot_other or [])
    hot_preserved = [k for k in (hot_preserved or []) if k not in set(hot_other)]
    cond_plain = preserved[left_on] == other[right_on]
    if not hot_other and not hot_preserved:
        return preserved.join(other, cond_plain, "left")

    def spread(columns: list[str] | None) -> Column:
        if columns:
            return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(salts))
        return F.pmod(F.monotonically_increasing_id(), F.lit(salts))

    every_salt = F.sequence(F.lit(0), F.lit(salts - 1))
    lkey, rkey = F.col(left_on), F.col(right_on)

    p = preserved.withColumn(
        SALT,
        F.explode(
            F.when(_member(lkey, hot_other), every_salt)
            .when(_member(lkey, hot_preserved), F.array(spread(preserved_spread)))
            .otherwise(F.array(F.lit(0)))
        ),
    )
    o = other.withColumn(
        SALT,
        F.explode(
            F.when(_member(rkey, hot_other), F.array(spread(other_spread)))
            .when(_member(rkey, hot_preserved), every_salt)
            .otherwise(F.array(F.lit(0)))
        ),
    )
    joined = p.join(o, (p[left_on] == o[right_on]) & (p[SALT] == o[SALT]), "left")
    if hot_other:
        joined = joined.where(~(_member(p[left_on], hot_other) & o[right_on].isNull()))
    return joined.select([p[c] for c in preserved.columns] + [o[c] for c in other.columns])
