"""Links inside groups of rows that meet in one task, found without comparing all pairs.

A group is explored outwards from one row at a time.  The links that are found
span every connected part of the group, which is all that components need.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletext.llm.arrays import breaks

# Groups up to this size are compared all at once.
SMALL = 8


def spanning_links(group: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of row numbers that connect the rows of each group as all their links would.

    ``group`` is sorted.  ``near(a, b)`` takes row numbers, ``a`` perhaps only
    one for every ``b``, and gives the indices of the pairs that link.
    """
    begin = breaks(group)
    size = np.diff(np.append(begin, len(group)))
    u, v = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    small = np.repeat(size <= SMALL, size)
    for step in range(1, SMALL):
        a = np.flatnonzero(small[:-step] & (group[:-step] == group[step:]))
        if len(a):
            a = a[near(a, a + step)]
            u.append(a)
            v.append(a + step)
    for first, n in zip(begin[size > SMALL], size[size > SMALL]):
        unseen = np.arange(first, first + n)
        while len(unseen):
            frontier, unseen = [unseen[0]], unseen[1:]
            while frontier and len(unseen):
                x = frontier.pop()
                linked = near(np.array([x]), unseen)
                u.append(np.full(len(linked), x))
                v.append(unseen[linked])
                frontier.extend(unseen[linked])
                unseen = np.delete(unseen, linked)
    return np.concatenate(u), np.concatenate(v)


def in_tiles(rows: DataFrame, group: str, key: str, tiles: str) -> DataFrame:
    """``rows`` dealt out so that no group is larger than one of its ``tiles``, yet every pair still meets.

    Each row of a group of ``n`` tiles goes to one place for every tile that its
    own is paired with.  ``group`` becomes the place; ``key`` tells rows apart.
    Columns other than ``tiles`` stay.
    """
    own = F.pmod(F.xxhash64(key), F.col(tiles))
    others = F.explode(F.sequence(F.lit(0), F.col(tiles) - 1))
    spread = rows.withColumn("_own", own).select("*", others.alias("_other"))
    place = F.when(F.col(tiles) == 1, F.col(group)).otherwise(F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
    return spread.withColumn(group, place).drop("_own", "_other", tiles)
