"""Near-duplicates by word shingles, found through bottom-k sketches of one hash function.

A document is the set of its distinct word shingles.  Two documents link if
their sets' Jaccard similarity reaches a threshold.

* Every set keeps its ``SKETCH`` smallest shingle hashes.  Equal sets are one
  set from here on, so exact copies cost nothing more.
* Each kept value has an inverted list of the sets that keep it.  Sets that
  share one of their lowest values meet there.  Two sets that are alike enough
  to link miss each other in all their lists less than once in 10**7 cases.
* The smallest values of both sketches together are a sketch of the union; the
  part that both have estimates the similarity.  Pairs far below the threshold go.
* What is left falls into loose groups.  Only these are read again with all
  their shingles, and exact similarities decide.

Values that very many sets keep, such as those of a licence text, would make
long lists of texts that have little else in common.  A set meets others there
only if such values are more than half of its sketch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.llm.arrays import LOWER, breaks, lists, mix, powers, ranges, text_slices, window_hashes, word_hashes, words
from tabletext.llm.components import components
from tabletext.llm.spanning import in_tiles, spanning_links
from tabletext.session import checkpoint_root
from tabletext.sources.tables import read_table

SHINGLE_WORDS = 4
# Percent of the shingles of either text that both must have.
SIMILARITY = 80
# Smallest hashes kept per set, and how many of them a set meets others by.
SKETCH, MEETING_VALUES = 64, 20
# Estimated similarity, in percent, below which a pair is not looked at again; the estimate errs by about five.
ESTIMATE = 50
# A value in more sketches than this is common.
COMMON = 200
# Sets in one place, and shingles in one place when exact similarities decide.
TILE_SETS, TILE_SHINGLES = 10_000, 4_000_000
SETS_PER_TASK = 50_000

_PAD = np.iinfo(np.int64).max
_KEYS = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA5CB3D2C8F9E7B61)


def shingle_sets(column: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Some texts at a time: the first one's row, how many distinct shingles each has, and their sorted hashes.

    A text with fewer than ``width`` words has one shingle, all its words.
    """
    for first, offsets, data in text_slices(column):
        data = LOWER[data]
        starts, ends, row = words(data, offsets)
        codes = word_hashes(data, starts, ends)
        whole = np.flatnonzero(row[: max(0, len(row) - width + 1)] == row[width - 1 :])
        found, of = window_hashes(codes, width)[whole], row[whole]
        begin = breaks(row)
        size = np.diff(np.append(begin, len(row)))
        short = size < width
        if short.any():
            at = ranges(np.zeros(short.sum(), np.int64), size[short])
            sums = np.add.reduceat(codes[ranges(begin[short], size[short])] * powers(_KEYS[0], width)[at], np.cumsum(size[short]) - size[short])
            found = np.concatenate([found, mix(sums + size[short].astype(np.uint64))])
            of = np.concatenate([of, row[begin[short]]])
        found = found.view(np.int64)
        order = np.lexsort((found, of))
        keep = order[breaks(of[order], found[order])] if len(order) else order
        yield first, np.bincount(of[keep], minlength=len(offsets) - 1), found[keep]


def _sketches(width: int):
    """Per text: the size of its set, two hashes of all its shingles, and the smallest shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, size, values in shingle_sets(batch.column(1), width):
                some = size > 0
                at = (np.cumsum(size) - size)[some]
                keys = []
                for factor in _KEYS:
                    key = np.zeros(len(size), np.uint64)
                    if len(values):
                        key[some] = np.add.reduceat(mix(values.view(np.uint64) ^ factor), at)
                    keys.append(pa.array(key.view(np.int64)))
                kept = np.minimum(size, SKETCH)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(size)), pa.array(size), *keys, lists(values[ranges(np.cumsum(size) - size, kept)], kept)],
                    names=["doc_id", "n", "a", "b", "sketch"],
                )

    return run


def estimates(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity in percent of sets given by sketches, one row each, that are padded with the largest integer."""
    both = np.sort(np.concatenate(np.broadcast_arrays(a, b), axis=1), axis=1)
    known = both != _PAD
    again = (both[:, 1:] == both[:, :-1]) & known[:, 1:]
    # How many values of the union lie before each value that both have.
    place = np.arange(1, both.shape[1]) - np.cumsum(again, axis=1)
    union = np.minimum(known.sum(1) - again.sum(1), a.shape[1])
    return 100 * (again & (place < a.shape[1])).sum(1) / union


def _estimated_links(similarity: int):
    def run(table: pa.Table) -> pa.Table:
        node, size, place = (table.column(c).to_numpy() for c in ("node", "n", "place"))
        kept = np.minimum(size, SKETCH)
        sketch = np.full((len(node), SKETCH), _PAD)
        sketch[np.repeat(np.arange(len(node)), kept), ranges(np.zeros(len(node), np.int64), kept)] = (
            table.column("sketch").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        order = np.argsort(place, kind="stable")
        node, size, place, sketch = node[order], size[order], place[order], sketch[order]

        def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            alike = np.flatnonzero(100 * np.minimum(size[a], size[b]) >= similarity * np.maximum(size[a], size[b]))
            found = [alike[:0]]
            for i in range(0, len(alike), 20_000):
                part = alike[i : i + 20_000]
                first = sketch[a] if len(a) == 1 < len(b) else sketch[a[part]]
                found.append(part[estimates(first, sketch[b[part]]) >= ESTIMATE])
            return np.concatenate(found)

        u, v = spanning_links(place, near)
        return pa.table({"u": node[u], "v": node[v]})

    return run


def likely_links(sets: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Links ``(u, v)`` between sets that look alike, from ``sets (node, n, sketch)``.

    They connect everything that links by exact similarity, and a little more.
    """
    kept = sets.select("node", F.explode("sketch").alias("value"))
    # Settled, both sides of the join are read from files, so that Spark can split a value that very many sets keep.
    shared = kept.groupBy("value").agg(F.count(F.lit(1)).alias("in_sets")).where("in_sets > 1").checkpoint()
    own = kept.join(shared, "value").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("value", "in_sets"))).alias("values"))
    rare, common = (F.filter("values", lambda v: (v["in_sets"] > COMMON) == is_common) for is_common in (False, True))
    met = own.join(sets, "node").select(
        "node", "n", "sketch",
        F.inline(F.concat(
            F.slice(rare, 1, MEETING_VALUES),
            F.when(2 * F.size(common) > F.size("sketch"), F.slice(common, 1, MEETING_VALUES)).otherwise(F.slice(common, 1, 0)),
        )).alias("place", "in_sets"),
    )
    dealt = in_tiles(met.withColumn("tiles", F.ceil(F.col("in_sets") / TILE_SETS)).drop("in_sets"), "place", "node", "tiles")
    tasks = 1 + sets.count() * MEETING_VALUES // SETS_PER_TASK
    return dealt.withColumn("task", F.pmod("place", F.lit(tasks))).groupBy("task").applyInArrow(_estimated_links(similarity), "u long, v long")


def _with_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, size, values in shingle_sets(batch.column("text"), width):
                rows = batch.slice(first, len(size))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("node"), rows.column("place"), lists(values, size)], names=["node", "place", "shingles"]
                )

    return run


def linked_sets(size: np.ndarray, values: np.ndarray, similarity: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each set with sets that link to it, until all connected ones are reached; ``values`` holds one set after another."""
    order = np.argsort(values, kind="stable")
    of = np.repeat(np.arange(len(size)), size)[order]
    begin = breaks(values[order])
    length = np.diff(np.append(begin, len(of)))
    entry = np.empty(len(values), np.int64)  # the inverted list of every shingle
    entry[order] = np.repeat(np.arange(len(begin)), length)
    ends = np.cumsum(size)
    unseen = np.ones(len(size), bool)
    for root in range(len(size)):
        frontier = [root] if unseen[root] else []
        unseen[root] = False
        while frontier and unseen.any():
            x = frontier.pop()
            own = entry[ends[x] - size[x] : ends[x]]
            both = np.bincount(of[ranges(begin[own], length[own])], minlength=len(size))
            near = np.flatnonzero(unseen & (both > 0) & (100 * both >= similarity * (size[x] + size - both)))
            unseen[near] = False
            frontier.extend(near.tolist())
            if len(near):
                yield x, near


def _exact_links(similarity: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        node, place = (table.column(c).to_numpy() for c in ("node", "place"))
        sets = table.column("shingles").combine_chunks()
        size, values = sets.value_lengths().to_numpy(), sets.flatten().to_numpy(zero_copy_only=False)
        at = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        begin = breaks(place)
        u, v = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b in zip(begin, np.append(begin[1:], len(place))):
            for x, near in linked_sets(size[a:b].astype(np.int64), values[at[a] : at[b]], similarity):
                u.append(np.full(len(near), node[a + x]))
                v.append(node[a + near])
        return pa.table({"u": np.concatenate(u), "v": np.concatenate(v)})

    return run


def near_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS, similarity: int = SIMILARITY
) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable over links.

    ``similarity`` is in percent.  Ids are integers.  A NULL, empty or blank
    text has no shingles and links with nothing.  A row without an id belongs
    to the group of the rows with the same shingles, if there are any with an id.
    Different texts under one id are judged each by itself; only if that id is
    the smallest of both their groups are these the same.  Repeated rows come
    back as often as they went in.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    all_sets = texts.mapInArrow(_sketches(width), "doc_id long, n long, a long, b long, sketch array<long>").checkpoint()
    distinct = all_sets.where("n > 0 and doc_id is not null").groupBy("a", "b", "n").agg(
        F.min("doc_id").alias("node"), F.any_value("sketch").alias("sketch")
    ).checkpoint()
    groups = components(likely_links(distinct.select("node", "n", "sketch"), similarity))

    # The texts of the groups once more, small groups together and large ones in tiles.
    sized = groups.join(distinct.groupBy("node").agg(F.sum("n").alias("n")), "node").checkpoint()
    large = sized.groupBy("component").agg(F.ceil(F.sum("n") / TILE_SHINGLES).alias("tiles")).checkpoint()
    places = in_tiles(sized.join(large, "component").select("node", F.col("component").alias("place"), "tiles"), "place", "node", "tiles")
    members = texts.join(places, F.col("doc_id") == F.col("node")).select("node", "place", "text")
    tasks = 1 + (sized.agg(F.sum("n")).first()[0] or 0) // TILE_SHINGLES
    exact = (
        members.mapInArrow(_with_sets(width), "node long, place long, shingles array<long>")
        .withColumn("task", F.pmod(F.xxhash64("place"), F.lit(tasks))).groupBy("task").applyInArrow(_exact_links(similarity), "u long, v long")
    )
    linked = components(exact)
    named = distinct.join(linked, "node", "left").select("a", "b", "n", F.coalesce("component", "node").alias("component_id")).checkpoint()
    return all_sets.join(named, ["a", "b", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of texts that share four fifths of their shingles; ``kept`` marks one of each group."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
