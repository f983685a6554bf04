"""SimHash near-duplicates, compared through pivot distance tables.

A document's fingerprint is the bitwise majority of its shingle hashes.  Two
fingerprints link if they differ in at most ``max_bits`` bits.

* Equal fingerprints collapse into one row first, so a large group of exact
  copies costs one comparison.
* Fingerprints that may link are brought together by blocks: of
  ``max_bits + 3`` blocks of bits, two linked fingerprints agree on at least
  three whole ones.  Any three blocks are a meeting place, so no link is lost,
  and unrelated fingerprints rarely agree on three.
* At a meeting place each fingerprint has its distances to many reference
  fingerprints (pivots).  By the triangle inequality a pair whose distances to
  any pivot differ by more than ``max_bits`` cannot link; the survivors are
  verified bit by bit.  A place is explored outwards from one fingerprint at a
  time and yields a spanning tree of its links, never all pairs.
* A place with very many fingerprints is dealt out in tiles that together hold
  every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.llm.arrays import mix
from tabletext.llm.components import components
from tabletext.llm.spanning import in_tiles, spanning_links
from tabletext.session import checkpoint_root
from tabletext.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
PIVOTS = mix(np.arange(1, 33, dtype=np.uint64))
# Blocks of bits that fingerprints meet by.
MEETING_BLOCKS = 3
TILE_ROWS = 20_000
PLACES_PER_TASK = 400_000
_CHUNK = 1 << 16


def fingerprint(text: bytes, width: int) -> int:
    """64-bit SimHash of a text's word shingles, as an unsigned integer; 0 if it has no words."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(width, len(found))
    begin, stop = starts[: len(found) - width + 1], ends[width - 1 :]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(begin), _CHUNK):
        part = zip(begin[i : i + _CHUNK].tolist(), stop[i : i + _CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in part], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(begin), bitorder="little").view(np.uint64)[0])


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint((t.as_py() or "").encode(), width) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    return run


def block_masks(max_bits: int) -> list[int]:
    """A mask for any ``MEETING_BLOCKS`` of the bit blocks, as signed 64-bit integers."""
    edges = np.linspace(0, 64, max_bits + MEETING_BLOCKS + 1).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, MEETING_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _close(a: np.ndarray, b: np.ndarray, near_a: np.ndarray, near_b: np.ndarray, max_bits: int) -> np.ndarray:
    """Indices of the pairs within ``max_bits``: by the pivot tables first, then by the bits.

    ``a`` may be a single fingerprint to hold against every ``b``.
    """
    a, near_a = np.broadcast_to(a, b.shape), np.broadcast_to(near_a, near_b.shape)
    left = np.flatnonzero(np.abs(near_a[:, 0] - near_b[:, 0]) <= max_bits)
    for i in range(1, near_b.shape[1], 8):
        apart = np.abs(near_a[left, i : i + 8] - near_b[left, i : i + 8]).max(1, initial=0)
        left = left[apart <= max_bits]
    return left[np.bitwise_count(a[left] ^ b[left]) <= max_bits]


def _links(max_bits: int):
    """Per task: links that connect the fingerprints of each meeting place."""

    def run(table: pa.Table) -> pa.Table:
        fp, place = (table.column(c).to_numpy() for c in ("fp", "place"))
        order = np.argsort(place, kind="stable")
        fp, place = fp[order].view(np.uint64), place[order]
        distances = np.stack([np.bitwise_count(fp ^ p) for p in PIVOTS], axis=1).astype(np.int8)
        u, v = spanning_links(place, lambda a, b: _close(fp[a], fp[b], distances[a], distances[b], max_bits))
        u, v = fp[u], fp[v]
        return pa.table({"u": u.view(np.int64), "v": v.view(np.int64)})

    return run


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(u, v)`` that connect all fingerprints within ``max_bits`` bits, given distinct ``fp``."""
    masks = F.array(*[F.lit(m) for m in block_masks(max_bits)])
    meeting = prints.select("fp", F.posexplode(masks).alias("block", "mask")).select(
        "fp", F.xxhash64("block", F.col("fp").bitwiseAND(F.col("mask"))).alias("place")
    )
    crowded = meeting.groupBy("place").count().where(F.col("count") > TILE_ROWS)
    tiles = F.coalesce(F.ceil(F.col("count") / TILE_ROWS), F.lit(1))
    dealt = in_tiles(meeting.join(crowded, "place", "left").select("fp", "place", tiles.alias("tiles")), "place", "fp", "tiles")
    tasks = 1 + prints.count() * len(block_masks(max_bits)) // PLACES_PER_TASK
    return dealt.withColumn("task", F.pmod("place", F.lit(tasks))).groupBy("task").applyInArrow(
        _links(max_bits), "u long, v long"
    )


def near_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links.  NULL and
    empty texts have fingerprint zero and link like any other.  A NULL
    ``doc_id`` is never the smallest unless its component has no other.
    Repeated rows come back as often as they went in.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    prints = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        _fingerprints(width), f"doc_id {id_type}, fp long"
    )
    checkpoint_root(docs.sparkSession)
    prints = prints.checkpoint()  # read several times below; texts are hashed once
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    groups = components(near_links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    # Settled, both sides of the joins below can be split where a group is very large.
    labelled = distinct.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp")).checkpoint()
    least = labelled.groupBy("component").agg(F.min("least").alias("component_id")).checkpoint()
    named = labelled.select("fp", "component").join(least, "component").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the row with the smallest ``doc_id`` stays.

    Rows are told apart by id and text, so other texts under the same id are
    judged by themselves.  A row without an id stays only if its group has no
    other, and of repeated rows one stays.  ``how`` goes to :func:`near_duplicates`.
    """
    key = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("text"))
    rows = docs.select(key.alias("row"), F.struct("*").alias("doc"))
    groups = near_duplicates(rows, doc_id="row", text=f"doc.{text}", **how)
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row"))
    return rows.join(others, "row", "left_anti").dropDuplicates(["row"]).select("doc.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    return near_duplicates(read_table(spark, folder, "documents"))
