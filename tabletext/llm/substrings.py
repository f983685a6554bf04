"""Exact substring deduplication over fixed-length word windows.

Every window of ``width`` consecutive words gets a Rabin-Karp hash.  Windows
meet in groups by an anchor, the smallest hash of the short word runs inside
them: equal windows have equal anchors, and neighbouring windows mostly share
one, so a group receives runs of windows with one position each.  Each group
counts equal windows and marks all but the earliest; the marked windows merge
into maximal removal intervals per document.

Each slice of text first marks the repeats inside itself and sends on one
occurrence of every window.  A passage that a third of all documents share thus
reaches its group once per slice, not once per document.

A short run that very many different windows hold would make a large group.  Such
runs are found beforehand, and their windows are spread over the groups by their
own hash, which equal windows share too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.llm.arrays import breaks, lists, mix, sliding_min, text_slices, window_hashes, word_hashes, words
from tabletext.sources.tables import read_table

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
GROUP_CHARS = 2_000_000
# Windows that one anchor may bring to a group, and windows in a slice from which its count is always sent.
ANCHOR_WINDOWS = 200_000
SENT_COUNT = 64
# Bytes of a window's hash that are sent; windows are compared within their anchor only.
HASH_BYTES = 6

_RUNS = pa.schema([
    ("bucket", pa.int64()),
    ("doc", pa.list_(pa.int64())),
    ("place", pa.list_(pa.int64())),
    ("n", pa.list_(pa.int32())),
    ("anchor", pa.list_(pa.int64())),
    ("hash", pa.binary()),
])
_SPANS = pa.schema([("_doc", pa.int64()), ("_text_key", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
_SPARK_RUNS = "bucket long, doc array<long>, place array<long>, n array<int>, anchor array<long>, hash binary"
_SPARK_SPANS = "_doc long, _text_key long, start long, end long"


def _packed(hashes: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The first bytes of so many hashes each, one after another."""
    offsets = np.concatenate([[0], np.cumsum(counts * HASH_BYTES)]).astype(np.int32)
    data = hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    data = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
    return np.pad(data, ((0, 0), (0, 8 - HASH_BYTES))).view(np.uint64).ravel()


def _earliest(key: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """True for the earliest (doc, place) of each key, and for exact repeats of it."""
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    repeated = np.zeros(len(key), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    rows = np.flatnonzero(repeated)
    rows = rows[np.lexsort((place[rows], doc[rows], key[rows]))]
    groups = breaks(key[rows])
    lead = np.repeat(rows[groups], np.diff(np.append(groups, len(rows))))
    first = ~repeated
    first[rows] = (doc[rows] == doc[lead]) & (place[rows] == place[lead])
    return first


def _windows(batch: pa.RecordBatch, width: int, anchor_width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per slice of text: each window's document, place, hash and anchor, and whether it occurs first there."""
    ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    for first, offsets, data in text_slices(batch.column(2)):
        starts, ends, row = words(data, offsets)
        codes = word_hashes(data, starts, ends)
        inside = np.flatnonzero(row[: max(0, len(row) - width + 1)] == row[width - 1 :])
        if not len(inside):
            continue
        hashes = window_hashes(codes, width)[inside]
        anchors = sliding_min(window_hashes(codes, anchor_width), width - anchor_width + 1)[inside]
        doc = ids[first + row[inside]]
        word = inside - np.searchsorted(row, row[inside])
        place = (keys[first + row[inside]] << 32) | word
        yield doc, place, hashes, anchors, _earliest(hashes, doc, place)


def _anchor_sizes(width: int, anchor_width: int):
    """Per slice of text: anchors and how many windows they bring.

    Small counts are sent as ``SENT_COUNT``, but only as often as keeps their sum right on average.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, hashes, anchors, kept in _windows(batch, width, anchor_width):
                anchor, n = np.unique(anchors[kept], return_counts=True)
                drawn = (mix(anchor ^ hashes[0]) >> np.uint64(32)).astype(np.int64) * SENT_COUNT >> 32
                sent = drawn < n
                sizes = np.maximum(n[sent], SENT_COUNT)
                yield pa.RecordBatch.from_arrays([pa.array(anchor[sent].view(np.int64)), pa.array(sizes)], names=["anchor", "n"])

    return run


def common_anchors(texts: DataFrame, width: int, anchor_width: int) -> np.ndarray:
    """Anchors of more than about ``ANCHOR_WINDOWS`` windows, so there is at most one for so many words of the corpus."""
    sizes = texts.mapInArrow(_anchor_sizes(width, anchor_width), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    found = sizes.where(F.col("n") > ANCHOR_WINDOWS).select("anchor").collect()
    return np.array([r[0] for r in found], np.int64).view(np.uint64)


def _sent_runs(width: int, anchor_width: int, buckets: int, common: np.ndarray):
    """Per slice of text: the windows that occur first in it, as runs by bucket.

    Repeats inside the slice are already decided; their runs carry no hashes
    and a negative count, and spread over the buckets by document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, place, hashes, anchors, kept in _windows(batch, width, anchor_width):
                spread = np.where(kept & np.isin(anchors, common), hashes, np.uint64(0))
                begin = breaks(doc, place - np.arange(len(place)), anchors, kept, spread)
                n = np.diff(np.append(begin, len(place)))
                meet = np.where(kept[begin], anchors[begin] ^ spread[begin], doc[begin].view(np.uint64))
                bucket = (mix(meet) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                # the kept windows of the runs in bucket order
                sent = np.where(kept[begin], n, 0)[order]
                source = np.repeat(begin[order] - (np.cumsum(sent) - sent), sent) + np.arange(int(sent.sum()))
                cuts = breaks(bucket[order])
                runs = np.diff(np.append(cuts, len(order)))
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket[order][cuts]),
                    lists(doc[begin][order], runs),
                    lists(place[begin][order], runs),
                    lists(np.where(kept[begin], n, -n)[order].astype(np.int32), runs),
                    lists(anchors[begin][order].view(np.int64), runs),
                    _packed(hashes[source], np.add.reduceat(sent, cuts)),
                ], schema=_RUNS)

    return run


def _repeated_spans(width: int):
    """Per bucket: word spans covered by windows that also start earlier."""

    def run(table: pa.Table) -> pa.Table:
        flat = {c: table.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in _RUNS.names[1:-1]}
        sent = np.maximum(flat["n"], 0)
        of = np.repeat(np.arange(len(sent)), sent)
        step = np.arange(len(of)) - np.repeat(np.cumsum(sent) - sent, sent)
        key = mix(flat["anchor"].view(np.uint64))[of] ^ _unpacked(table.column("hash"))
        doc, place = flat["doc"][of], flat["place"][of] + step
        late = ~_earliest(key, doc, place)
        decided = flat["n"] < 0
        doc = np.concatenate([doc[late], flat["doc"][decided]])
        place = np.concatenate([place[late], flat["place"][decided]])
        n = np.concatenate([np.ones(int(late.sum()), np.int64), -flat["n"][decided].astype(np.int64)])
        order = np.lexsort((place, doc))
        doc, place, n = doc[order], place[order], n[order]
        begin = breaks(doc, place - (np.cumsum(n) - n))
        start = place[begin] & 0xFFFFFFFF
        length = np.add.reduceat(n, begin) if len(begin) else n
        return pa.table([doc[begin], place[begin] >> 32, start, start + length + width - 1], schema=_SPANS)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the span list (last column) by word counts and the kept text."""
    for batch in batches:
        texts, spans = batch.column("_text"), batch.column("_spans")
        n_words, n_removed, kept = [], [], []
        for text, cuts in zip(texts, spans):
            found = (text.as_py() or "").encode().split()
            change = np.zeros(len(found) + 1, np.int64)
            if cuts.is_valid:
                flat = cuts.values.flatten()
                np.add.at(change, flat[0].to_numpy(), 1)
                np.add.at(change, flat[1].to_numpy(), -1)
            keep = (np.cumsum(change[:-1]) == 0).tolist()
            left = [w for w, k in zip(found, keep) if k]
            n_words.append(len(found))
            n_removed.append(len(found) - len(left))
            kept.append(b" ".join(left).decode())
        rest = batch.drop_columns(["_text", "_spans"])
        yield pa.RecordBatch.from_arrays(
            [*rest.columns, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            names=[*rest.schema.names, "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_windows(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", width: int = WINDOW_WORDS, anchor_width: int = ANCHOR_WORDS
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if a window of ``width`` words covers it whose words also start
    at an earlier place: a smaller ``doc_id``, or the same document further
    left.  Windows are judged on the input.  Kept words are joined by a space.

    ``doc_id`` is an integer; NULL sorts before all others.  A NULL or empty
    text has no words.  Rows that repeat both id and text count as one document
    and get the same result; texts that share an id are ordered by a hash.
    """
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63)))
    own = docs.select(
        F.col(doc_id).alias("_id"), key.alias("_doc"),
        F.coalesce(F.xxhash64(text).bitwiseAND(0x7FFFFF), F.lit(0)).alias("_text_key"), F.col(text).alias("_text"),
    )
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    texts = own.select("_doc", "_text_key", "_text")
    common = common_anchors(texts, width, anchor_width)
    runs = texts.mapInArrow(_sent_runs(width, anchor_width, 1 + chars // GROUP_CHARS, common), _SPARK_RUNS)
    spans = runs.groupBy("bucket").applyInArrow(_repeated_spans(width), _SPARK_SPANS)
    per_doc = spans.groupBy("_doc", "_text_key").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    joined = own.join(per_doc, ["_doc", "_text_key"], "left").select(F.col("_id").alias("doc_id"), "_text", "_spans")
    id_type = docs.schema[doc_id].dataType.simpleString()
    return joined.mapInArrow(_cut, f"doc_id {id_type}, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of what stays of every document once repeated 20-word windows are cut."""
    cut = remove_repeated_windows(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
