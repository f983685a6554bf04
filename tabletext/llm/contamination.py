"""Benchmark passages in documents, found by the q-gram lemma.

If ``window`` characters of a benchmark item occur in a text with at most
``edits`` edits, both share at least ``window + 1 - q * (edits + 1)`` q-grams,
and all of those lie on neighbouring diagonals (text position minus item
position).  Documents are scanned for q-grams of the benchmark; hits are counted
in overlapping bands of diagonals; only bands that reach the bound are verified,
by an alignment that stays inside the band.

White space of any length counts as one space, so indented code is not full of
equal q-grams.  Hits are worked through in parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.llm.arrays import LOWER, mix, ranges, text_slices
from tabletext.session import checkpoint_root
from tabletext.sources.tables import read_table

Q = 12
WINDOW_CHARS = 80
MAX_EDITS = 4
# Benchmark text per pass over the documents; a larger benchmark takes several passes.
PASS_BYTES = 16 << 20
# Shared q-grams that are looked at together, at least those of a passage's length.
PART_HITS = 4_000_000
# Shorter items are answers or single phrases that any text may have; they never cost a document its place.
LEAST_CHARS = 40

_BITS = 24
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_IN_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def normalized(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts in lower case with single spaces: their bytes, their offsets, and where each byte was before."""
    white = _WHITE[data]
    keep = ~white
    keep[1:] |= ~white[:-1]
    starts = offsets[:-1]
    keep[starts[starts < len(data)]] = True
    upto = np.concatenate([[0], np.cumsum(keep)])
    return np.where(white, np.uint8(0x20), LOWER[data])[keep], upto[offsets], np.flatnonzero(keep)


def _grams(data: np.ndarray) -> np.ndarray:
    """A code for the ``Q`` bytes at every position."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    eight = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    low, high = eight[:n] * np.uint64(0x9E3779B97F4A7C15), eight[Q - 8 : Q - 8 + n] * np.uint64(0xC2B2AE3D27D4EB4F)
    return low ^ (high >> np.uint64(17)) ^ (high << np.uint64(47))


def band_edits(pattern: bytes, text: bytes, most: int) -> int | None:
    """Fewest edits that turn ``pattern`` into some part of ``text``, or None if over ``most``.

    The part may start anywhere in the text.  Row by row of the alignment, only
    the diagonals from which ``most`` edits can still succeed are filled.
    """
    diagonals = len(text) - len(pattern) + 2 * most + 1
    if diagonals <= most:
        return None
    over = most + 1
    # Cell k of row i: the first i letters of the pattern end at letter i + k - most of the text.
    row = [0 if 0 <= k - most <= len(text) else over for k in range(diagonals)] + [over]
    for i, letter in enumerate(pattern, 1):
        following, left = [], over
        for k in range(diagonals):
            j = i + k - most
            if 0 <= j <= len(text):
                across = row[k] + (text[j - 1] != letter) if j else over
                left = min(across, row[k + 1] + 1, left + 1)
            else:
                left = over
            following.append(left)
        row = [*following, over]
        if min(row) > most:
            return None
    return min(row)


class Index:
    """Sorted q-gram codes of a benchmark's items, with a bitmap that rejects most others."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, text) for i, t in items if (text := b" ".join(t.encode().lower().split()))]
        long = [(n, np.frombuffer(t, np.uint8)) for n, (_, t) in enumerate(self.items) if len(t) >= Q]
        codes = [_grams(t) for _, t in long]
        self.short = [n for n, (_, t) in enumerate(self.items) if len(t) < Q]
        code = np.concatenate([*codes, np.zeros(0, np.uint64)])
        item = np.repeat(np.array([n for n, _ in long], np.int64), [len(c) for c in codes])
        at = np.concatenate([*(np.arange(len(c)) for c in codes), np.zeros(0, np.int64)]).astype(np.int64)
        order = np.argsort(code, kind="stable")
        self.code, self.item, self.at = code[order], item[order], at[order]
        self.bitmap = np.zeros(1 << _BITS, bool)
        self.bitmap[mix(code) >> np.uint64(64 - _BITS)] = True

    def hits(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Text position, item number and item position of every shared q-gram, in parts that overlap by a passage."""
        code = _grams(data)
        place = np.flatnonzero(self.bitmap[mix(code) >> np.uint64(64 - _BITS)])
        a, b = (np.searchsorted(self.code, code[place], side) for side in ("left", "right"))
        place, a, n = place[b > a], a[b > a], (b - a)[b > a]
        upto, begin, passage = np.cumsum(n), 0, WINDOW_CHARS + MAX_EDITS + Q
        while begin < len(place):
            full = np.searchsorted(upto, upto[begin] - n[begin] + PART_HITS, "right")
            end = max(full, np.searchsorted(place, place[begin] + 2 * passage))
            entry = ranges(a[begin:end], n[begin:end])
            yield np.repeat(place[begin:end], n[begin:end]), self.item[entry], self.at[entry]
            begin = np.searchsorted(place, place[end] - passage) if end < len(place) else end

    def passages(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, item number, byte span and edits of one verified passage per text and item."""
        found = set()
        for hits in self.hits(data):
            yield from self._verified(data, offsets, found, *hits)

    def _verified(
        self, data: np.ndarray, offsets: np.ndarray, found: set, place: np.ndarray, item: np.ndarray, at: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, int]]:
        row = np.searchsorted(offsets, place, "right") - 1
        inside = place + Q <= offsets[row + 1]
        place, item, at, row = place[inside], item[inside], at[inside], row[inside]
        step = MAX_EDITS + 1
        diagonal = place - offsets[row] - at
        # Bands are twice as wide as their distance, so any MAX_EDITS + 1 neighbouring diagonals share one.
        band = np.concatenate([diagonal // step, diagonal // step - 1])
        place, item, at, row = (np.tile(x, 2) for x in (place, item, at, row))
        order = np.lexsort((at, band, item, row))
        place, item, at, row, band = (x[order] for x in (place, item, at, row, band))
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (band[1:] != band[:-1])
        begin = np.flatnonzero(new)
        for a, b in zip(begin, np.append(begin[1:], len(row))):
            r, n = int(row[a]), int(item[a])
            if (r, n) in found or b - a < self.least(n):
                continue
            text = data[offsets[r] : offsets[r + 1]]
            match = self.verify(n, np.unique(at[a:b]), int(band[a]) * step, text)
            if match:
                found.add((r, n))
                yield r, n, *match

    def window(self, n: int) -> tuple[int, int]:
        """Window length and edits for an item; items too short for the lemma allow fewer edits."""
        size = min(WINDOW_CHARS, len(self.items[n][1]))
        return size, max(0, min(MAX_EDITS * size // WINDOW_CHARS, (size + 1) // Q - 2))

    def least(self, n: int) -> int:
        size, edits = self.window(n)
        return max(1, size + 1 - Q * (edits + 1))

    def verify(self, n: int, at: np.ndarray, low: int, text: np.ndarray) -> tuple[int, int, int] | None:
        """A window of the item that the band's part of the text holds, as span and edits."""
        pattern, (size, edits), least = self.items[n][1], self.window(n), self.least(n)
        starts = np.arange(max(0, at[0] + Q - size), min(at[-1], len(pattern) - size) + 1)
        shared = np.searchsorted(at, starts + size - Q, "right") - np.searchsorted(at, starts, "left")
        best_first = np.argsort(-shared, kind="stable")
        for s in starts[best_first[shared[best_first] >= least]].tolist():
            a = max(0, s + low - edits)
            b = min(len(text), s + size + low + 2 * MAX_EDITS + 2 + edits)
            cost = band_edits(pattern[s : s + size], text[a:b].tobytes(), edits)
            if cost is not None:
                return max(0, low + s), min(len(text), low + s + size + MAX_EDITS), cost
        return None


    def short_passages(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """The same for items shorter than a q-gram, which must stand there as whole words."""
        for n in self.short:
            text = self.items[n][1]
            for r in range(len(offsets) - 1):
                whole = data[offsets[r] : offsets[r + 1]].tobytes()
                at = whole.find(text)
                while at >= 0:
                    end = at + len(text)
                    inside = at and _IN_WORD[whole[at - 1]] and _IN_WORD[text[0]] or end < len(whole) and _IN_WORD[whole[end]] and _IN_WORD[text[-1]]
                    if not inside:
                        yield r, n, at, end, 0
                        break
                    at = whole.find(text, at + 1)


@lru_cache(1)
def _index(items: tuple[tuple[int, str], ...]) -> Index:
    """Built once per worker process."""
    return Index(items)


def _matches(items: tuple[tuple[int, str], ...], texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
    """Row, item id, byte span and edits of every passage in a batch of texts."""
    index = _index(items)
    for first, offsets, data in text_slices(texts):
        plain, cuts, before = normalized(data, offsets)
        for search in (index.passages, index.short_passages):
            for r, n, start, end, edits in search(plain, cuts):
                a, b = before[cuts[r] + start], before[cuts[r] + end - 1] + 1
                yield first + r, index.items[n][0], a - offsets[r], b - offsets[r], edits


def _passages(items: tuple[tuple[int, str], ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, *found = np.array(list(_matches(items, batch.column(1))), np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), *map(pa.array, found)],
                names=["doc_id", "item_id", "start_byte", "end_byte", "edits"],
            )

    return run


def _free_of_passages(items: tuple[tuple[int, str], ...], text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(len(batch), bool)
            clean[[row for row, *_ in _matches(items, batch.column(text))]] = False
            yield batch.filter(pa.array(clean))

    return run


def _items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")


def _passes(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """All items, in turns of at most about ``PASS_BYTES`` of text; the driver holds one turn at a time."""
    items = benchmark.where("text is not null and text <> '' and item_id is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + total // PASS_BYTES
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    for i in range(n):
        yield tuple((r.item_id, r.text) for r in items.where(part == i).orderBy("item_id", "text").collect())


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and benchmark item that share a passage.

    Columns: ``doc_id``, ``item_id``, the bytes of the document where the
    passage lies (``start_byte``, ``end_byte``, to within the edits) and its
    ``edits``.  A passage is ``WINDOW_CHARS`` bytes of the item (all of a
    shorter item) with at most ``MAX_EDITS`` edits, ignoring the case of A-Z and
    how much white space there is.  Items of ``benchmark (item_id, text)``
    shorter than ``Q`` bytes must occur as whole words.  NULL, empty and blank
    items and texts match nothing.  Repeated rows are found each time.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = f"doc_id {id_type}, item_id long, start_byte long, end_byte long, edits long"
    checkpoint_root(docs.sparkSession)
    found = None
    for items in _passes(_items(benchmark)):
        more = texts.mapInArrow(_passages(items), schema)
        # Settled before the next turn, so that the items of one turn need not stay.
        found = more if found is None else found.checkpoint().unionByName(more)
    return found


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of a benchmark item of at least ``least_chars`` characters.

    Every row is judged by its own text, whatever its other columns hold.
    """
    checkpoint_root(docs.sparkSession)
    kept = None
    for items in _passes(_items(benchmark).where(F.length(F.trim("text")) >= least_chars)):
        kept = (docs if kept is None else kept.checkpoint()).mapInArrow(_free_of_passages(items, text), docs.schema)
    return kept


def leaked_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the place."""
    return benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
