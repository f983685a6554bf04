"""Phrases whose words stand together far more often than the words alone would suggest.

Texts are counted a slice at a time.  The words of a slice are numbered by
frequency, so pairs of common words fall into few square tiles of the table of
all pairs.  Crowded tiles are counted in dense arrays that a pair addresses
directly; the entries of all other tiles are sorted and counted.  Frequent pairs
are then numbered by frequency themselves and paired with the word that follows,
which counts phrases of three words in the same way, and so on.

Spark adds up the counts of all slices.  A phrase can only be frequent if its
parts are, so each length is counted for frequent shorter phrases only.  These are
known by a bitmap of set size: a phrase that it lets through by mistake is counted
and falls short later.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletext.llm.arrays import LOWER, mix, ranges, text_slices, word_hashes, words
from tabletext.session import checkpoint_root
from tabletext.sources.tables import read_table

MIN_COUNT, MAX_WORDS = 10, 3
# Percent of a phrase's occurrences in a longer one from which only the longer one counts.
INSIDE = 50
TOP_PHRASES = 2000
UNDETERMINED = "und"

SLICE_BYTES = 4 << 20
PHRASES_AT_ONCE = 1 << 15
# Words or phrases to a side of a tile, and entries from which a tile is counted densely.
TILE, DENSE_ENTRIES = 1 << 11, 1 << 18
# Bits of the map of frequent phrases, 8 MB.
MAP_BITS = 26

_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _ENDS.copy()
_BETWEEN[[0x20, 0x09]] = True


def pair_counts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different pair of numbers ``(a, b)`` and how often it occurs; small numbers should be the frequent ones."""
    if not len(a):
        return a, b, a
    across = int(b.max()) // TILE + 1
    tile = a // TILE * across + b // TILE
    dense = np.bincount(tile) >= DENSE_ENTRIES
    found = []
    for t in np.flatnonzero(dense).tolist():
        inside = tile == t
        count = np.bincount(a[inside] % TILE * TILE + b[inside] % TILE, minlength=TILE * TILE)
        place = np.flatnonzero(count)
        found.append((t // across * TILE + place // TILE, t % across * TILE + place % TILE, count[place]))
    sparse = ~dense[tile]
    width = int(b.max()) + 1
    pair, count = np.unique(a[sparse] * width + b[sparse], return_counts=True)
    found.append((pair // width, pair % width, count))
    return tuple(np.concatenate(x) for x in zip(*found))


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for every key, small for frequent ones; then one place and the count of each different key, by number."""
    _, first, of, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return _ranked(of, count), *_by_rank(first, count)


def _by_rank(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-count, kind="stable")
    return first[order], count[order]


def _ranked(of: np.ndarray, count: np.ndarray) -> np.ndarray:
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(count))
    return rank[of]


def numbered_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`numbered` for pairs of small numbers."""
    x, y, count = pair_counts(a, b)
    width = int(b.max(initial=0)) + 1
    pair = x * width + y
    order = np.argsort(pair)
    of = order[np.searchsorted(pair, a * width + b, sorter=order)]
    first = np.empty(len(count), np.int64)
    first[of] = np.arange(len(of))
    return _ranked(of, count), *_by_rank(first, count)


def _phrase_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, size: int) -> pa.Array:
    """The phrases of ``size`` words that begin at the words ``first``, words joined by a space."""
    word = (first[:, None] + np.arange(size)).ravel()
    length = ends[word] - starts[word]
    last = np.arange(len(word)) % size == size - 1
    length += ~last  # the gap after a word becomes its space
    text = data[ranges(starts[word], length)]
    upto = np.cumsum(length)
    text[upto[~last] - 1] = 0x20
    offsets = np.concatenate([[0], upto[last]])
    return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(text)]).cast(pa.string())


def _phrase_counts(size: int, maps: list[np.ndarray]):
    """Per slice: how often each phrase of ``size`` words occurs, if all shorter phrases in it are on the maps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column("lang").dictionary_encode()
            of_lang = lang.indices.to_numpy()
            for first, offsets, data in text_slices(batch.column("text"), SLICE_BYTES):
                data = LOWER[data]
                starts, ends, row = words(data, offsets, _BETWEEN)
                if not len(starts):
                    continue
                own = of_lang[first + row]
                code = word_hashes(data, starts, ends, _BETWEEN)
                piece = np.cumsum(_ENDS[data], dtype=np.int32)[starts]
                joined = (piece[1:] == piece[:-1]) & (row[1:] == row[:-1])
                # The phrase at every word, one word longer each time: its hash and its number, -1 for none.
                word, shown, count = numbered(code ^ mix(own + 1))
                phrase, number = code.copy(), word
                for n in range(1, size):
                    on_map = (number >= 0) & _is_on(maps[n - 1], phrase)
                    at = np.flatnonzero(on_map[:-1] & on_map[1:] & joined)
                    ranks, shown, count = numbered_pairs(number[at], word[at + n])
                    shown = at[shown]
                    number = np.full(len(code), -1)
                    number[at] = ranks
                    phrase[at] = mix(phrase[at] * np.uint64(0x9E3779B97F4A7C15) + code[at + n])
                # Writing out a phrase takes many times its own bytes, so only some are written at a time.
                for begin in range(0, len(shown), PHRASES_AT_ONCE):
                    some = shown[begin : begin + PHRASES_AT_ONCE]
                    yield pa.RecordBatch.from_arrays([
                        lang.dictionary.take(pa.array(own[some])), _phrase_texts(data, starts, ends, some, size),
                        pa.array(_cells(phrase[some])), pa.array(count[begin : begin + PHRASES_AT_ONCE]),
                    ], names=["lang", "phrase", "cell", "n"])

    return run


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def _is_on(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cell = _cells(hashes)
    return (bits[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)


def _map_of(phrases: DataFrame) -> np.ndarray:
    """The cells of all phrases as a bitmap of ``MAP_BITS`` bits, whatever their number."""
    bit = F.col("cell") + 1  # Spark numbers bits from 1
    rows = phrases.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(max(1 << MAP_BITS - 3, 4096), np.uint8)
    for part, found in rows.collect():
        bits[(part - 1) * 4096 : part * 4096] = np.frombuffer(found, np.uint8)
    return bits


def frequent_phrases(texts: DataFrame, *, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """``(lang, phrase, size, n)`` for all phrases of ``texts (lang, text)`` with at least ``min_count`` occurrences in a language."""
    checkpoint_root(texts.sparkSession)
    maps, found = [], []
    for size in range(1, max_words + 1):
        counts = texts.mapInArrow(_phrase_counts(size, list(maps)), "lang string, phrase string, cell long, n long")
        total = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.max("cell").alias("cell"))
        found.append(total.where(F.col("n") >= min_count).withColumn("size", F.lit(size)).checkpoint())
        if size < max_words:
            maps.append(_map_of(found[-1]))
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole.select("lang", "phrase", "size", "n")


def _part(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(
    docs: DataFrame, *, lang: str = "lang", text: str = "text", min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
    inside: int = INSIDE, top: int = TOP_PHRASES,
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Columns: ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l``
    and ``r`` of the two parts at its weakest joint, the language's words ``n``,
    and ``score``, ``a * a / (l * r)`` in millionths.

    Phrases have two to ``max_words`` words, at least ``min_count`` occurrences
    and no break (``.,;:!?`` or a line's end) inside; A to Z count as lower case.
    A phrase with ``inside`` percent of its occurrences in one longer phrase is
    left out.  A NULL language is ``und``; a NULL or empty text has no words.
    Repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNDETERMINED)).alias("lang"), F.col(text).alias("text"))
    counts = frequent_phrases(texts, min_count=min_count, max_words=max_words)
    longer = (
        counts.where("size > 2").select("lang", "phrase", "size", "n", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
        .select("lang", "phrase", "n", "k", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)).alias("first"))
        .groupBy("lang", _part(F.col("first"), F.col("k")).alias("phrase")).agg(F.max("n").alias("in_longer"))
    )
    candidates = counts.where("size > 1").join(longer, ["lang", "phrase"], "left").where(100 * F.coalesce("in_longer", F.lit(0)) < inside * F.col("n"))
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("size")).alias("rest")
    )
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    score = F.call_function("div", a * a * 1_000_000, l * r)
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    weakest = weakest.withColumn("level", F.floor(32 * F.log2(F.col("score") + 1))).checkpoint()
    # A few hundred levels per language tell which phrases can be among the first; only these are ranked, each language in one task.
    above = F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1))
    levels = weakest.groupBy("lang", "level").count().withColumn("above", above).where(F.coalesce("above", F.lit(0)) < top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = weakest.join(levels.select("lang", "level"), ["lang", "level"]).withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(_words_per_language(texts), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _word_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, offsets, data in text_slices(batch.column("text")):
            _, _, row = words(data, offsets, _BETWEEN)
            n = np.bincount(row, minlength=len(offsets) - 1)
            yield pa.RecordBatch.from_arrays([batch.column("lang").slice(first, len(n)), pa.array(n)], names=["lang", "n"])


def _words_per_language(texts: DataFrame) -> DataFrame:
    return texts.mapInArrow(_word_totals, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most, over all documents."""
    return collocations(read_table(spark, folder, "documents"))
