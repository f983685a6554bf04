"""How the sources of each language differ in their choice of words.

Every source of a language gets a price per term, its smoothed share of all term
occurrences, also for terms it never uses.  Two sources are then held against
each other over all terms of the language, and each source against the language
as a whole.

Most sources lack most terms, so a source is kept as sorted arrays of term ids
and counts.  Two of them are merged by looking up the shorter array in the longer
one: terms that both have, terms that only one has, and terms that neither has
(which all cost the same) are priced apart.  Arrays are cut into blocks of terms
and sources dealt into tiles; each task gets one block of two tiles.

All arithmetic is on integers and exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletext.session import checkpoint_root
from tabletext.sources.tables import read_table

# Documents of a language that a term must be in.
MIN_DOCUMENTS = 10
# Terms per source that are listed as its own.
TOP_TERMS = 10
PARTS = 1_000_000_000
# Terms in one block, and sources in one tile.
BLOCK_TERMS, TILE_SOURCES = 32_000, 32
# Distinct terms that a task holds before it passes their counts on.
HELD_TERMS = 500_000

# Letters of ASCII in lower case; other ASCII characters are gaps between terms.
_TERM_BYTES = bytes(b | 0x20 if chr(b).isalpha() and b < 0x80 else b if b >= 0x80 else 0x20 for b in range(256))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term: occurrences, and documents that have the term."""

    def flushed() -> Iterator[pa.RecordBatch]:
        for (lang, source), n in count.items():
            documents = having[lang, source]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), pa.array([t.decode() for t in n], pa.string()),
                pa.array(n.values(), pa.int64()), pa.array([documents[t] for t in n], pa.int64()),
            ], names=["lang", "source", "term", "n", "documents"])

    count, having, held = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        for *group, text in zip(*(c.to_pylist() for c in batch.columns)):
            found = text.encode().translate(_TERM_BYTES).split()
            own = count[*group]
            held -= len(own)
            own.update(found)
            held += len(own)
            having[*group].update(set(found))
            if held > HELD_TERMS:
                yield from flushed()
                count, having, held = defaultdict(Counter), defaultdict(Counter), 0
    yield from flushed()


def price(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of ``total`` occurrences of ``terms`` terms, in parts of ``PARTS``.

    Divided in two steps that each fit 64 bits for up to 9 * 10**13 occurrences.
    """
    whole = F.greatest(total + 2 * terms, F.lit(1)).cast("long")
    first = (count.cast("long") + 2) * 100_000
    return 1 + F.call_function("div", first, whole) * 10_000 + F.call_function("div", first % whole * 10_000, whole)


def distance(p: Column, q: Column) -> Column:
    """How far two prices lie apart: the square of their difference by their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _distances(p: np.ndarray, q: np.ndarray | int) -> int:
    return int(((p - q) ** 2 // (p + q)).sum())


def merged(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int]) -> tuple[int, int]:
    """Sum of the distances over all terms that either source has, and how many those are.

    Each source gives its sorted term ids, their prices, and the price of a term that it lacks.
    """
    (few, p, no_p), (many, q, no_q) = sorted((a, b), key=lambda x: len(x[0]))
    at = np.searchsorted(many, few)
    both = at < len(many)
    both[both] = many[at[both]] == few[both]
    other = np.ones(len(many), bool)
    other[at[both]] = False
    found = _distances(p[both], q[at[both]]) + _distances(p[~both], no_q) + _distances(q[other], no_p)
    return found, len(few) + int(other.sum())


def _pair_sums(table: pa.Table) -> pa.Table:
    """The merged terms of one block for every pair of sources from two tiles, or from one tile held against itself."""
    lang, low, high, tile, source = (table.column(c).to_pylist() for c in ("lang", "low", "high", "tile", "source"))
    held = [(*(x.to_numpy() for x in terms.values.flatten()), absent) for terms, absent in zip(table.column("terms"), table.column("absent").to_pylist())]
    pairs = [(i, j) for i, j in combinations(range(len(held)), 2) if tile[i] != tile[j] or low[i] == high[i]]
    sums = [merged(held[i], held[j]) for i, j in pairs]
    names = [sorted((source[i], source[j]), key=str.encode) for i, j in pairs]
    return pa.table([
        pa.array(lang[: 1] * len(pairs), pa.string()), pa.array([a for a, _ in names], pa.string()), pa.array([b for _, b in names], pa.string()),
        pa.array([x for x, _ in sums], pa.int64()), pa.array([n for _, n in sums], pa.int64()),
    ], names=["lang", "a", "b", "value", "terms"])


def source_divergence(
    docs: DataFrame, *, lang: str = "lang", source: str = "source", text: str = "text", min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """How far each source of a language lies from every other one, and its own most telling terms.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Rows of part ``pair`` name every other source of the language and the
    distance to it, summed over all terms.  Rows of part ``term`` name the
    ``top_terms`` terms that the source uses more than the language as a whole.

    A term is a run of letters of any script, A to Z in lower case; those in
    fewer than ``min_documents`` documents of a language are left out.  NULL in
    any column is the empty string.  A source without terms is compared like
    any other.  Repeated rows count each time.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts = texts.mapInArrow(_term_counts, "lang string, source string, term string, n long, documents long").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents")
    ).checkpoint()
    per_term = counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("documents").alias("documents"))
    vocabulary = per_term.where(F.col("documents") >= min_documents).select("lang", "term", "in_lang", F.monotonically_increasing_id().alias("id")).checkpoint()
    kept = counts.drop("documents").join(vocabulary, ["lang", "term"]).checkpoint()

    langs = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        texts.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
        .na.fill(0, ["terms", "lang_total", "total"])
        .withColumn("absent", price(F.lit(0), F.col("total"), F.col("terms"))).checkpoint()
    )
    priced = kept.join(groups, ["lang", "source"]).withColumn("p", price(F.col("n"), F.col("total"), F.col("terms")))
    q = price(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    own_terms = priced.withColumn("q", q).where("p > q").select("lang", "source", F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))

    blocks = 1 + vocabulary.count() // BLOCK_TERMS
    tiles = 1 + (groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0) // TILE_SOURCES
    other = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    block = F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int")
    found = priced.groupBy("lang", "source", block.alias("block")).agg(F.array_sort(F.collect_list(F.struct("id", "p"))).alias("terms"))
    # A source without terms in a block is there too: the others' terms are one-sided.
    arrays = (
        groups.select("lang", "source", "absent", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        .join(found, ["lang", "source", "block"], "left")
        .withColumn("terms", F.coalesce("terms", F.array().cast("array<struct<id:bigint,p:bigint>>")))
        .withColumn("tile", F.pmod(F.xxhash64("source"), F.lit(tiles))).select("*", other.alias("other"))
        .select("*", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    )
    sums = arrays.groupBy("lang", "block", "low", "high").applyInArrow(_pair_sums, "lang string, a string, b string, value long, terms long")
    merged_terms = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("terms").alias("seen"))

    left = groups.select("lang", "source", "terms", "absent")
    right = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"))
    pairs = (
        left.join(right, "lang").where("source <> item").withColumn("a", F.least("source", "item")).withColumn("b", F.greatest("source", "item"))
        .join(merged_terms, ["lang", "a", "b"], "left").na.fill(0, ["value", "seen"])
    )
    unseen = (F.col("terms") - F.col("seen")) * distance(F.col("absent"), F.col("item_absent"))
    own_terms, pairs = (
        part.select("lang", "source", F.lit(name).alias("part"), "item", value.alias("value"))
        for part, name, value in ((own_terms, "term", F.col("value")), (pairs, "pair", F.col("value") + unseen))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(own_terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Every source of every language held against the others and against its language, over all documents."""
    return source_divergence(read_table(spark, folder, "documents"))
