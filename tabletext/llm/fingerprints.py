"""I-Match fingerprints from terms of middling document frequency.

Very common terms say nothing about a text and very rare ones are often typing
errors.  The terms between (a band of inverse document frequency) are sorted and
hashed once for each of several random lexicons, subsets of all terms.  An edit
changes the hashes of some lexicons only, so the share of equal hashes tells how
alike two texts are.  Everything is a built-in Spark expression.
"""

from __future__ import annotations

from math import log
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms in this part of all documents count: one in ten down to one in 200.
MIN_IDF, MAX_IDF = log(10), log(200)
# Terms fall into this many cells by hash; all counts are per cell.
CELL_BITS = 22
# Families of lexicons; in each, the first keeps one in 4 terms and every next one a quarter of those.
FAMILIES, SIZES = 16, 5
# The hash of no terms at all.
EMPTY = 42


def term_cells(text: Column) -> Column:
    """Cells of the distinct lower-case words of a text, without punctuation."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    cells = F.transform(F.array_distinct(words), lambda w: F.shiftrightunsigned(F.xxhash64(w), 64 - CELL_BITS).cast("int"))
    return F.array_except(cells, F.array(F.shiftrightunsigned(F.xxhash64(F.lit("")), 64 - CELL_BITS).cast("int")))


def band(docs: DataFrame, text: str = "text", *, min_idf: float = MIN_IDF, max_idf: float = MAX_IDF) -> DataFrame:
    """One row: ``terms``, the sorted cells whose frequency over all of ``docs`` lies inside the band.

    The list is short at any corpus size: its terms each stand in a set share of
    all documents, so there are at most as many as the mean number of distinct
    words times ``exp(max_idf)``.  Rare terms that share a cell stay below the
    band, as each adds few documents while the band's edge grows with the corpus.
    """
    total = docs.select(F.count(F.lit(1)).alias("n"))
    cells = docs.select(F.explode(term_cells(F.col(text))).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("df"))
    inside = cells.where(F.log(total.scalar() / F.col("df")).between(min_idf, max_idf))
    return inside.agg(F.array_sort(F.collect_list("cell")).alias("terms"))


def _family(terms: Column, factor: Column, size: int = 0) -> Column:
    """Hashes of the sorted terms that each lexicon of a family keeps, from the largest lexicon on.

    A lexicon keeps the terms whose product with the family's factor has zeros
    in a set place, so the next smaller one can be taken from what it kept.
    """
    kept = F.filter(terms, lambda t: (t * factor).bitwiseAND(3 << 24 + 2 * size) == 0)

    def hashed(found: Column) -> Column:
        own = F.array(F.xxhash64(found))
        return F.concat(own, _family(found, factor, size + 1)) if size + 1 < SIZES else own

    return F.flatten(F.transform(F.array(kept), hashed))


def with_fingerprint(docs: DataFrame, terms: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with ``name``: per lexicon, a hash of the text's terms inside the band ``terms``.

    A lexicon that keeps none of the terms gives ``EMPTY``.  A text with no term inside
    the band is taken with all its terms, so that it too can be told apart.
    Equal texts have equal fingerprints; an empty or NULL text has no terms.
    """
    all_terms = docs.select(F.struct("*").alias("doc"), term_cells(F.col(text)).alias("cells"))
    found = all_terms.withColumn("found", F.array_intersect(terms.scalar(), F.col("cells")))
    chosen = found.withColumn("terms", F.when(F.size("found") > 0, F.col("found")).otherwise(F.array_sort("cells")))

    draw = Random(5)
    factors = F.array(*[F.lit(draw.getrandbits(40) | 1).cast("long") for _ in range(FAMILIES)])
    hashes = F.flatten(F.transform(factors, lambda factor: _family(F.col("terms"), factor)))
    made = chosen.select("doc", hashes.alias("made"))
    return made.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != name], F.col("made").alias(name))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; equal ones give 1.

    Large lexicons tell near copies apart and small ones texts that share a
    part, so each size is judged by itself: by the share of equal hashes among
    the lexicons that keep terms of either text, or at least half the families.
    The best size counts.
    """
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))

    def share(size: int) -> Column:
        own = F.filter(pairs, lambda p, i: (i % SIZES == size) & ((p["a"] != EMPTY) | (p["b"] != EMPTY)))
        equal = F.size(F.filter(own, lambda p: p["a"] == p["b"]))
        return equal / F.greatest(F.size(own), F.lit(FAMILIES // 2))

    return F.when(a == b, 1.0).otherwise(F.greatest(*[share(size) for size in range(SIZES)]))


def printed(fingerprint: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits per lexicon."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
