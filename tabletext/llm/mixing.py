"""Temperature mixing of sources into a training order.

Each source's share of all tokens is raised to an exponent and normalised: 1
keeps the corpus as it is, 0 gives all sources equal weight.  The exponent is
found by bisection, either for a target entropy of the weights or as the
flattest mix that repeats no source more often than allowed.  The weights are
then realised in blocks: every block holds each source's share of a fixed token
budget, in random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletext.session import checkpoint_root
from tabletext.sources.tables import read_table

MAX_REPEATS = 4.0
BLOCK_TOKENS = 1_000_000
CHUNK_DOCUMENTS = 5_000
_LEVELS, _PASSES = 5, 6


def source_tokens(docs: DataFrame) -> DataFrame:
    """``(source, documents, tokens)`` from ``docs (source, tokens)``."""
    return docs.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("tokens").alias("tokens"))


def _bisect(shares: DataFrame, low: float, high: float, too_low: Column) -> float:
    """The exponent at which ``too_low`` turns false, from ``shares (p)``.

    ``too_low`` may use, per exponent ``a``: ``z``, the sum of ``p**a``; ``zl``,
    that of ``p**a * ln p``; and the least and largest ``p``.  Each pass over the
    sources tries all midpoints of several levels of the bisection at once.
    """
    for _ in range(_PASSES):
        step = (high - low) / (1 << _LEVELS)
        tried = F.array(*[F.lit(low + i * step) for i in range(1, 1 << _LEVELS)])
        sums = shares.select("p", F.explode(tried).alias("a")).groupBy("a").agg(
            F.sum(F.pow("p", "a")).alias("z"), F.sum(F.pow("p", "a") * F.log("p")).alias("zl"),
            F.min("p").alias("least"), F.max("p").alias("most"),
        )
        below = sums.where(too_low).agg(F.max("a")).first()[0]
        low = low if below is None else below
        high = low + step
    return high


def source_weights(
    sources: DataFrame, *, entropy: float | None = None, max_repeats: float = MAX_REPEATS, budget: int | None = None
) -> DataFrame:
    """``sources`` with ``weight`` and ``quota``, the tokens each source gives to the whole mix.

    With ``entropy`` (in nats) the weights have that entropy, or the nearest one
    that an exponent from 0 to 16 reaches.  Otherwise they are as equal as
    ``max_repeats`` allows.  The mix has ``budget`` tokens; by default just
    enough for every document to appear at least once.  A budget that would
    repeat a source more than ``max_repeats`` times is cut for that source.
    Sources without tokens have weight 0.
    """
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    if not total:
        return sources.select("*", F.lit(0.0).alias("weight"), F.lit(0).cast("long").alias("quota"))
    shares = sources.where("tokens > 0").select((F.col("tokens") / total).alias("p"))
    if entropy is not None:
        exponent = _bisect(shares, 0.0, 16.0, F.log("z") - F.col("a") * F.col("zl") / F.col("z") > entropy)
    elif budget is None:
        exponent = _bisect(shares, 0.0, 1.0, F.pow(F.col("least") / F.col("most"), F.col("a") - 1) > max_repeats)
    else:
        repeats = budget / total * F.pow("least", F.col("a") - 1) / F.col("z")
        exponent = _bisect(shares, 0.0, 1.0, repeats > max_repeats)
    powered = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / total, F.lit(exponent))).otherwise(0.0)
    z, once = sources.agg(F.sum(powered), F.max(F.when(F.col("tokens") > 0, F.col("tokens") / powered))).first()
    size = once * z if budget is None else budget
    repeats = F.least(F.round(size * F.col("weight") / F.col("tokens"), 6), F.lit(max_repeats))
    quota = F.when(F.col("tokens") > 0, F.round(repeats * F.col("tokens"))).otherwise(0).cast("long")
    return sources.withColumn("weight", powered / z).withColumn("quota", quota)


def mix(
    docs: DataFrame, *, doc_id: str = "doc_id", source: str = "source", text: str = "text", block_tokens: int = BLOCK_TOKENS,
    seed: int = 11, **target,
) -> DataFrame:
    """The training order: ``block``, ``position`` in it, ``doc_id``, ``source``, ``epoch`` and ``tokens``.

    ``target`` goes to :func:`source_weights`.  A document that is used again
    appears with the next ``epoch``, in another order.  Tokens are words between
    white space.  Documents without a source are a source of their own.  Texts
    without words come along with their source's first documents.  Repeated
    rows are documents of their own.
    """
    checkpoint_root(docs.sparkSession)
    words = F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")
    own = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), words.alias("tokens"), F.xxhash64(text).alias("_key")
    ).checkpoint()
    weights = source_weights(source_tokens(own), **target).checkpoint()
    blocks = F.greatest(F.ceil(weights.agg(F.sum("quota")).scalar() / block_tokens), F.lit(1))
    known = weights.select(F.col("source").alias("_source"), "documents", F.col("tokens").alias("_all"), "quota")
    epochs = F.greatest(F.ceil(F.try_divide("quota", "_all")), F.lit(1))  # sources without words have one
    copies = (
        own.join(known, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), epochs - 1)))
        .withColumn("_order", F.xxhash64(F.lit(seed), "epoch", "doc_id", "_key"))
        # chunks of a source in random order; their token sums give each chunk's start
        .withColumn("_chunk", F.floor(F.pmod("_order", F.lit(1 << 32)) / (1 << 32) * F.ceil(F.col("documents") / CHUNK_DOCUMENTS)))
    )
    chunk = ["source", "epoch", "_chunk"]
    before = Window.partitionBy("source").orderBy("epoch", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = copies.groupBy(*chunk).agg(F.sum("tokens").alias("_n")).select(
        F.struct(*chunk).alias("_at"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    inside = Window.partitionBy(*chunk).orderBy("_order", "doc_id", "_key").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        copies.withColumn("_upto", F.sum("tokens").over(inside))
        .join(starts, F.struct(*chunk).eqNullSafe(F.col("_at")))
        .withColumn("_offset", F.col("_start") + F.col("_upto") - F.col("tokens"))
        .where((F.col("_offset") < F.col("quota")) | ((F.col("epoch") == 0) & (F.col("tokens") == 0)))
    )
    block = F.least(F.floor(F.coalesce(F.try_divide("_offset", "quota"), F.lit(0)) * blocks), blocks - 1)
    shuffled = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed), "_order", "source"), "doc_id")
    return placed.withColumn("block", block).select(
        "block", F.row_number().over(shuffled).alias("position"), "doc_id", "source", "epoch", "tokens"
    )


def mixed_documents(docs: DataFrame, *, doc_id: str = "doc_id", source: str = "source", text: str = "text", **how) -> DataFrame:
    """The training order with all columns of ``docs``: ``block``, ``position`` and ``epoch``, then each document itself.

    Columns of ``docs`` with these three names are left out.  Rows that repeat
    id, source and text are documents of their own, with the other columns of
    one of them.  ``how`` goes to :func:`mix`.
    """
    key = F.struct(F.col(doc_id).alias("id"), F.col(source).alias("source"), F.xxhash64(text).alias("text"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("doc"))
    order = mix(rows.select("key", F.col(f"doc.{source}").alias("source"), F.col(f"doc.{text}").alias("text")), doc_id="key", **how)
    placed = order.select("block", "position", "epoch", F.col("doc_id").alias("placed"))
    columns = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("block", "position", "epoch")]
    return placed.join(rows.dropDuplicates(["key"]), F.col("placed").eqNullSafe(F.col("key"))).select("block", "position", "epoch", *columns)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A training order over all documents, as balanced between sources as four repeats allow."""
    return mix(read_table(spark, folder, "documents"))
