"""Secret scans through a trigram inverted index.

Every rule is a regular expression.  From it follow the trigrams that any match
must hold, as alternatives of sets.  The index lists, for each such trigram, the
documents that have it; intersecting the postings of a set gives the documents
worth searching for that rule.  Rules without mandatory trigrams, such as long
hexadecimal runs, search every document.  Everything on the data is a built-in
Spark expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.sources.tables import read_table

MAX_ALTERNATIVES = 64
# The rarest trigrams of a set tell most; more would only lengthen the index.
TRIGRAMS_PER_SET = 3
_COMMON_FIRST = "etaoinsrhldcumfpgwybvkxjqz"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what to search for, and which matches count."""

    kind: str
    pattern: str
    #: Group whose length counts, and the least length.
    group: int = 0
    least: int = 1


# Kinds of secrets in the order that breaks ties between spans.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # a run of 32 or more is a whole run of at least that length
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"[a-z]+://[^\s/:@]+:[^\s/:@]+@[A-Za-z0-9.-]+"),
)
RULES = BASE_RULES + MORE_RULES


def _sequences(parsed) -> list[list[str | None]]:
    """The texts a parsed expression matches, as lists of literal pieces; None stands for anything."""
    found: list[list[str | None]] = [[]]
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            options = [[chr(value).lower()]]
        elif name == "SUBPATTERN":
            options = _sequences(value[3])
        elif name == "BRANCH":
            options = [s for branch in value[1] for s in _sequences(branch)]
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            options = [[], *_sequences(value[2])]
        elif name == "MAX_REPEAT" and value[0] > 0:
            options = [[*s, None] for s in _sequences(value[2])]
        elif name == "IN" and len(value) <= 8 and all(str(o) == "LITERAL" for o, _ in value):
            options = [[chr(v).lower()] for _, v in value]
        else:
            options = [[None]]
        if len(found) * len(options) > MAX_ALTERNATIVES:
            options = [[None]]
        found = [[*a, *b] for a, b in product(found, options)]
    return found


def _rarity(trigram: str) -> tuple[int, str]:
    """Larger for trigrams of rare letters, largest for other characters."""
    return sum(_COMMON_FIRST.index(c) if c in _COMMON_FIRST else len(_COMMON_FIRST) for c in trigram), trigram


def mandatory_trigrams(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams; every match holds one of them in full; None if a match may lack any."""
    sets = set()
    for pieces in _sequences(re._parser.parse(pattern)):
        literals = "".join("\0" if p is None else p for p in pieces).split("\0")
        found = {t[i : i + 3] for t in literals for i in range(len(t) - 2)}
        sets.add(frozenset(sorted(found, key=_rarity, reverse=True)[:TRIGRAMS_PER_SET]))
    if frozenset() in sets:
        return None
    return sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str], *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The inverted index ``(trigram, doc_id)`` for the trigrams that some rule asks for."""
    wanted = F.array(*[F.lit(t) for t in trigrams])
    low = docs.select(F.col(doc_id).alias("doc_id"), F.lower(text).alias("low"))
    return low.select("doc_id", F.explode(F.filter(wanted, lambda t: F.contains(F.col("low"), t))).alias("trigram"))


def candidates(postings: DataFrame, rules: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``(doc_id, kinds)``: the documents in the intersection of some set's postings, per rule."""
    sets = sorted({s for alternatives in rules.values() for s in alternatives}, key=sorted)
    counted = postings.groupBy("doc_id").agg(*[F.bit_or(_bits(s)).alias(f"s{i}") for i, s in enumerate(sets)])
    whole = {s: F.col(f"s{i}") == (1 << len(s)) - 1 for i, s in enumerate(sets)}
    kinds = [F.when(_any([whole[s] for s in alternatives]), F.lit(kind)) for kind, alternatives in rules.items()]
    return counted.select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def _bits(trigrams: frozenset[str]) -> Column:
    """A bit for each trigram of a set, zero for others."""
    bit = F.lit(0).cast("long")
    for i, t in enumerate(sorted(trigrams)):
        bit = F.when(F.col("trigram") == t, F.lit(1 << i).cast("long")).otherwise(bit)
    return bit


def _any(conditions: list[Column]) -> Column:
    found = conditions[0]
    for c in conditions[1:]:
        found = found | c
    return found


def rule_spans(text: Column, order: int, rule: Rule) -> Column:
    """Spans of a rule's matches in code points, leftmost first and not overlapping.

    Matches and the pieces between them alternate, so their lengths add up to
    each match's place.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    counted = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"), counted.alias("counted"))
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + F.length(step["gap"])
        end = begin + F.coalesce(F.length(step["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        spans = F.when(F.length(step["counted"]) >= rule.least, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(steps, start, add, lambda s: s["spans"])).otherwise(empty)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id`` and ``spans``, an array of (start, order, end, kind) in text order.

    A NULL text reads as empty.  Repeated rows and rows without an id come back
    as often as they went in.
    """
    asked = {r.kind: mandatory_trigrams(r.pattern) for r in rules}
    indexed = {kind: sets for kind, sets in asked.items() if sets}
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    searched = texts.withColumn("kinds", F.array().cast("array<string>"))
    if indexed:
        trigrams = sorted({t for sets in indexed.values() for s in sets for t in s})
        worth = candidates(trigram_postings(texts, trigrams), indexed).withColumnRenamed("doc_id", "_id")
        searched = texts.join(worth, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    found = []
    for order, rule in enumerate(rules):
        spans = rule_spans(F.col("text"), order, rule)
        if rule.kind in indexed:
            none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
            spans = F.when(F.array_contains("kinds", rule.kind), spans).otherwise(none)
        found.append(spans)
    return searched.select("doc_id", F.array_sort(F.flatten(F.array(*found))).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the basic kinds, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))
    basic = [r.kind for r in BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in basic],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
