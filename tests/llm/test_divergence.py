"""Differences between sources, against the same sums over every term in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tabletext.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_definition(rows: list[tuple], min_documents: int, top: int) -> set[tuple]:
    count, having, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in [[x or "" for x in r] for r in rows]:
        found = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sources[lang].add(source)
        count[lang, source].update(found)
        having[lang].update(set(found))
    out = set()
    for lang in sources:
        kept = [t for t, n in having[lang].items() if n >= min_documents]
        whole = Counter()
        for source in sources[lang]:
            whole.update(count[lang, source])

        def prices(c: Counter) -> dict[str, int]:
            n = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (n + 2 * len(kept)) for t in kept}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: prices(count[lang, s]) for s in sources[lang]}, prices(whole)
        for s in sources[lang]:
            pairs = [(o, sum(f(p[s][t], p[o][t]) for t in kept)) for o in sources[lang] if o != s]
            terms = [(t, f(p[s][t], q[t])) for t in kept if count[lang, s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(items[:most], 1)}
    return out


def made_up(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    words = ["The", "tree", "über", "É", "x1y", "a_b", "don't", "日本", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [
        (draw.choice(["en", "de", None]), draw.choice(["s1", "s2", "S3", "ü", "z", None]), " ".join(draw.choices(words, range(1, 29), k=draw.randint(0, 30))))
        for _ in range(150)
    ]
    return [*rows, rows[0], ("en", "lonely", None), ("xx", "a", "rare words"), ("xx", "b", ""), ("yy", "only", "one")]


@pytest.mark.parametrize("limits", [{}, {"BLOCK_TERMS": 7, "TILE_SOURCES": 2}])
def test_every_pair_and_term_is_as_defined(spark, limits, monkeypatch):
    for name, value in limits.items():
        monkeypatch.setattr(divergence, name, value)
    rows = made_up(len(limits))
    df = spark.createDataFrame([(*r, 1, "mine") for r in rows], "lang string, source string, text string, n int, term string").repartition(4)
    got = [tuple(r) for r in divergence.source_divergence(df, min_documents=5, top_terms=4).collect()]
    assert len(got) == len(set(got)) and set(got) == by_definition(rows, 5, 4)


def test_no_rows_and_no_terms(spark):
    df = spark.createDataFrame([("en", "a", None), ("en", "b", "")], "lang string, source string, text string")
    assert {tuple(r) for r in divergence.source_divergence(df).collect()} == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
    assert divergence.source_divergence(df.limit(0)).count() == 0


def test_counts_are_passed_on_in_parts(monkeypatch):
    lang, source, text = zip(*[[x or "" for x in r] for r in made_up(2)])
    batches = [pa.record_batch({"lang": lang[i::3], "source": source[i::3], "text": text[i::3]}) for i in range(3)]

    def counted() -> tuple[Counter, int]:
        total, parts = Counter(), 0
        for found in divergence._term_counts(iter(batches)):
            parts += 1
            for r in found.to_pylist():
                total[r["lang"], r["source"], r["term"], "n"] += r["n"]
                total[r["lang"], r["source"], r["term"], "documents"] += r["documents"]
        return total, parts

    whole, few = counted()
    monkeypatch.setattr(divergence, "HELD_TERMS", 30)
    again, many = counted()
    assert whole == again and many > few
