"""Phrase counts and scores against plain Python over every position."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tabletext.llm import phrases


def by_definition(rows: list[tuple], min_count: int, top: int) -> dict[str, list[tuple]]:
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                count[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = {}
    for lang, f in count.items():
        found = []
        candidates = [p for p in f if len(p) > 1 and f[p] >= min_count]
        for p in candidates:
            a = f[p]
            if any(100 * f[q] >= 50 * a for q in candidates if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((" ".join(p), a, l, r, total[lang], score))
        found.sort(key=lambda x: (-x[5], -x[1], x[0].encode()))
        if found:
            out[lang] = [(rank, *x) for rank, x in enumerate(found[:top], 1)]
    return out


def made_up(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    pieces = ["New York", "new  york\tcity", "the", "a", "É", "straße", "of the", "x-y", "United States of", "so so so so", "日本"]
    ends = [" ", " ", " ", ", ", ".", "\n", "\x0b", "!? ", "\t"]
    text = lambda: "".join(draw.choice(pieces) + draw.choice(ends) for _ in range(draw.randint(0, 40)))
    rows = [(draw.choice(["en", "de", None, ""]), text()) for _ in range(80)]
    return [*rows, rows[0], ("en", None), (None, ""), ("xx", "one text"), ("en", " the" * 3000)]


@pytest.mark.parametrize("seed", [1, 2])
def test_phrases_are_those_of_the_definition(spark, seed):
    rows = made_up(seed)
    df = spark.createDataFrame([(*r, 1, "mine") for r in rows], "lang string, text string, n int, phrase string").repartition(4)
    got = defaultdict(list)
    for r in phrases.collocations(df, min_count=5, top=12).orderBy("rank").collect():
        got[r.lang].append(tuple(r)[1:])
    expected = by_definition(rows, 5, 12)
    assert len(expected) >= 4 and got == expected
    assert phrases.collocations(df.limit(0)).count() == 0


def test_pairs_are_counted_in_dense_and_sparse_tiles(monkeypatch):
    monkeypatch.setattr(phrases, "TILE", 8)
    monkeypatch.setattr(phrases, "DENSE_ENTRIES", 50)
    draw = np.random.default_rng(1)
    a, b = draw.geometric(0.1, 2000) - 1, draw.geometric(0.05, 2000) - 1
    got = {(x, y): n for x, y, n in zip(*(c.tolist() for c in phrases.pair_counts(a, b)))}
    assert got == Counter(zip(a.tolist(), b.tolist()))
    number, first, count = phrases.numbered_pairs(a, b)
    assert (np.bincount(number) == count).all() and (np.diff(count) <= 0).all() and (number[first] == np.arange(len(first))).all()


def test_slices_add_up(monkeypatch):
    lang, text = zip(*[(x or "", t) for x, t in made_up(3)])
    batch = pa.record_batch({"lang": pa.array(lang), "text": pa.array(text, pa.string())})
    every_phrase = [np.full(1 << phrases.MAP_BITS - 3, 255, np.uint8)] * 2

    def counted() -> Counter:
        total = Counter()
        for found in phrases._phrase_counts(3, every_phrase)(iter([batch])):
            total.update({(r["lang"], r["phrase"]): r["n"] for r in found.to_pylist()})
        return total

    whole = counted()
    for name, value in {"SLICE_BYTES": 200, "TILE": 4, "DENSE_ENTRIES": 10}.items():
        monkeypatch.setattr(phrases, name, value)
    assert whole == counted() and whole["en", "the the the"] >= 2998


def test_long_phrases_take_little_memory(monkeypatch):
    monkeypatch.setattr(phrases, "PHRASES_AT_ONCE", 1000, raising=False)
    text = " ".join(f"{i:060d}" for i in range(20_000))
    batch = pa.record_batch({"lang": ["en"], "text": [text]})
    every_phrase = [np.full(1 << phrases.MAP_BITS - 3, 255, np.uint8)] * 2
    tracemalloc.start()
    found = sum(b.num_rows for b in phrases._phrase_counts(3, every_phrase)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 19_998 and peak < 32 * len(text)
