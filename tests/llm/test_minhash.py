"""Near-duplicates by word shingles, against all pairs compared in plain Python."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tabletext.llm import minhash, spanning


def shingles(text: str | None, width: int = 4) -> set[tuple[bytes, ...]]:
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def groups_by_definition(texts: dict[int, str | None]) -> dict[int, int]:
    sets, group = {d: shingles(t) for d, t in texts.items()}, {d: d for d in texts}
    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {d: new if g == old else g for d, g in group.items()}
    return group


def near_copies(seed: int) -> dict[int, str | None]:
    """Made-up texts: copies with more and more words changed, chains of them, and a passage in most texts."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = draw.choices(vocabulary, k=40)
    texts = [None, "", " \t", "one", "One", "one two three", "one  two\nthree", "one two three four", "É É é é", "A B a b"]
    for _ in range(25):
        words = draw.choices(vocabulary, k=draw.choice([5, 30, 60, 120]))
        for _ in range(draw.choice([1, 4, 8])):
            texts.append(" ".join(words + passage * draw.choice([0, 1])))
            for i in draw.sample(range(len(words)), draw.choice([0, 1, 2])):
                words[i] = draw.choice(vocabulary)
    ids = draw.sample(range(-500, 1000), len(texts))
    return dict(zip(ids, texts))


@pytest.mark.parametrize("seed, limits", [
    (1, {}), (2, {"COMMON": 6}), (3, {"COMMON": 6, "TILE_SETS": 5, "TILE_SHINGLES": 300, "SETS_PER_TASK": 500}),
])
def test_groups_are_those_of_all_pairs(spark, seed, limits, monkeypatch):
    for name, value in limits.items():
        monkeypatch.setattr(minhash, name, value)
    texts = near_copies(seed)
    df = spark.createDataFrame([(i, t, "mine", "mine") for i, t in texts.items()], "doc_id long, text string, node string, n string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(df.repartition(5)).collect()}
    expected = groups_by_definition(texts)
    assert len(set(expected.values())) < len(texts) - 20
    assert got == {d: (len(shingles(t)), expected[d]) for d, t in texts.items()}


def test_exactly_four_fifths_link_and_less_does_not(spark):
    words = [f"w{i}" for i in range(102)]
    texts = {1: " ".join(words[:83]), 2: " ".join(words[:103]), 3: "x " + " ".join(words[:83]), 4: " ".join(words[:82]) + " y z"}
    texts[5] = " ".join(words[:79]) + "".join(f" v{i}" for i in range(5))
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(df).collect()}
    assert got == groups_by_definition(texts)
    assert len(shingles(texts[1])) == 80 and got[2] == 1  # 80 of 99 shingles


def test_repeated_rows_and_missing_ids(spark):
    long = " ".join(f"w{i}" for i in range(50))
    rows = [(5, long), (5, long), (None, long), (7, long + " x"), (9, "other"), (9, long), (11, "other")]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    got = sorted(((r.doc_id or 0, r.component_id or 0) for r in minhash.near_duplicates(df).collect()))
    assert got == [(0, 5), (5, 5), (5, 5), (7, 5), (9, 5), (9, 9), (11, 9)]
    assert minhash.near_duplicates(df.limit(0)).count() == 0
    assert minhash.near_duplicates(df.where("text is null")).count() == 0


def test_sketches_estimate_similarity():
    draw = np.random.default_rng(2)
    pad = np.iinfo(np.int64).max
    universe = draw.integers(-(2**60), 2**60, 3000)
    for share in (0.5, 0.8, 1.0):
        union = universe[: int(2000 / (1 + share))]
        a, b = universe[:1000], np.concatenate([universe[: int(1000 * share)], universe[2000 : 3000 - int(1000 * share)]])
        exact = 100 * len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        got = minhash.estimates(np.sort(a)[None, :64], np.sort(b)[None, :64])[0]
        assert abs(got - exact) < 25 and len(union)
    small = np.array([[1, 2, 3, pad], [7, 8, pad, pad]])
    assert minhash.estimates(small[:1], np.array([[2, 3, 4, pad], [5, 6, pad, pad]])).tolist() == [50, 0]


def test_spanning_links_connect_what_all_links_connect():
    draw = np.random.default_rng(3)
    group = np.sort(draw.integers(0, 12, 150))
    value = draw.integers(0, 60, 150)
    linked = lambda a, b: np.abs(value[a] - value[b]) <= 1
    u, v = spanning.spanning_links(group, lambda a, b: np.flatnonzero(linked(a, b)))
    assert (group[u] == group[v]).all() and linked(u, v).all()

    def labels(pairs):
        label = list(range(150))
        for a, b in pairs:
            old, new = label[a], label[b]
            label = [new if x == old else x for x in label]
        return [label.index(x) for x in label]

    every = [(a, b) for a, b in combinations(range(150), 2) if group[a] == group[b] and linked(a, b)]
    assert labels(zip(u, v)) == labels(every)
