"""Substring deduplication, SimHash groups and the array helpers against plain Python."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tabletext.llm import simhash, substrings
from tabletext.llm.arrays import sliding_min, text_slices, window_hashes, word_hashes, words
from tabletext.llm.components import components

# Texts made up for these tests; the odd white space is deliberate.
ODD = [None, "", " \t\n", "one", "é ñ x y", "a\x0bb\x0cc\rd", "z" * 5000]


def made_up_texts(seed: int, n: int) -> list[str | None]:
    draw = random.Random(seed)
    shared = [" ".join(draw.choices("abcdefgh", k=30)) for _ in range(4)]
    texts = [" ".join(draw.choice(["  ".join(draw.choices("abcdefghij", k=draw.randint(0, 25))), draw.choice(shared)]) for _ in range(3)) for _ in range(n)]
    return ODD + texts + texts[:3]


def test_words_are_those_of_bytes_split():
    texts = made_up_texts(1, 30)
    for size in (1, 64, 1 << 20):
        found = []
        for _, offsets, data in text_slices(pa.array(texts), size):
            starts, ends, row = words(data, offsets)
            per_row = [[] for _ in range(len(offsets) - 1)]
            for a, b, r in zip(starts, ends, row):
                per_row[r].append(data[a:b].tobytes())
            found += per_row
        assert found == [(t or "").encode().split() for t in texts]


def test_hashes_tell_words_and_windows_apart():
    text = b"ab ba ab abc ab ba ab"
    data = np.frombuffer(text, np.uint8)
    starts, ends, _ = words(data, np.array([0, len(text)]))
    codes = word_hashes(data, starts, ends)
    assert codes[0] == codes[2] == codes[4] == codes[6] and len(set(codes.tolist())) == 3
    windows = window_hashes(codes, 3)
    assert windows[0] == windows[4] and len(set(windows.tolist())) == 4
    assert sliding_min(np.array([5, 3, 4, 1, 2]), 3).tolist() == [3, 1, 1]


def removed_by_definition(docs: list[tuple[int, str | None]], width: int) -> dict[int, tuple[int, int, str]]:
    first, covered, split = {}, {}, {}
    for doc, text in sorted(docs, key=lambda d: d[0]):
        w = split[doc] = (text or "").encode().split()
        covered[doc] = [False] * len(w)
        for i in range(len(w) - width + 1):
            if first.setdefault(tuple(w[i : i + width]), (doc, i)) != (doc, i):
                covered[doc][i : i + width] = [True] * width
    return {d: (len(w), sum(covered[d]), b" ".join(x for x, c in zip(w, covered[d]) if not c).decode()) for d, w in split.items()}


@pytest.mark.parametrize("seed, anchor_windows", [(3, 200_000), (4, 200_000), (4, 20)])
def test_repeated_windows_are_cut_as_defined(spark, seed, anchor_windows, monkeypatch):
    texts = made_up_texts(seed, 60)
    ids = random.Random(seed).sample(range(-50, 1000), len(texts))
    docs = list(zip(ids, texts))
    monkeypatch.setattr(substrings, "GROUP_CHARS", 500)
    monkeypatch.setattr(substrings, "ANCHOR_WINDOWS", anchor_windows)
    df = spark.createDataFrame([(i, t, "kept out") for i, t in docs], "doc_id long, text string, n_words string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substrings.remove_repeated_windows(df, width=9, anchor_width=4).collect()}
    assert got == removed_by_definition(docs, 9)


def test_repeated_rows_and_missing_ids_keep_their_first_text(spark):
    text = " ".join(map(str, range(30)))
    df = spark.createDataFrame([(5, text), (5, text), (None, text + " x"), (7, text)], "doc_id long, text string")
    got = sorted(((r.doc_id or -1, r.n_removed) for r in substrings.remove_repeated_windows(df).collect()))
    assert got == [(-1, 0), (5, 30), (5, 30), (7, 30)]
    assert substrings.remove_repeated_windows(df.limit(0)).count() == 0


def plain_fingerprint(text: str | None, width: int) -> int:
    w = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(w[i : i + width]) for i in range(max(1, len(w) - width + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_definition(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_near_duplicates_are_groups_of_linked_fingerprints(spark):
    draw = random.Random(2)
    base = [" ".join(draw.choices(["red", "Blue", "tree", "É", "house", "sky"], k=draw.randint(1, 60))) for _ in range(40)]
    texts = ODD + base + [b + " end" for b in base] + base[:5]
    prints = {i: plain_fingerprint(t, 4) for i, t in enumerate(texts)}
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, fp int").repartition(4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(df).collect()}
    assert {d: f for d, (f, _) in got.items()} == {d: f"{p:016x}" for d, p in prints.items()}
    assert {d: c for d, (_, c) in got.items()} == groups_by_definition(prints, 4)
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(300))
    rows = [(3, long), (7, long), (None, long), (7, "another text under the same id"), (8, "twice the same row"),
            (8, "twice the same row"), (None, "without an id"), (9, None), (10, "")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row string").repartition(4)
    kept = simhash.one_of_each_group(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.where("text is not null").collect()) == [
        (0, "without an id"), (3, long), (7, "another text under the same id"), (8, "twice the same row")]
    assert [r.doc_id for r in kept.where("text is null").collect()] == [9]
    assert simhash.one_of_each_group(df.limit(0)).count() == 0


@pytest.mark.parametrize("tile", [20_000, 25])
def test_no_link_is_lost_in_chains_and_crowds(spark, tile, monkeypatch):
    draw = random.Random(9)
    found = {0, (1 << 64) - 1}
    for _ in range(12):
        one = draw.getrandbits(64)
        for _ in range(draw.choice([1, 3, 60])):  # a chain whose ends are far apart
            found.add(one)
            for bit in draw.sample(range(64), draw.choice([1, 4, 5])):
                one ^= 1 << bit
    monkeypatch.setattr(simhash, "TILE_ROWS", tile)
    signed = {f: f - (1 << 64) if f >> 63 else f for f in found}
    df = spark.createDataFrame([(s,) for s in signed.values()], "fp long")
    links = simhash.near_links(df, 4)
    assert all(((r.u ^ r.v) & (1 << 64) - 1).bit_count() <= 4 for r in links.collect())
    got = {r.node: r.component for r in components(links).collect()}
    expected = groups_by_definition({s: f for f, s in signed.items()}, 4)
    assert {s: got.get(s, s) for s in expected} == expected


def test_components_of_long_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(20, 60)]
    links = spark.createDataFrame([*path, *star, (5, 5), (1, 2), (2, 1)], "u long, v long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in (7, *range(20, 60))}, 5: 5, 1: 1, 2: 1}


@pytest.mark.parametrize("task_edges, most", [(250_000, 500), (20, 5_000)])
def test_rounds_of_components_take_tasks_by_their_edges(spark, task_edges, most, monkeypatch):
    monkeypatch.setattr("tabletext.llm.components.TASK_EDGES", task_edges)
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, i) for i in range(201, 240)], "u long, v long")
    many = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in many}
    context, group = spark.sparkContext, f"components by {task_edges}"
    try:
        for k, v in many.items():
            spark.conf.set(k, v)
        context.setJobGroup(group, group)
        got = {r.node: r.component for r in components(links).collect()}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == {**{i: 0 for i in range(101)}, **{i: 200 for i in range(200, 240)}}
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s)))
    assert 0 < tasks < most, tasks
