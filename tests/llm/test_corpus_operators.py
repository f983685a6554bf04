"""Line deduplication, mixing, contamination and fingerprints on small made-up tables."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabletext.llm import contamination, fingerprints, lines, mixing


def test_lines_go_where_their_own_host_repeats_them(spark):
    rows = [(i, "a", f"Menu\nstory {i}\n\n Menu ") for i in range(8)] + [(8 + i, "b", f"page {i}\nMenu") for i in range(1)]
    rows += [(20 + i, "b", f"text {i}") for i in range(20)] + [(50, "a", None), (51, None, "Menu"), (52, "a", "")]
    rows += [(60 + i, "c", "copied page\nwhole") for i in range(9)]
    df = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id int, source string, text string, host string").repartition(4)
    got = {r.doc_id: r for r in lines.drop_boilerplate(df, ratio=0.5).collect()}
    assert len(got) == len(rows) and got[0].host == "mine"
    assert [got[i].text for i in range(8)] == [f"story {i}\n" for i in range(8)] and got[0].dropped_lines == 2
    same = {i: t for i, _, t in rows if i >= 8}
    assert {i: r.text for i, r in got.items() if i >= 8} == same  # other hosts, and exact copies of one page
    assert lines.drop_boilerplate(df.limit(0)).count() == 0


def test_notices_on_a_small_part_of_a_large_host_go_and_sentences_stay(spark):
    notices = {"Subscribe to our letter": 10, "All offers end on Sunday": 20}  # on every 10th and every 20th page
    rows = []
    for i in range(1000):
        own = [f"This is story {i}.", f"It was told {i % 100} times."]  # the second is on 10 pages
        rows.append((i, "large", "\n".join([*own, *(line for line, step in notices.items() if i % step == 1)])))
    rows += [(1000 + i, "small", f"Page {i}\n" + "Thank you." * (i < 4)) for i in range(20)]
    got = {r.doc_id: r.text for r in lines.drop_boilerplate(spark.createDataFrame(rows, "doc_id int, source string, text string")).collect()}
    assert got == {i: "\n".join(line for line in text.split("\n") if line not in notices) for i, _, text in rows}


def sources(spark, sizes: dict[str | None, int]):
    draw = random.Random(1)
    rows = [(f"{s}-{i}", s, " ".join(["w"] * draw.randint(5, 15))) for s, n in sizes.items() for i in range(n)]
    return spark.createDataFrame([*rows, ("empty", "big", None)], "doc_id string, source string, text string").repartition(6)


def test_default_mix_repeats_small_sources_and_shows_every_document(spark):
    df = sources(spark, {"big": 400, "mid": 150, "small": 20, None: 60})
    rows = mixing.mix(df, block_tokens=800, max_repeats=3.0).collect()
    seen = Counter(r.doc_id for r in rows)
    assert set(seen) == {r.doc_id for r in df.collect()}
    tokens, alone = Counter(), Counter()
    for r in rows:
        tokens[r.source] += r.tokens
        alone[r.source] += r.tokens * (r.epoch == 0)
    assert tokens["big"] == alone["big"] and tokens["small"] / alone["small"] == pytest.approx(3, abs=0.1)
    blocks = defaultdict(Counter)
    for r in rows:
        blocks[r.block][r.source] += r.tokens
    for block in blocks.values():  # every block has the mix's shares, to within a text of each source
        for s, n in tokens.items():
            assert abs(block[s] - n / len(blocks)) <= 30
    assert sorted(r.position for r in rows if r.block == 0) == list(range(1, 1 + sum(r.block == 0 for r in rows)))
    assert [tuple(r) for r in mixing.mix(df.repartition(2), block_tokens=800, max_repeats=3.0).orderBy("block", "position").collect()] == sorted(map(tuple, rows))


def test_weights_reach_an_entropy_or_a_budget(spark):
    s = spark.createDataFrame([("a", 1, 900), ("b", 1, 90), ("c", 1, 10), ("d", 1, 0)], "source string, documents long, tokens long")
    rows = mixing.source_weights(s, entropy=0.9).collect()
    assert -sum(r.weight * math.log(r.weight) for r in rows if r.weight) == pytest.approx(0.9, abs=1e-3)
    rows = {r.source: r for r in mixing.source_weights(s, budget=1000, max_repeats=2).collect()}
    assert rows["c"].quota == pytest.approx(20, abs=1) and sum(r.quota for r in rows.values()) == pytest.approx(1000, abs=3)
    assert rows["d"].quota == 0
    assert mixing.mix(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0


def edit_distance_inside(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(text: str, edits: int, draw: random.Random) -> str:
    t = list(text)
    for _ in range(edits):
        i = draw.randrange(len(t))
        t[i : i + 1] = draw.choice([[], ["#"], [t[i], "#"]])
    return "".join(t)


def test_banded_alignment_equals_the_full_one():
    draw = random.Random(4)
    for _ in range(300):
        pattern = "".join(draw.choices("ab", k=20))
        text = edited("#" * draw.randint(0, 3) + pattern, draw.randint(0, 6), draw) + "#" * draw.randint(0, 3)
        full = edit_distance_inside(pattern, text)
        got = contamination.band_edits(pattern.encode(), text.encode(), 4)
        assert got == (full if full <= 4 else None), (pattern, text)


def test_edited_passages_are_found_and_other_texts_are_not(spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8)))
    items = [(i, " ".join(word() for _ in range(40))) for i in range(8)] + [(8, "tiny one"), (9, None), (10, ""), (11, "sixteen letters!")]
    rest = lambda: " ".join(word() for _ in range(60))
    docs, expected = [], set()
    for d in range(60):
        i = draw.randrange(8)
        part = items[i][1]
        if d % 3 == 0:
            start = draw.randrange(len(part) - 80)
            docs.append((d, f"{rest()} é {edited(part[start : start + 80].upper(), 4 if d % 2 else 0, draw)} {rest()}"))
            expected.add((d, i))
        elif d % 3 == 1:
            docs.append((d, f"{rest()} {part[:40]} {rest()}"))
        else:
            docs.append((d, rest()))
    docs += [(100, "a Tiny \n One here"), (101, None), (102, ""), (103, "x sixteen letters! y"), (104, "a tiny ones here")]
    expected |= {(100, 8), (103, 11)}
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.benchmark_passages(df, bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    kept = contamination.without_benchmark_passages(df, bench)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - {d for d, i in expected if i < 8}
    strict = contamination.without_benchmark_passages(df, bench, least_chars=1)
    assert {r.doc_id for r in strict.collect()} == {d for d, _ in docs} - {d for d, _ in expected}
    assert contamination.benchmark_passages(df, bench.limit(0)).count() == 0
    # rows without an id, or with one that another text has too, are judged by their own text
    same = df.withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, 5).cast("long"))
    left = contamination.without_benchmark_passages(same, bench).select("text").collect()
    assert sorted(r.text or "" for r in left) == sorted(r.text or "" for r in kept.collect())


@pytest.mark.parametrize("part_hits", [4_000_000, 50])
def test_passages_are_those_of_a_full_search(part_hits, monkeypatch):
    monkeypatch.setattr(contamination, "PART_HITS", part_hits)
    draw = random.Random(part_hits)
    word = lambda: "".join(draw.choices("abc", k=draw.randint(1, 4)))
    items = [(i, " ".join(word() for _ in range(draw.choice([3, 10, 27])))) for i in range(9)]
    texts = []
    for _ in range(24):
        part = draw.choice(items)[1]
        start = draw.randrange(max(1, len(part) - 80))
        noisy = edited(part[start : start + 80], draw.randint(0, 5), draw).replace(" ", draw.choice([" ", "\n\t ", "    "]))
        texts.append(" ".join([*(word() for _ in range(9)), noisy, *(word() for _ in range(9))]))
    index = contamination.Index(items)
    expected = set()
    for r, text in enumerate(" ".join(t.split()) for t in texts):
        for n, (i, item) in enumerate(index.items):
            size, edits = index.window(n) if n not in index.short else (len(item), 0)
            plain = item.decode()
            if n in index.short:
                near = re.search(rf"(?<!\w){plain}(?!\w)", text) is not None
            else:
                near = any(edit_distance_inside(plain[s : s + size], text) <= edits for s in range(len(plain) - size + 1))
            if near:
                expected.add((r, i))
    got = list(contamination._matches(tuple(items), pa.array(texts)))
    assert {(r, i) for r, i, *_ in got} == expected and len(got) == len(expected) > 9


def test_repetitive_code_is_searched_in_little_memory():
    """Made-up source code: runs of spaces of every length begin its lines."""
    draw = random.Random(1)
    name = lambda: "".join(draw.choices("abcdefghij_", k=draw.randint(3, 9)))
    line = lambda: " " * 4 * draw.randint(1, 12) + f"self.{name()} = {name()}({name()}, {draw.randint(0, 999)})\n"
    items = tuple((i, "".join(line() for _ in range(20))) for i in range(164))
    text = "".join(line() for _ in range(16_000)) + items[7][1]
    tracemalloc.start()
    found = {i for _, i, *_ in contamination._matches(items, pa.array([text]))}
    assert 7 in found and tracemalloc.get_traced_memory()[1] < 1 << 30
    tracemalloc.stop()


def test_fingerprints_follow_the_terms_in_the_band(spark):
    draw = random.Random(8)
    common = [f"w{i}" for i in range(300)]
    texts = [" ".join(draw.sample(common, 40)) for _ in range(200)]
    texts += [texts[0], texts[0].upper().replace(" ", ", "), " ".join(texts[0].split()[:36] + ["new"]), None, "", "lonely"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, terms string")
    terms = fingerprints.band(df, min_idf=math.log(1.5), max_idf=math.log(1000))
    made = fingerprints.with_fingerprint(df, terms)
    one = made.where("doc_id = 0").select(F.col("fingerprint").alias("first"))
    near = {r[0]: r[1] for r in made.join(one).select("doc_id", fingerprints.likeness(F.col("first"), F.col("fingerprint"))).collect()}
    assert near[200] == near[201] == 1.0 and near[202] > 0.4
    assert max(near[i] for i in range(1, 200)) < near[202] and near[205] == 0
    rows = {r.doc_id: r.fingerprint for r in made.collect()}
    assert rows[203] == rows[204] and set(rows[203]) == {fingerprints.EMPTY} and rows[205] != rows[203]
