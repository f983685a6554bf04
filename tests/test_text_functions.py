"""Tokenizers follow the JVM's split rules and full Unicode lower-casing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabletext.functions.text import dehyphenated_tokens, space_tokens
from tabletext.plans import corpus

CASES = [
    # line, space tokens, dehyphenated tokens
    ("The Cat, sat.", ["the", "cat,", "sat."], ["the", "cat", "", "sat."]),
    (" x  y  ", ["", "x", "", "y"], ["", "x", "", "y"]),
    ("", [""], [""]),
    ("  ", [], []),
    ("-", ["-"], [""]),
    ("Re-run,,", ["re-run,,"], ["rerun"]),
    ("  a  b", ["", "", "a", "", "b"], ["", "", "a", "", "b"]),
    ("end\r", ["end\r"], ["end\r"]),
    ("tab\there ", ["tab\there"], ["tab\there"]),
    ("İstanbul ΣΟΦΟΣ", ["i̇stanbul", "σοφος"], ["i̇stanbul", "σοφος"]),
    ("a,b ,", ["a,b", ","], ["a", "b"]),
]


@pytest.mark.parametrize("line,spaces,dehyph", CASES)
def test_tokenizers(spark, line, spaces, dehyph):
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(space_tokens("line").alias("s"), dehyphenated_tokens("line").alias("d")).first()
    assert row.s == spaces
    assert row.d == dehyph


def test_lowercasing_matches_python_full_mapping(spark):
    words = ["rİkiksolΣ", "vİΣ zonoxtu", "ΣΣ x", "Straße", "ÀÉÎ"]
    df = spark.createDataFrame([(w,) for w in words], "line string")
    got = [r.l for r in df.select(F.lower("line").alias("l")).collect()]
    assert got == [w.lower() for w in words]


def _lines(spark, texts):
    return spark.createDataFrame([(i + 1, "s", t) for i, t in enumerate(texts)], "line_id long, source string, line string")


def test_word_counts_histogram_and_top_half(spark):
    lines = _lines(spark, ["the b b b c c d e f"])
    counts = corpus.word_counts(corpus.kept_tokens(lines))
    assert sorted(map(tuple, counts.collect())) == [("b", 3), ("c", 2), ("d", 1), ("e", 1), ("f", 1)]
    hist = sorted(map(tuple, corpus.frequency_histogram(counts).collect()))
    assert hist == [(1, 3), (2, 1), (3, 1)]
    top = [r.word for r in corpus.top_vocabulary(counts).orderBy("rank").collect()]
    assert top == ["b", "c"]
    lines2 = _lines(spark, ["the b b b c c d e f g"])
    counts2 = corpus.word_counts(corpus.kept_tokens(lines2))
    assert [r.word for r in corpus.top_vocabulary(counts2).orderBy("rank").collect()] == ["b", "c", "d"]


def test_stop_words_only_exact(spark):
    lines = _lines(spark, ["The the, A a. an An are is IS isn't"])
    kept = [r.token for r in corpus.kept_tokens(lines).orderBy("pos").collect()]
    assert kept == ["the,", "a.", "isn't"]
    positions = [r.pos for r in corpus.kept_tokens(lines).orderBy("pos").collect()]
    assert positions == [1, 3, 9]


def test_summary_laws(spark):
    texts = ["the b b", "", "  ", "A c,", "b"]
    lines = _lines(spark, texts)
    row = corpus.summary(lines).first()
    assert row.n_lines == 5
    # tokens: [the,b,b] + [''] + [] + [a,c,] + [b] = 7 tokens, kept: b,b,'',c,,b = 5
    assert (row.n_tokens, row.n_kept, row.n_words) == (7, 5, 3)
    counts = corpus.word_counts(corpus.kept_tokens(lines))
    hist = corpus.frequency_histogram(counts).collect()
    assert sum(r["count"] * r.n_words for r in hist) == row.n_kept
    assert sum(r.n_words for r in hist) == row.n_words


def test_vocabulary_lines_round_trip(spark, scratch):
    from tabletext.sources.text import read_written_lines, write_lines

    counts = spark.createDataFrame([("", 5), ("a,b", 3), ("x\r", 3), ("(p)", 1)], "word string, count long")
    top = corpus.vocabulary_lines(corpus.ranked_words(counts))
    path = f"{scratch}/vocab"
    write_lines(top.orderBy("rank"), "line", path)
    back = read_written_lines(spark, path)
    word, count = corpus.parse_vocabulary_line()
    parsed = sorted(tuple(r) for r in back.select(word, count).collect())
    assert parsed == sorted([("", 5), ("a,b", 3), ("x\r", 3), ("(p)", 1)])


def _jvm_split(text: str, pattern: str) -> list[str]:
    """The JVM's String.split(regex) with limit 0, written out in Python."""
    import re

    if text == "":
        return [""]
    parts = re.split(pattern, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokenizers_match_a_model_of_jvm_split(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("ab ,-A") + ["İ", "Σ", "\r", "ß", "\t"])
    lines_strategy = st.lists(st.text(alphabet=alphabet, max_size=12), min_size=1, max_size=200)

    @settings(max_examples=5, deadline=None)
    @given(lines_strategy)
    def check(lines):
        df = spark.createDataFrame([(line,) for line in lines], "line string")
        rows = df.select("line", space_tokens("line").alias("s"), dehyphenated_tokens("line").alias("d")).collect()
        for r in rows:
            assert r.s == _jvm_split(r.line.lower(), " ")
            assert r.d == _jvm_split(r.line.lower().replace("-", ""), "[, ]")

    check()
