"""Approximate corpus queries stay within their stated error bounds of the exact answer."""

from __future__ import annotations

import os

import pytest

from helpers import duckdb_rows
from tabletext.plans import corpus, tables


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _exact_counts(folder):
    _, rows = duckdb_rows(folder, corpus.WORD_COUNT_SQL)
    return dict(rows)


def test_vocabulary_size_within_five_percent(spark, folder):
    exact = len(_exact_counts(folder))
    estimate = corpus.vocabulary_size_estimate(spark, folder).first().n_words_estimate
    assert abs(estimate - exact) <= 0.05 * exact


def test_vocabulary_size_does_not_depend_on_partitioning(spark, folder):
    from tabletext.operators.sketches import approx_distinct

    tokens = corpus.kept_tokens(spark.read.parquet(os.path.join(folder, "book_lines.parquet")))
    a = approx_distinct(tokens, "token", 0.015).first().estimate
    b = approx_distinct(tokens.repartition(13), "token", 0.015).first().estimate
    assert a == b


def test_top_words_within_bounds(spark, folder):
    exact = _exact_counts(folder)
    n_tokens = sum(exact.values())
    e = 0.001 * n_tokens
    ranked = sorted(exact.values(), reverse=True)
    c = ranked[min(100, len(ranked)) - 1]
    got = {r.word: r.est_count for r in corpus.top_words_approx(spark, folder).collect()}
    assert len(got) == min(100, len(exact))
    for word, est in got.items():
        assert abs(est - exact[word]) <= e
        assert exact[word] >= c - 2 * e
    for word, count in exact.items():
        if count > c + 2 * e:
            assert word in got


def test_partition_listing_lists_every_value_once(spark, folder):
    listed = tables.partition_listing(spark, folder, partitions=5).collect()
    _, ids = duckdb_rows(folder, "SELECT line_id FROM book_lines")
    assert sorted(r.value for r in listed) == sorted(i for (i,) in ids)
    spans = {}
    for r in listed:
        lo, hi = spans.get(r.partition_id, (r.value, r.value))
        spans[r.partition_id] = (min(lo, r.value), max(hi, r.value))
    ordered = sorted(spans.values())
    assert all(a[1] < b[0] for a, b in zip(ordered, ordered[1:]))


@pytest.mark.parametrize("partitions", [1, 5])
def test_equally_frequent_words_still_give_a_full_list(spark, partitions):
    from tabletext.operators.sketches import frequent_items

    words = spark.range(15_000).selectExpr("concat('w', id % 5000) AS word").repartition(partitions)
    rows = frequent_items(words, "word", 100, 1000).collect()
    assert len(rows) == 100
    assert all(3 - 15_000 / 1001 <= r.est_count <= 3 for r in rows)
