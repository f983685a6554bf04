"""Laws that hold for every input, and results that must not depend on partitioning."""

from __future__ import annotations

import pytest

from helpers import normalized
from tabletext.plans import corpus, matches, records, tables


def test_shares_total_one_hundred(spark, odd):
    for fn in (matches.result_share_query, matches.result_share_by_venue_query, records.percent_of_total_query):
        df = fn(spark, odd)
        col = [c for c in df.columns if "percent" in c][0]
        assert abs(sum(r[col] for r in df.collect()) - 100.0) < 1e-9
    per_team = matches.result_share_all_teams_query(spark, odd).collect()
    totals = {}
    for r in per_team:
        totals[r.team] = totals.get(r.team, 0.0) + r.match_result_percent
    assert all(abs(t - 100.0) < 1e-9 for t in totals.values())


def test_histogram_and_top_share_laws(spark, odd):
    summary = corpus.corpus_summary(spark, odd).first()
    hist = corpus.frequency_histogram_query(spark, odd).collect()
    assert sum(r["count"] * r.n_words for r in hist) == summary.n_kept
    assert sum(r.n_words for r in hist) == summary.n_words
    assert corpus.top_fraction(spark, odd).count() == summary.n_words // 2
    ranks = [r["rank"] for r in corpus.sort_by_frequency(spark, odd).collect()]
    assert ranks == list(range(1, summary.n_words + 1))


PARTITION_FREE = [
    records.left_outer_join,
    records.chained_outer_join,
    records.unlinked_health_ids,
    matches.result_share_all_teams_query,
    matches.top_ground_by_venue_query,
    corpus.word_count,
    corpus.sort_by_frequency,
    corpus.top_fraction,
    corpus.top_per_group_query,
    corpus.sample_fraction_query,
    corpus.vocabulary_size_estimate,
    tables.sort_multi,
    tables.table_diff,
    tables.except_rows,
    matches.head_to_head_all_teams_query,
    matches.team_results_by_year,
    corpus.word_count_by_source,
    corpus.frequency_histogram_query,
    records.valid_payer_totals_query,
]


@pytest.mark.parametrize("fn", PARTITION_FREE, ids=lambda f: f.__name__)
def test_results_do_not_depend_on_partitioning(spark, odd, fn):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    results = []
    try:
        for n in ("3", "13"):
            spark.conf.set(key, n)
            results.append(normalized([tuple(r) for r in fn(spark, odd).collect()]))
    finally:
        spark.conf.set(key, before)
    assert results[0] == results[1]
