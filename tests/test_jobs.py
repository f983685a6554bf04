"""The three whole jobs: their written outputs equal the reference SQL of their parts."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same_rows, duckdb_rows
from tabletext.plans import corpus, matches, records
from tabletext.sources.csv import read_csv_text


def _lines_in_file_order(folder: str) -> list[str]:
    out = []
    for name in sorted(p for p in os.listdir(folder) if p.startswith("part-")):
        with open(os.path.join(folder, name), encoding="utf-8", newline="") as f:
            out += f.read().split("\n")[:-1]
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_corpus_statistics_job(spark, tables, scratch):
    sf001 = tables
    row = corpus.corpus_statistics_job(spark, sf001, out=f"{scratch}/corpus").first()
    _, expected = duckdb_rows(sf001, corpus.CORPUS_SUMMARY_SQL)
    assert tuple(row)[:5] == expected[0]
    _, hist = duckdb_rows(sf001, corpus.FREQUENCY_HISTOGRAM_EXPORT_SQL)
    assert sorted(_lines_in_file_order(row.histogram_path)) == sorted(r[0] for r in hist)
    _, top = duckdb_rows(sf001, corpus.TOP_VOCABULARY_EXPORT_SQL)
    assert _lines_in_file_order(row.top_vocabulary_path) == [r[1] for r in top]


def test_records_linkage_job(spark, tables, scratch):
    sf001 = tables
    summary = {r.output: r for r in records.records_linkage_job(spark, sf001, out=f"{scratch}/records").collect()}
    under = read_csv_text(spark, summary["people_under_age"].path, null_token="null")
    cols, rows = duckdb_rows(sf001, records.PEOPLE_UNDER_AGE_SQL)
    assert_same_rows(under, cols, rows)
    totals = read_csv_text(spark, summary["payer_totals"].path, null_token="null")
    totals = totals.select("payer", totals.total_amount.cast("double").alias("total_amount"))
    cols, rows = duckdb_rows(sf001, records.SUM_BY_PAYER_SQL)
    assert_same_rows(totals, cols, rows)
    cols, linked = duckdb_rows(sf001, records.CHAINED_OUTER_JOIN_SQL)
    assert summary["policy_links"].n_rows == len(linked)
    assert_same_rows(read_csv_text(spark, summary["policy_links"].path, null_token="null", multi_line=True), cols, linked)


def test_team_match_report(spark, tables, scratch):
    sf001 = tables
    reports = {r.report: r for r in matches.team_match_report(spark, sf001, out=f"{scratch}/matches").collect()}
    casts = {
        "result_share": ("match_result_percent", "double"),
        "result_share_by_venue": ("match_result_percent", "double"),
        "matches_by_opponent": ("matches_played", "bigint"),
        "head_to_head": ("matches_played", "bigint"),
        "top_ground_by_venue": ("count_ground", "bigint"),
        "avg_margin_by_year": ("average_runs", "double"),
    }
    sqls = {
        "result_share": matches.RESULT_SHARE_SQL,
        "result_share_by_venue": matches.RESULT_SHARE_BY_VENUE_SQL,
        "matches_by_opponent": matches.MATCHES_BY_OPPONENT_SQL,
        "head_to_head": matches.HEAD_TO_HEAD_SQL,
        "top_ground_by_venue": matches.TOP_GROUND_BY_VENUE_SQL,
        "avg_margin_by_year": matches.AVG_MARGIN_BY_YEAR_SQL,
    }
    assert set(reports) == set(sqls)
    for name, sql in sqls.items():
        back = read_csv_text(spark, reports[name].path, null_token="null")
        col, typ = casts[name]
        back = back.select(*[back[c].cast(typ).alias(c) if c == col else back[c] for c in back.columns])
        cols, rows = duckdb_rows(sf001, sql)
        assert_same_rows(back, cols, rows)
        assert reports[name].n_rows == len(rows)


def test_vocabulary_export_keeps_rank_order_across_part_files(spark, sf001, scratch):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        out = f"{scratch}/vocab"
        corpus.top_vocabulary_export(spark, sf001, out=out)
    finally:
        spark.conf.unset(key)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) > 1
    _, top = duckdb_rows(sf001, corpus.TOP_VOCABULARY_EXPORT_SQL)
    assert _lines_in_file_order(out) == [r[1] for r in top]
