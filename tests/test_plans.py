"""Physical plans have the shape the design relies on."""

from __future__ import annotations

import contextlib
import io

import pytest

from tabletext.plans import corpus, matches, records, tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_lookup_is_broadcast_and_team_filter_reaches_scan(spark, sf001):
    plan = plan_text(matches.team_matches_query(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "PushedFilters: [Or(EqualTo(team_1,Varnesia),EqualTo(team_2,Varnesia))]" in plan


def test_word_count_combines_before_the_shuffle(spark, sf001):
    plan = plan_text(corpus.word_count(spark, sf001))
    # Formatted plans number nodes from the scan upwards: the partial count must
    # come before the exchange that hashes on the token.
    assert plan.index("partial_count(1)") < plan.index("hashpartitioning(token")
    assert "ReadSchema: struct<line:string>" in plan


def test_projection_prunes_columns(spark, sf001):
    plan = plan_text(tables.project(spark, sf001))
    assert "ReadSchema: struct<ground:string,host_country:string>" in plan


def people(spark, roster_ids, health_ids):
    """Made-up roster and health rows for the given ids."""
    roster = spark.createDataFrame([(i, "n", "30") for i in roster_ids], "id string, name string, age string")
    rows = [(i, "Ok", "1", "2") for i in health_ids]
    return roster, spark.createDataFrame(rows, "id string, vital string, diagnosis string, procedure string")


def test_a_common_id_outside_the_roster_is_dropped_before_a_plain_join(spark):
    roster, health = people(spark, map(str, range(1, 3000)), ["0"] * 6000 + [str(i) for i in range(1, 3000)])
    hot = records.HotIds(roster, health)
    assert hot.unlisted == ["0"] and not hot.health
    plan = plan_text(records.health_links(roster, health, hot))
    assert "_tt_salt" not in plan


def test_a_common_id_of_the_roster_is_salted(spark):
    roster, health = people(spark, map(str, range(1, 3000)), ["7"] * 6000 + [str(i) for i in range(1, 3000)])
    hot = records.HotIds(roster, health)
    assert [k for k, _ in hot.health] == ["7"] and "_tt_salt" in plan_text(records.health_links(roster, health, hot))
    assert records.health_links(roster, health, hot).count() == 6000 + 2999


def test_shares_use_a_scalar_subquery_not_a_window(spark, sf001):
    plan = plan_text(matches.result_share_query(spark, sf001))
    assert "Subquery" in plan
    assert "Window" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "fn",
    [
        records.chained_outer_join,
        records.sum_by_payer,
        matches.result_share_all_teams_query,
        corpus.sort_by_frequency,
        corpus.corpus_summary,
        corpus.vocabulary_size_estimate,
        tables.table_diff,
        tables.except_rows,
    ],
)
def test_no_python_evaluation(spark, sf001, fn):
    plan = plan_text(fn(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_python_only_in_arrow_partition_operators(spark, sf001):
    assert "MapInArrow" in plan_text(corpus.top_words_approx(spark, sf001))
    assert "MapInArrow" in plan_text(tables.partition_listing(spark, sf001))


def test_ranks_need_no_second_global_sort(spark, sf001):
    import re

    plan = plan_text(corpus.sort_by_frequency(spark, sf001))
    # The last sort orders each frozen partition by rank; it is not global.
    assert re.search(r"Arguments: \[rank#\d+L ASC NULLS FIRST\], false", plan)
    assert not re.search(r"Arguments: \[rank#\d+L ASC NULLS FIRST\], true", plan)


def test_repeated_rows_combine_before_the_row_difference_shuffles_them(spark, sf001):
    plan = plan_text(tables.except_rows(spark, sf001))
    assert "HashJoin" not in plan and "MergeJoin" not in plan and plan.index("partial_min") < plan.index("hashpartitioning(")
