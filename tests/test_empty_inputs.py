"""Empty inputs give empty results (or zero counts), never errors."""

from __future__ import annotations

from tabletext.operators.sketches import approx_distinct, frequent_items
from tabletext.plans import corpus, matches, records

LINES = "line_id long, source string, line string"
PEOPLE = "id string, name string, age string"
HEALTH = "id string, vital string, diagnosis string, procedure string"
POLICIES = "id string, payer string, datevalidation string, amount string"
MATCHES = "scorecard string, team_1 string, team_2 string, winner string, margin string, ground string, match_date string"
GROUNDS = "scorecard string, ground string, host_country string, team_1 string, team_2 string"


def test_empty_corpus(spark):
    lines = spark.createDataFrame([], LINES)
    counts = corpus.word_counts(corpus.kept_tokens(lines))
    assert counts.count() == 0
    assert corpus.ranked_words(counts).count() == 0
    assert corpus.top_vocabulary(counts).count() == 0
    assert tuple(corpus.summary(lines).first()) == (0, 0, 0, 0, 0)
    tokens = corpus.kept_tokens(lines)
    assert approx_distinct(tokens, "token").first().estimate == 0.0
    assert frequent_items(tokens, "token", 10, 5).count() == 0


def test_empty_people(spark):
    roster = spark.createDataFrame([], PEOPLE)
    health = spark.createDataFrame([], HEALTH)
    policies = spark.createDataFrame([], POLICIES)
    assert records.health_links(roster, health).count() == 0
    assert records.policy_links(roster, health, policies).count() == 0
    assert records.payer_totals(policies).count() == 0
    assert records.unlinked_health(roster, health).count() == 0


def test_empty_matches(spark):
    m = spark.createDataFrame([], MATCHES)
    g = spark.createDataFrame([], GROUNDS)
    base = matches.team_matches(m, g)
    assert base.count() == 0
    assert matches.result_share(base).count() == 0
    assert matches.top_ground_by_venue(base).count() == 0
    assert matches.result_share_all_teams(matches.every_team_matches(m, g)).count() == 0
