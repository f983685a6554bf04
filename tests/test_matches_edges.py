"""Match reports on a small hand-made match list (focus team ``A``)."""

from __future__ import annotations

import pytest

from tabletext.plans import matches

# Made-up matches: padded winner and ground, singular margin, an unknown
# ground, a ground listed under two spellings, a row of NULLs and a padded team.
MATCHES = [
    ("s01", "A", "B", "A", "10 runs", "Alpha Park", "Jan 5, 2001"),
    ("s02", "B", "A", " A ", "21 runs", " alpha park ", "Feb 1, 2001"),
    ("s03", "A", "B", "B", "5 wickets", "Beta Oval", "Mar 2, 2001"),
    ("s04", "A", "B", "B", "1 run", "Gamma Field", "Apr 3, 2002"),
    ("s05", "C", "A", "tied", "", "Gamma Field", "May 4, 2002"),
    ("s06", "A", "C", "no result", "", "Nowhere", "Jun 5, 2002"),
    ("s07", "A", "C", "C", "30 runs", "Twin", "Jul 6-7, 2002"),
    ("s08", "A", None, None, None, None, None),
    ("s09", "A", "B", "A", "4 runs", "Beta Oval", "Aug 8, 2002"),
    ("s10", "A ", "B", "A", "99 runs", "Alpha Park", "Sep 9, 2002"),
    ("s11", "B", "C", "B", "7 runs", "Beta Oval", "Oct 1, 2002"),
]
GROUNDS = [("Alpha Park", "A"), ("Alpha Park", "A"), ("Beta Oval", "B"), ("Gamma Field", "C"), ("Twin", "A"), ("twin ", "A")]
MATCH_SCHEMA = "scorecard string, team_1 string, team_2 string, winner string, margin string, ground string, match_date string"


@pytest.fixture()
def base(spark):
    m = spark.createDataFrame(MATCHES, MATCH_SCHEMA)
    g = spark.createDataFrame([("x", *r, "t1", "t2") for r in GROUNDS], "scorecard string, ground string, host_country string, team_1 string, team_2 string")
    return matches.team_matches(m, g, "A")


def test_base_rows(base):
    assert base.count() == 10


def test_result_share(base):
    got = {r.match_result: r.match_result_percent for r in matches.result_share(base).collect()}
    assert got == {"Win": 30.0, "Loss": 50.0, "Tie": 10.0, "No Result": 10.0}


def test_result_share_by_venue(base):
    got = [tuple(r) for r in matches.result_share_by_venue(base).collect()]
    assert got == [
        ("Away", "Loss", 10.0), ("Away", "Tie", 10.0), ("Away", "Win", 10.0),
        ("Home", "Loss", 20.0), ("Home", "Win", 20.0),
        ("Neutral", "Loss", 20.0), ("Neutral", "No Result", 10.0),
    ]


def test_matches_by_opponent(base):
    got = {r.other_team: r.matches_played for r in matches.matches_by_opponent(base).collect()}
    assert got == {"B": 5, "C": 4, None: 0}


def test_head_to_head(base):
    got = [tuple(r) for r in matches.head_to_head(base).collect()]
    assert got == [(None, "Loss", 1), ("B", "Loss", 2), ("B", "Win", 3), ("C", "Loss", 2), ("C", "No Result", 1), ("C", "Tie", 1)]


def test_top_ground_by_venue(base):
    got = sorted(tuple(r) for r in matches.top_ground_by_venue(base).collect())
    assert got == [("Away", "Beta Oval", 2), ("Home", "Twin", 2), ("Neutral", "Gamma Field", 1)]


def test_avg_margin_by_year(base):
    got = [tuple(r) for r in matches.avg_margin_by_year(base).collect()]
    assert got == [("2001", "Win", 15.5), ("2002", "Loss", 30.0), ("2002", "Win", 4.0)]


def test_all_teams_agree_with_single_team(spark):
    m = spark.createDataFrame(MATCHES, MATCH_SCHEMA)
    g = spark.createDataFrame([("x", *r, "t1", "t2") for r in GROUNDS], "scorecard string, ground string, host_country string, team_1 string, team_2 string")
    per_team = matches.every_team_matches(m, g)
    shares = matches.result_share_all_teams(per_team)
    teams = {r.team for r in per_team.select("team").distinct().collect()}
    assert teams == {"A", "B", "C", "A "}
    for team in teams:
        single = {r.match_result: r.match_result_percent for r in matches.result_share(matches.team_matches(m, g, team)).collect()}
        multi = {r.match_result: r.match_result_percent for r in shares.where(shares.team == team).collect()}
        assert single == pytest.approx(multi)
        key = lambda r: tuple("" if v is None else v for v in r)
        h_single = sorted((tuple(r) for r in matches.head_to_head(matches.team_matches(m, g, team)).collect()), key=key)
        h_all = matches.head_to_head_all_teams(per_team)
        h_multi = sorted((tuple(r)[1:] for r in h_all.where(h_all.team == team).collect()), key=key)
        assert h_single == h_multi


def test_results_by_year_count_every_match_once(spark):
    # Made-up matches: the second row is a copy, and the ground has two spellings in the listing.
    rows = [("S1", "Pelora", "Varnesia", "Pelora ", "5 runs", "Oval", "Mar 3, 1999")] * 2
    rows += [("S2", "Pelora", None, "tied", "", "oval", "Mar 4, 1999"), ("S3", "Varnesia", "Pelora", "no result", "", "x", None)]
    got = {tuple(r) for r in matches.results_by_year(spark.createDataFrame(rows, MATCH_SCHEMA)).collect()}
    assert got == {
        ("Pelora", "1999", "Win", 1), ("Varnesia", "1999", "Loss", 1), ("Pelora", "1999", "Tie", 1),
        ("Pelora", None, "No Result", 1), ("Varnesia", None, "No Result", 1),
    }


def test_winning_streaks_span_years_and_skip_undated_matches(spark):
    # Made-up matches: A wins four in a row over New Year, B never wins, one row is a copy and one has no real date.
    days = ["Dec 1, 1999", "Dec 30-31, 1999", "Jan 2, 2000", "Jan 3, 2000", "Feb 30, 2000", "Mar 1, 2000", "Mar 2, 2000"]
    winners = ["tied", "A", " A ", "A", "B", "A", None]
    rows = [(f"s{i}", "A", "B ", w, "", "x", d) for i, (w, d) in enumerate(zip(winners, days))]
    df = spark.createDataFrame([*rows, rows[2], ("s9", "C", None, "C", "", "x", "")], MATCH_SCHEMA)
    got = {r.team: (r.n_wins, str(r.first_date), str(r.last_date)) for r in matches.winning_streaks(df).collect()}
    assert got == {"A": (4, "1999-12-30", "2000-03-01"), "B": (0, "None", "None")}


def test_ground_directory_takes_the_host_most_rows_name(spark):
    listing = [("Oval", "A"), ("oval ", " A"), ("Oval", "B"), ("Park", ""), ("Twin", "D"), ("Twin", "C"), (None, "A")]
    grounds = spark.createDataFrame(listing, "ground string, host_country string")
    played = spark.createDataFrame([("s1", "OVAL"), ("s1", "OVAL"), ("s2", " oval"), ("s3", "New"), ("s4", None)], "scorecard string, ground string")
    got = {tuple(r) for r in matches.ground_directory(played, grounds).collect()}
    assert got == {("oval", "A", 2, 2, 2), ("park", None, 0, 1, 0), ("twin", "C", 2, 1, 0), ("new", None, 0, 0, 1)}
