"""Fitted team strengths against their defining equations, and quantiles against sorted amounts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tabletext.plans import matches, payers, strengths


def made_up_matches(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    strength = {"A": 1.5, "B": 1.0, " C ": 0.8, "D": 0.7}
    rows = [("x1", "A", None, "A"), ("x2", "A", "A", "A"), ("x3", "A", "B", "tied"), ("x4", "", "B", "B"), ("x5", "A", "B", None)]
    for i in range(200):
        a, b = draw.sample(sorted(strength), 2)
        rows.append((f"m{i}", a, b, a if draw.random() < strength[a] / (strength[a] + strength[b]) else b))
    return rows + rows[7:20]


def test_every_team_wins_as_often_as_expected(spark, monkeypatch):
    monkeypatch.setattr(strengths, "TOLERANCE", 1e-6)
    rows = made_up_matches(1)
    schema = "scorecard string, team_1 string, team_2 string, winner string"
    fitted = {r.team: r for r in strengths.team_strengths(spark.createDataFrame(rows, schema)).collect()}
    expected, wins = Counter(), Counter()
    for _, a, b, winner in {r for r in rows if r[0].startswith("m")}:
        a, b, winner = a.strip(), b.strip(), winner.strip()
        wins[winner] += 1
        expected[a] += fitted[a].strength / (fitted[a].strength + fitted[b].strength)
        expected[b] += fitted[b].strength / (fitted[a].strength + fitted[b].strength)
    assert set(fitted) == {"A", "B", "C", "D"}
    for team, r in fitted.items():
        assert r.n_wins == wins[team]
        assert wins[team] + 1 == pytest.approx(expected[team] + 2 * r.strength / (r.strength + 1), abs=1e-3)
    assert strengths.team_strengths(spark.createDataFrame([], schema)).count() == 0


def test_quantiles_hold_for_merged_summaries(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["a", "a", "a", "A ", None]), f" {draw.randint(-500, 90_000)} ") for _ in range(40_000)]
    rows += [("one", "7"), ("two", "1.5"), ("two", "2"), ("a", "n/a"), ("none", None), ("", "-3")]
    amounts = defaultdict(list)
    for payer, amount in rows:
        if amount not in ("n/a", None):
            amounts[payer].append(float(amount))
    df = spark.createDataFrame(rows, "payer string, amount string")
    parts = [payers.amount_summaries(part) for part in df.randomSplit([0.5, 0.3, 0.2], 5)]
    for summaries in (payers.amount_summaries(df), payers.merged_summaries(*parts)):
        got = {r.payer: r for r in payers.amount_quantiles(summaries).collect()}
        assert {p: r.n_amounts for p, r in got.items()} == {p: len(a) for p, a in amounts.items()}
        for payer, own in amounts.items():
            for q, value in ((0.5, got[payer].median), (0.99, got[payer].p99)):
                assert value in own
                assert sum(a < value for a in own) <= (q + 0.002) * len(own) and sum(a <= value for a in own) >= (q - 0.002) * len(own)


def test_every_match_is_returned_or_set_aside(spark, odd, scratch):
    kept = matches.clean_match_table(spark, odd, f"{scratch}/out")
    aside = spark.read.parquet(f"{scratch}/out/set_aside")
    every = spark.read.parquet(f"{odd}/odi_matches.parquet")
    assert aside.columns == every.columns
    assert aside.exceptAll(every).count() == 0 and aside.count() > 0
    assert {r[0] for r in kept.select("scorecard").union(aside.select("scorecard")).collect()} == {r[0] for r in every.select("scorecard").collect()}
    assert kept.count() + aside.count() == every.select("scorecard").distinct().count()
