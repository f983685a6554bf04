"""Column expressions that read a match row from one team's point of view.

The team filter compares team names exactly, but the classifiers remove
outer spaces from the row's values (winner, host, team 1) before comparing
them with the team name as given, so a padded winner or host still counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result labels and the winner texts that mean a tie or no result.
WIN, LOSS, TIE, NO_RESULT = "Win", "Loss", "Tie", "No Result"
TIED_TEXT, NO_RESULT_TEXT = "tied", "no result"
# Venue labels.
HOME, AWAY, NEUTRAL = "Home", "Away", "Neutral"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(text: Column | str) -> Column:
    """Trim leading and trailing U+0020 spaces, then lower-case (full Unicode mapping)."""
    return F.lower(F.trim(_c(text)))


def plays_in(team: Column | str, team_1: Column | str = "team_1", team_2: Column | str = "team_2") -> Column:
    """The team is either side of the match, exact and case-sensitive; NULL never matches.

    Meant for filters, where a NULL result drops the row; kept a plain
    comparison so that Parquet scans receive it as a pushed filter.
    """
    t = F.lit(team) if isinstance(team, str) else team
    return (_c(team_1) == t) | (_c(team_2) == t)


def venue(team: Column | str, host: Column | str = "host_country", team_1: Column | str = "team_1", team_2: Column | str = "team_2") -> Column:
    """``Home`` if the host is the team, ``Away`` if the host is either side, else ``Neutral``."""
    t = F.lit(team) if isinstance(team, str) else team
    h = F.trim(_c(host))
    return (
        F.when(h == t, HOME)
        .when((h == F.trim(_c(team_1))) | (h == F.trim(_c(team_2))), AWAY)
        .otherwise(NEUTRAL)
    )


def match_result(team: Column | str, winner: Column | str = "winner") -> Column:
    """``Win``, ``No Result``, ``Tie`` or ``Loss`` from the trimmed winner; NULL and empty are a loss."""
    t = F.lit(team) if isinstance(team, str) else team
    w = F.trim(_c(winner))
    return (
        F.when(w == t, WIN)
        .when(w == NO_RESULT_TEXT, NO_RESULT)
        .when(w == TIED_TEXT, TIE)
        .otherwise(LOSS)
    )


def opponent(team: Column | str, team_1: Column | str = "team_1", team_2: Column | str = "team_2") -> Column:
    """The other side: team 2 when trimmed team 1 is the team, else team 1, untrimmed."""
    t = F.lit(team) if isinstance(team, str) else team
    return F.when(F.trim(_c(team_1)) == t, _c(team_2)).otherwise(_c(team_1))


def match_day(date_text: Column | str) -> Column:
    """The first day of ``Mon D, YYYY`` or ``Mon D-E, YYYY`` as a date, NULL if that is no real date."""
    parts = r"^([A-Z][a-z]{2} [0-9]{1,2})(?:-[0-9]+)?(, [0-9]{4})$"
    day = F.regexp_replace(_c(date_text), parts, "$1$2")
    return F.when(_c(date_text).rlike(parts), F.try_to_date(day, "MMM d, yyyy"))


def match_year(date_text: Column | str) -> Column:
    """The last four characters of the date text, the whole value if shorter; no parsing."""
    return F.right(_c(date_text), F.lit(4))
