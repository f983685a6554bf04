"""Match analytics from one team's point of view, or every team's at once.

The base of every report is the team's matches (team names compared
exactly), each paired with the host country of its ground.  The host comes
from a lookup of distinct raw ``(ground, host_country)`` pairs matched on the
ground with outer spaces removed and lower-cased; a ground listed under two
spellings or two hosts therefore pairs twice, and a ground with no entry
gets a NULL host.  The lookup is broadcast only after its size is checked.

Reports count rows of that base, so shares divide by the base's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletext.functions.matches import match_day, match_result, match_year, normalize_key, opponent, plays_in, venue
from tabletext.functions.numbers import leading_int
from tabletext.operators.aggregates import grouped_count, grouped_rows, with_percent_of_total
from tabletext.operators.ranking import top_per_group
from tabletext.session import checkpoint_root, fresh_folder
from tabletext.sources.csv import read_csv_text, write_csv_text
from tabletext.sources.tables import read_table

FOCUS_TEAM = "Varnesia"
MATCH_COLUMNS = ["scorecard", "team_1", "team_2", "winner", "margin", "ground", "match_date"]
RUNS_SUFFIX = "runs"


def host_lookup(grounds: DataFrame) -> DataFrame:
    """Distinct raw ``(ground, host_country)`` pairs of the per-match host listing."""
    return grounds.select("ground", "host_country").distinct()


def with_host(matches: DataFrame, grounds: DataFrame) -> DataFrame:
    """Add ``host_country`` by normalized ground name, keeping the match's own spelling."""
    lookup = host_lookup(grounds).select(F.col("ground").alias("_lookup_ground"), "host_country")
    joined = matches.join(lookup, normalize_key("ground") == normalize_key("_lookup_ground"), "left")
    return joined.select(*MATCH_COLUMNS, "host_country")


def team_matches(matches: DataFrame, grounds: DataFrame, team: str = FOCUS_TEAM) -> DataFrame:
    """The team's matches with host country, venue, result and opponent.

    The team filter runs before the host lookup, so only the team's matches
    are joined.
    """
    mine = matches.where(plays_in(team))
    return with_host(mine, grounds).select(
        *MATCH_COLUMNS,
        "host_country",
        venue(team).alias("venue"),
        match_result(team).alias("match_result"),
        opponent(team).alias("other_team"),
    )


def result_share(base: DataFrame) -> DataFrame:
    counts = grouped_rows(base, ["match_result"], "_n")
    return with_percent_of_total(counts, "_n", "match_result_percent").drop("_n")


def result_share_by_venue(base: DataFrame, *, within_venue: bool = False) -> DataFrame:
    """Result percentages per venue, each a share of all the team's matches.

    With ``within_venue`` each share is of that venue's matches instead, so
    the percentages of every venue sum to 100 (a window over the few
    aggregated rows of each venue).
    """
    counts = grouped_rows(base, ["venue", "match_result"], "_n")
    if within_venue:
        venue_total = F.sum("_n").over(Window.partitionBy("venue"))
        shares = counts.select("venue", "match_result", (F.col("_n") / venue_total * F.lit(100)).alias("match_result_percent"))
    else:
        shares = with_percent_of_total(counts, "_n", "match_result_percent").drop("_n")
    return shares.orderBy("venue", "match_result")


def matches_by_opponent(base: DataFrame) -> DataFrame:
    return grouped_count(base, ["other_team"], "other_team", "matches_played")


def head_to_head(base: DataFrame) -> DataFrame:
    return grouped_rows(base, ["other_team", "match_result"], "matches_played").orderBy(
        F.asc_nulls_first("other_team"), F.asc("match_result")
    )


def top_ground_by_venue(base: DataFrame) -> DataFrame:
    """Most played ground (raw spelling) per venue; ties to the smallest name, NULL last."""
    per_ground = grouped_count(base, ["venue", "ground"], "ground", "count_ground")
    return top_per_group(
        per_ground,
        ["venue"],
        [-F.col("count_ground"), F.col("ground").isNull(), F.col("ground")],
        ["ground", "count_ground"],
    )


def avg_margin_by_year(base: DataFrame, suffix: str = RUNS_SUFFIX) -> DataFrame:
    """Mean margin in runs per year and result, for margins ending in ``suffix``."""
    by_runs = base.where(F.col("margin").endswith(suffix)).select(
        match_year("match_date").alias("match_year"),
        "match_result",
        leading_int("margin").alias("run_abs"),
    )
    return (
        by_runs.groupBy("match_year", "match_result")
        .agg(F.avg("run_abs").alias("average_runs"))
        .orderBy(F.asc_nulls_first("match_year"), F.asc("match_result"))
    )


def by_team(matches: DataFrame) -> DataFrame:
    """Each row of ``matches`` once per team that played, named in ``team``."""
    teams = F.filter(F.array_distinct(F.array("team_1", "team_2")), lambda t: t.isNotNull())
    return matches.select("*", F.explode(teams).alias("team"))


def every_team_matches(matches: DataFrame, grounds: DataFrame) -> DataFrame:
    """Each match once per team that played in it, with result and opponent from that team's side.

    The host lookup runs once per match, before the rows are doubled.
    """
    return by_team(with_host(matches, grounds)).select(
        "team",
        *MATCH_COLUMNS,
        "host_country",
        match_result(F.col("team")).alias("match_result"),
        opponent(F.col("team")).alias("other_team"),
    )


def result_share_all_teams(per_team: DataFrame) -> DataFrame:
    """Every team's result percentages, each of that team's own matches."""
    counts = grouped_rows(per_team, ["team", "match_result"], "_n")
    team_total = F.sum("_n").over(Window.partitionBy("team"))
    return counts.select("team", "match_result", (F.col("_n") / team_total * F.lit(100)).alias("match_result_percent"))


def head_to_head_all_teams(per_team: DataFrame) -> DataFrame:
    return grouped_rows(per_team, ["team", "other_team", "match_result"], "matches_played")


def results_by_year(matches: DataFrame) -> DataFrame:
    """Every team's match counts per year of play and result, from its own viewpoint.

    Rows with the same scorecard are copies of one match, which counts once.
    """
    per_team = by_team(matches.select(*MATCH_COLUMNS).dropDuplicates(["scorecard"])).select(
        "team", match_year("match_date").alias("match_year"), match_result(F.col("team")).alias("match_result")
    )
    return grouped_rows(per_team, ["team", "match_year", "match_result"], "matches_played")


def winning_streaks(matches: DataFrame) -> DataFrame:
    """Each team's longest run of consecutive wins, with the dates of its first and last match.

    Matches without a real date are left out, and rows with the same
    scorecard are one match.  A win belongs to the run numbered by the matches
    not won before it.  Those are counted inside a year and added up over the
    few yearly sums, so no task has to sort all matches of a team.  The
    earliest of equally long runs counts; a team without wins has 0 and no dates.
    """
    dated = matches.dropDuplicates(["scorecard"]).select(
        "scorecard", F.trim("team_1").alias("team_1"), F.trim("team_2").alias("team_2"), F.trim("winner").alias("winner"),
        match_day("match_date").alias("day"),
    ).where(F.col("day").isNotNull())
    won = F.coalesce(F.col("winner") == F.col("team"), F.lit(False))
    played = by_team(dated).select("team", F.year("day").alias("year"), "day", "scorecard", won.alias("won"))
    not_won = F.count_if(~F.col("won"))
    earlier = Window.partitionBy("team").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    yearly = played.groupBy("team", "year").agg(not_won.alias("n")).select(
        "team", "year", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    in_year = Window.partitionBy("team", "year").orderBy("day", "scorecard").rowsBetween(Window.unboundedPreceding, 0)
    numbered = played.withColumn("in_year", not_won.over(in_year)).join(yearly, ["team", "year"])
    day = F.when(F.col("won"), F.col("day"))
    runs = numbered.groupBy("team", (F.col("before") + F.col("in_year")).alias("run")).agg(
        F.count_if("won").alias("n_wins"), F.min(day).alias("first_date"), F.max(day).alias("last_date")
    )
    return top_per_group(runs, ["team"], [-F.col("n_wins"), F.col("run")], ["n_wins", "first_date", "last_date"])


def ground_directory(matches: DataFrame, grounds: DataFrame) -> DataFrame:
    """One row per ground, whatever its spelling, with the host country that most listing rows name.

    ``n_hosts`` above 1 shows conflicting hosts, 0 a missing one; ``n_spellings``
    counts the listing's spellings and ``n_matches`` the matches played there.
    Ties go to the smallest host name.
    """
    key = normalize_key("ground").alias("ground_key")
    listed = grounds.where("ground is not null").select(key, "ground", F.trim("host_country").alias("host"))
    spellings = listed.groupBy("ground_key").agg(F.count_distinct("ground").alias("n_spellings"))
    votes = listed.where("host <> ''").groupBy("ground_key", "host").agg(F.count(F.lit(1)).alias("votes"))
    hosts = votes.groupBy("ground_key").agg(
        F.min(F.struct(-F.col("votes"), "host"))["host"].alias("host_country"), F.count(F.lit(1)).alias("n_hosts")
    )
    played = matches.where("ground is not null").groupBy(key).agg(F.count_distinct("scorecard").alias("n_matches"))
    joined = spellings.join(played, "ground_key", "full").join(hosts, "ground_key", "left")
    counts = ["n_hosts", "n_spellings", "n_matches"]
    return joined.fillna(0, counts).select("ground_key", "host_country", *counts)


def clean_matches(matches: DataFrame, grounds: DataFrame) -> DataFrame:
    """One typed row per match, with ``usable``: a real date, two different teams, and a winner that fits them.

    The host country is the one that most listing rows name for the ground.  The
    struct ``raw`` keeps the match as it was, to set unusable ones aside.
    """
    once = matches.dropDuplicates(["scorecard"])
    first, second, winner, margin = (F.trim(c) for c in ("team_1", "team_2", "winner", "margin"))
    known = winner.isin("tied", "no result") | (winner == first) | (winner == second)
    day = match_day(F.trim("match_date"))
    parts = r"^([0-9]+) (run|wicket)s?$"
    number = F.when(margin.rlike(parts), F.regexp_extract(margin, parts, 1).try_cast("int"))
    hosts = ground_directory(matches, grounds).select("ground_key", "host_country")
    typed = once.select(
        "scorecard", day.alias("match_date"), first.alias("team_1"), second.alias("team_2"), winner.alias("winner"), number.alias("margin"),
        F.when(number.isNotNull(), F.concat(F.regexp_extract(margin, parts, 2), F.lit("s"))).alias("margin_unit"),
        normalize_key("ground").alias("ground_key"), F.struct(*matches.columns).alias("raw"),
        F.coalesce(day.isNotNull() & (first != "") & (second != "") & (first != second) & known, F.lit(False)).alias("usable"),
    )
    return typed.join(hosts, "ground_key", "left").drop("ground_key")


# Queries over a folder of tables.


def _tables(spark: SparkSession, folder: str):
    return read_table(spark, folder, "odi_matches"), read_table(spark, folder, "ground_hosts")


def _base(spark: SparkSession, folder: str, team: str = FOCUS_TEAM) -> DataFrame:
    return team_matches(*_tables(spark, folder), team)


def team_matches_query(spark: SparkSession, folder: str) -> DataFrame:
    """The focus team's matches with host country, venue, result and opponent."""
    return _base(spark, folder)


def result_share_query(spark: SparkSession, folder: str) -> DataFrame:
    """The focus team's percentage of matches per result."""
    return result_share(_base(spark, folder))


def result_share_by_venue_query(spark: SparkSession, folder: str) -> DataFrame:
    """The focus team's result percentages per venue, as shares of all its matches, in venue and result order."""
    return result_share_by_venue(_base(spark, folder))


def result_share_within_venue(spark: SparkSession, folder: str) -> DataFrame:
    """The focus team's result percentages within each venue, in venue and result order."""
    return result_share_by_venue(_base(spark, folder), within_venue=True)


def matches_by_opponent_query(spark: SparkSession, folder: str) -> DataFrame:
    """Matches the focus team played against each opponent (the NULL opponent group counts 0)."""
    return matches_by_opponent(_base(spark, folder))


def head_to_head_query(spark: SparkSession, folder: str) -> DataFrame:
    """The focus team's matches per opponent and result, in opponent (NULL first) and result order."""
    return head_to_head(_base(spark, folder))


def top_ground_by_venue_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ground (raw spelling) the focus team played at most per venue, ties to the smallest name."""
    return top_ground_by_venue(_base(spark, folder))


def avg_margin_by_year_query(spark: SparkSession, folder: str) -> DataFrame:
    """The focus team's mean margin in runs per year and result, for margins ending in runs."""
    return avg_margin_by_year(_base(spark, folder))


def result_share_all_teams_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's result percentages from its own viewpoint, in one pass."""
    return result_share_all_teams(every_team_matches(*_tables(spark, folder)))


def head_to_head_all_teams_query(spark: SparkSession, folder: str) -> DataFrame:
    """Match counts per team, opponent and result for all teams at once."""
    return head_to_head_all_teams(every_team_matches(*_tables(spark, folder)))


def team_results_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's match counts per year of play and result."""
    return results_by_year(read_table(spark, folder, "odi_matches"))


def winning_streaks_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's longest run of consecutive wins."""
    return winning_streaks(read_table(spark, folder, "odi_matches"))


def ground_directory_query(spark: SparkSession, folder: str) -> DataFrame:
    """One host country per ground, with signs of conflicting or missing hosts."""
    return ground_directory(*_tables(spark, folder))


def clean_match_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write typed rows of the usable matches to ``out/matches`` and the others, unchanged, to ``out/set_aside``; return the former."""
    matches, grounds = _tables(spark, folder)
    out = out or fresh_folder(spark, "clean_match_table")
    checkpoint_root(spark)
    cleaned = clean_matches(matches, grounds).checkpoint()
    columns = ["scorecard", "match_date", "team_1", "team_2", "winner", "margin", "margin_unit", "host_country"]
    cleaned.where("usable").select(*columns).write.parquet(f"{out}/matches")
    cleaned.where("not usable").select("raw.*").write.parquet(f"{out}/set_aside")
    return spark.read.parquet(f"{out}/matches")


def normalized_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every match with the host country of its ground, matched ignoring case and outer spaces."""
    return with_host(*_tables(spark, folder))


def classify_venue(spark: SparkSession, folder: str) -> DataFrame:
    """The focus team's matches labelled Home, Away or Neutral from the host country."""
    return _base(spark, folder).select("scorecard", "team_1", "team_2", "host_country", "venue")


def classify_result(spark: SparkSession, folder: str) -> DataFrame:
    """The focus team's matches labelled Win, Loss, Tie or No Result from the trimmed winner."""
    matches = read_table(spark, folder, "odi_matches")
    return matches.where(plays_in(FOCUS_TEAM)).select("scorecard", "winner", match_result(FOCUS_TEAM).alias("match_result"))


def derive_opponent(spark: SparkSession, folder: str) -> DataFrame:
    """The focus team's opponent in each of its matches."""
    matches = read_table(spark, folder, "odi_matches")
    return matches.where(plays_in(FOCUS_TEAM)).select("scorecard", "team_1", "team_2", opponent(FOCUS_TEAM).alias("other_team"))


def filter_participant(spark: SparkSession, folder: str) -> DataFrame:
    """Matches in which the focus team played, team names compared exactly."""
    return read_table(spark, folder, "odi_matches").where(plays_in(FOCUS_TEAM)).select(*MATCH_COLUMNS)


def filter_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Matches decided by runs: margin text ending in runs (case-sensitive, untrimmed)."""
    matches = read_table(spark, folder, "odi_matches")
    return matches.where(F.col("margin").endswith(RUNS_SUFFIX)).select(*MATCH_COLUMNS)


def parse_margin(spark: SparkSession, folder: str) -> DataFrame:
    """The number at the start of every match margin as a 32-bit integer, NULL if there is none."""
    matches = read_table(spark, folder, "odi_matches")
    return matches.select("scorecard", "margin", leading_int("margin").alias("run_abs"))


def extract_year(spark: SparkSession, folder: str) -> DataFrame:
    """The last four characters of every match date, the year, without parsing the date."""
    matches = read_table(spark, folder, "odi_matches")
    return matches.select("scorecard", "match_date", match_year("match_date").alias("match_year"))


def team_match_report(spark: SparkSession, folder: str, out: str | None = None, team: str = FOCUS_TEAM) -> DataFrame:
    """The whole match run for one team: six reports written as headed CSV folders.

    The team's base rows are computed once and checkpointed, so the six
    reports read a small frozen table instead of repeating the scan, filter
    and lookup.  Returns one row per report with its folder and row count.
    """
    out = out or fresh_folder(spark, "team_match_report")
    checkpoint_root(spark)
    base = _base(spark, folder, team).checkpoint(eager=True)
    reports = {
        "result_share": result_share(base),
        "result_share_by_venue": result_share_by_venue(base),
        "matches_by_opponent": matches_by_opponent(base),
        "head_to_head": head_to_head(base),
        "top_ground_by_venue": top_ground_by_venue(base),
        "avg_margin_by_year": avg_margin_by_year(base),
    }
    rows = []
    for name, report in reports.items():
        path = f"{out}/{name}"
        write_csv_text(report, path, mode="overwrite")
        rows.append((team, name, path, read_csv_text(spark, path).count()))
    return spark.createDataFrame(rows, "team string, report string, path string, n_rows long")


# Reference SQL (DuckDB).  The base is written once and shared by the reports.

def _base_sql(team: str = FOCUS_TEAM) -> str:
    return f"""
WITH lookup AS (SELECT DISTINCT ground, host_country FROM ground_hosts),
hosted AS (
  SELECT m.scorecard, m.team_1, m.team_2, m.winner, m.margin, m.ground, m.match_date, l.host_country
  FROM odi_matches m LEFT JOIN lookup l ON lower(trim(m.ground, ' ')) = lower(trim(l.ground, ' '))
  WHERE m.team_1 = '{team}' OR m.team_2 = '{team}'),
base AS (
  SELECT *,
    CASE WHEN trim(host_country, ' ') = '{team}' THEN 'Home'
         WHEN trim(host_country, ' ') = trim(team_1, ' ') OR trim(host_country, ' ') = trim(team_2, ' ') THEN 'Away'
         ELSE 'Neutral' END AS venue,
    CASE WHEN trim(winner, ' ') = '{team}' THEN 'Win'
         WHEN trim(winner, ' ') = 'no result' THEN 'No Result'
         WHEN trim(winner, ' ') = 'tied' THEN 'Tie'
         ELSE 'Loss' END AS match_result,
    CASE WHEN trim(team_1, ' ') = '{team}' THEN team_2 ELSE team_1 END AS other_team
  FROM hosted)
"""


TEAM_MATCHES_SQL = _base_sql() + "SELECT * FROM base"

RESULT_SHARE_SQL = _base_sql() + """
SELECT match_result, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM base) * 100 AS match_result_percent
FROM base GROUP BY match_result
"""

RESULT_SHARE_BY_VENUE_SQL = _base_sql() + """
SELECT venue, match_result, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM base) * 100 AS match_result_percent
FROM base GROUP BY venue, match_result ORDER BY venue, match_result
"""

RESULT_SHARE_WITHIN_VENUE_SQL = _base_sql() + """
SELECT venue, match_result,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY venue) * 100 AS match_result_percent
FROM base GROUP BY venue, match_result ORDER BY venue, match_result
"""

MATCHES_BY_OPPONENT_SQL = _base_sql() + """
SELECT other_team, count(other_team) AS matches_played FROM base GROUP BY other_team
"""

HEAD_TO_HEAD_SQL = _base_sql() + """
SELECT other_team, match_result, count(*) AS matches_played FROM base
GROUP BY other_team, match_result ORDER BY other_team NULLS FIRST, match_result
"""

TOP_GROUND_BY_VENUE_SQL = _base_sql() + """
, per_ground AS (SELECT venue, ground, count(ground) AS count_ground FROM base GROUP BY venue, ground)
SELECT venue, ground, count_ground FROM (
  SELECT *, row_number() OVER (PARTITION BY venue ORDER BY count_ground DESC, ground ASC NULLS LAST) AS rn
  FROM per_ground) WHERE rn = 1
"""

AVG_MARGIN_BY_YEAR_SQL = _base_sql() + r"""
SELECT right(match_date, 4) AS match_year, match_result,
  avg(CASE WHEN regexp_matches(split_part(margin, ' ', 1), '^[+-]?[0-9]+$')
           THEN TRY_CAST(split_part(margin, ' ', 1) AS INTEGER) END) AS average_runs
FROM base WHERE ends_with(margin, 'runs')
GROUP BY 1, 2 ORDER BY match_year NULLS FIRST, match_result
"""

CLASSIFY_VENUE_SQL = _base_sql() + "SELECT scorecard, team_1, team_2, host_country, venue FROM base"

CLASSIFY_RESULT_SQL = f"""
SELECT scorecard, winner,
  CASE WHEN trim(winner, ' ') = '{FOCUS_TEAM}' THEN 'Win' WHEN trim(winner, ' ') = 'no result' THEN 'No Result'
       WHEN trim(winner, ' ') = 'tied' THEN 'Tie' ELSE 'Loss' END AS match_result
FROM odi_matches WHERE team_1 = '{FOCUS_TEAM}' OR team_2 = '{FOCUS_TEAM}'
"""

DERIVE_OPPONENT_SQL = f"""
SELECT scorecard, team_1, team_2, CASE WHEN trim(team_1, ' ') = '{FOCUS_TEAM}' THEN team_2 ELSE team_1 END AS other_team
FROM odi_matches WHERE team_1 = '{FOCUS_TEAM}' OR team_2 = '{FOCUS_TEAM}'
"""

FILTER_PARTICIPANT_SQL = f"""
SELECT scorecard, team_1, team_2, winner, margin, ground, match_date
FROM odi_matches WHERE team_1 = '{FOCUS_TEAM}' OR team_2 = '{FOCUS_TEAM}'
"""

FILTER_SUFFIX_SQL = """
SELECT scorecard, team_1, team_2, winner, margin, ground, match_date FROM odi_matches WHERE ends_with(margin, 'runs')
"""

PARSE_MARGIN_SQL = r"""
SELECT scorecard, margin,
  CASE WHEN regexp_matches(split_part(margin, ' ', 1), '^[+-]?[0-9]+$')
       THEN TRY_CAST(split_part(margin, ' ', 1) AS INTEGER) END AS run_abs
FROM odi_matches
"""

EXTRACT_YEAR_SQL = "SELECT scorecard, match_date, right(match_date, 4) AS match_year FROM odi_matches"

NORMALIZED_LOOKUP_JOIN_SQL = """
WITH lookup AS (SELECT DISTINCT ground, host_country FROM ground_hosts)
SELECT m.scorecard, m.team_1, m.team_2, m.winner, m.margin, m.ground, m.match_date, l.host_country
FROM odi_matches m LEFT JOIN lookup l ON lower(trim(m.ground, ' ')) = lower(trim(l.ground, ' '))
"""

_ALL_TEAMS_SQL = """
WITH lookup AS (SELECT DISTINCT ground, host_country FROM ground_hosts),
hosted AS (
  SELECT m.*, l.host_country FROM odi_matches m
  LEFT JOIN lookup l ON lower(trim(m.ground, ' ')) = lower(trim(l.ground, ' '))),
teams AS (
  SELECT DISTINCT team FROM (SELECT team_1 AS team FROM odi_matches UNION ALL SELECT team_2 FROM odi_matches)
  WHERE team IS NOT NULL),
per_team AS (
  SELECT t.team, h.*,
    CASE WHEN trim(h.winner, ' ') = t.team THEN 'Win' WHEN trim(h.winner, ' ') = 'no result' THEN 'No Result'
         WHEN trim(h.winner, ' ') = 'tied' THEN 'Tie' ELSE 'Loss' END AS match_result,
    CASE WHEN trim(h.team_1, ' ') = t.team THEN h.team_2 ELSE h.team_1 END AS other_team
  FROM hosted h JOIN teams t ON h.team_1 = t.team OR h.team_2 = t.team)
"""

RESULT_SHARE_ALL_TEAMS_SQL = _ALL_TEAMS_SQL + """
SELECT team, match_result,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY team) * 100 AS match_result_percent
FROM per_team GROUP BY team, match_result
"""

HEAD_TO_HEAD_ALL_TEAMS_SQL = _ALL_TEAMS_SQL + """
SELECT team, other_team, match_result, count(*) AS matches_played FROM per_team GROUP BY team, other_team, match_result
"""

TEAM_RESULTS_BY_YEAR_SQL = """
WITH played AS (SELECT DISTINCT ON (scorecard) * FROM odi_matches),
teams AS (SELECT *, team_1 AS team FROM played
  UNION ALL SELECT *, team_2 FROM played WHERE team_2 IS NOT NULL AND team_2 IS DISTINCT FROM team_1),
per_team AS (SELECT *,
    CASE WHEN trim(winner, ' ') = team THEN 'Win' WHEN trim(winner, ' ') = 'no result' THEN 'No Result'
         WHEN trim(winner, ' ') = 'tied' THEN 'Tie' ELSE 'Loss' END AS match_result FROM teams)
SELECT team, right(match_date, 4) AS match_year, match_result, count(*) AS matches_played
FROM per_team GROUP BY 1, 2, 3
"""

WINNING_STREAKS_SQL = r"""
WITH played AS (
  SELECT DISTINCT scorecard, trim(team_1, ' ') AS team_1, trim(team_2, ' ') AS team_2, trim(winner, ' ') AS winner,
    CAST(try_strptime(regexp_replace(match_date, '-[0-9]+,', ','), '%b %d, %Y') AS DATE) AS day
  FROM odi_matches),
teams AS (
  SELECT team_1 AS team, * FROM played UNION SELECT team_2, * FROM played WHERE team_2 IS NOT NULL),
numbered AS (
  SELECT team, day, coalesce(winner = team, false) AS won,
    count(*) FILTER (WHERE winner IS DISTINCT FROM team) OVER (PARTITION BY team ORDER BY day, scorecard) AS run
  FROM teams WHERE day IS NOT NULL),
runs AS (
  SELECT team, run, count(*) FILTER (WHERE won) AS n_wins, min(day) FILTER (WHERE won) AS first_date,
    max(day) FILTER (WHERE won) AS last_date
  FROM numbered GROUP BY team, run)
SELECT team, n_wins, first_date, last_date FROM runs
QUALIFY row_number() OVER (PARTITION BY team ORDER BY n_wins DESC, run) = 1
"""

GROUND_DIRECTORY_SQL = """
WITH listed AS (
  SELECT lower(trim(ground, ' ')) AS ground_key, ground, nullif(trim(host_country, ' '), '') AS host
  FROM ground_hosts WHERE ground IS NOT NULL),
played AS (SELECT lower(trim(ground, ' ')) AS ground_key, scorecard FROM odi_matches WHERE ground IS NOT NULL),
keys AS (SELECT ground_key FROM listed UNION SELECT ground_key FROM played)
SELECT ground_key,
  (SELECT host FROM listed l WHERE l.ground_key = k.ground_key AND host IS NOT NULL
    GROUP BY host ORDER BY count(*) DESC, host LIMIT 1) AS host_country,
  (SELECT count(DISTINCT host) FROM listed l WHERE l.ground_key = k.ground_key) AS n_hosts,
  (SELECT count(DISTINCT ground) FROM listed l WHERE l.ground_key = k.ground_key) AS n_spellings,
  (SELECT count(DISTINCT scorecard) FROM played p WHERE p.ground_key = k.ground_key) AS n_matches
FROM keys k
"""

CLEAN_MATCH_TABLE_SQL = r"""
WITH once AS (
  SELECT DISTINCT scorecard, trim(team_1, ' ') AS team_1, trim(team_2, ' ') AS team_2, trim(winner, ' ') AS winner,
    lower(trim(ground, ' ')) AS ground_key, regexp_extract(trim(margin, ' '), '^([0-9]+) (run|wicket)s?$', ['n', 'unit']) AS m,
    CAST(try_strptime(regexp_replace(trim(match_date, ' '), '-[0-9]+,', ','), '%b %d, %Y') AS DATE) AS match_date
  FROM odi_matches),
votes AS (
  SELECT lower(trim(ground, ' ')) AS ground_key, trim(host_country, ' ') AS host, count(*) AS n
  FROM ground_hosts WHERE trim(host_country, ' ') <> '' GROUP BY ALL),
hosts AS (SELECT ground_key, host FROM votes QUALIFY row_number() OVER (PARTITION BY ground_key ORDER BY n DESC, host) = 1)
SELECT scorecard, match_date, team_1, team_2, winner, TRY_CAST(nullif(m.n, '') AS INTEGER) AS margin,
  nullif(m.unit, '') || 's' AS margin_unit, host AS host_country
FROM once LEFT JOIN hosts USING (ground_key)
WHERE match_date IS NOT NULL AND team_1 <> '' AND team_2 <> '' AND team_1 <> team_2 AND winner IN (team_1, team_2, 'tied', 'no result')
"""
