"""One strength per team, fitted to all match results at once.

Team ``i`` beats team ``j`` with probability ``s_i / (s_i + s_j)``.  The fitted
strengths give every team as many wins as it had, so beating strong teams counts
for more.  One win and one loss against an imaginary team of strength 1 keep teams
finite that always or never win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.session import checkpoint_root, fresh_folder
from tabletext.sources.tables import read_table

# The fit ends when no strength changes by more than this share, or after so many rounds.
TOLERANCE, MAX_ROUNDS = 1e-10, 500
# Strengths go this much further than the change that a round calls for; below 2 the fit still settles.
STRIDE = 1.6


def decided_matches(matches: DataFrame) -> DataFrame:
    """``(team, opponent, won)``, two rows per match with a winner; rows of equal scorecard are one match."""
    once = matches.dropDuplicates(["scorecard"]).select(*[F.trim(c).alias(c) for c in ("team_1", "team_2", "winner")])
    decided = once.where("team_1 <> '' and team_2 <> '' and team_1 <> team_2 and winner in (team_1, team_2)")
    sides = [F.struct(F.col(a).alias("team"), F.col(b).alias("opponent"), (F.col("winner") == F.col(a)).cast("long").alias("won")) for a, b in (("team_1", "team_2"), ("team_2", "team_1"))]
    return decided.select(F.inline(F.array(*sides)))


def team_strengths(matches: DataFrame) -> DataFrame:
    """``(team, n_matches, n_wins, strength)`` for every team with a decided match.

    The matches are summed up per pair of teams once.  Every round then gives each
    team the strength that its wins call for against the others' present ones, and
    moves all strengths together so that the imaginary matches balance too.
    """
    checkpoint_root(matches.sparkSession)
    pairs = decided_matches(matches).groupBy("team", "opponent").agg(F.count(F.lit(1)).alias("n"), F.sum("won").alias("won")).checkpoint()
    teams = pairs.groupBy("team").agg(F.sum("n").alias("n_matches"), F.sum("won").alias("n_wins")).withColumn("s", F.lit(1.0)).checkpoint()
    for _ in range(MAX_ROUNDS):
        others = teams.select(F.col("team").alias("opponent"), F.col("s").alias("t"))
        met = pairs.select("team", "opponent", "n").join(others, "opponent").join(teams, "team")
        expected = F.sum(F.col("n") / (F.col("s") + F.col("t"))) + 2 / (F.col("s") + 1)
        moved = met.groupBy("team", "n_matches", "n_wins", "s").agg(((F.col("n_wins") + 1) / expected / F.col("s")).alias("change"))
        # Written and read back, a round's plan knows nothing of the rounds before; a checkpoint would carry their constraints on.
        written = fresh_folder(matches.sparkSession, "team_strengths")
        moved.withColumn("new", F.col("s") * F.pow("change", F.lit(STRIDE))).write.parquet(written)
        moved = matches.sparkSession.read.parquet(written)
        change, off, slope = moved.agg(
            F.max(F.abs(F.col("change") - 1)), F.sum(F.col("new") / (F.col("new") + 1) - 0.5), F.sum(F.col("new") / (F.col("new") + 1) ** 2)
        ).first()
        teams = moved.select("team", "n_matches", "n_wins", (F.col("new") * F.exp(F.lit(-(off or 0.0) / (slope or 1.0)))).alias("s"))
        if change is None or change < TOLERANCE:
            break
    return teams.withColumnRenamed("s", "strength")


def team_strengths_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's strength from all decided matches."""
    return team_strengths(read_table(spark, folder, "odi_matches"))
