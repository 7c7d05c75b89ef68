"""Team ratings by whom a team beat."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.lists import short_list
from crease.session import checkpoint_dir

PASSED_ON = 0.85  # the share of its score that a team passes to those that beat it
SEASON_TASKS = 200  # tasks that share the played-out seasons


def results(matches: DataFrame) -> DataFrame:
    """(winner, loser) of every match that one of its two different teams won."""
    won = (F.col("winner") == F.col("team1")) | (F.col("winner") == F.col("team2"))
    loser = F.when(F.col("winner") == F.col("team1"), F.col("team2")).otherwise(F.col("team1"))
    return matches.filter((F.col("team1") != F.col("team2")) & won).select("winner", loser.alias("loser"))


def team_power_ranking(matches: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Each team's wins, losses and score; the scores add up to 1.

    A team passes 85 % of its score to the teams that beat it, in proportion to its
    defeats by each; an unbeaten team passes it to all teams equally.  What is left is
    shared equally.  So a win over a strong side counts more.

    The matches are first summed to one row per pair of teams.  Every step then joins
    the scores with those pairs, until the steps change the scores by less than
    ``tolerance`` in total.  Shares that every team gets alike follow from the total.
    """
    spark = matches.sparkSession
    checkpoint_dir(spark)
    pairs = results(matches).groupBy("winner", "loser").agg(F.count(F.lit(1)).alias("matches")).checkpoint()
    count = lambda role, other, name: pairs.groupBy(F.col(role).alias("team")).agg(F.sum("matches").alias(name))
    teams = (count("winner", "loser", "won").join(count("loser", "winner", "lost"), "team", "full")
             .fillna(0, ["won", "lost"]).checkpoint())
    n = teams.count()
    if n == 0:
        return teams.withColumn("score", F.lit(1.0))
    shares = (pairs.join(teams.select(F.col("team").alias("loser"), "lost"), "loser")
              .select("winner", "loser", (PASSED_ON * F.col("matches") / F.col("lost")).alias("share")).checkpoint())
    scores, equal, change = teams.withColumn("gained", F.lit(0.0)), 1 / n, 1.0
    while change > tolerance:
        gained = (shares.join(scores.select(F.col("team").alias("loser"), "gained"), "loser")
                  .groupBy(F.col("winner").alias("team")).agg(F.sum(F.col("share") * (F.col("gained") + equal)).alias("_next")))
        steps = (scores.join(gained, "team", "left")
                 .select("team", "won", "lost", F.col("gained").alias("_last"), F.coalesce("_next", F.lit(0.0)).alias("gained"))
                 .checkpoint())
        total, change = steps.agg(F.sum("gained"), F.sum(F.abs(F.col("gained") - F.col("_last")))).first()
        scores, equal = steps.drop("_last"), (1 - total) / n
    return scores.select("team", "won", "lost", (F.col("gained") + equal).alias("score"))


def title_chances(chances: DataFrame, seasons: int = 20_000) -> DataFrame:
    """Each team's expected points and its chance of most points over all fixtures.

    ``chances`` has one row per match: ``fixture_id`` (which tells matches apart), the
    teams and ``p1_norm``, the chance of ``team1``; rows without a chance are left out.
    A win earns 2 points, and teams level at the top share the title.  Expected points
    are exact.  The title chance is its share over ``seasons`` played-out seasons, with a
    standard error of at most 0.004.  Draws are hashes of the match and the season, so
    the same fixtures always give the same result.
    """
    spark = chances.sparkSession
    chances = short_list(chances.filter(F.col("p1_norm").isNotNull()).select("fixture_id", "team1", "team2", "p1_norm"))
    sides = F.inline(F.array(F.struct(F.col("team1").alias("team"), F.col("p1_norm").alias("chance")),
                             F.struct(F.col("team2").alias("team"), (1 - F.col("p1_norm")).alias("chance"))))
    points = chances.select(sides).groupBy("team").agg(
        F.count(F.lit(1)).alias("fixtures"), (2 * F.sum("chance")).alias("expected_points"))
    draw = F.shiftrightunsigned(F.xxhash64("fixture_id", "_season"), 11) / F.lit(2.0 ** 53)
    # Each task plays whole seasons, so its wins are counted and ranked where they are.
    each = spark.range(1, seasons + 1).select(F.col("id").cast("int").alias("_season")).repartition(SEASON_TASKS, "_season")
    played = (each.crossJoin(chances)
              .select("_season", F.when(draw < F.col("p1_norm"), F.col("team1")).otherwise(F.col("team2")).alias("team")))
    wins = played.groupBy("_season", "team").agg(F.count(F.lit(1)).alias("_wins"))
    top = (wins.withColumn("_place", F.rank().over(Window.partitionBy("_season").orderBy(F.desc("_wins"))))
           .filter(F.col("_place") == 1)
           .withColumn("_share", 1 / F.count(F.lit(1)).over(Window.partitionBy("_season"))))
    titles = top.groupBy("team").agg((F.sum("_share") / seasons).alias("title_chance"))
    return points.join(titles, "team", "left").fillna(0.0, ["title_chance"])
