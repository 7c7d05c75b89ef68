"""Team, player, season, toss and venue statistics over the published tables.

Every query is a grouped aggregate that Spark plans as a partial (map-side)
aggregate, one exchange on the grouping key and a final aggregate; leader
boards are ``orderBy(...).limit(k)``, which plans as a top-k without a full
sort, and per-group leader boards use ``row_number() <= k``, which Spark turns
into a partial group limit before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease import cricket as C
from crease.functions import is_credited, ratio_half_up, unordered_pair

WON_TOSS_WON = "Won Toss & Won Match"
WON_TOSS_LOST = "Won Toss & Lost/No Result"


def _count() -> Column:
    return F.count(F.lit(1))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _is_decided() -> Column:
    return F.col("winner").isNotNull() & (F.col("winner") != C.NO_RESULT)


def _top(df: DataFrame, metric: str, key: str, k: int, nulls_first: bool = True) -> DataFrame:
    order = F.col(metric).desc_nulls_first() if nulls_first else F.col(metric).desc_nulls_last()
    return df.orderBy(order, F.col(key).asc()).limit(k)


def _top_per_group(df: DataFrame, group: str, metric: str, key: str, k: int) -> DataFrame:
    w = Window.partitionBy(group).orderBy(F.col(metric).desc_nulls_first(), F.col(key).asc())
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


# --- matches ------------------------------------------------------------------

def team_wins(matches: DataFrame) -> DataFrame:
    """Wins per team over decided matches, most wins first."""
    return (matches.filter(_is_decided()).groupBy("winner").agg(_count().alias("wins"))
            .orderBy(F.col("wins").desc(), F.col("winner").asc()))


def team_wins_by_season(matches: DataFrame) -> DataFrame:
    """Decided-match wins per (season, winner)."""
    return matches.filter(_is_decided()).groupBy("season", "winner").agg(_count().alias("wins"))


def matches_per_season(matches: DataFrame) -> DataFrame:
    """All matches per season label, in binary order of the label."""
    return (matches.groupBy("season").agg(_count().alias("total_matches"))
            .orderBy(F.col("season").asc_nulls_last()))


def result_margins(matches: DataFrame) -> DataFrame:
    """Spread of winning margins, in runs and in wickets, per season and venue.

    A match with both kinds of margin counts for each; one with neither, such as a
    tie, for none.
    """
    margins = F.array(*(F.struct(F.lit(kind).alias("margin_type"), F.col(f"win_by_{kind}").alias("margin"))
                        for kind in ("runs", "wickets")))
    return (matches.filter(_is_decided()).select("season", "venue", F.inline(margins))
            .filter(F.col("margin").isNotNull()).groupBy("season", "venue", "margin_type")
            .agg(_count().alias("matches"), F.min("margin").alias("min_margin"), F.median("margin").alias("median_margin"),
                 F.max("margin").alias("max_margin"), ratio_half_up(F.sum("margin"), _count()).alias("avg_margin")))


def _toss_outcome() -> Column:
    won = F.coalesce(F.col("toss_winner") == F.col("winner"), F.lit(False))
    return F.when(won, WON_TOSS_WON).otherwise(WON_TOSS_LOST)


def toss_impact(matches: DataFrame) -> DataFrame:
    """Matches split by whether the toss winner also won, with each group's
    share of all matches (the total is summed over the two result rows)."""
    groups = matches.groupBy(_toss_outcome().alias("toss_match_outcome")).agg(_count().alias("match_count"))
    total = F.sum("match_count").over(Window.partitionBy())
    return groups.select("toss_match_outcome", "match_count",
                         ratio_half_up("match_count", total, factor=100).alias("percentage"))


def _toss_impact_within(matches: DataFrame, by: str) -> DataFrame:
    groups = (matches.groupBy(by, _toss_outcome().alias("toss_match_outcome"))
              .agg(_count().alias("match_count")))
    total = F.sum("match_count").over(Window.partitionBy(by))
    return groups.select(by, "toss_match_outcome", "match_count",
                         ratio_half_up("match_count", total, factor=100).alias("percentage"))


def toss_impact_by_decision(matches: DataFrame) -> DataFrame:
    """Toss impact within each toss decision (null decisions form their own group)."""
    return _toss_impact_within(matches, "toss_decision")


def toss_impact_by_season(matches: DataFrame) -> DataFrame:
    """Toss impact within each season."""
    return _toss_impact_within(matches, "season")


def most_played_venues(matches: DataFrame, k: int = 10) -> DataFrame:
    """The k venues (sheet text) that hosted the most matches."""
    counts = matches.groupBy("venue").agg(_count().alias("match_count"))
    return _top(counts, "match_count", "venue", k)


def player_of_match_leaders(matches: DataFrame, k: int = 10) -> DataFrame:
    """The k players named player of the match most often."""
    named = matches.filter(F.col("player_of_match") != C.UNKNOWN)
    counts = named.groupBy("player_of_match").agg(_count().alias("awards"))
    return _top(counts, "awards", "player_of_match", k)


def team_records(matches: DataFrame) -> DataFrame:
    """Played, won, no-result and win percentage per team."""
    sides = F.array_distinct(F.filter(F.array("team1", "team2"), lambda t: t.isNotNull()))
    per_team = matches.select(F.explode(sides).alias("team"), "winner")
    agg = per_team.groupBy("team").agg(
        _count().alias("played"),
        _count_if(F.col("winner") == F.col("team")).alias("won"),
        _count_if(F.col("winner") == C.NO_RESULT).alias("no_result"))
    return agg.withColumn("win_pct", ratio_half_up("won", "played", factor=100))


def head_to_head_records(matches: DataFrame) -> DataFrame:
    """Results between every pair of teams that met, whichever was listed first."""
    lo, hi = unordered_pair("team1", "team2")
    met = matches.filter(F.col("team1").isNotNull() & F.col("team2").isNotNull()
                         & (F.col("team1") != F.col("team2")))
    pairs = met.select(lo.alias("team_lo"), hi.alias("team_hi"), "winner")
    return pairs.groupBy("team_lo", "team_hi").agg(
        _count().alias("matches"),
        _count_if(F.col("winner") == F.col("team_lo")).alias("lo_wins"),
        _count_if(F.col("winner") == F.col("team_hi")).alias("hi_wins"),
        _count_if(F.col("winner").isNull()
                  | ((F.col("winner") != F.col("team_lo")) & (F.col("winner") != F.col("team_hi"))))
        .alias("other"))


# --- deliveries ---------------------------------------------------------------

def top_batsmen(deliveries: DataFrame, k: int = 10) -> DataFrame:
    """The k batters with the most runs off the bat (null totals rank first)."""
    runs = deliveries.groupBy("batsman").agg(F.sum("batsman_runs").alias("runs"))
    return _top(runs, "runs", "batsman", k)


def top_bowlers(deliveries: DataFrame, k: int = 10) -> DataFrame:
    """The k bowlers credited with the most dismissals."""
    wickets = (deliveries.filter(is_credited("dismissal_kind"))
               .groupBy("bowler").agg(_count().alias("wickets")))
    return _top(wickets, "wickets", "bowler", k)


def top_batsmen_by_season(deliveries: DataFrame, k: int = 10) -> DataFrame:
    """The k leading run scorers of each season, ranked 1..k."""
    runs = deliveries.groupBy("season", "batsman").agg(F.sum("batsman_runs").alias("runs"))
    return _top_per_group(runs, "season", "runs", "batsman", k).select("season", "rank", "batsman", "runs")


def top_bowlers_by_season(deliveries: DataFrame, k: int = 10) -> DataFrame:
    """The k leading wicket takers of each season, ranked 1..k."""
    wickets = (deliveries.filter(is_credited("dismissal_kind"))
               .groupBy("season", "bowler").agg(_count().alias("wickets")))
    return _top_per_group(wickets, "season", "wickets", "bowler", k).select("season", "rank", "bowler", "wickets")


def match_totals(deliveries: DataFrame, by: tuple[str, ...] = ("venue",)) -> DataFrame:
    """Runs per match (all innings, nulls ignored) with the given columns."""
    return deliveries.groupBy("match_id", *by).agg(F.sum("total_runs").alias("match_runs"))


def _venue_average(totals: DataFrame, by: tuple[str, ...]) -> DataFrame:
    return totals.groupBy(*by).agg(
        F.count_distinct("match_id").alias("matches_played"),
        F.sum("match_runs").alias("_runs"),
        F.count("match_runs").alias("_counted"),
    ).select(*by, ratio_half_up("_runs", "_counted").alias("avg_match_runs"), "matches_played")


def venue_scoring(deliveries: DataFrame, min_matches: int = 10, k: int = 10) -> DataFrame:
    """The k venues with the highest rounded average match total, among venues
    with at least ``min_matches`` matches."""
    avg = _venue_average(match_totals(deliveries), ("venue",))
    return _top(avg.filter(F.col("matches_played") >= min_matches), "avg_match_runs", "venue", k)


def venue_scoring_by_season(deliveries: DataFrame) -> DataFrame:
    """Average match total per (season, venue), no minimum and no limit."""
    avg = _venue_average(match_totals(deliveries, ("season", "venue")), ("season", "venue"))
    return avg.select("season", "venue", "avg_match_runs", "matches_played")


def _batting_counts() -> list[Column]:
    return [
        F.sum("total_runs").alias("runs"),
        _count_if((F.col("wides") == 0) & (F.col("noballs") == 0)).alias("legal_balls"),
        _count_if(F.col("dismissal_kind").isNotNull() & (F.col("dismissal_kind") != C.RETIRED_HURT))
        .alias("wickets"),
    ]


def innings_totals(deliveries: DataFrame) -> DataFrame:
    """Runs, wickets, legal balls and deliveries per innings of every match."""
    return (deliveries.groupBy("match_id", "innings", "batting_team")
            .agg(*_batting_counts(), _count().alias("deliveries"))
            .select("match_id", "innings", "batting_team", "runs", "wickets", "legal_balls", "deliveries"))


def team_season_batting(deliveries: DataFrame) -> DataFrame:
    """Runs, legal balls, wickets lost and run rate per (season, batting team)."""
    agg = deliveries.groupBy("season", "batting_team").agg(*_batting_counts())
    return agg.select("season", "batting_team", "runs", "legal_balls",
                      F.col("wickets").alias("wickets_lost"),
                      ratio_half_up("runs", "legal_balls", factor=6).alias("run_rate"))


def dismissal_breakdown(deliveries: DataFrame) -> DataFrame:
    """Dismissals per (season, kind), with whether the kind is credited to bowlers."""
    return (deliveries.filter(F.col("dismissal_kind").isNotNull())
            .groupBy("season", "dismissal_kind").agg(_count().alias("dismissals"))
            .withColumn("credited", is_credited("dismissal_kind")))


def league_totals(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Published matches, total runs and total credited wickets, as one row.

    The match count is a scalar subquery, so the two tables are never joined.
    """
    total_matches = matches.select(_count()).scalar()
    return deliveries.agg(
        F.sum("total_runs").cast("long").alias("total_runs"),
        _count_if(is_credited("dismissal_kind")).alias("total_wickets"),
    ).select(total_matches.alias("total_matches"), "total_runs", "total_wickets")


def season_summary(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Matches, decided matches, runs, credited wickets and average runs per
    match, per season present in either table."""
    sheet = matches.groupBy("season").agg(_count().alias("matches"),
                                          _count_if(_is_decided()).alias("decided"))
    per_match = deliveries.groupBy("season", "match_id").agg(
        F.sum("total_runs").alias("_runs"), _count_if(is_credited("dismissal_kind")).alias("_wickets"))
    balls = per_match.groupBy("season").agg(
        F.sum("_runs").alias("runs"), F.sum("_wickets").alias("wickets"),
        F.count("match_id").alias("ball_matches"))
    both = sheet.join(balls, "season", "full_outer")
    return both.select(
        "season",
        F.coalesce("matches", F.lit(0)).alias("matches"),
        F.coalesce("decided", F.lit(0)).alias("decided"),
        "runs",
        F.coalesce("wickets", F.lit(0)).alias("wickets"),
        F.coalesce("ball_matches", F.lit(0)).alias("ball_matches"),
        ratio_half_up("runs", "ball_matches").alias("avg_match_runs"))


def first_innings_advantage(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """How often the side batting first won, per season, over decided matches
    whose first innings has exactly one batting team."""
    first = (deliveries.filter(F.col("innings") == 1)
             .groupBy("match_id").agg(F.count_distinct("batting_team").alias("_sides"),
                                      F.min("batting_team").alias("_first"))
             .filter(F.col("_sides") == 1))
    decided = matches.filter(_is_decided()).select("match_id", "season", "winner")
    counted = decided.join(first, "match_id")
    agg = counted.groupBy("season").agg(
        _count().alias("matches"),
        _count_if(F.col("winner") == F.col("_first")).alias("bat_first_wins"))
    return agg.withColumn("pct", ratio_half_up("bat_first_wins", "matches", factor=100))


def bowler_economy(deliveries: DataFrame) -> DataFrame:
    """Per (season, bowler): legal balls bowled, runs conceded (off the bat,
    wides and no-balls; byes, leg byes and penalties are not charged to the
    bowler), credited wickets and runs conceded per six legal balls."""
    conceded = (F.coalesce(F.col("batsman_runs"), F.lit(0)) + F.col("wides") + F.col("noballs")).cast("long")
    agg = deliveries.groupBy("season", "bowler").agg(
        _count_if((F.col("wides") == 0) & (F.col("noballs") == 0)).alias("legal_balls"),
        F.sum(conceded).alias("runs_conceded"),
        _count_if(is_credited("dismissal_kind")).alias("wickets"))
    return agg.withColumn("economy", ratio_half_up("runs_conceded", "legal_balls", factor=6))


def partnerships(deliveries: DataFrame) -> DataFrame:
    """Per innings and pair of batters at the crease (in either order): runs
    scored while they batted together (all runs, nulls ignored) and the balls
    they faced (every ball but a wide)."""
    lo, hi = unordered_pair("batsman", "non_striker")
    pairs = deliveries.select("match_id", "innings", "batting_team", lo.alias("batter_lo"),
                              hi.alias("batter_hi"), "total_runs", "wides")
    return (pairs.filter(F.col("batter_lo").isNotNull())
            .groupBy("match_id", "innings", "batting_team", "batter_lo", "batter_hi")
            .agg(F.sum("total_runs").alias("runs"), _count_if(F.col("wides") == 0).alias("balls")))


def batting_strike_rates(deliveries: DataFrame) -> DataFrame:
    """Per (season, batsman): runs off the bat, balls faced (every ball but a
    wide), boundary fours and sixes, and runs per hundred balls faced."""
    boundary = ~F.col("non_boundary")
    agg = deliveries.groupBy("season", "batsman").agg(
        F.sum("batsman_runs").alias("runs"),
        _count_if(F.col("wides") == 0).alias("balls_faced"),
        _count_if((F.col("batsman_runs") == 4) & boundary).alias("fours"),
        _count_if((F.col("batsman_runs") == 6) & boundary).alias("sixes"))
    return agg.withColumn("strike_rate", ratio_half_up("runs", "balls_faced", factor=100))


def season_standings(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """League table of each season from the matches and their ``innings_totals``.

    A win gives 2 points, a match without a result 1.  The net run rate compares the
    runs per over of a team's own innings with those of its opponents, super overs and
    matches without a result aside.  A side that lost all ten wickets counts as having
    used all its overs.  Teams level on points and rate stand in order of their names.
    """
    met = matches.filter(F.col("team1") != F.col("team2"))
    sides = F.array(*(F.struct(F.col(a).alias("team"), F.col(b).alias("opponent"))
                      for a, b in (("team1", "team2"), ("team2", "team1"))))
    played = met.select("match_id", "season", "winner", "overs_limit", F.inline(sides))
    no_result = F.coalesce(F.col("winner") == C.NO_RESULT, F.lit(False))
    records = played.groupBy("season", "team").agg(
        _count().alias("played"), _count_if(F.col("winner") == F.col("team")).alias("won"),
        _count_if(no_result).alias("no_result"))
    balls = F.when((F.col("wickets") >= 10) & F.col("overs_limit").isNotNull(), 6 * F.col("overs_limit")).otherwise(F.col("legal_balls"))
    total = lambda value, side: F.sum(F.when(F.col("batting_team") == F.col(side), value).otherwise(0)).cast("decimal(15,0)")
    runs = F.coalesce("runs", F.lit(0))
    rates = (played.filter(~no_result).join(innings.filter(F.col("innings").isin(1, 2)), "match_id")
             .groupBy("season", "team").agg(
                 total(runs, "team").alias("_for"), total(balls, "team").alias("_faced"),
                 total(runs, "opponent").alias("_against"), total(balls, "opponent").alias("_bowled")))
    # Whole numbers keep the halves exact: the difference of the two rates over one denominator.
    rates = rates.filter((F.col("_faced") > 0) & (F.col("_bowled") > 0)).select(
        "season", "team", (F.col("_for") * F.col("_bowled") - F.col("_against") * F.col("_faced")).alias("_ahead"),
        (F.col("_faced") * F.col("_bowled")).alias("_unit"))
    rates = rates.select("season", "team", (F.signum("_ahead") * F.expr("(12000 * abs(_ahead) + _unit) div (2 * _unit)") / 1000)
                         .alias("net_run_rate"))
    table = (records.withColumn("points", 2 * F.col("won") + F.col("no_result"))
             .withColumn("lost", F.col("played") - F.col("won") - F.col("no_result"))
             .join(rates, ["season", "team"], "left"))
    order = Window.partitionBy("season").orderBy(F.desc("points"), F.desc_nulls_last("net_run_rate"), "team")
    return table.select("season", F.row_number().over(order).alias("position"), "team", "played", "won", "lost",
                        "no_result", "points", "net_run_rate")
