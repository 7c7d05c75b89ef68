"""Runnable jobs: each takes a session and the folder of raw tables and
returns the job's result as a DataFrame (lazy unless noted)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import analytics as A
from crease.operators import approx, cleaning, form, linking, quality, ratings, run_values, venues
from crease.plans.chain import Chain


# --- ingest, link and publish --------------------------------------------------

def build_match_index(spark: SparkSession, folder: str) -> DataFrame:
    """One index row per kept feed info file."""
    return Chain(spark, folder).match_index


def info_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Info files left out of the index, each with its reason."""
    return Chain(spark, folder).info_file_rejects


def clean_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned match sheets."""
    return Chain(spark, folder).clean_matches


def duplicate_match_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets that deduplication collapses, with their copy counts."""
    chain = Chain(spark, folder)
    return cleaning.duplicate_match_rows(chain.inputs.raw_matches, chain.teams)


def link_match_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sheets with their linked feed id and day gap."""
    return Chain(spark, folder).linked


def link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets linked by the one-day tolerance, and unlinked sheets."""
    chain = Chain(spark, folder)
    return linking.link_audit(chain.clean_matches, chain.match_index)


def clean_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's ball rows, latest shard copies, cleaned."""
    return Chain(spark, folder).clean_deliveries


# --- analytics over the published tables ----------------------------------------

def team_wins(spark: SparkSession, folder: str) -> DataFrame:
    return A.team_wins(Chain(spark, folder).matches)


def team_wins_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return A.team_wins_by_season(Chain(spark, folder).matches)


def matches_per_season(spark: SparkSession, folder: str) -> DataFrame:
    return A.matches_per_season(Chain(spark, folder).matches)


def result_margins(spark: SparkSession, folder: str) -> DataFrame:
    return A.result_margins(Chain(spark, folder).matches)


def toss_impact(spark: SparkSession, folder: str) -> DataFrame:
    return A.toss_impact(Chain(spark, folder).matches)


def toss_impact_by_decision(spark: SparkSession, folder: str) -> DataFrame:
    return A.toss_impact_by_decision(Chain(spark, folder).matches)


def toss_impact_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return A.toss_impact_by_season(Chain(spark, folder).matches)


def most_played_venues(spark: SparkSession, folder: str) -> DataFrame:
    return A.most_played_venues(Chain(spark, folder).matches)


def player_of_match_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return A.player_of_match_leaders(Chain(spark, folder).matches)


def team_records(spark: SparkSession, folder: str) -> DataFrame:
    return A.team_records(Chain(spark, folder).matches)


def head_to_head_records(spark: SparkSession, folder: str) -> DataFrame:
    return A.head_to_head_records(Chain(spark, folder).matches)


def top_batsmen(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_batsmen(Chain(spark, folder).deliveries)


def top_bowlers(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_bowlers(Chain(spark, folder).deliveries)


def top_batsmen_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_batsmen_by_season(Chain(spark, folder).deliveries)


def top_bowlers_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_bowlers_by_season(Chain(spark, folder).deliveries)


def venue_scoring(spark: SparkSession, folder: str) -> DataFrame:
    return A.venue_scoring(Chain(spark, folder).deliveries)


def venue_scoring_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return A.venue_scoring_by_season(Chain(spark, folder).deliveries)


def innings_totals(spark: SparkSession, folder: str) -> DataFrame:
    return A.innings_totals(Chain(spark, folder).deliveries)


def team_season_batting(spark: SparkSession, folder: str) -> DataFrame:
    return A.team_season_batting(Chain(spark, folder).deliveries)


def dismissal_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return A.dismissal_breakdown(Chain(spark, folder).deliveries)


def league_totals(spark: SparkSession, folder: str) -> DataFrame:
    chain = Chain(spark, folder)
    return A.league_totals(chain.matches, chain.deliveries)


def season_summary(spark: SparkSession, folder: str) -> DataFrame:
    chain = Chain(spark, folder)
    return A.season_summary(chain.matches, chain.deliveries)


def first_innings_advantage(spark: SparkSession, folder: str) -> DataFrame:
    chain = Chain(spark, folder)
    return A.first_innings_advantage(chain.matches, chain.deliveries)


# --- data quality ----------------------------------------------------------------

def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.primary_key_violations(Chain(spark, folder).linked)


def schema_violations(spark: SparkSession, folder: str) -> DataFrame:
    chain = Chain(spark, folder)
    return quality.schema_violations(chain.clean_matches, chain.clean_deliveries_with_ball)


def extras_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.extras_mismatches(Chain(spark, folder).clean_deliveries)


def runs_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    chain = Chain(spark, folder)
    return quality.runs_reconciliation(chain.matches, chain.deliveries)


def unlinked_feed_matches(spark: SparkSession, folder: str) -> DataFrame:
    chain = Chain(spark, folder)
    return quality.unlinked_feed_matches(chain.clean_deliveries, chain.match_index, chain.linked)


def late_shard_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_shard_report(Chain(spark, folder).inputs.raw_deliveries)


def feed_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    chain = Chain(spark, folder)
    return quality.feed_conflicts(chain.matches, chain.inputs.info_files, chain.teams)


# --- approximate summaries -------------------------------------------------------

def approx_distinct_batsmen_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_batsmen_by_season(Chain(spark, folder).deliveries)


def approx_match_runs_quantiles_by_venue(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_match_runs_quantiles_by_venue(Chain(spark, folder).deliveries)


def approx_top_batsmen(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_batsmen(Chain(spark, folder).deliveries)


def bowler_economy(spark: SparkSession, folder: str) -> DataFrame:
    return A.bowler_economy(Chain(spark, folder).deliveries)


def partnerships(spark: SparkSession, folder: str) -> DataFrame:
    return A.partnerships(Chain(spark, folder).deliveries)


def batting_strike_rates(spark: SparkSession, folder: str) -> DataFrame:
    return A.batting_strike_rates(Chain(spark, folder).deliveries)


# --- ratings and name lists ------------------------------------------------------

def season_standings(spark: SparkSession, folder: str) -> DataFrame:
    chain = Chain(spark, folder)
    return A.season_standings(chain.matches, A.innings_totals(chain.deliveries))


def team_power_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.team_power_ranking(Chain(spark, folder).matches)


def venue_aliases(spark: SparkSession, folder: str) -> DataFrame:
    chain = Chain(spark, folder)
    return venues.venue_aliases(chain.matches, chain.deliveries)


# --- what happened before a match and on each ball -------------------------------

def form_features(spark: SparkSession, folder: str) -> DataFrame:
    return form.form_features(Chain(spark, folder).matches)


def player_run_values(spark: SparkSession, folder: str) -> DataFrame:
    return run_values.player_run_values(Chain(spark, folder).deliveries)
