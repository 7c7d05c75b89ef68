"""Cleaning of the match sheets and of the feed's ball rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease import cricket as C
from crease.functions import parse_ymd
from crease.operators.lists import short_list
from crease.operators.teams import TeamNames


# --- match sheets -----------------------------------------------------------

def prepare_match_sheets(raw_matches: DataFrame, teams: TeamNames) -> DataFrame:
    """Canonical team names, then the sentinel fills; the date stays raw text."""
    sheets = raw_matches.select(*C.CLEAN_MATCH_COLUMNS)
    sheets = teams.apply(sheets, C.MATCH_TEAM_COLUMNS)
    return sheets.fillna(C.MATCH_FILLS)


def _parsed_unique_sheets(raw_matches: DataFrame, teams: TeamNames) -> DataFrame:
    # Whole-row dedup compares the raw date text, so two spellings of one date
    # stay two rows.  The partial aggregate collapses copies map-side before
    # the shuffle, so a heavily repeated row never lands whole on one task.
    unique = prepare_match_sheets(raw_matches, teams).dropDuplicates()
    return unique.withColumn("_parsed_date", parse_ymd("date"))


def clean_matches(raw_matches: DataFrame, teams: TeamNames) -> DataFrame:
    """Cleaned match sheets with a parsed date; rows with a bad date are left out."""
    parsed = _parsed_unique_sheets(raw_matches, teams)
    return (parsed.filter(F.col("_parsed_date").isNotNull())
            .withColumn("date", F.col("_parsed_date"))
            .select(*C.CLEAN_MATCH_COLUMNS))


def match_sheet_rejects(raw_matches: DataFrame, teams: TeamNames) -> DataFrame:
    """The de-duplicated sheets whose date does not parse, with reason 'bad_date'."""
    parsed = _parsed_unique_sheets(raw_matches, teams)
    return (parsed.filter(F.col("_parsed_date").isNull())
            .select(*C.CLEAN_MATCH_COLUMNS, F.lit("bad_date").alias("reason")))


def duplicate_match_rows(raw_matches: DataFrame, teams: TeamNames) -> DataFrame:
    """Whole sheets occurring more than once after team cleaning and filling."""
    prepared = prepare_match_sheets(raw_matches, teams)
    return (prepared.groupBy(*C.CLEAN_MATCH_COLUMNS).count()
            .filter(F.col("count") > 1)
            .select("date", "team1", "team2", "venue", F.col("count").alias("copies")))


# --- ball rows ----------------------------------------------------------------

def latest_shard_copies(raw_deliveries: DataFrame) -> DataFrame:
    """Rows of the latest copy of each shard.

    When the master file is present anywhere, only its rows count.  Of each
    source file only the rows with its latest ``arrived_at`` stay, and repeated
    rows within that copy all stay.  The files that came more than once are listed
    first; the ball rows are joined with that list alone, so they aren't shuffled
    unless it is very long.
    """
    is_master = F.col("source_file") == F.lit(C.MASTER_FILE)
    files = raw_deliveries.groupBy(F.col("source_file").alias("_file")).agg(
        F.min("arrived_at").alias("_first"), F.max("arrived_at").alias("_latest"))
    resent = short_list(files.filter((F.col("_first") < F.col("_latest")) | (F.col("_file") == F.lit(C.MASTER_FILE)))
                        .select("_file", "_latest"))
    has_master = not resent.filter(F.col("_file") == F.lit(C.MASTER_FILE)).isEmpty()
    scoped = raw_deliveries.filter(is_master) if has_master else raw_deliveries
    known = scoped.filter(F.col("source_file").isNotNull() & F.col("arrived_at").isNotNull())
    return (known.join(resent, F.col("source_file") == F.col("_file"), "left")
            .filter(F.col("_latest").isNull() | (F.col("arrived_at") == F.col("_latest")))
            .select(*raw_deliveries.columns))


def _as_int(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.IntegerType):
        return c
    if isinstance(dtype, (T.ByteType, T.ShortType, T.LongType)):
        return c.try_cast("int")
    return c.try_cast("double").try_cast("int")


def clean_delivery_rows(rows: DataFrame, teams: TeamNames,
                        keep: tuple[str, ...] = (), raw_ball: bool = False) -> DataFrame:
    """Map feed ball rows to the deliveries layout (no copy selection).

    Renames striker, runs_off_bat and wicket_type; canonicalises both teams;
    zero-fills missing extras parts; fills player_dismissed with 'Not Out';
    reads non_boundary tokens; parses start_date; makes ball a two-place
    decimal (null when it does not fit) and adds total_runs.  ``keep`` names
    extra input columns to carry along; ``raw_ball`` keeps the unconverted
    ball value as ``ball_value`` for schema checks.
    """
    present = set(rows.columns)
    missing = {f.name: F.lit(None).cast(f.dataType) for f in C.RAW_DELIVERY_SCHEMA.fields
               if f.name not in present}
    rows = rows.withColumns(missing) if missing else rows
    rows = teams.apply(rows, C.DELIVERY_TEAM_COLUMNS)
    batsman_runs = _as_int(rows, "runs_off_bat")
    extras = _as_int(rows, "extras")
    flags = F.coalesce(F.col("non_boundary").cast("string").isin(*C.TRUE_FLAG_TOKENS), F.lit(False))
    ball = F.col("ball").try_cast(T.DecimalType(C.BALL_PRECISION, C.BALL_SCALE))
    out = {
        "match_id": F.col("match_id").try_cast("long"),
        "season": F.col("season").cast("string"),
        "start_date": parse_ymd(F.col("start_date").cast("string")),
        "venue": F.col("venue"),
        "innings": _as_int(rows, "innings"),
        "ball": ball,
        "actual_delivery": _as_int(rows, "actual_delivery"),
        "batting_team": F.col("batting_team"),
        "bowling_team": F.col("bowling_team"),
        "batsman": F.col("striker"),
        "non_striker": F.col("non_striker"),
        "bowler": F.col("bowler"),
        "batsman_runs": batsman_runs,
        "extras": extras,
        **{p: F.coalesce(_as_int(rows, p), F.lit(0)) for p in C.EXTRAS_PARTS},
        "non_boundary": flags,
        "dismissal_kind": F.col("wicket_type"),
        "player_dismissed": F.coalesce(F.col("player_dismissed"), F.lit(C.NOT_OUT)),
        "other_wicket_type": F.col("other_wicket_type"),
        "other_player_dismissed": F.col("other_player_dismissed"),
        "fielder_1": F.col("fielder_1"),
        "fielder_2": F.col("fielder_2"),
        "fielder_3": F.col("fielder_3"),
        "total_runs": batsman_runs + extras,
    }
    columns = [out[c].alias(c) for c in C.DELIVERY_COLUMNS]
    extra = [F.col(k) for k in keep]
    if raw_ball:
        extra.append(F.col("ball").alias("ball_value"))
    return rows.select(*columns, *extra)


def clean_deliveries(raw_deliveries: DataFrame, teams: TeamNames,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """The latest copy of every shard, cleaned into the deliveries layout."""
    return clean_delivery_rows(latest_shard_copies(raw_deliveries), teams, keep=keep)
