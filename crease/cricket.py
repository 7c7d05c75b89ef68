"""Domain vocabulary: table layouts, sentinels, dismissal kinds and text limits."""

from __future__ import annotations

from pyspark.sql import types as T

# Sentinels written in place of missing values.
NO_RESULT = "No Result"
UNKNOWN = "Unknown"
NOT_OUT = "Not Out"

# Dismissal kinds credited to the bowler, compared case-sensitively.
CREDITED_KINDS = ("bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket")

# The dismissal that does not end an innings' wicket count.
RETIRED_HURT = "retired hurt"

# Text tokens of the feed's non_boundary column that mean true.
TRUE_FLAG_TOKENS = ("True", "1", "1.0")

# The master delivery file that, when present, replaces every shard.
MASTER_FILE = "all_matches.csv"

# Columns holding team names in each table.
MATCH_TEAM_COLUMNS = ("team1", "team2", "toss_winner", "winner")
DELIVERY_TEAM_COLUMNS = ("batting_team", "bowling_team")

# Null fills of the match sheets: winner and result type, then people and places.
MATCH_FILLS = {
    "winner": NO_RESULT,
    "result_type": NO_RESULT,
    "player_of_match": UNKNOWN,
    "city": UNKNOWN,
    "match_referee": UNKNOWN,
    "umpire1": UNKNOWN,
    "umpire2": UNKNOWN,
    "tv_umpire": UNKNOWN,
    "reserve_umpire": UNKNOWN,
}

# Feed column names and the names the deliveries table uses for them.
DELIVERY_RENAMES = {"striker": "batsman", "runs_off_bat": "batsman_runs", "wicket_type": "dismissal_kind"}

# Extras parts that are zero when missing.
EXTRAS_PARTS = ("wides", "noballs", "byes", "legbyes", "penalty")

MATCH_SHEET_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("team1", T.StringType()),
    T.StructField("team2", T.StringType()),
    T.StructField("toss_winner", T.StringType()),
    T.StructField("toss_decision", T.StringType()),
    T.StructField("team1_runs", T.IntegerType()),
    T.StructField("team1_wickets", T.IntegerType()),
    T.StructField("team2_runs", T.IntegerType()),
    T.StructField("team2_wickets", T.IntegerType()),
    T.StructField("winner", T.StringType()),
    T.StructField("result_type", T.StringType()),
    T.StructField("win_by_runs", T.IntegerType()),
    T.StructField("win_by_wickets", T.IntegerType()),
    T.StructField("player_of_match", T.StringType()),
    T.StructField("match_referee", T.StringType()),
    T.StructField("umpire1", T.StringType()),
    T.StructField("umpire2", T.StringType()),
    T.StructField("tv_umpire", T.StringType()),
    T.StructField("reserve_umpire", T.StringType()),
    T.StructField("overs_limit", T.IntegerType()),
    T.StructField("team1_players", T.StringType()),
    T.StructField("team2_players", T.StringType()),
    T.StructField("year", T.IntegerType()),
])

# Cleaned match sheets: the sheet layout with a parsed date.
CLEAN_MATCH_COLUMNS = [f.name for f in MATCH_SHEET_SCHEMA.fields]

# The published matches table: the feed id first, then the cleaned sheet.
MATCH_COLUMNS = ["match_id"] + CLEAN_MATCH_COLUMNS

RAW_DELIVERY_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("season", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("innings", T.IntegerType()),
    T.StructField("ball", T.DoubleType()),
    T.StructField("actual_delivery", T.IntegerType()),
    T.StructField("batting_team", T.StringType()),
    T.StructField("bowling_team", T.StringType()),
    T.StructField("striker", T.StringType()),
    T.StructField("non_striker", T.StringType()),
    T.StructField("bowler", T.StringType()),
    T.StructField("runs_off_bat", T.IntegerType()),
    T.StructField("extras", T.IntegerType()),
    T.StructField("wides", T.IntegerType()),
    T.StructField("noballs", T.IntegerType()),
    T.StructField("byes", T.IntegerType()),
    T.StructField("legbyes", T.IntegerType()),
    T.StructField("penalty", T.IntegerType()),
    T.StructField("non_boundary", T.StringType()),
    T.StructField("wicket_type", T.StringType()),
    T.StructField("player_dismissed", T.StringType()),
    T.StructField("other_wicket_type", T.StringType()),
    T.StructField("other_player_dismissed", T.StringType()),
    T.StructField("fielder_1", T.StringType()),
    T.StructField("fielder_2", T.StringType()),
    T.StructField("fielder_3", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

# The cleaned deliveries layout (the published table adds a surrogate id first).
DELIVERY_COLUMNS = [
    "match_id", "season", "start_date", "venue", "innings", "ball", "actual_delivery",
    "batting_team", "bowling_team", "batsman", "non_striker", "bowler", "batsman_runs",
    "extras", "wides", "noballs", "byes", "legbyes", "penalty", "non_boundary",
    "dismissal_kind", "player_dismissed", "other_wicket_type", "other_player_dismissed",
    "fielder_1", "fielder_2", "fielder_3", "total_runs",
]

# Order that numbers published deliveries: match, innings, ball, then the rest.
DELIVERY_ID_ORDER = ["match_id", "innings", "ball"] + [
    c for c in DELIVERY_COLUMNS if c not in ("match_id", "innings", "ball")]

# Declared text lengths, in characters, of the stored tables.
MATCH_TEXT_LIMITS = {
    "season": 50, "city": 100, "venue": 255, "team1": 100, "team2": 100,
    "toss_winner": 100, "toss_decision": 50, "winner": 100, "result_type": 50,
    "player_of_match": 100, "match_referee": 100, "umpire1": 100, "umpire2": 100,
    "tv_umpire": 100, "reserve_umpire": 100,
}
DELIVERY_TEXT_LIMITS = {
    "season": 50, "venue": 255, "batting_team": 100, "bowling_team": 100,
    "batsman": 100, "non_striker": 100, "bowler": 100, "dismissal_kind": 100,
    "player_dismissed": 100, "other_wicket_type": 100, "other_player_dismissed": 100,
    "fielder_1": 100, "fielder_2": 100, "fielder_3": 100,
}

# The ball column's declared numeric type.
BALL_PRECISION, BALL_SCALE = 4, 2

# Model features in their fixed order, and the label.
FEATURE_COLUMNS = ("team1", "team2", "venue", "toss_winner", "toss_decision")
LABEL_COLUMN = "winner"
VALID_TOSS_DECISIONS = ("field", "bat")
