"""Data-quality checks: keys, text limits, arithmetic and cross-source coverage.

Parquet tables carry no constraints, so the guarantees a relational load would
enforce (unique non-null keys, existing parents, declared lengths and types)
become aggregations that list every violation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease import cricket as C
from crease.functions import parse_ymd, strip_space
from crease.operators.match_index import feed_records
from crease.operators.teams import TeamNames


def primary_key_violations(linked: DataFrame, key: str = "match_id") -> DataFrame:
    """Keys that are null or carried by more than one row, with their row counts."""
    return (linked.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col(key).isNull() | (F.col("rows") > 1)))


def foreign_key_violations(clean_deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Ball rows per match id that has no published match (the rows publishing drops)."""
    per_match = clean_deliveries.groupBy("match_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_match.join(matches.select("match_id"), "match_id", "left_anti")


def _violations(df: DataFrame, table: str, limits: dict[str, int],
                extra: list[tuple[str, Column, Column]] = ()) -> DataFrame:
    tests = [(c, F.length(c) > n, F.col(c).cast("string")) for c, n in limits.items() if c in df.columns]
    tests += list(extra)
    # One generated-code filter keeps only rows with some violation; only
    # those few rows build and explode the list of offending values.
    any_bad = F.lit(False)
    for _, test, _ in tests:
        any_bad = any_bad | F.coalesce(test, F.lit(False))
    checks = [F.when(test, F.struct(F.lit(name).alias("column_name"), value.alias("value")))
              for name, test, value in tests]
    found = F.filter(F.array(*checks), lambda v: v.isNotNull())
    return (df.filter(any_bad).select(F.explode(found).alias("_v"))
            .select(F.lit(table).alias("table_name"), "_v.column_name", "_v.value"))


def schema_violations(clean_matches: DataFrame, clean_deliveries_with_ball: DataFrame) -> DataFrame:
    """Values of the cleaned tables that break a declared text length, or a
    ball that does not fit its decimal type, with the rows holding each.

    ``clean_deliveries_with_ball`` carries the unconverted ``ball_value``.
    Each row is checked in one projection and only violations are exploded,
    so the shuffle carries nothing for clean rows.
    """
    ball_type = T.DecimalType(C.BALL_PRECISION, C.BALL_SCALE)
    raw_ball = F.col("ball_value")
    bad_ball = raw_ball.isNotNull() & raw_ball.try_cast(ball_type).isNull()
    matches = _violations(clean_matches, "matches", C.MATCH_TEXT_LIMITS)
    balls = _violations(clean_deliveries_with_ball, "deliveries", C.DELIVERY_TEXT_LIMITS,
                        [("ball", bad_ball, raw_ball.cast("string"))])
    return (matches.unionByName(balls)
            .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def extras_mismatches(clean_deliveries: DataFrame) -> DataFrame:
    """Per (match_id, innings): rows whose extras differ from the sum of their
    parts, or whose total runs is missing."""
    parts = sum((F.col(p) for p in C.EXTRAS_PARTS[1:]), F.col(C.EXTRAS_PARTS[0]))
    bad = ~F.col("extras").eqNullSafe(parts) | F.col("total_runs").isNull()
    return (clean_deliveries.filter(bad)
            .groupBy("match_id", "innings").agg(F.count(F.lit(1)).alias("bad_rows")))


def runs_reconciliation(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Published matches whose sheet runs for a team disagree with the runs
    summed from that team's innings 1 and 2 ball rows."""
    sides = F.explode(F.array(
        F.struct(F.col("team1").alias("team"), F.col("team1_runs").alias("sheet_runs")),
        F.struct(F.col("team2").alias("team"), F.col("team2_runs").alias("sheet_runs"))))
    sheet = matches.select("match_id", sides.alias("_s")).select("match_id", "_s.team", "_s.sheet_runs")
    balls = (deliveries.filter(F.col("innings").isin(1, 2))
             .groupBy("match_id", F.col("batting_team").alias("team"))
             .agg(F.sum("total_runs").alias("ball_runs")))
    both = sheet.join(balls, ["match_id", "team"], "left")
    differ = ~F.col("sheet_runs").cast("long").eqNullSafe(F.col("ball_runs"))
    return both.filter(differ).select("match_id", "team", "sheet_runs", "ball_runs").distinct()


def unlinked_feed_matches(clean_deliveries: DataFrame, index: DataFrame, linked: DataFrame) -> DataFrame:
    """Feed matches with ball rows that no linked sheet carries."""
    per_match = clean_deliveries.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("balls"), F.min("start_date").alias("start_date"))
    carried = linked.select("match_id").filter(F.col("match_id").isNotNull()).distinct()
    indexed = index.select("match_id").distinct().withColumn("_indexed", F.lit(True))
    missing = per_match.join(carried, "match_id", "left_anti").join(indexed, "match_id", "left")
    return missing.select("match_id", F.coalesce("_indexed", F.lit(False)).alias("in_index"),
                          "balls", "start_date")


def late_shard_report(raw_deliveries: DataFrame, late_days: int = 2) -> DataFrame:
    """Shards that landed more than ``late_days`` whole days after their match
    date, or that arrived more than once."""
    per_file = raw_deliveries.groupBy("source_file").agg(
        F.min("match_id").alias("match_id"),
        F.min(parse_ymd(F.col("start_date").cast("string"))).alias("start_date"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.count_distinct("arrived_at").alias("copies"))
    seconds = F.unix_seconds("first_arrival") - F.unix_date("start_date").cast("long") * F.lit(86400)
    days_late = F.floor(seconds / F.lit(86400)).cast("int")
    return (per_file.withColumn("days_late", days_late)
            .filter((F.col("days_late") > late_days) | (F.col("copies") > 1))
            .select("source_file", "match_id", "start_date", "first_arrival", "last_arrival",
                    "copies", "days_late"))


# What both a match sheet and the feed's info file record about a match.
SHARED_FIELDS = ("toss_winner", "toss_decision", "winner", "city", "venue")


def feed_conflicts(matches: DataFrame, info_files: DataFrame, teams: TeamNames) -> DataFrame:
    """(match_id, field, sheet_value, feed_value) where a published match and the info
    file of its id disagree.

    Values are compared without white space around them, venues also without quotes and
    only up to their first comma.  The feed's values get the team names and fills that
    sheets have.  A value that only one side has is a disagreement.
    """
    def comparable(df: DataFrame) -> DataFrame:
        df = df.withColumn("venue", F.replace(F.substring_index("venue", ",", 1), F.lit('"'), F.lit("")))
        return df.select("match_id", *[strip_space(f).alias(f) for f in SHARED_FIELDS])

    feed = teams.apply(comparable(feed_records(info_files, list(SHARED_FIELDS))), ["toss_winner", "winner"])
    feed = feed.fillna({f: C.MATCH_FILLS[f] for f in SHARED_FIELDS if f in C.MATCH_FILLS})
    both = comparable(matches).alias("s").join(feed.alias("f"), "match_id")
    pairs = F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"s.{f}").alias("sheet_value"), F.col(f"f.{f}").alias("feed_value"))
        for f in SHARED_FIELDS]))
    return both.select("match_id", pairs).filter(~F.col("sheet_value").eqNullSafe(F.col("feed_value")))
