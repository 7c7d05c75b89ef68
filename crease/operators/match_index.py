"""The match index: one row per feed info file, keyed by the feed's match id.

Each info file is a small text of ``info,<key>,<value>`` lines.  A line counts
when, stripped of white space and split on every comma (quotes are not
special), it has at least three fields and the first is ``info``; the third
field is the value.  The parse is one projection over each file's text: two
anchored regular-expression scans find the ``date`` and ``team`` values, so
it runs where the file was read, needs no shuffle and stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import UNICODE_SPACE, parse_ymd, unordered_pair
from crease.operators.teams import TeamNames

# An info file's name: the feed's numeric match id followed by this suffix.
INFO_NAME_PATTERN = r"^([0-9]+)_info\.csv$"

# Reject reasons, in the order they are tested.
REJECT_REASONS = ("bad_name", "no_date", "too_few_teams", "bad_date")

# White space that may pad a line (every Unicode space except the line breaks).
_PAD = "[" + "".join(f"\\u{ord(c):04x}" for c in UNICODE_SPACE if c not in "\r\n") + "]"


def info_value_pattern(key: str) -> str:
    """Regex whose group 1 is the third field of every counted ``info,<key>``
    line.  Lines end at '\\n' only ((?d)), after CR and CRLF have been turned
    into '\\n'.  A value followed by a comma is taken as is; a value that ends
    the line loses its trailing white space, as the stripped line would."""
    return rf"(?md)^{_PAD}*info,{key},([^,\n]*(?=,)|[^,\n]*?(?={_PAD}*$))"


def parse_info_files(info_files: DataFrame, teams: TeamNames) -> DataFrame:
    """Every info file with its parsed fields and a reject reason (null when kept).

    The last ``date`` line and the first two ``team`` lines win; team names
    are canonicalised.  An input split into fewer partitions than the
    session's parallelism (a few large files) is spread out first, since the
    text scans are the costly part.
    """
    spark = info_files.sparkSession
    parallel = spark.sparkContext.defaultParallelism
    if info_files.rdd.getNumPartitions() < parallel:
        info_files = info_files.repartition(parallel)
    name_id = F.regexp_extract("file_name", INFO_NAME_PATTERN, 1)
    text = F.translate(F.col("content"), "\r", "\n")
    # The scans sit inside a one-row generator: filters on their results are
    # then applied after it, instead of being pushed below it with the scans
    # copied into the filter (which would run every scan twice).
    scans = F.struct(
        F.when(name_id != "", name_id.try_cast("long")).alias("match_id"),
        F.regexp_extract_all(text, F.lit(info_value_pattern("date")), 1).alias("_dates"),
        F.regexp_extract_all(text, F.lit(info_value_pattern("team")), 1).alias("_team_values"),
    )
    parsed = info_files.select("file_name", F.inline(F.array(scans)))
    parsed = parsed.select(
        "file_name", "match_id",
        F.try_element_at("_dates", F.lit(-1)).alias("_date_text"),
        F.size("_team_values").alias("_teams"),
        F.try_element_at("_team_values", F.lit(1)).alias("_team_a"),
        F.try_element_at("_team_values", F.lit(2)).alias("_team_b"),
    )
    parsed = teams.apply(parsed, ["_team_a", "_team_b"])
    index_date = parse_ymd("_date_text")
    lo, hi = unordered_pair("_team_a", "_team_b")
    reason = (F.when(F.col("match_id").isNull(), "bad_name")
              .when(F.col("_date_text").isNull(), "no_date")
              .when(F.col("_teams") < 2, "too_few_teams")
              .when(index_date.isNull(), "bad_date"))
    return parsed.select(
        "file_name", "match_id", index_date.alias("index_date"),
        lo.alias("team_lo"), hi.alias("team_hi"), reason.alias("reason"))


def feed_records(info_files: DataFrame, keys: list[str]) -> DataFrame:
    """The feed's last value of each key in ``keys`` per match id, null if it has none.
    Of two files for one id the first by name counts."""
    text = F.translate(F.col("content"), "\r", "\n")
    last = lambda key: F.try_element_at(F.regexp_extract_all(text, F.lit(info_value_pattern(key)), 1), F.lit(-1))
    return (info_files.select(
                F.regexp_extract("file_name", INFO_NAME_PATTERN, 1).try_cast("long").alias("match_id"),
                "file_name", F.struct(*[last(k).alias(k) for k in keys]).alias("_values"))
            .filter(F.col("match_id").isNotNull())
            .groupBy("match_id").agg(F.min_by("_values", "file_name").alias("_values"))
            .select("match_id", "_values.*"))


def build_match_index(info_files: DataFrame, teams: TeamNames) -> DataFrame:
    """(match_id, index_date, team_lo, team_hi) of every kept info file."""
    return (parse_info_files(info_files, teams)
            .filter(F.col("reason").isNull())
            .select("match_id", "index_date", "team_lo", "team_hi"))


def info_file_rejects(info_files: DataFrame, teams: TeamNames | None = None) -> DataFrame:
    """(file_name, reason) of every info file the index leaves out."""
    return (parse_info_files(info_files, teams or TeamNames(None))
            .filter(F.col("reason").isNotNull())
            .select("file_name", "reason"))
