"""Each team's record before a match: recent form, meetings and the venue.

Records are first summed per day.  The running totals then go over days, of which a
team has few, however many matches it plays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease import cricket as C
from crease.functions import unordered_pair

FORM_MATCHES = 5


def _total(test: Column) -> Column:
    return F.sum(test.cast("int"))


def _earlier(keys: list[str]):
    return Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)


def recent_form(sides: DataFrame, last: int = FORM_MATCHES) -> DataFrame:
    """Per team and day of play, the share won of its latest ``last`` decided matches of
    earlier days (``form``); of one day's matches the greater id is the later."""
    newest = Window.partitionBy("team", "date").orderBy(F.desc("match_id"))
    results = (sides.filter("decided").withColumn("_place", F.row_number().over(newest))
               .filter(F.col("_place") <= last)
               .groupBy("team", "date")
               .agg(F.transform(F.sort_array(F.collect_list(F.struct("_place", "won"))),
                                lambda r: r["won"].cast("int")).alias("_results")))
    # A day with results has at least one, so this many days hold enough of them.
    days = Window.partitionBy("team").orderBy("date").rowsBetween(1 - last, 0)
    latest = F.slice(F.flatten(F.reverse(F.collect_list("_results").over(days))), 1, last)
    results = results.select("team", "date", latest.alias("_latest"))
    before = F.last("_latest", ignorenulls=True).over(_earlier(["team"]))
    won = F.aggregate("_before", F.lit(0), lambda total, r: total + r)
    return (sides.select("team", "date").distinct().join(results, ["team", "date"], "left")
            .select("team", "date", before.alias("_before"))
            .select("team", "date", F.try_divide(won, F.size("_before")).alias("form")))


def form_features(matches: DataFrame) -> DataFrame:
    """One row per match with both teams' records over decided matches of earlier days.

    ``team1_form`` and ``team2_form`` are the shares won of the latest five matches,
    ``team1_head_to_head`` that of all meetings of the two teams, ``team1_at_venue`` and
    ``team2_at_venue`` those of all matches at this venue.  A share of no matches is null.
    """
    lo, hi = unordered_pair("team1", "team2")
    matches = matches.select("match_id", "date", "venue", "team1", "team2", "winner",
                             (F.col("winner") != C.NO_RESULT).alias("decided"), lo.alias("_lo"), hi.alias("_hi"))
    sides = (matches.withColumn("team", F.explode(F.array_distinct(F.array("team1", "team2"))))
             .withColumn("won", F.col("decided") & (F.col("winner") == F.col("team"))))
    form = recent_form(sides)
    place, pair = ["team", "venue"], ["_lo", "_hi"]
    share = lambda won, keys: F.try_divide(F.sum(won).over(_earlier(keys)), F.sum("_played").over(_earlier(keys)))
    at_venue = (sides.groupBy(*place, "date").agg(_total(F.col("decided")).alias("_played"), _total(F.col("won")).alias("_won"))
                .select(*place, "date", share("_won", place).alias("at_venue")))
    meetings = (matches.groupBy(*pair, "date")
                .agg(_total(F.col("decided")).alias("_played"),
                     _total(F.col("decided") & (F.col("winner") == F.col("_lo"))).alias("_lo_won"),
                     _total(F.col("decided") & (F.col("winner") == F.col("_hi"))).alias("_hi_won"))
                .select(*pair, "date", share("_lo_won", pair).alias("_lo_share"), share("_hi_won", pair).alias("_hi_share")))
    out = matches.join(meetings, [*pair, "date"], "left")
    for side in ("team1", "team2"):
        out = (out.join(form.select(F.col("team").alias(side), "date", F.col("form").alias(f"{side}_form")), [side, "date"], "left")
               .join(at_venue.select(F.col("team").alias(side), "venue", "date", F.col("at_venue").alias(f"{side}_at_venue")),
                     [side, "venue", "date"], "left"))
    head_to_head = F.when(F.col("team1") == F.col("_lo"), F.col("_lo_share")).otherwise(F.col("_hi_share"))
    return out.select("match_id", "team1_form", "team2_form", head_to_head.alias("team1_head_to_head"),
                      "team1_at_venue", "team2_at_venue")
