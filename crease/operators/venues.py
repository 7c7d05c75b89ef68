"""One spelling for each ground."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import UNICODE_SPACE


def ground_key(venue: Column) -> Column:
    """What the spellings of one ground share: the text before the first comma in lower
    case, without white space and full stops.  A venue without such text keeps its own."""
    name = F.translate(F.lower(F.substring_index(venue, ",", 1)), UNICODE_SPACE + ".", "")
    return F.when(name == "", F.concat(F.lit(" "), venue)).otherwise(name)


def venue_aliases(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """(alias, canonical, matches): every venue spelling of the two tables with the
    ground's main spelling, the one that most matches have (ties: the smallest)."""
    seen = matches.select("venue", "match_id").union(deliveries.select("venue", "match_id")).distinct()
    spellings = (seen.filter(F.col("venue").isNotNull()).groupBy(F.col("venue").alias("alias"))
                 .agg(F.count(F.lit(1)).alias("matches")).withColumn("_ground", ground_key(F.col("alias"))))
    main = spellings.groupBy("_ground").agg(F.min(F.struct(-F.col("matches"), "alias")).alias("_main"))
    return spellings.join(main, "_ground").select("alias", F.col("_main.alias").alias("canonical"), "matches")
