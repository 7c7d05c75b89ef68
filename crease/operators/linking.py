"""Linking match sheets to feed ids by unordered team pair and a nearby date.

The two sources share no key.  A band join on the date would hash only on the
team pair, which has few values, so instead every index row is expanded to the
``2 * days + 1`` dates it may match, the best candidate per (pair, date) is
kept by a map-side-combinable ``min``, and the sheets take it with one left
equi-join on (team_lo, team_hi, date).  Every shuffle is keyed on the date as
well as the pair, so work spreads evenly however few teams there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease import cricket as C
from crease.functions import unordered_pair


def best_candidates(index: DataFrame, days: int = 1) -> DataFrame:
    """One row per (team_lo, team_hi, key_date): the index row with the
    smallest day gap, then the smallest match id."""
    offset = F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("_offset")
    expanded = (index.filter(F.col("team_lo").isNotNull() & F.col("team_hi").isNotNull()
                             & F.col("index_date").isNotNull())
                .select("match_id", "index_date", "team_lo", "team_hi", offset))
    expanded = expanded.select(
        "team_lo", "team_hi",
        F.date_add("index_date", F.col("_offset")).alias("key_date"),
        F.struct(F.abs("_offset").alias("gap"), F.col("match_id"), F.col("index_date")).alias("_c"))
    best = expanded.groupBy("team_lo", "team_hi", "key_date").agg(F.min("_c").alias("_c"))
    return best.select("team_lo", "team_hi", "key_date",
                       F.col("_c.match_id").alias("match_id"),
                       F.col("_c.gap").alias("gap"),
                       F.col("_c.index_date").alias("index_date"))


def link_with_candidates(clean: DataFrame, index: DataFrame, days: int = 1) -> DataFrame:
    """Each cleaned sheet with ``match_id``, ``gap`` and the chosen ``index_date``.

    Row count is preserved; unlinked rows keep null ids.  Candidates are not
    used up, and team order does not matter.
    """
    lo, hi = unordered_pair("team1", "team2")
    keyed = clean.select("*", lo.alias("_lo"), hi.alias("_hi"))
    cand = best_candidates(index, days).select(
        F.col("team_lo").alias("_lo"), F.col("team_hi").alias("_hi"),
        F.col("key_date").alias("date"), "match_id", F.col("gap").cast("int").alias("gap"),
        "index_date")
    linked = keyed.join(cand, ["_lo", "_hi", "date"], "left")
    return linked.select("match_id", "gap", *C.CLEAN_MATCH_COLUMNS, "index_date")


def link_match_ids(clean: DataFrame, index: DataFrame, days: int = 1) -> DataFrame:
    """Cleaned sheets with the linked feed ``match_id`` and day ``gap`` first."""
    return link_with_candidates(clean, index, days).drop("index_date")


def link_audit(clean: DataFrame, index: DataFrame, days: int = 1) -> DataFrame:
    """Sheets linked only by the date tolerance ('fuzzy') or not at all ('unmapped')."""
    linked = link_with_candidates(clean, index, days)
    status = (F.when(F.col("match_id").isNull(), "unmapped")
              .when(F.col("gap") > 0, "fuzzy"))
    return (linked.select(status.alias("status"), "date", "team1", "team2",
                          "match_id", "index_date", "gap")
            .filter(F.col("status").isNotNull()))
