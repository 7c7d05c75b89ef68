"""Validation and publication of the matches and deliveries tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease import cricket as C
from crease.operators.ids import dense_ids
from crease.operators.lists import short_list


def _too_long(limits: dict[str, int], columns: list[str]) -> Column:
    """The first column (in layout order) whose text exceeds its declared length."""
    reason = None
    for c in columns:
        if c in limits:
            test = F.length(c) > limits[c]
            label = F.lit(f"{c}_too_long")
            reason = F.when(test, label) if reason is None else reason.when(test, label)
    return reason if reason is not None else F.lit(None).cast("string")


def validate_linked_matches(linked: DataFrame) -> DataFrame:
    """Linked sheets with a ``reason``: null when publishable, else 'null_id',
    'repeated_id' or '<column>_too_long'.

    Id multiplicity comes from a map-side-combined count per id joined back,
    rather than a window, so a heavily repeated id never gathers in one task.
    """
    counts = (linked.filter(F.col("match_id").isNotNull())
              .groupBy("match_id").agg(F.count(F.lit(1)).alias("_copies")))
    checked = linked.join(counts, "match_id", "left")
    reason = (F.when(F.col("match_id").isNull(), "null_id")
              .when(F.col("_copies") > 1, "repeated_id")
              .otherwise(_too_long(C.MATCH_TEXT_LIMITS, C.CLEAN_MATCH_COLUMNS)))
    return checked.select(*C.MATCH_COLUMNS, reason.alias("reason"))


def publish_matches(linked: DataFrame) -> DataFrame:
    """The publishable matches: unique non-null id and every text within limits."""
    return (validate_linked_matches(linked)
            .filter(F.col("reason").isNull())
            .select(*C.MATCH_COLUMNS))


def quarantined_matches(linked: DataFrame) -> DataFrame:
    """The linked sheets that are not published, each with its reason."""
    return validate_linked_matches(linked).filter(F.col("reason").isNotNull())


def published_ball_rows(clean_deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Cleaned ball rows whose match is published (a semi-join on match_id)."""
    return clean_deliveries.join(short_list(matches.select("match_id")), "match_id", "left_semi")


def orphan_ball_rows(clean_deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Cleaned ball rows whose match id has no published match."""
    return clean_deliveries.join(short_list(matches.select("match_id")), "match_id", "left_anti")


def number_deliveries(kept: DataFrame) -> DataFrame:
    """Published deliveries numbered 1..n by match, innings, ball, then every
    other column in layout order (nulls first, strings in binary order)."""
    return dense_ids(kept.select(*C.DELIVERY_COLUMNS), C.DELIVERY_ID_ORDER, "id")


def publish_deliveries(clean_deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """The published deliveries table with its surrogate ``id`` first."""
    return number_deliveries(published_ball_rows(clean_deliveries, matches))


def missing_parent_ids(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct delivery match ids absent from ``matches`` (empty when consistent)."""
    return deliveries.select("match_id").distinct().join(matches.select("match_id"), "match_id", "left_anti")
