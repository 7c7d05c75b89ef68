"""Approximate summaries that stay cheap at any scale.

Distinct counts use HyperLogLog++ and quantiles use Spark's mergeable
percentile sketch, both partial-aggregated map-side.  The heavy-hitter board
uses a weighted Misra-Gries summary per partition: each task keeps at most
``counters`` names whatever its input size, the summaries are merged by
summing, and every estimate undercounts by at most ``total / counters``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.analytics import match_totals


def approx_distinct_batsmen_by_season(deliveries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct batsmen per season (HyperLogLog++, ``rsd`` relative error)."""
    return deliveries.groupBy("season").agg(
        F.approx_count_distinct("batsman", rsd).cast("long").alias("batsmen_estimate"))


def approx_match_runs_quantiles_by_venue(deliveries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile match totals per venue from a quantile sketch
    (rank error at most ``1 / accuracy`` of the venue's match count)."""
    totals = match_totals(deliveries).filter(F.col("match_runs").isNotNull())
    q = F.percentile_approx("match_runs", [0.5, 0.9], accuracy)
    return (totals.groupBy("venue")
            .agg(F.count(F.lit(1)).alias("matches"), q.alias("_q"))
            .select("venue", "matches", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90")))


def heavy_hitters(df: DataFrame, key: str, weight: str, counters: int = 1000) -> DataFrame:
    """(key, estimate) from one bounded-memory pass: each estimate is at most
    the key's true non-negative weight total and at least that minus
    ``total / counters``."""

    # Defined here so that it ships to the Python workers by value.
    def misra_gries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64")
        for batch in batches:
            batch = batch.dropna(subset=["key", "weight"])
            if batch.empty:
                continue
            sums = batch.groupby("key", sort=False)["weight"].sum().astype("int64")
            held = held.add(sums, fill_value=0).astype("int64")
            if len(held) > counters:
                # Subtract the (counters+1)-th largest weight from every
                # counter and drop those that fall to zero or below.
                cut = held.nlargest(counters + 1).iloc[-1]
                held = held - cut
                held = held[held > 0]
        yield pd.DataFrame({"key": held.index.astype(object), "weight": held.values.astype("int64")})

    pairs = df.select(F.col(key).alias("key"), F.col(weight).cast("long").alias("weight"))
    summaries = pairs.mapInPandas(misra_gries, "key string, weight long")
    return summaries.groupBy("key").agg(F.sum("weight").alias("estimate"))


def approx_top_batsmen(deliveries: DataFrame, k: int = 10, counters: int = 1000) -> DataFrame:
    """The k heaviest run scorers from a Misra-Gries summary of batsman runs.

    With ``counters`` = 1000, every estimate is within 0.1% of all runs, so any
    batter whose runs beat the k-th largest by more than that is listed.
    """
    board = heavy_hitters(deliveries, "batsman", "batsman_runs", counters)
    return (board.orderBy(F.col("estimate").desc(), F.col("key").asc()).limit(k)
            .select(F.col("key").alias("batsman"), F.col("estimate").alias("runs_estimate")))
