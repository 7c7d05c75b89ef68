"""Approximate summaries against brute-force answers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from crease.operators.approx import heavy_hitters


def test_heavy_hitters_bound_the_error_with_a_hot_key(spark):
    rng = random.Random(7)
    # A third of all rows belong to one key; the rest spread over many keys.
    rows = [("hot", rng.randint(0, 6)) for _ in range(6000)]
    rows += [(f"k{rng.randint(0, 3000)}", rng.randint(0, 6)) for _ in range(12000)]
    rows += [(None, 5), ("nulls", None)]
    df = spark.createDataFrame(rows, "key string, w int").repartition(6)
    exact = {r.key: r.s for r in df.groupBy("key").agg(F.sum("w").alias("s")).collect()
             if r.key is not None and r.s is not None}
    total = sum(exact.values())
    counters = 100
    est = {r.key: r.estimate for r in heavy_hitters(df, "key", "w", counters).collect()}
    for key, value in est.items():
        assert exact[key] - total / counters <= value <= exact[key]
    assert est["hot"] >= exact["hot"] - total / counters


def test_distinct_batsmen_estimate_is_within_five_percent(spark):
    from crease.operators.approx import approx_distinct_batsmen_by_season

    rng = random.Random(11)
    # One season holds a third of the rows; one season has a single batter.
    rows = [("2020", f"b{rng.randint(0, 4000)}") for _ in range(9000)]
    rows += [(f"{2000 + rng.randint(0, 9)}", f"b{rng.randint(0, 900)}") for _ in range(18000)]
    rows += [("1999", "solo"), ("1999", "solo"), ("2020", None)]
    df = spark.createDataFrame(rows, "season string, batsman string")
    exact = {r.season: r.n for r in df.groupBy("season").agg(F.count_distinct("batsman").alias("n")).collect()}
    est = {r.season: r.batsmen_estimate for r in approx_distinct_batsmen_by_season(df).collect()}
    assert set(est) == set(exact)
    for season, n in exact.items():
        assert abs(est[season] - n) <= 0.05 * n


def test_match_total_quantiles_fall_within_the_rank_tolerance(spark):
    import math

    from crease.operators.approx import approx_match_runs_quantiles_by_venue

    rng = random.Random(5)
    rows = []
    for match in range(3000):
        venue = "Hot" if match % 3 == 0 else f"V{match % 40}"
        for _ in range(rng.randint(1, 4)):
            rows.append((match, venue, rng.randint(0, 120)))
    rows.append((9999, "Nulls", None))
    df = spark.createDataFrame(rows, "match_id long, venue string, total_runs int")
    totals = {}
    for r in df.groupBy("match_id", "venue").agg(F.sum("total_runs").alias("t")).collect():
        if r.t is not None:
            totals.setdefault(r.venue, []).append(r.t)
    got = {r.venue: r for r in approx_match_runs_quantiles_by_venue(df).collect()}
    assert set(got) == set(totals)
    for venue, values in totals.items():
        values.sort()
        n = len(values)
        assert got[venue].matches == n
        for p, q in ((0.5, got[venue].p50), (0.9, got[venue].p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert any(abs(k - math.ceil(p * n)) <= math.ceil(0.01 * n) for k in ranks)
