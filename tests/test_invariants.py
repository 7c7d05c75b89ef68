"""Laws that hold between jobs over the same raw tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from crease.operators import analytics as A
from crease.operators import quality
from crease.plans.chain import Chain


def test_cross_job_laws(spark, data_root):
    chain = Chain(spark, os.path.join(data_root, "sf0.001"))
    matches, balls = chain.matches, chain.deliveries
    by_season = {r.winner: r.wins for r in
                 A.team_wins_by_season(matches).groupBy("winner").agg(F.sum("wins").alias("wins")).collect()}
    assert by_season == {r.winner: r.wins for r in A.team_wins(matches).collect()}
    for r in A.head_to_head_records(matches).collect():
        assert r.lo_wins + r.hi_wins + r.other == r.matches
    linked = chain.linked.count()
    assert matches.count() + chain.quarantined_matches.count() == linked == chain.clean_matches.count()
    orphans = quality.foreign_key_violations(chain.clean_deliveries, matches).agg(F.sum("rows")).first()[0] or 0
    assert orphans + balls.count() == chain.clean_deliveries.count()
    totals = A.league_totals(matches, balls).first()
    assert totals.total_wickets == A.dismissal_breakdown(balls).filter("credited").agg(
        F.sum("dismissals")).first()[0]
