"""SQL text over the published tables gives the DataFrame jobs' results."""

from __future__ import annotations

import os

from crease.operators import analytics as A
from crease.plans.chain import Chain
from crease.plans.loading import load_tables
from crease.sources import views


def test_sql_views_match_the_dataframe_jobs(spark, data_root, scratch):
    chain = Chain(spark, os.path.join(data_root, "sf0.001"))
    counts = {r.stage: r.rows for r in load_tables(chain, f"{scratch}/tables").collect()}
    # Every cleaned sheet is linked (or not) and then either published or quarantined.
    assert counts["matches_published"] + counts["matches_quarantined"] == counts["matches_clean"]
    assert counts["matches_unmapped"] <= counts["matches_quarantined"]
    views.register_stored_tables(spark, f"{scratch}/tables")
    drawn = spark.sql("select count(*) from matches where winner = 'No Result'").first()[0]
    assert drawn + sum(r.wins for r in A.team_wins(chain.matches).collect()) == counts["matches_published"]
    most = spark.sql("select max(r) from (select sum(batsman_runs) r from deliveries group by batsman)").first()[0]
    assert most == A.top_batsmen(chain.deliveries).first()[1]
    assert counts["deliveries_published"] == chain.deliveries.count()
    assert counts["matches_published"] == chain.matches.count()
