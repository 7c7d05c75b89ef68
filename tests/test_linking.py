"""Linking sheets to feed ids by unordered team pair and a nearby date."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crease import cricket as C
from crease.operators.linking import link_audit, link_match_ids

D = dt.date(2020, 4, 5)


def _clean(spark, rows):
    full = []
    for date, t1, t2 in rows:
        row = {c: None for c in C.CLEAN_MATCH_COLUMNS}
        row.update(date=date, season="2020", venue="V", team1=t1, team2=t2)
        full.append(tuple(row[c] for c in C.CLEAN_MATCH_COLUMNS))
    schema = ", ".join(("date date" if c == "date" else
                        f"{c} {'int' if f.dataType.simpleString() == 'int' else 'string'}")
                       for c, f in zip(C.CLEAN_MATCH_COLUMNS, C.MATCH_SHEET_SCHEMA.fields))
    return spark.createDataFrame(full, schema)


def _index(spark, rows):
    return spark.createDataFrame(rows, "match_id long, index_date date, team_lo string, team_hi string")


def test_exact_date_beats_neighbours_and_ties_take_the_lower_id(spark):
    index = _index(spark, [
        (10, D, "A", "B"), (11, D + dt.timedelta(1), "A", "B"),
        (20, D - dt.timedelta(1), "C", "D"), (21, D + dt.timedelta(1), "C", "D"),
        (30, D + dt.timedelta(2), "E", "F"), (0, D, "G", "H"),
    ])
    clean = _clean(spark, [(D, "B", "A"), (D, "C", "D"), (D, "E", "F"), (D, "H", "G"), (D, None, "A"),
                           (D + dt.timedelta(1), "C", "D")])
    got = sorted((r.team1 or "", r.team2, r.date, r.match_id, r.gap) for r in link_match_ids(clean, index).collect())
    assert got == sorted([
        ("B", "A", D, 10, 0), ("C", "D", D, 20, 1), ("E", "F", D, None, None), ("H", "G", D, 0, 0),
        ("", "A", D, None, None), ("C", "D", D + dt.timedelta(1), 21, 0)])
    audit = sorted((r.status, r.team1 or "", r.match_id or -1) for r in link_audit(clean, index).collect())
    assert audit == [("fuzzy", "C", 20), ("unmapped", "", -1), ("unmapped", "E", -1)]


dates = st.integers(min_value=0, max_value=6).map(lambda k: D + dt.timedelta(k))
teams = st.sampled_from(["A", "B", "C"])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sheets=st.lists(st.tuples(dates, teams, teams), min_size=1, max_size=12),
       index=st.lists(st.tuples(st.integers(0, 50), dates, teams, teams), max_size=12))
def test_linking_matches_a_brute_force_band_join(spark, sheets, index):
    idx = [(i, d, min(a, b), max(a, b)) for i, d, a, b in index]
    got = [(r.date, r.team1, r.team2, r.match_id, r.gap)
           for r in link_match_ids(_clean(spark, sheets), _index(spark, idx)).collect()]
    want = []
    for d, t1, t2 in sheets:
        cands = [(abs((d - di).days), i) for i, di, lo, hi in idx
                 if {lo, hi} == {t1, t2} and abs((d - di).days) <= 1]
        best = min(cands) if cands else (None, None)
        want.append((d, t1, t2, best[1], best[0]))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_linking_keeps_the_row_count_and_ignores_partitioning(spark, data_root):
    import os

    from crease.plans.chain import Chain

    chain = Chain(spark, os.path.join(data_root, "sf0.01"))
    clean, index = chain.clean_matches, chain.match_index
    base = link_match_ids(clean, index)
    shuffled = link_match_ids(clean.repartition(7), index.repartition(3))
    from pyspark.sql import functions as F

    swapped = link_match_ids(clean.withColumns({"team1": F.col("team2"), "team2": F.col("team1")}), index)
    assert base.count() == clean.count()
    key = ["match_id", "gap", "date", "venue", "team1_players", "team2_players"]
    assert sorted(map(tuple, base.collect()), key=str) == sorted(map(tuple, shuffled.collect()), key=str)
    assert sorted(map(tuple, base.select(*key).collect()), key=str) == \
        sorted(map(tuple, swapped.select(*key).collect()), key=str)
