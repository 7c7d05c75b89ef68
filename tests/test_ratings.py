"""Standings, power ranking, venue names, the chase model and calibration on small rows."""

from __future__ import annotations

import datetime as dt
import itertools
import re

import numpy as np

from crease.operators import analytics as A
from crease.operators import chase, form, ratings, venues

MATCHES = "match_id long, season string, team1 string, team2 string, winner string, overs_limit int, venue string"
BALLS = ("match_id long, innings int, ball double, batting_team string, total_runs int, wides int, noballs int, "
         "dismissal_kind string, venue string")


def _innings(match_id, innings, team, runs, out=(), venue="V"):
    """One ball per entry of ``runs``; the balls at the places in ``out`` take a wicket."""
    return [(match_id, innings, i // 6 + (i % 6 + 1) / 10, team, r, 0, 0, "bowled" if i in out else None, venue)
            for i, r in enumerate(runs)]


def test_standings_use_own_and_opposing_innings_and_the_all_out_rule(spark):
    matches = spark.createDataFrame([
        (1, "2020", "A", "B", "A", 2, "V"), (2, "2020", "B", "C", "No Result", 2, "V"), (3, "2020", "C", "A", "tie?", 2, "V"),
        (4, "2020", "A", "A", "A", 2, "V"), (5, "2020", "A", None, "A", 2, "V"), (6, "2021", "D", "E", "D", None, "V")], MATCHES)
    balls = spark.createDataFrame(
        _innings(1, 1, "A", [2] * 12) + _innings(1, 2, "B", [1] * 10, out=range(10))  # B is all out in 10 of 12 balls
        + _innings(2, 1, "B", [6] * 6) + _innings(3, 1, "C", [1] * 12) + _innings(3, 2, "A", [1] * 12)
        + _innings(3, 3, "A", [6] * 6), BALLS)
    got = {(r.season, r.team): tuple(r)[1:2] + tuple(r)[3:] for r in A.season_standings(matches, A.innings_totals(balls)).collect()}
    assert got == {
        ("2020", "A"): (1, 2, 1, 1, 0, 2, round(6 * 36 / 24 - 6 * 22 / 24, 3)),
        ("2020", "C"): (2, 2, 0, 1, 1, 1, 0.0),
        ("2020", "B"): (3, 2, 0, 1, 1, 1, round(6 * 10 / 12 - 6 * 24 / 12, 3)),
        ("2021", "D"): (1, 1, 1, 0, 0, 2, None), ("2021", "E"): (2, 1, 0, 1, 0, 0, None)}


def test_power_ranking_solves_its_equation(spark):
    # U is unbeaten, L never won, and B's two defeats by A both count.
    won = [("A", "B"), ("A", "B"), ("B", "C"), ("C", "A"), ("U", "C"), ("U", "L"), ("B", "L")]
    rows = [(k, "2020", *((w, l) if k % 2 else (l, w)), w, 20, "V") for k, (w, l) in enumerate(won)]
    rows += [(8, "2020", "A", "B", "No Result", 20, "V"), (9, "2020", "A", "A", "A", 20, "V"), (10, "2020", None, "A", "A", 20, "V")]
    got = {r.team: r for r in ratings.team_power_ranking(spark.createDataFrame(rows, MATCHES)).collect()}
    names = sorted({t for pair in won for t in pair})
    passed = np.zeros((len(names), len(names)))
    for w, l in won:
        passed[names.index(w), names.index(l)] += 1
    passed[:, passed.sum(0) == 0] = 1
    n = len(names)
    want = np.linalg.solve(np.eye(n) - 0.85 * passed / passed.sum(0), np.full(n, 0.15 / n))
    assert np.allclose([got[t].score for t in names], want, atol=1e-9)
    assert abs(sum(r.score for r in got.values()) - 1) < 1e-9 and min(got, key=lambda t: got[t].score) == "L"
    assert (got["A"].won, got["A"].lost, got["U"].lost, got["L"].won) == (2, 1, 0, 0)
    assert ratings.team_power_ranking(spark.createDataFrame([], MATCHES)).collect() == []


def test_each_ground_gets_its_most_used_spelling(spark):
    matches = spark.createDataFrame([(i, "2020", "A", "B", "A", 20, v) for i, v in enumerate(
        ["St. Oval", "St. Oval", "st oval, Town", "ST OVAL", ".", ",", "Park", "park"])], MATCHES)
    balls = spark.createDataFrame(_innings(7, 1, "A", [1, 1], venue="Park") + _innings(9, 1, "A", [1], venue=None), BALLS)
    got = {r.alias: (r.canonical, r.matches) for r in venues.venue_aliases(matches, balls).collect()}
    assert got == {"St. Oval": ("St. Oval", 2), "st oval, Town": ("St. Oval", 1), "ST OVAL": ("St. Oval", 1),
                   ".": (".", 1), ",": (",", 1), "Park": ("Park", 2), "park": ("Park", 1)}


def test_chase_states_know_only_earlier_overs(spark):
    matches = spark.createDataFrame([(1, "2020", "A", "B", "B", 4, "V"), (2, "2020", "A", "B", "No Result", 4, "V"),
                                     (3, "2020", "A", "B", "A", None, "V")], MATCHES)
    first = _innings(1, 1, "A", [1] * 12) + _innings(2, 1, "A", [1] * 6) + _innings(2, 2, "B", [1] * 6) + _innings(3, 1, "A", [1])
    chased = _innings(1, 2, "B", [0, 1, 0, 1, 0, 1] + [3] * 6 + [None], out=[1, 7])
    got = {r.over: r for r in chase.chase_states(matches, spark.createDataFrame(first + chased, BALLS)).collect()}
    # The third over starts after 21 runs against 12, so nothing is open any more.
    assert sorted(got) == [0, 1]
    assert [(got[k].needed, got[k].overs_left, got[k].wickets_left, got[k].chased) for k in (0, 1)] == [(13, 4, 10, 1), (10, 3, 9, 1)]
    other = _innings(1, 2, "B", [0, 1, 0, 1, 0, 1] + [0] * 6, out=[1])
    changed = {r.over: r for r in chase.chase_states(matches, spark.createDataFrame(first + other, BALLS)).collect()}
    assert [changed[1][c] for c in chase.FEATURES] == [got[1][c] for c in chase.FEATURES] and changed[1].chased == 0


def test_title_chances_are_near_the_exact_ones(spark):
    fixtures = [(1, "A", "B", 0.7), (2, "B", "C", 0.5), (3, "C", "A", 0.2), (4, "A", "B", 0.6), (5, "D", "C", 0.0)]
    points, title = dict.fromkeys("ABCD", 0.0), dict.fromkeys("ABCD", 0.0)
    for outcome in itertools.product((True, False), repeat=len(fixtures)):
        chance = float(np.prod([p if first else 1 - p for (_, _, _, p), first in zip(fixtures, outcome)]))
        winners = [a if first else b for (_, a, b, _), first in zip(fixtures, outcome)]
        top = [t for t in "ABCD" if winners.count(t) == max(map(winners.count, "ABCD"))]
        for t in "ABCD":
            points[t] += 2 * chance * winners.count(t)
            title[t] += chance * (t in top) / len(top)
    rows = spark.createDataFrame(fixtures + [(6, "A", "D", None)], "fixture_id long, team1 string, team2 string, p1_norm double")
    got = {r.team: r for r in ratings.title_chances(rows).collect()}
    assert {t: r.fixtures for t, r in got.items()} == {"A": 3, "B": 3, "C": 3, "D": 1}
    assert all(abs(got[t].expected_points - points[t]) < 1e-9 and abs(got[t].title_chance - title[t]) < 0.02 for t in "ABCD")
    assert abs(sum(r.title_chance for r in got.values()) - 1) < 1e-9


def test_form_counts_only_decided_matches_of_earlier_days(spark):
    day = lambda n: dt.date(2020, 4, n)
    rows = [(1, day(1), "V", "A", "B", "A"), (2, day(2), "V", "B", "A", "B"), (3, day(2), "W", "A", "C", "A"),
            (4, day(3), "V", "A", "B", "No Result"), (5, day(4), "V", "C", "A", "A"), (6, day(5), "V", "A", "C", "C"),
            (7, day(6), "V", "A", "B", "A"), (8, day(7), "V", "B", "A", "B"), (9, day(7), "X", "D", "D", "D")]
    got = {r[0]: tuple(r)[1:] for r in form.form_features(spark.createDataFrame(
        rows, "match_id long, date date, venue string, team1 string, team2 string, winner string")).collect()}
    assert got[1] == (None,) * 5 and got[9] == (None,) * 5
    assert got[2] == (0.0, 1.0, 0.0, 0.0, 1.0) and got[3] == (1.0, None, None, None, None)
    assert got[4] == (2 / 3, 0.5, 0.5, 0.5, 0.5)
    # A's latest five are 7, 6, 5, 3 and 2; the first match no longer counts.
    assert got[8] == (1 / 3, 3 / 5, 1 / 3, 1 / 3, 3 / 5)


def test_played_out_seasons_are_counted_without_shuffling_their_wins(spark):
    rows = [(i, f"t{i % 5}", f"t{(i + 1) % 5}", 0.6) for i in range(20)]
    chances = spark.createDataFrame(rows, "fixture_id long, team1 string, team2 string, p1_norm double")
    plan = ratings.title_chances(chances, seasons=50)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" in plan
    assert not re.search(r"hashpartitioning\(_season#\d+L?, team#", plan)
