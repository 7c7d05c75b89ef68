"""Leader boards, shares and thresholds of the analytic queries."""

from __future__ import annotations

from crease.operators import analytics as A


def _matches(spark, rows):
    return spark.createDataFrame(rows, "match_id long, season string, venue string, team1 string, "
                                       "team2 string, toss_winner string, toss_decision string, "
                                       "winner string, player_of_match string")


def test_toss_impact_counts_no_results_in_the_second_group(spark):
    m = _matches(spark, [(1, "s", "v", "A", "B", "A", "bat", "A", "p"),
                         (2, "s", "v", "A", "B", "A", "bat", "B", "p"),
                         (3, "s", "v", "A", "B", "A", "field", "No Result", "p")])
    got = {r.toss_match_outcome: (r.match_count, r.percentage) for r in A.toss_impact(m).collect()}
    assert got == {"Won Toss & Won Match": (1, 33.33), "Won Toss & Lost/No Result": (2, 66.67)}
    by = {(r.toss_decision, r.toss_match_outcome): r.percentage for r in A.toss_impact_by_decision(m).collect()}
    assert by == {("bat", "Won Toss & Won Match"): 50.0, ("bat", "Won Toss & Lost/No Result"): 50.0,
                  ("field", "Won Toss & Lost/No Result"): 100.0}


def test_toss_impact_rounds_half_up(spark):
    rows = [(i, "s", "v", "A", "B", "A", "bat", "A" if i == 0 else "B", "p") for i in range(32)]
    got = {r.toss_match_outcome: r.percentage for r in A.toss_impact(_matches(spark, rows)).collect()}
    assert got == {"Won Toss & Won Match": 3.13, "Won Toss & Lost/No Result": 96.88}


def test_top_k_breaks_ties_on_the_name(spark):
    rows = [(i, "s", f"V{i % 12:02d}", "A", "B", "A", "bat", "A", "p") for i in range(12)]
    got = [r.venue for r in A.most_played_venues(_matches(spark, rows)).collect()]
    assert got == [f"V{i:02d}" for i in range(10)]


def test_team_records_and_head_to_head_ignore_team_order(spark):
    m = _matches(spark, [(1, "s", "v", "A", "B", "A", "bat", "A", "p"),
                         (2, "s", "v", "B", "A", "A", "bat", "B", "p"),
                         (3, "s", "v", "A", "B", "A", "bat", "No Result", "p"),
                         (4, "s", "v", "A", "A", "A", "bat", "A", "p")])
    rec = {r.team: (r.played, r.won, r.no_result, r.win_pct) for r in A.team_records(m).collect()}
    assert rec == {"A": (4, 2, 1, 50.0), "B": (3, 1, 1, 33.33)}
    h2h = [tuple(r) for r in A.head_to_head_records(m).collect()]
    assert h2h == [("A", "B", 3, 1, 1, 1)]


def _balls(spark, rows):
    return spark.createDataFrame(rows, "match_id long, season string, venue string, innings int, "
                                       "batting_team string, batsman string, bowler string, "
                                       "batsman_runs int, total_runs int, wides int, noballs int, "
                                       "dismissal_kind string")


def test_venue_scoring_needs_ten_matches(spark):
    rows = [(m, "s", "Nine", 1, "A", "x", "y", 1, 100, 0, 0, None) for m in range(9)]
    rows += [(100 + m, "s", "Ten", 1, "A", "x", "y", 1, 10 + m % 2, 0, 0, None) for m in range(10)]
    got = [tuple(r) for r in A.venue_scoring(_balls(spark, rows)).collect()]
    assert got == [("Ten", 10.5, 10)]


def test_credited_wickets_are_case_sensitive_and_exclude_run_outs(spark):
    kinds = ["bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket", "run out",
             "Caught", "retired hurt", None]
    rows = [(1, "s", "v", 1, "A", "x", "y", 0, 0, 0, 0, k) for k in kinds]
    balls = _balls(spark, rows)
    assert [tuple(r) for r in A.top_bowlers(balls).collect()] == [("y", 6)]
    assert [tuple(r) for r in A.innings_totals(balls).collect()] == [(1, 1, "A", 0, 8, 10, 10)]


def test_league_totals_on_empty_tables(spark):
    empty_m = _matches(spark, [])
    empty_b = _balls(spark, [])
    assert [tuple(r) for r in A.league_totals(empty_m, empty_b).collect()] == [(0, None, 0)]


def test_top_batsmen_ranks_null_totals_first(spark):
    rows = [(1, "s", "v", 1, "A", "nulls", "y", None, None, 0, 0, None),
            (1, "s", "v", 1, "A", "ten", "y", 10, 10, 0, 0, None)]
    got = [tuple(r) for r in A.top_batsmen(_balls(spark, rows)).collect()]
    assert got == [("nulls", None), ("ten", 10)]


def test_first_innings_advantage_needs_one_batting_side_in_innings_one(spark):
    m = _matches(spark, [(1, "s", "v", "A", "B", "A", "bat", "A", "p"),
                         (2, "s", "v", "A", "B", "A", "bat", "A", "p"),
                         (3, "s", "v", "A", "B", "A", "bat", "No Result", "p"),
                         (4, "t", "v", "A", "B", "A", "bat", "B", "p")])
    balls = _balls(spark, [
        (1, "s", "v", 1, "A", "x", "y", 1, 1, 0, 0, None), (1, "s", "v", 2, "B", "x", "y", 1, 1, 0, 0, None),
        (2, "s", "v", 1, "A", "x", "y", 1, 1, 0, 0, None), (2, "s", "v", 1, "B", "x", "y", 1, 1, 0, 0, None),
        (3, "s", "v", 1, "A", "x", "y", 1, 1, 0, 0, None),
        (4, "t", "v", 1, "A", "x", "y", 1, 1, 0, 0, None)])
    got = sorted(map(tuple, A.first_innings_advantage(m, balls).collect()))
    assert got == [("s", 1, 1, 100.0), ("t", 1, 0, 0.0)]


def test_season_summary_keeps_seasons_from_either_table(spark):
    m = _matches(spark, [(1, "s", "v", "A", "B", "A", "bat", "A", "p"),
                         (2, "only sheets", "v", "A", "B", "A", "bat", "No Result", "p")])
    balls = _balls(spark, [(1, "s", "v", 1, "A", "x", "y", 4, 5, 0, 0, "bowled"),
                           (1, "s", "v", 2, "B", "x", "y", 1, 2, 0, 0, "run out"),
                           (9, "only balls", "v", 1, "A", "x", "y", None, None, 0, 0, None)])
    got = sorted(map(tuple, A.season_summary(m, balls).collect()))
    assert got == [("only balls", 0, 0, None, 0, 1, None), ("only sheets", 1, 0, None, 0, 0, None),
                   ("s", 1, 1, 7, 1, 1, 7.0)]


def test_result_margins_take_the_middle_and_skip_ties(spark):
    m = spark.createDataFrame([("s", "v", "A", 10, None), ("s", "v", "B", 3, None), ("s", "v", "A", 3, 2), ("s", "v", "A", 7, None),
                               ("s", "v", "Tie", None, None), ("s", "v", "No Result", 99, 9), ("s", None, "A", None, 5)],
                              "season string, venue string, winner string, win_by_runs int, win_by_wickets int")
    got = {tuple(r)[1:3]: tuple(r)[3:] for r in A.result_margins(m).collect()}
    assert got == {("v", "runs"): (4, 3, 5.0, 10, 5.75), ("v", "wickets"): (1, 2, 2.0, 2, 2.0), (None, "wickets"): (1, 5, 5.0, 5, 5.0)}


def test_plain_counts_and_leaders_have_the_expected_values(spark):
    m = _matches(spark, [(1, "2019", "v", "A", "B", "A", "bat", "A", "p"), (2, "2019", "v", "A", "B", "B", "bat", "A", "q"),
                         (3, "2020", "v", "A", "B", "A", "bat", "B", "p"), (4, None, "v", "A", "B", "A", "bat", "No Result", None)])
    assert [tuple(r) for r in A.matches_per_season(m).collect()] == [("2019", 2), ("2020", 1), (None, 1)]
    assert [tuple(r) for r in A.team_wins(m).collect()] == [("A", 2), ("B", 1)]
    assert sorted(map(tuple, A.team_wins_by_season(m).collect())) == [("2019", "A", 2), ("2020", "B", 1)]
