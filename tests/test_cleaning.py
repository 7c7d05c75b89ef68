"""Cleaning of match sheets and ball rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from crease import cricket as C
from crease.operators import cleaning, lists
from crease.operators.teams import TeamNames


def _sheet(**values):
    row = {f.name: None for f in C.MATCH_SHEET_SCHEMA.fields}
    row.update(values)
    return tuple(row[f.name] for f in C.MATCH_SHEET_SCHEMA.fields)


def _aliases(spark):
    return TeamNames(spark.createDataFrame([("Old Lions", "Lions")], "alias string, canonical string"))


def test_clean_matches_canonicalises_fills_dedups_and_parses(spark):
    rows = [
        _sheet(date="2020-04-05", season="2020", venue="V", team1=" Old Lions\t", team2="Tigers",
               toss_winner="Tigers", winner="Old Lions"),
        _sheet(date="2020-04-05", season="2020", venue="V", team1="Old Lions", team2="Tigers",
               toss_winner="Tigers", winner="Lions"),
        _sheet(date="2020/04/05", season="2020", venue="V", team1="Lions", team2="Tigers",
               toss_winner="Tigers", winner="Lions"),
        _sheet(date="2020-02-30", season="2020", venue="V", team1="old lions", team2="Tigers"),
    ]
    raw = spark.createDataFrame(rows, C.MATCH_SHEET_SCHEMA)
    teams = _aliases(spark)
    clean = cleaning.clean_matches(raw, teams).collect()
    # The first two rows clean to one; the third differs only in date text.
    assert len(clean) == 2
    assert {r.date for r in clean} == {dt.date(2020, 4, 5)}
    assert {(r.team1, r.winner, r.city, r.result_type, r.umpire1) for r in clean} == {
        ("Lions", "Lions", "Unknown", "No Result", "Unknown")}
    rejects = cleaning.match_sheet_rejects(raw, teams).collect()
    assert [(r.team1, r.winner, r.reason) for r in rejects] == [("old lions", "No Result", "bad_date")]
    dups = cleaning.duplicate_match_rows(raw, teams).collect()
    assert [(r.date, r.team1, r.copies) for r in dups] == [("2020-04-05", "Lions", 2)]


def _ball(source, arrived, **values):
    row = {f.name: None for f in C.RAW_DELIVERY_SCHEMA.fields}
    row.update(match_id=1, season="2020", start_date="2020-04-05", venue="V", innings=1, ball=0.1,
               batting_team="Old Lions", bowling_team="Tigers", striker="A", non_striker="B",
               bowler="C", runs_off_bat=1, extras=0, source_file=source, arrived_at=arrived)
    row.update(values)
    return tuple(row[f.name] for f in C.RAW_DELIVERY_SCHEMA.fields)


def test_clean_deliveries_keeps_the_latest_copy_and_maps_columns(spark):
    early, late = dt.datetime(2020, 4, 6), dt.datetime(2020, 5, 1)
    rows = [
        _ball("1.csv", early, ball=0.1),
        _ball("1.csv", late, ball=0.1, wides=1, extras=1, non_boundary="1.0"),
        _ball("1.csv", late, ball=0.1, wides=1, extras=1, non_boundary="1.0"),
        _ball("2.csv", early, match_id=2, ball=12.3, runs_off_bat=None, non_boundary="False",
              wicket_type="caught", player_dismissed="A"),
        _ball("2.csv", early, match_id=2, ball=123.4, non_boundary="True"),
    ]
    raw = spark.createDataFrame(rows, C.RAW_DELIVERY_SCHEMA)
    got = cleaning.clean_deliveries(raw, _aliases(spark)).orderBy("match_id", "ball").collect()
    assert [(r.match_id, r.ball, r.wides, r.noballs, r.total_runs, r.non_boundary, r.batting_team,
             r.dismissal_kind, r.player_dismissed) for r in got] == [
        (1, Decimal("0.10"), 1, 0, 2, True, "Lions", None, "Not Out"),
        (1, Decimal("0.10"), 1, 0, 2, True, "Lions", None, "Not Out"),
        (2, None, 0, 0, 1, True, "Lions", None, "Not Out"),
        (2, Decimal("12.30"), 0, 0, None, False, "Lions", "caught", "A"),
    ]
    assert got[0].start_date == dt.date(2020, 4, 5)


def test_master_file_replaces_every_shard(spark):
    t = dt.datetime(2020, 4, 6)
    rows = [_ball("1.csv", t), _ball("all_matches.csv", t, match_id=7), _ball("2.csv", t, match_id=2)]
    raw = spark.createDataFrame(rows, C.RAW_DELIVERY_SCHEMA)
    got = [r.match_id for r in cleaning.clean_deliveries(raw, TeamNames(None)).collect()]
    assert got == [7]


@pytest.mark.parametrize("short", [5_000_000, 0])
def test_choosing_the_latest_copies_shuffles_balls_only_for_a_long_list(spark, monkeypatch, short):
    monkeypatch.setattr(cleaning, "short_list", lambda rows: lists.short_list(rows, short))
    early, late = dt.datetime(2020, 4, 6), dt.datetime(2020, 5, 1)
    rows = [_ball("1.csv", early), _ball("1.csv", late, match_id=3), _ball("2.csv", early, match_id=2),
            _ball(None, early, match_id=4), _ball("5.csv", None, match_id=5)]
    raw = spark.createDataFrame(rows, C.RAW_DELIVERY_SCHEMA)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        latest = cleaning.latest_shard_copies(raw)
        assert sorted(r.match_id for r in latest.collect()) == [2, 3]
        assert ("hashpartitioning" in latest._jdf.queryExecution().toString()) == (short == 0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("entries", [2, 200])
def test_alias_lists_of_any_length_match_exactly_after_trimming(spark, entries):
    aliases = spark.createDataFrame([(f"Old {i}", f"New {i}") for i in range(entries)] + [("Lions ", "Cats")],
                                    "alias string, canonical string")
    rows = spark.createDataFrame([(" Old 1\t",), ("old 1",), (None,), ("Lions ",), ("Lions",)], "t string")
    got = sorted((r.t for r in TeamNames(aliases).apply(rows, ["t"]).collect()), key=str)
    assert got == sorted(["New 1", "old 1", None, "Lions", "Lions"], key=str)


def test_cleaning_is_idempotent_on_real_sheets(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from crease.sources.tables import RawInputs

    inputs = RawInputs.read(spark, os.path.join(data_root, "odd"))
    teams = TeamNames(inputs.team_aliases)
    once = cleaning.clean_matches(inputs.raw_matches, teams)
    # Sheets that differed only in date spelling are equal after one pass, so
    # a second pass collapses them and otherwise changes nothing.
    again = cleaning.clean_matches(once.withColumn("date", F.date_format("date", "yyyy-MM-dd")), teams)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, once.dropDuplicates().collect()), key=str)
