"""Parsing feed info files into the match index and its rejects."""

from __future__ import annotations

import datetime as dt

from crease.operators.match_index import build_match_index, info_file_rejects
from crease.operators.teams import TeamNames

# Invented info files for the tests.
FILES = [
    ("1_info.csv", "version,1\ninfo,team,Old Lions\ninfo,team,Tigers\ninfo,date,2020/04/05\n"),
    ("2_info.csv", "info,date,2020/04/05\r\ninfo,team, Bears\t\r\ninfo,team,Wolves\r\n"
                   "info,team,Third\r\ninfo,date,2020-4-07\r\n"),
    ("3_info.csv", "info,team,Only\ninfo,date,2020/04/05\n"),
    ("4_info.csv", "info,team,A\ninfo,team,B\n"),
    ("5_info.csv", "info,team,A\ninfo,team,B\ninfo,date,2020/02/30\n"),
    ("6r0_info.csv", "info,team,A\ninfo,team,B\ninfo,date,2020/02/03\n"),
    ("7_info.csv", 'info,venue,"Ground, Town"\ninfo,team,B\ninfo,team,A\ninfo,date,2021/5/6\nbad\ninfo,x\n'),
    ("8_info.csv", "info,team,A\rinfo,team,a\rinfo,date,2021/05/06\r"),
    ("9_info.csv", "information,date,2020/01/01\ninfo,team,A\ninfo,team,B\n"),
    ("10_info.csv", "\u3000info,team,A \x0b\ninfo, team,X\ninfo,team\ninfo,team,B ,x\n"
                    "info,date,2020/01/01 ,x\n\xa0info,date,2020/1/2\t \n"),
    ("11_info.csv", "info,team,A\ninfo,team,B\ninfo,date,2020/01/03\ninfo,date,2020/01/01 ,x\n"),
]


def _inputs(spark):
    info = spark.createDataFrame(FILES, "file_name string, content string")
    aliases = spark.createDataFrame([("Old Lions", "Lions")], "alias string, canonical string")
    return info, TeamNames(aliases)


def test_kept_files_take_last_date_first_two_teams_and_aliases(spark):
    info, teams = _inputs(spark)
    got = {r.match_id: (r.index_date, r.team_lo, r.team_hi) for r in build_match_index(info, teams).collect()}
    assert got == {
        1: (dt.date(2020, 4, 5), "Lions", "Tigers"),
        2: (dt.date(2020, 4, 7), "Bears", "Wolves"),
        7: (dt.date(2021, 5, 6), "A", "B"),
        8: (dt.date(2021, 5, 6), "A", "a"),
        10: (dt.date(2020, 1, 2), "A", "B"),
    }


def test_every_other_file_is_rejected_with_its_first_reason(spark):
    info, teams = _inputs(spark)
    got = {r.file_name: r.reason for r in info_file_rejects(info, teams).collect()}
    assert got == {
        "3_info.csv": "too_few_teams",
        "4_info.csv": "no_date",
        "5_info.csv": "bad_date",
        "6r0_info.csv": "bad_name",
        "9_info.csv": "no_date",
        "11_info.csv": "bad_date",
    }
    kept = {r.match_id for r in build_match_index(info, teams).collect()}
    assert len(got) + len(kept) == len(FILES)
