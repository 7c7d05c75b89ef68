"""Quality checks on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from crease import cricket as C
from crease.operators import quality


def _ball(source, arrived, start="2020-04-05", **values):
    row = {f.name: None for f in C.RAW_DELIVERY_SCHEMA.fields}
    row.update(match_id=int(source.split(".")[0]), season="2020", start_date=start, venue="V", innings=1,
               ball=0.1, batting_team="A", bowling_team="B", striker="x", non_striker="y", bowler="z",
               runs_off_bat=1, extras=0, source_file=source, arrived_at=arrived)
    row.update(values)
    return tuple(row[f.name] for f in C.RAW_DELIVERY_SCHEMA.fields)


def test_late_shards_count_whole_days_and_copies(spark):
    midnight = dt.datetime(2020, 4, 5)
    rows = [
        _ball("1.csv", midnight + dt.timedelta(days=2, hours=23, minutes=59)),   # 2 whole days: not late
        _ball("2.csv", midnight + dt.timedelta(days=3)),                          # exactly 3 days: late
        _ball("3.csv", midnight + dt.timedelta(hours=1)),
        _ball("3.csv", midnight + dt.timedelta(hours=5)),                         # sent twice
        _ball("4.csv", midnight + dt.timedelta(days=40), start="2020/4/5"),       # slash date, late
    ]
    raw = spark.createDataFrame(rows, C.RAW_DELIVERY_SCHEMA)
    got = {r.source_file: (r.days_late, r.copies, r.start_date) for r in quality.late_shard_report(raw).collect()}
    assert got == {"2.csv": (3, 1, dt.date(2020, 4, 5)), "3.csv": (0, 2, dt.date(2020, 4, 5)),
                   "4.csv": (40, 1, dt.date(2020, 4, 5))}


def test_extras_mismatches_count_rows_per_innings(spark):
    schema = ("match_id long, innings int, extras int, wides int, noballs int, byes int, legbyes int, "
              "penalty int, total_runs int")
    rows = [(1, 1, 1, 1, 0, 0, 0, 0, 2), (1, 1, 2, 1, 0, 0, 0, 0, 3), (1, 1, 2, 1, 0, 0, 0, 0, 3),
            (1, 2, 0, 0, 0, 0, 0, 0, None), (2, 1, None, 0, 0, 0, 0, 0, 1)]
    got = sorted(map(tuple, quality.extras_mismatches(spark.createDataFrame(rows, schema)).collect()))
    assert got == [(1, 1, 2), (1, 2, 1), (2, 1, 1)]


def test_primary_key_violations_report_nulls_and_repeats(spark):
    linked = spark.createDataFrame([(1,), (2,), (2,), (None,), (None,), (3,)], "match_id long")
    got = sorted(map(tuple, quality.primary_key_violations(linked).collect()), key=str)
    assert got == sorted([(2, 2), (None, 2)], key=str)
