"""Validation, surrogate ids and versioned publication."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crease import cricket as C
from crease.operators.ids import dense_ids
from crease.operators.publish import publish_matches, quarantined_matches
from crease.sources import store


def _linked(spark, rows):
    full = []
    for match_id, venue, team1 in rows:
        row = {c: None for c in C.MATCH_COLUMNS}
        row.update(match_id=match_id, date=dt.date(2020, 4, 5), season="2020", venue=venue, team1=team1,
                   team2="B", winner="No Result")
        full.append(tuple(row[c] for c in C.MATCH_COLUMNS))
    fields = ["match_id long", "date date"] + [
        f"{f.name} {f.dataType.simpleString()}" for f in C.MATCH_SHEET_SCHEMA.fields if f.name != "date"]
    return spark.createDataFrame(full, ", ".join(fields))


def test_publication_keeps_unique_ids_within_limits(spark):
    linked = _linked(spark, [(1, "V", "A"), (2, "V", "A"), (2, "W", "A"), (None, "V", "A"),
                             (3, "V" * 256, "A"), (4, "V", "T" * 101), (5, "V" * 255, "T" * 100)])
    assert sorted(r.match_id for r in publish_matches(linked).collect()) == [1, 5]
    reasons = sorted((r.match_id or 0, r.reason) for r in quarantined_matches(linked).collect())
    assert reasons == [(0, "null_id"), (2, "repeated_id"), (2, "repeated_id"),
                       (3, "venue_too_long"), (4, "team1_too_long")]


def test_dense_ids_equal_a_global_row_number(spark):
    rows = [(m, i, b, n) for m in (3, 1, 2, 3) for i in (2, 1) for b in (0.1, 0.2, None) for n in ("x", None)]
    df = spark.createDataFrame(rows, "m long, i int, b double, n string").repartition(5)
    order = ["m", "i", "b", "n"]
    got = [tuple(r) for r in dense_ids(df, order, "id", partitions=4).orderBy("id").collect()]
    want = [tuple(r) for r in df.select(F.row_number().over(Window.orderBy(*order)).alias("id"), *order)
            .orderBy("id").collect()]
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert got == want


def test_failed_validation_leaves_the_previous_version_readable(spark, scratch):
    root = f"{scratch}/table"
    first = spark.range(3).withColumnRenamed("id", "match_id")
    store.publish_version(first, root)
    with pytest.raises(store.ValidationError):
        store.publish_version(spark.range(5).withColumnRenamed("id", "match_id"), root,
                              checks=lambda staged: ["always fails"])
    assert sorted(r.match_id for r in store.read_current(spark, root).collect()) == [0, 1, 2]
    store.publish_version(spark.range(4).withColumnRenamed("id", "match_id"), root)
    assert store.read_current(spark, root).count() == 4


def test_a_change_by_parts_shows_whole_or_not_at_all(spark, scratch):
    table = store.PartitionedTable(f"{scratch}/t", ["_part"])
    rows = lambda *r: spark.createDataFrame(list(r), "k long, v string, _part int")
    now = lambda: sorted(map(tuple, store.read_current(spark, f"{scratch}/t").collect()))
    table.change(rows((1, "a", 1), (2, "b", 2), (3, "c", None)), update_id=4)
    files = set(store.read_current(spark, f"{scratch}/t").inputFiles())
    before = table.read(spark)
    with pytest.raises(store.ValidationError):
        table.change(rows((9, "z", 1)), whole=True, checks=lambda df: ["refused"] if df.count() == 1 else [])
    assert now() == [(1, "a"), (2, "b"), (3, "c")]
    # Partition 2 moves to 5; partition 1 gains a row; the others keep their files.
    table.change(rows((2, "B", 5), (4, "d", 1)), replaced=rows((0, "", 2)).select("_part"), update_id=5)
    assert now() == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]
    assert len(files & set(store.read_current(spark, f"{scratch}/t").inputFiles())) == 2
    assert sorted(r.k for r in before.collect()) == [1, 2, 3], "an open reader keeps its version"
    assert table.applied(spark, 5) and not table.applied(spark, 6)
    table.change(rows(), whole=True)
    assert table.read(spark, rows().schema).count() == 0 and table.applied(spark, 5)
