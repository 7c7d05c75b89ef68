"""Table loads, exports and keyed merges."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crease.operators.merge import RepeatedKeyError, upsert
from crease.plans.chain import Chain
from crease.plans.loading import (
    export_clean_csv, load_raw_files, load_tables, store_matches, upsert_stored_matches)
from crease.sources import store


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_rerun_publishes_the_same_tables_and_never_duplicates(spark, data_root, scratch):
    chain = Chain(spark, os.path.join(data_root, "sf0.001"))
    first = {r.stage: r.rows for r in load_tables(chain, scratch).collect()}
    matches = _rows(store.read_current(spark, f"{scratch}/matches"))
    deliveries = _rows(store.read_current(spark, f"{scratch}/deliveries"))
    second = {r.stage: r.rows for r in load_tables(Chain(spark, os.path.join(data_root, "sf0.001")),
                                                   scratch).collect()}
    assert first == second
    assert _rows(store.read_current(spark, f"{scratch}/matches")) == matches
    assert _rows(store.read_current(spark, f"{scratch}/deliveries")) == deliveries
    assert store.current_version(spark, f"{scratch}/deliveries").endswith("v=000002")
    published = store.read_current(spark, f"{scratch}/deliveries")
    assert published.select("id").distinct().count() == first["deliveries_published"]
    orphans = store.read_current(spark, f"{scratch}/deliveries_quarantine").count()
    assert orphans + first["deliveries_published"] == first["deliveries_clean"]


def test_export_writes_headed_csv_that_reads_back_whole(spark, data_root, scratch):
    chain = Chain(spark, os.path.join(data_root, "sf0.001"))
    got = {r.table: r.rows for r in export_clean_csv(chain, f"{scratch}/export").collect()}
    assert got["matches"] == chain.clean_matches.count()
    linked_ids = chain.linked.select("match_id").filter(F.col("match_id").isNotNull()).distinct()
    assert got["deliveries"] == chain.clean_deliveries.join(linked_ids, "match_id", "left_semi").count()
    parts = [f for _, _, files in os.walk(f"{scratch}/export") for f in files if f.startswith("part-")]
    assert parts and all(f.endswith(".csv.gz") for f in parts)


def test_upsert_replaces_by_key_and_rejects_repeated_keys(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "match_id long, winner string")
    batch = spark.createDataFrame([(2, "B"), (4, "D")], "match_id long, winner string")
    assert _rows(upsert(stored, batch, "match_id")) == [(1, "a"), (2, "B"), (3, "c"), (4, "D")]
    repeated = spark.createDataFrame([(2, "x"), (2, "y")], "match_id long, winner string")
    with pytest.raises(RepeatedKeyError):
        upsert(stored, repeated, "match_id")


def test_upserting_stored_matches_writes_only_the_years_it_touches(spark, data_root, scratch):
    root = f"{scratch}/matches"
    stored = store_matches(Chain(spark, os.path.join(data_root, "sf0.001")).matches, root)
    before, files = stored.collect(), set(stored.inputFiles())
    years = sorted({r.date.year for r in before})
    moved = next(r for r in before if r.date.year == years[0])
    # One match turns out to belong to another year.
    batch = (stored.filter(F.col("match_id") == moved.match_id)
             .withColumn("date", F.make_date(F.lit(years[1]), F.lit(4), F.lit(1))).withColumn("winner", F.lit("X")))
    upsert_stored_matches(batch, root)
    after = store.read_current(spark, root)
    got = {r.match_id: r for r in after.collect()}
    assert (got[moved.match_id].winner, got[moved.match_id].date.year) == ("X", years[1])
    assert {r for r in before if r != moved} == {r for r in got.values() if r.match_id != moved.match_id}
    year_of = lambda file: file.split("_year=")[1][:4]
    assert {year_of(f) for f in files ^ set(after.inputFiles())} == {str(y) for y in years[:2]}
    with pytest.raises(RepeatedKeyError):
        upsert_stored_matches(batch.union(batch), root)


def test_raw_files_load_whatever_their_column_order_and_quoting(spark, scratch):
    # Invented files: two matches, one of them in a shard that cannot be read.
    def write(name, text):
        os.makedirs(os.path.dirname(f"{scratch}/raw/{name}"), exist_ok=True)
        with open(f"{scratch}/raw/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)

    write("matches.csv", 'team2,date,season,team1,"winner",venue\nBees,2020/4/5,2020,Ants,Old Ants ,"Oval, ""Town""\nEnd"\n'
                         "Cats,2020-04-09,2020,Ants,NA,Park\nCats,2020-02-31,2020,Ants,Cats,Park\n")
    for match_id, day, other in ((1, 5, "Bees"), (2, 10, "Cats")):
        write(f"feed/{match_id}_info.csv", f"info,team,Ants\r\ninfo,team,{other}\r\ninfo,date,2020/04/{day:02d}\r\n")
    write("feed/x_info.csv", "info,team,Ants\n")
    write("feed/1.csv", '"runs_off_bat","match_id",ball,innings,extras,batting_team\n4,1,0.1,1,0,Ants\n4,1,0.1,1,0,Ants\n,1,0.2,1,1,Ants\n')
    write("feed/2.csv", "match_id,ball\n2,0.1,too,long\n")
    aliases = spark.createDataFrame([("Old Ants", "Ants")], "alias string, canonical string")
    got = load_raw_files(spark, f"{scratch}/raw", aliases, f"{scratch}/tables")
    assert sorted((r.match_id, str(r.date), r.venue, r.winner, r.balls, r.runs) for r in got.collect()) == [
        (1, "2020-04-05", 'Oval, "Town"\nEnd', "Ants", 3, 8), (2, "2020-04-09", "Park", "No Result", 0, None)]
    side = lambda name: sorted(map(tuple, store.read_current(spark, f"{scratch}/tables/{name}").collect()))
    assert side("shards_skipped") == [("2.csv", "line longer than header")]
    assert side("info_file_rejects") == [("x_info.csv", "bad_name")]
    assert store.read_current(spark, f"{scratch}/tables/match_sheet_rejects").first().reason == "bad_date"
