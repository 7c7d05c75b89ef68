"""Code books, the exact split, fixture rules and the head-to-head rule."""

from __future__ import annotations

import pytest

from crease.operators import features


def test_split_quotas_use_largest_remainders():
    assert features.split_quotas({"a": 10, "b": 6, "c": 5}) == {"a": 2, "b": 2, "c": 1}
    # Equal remainders: the smaller name in binary order wins the spare place.
    assert features.split_quotas({"a": 7, "B": 7, "C": 6}) == {"B": 2, "a": 1, "C": 1}
    with pytest.raises(features.SplitError):
        features.split_quotas({"a": 10, "b": 1})
    with pytest.raises(features.SplitError):
        features.split_quotas({"a": 2, "b": 2, "c": 2})


def test_stratified_split_meets_every_quota(spark):
    rows = [(f"t{i % 7}", f"t{(i + 1) % 7}", f"v{i % 5}", "t0", "bat", f"t{i % 3}") for i in range(400)]
    rows += rows[:40]  # repeated rows are kept and split like any other
    df = spark.createDataFrame(rows, "team1 string, team2 string, venue string, toss_winner string, "
                                     "toss_decision string, winner string")
    split = features.stratified_split(df, bucket_bits=3)
    sizes = {r.winner: (r.rows, r.test_rows) for r in features.split_sizes(split).collect()}
    quota = features.split_quotas({w: n for w, (n, _) in sizes.items()})
    assert {w: t for w, (_, t) in sizes.items()} == quota
    again = features.stratified_split(df, bucket_bits=5)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_code_books_are_sorted_and_shared(spark):
    rows = [("b", "a", "v2", "b", "field", "a"), ("c", "b", "v1", "c", "bat", "c")]
    df = spark.createDataFrame(rows, "team1 string, team2 string, venue string, toss_winner string, "
                                     "toss_decision string, winner string")
    vocab = features.fit_vocabularies(df)
    assert sorted(map(tuple, vocab.collect())) == [
        ("team", "a", 0), ("team", "b", 1), ("team", "c", 2), ("toss_decision", "bat", 0), ("toss_decision", "field", 1),
        ("venue", "v1", 0), ("venue", "v2", 1)]
    enc = features.encode_features(df, vocab).orderBy("team1").collect()
    assert [(r.team1_code, r.team2_code, r.venue_code, r.toss_winner_code, r.toss_decision_code, r.label)
            for r in enc] == [(1, 0, 1, 1, 1, 0), (2, 1, 0, 2, 0, 2)]


def test_fixture_rules_apply_in_order(spark):
    vocab = spark.createDataFrame([("team", "A", 0), ("team", "B", 1), ("venue", "V", 0)],
                                  "domain string, value string, code int")
    fixtures = spark.createDataFrame([
        (1, "A", "B", "V", "A", "bat"), (2, "A", "A", "V", "A", "bat"), (3, "A", "C", "V", "A", "bat"),
        (4, "A", "B", "V", "C", "bat"), (5, "A", "B", "W", "A", "bat"), (6, "A", "B", "V", "A", "Bowl"),
        (7, None, "B", None, None, None), (8, "A", "B", None, "B", "field"), (9, "A ", "B", "V", "A", "bat"),
    ], "fixture_id long, team1 string, team2 string, venue string, toss_winner string, toss_decision string")
    got = {r.fixture_id: r.reason for r in features.valid_fixtures(fixtures, vocab).collect()}
    assert got == {1: None, 2: "same_team", 3: "unknown_team", 4: "toss_winner_not_playing",
                   5: "unknown_venue", 6: "bad_decision", 7: "unknown_team", 8: "unknown_venue",
                   9: "unknown_team"}
