"""Ranked search, vector clusters and the trained quality score."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
from pyarrow import parquet
from pyspark.sql import functions as F

from crease.llm import centroids, k2_treap, quality_model, ranked_search


def test_best_columns_equal_full_sums():
    rng = np.random.default_rng(1)
    for trial in range(200):
        height, width = rng.integers(1, 60, 2)
        places = rng.choice(height * width, rng.integers(1, height * width + 1), replace=False)
        row, column = places // width, places % width
        # Small values give many ties.
        value = rng.integers(1, 8 if trial % 2 else 10**6, len(places))
        table = np.zeros((height, width), np.int64)
        table[row, column] = value
        rows = np.unique(rng.integers(0, height, 5))
        weights, count = rng.integers(0, 5, len(rows)), int(rng.integers(1, 12))
        sums = (table[rows] * weights[:, None]).sum(axis=0)
        last = np.sort(sums[sums > 0])[::-1][:count][-1:]
        want = {(c, s) for c, s in enumerate(sums.tolist()) if len(last) and s >= last[0]}
        found = k2_treap.best_columns(k2_treap.build(row, column, value), rows, weights, count)
        assert {*zip(*(f.tolist() for f in found))} == want


def ranking(texts, query, count):
    """Scores of all documents, term by term."""
    lower = {c: c + 32 for c in range(65, 91)}
    terms = lambda text: re.findall(r"(?:[0-9A-Za-z]|[^\x00-\x7F])+", (text or "").translate(lower))
    counts = {key: Counter(terms(text)) for key, text in texts}
    documents, total = sum(1 for c in counts.values() if c), sum(c.total() for c in counts.values())
    scores = Counter()
    for term in {*terms(query)}:
        holders = [key for key, c in counts.items() if term in c]
        for key in holders:
            times, size = counts[key][term], 10 + 90 * counts[key].total() * documents // total
            weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * len(holders) + 1)))
            scores[key] += weight * (10**9 * times // (1000 * times + 8 * size))
    best = sorted((-s, key) for key, s in scores.items() if s > 0)[:count]
    return [(rank, key, -s) for rank, (s, key) in enumerate(best, 1)]


def test_every_grid_of_the_index_can_be_read_alone(spark, scratch, monkeypatch):
    monkeypatch.setattr(ranked_search, "GRID_TERMS", 10)
    docs = spark.createDataFrame([(k, "one two three four five") for k in range(8)], "doc_id long, text string").coalesce(1)
    ranked_search.build_index(docs, f"{scratch}/index")
    groups = [parquet.ParquetFile(f).metadata for f in Path(scratch, "index").glob("*.parquet")]
    assert [m.row_group(k).num_rows for m in groups for k in range(m.num_row_groups)] == [1] * sum(m.num_rows for m in groups)
    assert sum(m.num_rows for m in groups) >= 1


def test_search_equals_scoring_every_document(spark, scratch, monkeypatch):
    # Small grids, so that several of them are merged.
    monkeypatch.setattr(ranked_search, "GRID_TERMS", 300)
    rng = random.Random(4)
    words = [f"W{k}" for k in range(60)] + ["été", "straße", "ÉTÉ"]
    text = lambda: rng.choice([" ", "-", "\x00"]).join(words[int(rng.paretovariate(0.5)) % len(words)] for _ in range(rng.randrange(1, 40)))
    rows = [(k, text()) for k in range(150)]
    rows += [(200, rows[0][1]), (201, rows[0][1].lower()), (202, None), (203, ""), (204, " .- ")]
    queries = [(k, text()) for k in range(12)] + [(50, None), (51, ""), (52, "unknown"), (53, "été été W1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("top", F.lit(1))
    index = ranked_search.build_index(docs, f"{scratch}/index")
    found = ranked_search.search(index, spark.createDataFrame(queries, "item_id long, text string"), count=5).collect()
    assert sorted(tuple(r) for r in found) == sorted((key, *r) for key, q in queries for r in ranking(rows, q, 5))


def test_search_in_an_empty_table_finds_nothing(spark, scratch):
    index = ranked_search.build_index(spark.createDataFrame([(1, None)], "doc_id long, text string"), f"{scratch}/index")
    assert ranked_search.search(index, spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0


def test_clusters_equal_comparing_every_pair(spark):
    rng = np.random.default_rng(2)
    # Few different values, so that many distances are equal.
    rows = [(k, (rng.integers(-3, 4, 4) / 8).tolist()) for k in range(300)]
    rows += [(300 + k, rows[5][1]) for k in range(100)]
    odd = [(900, None), (901, [1.0, 2.0]), (902, [1.0, None, 0.0, 0.0]), (903, [math.nan, 0.0, 0.0, 0.0]), (904, [math.inf, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("other"))
    found = centroids.assign_clusters(table, size=4, clusters=9, rounds=2).collect()

    points = np.array([np.floor(64 * np.array(v)) for _, v in rows]).astype(int)
    order = sorted(range(len(rows)), key=lambda k: hashlib.sha256(f"1:{rows[k][0]}".encode()).hexdigest())
    means = points[order[:9]]
    for step in range(3):
        apart = ((points[:, None] - means[None]) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        if step < 2:
            means = np.array([points[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else means[c] for c in range(9)])
    near = apart.min(axis=1)
    want = [(rows[k][0], nearest[k], near[k], near[nearest == nearest[k]].sum(), near.sum(),
             hashlib.sha256(",".join(map(str, means[nearest[k]])).encode()).hexdigest()) for k in range(len(rows))]
    assert sorted((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256) for r in found) == want


def test_clusters_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.0, 0.0])], "vec_id long, embedding array<double>")
    assert [r.distance for r in centroids.assign_clusters(table, size=2).collect()] == [0, 0]
    assert centroids.assign_clusters(table.where("vec_id > 2"), size=2).count() == 0


def made_up_texts(n, seed):
    """Texts made up for the test: good prose, and junk in capitals or full of signs."""
    rng = random.Random(seed)
    for k in range(n):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(15, 80))]
        good = k % 3 > 0
        yield k, " ".join(words) if good else " ".join(w.upper() + "!!" if k % 2 else w + "###" for w in words), int(good)


def test_quality_score_tells_held_out_junk(spark):
    schema = "doc_id long, text string, quality int"
    model = quality_model.train_quality_model(spark.createDataFrame([*made_up_texts(300, 1)], schema), "quality")
    held_out = spark.createDataFrame([*made_up_texts(150, 2), (900, None, None), (901, "", None)], schema).withColumn("score", F.lit("old"))
    rows = quality_model.score_texts(held_out, model).collect()
    assert len(rows) == 152 and all(0 <= r.score <= 1 for r in rows)
    right = [(r.score >= 0.5) == (r.quality == 1) for r in rows if r.quality is not None]
    assert sum(right) >= 0.97 * len(right)


def test_pairwise_part_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(3)
    model = quality_model.FactorisationMachine()
    at, value = rng.choice(quality_model.FEATURES, 9, replace=False), rng.normal(size=9)
    pairs = sum(model.factors[at[i]] @ model.factors[at[j]] * value[i] * value[j] for i in range(9) for j in range(i))
    assert np.isclose(model.score(quality_model.Rows(at, value, np.array([0, 9])))[0], 1 / (1 + math.exp(-pairs)))


def test_samples_of_labels_are_bounded_and_repeatable(spark):
    labels = spark.range(5000).withColumnRenamed("id", "doc_id")
    first = {r.doc_id for r in quality_model.sample_of(labels, "doc_id", 500).collect()}
    assert 400 < len(first) < 600 and first == {r.doc_id for r in quality_model.sample_of(labels.repartition(7), "doc_id", 500).collect()}
    assert quality_model.sample_of(labels, "doc_id", 9000).count() == 5000
