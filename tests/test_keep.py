"""Rows that are computed once and kept."""

from __future__ import annotations

from pyspark.sql import functions as F

from crease.sources import store


def test_kept_rows_are_computed_once_and_stored_by_column(spark):
    kept = store.keep(spark.range(1000).select("id", F.rand().alias("drawn"), F.lit("the same text").alias("text")))
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, kept.collect()))
    assert all(f.endswith(".parquet") for f in kept.inputFiles())
