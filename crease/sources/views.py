"""SQL access: register the published tables as views for ``spark.sql``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.sources import store

def register_tables(spark: SparkSession, matches: DataFrame, deliveries: DataFrame,
                    prefix: str = "") -> None:
    """Expose the two tables to SQL as ``<prefix>matches`` and ``<prefix>deliveries``."""
    matches.createOrReplaceTempView(f"{prefix}matches")
    deliveries.createOrReplaceTempView(f"{prefix}deliveries")


def register_stored_tables(spark: SparkSession, root: str, prefix: str = "") -> None:
    """Expose the current versions of tables written by ``load_tables`` under ``root``."""
    root = root.rstrip("/")
    register_tables(spark, store.read_current(spark, f"{root}/matches"),
                    store.read_current(spark, f"{root}/deliveries"), prefix)
