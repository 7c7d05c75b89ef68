"""Read the raw inputs of a run from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawInputs:
    """The raw inputs of one run.

    ``raw_matches`` is the match-sheet export, ``info_files`` holds one row per
    feed info file (``file_name``, ``content``), ``raw_deliveries`` the feed's
    ball rows with their shard name and arrival time, ``fixtures`` the scoring
    requests and ``team_aliases`` the old-to-current team spellings.
    """

    raw_matches: DataFrame
    info_files: DataFrame
    raw_deliveries: DataFrame
    fixtures: DataFrame
    team_aliases: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "RawInputs":
        """Lazily open every raw table in ``folder``; nothing is scanned yet."""
        return cls(
            raw_matches=read_table(spark, folder, "raw_matches"),
            info_files=read_table(spark, folder, "info_files"),
            raw_deliveries=read_table(spark, folder, "raw_deliveries"),
            fixtures=read_table(spark, folder, "fixtures"),
            team_aliases=read_table(spark, folder, "team_aliases"),
        )
