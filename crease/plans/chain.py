"""The lazy chain from raw inputs to published tables, shared by the jobs.

``Chain`` opens the raw tables of one run and exposes each intermediate result
(match index, cleaned sheets, linked sheets, published matches, cleaned and
published ball rows) as a lazily built DataFrame.  Nothing runs until a job
acts on a result, and Catalyst prunes every column a job does not use down to
the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crease.operators import cleaning, linking, match_index, publish
from crease.operators.teams import TeamNames
from crease.sources.tables import RawInputs


class Chain:
    """Intermediate tables of one run over the raw tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str | None = None, inputs: RawInputs | None = None):
        self.spark = spark
        self.inputs = inputs if inputs is not None else RawInputs.read(spark, folder)

    @cached_property
    def teams(self) -> TeamNames:
        return TeamNames(self.inputs.team_aliases)

    @cached_property
    def match_index(self) -> DataFrame:
        return match_index.build_match_index(self.inputs.info_files, self.teams)

    @cached_property
    def info_file_rejects(self) -> DataFrame:
        return match_index.info_file_rejects(self.inputs.info_files, self.teams)

    @cached_property
    def clean_matches(self) -> DataFrame:
        return cleaning.clean_matches(self.inputs.raw_matches, self.teams)

    @cached_property
    def match_sheet_rejects(self) -> DataFrame:
        return cleaning.match_sheet_rejects(self.inputs.raw_matches, self.teams)

    @cached_property
    def linked(self) -> DataFrame:
        return linking.link_match_ids(self.clean_matches, self.match_index)

    @cached_property
    def matches(self) -> DataFrame:
        """The published matches table."""
        return publish.publish_matches(self.linked.drop("gap"))

    @cached_property
    def quarantined_matches(self) -> DataFrame:
        return publish.quarantined_matches(self.linked.drop("gap"))

    @cached_property
    def clean_deliveries(self) -> DataFrame:
        return cleaning.clean_deliveries(self.inputs.raw_deliveries, self.teams)

    @cached_property
    def clean_deliveries_with_ball(self) -> DataFrame:
        """Cleaned ball rows that also carry the unconverted ``ball_value``."""
        return cleaning.clean_delivery_rows(
            cleaning.latest_shard_copies(self.inputs.raw_deliveries), self.teams, raw_ball=True)

    @cached_property
    def deliveries(self) -> DataFrame:
        """Published ball rows (without the surrogate id, which only the
        published table itself needs)."""
        return publish.published_ball_rows(self.clean_deliveries, self.matches)

    @cached_property
    def training_rows(self) -> DataFrame:
        from crease.operators import features
        return features.training_rows(self.linked)
