"""Team-name canonicalisation against the alias list."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import strip_space


class TeamNames:
    """Canonicalises team columns: strip Unicode white space at both ends, then
    replace an exact (case-sensitive) alias by its canonical name.

    The alias list is joined once per column, whatever its length.  Spark broadcasts
    it while its size allows; adaptive execution splits a team that fills a partition.
    An alias listed twice takes the smaller name.
    """

    def __init__(self, aliases: DataFrame | None):
        self.aliases = None if aliases is None else (
            aliases.groupBy(F.col("alias").alias("_alias")).agg(F.min("canonical").alias("_canonical")))

    def apply(self, df: DataFrame, columns: Iterable[str]) -> DataFrame:
        columns = list(columns)
        out = df.withColumns({c: strip_space(c) for c in columns})
        if self.aliases is None:
            return out
        for c in columns:
            out = (out.join(self.aliases, F.col(c) == F.col("_alias"), "left")
                   .withColumn(c, F.coalesce("_canonical", c)).drop("_alias", "_canonical"))
        return out
