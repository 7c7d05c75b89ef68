"""Keyed merge of a batch of corrected or new rows into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class RepeatedKeyError(ValueError):
    """The batch carries a key more than once, so the merge would be ambiguous."""


def repeated_keys(batch: DataFrame, key: str) -> DataFrame:
    """Keys of ``batch`` that appear more than once (or are null)."""
    return (batch.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col(key).isNull() | (F.col("rows") > 1)))


def upsert(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``stored`` whose key is absent from ``batch``, plus every batch row.

    A key in the batch replaces the stored row; other stored rows are left as
    they are.  The batch must not repeat a key.  Both sides are shuffled once
    on the key (an anti-join) and the result is a union, so no row is ever
    compared with more than its own key's rows.
    """
    if repeated_keys(batch, key).limit(1).count() > 0:
        raise RepeatedKeyError(f"batch repeats values of {key}")
    columns = stored.columns
    kept = stored.join(batch.select(key), key, "left_anti")
    return kept.select(*columns).unionByName(batch.select(*columns))
