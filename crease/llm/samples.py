"""Bounded samples of texts for training models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def texts_by_hash(texts: DataFrame, wanted: Column, n: int) -> list[str]:
    """The ``n`` different texts with the smallest hashes among those that meet ``wanted``.

    The same texts always give the same sample, however often each comes up.  About
    how many different texts there are sets a limit for the hashes, so that some
    ``2 * n`` texts are moved, whatever the size of the input.
    """
    key = F.xxhash64("text")
    different = texts.select(F.approx_count_distinct(F.when(wanted, key))).first()[0]
    limit = int(min(1, 2 * n / max(different, 1)) * (2**64 - 1)) - 2**63
    few = texts.where(key <= min(limit, 2**63 - 1)).where(wanted).distinct()
    return [r["text"] for r in few.orderBy(key, "text").limit(n).collect()]
