"""Short lists that large tables are joined with.

Spark can't tell beforehand how short a computed list is, and then shuffles and sorts
the large table for the join.  A list that is computed first can be sent to every
executor instead, and the large table stays where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import checkpoint_dir

# A longer list is shuffled: a match id takes up to about 80 bytes in an executor's memory.
SHORT = 5_000_000


def short_list(rows: DataFrame, short: int = SHORT) -> DataFrame:
    """``rows``, computed once and stored; joins broadcast them if there are at most ``short``."""
    checkpoint_dir(rows.sparkSession)
    stored = rows.checkpoint()
    return F.broadcast(stored) if stored.count() <= short else stored
