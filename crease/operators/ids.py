"""Dense surrogate ids 1..n in a total order, computed without a global window.

A window with no partition key would sort every row in one task.  Instead the
rows are range-partitioned on the full ordering (so even one heavy match is
split across tasks), sorted within each partition and stored once with the
partition of every row and its position in it.  The per-partition row counts (one number per partition, a
size fixed by the partition count) give each partition's starting offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.sources import store


def dense_ids(df: DataFrame, order: list[str], id_col: str = "id",
              partitions: int | None = None) -> DataFrame:
    """``df`` with ``id_col`` = 1..n following ``order`` ascending (nulls first).

    Equal rows take consecutive ids.  Eagerly materialises the placed rows once.
    Range partitioning samples its input before it shuffles it, so ``df`` is read
    twice: give one that comes from stored tables.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in order]
    placed = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    placed = store.keep(placed)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per partition: a size bounded by the partition count.
    offsets = F.broadcast(offsets.fillna({"_offset": 0}))
    within = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (placed.join(offsets, "_part")
            .withColumn(id_col, F.col("_offset") + within + F.lit(1))
            .select(id_col, *df.columns))
