"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node of each linked node's component: columns node, component.

    ``links`` has two columns of longs; direction, repeats and loops don't matter.
    Nodes without links are not returned.  Each step points nodes at the smallest
    node near them, first the larger neighbours and then the smaller ones, until
    every component is a star; the number of steps grows with the logarithm of its
    size.  The links of each step are written to ``folder``.
    """
    spark = links.sparkSession
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    before, step = None, 0
    while True:
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        links = (both.join(least, "node").where(F.col("to") > F.col("node"))
                 .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        least = links.groupBy("node").agg(F.min("to").alias("least"))
        links = (links.join(least, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to"))
                 .where(F.col("node") != F.col("to")).distinct())
        links.write.parquet(f"{folder}/step={step}")
        links = spark.read.parquet(f"{folder}/step={step}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select("node", F.col("to").alias("component"))
        before, step = now, step + 1
