"""The match index, maintained as feed info files arrive.

Info files arrive as rows of (file_name, content) in landed Parquet files.
Each micro-batch parses only its own files and appends the kept index rows
and the rejects to two tables, each in the batch's own ``batch_id`` partition;
a replayed batch is applied once, so restarts never duplicate
rows and old files are never re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.operators.match_index import parse_info_files
from crease.operators.teams import TeamNames
from crease.sources import store

INFO_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                            T.StructField("content", T.StringType())])
INDEX_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()), T.StructField("index_date", T.DateType()),
    T.StructField("team_lo", T.StringType()), T.StructField("team_hi", T.StringType()),
    T.StructField("batch_id", T.LongType())])
REJECT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("batch_id", T.LongType())])


class IndexAppender:
    """``foreachBatch`` handler appending a batch's index rows and rejects."""

    def __init__(self, index_table: str, rejects_table: str, aliases: DataFrame | None):
        self.index_table = index_table
        self.rejects_table = rejects_table
        self.aliases = aliases

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_info_files(batch, TeamNames(self.aliases)).withColumn(
            "batch_id", F.lit(batch_id).cast("long")).persist()
        kept = parsed.filter(F.col("reason").isNull()).select(*INDEX_SCHEMA.fieldNames())
        rejects = parsed.filter(F.col("reason").isNotNull()).select(*REJECT_SCHEMA.fieldNames())
        for df, table in ((kept, self.index_table), (rejects, self.rejects_table)):
            table = store.PartitionedTable(table, ["batch_id"])
            if not table.applied(batch.sparkSession, batch_id):
                table.change(df, update_id=batch_id)
        parsed.unpersist()


def start_index_stream(spark: SparkSession, landing: str, index_table: str, rejects_table: str,
                       checkpoint: str, aliases: DataFrame | None,
                       files_per_batch: int | None = None, available_now: bool = True):
    """Start maintaining the index from info files landing under ``landing``."""
    reader = spark.readStream.schema(INFO_SCHEMA).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.load(landing).writeStream
              .foreachBatch(IndexAppender(index_table, rejects_table, aliases))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_index(spark: SparkSession, index_table: str) -> DataFrame:
    """The maintained index (match_id, index_date, team_lo, team_hi)."""
    return store.PartitionedTable(index_table, ["batch_id"]).read(spark, INDEX_SCHEMA).drop("batch_id")


def read_rejects(spark: SparkSession, rejects_table: str) -> DataFrame:
    """The info files the maintained index left out, with their reasons."""
    return store.PartitionedTable(rejects_table, ["batch_id"]).read(spark, REJECT_SCHEMA).drop("batch_id")
