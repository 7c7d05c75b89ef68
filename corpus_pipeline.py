"""A corpus of documents made ready for training, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
their columns; the last one returns token ids.  ``run`` writes what each stage
returns and reads it back as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import bpe, decontaminate, jaccard_join, personal_data, quality
from crease.llm.queries import scratch, vocabulary

# Documents are near copies if their runs of five words have a similarity of 80 %.
NEAR_COPY_WORDS = 5
NEAR_COPY_PERCENT = 80


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return quality.score_quality(docs).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows repeated with the same id and text count once.  Rows without an id stay.
    """
    groups = jaccard_join.near_copies(docs, scratch(spark, "near-copies"), size=NEAR_COPY_WORDS, percent=NEAR_COPY_PERCENT)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(first, "doc_id", "left_semi").withColumn("__text", F.xxhash64("text"))
    return named.dropDuplicates(["doc_id", "__text"]).select(docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage.  Rows without an id stay."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return docs.join(decontaminate.find_leaks(docs, benchmark, scratch(spark, "leaks")), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of personal data, such as [EMAIL], in place of each span."""
    return personal_data.mask(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    return (bpe.encode_texts(docs, vocabulary("byte_bpe_50k.json"))
            .select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs, written = spark.read.parquet(f"{folder}/documents.parquet"), scratch(spark, "pipeline")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/step={step}")
        docs = spark.read.parquet(f"{written}/step={step}")
    return docs
