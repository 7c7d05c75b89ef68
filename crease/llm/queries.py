"""Jobs over a folder of corpus tables: each applies one operator to a whole
table and returns its result in a compact form (counts and digests)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import (bpe, centroids, decontaminate, html_text, jaccard_join, personal_data, quality, quality_model, ranked_search,
                        repeated_bytes, token_counts, token_files)
from crease.session import checkpoint_dir

TRAINING_LIMIT = 2048


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder for one run's tables in the cluster's shared folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    path = vocabulary("byte_bpe_50k.json")
    ids = bpe.encode_texts(documents(spark, folder), path).drop("text")
    return bpe.decode_ids(ids, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is over the
    length that one training sequence holds."""
    return token_counts.count_tokens(documents(spark, folder), vocabulary("word_bpe_49k.json")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TRAINING_LIMIT).alias("over_limit"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files, read the files back, and
    return where each document starts and a checksum of its ids."""
    files = scratch(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), vocabulary("byte_bpe_50k.json"), files)
    return token_files.read_token_files(spark, files).select("doc_id", "start", "n_tokens", "ids_crc32")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Length and repetition measures of every document, and whether to keep it."""
    return quality.score_quality(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_covered_words", "longest_repeat")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return html_text.main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def span_list(spans: Column) -> Column:
    """Spans as one text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by pattern, and all spans."""
    exact = F.filter("personal_data", lambda s: s["exact"])
    return personal_data.find_personal_data(documents(spark, folder)).select(
        "doc_id", *(count_kind(exact, k) for k in personal_data.KINDS),
        F.sha2(span_list(exact), 256).alias("base_sha256"), span_list(F.col("personal_data")).alias("spans"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_join.near_copies(documents(spark, folder), scratch(spark, "near-copies")).drop("set_id")


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without long strings that occur again."""
    return repeated_bytes.remove_repeats(documents(spark, folder), scratch(spark, "repeats")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage's id."""
    return decontaminate.find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), scratch(spark, "leaks"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document.  Two thirds of the labelled documents may
    be learned from; the others are held out."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "n_chars")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out & F.col("quality").isNotNull()).select("doc_id", "quality")
    labelled = docs.join(F.broadcast(quality_model.sample_of(labels, "doc_id")), "doc_id")
    model = quality_model.train_quality_model(with_size_class(labelled), "quality", metadata=["size_class"])
    return quality_model.score_texts(with_size_class(docs), model, metadata=["size_class"]).select(
        "doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def with_size_class(docs: DataFrame) -> DataFrame:
    """Add the number of binary digits of the recorded length."""
    return docs.withColumn("size_class", F.length(F.bin("n_chars")).cast("string"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = ranked_search.build_index(documents(spark, folder), scratch(spark, "search-index"))
    return ranked_search.search(index, spark.read.parquet(f"{folder}/benchmark.parquet"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding and how closely the clusters fit."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return centroids.assign_clusters(vectors).drop("embedding")
