"""Removal of long byte strings that occur more than once in a corpus.

A fingerprint decides which parts of texts can hold equal strings: of all short
grams in a window of the wanted length, the one with the smallest hash.  Windows
in a row with the same fingerprint form a fragment.  Equal windows have equal
fingerprints, so a fragment need only be compared with those of its own.  Equal
fragments are settled by counting; the others are compared in shards, each with a
suffix array and its common prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm import flat
from crease.llm.suffix_array import Prefixes, neighbour_prefixes, suffix_array

LENGTH = 400
SHARD_BYTES = 1 << 21
# Groups with more different fragments than this are settled by counting windows.
FRAGMENTS_PER_SHARD = 4000


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every run of ``width`` values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def fragments(chunk: flat.Chunk, length: int) -> tuple[np.ndarray, ...]:
    """Text, start in the text, number of windows, fingerprint and content hash of
    every fragment of a chunk."""
    data, offsets, gram = chunk.data, chunk.offsets, max(length // 4, 1)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    spans = Prefixes(data.astype(np.int64) + 1)
    grams = flat.scramble(spans.hashes(np.arange(len(data) - gram + 1), gram))
    # The position breaks ties, so that a window has one fingerprint, its leftmost.
    low = np.uint64(0xFFFFFFFF)
    least = _sliding_least(grams & ~low | np.arange(len(grams), dtype=np.uint64), length - gram + 1) & low
    texts = np.repeat(np.arange(len(chunk)), np.diff(offsets))[:len(least)]
    valid = np.arange(len(least)) + length <= offsets[1:][texts]
    fresh = np.append(True, (least[1:] != least[:-1]) | (texts[1:] != texts[:-1]))
    starts = np.flatnonzero(fresh & valid)
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    windows = np.add.reduceat(valid.astype(np.int64), starts)
    content = flat.scramble(spans.hashes(starts, windows + length - 1) + windows.astype(np.uint64))
    return texts[starts], starts - offsets[texts[starts]], windows, grams[least[starts]].view(np.int64), content.view(np.int64)


def repeated_windows(contents: flat.Chunk, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that also occur elsewhere in the shard: the fragment, and the
    first and last start in it."""
    n = np.diff(contents.offsets)
    at = np.arange(len(contents.data)) + np.repeat(np.arange(len(n)), n)
    text = np.zeros(len(contents.data) + len(n), np.int64)
    text[at] = contents.data.astype(np.int64) + 1
    order = suffix_array(text)
    common = neighbour_prefixes(text, order)
    common[order[:-1]] = np.maximum(common[order[:-1]], common[order[1:]])
    # A common prefix may run over a fragment's end; such a start is no window.
    left = np.repeat(contents.offsets[1:], n) - np.arange(len(contents.data))
    found = (common[at] >= length) & (left >= length)
    owner = np.repeat(np.arange(len(n)), n)
    edge = np.append(True, owner[1:] != owner[:-1]) if len(owner) else np.zeros(0, bool)
    first = np.flatnonzero(found & (edge | ~np.append(False, found[:-1])))
    last = np.flatnonzero(found & (np.append(edge[1:], True) | ~np.append(found[1:], False)))
    return owner[first], first - contents.offsets[owner[first]], last - contents.offsets[owner[first]]


def _compare(rows: pa.RecordBatch, length: int) -> pa.RecordBatch:
    spans = []
    (contents,) = flat.chunks(rows.column(5), 1 << 62)
    fragment, first, last = repeated_windows(contents, length)
    once = rows.column(4).to_numpy()[fragment] == 1
    fragment, first, last = fragment[once], first[once], last[once]
    start = rows.column(2).to_numpy()[fragment]
    spans = [rows.column(1).to_numpy()[fragment], start + first, start + last + length]
    return pa.RecordBatch.from_arrays([pa.array(s.astype(np.int64)) for s in spans], names=["text_id", "start", "end"])


def remove_repeats(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                   shard_fragments: int = FRAGMENTS_PER_SHARD) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts at
    another place of the corpus, in the same text or another.

    Strings are judged on the texts as given, so all copies go, and overlapping
    places count.  Returns for every row the key, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes; a cut can
    fall inside a character.  Null texts count as empty.  Repeated rows count as
    copies.  Intermediate tables go to ``folder``, which must not exist.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for chunk in flat.chunks(batch.column(1)):
                texts, *rest = fragments(chunk, length)
                yield pa.RecordBatch.from_arrays([pa.array(ids[chunk.first + texts]), *map(pa.array, rest)],
                                                 names=["text_id", "start", "windows", "fingerprint", "content"])

    long_texts = docs.where(F.octet_length("text") >= length)
    (long_texts.select("text_id", "text").mapInArrow(cut, "text_id long, start long, windows long, fingerprint long, content long")
     .write.parquet(f"{folder}/fragments"))
    found = spark.read.parquet(f"{folder}/fragments")

    groups = found.groupBy("fingerprint").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
    shared = groups.where("n > 1").select("fingerprint", (F.col("low") != F.col("high")).alias("differ"))
    # Equal fragments become one row before the join, so a common one stays small.
    counted = found.groupBy("fingerprint", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("text_id", "start", "windows")).alias("one"))
    counted.join(shared, "fingerprint").write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    copies = distinct.where("n > 1").select("fingerprint", "content")
    spans = (found.join(copies, ["fingerprint", "content"])
             .select("text_id", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("end")))

    differing = distinct.where("differ")
    sizes = differing.groupBy("fingerprint").agg((F.count("*") > shard_fragments).alias("large"))
    wanted = (differing.join(sizes, "fingerprint").select("one.text_id", F.struct("fingerprint", "one.start", "one.windows", "n", "large").alias("part"))
              .groupBy("text_id").agg(F.collect_list("part").alias("parts")))
    sources = (long_texts.select("text_id", F.col("text").cast("binary").alias("text")).join(wanted, "text_id").dropDuplicates(["text_id"])
               .select("text_id", "text", F.explode("parts").alias("part")))
    (sources.select("part.fingerprint", "text_id", "part.start", "part.windows", "part.n",
                    F.expr(f"substring(text, int(part.start) + 1, int(part.windows) + {length - 1})").alias("bytes"), "part.large")
     .write.partitionBy("large").parquet(f"{folder}/differing"))
    kind = "fingerprint long, text_id long, start long, windows long, n long, bytes binary, large boolean"
    differing = spark.read.schema(kind).parquet(f"{folder}/differing")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            prints = batch.column(0).to_numpy()
            total = np.concatenate(([0], np.cumsum(pa.compute.binary_length(batch.column(5)).to_numpy(zero_copy_only=False))))
            edges = np.flatnonzero(prints[1:] != prints[:-1]) + 1
            if held and len(prints) and held[-1].column(0)[-1].as_py() != prints[0]:
                edges = np.append(0, edges)
            size, at = sum(b.nbytes for b in held), 0
            for edge in edges:
                if size + total[edge] - total[at] >= SHARD_BYTES:
                    held.append(batch.slice(at, edge - at))
                    yield _compare(pa.concat_batches(held), length)
                    held, size, at = [], 0, edge
            held.append(batch.slice(at))
        if held:
            yield _compare(pa.concat_batches(held), length)

    spans = spans.union(differing.where("not large").drop("large").repartition("fingerprint").sortWithinPartitions("fingerprint")
                        .mapInArrow(compare, "text_id long, start long, end long"))

    def each_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in flat.chunks(batch.column(5), 1 << 16):
                rows = batch.slice(chunk.first, len(chunk))
                windows, start, ids, n = (rows.column(k).to_numpy() for k in (3, 2, 1, 4))
                at = flat.ragged(chunk.offsets[:-1], windows)
                owner = np.repeat(np.arange(len(chunk)), windows)
                content = flat.scramble(Prefixes(chunk.data.astype(np.int64) + 1).hashes(at, length))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(content.view(np.int64)), pa.array(ids[owner]), pa.array(start[owner] + at - chunk.offsets[owner]), pa.array(n[owner])],
                    names=["content", "text_id", "start", "n"])

    windows = differing.where("large").drop("large").mapInArrow(each_window, "content long, text_id long, start long, n long")
    again = windows.groupBy("content").agg(F.sum("n").alias("places")).where("places > 1").select("content")
    spans = spans.union(windows.where("n = 1").join(again, "content").select("text_id", "start", F.col("start") + length))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in flat.chunks(batch.column(1)):
                rows = batch.slice(chunk.first, len(chunk))
                lists = rows.column(2)
                parts = lists.flatten()
                owner = np.repeat(np.arange(len(chunk)), pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
                change = np.zeros(len(chunk.data) + 1, np.int64)
                np.add.at(change, chunk.offsets[owner] + parts.field(0).to_numpy(zero_copy_only=False), 1)
                np.subtract.at(change, chunk.offsets[owner] + parts.field(1).to_numpy(zero_copy_only=False), 1)
                gone = np.cumsum(change[:-1]) > 0
                edge = np.zeros(len(chunk.data) + 1, bool)
                edge[chunk.offsets] = True
                first = gone & (edge[:-1] | ~np.append(False, gone[:-1]))[:len(gone)]
                removed, runs = (np.diff(np.concatenate(([0], np.cumsum(x)))[chunk.offsets]) for x in (gone, first))
                n = np.diff(chunk.offsets)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(n), pa.array(removed), pa.array(runs),
                     flat.binary_array(chunk.data[~gone], np.concatenate(([0], np.cumsum(n - removed))))],
                    names=["key", "n_bytes", "n_removed", "n_spans", "kept"])

    of_text = spans.groupBy("text_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    key_type = docs.schema["key"].dataType.simpleString()
    return (docs.join(of_text, "text_id", "left").select("key", "text", "spans")
            .mapInArrow(remove, f"key {key_type}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("key", key))
