"""Files of token ids under one canonical Huffman code.

A file set holds a code table and one row per text.  A row has the text's ids
as a bit string, and the bit offset of every 256th id, so that each block of 256
ids can be decoded on its own.  Frequent ids get short codes; no code is longer
than ``MAX_BITS``, so that one table look-up decodes an id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm import flat
from crease.llm.bpe import codec

MAX_BITS = 18
BLOCK = 256


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Lengths of an optimal prefix code with no code over ``limit`` bits
    (package-merge).  Ids that never occur have length 0."""
    seen = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(seen) > 1 << limit:
        raise ValueError(f"{len(seen)} ids don't fit into codes of {limit} bits")
    if len(seen) < 2:
        lengths[seen] = 1
        return lengths
    order = seen[np.argsort(counts[seen], kind="stable")]
    weights = counts[order].astype(np.int64)
    levels, row = [], weights
    is_leaf = np.ones(len(weights), bool)
    for _ in range(limit):
        levels.append(is_leaf)
        paired = row[:len(row) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate((weights, paired))
        rank = np.argsort(both, kind="stable")
        row, is_leaf = both[rank], rank < len(weights)
    take = 2 * len(weights) - 2
    for is_leaf in reversed(levels):
        leaves = int(is_leaf[:take].sum())
        lengths[order[:leaves]] += 1
        take = 2 * (take - leaves)
    return lengths


class HuffmanCode:
    """The canonical code of given lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        slots = np.int64(1) << (MAX_BITS - self.lengths[order])
        first = np.cumsum(slots) - slots
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (first >> (MAX_BITS - self.lengths[order])).astype(np.uint64)
        self.table = np.repeat(order, slots).astype(np.int32)
        self.table = np.concatenate((self.table, np.zeros((1 << MAX_BITS) - len(self.table), np.int32)))

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all texts, their byte offsets, and each id's bit offset in its
        text.  Every text starts on a new 32-bit word."""
        lengths = self.lengths[ids]
        total = np.concatenate(([0], np.cumsum(lengths)))
        bounds = np.concatenate(([0], np.cumsum(counts)))
        bits = np.diff(total[bounds])
        words = np.concatenate(([0], np.cumsum((bits + 31) // 32)))
        within = total[:-1] - np.repeat(total[bounds[:-1]], counts)
        at = within + np.repeat(32 * words[:-1], counts)
        out = np.zeros(int(words[-1]) + 1, np.uint64)
        if len(ids):
            shifted = self.codes[ids] << (64 - lengths - (at & 31)).astype(np.uint64)
            word = at >> 5
            begin = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            out[word[begin]] = np.add.reduceat(shifted >> np.uint64(32), begin)
            low = shifted & np.uint64(0xFFFFFFFF)
            over = np.flatnonzero(low)
            out[word[over] + 1] |= low[over]
        return out[:-1].astype(">u4").view(np.uint8), 4 * words, within

    def decode(self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of all blocks laid end to end.  A block has ``counts`` ids and its
        first bit at ``starts``; step by step, all blocks give their next id."""
        padded = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint32)
        window = padded[:-3] << np.uint32(24) | padded[1:-2] << np.uint32(16) | padded[2:-1] << np.uint32(8) | padded[3:]
        first = np.cumsum(counts) - counts
        out = np.zeros(int(counts.sum()), np.int32)
        order = np.argsort(-counts, kind="stable")
        at, to = starts[order].astype(np.int64), first[order]
        live = np.searchsorted(-counts[order], -np.arange(int(counts.max(initial=0))), "left")
        for step, n in enumerate(live):
            here = at[:n]
            found = self.table[(window[here >> 3] << (here & 7).astype(np.uint32)) >> np.uint32(32 - MAX_BITS)]
            out[to[:n] + step] = found
            at[:n] += self.lengths[found]
        return out


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, key: str = "doc_id",
                      text: str = "text", end_id: int = 0) -> None:
    """Encode every text, append ``end_id``, and write all ids in ascending order
    of ``key`` as a file set in ``folder``, which must not exist.

    A null or empty text has the end id only.  Rows without a key come first;
    rows with equal keys each keep their ids, in the order of their texts.  Other
    columns are not written.  An empty table gives an empty file set.
    """
    spark = docs.sparkSession
    ordered = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", "text"))

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, begin = TaskContext.get().partitionId(), 0
        for batch in batches:
            for chunk in flat.chunks(batch.column(1)):
                ids, counts = codec(tokenizer).encode(chunk)
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                counts += 1
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(chunk.first, len(chunk)),
                    pa.array(np.full(len(chunk), part, np.int32)), pa.array(begin + ends - counts), pa.array(counts),
                    flat.binary_array(ids.view(np.uint8), 4 * np.concatenate(([0], ends)))],
                    names=["key", "part", "start_in_part", "n_tokens", "ids"])
                begin += int(ends[-1])

    kind = docs.schema[key].dataType.simpleString()
    (ordered.mapInArrow(to_ids, f"key {kind}, part int, start_in_part long, n_tokens long, ids binary")
     .write.option("compression", "zstd").parquet(f"{folder}/ids"))
    table = spark.read.parquet(f"{folder}/ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for chunk in flat.chunks(batch.column(0)):
                found = np.bincount(chunk.data.view("<u4"))
                if len(found) > len(total):
                    found, total = total, found
                total[:len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])

    # One row per id of the vocabulary, however many texts there are.
    found = (table.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["id"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    lengths = code_lengths(counts)
    (spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{folder}/code"))

    def to_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for batch in batches:
            for chunk in flat.chunks(batch.column(4)):
                n = np.diff(chunk.offsets) // 4
                data, offsets, at = code.encode(chunk.data.view("<u4"), n)
                blocks = (n + BLOCK - 1) // BLOCK
                step = np.arange(int(blocks.sum())) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                marks = at[np.repeat(np.cumsum(n) - n, blocks) + BLOCK * step].astype("<u4")
                rows = batch.slice(chunk.first, len(chunk))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:4],
                     flat.binary_array(marks.view(np.uint8), 4 * np.concatenate(([0], np.cumsum(blocks)))),
                     flat.binary_array(data, offsets)],
                    names=["key", "part", "start_in_part", "n_tokens", "checkpoints", "bits"])

    (table.mapInArrow(to_bits, f"key {kind}, part int, start_in_part long, n_tokens long, checkpoints binary, bits binary")
     .write.option("compression", "none").parquet(f"{folder}/bits"))


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Read a file set back: the key, ``start`` (ids of all rows before it),
    ``n_tokens``, ``ids`` (little-endian unsigned 32-bit) and ``ids_crc32``."""
    lengths = np.frombuffer(spark.read.parquet(f"{folder}/code").first()["lengths"], np.uint8)
    rows = spark.read.parquet(f"{folder}/bits")

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for batch in batches:
            for chunk in flat.chunks(batch.column(5)):
                part = batch.slice(chunk.first, len(chunk))
                marks = next(flat.chunks(part.column(4), 1 << 62))
                n = part.column(3).to_numpy()
                blocks = np.diff(marks.offsets) // 4
                last = np.cumsum(blocks) - 1
                sizes = np.full(int(blocks.sum()), BLOCK, np.int64)
                sizes[last] = n - BLOCK * (blocks - 1)
                starts = marks.data.view("<u4").astype(np.int64) + np.repeat(8 * chunk.offsets[:-1], blocks)
                data = code.decode(chunk.data, starts, sizes).astype("<u4").view(np.uint8)
                offsets = 4 * np.concatenate(([0], np.cumsum(n)))
                crc = [zlib.crc32(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:4], pa.array(crc, pa.int64()), flat.binary_array(data, offsets)],
                    names=["key", "part", "start_in_part", "n_tokens", "ids_crc32", "ids"])

    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(to_ids, f"key {kind}, part int, start_in_part long, n_tokens long, ids_crc32 long, ids binary")
    # One row per file part, so a single task can order them.
    before = (rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
              .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")))
    return found.join(F.broadcast(before), "part").select(
        F.col("key").alias(key), (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32", "ids")
