"""Benchmark passages inside texts, also when reworded in places.

Texts become rows of hashed terms.  A randomised singular value decomposition of
all passages (TF-IDF weights) gives every term a short vector; passages whose
vectors point the way of a benchmark item's are candidates, and so are those that
hold a run of its words unchanged, whatever stands around it.  A candidate counts if
most of the item's words stand in the text in the same order, its end included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from crease.llm import flat
from crease.llm.bpe import LETTER, NUMBER, character_classes

TERMS = 1 << 14
RANK = 64
PASSAGE_WORDS = 48
BLOCK_WORDS = 8
# Passages start at every block, but for items of up to this many words at every word.
SHORT_WORDS = 8
MIN_COSINE = 0.6
FOLDED = 1 << 13
MIN_ORDERED = 0.75
MIN_ANSWER = 0.5


def _lower() -> np.ndarray:
    """Lower case of every code point that has a single one."""
    table = np.arange(0x110000, dtype=np.uint32)
    for code in range(0x20000):
        if not 0xD800 <= code < 0xE000 and len(low := chr(code).lower()) == 1:
            table[code] = ord(low)
    return table


_tables: list[np.ndarray] = []


def terms_of(chunk: flat.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """A 16-bit hash of each word (letters and digits, lower case), and the number
    of words of each text."""
    if not _tables:
        _tables.append(_lower())
    codes = np.frombuffer(chunk.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    bounds = np.concatenate(([0], np.cumsum((chunk.data & 0xC0) != 0x80)))[chunk.offsets]
    kind = character_classes()[codes]
    inside = (kind == LETTER) | (kind == NUMBER)
    edge = np.zeros(len(codes) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])[:len(inside)]))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False)[:len(inside)])) + 1
    hashes = flat.span_hashes(_tables[0][codes], starts, ends)
    return (hashes >> np.uint64(48)).astype(np.uint16), np.diff(np.searchsorted(starts, bounds))


def _blocks(counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every block of ``width`` words, and the number of blocks of each text."""
    blocks = -(-counts // width)
    step = np.arange(int(blocks.sum())) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return np.repeat(np.cumsum(counts) - counts, blocks) + width * step, blocks


def _block_sums(matrix: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``matrix[rows]`` over blocks of ``BLOCK_WORDS`` rows, where runs of
    ``counts`` rows are cut into blocks of their own; and the blocks of each run."""
    first, blocks = _blocks(counts, BLOCK_WORDS)
    last = np.repeat(np.cumsum(counts), blocks) - 1
    none = len(matrix)
    matrix = np.concatenate((matrix, np.zeros((1, matrix.shape[1]), matrix.dtype)))
    out = matrix[rows[first]]
    for k in range(1, BLOCK_WORDS):
        out += matrix[np.where(first + k <= last, rows[np.minimum(first + k, last)], none)]
    return out, blocks


def _run_sums(matrix: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of ``matrix[rows]`` over each run of ``counts`` rows, none of them empty."""
    sums, blocks = _block_sums(matrix, rows, counts)
    return np.add.reduceat(sums, np.cumsum(blocks) - blocks)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each slice of a large matrix, one part at a time."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for at, values in zip(batch.column(0).to_pylist(), batch.column(1)):
            part = np.frombuffer(values.as_buffer(), np.float32)
            total[at] = total[at] + part if at in total else part.astype(np.float64)
    yield pa.RecordBatch.from_arrays([pa.array([*total], pa.int32()), pa.array([v.tobytes() for v in total.values()], pa.binary())],
                                     names=["at", "part"])


def _summed(table: DataFrame, part_of_task, slices: int) -> np.ndarray:
    """The sum over all tasks of an array that each task makes from its rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = np.array_split(part_of_task(batches).astype(np.float32), slices)
        yield pa.RecordBatch.from_arrays([pa.array(range(slices), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
                                         names=["at", "part"])

    kind = "at int, part binary"
    rows = table.select("terms").mapInArrow(run, kind).repartition(slices, "at").mapInArrow(_sums, kind).collect()
    return np.concatenate([np.frombuffer(r["part"], np.float64).reshape(-1) for r in sorted(rows, key=lambda r: r["at"])])


def term_vectors(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Weight and right singular vector of every term, from all passages."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for chunk in flat.chunks(batch.column(0), 1 << 18):
                if len(chunk.data):
                    yield chunk.data.view(np.uint16) >> 2, _blocks(np.diff(chunk.offsets) // 2, PASSAGE_WORDS)[0]

    def frequency(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        out = np.zeros(TERMS + 1)
        for terms, first in passages(batches):
            passage = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(terms))))
            pairs = np.sort(passage * TERMS + terms)
            out[:TERMS] += np.bincount(pairs[np.append(True, pairs[1:] != pairs[:-1])] % TERMS, minlength=TERMS)
            out[TERMS] += len(first)
        return out

    found = _summed(table, frequency, 1)
    weights = (np.log((1 + found[TERMS]) / (1 + found[:TERMS])) ** 2).astype(np.float32)
    start = np.random.default_rng(3).normal(size=(TERMS, RANK)).astype(np.float32)

    def projected(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        out, weighted = np.zeros((TERMS, RANK), np.float32), start * weights[:, None]
        for terms, first in passages(batches):
            # Passages count alike, however heavy their words are.
            length = np.maximum(np.add.reduceat(weights[terms] ** 2, first), 1e-9)
            sizes = np.diff(np.append(first, len(terms)))
            rows = _run_sums(weighted, terms, sizes) / length[:, None].astype(np.float32)
            passage = np.repeat(np.arange(len(first)), sizes)
            order = np.argsort(terms, kind="stable")
            edges = np.flatnonzero(np.append(True, terms[order][1:] != terms[order][:-1]))
            out[terms[order][edges]] += _run_sums(rows, passage[order], np.diff(np.append(edges, len(terms))))
        return (out * weights[:, None]).ravel()

    # With Y = A'A S for random S, A'A is about Y (S'Y)^-1 Y'; its eigenvectors are
    # the right singular vectors of A.
    product = _summed(table, projected, 16).reshape(TERMS, RANK)
    inner = start.T @ product
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    good = values > 1e-6 * max(values.max(), 1e-30)
    half = product @ (vectors[:, good] / np.sqrt(values[good]))
    if not half.any():
        return weights, np.zeros((TERMS, 1), np.float32)
    return weights, np.linalg.svd(half, full_matrices=False)[0].astype(np.float32)


def in_order(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, with one bit per item word."""
    places: dict[int, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for word in text:
        if match := places.get(word, 0) & row:
            row = (row + match | row - match) & full
    return len(item) - row.bit_count()


def _runs(terms: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``BLOCK_WORDS`` terms."""
    n = max(len(terms) - BLOCK_WORDS + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(BLOCK_WORDS):
        out = out * np.uint64(0x9E3779B97F4A7C15) + terms[k:k + n]
    return flat.scramble(out)


def _passages(weighted: np.ndarray, terms: np.ndarray, counts: np.ndarray, part: np.ndarray, blocks: np.ndarray,
              by_length: dict[int, list[int]]) -> Iterator[tuple[np.ndarray, np.ndarray, list[int]]]:
    """First words of passages, sums of their words' vectors, and the items of about their length.

    ``part`` has the sums of each block.  Passages lie in one text only: at its end they are shorter.
    """
    short = [k for n, ks in by_length.items() if n <= SHORT_WORDS for k in ks]
    if short:
        start, owner = np.arange(len(terms)), np.repeat(np.arange(len(counts)), counts)
        vectors = weighted[terms >> 2]
        passage = vectors.copy()
        for n in range(1, SHORT_WORDS + 1):
            if n > 1:
                passage[:1 - n] += vectors[n - 1:] * (owner[n - 1:] == owner[:1 - n])[:, None]
            # The longest passages also find short items with words put in.
            if ks := short if n == SHORT_WORDS else by_length.get(n):
                for at in range(0, len(terms), len(part)):
                    yield start[at:at + len(part)], passage[at:at + len(part)], ks
    by_width: dict[int, list[int]] = {}
    for n, ks in sorted(by_length.items()):
        if n > SHORT_WORDS:
            by_width.setdefault(-(-n // BLOCK_WORDS), []).extend(ks)
    first, owner = _blocks(counts, BLOCK_WORDS)[0], np.repeat(np.arange(len(counts)), blocks)
    passage, wide = part.copy(), 1
    for width, ks in sorted(by_width.items()):
        for wide in range(wide, min(width, len(part))):
            passage[:-wide] += part[wide:] * (owner[wide:] == owner[:-wide])[:, None]
        wide = width
        yield first, passage, ks


def _matches(batches: Iterator[pa.RecordBatch], weighted: np.ndarray, items: list[tuple[object, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Rows (key, item, overlap) of the texts of ``batches`` that hold an item."""
    by_length: dict[int, list[int]] = {}
    for k, (_, terms) in enumerate(items):
        by_length.setdefault(len(terms), []).append(k)
    widths = np.array([-(-len(terms) // BLOCK_WORDS) for _, terms in items], np.int64)
    aims = np.array([weighted[terms >> 2].sum(0) for _, terms in items], np.float32).reshape(len(items), weighted.shape[1])
    aims /= np.maximum(np.linalg.norm(aims, axis=1, keepdims=True), 1e-9)
    holds = np.zeros((FOLDED, len(items)), np.uint8)
    for k, (_, terms) in enumerate(items):
        holds[terms % FOLDED, k] = 1
    need = np.array([MIN_ORDERED * len(terms) for _, terms in items])
    known = [(run, k, at) for k, (_, terms) in enumerate(items) if len(terms) > SHORT_WORDS for at, run in enumerate(_runs(terms).tolist())]
    runs = np.array([run for run, _, _ in sorted(known)], np.uint64)
    run_item, run_at = np.array([(k, at) for _, k, at in sorted(known)], np.int64).reshape(-1, 2).T
    usual = np.zeros(1 << 16, bool)
    usual[runs >> np.uint64(48)] = True
    for batch in batches:
        found: dict[tuple[int, int], float] = {}
        for chunk in flat.chunks(batch.column(1), 1 << 18):
            if not len(chunk.data):
                continue
            terms, counts = chunk.data.view(np.uint16), np.diff(chunk.offsets) // 2
            part, blocks = _block_sums(weighted, terms >> 2, counts)
            text_end, last_block = np.cumsum(counts), np.cumsum(blocks)
            text_start, first_block = text_end - counts, last_block - blocks
            # Words shared with each item up to each block; differences stay small.
            seen = np.zeros((len(part) + 1, len(items)), np.uint16)
            np.cumsum(_block_sums(holds, terms % FOLDED, counts)[0], axis=0, dtype=np.uint16, out=seen[1:])

            def candidates() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for start, passage, ks in _passages(weighted, terms, counts, part, blocks, by_length):
                    length = np.sqrt(np.einsum("ij,ij->i", passage, passage))
                    row, k = np.nonzero(passage @ aims[ks].T >= MIN_COSINE * np.maximum(length, 1e-9)[:, None])
                    yield start[row], np.array(ks)[k]
                # Heavy words beside a copy can turn a passage away from the item.
                here = _runs(terms)
                at = np.flatnonzero(usual[here >> np.uint64(48)])
                begin = np.searchsorted(runs, here[at])
                n = np.searchsorted(runs, here[at], "right") - begin
                which, at = flat.ragged(begin, n), np.repeat(at, n)
                yield np.maximum(at - run_at[which], text_start[np.searchsorted(text_end, at, "right")]), run_item[which]

            for start, k in candidates():
                text_of = np.searchsorted(text_end, start, "right")
                # A block more on both sides, as far as the text goes.
                low = np.maximum(start - BLOCK_WORDS, text_start[text_of])
                high = np.minimum(start + (widths[k] + 1) * BLOCK_WORDS, text_end[text_of])
                # Only what shares enough words with the item can have them in order.
                from_block = first_block[text_of] + (low - text_start[text_of]) // BLOCK_WORDS
                to_block = first_block[text_of] - (text_start[text_of] - high) // BLOCK_WORDS
                likely = seen[to_block, k] - seen[from_block, k] >= need[k]
                for text_of, k, a, b in zip(*(x[likely].tolist() for x in (text_of, k, low, high))):
                    wanted, words = items[k][1].tolist(), terms[a:b].tolist()
                    n = in_order(wanted, words)
                    answer = wanted[-max(len(wanted) // 4, 1):]
                    if n >= MIN_ORDERED * len(wanted) and in_order(answer, words) >= MIN_ANSWER * len(answer):
                        pair = (chunk.first + text_of, k)
                        found[pair] = max(found.get(pair, 0), n / len(wanted))
        rows = pa.array([r for r, _ in found], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(rows), pa.array([k for _, k in found], pa.int32()), pa.array([*found.values()], pa.float64())],
            names=["key", "item", "overlap"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, folder: str, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a text and a benchmark item whose passage it holds.

    Words are runs of letters and digits in any case.  An item is found if three
    quarters of its words stand in one passage in the same order, and half of its
    last quarter, where an answer would stand.  Returns the key, the item's id and
    ``overlap``, the fraction of words in order, for each distinct pair.  Null and
    empty texts and items match nothing; of items with equal text each is reported.
    The benchmark is a set of questions that fits into memory; the texts may have
    any size.  The table of terms goes to ``folder``, which must not exist.
    """
    spark = docs.sparkSession
    key_type = docs.schema[key].dataType.simpleString()
    item_type = benchmark.schema[item].dataType

    def to_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in flat.chunks(batch.column(1)):
                terms, counts = terms_of(chunk)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, len(chunk)),
                     flat.binary_array(terms.view(np.uint8), 2 * np.concatenate(([0], np.cumsum(counts))))], names=["key", "terms"])

    docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(to_terms, f"key {key_type}, terms binary").write.parquet(f"{folder}/terms")
    table = spark.read.parquet(f"{folder}/terms")
    weights, vectors = term_vectors(table)

    asked = [(r[0], r[1]) for r in benchmark.select(item, item_text).distinct().collect() if r[1]]
    items = [(k, terms_of(next(flat.chunks(pa.array([t]))))[0]) for k, t in asked]
    items = [(k, t) for k, t in items if len(t)]
    shared = spark.sparkContext.broadcast((vectors * weights[:, None], items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _matches(batches, *shared.value)

    pairs = table.mapInArrow(search, f"key {key_type}, item int, overlap double")
    names = spark.createDataFrame([(k, i) for k, (i, _) in enumerate(items)],
                                  StructType([StructField("item", IntegerType()), StructField("name", item_type)]))
    return (pairs.join(names, "item").groupBy(F.col("key").alias(key), F.col("name").alias(item)).agg(F.max("overlap").alias("overlap")))
