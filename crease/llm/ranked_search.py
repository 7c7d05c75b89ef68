"""Ranked search for texts by their terms, over an index of term-document grids.

The index has one row for every run of documents.  It holds the grid of their terms
and documents as a quadtree with the greatest impacts (see ``k2_treap``).  An impact is
what a term adds to a document's score before the term's weight, so the index serves
any query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm import flat, k2_treap

# A grid ends with the document that brings its terms, repeats included, to this number.
GRID_TERMS = 1 << 20
# Queries that one pass over the index answers; their terms go to all tasks.
QUERIES = 2000
LENGTH_PERCENT = 90
COLUMNS = ("doc_ids", "terms", "documents", "places", "mask", "top", "row", "column")
SCHEMA = ", ".join(f"`{c}` binary" for c in COLUMNS) + ", height int"

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM_BYTES = np.full(256, 32, np.uint8)
TERM_BYTES[128:] = np.arange(128, 256)
for _range in (range(48, 58), range(65, 91), range(97, 123)):
    TERM_BYTES[list(_range)] = flat.LOWER_ASCII[list(_range)]


def term_hashes(chunk: flat.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every term, and the text it stands in."""
    data = TERM_BYTES[chunk.data]
    starts, ends = flat.word_spans(data, chunk.offsets)
    return flat.span_hashes(data, starts, ends), flat.owners(starts, chunk.offsets)


def collection_size(docs: DataFrame, text: str) -> tuple[int, int]:
    """Number of documents with a term, and of all their terms with repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in flat.chunks(batch.column(0)):
                starts, _ = flat.word_spans(TERM_BYTES[chunk.data], chunk.offsets)
                holders = len(np.unique(flat.owners(starts, chunk.offsets)))
                yield pa.RecordBatch.from_arrays([pa.array([holders]), pa.array([len(starts)])], names=["documents", "terms"])

    total = docs.select(text).mapInArrow(run, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    return total[0] or 0, total[1] or 0


def _grid(ids: np.ndarray, hashes: np.ndarray, owner: np.ndarray, documents: int, terms: int) -> list[bytes | int]:
    """One row of the index from the terms of a run of documents."""
    names, term = np.unique(hashes, return_inverse=True)
    length = np.bincount(owner, minlength=len(ids))
    pairs, times = np.unique(term * len(ids) + owner, return_counts=True)
    term, doc = np.divmod(pairs, len(ids))
    held = np.bincount(term, minlength=len(names))
    # Frequent terms come first, so that full rows lie side by side.
    place = np.empty(len(names), np.int64)
    place[np.argsort(-held, kind="stable")] = np.arange(len(names))
    size = 100 - LENGTH_PERCENT + LENGTH_PERCENT * length * documents // terms
    tree = k2_treap.build(place[term], doc, 1_000_000_000 * times // (1000 * times + 8 * size[doc]))
    arrays = (ids, names, held.astype(np.int32), place.astype(np.int32), tree.mask, tree.top, tree.row, tree.column)
    return [*(a.tobytes() for a in arrays), tree.height]


def build_index(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the index of all documents to a new folder and return it as a table.

    Terms are runs of ASCII letters and digits and characters beyond ASCII, with A-Z
    in lower case.  Documents without an id or a term are left out.  Repeated rows
    are separate documents.  Every row also has the number of documents with a term.
    """
    docs = docs.where(F.col(key).isNotNull())
    documents, terms = collection_size(docs, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, owners, held, size = [], [], [], 0, 0

        def grid() -> pa.RecordBatch:
            row = _grid(np.concatenate(ids), np.concatenate(hashes), np.concatenate(owners), documents, terms)
            return pa.RecordBatch.from_arrays([*(pa.array([v], pa.binary()) for v in row[:-1]), pa.array(row[-1:], pa.int32())],
                                              names=[*COLUMNS, "height"])

        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for chunk in flat.chunks(batch.column(1)):
                found, owner = term_hashes(chunk)
                ids.append(keys[chunk.first:chunk.first + len(chunk)])
                hashes.append(found)
                owners.append(owner + held)
                held, size = held + len(chunk), size + len(found)
                if size >= GRID_TERMS:
                    yield grid()
                    ids, hashes, owners, held, size = [], [], [], 0, 0
        if size:
            yield grid()

    # Spark reads and writes whole row groups, so each has a single grid.
    (docs.select(F.col(key).cast("long"), text).mapInArrow(run, SCHEMA).withColumn("n_documents", F.lit(documents))
     .write.option("compression", "zstd").option("parquet.block.row.count.limit", 1).parquet(folder))
    return docs.sparkSession.read.parquet(folder)


def _document_counts(index: DataFrame, wanted: np.ndarray) -> dict[int, int]:
    """Number of documents that hold each of some terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for terms, held in zip(batch.column(0), batch.column(1)):
                terms, held = np.frombuffer(terms.as_buffer(), np.uint64), np.frombuffer(held.as_buffer(), np.int32)
                at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
                total += np.where(terms[at] == wanted, held[at], 0)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "documents"])

    rows = index.select("terms", "documents").mapInArrow(run, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("n"))
    return {int(wanted[r["term"]]): r["n"] for r in rows.collect()}


def _search_some(index: DataFrame, documents: int, queries: list[tuple[int, np.ndarray]], count: int) -> DataFrame:
    """The best documents of each task for some queries, given by number and terms."""
    held = _document_counts(index, np.unique(np.concatenate([terms for _, terms in queries])))
    # Terms that no document holds add nothing.
    weighted = []
    for number, terms in queries:
        known = np.array([t for t in terms.tolist() if t in held], np.uint64)
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1))) for t in known.tolist()]
        weighted.append((number, known, np.array(weights, np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {number: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for number, _, _ in weighted}
        for batch in batches:
            for row in range(batch.num_rows):
                part = {name: batch.column(name)[row] for name in batch.schema.names}
                read = lambda name, kind: np.frombuffer(part[name].as_buffer(), kind)
                ids, names, places = read("doc_ids", np.int64), read("terms", np.uint64), read("places", np.int32)
                tree = k2_treap.Treap(part["height"].as_py(), read("mask", np.uint8), read("top", np.int32), read("row", np.int32), read("column", np.int32))
                for number, terms, weights in weighted:
                    at = np.minimum(np.searchsorted(names, terms), len(names) - 1)
                    here = names[at] == terms
                    if here.any():
                        keys, scores = best[number]
                        # A later document must reach the last of the best so far.
                        least = int(scores[-1]) if len(scores) == count else 1
                        columns, sums = k2_treap.best_columns(tree, places[at[here]].astype(np.int64), weights[here], count, least)
                        keys, scores = np.concatenate((keys, ids[columns])), np.concatenate((scores, sums))
                        order = np.lexsort((keys, -scores))[:count]
                        best[number] = keys[order], scores[order]
        sizes = [len(keys) for keys, _ in best.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array([*best], np.int64), sizes)), pa.array(np.concatenate([k for k, _ in best.values()])),
             pa.array(np.concatenate([s for _, s in best.values()]))], names=["query", "doc_id", "score"])

    return index.select("doc_ids", "terms", "places", "mask", "top", "row", "column", "height").mapInArrow(run, "query long, doc_id long, score long")


def search(index: DataFrame, queries: DataFrame, key: str = "item_id", text: str = "text", count: int = 10) -> DataFrame:
    """The ``count`` documents with the highest scores for every query text.

    A term's weight is floor(1000 * ln((2N + 2) / (2 df + 1))), with N documents of
    which df hold it.  With tf occurrences in a document of n terms, the mean being
    L / N, it adds weight * (10^9 tf div (1000 tf + 8 m)) for m = 10 + 90 n N div L.
    Terms repeated in a query count once.  Returns the query's key, ``rank`` from 1,
    ``doc_id`` and ``score``; equal scores stand by ascending doc_id.  Documents that
    score 0 aren't listed, so queries that are null, empty or without a known term have
    no rows.  Repeated query keys count as separate queries with the same key.

    The index is read once for every 2,000 queries, whose terms go to all tasks.
    """
    spark, kind = index.sparkSession, queries.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, rank int, doc_id long, score long"
    size = index.select("n_documents").first()
    parts = []
    rows = queries.select(key, text).toLocalIterator() if size else ()
    for group in batched(rows, QUERIES):
        terms = [np.unique(term_hashes(chunk)[0]) for r in group for chunk in flat.chunks(pa.array([r[1]], pa.string()))]
        if any(map(len, terms)):
            keys = spark.createDataFrame([(n, r[0]) for n, r in enumerate(group)], f"query long, `{key}` {kind}")
            found = _search_some(index, size[0], [*enumerate(terms)], count)
            ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")))
            parts.append(ranked.where(F.col("rank") <= count).join(F.broadcast(keys), "query").select(key, "rank", "doc_id", "score"))
    result = spark.createDataFrame([], schema)
    for part in parts:
        result = result.union(part)
    return result
