"""Groups of texts whose sets of word shingles are nearly equal.

Two texts link when their sets have a Jaccard similarity of at least
``PERCENT``.  Every set is sorted in one common order, rare shingles first.  Sets
that link share a shingle near the start of that order, and what stands before
the first shared one limits how similar they can be.

Large groups of near copies are not compared pair by pair.  For each shingle, the
text that has the fewest rarer ones is the least changed copy; the others are
compared with it first.  Only texts that are then still in different groups are
compared with each other.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from crease.llm import flat
from crease.llm.components import components
from crease.session import shuffles_removed

SIZE = 3
PERCENT = 90
# Shingles are counted by ranges of their hashes, whatever the size of the corpus.
RANGES = 1 << 22
RANGES_PER_ROW = 1 << 12
MEMBERS_PER_TASK_GROUP = 512


def shingles(chunk: flat.Chunk, size: int = SIZE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in each text, repeats included, and the
    text of each.  A text with fewer words has one shingle, all of its words."""
    data = flat.LOWER_ASCII[chunk.data]
    starts, ends = flat.word_spans(data, chunk.offsets)
    texts = flat.owners(starts, chunk.offsets)
    words = flat.span_hashes(data, starts, ends)
    first = np.flatnonzero(np.append(True, texts[1:] != texts[:-1])) if len(texts) else np.zeros(0, np.int64)
    place = np.arange(len(words)) - np.repeat(first, np.diff(np.append(first, len(words))))
    left = np.repeat(np.diff(np.append(first, len(words))), np.diff(np.append(first, len(words)))) - place
    out = words.copy()
    for k in range(1, size):
        more = left > k
        at = np.flatnonzero(more)
        out[at] = flat.scramble(out[at] * np.uint64(0x9E3779B97F4A7C15) + words[at + k] + np.uint64(k))
    keep = (left >= size) | (place == 0)
    return out[keep], texts[keep]


def _distinct(chunk: flat.Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ordered by text and hash."""
    found, texts = shingles(chunk, size)
    order = np.lexsort((found, texts))
    found, texts = found[order], texts[order]
    fresh = np.append(True, (found[1:] != found[:-1]) | (texts[1:] != texts[:-1]))[:len(found)]
    return found[fresh], texts[fresh]


def _range(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - RANGES.bit_length() + 1)).astype(np.int64)


def shingle_levels(docs: DataFrame, size: int) -> np.ndarray:
    """How often the shingles of each range of hashes come up, on a logarithmic scale.

    Rare shingles are those of the ranges with the lowest levels.  All texts count, and
    the result has a fixed size of 8 MB.
    """
    each = "place int, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RANGES, np.int64)
        for batch in batches:
            for chunk in flat.chunks(batch.column(0)):
                at, n = np.unique(_range(shingles(chunk, size)[0]), return_counts=True)
                counts[at] += n
        rows = np.minimum(counts, 65_535).astype(np.uint16).reshape(-1, RANGES_PER_ROW)
        some = np.flatnonzero(rows.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array([pa.compress(rows[k].tobytes(), "zstd", asbytes=True) for k in some], pa.binary())],
                                         names=["place", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                row = np.frombuffer(pa.decompress(counts, 2 * RANGES_PER_ROW, "zstd"), np.uint16)
                total[place] = total.get(place, 0) + row.astype(np.int64)
        levels = [(1000 * np.log2(1 + t)).astype(np.uint16).tobytes() for t in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array([*total], pa.int32()), pa.array(levels, pa.binary())], names=["place", "counts"])

    levels = np.zeros((RANGES // RANGES_PER_ROW, RANGES_PER_ROW), np.uint16)
    for row in docs.select("text").mapInArrow(count, each).repartition("place").mapInArrow(add, each).collect():
        levels[row.place] = np.frombuffer(row.counts, np.uint16)
    return levels.reshape(-1)


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each row with the size of its set, a hash of the set, and the first shingles
    in the common order, of which two linked sets share at least one."""
    levels = shingle_levels(docs, size)
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in flat.chunks(batch.column(columns.index("text"))):
                found, texts = _distinct(chunk, size)
                n = np.bincount(texts, minlength=len(chunk))
                begin = np.cumsum(n) - n
                same = np.zeros(len(chunk), np.uint64)
                some = n > 0
                if len(found):
                    same[some] = flat.scramble(np.add.reduceat(flat.scramble(found + np.uint64(1)), begin[some]) + n[some].astype(np.uint64))
                found = found[np.lexsort((found, levels[_range(found)], texts))]
                first = np.where(some, n - (percent * n + 99) // 100 + 1, 0)
                chosen = found[flat.ragged(begin, first)]
                rows = batch.slice(chunk.first, len(chunk))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(n.astype(np.int64)), pa.array(same.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(first))).astype(np.int32)), pa.array(chosen.view(np.int64)))],
                    names=[*columns, "n_shingles", "set_id", "first"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("n_shingles", LongType()), StructField("set_id", LongType()),
                                            StructField("first", ArrayType(LongType()))]))


def reaching(query: np.ndarray, members: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which members' sets overlap the query's set enough to link with it.

    ``members`` are the members' sorted shingles laid end to end.  Each shingle of
    the query has an inverted list of members.  A member in T lists links, and only
    T - L of them can be among the shorter lists if L long ones are put aside.  So
    the short lists are merged and counted, and the long ones are only searched for
    the members that reached T - L.
    """
    need = -(-percent * (len(query) + sizes) // (100 + percent))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.minimum(np.searchsorted(query, members), len(query) - 1)
    hit = query[at] == members
    lists, owner = at[hit], owner[hit]
    lengths = np.bincount(lists, minlength=len(query))
    aside = min(max(int(need.min()) - 1, 0), int((lengths > 8).sum()))
    long = np.zeros(len(query), bool)
    long[np.argsort(-lengths, kind="stable")[:aside]] = True
    counts = np.bincount(owner[~long[lists]], minlength=len(sizes))
    left = np.flatnonzero(counts >= need - aside)
    if aside and len(left):
        entries = np.sort(lists * len(sizes) + owner)
        probes = np.flatnonzero(long)[:, None] * len(sizes) + left
        place = np.minimum(np.searchsorted(entries, probes), len(entries) - 1)
        counts[left] += (entries[place] == probes).sum(0)
    out = np.zeros(len(sizes), bool)
    out[left] = counts[left] >= need[left]
    return out


def promising(pairs: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """The pairs that can link, judged by their sets' first shingles.

    Of two such lists, one ends first in the common order.  All of its shingles that
    the other set has are then in the other list too, so those missing there are
    missing from the other set, and a linked set misses few.  Shingles of one list
    can have the same short key, so distinct keys are counted on both sides.
    """
    x, y = (firsts.select(F.col("set_id").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.col("first").alias(f"first_{k}")) for k in "ab")
    least = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent))
    common = F.size(F.array_intersect("first_a", "first_b"))
    keys_a, keys_b = (F.size(F.array_distinct(c)) for c in ("first_a", "first_b"))
    return (pairs.join(y, "b").join(x, "a").withColumn("least", least)
            .where((keys_a - common <= F.col("n_a") - F.col("least")) | (keys_b - common <= F.col("n_b") - F.col("least"))).select("a", "b"))


def verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets link."""
    # Every group of candidates for one set, cut into parts of bounded size, holds
    # that set too (in front, with b null).
    part = F.pmod(F.xxhash64("b"), F.ceil(F.col("n") / MEMBERS_PER_TASK_GROUP))
    counted = pairs.join(pairs.groupBy("a").agg(F.count("*").alias("n")), "a").select("a", "b", part.alias("part"))
    wanted = counted.select("a", "part", F.col("b").alias("set_id"), F.lit(1).alias("role")).union(
        counted.select("a", "part", F.col("a"), F.lit(0)).distinct())
    rows = (wanted.join(texts, "set_id").repartition("a", "part").sortWithinPartitions("a", "part", "role", "set_id")
            .select("a", "part", "role", "set_id", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query = None
        for batch in batches:
            for chunk in flat.chunks(batch.column(4)):
                a, part, role, ids = (c.slice(chunk.first, len(chunk)).to_numpy() for c in batch.columns[:4])
                found, texts = _distinct(chunk, size)
                n = np.bincount(texts, minlength=len(chunk))
                begin = np.concatenate(([0], np.cumsum(n)))
                edges = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (part[1:] != part[:-1])))
                linked = np.zeros(len(chunk), bool)
                for lo, hi in zip(edges, np.append(edges[1:], len(chunk))):
                    if role[lo] == 0:
                        query = found[begin[lo]:begin[lo + 1]]
                        lo += 1
                    if lo < hi:
                        linked[lo:hi] = reaching(query, found[begin[lo]:begin[hi]], n[lo:hi], percent)
                yield pa.RecordBatch.from_arrays([pa.array(a[linked]), pa.array(ids[linked])], names=["a", "b"])

    return rows.mapInArrow(run, "a long, b long")


def _grouped(docs: DataFrame, folder: str, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The stored signatures of ``docs`` (key, text), and the group of each set that links."""
    spark = docs.sparkSession
    signatures(docs, size, percent).write.option("compression", "zstd").parquet(f"{folder}/signatures")
    rows = spark.read.parquet(f"{folder}/signatures")
    sets = rows.drop("text").where("n_shingles > 0").dropDuplicates(["set_id"])

    # ``place`` counts the rarer shingles of the set; the test below loses no link,
    # since it holds at the first shingle that two linked sets share.
    entries = sets.select("set_id", "n_shingles", F.posexplode("first").alias("place", "shingle"))
    # Short keys find the shared shingles; the few that meet by chance do no harm.
    entries = entries.withColumn("short", F.pmod("shingle", F.lit(2**31 - 1)).cast("int"))
    shared = entries.groupBy("short").agg(F.count("*").alias("n")).where("n > 1").select("short")
    entries.join(shared, "short").drop("short").write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    candidates = entries.select("set_id").distinct()
    (sets.join(candidates, "set_id", "left_semi")
     .select("set_id", "n_shingles", F.transform("first", lambda x: F.pmod(x, F.lit(2**31 - 1)).cast("int")).alias("first"))
     .write.parquet(f"{folder}/firsts"))
    firsts = spark.read.parquet(f"{folder}/firsts")
    # Stored in buckets, the texts move once and stay where they are in each comparison.
    buckets, table = int(spark.conf.get("spark.sql.shuffle.partitions")), f"near_copies_{uuid.uuid4().hex}"
    (rows.where("n_shingles > 0").select("set_id", "text").join(candidates, "set_id", "left_semi").dropDuplicates(["set_id"])
     .repartition(buckets, "set_id").write.bucketBy(buckets, "set_id").option("path", f"{folder}/texts")
     .option("compression", "zstd").saveAsTable(table))
    texts = spark.table(table)

    def may_link(n1: str, p1: str, n2: str, p2: str) -> str:
        # Neither set's rarer shingles are shared, so the overlap can't be larger than this.
        return f"{100 + percent} * least({n1} - {p1}, {n2} - {p2}) >= {percent} * ({n1} + {n2})"

    # Sets are compared with the least changed one of about their size; two ways to
    # cut sizes into ranges keep neighbours together.
    scale = F.log("n_shingles") / float(np.log(100 / percent))
    ranged = entries.withColumn("range", F.explode(F.array(F.floor(scale).cast("long") * 2, F.floor(scale + 0.5).cast("long") * 2 + 1)))
    leaders = ranged.groupBy("shingle", "range").agg(
        F.min(F.struct("place", "n_shingles", "set_id")).alias("leader"), F.count("*").alias("n")).where("n > 1")
    first_pairs = (ranged.join(leaders.drop("n"), ["shingle", "range"]).where("set_id != leader.set_id")
                   .where(may_link("n_shingles", "place", "leader.n_shingles", "leader.place"))
                   .select(F.col("leader.set_id").alias("a"), F.col("set_id").alias("b")).distinct())
    verified(promising(first_pairs, firsts, percent), texts, size, percent).write.parquet(f"{folder}/links/step=1")
    links = spark.read.parquet(f"{folder}/links/step=1")
    grouped = components(links, f"{folder}/groups-1")

    # Now only sets of different groups are left to compare.
    entries = (entries.join(grouped.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("group", F.coalesce("component", "set_id")).drop("component"))
    mixed = entries.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("shingle")
    entries = entries.join(mixed, "shingle")
    left, right = entries.alias("x"), entries.alias("y")
    rest = (left.join(right, F.expr("x.shingle = y.shingle and x.set_id < y.set_id and x.group != y.group and "
                                    + may_link("x.n_shingles", "x.place", "y.n_shingles", "y.place")))
            .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct())
    verified(promising(rest, firsts, percent), texts, size, percent).write.parquet(f"{folder}/links/step=2")
    spark.sql(f"DROP TABLE {table}")  # its files stay in the folder
    return rows, components(spark.read.parquet(f"{folder}/links").select("a", "b"), f"{folder}/groups-2")


def near_copies(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text",
                size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """Size of each text's set of shingles, and the smallest key of its group.

    Words are runs of anything but ASCII white space, with A-Z in lower case; a
    text's set holds its distinct runs of ``size`` words (a shorter text: all of its
    words as one).  Two texts link when 100 * intersection >= ``percent`` * union,
    and groups are what links reach.  Texts without words link with nothing and
    stand alone.  Returns key, ``n_shingles``, ``component_id`` and ``set_id`` (equal
    sets have equal ids) for every row.  A group without any key has none.
    Intermediate tables go to ``folder``, which must not exist.
    """
    with shuffles_removed(docs.sparkSession):
        rows, grouped = _grouped(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), folder, size, percent)
    smallest = (rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("key").alias("least"))
                .join(grouped.withColumnRenamed("node", "set_id"), "set_id", "left")
                .withColumn("group", F.coalesce("component", "set_id")))
    of_group = smallest.groupBy("group").agg(F.min("least").alias("component_id"))
    named = smallest.join(of_group, "group").select("set_id", "component_id")
    return (rows.select("key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
            .join(named, "set_id", "left")
            .select(F.col("key").alias(key), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"), "set_id"))
