"""A trained quality score for texts: a factorisation machine.

Every text becomes a sparse row of features: its hashed words, statistics of its
structure and any metadata columns.  The score is linear in the features, plus an
interaction of every pair of them through short factor vectors.  The sum over all
pairs is half of (sum of v*x) squared less the sum of (v*x) squared, so scoring takes
time in proportion to the features present.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from crease.llm import flat, quality

WORDS = 1 << 12
METADATA = 1 << 10
FACTORS = 8
EPOCHS = 12
BATCH = 64
# A statistic counts as one feature for each range between these edges.
EDGES = np.array([0.0005, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9])
STATISTICS = ("capitals", "digits", "symbols", "points", "exclamations", "bars", "repeated_lines", "repeated_words", "lines", "distinct", "word_length", "length")
FEATURES = WORDS + len(STATISTICS) * (len(EDGES) + 1) + METADATA
# Sums of a text's squared word features and of its squared other features.
WORD_SHARE, OTHER_SHARE = 1.0, 4.0
# A model learns from about this many labelled texts, taken by hash.
TRAINING_ROWS = 6000


def _byte_set(values: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(values)] = True
    return out


BYTE_SETS = [_byte_set(s) for s in (bytes(range(65, 91)), bytes(range(48, 58)), b"#*$%&|<>", b".,;:?", b"!", b"|")]


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[offsets])


def _statistics(chunk: flat.Chunk, distinct: np.ndarray) -> np.ndarray:
    """One row of shares between 0 and 1 for every text."""
    found = quality.measure(chunk)
    words, size = np.maximum(found["n_words"], 1), np.maximum(np.diff(chunk.offsets), 1)
    lines = _per_text(chunk.data == 10, chunk.offsets) + 1
    shares = [_per_text(s[chunk.data], chunk.offsets) / size for s in BYTE_SETS]
    return np.column_stack([*shares, found["n_dup_lines"] / lines, found["n_repeat_words"] / words, lines / words,
                            distinct / words, found["word_chars"] / words / 20, np.log2(size) / 24])


@dataclass
class Rows:
    """Sparse rows laid end to end: row r has features ``at[offsets[r]:offsets[r+1]]``."""

    at: np.ndarray
    value: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.offsets)[rows]
        places = flat.ragged(self.offsets[rows], sizes)
        return Rows(self.at[places], self.value[places], np.concatenate(([0], np.cumsum(sizes))))


def features(chunk: flat.Chunk, metadata: Sequence[Sequence[str | None]] = ()) -> Rows:
    """Features of every text of a chunk.  ``metadata`` holds one value of each
    metadata column for each text."""
    n = len(chunk)
    starts, ends = flat.word_spans(chunk.data, chunk.offsets)
    hashes = flat.span_hashes(flat.LOWER_ASCII[chunk.data], starts, ends) >> np.uint64(64 - WORDS.bit_length() + 1)
    keys, counts = np.unique(flat.owners(starts, chunk.offsets) * WORDS + hashes.astype(np.int64), return_counts=True)
    text, value = keys // WORDS, np.log1p(counts)
    value *= np.sqrt(WORD_SHARE / np.maximum(np.bincount(text, value**2, n), 1e-9))[text]

    bins = np.searchsorted(EDGES, _statistics(chunk, np.bincount(text, minlength=n)), "right")
    other = WORDS + bins + np.arange(len(STATISTICS)) * (len(EDGES) + 1)
    if metadata:
        hashed = [[zlib.crc32(f"{c}={v}".encode()) % METADATA for v in column] for c, column in enumerate(metadata)]
        other = np.column_stack([other, FEATURES - METADATA + np.array(hashed, np.int64).T])
    width = other.shape[1]
    owner = np.concatenate((text, np.repeat(np.arange(n), width)))
    order = np.argsort(owner, kind="stable")
    return Rows(np.concatenate((keys % WORDS, other.ravel()))[order].astype(np.int32),
                np.concatenate((value, np.full(n * width, np.sqrt(OTHER_SHARE / width))))[order],
                np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=n)))))


class FactorisationMachine:
    """Weights and factor vectors of all features."""

    def __init__(self, seed: int = 5):
        self.bias = 0.0
        self.weights = np.zeros(FEATURES)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (FEATURES, FACTORS))

    def _parts(self, rows: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Raw score, v*x of every feature, and its sum over every row."""
        scaled = self.factors[rows.at] * rows.value[:, None]
        # No row is empty: each has its statistics.
        sums = np.add.reduceat(scaled, rows.offsets[:-1])
        linear = np.add.reduceat(self.weights[rows.at] * rows.value, rows.offsets[:-1])
        pairs = (sums**2 - np.add.reduceat(scaled**2, rows.offsets[:-1])).sum(axis=1) / 2
        return self.bias + linear + pairs, scaled, sums

    def score(self, rows: Rows) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._parts(rows)[0], -30, 30)))

    def train(self, rows: Rows, labels: np.ndarray, rate: float = 0.1, decay: float = 1e-4, seed: int = 5) -> None:
        """Logistic loss, steps scaled by each feature's past gradients."""
        rng, n = np.random.default_rng(seed), len(labels)
        past_weights, past_factors, past_bias = np.full(FEATURES, 1e-6), np.full((FEATURES, FACTORS), 1e-6), 1e-6
        for _ in range(EPOCHS):
            for chosen in np.array_split(rng.permutation(n), -(-n // BATCH)):
                part = rows.take(chosen)
                raw, scaled, sums = self._parts(part)
                error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]
                owner = np.repeat(np.arange(len(chosen)), np.diff(part.offsets))
                slope = error[owner] * part.value / len(chosen)
                seen, place = np.unique(part.at, return_inverse=True)
                by_weight = np.bincount(place, slope) + decay * self.weights[seen]
                pull = slope[:, None] * (sums[owner] - scaled)
                by_factor = np.column_stack([np.bincount(place, pull[:, f]) for f in range(FACTORS)]) + decay * self.factors[seen]
                past_weights[seen] += by_weight**2
                past_factors[seen] += by_factor**2
                past_bias += error.mean()**2
                self.weights[seen] -= rate * by_weight / np.sqrt(past_weights[seen])
                self.factors[seen] -= rate / 4 * by_factor / np.sqrt(past_factors[seen])
                self.bias -= rate * error.mean() / np.sqrt(past_bias)
        unseen = np.setdiff1d(np.arange(FEATURES), rows.at)
        self.factors[unseen] = 0


def _feature_batches(batch: pa.RecordBatch, text: str, metadata: Sequence[str]) -> Iterator[tuple[int, Rows]]:
    columns = [batch.column(batch.schema.get_field_index(c)).cast(pa.string()).to_pylist() for c in metadata]
    for chunk in flat.chunks(batch.column(batch.schema.get_field_index(text))):
        yield len(chunk), features(chunk, [c[chunk.first:chunk.first + len(chunk)] for c in columns])


def train_quality_model(labelled: DataFrame, label: str, text: str = "text", metadata: Sequence[str] = ()) -> FactorisationMachine:
    """Learn from texts whose ``label`` is 1 (good) or 0.

    The driver gets the features of the rows given, at most 4,096 hashed words a
    text, so pass a bounded number of rows (see ``sample_of``).  Rows without a
    label are left out.  With no rows every text scores one half.
    """
    columns = [text, *metadata]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, done = batch.column(len(columns)), 0
            for n, rows in _feature_batches(batch, text, metadata):
                cut = rows.offsets.tolist()
                yield pa.RecordBatch.from_arrays(
                    [labels.slice(done, n), pa.array([rows.at[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary()),
                     pa.array([rows.value[a:b].astype(np.float32).tobytes() for a, b in zip(cut, cut[1:])], pa.binary())],
                    names=["label", "at", "value"])
                done += n

    found = (labelled.where(F.col(label).isNotNull()).select(*columns, F.col(label).cast("double").alias("__label"))
             .mapInArrow(run, "label double, at binary, value binary").collect())
    # Rows come in any order; sorting them makes the model the same each time.
    found.sort(key=lambda r: (r["label"], r["at"], r["value"]))
    model = FactorisationMachine()
    if found:
        at = [np.frombuffer(r["at"], np.int32) for r in found]
        rows = Rows(np.concatenate(at), np.concatenate([np.frombuffer(r["value"], np.float32) for r in found]).astype(np.float64),
                    np.concatenate(([0], np.cumsum([len(a) for a in at]))))
        model.train(rows, np.array([r["label"] for r in found]))
    else:
        model.factors[:] = 0
    return model


def sample_of(labels: DataFrame, key: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` of the rows, chosen by a hash of their key, and never more than
    twice as many; all of them if there are fewer.  The same rows come each time
    unless one key fills the sample."""
    share = min(1.0, rows / max(labels.count(), 1))
    return labels.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * rows)


def score_texts(df: DataFrame, model: FactorisationMachine, text: str = "text", metadata: Sequence[str] = (), into: str = "score") -> DataFrame:
    """Add the chance, from 0 to 1, that a text is good.

    Null and empty texts are scored by their length of zero.  Rows stay as they are
    and in number; a column named like the new one is replaced.  ``metadata`` must be
    the columns that the model learned from; null is a value of its own.
    """
    df = df.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(rows) for _, rows in _feature_batches(batch, text, metadata)]
            if scores:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], names=[*batch.schema.names, into])

    return df.mapInArrow(run, StructType([*df.schema, StructField(into, DoubleType())]))
