"""Personal data in texts: exact patterns, and a character tagger beside them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm import crf
from crease.llm.samples import texts_by_hash

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Personal data of these kinds holds a digit or an at sign, so the tagger reads
# only windows that have one.
TRACE = re.compile(r"[0-9@]")
WINDOW, STRIDE = 64, 32
HIDDEN = 20
# Printable ASCII one by one, then: end of text, other letters, the rest.
SYMBOLS = 98
LABELS = 1 + 2 * len(KINDS)
# The tagger learns from the exact patterns' spans in at most this many texts.
TRAINING_TEXTS = 800
TRAINING_CHARS = 20_000

FOUND = "array<struct<kind:string,start:int,end:int,exact:boolean>>"

Span = tuple[str, int, int]


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """Whether the check digit of a card number is right."""
    turned = [int(d) for d in reversed(number)]
    return sum(turned[::2] + [2 * d - 9 * (d > 4) for d in turned[1::2]]) % 10 == 0


def valid(kind: str, found: str) -> bool:
    """The limits on a match beyond its pattern."""
    if kind == "email":
        return "@" in found
    if kind == "ip":
        parts = found.split(".")
        return len(parts) == 4 and all(re.fullmatch("0*[0-9]{1,3}", p) and int(p[-3:]) <= 255 for p in parts)
    number = digits(found)
    return 8 <= len(number) <= 15 if kind == "phone" else 16 <= len(number) <= 19 and luhn(number)


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Email addresses, found from their at signs: a search from the left would
    read a long word again from each of its letters."""
    last = 0
    for m in DOMAIN.finditer(text):
        before = text[last:m.start()]
        start = last + len(before.rstrip(LOCAL_PART))
        if start < m.start():
            yield start, m.end()
            last = m.end()


def known_data(text: str) -> list[Span]:
    """Spans (kind, start, end) of the exact patterns, by kind and start."""
    if not TRACE.search(text):
        return []
    return [("email", a, b) for a, b in addresses(text)] + [
        (kind, m.start(), m.end()) for kind, pattern in zip(KINDS[1:], (IP, CARD, PHONE))
        for m in pattern.finditer(text) if valid(kind, m[0])]


def windows(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an at sign."""
    starts = {k * STRIDE for m in TRACE.finditer(text) for k in (m.start() // STRIDE - 1, m.start() // STRIDE) if k >= 0}
    return sorted(starts)


def symbols(text: str, starts: list[int]) -> np.ndarray:
    """Symbol numbers of each window, filled up at the end of the text."""
    out = np.full((len(starts), WINDOW), 95, np.int64)
    for row, start in zip(out, starts):
        codes = np.frombuffer(text[start:start + WINDOW].encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        row[:len(codes)] = np.where((codes >= 32) & (codes < 127), codes - 32, np.where(codes > 191, 96, 97))
    return out


def _squash(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Tagger:
    """A two-way LSTM over characters with CRF transitions between their labels.

    Labels: 0 outside; for each kind one that begins it and one inside it.
    """

    def __init__(self, parameters: dict[str, np.ndarray] | None = None):
        if parameters is None:
            rng = np.random.default_rng(7)
            parameters = {f"{part}_{way}": rng.normal(0, 0.2, (n, 4 * HIDDEN)).astype(np.float32)
                          for way in ("ahead", "back") for part, n in (("input", SYMBOLS), ("state", HIDDEN))}
            parameters |= {"output": rng.normal(0, 0.2, (2 * HIDDEN + 1, LABELS)).astype(np.float32),
                           "moves": np.zeros((LABELS, LABELS), np.float32)}
        self.parameters = parameters

    def _read(self, given: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states of one direction, and what the gradient needs."""
        inputs, weights = self.parameters[f"input_{way}"], self.parameters[f"state_{way}"]
        state = cell = np.zeros((len(given), HIDDEN), np.float32)
        out, kept = np.empty((*given.shape, HIDDEN), np.float32), []
        for t in range(given.shape[1]):
            total = inputs[given[:, t]] + state @ weights
            gates = _squash(total[:, :3 * HIDDEN])
            let_in, forget, let_out = np.split(gates, 3, 1)
            new = np.tanh(total[:, 3 * HIDDEN:])
            kept.append((state, cell, gates, new))
            cell = forget * cell + let_in * new
            state = out[:, t] = let_out * np.tanh(cell)
        return out, kept

    def _read_gradient(self, given: np.ndarray, way: str, kept: list, by_out: np.ndarray) -> dict[str, np.ndarray]:
        weights = self.parameters[f"state_{way}"]
        by_state = by_cell = np.zeros((len(given), HIDDEN), np.float32)
        by_weights, by_inputs = np.zeros_like(weights), np.zeros((SYMBOLS, 4 * HIDDEN), np.float32)
        for t in range(given.shape[1] - 1, -1, -1):
            state, before, gates, new = kept[t]
            let_in, forget, let_out = np.split(gates, 3, 1)
            bent = np.tanh(forget * before + let_in * new)
            by_state = by_state + by_out[:, t]
            by_cell = by_cell + by_state * let_out * (1 - bent * bent)
            by_gates = np.concatenate((by_cell * new, by_cell * before, by_state * bent), 1) * gates * (1 - gates)
            by_total = np.concatenate((by_gates, by_cell * let_in * (1 - new * new)), 1)
            by_weights += state.T @ by_total
            by_inputs += np.eye(SYMBOLS, dtype=np.float32)[given[:, t]].T @ by_total
            by_state, by_cell = by_total @ weights.T, by_cell * forget
        return {f"input_{way}": by_inputs, f"state_{way}": by_weights}

    def scores(self, given: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, kept = self._read(given, "ahead")
        back, kept_back = self._read(given[:, ::-1], "back")
        hidden = np.concatenate((ahead, back[:, ::-1], np.ones((*given.shape, 1), np.float32)), 2)
        return hidden @ self.parameters["output"], hidden, kept, kept_back

    def fit(self, given: np.ndarray, labels: np.ndarray, steps: int = 350, batch: int = 96) -> None:
        rng, optimiser = np.random.default_rng(11), crf.Adam(self.parameters, 0.01)
        for _ in range(steps if len(given) else 0):
            rows = rng.integers(0, len(given), batch)
            scores, hidden, kept, kept_back = self.scores(given[rows])
            _, by_score, by_moves = crf.gradient(scores, self.parameters["moves"], labels[rows])
            by_hidden = by_score @ self.parameters["output"].T
            found = {"output": np.einsum("bth,btl->hl", hidden, by_score), "moves": by_moves}
            found |= self._read_gradient(given[rows], "ahead", kept, by_hidden[:, :, :HIDDEN])
            found |= self._read_gradient(given[rows][:, ::-1], "back", kept_back, by_hidden[:, ::-1, HIDDEN:2 * HIDDEN])
            optimiser.step(found)

    def label(self, given: np.ndarray) -> np.ndarray:
        return np.concatenate([crf.viterbi(self.scores(part)[0], self.parameters["moves"])
                               for part in np.array_split(given, len(given) // 2048 + 1)])


def character_labels(text: str, spans: list[Span]) -> np.ndarray:
    """Labels of all characters; of overlapping spans the first kind counts."""
    out = np.zeros(len(text) + WINDOW, np.int64)
    for kind, start, end in reversed(spans):
        out[start:end] = 2 + 2 * KINDS.index(kind)
        out[start] -= 1
    return out


def train(texts: list[str]) -> Tagger:
    """Fit a tagger to the spans that the exact patterns find in ``texts``."""
    given, labels = [np.zeros((0, WINDOW), np.int64)], [np.zeros((0, WINDOW), np.int64)]
    for text in texts:
        starts = windows(text)
        known = character_labels(text, known_data(text))
        given.append(symbols(text, starts))
        labels.append(np.array([known[s:s + WINDOW] for s in starts], np.int64).reshape(-1, WINDOW))
    tagger = Tagger()
    tagger.fit(np.concatenate(given), np.concatenate(labels))
    return tagger


def joined(labels: np.ndarray, starts: list[int], length: int) -> list[Span]:
    """One reading of a text from its overlapping windows: each character takes
    the label of the window in which it lies furthest from an edge."""
    chosen, depth = np.zeros(length + WINDOW, np.int64), np.full(length + WINDOW, -1)
    inner = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])
    for row, start in zip(labels, starts):
        better = inner > depth[start:start + WINDOW]
        chosen[start:start + WINDOW][better] = row[better]
        depth[start:start + WINDOW][better] = inner[better]
    spans = []
    for at in np.flatnonzero(chosen[:length] % 2 == 1):
        end = at + 1
        while end < length and chosen[end] == chosen[at] + 1:
            end += 1
        spans.append((KINDS[chosen[at] // 2], int(at), int(end)))
    return spans


def find_personal_data(df: DataFrame, text: str = "text", into: str = "personal_data") -> DataFrame:
    """Add all personal data of every text as an array of (kind, start, end,
    exact) in code points, end exclusive, ordered by kind (email, ip, card, phone)
    and start.

    The exact patterns' spans always count (``exact`` is true).  A character tagger adds spans that
    touch none of them and keep the same limits (an at sign, number ranges, check
    digits).  It learns from the patterns' spans in at most 800 different
    texts of up to 20,000 characters, taken by hash.  Null and empty texts have none.  Rows stay
    as they are.
    """
    if into in df.columns:
        raise ValueError(f"column {into} exists already")
    wanted = (F.length("text") <= TRAINING_CHARS) & F.col("text").rlike(r"[0-9@]")
    parameters = train(texts_by_hash(df.select(F.col(text).alias("text")), wanted, TRAINING_TEXTS)).parameters

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(parameters)
        for batch in batches:
            texts = [t or "" for t in batch.column(batch.schema.get_field_index(text)).to_pylist()]
            starts = [windows(t) for t in texts]
            labels = tagger.label(np.concatenate([symbols(t, s) for t, s in zip(texts, starts)])) if any(starts) else None
            found, at = [], 0
            for value, own in zip(texts, starts):
                known = known_data(value)
                spans = [(*span, True) for span in known]
                if own:
                    spans += [(k, a, b, False) for k, a, b in joined(labels[at:at + len(own)], own, len(value))
                              if all(b <= s or a >= e for _, s, e in known) and valid(k, value[a:b])]
                    at += len(own)
                spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                found.append([dict(zip(("kind", "start", "end", "exact"), span)) for span in spans])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, into])

    return df.mapInArrow(run, df.withColumn(into, F.lit(None).cast(FOUND)).schema)


def mask(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace all personal data in a text column by its kind in brackets.

    Of overlapping spans the first is replaced and the others are cut.  Null stays
    null.  Other columns and the number of rows stay as they are.
    """
    spans = F.array_sort("__found", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))

    def put(done: Column, span: Column) -> Column:
        new = F.concat(done["text"], F.substring(F.col(text), done["at"] + 1, span["start"] - done["at"]),
                       F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], new).otherwise(done["text"]).alias("text"))

    masked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), put,
                         lambda done: F.concat(done["text"], F.substring(F.col(text), done["at"] + 1, F.length(text))))
    found = find_personal_data(df, text, "__found")
    return found.withColumn(text, F.when(F.size("__found") > 0, masked).otherwise(F.col(text))).drop("__found")
